"""Split sizes are exact, sources never leak, and pairs follow their source."""

from __future__ import annotations

import math

import pytest

from kinship.operators import splits as S


def _pairs(spark, n_sources, per_source=3, start=1):
    rows = []
    for s in range(start, start + n_sources):
        for t in range(per_source):
            rows.append((s, 10_000 + (s * 7 + t) % 50, float(t)))
    rows.append((start, start, None))      # a self-edge with a null score stays
    return spark.createDataFrame(rows, "band_id_a bigint, band_id_b bigint, score double")


def _genres(spark, n_sources, start=1):
    words = ["Black Metal", "Death Metal", "Thrash Metal", "Doom Metal", None, "   ", "Polka"]
    rows = [(s, words[s % len(words)]) for s in range(start, start + n_sources)]
    rows.append((start, "Heavy Metal"))   # a repeated id: the genre table keeps one row per band
    return spark.createDataFrame(rows[:-1], "band_id bigint, genre string")


def _sizes(df):
    per = {}
    for r in df.select("band_id_a", "split").distinct().collect():
        per.setdefault(r["split"], set()).add(r["band_id_a"])
    return {k: len(v) for k, v in per.items()}, per


@pytest.mark.parametrize("n", [1, 2, 3, 9, 10, 11, 57, 200])
def test_stratified_counts_and_leakage(spark, n):
    pairs = _pairs(spark, n)
    out = S.split_stratified(pairs, _genres(spark, n), seed=42)
    assert out.count() == pairs.count()
    sizes, members = _sizes(out)
    if n < 3:
        assert sizes == {"train": n}
    elif n < 10:
        assert sizes == {"train": n - 2, "val": 1, "test": 1}
    else:
        h = math.ceil(0.3 * n)
        assert sizes.get("test", 0) == math.ceil(h / 2)
        assert sizes.get("val", 0) == h - math.ceil(h / 2)
        assert sizes.get("train", 0) == n - h
    leak = {r["pair"]: r["shared"] for r in S.split_leakage(out).collect()}
    assert leak == {"train_val": 0, "train_test": 0, "val_test": 0}
    names = list(members)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            assert not (members[a] & members[b])


def test_stratified_is_repeatable(spark):
    pairs = _pairs(spark, 40)
    g = _genres(spark, 40)
    a = sorted(tuple(r) for r in S.split_stratified(pairs, g, seed=7).collect())
    b = sorted(tuple(r) for r in S.split_stratified(pairs.repartition(5), g, seed=7).collect())
    assert a == b


@pytest.mark.parametrize("n", [1, 5, 90, 101])
def test_random_split_counts(spark, n):
    out = S.split_random(_pairs(spark, n))
    sizes, _ = _sizes(out)
    n_train, n_val = int(n * 0.7), int(n * 0.15)
    assert sizes.get("train", 0) == n_train
    assert sizes.get("val", 0) == n_val
    assert sizes.get("test", 0) == n - n_train - n_val
    if n == 90:
        assert (n_train, n_val) == (62, 13)


def test_largest_remainder_sums():
    q = S.largest_remainder({"a": 5, "b": 3, "c": 2}, 3)
    assert sum(q.values()) == 3 and q["a"] >= q["b"] >= q["c"]


def test_collapse_rare(spark):
    strata = spark.createDataFrame([(1, "Death"), (2, "Death"), (3, "Black"), (4, "Doom")], "band_id bigint, stratum string")
    got = {r["band_id"]: r["stratum"] for r in S.collapse_rare(strata).collect()}
    assert got == {1: "Death", 2: "Death", 3: "Other", 4: "Other"}
