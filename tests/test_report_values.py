"""Values of reports, labels and metrics on small tables worked out by hand."""

from __future__ import annotations

import random
import statistics

import pytest

from kinship.functions import vocab
from kinship.operators import features as FE
from kinship.operators import labels as L
from kinship.operators import linkage as LK
from kinship.operators import reports as RP
from kinship.operators import recordings as R
from kinship.operators.ordering import exact_medians
from kinship.plans import build, labeling, retrieval
from kinship.plans import derive as D
from tests.conftest import data_dir


def frame(spark, schema, *rows):
    return spark.createDataFrame(list(rows), schema)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


PAIRS = [(1, 3, 5.0), (1, 2, 9.0), (1, 3, 7.0), (4, 1, 2.0)]


def test_truth_sets_and_endpoints(spark):
    pairs = frame(spark, "band_id_a long, band_id_b long, score double", *PAIRS)
    assert rows(L.truth_sets(pairs)) == [(1, [2, 3], 2), (4, [1], 1)]
    assert rows(L.pair_endpoints(pairs)) == [(1,), (2,), (3,), (4,)]


def test_ingest_progress(spark):
    ids = lambda *x: frame(spark, "band_id long", *[(i,) for i in x])
    got = RP.ingest_progress(ids(1, 2, 3, 4, 4), ids(2, 3, 3, 9), ids(3, 3, 4, 9), secs_per_item=1800.0).first()
    assert tuple(got) == (4, 2, 2, 50.0, 1.0, 1)


def test_top_edges(spark):
    edges = frame(spark, "band_id long, similar_band_id long, similar_band_name string, score long",
                  (1, 5, "b", 10), (1, 4, "a", 10), (1, 6, "c", None), (1, 7, "d", 30), (2, 1, None, 0))
    assert rows(RP.top_edges(edges, 3)) == [(1, 1, 7, "d", 30), (1, 2, 4, "a", 10), (1, 3, 5, "b", 10), (2, 1, 1, None, 0)]


KNN = [(1, 2, 1, .9), (1, 5, 2, .8), (1, 3, 3, .7), (4, 5, 1, .9), (4, 1, 2, .5), (6, 1, 1, .1)]


def test_exact_medians(spark):
    rng = random.Random(5)
    data = [(rng.choice("abc"), rng.choice([None, rng.randrange(40), rng.randrange(5)])) for _ in range(999)] + [("one", 7), ("none", None)]
    df = frame(spark, "g string, x long", *data).repartition(6)
    want = {g: statistics.median([x for h, x in data if h == g and x is not None]) for g in ("a", "b", "c", "one")}
    assert {r["g"]: r["median"] for r in exact_medians(df, "x", ("g",)).collect()} == want
    assert exact_medians(df, "x").first()["median"] == statistics.median([x for _, x in data if x is not None])
    assert [r["median"] for r in exact_medians(df.filter("g = 'none'"), "x").collect()] == [None]


def test_matches_by_name(spark):
    catalog = frame(spark, "band_id long, band_name string", (1, "Öld  Gate"), (1, "Old Gate"), (2, "Twin"), (3, "twin"), (4, "Solo"), (5, " DUO x "), (6, None), (7, "Two Acts"), (8, "Alias"), (8, "Twin"), (9, "Free"))
    artists = frame(spark, "mbid string, mb_name string", ("a", "öld gate"), ("a", "OLD GATE"), ("b", "Twin"), ("c", "SOLO"), ("c", "Solo"), ("d", "duo X"), ("e", "two acts"), ("f", "Two  Acts"), ("g", " "), ("h", "Alias"), ("i", "free"))
    linkage = frame(spark, "ma_band_id long, ma_name string, mbid string, mb_name string", (1, "x", "a", "x"), (4, "x", "z", "x"), (50, "x", "i", "x"))
    got = LK.match_by_name(catalog, artists, linkage)
    assert rows(got.select("ma_band_id", "mbid", "evidence")) == [(1, "a", "confirmed"), (4, "c", "contradicted"), (5, "d", "new"), (9, "i", "contradicted")]
    assert {r["ma_band_id"]: (r["ma_name"], r["mb_name"]) for r in got.collect()}[5] == (" DUO x ", "duo X")
    assert tuple(LK.name_match_precision(got).first()) == (1, 1, 2, pytest.approx(1 / 3))


def test_losses_on_the_way(spark):
    ids = lambda *x: frame(spark, "id long", *[(i,) for i in x])
    catalog = frame(spark, "band_id long, band_name string", (1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e"))
    got = RP.trace_losses(catalog, {"page": ids(1, 1, 2, 3, 9), "link": ids(1, 3, 4), "features": ids(1, 2)}, frame(spark, "band_id long", (1,), (1,), (4,), (9,), (None,)))
    assert rows(got) == [(1, None, 2), (2, "link", 0), (3, "features", 0), (4, "page", 1)]


def test_unlinked_recordings_go_before_the_first_shuffle(spark):
    families = [frame(spark, f"mbid string, submission_offset long, {', '.join(f'{c} string' for c in vocab.FAMILY_COLUMNS[f])}",
                      *[(m, 0, *[f"{m}{c}" for c in vocab.FAMILY_COLUMNS[f]]) for m in ("r1", "r2", "r3")]) for f in ("lowlevel", "rhythm", "tonal")]
    merged = R.merge_families(*families, keys=frame(spark, "recording_mbid string", ("r2",), ("r9",)))
    assert [r["mbid"] for r in merged.collect()] == ["r2"]
    # Plans print upside down: the bitmap's filter lies below the partial aggregate, which lies below the exchange.
    plan = merged._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("_bits") >= 3 and plan.index("partial_min") < plan.index("_bits")


def test_vectors_for_training(spark):
    columns = ", ".join(f"{c} {'string' if c in vocab.KEY_FEATURES else 'double'}" for c in vocab.BAND_FEATURE_COLUMNS)
    rows = [(i, None, *[key if c == "key_key" else scale if c == "key_scale" else float(i) for c in vocab.BAND_FEATURE_COLUMNS])
            for i, key, scale in ((1, "A", "Major"), (3, "C", "minor"))]
    features = frame(spark, f"ma_band_id long, ma_name string, {columns}", *rows)
    genres = frame(spark, "band_id long, genre string", (7, "Doom Metal"))
    vectors, _ = FE.build_vectors(features, genres, precision="float", ignore_case_scale=True, genre_always=True)
    got = {r["band_id"]: r["features"] for r in vectors.collect()}
    key = lambda k: [float(k == c) for c in vocab.PITCH_CLASSES]
    assert got == {1: [-1.0] * 7 + key("A") + [1.0] + [0.0] * 50, 3: [1.0] * 7 + key("C") + [0.0] * 51}
    assert vectors.schema["features"].dataType.elementType.typeName() == "float"
    plain = {r["band_id"]: r["features"] for r in FE.build_vectors(features, genres)[0].collect()}
    assert plain == {1: got[1][:19] + [0.0], 3: got[3][:20]}  # by its default a capital letter is no match, and nobody has a genre


def test_baseline_report(spark):
    base = data_dir("odd")
    got = {r["metric"]: r["value"] for r in retrieval.baseline_cosine_report(spark, base).collect()}
    lists, truth = {}, {"val": {}, "test": {}}
    for r in D.neighbours(spark, base, 10).collect():
        lists.setdefault(r["source_band_id"], {})[r["predicted_band_id"]] = r["rank"]
    for r in labeling.split_label_pairs(spark, base).collect():
        truth.setdefault(r["split"], {}).setdefault(r["band_id_a"], set()).add(r["band_id_b"])

    def recall(pairs, k):
        shares = [sum(lists[a].get(b, 99) <= k for b in x) / len(x) for a, x in pairs.items() if a in lists]
        return pytest.approx(sum(shares) / len(shares)) if shares else None

    assert got["recall_val"] == got["recall_val_at_10"] == recall(truth["val"], 10) and got["recall_test"] == recall(truth["test"], 10)
    assert [got[f"recall_val_at_{k}"] for k in (1, 5)] == [recall(truth["val"], k) for k in (1, 5)]
    assert set(got) == {"recall_val", "recall_test", "recall_heldout", "recall_val_at_1", "recall_val_at_5", "recall_val_at_10", "purity"}


def test_missing_bands_agree_with_the_other_jobs(spark):
    base = data_dir("odd")
    lost = {}
    for r in build.trace_missing_bands(spark, base).collect():
        lost.setdefault(r["lost_at"], set()).add(r["band_id"])
    funnel = retrieval.coverage_funnel(spark, base).first()
    linked = sum(len(x) for k, x in lost.items() if k not in ("band_page", "registry_link"))
    assert linked == funnel["linked"] and linked - len(lost.get("recordings", ())) == funnel["with_recordings"]
    assert lost[None] == {r["band_id"] for r in D.vectors(spark, base).select("band_id").collect()}
    assert sum(map(len, lost.values())) == D.catalog(spark, base).select("band_id").distinct().count()
