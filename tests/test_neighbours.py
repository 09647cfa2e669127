"""Tiled top-k and inverted lists against a brute-force NumPy search."""

from __future__ import annotations

import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinship.operators import neighbours as N


def _vectors(spark, n=60, d=5, seed=3):
    rng = np.random.default_rng(seed)
    m = rng.normal(size=(n, d))
    m[3] = 0.0                      # an all-zero vector
    m[7] = m[8]                     # two identical vectors: a tie
    m[9] = 2.5 * m[10]              # parallel vectors: cosine exactly 1
    rows = [(int(1000 + i), [float(x) for x in m[i]]) for i in range(n)]
    return spark.createDataFrame(rows, "band_id bigint, features array<double>"), m


def brute_force(m, ids, k):
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    u = np.divide(m, norms, out=np.zeros_like(m), where=norms > 0)
    sims = u @ u.T
    out = {}
    for i, q in enumerate(ids):
        cand = [(round(sims[i, j], 9), ids[j], sims[i, j]) for j in range(len(ids)) if j != i]
        cand.sort(key=lambda t: (-t[0], t[1]))
        out[q] = [(c[1], c[2]) for c in cand[:k]]
    return out


@pytest.mark.parametrize("block_rows", [7, 2048])
def test_tiled_top_k_equals_brute_force(spark, block_rows):
    df, m = _vectors(spark)
    ids = [1000 + i for i in range(len(m))]
    want = brute_force(m, ids, 10)
    got = {}
    for r in N.knn_all(df, 10, block_rows).collect():
        got.setdefault(r["source_band_id"], []).append((r["rank"], r["predicted_band_id"], r["cosine_similarity"]))
    assert set(got) == set(ids)
    for q in ids:
        ranked = sorted(got[q])
        assert [p for _, p, _ in ranked] == [p for p, _ in want[q]]
        assert [r for r, _, _ in ranked] == list(range(1, 11))
        assert np.allclose([c for _, _, c in ranked], [c for _, c in want[q]], atol=1e-12)


def test_fewer_bands_than_k(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])], "band_id bigint, features array<double>")
    rows = N.knn_all(df, 10).collect()
    assert len(rows) == 6
    assert all(r["source_band_id"] != r["predicted_band_id"] for r in rows)


def test_pairwise_and_stats(spark):
    df, m = _vectors(spark, n=20)
    pw = N.pairwise_cosine(df)
    assert pw.count() == 20 * 19
    tiles = {(r["band_id_a"], r["band_id_b"]): r["cosine"] for r in N.pairwise_cosine(df, block_rows=3).collect()}
    whole = {(r["band_id_a"], r["band_id_b"]): r["cosine"] for r in pw.collect()}
    assert tiles.keys() == whole.keys() and all(abs(tiles[k] - x) < 1e-12 for k, x in whole.items())
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    u = np.divide(m, norms, out=np.zeros_like(m), where=norms > 0)
    sims = (u @ u.T)[~np.eye(20, dtype=bool)]
    keep = sims[sims > -1 + 1e-12]
    s = N.similarity_stats_tiled(df, block_rows=6).first()
    assert s["n"] == keep.size
    assert abs(s["mean"] - keep.mean()) < 1e-12 and abs(s["min"] - keep.min()) < 1e-12
    s2 = N.similarity_stats(pw).first()
    assert s2["n"] == keep.size and abs(s2["max"] - keep.max()) < 1e-12


def test_ivf_fixed_point_and_exact_when_probing_all(spark):
    df, m = _vectors(spark, n=80, d=4, seed=11)
    assignment, cents = N.fit_ivf(df, lists=6, seed=1)
    lists = {r["band_id"]: r["list"] for r in assignment.collect()}
    assert lists[1003] == -1
    ids = [1000 + i for i in range(len(m))]
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    u = np.divide(m, norms, out=np.zeros_like(m), where=norms > 0)
    used = sorted(set(v for v in lists.values() if v >= 0))
    assert used == list(range(6))
    for l in used:
        members = np.array([u[i] for i, b in enumerate(ids) if lists[b] == l])
        mean = members.sum(axis=0)
        assert np.allclose(mean / np.linalg.norm(mean), cents[l], atol=1e-9)
    for i, b in enumerate(ids):
        if lists[b] >= 0:
            sims = cents @ u[i]
            assert sims[lists[b]] >= sims.max() - 1e-12
    exact = {(r["source_band_id"], r["rank"]): r["predicted_band_id"] for r in N.knn_all(df, 10).collect()}
    approx = {(r["source_band_id"], r["rank"]): r["predicted_band_id"]
              for r in N.knn_ivf(df, assignment, 10, probes=6).collect()}
    assert approx == exact
    one = N.knn_ivf(df, assignment, 10, probes=1).collect()
    truth = brute_force(m, ids, 80)
    for r in one:
        assert r["source_band_id"] != r["predicted_band_id"]
        true_cos = dict(truth[r["source_band_id"]])[r["predicted_band_id"]]
        assert abs(true_cos - r["cosine_similarity"]) < 1e-12


def test_equal_vectors_stay_within_k_per_tile(spark):
    found = N.Nearest(np.arange(50), 10)
    found.add(slice(0, 50), np.ones((50, 1500)), np.arange(1500))
    got = found.table().to_pydict()
    assert len(got["source_band_id"]) == 500 and set(got["predicted_band_id"]) == set(range(11))
    df = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(300)], "band_id bigint, features array<double>")
    got = {}
    for r in N.knn_all(df, 3, 64).collect():
        got.setdefault(r["source_band_id"], []).append(r["predicted_band_id"])
    assert all(sorted(x) == [j for j in range(4) if j != i][:3] for i, x in got.items()) and len(got) == 300


def test_popular_list_is_searched_in_blocks(spark, monkeypatch):
    rng = np.random.default_rng(4)
    m = np.vstack([rng.normal(size=(400, 4)) * 0.2 + [5, 0, 0, 0], rng.normal(size=(20, 4)) - [5, 0, 0, 0]])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "band_id bigint, features array<double>")
    lists = spark.createDataFrame([(i, int(i >= 400)) for i in range(420)], "band_id bigint, list int")
    want = brute_force(m, list(range(420)), 5)
    plain = N._tile_top_k

    def watched(k):
        def run(q, c):
            assert len(q) < 3 * 50 and len(c) < 3 * 50
            return plain(k)(q, c)
        return run

    monkeypatch.setattr(N, "_tile_top_k", watched)
    got = {}
    for r in N.knn_ivf(df, lists, 5, probes=2, block_rows=50).orderBy("rank").collect():
        got.setdefault(r["source_band_id"], []).append(r["predicted_band_id"])
    assert got == {q: [j for j, _ in x] for q, x in want.items()}


def test_fewer_distinct_vectors_than_lists(spark):
    df = spark.createDataFrame([(i, [float(i % 6 == j) for j in range(6)]) for i in range(30)], "band_id bigint, features array<double>")
    assignment, _ = N.fit_ivf(df, lists=10, max_iter=8)
    assert assignment.select("list").distinct().count() == 6
    rows = {r["probes"]: r for r in N.ivf_recall(df, assignment, N.knn_all(df, 4)).collect()}
    assert max(rows) == 6 and rows[6]["recall"] == 1 and abs(rows[6]["compared_share"] - 1) < 1e-12


@pytest.mark.parametrize("few", [0, 4096])
def test_queries_against_all_bands(spark, monkeypatch, few):
    monkeypatch.setattr(N, "FEW_QUERIES", few)
    df, m = _vectors(spark, n=90)
    want = brute_force(m, [1000 + i for i in range(90)], 10)
    asked = spark.createDataFrame([(1003,), (1007,), (1007,), (1050,), (5,), (None,)], "band_id bigint")
    got = {}
    for r in N.knn_queries(asked, df.repartition(5), 10).orderBy("rank").collect():
        got.setdefault(r["source_band_id"], []).append(r["predicted_band_id"])
        assert r["rank"] == len(got[r["source_band_id"]])
    assert got == {q: [j for j, _ in want[q]] for q in (1003, 1007, 1050)}
    assert N.knn_queries(asked.filter("band_id = 5"), df).count() == 0


def test_few_queries_leave_the_corpus_where_it_is(spark):
    df, _ = _vectors(spark)
    plan = N.knn_queries(df.select("band_id").limit(3), df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index("MapInArrow")  # only candidates are shuffled


def test_slices_of_a_block(monkeypatch):
    monkeypatch.setattr(N, "SLICE", 7)
    rng = np.random.default_rng(2)
    m = np.round(rng.normal(size=(60, 3)), 0)  # many ties
    ids = rng.permutation(60).astype(np.int64)
    block = lambda rows: N.pa.table({"band_id": ids[rows], "v": m[rows].tolist()})
    both = N._symmetric_tile(4)((0, 1), block(slice(0, 33)), block(slice(33, 60))).to_pylist()
    got = {}
    for r in both:
        got.setdefault(r["source_band_id"], set()).add(r["predicted_band_id"])
    for i, own in enumerate(ids):
        others = range(33, 60) if i < 33 else range(33)
        assert got[own] == set(sorted(ids[list(others)], key=lambda j: (-(m[i] @ m[list(ids).index(j)]), j))[:4])


def test_cosines_in_full_only_for_close_pairs(spark, monkeypatch):
    rng = np.random.default_rng(6)
    m = rng.normal(size=(400, 6))
    m[200:] = m[:200] + rng.normal(size=(200, 6)) * 1e-7  # single precision can't order these
    u = m / np.linalg.norm(m, axis=1, keepdims=True)
    monkeypatch.setattr(N.Nearest, "add", None)  # takes all cosines of a block in full
    block = lambda a, b: N.pa.table({"band_id": np.arange(a, b), "v": u[a:b].tolist()})
    got = {}
    for r in N._symmetric_tile(5)((0, 1), block(0, 200), block(200, 400)).to_pylist():
        got.setdefault(r["source_band_id"], []).append((-r["rank_score"], r["predicted_band_id"]))
    cosines = np.round(u @ u.T, 9)
    for i in range(400):
        others = range(200, 400) if i < 200 else range(200)
        assert [j for _, j in sorted(got[i])] == sorted(others, key=lambda j: (-cosines[i, j], j))[:5]


def test_late_rounds_go_over_the_border_alone():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(3000, 4))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    cents, room = x[:12], rng.uniform(0.01, 0.05, 12)
    leads = N._leads(x, cents, room)
    moved = rng.normal(size=cents.shape)
    moved = cents + moved / np.linalg.norm(moved, axis=1, keepdims=True) * 2 * room[:, None]
    safe = leads > 2
    assert 0 < safe.sum() < 3000
    assert (np.argmax(x[safe] @ cents.T, axis=1) == np.argmax(x[safe] @ moved.T, axis=1)).all()


def test_lists_of_many_vectors_settle_in_few_rounds(spark):
    x = np.random.default_rng(9).normal(size=(6000, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "band_id bigint, features array<double>")
    assignment, cents = N.fit_ivf(df, lists=20, max_iter=25)
    lists = np.array([r["list"] for r in assignment.orderBy("band_id").collect()])
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert (np.argmax(u @ cents.T, axis=1) == lists).all()
    for l in range(20):
        mean = u[lists == l].sum(axis=0)
        assert np.allclose(mean / np.linalg.norm(mean), cents[l], atol=1e-9)


def test_metrics_search_for_their_queries_alone(spark, monkeypatch):
    from kinship.plans import derive, retrieval
    df, _ = _vectors(spark)
    pairs = spark.createDataFrame([(1007, 1008, 1.0), (1009, 1010, 1.0), (1009, 1003, 1.0)], "band_id_a bigint, band_id_b bigint, score double")
    monkeypatch.setattr(derive, "vectors", lambda *_: df)
    monkeypatch.setattr(derive, "valid_pairs", lambda *_: pairs)
    monkeypatch.setattr(derive, "neighbours", None)  # searches for every band
    got = {r["k"]: (r["n_sources"], r["recall"]) for r in retrieval.recall_curve(spark, "made-up-metrics").collect()}
    assert got[1] == (2, 0.75) and set(got) == {1, 5, 10, 20}
    assert retrieval.recall_capped(spark, "made-up-metrics").first()["n_queries"] == 2


def test_filter_finds_every_value_above_the_least():
    rng = np.random.default_rng(3)
    for shape in ((16, 24), (5, 7)):
        for values in (rng.random(shape), rng.random(shape).astype(np.float32)):
            least = values.max(axis=1) - 0.2
            for cells in (values, np.asfortranarray(values)):
                i, j = N._above(cells, least.astype(np.float64))
                found, wanted = set(zip(i.tolist(), j.tolist())), set(zip(*(x.tolist() for x in np.nonzero(values > least[:, None]))))
                assert wanted <= found and (np.diff(i) >= 0).all()
                assert all(cells[a, b] >= np.nextafter(least[a], -np.inf, dtype=values.dtype) for a, b in found)


def test_floors_dismiss_no_neighbour(spark, monkeypatch):
    """Vectors are ordered by pivots, as in a large table; copies tie."""
    monkeypatch.setattr(N, "SLICE", 32)
    monkeypatch.setattr(N, "FEW_QUERIES", 5)
    df, m = _vectors(spark, n=300, d=4, seed=5)
    m[100:130] = m[99]
    ids = [1000 + i for i in range(len(m))]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, m)], df.schema)
    floors = {r["band_id"]: r["floor"] for r in N.with_floor(N.unit_vectors(df), 10, len(m)).collect()}
    want = brute_force(m, ids, 10)
    assert set(floors) == set(ids)
    assert all(floors[q] < want[q][-1][1] for q in ids) and sum(np.isfinite(list(floors.values()))) > 200
    some = df.filter("band_id % 3 = 0")
    for rows, queries in ((N.knn_all(df, 10, 90), ids), (N.knn_queries(some, df, 10, 90), ids[2::3])):
        got = {}
        for r in sorted(rows.collect(), key=lambda r: r["rank"]):
            got.setdefault(r["source_band_id"], []).append(r["predicted_band_id"])
        assert got == {q: [p for p, _ in want[q]] for q in queries}


def test_length_is_computed_once_per_vector(spark):
    """A vector ten times as wide must not take a hundred times as long to scale."""
    def seconds(width: int) -> float:
        rows = spark.range(200).select(F.col("id").alias("band_id"), F.transform(F.sequence(F.lit(1), F.lit(width)), lambda x: x.cast("double")).alias("features")).cache()
        rows.count()
        start = time.perf_counter()
        N.unit_vectors(rows).write.format("noop").mode("overwrite").save()
        return time.perf_counter() - start

    seconds(300)
    assert seconds(3000) < 30 * max(seconds(300), 0.1)


def test_stats_of_large_blocks_with_copies_and_opposites(spark):
    """Blocks of several slices; copies reach cosine 1, and opposite vectors -1, which doesn't count."""
    m = np.random.default_rng(2).normal(size=(2600, 6))
    m[40:60], m[70] = m[39], -m[71]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "band_id bigint, features array<double>")
    u = m / np.linalg.norm(m, axis=1, keepdims=True)
    cosines = (u @ u.T)[~np.eye(len(m), dtype=bool)]
    kept = cosines[cosines > -1 + 1e-12]
    got = N.similarity_stats_tiled(df, block_rows=1500).first()
    assert got["n"] == kept.size == cosines.size - 2
    assert np.allclose([got["min"], got["max"], got["mean"]], [kept.min(), kept.max(), kept.mean()], rtol=0, atol=1e-12)


def test_stats_copy_vectors_to_few_tiles(spark):
    df = spark.range(20000).select(F.col("id").alias("band_id"), F.array(F.lit(1.0), F.col("id").cast("double")).alias("features"))
    tiles = N.similarity_stats_tiled(df)._jdf.queryExecution().toString()
    most = 2 * int(np.ceil(np.sqrt(spark.sparkContext.defaultParallelism)) + 1)
    blocks = [int(x) for x in re.findall(r"pmod\(xxhash64\(band_id#\d+L?, 42\), (\d+)\)", tiles)]
    assert blocks and max(blocks) <= most
