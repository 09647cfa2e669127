"""Jobs without a SQL statement, checked against plain-Python versions on the odd tables.

The Python versions take the Spark job's inputs (collected, since the odd
tables are small) and recompute each result with dictionaries and loops.
"""

from __future__ import annotations

import json
import math
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from kinship.plans import derive as D
from kinship.plans import labeling as LB
from kinship.plans import retrieval as RT
from tests.conftest import data_dir

BASE = "odd"


@pytest.fixture(scope="module")
def base():
    return data_dir(BASE)


@pytest.fixture(scope="module")
def tables(spark, base):
    knn = [tuple(r) for r in D.neighbours(spark, base, 10).collect()]
    pairs = [tuple(r) for r in D.valid_pairs(spark, base).collect()]
    genres = {r["band_id"]: r["genre"] for r in D.genres(spark, base, False).collect()}
    api = [r.asDict() for r in D.api_edges(spark, base).collect()]
    edges = [tuple(r) for r in D.page_edges(spark, base).collect()]
    return {"knn": knn, "pairs": pairs, "genres": genres, "api": api, "edges": edges}


def _lists(knn, k=10):
    out = defaultdict(list)
    for s, p, r, _ in sorted(knn, key=lambda t: (t[0], t[2])):
        if r <= k:
            out[s].append(p)
    return out


def _truth(pairs):
    t = defaultdict(set)
    for a, b, _ in pairs:
        t[a].add(b)
    return t


def test_recalls_and_mrr(spark, base, tables):
    lists, truth = _lists(tables["knn"]), _truth(tables["pairs"])
    queries = sorted(truth)
    capped = [len(set(lists.get(q, [])) & truth[q]) / min(len(truth[q]), 10) for q in queries]
    got = RT.recall_capped(spark, base).first()
    assert got["n_queries"] == len(queries) and math.isclose(got["recall"], sum(capped) / len(capped))
    rr = []
    for q in queries:
        ranks = [i + 1 for i, p in enumerate(lists.get(q, [])) if p in truth[q]]
        rr.append(1 / ranks[0] if ranks else 0.0)
    assert math.isclose(RT.mrr(spark, base).first()["mrr"], sum(rr) / len(rr))
    plain = [len(set(lists[q]) & truth[q]) / len(truth[q]) for q in queries if q in lists]
    got = RT.recall_plain(spark, base).first()
    assert got["n_sources"] == len(plain) and math.isclose(got["recall"], sum(plain) / len(plain))


def _base_genre(g):
    if g is None or g == "":
        return ""
    g = g.split(";")[0].strip()
    g = g.split("(")[0].strip()
    g = g.split("/")[0].strip()
    for p in ["Progressive ", "Symphonic ", "Melodic ", "Atmospheric ", "Technical ", "Brutal ", "Raw ", "Epic ",
              "Avant-garde ", "Experimental ", "Post-", "Neo-", "Old School "]:
        if g.startswith(p):
            g = g[len(p):]
            break
    return g.strip()


def _coarse(g, n):
    keys = ["Death", "Black", "Thrash", "Doom", "Power", "Heavy", "Progressive", "Folk", "Symphonic", "Gothic",
            "Groove", "Speed", "Metalcore", "Deathcore", "Grindcore", "Sludge", "Stoner", "Industrial", "Nu",
            "Alternative", "Djent", "Post", "Avant-garde", "Experimental", "Crust", "Punk"][:n]
    if g is None or not g.strip():
        return "Unknown"
    head = g.split("/")[0].split(",")[0].strip().lower()
    return next((k for k in keys if k.lower() in head), "Other")


def test_purities(spark, base, tables):
    lists, truth, genres = _lists(tables["knn"]), _truth(tables["pairs"]), tables["genres"]
    scores = []
    for q in sorted(truth):
        gq = _base_genre(genres.get(q))
        if gq == "":
            continue
        scores.append(sum(1 for p in lists.get(q, []) if _base_genre(genres.get(p)) == gq and p in genres) / 10)
    got = RT.purity_base(spark, base).first()
    assert got["n_queries"] == len(scores) and math.isclose(got["purity"], sum(scores) / len(scores))
    coarse = []
    for q, ps in lists.items():
        if q not in genres:
            continue
        cq = _coarse(genres[q], 20)
        if cq in ("Unknown", "Other") or not ps:
            continue
        coarse.append(sum(1 for p in ps if p in genres and _coarse(genres[p], 20) == cq) / len(ps))
    got = RT.purity_coarse(spark, base).first()
    assert got["n_bands"] == len(coarse) and math.isclose(got["purity"], sum(coarse) / len(coarse))


def test_heldout_top_k_and_agreement(spark, base, tables):
    by_band = defaultdict(list)
    for e in tables["api"]:
        if e["similar_band_id"] is not None:
            by_band[e["band_id"]].append((-(e["match_score"] if e["match_score"] is not None else -math.inf),
                                          e["similar_band_id"]))
    sets = {b: {t for _, t in sorted(rows)[:10]} for b, rows in by_band.items()}
    got = defaultdict(set)
    for r in LB.heldout_top_k(spark, base).collect():
        got[r["band_id"]].add(r["similar_band_id"])
    assert dict(got) == sets
    lists, truth = _lists(tables["knn"]), _truth(tables["pairs"])
    vals = [len(set(lists.get(q, [])) & sets[q]) / min(10, len(sets[q])) for q in sorted(truth) if sets.get(q)]
    a = RT.heldout_agreement(spark, base).first()
    assert a["n_queries"] == len(vals) and math.isclose(a["agreement"], sum(vals) / len(vals) if vals else 0.0)


def test_pair_and_edge_stats(spark, base, tables):
    pairs, edges = tables["pairs"], tables["edges"]
    deg = Counter(a for a, _, _ in pairs)
    scores = [s for _, _, s in pairs if s is not None]
    got = LB.pair_stats(spark, base).first()
    assert got["n_pairs"] == len(pairs) and got["n_sources"] == len(deg)
    assert got["n_bands"] == len({a for a, _, _ in pairs} | {b for _, b, _ in pairs})
    assert math.isclose(got["degree_median"], statistics.median(deg.values()))
    assert math.isclose(got["degree_std"], statistics.stdev(deg.values()))
    assert math.isclose(got["score_median"], statistics.median(scores))
    e = LB.edge_stats(spark, base).first()
    assert e["n_edges"] == len(edges) and e["n_sources"] == len({x[0] for x in edges})
    assert e["score_max"] == max(x[3] for x in edges)
    top = LB.most_recommended(spark, base).collect()
    counts = Counter((x[1], x[2]) for x in edges)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1] or ""))[:10]
    assert [(r["similar_band_id"], r["similar_band_name"], r["n"]) for r in top] == [(k[0], k[1], n) for k, n in want]


def _python_json_entries(body):
    """Entries of one response read with the json module, or None when the response yields nothing."""
    try:
        data = json.loads(body)
    except (TypeError, ValueError):
        return None
    if not isinstance(data, dict) or "error" in data:
        return None
    sim = data.get("similarartists", {})
    try:
        artists = sim.get("artist", [])
    except AttributeError:
        return None
    if not artists or isinstance(artists, str):
        return []
    if isinstance(artists, dict):
        return []
    out = []
    try:
        for pos, a in enumerate(artists):
            if not isinstance(a, dict):
                continue
            out.append((pos, a.get("name", "").strip(), round(float(a.get("match", 0.0)), 6), a.get("mbid", "").strip()))
    except (AttributeError, TypeError, ValueError):
        return None
    return [e for e in out if e[1]]


def test_json_edges_against_python(spark, base):
    rows = pq.read_table(f"{base}/similar_api.parquet").to_pylist()
    seen, want = set(), []
    for r in rows:
        key = (r["fetch_id"], r["band_id"], r["status"], r["body"])
        if key in seen:
            continue
        seen.add(key)
        if r["status"] != 200:
            continue
        entries = _python_json_entries(r["body"])
        for pos, name, match, mbid in entries or []:
            want.append((r["fetch_id"], r["band_id"], pos, name, match, mbid))
    got = [tuple(x) for x in LB.json_edges(spark, base).collect()]
    norm = lambda rows_: sorted((a, b, c, d, round(e, 6), f) for a, b, c, d, e, f in rows_)
    assert norm(got) == norm(want)


def test_split_and_readiness_counts(spark, base, tables):
    sp = LB.split_label_pairs(spark, base)
    assert sp.count() == len(tables["pairs"])
    rows = {r["split"]: r for r in LB.split_stats(spark, base).collect()}
    assert rows["total"]["n_pairs"] == len(tables["pairs"])
    assert rows["total"]["n_sources"] == len({a for a, _, _ in tables["pairs"]})
    ready = LB.training_readiness(spark, base).first()
    assert ready["n_raw"] == len(tables["pairs"])
    assert ready["n_train"] + ready["n_val"] + ready["n_test"] == len(tables["pairs"])
    assert ready["batch_size"] == min(256, ready["n_train"])
