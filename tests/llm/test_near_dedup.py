"""Near-duplicate groups against all pairs compared directly."""

import random
from collections import Counter

import pytest

from kinship.llm import near_dedup
from kinship.llm.components import connected_components
from kinship.llm.near_dedup import near_duplicates


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = row[:]
        for j, y in enumerate(b):
            row[j + 1] = last[j] + 1 if x == y else max(last[j + 1], row[j])
    return row[-1]


def grouped(links, ids):
    root = {i: i for i in ids}
    for a, b in links:
        old, new = max(root[a], root[b]), min(root[a], root[b])
        root = {k: new if v == old else v for k, v in root.items()}
    return root


def similar(a, b):
    if a == b:
        return bool(a)
    a, b = ([tuple(x[i:i + 5]) for i in range(len(x) - 4)] for x in (a, b))
    n = sum((Counter(a) & Counter(b)).values())
    if not n or n < 0.8 * (len(a) + len(b) - n):
        return False
    n = longest_common(a, b)
    return n >= 0.8 * (len(a) + len(b) - n)


@pytest.mark.parametrize("tile", [near_dedup.TILE, 4])
def test_matches_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(near_dedup, "TILE", tile)
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for base in range(12):
        text = rng.choices(vocabulary, k=rng.choice([7, 20, 60, 200]))
        for _ in range(rng.choice([1, 4, 30])):
            copy = list(text)
            for _ in range(rng.choice([0, 0, 1, 2])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
    half = rng.choices(vocabulary, k=120)
    rows += [(900, " ".join(half)), (901, " ".join(half[60:] + half[:60]))]  # the same words in another order
    rows += [(902, None), (903, ""), (904, " "), (905, "two words"), (906, "two\nwords"), (907, rows[3][1])]
    ids = [i for i, _ in rows]
    words = {i: (t or "").split() for i, t in rows}
    links = [(a, b) for a in ids for b in ids if a < b and similar(words[a], words[b])]
    df = spark.createDataFrame([(t, i, 5) for i, t in rows + [rows[3], (None, "x")]], "text string, doc_id long, cluster int")
    got = near_duplicates(df).collect()
    assert {r["doc_id"]: r["group_id"] for r in got} == grouped(links, ids)
    assert len(got) == len(rows) + 1 and all(r["kept"] == (r["doc_id"] == r["group_id"]) for r in got)


def test_large_cluster_is_split(spark):
    rng = random.Random(2)
    text = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(700):
        copy = list(text)
        copy[rng.randrange(150)] = f"x{i}"
        rows.append((i, " ".join(copy)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).groupBy("group_id").count().collect()
    assert [tuple(r) for r in got] == [(0, 700)]


def test_chained_texts_cost_their_number(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE", 8)
    rng = random.Random(6)
    chain = [(i, k) for i in range(1000) for k in (i, i + 1)]  # neighbours share a sketch
    crowd = [(i, 5000 + k) for i in range(1000, 1100) for k in range(40) if rng.random() < 0.8]  # all share most sketches
    members = spark.range(1100).selectExpr("id as _id", "if(id < 1000, 0L, 1000L) as cluster", "id as now")
    tiles = near_dedup._tiles_apart(spark.createDataFrame(chain + crowd, "_id long, key long"), members).collect()
    assert sum(r["_id"] < 1000 for r in tiles) <= 2 * 1000
    assert sum(r["_id"] >= 1000 for r in tiles) == 100 * 12  # 13 parts, each text beside the 12 others
    met = {}
    for r in tiles:
        met.setdefault((r["t0"], r["t1"], r["t2"]), set()).add(r["_id"])
    together = {(a, b) for ids in met.values() for a in ids for b in ids if a < b}
    assert {(i, i + 1) for i in range(999)} <= together
    assert {(a, b) for a in range(1000, 1100) for b in range(a + 1, 1100)} <= together


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 4)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)}
