"""Budgets, samples and shards: sums against plain Python, order and balance as properties."""

import random
import re
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from kinship.llm.mixing import cycling_weights, mix_sources, repeat_documents, sized_documents
from kinship.llm.sharding import shard_documents


def documents(spark, seed=1, n=3000):
    rng = random.Random(seed)
    rows = [(i, " ".join(["w"] * int(rng.paretovariate(1.2) * 5 % 900)), rng.choice(["a"] * 6 + ["b", "B", "é", None]), 1) for i in range(n)]
    rows += [(n, None, "a", 1), (n + 1, "", "only", 1), (n + 2, "x y z", None, 1)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_targets_and_taken_words(spark):
    rows, df = documents(spark)
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _, _ in rows}
    total = Counter()
    for i, _, s, _ in rows:
        total[s] += size[i]
    order = sorted((s for s in total if s is not None)) + [None]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    capped, budget = set(), 1.5 * sum(total.values())
    while True:
        rate = (budget - sum(2 * total[s] for s in capped)) / sum(w for s, w in weight.items() if s not in capped)
        above = {s for s, w in weight.items() if s not in capped and w * rate > 2 * total[s]}
        if not above:
            break
        capped |= above
    out = mix_sources(sized_documents(df), cycling_weights())
    got = out.collect()
    taken = Counter()
    for r in got:
        want = 2 * total[r["source"]] if r["source"] in capped else weight[r["source"]] * rate
        assert r["size"] == size[r["doc_id"]] and r["source_size"] == total[r["source"]] and abs(r["target"] - want) < 1e-6 * budget
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
    for r in got:
        assert abs(taken[r["source"]] - r["target"]) <= 900
    assert len(got) == len(rows)
    again = {r["doc_id"]: r["taken"] for r in mix_sources(sized_documents(df.repartition(7)), cycling_weights()).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in got}
    copies = {r["doc_id"]: r["count"] for r in repeat_documents(df).groupBy("doc_id").count().collect()}
    assert copies == {r["doc_id"]: r["taken"] // r["size"] for r in got if r["taken"]}


def test_better_documents_are_taken_more_often(spark):
    df = spark.range(8000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, "a").otherwise("b").alias("source"),
                                  F.lit(10).cast("long").alias("size"), F.when(F.col("id") % 8 < 4, 1.0).otherwise(0.2).alias("quality"))
    out = mix_sources(df, F.lit(1), share=0.5).filter("source = 'b'")  # a third of this source is taken
    good, poor = (out.filter(F.col("quality") == q).agg(F.avg("taken")).first()[0] for q in (1.0, 0.2))
    assert good > 2 * poor > 0


def test_mixing_an_empty_table(spark):
    assert mix_sources(sized_documents(documents(spark)[1].limit(0)), cycling_weights()).count() == 0


def test_shards_are_even_and_gapless(spark):
    rows, df = documents(spark)
    rows = [(i, f"{t} {i % 1500}" if t else t, s, k) for i, t, s, k in rows]  # pairs of equal texts
    df = spark.createDataFrame(rows, df.schema)
    got = shard_documents(df, shards=6).collect()
    text = {i: t or "" for i, t, _, _ in rows}
    size, slots, of = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        t = text[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(t) + 1, zlib.crc32(t))
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        of[t].add(r["shard"])
    assert sorted(size) == list(range(6)) and max(size.values()) - min(size.values()) <= 2 * max(r["size"] for r in got)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and all(len(x) == 1 for x in of.values())
    assert len(got) == len(rows)


def test_shards_of_odd_tables(spark):
    df = documents(spark)[1]
    assert shard_documents(df.limit(0), shards=8).count() == 0
    same = spark.createDataFrame([(1, "x")] * 5, "doc_id long, text string")
    assert sorted(r["slot"] for r in shard_documents(same, shards=8).collect()) == list(range(5))
    assert shard_documents(df, target_bytes=30_000).select("shard").distinct().count() > 2


def test_a_thousand_shards(spark):
    df = spark.range(20000).select(F.col("id").alias("doc_id"), F.concat(F.lit("made-up text "), F.col("id"), F.repeat(F.lit("x"), (F.col("id") % 40).cast("int"))).alias("text"))
    got = shard_documents(df, shards=1000).groupBy("shard").agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.max("slot").alias("last")).collect()
    assert sorted(r["shard"] for r in got) == list(range(1000)) and all(r["last"] == r["n"] - 1 for r in got)
    mean = sum(r["size"] for r in got) / 1000
    assert all(abs(r["size"] - mean) < 200 for r in got)  # documents have up to 60 bytes, and ten levels each add part of one
