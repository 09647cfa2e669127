"""The sieve against plain joins."""

from pyspark.sql import functions as F

from kinship.operators import sieve


def test_sieve_equals_joins(spark, monkeypatch):
    monkeypatch.setattr(sieve, "BITS", 1 << 9)  # small enough for false hits
    docs = spark.range(3000).select((F.col("id") * 7 - 50).alias("doc_id"), F.lit("t").alias("_word")).union(spark.createDataFrame([(None, "n"), (6, "again")], "doc_id long, _word string"))
    some = spark.range(0, 900, 3).select(F.col("id").alias("doc_id"))
    wanted = {r[0] for r in some.collect()}
    rows = [tuple(r) for r in docs.collect()]
    docs = docs.withColumnRenamed("_word", "text")
    found = sieve.likely(docs, some, "doc_id")
    assert sorted(map(tuple, found.join(some, "doc_id").collect())) == sorted(r for r in rows if r[0] in wanted)
    assert found.count() < len(rows)
    assert sorted(map(tuple, sieve.without(docs, some, "doc_id").collect()), key=str) == sorted((r for r in rows if r[0] not in wanted), key=str)
    assert sieve.without(docs, some.limit(0), "doc_id").count() == len(rows)


def test_text_keys_and_widths(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "name string, n int")
    assert [r["name"] for r in sieve.likely(rows, rows.filter("n = 2"), "name").collect()] == ["b"]
    assert [r["n"] for r in sieve.likely(rows, spark.range(3, 4).withColumnRenamed("id", "n"), "n").collect()] == [3]
