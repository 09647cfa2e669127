"""Mixing sources to target weights with quality-weighted sampling.

Each source gets a word budget from its weight. A budget above the source's own
size takes the source whole, as many times as it fits: complete epochs come
first. The rest of the budget is an Efraimidis-Spirakis sample: every document
draws an exponential key divided by its quality weight, documents are sorted by
key within their source, and the first ones are taken until the budget is used.

The sort is a range-partitioned one, and positions in the budget come from sums
per partition, so a source that holds a third of all documents is spread over
many tasks. Keys are hashes of the document id and a seed: reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinship.llm.lines import text_lines, word_count
from kinship.operators.ordering import global_positions
from kinship.sources.scratch import materialize


def share_budget(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """``sources(source_size, weight, ...)`` with a ``target`` for each.

    The budget is ``share`` times all sizes, dealt by weight. A target stops at
    ``max_epochs`` times its source's size; the excess is dealt anew by weight
    among the others until none is above. One row of sums reaches the driver in
    each of these steps.
    """
    limit = F.col("source_size") * max_epochs
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    rate, full = 0.0, -1
    while True:
        capped = F.col("weight") * F.lit(rate) >= limit
        spent, open_weight, n = sources.agg(F.sum(F.when(capped, limit)), F.sum(F.when(~capped, F.col("weight"))), F.count(F.when(capped, 1))).first()
        if n == full or not open_weight:
            return sources.withColumn("target", F.when(capped, limit).otherwise(F.col("weight") * F.lit(rate)).cast("double"))
        rate, full = (share * total - float(spent or 0)) / float(open_weight), n


def mix_sources(docs: DataFrame, weights: Column, share: float = 1.5, max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """How many words of each document a mixture takes: ``docs`` with ``source_size``, ``target`` and ``taken``.

    ``docs`` has ``doc_id``, ``source``, ``size`` (words) and ``quality`` (a weight
    above 0; others count as the least weight, 1e-6). ``weights`` gives a source's
    weight from its ``place``, counted from 1 in code-point order with the null
    source last. ``taken`` is the size times the number of epochs the document is
    in. The last document taken may pass the budget by less than half its size.
    Empty documents take nothing; a repeated row is a document of its own.
    """
    key = F.coalesce(F.concat(F.lit("s"), "source"), F.lit("t"))  # null comes last and equals itself
    docs = materialize(docs.withColumn("_source", key), "sizes")
    sources = docs.groupBy("_source").agg(F.sum("size").alias("source_size"))
    sources = global_positions(sources, [F.col("_source")], "place").withColumn("weight", weights.cast("double"))
    sources = materialize(share_budget(sources, share, max_epochs).drop("place", "weight"), "targets")

    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 1) / F.lit(2.0 ** 53 + 1)
    weight = F.greatest(F.coalesce(F.nanvl("quality", F.lit(0.0)), F.lit(0.0)), F.lit(1e-6))
    ranked = docs.withColumn("_key", -F.log(uniform) / weight)
    ranked = materialize(ranked.orderBy("_source", "_key", "doc_id").withColumn("_part", F.spark_partition_id()), "ranked")
    sums = ranked.groupBy("_source", "_part").agg(F.sum("size").alias("_sum"))
    before = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_source", "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")).join(sources, "_source")
    inside = Window.partitionBy("_source", "_part").orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranked.withColumn("_sum", F.sum("size").over(inside)).join(sums, ["_source", "_part"])
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.col("target") - epochs * F.col("source_size")
    # A document counts as inside the budget when the larger part of it is.
    chosen = F.col("_before") + F.col("_sum") - F.col("size") / 2 < rest
    return placed.withColumn("taken", (F.col("size") * (epochs + chosen.cast("int"))).cast("long")).drop("_source", "_key", "_part", "_sum", "_before")


def sized_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size, quality)``: words of the text, and the share of its lines that are distinct."""
    lines = docs.select(F.col("doc_id"), "source", word_count(F.col("text")).alias("size"), text_lines(F.col("text")).alias("lines"))
    return lines.select("doc_id", "source", "size", (F.size(F.array_distinct("lines")) / F.size("lines")).alias("quality"))


def cycling_weights() -> Column:
    """Weights 5, 2, 1 in turn by the source's place."""
    return F.get(F.array(F.lit(5), F.lit(2), F.lit(1)), ((F.col("place") - 1) % 3).cast("int"))


def mix_documents(spark, base: str) -> DataFrame:
    """Words taken from each document of ``documents`` by a mixture of one and a half times its size."""
    out = mix_sources(sized_documents(spark.read.parquet(f"{base}/documents.parquet")), cycling_weights())
    return out.select("doc_id", "size", "source_size", "target", "taken")


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mixture's documents themselves, each as often as the mixture takes it."""
    times = F.when(F.col("taken") > 0, F.col("taken") / F.col("size")).otherwise(0).cast("int")
    taken = mix_sources(sized_documents(docs), cycling_weights()).select("doc_id", F.struct("source", times.alias("times")).alias("x"))
    taken = taken.groupBy("doc_id").agg(F.sort_array(F.collect_list("x")).alias("_taken")).filter(F.exists("_taken", lambda x: x["times"] > 0))
    # Repeated rows are documents of their own, so each takes its own place in the list.
    nth = F.row_number().over(Window.partitionBy("doc_id").orderBy("source"))
    placed = docs.join(taken, "doc_id").withColumn("_times", F.get("_taken", nth - 1)["times"])
    return placed.filter("_times > 0").withColumn("_time", F.explode(F.sequence(F.lit(1), "_times"))).select(docs.columns)
