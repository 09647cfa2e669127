"""Groups of near copies among texts, by built-in column functions and joins only.

A text's sketch is the least hashes of its three-word runs. How many of the least
hashes of two texts together lie in both sketches estimates how much of their text
they share. Texts with equal parts of a sketch are candidates, each compared with the
first text that holds the part, never all with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinship.llm.components import connected_components
from kinship.operators.sieve import likely
from kinship.sources.scratch import materialize

SKETCH = 64  # hashes in a sketch
PARTS, PART = 8, 4  # parts of a sketch, and hashes in each


def run_hashes(words: Column) -> Column:
    """Hashes of all three-word runs; fewer words are one run."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) >= 3, runs).otherwise(F.array(F.xxhash64(words)))


def sketch(runs: Column) -> Column:
    return F.transform(F.slice(F.sort_array(F.array_distinct(runs)), 1, SKETCH), lambda h: F.shiftright(h, 32).cast("int"))


def copy_groups(texts: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``(_id, copy_of)`` for ``texts(_id, sketch)``: the smallest id of each text's group of near copies.

    Texts are linked when they share about ``similarity`` of all their runs; groups are
    what links connect. Ids must be unique.
    """
    firsts = materialize(texts.groupBy("sketch").agg(F.min("_id").alias("first")), "sketches")
    part = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: F.struct(p.alias("p"), F.slice(F.filter("sketch", lambda h: F.pmod(h, F.lit(PARTS)) == p), 1, PART).alias("hashes")))
    held = firsts.select("first", F.explode(part).alias("x")).filter(F.size("x.hashes") > 0).select("first", F.xxhash64("x.p", "x.hashes").alias("key"))
    leaders = held.groupBy("key").agg(F.min("first").alias("leader"), F.max("first").alias("last")).filter("leader < last").drop("last")
    pairs = materialize(held.join(leaders, "key").filter("first <> leader").select("first", "leader").distinct(), "pairs")
    others = firsts.select(F.col("first").alias("leader"), F.col("sketch").alias("other"))
    pairs = pairs.join(likely(others, pairs, "leader"), "leader").join(likely(firsts, pairs, "first"), "first")
    least = F.slice(F.sort_array(F.array_union("sketch", "other")), 1, SKETCH)
    both = F.size(F.array_intersect(least, F.array_intersect("sketch", "other")))
    groups = connected_components(pairs.filter(both >= similarity * F.size(least)).select(F.col("first").alias("a"), F.col("leader").alias("b")))
    # From here on a hash stands for the sketch, which is many times as long.
    named = firsts.select("first", F.xxhash64("sketch").alias("mark")).join(groups, F.col("first") == F.col("id"), "left")
    return texts.select("_id", F.xxhash64("sketch").alias("mark")).join(named.select("mark", F.coalesce("component", "first").alias("copy_of")), "mark").select("_id", "copy_of")
