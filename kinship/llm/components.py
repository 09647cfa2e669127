"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.sources.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; the component is its smallest id.

    Each round every node joins its first neighbour in some order, links are
    redrawn between the merged nodes, and links inside a node vanish. Orders
    alternate between ids (a star collapses at once) and hashes (a long chain
    shrinks by a constant factor). Only grouped minimums and joins are used, so
    a component of any size is never gathered in one place, and every round is
    written to the shared scratch folder. Null ids and self-links are ignored.
    """
    links = materialize(links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    names = materialize(links.select("a").union(links.select("b")).distinct().select(F.col("a").alias("id"), F.col("a").alias("node")), "nodes")
    turn = 0
    while not links.isEmpty():
        def rank(c: str, turn: int = turn):
            order = F.xxhash64(c, F.lit(turn)) if turn % 2 else F.lit(0).cast("long")
            return F.struct(order.alias("order"), F.col(c).alias("node"))

        both = links.union(links.select("b", "a"))
        first = both.groupBy("a").agg(F.min(rank("b")).alias("other"))
        moves = materialize(first.filter(F.col("other") < rank("a")).select(F.col("a").alias("node"), F.col("other").getField("node").alias("to")), "moves")
        names = materialize(names.join(moves, "node", "left").select("id", F.coalesce("to", "node").alias("node")), "nodes")
        at = {c: moves.select(F.col("node").alias(c), F.col("to").alias(f"to_{c}")) for c in "ab"}
        moved = links.join(at["a"], "a", "left").join(at["b"], "b", "left").select(F.coalesce("to_a", "a").alias("a"), F.coalesce("to_b", "b").alias("b"))
        links = materialize(moved.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
        turn += 1
    smallest = names.groupBy("node").agg(F.min("id").alias("component"))
    return names.join(smallest, "node").select("id", "component")
