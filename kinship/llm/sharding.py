"""Sharding by a k-d tree over document metadata.

The tree starts with all documents and splits each node at the weighted median
of its widest dimension, where weights are bytes, until leaves have the target
size. Neighbouring documents in the metadata then share a shard, and shards have
nearly equal sizes.

Medians are found by histograms: Spark sums the bytes of a few hundred ranges
per node, the range that holds the median is divided again, and one row per node
reaches the driver. Documents with equal texts always share a shard: they are
weighed and placed as one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinship.operators.ordering import global_positions
from kinship.sources.scratch import materialize

BINS = 512
PRECISION = 1e-4  # the share of a node's bytes by which a split may miss its goal


def _split_points(rows: DataFrame, dimensions: list[str], goals: dict[int, tuple[int, float, float, float]]) -> dict[int, tuple[float, bool]]:
    """For each node ``{node: (dimension, low, high, goal)}`` the value that leaves about ``goal`` bytes below it, and whether it is one of those itself."""
    spark, done, open_nodes, below = rows.sparkSession, {}, dict(goals), dict.fromkeys(goals, 0.0)
    while open_nodes:
        # One row per node that is still searched.
        nodes = spark.createDataFrame([(n, d, low, high, below[n], goal) for n, (d, low, high, goal) in open_nodes.items()],
                                      "node int, d int, low double, high double, below double, goal double")
        placed = rows.join(F.broadcast(nodes), "node").withColumn("v", F.get(F.array(*dimensions), F.col("d"))).filter("v >= low and v <= high")
        placed = placed.withColumn("bin", F.least(F.lit(BINS - 1), F.floor((F.col("v") - F.col("low")) / (F.col("high") - F.col("low")) * BINS)))
        bins = placed.groupBy("node", "bin").agg(F.sum("weight").alias("w"), F.min("v").alias("first"), F.max("v").alias("last"), F.first("below").alias("below"), F.first("goal").alias("goal"))
        upto = F.col("below") + F.sum("w").over(Window.partitionBy("node").orderBy("bin"))
        crossing = (bins.withColumn("upto", upto).filter(F.col("upto") >= F.col("goal") - 1e-6).groupBy("node")
                    .agg(F.min(F.struct("bin", "w", "first", "last", "upto")).alias("x")).collect())
        for node, x in ((r["node"], r["x"]) for r in crossing):
            d, _, _, goal = open_nodes[node]
            if x["first"] == x["last"] or x["w"] <= PRECISION * goal:
                # The crossing value itself goes to the side that leaves the sizes closer to the goal.
                done[node] = (x["last"], x["upto"] - goal <= goal - (x["upto"] - x["w"]))
                del open_nodes[node]
            else:
                open_nodes[node] = (d, x["first"], x["last"], goal)
                below[node] = float(x["upto"] - x["w"])
    return done


def kd_shards(groups: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """``groups`` with a ``shard`` from 0 to ``shards`` - 1.

    ``groups`` has a ``weight`` and double columns ``dimensions``; the last one
    only decides where all others are constant. Values are never null. Rows that
    agree in every dimension share a shard. The driver holds one row per shard. Every level of
    the tree is written out, so a level costs the same however deep it lies.
    """
    rows = groups.withColumn("node", F.lit(0))
    spans = {0: shards}
    wide = None
    while any(k > 1 for k in spans.values()):
        ranges = {r["node"]: r for r in rows.groupBy("node").agg(F.sum("weight").alias("weight"), *[f(d).alias(f"{d}_{n}") for d in dimensions for n, f in (("low", F.min), ("high", F.max))]).collect()}
        wide = wide or {d: max((r[f"{d}_high"] - r[f"{d}_low"] for r in ranges.values()), default=0) or 1 for d in dimensions}
        goals = {}
        for node, k in spans.items():
            if k > 1 and node in ranges:
                r = ranges[node]
                widths = [((r[f"{d}_high"] - r[f"{d}_low"]) / wide[d], i) for i, d in enumerate(dimensions)]
                width, i = max(widths[:-1], key=lambda x: x[0]) if any(w for w, _ in widths[:-1]) else widths[-1]
                if width:
                    d = dimensions[i]
                    goals[node] = (i, float(r[f"{d}_low"]), float(r[f"{d}_high"]), (k // 2) / k * float(r["weight"]))
        if not goals:
            break
        points = _split_points(rows, dimensions, goals)
        moves = rows.sparkSession.createDataFrame([(n, goals[n][0], value, included, spans[n] // 2) for n, (value, included) in points.items()],
                                                  "node int, d int, value double, included boolean, step int")
        at = F.get(F.array(*dimensions), F.col("d"))
        right = F.when(F.col("included"), at > F.col("value")).otherwise(at >= F.col("value"))
        moved = F.col("node") + F.when(right, F.col("step")).otherwise(0)
        rows = materialize(rows.join(F.broadcast(moves), "node", "left").select(*groups.columns, moved.cast("int").alias("node")), "tree-level")
        spans = {n: k for node, span in spans.items() for n, k in (((node, span // 2), (node + span // 2, span - span // 2)) if node in points else ((node, 1),))}
    return rows.withColumnRenamed("node", "shard")


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(id, size, text_crc32, shard, slot)`` for every document.

    Size is the text's UTF-8 bytes plus 1. The number of shards is ``shards``, or
    what leaves of ``target_bytes`` need. The tree's dimensions are the document
    id and the text's length; equal texts share the place of their smallest id.
    Slots count from 0 in each shard, by id. Shards are uneven only where one
    group of equal texts is larger than a shard. A null text has size 1, a null
    id counts as 0, and an empty table gives no rows. Only the id and text
    columns are read, so other columns may have any name.
    """
    text = F.col(text_col)
    data = docs.select(F.col(id_col).cast("long").alias("_id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("copy"))
    data = materialize(data, "sizes")
    if shards is None:
        shards = max(1, -(-int(data.agg(F.sum("size")).first()[0] or 0) // target_bytes))
    groups = data.groupBy("copy", "size").agg(F.sum("size").alias("weight"), F.coalesce(F.min("_id"), F.lit(0)).cast("double").alias("first"))
    # Many texts are equally long. A trace of their hash lets a split run between them.
    groups = groups.withColumn("tie", F.col("copy").cast("double")).withColumn("length", F.log("size") + F.col("tie") * F.lit(1e-28))
    groups = materialize(groups, "groups")
    placed = data.join(kd_shards(groups, ["first", "length", "tie"], shards).select("copy", "size", "shard"), ["copy", "size"])
    # Positions over all shards, less where the shard begins.
    ranked = global_positions(placed.drop("copy"), [F.col("shard"), F.col("_id"), F.col("text_crc32")], "pos")
    starts = ranked.groupBy("shard").agg(F.min("pos").alias("start"))
    return ranked.join(starts, "shard").select(F.col("_id").alias(id_col), "size", "text_crc32", "shard", (F.col("pos") - F.col("start")).cast("long").alias("slot"))


def deal_documents(spark, base: str) -> DataFrame:
    """The shard, out of eight of equal bytes, and the place in it for every document of ``documents``."""
    out = shard_documents(spark.read.parquet(f"{base}/documents.parquet"), shards=8)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
