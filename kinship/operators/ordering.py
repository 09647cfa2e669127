"""Global positions and medians in a sort order, computed without one partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinship.sources.scratch import materialize


def global_positions(df: DataFrame, order: list, name: str = "pos") -> DataFrame:
    """``df`` with a 1-based position in ``order``, computed without one partition:
    a range-partitioned sort, per-partition row indexes, and offsets from the
    small table of partition sizes. The numbered sort is written once, so the
    positions stay stable however often later jobs read them."""
    sorted_df = df.orderBy(*order).select("*", F.spark_partition_id().alias("_p"),
                                          F.monotonically_increasing_id().alias("_m"))
    sorted_df = materialize(sorted_df, "positions")
    sizes = sorted_df.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"), F.min("_m").alias("_m0"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the window runs over a table of partition sizes only.
    offs = sizes.select("_p", "_m0", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    j = sorted_df.join(F.broadcast(offs), "_p")
    return j.select(*[c for c in df.columns], (F.col("_off") + F.col("_m") - F.col("_m0") + 1).alias(name))


def exact_medians(rows: DataFrame, value: str, groups: tuple[str, ...] = ()) -> DataFrame:
    """``(*groups, median)``: the exact median of the non-null values of each group, the mean of the two middle ones if their number is even.

    Equal values are counted, and the counts sorted over the whole cluster. Sums per partition then
    tell where in its group each value stands, so no task sees all values of a group. Without ``groups``
    there is always one row, null for no values.
    """
    counts = rows.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    counts = materialize(counts.orderBy(*groups, value).withColumn("_part", F.spark_partition_id()), "value-counts")
    group = Window.partitionBy(*groups)
    # One row per partition and group of it.
    parts = counts.groupBy("_part", *groups).agg(F.sum("_n").alias("_size"))
    parts = parts.select("_part", *groups, F.sum("_size").over(group).alias("_total"),
                         F.coalesce(F.sum("_size").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy("_part", *groups).orderBy(value))
    placed = counts.join(F.broadcast(parts), ["_part", *groups]).withColumn("_upto", upto)

    def at(place):
        return F.max(F.when((F.col("_upto") >= place) & (F.col("_upto") - F.col("_n") < place), F.col(value)))

    return placed.groupBy(*groups).agg(((at(F.floor((F.col("_total") + 1) / 2)) + at(F.floor(F.col("_total") / 2) + 1)) / 2).cast("double").alias("median"))
