"""Looking values up in a table when one key may belong to a great share of the rows.

In a plain join all rows of one key meet in one task. Here they are first cut into
slices of ids; the table's row goes to every slice once, and the slices spread over
the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BITS = 14  # ids of a slice differ in these low bits only


def look_up(rows: DataFrame, table: DataFrame, key: str, spread_by: str) -> DataFrame:
    """``rows`` with the columns of ``table`` for their ``key``, null where it has none.

    ``table`` holds each key once. ``spread_by`` is an integer column of ``rows`` that few rows share.
    """
    rows = rows.withColumn("_slice", F.coalesce(F.shiftright(F.col(spread_by).cast("long"), SLICE_BITS), F.lit(0)))
    found = rows.select(key, "_slice").distinct().join(table, key)
    return rows.join(found, [key, "_slice"], "left").drop("_slice")
