"""Picking rows by key without shuffling all the others.

The wanted keys set bits in a bitmap of fixed size, which every task gets whole. A
row whose bit is unset is certainly not wanted; only the few that pass meet
the exact list in a join. However many keys are wanted, the bitmap stays below
``BITS / 8`` bytes: with too many it merely sorts out fewer rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

BITS = 1 << 23


def _place(df: DataFrame, c: str) -> Column:
    """The bit of a key. Integers of any width share theirs."""
    value = F.col(c).cast("long") if isinstance(df.schema[c].dataType, IntegralType) else F.col(c)
    return F.pmod(F.xxhash64(value), F.lit(BITS))


def _sifted(rows: DataFrame, wanted: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """``rows`` with the bitmap's word for each, and the test whether its bit is set."""
    place = wanted.select(_place(wanted, key).alias("p")).distinct()
    bitmap = place.groupBy(F.shiftright("p", 6).alias("_word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(p & 63 as int))")).alias("_bits"))
    marked = rows.withColumn("_place", _place(rows, key)).withColumn("_word", F.shiftright("_place", 6))
    held = F.col("_bits").bitwiseAND(F.expr("shiftleft(1L, cast(_place & 63 as int))")) != 0
    return marked.join(F.broadcast(bitmap), "_word", "left"), F.coalesce(held, F.lit(False))


def likely(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """All of ``rows`` whose ``key`` is in ``wanted``, and few others."""
    sifted, held = _sifted(rows, wanted, key)
    return sifted.filter(held).select(rows.columns)


def without(rows: DataFrame, unwanted: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is not in ``unwanted``; a null key is in no list."""
    sifted, held = _sifted(rows, unwanted, key)
    return sifted.filter(~held).select(rows.columns).union(sifted.filter(held).select(rows.columns).join(unwanted.select(key), key, "left_anti").select(rows.columns))
