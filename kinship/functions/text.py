"""Column expressions for cleaning text: white space, numeric ids, url ids.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex with Unicode classes: \s then matches tabs, no-break and ideographic spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def has_visible_char(c: Column | str) -> Column:
    """True when the text holds at least one character that is not white space."""
    c = col_of(c)
    return c.isNotNull() & c.rlike(r"(?U)\S")


def name_key(c: Column | str) -> Column:
    """Lookup key of a name: stripped of edge white space, then lower-cased."""
    return F.lower(strip_space(c))


def spaced_name_key(c: Column | str) -> Column:
    """``name_key`` with each run of white space inside as one space; null for a name without visible characters."""
    key = F.lower(F.btrim(F.regexp_replace(col_of(c), r"(?U)\s+", " ")))
    return F.when(key != "", key)


def parse_id(c: Column | str) -> Column:
    """Parse a dirty id text as a long.

    Integers parse directly; a finite decimal (optionally with exponent) is
    truncated toward zero. Anything else, including NaN, infinity and values
    out of the long range, gives null.
    """
    s = strip_space(c)
    as_int = s.try_cast("bigint")
    as_double = s.try_cast("double")
    finite = as_double.isNotNull() & ~F.isnan(as_double) & (F.abs(as_double) < F.lit(9.2e18))
    truncated = F.when(finite, F.when(as_double < 0, F.ceil(as_double)).otherwise(F.floor(as_double)))
    return F.when(s.rlike(_INTEGER), as_int).when(s.rlike(_DECIMAL), truncated)


def nan_to_null(c: Column | str) -> Column:
    """Turn a floating NaN into null so that it is skipped like a missing value."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def extract_id(c: Column | str, pattern: str) -> Column:
    """First match of ``pattern``'s group 1 as a long, or null when it does not match."""
    c = col_of(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1).try_cast("bigint"))
