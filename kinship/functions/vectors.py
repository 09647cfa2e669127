"""Array-column vector arithmetic with higher-order SQL functions (no Python)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinship.functions.text import col_of


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two equally long numeric arrays, in double precision."""
    prods = F.zip_with(col_of(a), col_of(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0), lambda acc, x: acc + x)


def l2_norm(a: Column | str) -> Column:
    """Euclidean length of an array."""
    a = col_of(a)
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def scale_by(a: Column | str, factor: Column) -> Column:
    return F.transform(col_of(a), lambda x: x * factor)


def l2_normalize(a: Column | str, floor: float = 0.0) -> Column:
    """Unit-length copy of the vector; an all-zero vector stays zero.

    With ``floor`` > 0 the divisor is ``max(norm, floor)``, the convention of a
    network's normalisation layer.
    """
    a = col_of(a)
    norm = F.greatest(l2_norm(a), F.lit(floor)) if floor > 0 else l2_norm(a)
    # Inside the outer function the length is a value; named in the inner one, it would be computed again for every element.
    return F.transform(F.array(norm), lambda n: F.when(n > 0, F.transform(a, lambda x: x / n)).otherwise(
        F.transform(a, lambda x: x.cast("double"))))[0]


def cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine of two vectors; 0 when either has zero length."""
    na, nb = l2_norm(a), l2_norm(b)
    return F.when((na > 0) & (nb > 0), dot(a, b) / (na * nb)).otherwise(F.lit(0.0))
