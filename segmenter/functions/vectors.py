"""Vector arithmetic as native Spark column expressions.

Vectors are ``ARRAY<DOUBLE>`` columns. Every function returns a Column and
runs inside the JVM, so it composes with any projection or filter and never
starts a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vec_add(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Element-wise sum, truncated to the shorter vector.

    A NULL vector gives NULL and a NULL element gives a NULL element; NaN and
    infinities follow IEEE arithmetic.
    """
    a, b = _col(a), _col(b)
    summed = F.zip_with(a, b, lambda x, y: x + y)
    return F.slice(summed, 1, F.least(F.size(a), F.size(b)))


def vec_divide(a: ColumnOrName, divisor: ColumnOrName | int) -> Column:
    """Divides every element by an integer; a zero divisor gives NULL."""
    a = _col(a)
    n = F.lit(divisor) if isinstance(divisor, int) else _col(divisor)
    return F.when(n != 0, F.transform(a, lambda x: x / n.cast("double")))


def vec_dot(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Inner product; NULL when the lengths differ or any element is NULL."""
    a, b = _col(a), _col(b)
    products = F.zip_with(a, b, lambda x, y: x * y)
    total = F.aggregate(products, F.lit(0.0).cast("double"), lambda s, x: s + x)
    return F.when(F.size(a) == F.size(b), total)


def vec_norm(a: ColumnOrName) -> Column:
    """Euclidean length; empty gives 0 and a NULL element gives NULL."""
    a = _col(a)
    return F.sqrt(F.aggregate(a, F.lit(0.0).cast("double"), lambda s, x: s + x * x))


def is_usable(v: ColumnOrName, null_elements: bool = True) -> Column:
    """True for a non-empty vector whose elements are all non-NULL and finite
    and not all zero. Such vectors have a defined cosine distance.

    Finiteness and the zero test use ``array_max`` / ``array_min`` (NaN sorts
    above every number), which run in generated code. Pass
    ``null_elements=False`` for vectors that cannot hold NULL elements (such
    as parsed text) to skip the per-element NULL check.
    """
    v = _col(v)
    hi, lo = F.array_max(v), F.array_min(v)
    finite = ~F.isnan(hi) & (hi < F.lit(float("inf"))) & (lo > F.lit(float("-inf")))
    nonzero = (hi != 0) | (lo != 0)
    test = v.isNotNull() & (F.size(v) > 0) & finite & nonzero
    if null_elements:
        test = test & F.forall(v, lambda x: x.isNotNull())
    return F.coalesce(test, F.lit(False))


def cosine_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """1 - cos(a, b), in [0, 2] and not clamped.

    NULL unless both vectors are usable and of equal length.
    """
    a, b = _col(a), _col(b)
    defined = is_usable(a) & is_usable(b) & (F.size(a) == F.size(b))
    return F.when(defined, F.lit(1.0) - vec_dot(a, b) / (vec_norm(a) * vec_norm(b)))


def zero_to_positive(v: ColumnOrName) -> Column:
    """Rewrites -0.0 elements as 0.0 so equal vectors compare and print alike."""
    return F.transform(_col(v), lambda x: F.when(x == 0, F.lit(0.0)).otherwise(x))
