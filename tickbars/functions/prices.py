"""Which prices count in a bar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_price(price: Column | str = "price") -> Column:
    """True for a price that is neither null, NaN nor infinite.

    NaN compares greater than every number in Spark, so a NaN left in the
    input would win every ``max``; infinities would do the same.
    """
    c = F.col(price) if isinstance(price, str) else price
    inf = float("inf")
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(inf)) & (c != F.lit(-inf))
