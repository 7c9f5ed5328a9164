"""Column expressions shared by the operators: buckets, price checks, the
trading session, and the text forms of a tick."""

from tickbars.functions.buckets import bucket_start, parse_width
from tickbars.functions.prices import is_finite_price

__all__ = ["bucket_start", "is_finite_price", "parse_width"]
