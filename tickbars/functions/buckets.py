"""Bucket functions: the start of the time bucket a timestamp falls in.

Buckets are half-open, ``[start, start + width)``, and are cut in UTC.  A grain
is one of ``"second"``, ``"minute"``, ``"hour"``, ``"day"``, an interval such
as ``"15 minutes"`` (aligned to the Unix epoch, hence to UTC midnight for any
width dividing a day), or any callable from a timestamp column to a
timestamp column.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Grain = str | Callable[[Column], Column]

NAMED_GRAINS = ("second", "minute", "hour", "day")

_UNIT_MICROS = {
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def parse_width(text: str) -> int:
    """Width of an interval such as ``"15 minutes"`` in microseconds."""
    match = re.fullmatch(r"\s*(\d+)\s+([a-z]+?)s?\s*", text.lower())
    if not match or match.group(2) not in _UNIT_MICROS:
        raise ValueError(f"not an interval: {text!r}")
    width = int(match.group(1)) * _UNIT_MICROS[match.group(2)]
    if width <= 0:
        raise ValueError(f"interval must be positive: {text!r}")
    return width


def bucket_start(ts: Column | str, grain: Grain) -> Column:
    """Start of the bucket of ``ts`` at ``grain``, as a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    if callable(grain):
        return grain(c)
    name = grain.lower()
    if name in NAMED_GRAINS:
        return F.date_trunc(name, c)
    width = F.lit(parse_width(grain))
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def grain_name(grain: Grain) -> str:
    """A printable name for a grain, used as the ``grain`` column value."""
    return grain if isinstance(grain, str) else getattr(grain, "__name__", "custom")
