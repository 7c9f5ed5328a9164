"""One row per key, the last one written: the rule of a keyed store.

A keyed table replaces a row when the same key is written again.  Reading a
log of writes back as that table means keeping, per key, the whole row with
the greatest write order.  This is a grouped aggregation rather than a
ranking window, so rows of one key are reduced inside each task before the
shuffle: even a key repeated across a third of the input costs one row per
task in the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.operators.bars import ordering_key


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] | str
) -> DataFrame:
    """Per ``keys``, the whole row with the greatest ``order`` (nulls, NaN and
    all).  Rows tied on ``order`` must be copies of each other for the result
    to be determined."""
    if isinstance(order, str):
        order = (order,)
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    winner = F.max_by(F.struct(*rest), ordering_key(order)).alias("_row")
    return df.groupBy(*keys).agg(winner).select(*keys, "_row.*").select(*df.columns)


def current_rows(df: DataFrame, keys: Sequence[str], written: str = "written_at") -> DataFrame:
    """The current state of a table written as a log: the latest row per key,
    without the write-time column."""
    return latest_by_key(df, keys, written).drop(written)
