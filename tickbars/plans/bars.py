"""Bar jobs over a tick history.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  The tick table is ``<root>/ticks.parquet``; its columns are
``seq`` (arrival order, the tiebreak), ``symbol``, ``tx_time``, ``price``,
``volume`` and ``matched_by``.  Prices that are null, NaN or infinite never
count in a bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars import schemas
from tickbars.operators.bars import (
    ohlc,
    ohlc_all_grains,
    rollup_bars,
    ticks_as_bars,
    with_bucket,
)
from tickbars.operators.keys import latest_by_key
from tickbars.operators.ordering import order_ticks
from tickbars.operators.session import in_session
from tickbars.session import ensure_utc
from tickbars.sources.tables import read_ticks, table_path


def ticks(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_ticks(spark, table_path(root, "ticks"))


def minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Minute bars: open and close at the least and greatest (tx_time, seq)."""
    return ohlc(ticks(spark, root), "minute")


def hour_bars(spark: SparkSession, root: str) -> DataFrame:
    """Hour bars; off-session ticks form their own hours like any other."""
    return ohlc(ticks(spark, root), "hour")


def day_bars(spark: SparkSession, root: str) -> DataFrame:
    """Day bars keyed by UTC midnight, weekend days included."""
    return ohlc(ticks(spark, root), "day")


def fifteen_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars under a user-given bucket: 15 minutes aligned to UTC midnight."""
    return ohlc(ticks(spark, root), "15 minutes")


def mergeable_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Minute bars with the first and last counted tick time."""
    return ohlc(ticks(spark, root), "minute", with_times=True)


def all_grain_bars(spark: SparkSession, root: str) -> DataFrame:
    """Minute, hour and day mergeable bars from one aggregation of the ticks."""
    return ohlc_all_grains(ticks(spark, root))


def minute_to_hour_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hour bars rolled up from mergeable minute bars, not from the ticks."""
    return rollup_bars(mergeable_minute_bars(spark, root), "hour")


def hour_bars_after_key_collapse(spark: SparkSession, root: str) -> DataFrame:
    """Hour bars as a keyed tick store gives them: per (symbol, tx_time) only
    the last written row remains, and only if its price counts."""
    # Only the price of the winning row is needed, so the wide columns are
    # never read.
    narrow = ticks(spark, root).select("seq", "symbol", "tx_time", "price")
    collapsed = latest_by_key(narrow, schemas.TICK_KEY, "seq")
    # After the collapse tick times are unique per symbol, so the hash-based
    # single-key ordering is exact.
    return ohlc(collapsed, "hour", order=("tx_time",))


def session_day_bars(spark: SparkSession, root: str) -> DataFrame:
    """Day bars over regular-session ticks only (Monday to Friday,
    09:30 up to 16:30 UTC)."""
    return ohlc(in_session(ticks(spark, root)), "day")


def session_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks inside the regular trading session, all columns, repeats kept."""
    return in_session(ticks(spark, root))


def ticks_with_minute(spark: SparkSession, root: str) -> DataFrame:
    """Every tick tagged with the start of its minute, invalid prices included."""
    return with_bucket(ticks(spark, root), "minute").select("seq", "symbol", "batch_time", "price")


def one_tick_bars(spark: SparkSession, root: str) -> DataFrame:
    """Each tick with a finite price lifted to a one-tick mergeable minute bar."""
    return ticks_as_bars(ticks(spark, root), "minute")


def latest_ticks(spark: SparkSession, root: str) -> DataFrame:
    """One tick per (symbol, tx_time): the whole row written last."""
    return latest_by_key(ticks(spark, root), schemas.TICK_KEY, "seq")


def ticks_by_event_time(spark: SparkSession, root: str) -> DataFrame:
    """All ticks in (tx_time, seq) order with their 1-based position."""
    return order_ticks(ticks(spark, root))

