"""Jobs over the raw feed: parsing, quarantine, batch bars of the feed, and
writing ticks back out as feed lines.

The feed table is ``<root>/feed_lines.parquet`` with ``recv_time`` (when the
line was received) and ``value`` (the line as sent).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars import schemas
from tickbars.operators.bars import ohlc
from tickbars.operators.lines import format_ticks, parse_rejects, parse_ticks
from tickbars.operators.ordering import order_ticks
from tickbars.plans.bars import ticks
from tickbars.session import ensure_utc, scratch_path
from tickbars.sources.feed import write_lines
from tickbars.sources.tables import read_feed, read_table, table_path

# Ticks of one key are ordered by trade time, then receive time, then price.
FEED_ORDER = ("tx_time", "recv_time", "price")


def feed(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_feed(spark, table_path(root, "feed_lines"))


def feed_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines parsed with the fraction dialect; bad lines dropped."""
    return parse_ticks(feed(spark, root), "fraction")


def feed_ticks_millis(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines parsed with the millisecond dialect; extra fields ignored."""
    return parse_ticks(feed(spark, root), "millis")


def quarantine(rejects: DataFrame, path: str) -> DataFrame:
    """Write rejected lines to a quarantine table and read it back."""
    rejects.write.mode("errorifexists").parquet(path)
    return read_table(rejects.sparkSession, path, schemas.REJECTS)


def feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines the fraction dialect rejects, with the reason, via a quarantine table."""
    rejects = parse_rejects(feed(spark, root), "fraction")
    return quarantine(rejects, scratch_path(spark, "quarantine-fraction"))


def feed_rejects_millis(spark: SparkSession, root: str) -> DataFrame:
    """Lines the millisecond dialect rejects, with the reason, via a quarantine table."""
    rejects = parse_rejects(feed(spark, root), "millis")
    return quarantine(rejects, scratch_path(spark, "quarantine-millis"))


def feed_bars(lines: DataFrame) -> DataFrame:
    """Mergeable minute bars of parsed feed lines: ticks of a key ordered by
    (tx_time, recv_time, price)."""
    return ohlc(parse_ticks(lines, "fraction"), "minute", order=FEED_ORDER, with_times=True)


def feed_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Batch minute bars of the whole feed: what the bar streams converge to."""
    return feed_bars(feed(spark, root))


def _tick_lines(spark: SparkSession, root: str, dialect: str, name: str) -> DataFrame:
    # only what lines are made of is sorted and stored, not the long order references
    narrow = ticks(spark, root).select("seq", "symbol", "tx_time", "price")
    lines = format_ticks(order_ticks(narrow), dialect, keep=("seq",))
    write_lines(lines, scratch_path(spark, name))
    return lines


def tick_lines_fraction(spark: SparkSession, root: str) -> DataFrame:
    """Ticks as feed lines with six fraction digits, written in (tx_time, seq)
    order as text files ready to replay."""
    return _tick_lines(spark, root, "fraction", "lines-fraction")


def tick_lines_millis(spark: SparkSession, root: str) -> DataFrame:
    """Ticks as the live feed sends them, milliseconds unpadded, written in
    (tx_time, seq) order as text files."""
    return _tick_lines(spark, root, "millis", "lines-millis")
