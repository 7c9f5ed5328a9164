"""Jobs over stored bars: the current bar table, the rolling snapshot,
previews, retention, merges with new feed bars, upserts and CSV export.

``<root>/stored_bars.parquet`` is the minute bar table as a keyed store wrote
it: a key written again later has a greater ``written_at``, and the row
written last is current.  ``<root>/bar_snapshot.parquet`` holds numbered
snapshot versions; the greatest is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.operators.merge import latest_close_time, merge_bars, retain_recent
from tickbars.operators.ordering import preview
from tickbars.plans.feed import feed, feed_bars
from tickbars.session import ensure_utc, scratch_path
from tickbars.sources.csv import export_csv, read_csv
from tickbars.sources.snapshot import latest_of_table
from tickbars.sources.tables import (
    read_bars,
    read_bars_as,
    read_stored_bars,
    read_table,
    table_path,
    touched_dates,
    upsert,
    with_partition,
    write_bars,
    write_table,
)


def stored_bars(spark: SparkSession, root: str) -> DataFrame:
    """Current stored minute bars, one row per key, nulls kept."""
    ensure_utc(spark)
    return read_stored_bars(spark, table_path(root, "stored_bars"))


def snapshot_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of the rolling bar snapshot; empty if none."""
    ensure_utc(spark)
    return latest_of_table(read_table(spark, table_path(root, "bar_snapshot"), schemas.SNAPSHOT_VERSIONS))


def first_bars(spark: SparkSession, root: str) -> DataFrame:
    """The first twenty current bars in key order, numbered by ``rank``."""
    return preview(stored_bars(spark, root), 20)


def recent_bars(spark: SparkSession, root: str) -> DataFrame:
    """Current bars younger than two minutes before the latest close time."""
    bars = stored_bars(spark, root)
    return retain_recent(bars, latest_close_time(bars), "2 minutes")


def _merge(spark: SparkSession, root: str, how: str, on_tie: str) -> DataFrame:
    return merge_bars(feed_bars(feed(spark, root)), stored_bars(spark, root), how, on_tie)


def merged_touched_bars(spark: SparkSession, root: str) -> DataFrame:
    """New feed bars merged into the stored ones; only touched keys."""
    return _merge(spark, root, "left", "arrival")


def merged_bar_table(spark: SparkSession, root: str) -> DataFrame:
    """The whole next bar table after merging the feed's bars."""
    return _merge(spark, root, "full", "arrival")


def merged_new_wins_ties(spark: SparkSession, root: str) -> DataFrame:
    """Full merge where the new bar wins equal open and close times."""
    return _merge(spark, root, "full", "incoming")


def merged_stored_wins_ties(spark: SparkSession, root: str) -> DataFrame:
    """Full merge where the stored bar wins equal open and close times."""
    return _merge(spark, root, "full", "stored")


def upserted_bar_table(spark: SparkSession, root: str) -> DataFrame:
    """The bar table after upserting the feed's freshly computed minute bars.

    The current stored bars are materialised as a date-partitioned bar
    table; the upsert then replaces the keys the new bars touch, whole, and
    rewrites only their dates."""
    table = scratch_path(spark, "bar-table")
    write_table(stored_bars(spark, root), table, "batch_time")
    new = with_partition(feed_bars(feed(spark, root)), "batch_time").persist()
    try:
        upsert(
            new, table, schemas.BAR_KEY, "batch_time", schemas.MERGEABLE_BARS,
            dates=touched_dates(new),
        )
    finally:
        new.unpersist()
    return read_bars(spark, table, mergeable=True)


def bars_through_formats(bars: DataFrame, root: str, formats: dict[str, dict]) -> DataFrame:
    """Write ``bars`` under ``root`` once in every format named, and read all of them back.

    ``formats`` maps a format to its options.  A folder that already holds bars is an error."""
    found = None
    for fmt, options in formats.items():
        path = f"{root.rstrip('/')}/{fmt}"
        write_bars(bars, path, fmt=fmt, **options)
        back = read_bars_as(bars.sparkSession, path, schemas.MERGEABLE_BARS, fmt, **options)
        back = back.select(F.lit(fmt).alias("format"), "*")
        found = back if found is None else found.unionByName(back)
    return found


def bars_in_orc_and_json(spark: SparkSession, root: str) -> DataFrame:
    """The current minute bars handed over as ORC and as JSON lines, read back from both."""
    micros = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}  # JSON keeps milliseconds by default
    return bars_through_formats(
        stored_bars(spark, root), scratch_path(spark, "bars-in-formats"), {"orc": {}, "json": micros}
    )


def exported_bars(spark: SparkSession, root: str) -> DataFrame:
    """The current minute bars exported to CSV and read back."""
    path = scratch_path(spark, "bars-csv")
    export_csv(stored_bars(spark, root), path)
    return read_csv(spark, path, schemas.MERGEABLE_BARS)
