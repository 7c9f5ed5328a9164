"""Tick and bar tables on Parquet: read, create, write, bulk load and upsert.

Tables are folders of Parquet partitioned by ``dt``, the UTC date of the
row's time (``tx_time`` for ticks, ``batch_time`` for bars).  A keyed store
replaces a row when its key is written again; on plain Parquet that rule is
kept by :func:`upsert`, which rewrites only the date partitions a write
touches.  Tables that streams write to are live tables (:mod:`tickbars.sources.live`).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tickbars import schemas
from tickbars.operators.keys import current_rows, latest_by_key
from tickbars.sources import fs
from tickbars.sources.live import DT, LiveTable, bar_table, restored_times, stored_schema, stored_times


def table_path(root: str, name: str) -> str:
    """Where table ``name`` of a folder of tables lives: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType, missing_ok: bool = False) -> DataFrame:
    """Read Parquet with a declared schema.  A missing table is an error unless
    ``missing_ok`` says that it may not have been written yet; it then reads as empty."""
    if missing_ok and not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_ticks(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The tick history, with the declared tick schema.  Another format (a
    connector, say) can be named with ``fmt`` and its ``options``."""
    if fmt == "parquet" and not options:
        return read_table(spark, path, schemas.TICKS)
    return spark.read.format(fmt).schema(schemas.TICKS).options(**options).load(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Received feed lines as stored: ``recv_time`` and ``value``."""
    return read_table(spark, path, schemas.FEED_LINES)


def read_stored_bars(spark: SparkSession, path: str) -> DataFrame:
    """The current stored minute bars: per key the row written last."""
    return current_rows(read_table(spark, path, schemas.STORED_BARS), schemas.BAR_KEY)


def with_partition(df: DataFrame, time_col: str) -> DataFrame:
    """Add ``dt``, the UTC date of ``time_col``."""
    return df.withColumn(DT, F.to_date(time_col))


def partitioned_schema(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField(DT, DateType(), True)])


def laid_out(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition on (dt, keys) and sort within partitions, so each date
    gets a few large files sorted by key, and a busy key still splits across
    tasks."""
    return df.repartitionByRange(DT, *keys).sortWithinPartitions(DT, *keys)


def write_table(
    df: DataFrame,
    path: str,
    time_col: str,
    mode: str = "errorifexists",
    keys: Sequence[str] | None = None,
    fmt: str = "parquet",
    **options,
) -> None:
    """Write ``df`` partitioned by ``dt``, laid out by ``keys`` (default
    ``symbol`` and ``time_col``).  The default mode fails on an existing
    table rather than mixing two runs' rows.  Another file format can be
    named with ``fmt`` and its ``options``; all but Parquet hold times as microseconds since 1970."""
    out = df if DT in df.columns else with_partition(df, time_col)
    out = stored_times(laid_out(out, keys if keys is not None else ["symbol", time_col]), fmt)
    out.write.mode(mode).partitionBy(DT).format(fmt).options(**options).save(path)


def write_bars(bars: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet", **options) -> None:
    """Write a bar table partitioned by the date of ``batch_time``, in Parquet or the format named."""
    write_table(bars, path, "batch_time", mode, fmt=fmt, **options)


def read_bars_as(spark: SparkSession, path: str, schema: StructType, fmt: str, **options) -> DataFrame:
    """Read bars that :func:`write_bars` wrote in the format ``fmt``, with their declared types."""
    rows = spark.read.format(fmt).schema(partitioned_schema(stored_schema(schema, fmt))).options(**options).load(path)
    return restored_times(rows, schema, fmt).select(*schema.fieldNames())


def read_bars(spark: SparkSession, path: str, mergeable: bool = False) -> DataFrame:
    """Read a bar table written by :func:`write_bars` or by a stream, with its declared schema,
    without the partition column.  What streams have appended counts."""
    return bar_table(path, schema=schemas.MERGEABLE_BARS if mergeable else schemas.BARS).read(spark).drop(DT)


def compact_bars(spark: SparkSession, path: str, target: str, schema: StructType = schemas.MERGEABLE_BARS) -> None:
    """Write the current bars of ``path`` as a new plain table at ``target``; the old one stays as it is."""
    write_table(bar_table(path, schema=schema).read(spark), target, "batch_time")


def upsert(
    new: DataFrame,
    path: str,
    keys: Sequence[str],
    time_col: str,
    schema: StructType,
    token: str | None = None,
    dates: list | None = None,
) -> None:
    """Replace the rows of ``path`` whose key is in ``new``, keep all others.

    Only the date partitions ``new`` touches are read and rewritten; pass
    ``dates`` when the caller already knows them.  The
    rewritten partitions are first written whole to ``_staging/<token>``
    under the table (never overwriting what is being read), then swapped in
    with a dynamic partition overwrite.  A retry with the same ``token``
    finds the finished staging copy and only repeats the swap, so a failed
    upsert can be completed; repeating a finished upsert changes nothing.

    A table that streams write to takes the rows as one more write, which counts from then on.
    """
    spark = new.sparkSession
    live = LiveTable(path, schema, keys, time_col)
    if live.in_use(spark):
        live.append(new, token or uuid.uuid4().hex)
        return
    full_schema = partitioned_schema(schema)
    incoming = with_partition(new, time_col).select(*full_schema.fieldNames())
    if not fs.exists(spark, path):
        # Nothing stored yet: the new rows are the table.
        _swap_in(incoming, path)
        return
    # without a token nobody can come back for the staged copy
    own, token = token is None, token or uuid.uuid4().hex
    stage = f"{path.rstrip('/')}/_staging/{token}"
    if not fs.is_complete(spark, stage):
        # The touched dates: one value per day the new rows span.
        touched = dates if dates is not None else touched_dates(incoming)
        if not touched:
            return
        stored = spark.read.schema(full_schema).parquet(path).where(F.col(DT).isin(touched))
        kept = stored.join(incoming.select(*keys), list(keys), "left_anti")
        result = laid_out(kept.unionByName(incoming), keys)
        result.write.mode("overwrite").partitionBy(DT).parquet(stage)
    _swap_in(spark.read.schema(full_schema).parquet(stage), path)
    if own:
        fs.remove_own(spark, stage)


def touched_dates(rows: DataFrame) -> list:
    """The distinct ``dt`` values of ``rows``: one per day, a short list."""
    return [r[0] for r in rows.select(DT).distinct().collect()]


def _swap_in(rows: DataFrame, path: str) -> None:
    """Replace the date partitions ``rows`` covers, leave the others."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DT)
        .parquet(path)
    )


def load_ticks(ticks: DataFrame, path: str, token: str | None = None) -> None:
    """Bulk-load a tick history into the keyed tick table at ``path``.

    Per (symbol, tx_time) the row with the greatest ``seq`` wins whole, as
    the later write would in a keyed store; loading the same ticks again
    leaves the table unchanged."""
    latest = latest_by_key(ticks, schemas.TICK_KEY, "seq").select(*schemas.TICK_TABLE.fieldNames())
    # Range partitioning on the full key keeps a busy symbol from landing in
    # one task and leaves each file sorted by symbol and time.
    upsert(
        laid_out(with_partition(latest, "tx_time"), schemas.TICK_KEY),
        path,
        schemas.TICK_KEY,
        "tx_time",
        schemas.TICK_TABLE,
        token,
    )


def read_tick_table(spark: SparkSession, path: str) -> DataFrame:
    """The keyed tick table with its partition column ``dt``."""
    return read_table(spark, path, partitioned_schema(schemas.TICK_TABLE))
