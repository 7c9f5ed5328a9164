"""Table jobs: the batch bar job, the bulk tick load, table round trips and
CSV export of ticks.

Jobs that write put their tables under a fresh folder in the shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.operators.bars import ohlc, rollup_plain_bars
from tickbars.plans.bars import ticks
from tickbars.session import scratch_path
from tickbars.sources.csv import export_csv, read_csv
from tickbars.sources.tables import load_ticks, read_bars, read_tick_table, write_bars

BAR_TABLES = (("minute", "ohlc_1_min"), ("hour", "ohlc_1_hour"), ("day", "ohlc_1_day"))


def write_bar_tables(tick_history: DataFrame, root: str) -> dict[str, str]:
    """Write minute, hour and day bar tables of ``tick_history`` under ``root``.

    Minute bars are aggregated from the ticks; hour bars are rolled up from
    the written minute table and day bars from the hour table, so each step
    reads a table far smaller than the ticks and a lost executor costs only
    the current step.  Each write fails if its table already exists.
    Returns the folder of each grain."""
    spark = tick_history.sparkSession
    paths = {grain: f"{root.rstrip('/')}/{name}" for grain, name in BAR_TABLES}
    write_bars(ohlc(tick_history, "minute"), paths["minute"])
    previous = "minute"
    for grain, _ in BAR_TABLES[1:]:
        write_bars(rollup_plain_bars(read_bars(spark, paths[previous]), grain), paths[grain])
        previous = grain
    return paths


def read_bar_tables(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The bar tables as one DataFrame with a ``grain`` column."""
    out = None
    for grain, _ in BAR_TABLES:
        part = read_bars(spark, paths[grain]).select(F.lit(grain).alias("grain"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def batch_bar_job(spark: SparkSession, root: str) -> DataFrame:
    """Read the whole tick history, write minute, hour and day bar tables and
    return them read back."""
    paths = write_bar_tables(ticks(spark, root), scratch_path(spark, "bar-tables"))
    return read_bar_tables(spark, paths)


def bulk_loaded_ticks(spark: SparkSession, root: str) -> DataFrame:
    """The keyed tick table after bulk-loading the tick history: one row per
    (symbol, tx_time), the last written, with its trade date ``dt``."""
    path = scratch_path(spark, "tick-table")
    load_ticks(ticks(spark, root), path)
    return read_tick_table(spark, path)


def hour_table_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Hour bars written to a date-partitioned bar table and read back."""
    path = scratch_path(spark, "hour-table")
    write_bars(ohlc(ticks(spark, root), "hour"), path)
    return read_bars(spark, path)


def exported_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Every tick row exported to CSV with a header and read back."""
    path = scratch_path(spark, "ticks-csv")
    export_csv(ticks(spark, root), path)
    return read_csv(spark, path, schemas.TICKS)
