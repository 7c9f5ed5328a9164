"""Bring batch bar tables up to date with the ticks that streams have archived since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.operators.bars import ohlc, rollup_plain_bars
from tickbars.operators.keys import latest_by_key
from tickbars.plans.bars import ticks
from tickbars.plans.tables import BAR_TABLES, read_bar_tables, write_bar_tables
from tickbars.session import scratch_path
from tickbars.sources.live import DT, bar_table
from tickbars.sources.tables import read_table, table_path, touched_dates, with_partition


def refresh_bar_tables(history: DataFrame, archive: DataFrame, paths: dict[str, str]) -> None:
    """Rewrite the dates of the bar tables at ``paths`` on which ``archive`` has ticks.

    Those dates are built again from all their ticks, so repeating a refresh changes nothing
    and a stopped one is finished by running it again.  Of a tick archived more than once the
    last write counts, also if it withdraws the price; at equal times archived ticks follow
    the history's."""
    spark = history.sparkSession
    tables = {grain: bar_table(path, schema=schemas.BARS) for grain, path in paths.items()}
    new = with_partition(latest_by_key(archive, schemas.TICK_KEY, "write_id"), "tx_time").persist()
    try:
        dates = touched_dates(new)  # one value a day
        if not dates:
            return
        first, last = F.lit(min(dates)).cast("timestamp"), F.date_add(F.lit(max(dates)), 1).cast("timestamp")
        # the plain time range reaches the file scan, the list of dates does not
        old = history.where((F.col("tx_time") >= first) & (F.col("tx_time") < last))
        old = with_partition(old, "tx_time").where(F.col(DT).isin(dates))
        columns = ("symbol", "tx_time", "price")
        both = old.select(*columns, F.lit(0).alias("late"), "seq").union(
            new.select(*columns, F.lit(1), F.lit(0).cast("long"))
        )
        tables["minute"].replace(ohlc(both, "minute", order=("tx_time", "late", "seq")), dates)
    finally:
        new.unpersist()
    previous = "minute"
    for grain, _ in BAR_TABLES[1:]:
        finer = tables[previous].read(spark, dates).drop(DT)
        tables[grain].replace(rollup_plain_bars(finer, grain), dates)
        previous = grain


def refreshed_bar_tables(spark: SparkSession, root: str) -> DataFrame:
    """Minute, hour and day bar tables of the tick history after a refresh from the tick archive."""
    history = ticks(spark, root)
    paths = write_bar_tables(history, scratch_path(spark, "refreshed-bars"))
    refresh_bar_tables(history, read_table(spark, table_path(root, "tick_archive"), schemas.TICK_ARCHIVE), paths)
    return read_bar_tables(spark, paths)


REFRESHED_BAR_TABLES_SQL = """
    WITH archived AS (
        SELECT symbol, tx_time, price FROM tick_archive
        QUALIFY row_number() OVER (PARTITION BY symbol, tx_time ORDER BY write_id DESC) = 1
    ), counted AS (
        SELECT symbol, timezone('UTC', tx_time) AS ts, price, late, seq
        FROM (SELECT symbol, tx_time, price, 0 AS late, seq FROM ticks
              UNION ALL SELECT symbol, tx_time, price, 1, 0 FROM archived) t
        WHERE price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price)
    )
    SELECT grain, symbol, date_trunc(grain, ts) AS batch_time,
           first(price ORDER BY ts, late, seq) AS open, max(price) AS high,
           min(price) AS low, last(price ORDER BY ts, late, seq) AS close
    FROM counted, (VALUES ('minute'), ('hour'), ('day')) g(grain)
    GROUP BY 1, 2, 3
"""
