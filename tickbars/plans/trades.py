"""Jobs on traded volume, daily moves and the tick archive, each with reference SQL."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.functions.buckets import bucket_start
from tickbars.operators.bars import finite_ticks
from tickbars.operators.keys import latest_by_key
from tickbars.plans.bars import session_day_bars, ticks
from tickbars.session import ensure_utc, scratch_path
from tickbars.sources import fs
from tickbars.sources.live import tick_archive
from tickbars.sources.tables import read_table, table_path, write_table


def volume_weighted_prices(spark: SparkSession, root: str) -> DataFrame:
    """Traded volume and volume-weighted average price per symbol and minute, hour and day.

    Ticks without a counted price or a volume are left out; a trade written again under
    the same symbol and time counts once, as last written.  Volume 0 has no average."""
    traded = finite_ticks(ticks(spark, root)).where("volume >= 0").select("seq", "symbol", "tx_time", "price", "volume")
    trades = latest_by_key(traded, schemas.TICK_KEY, "seq")
    sums = (F.sum("volume").alias("volume"), F.sum("value").alias("value"))
    valued = trades.withColumn("value", F.col("price") * F.col("volume"))
    minutes = valued.groupBy("symbol", bucket_start("tx_time", "minute").alias("batch_time")).agg(*sums)
    hours = minutes.groupBy("symbol", bucket_start("batch_time", "hour").alias("batch_time")).agg(*sums)
    days = hours.groupBy("symbol", bucket_start("batch_time", "day").alias("batch_time")).agg(*sums)
    grains = [df.select(F.lit(g).alias("grain"), "*") for g, df in (("minute", minutes), ("hour", hours), ("day", days))]
    vwap = F.when(F.col("volume") > 0, F.col("value") / F.col("volume")).alias("vwap")
    return grains[0].union(grains[1]).union(grains[2]).select("grain", "symbol", "batch_time", "volume", vwap)


VOLUME_WEIGHTED_PRICES_SQL = """
    WITH trades AS (
        SELECT symbol, timezone('UTC', tx_time) AS ts, price, volume FROM ticks
        WHERE price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price) AND volume >= 0
        QUALIFY row_number() OVER (PARTITION BY symbol, tx_time ORDER BY seq DESC) = 1
    )
    SELECT grain, symbol, date_trunc(grain, ts) AS batch_time, CAST(sum(volume) AS BIGINT) AS volume,
           sum(price * volume) / nullif(sum(volume), 0) AS vwap
    FROM trades, (VALUES ('minute'), ('hour'), ('day')) g(grain)
    GROUP BY 1, 2, 3
"""


def day_movers(spark: SparkSession, root: str) -> DataFrame:
    """All symbols of each trading day by their close over their previous close, biggest gain first."""
    closes = session_day_bars(spark, root).select("batch_time", "symbol", "close")
    previous = F.lag("close").over(Window.partitionBy("symbol").orderBy("batch_time"))
    moves = closes.withColumn("prev_close", previous).where("prev_close <> 0")
    moves = moves.withColumn("ratio", F.col("close") / F.col("prev_close"))
    # a day holds one row per symbol, however many ticks there are
    place = F.rank().over(Window.partitionBy("batch_time").orderBy(F.desc("ratio")))
    return moves.withColumn("position", place)


DAY_MOVERS_SQL = """
    WITH closes AS (
        SELECT symbol, date_trunc('day', timezone('UTC', tx_time)) AS batch_time,
               last(price ORDER BY tx_time, seq) AS close
        FROM ticks
        WHERE price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price)
          AND isodow(timezone('UTC', tx_time)) <= 5
          AND CAST(timezone('UTC', tx_time) AS TIME) >= TIME '09:30:00'
          AND CAST(timezone('UTC', tx_time) AS TIME) < TIME '16:30:00'
        GROUP BY 1, 2
    ), moves AS (
        SELECT batch_time, symbol, close, lag(close) OVER (PARTITION BY symbol ORDER BY batch_time) AS prev_close
        FROM closes
    )
    SELECT *, close / prev_close AS ratio,
           CAST(rank() OVER (PARTITION BY batch_time ORDER BY close / prev_close DESC) AS INT) AS position
    FROM moves WHERE prev_close <> 0
"""


def compact_archive(archive: DataFrame, path: str) -> None:
    """Write the current tick of every symbol and time to a new table at ``path``, by date.

    ``archive`` holds ticks as streams appended them, with a ``write_id`` that rises with each
    write.  It is only read.  The table appears at ``path`` once it is complete, so a stopped
    run is finished by a retry, and compacting a compacted table gives the same rows."""
    draft = f"{path.rstrip('/')}-{uuid.uuid4().hex}.draft"
    write_table(latest_by_key(archive, schemas.TICK_KEY, "write_id"), draft, "tx_time")
    fs.publish(archive.sparkSession, draft, path)


def compacted_archive(spark: SparkSession, root: str) -> DataFrame:
    """The tick archive folded to one row per symbol and trade time, read as it then stands.

    Its rows are taken over as the streams appended them; the fold drops them once the
    compacted dates are complete, and later writes can still replace a tick."""
    ensure_utc(spark)
    archive = tick_archive(scratch_path(spark, "compacted-archive"))
    archive.append(read_table(spark, table_path(root, "tick_archive"), schemas.TICK_ARCHIVE), "taken-over")
    archive.fold(spark)
    archive.drop_replaced(spark)
    return archive.read(spark, folded=True).select("symbol", "tx_time", "price", "write_id", "dt")


COMPACTED_ARCHIVE_SQL = """
    SELECT symbol, timezone('UTC', tx_time) AS tx_time, price, write_id,
           CAST(timezone('UTC', tx_time) AS DATE) AS dt
    FROM tick_archive
    QUALIFY row_number() OVER (PARTITION BY symbol, tx_time ORDER BY write_id DESC) = 1
"""
