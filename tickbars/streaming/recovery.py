"""Rebuild a lost bar table from the state that a keyed-state stream keeps in its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.session import ensure_utc
from tickbars.sources.tables import write_table

# The state of :func:`tickbars.operators.bars.bar_aggregates`, in its order: each of open and
# close comes with the ordering key of its tick.
TICK_ORDER = "struct<tx_time:timestamp,recv_time:timestamp,line_no:int,price:double>"
STATE = (
    f"struct<open:double,open_order:{TICK_ORDER},high:double,low:double,"
    f"close:double,close_order:{TICK_ORDER},open_time:timestamp,close_time:timestamp>"
)


def bars_in_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The bars that the stream with this ``checkpoint`` held after its last finished micro-batch.

    The checkpoint is only read, so the stream can go on from it.  A stream with a lateness
    holds its recent minutes only."""
    ensure_utc(spark)
    state = spark.read.format("statestore").load(checkpoint)
    rows = state.select("key", F.col("value").cast(STATE).alias("bar"))
    return rows.select(
        "key.symbol",
        F.col("key.window.start").alias("batch_time"),
        *(F.col(f"bar.{c}") for c in schemas.MERGEABLE_COLUMNS[2:]),
    )


def rebuild_bar_table(spark: SparkSession, checkpoint: str, target: str) -> None:
    """Write the bars in the state as a new bar table at ``target``."""
    write_table(bars_in_state(spark, checkpoint), target, "batch_time")
