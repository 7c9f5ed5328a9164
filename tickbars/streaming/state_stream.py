"""Keyed-state bar stream: bars kept in Spark's state store, the changed
ones appended to the bar table after every micro-batch.

The bar of each (symbol, bucket) is a streaming aggregation over
``window(tx_time, width)`` in update mode: each micro-batch folds its ticks
into the state (partial aggregation first, so a busy symbol sends one
partial bar per task) and emits only the bars it changed.  Those are
appended whole to the bar table under the name of the query and batch, so a
replayed batch writes the same bars again.  The state lives in the checkpoint and is
restored on restart.

Without ``lateness`` the state never expires, so a late tick of any age still
corrects its bar, and the state grows with the number of bars.  With
``lateness`` (for example ``"3 minutes"``) a watermark trails the greatest
tick time by that much: bars behind it leave the state and ticks behind it
are dropped.

Tick arrival is not visible inside the aggregation's input order, so the
ordering key carries it: ``(tx_time, recv_time, line_no, price)``.

State without expiry grows with every bar ever seen, so unless the session
names a state store provider, the stream uses the RocksDB provider, which
keeps state on local disk instead of in the executor heap.  The provider is
recorded in the checkpoint, so a restart keeps it.  The checkpoint keeps the state
of the last few micro-batches, unless the session sets how many.  A query's progress reports the
number of bars in the state only if the session asks for it
(``spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows``).
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars import schemas
from tickbars.operators.bars import bar_aggregates
from tickbars.operators.lines import parse_ticks
from tickbars.session import ensure_utc
from tickbars.sources.live import bar_table as live_bars
from tickbars.streaming.archive import archive_ticks
from tickbars.streaming.identity import query_id, write_name
from tickbars.streaming.table_stream import STREAM_ORDER

WINDOWS = {"minute": "1 minute", "hour": "1 hour", "day": "1 day"}
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
RETAIN = "spark.sql.streaming.minBatchesToRetain"
FEW_BATCHES = "5"  # a restart needs the last two; every retained one keeps its own files of the state
COUNT_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"  # looks up every bar before it is saved
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def start_settings(spark: SparkSession, state_partitions: int | None):
    """Settings a query copies when it starts: state on disk, its rows not counted and old state soon
    removed, unless the session says otherwise, and the number of state partitions.  The session
    gets its own back."""
    own = spark.conf.getAll
    wanted = {PROVIDER: ROCKSDB, RETAIN: FEW_BATCHES, COUNT_ROWS: "false"}
    wanted = {key: value for key, value in wanted.items() if key not in own}
    if state_partitions is not None:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in wanted:
            if key in own:
                spark.conf.set(key, own[key])
            else:
                spark.conf.unset(key)


def state_bars(lines: DataFrame, grain: str = "minute", lateness: str | None = None, dialect: str = "millis") -> DataFrame:
    """The streaming aggregation of bars per symbol and event-time window."""
    ticks = parse_ticks(lines, dialect, keep=("recv_time", "line_no"))
    if lateness:
        ticks = ticks.withWatermark("tx_time", lateness)
    width = WINDOWS.get(grain, grain)
    bars = ticks.groupBy("symbol", F.window("tx_time", width).alias("w")).agg(
        *bar_aggregates(order=STREAM_ORDER, with_times=True)
    )
    return bars.select("symbol", F.col("w.start").alias("batch_time"), *schemas.MERGEABLE_COLUMNS[2:])


def stream_bars(
    lines: DataFrame,
    bar_table: str,
    checkpoint: str,
    grain: str = "minute",
    lateness: str | None = None,
    dialect: str = "millis",
    trigger: dict | None = None,
    name: str | None = None,
    state_partitions: int | None = None,
    after_write: Callable[[int], None] | None = None,
    fold_every: int = 20,
) -> StreamingQuery:
    """Start the keyed-state bar stream; emitted bars are appended to
    ``bar_table``.

    ``after_write`` is called with the batch id once a micro-batch's bars are in the table,
    for instance to tell readers.  The batch counts as finished only when it returns: if it
    raises, the query stops and a restart runs the batch again.

    ``state_partitions`` sets how many partitions the state is split into
    when the query first starts (later starts keep the number recorded in
    the checkpoint); by default the session's shuffle partitions are used.

    After every ``fold_every`` micro-batches what was appended is folded into the table."""

    spark = lines.sparkSession
    ensure_utc(spark)
    bars = live_bars(bar_table)

    def run(changed: DataFrame, batch_id: int) -> None:
        bars.append(changed, write_name(query_id(changed.sparkSession, checkpoint), batch_id))
        if batch_id % fold_every == fold_every - 1:
            bars.fold(changed.sparkSession)
        if after_write:
            after_write(batch_id)

    writer = (
        state_bars(lines, grain, lateness, dialect)
        .writeStream.outputMode("update")
        .foreachBatch(run)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    with start_settings(spark, state_partitions):
        return writer.start()


def stream_archive(
    lines: DataFrame,
    tick_archive: str,
    checkpoint: str,
    dialect: str = "millis",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Archive the accepted ticks of a replayable line stream, as a second
    query beside :func:`stream_bars` with its own checkpoint."""
    ensure_utc(lines.sparkSession)

    def run(batch: DataFrame, batch_id: int) -> None:
        ticks = parse_ticks(batch, dialect, keep=("recv_time", "line_no")).persist()
        try:
            if not ticks.isEmpty():
                write = write_name(query_id(batch.sparkSession, checkpoint), batch_id)
                archive_ticks(ticks, tick_archive, write)
        finally:
            ticks.unpersist()

    writer = lines.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
