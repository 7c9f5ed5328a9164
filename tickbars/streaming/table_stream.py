"""Table-backed bar stream: archive the ticks, merge each micro-batch's minute
bars into the stored bar table and upsert the merged bars.

Every micro-batch runs the batch operators on its own rows inside
``foreachBatch``:

1. parse the lines (rejects dropped) and keep them for the batch;
2. add the ticks to the tick archive (:mod:`tickbars.streaming.archive`);
3. aggregate the batch's mergeable minute bars;
4. read only the stored bars of the dates those bars touch and merge
   (``how="left"``, ties by arrival);
5. append the merged bars to the table, which writes those bars only, and every so many
   micro-batches fold what was appended into the table.

Merging a bar with itself changes nothing and every write carries the name of
its query and micro-batch, so a micro-batch replayed after a restart leaves the
bar table and the archive as they were, and a new query adds to what others wrote.  An empty micro-batch writes nothing.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars import schemas
from tickbars.operators.bars import ohlc
from tickbars.operators.lines import parse_ticks
from tickbars.operators.merge import merge_bars
from tickbars.session import ensure_utc
from tickbars.sources.live import LiveTable, bar_table as live_bars, tick_archive as live_archive
from tickbars.sources.tables import touched_dates, with_partition
from tickbars.streaming.archive import archive_ticks
from tickbars.streaming.identity import query_id, write_name

# Ticks of one key are ordered by trade time, then by arrival.
STREAM_ORDER = ("tx_time", "recv_time", "line_no", "price")
FEW_SYMBOLS = 10  # as many as Parquet readers compare one by one


def batch_bars(ticks: DataFrame, grain: str = "minute") -> DataFrame:
    """Mergeable bars of one micro-batch of parsed ticks."""
    return ohlc(ticks, grain, order=STREAM_ORDER, with_times=True)


def stored_counterparts(new: DataFrame, bars: LiveTable) -> DataFrame:
    """The stored bars of the dates that ``new`` touches, and of its symbols if they are few.

    Folded files are sorted by symbol, so a short list of symbols skips most of a day's row groups."""
    stored = bars.read(new.sparkSession, touched_dates(with_partition(new, "batch_time")), missing_ok=True)
    symbols = [r[0] for r in new.select("symbol").distinct().limit(FEW_SYMBOLS + 1).collect()]
    return stored.where(F.col("symbol").isin(symbols)) if len(symbols) <= FEW_SYMBOLS else stored


def merge_into_table(new: DataFrame, bars: LiveTable, write: str) -> None:
    """Merge a micro-batch's new bars with the stored ones they touch and append the result."""
    stored = stored_counterparts(new, bars)
    bars.append(merge_bars(new, stored.select(*schemas.MERGEABLE_COLUMNS), how="left", on_tie="arrival"), write)


def process_batch(
    lines: DataFrame, write: str, bar_table: LiveTable | str, tick_archive: LiveTable | str | None, dialect: str
) -> None:
    """Archive the ticks of one micro-batch of lines and merge their bars into the bar table."""
    ticks = parse_ticks(lines, dialect, keep=("recv_time", "line_no")).persist()
    new = batch_bars(ticks).persist()
    try:
        if new.isEmpty():
            return
        if tick_archive:
            archive_ticks(ticks, tick_archive, write)
        merge_into_table(new, live_bars(bar_table) if isinstance(bar_table, str) else bar_table, write)
    finally:
        new.unpersist()
        ticks.unpersist()


def stream_to_table(
    lines: DataFrame,
    bar_table: str,
    checkpoint: str,
    tick_archive: str | None = None,
    dialect: str = "fraction",
    trigger: dict | None = None,
    name: str | None = None,
    fold_every: int = 20,
    fmt: str = "parquet",
    options: dict | None = None,
    report: Callable[[DataFrame, int, int], None] | None = None,
) -> StreamingQuery:
    """Start the table-backed bar stream over a stream of lines
    (``recv_time``, ``line_no``, ``value``; see
    :func:`tickbars.sources.feed.read_line_stream`).

    ``trigger`` is passed to ``DataStreamWriter.trigger``, for example
    ``{"processingTime": "30 seconds"}`` or ``{"availableNow": True}``.  After every
    ``fold_every`` micro-batches the bar table is folded, so that later ones read no more
    files than earlier ones did.  ``fmt`` and ``options`` name the format of both tables.
    ``report`` is called once a micro-batch is written, with its lines, its number and the
    milliseconds it took (see :mod:`tickbars.streaming.reports`)."""

    ensure_utc(lines.sparkSession)
    bars = live_bars(bar_table, fmt, **(options or {}))
    archive = live_archive(tick_archive, fmt, **(options or {})) if tick_archive else None

    def run(batch: DataFrame, batch_id: int) -> None:
        started = time.monotonic()
        write = write_name(query_id(batch.sparkSession, checkpoint), batch_id)
        process_batch(batch, write, bars, archive, dialect)
        if batch_id % fold_every == fold_every - 1:
            bars.fold(batch.sparkSession)
        if report:
            report(batch, batch_id, round(1000 * (time.monotonic() - started)))

    writer = lines.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
