"""Snapshot-backed bar stream: a rolling snapshot of recent minute bars kept
as numbered versions (:mod:`tickbars.sources.snapshot`).

For each micro-batch the job reads the newest complete version (or the
initial snapshot when there is none), merges the batch's bars into it, keeps
the bars younger than ``horizon`` before the greatest tick time seen so far,
and writes the result as the next version, whichever query wrote the one
before.  It never overwrites the version it reads.  A version records its query
and micro-batch, so a replayed batch finds its own version, reads the one before
it and writes the same again.  A version half written by a stopped run has no
``_SUCCESS`` and is never read; an empty micro-batch writes nothing.  Of the
versions it has written itself, a running query keeps the newest ``KEEP``.

Expiry is measured from the greatest tick time seen, so a replay expires the
same bars as the first run; ``clock=True`` measures it from the wall clock
instead.  ``show`` prints that many of the snapshot's first bars after each
micro-batch.

``keep_stored=True`` keeps stored bars the batch does not touch until they
expire.  ``keep_stored=False`` keeps only the keys the current batch
touches, with new values winning ties, which is how a merge that takes keys
and fallbacks from the new side alone behaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars.operators.lines import parse_ticks
from tickbars.operators.merge import merge_bars, retain_recent
from tickbars.operators.ordering import preview
from tickbars.session import ensure_utc
from tickbars.sources import snapshot
from tickbars.streaming.identity import query_id, write_name
from tickbars.streaming.table_stream import batch_bars

KEEP = 3  # versions: readers of the one before the newest can finish


def previous_snapshot(spark, store: str, number: int, initial: DataFrame | None):
    """The snapshot that version ``number`` starts from and the greatest tick time seen."""
    version = snapshot.latest_version(spark, store, below=number)
    if version is None:
        bars = initial if initial is not None else snapshot.read_version(spark, store, None)
        return bars, None
    seen = snapshot.read_seen(spark, store, version).first()
    return snapshot.read_version(spark, store, version), seen["seen"] if seen else None


def process_batch(
    lines: DataFrame,
    write: str,
    store: str,
    initial: DataFrame | None,
    horizon: str,
    keep_stored: bool,
    dialect: str,
    clock: bool = False,
    show: int = 0,
) -> int | None:
    """Write the version of one micro-batch and return its number; None without ticks."""
    spark = lines.sparkSession
    ticks = parse_ticks(lines, dialect, keep=("recv_time", "line_no")).persist()
    try:
        latest_tick = ticks.select(F.max("tx_time").alias("t")).first()["t"]
        if latest_tick is None:
            return None
        number = snapshot.next_version(spark, store, write)
        prev, seen = previous_snapshot(spark, store, number, initial)
        seen = latest_tick if seen is None else max(seen, latest_tick)
        if keep_stored:
            merged = merge_bars(batch_bars(ticks), prev, how="full", on_tie="arrival")
        else:
            merged = merge_bars(batch_bars(ticks), prev, how="left", on_tie="incoming")
        as_of = F.current_timestamp() if clock else F.lit(seen)
        kept = retain_recent(merged, as_of, horizon)
        snapshot.write_version(kept, F.lit(seen), store, number, write)
        if show:
            preview(snapshot.read_version(spark, store, number), show).show(show, truncate=False)
        return number
    finally:
        ticks.unpersist()


def stream_to_snapshot(
    lines: DataFrame,
    store: str,
    checkpoint: str,
    initial: DataFrame | None = None,
    horizon: str = "2 minutes",
    keep_stored: bool = True,
    dialect: str = "fraction",
    trigger: dict | None = None,
    name: str | None = None,
    clock: bool = False,
    show: int = 0,
) -> StreamingQuery:
    """Start the rolling-snapshot stream over a stream of lines.

    ``initial`` is the snapshot to start from when ``store`` holds no
    complete version yet (for example the newest version of an existing
    snapshot table)."""

    ensure_utc(lines.sparkSession)
    written: list[int] = []

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write = write_name(query_id(spark, checkpoint), batch_id)
        number = process_batch(batch, write, store, initial, horizon, keep_stored, dialect, clock, show)
        if number is not None and number not in written:
            written.append(number)
        while len(written) > KEEP:
            snapshot.drop_own_version(spark, store, written.pop(0))

    writer = lines.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
