"""Streaming jobs on small hand-made feeds, one delivery file per trigger."""

from __future__ import annotations

import datetime as dt
import os
import time

from tests.helpers import naive, rows_of, ts
from tickbars import schemas
from tickbars.sources import snapshot
from tickbars.sources.feed import read_line_stream
from tickbars.sources.tables import compact_bars, read_bars, write_table
from tickbars.streaming.snapshot_stream import stream_to_snapshot
from tickbars.streaming.state_stream import stream_bars
from tickbars.streaming.table_stream import stream_to_table

ALL = {"availableNow": True}


def _deliver(spark, landing, index, lines, recv):
    """One delivery of made-up feed lines, received at ``recv``."""
    rows = [(recv, line) for line in lines]
    df = spark.createDataFrame(rows, schemas.FEED_LINES).repartition(1)
    df.write.parquet(os.path.join(landing, f"delivery-{index:04d}"))
    time.sleep(0.05)


def _line(price, clock, dialect="millis"):
    if dialect == "millis":
        hh, mm, rest = clock.split(":")
        sec, _, ms = rest.partition(".")
        return f"AAA,{price},2016-04-01 {hh}:{mm}:{sec}.{int(ms or 0)}"
    return f"AAA,{price},2016-04-01 {clock}"


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


# The keyed-state case: batches of (price, time) ticks of AAA on 2016-04-01.
STATE_BATCHES = [
    [(10, "09:30:10.000"), (12, "09:30:20.000")],
    [(9, "09:30:05.000"), (11, "09:30:50.000")],
    [(20, "09:40:00.000")],
    [(21, "09:40:10.000")],
    [(99, "09:30:30.000")],
]


def _state_run(spark, workdir, lateness):
    landing, table, ckpt = (os.path.join(workdir, p) for p in ("landing", "bars", "ckpt"))
    for i, batch in enumerate(STATE_BATCHES):
        recv = dt.datetime(2016, 4, 1, 9, 41, i, tzinfo=dt.timezone.utc)
        _deliver(spark, landing, i, [_line(p, c) for p, c in batch], recv)
        # One trigger per delivery, so the watermark moves between them.
        _run(stream_bars(read_line_stream(spark, landing), table, ckpt, lateness=lateness, trigger=ALL))
    return {r["batch_time"].minute: tuple(r[2:6]) for r in read_bars(spark, table, mergeable=True).collect()}


def test_state_stream_corrects_late_ticks_without_expiry(spark, workdir):
    bars = _state_run(spark, workdir, None)
    assert bars == {30: (9.0, 99.0, 9.0, 11.0), 40: (20.0, 21.0, 20.0, 21.0)}


def test_state_stream_drops_ticks_behind_the_watermark(spark, workdir):
    bars = _state_run(spark, workdir, "3 minutes")
    assert bars == {30: (9.0, 12.0, 9.0, 11.0), 40: (20.0, 21.0, 20.0, 21.0)}


def _feed_rows():
    # Made-up feed: AAA and BBB over three minutes, a repeat, a bad line and a late tick.
    return [
        ["AAA,10,2016-04-01 09:30:10.000000", "BBB,50,2016-04-01 09:30:11.000000", "AAA,x,2016-04-01 09:30:12.0"],
        ["AAA,12,2016-04-01 09:31:10.000000", "AAA,12,2016-04-01 09:31:10.000000", "AAA,8,2016-04-01 09:30:05.000000"],
        [],
        ["BBB,55,2016-04-01 09:32:59.999000", "AAA,13,2016-04-01 09:32:00.000000"],
    ]


def _feed_lines(spark, batches):
    rows = []
    for i, batch in enumerate(batches):
        recv = dt.datetime(2016, 4, 1, 9, 33, i, tzinfo=dt.timezone.utc)
        rows += [(recv, line) for line in batch]
    return spark.createDataFrame(rows, schemas.FEED_LINES)


def _land_all(spark, landing, batches, first=0):
    for i, batch in enumerate(batches, start=first):
        recv = dt.datetime(2016, 4, 1, 9, 33, i, tzinfo=dt.timezone.utc)
        _deliver(spark, landing, i, batch, recv)


def test_snapshot_stream_expires_and_ignores_unfinished_versions(spark, workdir):
    landing, store, ckpt = (os.path.join(workdir, p) for p in ("landing", "store", "ckpt"))
    batches = _feed_rows()
    _land_all(spark, landing, batches)
    _run(stream_to_snapshot(read_line_stream(spark, landing), store, ckpt, trigger=ALL))
    final = {(r["symbol"], r["batch_time"].minute): tuple(r[2:6]) for r in snapshot.read_snapshot(spark, store).collect()}
    # The greatest tick is 09:32:59.999, so bars after 09:30:59.999 stay.
    assert final == {("AAA", 31): (12.0, 12.0, 12.0, 12.0), ("AAA", 32): (13.0, 13.0, 13.0, 13.0),
                     ("BBB", 32): (55.0, 55.0, 55.0, 55.0)}
    versions = snapshot.complete_versions(spark, store)
    assert len(versions) == 3


def test_text_deliveries_keep_line_order_for_ties(spark, workdir):
    from tickbars.sources.feed import land_slices

    landing, table, ckpt = (os.path.join(workdir, p) for p in ("landing", "bars", "ckpt"))
    # Made-up replay: two ticks of AAA at one instant; the first delivered must open.
    lines = spark.createDataFrame(
        [
            (1, 0, "AAA,18,2016-04-01 09:30:00.79"),
            (2, 0, "AAA,17,2016-04-01 09:30:00.79"),
            (3, 1, "AAA,16,2016-04-01 09:30:00.79"),
            (4, 1, "AAA,19,2016-04-01 09:30:30.5"),
        ],
        "pos long, slice long, value string",
    )
    assert land_slices(lines, landing, "slice", ["pos"], fmt="text") == 2
    stream = read_line_stream(spark, landing, fmt="text")
    _run(stream_bars(stream, table, ckpt, dialect="millis", trigger=ALL))
    bars = rows_of(read_bars(spark, table, mergeable=True))
    assert [b[2:6] for b in bars] == [(18.0, 19.0, 16.0, 19.0)]
    assert bars[0][6] == naive(ts("2016-04-01 09:30:00.079"))


def test_small_batch_leaves_stored_files_alone_and_compaction_keeps_rows(spark, workdir):
    table, compacted = os.path.join(workdir, "bars"), os.path.join(workdir, "compacted")
    stored = spark.createDataFrame(
        [("CCC", ts("2016-04-01 09:30"), 1.0, 1.0, 1.0, 1.0, ts("2016-04-01 09:30:01"), ts("2016-04-01 09:30:01"))],
        schemas.MERGEABLE_BARS,
    )
    write_table(stored, table, "batch_time")

    def files():
        folder = os.path.join(table, "dt=2016-04-01")
        return {f: os.stat(os.path.join(folder, f)).st_mtime_ns for f in os.listdir(folder)}

    before = files()
    recv = dt.datetime(2016, 4, 1, 9, 33, tzinfo=dt.timezone.utc)
    _deliver(spark, os.path.join(workdir, "landing"), 0, ["CCC,5,2016-04-01 09:30:20.000000"], recv)
    stream = read_line_stream(spark, os.path.join(workdir, "landing"))
    _run(stream_to_table(stream, table, os.path.join(workdir, "ckpt"), trigger=ALL))
    assert files() == before
    current = rows_of(read_bars(spark, table, mergeable=True))
    assert [r[2:6] for r in current] == [(1.0, 5.0, 1.0, 5.0)]
    compact_bars(spark, table, compacted)
    assert rows_of(read_bars(spark, compacted, mergeable=True)) == current


def test_bars_do_not_depend_on_the_session_time_zone(spark, workdir):
    recv = dt.datetime(2016, 4, 1, 9, 33, tzinfo=dt.timezone.utc)
    _deliver(spark, os.path.join(workdir, "landing"), 0, ["AAA,5,2016-04-01 09:30:20.000000"], recv)
    table = os.path.join(workdir, "bars")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        stream = read_line_stream(spark, os.path.join(workdir, "landing"))
        _run(stream_to_table(stream, table, os.path.join(workdir, "ckpt"), trigger=ALL))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert read_bars(spark, table, mergeable=True).first()["batch_time"] == naive(ts("2016-04-01 09:30"))
