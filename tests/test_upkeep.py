"""Refreshing bar tables, strict loads, bars in other formats, bounded replays and stops between write and commit."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.errors import AnalysisException, PySparkException, StreamingQueryException

from tests.helpers import rows_of, ticks_df, ts
from tickbars import schemas
from tickbars.operators.lines import parse_ticks
from tickbars.plans.refresh import refresh_bar_tables
from tickbars.plans.stored import bars_through_formats
from tickbars.plans.strict import strict_load
from tickbars.plans.tables import read_bar_tables, write_bar_tables
from tickbars.sources.feed import land_history, read_line_stream
from tickbars.sources.tables import read_bars
from tickbars.streaming.state_stream import COUNT_ROWS, stream_bars

ALL = {"availableNow": True}


def _files(table):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{table}/dt=*/*.parquet")}


def test_refresh_rewrites_only_dates_with_new_ticks_and_can_be_repeated(spark, workdir):
    history = ticks_df(spark, [(1, "AAA", "2016-04-01 09:30:01", 5), (2, "AAA", "2016-04-02 09:30:01", 6)])
    paths = write_bar_tables(history, workdir)
    before = _files(paths["minute"])
    archive = spark.createDataFrame(
        [
            (1, "AAA", ts("2016-04-02 09:30:01"), 9.0),
            (2, "AAA", ts("2016-04-02 09:30:01"), 7.0),  # written again: this one counts
            (1, "AAA", ts("2016-04-01 09:30:30"), 3.0),
            (2, "AAA", ts("2016-04-01 09:30:30"), None),  # the last write has no price, so no tick is new here
        ],
        schemas.TICK_ARCHIVE,
    )
    refresh_bar_tables(history, archive, paths)
    first = rows_of(read_bar_tables(spark, paths))
    days = {r[2].day: r[3:] for r in first if r[0] == "day"}
    assert days == {1: (5.0, 5.0, 5.0, 5.0), 2: (6.0, 7.0, 6.0, 7.0)}
    kept = {f: t for f, t in before.items() if "dt=2016-04-01" in f}
    assert kept and kept.items() <= _files(paths["minute"]).items()
    refresh_bar_tables(history, archive, paths)
    assert rows_of(read_bar_tables(spark, paths)) == first
    refresh_bar_tables(history, archive.limit(0), paths)
    assert rows_of(read_bar_tables(spark, paths)) == first


# Made-up feed: the second interval holds a price that is no number.
FEED = [
    ("2016-04-01 09:33:01", "AAA,10,2016-04-01 09:30:10.000000"),
    ("2016-04-01 09:33:02", "no tick"),
    ("2016-04-01 09:33:31", "BBB,ten,2016-04-01 09:30:10.000000"),
    ("2016-04-01 09:33:59", "CCC,12,2016-04-01 09:30:10.000000"),
    ("2016-04-01 09:34:00", "DDD,13,2016-04-01 09:30:10.000000"),
]


def test_strict_parse_names_the_bad_line(spark):
    lines = spark.createDataFrame([(ts(t), v) for t, v in FEED], schemas.FEED_LINES)
    assert parse_ticks(lines.where("value NOT LIKE 'BBB%'"), bad_lines="fail").count() == 3
    with pytest.raises(PySparkException, match="BBB,ten"):
        parse_ticks(lines, bad_lines="fail").collect()
    with pytest.raises(ValueError):
        parse_ticks(lines, bad_lines="ignore")


def test_strict_load_writes_no_tick_of_a_failed_interval(spark, workdir):
    path = os.path.join(workdir, "load")
    lines = spark.createDataFrame([(ts(t), v) for t, v in FEED], schemas.FEED_LINES)
    report = [tuple(r)[1:] for r in strict_load(lines, path).orderBy("batch_start").collect()]
    assert report == [("loaded", 1, 0, 1, None), ("failed", 0, 1, 1, FEED[2][1]), ("loaded", 0, 0, 1, None)]
    loaded = spark.read.parquet(f"{path}/ticks")
    assert sorted(r["symbol"] for r in loaded.collect()) == ["AAA", "DDD"]


def test_bars_come_back_from_other_formats(spark, workdir):
    nan, inf, when = float("nan"), float("inf"), ts("2016-04-01 09:30:00.000001")
    bars = spark.createDataFrame(
        [
            (" Ä,\"a\n ", ts("2016-04-01 09:30"), nan, inf, -inf, None, when, None),
            ("", when, 1e-300, 0.1, 1.0, 2.0, None, when),
        ],
        schemas.MERGEABLE_BARS,
    )
    formats = {"orc": {}, "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}}
    found = bars_through_formats(bars, workdir, formats)
    for fmt in formats:
        back = found.where(found.format == fmt).drop("format")
        assert back.count() == 2 and back.exceptAll(bars).isEmpty()
    with pytest.raises(AnalysisException):
        bars_through_formats(bars, workdir, {"orc": {}})


def test_history_lands_in_bounded_files_that_keep_ties_in_order(spark, workdir):
    landing, table, ckpt = (os.path.join(workdir, p) for p in ("landing", "bars", "ckpt"))
    # Made-up history: 1000 ticks at one instant, priced in the order they were traded.
    rows = [(ts("2016-04-01 09:30:01"), i, f"AAA,{i + 1},2016-04-01 09:30:01.0") for i in range(1000)]
    lines = spark.createDataFrame(rows, "tx_time timestamp, seq long, value string")
    land_history(lines.repartition(4), landing, "tx_time", ["seq"], lines_per_file=400)
    sizes = [sum(1 for _ in open(f)) for f in glob.glob(f"{landing}/*/*.txt")]
    assert sum(sizes) == 1000 and max(sizes) == 400
    stream_bars(read_line_stream(spark, landing, fmt="text"), table, ckpt, trigger=ALL).awaitTermination()
    bar = read_bars(spark, table, mergeable=True).collect()[0]
    assert (bar["open"], bar["high"], bar["low"], bar["close"]) == (1.0, 1000.0, 1.0, 1000.0)


def test_replayed_history_loses_no_tick_to_expiring_state(spark, workdir):
    landing, table, ckpt = (os.path.join(workdir, p) for p in ("landing", "bars", "ckpt"))
    # Made-up history: a tick every ten seconds for two hours, in no order.
    start = ts("2016-04-01 09:30:00")
    rows = [(start + dt.timedelta(seconds=10 * (i * 7 % 720)), i) for i in range(720)]
    rows = [(t, i, f"AAA,{i + 1},{t:%Y-%m-%d %H:%M:%S}.0") for t, i in rows]
    lines = spark.createDataFrame(rows, "tx_time timestamp, seq long, value string")
    land_history(lines, landing, "tx_time", ["seq"], lines_per_file=100)
    files = sorted(glob.glob(f"{landing}/*/*.txt"))
    times = [os.stat(f).st_mtime_ns // 1_000_000 for f in files]
    assert len(files) >= 8 and all(a < b for a, b in zip(times, times[1:]))
    stream = read_line_stream(spark, landing, fmt="text")
    spark.conf.set(COUNT_ROWS, "true")
    try:
        query = stream_bars(stream, table, ckpt, lateness="1 minute", trigger=ALL, state_partitions=2)
        query.awaitTermination()
    finally:
        spark.conf.unset(COUNT_ROWS)
    assert read_bars(spark, table, mergeable=True).count() == 120
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] < 20
    # the state of the first micro-batches need not be kept
    assert "0" not in os.listdir(f"{ckpt}/commits")


def test_saving_a_bar_looks_up_its_state_only_if_rows_are_counted(spark, workdir):
    start = ts("2016-04-01 09:30:00")
    times = [start + dt.timedelta(minutes=i) for i in range(50)]
    lines = spark.createDataFrame([(t, f"AAA,1,{t:%Y-%m-%d %H:%M:%S}.0") for t in times], "tx_time timestamp, value string")
    land_history(lines, f"{workdir}/landing", "tx_time", [])
    stream = read_line_stream(spark, f"{workdir}/landing", fmt="text", files_per_trigger=100)

    def lookups(name):
        query = stream_bars(stream, f"{workdir}/{name}", f"{workdir}/{name}-ckpt", trigger=ALL, state_partitions=2)
        query.awaitTermination()
        state = query.lastProgress["stateOperators"][0]
        assert state["numRowsUpdated"] == 50
        return state["customMetrics"]["rocksdbGetCount"]

    assert lookups("bars") == 0
    spark.conf.set(COUNT_ROWS, "true")
    try:
        assert lookups("counted") >= 50
    finally:
        spark.conf.unset(COUNT_ROWS)


def test_batch_runs_again_when_its_follow_up_fails(spark, workdir):
    landing, table, ckpt = (os.path.join(workdir, p) for p in ("landing", "bars", "ckpt"))
    rows = [(ts("2016-04-01 09:30:01"), 1, "AAA,5,2016-04-01 09:30:01.0")]
    land_history(spark.createDataFrame(rows, "tx_time timestamp, seq long, value string"), landing, "tx_time", ["seq"])
    seen = []

    def fail_once(batch_id):
        seen.append((batch_id, read_bars(spark, table, mergeable=True).count()))
        if len(seen) == 1:
            raise RuntimeError("readers could not be told")

    with pytest.raises(StreamingQueryException):
        stream_bars(
            read_line_stream(spark, landing, fmt="text"), table, ckpt, trigger=ALL, after_write=fail_once
        ).awaitTermination()
    stream_bars(
        read_line_stream(spark, landing, fmt="text"), table, ckpt, trigger=ALL, after_write=fail_once
    ).awaitTermination()
    assert seen == [(0, 1), (0, 1)]
