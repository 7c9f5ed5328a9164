"""Tables that are written while they are read.  All ticks and bars are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest

from tests.helpers import bars_df, rows_of, ticks_df, ts
from tickbars import schemas
from tickbars.plans.refresh import refresh_bar_tables
from tickbars.plans.stored import bars_through_formats
from tickbars.plans.tables import read_bar_tables, write_bar_tables
from tickbars.sources import fs, live
from tickbars.sources.feed import deliver, read_line_stream, stage_deliveries
from tickbars.sources.live import bar_table
from tickbars.sources.tables import read_bars, upsert, write_table
from tickbars.streaming.reports import batch_reporter, read_report
from tickbars.streaming.table_stream import stored_counterparts, stream_to_table

ALL = {"availableNow": True}


def _bar(symbol, minute, price):
    return (symbol, minute, price, price, price, price, f"{minute}:01.000", f"{minute}:01.000")


def _prices(df):
    return {(r["symbol"], r["batch_time"].day): r["close"] for r in df.collect()}


def test_the_last_write_is_always_the_one_read(spark, workdir):
    path = os.path.join(workdir, "bars")
    day = "2016-04-01 09:30"
    write_table(bars_df(spark, [_bar("AAA", day, 1), _bar("BBB", day, 1)]), path, "batch_time")
    table = bar_table(path)
    table.append(bars_df(spark, [_bar("AAA", day, 2)]), "stream-0")
    upsert(bars_df(spark, [_bar("AAA", day, 3)]), path, schemas.BAR_KEY, "batch_time", schemas.MERGEABLE_BARS)
    assert _prices(read_bars(spark, path, True)) == {("AAA", 1): 3.0, ("BBB", 1): 1.0}
    table.append(bars_df(spark, [_bar("AAA", day, 4)]), "stream-1")
    table.fold(spark)
    assert _prices(table.read(spark, folded=True)) == {("AAA", 1): 4.0, ("BBB", 1): 1.0}
    upsert(bars_df(spark, [_bar("BBB", day, 5)]), path, schemas.BAR_KEY, "batch_time", schemas.MERGEABLE_BARS)
    table.append(bars_df(spark, [_bar("AAA", day, 4)]), "stream-1")  # a replay of what is folded already
    assert _prices(read_bars(spark, path, True)) == {("AAA", 1): 4.0, ("BBB", 1): 5.0}


def test_folds_rewrite_only_touched_dates_and_survive_a_stop(spark, workdir, monkeypatch):
    table = bar_table(os.path.join(workdir, "bars"))
    table.append(bars_df(spark, [_bar("AAA", "2016-04-01 09:30", 1), _bar("AAA", "2016-04-02 09:30", 1)]), "a")
    table.fold(spark)
    first = fs.child_names(spark, f"{table.path}/_folds")
    table.append(bars_df(spark, [_bar("AAA", "2016-04-02 09:30", 2)]), "b")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(live.fs, "write_text", stop)  # stopped when all is written but not yet current
        with pytest.raises(KeyboardInterrupt):
            table.fold(spark)
    assert _prices(table.read(spark)) == {("AAA", 1): 1.0, ("AAA", 2): 2.0}

    appended = live.LiveTable._save

    def save(self, rows, path):  # a stream writes while the fold does
        appended(self, rows, path)
        if "_folds" in path:
            monkeypatch.setattr(live.LiveTable, "_save", appended)
            table.append(bars_df(spark, [_bar("AAA", "2016-04-02 09:30", 3), _bar("BBB", "2016-04-03 09:30", 3)]), "c")

    monkeypatch.setattr(live.LiveTable, "_save", save)
    table.fold(spark)
    assert _prices(table.read(spark, folded=True)) == {("AAA", 1): 1.0, ("AAA", 2): 2.0}
    current = {("AAA", 1): 1.0, ("AAA", 2): 3.0, ("BBB", 3): 3.0}
    assert _prices(table.read(spark)) == current
    assert _prices(table.read(spark, [dt.date(2016, 4, 2)])) == {("AAA", 2): 3.0}
    table.fold(spark)
    table.drop_replaced(spark)
    assert _prices(table.read(spark, folded=True)) == current
    assert fs.child_names(spark, f"{table.path}/_folds/{first[0]}") == ["dt=2016-04-01"]
    before = fs.file_names(spark, f"{table.path}/_index")
    table.fold(spark)
    assert fs.file_names(spark, f"{table.path}/_index") == before


def test_withdrawn_prices_leave_the_tables_as_a_rebuild_would(spark, workdir):
    history = ticks_df(spark, [(1, "AAA", "2016-04-01 09:30:01", 5)])
    paths = write_bar_tables(history, os.path.join(workdir, "refreshed"))
    late, other = ts("2016-04-01 09:30:30"), ts("2016-04-03 09:30:30")
    archive = [(1, "AAA", late, 9.0), (1, "BBB", other, 7.0)]
    refresh_bar_tables(history, spark.createDataFrame(archive, schemas.TICK_ARCHIVE), paths)
    days = {r[1:3] + (r[6],) for r in rows_of(read_bar_tables(spark, paths)) if r[0] == "day"}
    assert len(days) == 2 and max(d[2] for d in days) == 9.0
    archive += [(2, "AAA", late, None), (2, "BBB", other, float("nan"))]
    refresh_bar_tables(history, spark.createDataFrame(archive, schemas.TICK_ARCHIVE), paths)
    rebuilt = write_bar_tables(history, os.path.join(workdir, "rebuilt"))
    assert rows_of(read_bar_tables(spark, paths)) == rows_of(read_bar_tables(spark, rebuilt))


def _lines(spark):
    """Made-up feed: AAA trades every 20 seconds; some ticks come many minutes late, some lines are broken."""
    rows = []
    for i in range(60):
        recv = dt.datetime(2016, 4, 1, 9, 30, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=20 * i)
        sent = recv - dt.timedelta(minutes=11 if i % 13 == 12 else 0)
        rows.append((recv, f"AAA,{100 + i * 7 % 31},{sent:%Y-%m-%d %H:%M:%S}.5"))
        if i % 10 == 0:
            rows.append((recv, "AAA,x"))
    return spark.createDataFrame(rows, schemas.FEED_LINES)


def test_a_micro_batch_takes_several_files(spark, workdir):
    files = stage_deliveries(_lines(spark), f"{workdir}/staged", lines_per_file=11, fewest=4)
    assert len(files) == 8  # two for each of four micro-batches
    deliver(spark, files, f"{workdir}/landing")
    stream, report = read_line_stream(spark, f"{workdir}/landing", files_per_trigger=2), f"{workdir}/report"
    stream_to_table(stream, f"{workdir}/bars", f"{workdir}/ckpt", trigger=ALL, report=batch_reporter(report)).awaitTermination()
    rows = read_report(spark, report).orderBy("batch_id").collect()
    assert len(rows) == 4 and sum(r["accepted"] + r["rejected"] for r in rows) == 66
    assert all(a["last_recv"] < b["first_recv"] for a, b in zip(rows, rows[1:]))


def test_reports_count_the_lines_of_their_span(spark, workdir):
    lines, report = _lines(spark), os.path.join(workdir, "report")
    deliver(spark, stage_deliveries(lines, f"{workdir}/staged", fewest=4), f"{workdir}/landing")
    stream = read_line_stream(spark, f"{workdir}/landing")
    stream_to_table(stream, f"{workdir}/bars", f"{workdir}/ckpt", trigger=ALL, report=batch_reporter(report)).awaitTermination()
    rows = read_report(spark, report).orderBy("batch_id").collect()
    assert sum(r["accepted"] + r["rejected"] for r in rows) == 66 and sum(r["rejected"] for r in rows) == 6
    assert sum(r["late"] for r in rows) == 4 and all(r["duration_ms"] > 0 for r in rows)
    assert all(a["last_recv"] < b["first_recv"] for a, b in zip(rows, rows[1:]))
    batch_reporter(report)(lines.limit(0), 99, 5)
    assert read_report(spark, report).count() == len(rows) == 4


def test_micro_batches_read_no_more_files_as_they_go_on(spark, workdir):
    table, sizes = bar_table(os.path.join(workdir, "bars")), []
    for i in range(12):
        table.append(bars_df(spark, [_bar("AAA", "2016-04-01 09:30", i)]), f"q-{i}")
        if i % 3 == 2:
            table.fold(spark)
        sizes.append(len(table.read(spark).inputFiles()))
    assert max(sizes) <= 3 and table.read(spark).first()["close"] == 11.0


def test_a_repeated_write_replaces_its_first_attempt(spark, workdir):
    table, mode = bar_table(os.path.join(workdir, "bars")), "spark.sql.sources.partitionOverwriteMode"
    spark.conf.set(mode, "dynamic")
    try:
        table.append(bars_df(spark, [_bar("AAA", "2016-04-01 09:30", 1), _bar("AAA", "2016-04-02 09:30", 1)]), "a")
        table.append(bars_df(spark, [_bar("AAA", "2016-04-02 09:30", 2)]), "a")
        assert _prices(table.read(spark)) == {("AAA", 2): 2.0}
        table.fold(spark)
        assert _prices(table.read(spark, folded=True)) == {("AAA", 2): 2.0}
    finally:
        spark.conf.unset(mode)


def test_a_batch_of_few_symbols_reads_only_those(spark, workdir, capsys):
    table = bar_table(os.path.join(workdir, "bars"))
    table.append(bars_df(spark, [_bar(s, "2016-04-01 09:30", 1) for s in ("AAA", "BBB", "CCC")]), "a")
    table.fold(spark)
    table.append(bars_df(spark, [_bar("BBB", "2016-04-01 09:31", 2), _bar("CCC", "2016-04-01 09:31", 2)]), "b")
    new = bars_df(spark, [_bar("BBB", "2016-04-01 09:30", 3)])
    stored = stored_counterparts(new, table)
    assert {(r["symbol"], r["close"]) for r in stored.collect()} == {("BBB", 1.0), ("BBB", 2.0)}
    stored.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("EqualTo(symbol,BBB)") + plan.count("In(symbol, [BBB])") == 2  # both scans, folded and new rows
    many = bars_df(spark, [_bar(f"S{i}", "2016-04-01 09:30", 3) for i in range(11)])
    assert stored_counterparts(many, table).count() == 5


READ_IN_NEW_YORK = """
import sys
from tickbars.session import build_session
from tickbars.schemas import MERGEABLE_BARS
from tickbars.sources.tables import read_bars_as
spark = build_session("local[1]", **{"spark.driver.extraJavaOptions": "-Duser.timezone=America/New_York"})
print("TIME", read_bars_as(spark, sys.argv[1], MERGEABLE_BARS, "orc").selectExpr("unix_micros(batch_time)").first()[0])
"""


def test_orc_bars_mean_the_same_instant_in_every_time_zone(spark, workdir):
    bars_through_formats(bars_df(spark, [_bar("AAA", "2016-04-01 09:30", 1)]), workdir, {"orc": {}})
    found = subprocess.run(
        [sys.executable, "-c", READ_IN_NEW_YORK, f"{workdir}/orc"],
        capture_output=True, text=True, timeout=120, env={**os.environ, "TZ": "America/New_York"},
        cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
    )
    assert f"TIME {int(ts('2016-04-01 09:30').timestamp() * 1e6)}" in found.stdout, found.stderr[-2000:]
