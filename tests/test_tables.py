"""Tables: bulk load, upsert, bar tables, CSV round trips, catalog tables and
the versioned snapshot store."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import bars_df, rows_of, ticks_df
from tickbars import schemas
from tickbars.operators.bars import ohlc
from tickbars.plans import bars as plans
from tickbars.plans import tables as table_plans
from tickbars.sources import snapshot
from tickbars.sources.catalog import catalogue, create_tables, table_rows
from tickbars.sources.csv import export_csv, read_csv
from tickbars.sources.tables import (
    load_ticks,
    read_bars,
    read_tick_table,
    upsert,
    write_bars,
    write_table,
)


def _partition_mtimes(path):
    out = {}
    for name in sorted(os.listdir(path)):
        if name.startswith("dt="):
            folder = os.path.join(path, name)
            out[name] = sorted((f, os.path.getmtime(os.path.join(folder, f))) for f in os.listdir(folder))
    return out


def _bar(symbol, minute, price, second=0):
    t = f"{minute}:{second:02d}.000"
    return (symbol, minute, price, price, price, price, t, t)


def test_upsert_replaces_touched_keys_and_keeps_other_dates(spark, workdir):
    table = os.path.join(workdir, "bars")
    stored = bars_df(spark, [_bar("AAA", "2016-04-01 09:30", 10), _bar("AAA", "2016-04-04 09:30", 11),
                             _bar("BBB", "2016-04-01 09:31", 12)])
    write_table(stored, table, "batch_time")
    before = _partition_mtimes(table)
    new = bars_df(spark, [_bar("AAA", "2016-04-01 09:30", 20), _bar("CCC", "2016-04-01 09:32", 21)])
    upsert(new, table, schemas.BAR_KEY, "batch_time", schemas.MERGEABLE_BARS, token="one")
    after = _partition_mtimes(table)
    assert after["dt=2016-04-04"] == before["dt=2016-04-04"]
    rows = rows_of(read_bars(spark, table, mergeable=True))
    assert [(r[0], r[2]) for r in rows] == [("AAA", 20.0), ("AAA", 11.0), ("BBB", 12.0), ("CCC", 21.0)]
    # Repeating the finished upsert, with its token or a new one, changes nothing.
    upsert(new, table, schemas.BAR_KEY, "batch_time", schemas.MERGEABLE_BARS, token="one")
    upsert(new, table, schemas.BAR_KEY, "batch_time", schemas.MERGEABLE_BARS, token="two")
    assert rows_of(read_bars(spark, table, mergeable=True)) == rows


def test_failed_upsert_is_finished_by_a_retry(spark, workdir):
    table = os.path.join(workdir, "bars")
    write_table(bars_df(spark, [_bar("AAA", "2016-04-01 09:30", 10)]), table, "batch_time")
    new = bars_df(spark, [_bar("AAA", "2016-04-01 09:30", 20)])
    # A first attempt that stopped after staging: the staged copy is complete,
    # the table not yet swapped.
    staged = new.withColumn("dt", F.to_date("batch_time"))
    staged.write.partitionBy("dt").parquet(os.path.join(table, "_staging", "retry"))
    assert rows_of(read_bars(spark, table, mergeable=True))[0][2] == 10.0
    upsert(spark.createDataFrame([], schemas.MERGEABLE_BARS), table, schemas.BAR_KEY, "batch_time",
           schemas.MERGEABLE_BARS, token="retry")
    assert rows_of(read_bars(spark, table, mergeable=True))[0][2] == 20.0


def test_bulk_load_keeps_last_write_and_is_repeatable(spark, workdir, sf001):
    path = os.path.join(workdir, "ticks")
    ticks = plans.ticks(spark, sf001)
    load_ticks(ticks, path)
    first = read_tick_table(spark, path)
    assert first.count() == ticks.select("symbol", "tx_time").distinct().count()
    kept = first.persist()
    kept.count()
    load_ticks(ticks, path)
    again = read_tick_table(spark, path)
    assert again.count() == kept.count() and again.exceptAll(kept).count() == 0
    kept.unpersist()


def test_write_bars_refuses_an_existing_table(spark, workdir):
    path = os.path.join(workdir, "hour")
    bars = bars_df(spark, [("AAA", "2016-04-01 09:00", 1, 1, 1, 1)], mergeable=False)
    write_bars(bars, path)
    with pytest.raises(Exception):
        write_bars(bars, path)
    assert rows_of(read_bars(spark, path)) == rows_of(bars)


def test_bar_tables_job_rolls_up(spark, workdir, sf001):
    paths = table_plans.write_bar_tables(plans.ticks(spark, sf001), os.path.join(workdir, "tables"))
    for grain in ("minute", "hour", "day"):
        direct = ohlc(plans.ticks(spark, sf001), grain)
        written = read_bars(spark, paths[grain])
        assert written.exceptAll(direct).count() == 0 and direct.exceptAll(written).count() == 0


def test_csv_round_trip_of_odd_values(spark, workdir):
    # Made-up free text with commas, quotes, line breaks and a long value.
    odd = ["ME-1,ord=5", 'say "hi"', "two\nlines", "x" * 5000, None, "", "  padded ", "\t"]
    rows = [(i, "AAA " if i % 2 else "AAA", dt.datetime(2016, 4, 1, 9, 30, 0, i, tzinfo=dt.timezone.utc),
             float("nan") if i == 0 else float(i), None if i % 2 else i, text)
            for i, text in enumerate(odd)]
    ticks = spark.createDataFrame(rows, schemas.TICKS)
    path = os.path.join(workdir, "csv")
    export_csv(ticks, path)
    back = read_csv(spark, path, schemas.TICKS)
    got = {r["seq"]: r for r in back.collect()}
    want = {r["seq"]: r for r in ticks.collect()}
    for seq, row in want.items():
        for name in schemas.TICKS.fieldNames():
            a, b = got[seq][name], row[name]
            if isinstance(b, float) and b != b:
                assert a != a
            else:
                assert a == b, (seq, name, a, b)
    header = open(next(os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv"))).readline()
    assert header.strip() == "seq,symbol,tx_time,price,volume,matched_by"


def test_create_tables_twice_keeps_rows(spark, workdir):
    bars = bars_df(spark, [("AAA", "2016-04-01 09:30", 1, 2, 0.5, 1.5)], mergeable=False)
    write_table(bars, os.path.join(workdir, "ohlc_1_min"), "batch_time")
    create_tables(spark, "tickbars_test_catalog", workdir)
    create_tables(spark, "tickbars_test_catalog", workdir)
    assert rows_of(table_rows(spark, "tickbars_test_catalog", "ohlc_1_min")) == rows_of(bars)
    listed = {(r["table_name"], r["column_name"]): (r["ordinal"], r["data_type"], r["key_position"])
              for r in catalogue(spark, "tickbars_test_catalog").collect()}
    assert listed[("transactions", "tx_time")] == (2, "TIMESTAMP", 2)
    assert listed[("ohlc_1_day", "close")] == (6, "DOUBLE", None)
    assert len(listed) == 23


def test_snapshot_versions_skip_unfinished_ones(spark, workdir):
    store = os.path.join(workdir, "store")
    assert snapshot.read_snapshot(spark, store).count() == 0
    one = bars_df(spark, [_bar("AAA", "2016-04-01 09:30", 1)])
    snapshot.write_version(one, F.lit(dt.datetime(2016, 4, 1, 9, 30)), store, 3)
    # A later version as a stopped writer leaves it: a file but no commit.
    unfinished = os.path.join(store, "version=4")
    os.makedirs(unfinished)
    one.write.parquet(os.path.join(workdir, "scratch"))
    for name in os.listdir(os.path.join(workdir, "scratch")):
        if name.endswith(".parquet"):
            with open(os.path.join(workdir, "scratch", name), "rb") as src, open(os.path.join(unfinished, name), "wb") as dst:
                dst.write(src.read())
    assert snapshot.latest_version(spark, store) == 3
    assert snapshot.latest_version(spark, store, below=3) is None
    assert rows_of(snapshot.read_snapshot(spark, store)) == rows_of(one)


def test_latest_of_a_version_table(spark):
    rows = [(v, "AAA", dt.datetime(2016, 5, 2, 9, 30 + v, tzinfo=dt.timezone.utc), 1.0, 1.0, 1.0, 1.0, None, None)
            for v in (1, 2, 3)]
    table = spark.createDataFrame(rows, schemas.SNAPSHOT_VERSIONS)
    latest = snapshot.latest_of_table(table).collect()
    assert len(latest) == 1 and latest[0]["batch_time"].minute == 33
    empty = spark.createDataFrame([], schemas.SNAPSHOT_VERSIONS)
    assert snapshot.latest_of_table(empty).columns == schemas.MERGEABLE_COLUMNS


def test_bulk_loaded_ticks_keep_collisions_apart(spark, workdir):
    rows = [(1, "AAA", "2016-04-01 09:30:00.000", 10), (2, "AAA", "2016-04-01 09:30:00.000", None),
            (3, "aaa", "2016-04-01 09:30:00.000", 12)]
    path = os.path.join(workdir, "ticks")
    load_ticks(ticks_df(spark, rows), path)
    got = sorted((r["symbol"], r["price"]) for r in read_tick_table(spark, path).collect())
    assert got == [("AAA", None), ("aaa", 12.0)]


def test_tick_scan_through_another_format(spark, workdir, sf0001):
    from tickbars.sources.csv import CSV_OPTIONS
    from tickbars.sources.tables import read_ticks

    ticks = plans.ticks(spark, sf0001)
    path = os.path.join(workdir, "ticks-csv")
    export_csv(ticks, path)
    again = read_ticks(spark, path, fmt="csv", multiLine="true", **CSV_OPTIONS)
    assert again.columns == schemas.TICKS.fieldNames()
    assert again.count() == ticks.count() and again.exceptAll(ticks).count() == 0
