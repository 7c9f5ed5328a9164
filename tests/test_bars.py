"""Bars: hand cases with disorder, bucket edges and ties; laws on the sample
tables; and the shape of the physical plan."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import naive, rows_of, ticks_df, ts
from tests.oracle import duck, run_sql, same_rows
from tickbars import schemas
from tickbars.operators.bars import (
    combine_bars,
    ohlc,
    ohlc_all_grains,
    rollup_bars,
    rollup_plain_bars,
    ticks_as_bars,
    with_bucket,
)
from tickbars.operators.keys import latest_by_key
from tickbars.plans import bars as plans
from tickbars.plans import bars_sql

# Ticks out of order, on bucket edges, and a tie of BBB at one instant.
HAND_TICKS = [
    (1, "AAA", "2016-04-01 09:30:20.000", 12),
    (2, "AAA", "2016-04-01 09:30:10.000", 10),
    (3, "AAA", "2016-04-01 09:30:59.999", 11),
    (4, "AAA", "2016-04-01 09:31:00.000", 15),
    (5, "AAA", "2016-04-01 10:00:00.000", 8),
    (6, "AAA", "2016-04-04 09:30:00.000", 9),
    (7, "BBB", "2016-04-01 09:30:30.000", 52),
    (8, "BBB", "2016-04-01 09:30:30.000", 50),
]

EXPECTED = {
    "minute": [
        ("AAA", "2016-04-01 09:30", 10, 12, 10, 11),
        ("AAA", "2016-04-01 09:31", 15, 15, 15, 15),
        ("AAA", "2016-04-01 10:00", 8, 8, 8, 8),
        ("AAA", "2016-04-04 09:30", 9, 9, 9, 9),
        ("BBB", "2016-04-01 09:30", 52, 52, 50, 50),
    ],
    "hour": [
        ("AAA", "2016-04-01 09:00", 10, 15, 10, 15),
        ("AAA", "2016-04-01 10:00", 8, 8, 8, 8),
        ("AAA", "2016-04-04 09:00", 9, 9, 9, 9),
        ("BBB", "2016-04-01 09:00", 52, 52, 50, 50),
    ],
    "day": [
        ("AAA", "2016-04-01 00:00", 10, 15, 8, 8),
        ("AAA", "2016-04-04 00:00", 9, 9, 9, 9),
        ("BBB", "2016-04-01 00:00", 52, 52, 50, 50),
    ],
}


def _expected(grain):
    return [(s, naive(ts(b)), float(o), float(h), float(lo), float(c)) for s, b, o, h, lo, c in EXPECTED[grain]]


@pytest.mark.parametrize("grain", ["minute", "hour", "day"])
def test_hand_bars(spark, grain):
    assert rows_of(ohlc(ticks_df(spark, HAND_TICKS), grain)) == _expected(grain)


def test_hand_bars_ignore_input_order(spark):
    shuffled = ticks_df(spark, HAND_TICKS).repartition(5, "seq").orderBy(F.rand(7))
    assert rows_of(ohlc(shuffled, "minute")) == _expected("minute")


def test_price_tiebreak_and_key_collapse(spark):
    ticks = ticks_df(spark, HAND_TICKS).where("symbol = 'BBB'")
    by_price = rows_of(ohlc(ticks, "minute", order=("tx_time", "price")))
    assert by_price[0][2:] == (50.0, 52.0, 50.0, 52.0)
    collapsed = latest_by_key(ticks, schemas.TICK_KEY, "seq")
    assert rows_of(ohlc(collapsed, "minute", order=("tx_time",)))[0][2:] == (50.0, 50.0, 50.0, 50.0)


def test_prices_that_do_not_count(spark):
    # Null, NaN and infinite prices; only the 10 and 20 count.
    rows = [
        (1, "AAA", "2016-04-01 09:30:00.000", 10),
        (2, "AAA", "2016-04-01 09:30:01.000", None),
        (3, "AAA", "2016-04-01 09:30:02.000", float("nan")),
        (4, "AAA", "2016-04-01 09:30:03.000", float("inf")),
        (5, "AAA", "2016-04-01 09:30:04.000", 20),
        (6, "CCC", "2016-04-01 09:30:04.000", float("-inf")),
    ]
    got = rows_of(ohlc(ticks_df(spark, rows), "minute", with_times=True))
    assert got == [
        ("AAA", naive(ts("2016-04-01 09:30")), 10.0, 20.0, 10.0, 20.0,
         naive(ts("2016-04-01 09:30:00.000")), naive(ts("2016-04-01 09:30:04.000")))
    ]


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], schemas.TICKS)
    bars = ohlc(empty, "minute", with_times=True)
    assert bars.columns == schemas.MERGEABLE_COLUMNS
    assert bars.count() == 0


def test_custom_bucket_and_callable(spark):
    rows = [(1, "AAA", "2016-04-01 09:44:59.999", 1), (2, "AAA", "2016-04-01 09:45:00.000", 2)]
    ticks = ticks_df(spark, rows)
    got = [r[1] for r in rows_of(ohlc(ticks, "15 minutes"))]
    assert got == [naive(ts("2016-04-01 09:30")), naive(ts("2016-04-01 09:45"))]
    by_callable = ohlc(ticks, lambda c: F.date_trunc("hour", c))
    assert [r[1] for r in rows_of(by_callable)] == [naive(ts("2016-04-01 09:00"))]


def test_bucket_edges(spark):
    tagged = with_bucket(ticks_df(spark, HAND_TICKS), "minute").where("seq in (3, 4)")
    assert [r["batch_time"] for r in tagged.orderBy("seq").collect()] == [
        naive(ts("2016-04-01 09:30")),
        naive(ts("2016-04-01 09:31")),
    ]


def test_one_tick_bars_combine_to_minute_bars(spark, sf001):
    ticks = plans.ticks(spark, sf001)
    combined = combine_bars(ticks_as_bars(ticks).drop("seq"))
    direct = ohlc(ticks, "minute", order=("tx_time", "price"), with_times=True)
    assert combined.exceptAll(direct).count() == 0
    assert direct.exceptAll(combined).count() == 0


def test_combining_a_bar_with_itself_changes_nothing(spark, sf001):
    bars = plans.mergeable_minute_bars(spark, sf001)
    twice = combine_bars(bars.unionByName(bars))
    assert twice.exceptAll(bars).count() == 0 and bars.exceptAll(twice).count() == 0


def test_rollups_equal_direct_bars(spark, sf001):
    ticks = plans.ticks(spark, sf001)
    minute = ohlc(ticks, "minute", with_times=True)
    for grain in ("hour", "day"):
        direct = ohlc(ticks, grain, with_times=True)
        rolled = rollup_bars(minute, grain)
        assert rolled.exceptAll(direct).count() == 0 and direct.exceptAll(rolled).count() == 0
        plain = rollup_plain_bars(ohlc(ticks, "minute"), grain)
        direct_plain = ohlc(ticks, grain)
        assert plain.exceptAll(direct_plain).count() == 0


def test_all_grains_hold_each_grain(spark, sf001):
    ticks = plans.ticks(spark, sf001)
    grains = ohlc_all_grains(ticks)
    for grain in ("minute", "hour", "day"):
        part = grains.where(F.col("grain") == grain).drop("grain")
        direct = ohlc(ticks, grain, with_times=True)
        assert part.exceptAll(direct).count() == 0 and direct.exceptAll(part).count() == 0


def test_bar_law_low_open_close_high(spark, sf001):
    bars = plans.minute_bars(spark, sf001)
    broken = bars.where(
        (F.col("low") > F.least("open", "close")) | (F.col("high") < F.greatest("open", "close"))
    )
    assert broken.count() == 0


@pytest.mark.parametrize(
    "job, sql",
    [
        (plans.minute_bars, bars_sql.MINUTE_BARS_SQL),
        (plans.hour_bars, bars_sql.HOUR_BARS_SQL),
        (plans.day_bars, bars_sql.DAY_BARS_SQL),
        (plans.fifteen_minute_bars, bars_sql.FIFTEEN_MINUTE_BARS_SQL),
        (plans.hour_bars_after_key_collapse, bars_sql.HOUR_BARS_AFTER_KEY_COLLAPSE_SQL),
        (plans.session_day_bars, bars_sql.SESSION_DAY_BARS_SQL),
        (plans.latest_ticks, bars_sql.LATEST_TICKS_SQL),
        (plans.ticks_by_event_time, bars_sql.TICKS_BY_EVENT_TIME_SQL),
    ],
)
def test_jobs_match_sql_on_odd_rows(spark, data_dir, job, sql):
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        pytest.skip("no table copy with odd rows")
    ok, message = same_rows(job(spark, root), run_sql(duck(root), sql))
    assert ok, message


def test_plan_has_no_python_and_no_global_sort(spark, sf001, capsys):
    plans.all_grain_bars(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "rangepartitioning" not in plan.lower()
    assert "PushedFilters: [IsNotNull(price)" in plan
