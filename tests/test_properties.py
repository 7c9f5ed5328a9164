"""Properties over generated tick sets: the bars do not depend on how the
ticks are split, merged or ordered."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.operators.bars import combine_bars, ohlc

BASE = dt.datetime(2016, 4, 1, 9, 30, tzinfo=dt.timezone.utc)

# Made-up ticks: few symbols and few distinct times, so ties are common.
tick_lists = st.lists(
    st.tuples(
        st.sampled_from(["AAA", "BBB", "aaa"]),
        st.integers(min_value=0, max_value=400),  # seconds after 09:30
        st.integers(min_value=0, max_value=3),  # milliseconds, to force ties
        st.integers(min_value=1, max_value=9),  # price
    ),
    min_size=1,
    max_size=40,
)

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _ticks(spark, rows):
    data = [
        (seq, sym, BASE + dt.timedelta(seconds=s, milliseconds=ms), float(p), None, None)
        for seq, (sym, s, ms, p) in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(data, schemas.TICKS)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@SLOW
@given(rows=tick_lists, parts=st.integers(min_value=1, max_value=4))
def test_combining_any_split_equals_direct(spark, rows, parts):
    ticks = _ticks(spark, rows)
    order = ("tx_time", "price")
    partials = None
    for i in range(parts):
        part = ohlc(ticks.where(F.pmod("seq", F.lit(parts)) == i), "minute", order=order, with_times=True)
        partials = part if partials is None else partials.unionByName(part)
    assert _same(combine_bars(partials), ohlc(ticks, "minute", order=order, with_times=True))


@SLOW
@given(rows=tick_lists)
def test_row_order_does_not_matter(spark, rows):
    ticks = _ticks(spark, rows)
    shuffled = _ticks(spark, list(reversed(rows))).withColumn("seq", F.lit(len(rows) + 1) - F.col("seq"))
    assert _same(ohlc(ticks, "hour"), ohlc(shuffled.repartition(3), "hour"))
