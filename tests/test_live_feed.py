"""The simulated live feed: its laws, a restart, and the bars that a stream makes of it."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import rows_of
from tickbars.operators.bars import ohlc
from tickbars.operators.lines import parse_ticks
from tickbars.sources.feed import read_line_stream
from tickbars.sources.tables import read_bars
from tickbars.streaming import live_feed
from tickbars.streaming.live_feed import send_feed, sent_lines
from tickbars.streaming.state_stream import stream_bars

START = dt.datetime(2016, 5, 2, 9, 30, tzinfo=dt.timezone.utc)


def test_feed_keeps_its_laws_and_survives_a_stop(spark, workdir, monkeypatch):
    landing, feed, again, other = (os.path.join(workdir, n) for n in ("landing", "feed", "again", "other"))
    send = live_feed.send_seconds

    def stop_once(*args):
        if args[-1] == 1:
            monkeypatch.setattr(live_feed, "send_seconds", send)
            send(*args)
            raise RuntimeError("stopped after sending, before the micro-batch is recorded as finished")
        send(*args)

    monkeypatch.setattr(live_feed, "send_seconds", stop_once)
    with pytest.raises(StreamingQueryException):
        send_feed(spark, landing, feed, START, 90, seed=5, seconds_per_batch=40)
    send_feed(spark, landing, feed, START, 90, seed=5, seconds_per_batch=40)
    rows = sorted(tuple(r) for r in sent_lines(spark, feed).collect())
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1)) == sorted(r[1] for r in rows)

    lines = [value.split(",") for _, _, value in rows]
    a_second = Counter(t.split(".")[0] for _, _, t in lines)
    assert len(a_second) == 90 and 20 <= min(a_second.values()) and max(a_second.values()) <= 99
    prices: dict[str, int] = {}
    for symbol, price, _ in lines:  # in order of drawing, across micro-batches
        price = int(price)
        known = prices.get(symbol)
        assert 9 <= price <= 200 if known is None else price in {max(1, known + step) for step in (-1, 0, 1)}
        prices[symbol] = price
    in_order = [v.split(",")[2].split(".") for _, _, v in sorted(rows, key=lambda r: r[1])]
    times = [(second, int(ms)) for second, ms in in_order]
    assert times == sorted(times)

    ticks = parse_ticks(sent_lines(spark, feed), "millis", keep=("sent",))
    assert ticks.count() == len(rows)
    stream_bars(
        read_line_stream(spark, landing, fmt="text"), f"{workdir}/bars", f"{workdir}/ckpt", trigger={"availableNow": True},
        state_partitions=2,
    ).awaitTermination()
    assert rows_of(read_bars(spark, f"{workdir}/bars", True)) == rows_of(ohlc(ticks, "minute", order=("tx_time", "sent"), with_times=True))

    send_feed(spark, f"{again}-landing", again, START, 90, seed=5, seconds_per_batch=90)
    assert sorted(tuple(r) for r in sent_lines(spark, again).collect()) == rows
    send_feed(spark, f"{other}-landing", other, START, 10, seed=6, seconds_per_batch=10)
    assert {r["value"] for r in sent_lines(spark, other).collect()}.isdisjoint(r[2] for r in rows)
