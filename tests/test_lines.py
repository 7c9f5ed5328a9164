"""Feed lines: both dialects, the reasons for rejection, and round trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import naive, ts
from tickbars import schemas
from tickbars.operators.lines import format_ticks, parse_rejects, parse_ticks
from tickbars.plans import bars as plans
from tickbars.plans import feed as feed_plans

RECV = dt.datetime(2016, 4, 1, 9, 31, tzinfo=dt.timezone.utc)

# Made-up feed lines, some broken on purpose.
CASES = [
    ("AAA,10,2016-04-01 09:30:00.123", "09:30:00.123", "09:30:00.123"),
    ("AAA,10,2016-04-01 09:30:00.5", "09:30:00.500", "09:30:00.005"),
    ("AAA,10,2016-04-01 09:30:00.123000", "09:30:00.123", "09:32:03.000"),
    ("AAA,10,2016-04-01 09:30:00.123,x", None, "09:30:00.123"),
    ("AAA,10,2016-04-01 09:30:00", None, None),
    ("AAA,10,2016-02-30 09:30:00.123", None, None),
    ("AAA,x,2016-04-01 09:30:00.123", None, None),
    ("AAA,NaN,2016-04-01 09:30:00.123", None, None),
    ("AAA,10", None, None),
]


def _lines(spark, values):
    return spark.createDataFrame([(RECV, v) for v in values], schemas.FEED_LINES)


def _time(text):
    return naive(ts(f"2016-04-01 {text}")) if text else None


@pytest.mark.parametrize("dialect", ["fraction", "millis"])
def test_dialect_cases(spark, dialect):
    lines = _lines(spark, [c[0] for c in CASES])
    got = {r["value"]: r for r in parse_ticks(lines, dialect, keep=("recv_time", "value")).collect()}
    for value, fraction, millis in CASES:
        expected = _time(fraction if dialect == "fraction" else millis)
        if expected is None:
            assert value not in got, value
        else:
            assert got[value]["tx_time"] == expected, value
            assert got[value]["symbol"] == "AAA" and got[value]["price"] == 10.0


def test_reasons_and_kept_fields(spark):
    # Made-up odd lines: padding, lower case, non-ASCII and full-width digits.
    values = [
        "",
        ",10,2016-04-01 09:30:00.1",
        "AAA, 12 ,2016-04-01 09:30:00.1",
        " BJE , 117 ,2016-04-01 09:30:00.296 ",
        "ODQ , 43 ,2016-04-01 09:30:00.929",
        "odq,41,2016-04-01 09:30:00.340",
        "ÅNH,59,2016-04-01 09:30:00.918",
        "AAA,１２,2016-04-01 09:30:00.1",
        "AAA,1e999,2016-04-01 09:30:00.1",
        "AAA,-12,2016-04-01 09:30:00.1",
        "AAA,12,2016-04-01T09:30:00.1",
        "AAA,12d,2016-04-01 09:30:00.1",
        "# status heartbeat resume",
    ]
    lines = _lines(spark, values)
    rejects = {r["value"]: r["reason"] for r in parse_rejects(lines, "fraction").collect()}
    assert rejects == {
        "": "fields",
        ",10,2016-04-01 09:30:00.1": "symbol",
        " BJE , 117 ,2016-04-01 09:30:00.296 ": "time",
        "AAA,１２,2016-04-01 09:30:00.1": "price",
        "AAA,1e999,2016-04-01 09:30:00.1": "price",
        "AAA,12,2016-04-01T09:30:00.1": "time",
        "AAA,12d,2016-04-01 09:30:00.1": "price",
        "# status heartbeat resume": "fields",
    }
    ticks = sorted((r["symbol"], r["price"]) for r in parse_ticks(lines, "fraction").collect())
    assert ticks == [("AAA", -12.0), ("AAA", 12.0), ("ODQ ", 43.0), ("odq", 41.0), ("ÅNH", 59.0)]
    assert parse_ticks(lines).count() + parse_rejects(lines).count() == len(values)


@pytest.mark.parametrize("dialect", ["fraction", "millis"])
def test_accepted_plus_rejected_is_everything(spark, sf001, dialect):
    lines = feed_plans.feed(spark, sf001)
    assert parse_ticks(lines, dialect).count() + parse_rejects(lines, dialect).count() == lines.count()


@pytest.mark.parametrize("dialect", ["fraction", "millis"])
def test_format_then_parse_gives_back_ticks(spark, sf001, dialect):
    ticks = plans.ticks(spark, sf001)
    lines = format_ticks(ticks, dialect, keep=("seq", "symbol", "tx_time", "price"))
    parsed = parse_ticks(lines, dialect, keep=("seq",))
    original = ticks.where(F.col("price").isNotNull() & ~F.isnan("price")).select("seq", "symbol", "tx_time", "price")
    assert parsed.count() == original.count()
    assert parsed.exceptAll(original).count() == 0


def test_price_text(spark):
    rows = [(1, "AAA", ts("2016-04-01 09:30:00.005"), p, None, None) for p in (12.0, 0.0, 253.54, 1e20, 1.5e-7)]
    ticks = spark.createDataFrame(rows, schemas.TICKS)
    texts = [r["value"].split(",")[1] for r in format_ticks(ticks, "millis").collect()]
    assert texts == ["12", "0", "253.54", "100000000000000000000", "0.00000015"]
    millis = [r["value"].split(".")[-1] for r in format_ticks(ticks, "millis").collect()]
    assert set(millis) == {"5"}


def test_prices_of_any_size_survive_formatting(spark):
    prices = [1e39, -1e39, 1.7976931348623157e308, 1e-40, 1.2345678901234567e-25, 12345678.9, 1e7, 5e-324, 0.001, 253.54]
    rows = [(i, "AAA", ts("2016-04-01 09:30:00.500"), p, None, None) for i, p in enumerate(prices)]
    lines = format_ticks(spark.createDataFrame(rows, schemas.TICKS), "fraction", keep=("seq",))
    assert lines.filter("value rlike '[eE]'").count() == 0
    back = parse_ticks(lines, "fraction", keep=("seq",)).orderBy("seq").collect()
    assert [r["price"] for r in back] == prices
