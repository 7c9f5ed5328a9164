"""Volume-weighted prices, daily movers and archive compaction."""

from __future__ import annotations

import os

import pytest

from tests.helpers import rows_of, ts
from tests.oracle import duck, run_sql, same_rows
from tickbars import schemas
from tickbars.plans import trades
from tickbars.sources.tables import read_table


@pytest.mark.parametrize(
    "job, sql, rtol",
    [
        (trades.volume_weighted_prices, trades.VOLUME_WEIGHTED_PRICES_SQL, 1e-12),
        (trades.day_movers, trades.DAY_MOVERS_SQL, 0),
        (trades.compacted_archive, trades.COMPACTED_ARCHIVE_SQL, 0),
    ],
)
def test_job_matches_sql(spark, sf001, job, sql, rtol):
    ok, message = same_rows(job(spark, sf001), run_sql(duck(sf001), sql), rtol)
    assert ok, message


def test_zero_volume_has_no_average(spark, workdir):
    rows = [
        (1, "AAA", ts("2016-04-01 09:30:01"), 10.0, 0, None),
        (2, "BBB", ts("2016-04-01 09:30:01"), 10.0, 1, None),
        (3, "BBB", ts("2016-04-01 09:30:02"), 20.0, 3, None),
        (4, "BBB", ts("2016-04-01 09:30:02"), 16.0, 3, None),
        (5, "CCC", ts("2016-04-01 09:30:02"), 16.0, None, None),
    ]
    spark.createDataFrame(rows, schemas.TICKS).write.parquet(os.path.join(workdir, "ticks.parquet"))
    found = trades.volume_weighted_prices(spark, workdir).where("grain = 'day'")
    assert [(r["symbol"], r["volume"], r["vwap"]) for r in found.orderBy("symbol").collect()] == [
        ("AAA", 0, None),
        ("BBB", 4, 14.5),
    ]


def test_compacting_again_changes_nothing(spark, workdir):
    at = ts("2016-05-09 10:00")
    rows = [(1, "AAA", at, 1.0), (2, "AAA", at, None), (1, "BBB", at, 3.0)]
    once, twice = (os.path.join(workdir, name) for name in ("once", "twice"))
    trades.compact_archive(spark.createDataFrame(rows, schemas.TICK_ARCHIVE), once)
    first = read_table(spark, once, schemas.TICK_ARCHIVE)
    trades.compact_archive(first, twice)
    assert rows_of(first, "symbol") == rows_of(read_table(spark, twice, schemas.TICK_ARCHIVE), "symbol")
    assert [r["price"] for r in first.orderBy("symbol").collect()] == [None, 3.0]


def test_missing_table_is_an_error(spark, workdir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        trades.day_movers(spark, os.path.join(workdir, "nowhere"))
