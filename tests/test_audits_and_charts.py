"""The audit of stored bars, and bars without gaps."""

from __future__ import annotations

import pytest

from tests.helpers import bars_df
from tests.oracle import duck, run_sql, same_rows
from tickbars.plans import audits


@pytest.mark.parametrize(
    "job, sql",
    [
        (audits.audited_stored_bars, audits.AUDITED_STORED_BARS_SQL),
    ],
)
def test_job_matches_sql(spark, sf0001, job, sql):
    found = job(spark, sf0001)
    assert found.count() > 0
    ok, message = same_rows(found, run_sql(duck(sf0001), sql))
    assert ok, message


def test_audit_names_what_differs(spark):
    at, times = "2016-05-02 09:30", ("2016-05-02 09:30:01", "2016-05-02 09:30:09")
    expected = bars_df(spark, [(s, at, 1, 3, 1, 2, *times) for s in ("EQUAL", "GONE", "NAN", "NULL")])
    stored = bars_df(
        spark,
        [
            ("EQUAL", at, 1, 3, 1, 2, *times),
            ("EXTRA", at, 1, 3, 1, 2, *times),
            ("NAN", at, 1, float("nan"), 1, 5, *times),
            ("NULL", at, None, 3, 1, 2, None, None),
        ],
    )
    found = {r["symbol"]: (r["finding"], r["differing"]) for r in audits.bar_differences(expected, stored).collect()}
    assert found == {
        "GONE": ("missing", None),
        "EXTRA": ("no_ticks", None),
        "NAN": ("differs", "high,close"),
        "NULL": ("differs", "open,open_time,close_time"),
    }
