"""Reference SQL for the bar jobs over the tick history, written for DuckDB
over the same tables registered as views under their names.

Tests run each statement and compare its rows with the Spark job's rows.
Times come back as UTC timestamps without a zone.
"""

from __future__ import annotations

# Ticks whose price counts, with the trade time as a UTC timestamp.
_COUNTED_TICKS = """
    SELECT seq, symbol, timezone('UTC', tx_time) AS ts, price
    FROM ticks
    WHERE price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price)
"""


def _bars(bucket: str, with_times: bool = False, source: str = _COUNTED_TICKS) -> str:
    times = ", min(ts) AS open_time, max(ts) AS close_time" if with_times else ""
    return f"""
    SELECT symbol, {bucket} AS batch_time,
           first(price ORDER BY ts, seq) AS open, max(price) AS high,
           min(price) AS low, last(price ORDER BY ts, seq) AS close{times}
    FROM ({source}) t
    GROUP BY 1, 2
    """


MINUTE_BARS_SQL = _bars("date_trunc('minute', ts)")
HOUR_BARS_SQL = _bars("date_trunc('hour', ts)")
DAY_BARS_SQL = _bars("date_trunc('day', ts)")
FIFTEEN_MINUTE_BARS_SQL = _bars("time_bucket(INTERVAL '15 minutes', ts, TIMESTAMP '2000-01-01')")
MERGEABLE_MINUTE_BARS_SQL = _bars("date_trunc('minute', ts)", with_times=True)
HOUR_BARS_WITH_TIMES_SQL = _bars("date_trunc('hour', ts)", with_times=True)

ALL_GRAIN_BARS_SQL = " UNION ALL ".join(
    f"SELECT '{grain}' AS grain, * FROM ({_bars(f'date_trunc(\'{grain}\', ts)', True)})"
    for grain in ("minute", "hour", "day")
)

BATCH_BAR_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{grain}' AS grain, * FROM ({_bars(f'date_trunc(\'{grain}\', ts)')})"
    for grain in ("minute", "hour", "day")
)

SESSION_TICKS_SQL = """
    SELECT seq, symbol, timezone('UTC', tx_time) AS tx_time, price, volume, matched_by
    FROM ticks
    WHERE isodow(timezone('UTC', tx_time)) <= 5
      AND CAST(timezone('UTC', tx_time) AS TIME) >= TIME '09:30:00'
      AND CAST(timezone('UTC', tx_time) AS TIME) < TIME '16:30:00'
"""

SESSION_DAY_BARS_SQL = _bars(
    "date_trunc('day', ts)",
    source=f"SELECT * FROM ({_COUNTED_TICKS}) c "
    "WHERE isodow(ts) <= 5 AND CAST(ts AS TIME) >= TIME '09:30:00' "
    "AND CAST(ts AS TIME) < TIME '16:30:00'",
)

LATEST_TICKS_SQL = """
    SELECT seq, symbol, timezone('UTC', tx_time) AS tx_time, price, volume, matched_by
    FROM ticks
    QUALIFY row_number() OVER (PARTITION BY symbol, tx_time ORDER BY seq DESC) = 1
"""

HOUR_BARS_AFTER_KEY_COLLAPSE_SQL = _bars(
    "date_trunc('hour', ts)",
    source=f"""
    SELECT seq, symbol, tx_time AS ts, price FROM ({LATEST_TICKS_SQL}) l
    WHERE price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price)
    """,
)

TICKS_WITH_MINUTE_SQL = """
    SELECT seq, symbol, date_trunc('minute', timezone('UTC', tx_time)) AS batch_time, price
    FROM ticks
"""

ONE_TICK_BARS_SQL = f"""
    SELECT seq, symbol, date_trunc('minute', ts) AS batch_time,
           price AS open, price AS high, price AS low, price AS close,
           ts AS open_time, ts AS close_time
    FROM ({_COUNTED_TICKS}) t
"""

TICKS_BY_EVENT_TIME_SQL = """
    SELECT row_number() OVER (ORDER BY tx_time, seq) AS pos,
           seq, symbol, timezone('UTC', tx_time) AS tx_time, price, volume, matched_by
    FROM ticks
"""

BULK_LOADED_TICKS_SQL = f"""
    SELECT symbol, tx_time, price, volume, matched_by, CAST(tx_time AS DATE) AS dt
    FROM ({LATEST_TICKS_SQL}) l
"""

EXPORTED_TICKS_SQL = """
    SELECT seq, symbol, timezone('UTC', tx_time) AS tx_time, price, volume, matched_by
    FROM ticks
"""
