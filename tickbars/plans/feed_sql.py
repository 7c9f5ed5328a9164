"""Reference SQL for the feed and stored-bar jobs, written for DuckDB over
the same tables registered as views under their names.

The parse is spelled out step by step so that it can be checked against the
Spark expressions line by line: split on every comma, trim the price, demand
an ASCII decimal and a finite value, demand the exact time layout and a real
calendar second.
"""

from __future__ import annotations

from tickbars.plans.bars_sql import BULK_LOADED_TICKS_SQL

PRICE_RE = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}"


def _checked(dialect: str) -> str:
    fields_ok = "len(f) = 3" if dialect == "fraction" else "len(f) >= 3"
    if dialect == "fraction":
        extra = "CAST(rpad(substr(f[3], 21), 6, '0') AS BIGINT)"
    else:
        extra = "CAST(substr(f[3], 21) AS BIGINT) * 1000"
    return f"""
    SELECT recv_time, value, f, sym, p, sec,
           CASE WHEN NOT ({fields_ok}) THEN 'fields'
                WHEN sym = '' THEN 'symbol'
                WHEN p IS NULL THEN 'price'
                WHEN sec IS NULL THEN 'time' END AS reason,
           CASE WHEN sec IS NOT NULL THEN sec + to_microseconds({extra}) END AS ts
    FROM (
        SELECT recv_time, value, f, f[1] AS sym,
               CASE WHEN regexp_full_match(trim(f[2], ' '), '{PRICE_RE}')
                         AND isfinite(TRY_CAST(trim(f[2], ' ') AS DOUBLE))
                    THEN TRY_CAST(trim(f[2], ' ') AS DOUBLE) END AS p,
               CASE WHEN regexp_full_match(f[3], '{TIME_RE}')
                    THEN try_strptime(substr(f[3], 1, 19), '%Y-%m-%d %H:%M:%S') END AS sec
        FROM (SELECT recv_time, value, string_split(value, ',') AS f FROM feed_lines) s
    ) c
    """


def _ticks(dialect: str) -> str:
    return f"""
    SELECT timezone('UTC', recv_time) AS recv_time, sym AS symbol, ts AS tx_time, p AS price
    FROM ({_checked(dialect)}) k WHERE reason IS NULL
    """


def _rejects(dialect: str) -> str:
    return f"""
    SELECT timezone('UTC', recv_time) AS recv_time, value, reason
    FROM ({_checked(dialect)}) k WHERE reason IS NOT NULL
    """


FEED_TICKS_SQL = _ticks("fraction")
FEED_TICKS_MILLIS_SQL = _ticks("millis")
FEED_REJECTS_SQL = _rejects("fraction")
FEED_REJECTS_MILLIS_SQL = _rejects("millis")


def _feed_bars(ticks_sql: str, bucket: str = "minute") -> str:
    return f"""
    SELECT symbol, date_trunc('{bucket}', tx_time) AS batch_time,
           first(price ORDER BY tx_time, recv_time, price) AS open, max(price) AS high,
           min(price) AS low, last(price ORDER BY tx_time, recv_time, price) AS close,
           min(tx_time) AS open_time, max(tx_time) AS close_time
    FROM ({ticks_sql}) t GROUP BY 1, 2
    """


FEED_MINUTE_BARS_SQL = _feed_bars(FEED_TICKS_SQL)
FEED_MINUTE_BARS_MILLIS_SQL = _feed_bars(FEED_TICKS_MILLIS_SQL)
FEED_HOUR_BARS_MILLIS_SQL = _feed_bars(FEED_TICKS_MILLIS_SQL, "hour")

STORED_BARS_SQL = """
    SELECT symbol, timezone('UTC', batch_time) AS batch_time, open, high, low, close,
           timezone('UTC', open_time) AS open_time, timezone('UTC', close_time) AS close_time
    FROM stored_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, batch_time ORDER BY written_at DESC) = 1
"""

BARS_IN_ORC_AND_JSON_SQL = f"""
    SELECT format, b.* FROM ({STORED_BARS_SQL}) b, (VALUES ('orc'), ('json')) f(format)
"""

STRICT_LOAD_REPORT_SQL = f"""
    WITH judged AS (
        SELECT timezone('UTC', time_bucket(INTERVAL 30 SECONDS, recv_time)) AS batch_start, recv_time, value,
               CASE WHEN reason IS NULL THEN 'good' WHEN reason = 'fields' THEN 'skipped' ELSE 'bad' END AS outcome
        FROM ({_checked("fraction")}) k
    )
    SELECT batch_start, CASE WHEN count(*) FILTER (outcome = 'bad') > 0 THEN 'failed' ELSE 'loaded' END AS status,
           count(*) FILTER (outcome = 'skipped') AS skipped, count(*) FILTER (outcome = 'bad') AS bad,
           count(*) FILTER (outcome = 'good') AS good,
           first(value ORDER BY recv_time, value) FILTER (outcome = 'bad') AS first_bad
    FROM judged GROUP BY 1
"""

SNAPSHOT_LATEST_SQL = """
    SELECT symbol, timezone('UTC', batch_time) AS batch_time, open, high, low, close,
           timezone('UTC', open_time) AS open_time, timezone('UTC', close_time) AS close_time
    FROM bar_snapshot
    WHERE version = (SELECT max(version) FROM bar_snapshot)
"""

FIRST_BARS_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY CAST(symbol AS BLOB), batch_time) AS INTEGER) AS rank, *
    FROM ({STORED_BARS_SQL}) s
    ORDER BY CAST(symbol AS BLOB), batch_time
    LIMIT 20
"""

RECENT_BARS_SQL = f"""
    SELECT * FROM ({STORED_BARS_SQL}) s
    WHERE batch_time > (SELECT max(close_time) FROM ({STORED_BARS_SQL}) m) - INTERVAL 2 MINUTE
"""


def _merge(new_sql: str, stored_sql: str, how: str, on_tie: str) -> str:
    open_cmp = "<" if on_tie == "incoming" else "<="
    close_cmp = ">=" if on_tie == "stored" else ">"
    join = "LEFT JOIN" if how == "left" else "FULL OUTER JOIN"
    take_open = f"(s.open_time IS NOT NULL AND s.open IS NOT NULL AND s.open_time {open_cmp} n.open_time)"
    take_close = (
        f"(s.close_time IS NOT NULL AND s.close IS NOT NULL AND s.close_time {close_cmp} n.close_time)"
    )

    def pick(merged: str, name: str) -> str:
        return (
            f"CASE WHEN n.symbol IS NOT NULL AND s.symbol IS NOT NULL THEN {merged} "
            f"WHEN n.symbol IS NOT NULL THEN n.{name} ELSE s.{name} END AS {name}"
        )

    return f"""
    SELECT coalesce(n.symbol, s.symbol) AS symbol, coalesce(n.batch_time, s.batch_time) AS batch_time,
           {pick(f"CASE WHEN {take_open} THEN s.open ELSE n.open END", "open")},
           {pick("greatest(s.high, n.high)", "high")},
           {pick("least(s.low, n.low)", "low")},
           {pick(f"CASE WHEN {take_close} THEN s.close ELSE n.close END", "close")},
           {pick(f"CASE WHEN {take_open} THEN s.open_time ELSE n.open_time END", "open_time")},
           {pick(f"CASE WHEN {take_close} THEN s.close_time ELSE n.close_time END", "close_time")}
    FROM ({new_sql}) n {join} ({stored_sql}) s
      ON n.symbol = s.symbol AND n.batch_time = s.batch_time
    """


MERGED_TOUCHED_BARS_SQL = _merge(FEED_MINUTE_BARS_SQL, STORED_BARS_SQL, "left", "arrival")
MERGED_BAR_TABLE_SQL = _merge(FEED_MINUTE_BARS_SQL, STORED_BARS_SQL, "full", "arrival")
MERGED_NEW_WINS_TIES_SQL = _merge(FEED_MINUTE_BARS_SQL, STORED_BARS_SQL, "full", "incoming")
MERGED_STORED_WINS_TIES_SQL = _merge(FEED_MINUTE_BARS_SQL, STORED_BARS_SQL, "full", "stored")

UPSERTED_BAR_TABLE_SQL = f"""
    SELECT * FROM ({FEED_MINUTE_BARS_SQL}) n
    UNION ALL
    SELECT s.* FROM ({STORED_BARS_SQL}) s
    WHERE NOT EXISTS (
        SELECT 1 FROM ({FEED_MINUTE_BARS_SQL}) n2
        WHERE n2.symbol = s.symbol AND n2.batch_time = s.batch_time
    )
"""

# The rolling snapshot after the whole feed: the newest stored snapshot merged
# with the feed's bars, keeping bars later than the last tick minus 2 minutes.
SNAPSHOT_AFTER_FEED_SQL = f"""
    SELECT * FROM ({_merge(FEED_MINUTE_BARS_SQL, SNAPSHOT_LATEST_SQL, "full", "arrival")}) m
    WHERE batch_time > (SELECT max(tx_time) FROM ({FEED_TICKS_SQL}) t) - INTERVAL 2 MINUTE
"""

# The tick archive after the whole feed: per key the tick received last,
# the higher price among equal receive times.
TICK_ARCHIVE_SQL = f"""
    SELECT symbol, tx_time, price FROM ({FEED_TICKS_SQL}) t
    QUALIFY row_number() OVER (PARTITION BY symbol, tx_time ORDER BY recv_time DESC, price DESC) = 1
"""

# The tick history after it took over that archive: the archive's price wins, the rest stays.
HISTORY_WITH_ARCHIVE_SQL = f"""
    SELECT coalesce(a.symbol, h.symbol) AS symbol, coalesce(a.tx_time, h.tx_time) AS tx_time,
           CASE WHEN a.symbol IS NULL THEN h.price ELSE a.price END AS price, volume, matched_by,
           CAST(coalesce(a.tx_time, h.tx_time) AS DATE) AS dt
    FROM ({TICK_ARCHIVE_SQL}) a
    FULL JOIN ({BULK_LOADED_TICKS_SQL}) h ON a.symbol = h.symbol AND a.tx_time = h.tx_time
"""


def _price_text(col: str) -> str:
    return (
        f"CASE WHEN {col} = floor({col}) AND abs({col}) < 1e18 "
        f"THEN CAST(CAST({col} AS BIGINT) AS VARCHAR) ELSE CAST({col} AS VARCHAR) END"
    )


_FINITE_TICKS = """
    SELECT seq, symbol, timezone('UTC', tx_time) AS ts, price FROM ticks
    WHERE price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price)
"""

TICK_LINES_FRACTION_SQL = f"""
    SELECT seq, symbol || ',' || {_price_text("price")} || ',' || strftime(ts, '%Y-%m-%d %H:%M:%S.%f') AS value
    FROM ({_FINITE_TICKS}) t
"""

TICK_LINES_MILLIS_SQL = f"""
    SELECT seq, symbol || ',' || {_price_text("price")} || ',' || strftime(ts, '%Y-%m-%d %H:%M:%S')
           || '.' || CAST(CAST(floor((microsecond(ts) % 1000000) / 1000) AS BIGINT) AS VARCHAR) AS value
    FROM ({_FINITE_TICKS}) t
"""
