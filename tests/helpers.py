"""Small builders for hand-made test rows."""

from __future__ import annotations

import datetime as dt

from tickbars import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """``"2016-04-01 09:30:20.000"`` as an aware UTC datetime."""
    text = text.strip()
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)


def naive(value: dt.datetime) -> dt.datetime:
    """A datetime as Spark returns it in a UTC session: naive UTC."""
    if value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return value


def ticks_df(spark, rows):
    """Ticks from ``(seq, symbol, time text, price)`` tuples."""
    data = [(seq, sym, ts(t), None if p is None else float(p), None, None) for seq, sym, t, p in rows]
    return spark.createDataFrame(data, schemas.TICKS)


def bars_df(spark, rows, mergeable=True):
    """Bars from ``(symbol, batch_time, open, high, low, close[, open_time, close_time])``."""
    data = []
    for r in rows:
        sym, bt, *rest = r
        prices = [None if v is None else float(v) for v in rest[:4]]
        times = [None if v is None else ts(v) for v in rest[4:6]]
        data.append((sym, ts(bt), *prices, *times))
    return spark.createDataFrame(data, schemas.MERGEABLE_BARS if mergeable else schemas.BARS)


def rows_of(df, *order):
    """Collected rows as tuples in a stable order."""
    return [tuple(r) for r in df.orderBy(*(order or df.columns)).collect()]
