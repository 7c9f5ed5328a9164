"""Declared schemas of every table the library reads or writes.

Nothing is inferred: a reader given one of these schemas gets the same columns
and types whether the input is full, empty or missing some files.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BAR_KEY = ["symbol", "batch_time"]
TICK_KEY = ["symbol", "tx_time"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_COLUMNS = ["symbol", "batch_time", *PRICE_COLUMNS]
MERGEABLE_COLUMNS = [*BAR_COLUMNS, "open_time", "close_time"]


def _fields(*pairs) -> list[StructField]:
    return [StructField(name, dtype, True) for name, dtype in pairs]


# Tick history as loaded: arrival order, then the keyed tick columns.
TICKS = StructType(
    _fields(
        ("seq", LongType()),
        ("symbol", StringType()),
        ("tx_time", TimestampType()),
        ("price", DoubleType()),
        ("volume", IntegerType()),
        ("matched_by", StringType()),
    )
)

# The keyed tick table: one row per (symbol, tx_time).
TICK_TABLE = StructType(
    _fields(
        ("symbol", StringType()),
        ("tx_time", TimestampType()),
        ("price", DoubleType()),
        ("volume", IntegerType()),
        ("matched_by", StringType()),
    )
)

# Raw feed lines with the time they were received.
FEED_LINES = StructType(_fields(("recv_time", TimestampType()), ("value", StringType())))

# Parsed feed ticks.
FEED_TICKS = StructType(
    _fields(
        ("recv_time", TimestampType()),
        ("symbol", StringType()),
        ("tx_time", TimestampType()),
        ("price", DoubleType()),
    )
)

# A bar at any grain.
BARS = StructType(
    _fields(
        ("symbol", StringType()),
        ("batch_time", TimestampType()),
        ("open", DoubleType()),
        ("high", DoubleType()),
        ("low", DoubleType()),
        ("close", DoubleType()),
    )
)

# A bar that can be merged with another: it knows its first and last tick time.
MERGEABLE_BARS = StructType(
    BARS.fields + _fields(("open_time", TimestampType()), ("close_time", TimestampType()))
)

# The stored minute bar table as written by a keyed store, with its write time.
STORED_BARS = StructType(MERGEABLE_BARS.fields + _fields(("written_at", TimestampType())))

# Ticks as a stream's micro-batches appended them; later writes have greater ids.
TICK_ARCHIVE = StructType(
    _fields(
        ("write_id", LongType()), ("symbol", StringType()), ("tx_time", TimestampType()), ("price", DoubleType())
    )
)

# Numbered versions of the rolling snapshot in one table.
SNAPSHOT_VERSIONS = StructType(_fields(("version", LongType())) + MERGEABLE_BARS.fields)

# Lines rejected by the parser, with the first failing check.
REJECTS = StructType(
    _fields(("recv_time", TimestampType()), ("value", StringType()), ("reason", StringType()))
)

