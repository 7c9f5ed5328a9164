"""OHLC bars: open, high, low and close per symbol and time bucket.

Open and close are the prices of the first and last tick under an explicit
ordering key, never the row order of the input: across a shuffle Spark keeps
no order, so ``first``/``last`` would be arbitrary.  The default key is
``(tx_time, seq)``; a feed without arrival numbers orders by
``(tx_time, recv_time, price)``.

Every bar here is one grouped aggregation, so Spark aggregates each task's
rows before the shuffle and a busy symbol sends one partial bar per bucket and
task, not its ticks.  A key of several columns plans as a sort-based
aggregate; a single timestamp key (``order=("tx_time",)``) keeps the hash
aggregate and is exact whenever tick times are unique per symbol.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.buckets import Grain, bucket_start, grain_name
from tickbars.functions.prices import is_finite_price
from tickbars.schemas import BAR_COLUMNS, MERGEABLE_COLUMNS

DEFAULT_ORDER = ("tx_time", "seq")
GRAINS = ("minute", "hour", "day")


def ordering_key(order: Sequence[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return cols[0] if len(cols) == 1 else F.struct(*cols)


def finite_ticks(ticks: DataFrame, price: str = "price") -> DataFrame:
    """Ticks whose price counts: not null, NaN or infinite."""
    return ticks.where(is_finite_price(price))


def with_bucket(ticks: DataFrame, grain: Grain = "minute", time_col: str = "tx_time") -> DataFrame:
    """Tag every tick with ``batch_time``, the start of its bucket."""
    return ticks.withColumn("batch_time", bucket_start(time_col, grain))


def bar_aggregates(
    order: Sequence[str | Column] = DEFAULT_ORDER,
    with_times: bool = False,
    price: str = "price",
    time_col: str = "tx_time",
) -> list[Column]:
    """The aggregate expressions of a bar, shared by batch and streaming jobs."""
    key = ordering_key(order)
    aggs = [
        F.min_by(price, key).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, key).alias("close"),
    ]
    if with_times:
        aggs += [F.min(time_col).alias("open_time"), F.max(time_col).alias("close_time")]
    return aggs


def ohlc(
    ticks: DataFrame,
    grain: Grain = "minute",
    order: Sequence[str | Column] = DEFAULT_ORDER,
    with_times: bool = False,
    price: str = "price",
    time_col: str = "tx_time",
) -> DataFrame:
    """Bars of ``ticks`` at ``grain``: one row per symbol and bucket holding at
    least one tick with a finite price.  ``with_times`` adds ``open_time`` and
    ``close_time``, the first and last counted tick time, which make the bar
    mergeable with another bar of the same key."""
    bars = (
        finite_ticks(ticks, price)
        .groupBy("symbol", bucket_start(time_col, grain).alias("batch_time"))
        .agg(*bar_aggregates(order, with_times, price, time_col))
    )
    return bars.select(*(MERGEABLE_COLUMNS if with_times else BAR_COLUMNS))


def ticks_as_bars(
    ticks: DataFrame, grain: Grain = "minute", keep: Sequence[str] = ("seq",)
) -> DataFrame:
    """Lift each tick with a finite price to a one-tick mergeable bar."""
    price = F.col("price")
    return finite_ticks(ticks).select(
        *keep,
        "symbol",
        bucket_start("tx_time", grain).alias("batch_time"),
        price.alias("open"),
        price.alias("high"),
        price.alias("low"),
        price.alias("close"),
        F.col("tx_time").alias("open_time"),
        F.col("tx_time").alias("close_time"),
    )


def combine_bars(
    bars: DataFrame,
    grain: Grain | None = None,
    disjoint: bool = False,
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Combine any number of mergeable bars per key into one.

    The combined bar opens with the bar of the least ``open_time`` and closes
    with the bar of the greatest ``close_time``; among bars tied on that time,
    the lowest open and the highest close win, so the result does not depend
    on the order or grouping of the inputs and combining a bar with itself
    changes nothing.  With ``grain`` the bars roll up into coarser buckets.
    ``disjoint=True`` declares that no two input bars of one output key share
    an open or close time (true for finer buckets rolled up), which lets the
    aggregation use a single timestamp key and stay hash based.
    """
    batch_time = bucket_start("batch_time", grain) if grain is not None else F.col("batch_time")
    if disjoint:
        open_key, close_key = F.col("open_time"), F.col("close_time")
    else:
        open_key = F.struct("open_time", "open")
        close_key = F.struct("close_time", "close")
    combined = bars.groupBy(*keys, batch_time.alias("batch_time")).agg(
        F.min_by("open", open_key).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", close_key).alias("close"),
        F.min("open_time").alias("open_time"),
        F.max("close_time").alias("close_time"),
    )
    return combined.select(*keys, *MERGEABLE_COLUMNS[1:])


def rollup_bars(bars: DataFrame, grain: Grain) -> DataFrame:
    """Roll mergeable bars up to a coarser ``grain`` without the ticks.

    Finer buckets never overlap in time, so open and close times are distinct
    between the bars that meet in one coarser bucket."""
    return combine_bars(bars, grain=grain, disjoint=True)


def rollup_plain_bars(bars: DataFrame, grain: Grain) -> DataFrame:
    """Roll bars without open and close times up to a coarser ``grain``.

    Finer buckets are disjoint and ordered in time, so the coarser bar opens
    with the bar of the least ``batch_time`` and closes with the greatest."""
    return (
        bars.groupBy("symbol", bucket_start("batch_time", grain).alias("batch_time"))
        .agg(
            F.min_by("open", "batch_time").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "batch_time").alias("close"),
        )
        .select(*BAR_COLUMNS)
    )


def ohlc_all_grains(
    ticks: DataFrame,
    grains: Sequence[Grain] = GRAINS,
    order: Sequence[str | Column] = DEFAULT_ORDER,
) -> DataFrame:
    """Mergeable bars at several grains from one aggregation of the ticks.

    The finest grain is aggregated from the ticks; each coarser one is rolled
    up from the one before.  Each level is hash-partitioned once on
    (symbol, next bucket): the same exchange feeds both this level's rows and
    the next roll-up, which then needs no shuffle of its own.  A coarse
    bucket holds a bounded number of finer bars (60 minutes in an hour), so
    this partitioning cannot be skewed.  Returns a ``grain`` column followed
    by the mergeable bar columns."""
    level = ohlc(ticks, grains[0], order=order, with_times=True)
    parts = []
    for grain, coarser in zip(grains, [*grains[1:], None]):
        if coarser is not None:
            level = level.repartition("symbol", bucket_start("batch_time", coarser))
        parts.append(level.select(F.lit(grain_name(grain)).alias("grain"), "*"))
        if coarser is not None:
            level = rollup_bars(level, coarser)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
