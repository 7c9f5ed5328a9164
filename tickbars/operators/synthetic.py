"""A large synthetic tick table at the rates of the live feed, reproducible
from a seed.

For every second of the trading session (09:30:00 up to 16:30:00, Monday to
Friday) in a period there are 20 to 99 ticks.  Each tick is 0 to 999 ms into
its second, has a symbol of three letters A to Q, and a whole-number price
that follows a floored random walk per symbol: it starts from a value in 10
to 199, moves by -1, 0 or +1 per tick (the first tick too) and never falls
below 1.  ``seq`` numbers the ticks in draw order, by second then draw.

Every random draw is a hash of (seed, draw identity, field), so the same
seed gives the same rows under any partitioning; nothing is drawn with a
stateful generator.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.operators.walk import floored_walk

# The feed's rates and ranges.
MIN_TICKS, MAX_TICKS = 20, 99  # ticks per second, inclusive
LETTERS, FIRST_LETTER = 17, "A"  # symbols are three letters from A to Q
START_LOW, START_HIGH = 10, 199  # first price of a symbol, before its first step
SESSION_OPEN = dt.time(9, 30)
SESSION_SECONDS = 7 * 3600  # 09:30:00 up to 16:30:00
FLOOR = 1
ROWS_PER_TASK = 1_000_000


def _draw(seed: int, identity: Column, field: str, size: int) -> Column:
    """A uniform integer in ``[0, size)`` from the hash of its identity."""
    return F.pmod(F.xxhash64(F.lit(seed), identity, F.lit(field)), F.lit(size))


def session_seconds(spark: SparkSession, start: dt.date, stop: dt.date) -> DataFrame:
    """One row per session second of the weekdays in ``[start, stop)``:
    ``day`` (0-based day number) and ``second`` (the timestamp)."""
    days = (stop - start).days
    first = dt.datetime.combine(start, SESSION_OPEN, tzinfo=dt.timezone.utc)
    base_us = int(first.timestamp()) * 1_000_000
    grid = spark.range(days * SESSION_SECONDS).select(
        (F.col("id") / F.lit(SESSION_SECONDS)).cast("long").alias("day"),
        (F.col("id") % F.lit(SESSION_SECONDS)).alias("offset"),
    )
    second = F.timestamp_micros(
        F.lit(base_us) + F.col("day") * F.lit(86_400_000_000) + F.col("offset") * F.lit(1_000_000)
    )
    return grid.select("day", "offset", second.alias("second")).where(F.weekday("second") < 5)


def tick_count(second: Column, seed: int) -> Column:
    """How many ticks a second has."""
    return (F.lit(MIN_TICKS) + _draw(seed, F.unix_seconds(second), "count", MAX_TICKS - MIN_TICKS + 1)).cast("long")


def first_price(symbol: Column, seed: int) -> Column:
    """A symbol's price before its first step."""
    return F.lit(START_LOW) + _draw(seed, symbol, "start", START_HIGH - START_LOW + 1)


def draw_ticks(seconds: DataFrame, seed: int) -> DataFrame:
    """``n`` ticks for each ``second``, numbered after the ``_before`` earlier ones:
    ``seq``, ``symbol``, ``tx_time`` and the price's ``step``."""
    draws = seconds.select(
        "second", "_before", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("_draw")
    ).select("second", (F.col("_before") + F.col("_draw")).cast("long").alias("seq"))
    letters = [
        F.char(F.lit(ord(FIRST_LETTER)) + _draw(seed, F.col("seq"), f"letter{i}", LETTERS))
        for i in range(3)
    ]
    millis = _draw(seed, F.col("seq"), "millis", 1000)
    return draws.select(
        "seq",
        F.concat(*letters).alias("symbol"),
        F.timestamp_micros(F.unix_micros("second") + millis * F.lit(1000)).alias("tx_time"),
        (_draw(seed, F.col("seq"), "step", 3) - F.lit(1)).cast("int").alias("step"),
    )


def generate_ticks(spark: SparkSession, start: dt.date, stop: dt.date, seed: int) -> DataFrame:
    """Synthetic ticks for the session seconds of ``[start, stop)``:
    ``seq``, ``symbol``, ``tx_time`` and ``price``."""
    seconds = session_seconds(spark, start, stop)
    seconds = seconds.withColumn("n", tick_count(F.col("second"), seed))
    # seq numbers ticks by second then draw: the ticks before a second are the
    # ticks of earlier days plus those of earlier seconds of its own day.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    day_offsets = (
        seconds.groupBy("day")
        .agg(F.sum("n").alias("_day_n"))
        .select("day", F.coalesce(F.sum("_day_n").over(earlier), F.lit(0)).alias("_day_offset"))
    )
    within_day = Window.partitionBy("day").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    numbered = (
        seconds.withColumn("_in_day", F.coalesce(F.sum("n").over(within_day), F.lit(0)))
        .join(F.broadcast(day_offsets), "day")
        .select("second", "n", (F.col("_day_offset") + F.col("_in_day")).alias("_before"))
    )
    # The seconds table is tiny, but each second becomes ~60 ticks: spread the
    # seconds so that the expanded rows fill tasks of about a million rows.
    weekdays = sum(1 for d in range((stop - start).days) if (start + dt.timedelta(days=d)).weekday() < 5)
    expected = weekdays * SESSION_SECONDS * (MIN_TICKS + MAX_TICKS) // 2
    parts = max(spark.sparkContext.defaultParallelism, -(-expected // ROWS_PER_TASK))
    numbered = numbered.repartition(parts)
    ticks = draw_ticks(numbered, seed)
    walked = floored_walk(
        ticks.withColumn("start", first_price(F.col("symbol"), seed)), "symbol", "seq", "step", "start", FLOOR, out="walk"
    )
    return walked.select("seq", "symbol", "tx_time", F.col("walk").cast("double").alias("price"))
