"""Checks of stored data against its source, each with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.functions.buckets import bucket_start
from tickbars.operators.bars import bar_aggregates, ordering_key
from tickbars.plans.feed import FEED_ORDER, feed, feed_bars, feed_ticks
from tickbars.plans.feed_sql import FEED_MINUTE_BARS_SQL, FEED_TICKS_SQL, STORED_BARS_SQL
from tickbars.plans.stored import stored_bars

VALUES = [c for c in schemas.MERGEABLE_COLUMNS if c not in schemas.BAR_KEY]


def bar_differences(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """The keys on which two mergeable bar tables disagree, and how.

    ``finding`` is ``missing`` (expected only), ``no_ticks`` (stored only) or ``differs``; then
    ``differing`` names the columns.  Both tables have one row per key.  A null differs from
    any value."""
    sides = [df.select(*schemas.BAR_KEY, F.struct(*VALUES).alias(name)) for name, df in (("e", expected), ("s", stored))]
    both = sides[0].join(sides[1], list(schemas.BAR_KEY), "full")
    names = F.concat_ws(",", *[F.when(~F.col(f"e.{c}").eqNullSafe(F.col(f"s.{c}")), c) for c in VALUES])
    finding = F.when(F.col("s").isNull(), "missing").when(F.col("e").isNull(), "no_ticks").when(names != "", "differs")
    found = both.select(*schemas.BAR_KEY, finding.alias("finding"), names.alias("differing")).where("finding is not null")
    return found.withColumn("differing", F.when(F.col("finding") == "differs", F.col("differing")))


def audited_stored_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stored minute bars that are missing, have no ticks in the feed, or differ from its ticks."""
    return bar_differences(feed_bars(feed(spark, root)), stored_bars(spark, root))


AUDITED_STORED_BARS_SQL = f"""
    WITH e AS ({FEED_MINUTE_BARS_SQL}), s AS ({STORED_BARS_SQL}), compared AS (
        SELECT coalesce(e.symbol, s.symbol) AS symbol, coalesce(e.batch_time, s.batch_time) AS batch_time,
               CASE WHEN s.symbol IS NULL THEN 'missing' WHEN e.symbol IS NULL THEN 'no_ticks' ELSE 'differs' END AS finding,
               concat_ws(',', {", ".join(f"CASE WHEN e.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in VALUES)}) AS names
        FROM e FULL JOIN s ON e.symbol = s.symbol AND e.batch_time = s.batch_time
    )
    SELECT symbol, batch_time, finding, CASE WHEN finding = 'differs' THEN names END AS differing
    FROM compared WHERE names <> ''
"""


def late_corrections(ticks: DataFrame, grace: str = "3 minutes") -> DataFrame:
    """The minute bars that ``ticks`` received more than ``grace`` after their minute began have changed.

    ``published_`` prices come from the ticks received in time and are null if there were none;
    the others come from all ticks.  One aggregation gives both."""
    minute = bucket_start("tx_time", "minute")
    in_time = F.col("recv_time") <= minute + F.expr(f"INTERVAL {grace}")
    price, order = F.when(in_time, F.col("price")), F.when(in_time, ordering_key(FEED_ORDER))
    published = (F.min_by(price, order), F.max(price), F.min(price), F.max_by(price, order))
    bars = ticks.groupBy("symbol", minute.alias("batch_time")).agg(
        *(p.alias(f"published_{c}") for p, c in zip(published, schemas.PRICE_COLUMNS)),
        *bar_aggregates(order=FEED_ORDER),
        F.count_if(~in_time).alias("late_ticks"),
    )
    changed = [~F.col(c).eqNullSafe(F.col(f"published_{c}")) for c in schemas.PRICE_COLUMNS]
    return bars.where(changed[0] | changed[1] | changed[2] | changed[3])


def corrected_bars(spark: SparkSession, root: str) -> DataFrame:
    """Minute bars of the feed that late ticks changed, with published and final prices."""
    return late_corrections(feed_ticks(spark, root))


CORRECTED_BARS_SQL = f"""
    WITH t AS (
        SELECT *, date_trunc('minute', tx_time) AS minute,
               recv_time <= date_trunc('minute', tx_time) + INTERVAL 3 MINUTE AS in_time
        FROM ({FEED_TICKS_SQL}) f
    ), bars AS (
        SELECT symbol, minute AS batch_time,
               first(price ORDER BY tx_time, recv_time, price) FILTER (in_time) AS published_open,
               max(price) FILTER (in_time) AS published_high, min(price) FILTER (in_time) AS published_low,
               last(price ORDER BY tx_time, recv_time, price) FILTER (in_time) AS published_close,
               first(price ORDER BY tx_time, recv_time, price) AS open, max(price) AS high, min(price) AS low,
               last(price ORDER BY tx_time, recv_time, price) AS close, count(*) FILTER (NOT in_time) AS late_ticks
        FROM t GROUP BY 1, 2
    )
    SELECT * FROM bars
    WHERE {" OR ".join(f"{c} IS DISTINCT FROM published_{c}" for c in schemas.PRICE_COLUMNS)}
"""
