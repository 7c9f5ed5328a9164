"""The synthetic tick generator on a short period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tickbars.operators.synthetic import generate_ticks

# Friday 2016-04-01 and the weekend after it.
START, STOP = dt.date(2016, 4, 1), dt.date(2016, 4, 4)


def test_rates_symbols_and_prices(spark):
    ticks = generate_ticks(spark, START, STOP, seed=7).persist()
    per_second = ticks.groupBy(F.date_trunc("second", "tx_time").alias("s")).count()
    stats = per_second.agg(F.min("count"), F.max("count"), F.count("*")).first()
    assert 20 <= stats[0] and stats[1] <= 99
    assert stats[2] == 7 * 3600
    assert ticks.where(~F.col("symbol").rlike("^[A-Q]{3}$")).count() == 0
    assert ticks.where(F.weekday("tx_time") >= 5).count() == 0
    hours = ticks.agg(F.min(F.hour("tx_time")), F.max(F.hour("tx_time"))).first()
    assert hours == (9, 16)
    assert ticks.where((F.col("price") < 1) | (F.col("price") != F.floor("price"))).count() == 0
    seqs = ticks.agg(F.min("seq"), F.max("seq"), F.countDistinct("seq"), F.count("*")).first()
    assert seqs[0] == 1 and seqs[1] == seqs[2] == seqs[3]
    w = Window.partitionBy("symbol").orderBy("seq")
    jumps = ticks.withColumn("d", F.abs(F.col("price") - F.lag("price").over(w))).where("d > 1")
    assert jumps.count() == 0
    first = ticks.withColumn("r", F.row_number().over(w)).where("r = 1")
    assert first.where((F.col("price") < 9) | (F.col("price") > 200)).count() == 0
    ticks.unpersist()


def test_same_seed_same_rows_under_any_partitioning(spark):
    a = generate_ticks(spark, START, dt.date(2016, 4, 2), seed=3)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = generate_ticks(spark, START, dt.date(2016, 4, 2), seed=3).repartition(11)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    c = generate_ticks(spark, START, dt.date(2016, 4, 2), seed=4)
    assert a.exceptAll(c).count() > 0
