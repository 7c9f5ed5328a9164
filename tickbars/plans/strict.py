"""Strict loading of the feed: a bad price or time fails the whole interval it came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators.lines import line_outcome, parse_ticks
from tickbars.plans.feed import feed
from tickbars.session import scratch_path
from tickbars.sources.tables import write_table

INTERVAL = "30 seconds"


def load_report(lines: DataFrame, interval: str = INTERVAL) -> DataFrame:
    """Per interval of receive time: how many lines are good, bad or skipped, the first bad
    line, and whether the interval may load."""
    judged = lines.select(
        F.window("recv_time", interval)["start"].alias("batch_start"),
        "recv_time",
        "value",
        line_outcome(lines).alias("outcome"),
    )
    bad = F.col("outcome") == "bad"
    counts = [F.count_if(F.col("outcome") == kind).alias(kind) for kind in ("skipped", "bad", "good")]
    first_bad = F.min(F.when(bad, F.struct("recv_time", "value")))["value"].alias("first_bad")
    found = judged.groupBy("batch_start").agg(*counts, first_bad)
    status = F.when(F.col("bad") > 0, "failed").otherwise("loaded").alias("status")
    return found.select("batch_start", status, "skipped", "bad", "good", "first_bad")


def strict_load(lines: DataFrame, path: str, interval: str = INTERVAL) -> DataFrame:
    """Write the ticks of all intervals without a bad line to ``<path>/ticks``, by trade date.

    The report is written to ``<path>/report`` first and returned.  The parse itself fails on
    a bad line, so none can slip into the table."""
    load_report(lines, interval).write.mode("errorifexists").parquet(f"{path}/report")
    report = lines.sparkSession.read.parquet(f"{path}/report")
    timed = lines.withColumn("batch_start", F.window("recv_time", interval)["start"])
    # a value that depends on the join keeps the parse above it: below, it would meet the bad lines
    value = F.when(F.col("status") == "loaded", F.col("value")).alias("value")
    passed = timed.join(report.select("batch_start", "status"), "batch_start").select("recv_time", value)
    write_table(parse_ticks(passed, bad_lines="fail"), f"{path}/ticks", "tx_time")
    return report


def strict_feed_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole feed loaded strictly in intervals of 30 seconds; one report row per interval."""
    return strict_load(feed(spark, root), scratch_path(spark, "strict-load"))
