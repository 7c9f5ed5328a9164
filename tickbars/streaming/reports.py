"""A report of what each micro-batch of a bar stream did, kept while the stream runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType, TimestampType

from tickbars.functions.buckets import bucket_start
from tickbars.operators.lines import parse_ticks

LATE = "3 minutes"
COUNTS = ("accepted", "rejected", "late", "bars", "duration_ms")
REPORT = StructType(
    [
        StructField("batch_id", LongType()),
        *(StructField(c, TimestampType()) for c in ("first_recv", "last_recv")),
        *(StructField(c, LongType()) for c in COUNTS),
        StructField("in_time", BooleanType()),
    ]
)


def batch_reporter(path: str, dialect: str = "fraction", trigger_ms: int = 30_000) -> Callable[[DataFrame, int, int], None]:
    """What :func:`tickbars.streaming.table_stream.stream_to_table` takes as ``report``.

    Each micro-batch with lines gets a row at ``path``: how many lines were accepted and
    rejected, how many of them were late (received more than 3 minutes after their minute
    began), how many bars they touch, and whether the work fitted the trigger.  A micro-batch
    that runs again replaces its row."""

    def report(lines: DataFrame, batch_id: int, duration_ms: int) -> None:
        minute = bucket_start("tx_time", "minute")
        ticks = parse_ticks(lines, dialect).select("recv_time", "symbol", minute.alias("minute"))
        accepted = ticks.agg(
            F.count("*").alias("accepted"),
            F.count_if(F.col("recv_time") > F.col("minute") + F.expr(f"INTERVAL {LATE}")).alias("late"),
            F.count_distinct("symbol", "minute").alias("bars"),
        ).first()
        received = lines.agg(F.count("*").alias("n"), F.min("recv_time").alias("a"), F.max("recv_time").alias("z")).first()
        if received["n"]:
            row = (
                batch_id, received["a"], received["z"], accepted["accepted"], received["n"] - accepted["accepted"],
                accepted["late"], accepted["bars"], duration_ms, duration_ms <= trigger_ms,
            )
            rows = lines.sparkSession.createDataFrame([row], REPORT).coalesce(1)
            rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")

    return report


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The rows written so far, one per micro-batch."""
    return spark.read.schema(REPORT).parquet(path).select(*REPORT.fieldNames())
