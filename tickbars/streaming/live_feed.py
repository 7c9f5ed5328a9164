"""A simulated live feed: random-walk ticks sent second by second as text lines.

A rate source drives the stream; each micro-batch stands for a run of seconds, in real time or
faster.  What is sent depends on the seed alone: a second's ticks come from hashes, and each
symbol's last price is handed from one micro-batch to the next in a small table.  A micro-batch
that runs again after a restart finds its lines sent already.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.operators.lines import format_ticks
from tickbars.operators.synthetic import FLOOR, draw_ticks, first_price, tick_count
from tickbars.operators.walk import floored_walk
from tickbars.session import ensure_utc
from tickbars.sources import fs

SENT = "seq long, sent long, value string"


def _seconds(spark: SparkSession, start: dt.datetime, first: int, stop: int, seed: int) -> DataFrame:
    """Seconds ``first`` up to ``stop`` after ``start``, each with its number of ticks and that of all before it."""
    base = int(start.timestamp())
    counted = spark.range(stop).withColumn("second", F.timestamp_seconds(F.lit(base) + F.col("id")))
    counted = counted.withColumn("n", tick_count(F.col("second"), seed))
    earlier = counted.where(F.col("id") < first).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    before = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)  # one row for each second of a micro-batch
    now = counted.where(F.col("id") >= first)
    return now.select("second", "n", (F.coalesce(F.sum("n").over(before), F.lit(0)) + F.lit(earlier)).alias("_before"))


def send_seconds(
    spark: SparkSession, start: dt.datetime, first: int, stop: int, seed: int, folder: str, landing: str, number: int
) -> None:
    """Send one micro-batch: its lines as a delivery to ``landing``, and with their numbers to ``<folder>/sent``."""
    name = f"{number:06d}"
    delivery = f"{landing.rstrip('/')}/feed-{name}"
    if fs.exists(spark, delivery):
        return
    known = f"{folder}/prices/{number - 1:06d}"
    last = spark.read.parquet(known) if number else spark.createDataFrame([], "symbol string, last long")
    seconds = _seconds(spark, start, first, stop, seed).repartition(spark.sparkContext.defaultParallelism)
    ticks = draw_ticks(seconds, seed).join(F.broadcast(last), "symbol", "left")  # one row for each of 4,913 symbols
    ticks = ticks.withColumn("start", F.coalesce("last", first_price(F.col("symbol"), seed)))
    walked = floored_walk(ticks, "symbol", "seq", "step", "start", FLOOR, out="walk").persist()
    try:
        prices = walked.groupBy("symbol").agg(F.max_by("walk", "seq").alias("now"))
        prices.join(last, "symbol", "full").select("symbol", F.coalesce("now", "last").alias("last")).coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{folder}/prices/{name}")
        second = F.date_trunc("second", "tx_time")
        place = F.row_number().over(Window.partitionBy(second).orderBy("tx_time", "seq"))
        in_second = Window.partitionBy(second)
        sent = walked.withColumn("sent", (F.min("seq").over(in_second) + place - 1).cast("long"))
        lines = format_ticks(sent.withColumn("price", F.col("walk").cast("double")), "millis", keep=("seq", "sent"))
        lines.write.mode("overwrite").parquet(f"{folder}/sent/batch={number}")
        ordered = spark.read.schema(SENT).parquet(f"{folder}/sent/batch={number}").coalesce(1).sortWithinPartitions("sent")
        draft = f"{folder}/drafts/{uuid.uuid4().hex}"
        ordered.select("value").write.text(draft)
        fs.publish(spark, draft, delivery)
    finally:
        walked.unpersist()


def send_feed(
    spark: SparkSession, landing: str, folder: str, start: dt.datetime, seconds: int, seed: int,
    seconds_per_batch: int = 20, trigger: dict | None = None,
) -> None:
    """Send the ticks of ``seconds`` seconds from ``start`` on to ``landing``, and return when all are sent.

    ``folder`` holds the feed's checkpoint, last prices and numbered lines; starting again with
    it goes on where the feed stopped.  For real time, let the trigger last as long as a
    micro-batch's seconds; without a trigger the feed runs as fast as it can.  Read the lines
    with ``read_line_stream(spark, landing, fmt="text")``."""
    ensure_utc(spark)
    finished = threading.Event()
    fs.make_folder(spark, landing)

    def run(batch: DataFrame, number: int) -> None:
        first, last = batch.agg(F.min("value"), F.max("value")).first()
        if first is not None and first < seconds:
            send_seconds(batch.sparkSession, start, first, min(last + 1, seconds), seed, folder, landing, number)
        if last is not None and last + 1 >= seconds:
            finished.set()

    rate = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", seconds_per_batch).load()
    writer = rate.writeStream.foreachBatch(run).option("checkpointLocation", f"{folder}/checkpoint")
    query = (writer.trigger(**trigger) if trigger else writer).start()
    try:
        while not finished.wait(0.2):
            if not query.isActive:
                raise query.exception() or RuntimeError("the feed was stopped before all was sent")
    finally:
        query.stop()


def sent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines sent so far: ``seq`` in order of drawing, ``sent`` in order of sending, and ``value``."""
    return spark.read.schema(SENT).parquet(f"{folder}/sent").select("seq", "sent", "value")
