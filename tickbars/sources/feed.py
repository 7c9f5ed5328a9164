"""Feed files: writing lines as text, landing them one file per trigger, and
reading a landing folder as a stream.

A landing folder receives one file per delivery.  Its lines carry no
sequence number, so a file's receive order is its modification time and,
inside a text file, the line's position.  Parquet landing files carry
``recv_time`` themselves.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.sources import fs


def write_lines(lines: DataFrame, path: str, value: str = "value") -> None:
    """Write the ``value`` column as text files, keeping the row order of
    each partition (partition ``i`` becomes file ``part-i``)."""
    lines.select(value).write.mode("errorifexists").text(path)


def land_slices(
    ordered: DataFrame,
    path: str,
    slice_col: str,
    order: str | list[str],
    fmt: str = "text",
    columns: tuple[str, ...] = ("value",),
) -> int:
    """Land ``ordered`` rows as one file per value of ``slice_col``, in
    ascending slice order, each file sorted by ``order``: a stored feed
    replayed as deliveries to a landing folder.

    Files are written one after another so that their modification times,
    which a file stream uses to order its input, follow the slices.  Text
    files hold the first of ``columns``; Parquet files hold all of them.
    Returns the number of files written."""
    order = [order] if isinstance(order, str) else list(order)
    slices = [r[0] for r in ordered.select(slice_col).distinct().orderBy(slice_col).collect()]
    for i, s in enumerate(slices):
        part = ordered.where(F.col(slice_col) == F.lit(s)).repartition(1).sortWithinPartitions(*order)
        target = f"{path.rstrip('/')}/delivery-{i:06d}"
        if fmt == "text":
            part.select(columns[0]).write.mode("errorifexists").text(target)
        else:
            part.select(*columns).write.mode("errorifexists").format(fmt).save(target)
    return len(slices)


def stage_deliveries(lines: DataFrame, path: str, lines_per_file: int = 1_000_000, fewest: int = 1) -> list[str]:
    """Write a stored feed as Parquet files of about ``lines_per_file`` lines, in one parallel job.

    Lines with the same receive time stand in one file.  Returns the files in order of receive
    time, ready for :func:`deliver`; if the times allow it, their number is a multiple of ``fewest``."""
    files = fewest * max(1, math.ceil(lines.count() / (fewest * lines_per_file)))
    ordered = lines.select("recv_time", "value").repartitionByRange(files, "recv_time")
    ordered.sortWithinPartitions("recv_time").write.mode("errorifexists").parquet(path)
    names = fs.file_names(lines.sparkSession, path)
    return [f"{path.rstrip('/')}/{n}" for n in sorted(names) if n.startswith("part-")]


def deliver(spark: SparkSession, files: list[str], landing: str) -> None:
    """Move staged ``files`` to the landing folder one after another.

    Their modification times rise, and streams read a landing folder in that order."""
    now = time.time_ns() // 1_000_000
    for i, file in enumerate(files):
        fs.move_file(spark, file, f"{landing.rstrip('/')}/deliveries/{file.rsplit('/', 1)[1]}", now + i)


def land_history(
    lines: DataFrame, path: str, time_col: str, ties: list[str], lines_per_file: int = 1_000_000
) -> None:
    """Land a history of lines as text files of bounded size, written in one job.

    The lines stand in the order of ``time_col`` and ``ties``, within a file and from file to
    file, and the files' times rise.  A stream that reads one file after another so receives the
    history in trade-time order: no tick is late, and its state may expire."""
    ordered = lines.repartitionByRange(F.unix_millis(time_col)).sortWithinPartitions(time_col, *ties)
    staged = f"{path.rstrip('/')}-staged"
    ordered.select("value").write.option("maxRecordsPerFile", lines_per_file).mode("errorifexists").text(staged)
    names = sorted(n for n in fs.file_names(lines.sparkSession, staged) if n.startswith("part-"))
    deliver(lines.sparkSession, [f"{staged}/{n}" for n in names], path)


def _file_columns() -> list[Column]:
    return [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("file_time")]


def read_line_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    files_per_trigger: int = 1,
    **options,
) -> DataFrame:
    """A landing folder as a stream of lines with ``recv_time``, ``line_no``
    and ``value``.

    Deliveries are the folders directly below ``path``.  ``fmt="parquet"``
    reads files holding ``recv_time`` and ``value``; ``line_no`` is 0.  ``fmt="text"`` reads plain text deliveries below
    ``path``: ``recv_time`` is the file's modification time and ``line_no``
    the 0-based line position, so ties on trade time keep delivery order.
    Both add ``file`` and ``file_time``, the path and modification time of the line's file.
    ``fmt="socket"`` reads lines from a socket (``host``/``port`` options);
    it cannot be replayed and gives every line of a trigger the same
    receive time.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_trigger)
    if fmt == "parquet":
        lines = reader.schema(schemas.FEED_LINES).options(**options).parquet(f"{path.rstrip('/')}/*/*.parquet")
        return lines.select("recv_time", F.lit(0).alias("line_no"), "value", *_file_columns())
    if fmt == "text":
        # Each file is read whole so every line keeps its position.
        files = (
            reader.options(**options)
            .text(f"{path.rstrip('/')}/*/*.txt", wholetext=True)
            .select("value", F.col("_metadata.file_modification_time").alias("recv_time"), *_file_columns())
        )
        text = F.regexp_replace("value", r"\n$", "")
        return files.select(
            "recv_time", F.posexplode(F.split(text, "\n", -1)).alias("line_no", "value"), "file", "file_time"
        )
    if fmt == "socket":
        lines = spark.readStream.format("socket").options(**options).load()
        return lines.select(F.current_timestamp().alias("recv_time"), F.lit(0).alias("line_no"), "value")
    raise ValueError(f"unsupported feed format: {fmt!r}")
