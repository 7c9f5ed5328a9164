"""A floored running total: the random-walk price rule of the tick generator.

Per key, in order, ``walk = max(floor, previous walk + step)`` starting from
``start``.  With prefix sums ``S`` of the steps this has the closed form
``walk_i = S_i + max(start, floor - min(S_1..S_i))``, so it needs running sums
and minimums, not a loop.

A plain window per key would put a busy symbol's whole history into one
task.  Instead the rows are cut into chunks of consecutive order values.  A
chunk acts on the walk as ``w -> T + max(w, c)`` (``T`` its step total, ``c``
the floor minus its least prefix sum), and such functions compose into the
same form.  So each chunk is walked locally, the small per-chunk summaries are
scanned per key to get the walk entering each chunk, and a join brings that
back to the rows.  No task holds more than one chunk of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 20


def floored_walk(
    df: DataFrame,
    key: str,
    order: str,
    step: str,
    start: int | str,
    floor: int = 1,
    out: str = "walk",
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Add column ``out``: the floored running total of ``step`` per ``key`` in
    ``order``.  ``order`` must be an integer column, unique within a key.
    ``start`` is a constant or a column holding each key's starting value."""
    start_col = F.col(start) if isinstance(start, str) else F.lit(start)
    floor_col = F.lit(floor)
    rows = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)))
    in_chunk = (
        Window.partitionBy(key, "_chunk")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = rows.withColumn("_sum", F.sum(step).over(in_chunk)).withColumn(
        "_low", F.min("_sum").over(in_chunk)
    )
    summary = local.groupBy(key, "_chunk").agg(
        F.sum(step).alias("_total"),
        F.min("_sum").alias("_least"),
        F.first(start_col, ignorenulls=True).alias("_start"),
    )
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sum_before = F.coalesce(F.sum("_total").over(earlier), F.lit(0))
    entering = summary.withColumn("_before", sum_before).select(
        key,
        "_chunk",
        (
            F.col("_before")
            + F.greatest(
                F.first("_start").over(Window.partitionBy(key).orderBy("_chunk")),
                F.max(floor_col - F.col("_least") - F.col("_before")).over(earlier),
            )
        ).alias("_enter"),
    )
    walked = local.join(entering, [key, "_chunk"]).withColumn(
        out,
        (F.col("_sum") + F.greatest(F.col("_enter"), floor_col - F.col("_low"))).cast("long"),
    )
    return walked.drop("_chunk", "_sum", "_low", "_enter")
