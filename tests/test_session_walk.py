"""The trading session filter, the floored walk, ordering and preview."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from tickbars.operators.walk import floored_walk


def test_walk_hand_case(spark):
    steps = [-1, -1, -1, 1, 0, 1]
    df = spark.createDataFrame([("AAA", i, s) for i, s in enumerate(steps)], "symbol string, seq long, step int")
    walked = [r["walk"] for r in floored_walk(df, "symbol", "seq", "step", start=2, floor=1).orderBy("seq").collect()]
    assert walked == [1, 1, 1, 2, 2, 3]


def _brute_walk(rows, start, floor):
    out, last = {}, {}
    for symbol, seq, step in sorted(rows, key=lambda r: (r[0], r[1])):
        value = max(floor, last.get(symbol, start) + step)
        last[symbol] = value
        out[seq] = value
    return out


def test_chunked_walk_equals_a_loop(spark):
    rng = random.Random(5)
    # One symbol holds most rows, so chunks, not symbols, bound the tasks.
    rows = [(rng.choice(["BIG"] * 8 + ["A", "B"]), seq, rng.choice([-1, 0, 1])) for seq in range(3000)]
    df = spark.createDataFrame(rows, "symbol string, seq long, step int")
    for chunk in (7, 100, 1 << 20):
        walked = floored_walk(df, "symbol", "seq", "step", start=3, floor=1, chunk=chunk)
        got = {r["seq"]: r["walk"] for r in walked.collect()}
        assert got == _brute_walk(rows, 3, 1)


def test_walk_with_a_start_per_key(spark):
    rows = [("A", 0, -1), ("A", 1, -1), ("B", 2, 1), ("B", 3, -1)]
    df = spark.createDataFrame(rows, "symbol string, seq long, step int").withColumn(
        "start", F.when(F.col("symbol") == "A", 5).otherwise(1)
    )
    got = {r["seq"]: r["walk"] for r in floored_walk(df, "symbol", "seq", "step", "start", chunk=2).collect()}
    assert got == {0: 4, 1: 3, 2: 2, 3: 1}
