"""The synthetic tick job: a month of generated ticks written as a table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.operators.synthetic import generate_ticks
from tickbars.plans.bars import ticks
from tickbars.session import scratch_path
from tickbars.sources.tables import partitioned_schema, read_table, write_table

SEED = 42


def month_of(day: dt.date) -> tuple[dt.date, dt.date]:
    """The calendar month holding ``day``: its first day and the next month's."""
    first = day.replace(day=1)
    following = (first + dt.timedelta(days=32)).replace(day=1)
    return first, following


def synthetic_month(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Generate the UTC calendar month of the earliest tick in the history as
    a synthetic tick table partitioned by trade date, and read it back."""
    earliest = ticks(spark, root).select(F.min("tx_time")).first()[0]
    start, stop = month_of(earliest.date())
    path = scratch_path(spark, "synthetic-ticks")
    write_table(generate_ticks(spark, start, stop, seed), path, "tx_time")
    schema = partitioned_schema(schemas.TICKS)
    return read_table(spark, path, schema).select("seq", "symbol", "tx_time", "price")
