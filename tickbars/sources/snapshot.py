"""The rolling bar snapshot as numbered versions.

Each version is written into its own folder, ``<root>/version=<n>``, and is
complete once Spark's commit leaves ``_SUCCESS`` in it.  Readers take the
newest complete version, so a version half written by a stopped job is
never read, and a writer never overwrites the version it reads.  Beside
each version, ``<root>/_seen/version=<n>`` records the greatest tick time
seen when it was written, which drives expiry.

The same layout read as one table (``version`` as a column) is the
``bar_snapshot`` form: :func:`latest_of_table` picks its greatest version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tickbars import schemas
from tickbars.sources import fs

SEEN = StructType(
    [
        StructField("version", LongType(), True),
        StructField("seen", TimestampType(), True),
        StructField("write", StringType(), True),
    ]
)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version}"


def seen_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/_seen/version={version}"


def _numbers(spark: SparkSession, root: str) -> list[int]:
    """Version numbers that have a folder, newest first."""
    names = fs.child_names(spark, root)
    return sorted((int(n.split("=", 1)[1]) for n in names if n.startswith("version=")), reverse=True)


def _is_complete(spark: SparkSession, root: str, version: int) -> bool:
    return fs.is_complete(spark, version_path(root, version)) and fs.is_complete(spark, seen_path(root, version))


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers whose folder holds a committed write, ascending."""
    return [v for v in reversed(_numbers(spark, root)) if _is_complete(spark, root, v)]


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """The newest complete version, optionally only among those below ``below``."""
    numbers = (v for v in _numbers(spark, root) if below is None or v < below)
    return next((v for v in numbers if _is_complete(spark, root, v)), None)


def next_version(spark: SparkSession, root: str, write: str) -> int:
    """The number for the write named ``write``: one above the newest complete version, or
    that version itself if it came from the same write, which is then being repeated."""
    newest = latest_version(spark, root)
    if newest is None:
        return 0
    return newest if read_seen(spark, root, newest).first()["write"] == write else newest + 1


def drop_own_version(spark: SparkSession, root: str, version: int) -> None:
    """Remove a version that the caller has written in this run and no longer needs."""
    fs.remove_own(spark, version_path(root, version))
    fs.remove_own(spark, seen_path(root, version))


def read_version(spark: SparkSession, root: str, version: int | None) -> DataFrame:
    """The bars of one version; an absent version reads as empty."""
    if version is None:
        return spark.createDataFrame([], schemas.MERGEABLE_BARS)
    return spark.read.schema(schemas.MERGEABLE_BARS).parquet(version_path(root, version))


def read_seen(spark: SparkSession, root: str, version: int | None) -> DataFrame:
    """The one-row record of the greatest tick time seen at ``version``."""
    if version is None:
        return spark.createDataFrame([], SEEN)
    return spark.read.schema(SEEN).parquet(seen_path(root, version))


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete snapshot version; empty when there is none."""
    return read_version(spark, root, latest_version(spark, root))


def write_version(bars: DataFrame, seen: Column, root: str, version: int, write: str = "") -> None:
    """Write ``bars`` as ``version`` together with its ``seen`` time and the name of the write.

    The seen record goes first, so a version whose bars are committed always
    has one.  Rewriting a version (a replayed micro-batch) replaces it."""
    spark = bars.sparkSession
    record = spark.range(1).select(
        F.lit(version).cast("long").alias("version"), seen.alias("seen"), F.lit(write).alias("write")
    )
    record.write.mode("overwrite").parquet(seen_path(root, version))
    bars.select(*schemas.MERGEABLE_COLUMNS).write.mode("overwrite").parquet(
        version_path(root, version)
    )


def latest_of_table(versions: DataFrame) -> DataFrame:
    """Rows of the greatest version in a table with a ``version`` column,
    without that column; older versions are ignored even for keys the newest
    one lacks.  The greatest version is a scalar subquery, so the table is
    filtered where it is scanned."""
    newest = versions.select(F.max("version")).scalar()
    return versions.where(F.col("version") == newest).select(*schemas.MERGEABLE_COLUMNS)
