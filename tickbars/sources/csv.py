"""CSV export with a header that reads back to the same rows.

Timestamps are written in UTC with exactly six fraction digits, so
microseconds survive the round trip; nulls are empty fields, empty texts are
``""``, NaN is ``NaN``, white space stays as it is, and fields holding a comma, a quote or a line break are quoted with quotes
doubled inside (RFC 4180), so long free-text values come back whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tickbars.functions.lines import MICRO_FORMAT

CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": MICRO_FORMAT,
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
}

# Spark would read "" and an empty field alike; this stands for "" while reading.
_EMPTY_TEXT = "\0"


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files with a header line."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by :func:`export_csv` with a declared schema.
    Quoted line breaks are allowed, so each file is read by one task."""
    rows = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, emptyValue=_EMPTY_TEXT)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    texts = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    return rows.withColumns({c: F.when(F.col(c) == _EMPTY_TEXT, "").otherwise(F.col(c)) for c in texts})
