"""The tick table and the three bar tables as catalog tables.

Each table is created only if absent, as Parquet partitioned by ``dt`` at a
fixed folder, so creating again, or creating over a folder that already
holds data, changes neither rows nor schemas.  Spark tables have no primary
key, so each table records its key as the ``primary_key`` property.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tickbars.sources import fs

# The four tables: name, declared columns with types, and the key.
TABLES = {
    "transactions": (
        [("symbol", "STRING"), ("tx_time", "TIMESTAMP"), ("price", "DOUBLE"),
         ("volume", "INT"), ("matched_by", "STRING")],
        ["symbol", "tx_time"],
    ),
    "ohlc_1_min": (
        [("symbol", "STRING"), ("batch_time", "TIMESTAMP"), ("open", "DOUBLE"),
         ("high", "DOUBLE"), ("low", "DOUBLE"), ("close", "DOUBLE")],
        ["symbol", "batch_time"],
    ),
    "ohlc_1_hour": (
        [("symbol", "STRING"), ("batch_time", "TIMESTAMP"), ("open", "DOUBLE"),
         ("high", "DOUBLE"), ("low", "DOUBLE"), ("close", "DOUBLE")],
        ["symbol", "batch_time"],
    ),
    "ohlc_1_day": (
        [("symbol", "STRING"), ("batch_time", "TIMESTAMP"), ("open", "DOUBLE"),
         ("high", "DOUBLE"), ("low", "DOUBLE"), ("close", "DOUBLE")],
        ["symbol", "batch_time"],
    ),
}

CATALOGUE = StructType(
    [
        StructField("table_name", StringType(), True),
        StructField("column_name", StringType(), True),
        StructField("ordinal", IntegerType(), True),
        StructField("data_type", StringType(), True),
        StructField("key_position", IntegerType(), True),
    ]
)


def _quote(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def create_tables(spark: SparkSession, database: str, root: str) -> None:
    """Create the database and the four tables under ``root`` unless present."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    for name, (columns, key) in TABLES.items():
        cols = ", ".join(f"{_quote(c)} {t}" for c, t in columns)
        location = f"{root.rstrip('/')}/{name}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quote(database)}.{_quote(name)} "
            f"({cols}, dt DATE) USING parquet PARTITIONED BY (dt) "
            f"LOCATION '{location.replace(chr(39), chr(92) + chr(39))}' "
            f"TBLPROPERTIES ('primary_key' = '{','.join(key)}')"
        )
        if fs.has_data(spark, location):
            # Partition folders written outside the catalog become visible.
            spark.sql(f"MSCK REPAIR TABLE {_quote(database)}.{_quote(name)}")


def catalogue(spark: SparkSession, database: str) -> DataFrame:
    """One row per table and declared column: its 1-based ordinal, its type
    and its 1-based position in the table's key (null when not a key column).
    Partition columns added for storage are left out."""
    rows = []
    for name in TABLES:
        table = f"{database}.{name}"
        props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
        key = [k for k in props.get("primary_key", "").split(",") if k]
        columns = [c for c in spark.catalog.listColumns(name, database) if not c.isPartition]
        for ordinal, column in enumerate(columns, start=1):
            position = key.index(column.name) + 1 if column.name in key else None
            rows.append((name, column.name, ordinal, column.dataType.upper(), position))
    return spark.createDataFrame(rows, CATALOGUE)


def table_rows(spark: SparkSession, database: str, name: str) -> DataFrame:
    """The declared columns of one catalog table."""
    columns, _ = TABLES[name]
    return spark.table(f"{database}.{name}").select(*[F.col(c) for c, _ in columns])
