"""Names for what a streaming query writes.

Batch numbers start at 0 with every new checkpoint, so they don't tell two queries apart.
The query's id does: Spark keeps it in the checkpoint, so it survives a restart and is new
for a new checkpoint.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the query that owns ``checkpoint``; it is there once the query has started."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def write_name(query: str, batch_id: int) -> str:
    """One name per query and micro-batch; a replayed micro-batch gets the same."""
    return f"{query}-{batch_id}"
