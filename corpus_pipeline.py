"""Prepare a corpus for training: filter, deduplicate, mask secrets, mix and pack.

``run(spark, folder)`` applies the stages to ``<folder>/documents.parquet``.  Each stage
works on all that the one before it kept; its result is written under the shared
checkpoint folder and read again, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars.llm import mixing, near_duplicates, packing, quality, secret_scan
from tickbars.llm.common import materialize
from tickbars.llm.queries import tokenizer_file


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; the line model learns from ``<folder>/labels.parquet``."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return quality.keep_good(docs, quality.learn_line_model(docs, labels))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates by five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return secret_scan.mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeated_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents, placed in sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_poor),
    ("near-duplicates", drop_copies),
    ("secret scan", mask_secrets),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last stage over ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
