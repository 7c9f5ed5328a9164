"""The text operators applied to a folder of tables, each over whole tables and whole texts.

Every function takes a session and a folder that holds ``documents``, ``labels``, ``pages``
and ``conversations`` as ``<name>.parquet``.  Tokenizer files come from the folder that
TOKENIZER_DIR names; every worker must be able to open them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm import chat, fingerprints, language, mixing, near_duplicates, packing, quality, quality_score
from tickbars.llm import secret_scan, warc
from tickbars.llm import token_counts as tokens


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether its lines are mostly content."""
    docs = _table(spark, folder, "documents")
    model = quality.learn_line_model(docs, _table(spark, folder, "labels"))
    return docs.select("doc_id", quality.quality_report("text", model).alias("r")).select("doc_id", "r.*")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and sentencepiece tokens of every document, marking those beyond 4096 tokens."""
    return tokens.token_counts(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of one and a half corpus sizes takes of every document, by source weight."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by two-word shingles, and the one that each group keeps."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=2)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read every record back through the index."""
    target = warc.archive_folder(spark)
    index = warc.write_archives(_table(spark, folder, "pages"), target)
    return warc.read_records(index, target, payload=False)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them; the rest is held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    model = language.learn_languages(docs.filter(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), language.predicted_language("text", model).alias("p")
    ).select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited form, with their likeness."""
    return fingerprints.compare_with_edits(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with their places."""
    return secret_scan.find_secrets(_table(spark, folder, "documents"))


def dialogue_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as each of its participants would train on it."""
    return chat.rotate_perspectives(_table(spark, folder, "conversations"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learnt from three quarters of them; the rest is held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    labels = _table(spark, folder, "labels").filter(~held_out)
    scored = quality_score.score_documents(docs, quality_score.learn_quality(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
