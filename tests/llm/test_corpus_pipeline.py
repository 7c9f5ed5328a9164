"""The corpus pipeline: each stage's decisions take effect and columns stay."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns, name
        docs = corpus_pipeline.materialize(after, "stage")
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.filter("piece = 0").count() == counts[-1]
