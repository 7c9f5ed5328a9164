"""Stages and archives on tables with odd columns, ids and texts, all made up for the tests."""

from __future__ import annotations

import corpus_pipeline
from tickbars.llm import near_duplicates, warc

PROSE = "The {} river runs past old mills and meadows, and nobody in the village minds the noise of number {}.\n"
CLASHING = "doc_id long, text string, lang string, source string, mix string, _plan int, plan int, _found string, Found int, text_hash int, size string"


def _text(seed):
    return "".join(PROSE.format(chr(97 + (seed + i) % 26) * 3, seed * 100 + i) for i in range(12))


def test_stages_bear_any_columns_and_ids(spark, data_dir):
    rest = ("en", "a", "mix", 1, 2, "found", 3, 4, "size")
    secret = _text(4) + "token = AbCdEf0123456789xyz"
    rows = [(1, _text(1), *rest), (2, _text(1), *rest), (3, _text(3), *rest), (3, _text(7), *rest), (4, secret, *rest)]
    rows += [(None, _text(9), *rest), (5, None, *rest), (6, "", *[None] * 9), (7, _text(11), None, None, *rest[2:])]
    docs = spark.createDataFrame(rows, CLASHING)
    folder = f"{data_dir}/sf0.001"
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, table, folder)
            assert after.columns == docs.columns, name
            table = corpus_pipeline.materialize(after, "stage")
            if name == "near-duplicates" and table.count():
                assert sorted((r["doc_id"] or 0) for r in table.collect()) == [0, 1, 3, 3, 4, 7]
            if name == "secret scan" and table.count():
                assert "AbCdEf" not in table.filter("doc_id = 4").first()["text"]
        packed = corpus_pipeline.STAGES[-1][1](spark, table, folder)
        assert (packed.count() > 0) == (table.count() > 0)


def test_different_texts_with_one_id_both_stay(spark):
    docs = spark.createDataFrame([(1, _text(1)), (1, _text(5)), (1, _text(5)), (2, _text(5))], "doc_id long, text string")
    kept = {(r["doc_id"], r["text"]) for r in near_duplicates.drop_near_duplicates(docs).collect()}
    assert kept == {(1, _text(1)), (1, _text(5))}


def test_a_page_id_with_two_payloads_keeps_both(spark):
    rows = [(1, "u", "same"), (2, "u", "same"), (2, "u", "other"), (None, "u", "same"), (3, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = warc.archive_folder(spark)
    found = warc.read_records(warc.write_archives(pages, folder), folder).collect()
    shown = sorted(((r["page_id"], r["record_type"], r["payload"] and bytes(r["payload"])) for r in found), key=repr)
    assert shown == sorted(
        [(1, "response", b"same"), (2, "revisit", None), (2, "response", b"other"), (None, "response", b"same"), (3, "response", b"")],
        key=repr,
    )
