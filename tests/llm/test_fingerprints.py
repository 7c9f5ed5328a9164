"""Fingerprints against a tree built by hand.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import zlib

from pyspark.sql import functions as F

from tickbars.llm import fingerprints
from tickbars.llm.fingerprints import compare_with_edits, fingerprint, likeness, paragraph_changes

PROSE = "Every morning the grey dog walks by the bakery, and only later does the day begin for us. "
TEXTS = [
    "", "\n", "\n\n", "\n\n\n", "a", "one day\ntwo.\n\nthree, y", "x" * 63, "x" * 64, "x" * 65, "日本語の文章。的的\n🙂 é",
    PROSE * 40, "odd ; = , . : \\ $1 characters\n\n\n\nend\n", None,
]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(text):
    sections = []
    for section in (text or "").split("\n\n"):
        paragraphs = []
        for p in section.split("\n"):
            blocks, block = [], ""
            for c in p:
                block += c
                if c in fingerprints.ENDS or len(block) == 64:
                    blocks, block = [*blocks, block], ""
            blocks += [block] if block else []
            paragraphs.append(_sha(p)[:32] + "." + "".join(f"{zlib.crc32(b.encode()):08X}" for b in blocks))
        sections.append(_sha("".join(p[:32] for p in paragraphs))[:32] + "=" + ",".join(paragraphs))
    return _sha("".join(s[:32] for s in sections)) + ":" + ";".join(sections)


def test_fingerprints_match_a_tree_built_by_hand(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    found = rows.select("text", fingerprint(F.col("text")).alias("f")).collect()
    assert [r["f"] for r in found] == [_tree(r["text"]) for r in found]
    assert len({r["f"] for r in found}) == len(TEXTS) - 1  # null counts as empty


def test_texts_of_line_breaks_in_any_order(spark):
    for texts in itertools.permutations(["", "\n", "\n\n"]):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = compare_with_edits(docs).collect()
        assert len(found) == 3 and all(r["near_next"] == 0.0 for r in found)


def test_an_insertion_changes_only_its_surroundings(spark):
    words = [hashlib.md5(str(i).encode()).hexdigest()[:7] + "ydgnes"[i % 6] for i in range(400)]
    text = " ".join(words)
    pairs = [(text, "!" + text), (text, text[:1500] + "more" + text[1500:]), (text, text), (text, "day by day"), (None, "")]
    rows = spark.createDataFrame(pairs, "one string, other string")
    near = [r[0] for r in rows.select(likeness(*(fingerprint(F.col(c)) for c in rows.columns))).collect()]
    assert 0.95 < near[0] < 1 and 0.95 < near[1] < 1 and near[2:] == [1.0, 0.0, 1.0]


def test_moved_added_and_removed_paragraphs(spark):
    pairs = [
        (1, "a\nb", "b\na"), (2, "a\nb\nc", "a\nc"), (3, "a\nb", "a\nx\nb\nb"), (4, "a\n\nb", "a\n\nb"), (5, None, "a"),
    ]
    rows = spark.createDataFrame(pairs, "id long, one string, other string")
    prints = rows.withColumns({c: fingerprint(F.col(c)) for c in ("one", "other")})
    found = sorted((tuple(r) for r in paragraph_changes(prints).collect()), key=repr)
    assert found == [
        (1, "moved", 0, 1), (1, "moved", 1, 0), (2, "removed", 1, None),
        (3, "added", None, 1), (3, "added", None, 3), (5, "added", None, 0), (5, "removed", 0, None),
    ]
