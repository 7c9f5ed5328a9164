"""Spelling variants against pairwise comparison.  All texts are made up for the tests."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tickbars.llm import spelling
from tickbars.llm.spelling import count_words, spelling_variants

DOCS = "doc_id long, text string, word string, n string"


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(texts):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [] for w in counts}
    for a, b in itertools.combinations(counts, 2):
        if _one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 5 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def _texts():
    rng = np.random.default_rng(8)
    stems = ["".join("abÉéßx"[i] for i in rng.integers(6, size=rng.integers(6, 9))) for _ in range(40)]
    for stem in stems:
        variants = {stem, stem[:3] + stem[4:], stem + "e", "Q" + stem[1:], stem[:-1] + "ÿ"}
        for word in sorted(variants):
            yield " ".join([word] * int(rng.choice([5, 6, 30, 160, 900])))
    yield from (None, "", "日本語 short ABCDEF-abcdef_abcdef1ABCDEF\nabcdeF", "x" * 5000)
    # many words with one beginning, one end and common grams
    yield " ".join(f"common{a}{b} {a}{b}common" for a in "abcdefghij" for b in "klmnop" for _ in range(5))


def test_variants_match_pairwise_comparison(spark, monkeypatch):
    texts = list(_texts())
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], DOCS).repartition(4)
    expected = _expected(texts)
    assert sum(v[1] != v[2] and v[1] is not None for v in expected.values()) > 0  # chains of forms occur
    for frequent in (32, 2):
        monkeypatch.setattr(spelling, "FREQUENT", frequent)
        found = {r[0]: tuple(r) for r in spelling_variants(count_words(docs)).collect()}
        assert found == expected
    assert spelling_variants(count_words(docs.limit(0))).collect() == []


def test_texts_from_a_function_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.arrow_udf("string")
    def same(texts):
        computed.add(len(texts))
        return texts

    docs = spark.createDataFrame([("plainly " * 5,), (None,), ("plainly",)], "text string")
    assert count_words(docs.select(same("text").alias("text"))).collect() == [("plainly", 6)]
    assert computed.value == 3
