"""The line model and the scores built on it.  All texts are made up for the tests."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickbars.llm import quality, queries
from tickbars.llm.line_model import LineModel, fit_line_model, mixed_texts
from tickbars.llm.quality_score import learn_quality, quality_score, score_documents, with_neighbours

PROSE = "The quiet river runs past old mills and meadows, and nobody in the village minds the noise."
MENU = "HOME | ABOUT | $$$ CLICK | CLICK | CLICK | &&& | >>> LOGIN <<< | *** | ### !!! | HOME | HOME"


def test_line_probabilities_match_all_label_sequences():
    rng = np.random.default_rng(6)
    for _ in range(30):
        n = int(rng.integers(1, 7))
        model = LineModel(rng.normal(size=(5, 2)), rng.normal(size=(2, 2)), rng.normal(size=2))
        x = rng.normal(size=(n, 5))
        scores, weights = x @ model.emit, {}
        for labels in itertools.product((0, 1), repeat=n):
            steps = sum(model.move[a, b] for a, b in zip(labels, labels[1:]))
            weights[labels] = np.exp(model.start[labels[0]] + steps + sum(scores[i, y] for i, y in enumerate(labels)))
        expected = [sum(w for y, w in weights.items() if y[i]) / sum(weights.values()) for i in range(n)]
        assert np.allclose(model.probabilities(x), expected)


def test_mixed_texts_use_every_line_once():
    good, poor = np.arange(100.0).reshape(-1, 1), -1 - np.arange(37.0).reshape(-1, 1)
    texts, labels = mixed_texts(good, poor)
    x, y = np.concatenate(texts)[:, 0], np.concatenate(labels)
    assert x[y == 1].tolist() == good[:, 0].tolist() and x[y == 0].tolist() == poor[:, 0].tolist()
    assert max(map(len, texts)) <= 40 and (np.diff(y) != 0).sum() > 10


def test_fitted_weights_have_no_slope():
    """At the fitted weights, nudging any of them does not make the labels likelier."""
    rng = np.random.default_rng(2)
    texts = [rng.normal(size=(int(rng.integers(1, 5)), 2)) for _ in range(30)]
    labels = [(t[:, 0] + rng.normal(size=len(t)) > 0).astype(int) for t in texts]
    model = fit_line_model(texts, labels, rounds=2000, rate=0.02, decay=0.01)
    lines = sum(map(len, texts))

    def loss(emit, move, start):
        total = 0.0
        for x, y in zip(texts, labels):
            s = x @ emit
            ways = {
                z: start[z[0]] + sum(move[a, b] for a, b in zip(z, z[1:])) + sum(s[i, k] for i, k in enumerate(z))
                for z in itertools.product((0, 1), repeat=len(x))
            }
            total += np.logaddexp.reduce(list(ways.values())) - ways[tuple(y.tolist())]
        return total / lines + 0.005 * sum((w**2).sum() for w in (emit, move, start))

    weights = [model.emit, model.move, model.start]
    best = loss(*weights)
    for part in weights:
        for at in np.ndindex(part.shape):
            for nudge in (0.05, -0.05):
                part[at] += nudge
                assert loss(*weights) > best - 1e-4
                part[at] -= nudge


@pytest.fixture(scope="module")
def model(spark, data_dir):
    tables = (spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{t}.parquet")) for t in ("documents", "labels"))
    return quality.learn_line_model(*tables)


def test_boilerplate_inside_a_good_text_is_marked(model):
    lines = [PROSE] * 1 + ["Later it bends south, where the boats wait."] + [MENU] * 3 + ["In winter the ice holds a cart."]
    found = model.decode(quality.line_features([x.encode() for x in lines]))
    assert found.tolist() == [1, 1, 0, 0, 0, 1]


def test_content_shares_also_lie_between_none_and_all(spark, data_dir):
    found = queries.line_quality(spark, os.path.join(data_dir, "sf0.01")).filter("not base_failed")
    assert found.filter("content_share > 0 AND content_share < 1").count() > 10


def test_quality_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    found = queries.document_quality(spark, folder).filter("held_out").join(labels, "doc_id")
    right = {r[0]: r[1] for r in found.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).collect()}
    assert right[1] > 0.98 and right[0] > 0.95


def test_quality_of_odd_texts(spark):
    rows = [(1, PROSE, 5), (2, None, 5), (3, "", None), (4, " \n\t", 5), (5, MENU, 5), (1, PROSE, 5)]
    rows.append((6, f"{MENU}\n" * 20_000, 5))
    rng = np.random.default_rng(9)
    for i in range(100, 200):  # texts to learn from: even ids good, odd ids poor
        words = rng.permutation((MENU if i % 2 else PROSE).split())
        cuts = sorted(rng.integers(3, len(words), size=2))
        rows.append((i, "\n".join(" ".join(w) for w in np.split(words, cuts) if len(w)), i))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    marks = [(i, 1 - i % 2) for i in range(100, 200)] + [(None, 1), (3, 0), (2, None)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int")
    odd = docs.filter("doc_id < 100")
    found = {(r["doc_id"], r["predicted"]) for r in score_documents(odd, learn_quality(docs, labels)).collect()}
    assert found == {(1, 1), (2, 0), (3, 0), (4, 0), (5, 0), (6, 0)}
    assert score_documents(odd, None).count() == 7
    assert learn_quality(docs, labels.limit(0)) is None
    assert [r[0] for r in odd.select(quality_score("text", None)).collect()] == [1, 0, 0, 0, 1, 1, 1]
    assert with_neighbours(np.array([[1.0], [2.0]])).tolist() == [[1, 0, 2], [2, 1, 0]]
