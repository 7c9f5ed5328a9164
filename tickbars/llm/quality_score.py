"""Score texts for quality from the lines that they consist of.

A linear-chain conditional random field labels every line good or poor.  It sees the
features of the line and of its two neighbours, and the labels of the lines around it.  A
text's score is the mean probability of its lines to be good, weighted by their length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.line_model import LineModel, fit_line_model, mixed_texts
from tickbars.llm.quality import labelled_lines, line_features, nonblank_lines


def with_neighbours(lines: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the line before and after; zeros where there is none."""
    none = np.zeros((1, lines.shape[1]))
    return np.hstack([lines, np.vstack([none, lines[:-1]]), np.vstack([lines[1:], none])])


def learn_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 1500) -> LineModel | None:
    """A model from texts of ``docs`` that ``labels`` call good (``quality`` 1) or poor (0).

    At most ``max_documents`` texts of each kind are read, with all their lines.  Returns
    None when one of the kinds has no text with a line."""
    poor, good = labelled_lines(docs, labels, max_documents)
    if not len(poor) or not len(good):
        return None
    texts, kinds = mixed_texts(good, poor)
    return fit_line_model([with_neighbours(t) for t in texts], kinds)


def _score(text: str | None, model: LineModel | None) -> float:
    lines = nonblank_lines(text)
    if not lines or model is None:
        return 0.0 if not lines else 1.0
    good = model.probabilities(with_neighbours(line_features(lines)))
    return float(np.average(good, weights=[len(x) for x in lines]))


def quality_score(text: Column | str, model: LineModel | None) -> Column:
    """How good a text is, from 0 to 1.

    A null or blank text has nothing of value and scores 0; without a model any other scores 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([_score(t.as_py(), model) for t in texts], pa.float64())

    return score(F.col(text) if isinstance(text, str) else text)


def score_documents(docs: DataFrame, model: LineModel | None, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` and whether it reaches ``threshold`` (``predicted``, 1 or 0), for each of ``docs``."""
    scored = docs.select("doc_id", quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
