"""Quality rules: label the lines of a text as content or boilerplate.

A linear-chain conditional random field scores each line by its features and by the
label of the line before; Viterbi decoding picks the best label sequence of a text.
A text stays when enough of its words stand in content lines.  Base rules on length
and on repeated words come first and can only reject.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.line_model import CONTENT, LineModel, fit_line_model, mixed_texts

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = b"0123456789"
MARKS = b"!?{}[]=_~^\\/"
N_FEATURES = 9

REPORT = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
    "base_failed:boolean,content_share:double,kept:boolean>"
)


def _count(data: bytes, kinds: bytes) -> int:
    return len(data) - len(data.translate(None, kinds))


def line_features(lines: list[bytes]) -> np.ndarray:
    """One row per line: shares of symbols, marks, capitals and digits, word shape, repeats."""
    seen: set[bytes] = set()
    rows = []
    for line in lines:
        words = line.split()
        n, size = len(words), len(line)
        letters = _count(line, LOWER) + _count(line, UPPER) + 1
        rows.append(
            (
                1.0,
                min(1.0, _count(line, SYMBOLS) / n),
                min(1.0, _count(line, MARKS) / n),
                _count(line, UPPER) / letters,
                _count(line, DIGITS) / size,
                min(1.0, size / n / 20),
                len(set(words)) / n,
                min(1.0, n / 50),
                float(line in seen),
            )
        )
        seen.add(line)
    return np.array(rows)


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a run of three words found twice or more in the text."""
    n = len(words)
    if n < 4:
        return 0
    distinct = dict.fromkeys(words)
    k = len(distinct)
    code = dict(zip(distinct, range(k)))
    c = np.fromiter(map(code.__getitem__, words), np.int64, n)
    pairs = c[:-1] * k + c[1:]
    if k >= 1 << 21:  # three codes would not fit 64 bits: number the pairs first
        pairs = np.unique(pairs, return_inverse=True)[1]
    runs = pairs[:-1] * k + c[2:]
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    hit = np.isin(runs, twice)
    inside = np.zeros(n, bool)
    for shift in range(3):
        inside[shift : shift + len(hit)] |= hit
    return int(inside.sum())


def _report(text: str | None, model: LineModel | None, min_words: int, min_share: float) -> dict:
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    lines = nonblank_lines(text)
    n, repeats = len(words), repeated_words(words)
    failed = n < min_words or 100 * repeats > 50 * n
    share = 1.0 if lines else 0.0
    if model is not None and lines:
        content = model.decode(line_features(lines)) == CONTENT
        share = sum(len(x.split()) for x, c in zip(lines, content) if c) / n
    return {
        "n_words": n,
        "word_chars": len(text or "") - _count(data, SPACE),
        "n_symbols": _count(data, SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeats,
        "base_failed": failed,
        "content_share": share,
        "kept": not failed and share >= min_share,
    }


def quality_report(
    text: Column | str, model: LineModel | None, min_words: int = 50, min_share: float = 0.5
) -> Column:
    """Counts, base verdict, content share and final verdict of a text, as one struct.

    A null or blank text has no words: it fails the base rules.  Without a model
    (no labelled texts to learn from) only the base rules decide.  Only the given
    column is read, so other columns may have any name.
    """

    @F.arrow_udf(REPORT)
    def report(texts: pa.Array) -> pa.Array:
        kind = pa.struct(
            [(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
            + [("base_failed", pa.bool_()), ("content_share", pa.float64()), ("kept", pa.bool_())]
        )
        return pa.array([_report(t.as_py(), model, min_words, min_share) for t in texts], kind)

    return report(F.col(text) if isinstance(text, str) else text)


def nonblank_lines(text: str | None) -> list[bytes]:
    """The lines of a text that hold a word, in UTF-8."""
    return [x for x in (text or "").encode("utf-8", "surrogatepass").split(b"\n") if x.strip()]


def labelled_lines(docs: DataFrame, labels: DataFrame, max_documents: int) -> tuple[np.ndarray, np.ndarray]:
    """Features of all lines of poor (``quality`` 0) and of good (1) texts, in order.

    At most ``max_documents`` labelled texts of each kind are read, drawn by a hash of ``doc_id``.
    """
    drawn = [
        labels.filter((F.col("quality") == kind) & F.col("doc_id").isNotNull())
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
        for kind in (0, 1)
    ]
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        found = (nonblank_lines(t.as_py()) for t in texts)
        return pa.array([line_features(x).astype("<f4").tobytes() if x else b"" for x in found], pa.binary())

    rows = sample.select("doc_id", "quality", features("text").alias("x")).collect()
    rows.sort(key=lambda r: (r.doc_id, r.x))  # the sums then run in one order
    kinds = (b"".join(r.x for r in rows if r.quality == kind) for kind in (0, 1))
    return tuple(np.frombuffer(x, "<f4").reshape(-1, N_FEATURES).astype(float) for x in kinds)


def learn_line_model(docs: DataFrame, labels: DataFrame, max_documents: int = 600) -> LineModel | None:
    """A line model from texts labelled good (``quality`` 1) or poor (0).

    The sample is bounded: at most ``max_documents`` labelled texts of each kind, with all
    their lines.  A line takes the label of its text, and the model is trained on texts in
    which runs of both kinds take turns, so it also finds boilerplate within good texts.
    Returns None when one of the kinds has no text with a line.
    """
    poor, good = labelled_lines(docs, labels, max_documents)
    if not len(poor) or not len(good):
        return None
    return fit_line_model(*mixed_texts(good, poor))


def keep_good(docs: DataFrame, model: LineModel | None, **limits) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes, with all columns as they were."""
    return docs.filter(quality_report("text", model, **limits)["kept"])
