"""Token counts without token ids.

A sentencepiece BPE vocabulary whose pieces never continue across a space gives each
pre-token (spaces and the characters up to the next space) the same pieces in every text.
So pieces are counted once per distinct pre-token, joined to the frequencies of each
document's pre-tokens, and summed.

The most frequent pre-tokens of a bounded sample travel to every task, so only the rest
is shuffled.  The sample affects the volume moved, never a count.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMON = 300_000  # pre-tokens that every task knows: a few MB
SAMPLE = 12_000  # documents from which the common ones are learnt
BATCH = 20_000


class PieceCounter:
    """Pieces per pre-token.  A pre-token is written without its first space, which every one has."""

    def __init__(self, model: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=model)
        names = (self._model.id_to_piece(i) for i in range(self._model.get_piece_size()))
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError(f"{model}: a piece continues across a space, so texts can't be cut at spaces")
        # a text that ends in a space has a last pre-token without characters
        self._blank = len(self._model.encode("a ")) - len(self._model.encode("a"))

    def __call__(self, tokens: list[str]) -> list[int]:
        return [len(ids) if t else self._blank for t, ids in zip(tokens, self._model.encode(tokens, num_threads=1))]


def pre_tokens(text: str) -> list[str]:
    """The pre-tokens of a text; none for an empty text."""
    if not text:
        return []
    parts = text.replace("▁", " ").split(" ")
    if "" not in parts:
        return parts
    found, spaces = [], 0
    for part in parts[:-1]:
        if part:
            found.append(" " * spaces + part)
            spaces = 0
        else:
            spaces += 1
    # spaces at the end stand alone; otherwise they lead the last characters
    return [*found, " " * spaces + parts[-1]]


def _common(docs: DataFrame, model: str) -> dict[str, int]:
    """Piece counts of the most frequent pre-tokens in a sample of documents."""

    def count(batches):
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                seen.update(pre_tokens(text or ""))
        for part in _parts(seen.most_common(COMMON)):
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in part]), pa.array([x[1] for x in part])], ["t", "k"])

    total = docs.count()
    sample = docs.select("text")
    if total > SAMPLE:
        sample = sample.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int((1 << 20) * SAMPLE / total))
    best = (
        sample.mapInArrow(count, "t string, k long")
        .groupBy("t")
        .agg(F.sum("k").alias("k"))
        .orderBy(F.desc("k"), "t")
        .limit(COMMON)
        .toArrow()["t"]
        .to_pylist()
    )
    return dict(zip(best, PieceCounter(model)(best)))


def _parts(items: list):
    return (items[i : i + BATCH] for i in range(0, len(items), BATCH))


def token_counts(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``model`` is the path of a sentencepiece BPE model that every worker can open.  Counts
    equal those of encoding the whole text without begin or end tokens.  A null or empty text
    has none.  Rows that repeat an id and text come back as often as they are there.  Other
    columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    common = docs.sparkSession.sparkContext.broadcast(_common(docs, model))

    def split(batches):
        """A row per document with what the common pre-tokens give, and a row per other pre-token in it."""
        known = common.value
        for batch in batches:
            rows = []
            for name, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                text = text or ""
                data = text.encode("utf-8", "surrogatepass")
                key = xxhash.xxh3_64_intdigest(data) - (1 << 63)
                found = pre_tokens(text)
                pieces = list(map(known.get, found))
                rest = Counter(t for t, n in zip(found, pieces) if n is None) if None in pieces else {}
                rows.append((name, key, len(data), sum(filter(None, pieces)), 1, None))
                rows.extend((name, key, 0, k, 0, t) for t, k in rest.items())
                if len(rows) >= BATCH:
                    yield _batch(rows)
                    rows = []
            if rows:
                yield _batch(rows)

    def price(batches):
        """Multiply frequencies by pieces; all rows of a pre-token are in this task, which counts it once."""
        count, known = PieceCounter(model), {}
        for batch in batches:
            tokens = batch["token"].to_pylist()
            new = list({t for t in tokens if t is not None and t not in known})
            if len(known) > COMMON:
                known = {}
                new = list({t for t in tokens if t is not None})
            known.update(zip(new, count(new)))
            times = pa.array([1 if t is None else known[t] for t in tokens], pa.int64())
            amounts = pa.compute.multiply(batch["amount"], times)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["key"], batch["n_bytes"], amounts, batch["copies"]],
                ["doc_id", "key", "n_bytes", "amount", "copies"],
            )

    narrow = "doc_id long, key long, n_bytes long, amount long, copies long"
    home = F.when(F.col("token").isNull(), F.col("key")).otherwise(F.xxhash64("token"))
    rows = docs.mapInArrow(split, narrow + ", token string")
    rows = rows.withColumn("home", home).repartition("home")
    sums = (
        rows.sortWithinPartitions("home")
        .mapInArrow(price, narrow)
        .groupBy("doc_id", "key")
        .agg(*[F.sum(c).alias(c) for c in ("n_bytes", "amount", "copies")])
    )
    # equal rows were summed together
    return sums.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id",
        F.expr("n_bytes div copies").alias("n_bytes"),
        F.expr("amount div copies").alias("n_tokens"),
        F.expr(f"amount div copies > {int(limit)}").alias("over_limit"),
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 5 + [pa.string()]
    names = ["doc_id", "key", "n_bytes", "amount", "copies", "token"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
