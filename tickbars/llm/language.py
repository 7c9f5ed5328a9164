"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
UNKNOWN = "und"
BLOCK = 1 << 18  # n-grams scored at once, so a long text needs no large matrix

#: ASCII characters other than letters count as a space.
_FOLD = np.arange(128, dtype=np.uint32)
_FOLD[[i for i in range(128) if not chr(i).isalpha()]] = 32


def grams(text: str) -> np.ndarray:
    """Hash buckets of the one-, two- and three-character grams of a text, in lower case."""
    c = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    c = np.where(c < 128, _FOLD[np.minimum(c, 127)], c)
    one = c * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ c[1:]) * np.uint32(0x85EBCA77)
    three = (two[:-1] ^ c[2:]) * np.uint32(0xC2B2AE3D)
    return np.concatenate([one, two, three]) >> np.uint32(16)


@dataclass(frozen=True)
class LanguageModel:
    """``log_probs`` has a row per bucket and a column per language."""

    languages: list[str]
    log_probs: np.ndarray
    log_priors: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most probable language and its posterior probability."""
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        found = grams(text)
        scores = self.log_priors.astype(np.float64)
        for i in range(0, len(found), BLOCK):
            scores = scores + self.log_probs[found[i : i + BLOCK]].sum(axis=0, dtype=np.float64)
        odds = np.exp(scores - scores.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def learn_languages(docs: DataFrame, max_documents: int = 20_000, smoothing: float = 0.1) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of a bounded sample: at most ``max_documents`` rows of each language (give or take the evenness of a hash).

    A language with no more rows than that is learnt from all of them, however large the table
    is.  Priors follow the whole table.  Rows without text or language are left out.  The driver
    receives one count per language and bucket, so its memory follows the number of languages,
    not of documents.
    """
    known = docs.filter(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n")).collect()
    drawn = {r["lang"]: max_documents / r["n"] for r in sizes if r["n"] > max_documents}
    if drawn:
        # the hash spreads rows evenly over 2^40 values
        bounds = F.create_map(*[F.lit(x) for lang, share in drawn.items() for x in (lang, int((1 << 40) * share))])
        bound = F.coalesce(F.try_element_at(bounds, F.col("lang")), F.lit(1 << 40))
        known = known.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) < bound)

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                sums.setdefault(lang, np.zeros(BUCKETS, np.int64))
                sums[lang] += np.bincount(grams(text), minlength=BUCKETS)
        for lang, n in sums.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at)), pa.array(at), pa.array(n[at])], ["lang", "bucket", "n"]
            )

    counts = (
        known.mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    names, where = np.unique(counts["lang"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    table = np.full((BUCKETS, len(names)), smoothing)
    table[counts["bucket"].to_numpy(), where] += counts["n"].to_numpy()
    sums = table.sum(axis=0)
    whole = sums / [drawn.get(lang, 1.0) for lang in names.tolist()]
    return LanguageModel(
        names.tolist(), np.log(table / sums).astype(np.float32), np.log(whole / whole.sum()) if len(names) else sums
    )


def predicted_language(text: Column | str, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` for a text; ``und`` with score 0 for a text without letters or null."""
    shared = _broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
            ["lang", "score"],
        )

    return predict(F.col(text) if isinstance(text, str) else text)


def _broadcast(model: LanguageModel):
    from pyspark.sql import SparkSession

    return SparkSession.active().sparkContext.broadcast(model)
