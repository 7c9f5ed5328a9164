"""Group spelling variants: join words one edit apart and follow each to its common form.

The join uses an index of grams of varying length.  Every position of a word starts one
gram, which grows from ``SHORTEST`` to at most ``LONGEST`` characters while a dictionary of
frequent grams lists it, so grams stay selective.  A gram depends on its own characters
only: one edit spoils no more grams than ever cover a single place of the word.  Two words
one edit apart therefore share one of the rarest ``spoiled + 1`` grams of each, and beside
that gram one side of both words is equal.  Gram and equal side together are the key of
the join.  Keys that many words share are split by what remains with one character
removed, so no group is compared pair by pair.  Candidates are verified by edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.common import materialize

RUN, GAP = re.compile("[a-zÀ-ÿ]+"), re.compile("[^a-zÀ-ÿ]")
PIECE = 1 << 20  # characters of a long text whose runs are listed at once
HELD = 200_000  # different words that a task counts before it hands them on
SHORTEST, LONGEST = 3, 5  # characters of a gram; LONGEST must stay below the shortest word
DICTIONARY = 200_000  # frequent grams at most, a few MB on every worker
FREQUENT = 32  # words from which on a gram counts as frequent
CROWD = 16  # words of one key that are still compared pair by pair
END = "\0"  # closes a word, so that its last grams know that they are the last


def plain_letters(text: str) -> str:
    """``text`` with A-Z in lower case and ``?`` for all that is not Latin; every character keeps its place."""
    return text.encode("latin-1", "replace").lower().decode("latin-1")


def letter_runs(plain: str, runs: re.Pattern = RUN) -> Iterator[list[str]]:
    """All that ``runs`` finds in ``plain``, in lists of bounded size; no run of letters is cut."""
    start = 0
    while start < len(plain):
        gap = GAP.search(plain, start + PIECE)
        end = gap.start() if gap else len(plain)
        yield runs.findall(plain, start, end)
        start = end


def count_words(docs: DataFrame, shortest: int = 6, fewest: int = 5) -> DataFrame:
    """``word`` and its number ``n`` of occurrences in all texts of ``docs``.

    Words are runs of Latin letters with A-Z in lower case.  Those below ``shortest``
    characters or ``fewest`` occurrences are left out; a null text has none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        long_enough = re.compile(f"[a-zÀ-ÿ]{{{shortest},}}")
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                for runs in letter_runs(plain_letters(text.as_py() or ""), long_enough):
                    found.update(runs)
                    if len(found) > HELD:
                        yield counted()
        yield counted()

    # no filter on the text: it would compute a text that comes from a Python function twice
    counts = docs.select("text").mapInArrow(count, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= fewest)


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The grams that stand in most words, with their numbers: ``DICTIONARY`` of them at most."""
    closed = F.concat("word", F.lit(END))
    starts = F.sequence(F.lit(1), F.length("word"))
    grams = F.flatten(
        F.transform(starts, lambda p: F.array(*[F.substring(closed, p, F.lit(q)) for q in range(SHORTEST, LONGEST + 1)]))
    )
    counts = words.select(F.explode(F.array_distinct(grams)).alias("gram")).groupBy("gram").count()
    top = counts.filter(F.col("count") > FREQUENT).orderBy(F.desc("count"), "gram").limit(DICTIONARY)
    return {r["gram"]: r["count"] for r in top.collect()}


def index_keys(word: str, frequent: dict[str, int]) -> set[str]:
    """The keys under which ``word`` meets every word one edit away.

    ``"<"`` and a beginning of the word, or ``">"`` and an end of it."""
    closed, n = word + END, len(word)
    grams, steps = [], [0] * (n + 2)
    for start in range(n):
        end = min(start + SHORTEST, n + 1)
        while end - start < LONGEST and end <= n and closed[start:end] in frequent:
            end += 1
        gram = closed[start:end]
        grams.append((frequent.get(gram, 0), gram, start, end))
        steps[start] += 1
        steps[end] -= 1
    spoiled = covering = 0
    for step in steps:
        covering += step
        spoiled = max(spoiled, covering)
    rarest = sorted(grams)[: spoiled + 1]
    return {"<" + closed[:end] for *_, end in rarest} | {">" + closed[start:] for _, _, start, _ in rarest}


def _remains(word: Column, key: Column) -> Column:
    """What the key leaves of the word, and that with each one character removed."""
    n = F.length(word) + 1 - (F.length(key) - 1)
    closed = F.concat(word, F.lit(END))
    rest = F.when(F.startswith(key, F.lit("<")), F.substring(closed, F.length(key), n)).otherwise(
        F.substring(closed, F.lit(1), n)
    )
    shorter = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.concat(F.substring(rest, F.lit(1), i - 1), F.substring(rest, i + 1, n)),
    )
    return F.array_distinct(F.when(n > 0, F.concat(F.array(rest), shorter)).otherwise(F.array(rest)))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``word``, ``other`` of ``words`` with exactly one edit between them, each in both orders.

    ``words`` holds distinct words longer than ``LONGEST`` characters."""
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    @F.arrow_udf("array<string>")
    def keys(column: pa.Array) -> pa.Array:
        return pa.array([sorted(index_keys(w, frequent.value)) for w in column.to_pylist()], pa.list_(pa.string()))

    index = materialize(words.select("word", F.explode(keys("word")).alias("key")), "gram-index")
    sizes = index.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    index = materialize(index.join(sizes, "key"), "shared-grams")
    few = index.filter(F.col("size") <= CROWD).select("key", F.lit("").alias("rest"), "word")
    many = index.filter(F.col("size") > CROWD).select(
        "key", F.explode(_remains(F.col("word"), F.col("key"))).alias("rest"), "word"
    )
    listed = few.union(many)
    pairs = (
        listed.join(listed.withColumnRenamed("word", "other"), ["key", "rest"])
        .filter((F.col("word") < F.col("other")) & (F.abs(F.length("word") - F.length("other")) <= 1))
        .filter(F.levenshtein("word", "other", 1) == 1)
        .select("word", "other")
        .distinct()
    )
    pairs = materialize(pairs, "near-words")
    return pairs.union(pairs.select("other", "word"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached by following ``form``; ``forms`` has no loops.

    Each pass doubles the steps taken, so a few passes reach the end of every chain."""
    at = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(at.join(ahead, "root", "left").select("word", "root", "next"), "forms")
        if moved.filter("next IS NOT NULL").isEmpty():
            return moved.select("word", "root")
        at = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Each of ``words`` (``word``, ``n``) with the form that it is a variant of.

    ``form`` is the most frequent word one edit away (the first in code-point order among
    equals) if it is at least ``ratio`` times as frequent, else null.  ``root`` is where
    following forms ends, the word itself if it has none.  ``n_near`` counts all words one
    edit away, and ``form_n`` is the form's frequency.
    """
    words = materialize(words.select("word", "n"), "words")
    near = near_words(words).join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = F.min_by(F.struct("other", "other_n"), F.struct(-F.col("other_n"), F.col("other"))).alias("best")
    near = near.groupBy("word").agg(F.count("*").alias("n_near"), best)
    joined = words.join(near, "word", "left")
    is_form = F.col("best.other_n") >= ratio * F.col("n")
    judged = materialize(
        joined.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.other")).alias("form"),
            F.when(is_form, F.col("best.other_n")).alias("form_n"),
        ),
        "judged-words",
    )
    roots = follow_forms(judged.filter("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
