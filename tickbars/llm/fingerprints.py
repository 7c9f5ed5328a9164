"""Merkle-tree fingerprints of texts, with DataFrame functions only.

A text splits into sections at blank lines and into paragraphs at line breaks.  Each
paragraph is hashed, a section hashes its paragraphs' hashes, and the root hashes the
sections', so equal roots mean equal texts.  Below the paragraphs, short ids of blocks show
how much two texts share.  A block ends with certain characters, so an insertion changes
only the blocks around it.

A fingerprint is written ``ROOT:SECTION=PARAGRAPH.BLOCKS``, with ``,`` before each further
paragraph and ``;`` before each further section.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.common import materialize

ENDS = "gy.。、的の"  # characters that end a block, one in 20 or so in most languages
LONGEST = 64  # characters of a block without such an end
BLOCKS = f"(?s)[^{ENDS}]{{0,{LONGEST - 1}}}[{ENDS}]|[^{ENDS}]{{1,{LONGEST}}}"
NODE, ID = 32, 8  # hexadecimal digits of a section's or paragraph's hash, and of a block's id
KNOTS = 256
GROUP_ROWS = 5000


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _node(text: Column) -> Column:
    return F.left(F.sha2(text, 256), F.lit(NODE))


def _paragraph(text: Column) -> Column:
    blocks = F.transform(F.regexp_extract_all(text, F.lit(BLOCKS), F.lit(0)), lambda b: F.lpad(F.hex(F.crc32(b)), ID, "0"))
    return F.concat(_node(text), F.lit("."), F.array_join(blocks, ""))


def _heads(parts: Column) -> Column:
    """The hashes that ``parts`` begin with, joined."""
    return F.array_join(F.transform(parts, lambda p: F.left(p, F.lit(NODE))), "")


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; null counts as empty."""

    def section(s: Column) -> Column:
        paragraphs = F.transform(F.split(s, "\n"), _paragraph)
        return _with(paragraphs, lambda p: F.concat(_node(_heads(p)), F.lit("="), F.array_join(p, ",")))

    sections = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), section)
    return _with(sections, lambda s: F.concat(F.sha2(_heads(s), 256), F.lit(":"), F.array_join(s, ";")))


def _paragraphs(print_: Column) -> Column:
    """The paragraphs of a fingerprint, each with its hash and blocks."""
    return F.transform(F.split(print_, "[;,]"), lambda p: F.substring_index(p, "=", -1))


def _blocks(print_: Column) -> Column:
    joined = F.array_join(F.transform(F.split(print_, "[;,]"), lambda p: F.substring_index(p, ".", -1)), "")
    return F.array_distinct(F.regexp_extract_all(joined, F.lit(f".{{{ID}}}"), F.lit(0)))


def likeness(one: Column, other: Column) -> Column:
    """Share of blocks that two fingerprints have in common, from 0 to 1; 1 for equal texts.

    Texts with the same blocks in another order are alike too: :func:`paragraph_changes`
    tells them apart.  Texts without any block, of line breaks alone, have nothing in common."""

    def shared(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(2.0 * F.size(F.array_intersect(a, b)), F.size(a) + F.size(b)), F.lit(0.0))

    same = F.substring_index(one, ":", 1) == F.substring_index(other, ":", 1)
    return F.when(same, 1.0).otherwise(_with(_blocks(one), lambda a: _with(_blocks(other), lambda b: shared(a, b))))


def changed_paragraphs(one: Column, other: Column) -> Column:
    """Numbers, from 0, of the paragraphs of ``other`` that ``one`` doesn't have."""

    def numbered(known: Column) -> Column:
        return F.transform(_paragraphs(other), lambda p, i: F.when(~F.array_contains(known, p), i))

    return F.filter(_with(_paragraphs(one), numbered), lambda i: i.isNotNull())


def paragraph_changes(pairs: DataFrame) -> DataFrame:
    """How the text of ``other`` came from that of ``one``, for every row of ``pairs`` (``id``, ``one``, ``other``).

    Returns ``id``, ``change`` and the paragraph's number, from 0, in both texts: ``added``
    ones have no ``old_place``, ``removed`` ones no ``new_place``, and ``moved`` ones stand in
    another order among the paragraphs that both texts have.  Equal paragraphs count one by one.
    """

    def listed(column: str, place: str) -> DataFrame:
        rows = pairs.select("id", F.posexplode(_paragraphs(F.col(column))).alias(place, "paragraph"))
        return rows.withColumn("nth", F.row_number().over(Window.partitionBy("id", "paragraph").orderBy(place)))

    both = listed("one", "old_place").join(listed("other", "new_place"), ["id", "paragraph", "nth"], "full")
    kept = F.col("old_place").isNotNull() & F.col("new_place").isNotNull()
    ranks = [F.row_number().over(Window.partitionBy("id", kept).orderBy(p)) for p in ("old_place", "new_place")]
    change = (
        F.when(F.col("old_place").isNull(), "added")
        .when(F.col("new_place").isNull(), "removed")
        .when(F.col("old_rank") != F.col("new_rank"), "moved")
    )
    ranked = both.withColumns({"old_rank": ranks[0], "new_rank": ranks[1]})
    return ranked.select("id", change.alias("change"), "old_place", "new_place").filter("change IS NOT NULL")


def _groups(docs: DataFrame) -> Column:
    """A number that rises with column ``key`` and gives groups of about ``GROUP_ROWS`` rows.

    Quantiles of the keys cut their range, and each part is cut evenly, so keys may have
    gaps and crowded stretches.
    """
    found = docs.agg(
        F.count("*").alias("n"),
        F.percentile_approx("key", [i / KNOTS for i in range(KNOTS + 1)], 10_000).alias("knots"),
    ).first()
    knots = sorted(set(found.knots or [0]))
    parts = math.ceil(found.n / len(knots) / GROUP_ROWS) or 1
    if found.n <= KNOTS * GROUP_ROWS:  # fewer parts than knots will do
        knots = knots[:: max(1, KNOTS * GROUP_ROWS // max(found.n, 1))]
        parts = 1
    ends = [*knots[1:], knots[-1] + 1]
    low, high = (F.array(*[F.lit(x).cast("long") for x in side]) for side in (knots, ends))
    at = F.greatest(F.size(F.filter(low, lambda k: k <= F.col("key"))), F.lit(1))
    share = (F.col("key") - F.element_at(low, at)).cast("double") / (F.element_at(high, at) - F.element_at(low, at))
    return (at * parts + F.least(F.greatest(F.floor(share * parts), F.lit(0)), F.lit(parts - 1))).cast("long")


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``: that of the row with the next smaller id, after the last the first.

    Rows without id come last; rows with equal ids stand in order of text.  A null text is empty.
    """
    rows = docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)).cast("long")).alias("key"),
    )
    rows = rows.withColumn("part", _groups(rows))
    # each group's first row follows the group before it: one row per group
    heads = materialize(rows.groupBy("part").agg(F.max("key").alias("key")), "heads")
    order = Window.orderBy(F.desc("part"))
    first = F.first("key").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = materialize(heads.select("part", F.coalesce(F.lead("key").over(order), first).alias("key")), "heads")
    follow = heads.join(rows.select("key", "text"), "key").groupBy("part").agg(F.max("text").alias("follow_text"))
    within = Window.partitionBy("part").orderBy(F.desc("key"), F.desc("text"))
    return (
        rows.withColumn("next_text", F.lead("text").over(within))
        .join(follow, "part")
        .select("doc_id", "text", F.coalesce("next_text", "follow_text").alias("next_text"))
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (``doc_id``, ``text``), an edited form of it, and the next text.

    The edited text keeps its first half; as many characters of the next text, or all it
    has, replace the second.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both
    fingerprints, and how alike the text is to its edited form and to the next text.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half)
    )
    prints = (
        with_next_text(docs)
        .withColumn("edited", edited)
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            fingerprint(F.col("text")).alias("fingerprint"),
            fingerprint(F.col("edited")).alias("edited_fingerprint"),
            fingerprint(F.col("next_text")).alias("next_fingerprint"),
        )
    )
    mine = F.col("fingerprint")
    return prints.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(mine, F.col("edited_fingerprint")).alias("near_edited"),
        likeness(mine, F.col("next_fingerprint")).alias("near_next"),
    )
