"""Mix sources to target weights by capped water-filling.

Every source gets a share of the mix by weight, but never more than ``max_epochs`` times
its own size; what a capped source cannot take is shared again among the others.  Each
document of a source is then repeated as often as whole epochs fit, and a seeded draw of
documents is taken once more to fill the fraction that remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.common import materialize, unused, word_count

SLICES = 4096  # slices of the draw order; only one slice a source is read row by row


def _size() -> Column:
    return word_count(F.col("text"))


def _order(seed: int) -> Column:
    """A document's place in the seeded draw; equal rows share a place."""
    return F.xxhash64(F.lit(seed), "doc_id", F.col("text"))


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0
) -> DataFrame:
    """``target`` for each row of ``sizes`` (``source``, ``source_size``; one row per source).

    Sources in code-point order, null last, take the weights in turn.  Raising a common
    water level fills every source in proportion to its weight until it reaches its cap.
    Sorted by cap over weight, sources fill up one after the other, so the final level is
    the largest of the levels at which each would be the next to fill.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(max_epochs))
    whole = Window.partitionBy(F.lit(0))
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = by_fill.rowsBetween(0, Window.unboundedFollowing)
    full = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(full), F.lit(0.0))
    ) / F.sum("weight").over(rest)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("level", level)
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(whole)))
        .select("source", "source_size", "target")
    )


def mixing_plan(docs: DataFrame, seed: int = 7, **targets) -> DataFrame:
    """Per source: ``source_size``, ``target``, whole ``epochs``, and the draw place up to which
    documents are taken once more (``last``; null: none)."""
    sized = materialize(docs.select("source", _size().alias("size"), _order(seed).alias("place")), "sizes")
    sized = sized.withColumn("slice", F.shiftrightunsigned("place", 64 - (SLICES - 1).bit_length()))
    slices = materialize(sized.groupBy("source", "slice").agg(F.sum("size").alias("size")), "slices")
    sources = source_targets(slices.groupBy("source").agg(F.sum("size").alias("source_size")), **targets)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = materialize(
        sources.withColumn("epochs", epochs.cast("int")).withColumn(
            "rest", F.col("target") - F.col("epochs") * F.col("source_size")
        ),
        "sources",
    )
    # the slice in which the remainder runs out, then the row in it that comes nearest to the remainder
    same = [F.col("s.source").eqNullSafe(F.col("p.source"))]
    run = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        slices.withColumn("before", F.coalesce(F.sum("size").over(run), F.lit(0)))
        .alias("s")
        .join(sources.alias("p"), same)
        .filter("before <= rest and before + size > rest and rest > 0")
        .select("s.source", "slice", "before", "rest")
    )
    step = Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    last = (
        sized.alias("s")
        .join(cut.alias("p"), [*same, F.col("s.slice") == F.col("p.slice")])
        .groupBy("s.source", "place", "before", "rest", "p.slice")
        .agg(F.sum("size").alias("size"))
        .withColumn("upto", F.col("before") + F.sum("size").over(step))
        # a row belongs to the mix when more than half of it lies within the remainder
        .filter(F.col("upto") - F.col("size") / 2 <= F.col("rest"))
        .groupBy("source")
        .agg(F.max("place").alias("last"))
    )
    # no row of the slice fits: the draw ends with the slice before
    ends = cut.alias("s").join(last.alias("p"), same, "left").select(
        "s.source",
        F.coalesce("last", F.shiftleft("slice", 64 - (SLICES - 1).bit_length()) - 1).alias("last"),
        (F.col("last").isNull() & (F.col("slice") == 0)).alias("none"),
    )
    plan = (
        sources.alias("s")
        .join(ends.alias("p"), same, "left")
        .select("s.source", "source_size", "target", "epochs", F.when(~F.col("none"), F.col("last")).alias("last"))
    )
    # stored, its true size is known, so documents need not be gathered by source to meet it
    return materialize(plan, "mix-plan")


def with_repeats(docs: DataFrame, plan: DataFrame, seed: int = 7, column: str = "mix") -> DataFrame:
    """``docs`` with struct ``column``: ``size``, ``source_size``, ``target`` and ``repeats`` of each row."""
    entry = unused(docs, "plan")
    # places are compared as unsigned numbers, as slices are
    top = F.lit(-(1 << 63)).cast("long")
    again = F.coalesce(
        _order(seed).bitwiseXOR(top) <= F.col(f"{entry}.last").bitwiseXOR(top), F.lit(False)
    ).cast("int")
    plan = plan.select(F.struct("*").alias(entry))
    joined = docs.join(plan, docs["source"].eqNullSafe(F.col(f"{entry}.source")))
    mix = F.struct(
        _size().alias("size"),
        F.col(f"{entry}.source_size").alias("source_size"),
        F.col(f"{entry}.target").alias("target"),
        (F.col(f"{entry}.epochs") + again).alias("repeats"),
    )
    return joined.select(*[docs[c] for c in docs.columns if c != column], mix.alias(column))


def mix_sources(docs: DataFrame, seed: int = 7, **targets) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``source``, ``text``): its size in words and what the mix takes of it.

    ``taken`` counts words with repeats.  A null text has size 0.  A null source is a source
    of its own.  Rows equal in id and text are drawn together.  The same rows and seed give
    the same mix, however they are partitioned.
    """
    docs = docs.select("doc_id", "source", "text")
    mixed = with_repeats(docs, mixing_plan(docs, seed, **targets), seed)
    return mixed.select(
        "doc_id",
        "source",
        "mix.size",
        "mix.source_size",
        "mix.target",
        "mix.repeats",
        (F.col("mix.size") * F.col("mix.repeats")).alias("taken"),
    )


def repeated_documents(docs: DataFrame, seed: int = 7, **targets) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it, with its columns as they were."""
    column = unused(docs, "mix")
    mixed = with_repeats(docs, mixing_plan(docs, seed, **targets), seed, column)
    return mixed.withColumn(column, F.explode(F.array_repeat(F.lit(0), F.col(f"{column}.repeats")))).drop(column)
