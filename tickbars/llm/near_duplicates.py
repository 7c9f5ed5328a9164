"""Near-duplicate texts by min-max hashing, confirmed on full shingle sets.

Each permutation of the shingle hashes gives two signature values, its minimum and its
maximum, so half as many hash evaluations fill the bands.  Texts that agree on a band
are candidates.  They are compared in stages that never list all pairs of a bucket:

1. Texts with equal shingle sets become one class, whatever their number.
2. Every class is compared with the smallest one it shares a bucket with, which joins
   most groups of copies.
3. Buckets whose members are still apart are compared in blocks: each task counts what a
   few hundred texts share and returns only links that join components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.common import materialize, unused
from tickbars.llm.components import connected_components

ROWS = 6  # signature values in a band
BANDS = 36  # a pair of similarity 0.8 shares no band once in 50,000 times
BLOCK = 4096  # shingles hashed at once
SIDE = 512  # nodes of a bucket on each side of a comparison
COLUMNS = 4096  # shingles counted at once
_draw = np.random.default_rng(20_240_229)
_XOR = _draw.integers(0, 1 << 32, (ROWS * BANDS // 2, 1), dtype=np.uint32)
_MULTIPLY = _draw.integers(0, 1 << 32, (ROWS * BANDS // 2, 1), dtype=np.uint32) | np.uint32(1)
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(31)


def shingles(data: bytes, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles, A-Z in lower case.

    A text with fewer words than ``width`` has its whole sequence as its one shingle;
    a text without words has none.
    """
    words = data.lower().split()
    n = len(words)
    if not n:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)
    width = min(width, n)
    mixed = np.full(n - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ h[i : n - width + 1 + i]) * _M1
        mixed ^= mixed >> _SHIFT
    return np.unique(mixed * _M2)


def band_keys(found: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of the min-max signature."""
    x = (found >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(_XOR), 0xFFFFFFFF, np.uint32)
    high = np.zeros(len(_XOR), np.uint32)
    for i in range(0, len(x), BLOCK):
        moved = (x[i : i + BLOCK] ^ _XOR) * _MULTIPLY
        np.minimum(low, moved.min(axis=1), out=low)
        np.maximum(high, moved.max(axis=1), out=high)
    values = np.concatenate([low, high]).reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        keys = (keys ^ values[:, i]) * _M1
        keys ^= keys >> _SHIFT
    return keys.view(np.int64)


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    @F.arrow_udf("struct<n:bigint,same:binary,bands:array<bigint>>")
    def sign(texts: pa.Array) -> pa.Array:
        sizes, same, bands = [], [], []
        for t in texts.cast(pa.binary()):
            found = shingles(t.as_py() or b"", width)
            sizes.append(len(found))
            same.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            bands.append(band_keys(found) if len(found) else None)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["n", "same", "bands"],
        )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), sign("text").alias("s")).select("doc_id", "s.*")


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the similarity."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        sets: dict[bytes, np.ndarray] = {}

        def of(text: bytes) -> np.ndarray:
            if text not in sets:
                if len(sets) > 256:
                    sets.clear()
                sets[text] = shingles(text, width)
            return sets[text]

        found = []
        for x, y in zip(left.cast(pa.binary()), right.cast(pa.binary())):
            x, y = of(x.as_py()), of(y.as_py())
            shared = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pa.array(found, pa.bool_())

    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").filter(similar("text_a", "text_b")).select("a", "b")


def _apart(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Bucket rows with their component so far, without buckets that have become one component."""
    found = connected_components(links)
    rows = rows.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = rows.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x <> y")
    return rows.join(split.select("band"), "band", "left_semi")


def _with_lowest(rows: DataFrame, percent: int) -> DataFrame:
    """Each node with the smallest node that it shares a bucket with."""
    centers = rows.groupBy("band").agg(F.min(F.struct(F.col("node").alias("b"), F.col("n").alias("m"))).alias("c"))
    return (
        rows.join(centers.select("band", "c.*"), "band")
        .filter((F.col("node") != F.col("b")) & (100 * F.least("n", "m") >= percent * F.greatest("n", "m")))
        .groupBy(F.col("node").alias("a"))
        .agg(F.min("b").alias("b"))
    )


def joining_pairs(sets: list[np.ndarray], components: list[int], percent: int) -> list[tuple[int, int]]:
    """Positions of similar sets whose links join all components that such links can join."""
    found, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(found, return_inverse=True, return_counts=True)
    common = times > 1
    place = np.cumsum(common) - 1
    keep = common[column]
    column, owner = place[column[keep]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(common.sum()), COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        shared += held @ held.T
    sizes, part = np.array([len(s) for s in sets]), np.unique(components, return_inverse=True)[1]
    union = sizes[:, None] + sizes - shared
    x, y = np.nonzero((100 * shared >= percent * union) & (part[:, None] < part))
    _, one_each = np.unique(part[x] * len(sets) + part[y], return_index=True)
    return list(zip(x[one_each].tolist(), y[one_each].tolist()))


def _links_within(rows: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare what is still apart within each bucket, ``SIDE`` against ``SIDE`` nodes at a time."""
    # bands that gather the same nodes need one comparison
    buckets = rows.groupBy("band").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", "n")).alias("y")
    )
    buckets = buckets.groupBy("size", "x", "y").agg(F.min("band").alias("band"))
    sides = F.ceil(F.col("size") / SIDE)
    mine = F.pmod(F.xxhash64("node", F.lit(1)), sides)
    blocks = (
        rows.join(buckets.select("band", "size"), "band")
        .select("band", "node", "component", mine.alias("i"), F.explode(F.sequence(F.lit(0), sides - 1)).alias("j"))
        .select("band", "node", "component", F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j"))
    )

    def compare(block: pa.Table) -> pa.Table:
        nodes, components = block["node"].to_pylist(), block["component"].to_pylist()
        pairs = []
        if len(set(components)) > 1:
            sets = [shingles(t.as_py(), width) for t in block["text"].cast(pa.binary())]
            pairs = joining_pairs(sets, components, percent)
        ends = [pa.array([nodes[p[side]] for p in pairs], pa.int64()) for side in (0, 1)]
        return pa.Table.from_arrays(ends, ["a", "b"])

    held = blocks.join(texts.withColumnRenamed("doc_id", "node"), "node")
    return held.groupBy("band", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked when their sets of ``width``-word shingles share at least ``percent``
    per cent of their union.  A component is all that links reach, named by its smallest id;
    the row with that id is kept.

    A text without words or null is linked with nothing.  A row without id is linked with
    nothing either, has no component and is kept.  Where an id repeats, each row gets the
    component of its own text.  Other columns are not read.
    """
    signed = materialize(_signatures(docs, width), "signatures")
    classes = (
        signed.filter("doc_id is not null and same is not null")
        .groupBy("same")
        .agg(F.min("doc_id").alias("node"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    )
    classes = materialize(classes, "classes")
    rows = classes.select("node", "n", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.min("node").alias("x"), F.max("node").alias("y")).filter("x <> y")
    rows = materialize(rows.join(shared.select("band"), "band", "left_semi"), "buckets")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("text is not null")
    texts = materialize(
        texts.join(rows.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi"), "candidates"
    )

    links = materialize(_confirmed(_with_lowest(rows, percent), texts, width, percent), "confirmed")
    left = materialize(_apart(rows, links), "buckets")
    links = links.union(materialize(_links_within(left, texts, width, percent), "confirmed"))

    ends = connected_components(links)
    named = (
        classes.select("same", "node")
        .join(ends, "node", "left")
        .select("same", F.coalesce("component", "node").alias("component"))
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        signed.select("doc_id", "same", F.col("n").alias("n_shingles"))
        .join(named, "same", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` per component, with all columns as they were; rows without id stay.

    Different texts with one id share a component; each of them stays if that id does."""
    kept = near_duplicates(docs, width, percent).filter("kept and doc_id is not null").select("doc_id").distinct()
    text = unused(docs, "text_hash")
    named = docs.filter("doc_id is not null").join(kept, "doc_id", "left_semi")
    named = named.withColumn(text, F.md5("text")).dropDuplicates(["doc_id", text])
    return named.select(docs.columns).union(docs.filter("doc_id is null"))
