"""Pack token pieces into as few fixed-length sequences as possible.

Lengths are whole numbers up to the sequence length, so counts per length say all that a
plan needs, however many documents there are.  The plan follows linear grouping: large
lengths form groups of equal cardinality and count as the largest of their group, the few
sizes that remain are combined into full sequences, real pieces take the places of their
group, and small pieces fill the gaps, each where it fits best.

Pieces then find their place by length and number: the plan says for each length which
run of pieces goes where, so no task ever holds the pieces of a sequence, let alone all.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.common import materialize
from tickbars.llm.word_ids import WordIds

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
END_ID = 1
ENCODE_BYTES = 1 << 22  # texts encoded at once


def token_pieces(docs: DataFrame, tokenizer: str, max_tokens: int = 4096) -> DataFrame:
    """Each text's ids, closed by id 1 and cut into pieces of at most ``max_tokens``.

    ``tokenizer`` is the path of a word-level BPE file that every worker can open.  ``part`` and
    ``nth`` number the pieces of each length within the task that made them.
    """

    def cut(batches):
        words = WordIds(tokenizer)
        end = np.array([END_ID], dtype="<u4").tobytes()
        made: Counter[int] = Counter()
        part = TaskContext.get().partitionId()
        for batch in batches:
            names, texts = batch["doc_id"].to_pylist(), batch["text"]
            sizes = np.cumsum([len(t.as_buffer() or b"") if t.is_valid else 0 for t in texts])
            groups = np.searchsorted(sizes, np.arange(0, sizes[-1] + ENCODE_BYTES, ENCODE_BYTES)) if len(sizes) else []
            bounds = sorted({0, *map(int, groups), len(names)})
            for a, b in zip(bounds, bounds[1:]):
                rows = []
                for name, ids in zip(names[a:b], words.encode([t or "" for t in texts[a:b].to_pylist()])):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                        own = ids[at : at + 4 * max_tokens]
                        n = len(own) // 4
                        rows.append((name, piece, at // 4, n, zlib.crc32(own), part, made[n]))
                        made[n] += 1
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


class Plan:
    """Rows of equal sequences: how many there are and the lengths they hold, in order."""

    def __init__(self, counts: dict[int, int], size: int, groups: int = 24, small: int = 512):
        self.size = size
        self.left = {n: k for n, k in counts.items() if k}
        self.rows: list[tuple[int, list[int]]] = []
        self._place_large({n: k for n, k in self.left.items() if n > small}, groups)
        self._place_small()

    def _place_large(self, large: dict[int, int], groups: int) -> None:
        """Combine the rounded sizes into sequences and give their places to real lengths."""
        total, rounded, members = sum(large.values()), {}, defaultdict(list)
        passed, top = 0, 0
        for n in sorted(large, reverse=True):
            if passed * groups >= total * len(rounded):
                top = n
            rounded[top] = rounded.get(top, 0) + large[n]
            members[top].append([n, large[n]])
            passed += large[n]
        for times, sizes in combine(rounded, self.size):
            # pieces of a group have several real lengths: split the run where one is used up
            while times:
                need = Counter(sizes)
                run, held = times, []
                for top, k in need.items():
                    n, there = members[top][-1]
                    if there < k:  # the last few of a length share a sequence with the next length
                        run = 1
                    else:
                        run = min(run, there // k)
                for top, k in need.items():
                    for _ in range(k):
                        held.append(members[top][-1][0])
                        members[top][-1][1] -= run
                        if not members[top][-1][1]:
                            members[top].pop()
                self.rows.append((run, held))
                times -= run
        for n in large:
            del self.left[n]

    def _place_small(self) -> None:
        """Give each small length, largest first, to the fullest sequences that it fits."""
        gaps: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
        for times, held in self.rows:
            gaps[self.size - sum(held)].append((times, held))
        order = sorted(gaps)
        for n in sorted(self.left, reverse=True):
            k = self.left[n]
            while k:
                at = bisect.bisect_left(order, n)
                if at == len(order):
                    per = self.size // n
                    fresh = (max(1, k // per), [])
                    gap = self.size
                    gaps[gap].append(fresh)
                    bisect.insort(order, gap)
                    continue
                gap = order[at]
                times, held = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], order[at]
                per = min(gap // n, k)
                run = min(times, k // per)
                for rest, new in ((times - run, held), (run, held + [n] * per)):
                    if rest:
                        room = self.size - sum(new)
                        if room not in gaps:
                            bisect.insort(order, room)
                        gaps[room].append((rest, new))
                k -= run * per
        self.rows = [row for gap in sorted(gaps) for row in gaps[gap]]

    def places(self) -> np.ndarray:
        """Per run of pieces: length, first number, first sequence, offset in it; sorted."""
        used: Counter[int] = Counter()
        found, sequence = [], 0
        for times, held in self.rows:
            offset = 0
            for n in held:
                found.append((n, used[n], sequence, offset))
                used[n] += times
                offset += n
            sequence += times
        return np.array(sorted(found), dtype=np.int64).reshape(-1, 4)


def best_plan(counts: dict[int, int], size: int) -> Plan:
    """The plan with the fewest sequences among several group counts and borders between large and small."""
    plans = [Plan(counts, size, groups, size // part) for groups in (24, 96) for part in (8, 4, 2, 1)]
    return min(plans, key=lambda plan: sum(times for times, _ in plan.rows))


def combine(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Sequences of few distinct sizes: the fullest combination that the counts allow, as often
    as they allow it, until nothing is left."""
    counts, found = dict(counts), []
    while counts:
        best: dict[int, list[int]] = {0: []}  # the sizes that reach each sum
        for n in sorted(counts, reverse=True):
            for at in sorted(best):
                held = best[at]
                for k in range(1, min(counts[n], (size - at) // n) + 1):
                    best.setdefault(at + k * n, held + [n] * k)
        held = best[max(best)]
        need = Counter(held)
        times = min(counts[n] // k for n, k in need.items())
        for n, k in need.items():
            counts[n] -= k * times
            if not counts[n]:
                del counts[n]
        found.append((times, held))
    return found


def pack(pieces: DataFrame, max_tokens: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences are filled from 0 without gaps.

    ``pieces`` must be a stored table, as it is read more than once.
    """
    made = pieces.groupBy("part", "length").agg((F.max("nth") + 1).alias("k"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    made = materialize(made.withColumn("first", F.coalesce(F.sum("k").over(before), F.lit(0))), "piece-counts")
    counts = {r.length: r.k for r in made.groupBy("length").agg(F.sum("k").alias("k")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(best_plan(counts, max_tokens).places())

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        runs = places.value
        n, i = length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False)
        at = np.empty(len(n), np.int64)
        for one in np.unique(n):
            a, b = np.searchsorted(runs[:, 0], [one, one + 1])
            mine = n == one
            at[mine] = a + np.searchsorted(runs[a:b, 1], i[mine], side="right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(runs[at, 2] + i - runs[at, 1]), pa.array(runs[at, 3])], ["sequence_id", "offset"]
        )

    numbered = pieces.join(made.select("part", "length", "first"), ["part", "length"])
    return numbered.withColumn("at", place("length", F.col("nth") + F.col("first"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"
    )


def pack_documents(docs: DataFrame, tokenizer: str, max_tokens: int = 4096) -> DataFrame:
    """Every document of ``docs`` (``doc_id``, ``text``) as pieces placed in sequences.

    A null or empty text is one piece that holds only the closing id.  Rows that repeat a
    document, or have no id, are packed like any other.  Other columns are not read.
    """
    return pack(materialize(token_pieces(docs, tokenizer, max_tokens), "pieces"), max_tokens)
