"""Repair the structure of dialogues with the cheapest edits.

A well-formed dialogue starts with at most one system turn and then alternates between user
and assistant, ending with the assistant.  Each turn is kept, given another role or deleted,
and empty turns may be inserted; the letters K, R, D and I of these edits, in order, are the
dialogue's audit.  Of several cheapest repairs the one with the alphabetically least audit
counts.

A dynamic program over the turns keeps one audit for each place in the pattern.  Audits
share their beginnings as linked nodes, and ties are decided by searching for the longest
common beginning with hashes of the nodes' ancestors.  Turns are read in order and leave
memory once all remaining audits agree on them, so a dialogue may have any length.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
# Places in the pattern: nothing yet, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
COMPLETE = (START, ASSISTANT)
LEGAL_NEIGHBOURS = ("su", "ua", "au")
NODES = 4096  # audits are shortened to what they disagree on when they have more nodes
SPACE = " \t\n\x0b\x0c\r"
MODULUS, BASE = (1 << 61) - 1, 911_382_323

REPORT = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, repaired_sha256 string"
)
TURNS = "conv_id bigint, place bigint, role string, text string, edit string"


def kept_place(place: int, role: str) -> int | None:
    """Where a turn of ``role`` leads from ``place`` when it is kept; None if the pattern forbids it."""
    if role[:1] == "s" and place == START:
        return SYSTEM
    then = FOLLOWS[place]
    return then if role[:1] == ROLES[then][0] else None


class Audits:
    """Audits that share their beginnings: every node adds one letter to its parent."""

    def __init__(self) -> None:
        self.letter, self.depth, self.hash = [""], [0], [0]
        self.above: list[tuple[int, ...]] = [()]  # ancestors 1, 2, 4, 8 ... steps up

    def add(self, parent: int, letter: str) -> int:
        above = [parent]
        while len(self.above[above[-1]]) >= len(above):
            above.append(self.above[above[-1]][len(above) - 1])
        self.above.append(tuple(above))
        self.letter.append(letter)
        self.depth.append(self.depth[parent] + 1)
        self.hash.append((self.hash[parent] * BASE + ord(letter)) % MODULUS)
        return len(self.letter) - 1

    def ancestor(self, node: int, depth: int) -> int:
        up, power = self.depth[node] - depth, 0
        while up:
            if up & 1:
                node = self.above[node][power]
            up, power = up >> 1, power + 1
        return node

    def spelt(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.above[node][0]
        return "".join(reversed(letters))

    def less(self, a: int, x: str, b: int, y: str) -> bool:
        """Whether the audit of ``a`` with letter ``x`` comes before that of ``b`` with ``y``."""
        if a == b:
            return x < y
        depth = min(self.depth[a], self.depth[b])
        p, q = self.ancestor(a, depth), self.ancestor(b, depth)
        if p == q:  # one audit begins with the other
            if depth == self.depth[a]:
                return x <= self.letter[self.ancestor(b, depth + 1)]
            return self.letter[self.ancestor(a, depth + 1)] < y
        if self.hash[p] == self.hash[q]:  # different beginnings with one hash
            return self.spelt(a) + x < self.spelt(b) + y
        for power in reversed(range(len(self.above[p]))):
            if power < len(self.above[p]):
                up, vp = self.above[p][power], self.above[q][power]
                if self.hash[up] != self.hash[vp]:
                    p, q = up, vp
        if self.above[p][0] != self.above[q][0]:
            return self.spelt(a) + x < self.spelt(b) + y
        return self.letter[p] < self.letter[q]


class Repair:
    """The repair of one dialogue, whose turns come in order."""

    def __init__(self, collect: bool = False) -> None:
        self.audits = Audits()
        self.best: dict[int, tuple[int, int]] = {START: (0, 0)}  # per place: cost and node
        self.limit = NODES
        self.waiting: deque[tuple[str, str]] = deque()  # turns that the audits don't agree on yet
        self.settled: list[str] = []
        self.place = START
        self.digest, self.written = hashlib.sha256(), 0
        self.turns: list[tuple[int, str, str, str]] | None = [] if collect else None

    def _offer(self, found: dict, place: int, cost: int, parent: int, letter: str) -> None:
        old = found.get(place)
        if old is None or cost < old[0] or cost == old[0] and self.audits.less(parent, letter, *old[1:]):
            found[place] = (cost, parent, letter)

    def _insert(self) -> None:
        """Allow empty turns here: from the cheapest place on, so that each place is final when used."""
        todo = set(self.best)
        while todo:
            place = min(todo, key=lambda p: self.best[p][0])
            todo.remove(place)
            cost, node = self.best[place]
            then, cost = FOLLOWS[place], cost + 3
            if then in self.best:
                old_cost, old = self.best[then]
                if old_cost < cost or old_cost == cost and not self.audits.less(
                    node, INSERT, self.audits.above[old][0], self.audits.letter[old]
                ):
                    continue
            self.best[then] = (cost, self.audits.add(node, INSERT))
            todo.add(then)

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        """The next turn; ``must_go`` turns can only be deleted."""
        self.waiting.append((role, text))
        self._insert()
        found: dict[int, tuple[int, int, str]] = {}
        for place, (cost, node) in self.best.items():
            self._offer(found, place, cost + 4, node, DELETE)
            if not must_go:
                cost += 3 * truncated
                kept = kept_place(place, role)
                if kept is not None:
                    self._offer(found, kept, cost, node, KEEP)
                self._offer(found, FOLLOWS[place], cost + 3, node, REROLE)
        if ASSISTANT in found:
            # An answered dialogue goes on like an unstarted one, but must delete (4) the system turn
            # that the other may keep: a start that costs more than that can't win any more.
            cost = found[ASSISTANT][0]
            for place, lead in ((START, 4), (SYSTEM, 0)):
                if place in found and found[place][0] > cost + lead:
                    del found[place]
        self.best = {place: (cost, self.audits.add(node, letter)) for place, (cost, node, letter) in found.items()}
        if len(self.audits.letter) > self.limit:
            self._settle()

    def _settle(self) -> None:
        """Write what all audits begin with, and keep only how they go on."""
        spelt = {place: self.audits.spelt(node) for place, (_, node) in self.best.items()}
        agreed = commonprefix(list(spelt.values()))
        self._write(agreed)
        self.audits, nodes = Audits(), {}
        for place, audit in spelt.items():
            node = 0
            for letter in audit[len(agreed) :]:
                if (node, letter) not in nodes:
                    nodes[node, letter] = self.audits.add(node, letter)
                node = nodes[node, letter]
            self.best[place] = (self.best[place][0], node)
        self.limit = NODES + 4 * len(self.audits.letter)

    def _write(self, audit: str) -> None:
        self.settled.append(audit)
        for edit in audit:
            role, text = ("", "") if edit == INSERT else self.waiting.popleft()
            if edit == DELETE:
                continue
            if edit == KEEP:
                self.place = kept_place(self.place, role)
            else:
                self.place = FOLLOWS[self.place]
                role = ROLES[self.place]
            line = f"{role}:{text}"
            self.digest.update((f"\n{line}" if self.written else line).encode("utf-8", "surrogatepass"))
            if self.turns is not None:
                self.turns.append((self.written, role, text, edit))
            self.written += 1

    def finish(self) -> tuple[int, str, str]:
        """Cost, audit and SHA-256 of the repaired dialogue."""
        self._insert()
        ends = [self.best[p] for p in COMPLETE if p in self.best]
        cost, audit = min((cost, self.audits.spelt(node)) for cost, node in ends)
        self._write(audit)
        return cost, "".join(self.settled), self.digest.hexdigest()


class _Dialogue:
    """Counts of one dialogue's faults, and its repair."""

    def __init__(self, conv_id: int | None, collect: bool) -> None:
        self.conv_id, self.repair = conv_id, Repair(collect)
        self.first = self.last = self.role = None
        self.numbers = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, role: str, text: str, copy: int) -> None:
        if turn is not None and turn != self.last:  # turns come in order
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        bare = text.rstrip(SPACE)
        blank = not bare
        duplicate = not blank and copy > 1
        truncated = not blank and not duplicate and bare[-1] not in ".!?"
        self.blank += blank
        self.duplicate += duplicate
        self.truncated += truncated
        self.illegal += self.role is not None and self.role[:1] + role[:1] not in LEGAL_NEIGHBOURS
        self.role = role
        self.repair.add(role, text, blank or duplicate, truncated)

    def report(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return (
            self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.repair.finish()
        )


def _in_order(turns: DataFrame) -> DataFrame:
    """Each dialogue's turns in order within one partition, numbered among equal ones."""
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        (F.col("role").isNull() & F.col("text").isNull()).alias("absent"),
        *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")),
    ).repartition("conv_id")
    equal = Window.partitionBy("conv_id", "absent", "role", "text").orderBy("turn")
    return rows.withColumn("copy", F.row_number().over(equal)).sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "text"
    )


def _dialogues(batches: Iterator[pa.RecordBatch], collect: bool) -> Iterator[_Dialogue | None]:
    """Every finished dialogue, and None after each batch."""
    now = None
    for batch in batches:
        for conv_id, turn, absent, role, text, copy in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or now.conv_id != conv_id:
                if now is not None:
                    yield now
                now = _Dialogue(conv_id, collect)
            if not absent:
                now.add(turn, role, text, copy)
        yield None
    if now is not None:
        yield now
    yield None


def repair_dialogues(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every dialogue of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns stand in order of number, those without one first, then of role and text.  The
    first fault of a turn counts: ``blank``; ``duplicate`` of an earlier one in role and
    text; ``truncated``, without an end mark.  The first two must be deleted.  ``gaps`` are
    missing turn numbers and ``illegal`` neighbours whose roles may not follow each other.
    ``repaired_sha256`` is the hash of the repaired ``role:text`` lines.  A null role or text
    counts as empty; a row with neither is no turn, but its dialogue is reported.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in REPORT.split(", ")]
        kinds = [pa.string() if n in ("audit", "repaired_sha256") else pa.int64() for n in names]
        found = []
        for dialogue in _dialogues(batches, collect=False):
            if dialogue is not None:
                found.append(dialogue.report())
            elif found:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)
                found = []

    return _in_order(turns).mapInArrow(report, REPORT)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all repaired dialogues: ``conv_id``, ``place`` from 0, ``role``, ``text`` and the ``edit`` made."""

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in TURNS.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        for dialogue in _dialogues(batches, collect=True):
            if dialogue is not None:
                dialogue.repair.finish()
                rows = [(dialogue.conv_id, *turn) for turn in dialogue.repair.turns]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return _in_order(turns).mapInArrow(repaired, TURNS)
