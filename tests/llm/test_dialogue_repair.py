"""Dialogue repair against all possible edits.  All dialogues are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
import pytest

from tickbars.llm import dialogue_repair
from tickbars.llm.dialogue_repair import repair_dialogues, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, cost string"


def _cheapest(turns):
    """Every way to edit the turns, tried one by one: cost, audit and repaired lines."""
    seen, faults = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\r\x0b\x0c")
        gone = not bare or (role, text) in seen
        faults.append((gone, not gone and bare[-1] not in ".!?"))
        seen.add((role, text))
    blanks = [c for n in range(4) for c in itertools.product(("user", "assistant"), repeat=n)]
    found = [(0, "", ())]
    for i in range(len(turns) + 1):
        found = [(c + 3 * len(b), a + "I" * len(b), r + tuple((x, "") for x in b)) for c, a, r in found for b in blanks]
        if i < len(turns):
            (role, text), (gone, cut) = turns[i], faults[i]
            ways = [(4, "D", ())]
            if not gone:
                ways += [(3 * cut, "K", ((role, text),))]
                ways += [(3 + 3 * cut, "R", ((x, text),)) for x in ("user", "assistant")]
            found = [(c + k, a + e, r + t) for c, a, r in found for k, e, t in ways]
        legal = "s?(ua)*u?"  # beginnings of well-formed dialogues
        kept = {}
        for c, a, r in found:
            initials = "".join(x[:1] or "-" for x, _ in r)
            if re.fullmatch(legal, initials):
                kept[initials[-1:], len(r)] = min(kept.get((initials[-1:], len(r)), (99, "", ())), (c, a, r))
        found = list(kept.values())
    return min(f for f in found if re.fullmatch("(s?(ua)+)?", "".join(x[:1] for x, _ in f[2])))


def _random_dialogues(n, longest):
    rng = np.random.default_rng(3)
    texts = ["One.", "Two!", "Three", " ", "", "Four?\n", "Five. x"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    for conv in range(n):
        size = int(rng.integers(1, longest))
        yield conv, [(roles[rng.integers(7)], texts[rng.integers(7)]) for _ in range(size)]


@pytest.mark.parametrize("nodes", [4096, 3])
def test_repairs_match_all_possible_edits(monkeypatch, nodes):
    monkeypatch.setattr(dialogue_repair, "NODES", nodes)
    for _, turns in _random_dialogues(150, 7):
        repair = dialogue_repair._Dialogue(0, collect=True)
        for i, turn in enumerate(turns):
            repair.add(i, *turn, copy=1 + turns[:i].count(turn))
        cost, audit, digest = repair.report()[-3:]
        expected = _cheapest(turns)
        assert (cost, audit) == expected[:2], turns
        assert [t[1:3] for t in repair.repair.turns] == list(expected[2])
        lines = "\n".join(f"{r}:{t}" for r, t in expected[2])
        assert digest == hashlib.sha256(lines.encode()).hexdigest()


def test_long_dialogues_settle_to_the_same_repair(monkeypatch):
    rng = np.random.default_rng(4)
    turns = [(("user", "assistant")[int(rng.integers(2))], f"Turn {i}{'.' * int(rng.integers(2))}") for i in range(3000)]
    found = []
    for nodes in (10**9, 50):
        monkeypatch.setattr(dialogue_repair, "NODES", nodes)
        dialogue = dialogue_repair._Dialogue(0, collect=False)
        for i, turn in enumerate(turns):
            dialogue.add(i, *turn, copy=1)
        found.append(dialogue.report())
        waiting = len(dialogue.repair.audits.letter)
    assert found[0] == found[1] and waiting < 1000


def test_hashes_that_collide_are_noticed(monkeypatch):
    monkeypatch.setattr(dialogue_repair, "MODULUS", 3)
    test_repairs_match_all_possible_edits(monkeypatch, 4096)


def test_odd_dialogues(spark):
    empty = hashlib.sha256(b"").hexdigest()
    rows = [
        (1, 5, "user", "Hi."), (1, None, "system", "Be kind."), (1, 8, "assistant", "Hello."),
        (1, 8, "assistant", "Hello."),
        (2, None, None, None),
        (3, 1, None, "Who?"), (3, None, "user", None),
        (None, 1, "user", "Lost."),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], TURNS)
    found = {r[0]: tuple(r)[1:] for r in repair_dialogues(turns).collect()}
    lines = hashlib.sha256("system:Be kind.\nuser:Hi.\nassistant:Hello.".encode()).hexdigest()
    assert found[1] == (2, 0, 1, 0, 1, 4, "KKKD", lines)
    assert found[2] == (0, 0, 0, 0, 0, 0, "", empty)
    assert found[3][:6] == (0, 1, 0, 0, 1, 8) and found[3][6] == "DD"
    assert found[None][5:7] == (3, "KI")
    shown = [tuple(r) for r in repaired_turns(turns).filter("conv_id IS NULL").orderBy("place").collect()]
    assert shown == [(None, 0, "user", "Lost.", "K"), (None, 1, "assistant", "", "I")]
    assert repair_dialogues(turns.limit(0)).collect() == []
