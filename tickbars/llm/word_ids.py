"""Token ids of whole texts under a byte-level BPE vocabulary with word ends.

Such a vocabulary never merges across white space, so the ids of a text are the ids
of its white-space-separated chunks in order.  Chunks repeat a lot: each worker keeps
the ids of chunks it has seen and encodes only new ones.

New chunks of plain Latin characters go through the merge table in bulk; all others
(other scripts, combining marks, special-token strings) go through the tokenizer
itself.  Both give the ids that the tokenizer gives for the whole text.
"""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Chunks made of these characters are lower-cased and cut into words alike by Python and by the tokenizer.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+").fullmatch
#: Within plain chunks: a clitic, a run of letters, one digit, or a run of anything else.
_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-ÿ]+|[0-9]|[^a-zß-ÿ0-9\s]+")
_END, _NEXT = "\x1f", "\n"


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies spell printable bytes as themselves, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordIds:
    """``encode(texts)`` gives each text's ids as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str, remember: int = 300_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._seen: dict[str, bytes] = {"": b""}
        self._remember = remember
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["id"] for t in spec["added_tokens"]}
        self._marked = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)").search
        suffix = spec["model"]["end_of_word_suffix"]
        byte = _byte_of_char()
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            if i not in special:
                ends = token.endswith(suffix) and token != suffix
                body = bytes(byte[c] for c in (token[: -len(suffix)] if ends else token))
                # word ends come first, so the last character of a word is one symbol before any merge
                ranks[body + _END.encode() * ends] = i
        # bytes of the two marks are free: plain chunks hold neither
        self._next = max(spec["model"]["vocab"].values()) + 1
        ranks |= {_NEXT.encode(): self._next, _END.encode(): self._next + 1}
        self._order = np.zeros(self._next + 2, dtype="<u4")
        singles = [k for k in ranks if len(k) == 1]
        ends = [k for k in ranks if len(k) == 2 and k.endswith(_END.encode())]
        rest = sorted(ranks.keys() - set(singles) - set(ends), key=ranks.get)
        renumbered = {}
        for rank, token in enumerate([*singles, *ends, *rest]):
            renumbered[token] = rank
            self._order[rank] = ranks[token]
        self._merges = tiktoken.Encoding(
            "words", pat_str=rf"[^{_END}{_NEXT}]+{_END}|{_NEXT}", mergeable_ranks=renumbered, special_tokens={}
        )

    def _learn(self, chunks: list[str]) -> None:
        plain = [c for c in chunks if _PLAIN(c) and not self._marked(c)]
        if plain:
            marked = _WORDS.sub(rf"\g<0>{_END}", _NEXT.join(plain).lower())
            ids = self._order[np.array(self._merges.encode_ordinary(marked), dtype=np.int64)]
            cuts = np.flatnonzero(ids == self._next)
            data = ids.tobytes()
            starts, ends = [0, *(4 * cuts + 4).tolist()], [*(4 * cuts).tolist(), len(data)]
            self._seen.update(zip(plain, [data[a:b] for a, b in zip(starts, ends)]))
        if len(plain) < len(chunks):
            for c in chunks:
                if c not in self._seen:
                    ids = self._tokenizer.encode(c, add_special_tokens=False).ids
                    self._seen[c] = np.array(ids, dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self._seen) > self._remember:
            self._seen = {"": b""}
        chunks = [t.replace("\n", " ").split(" ") for t in texts]
        known = [list(map(self._seen.get, c)) for c in chunks]
        self._learn(list({w for c, k in zip(chunks, known) if None in k for w, b in zip(c, k) if b is None}))
        seen = self._seen
        return [
            b"".join([seen[w] if b is None else b for w, b in zip(c, k)] if None in k else k)
            for c, k in zip(chunks, known)
        ]
