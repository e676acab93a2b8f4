"""Token ids of whole texts by a byte-level tokenizer, with a memory for word pieces.

The tokenizer splits a text into pieces (a word with the blank before it, a run of digits,
a run of punctuation) and encodes each piece on its own.  Most pieces of a corpus repeat,
so they are encoded once per worker process and looked up by hash afterwards.  Cuts are
made only where the tokenizer's own pattern must also cut; whatever lies between two cuts
is left to the tokenizer.  Added tokens such as an end-of-text marker are pieces of their own.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np

from tickerlens.llm.texts import SubstringHash

#: Pieces remembered per worker process; beyond it the memory starts anew.
MEMORY_PIECES = 3_000_000

_LETTER, _DIGIT, _MARK, _SPACE, _OTHER = range(5)


def _classes() -> np.ndarray:
    table = np.full(256, _OTHER, np.uint8)
    table[33:127] = _MARK
    table[[*range(65, 91), *range(97, 123)]] = _LETTER
    table[48:58] = _DIGIT
    table[[32, *range(9, 14)]] = _SPACE
    return table


_CLASS = _classes()


def _piece_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Offsets at which a piece begins; every text begins one."""
    kind = _CLASS[data]
    # Two-byte letters of the Latin-1 block, without the signs for times and divided by.
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kind[lead] = kind[lead + 1] = _LETTER
    before, after = kind[:-1], kind[1:]
    cut = np.zeros(len(data) + 1, np.bool_)
    # A change of class ends a piece, unless a blank leads into it, an apostrophe may begin
    # a contraction, or the class of a byte is not known.
    cut[1:-1] = ((before != after) & (before != _OTHER) & (after != _OTHER)
                 & (data[:-1] != 32) & (data[:-1] != 39))
    # Other white space is cut from what follows only if it is sure to stand alone.
    spaces = before == _SPACE
    spaces[1:] &= (before[:-1] == _SPACE) | (before[:-1] == _OTHER)
    cut[1:-1] &= ~spaces
    cut[ends] = True
    return np.flatnonzero(cut[:-1])


def _added_tokens(spec: str) -> tuple[re.Pattern[bytes] | None, bool]:
    """Finds the tokenizer's added tokens in UTF-8 bytes; of several at one place, the longest.

    Also tells whether a token depends on the text around it.
    """
    added = [token for token in json.loads(spec).get("added_tokens") or [] if token["content"]]
    found = sorted((token["content"].encode() for token in added), key=len, reverse=True)
    return (re.compile(b"|".join(map(re.escape, found))) if found else None,
            any(token.get(rule) for token in added for rule in ("lstrip", "rstrip", "single_word")))


class PieceEncoder:
    """Encodes slices of texts with one tokenizer, remembering the ids of pieces."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(spec)
        self._added, self._in_context = _added_tokens(spec)
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.uint64)
        self._where = np.empty(0, np.int64)
        self._sizes = np.empty(0, np.int32)
        self._ids = np.empty(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        if len(self._hashes) > MEMORY_PIECES:
            self._forget()
        found = [e.ids for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        ids = np.fromiter((i for one in found for i in one), np.uint32, int(sizes.sum()))
        where = len(self._ids) + np.cumsum(sizes) - sizes
        at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._where = np.insert(self._where, at, where)
        self._sizes = np.insert(self._sizes, at, sizes)
        self._ids = np.concatenate([self._ids, ids])

    def _starts(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Offsets at which a piece begins; an added token is one, and parts the text around it.

        If added tokens depend on the text around them, a text that holds one is a single piece.
        """
        raw = memoryview(np.ascontiguousarray(data))
        if self._added is None or not self._added.search(raw):
            return _piece_starts(data, ends)
        bounds = zip(ends[:-1].tolist(), ends[1:].tolist())
        if self._in_context:
            found = [(a, b) for a, b in bounds if self._added.search(raw[:b], a)]
        else:
            found = [m.span() for a, b in bounds for m in self._added.finditer(raw[:b], a)]
        found = np.array(found, np.int64).reshape(-1, 2)
        starts = _piece_starts(data, np.union1d(ends, found))
        inside = np.zeros(len(data) + 1, np.int8)
        inside[found[:, 0] + 1] += 1
        inside[found[:, 1]] -= 1
        return starts[np.cumsum(inside, dtype=np.int64)[starts] == 0]

    def encode(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice back to back, and where each text's ids begin."""
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(ends), np.int64)
        starts = self._starts(data, ends)
        stops = np.append(starts[1:], len(data))
        hashes, first, which = np.unique(SubstringHash(data).at(starts, stops),
                                         return_index=True, return_inverse=True)
        at = np.searchsorted(self._hashes, hashes)
        known = at < len(self._hashes)
        known[known] = self._hashes[at[known]] == hashes[known]
        if not known.all():
            raw = data.tobytes()
            new = first[~known]
            pieces = [raw[a:b].decode() for a, b in zip(starts[new].tolist(), stops[new].tolist())]
            before = len(self._hashes)
            self._learn(hashes[~known], pieces)
            if len(self._hashes) < before:
                return self.encode(data, ends)
            at = np.searchsorted(self._hashes, hashes)
        at = at[which]
        sizes = self._sizes[at].astype(np.int64)
        to = np.cumsum(sizes)
        total = int(to[-1])
        source = np.arange(total) + np.repeat(self._where[at] - to + sizes, sizes)
        bounds = np.concatenate([[0], to])[np.searchsorted(starts, ends)]
        bounds[-1] = total
        return self._ids[source], bounds


@lru_cache(maxsize=1)
def encoder(spec: str) -> PieceEncoder:
    """The worker process's encoder for a tokenizer given as its JSON text."""
    return PieceEncoder(spec)


def read_spec(path: str) -> str:
    """The tokenizer file's text; tasks get it with their function, not by path."""
    with open(path, encoding="utf-8") as file:
        return file.read()
