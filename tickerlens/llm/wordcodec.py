"""Word-aligned packing of small integers into 64-bit words (Simple-8b), with NumPy.

The top four bits of a word select how many values it holds and in how many bits each.
Values are packed in groups of ``GROUP``; a group begins a new word, so a table with the
first word of every group lets a reader start at any group, and lets all groups be
packed and unpacked side by side.
"""

from __future__ import annotations

import numpy as np

#: Values in a group.
GROUP = 256
#: Selector: how many values of how many bits.  The last one is the escape: a single value
#: of any 32 bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def _selectors(values: np.ndarray, to: np.ndarray) -> np.ndarray:
    """For every position the selector that packs most values from there on."""
    n = len(values)
    here = np.arange(n)
    best = np.full(n, len(COUNTS) - 1, np.int8)
    for selector in range(len(COUNTS) - 2, -1, -1):
        wide = np.where(values >> np.uint64(BITS[selector]), here, n)
        wide = np.minimum.accumulate(wide[::-1])[::-1]  # the next value that does not fit
        best[wide >= np.minimum(here + COUNTS[selector], to)] = selector
    return best


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that hold ``values`` (below 2**32), and the first word of every group."""
    values = values.astype(np.uint64)
    n = len(values)
    to = np.minimum((np.arange(n) // GROUP + 1) * GROUP, n)
    best = _selectors(values, to)
    # All groups step from word to word together.
    at, starts = np.arange(0, n, GROUP), []
    while len(at):
        starts.append(at)
        after = at + COUNTS[best[at]]
        at = after[after < to[at]]
    starts = np.sort(np.concatenate(starts)) if starts else np.empty(0, np.int64)
    words = best[starts].astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([values, np.zeros(COUNTS[0], np.uint64)])
    for selector, (count, bits) in enumerate(zip(COUNTS.tolist(), BITS.tolist())):
        mine = np.flatnonzero(best[starts] == selector)
        first = starts[mine]
        for k in range(count):
            value = np.where(first + k < to[first], padded[first + k], np.uint64(0))
            words[mine] |= value << np.uint64(k * bits)
    return words, np.searchsorted(starts, np.arange(0, n, GROUP))


def decode(words: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``encode`` packed."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    before = np.cumsum(counts) - counts
    group = np.searchsorted(groups, np.arange(len(words)), "right") - 1
    starts = group * GROUP + before - before[groups][group]
    to = np.minimum((group + 1) * GROUP, n)
    out = np.zeros(n, np.uint32)
    for selector, (count, bits) in enumerate(zip(COUNTS.tolist(), BITS.tolist())):
        mine = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << bits) - 1)
        for k in range(count):
            inside = mine[starts[mine] + k < to[mine]]
            out[starts[inside] + k] = (words[inside] >> np.uint64(k * bits)) & mask
    return out
