"""Which long substrings repeat in a few strings, on a Burrows-Wheeler transform.

The suffixes that begin with a string w are neighbours in sorted order: an interval.  The
transform holds the byte before each suffix, so the intervals of all strings cw follow from
that of w.  Expanding all intervals breadth first, one byte at a time, meets the borders
between neighbouring suffixes in the order of the length of their common prefix.  It stops
at the length asked for: suffixes without a border between them then share at least as much.
"""

from __future__ import annotations

import numpy as np


def sort_suffixes(codes: np.ndarray, owner: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Rank of every suffix.  ``codes`` are bytes plus 1, and 0 at each string's end.

    ``owner`` is the string of each position and ``stop`` where that string's end lies.  Ends
    sort before all bytes and among themselves by string, so no comparison leaves a string.
    """
    n, strings = len(codes), int(owner[-1]) + 1
    position = np.arange(n)
    key, padded = np.zeros(n, np.int64), np.concatenate([codes.astype(np.int64), np.zeros(8, np.int64)])
    for k in range(7):
        key = key << 9 | np.where(position + k <= stop, padded[k:k + n], 0)
    order = np.argsort(key)
    new = np.ones(n, np.bool_)
    new[1:] = np.diff(key[order]) != 0
    rank, length = np.empty(n, np.int64), 7
    rank[order] = np.maximum.accumulate(np.where(new, position, 0))
    while True:
        # Only suffixes that still tie with a neighbour are compared further.
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            return rank
        some = order[tied]
        after = some + length
        second = np.where(after <= stop[some], rank[np.minimum(after, n - 1)] + strings, owner[some])
        key = rank[some] * (n + strings) + second
        best = np.argsort(key)
        some, key = some[best], key[best]
        order[tied] = some
        new[tied[1:]] |= np.diff(key) != 0
        rank[some] = np.maximum.accumulate(np.where(new, position, 0))[tied]
        length *= 2


def classes(codes: np.ndarray, owner: np.ndarray, stop: np.ndarray, least: int) -> np.ndarray:
    """A number for each suffix; suffixes that share ``least`` bytes or more have the same."""
    n = len(codes)
    rank = sort_suffixes(codes, owner, stop)
    suffix = np.empty(n, np.int64)
    suffix[rank] = np.arange(n)
    # back[j]: place of the suffix that is one byte longer than the one at place j.
    back = rank[suffix - 1]
    # For every place the neighbouring places with the same byte before them.
    longer = np.empty(n, np.int64)
    longer[back] = np.arange(n)
    first_byte = codes[suffix]
    same = (first_byte[1:] == first_byte[:-1]) & (first_byte[1:] > 0)  # an end is like no other
    before, behind = np.full(n, -1), np.full(n, n)
    before[longer[1:][same]] = longer[:-1][same]
    behind[longer[:-1][same]] = longer[1:][same]
    border = np.zeros(n + 1, np.bool_)
    border[0] = border[n] = True
    low, high = np.array([0]), np.array([n])
    begins, ends = np.zeros(n, np.bool_), np.zeros(n, np.bool_)
    for _ in range(least):
        if not len(low):
            break
        sizes = high - low
        to = np.cumsum(sizes)
        places = np.arange(int(to[-1])) + np.repeat(low - to + sizes, sizes)
        first = back[places[before[places] < np.repeat(low, sizes)]]
        last = back[places[behind[places] >= np.repeat(high, sizes)]]
        begins[first], ends[last] = True, True
        low, high = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        begins[first], ends[last] = False, False
        new = ~border[high]
        low, high = low[new], high[new]
        border[high] = True
    return np.cumsum(border[:n])[rank]


def repeated(strings: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Substrings of ``least`` bytes that occur more than once in strings lying back to back.

    Returns for each of their occurrences the string it is in, its start there, and the class
    of equal substrings it belongs to.
    """
    whole = sizes + 1
    stop = np.cumsum(whole) - 1
    n = int(whole.sum())
    codes = np.zeros(n, np.int16)
    inside = np.ones(n, np.bool_)
    inside[stop] = False
    codes[inside] = strings.astype(np.int16) + 1
    owner = np.repeat(np.arange(len(sizes)), whole)
    start = np.arange(n) - np.repeat(stop - sizes, whole)
    found = classes(codes, owner, np.repeat(stop, whole), least)
    long = np.flatnonzero(start + least <= sizes[owner])
    often = np.bincount(found[long], minlength=n + 1)[found[long]] > 1
    long = long[often]
    return owner[long], start[long], found[long]
