"""Texts of an Arrow batch as NumPy bytes, and hashes of any of their substrings.

Tasks of this package work on whole texts, a few megabytes at a time: the UTF-8 bytes of
consecutive texts lie back to back in one array, with the offset at which each begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash

#: Bytes of text worked on at once; one longer text makes a slice of its own.
SLICE_BYTES = 1 << 20


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets (one more than texts) of a string column; null counts as empty."""
    return bytes_of(column.fill_null("") if column.null_count else column)


def bytes_of(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary column without nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]


def slices(batches: Iterator[pa.RecordBatch], text: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows whose texts hold about ``max_bytes`` bytes.

    Yields the rows, their bytes and their offsets.
    """
    for batch in batches:
        data, ends = utf8(batch.column(batch.schema.get_field_index(text)))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(ends, ends[at] + max_bytes, "right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield (batch.slice(at, to - at), data[ends[at]:ends[to]], ends[at:to + 1] - ends[at])
            at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of a multiplicative hash)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_BASE = 0x9E3779B97F4A7C15

#: Bytes up to which a substring's hash comes from running sums.  Sums modulo a power of two cannot
#: tell some patterned strings of a thousand bytes apart.
_SUMMED = 256


@lru_cache(maxsize=None)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(2718).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class SubstringHash:
    """64-bit hashes of any substrings of one byte array, those of short ones in constant time."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self._data = data
        up, self._down = _powers(max(SLICE_BYTES, 1 << int(n).bit_length()))
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_byte_values()[data] * up[:n], out=self._sums[1:])

    def at(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:end]`` for arrays of starts and ends."""
        found = mix((self._sums[ends] - self._sums[starts]) * self._down[starts]
                    + (ends - starts).astype(np.uint64))
        long = np.flatnonzero(ends - starts > _SUMMED)
        if len(long):
            raw = memoryview(np.ascontiguousarray(self._data))
            found[long] = [xxhash.xxh3_64_intdigest(raw[a:b])
                           for a, b in zip(starts[long].tolist(), ends[long].tolist())]
        return found

    def every(self, width: int) -> np.ndarray:
        """Hashes of all substrings of ``width`` bytes, by start."""
        n = len(self._sums) - width
        if n <= 0:
            return np.empty(0, np.uint64)
        return mix((self._sums[width:] - self._sums[:n]) * self._down[:n])


def word_bounds(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of words of each text.

    A word is a longest run of bytes other than blanks and the controls 9 to 13.
    """
    inside = np.zeros(len(data) + 2, np.bool_)
    inside[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    stops = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    # Words that run over the border between two texts are cut there.
    borders = ends[1:-1]
    borders = np.unique(borders[(borders > 0) & (borders < len(data))])
    borders = borders[inside[borders] & inside[borders + 1]]
    if len(borders):
        starts = np.sort(np.concatenate([starts, borders]))
        stops = np.sort(np.concatenate([stops, borders]))
    return starts, stops, np.diff(np.searchsorted(starts, ends))
