"""Fast word splitting and hashing of whole Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; the letters A-Z count as a-z and nothing else is folded. Null texts count as empty.
Words are hashed to 64 bits from a prefix sum over the text, so the hash of any byte range of a
word costs the same however long it is. Texts are worked on in chunks of about ``CHUNK_BYTES``;
a longer text makes a chunk of its own, and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODE[ord("A"):ord("Z") + 1] = _BYTE_CODE[ord("a"):ord("z") + 1]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest chunk seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            n = max(n, CHUNK_BYTES + 1)
            self.up, self.down = np.full(n, _BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
            for powers in (self.up, self.down):
                powers[0] = 1
                np.multiply.accumulate(powers, out=powers)


_POWERS = _Powers()


class Words:
    """The words of consecutive texts: for each word its text (``owner``) and its byte range."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int) -> None:
        self.data, self.first, self.n_texts = data, first, len(offsets) - 1
        inside = ~_SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | cut[1:-1]
        ends[:-1] &= ~inside[1:] | cut[1:-1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)
        self.owner = np.repeat(np.arange(self.n_texts), self.counts)
        _POWERS.reach(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[data] * _POWERS.up[:len(data)], out=self._sums[1:])

    def hashes(self, most_bytes: int | None = None) -> np.ndarray:
        """The 64-bit hash of each word, or of its first ``most_bytes`` bytes."""
        ends = self.ends if most_bytes is None else np.minimum(self.ends, self.starts + most_bytes)
        return mix((self._sums[ends] - self._sums[self.starts]) * _POWERS.down[self.starts])


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array | pa.ChunkedArray) -> Iterator[Words]:
    """The words of a text column, in chunks of whole texts; every row belongs to one chunk."""
    data, offsets = text_buffers(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield Words(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], row)
        row = end
