"""Vectorised words of Arrow text columns.

Splitting and hashing work on the UTF-8 bytes of a whole batch at once, so the
cost per word is a few nanoseconds of numpy instead of a Python string each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text makes a slice of its own.
SLICE_BYTES = 2_000_000

_MULTIPLIER = 0xD6E8FEB86659FD93 | 3


def _byte_values() -> np.ndarray:
    """64-bit value of each byte, A-Z valued like a-z where case is folded."""
    return np.random.default_rng(20_210_401).integers(1, 2**64 - 1, 256, dtype=np.uint64)


EXACT_BYTES = _byte_values()
FOLDED_BYTES = EXACT_BYTES.copy()
FOLDED_BYTES[ord("A"):ord("Z") + 1] = EXACT_BYTES[ord("a"):ord("z") + 1]

#: Words of ``[^\x20\x09-\x0D]+``: everything between ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Words of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
for _low, _high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    ALPHANUMERIC[_low:_high + 1] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (the finaliser of splitmix64)."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, up to ``n``."""
    global _powers
    if len(_powers[0]) <= n:
        inverse = pow(_MULTIPLIER, -1, 2**64)
        tables = []
        for base in (_MULTIPLIER, inverse):
            table = np.full(max(n, SLICE_BYTES) + 1, base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = tables[0], tables[1]
    return _powers


@dataclass
class Words:
    """The words of consecutive rows of a batch."""

    rows: range            # rows of the batch that this slice covers
    first: np.ndarray      # index of each row's first word, and the total at the end
    hashes: np.ndarray     # uint64 of each word
    starts: np.ndarray     # byte offsets of the words in ``data``
    ends: np.ndarray
    data: memoryview       # UTF-8 bytes of the slice

    def __iter__(self) -> Iterator[tuple[int, slice]]:
        """Each row with the slice of its words."""
        for i, row in enumerate(self.rows):
            yield row, slice(self.first[i], self.first[i + 1])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each row in them; null counts as empty."""
    column = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column)
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), at


def words(column: pa.Array, in_word: np.ndarray = SPACED, values: np.ndarray = EXACT_BYTES) -> Iterator[Words]:
    """Split every text into words and hash them, some megabytes of text at a time.

    ``in_word`` says for each byte whether it belongs to words; ``values`` is
    :data:`EXACT_BYTES` or :data:`FOLDED_BYTES`. Equal words have equal hashes;
    two different words share one with a chance of about 2**-58.
    """
    data, at = utf8(column)
    row, n = 0, len(at) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_BYTES, side="right")) - 1)
        low, high = int(at[row]), int(at[end])
        text, bounds = data[low:high], at[row:end + 1] - low
        inside = np.zeros(len(text) + 2, dtype=bool)
        inside[1:-1] = in_word[text]
        # A word starts after a separator or at a row's start, and ends likewise.
        opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = bounds[:-1][bounds[:-1] < bounds[1:]]
        opens[edges] |= inside[1:-1][edges]
        lasts = bounds[1:][bounds[:-1] < bounds[1:]] - 1
        closes[lasts] |= inside[1:-1][lasts]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        power, inverse = _power_table(len(text))
        total = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum(values[text] * power[:len(text)], out=total[1:])
        yield Words(range(row, end), np.searchsorted(starts, bounds), mix((total[ends] - total[starts]) * inverse[starts]),
                    starts, ends, memoryview(text))
        row = end


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words (empty if there are fewer)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out *= np.uint64(_MULTIPLIER)
        out += hashes[k:k + n]
    return mix(out)
