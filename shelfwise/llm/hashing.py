"""Vectorised rolling hashes over the concatenated texts of an Arrow batch.

A sequence of 64-bit units is hashed by a polynomial prefix sum modulo 2**64,
so the hash of any range costs O(1).  Units are random 64-bit values (a table
for bytes, mixed hashes for words), which keeps the low bits well spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
BYTE_UNITS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Every ASCII byte but letters, for words without punctuation and digits.
NOT_LETTER = np.arange(256) < 128
NOT_LETTER[65:91] = NOT_LETTER[97:123] = False
_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < n:
        size = max(n, 1 << 21)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= 1 << 21:
            _powers[name] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class RangeHash:
    """Hashes of ranges of ``units``."""

    def __init__(self, units: np.ndarray):
        n = len(units)
        self.prefix = np.zeros(n + 1, np.uint64)
        np.cumsum(units * _power_table("up", _BASE, n), out=self.prefix[1:])
        self.down = _power_table("down", _INVERSE, n + 1)

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.prefix[stop] - self.prefix[start]) * self.down[start]
                   + (stop - start).astype(np.uint64))

    def grams(self, length: int) -> np.ndarray:
        """Hash of every range of ``length`` units, by start."""
        if len(self.prefix) <= length:
            return np.zeros(0, np.uint64)
        return mix((self.prefix[length:] - self.prefix[:-length]) * self.down[:len(self.prefix) - length]
                   + np.uint64(length))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return values if have == width else np.minimum(values[:have - width], values[width - have:])


def text_chunks(batch: pa.RecordBatch, column: str, size: int = 1 << 20
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for runs of rows of about ``size`` bytes.

    ``column`` is binary; a null counts as empty.  Rows are never split.
    """
    array = batch.column(batch.schema.get_field_index(column))
    if array.null_count:
        array = array.fill_null(b"")
    kind = np.int64 if pa.types.is_large_binary(array.type) else np.int32
    n = len(array)
    _, where, data = array.buffers()
    offsets = np.frombuffer(where, kind, n + 1, array.offset * np.dtype(kind).itemsize).astype(np.int64)
    content = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, content[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def lowered(content: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return _LOWER[content]


def words(content: np.ndarray, offsets: np.ndarray, lower: bool = False, gaps: np.ndarray = _SPACE
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, their row offsets, and the words' byte starts and stops.

    A word is a longest run of bytes outside ``gaps`` within a row, by default
    bytes other than space and 0x09-0x0D.
    """
    if not len(content):
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none
    inside = np.empty(len(content) + 2, bool)
    inside[0] = inside[-1] = False
    np.logical_not(gaps[content], out=inside[1:-1])
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(content))]
    first[edges] = inside[1:-1][edges]
    last[edges - 1] = inside[1:-1][edges - 1]
    start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
    units = BYTE_UNITS[lowered(content) if lower else content]
    return RangeHash(units).of(start, stop), np.searchsorted(start, offsets), start, stop
