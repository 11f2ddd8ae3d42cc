"""Hash words and spans of many texts at once with numpy.

Texts are taken from Arrow as one array of bytes. With running sums of byte *
base**position, the polynomial hash of any span costs two look-ups, because the
base has an inverse modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xD6E8FEB86659FD93)
SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LETTER = np.zeros(256, bool)
LETTER[97:123] = True
LETTER[128:] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``count`` powers of the base and of its inverse."""
    if len(_powers[0]) < count:
        for i, base in enumerate((BASE, INVERSE)):
            row = np.full(max(count, SLICE_BYTES * 2), base, np.uint64)
            row[0] = 1
            _powers[i] = np.multiply.accumulate(row)
    return _powers[0], _powers[1]


class Texts:
    """Some texts as one byte array, A-Z lower-cased, with each text's bounds."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool = True):
        self.data = LOWER[data] if lower else data
        self.bounds = bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def runs(self, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of the longest runs of bytes of a kind; none crosses a text's end."""
        inside = np.zeros(len(self.data) + 1, bool)
        inside[:-1] = kind[self.data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        full = self.bounds[:-1][self.bounds[:-1] < self.bounds[1:]]
        starts[full] = inside[full]
        later = full[full > 0]
        ends[later - 1] = inside[later - 1]
        starts = np.flatnonzero(starts)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(self.bounds, starts, "right") - 1

    def sums(self) -> np.ndarray:
        """Running sums from which ``span_hash`` takes the hash of any span."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data + np.uint64(1)) * powers(len(self.data))[0][: len(self.data)], out=sums[1:])
        return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans; equal bytes give equal hashes wherever they stand."""
    value = (sums[ends] - sums[starts]) * powers(len(sums))[1][starts]
    value = (value ^ value >> np.uint64(32)) * MIX
    return value ^ value >> np.uint64(29)


def slices(column: pa.Array, lower: bool = True, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """Cut a text column into runs of whole texts of about ``slice_bytes``; null counts as empty.

    Yields the number of the first text with each run. A longer text is a run
    of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + slice_bytes, "right")) - 1)
        yield first, Texts(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first], lower)
        first = last
