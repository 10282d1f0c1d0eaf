"""Words and word hashes of Arrow text columns, computed for whole batches at a time with NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 21

IS_BLANK = np.zeros(256, bool)
IS_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Everything in ASCII but letters and digits: cutting there strips punctuation from words.
NO_LETTER = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
# A fixed random 64-bit value for every byte, and an odd multiplier with its inverse modulo 2**64.
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_INVERSE = pow(_STEP, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2**64; kept for later calls."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, BATCH_BYTES + 1), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every bit depends on all others (a one-to-one mapping)."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def small_batches(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches between rows so that one holds about ``limit`` bytes of text (or a single longer text)."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        piece = np.concatenate([[0], np.cumsum(lengths)[:-1]]) // limit if len(lengths) else lengths
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and each text's start, with the end of the last; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if not starts[-1]:
        return np.zeros(0, np.uint8), starts - starts[0]
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


@dataclass
class Words:
    """The words of a batch of texts: byte ranges, and the first word of each text with the end of the last."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _powers_of(_STEP, len(self.data)), out=sums[1:])
        return mixed((sums[self.end] - sums[self.start]) * _powers_of(_INVERSE, len(self.data))[self.start])

    def text_of(self) -> np.ndarray:
        """For every word the number of its text in the batch."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(column: pa.Array, lower: bool = False, gaps: np.ndarray = IS_BLANK) -> Words:
    """Cuts texts at the bytes marked in ``gaps`` (ASCII white space); ``lower`` turns A-Z into a-z first."""
    data, bounds = text_bytes(column)
    if lower:
        data = _LOWER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = gaps[data]
    inside = ~blank[1:-1]
    start = np.flatnonzero(inside & (blank[:-2] | edge[:-1]))
    end = np.flatnonzero(inside & (blank[2:] | edge[1:])) + 1
    return Words(data, start, end, np.searchsorted(start, bounds))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive values; shorter by ``size - 1``."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:count].copy()
    for k in range(1, size):
        total *= np.uint64(_STEP)
        total += hashes[k:k + count]
    return mixed(total)
