"""A compressed FM-index over short symbols: Burrows-Wheeler transform in a wavelet matrix."""

from __future__ import annotations

import numpy as np

DEPTH = 24  # symbols by which suffixes are sorted; longer patterns can't be searched


class BitRank:
    """A bit vector in 64-bit words that tells how many ones stand before a position."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros(len(bits) // 64 * 64 + 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]).astype(np.uint32)

    def ones(self, position: np.ndarray) -> np.ndarray:
        word = position >> 6
        low = (np.uint64(1) << (position & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word].astype(np.int64) + np.bitwise_count(self.words[word] & low)


class FMIndex:
    """Counts and locates patterns of up to 24 symbols in a text of symbols 0 to 255; 0 ends a passage."""

    def __init__(self, text: np.ndarray) -> None:
        padded = np.concatenate([text, np.zeros(DEPTH, np.uint8)]).astype(np.uint64)
        eight = np.zeros(len(text) + DEPTH - 8, np.uint64)
        for k in range(8):
            eight = eight << np.uint64(8) | padded[k:k + len(eight)]
        n = len(text)
        self.order = np.lexsort((eight[16:16 + n], eight[8:8 + n], eight[:n]))
        column = text[self.order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=256))])
        self.levels, self.zeros = [], []
        for bit in range(7, -1, -1):
            ones = column >> bit & 1
            self.levels.append(BitRank(ones))
            self.zeros.append(int(n - ones.sum()))
            column = np.concatenate([column[ones == 0], column[ones == 1]])

        # Where each symbol's run starts on the last level.
        self.start = self._descend(np.arange(256), np.zeros(256, np.int64))

    def _descend(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Follows positions of the transformed text through the levels along the bits of their symbols."""
        for k, (level, zeros) in enumerate(zip(self.levels, self.zeros)):
            ones = level.ones(position)
            position = np.where(symbol >> (7 - k) & 1, zeros + ones, position - ones)
        return position

    def search(self, pattern_at: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Backward search of ``text[p : p + size]`` for every ``p``: the range of suffixes that start with it."""
        low, high = np.zeros(len(pattern_at), np.int64), np.full(len(pattern_at), len(self.order), np.int64)
        for k in range(size - 1, -1, -1):
            symbol = text[pattern_at + k]
            # Occurrences of the symbol before a position are how far it lies behind the run's start.
            shift = self.first[symbol] - self.start[symbol]
            low, high = (shift + self._descend(symbol, edge) for edge in (low, high))
        return low, high
