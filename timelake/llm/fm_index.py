"""A compressed full-text index over sequences of words, searched backwards.

The index is the Burrows-Wheeler transform of the sequences in a wavelet
matrix: one bit vector with rank counts for each bit of a symbol.  A search
adds words on the left and keeps the range of suffixes that start with what it
has read; the size of the range is the number of occurrences.  Many searches
run side by side as numpy arrays.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits with the number of ones before every position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        padded = np.zeros(len(bits) // 64 * 8 + 8, dtype=np.uint8)
        padded[: len(packed)] = packed
        self.words = padded.view("<u8")
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(ones)])[:-1]
        self.zeros = len(bits) - int(ones.sum())

    def ones_before(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WaveletMatrix:
    """Counts of a symbol before a position, for sequences of integers below ``2 ** levels``."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self.levels: list[tuple[int, BitVector]] = []
        for shift in range(levels - 1, -1, -1):
            bits = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, BitVector(bits)))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where ``at`` lies after sorting by all bits of ``symbol``; differences count the symbol."""
        for shift, vector in self.levels:
            ones = vector.ones_before(at)
            at = np.where(symbol >> shift & 1, vector.zeros + ones, at - ones)
        return at


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffix start positions sorted by their first ``depth`` symbols at least; symbols are below the length.

    Doubles the sorted depth in each round.  Up to two million symbols, two ranks
    and a position fit into one integer, which sorts far faster than an index.
    """
    rank, span, size = text.astype(np.int64), 1, len(text)
    bits = (size + 1).bit_length()
    positions = np.arange(size)
    while True:
        following = np.zeros_like(rank)
        following[:-span] = rank[span:] + 1
        key = rank << bits | following
        if 3 * bits <= 63:
            packed = np.sort(key << bits | positions)
            order, key = packed & (1 << bits) - 1, packed >> bits
        else:
            order = np.argsort(key)
            key = key[order]
        new = np.cumsum(np.concatenate([[False], key[1:] != key[:-1]]))
        rank[order] = new
        span *= 2
        if span >= min(depth, size) or new[-1] == size - 1:
            return order


class WordIndex:
    """Index over sequences of words (unsigned integers)."""

    def __init__(self, sequences: list[np.ndarray]):
        lengths = np.array([len(s) for s in sequences], dtype=np.int64)
        self.starts = np.cumsum(lengths + 1) - lengths
        self.ends = self.starts + lengths
        words, symbols = np.unique(np.concatenate(sequences), return_inverse=True)
        self.text = np.zeros(int(self.ends[-1]) + 1, dtype=np.int64)
        inside = np.ones(len(self.text), dtype=bool)
        inside[self.starts - 1] = inside[-1] = False
        self.text[inside] = symbols + 1
        order = suffix_order(self.text, int(lengths.max()) + 1)
        self.matrix = WaveletMatrix(self.text[order - 1], int(len(words)).bit_length())
        alphabet = np.arange(len(words) + 1)
        self.smaller = np.searchsorted(np.sort(self.text), alphabet)
        self.origin = self.matrix.descend(alphabet, np.zeros_like(alphabet))

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges after adding ``symbol`` on the left of what each search has read."""
        both = self.matrix.descend(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        both += np.concatenate([self.smaller[symbol] - self.origin[symbol]] * 2)
        return both[: len(low)], both[len(low):]

    def repeated_windows(self, window: int, searched: np.ndarray | None = None) -> np.ndarray:
        """For every position in the ``searched`` sequences, whether the ``window`` words from there occur more than once.

        ``searched`` holds numbers of indexed sequences (by default all); positions are those of the
        indexed text.  One search per sequence runs from its end to the left.  While what it has read
        occurs twice, so does every window inside; when it no longer does, the
        search starts again at the end of the next window that is still open.
        """
        found = np.zeros(len(self.text) + 1, dtype=np.int64)
        searched = np.arange(len(self.starts)) if searched is None else searched
        open_ = searched[self.ends[searched] - self.starts[searched] >= window]
        start, end = self.starts[open_], self.ends[open_]
        at, low, high = end.copy(), np.zeros_like(end), np.full_like(end, len(self.text))
        while len(start):
            new_low, new_high = self.extend(self.text[at - 1], low, high)
            goes_on = new_high - new_low >= 2
            at = np.where(goes_on, at - 1, at)
            stops = ~goes_on | (at == start)
            matched = stops & (end - at >= window)
            np.add.at(found, at[matched], 1)
            np.add.at(found, end[matched] - window + 1, -1)
            # After a match up to ``at``, the window that starts one word before it is next; else the one before this.
            next_end = np.where(matched, at + window - 1, end - 1)
            end = np.where(stops, next_end, end)
            at = np.where(stops, next_end, at)
            low = np.where(stops, 0, new_low)
            high = np.where(stops, len(self.text), new_high)
            keep = end - start >= window
            if not keep.all():
                start, end, at, low, high = start[keep], end[keep], at[keep], low[keep], high[keep]
        return np.cumsum(found[:-1]) > 0
