"""Compressed index for searching word sequences: a wavelet matrix over the BWT."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Symbol counts before a position, from one packed bit vector per bit of a symbol."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self._levels = []
        size = len(symbols)
        for shift in range(max(1, int(alphabet - 1).bit_length()) - 1, -1, -1):
            bits = (symbols >> shift) & 1
            packed = np.zeros((size // 64 + 1) * 8, np.uint8)
            packed[:(size + 7) // 8] = np.packbits(bits.astype(np.uint8), bitorder="little")
            words = packed.view("<u8")
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]))
            self._levels.append((shift, words, before, size - int(bits.sum())))
            symbols = np.concatenate((symbols[bits == 0], symbols[bits == 1]))
        everything = np.arange(alphabet)
        self._bases = self._descend(everything, np.zeros(alphabet, np.int64))

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for shift, words, before, zeros in self._levels:
            block = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(words[block] & below)
            places = np.where((symbols >> shift) & 1, zeros + ones, places - ones)
        return places

    def count_before(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        return self._descend(symbols, places) - self._bases[symbols]


class FMIndex:
    """Backward search for patterns of up to ``depth`` symbols in a text of small integers.

    Suffixes are sorted by their first ``depth`` symbols or more, which is all that patterns
    of that length can tell apart.
    """

    def __init__(self, text: np.ndarray, alphabet: int, depth: int):
        size = len(text)
        ranks, known = text.astype(np.int64), 1
        while known < depth:
            following = np.zeros(size, np.int64)
            following[:size - known] = ranks[known:] + 1
            _, ranks = np.unique(ranks * (max(size, alphabet) + 2) + following, return_inverse=True)
            known *= 2
        self.suffixes = np.argsort(ranks, kind="stable")
        self._text = text
        self._tree = WaveletMatrix(text[self.suffixes - 1], alphabet)
        self._first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=alphabet))[:-1]))

    def find(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffix interval of the ``length`` symbols of the text from each start.

        The search for a start ends early once only one suffix is left, its own.
        """
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self._text))
        open_ = np.arange(len(starts))
        for place in range(length - 1, -1, -1):
            symbols = self._text[starts[open_] + place]
            both = self._tree.count_before(np.concatenate((symbols, symbols)),
                                           np.concatenate((low[open_], high[open_])))
            low[open_] = self._first[symbols] + both[:len(open_)]
            high[open_] = self._first[symbols] + both[len(open_):]
            open_ = open_[high[open_] - low[open_] > 1]
        return low, high
