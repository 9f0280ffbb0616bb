"""A compressed full-text index (FM-index) over word sequences, for passages of a fixed least length.

The sequences' suffixes are sorted once; kept are only the word before each suffix, in a wavelet tree
of packed bits, and where suffixes stop sharing ``width`` words. Backward search extends a match by the
word before it. All sequences are searched at once, each array operation handling one word of each.
"""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Ranks in a number sequence: how often a number occurs before a place. One row of bits per digit."""

    def __init__(self, sequence: np.ndarray, numbers: int):
        self.digits = max(int(numbers - 1).bit_length(), 1)
        self.rows = []
        for digit in reversed(range(self.digits)):
            ones = (sequence >> digit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(128 - len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.zeros(len(packed), np.int32)
            np.cumsum(np.bitwise_count(packed[:-1]), out=before[1:])
            zeros = len(ones) - int(ones.sum())
            self.rows.append((digit, packed, before, zeros))
            sequence = np.concatenate([sequence[~ones], sequence[ones]])
        # Following a number from place 0 leads to its first place in the lowest row.
        self.begin = np.zeros(numbers, np.int64)
        self.begin = self.rank(np.arange(numbers), np.zeros(numbers, np.int64))

    def rank(self, number: np.ndarray, place: np.ndarray) -> np.ndarray:
        """For each pair, the occurrences of ``number`` before ``place``."""
        at = place
        for digit, packed, before, zeros in self.rows:
            block = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(packed[block] & below)
            at = np.where(number >> digit & 1, zeros + ones, at - ones)
        return at - self.begin[number]


class WordIndex:
    """Finds, for every ``width`` words of its sequences, the least owner of a sequence that has them too.

    ``words`` holds the hashed words of all sequences, sequence i from bounds[i] up to bounds[i + 1].
    """

    def __init__(self, words: np.ndarray, bounds: np.ndarray, owners: np.ndarray, width: int):
        self.width, self.bounds, count = width, bounds, len(owners)
        names, self.numbers = np.unique(words, return_inverse=True)
        self.numbers += 1  # 0 ends a sequence
        text = np.insert(self.numbers, bounds[1:], 0)
        owner = np.repeat(owners, np.diff(bounds) + 1)
        order, shared = self._sorted_suffixes(text, count)
        self.tree = WaveletTree(text[order - 1], len(names) + 1)
        self.smaller = np.append(0, np.cumsum(np.bincount(text, minlength=len(names) + 1)))
        # Neighbouring suffixes with the same first `width` words form a block.
        self.starts = np.flatnonzero(~shared)
        self.block = np.cumsum(~shared) - 1
        self.least = np.minimum.reduceat(owner[order], self.starts)
        self.ends = np.append(self.starts[1:], len(text))

    def _sorted_suffixes(self, text: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """(suffixes in order, whether each shares ``width`` words with the one before)."""
        size, length = len(text), 1
        rank = text + count
        rank[text == 0] = np.arange(count)  # each end differs from all others, so no match runs across
        partial, partial_length = rank, 1
        while True:
            after = np.zeros(size, np.int64)
            after[: max(size - length, 0)] = rank[length:] + 1
            key = rank * (size + count + 2) + after
            order = np.argsort(key)
            ordered = key[order]
            new = np.append(True, ordered[1:] != ordered[:-1])
            rank = np.empty(size, np.int64)
            rank[order] = np.cumsum(new) - 1
            length *= 2
            if length <= self.width:
                partial, partial_length = rank, length
            if new.all():
                break
        # Two runs of a power of two cover `width` words.
        last = np.minimum(order + self.width - partial_length, size - 1)
        shared = np.append(False, (partial[order[1:]] == partial[order[:-1]]) & (partial[last[1:]] == partial[last[:-1]]))
        return order, shared

    def least_owners(self) -> np.ndarray:
        """For each word of each sequence, the least owner of the ``width`` words from there on.

        The last ``width - 1`` words of a sequence begin no such passage; their entries have no meaning.
        """
        lengths = np.diff(self.bounds)
        lanes = np.argsort(-lengths, kind="stable")
        ends, lengths = self.bounds[1:][lanes], lengths[lanes]
        found = np.zeros(len(self.numbers), self.least.dtype)
        low, high = np.zeros(len(lanes), np.int64), np.full(len(lanes), len(self.block), np.int64)
        for step in range(1, int(lengths[0]) + 1 if len(lengths) else 1):
            active = int(np.searchsorted(-lengths, -step, side="right"))
            at = ends[:active] - step
            number = self.numbers[at]
            both = self.tree.rank(np.tile(number, 2), np.concatenate([low[:active], high[:active]]))
            low, high = self.smaller[number] + both[:active], self.smaller[number] + both[active:]
            if step >= self.width:
                # Only the first `width` words of the match count from here on.
                block = self.block[low]
                found[at] = self.least[block]
                low, high = self.starts[block], self.ends[block]
        return found
