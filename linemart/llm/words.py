"""Words of UTF-8 texts as 64-bit hashes, found and hashed in whole-array operations.

A word class is a set of separator bytes; everything between separators is a word, with A-Z
lower-cased unless the caller asks for words as they are. Texts are joined into one byte buffer and worked through in blocks cut at
separators, so memory is bounded by the block and the words, not by the longest text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

#: Separators of words that may hold any character but white space.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Separators of words made of a-z, 0-9 and everything beyond ASCII (A-Z is lower-cased first).
PUNCTUATION = bytes(b for b in range(0x80) if not (chr(b).isalnum()))

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (an invertible finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=8)
def _byte_codes(separators: bytes, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Per byte: whether it belongs to a word, and its code, by default equal for both cases of a letter."""
    folded = np.arange(256, dtype=np.uint64)
    if fold_case:
        folded[ord("A") : ord("Z") + 1] += np.uint64(32)
    inside = ~np.isin(np.arange(256), np.frombuffer(separators, np.uint8))
    return inside, mix((folded + np.uint64(1)) * np.uint64(_BASE)) * inside


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending powers of an odd base modulo 2**64, and those of its inverse."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(length, base & _MASK, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


class Words(NamedTuple):
    """All words of some texts: text i has the entries from bounds[i] up to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray
    #: Offset of each word in ``buffer``, where text i begins at offsets[i].
    starts: np.ndarray
    #: For each asked length, the hash of so many leading bytes; 0 if the word is not longer.
    stems: np.ndarray
    buffer: np.ndarray
    offsets: np.ndarray


def _block_words(block: np.ndarray, separators: bytes, stems: Sequence[int],
                 fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes (first row: whole words) in a block that begins and ends between words."""
    inside, codes = _byte_codes(separators, fold_case)
    word = np.zeros(len(block) + 2, dtype=np.int8)
    word[1:-1] = inside[block]
    edges = np.flatnonzero(np.diff(word))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(len(block) - 1, BLOCK_BYTES - 1).bit_length())
    sums = np.zeros(len(block) + 1, dtype=np.uint64)
    np.cumsum(codes[block] * up[: len(block)], out=sums[1:])
    hashes = np.zeros((1 + len(stems), len(starts)), dtype=np.uint64)
    hashes[0] = mix((sums[ends] - sums[starts]) * down[starts])
    for row, length in enumerate(stems, 1):
        longer = np.flatnonzero(ends - starts > length)
        at = starts[longer]
        hashes[row, longer] = mix((sums[at + length] - sums[at]) * down[at] + np.uint64(length))
    return starts, hashes


def scan_words(texts: Sequence[str | None], separators: bytes, stems: Sequence[int] = (),
               fold_case: bool = True) -> Words:
    """Find and hash the words of all texts; null texts and texts without words have none.

    Lone surrogates are replaced before hashing.
    """
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    offsets = np.zeros(len(raw) + 1, dtype=np.int64)
    np.cumsum([len(r) + 1 for r in raw], out=offsets[1:])
    buffer = np.frombuffer(b"\n".join([*raw, b""]), dtype=np.uint8)
    inside, _ = _byte_codes(separators)
    starts, hashes, at = [np.empty(0, np.int64)], [np.empty((1 + len(stems), 0), np.uint64)], 0
    while at < len(buffer):
        end = min(at + BLOCK_BYTES, len(buffer))
        while end < len(buffer) and inside[buffer[end - 1]]:
            gap = np.flatnonzero(~inside[buffer[end : end + 4096]])
            end = end + int(gap[0]) + 1 if len(gap) else min(end + 4096, len(buffer))
        found, hashed = _block_words(buffer[at:end], separators, stems, fold_case)
        starts.append(found + at)
        hashes.append(hashed)
        at = end
    where, every = np.concatenate(starts), np.concatenate(hashes, axis=1)
    return Words(every[0], np.searchsorted(where, offsets), where, every[1:], buffer, offsets)


def hashed_words(texts: Sequence[str | None], separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts and their bounds."""
    return scan_words(texts, separators)[:2]


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct shingle hashes text by text, bounds) for runs of `width` words.

    A text of fewer words has one shingle, its whole word sequence; one without words has none.
    """
    runs = hashes
    for k in range(1, width):
        runs = mix(runs[: max(len(hashes) - k, 0)] * np.uint64(_BASE) + hashes[k:])
    sets = []
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if hi - lo >= width:
            own = np.sort(runs[lo : hi - width + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            whole = hashes[lo : min(lo + 1, hi)]
            for k in range(lo + 1, hi):
                whole = mix(whole * np.uint64(_BASE) + hashes[k : k + 1])
            sets.append(whole)
    ends = np.zeros(len(sets) + 1, dtype=np.int64)
    np.cumsum([len(s) for s in sets], out=ends[1:])
    return np.concatenate([np.empty(0, np.uint64), *sets]), ends
