"""A minimal perfect hash over 128-bit keys, with a fingerprint and a count for each.

Level by level, every remaining key is hashed to a bit of an array; a bit that
exactly one key hits stays set, and the other keys go on to the next level. The
number of set bits before a key's bit is its index, so n keys have the indexes
0 to n - 1 at about 4 bits a key. Keys outside the set may reach some index too;
the fingerprint kept there rejects them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from autotrail.llm.shingles import mix

_SPREAD = 1.5


def _place(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    return mix(high + low * np.uint64(level)) % np.uint64(size)


@dataclass
class CountIndex:
    sizes: list[int]
    words: np.ndarray
    before: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> CountIndex:
        """``high`` and ``low``: the halves of distinct keys, as uint64."""
        sizes, bits, rest = [], [], np.arange(len(high))
        while len(rest):
            size = -(-int(len(rest) * _SPREAD + 1) // 64) * 64
            at = _place(high[rest], low[rest], len(sizes), size).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            bits.append(alone)
            rest = rest[~alone[at]]
        flags = np.concatenate(bits) if bits else np.zeros(0, bool)
        words = np.packbits(flags, bitorder="little").view(np.uint64)
        before = np.cumsum(np.bitwise_count(words), dtype=np.uint32) - np.bitwise_count(words)
        index = cls(sizes, words, before, np.empty(len(high), np.uint64), np.empty(len(high), np.uint32))
        at = index._find(high, low)
        index.fingerprints[at] = low
        index.counts[at] = np.minimum(counts, 2**32 - 1)
        return index

    def _find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Index of each key, -1 for keys that no level places."""
        found, rest, base = np.full(len(high), -1, np.int64), np.arange(len(high)), 0
        for level, size in enumerate(self.sizes):
            bit = _place(high[rest], low[rest], level, size) + np.uint64(base)
            word, shift = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
            is_set = (self.words[word] >> shift) & np.uint64(1) == 1
            below = self.words[word] & ((np.uint64(1) << shift) - np.uint64(1))
            found[rest[is_set]] = (self.before[word] + np.bitwise_count(below))[is_set]
            rest, base = rest[~is_set], base + size
        return found

    def count(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The count kept for each key, 0 for keys outside the set."""
        out = np.zeros(len(high), np.uint32)
        if len(self.counts):
            at = self._find(high, low)
            known = at >= 0
            known[known] = self.fingerprints[at[known]] == low[known]
            out[known] = self.counts[at[known]]
        return out
