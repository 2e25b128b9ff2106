"""A minimal perfect hash function: maps n distinct keys to slots 0 to n - 1, at 3-4 bits per key.

Based on Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets". Keys
are hashed into a bit array; a key with no collision sets its bit, and colliding keys move to the
next, smaller level. A key's slot is the rank of its bit: the number of set bits before it.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from nightledger.llm.arrays import counts_to_bounds, mix64

_SLOTS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """The bit arrays of all levels packed into 64-bit ``words``, and the word count per level."""

    level_words: np.ndarray
    words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for distinct unsigned 64-bit ``keys``."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        levels = []
        while len(keys):
            n_words = -(-len(keys) * _SLOTS_PER_KEY // 64)
            positions = _hash_to_slots(keys, len(levels), n_words)
            has_single_key = np.bincount(positions, minlength=n_words * 64) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
            keys = keys[~has_single_key[positions]]
        level_words = np.array([len(level) for level in levels], "<u8")
        return cls(level_words, np.concatenate([np.zeros(0, "<u8"), *levels]))

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        """Deserialize the output of :meth:`to_bytes`."""
        values = np.frombuffer(data, "<u8")
        return cls(*np.split(values[1:], [int(values[0])]))

    def to_bytes(self) -> bytes:
        """Serialize the level count, level sizes and words as little-endian 64-bit integers."""
        header = np.array([len(self.level_words)], "<u8")
        return np.concatenate([header, self.level_words, self.words]).tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. A key outside the build set gets an arbitrary slot, or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, n_words in enumerate(self.level_words.tolist()):
            word, bit = np.divmod(
                _hash_to_slots(keys[pending], level, n_words) + word_offset * 64, 64
            )
            bit_mask = np.uint64(1) << bit.astype(np.uint64)
            is_set = (self.words[word] & bit_mask) != 0
            rank = self._set_before[word] + np.bitwise_count(
                self.words[word] & (bit_mask - 1)
            )
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + n_words
            if not len(pending):
                break
        return slots

    @cached_property
    def _set_before(self) -> np.ndarray:
        return counts_to_bounds(np.bitwise_count(self.words).astype(np.int64))


def _hash_to_slots(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (mix64(mix64(keys) + np.uint64(level + 1)) % np.uint64(n_words * 64)).astype(
        np.int64
    )
