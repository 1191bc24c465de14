"""A minimal perfect hash that maps n distinct keys to slots 0 to n - 1 using a few bits per key.

The construction follows Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive
Key Sets" (2017). Keys are hashed into a bit array. Collision-free keys set their bit, and colliding
keys move to the next, smaller level. A key's slot is the rank of its bit (the number of set bits
before it). A lookup probes fewer than two levels on average, regardless of the number of keys.
"""

from typing import NamedTuple

import numpy as np

from secondbite.llm.buffers import mix64, lengths_to_offsets

_BITS_PER_KEY = 2


class PerfectHash(NamedTuple):
    """Concatenated bit arrays, each level's word offset, and the set-bit count before each word."""

    words: np.ndarray
    levels: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash from distinct ``keys``, an integer array of shape ``(n, 2)``."""
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        bit_arrays = []
        while len(keys):
            num_bits = 64 * (1 + _BITS_PER_KEY * len(keys) // 64)
            positions = _get_bit_positions(keys, len(bit_arrays), num_bits)
            is_unique = np.bincount(positions, minlength=num_bits) == 1
            bit_arrays.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        words = np.concatenate([np.empty(0, "<u8"), *bit_arrays])
        return cls(
            words,
            lengths_to_offsets([*map(len, bit_arrays)]),
            lengths_to_offsets(np.bitwise_count(words))[:-1],
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys map to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, num_words in enumerate(np.diff(self.levels)):
            positions = _get_bit_positions(keys[pending], level, 64 * num_words)
            word_idx = self.levels[level] + positions // 64
            mask = np.uint64(1) << (positions % 64).astype(np.uint64)
            is_set = self.words[word_idx] & mask != 0
            bit_ranks = self.ranks[word_idx] + np.bitwise_count(
                self.words[word_idx] & (mask - np.uint64(1))
            )
            slots[pending[is_set]] = bit_ranks[is_set]
            pending = pending[~is_set]
            if len(pending) == 0:
                break
        return slots


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each key that is independent of its slot."""
    return _hash_keys(keys, seed=0)


def _get_bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (_hash_keys(keys, seed=level + 1) % np.uint64(num_bits)).astype(np.int64)


def _hash_keys(keys: np.ndarray, seed: int) -> np.ndarray:
    return mix64(mix64(keys[:, 0], seed) + keys[:, 1].astype(np.uint64))
