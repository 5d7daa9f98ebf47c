"""A minimal perfect hash function and a compact count table built on it."""

import io
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from journeylens.llm.texts import GOLDEN_RATIO_64, mix64

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` distinct 128-bit keys, given as rows of two uint64 values, to slots 0 to ``n - 1``.

    Each level is a bit array in which non-colliding keys set their bit; colliding keys are rehashed at the next
    level. A key's slot is the rank of its bit. This uses about 3.3 bits per key; see Limasset et al., "Fast and
    Scalable Minimal Perfect Hashing for Massive Key Sets" (2017).
    """

    words: np.ndarray
    level_bounds: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels = []
        while len(keys):
            n_bits = 64 * -(-_BITS_PER_KEY * len(keys) // 64)
            bit_positions = _hash_to_slots(keys, len(levels), n_bits)
            levels.append(np.bincount(bit_positions, minlength=n_bits) == 1)
            if not levels[-1].any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("the keys of a perfect hash must be distinct")
            keys = keys[~levels[-1][bit_positions]]
        bits = np.concatenate([np.zeros(0, bool), *levels])
        return cls(
            np.packbits(bits, bitorder="little").view("<u8"),
            np.cumsum([0, *map(len, levels)]),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Keys outside the original key set get an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, (start, end) in enumerate(pairwise(self.level_bounds.tolist())):
            word_index, bit_index = np.divmod(
                start + _hash_to_slots(keys[unresolved], level, end - start), 64
            )
            prefix_bits = self.words[word_index] << (63 - bit_index).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[unresolved[is_set]] = (
                self._ranks[word_index] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            unresolved = unresolved[~is_set]
        return slots

    @cached_property
    def _ranks(self) -> np.ndarray:
        """The number of set bits before each word."""
        popcounts = np.bitwise_count(self.words).astype(np.int64)
        return np.cumsum(popcounts) - popcounts


@dataclass(frozen=True)
class CountTable:
    """A key-to-count lookup table using about 12.4 bytes per key. A 64-bit fingerprint rejects unknown keys."""

    hashing: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> "CountTable":
        """Build the table, clamping counts to the uint32 maximum."""
        perfect_hash = PerfectHash.build(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        return cls(
            perfect_hash,
            keys[slot_order, 1],
            np.minimum(counts[slot_order], 2**32 - 1).astype(np.uint32),
        )

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's count, or 0 if the key is not in the table."""
        slots = self.hashing.slots(keys)
        counts = np.zeros(len(keys), np.int64)
        candidates = np.flatnonzero(slots >= 0)
        matches = candidates[
            self.fingerprints[slots[candidates]] == keys[candidates, 1]
        ]
        counts[matches] = self.counts[slots[matches]]
        return counts

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        for array in (
            self.hashing.words,
            self.hashing.level_bounds,
            self.fingerprints,
            self.counts,
        ):
            np.save(buffer, array)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "CountTable":
        buffer = io.BytesIO(data)
        words, level_bounds, fingerprints, counts = (np.load(buffer) for _ in range(4))
        return cls(PerfectHash(words, level_bounds), fingerprints, counts)


def _hash_to_slots(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (
        mix64(mix64(keys[:, 0] + np.uint64(level)) + keys[:, 1] * GOLDEN_RATIO_64)
        % n_bits
    ).astype(np.int64)
