"""Minimal perfect hashing of byte strings using the hash-and-displace algorithm (Pagh, 1999)."""

import itertools
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

NOT_FOUND = -1
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_UINT64_MASK = 2**64 - 1


def _hash_keys(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def _displaced_slots(
    hashes: int | np.ndarray, seeds: int | np.ndarray, size: int
) -> int | np.ndarray:
    return (
        (
            (hashes ^ (seeds * _GOLDEN_RATIO & _UINT64_MASK)) * _GOLDEN_RATIO
            & _UINT64_MASK
        )
        >> 32
    ) % size


@dataclass(frozen=True)
class PerfectHash:
    """A hash table with exactly one slot per key and no probing on lookup.

    Keys are hashed into buckets. A multi-key bucket stores a seed that maps its keys to distinct
    free slots. A single-key bucket stores the bitwise complement of its slot.
    """

    displacements: np.ndarray
    keys: pa.Array
    values: np.ndarray

    @classmethod
    def build(cls, items: dict[bytes, int]) -> "PerfectHash":
        size = len(items)
        hashes = _hash_keys(list(items)).tolist()
        if not items or len(set(hashes)) < size:
            raise ValueError("There must be keys, and their 64-bit hashes must differ.")
        buckets = defaultdict(list)
        for key_idx, key_hash in enumerate(hashes):
            buckets[key_hash % size].append(key_idx)

        displacements = np.zeros(size, np.int32)
        slot_to_key_idx = {}
        free_slots = (slot for slot in range(size) if slot not in slot_to_key_idx)
        for bucket, key_indices in sorted(
            buckets.items(), key=lambda item: -len(item[1])
        ):
            if len(key_indices) == 1:
                slots = [next(free_slots)]
                displacements[bucket] = ~slots[0]
            else:
                for seed in itertools.count():
                    slots = [
                        _displaced_slots(hashes[idx], seed, size) for idx in key_indices
                    ]
                    if len(set(slots)) == len(
                        slots
                    ) and slot_to_key_idx.keys().isdisjoint(slots):
                        break
                displacements[bucket] = seed
            slot_to_key_idx.update(zip(slots, key_indices))
        order = [slot_to_key_idx[slot] for slot in range(size)]
        keys = pa.array(list(items), pa.binary())
        values = np.array(list(items.values()))
        return cls(displacements, keys.take(order), values[order])

    def get(self, keys: list[bytes]) -> np.ndarray:
        """Return the value for each key, or ``NOT_FOUND`` if the key is not in the table."""
        size, hashes = len(self.values), _hash_keys(keys)
        displacements = self.displacements[hashes % size]
        seeded_slots = _displaced_slots(
            hashes, displacements.astype(np.uint64), size
        ).astype(np.int32)
        slots = np.where(displacements < 0, ~displacements, seeded_slots)
        is_match = pc.equal(self.keys.take(slots), pa.array(keys, pa.binary()))
        return np.where(
            is_match.to_numpy(zero_copy_only=False), self.values[slots], NOT_FOUND
        )
