"""A vectorized cuckoo filter (Fan et al., 2014) over arrays of 64-bit hashes."""

import numpy as np

from tillbook.llm.words import mix64

SLOTS_PER_BUCKET = 4

_EMPTY_SLOT = 0
_MAX_EVICTIONS = 500


class CuckooFilter:
    """An approximate set with removal, no false negatives and about 1 false positive in 10,000.

    Each member is stored as a 16-bit fingerprint in one of two buckets. Only members may be
    removed: removing a non-member could delete a member's fingerprint.
    """

    def __init__(self, buckets: np.ndarray):
        self.buckets = buckets

    @classmethod
    def holding(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter containing `hashes`, with a load factor of at most 0.5."""
        hashes = np.unique(hashes)
        num_buckets = 1 << (2 * len(hashes) // SLOTS_PER_BUCKET).bit_length()
        while not (
            cuckoo := cls(np.zeros((num_buckets, SLOTS_PER_BUCKET), "<u2"))
        ).insert(hashes):
            num_buckets *= 2
        return cuckoo

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        return cls(np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy())

    def to_bytes(self) -> bytes:
        return self.buckets.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, primary = self._address(hashes)
        return self._holds(primary, fingerprints) | self._holds(
            self._other(primary, fingerprints), fingerprints
        )

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert `hashes` and return whether they all fit. If not, the filter must be rebuilt."""
        fingerprints, targets = self._address(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTIONS):
            if not len(fingerprints):
                break
            buckets, insert_indices = np.unique(targets, return_index=True)
            is_empty = self.buckets[buckets] == _EMPTY_SLOT
            eviction_slots = rng.integers(SLOTS_PER_BUCKET, size=len(buckets))
            slots = np.where(
                is_empty.any(axis=1), is_empty.argmax(axis=1), eviction_slots
            )
            evicted = self.buckets[buckets, slots]
            self.buckets[buckets, slots] = fingerprints[insert_indices]
            fingerprints[insert_indices] = evicted
            pending = fingerprints != _EMPTY_SLOT
            fingerprints, targets = (
                fingerprints[pending],
                self._other(targets, fingerprints)[pending],
            )
        return not len(fingerprints)

    def remove(self, hashes: np.ndarray) -> None:
        fingerprints, primary = self._address(hashes)
        while len(fingerprints):
            targets = np.where(
                self._holds(primary, fingerprints),
                primary,
                self._other(primary, fingerprints),
            )
            if not self._holds(targets, fingerprints).all():
                raise KeyError("Only members can be removed from a cuckoo filter")
            buckets, remove_indices = np.unique(targets, return_index=True)
            slots = (
                self.buckets[buckets] == fingerprints[remove_indices, None]
            ).argmax(axis=1)
            self.buckets[buckets, slots] = _EMPTY_SLOT
            fingerprints = np.delete(fingerprints, remove_indices)
            primary = np.delete(primary, remove_indices)

    def _address(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unsigned = hashes.view(np.uint64)
        fingerprints = (
            (unsigned >> np.uint64(40)) % np.uint64(0xFFFF) + np.uint64(1)
        ).astype("<u2")
        return fingerprints, unsigned.view(np.int64) & (len(self.buckets) - 1)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        fingerprint_hashes = mix64(fingerprints.astype(np.uint64)).view(np.int64)
        return (buckets ^ fingerprint_hashes) & (len(self.buckets) - 1)

    def _holds(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (self.buckets[buckets] == fingerprints[:, None]).any(axis=1)
