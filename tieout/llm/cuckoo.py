"""A cuckoo filter for 64-bit keys (Fan et al., 2014)."""

from array import array
from collections.abc import Collection

SLOTS_PER_BUCKET = 4
INITIAL_BUCKETS = 64
MAX_EVICTIONS = 500


class FilterFullError(Exception):
    """An insert found no free slot. The filter has lost an evicted fingerprint and must be rebuilt."""


class CuckooFilter:
    """Stores a 16-bit fingerprint per key in one of two buckets. Keys must be uniformly distributed.

    Lookups have no false negatives and a false positive rate of about 1 in 8,000.
    """

    def __init__(self, data: bytes = bytes(2 * SLOTS_PER_BUCKET * INITIAL_BUCKETS)):
        self._slots = array("H", data)
        self._nest_mask = len(self._slots) // SLOTS_PER_BUCKET - 1

    @classmethod
    def of(cls, keys: Collection[int]) -> "CuckooFilter":
        """Build a filter from `keys`, which must be distinct, with capacity for at least 50% more."""
        num_buckets = max(
            INITIAL_BUCKETS, 1 << (len(keys) * 3 // 2 // SLOTS_PER_BUCKET).bit_length()
        )
        while True:
            resized = cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))
            try:
                for key in keys:
                    resized.add(key)
                return resized
            except FilterFullError:
                num_buckets *= 2

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, key: int) -> bool:
        fingerprint, buckets = self._places(key)
        return self._slot_with(fingerprint, buckets) is not None

    def add(self, key: int) -> None:
        """Insert the key's fingerprint, evicting others to their alternate buckets if needed."""
        fingerprint, buckets = self._places(key)
        for eviction in range(MAX_EVICTIONS):
            free_slot = self._slot_with(0, buckets)
            if free_slot is not None:
                self._slots[free_slot] = fingerprint
                return
            victim_slot = (
                buckets[0] * SLOTS_PER_BUCKET
                + hash((fingerprint, eviction)) % SLOTS_PER_BUCKET
            )
            fingerprint, self._slots[victim_slot] = (
                self._slots[victim_slot],
                fingerprint,
            )
            buckets = (self._other_nest(buckets[0], fingerprint),)
        raise FilterFullError

    def remove(self, key: int) -> None:
        """Remove a previously added key. Removing any other key may delete a colliding fingerprint."""
        fingerprint, buckets = self._places(key)
        slot = self._slot_with(fingerprint, buckets)
        if slot is None:
            raise KeyError(key)
        self._slots[slot] = 0

    def _places(self, key: int) -> tuple[int, tuple[int, ...]]:
        fingerprint = key & 0xFFFF or 1
        bucket = key >> 16 & self._nest_mask
        return fingerprint, (bucket, self._other_nest(bucket, fingerprint))

    def _other_nest(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * 0x9E3779B97F4A7C15 >> 32) & self._nest_mask

    def _slot_with(self, fingerprint: int, buckets: tuple[int, ...]) -> int | None:
        for bucket in buckets:
            start = bucket * SLOTS_PER_BUCKET
            if fingerprint in self._slots[start : start + SLOTS_PER_BUCKET]:
                return self._slots.index(fingerprint, start)
        return None
