"""A cuckoo filter: a compact set of keys that may answer yes for a few others, and from which keys can be deleted."""

from __future__ import annotations

import numpy as np

SLOTS = 4  # in each bucket
MOVES = 500  # before the filter counts as full


class CuckooFilter:
    """A set of 64-bit hashes in ``2**bucket_bits`` buckets of four 16-bit tags.

    A filter that has no room for a key is ``full`` from then on and answers yes to everything, so it never misses one.
    """

    def __init__(self, bucket_bits: int = 15, data: bytes | None = None):
        self.mask = (1 << bucket_bits) - 1
        self.full = data == b""
        stored = np.zeros((self.mask + 1) * SLOTS, "<u2") if not data else np.frombuffer(data, "<u2").copy()
        self.tags = stored.reshape(-1, SLOTS)

    def to_bytes(self) -> bytes:
        return b"" if self.full else self.tags.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tag and two buckets of each hash; either bucket and the tag give the other bucket."""
        hashes = hashes.astype(np.uint64)
        tags = (hashes >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)
        first = hashes & np.uint64(self.mask)
        return tags.astype(np.int64), first.astype(np.int64), self._other(first.astype(np.int64), tags.astype(np.int64))

    def _other(self, bucket, tag):
        return bucket ^ (tag * 0x5BD1E995 & self.mask)

    def insert(self, hashes: np.ndarray) -> None:
        """Add hashes. One that is added twice must be deleted twice."""
        for tag, *buckets in zip(*map(np.ndarray.tolist, self._places(hashes))):
            if self.full:
                return
            self._insert(tag, buckets)

    def _insert(self, tag: int, buckets: list[int]) -> None:
        for bucket in buckets:
            free = np.flatnonzero(self.tags[bucket] == 0)
            if len(free):
                self.tags[bucket, free[0]] = tag
                return
        bucket = buckets[1]
        for move in range(MOVES):
            slot = move % SLOTS
            tag, self.tags[bucket, slot] = int(self.tags[bucket, slot]), tag
            bucket = self._other(bucket, tag)
            free = np.flatnonzero(self.tags[bucket] == 0)
            if len(free):
                self.tags[bucket, free[0]] = tag
                return
        self.full = True

    def delete(self, hashes: np.ndarray) -> None:
        """Remove hashes that were added before."""
        for tag, *buckets in zip(*map(np.ndarray.tolist, self._places(hashes))):
            for bucket in buckets:
                found = np.flatnonzero(self.tags[bucket] == tag)
                if len(found):
                    self.tags[bucket, found[0]] = 0
                    break

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may have been added; never false for one that was."""
        if self.full:
            return np.ones(len(hashes), bool)
        tags, first, second = self._places(hashes)
        tags = tags[:, None]
        return (self.tags[first] == tags).any(axis=1) | (self.tags[second] == tags).any(axis=1)
