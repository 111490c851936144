"""A cuckoo filter (Fan et al., 2014): a compact probabilistic set that supports deletion.

It has no false negatives and a false positive rate of about 1 in 10,000.
"""

from collections.abc import Mapping, Sequence

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500

# A key is a 16-byte digest. Separate byte ranges determine the shard, bucket and fingerprint.
KEY_BYTES = 16
_KEY_DTYPE = np.dtype(
    [("shard", ">u4"), ("bucket", ">u4"), ("mark", ">u2"), ("rest", "V6")]
)


class CuckooFilter:
    """A cuckoo filter with four 16-bit fingerprints per bucket, where zero marks an empty slot.

    Fingerprints that do not fit go to an overflow stash, so an overfull filter is slower but still
    correct.
    """

    def __init__(self, buckets: int, serialized: bytes | None = None):
        if buckets < 1 or buckets & (buckets - 1):
            raise ValueError("the number of buckets must be a power of two")
        serialized = serialized or bytes(2 * _SLOTS_PER_BUCKET * buckets)
        self._table = np.frombuffer(
            serialized, "<u2", _SLOTS_PER_BUCKET * buckets
        ).reshape(-1, _SLOTS_PER_BUCKET)
        self._stash = np.frombuffer(serialized[self._table.nbytes :], "<i8").tolist()
        self._mask = buckets - 1

    @staticmethod
    def capacity(buckets: int) -> int:
        """Return the number of keys that fit at a safe load factor."""
        return buckets * (_SLOTS_PER_BUCKET - 1)

    def to_bytes(self) -> bytes:
        return self._table.tobytes() + np.array(self._stash, "<i8").tobytes()

    def contains(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        bucket, fingerprint = self._places(keys)
        found = np.zeros(len(keys), bool)
        for candidate in (bucket, self._other(bucket, fingerprint)):
            found |= (self._table[candidate] == fingerprint[:, None]).any(axis=1)
            found |= np.isin(candidate << 16 | fingerprint, self._stash)
        return found

    def insert(self, keys: Sequence[bytes]) -> None:
        """Insert keys, which must not already be in the filter."""
        self._table, rng = self._table.copy(), np.random.default_rng(0)
        for bucket, fingerprint in zip(
            *(array.tolist() for array in self._places(keys))
        ):
            if self._swap(bucket, 0, fingerprint):
                continue
            for _ in range(_MAX_KICKS):
                bucket = self._other(bucket, fingerprint)
                if self._swap(bucket, 0, fingerprint):
                    break
                slot = bucket, rng.integers(_SLOTS_PER_BUCKET)
                fingerprint, self._table[slot] = int(self._table[slot]), fingerprint
            else:
                self._stash.append(bucket << 16 | fingerprint)

    def delete(self, keys: Sequence[bytes]) -> None:
        """Delete inserted keys. Deleting any other key may remove a colliding key's fingerprint."""
        self._table = self._table.copy()
        for bucket, fingerprint in zip(
            *(array.tolist() for array in self._places(keys))
        ):
            candidate_buckets = bucket, self._other(bucket, fingerprint)
            if not any(
                self._swap(candidate, fingerprint, 0) for candidate in candidate_buckets
            ):
                primary, alternate = (
                    candidate << 16 | fingerprint for candidate in candidate_buckets
                )
                self._stash.remove(primary if primary in self._stash else alternate)

    def _places(self, keys: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        fields = np.frombuffer(b"".join(keys), _KEY_DTYPE)
        return fields["bucket"].astype(np.int64) & self._mask, fields["mark"].astype(
            np.int64
        ).clip(1)

    def _other(self, bucket, fingerprint):
        """Return a fingerprint's alternate bucket, computed without the original key."""
        return (bucket ^ (fingerprint * 0x9E3779B1 >> 12)) & self._mask

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        fingerprints = self._table[bucket].tolist()
        if old in fingerprints:
            self._table[bucket, fingerprints.index(old)] = new
        return old in fingerprints


def probe_sharded_filters(
    keys: Sequence[bytes],
    buckets: int,
    num_shards: int,
    serialized_filters: Mapping[int, bytes],
) -> np.ndarray:
    """Return a boolean mask of the keys that may be in their shard's filter.

    A key's shard is its first four bytes as a big-endian integer, modulo the number of shards.
    """
    shard_ids = (
        np.frombuffer(b"".join(keys), _KEY_DTYPE)["shard"].astype(np.int64) % num_shards
    )
    found = np.zeros(len(keys), bool)
    for shard_id, serialized in serialized_filters.items():
        key_indices = np.flatnonzero(shard_ids == shard_id).tolist()
        found[key_indices] = CuckooFilter(buckets, serialized).contains(
            [keys[i] for i in key_indices]
        )
    return found
