"""Sharded, sorted hash arrays that map 64-bit keys to rows of counts.

Keys are sharded by modulo. Within a shard, a key's leading bits select a small bucket, so only the
following bits (its suffix) are stored and searched. Duplicate rows of counts are common, so rows are
dictionary-encoded.
"""

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from yearwise.llm.batches import group_indices, run_starts, mix64
from yearwise.llm.shards import ArrayStore

_KEYS_PER_CELL = 32
_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


def hash_columns(rows: Sequence[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash of each column of non-negative integers."""
    hashes = np.ones(len(rows[0]), np.uint64)
    for row in rows:
        np.add(hashes, row, out=hashes, dtype=np.uint64, casting="unsafe")
        hashes *= _HASH_MULTIPLIER
    return mix64(hashes)


@dataclass(frozen=True)
class HashArrays:
    """A sharded lookup table in an ``ArrayStore``.

    With 32 ``stored_bits``, the false positive rate for missing keys is below one in a hundred
    million. With 64 there are no false positives.
    """

    store: ArrayStore
    name: str
    shards: int
    stored_bits: int = 32

    def _split(
        self, keys: np.ndarray, num_buckets: int
    ) -> tuple[np.ndarray, np.ndarray]:
        prefix_bits = num_buckets.bit_length() - 1
        suffixes = (keys << prefix_bits) >> (64 - self.stored_bits)
        return (keys >> (64 - prefix_bits)).view(np.int64), suffixes.astype(
            f"uint{self.stored_bits}"
        )

    def write(self, shard: int, keys: np.ndarray, values: np.ndarray) -> None:
        """Write a shard's sorted keys, with one column of ``values`` per key. Call from within a task."""
        num_buckets = 2 << (len(keys) // (2 * _KEYS_PER_CELL)).bit_length()
        buckets, suffixes = self._split(keys, num_buckets)
        value_hashes = hash_columns(values)
        distinct = np.sort(value_hashes)
        distinct = distinct[run_starts(distinct)]
        # Code 0 is reserved for missing keys and maps to a row of zeros.
        codes = distinct.searchsorted(value_hashes) + 1
        rows = np.zeros((len(distinct) + 1, len(values)), np.int64)
        index_by_code = np.empty(len(rows), np.int64)
        index_by_code[codes] = np.arange(len(codes))
        rows[1:] = values[:, index_by_code[1:]].T
        bounds = np.cumulative_sum(
            np.bincount(buckets, minlength=num_buckets), include_initial=True
        )
        arrays = {"bounds": bounds, "codes": codes, "values": rows.ravel()}
        downcast = {
            name: array.astype(np.min_scalar_type(array.max(initial=0)))
            for name, array in arrays.items()
        }
        self.store.write(f"{self.name}-{shard}", rests=suffixes, **downcast)

    def values(self, shard: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct columns of ``width`` values and the key count of each. Call from within a task."""
        arrays = self.store.map(f"{self.name}-{shard}")
        rows = arrays["values"].reshape(-1, width).astype(np.int64)
        return rows.T, np.bincount(arrays["codes"], minlength=len(rows))

    def open(self, width: int) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that looks up a column of ``width`` values per key, or zeros for a missing key.

        Call from within a task.
        """
        load_shard = functools.cache(
            lambda shard: self.store.map(f"{self.name}-{shard}")
        )

        def search_shard(shard: int, keys: np.ndarray) -> np.ndarray:
            suffixes, bounds, codes, values = load_shard(shard).values()
            if not len(suffixes):
                return np.zeros((len(keys), width), values.dtype)
            buckets, targets = self._split(keys, len(bounds) - 1)
            low = bounds.take(buckets).astype(np.int64)
            remaining = bounds[1:].take(buckets) - low
            for _ in range(int(remaining.max() - 1).bit_length()):
                half = remaining >> 1
                remaining -= half
                low += half * (suffixes.take(low + half, mode="clip") <= targets)
            found = (remaining > 0) & (suffixes.take(low, mode="clip") == targets)
            return values.reshape(-1, width).take(
                codes.take(low, mode="clip") * found, axis=0
            )

        def look_up(keys: np.ndarray) -> np.ndarray:
            shards, shard_indices = zip(*group_indices(keys % self.shards))
            results = np.concatenate(
                [
                    search_shard(shard, keys.take(idx))
                    for shard, idx in zip(shards, shard_indices)
                ]
            )
            inverse_order = np.empty(len(keys), np.int64)
            inverse_order[np.concatenate(shard_indices)] = np.arange(len(keys))
            return results.take(inverse_order, axis=0).T.astype(np.int64, order="C")

        return look_up
