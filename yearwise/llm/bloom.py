"""Detect possible duplicate hashes using a seen-once and a seen-twice Bloom filter.

Both filters are sharded by hash and sized from the data, so their false positive rate does not grow
with the input. Seen-once shards stay local to their tasks. Seen-twice shards are folded down to the
size needed for the duplicates, subject to a fixed limit, and memory-mapped by the workers.
"""

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from yearwise.llm.batches import Batches, group_indices, mix64
from yearwise.llm.shards import ArrayStore, ShardMessage, reduce_by_shard, map_to_shards

BITS_PER_HASH = 16
HASHES_PER_SHARD = 60_000_000
# Limits the memory mapped per executor. Above about four billion duplicates, the false positive rate rises.
MAX_MAPPED_BYTES = 8 << 30
_NUM_PROBES = 5


def _slots_and_masks(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's slot, to be taken modulo the filter length, and its bit mask for that word."""
    mixed = mix64(hashes)
    masks = np.zeros_like(mixed)
    for probe in range(_NUM_PROBES):
        masks |= np.uint64(1) << ((mixed >> 6 * probe) & 63)
    return (mixed >> 6 * _NUM_PROBES).astype(np.int64), masks


class BloomFilter:
    """A blocked Bloom filter with a power-of-two number of 64-bit words. Each hash sets bits in a single word."""

    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def sized_for(cls, capacity: float, bits_per_hash: float) -> "BloomFilter":
        """Create an empty filter sized for ``capacity`` hashes."""
        return cls(
            np.zeros(1 << int(capacity * bits_per_hash / 64).bit_length(), np.uint64)
        )

    def add(self, hashes: np.ndarray) -> None:
        """Insert the hashes."""
        slots, masks = _slots_and_masks(hashes)
        np.bitwise_or.at(self.words, slots & (len(self.words) - 1), masks)

    def words_at(self, slots: np.ndarray) -> np.ndarray:
        """Return the word that each slot maps to."""
        return self.words.take(slots & (len(self.words) - 1))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership, with occasional false positives but no false negatives."""
        slots, masks = _slots_and_masks(hashes)
        return self.words_at(slots) & masks == masks

    def fold(self, max_bytes: float) -> None:
        """Halve the filter while it exceeds ``max_bytes`` or is sparse enough to end up at most a quarter full."""
        while len(self.words) > 1 and (
            self.words.nbytes > max_bytes or np.bitwise_count(self.words).mean() <= 8
        ):
            self.words = np.bitwise_or(*np.split(self.words, 2))


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """A sharded Bloom filter of hashes seen at least twice. It has no false negatives."""

    store: ArrayStore
    shards: int

    def open(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that flags possible duplicate hashes. Call from within a task."""
        load_filter = functools.cache(
            lambda shard: BloomFilter(**self.store.map(f"twice-{shard}"))
        )

        def might_be_duplicate(hashes: np.ndarray) -> np.ndarray:
            (slots, masks), words = _slots_and_masks(hashes), np.empty_like(hashes)
            for shard, indices in group_indices(hashes % self.shards):
                words[indices] = load_filter(shard).words_at(slots[indices])
            return words & masks == masks

        return might_be_duplicate


def build_duplicate_filter(
    df: DataFrame, bits_per_hash: float = BITS_PER_HASH
) -> DuplicateBloomFilter:
    """Build a duplicate filter from the array column ``hashes``. ``df`` is read twice, so materialize it first."""
    spark = df.sparkSession
    total_hashes = df.agg(F.sum(size("hashes"))).first()[0] or 0
    num_shards = max(
        math.ceil(total_hashes / HASHES_PER_SHARD),
        spark.sparkContext.defaultParallelism,
    )
    store = ArrayStore.create(spark, "repeats")

    def partition_hashes(batches: Batches) -> Iterator[ShardMessage]:
        for batch in batches:
            hashes = np.sort(batch["hashes"].flatten().to_numpy().view(np.uint64))
            # Keep at most two copies of each hash, which is enough to detect a duplicate.
            hashes = np.concatenate([hashes[:2], hashes[2:][hashes[2:] != hashes[:-2]]])
            yield from (
                (shard, hashes[indices].tobytes())
                for shard, indices in group_indices(hashes % num_shards)
            )

    def build_shard(shard: int, payloads: Iterator[bytes]) -> None:
        seen_once, seen_twice = (
            BloomFilter.sized_for(total_hashes / num_shards, bits_per_hash)
            for _ in range(2)
        )
        for payload in payloads:
            hashes = np.frombuffer(payload, np.uint64)
            already_seen = seen_once.holds(hashes)
            already_seen[1:] |= hashes[1:] == hashes[:-1]
            seen_twice.add(hashes[already_seen])
            seen_once.add(hashes)
        seen_twice.fold(MAX_MAPPED_BYTES / num_shards)
        store.write(f"twice-{shard}", words=seen_twice.words)

    store.fill(
        reduce_by_shard(
            map_to_shards(df.select("hashes"), partition_hashes),
            num_shards,
            build_shard,
        )
    )
    return DuplicateBloomFilter(store, num_shards)
