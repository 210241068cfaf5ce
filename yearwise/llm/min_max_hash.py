"""Min-max hash signatures of word shingles, with LSH banding (Ji et al., 2013).

Each permutation of the shingles yields two signature values: its minimum and its maximum. Each
collides between two sets with probability equal to their Jaccard similarity, so a signature needs
half as many permutations as standard MinHash and estimates similarity with slightly lower variance.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from yearwise.llm.batches import (
    Batches,
    blocks,
    run_starts,
    mix64,
    slice_by_bytes,
    hash_words,
)

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability at most ``(1 - s**band_rows)**bands``,
    or 5e-6 at the threshold with the defaults. Each task compares two blocks of documents at a
    time, with about ``tile_shingles`` shingles per block.
    """

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    tile_shingles: int = 100_000
    seed: int = 42

    def reached(self, numerator, denominator):
        """Check ``numerator / denominator >= threshold`` without rounding. Accepts arrays or columns."""
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        word_hashes, word_counts = hash_words(texts)
        sets = []
        for doc_words in np.split(word_hashes, np.cumsum(word_counts)[:-1]):
            width = max(1, min(self.shingle_words, len(doc_words)))
            shingles = doc_words[width - 1 :].copy()
            for lag in range(1, width):
                shingles *= _HASH_BASE
                shingles += doc_words[width - 1 - lag : -lag]
            shingles.sort()
            sets.append(shingles[run_starts(shingles)])
        return sets

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return a row of ``bands * band_rows`` values per non-empty set, using half as many permutations.

        All minima come before all maxima, so the values within a band are independent.
        """
        signature_length = self.bands * self.band_rows
        hashes = mix64(np.concatenate(sets)).astype(np.uint32)
        starts = np.cumsum([0, *map(len, sets[:-1])])
        minima, maxima = [], []
        for multiplier in np.random.default_rng(self.seed).integers(
            1 << 32, size=-(-signature_length // 2), dtype=np.uint32
        ):
            permuted = hashes * (multiplier | 1)
            minima.append(np.minimum.reduceat(permuted, starts))
            maxima.append(np.maximum.reduceat(permuted, starts))
        return np.array([*minima, *maxima][:signature_length]).T

    def buckets(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one LSH bucket hash per band for each non-empty set, flattened in set order."""
        buckets = np.tile(np.arange(self.bands, dtype=np.uint64) << 32, len(sets))
        for values in (
            self.signatures(sets).reshape(-1, self.band_rows).T if sets else ()
        ):
            buckets = mix64(buckets ^ values)
        return buckets.view(np.int64)


def shingles(column_name: str, config: NearDuplicateConfig) -> Column:
    """Return the distinct shingle hashes of each value in a binary column."""

    @arrow_udf("array<long>")
    def shingle_hashes(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            array[chunk].to_pylist()
            for array in arrays
            for chunk in slice_by_bytes(array)
        ):
            yield pa.array(
                [hashes.view(np.int64) for hashes in config.shingle_sets(texts)],
                pa.list_(pa.int64()),
            )

    return shingle_hashes(column_name)


def compute_signatures(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Shingle ``data`` and return each ``doc_id`` with its set ``size``, ``set_digest`` and LSH ``buckets``."""

    def compute_block_signatures(batches: Batches) -> Batches:
        for block in blocks(batches):
            sets = config.shingle_sets(block["data"].to_pylist())
            sizes = np.array([len(hashes) for hashes in sets])
            offsets = np.cumulative_sum(sizes > 0, include_initial=True) * config.bands
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "size": sizes,
                    "set_digest": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
                    "buckets": pa.ListArray.from_arrays(
                        offsets,
                        config.buckets([hashes for hashes in sets if len(hashes)]),
                    ),
                }
            )

    return texts.mapInArrow(
        compute_block_signatures,
        "doc_id long, size long, set_digest binary, buckets array<long>",
    )
