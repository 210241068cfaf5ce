"""Count the n-grams of a corpus for Kneser-Ney smoothing.

Words are first mapped to integer IDs, with smaller IDs for frequent words, to reduce shuffle size.
The highest-order n-grams are counted from the text. Each shard then sends updates to the next lower
order: continuation counts for suffixes and context statistics for prefixes. Every stage
pre-aggregates before the shuffle and shards by the hash of the full n-gram, so neither a frequent
n-gram nor a context with millions of continuations causes skew.
"""

import functools
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from yearwise.llm.batches import Batches, blocks, group_indices, run_starts, hash_words
from yearwise.llm.hash_arrays import HashArrays, hash_columns
from yearwise.llm.shards import ArrayStore, ShardMessage, reduce_by_shard, map_to_shards

# Reserved word IDs: 0 for unknown words, 1 for start-of-text padding. The end token is a regular word.
BEGIN_TOKEN = 1
END_HASH = 0
# Statistics per n-gram: its count and, below the highest order, the sum of its continuations' counts
# and the number of continuations with a count of 1, 2, and 3 or more.
COUNT, TOTAL, ONCE, TWICE, MORE = range(5)
CONTEXT_VALUES = 4
# Bounds on the text a task processes at once. Its n-grams need about 25 times as much memory.
MIN_SHARD_BYTES = 6_000_000
MAX_SHARD_BYTES = 24_000_000

_BYTES_PER_MESSAGE = 50_000

# Parallel arrays: the n-grams' word IDs, the index of the statistic to update, and the increment.
Updates = Sequence[np.ndarray]


def hash_tokens(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, with an end token after each text, and the token count per text."""
    hashes, counts = hash_words(texts)
    return np.insert(hashes, np.cumsum(counts), END_HASH), counts + 1


def ngrams(word_ids: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Return one column per token, holding the word IDs of the n-gram that ends at that token."""
    grams = np.empty(
        (order, len(word_ids)), np.min_scalar_type(word_ids.max(initial=BEGIN_TOKEN))
    )
    grams[-1] = word_ids
    for row in reversed(range(order - 1)):
        grams[row, 1:] = grams[row + 1, :-1]
        grams[row, np.cumsum(lengths) - lengths] = BEGIN_TOKEN
    return grams


def _pack(rows: Sequence[np.ndarray]) -> bytes:
    """Compress parallel non-negative integer arrays by byte plane, delta-encoding the sorted first array."""
    rows = [np.diff(rows[0], prepend=np.zeros(1, rows[0].dtype)), *rows[1:]]
    widths = [(int(row.max()).bit_length() + 7) // 8 for row in rows]
    compressor = zstandard.ZstdCompressor(1).compressobj(sum(widths) * len(rows[0]))
    parts = [bytes(widths)]
    for row, width in zip(rows, widths):
        for plane in row.view(np.uint8).reshape(len(row), -1).T[:width]:
            parts += [
                compressor.compress(plane.copy()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, compressor.flush()])


def _unpack(payloads: Iterable[bytes], row_count: int) -> list[np.ndarray]:
    """Decompress the payloads and concatenate their corresponding arrays."""
    rows = [[np.empty(0, np.uint8)] for _ in range(row_count)]
    for payload in payloads:
        widths = payload[:row_count]
        planes = np.frombuffer(
            zstandard.decompress(payload[row_count:]), np.uint8
        ).reshape(sum(widths), -1)
        for row, row_planes in zip(rows, np.split(planes, np.cumsum(list(widths)))):
            row.append(
                np.zeros(
                    planes.shape[1], np.min_scalar_type(256 ** len(row_planes) - 1)
                )
            )
            for byte, plane in enumerate(row_planes):
                row[-1].view(np.uint8)[byte :: row[-1].itemsize] = plane
        rows[0][-1] = np.cumsum(rows[0][-1], dtype=np.uint64)
    return [np.concatenate(row) for row in rows]


def _to_shard_messages(updates: Updates, num_shards: int) -> Iterator[ShardMessage]:
    """Sum updates by key and pack them by shard. One sort serves both steps and orders by first word ID."""
    *words, stat_ids, increments = updates
    hashes = hash_columns(words)
    shard_ids, keys = hashes % num_shards, hashes + stat_ids
    word_limit = int(words[0].max(initial=0)) + 1
    spare_bits = 64 - (num_shards * word_limit).bit_length()
    sort_idx = np.argsort(
        (shard_ids * word_limit + words[0]) << spare_bits
        | keys & ((1 << spare_bits) - 1)
    )
    starts = run_starts(keys.take(sort_idx))
    first_idx = sort_idx.take(starts)
    sums = np.add.reduceat(increments.take(sort_idx), starts, dtype=np.int64)
    shard_ids, *merged = (row.take(first_idx) for row in (shard_ids, *words, stat_ids))
    for start, end in itertools.pairwise([*run_starts(shard_ids), len(shard_ids)]):
        yield int(shard_ids[start]), _pack([row[start:end] for row in (*merged, sums)])


def _lower_order_updates(words: Sequence[np.ndarray], counts: np.ndarray) -> Updates:
    """Build the suffix and prefix updates for distinct n-grams. Totals exclude counts of 1 and 2."""
    counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    frequent = np.flatnonzero(counts > 2)
    parts = [
        # Only padding can precede BEGIN_TOKEN, so suffixes that start with it keep their raw count.
        [
            *words[1:],
            np.full(len(counts), COUNT, np.uint8),
            np.where(words[1] == BEGIN_TOKEN, counts, 1),
        ],
        [
            *words[:-1],
            np.minimum(counts, 3).astype(np.uint8) + (ONCE - 1),
            np.ones_like(counts),
        ],
        [
            *[row[frequent] for row in words[:-1]],
            np.full(len(frequent), TOTAL, np.uint8),
            counts[frequent],
        ],
    ]
    return [np.concatenate(rows) for rows in zip(*parts)]


def count_words(texts: DataFrame, table: HashArrays, block_bytes: int) -> None:
    """Populate ``table`` with each token's ID and count."""

    def count_partition(batches: Batches) -> Iterator[ShardMessage]:
        for block in blocks(batches, block_bytes):
            hashes, counts = np.unique(
                hash_tokens(block["data"].to_pylist())[0], return_counts=True
            )
            yield from (
                (shard, _pack([hashes[idx], counts[idx]]))
                for shard, idx in group_indices(hashes % table.shards)
            )

    def assign_word_ids(shard: int, payloads: Iterator[bytes]) -> None:
        hashes, partial_counts = _unpack(payloads, 2)
        hashes, inverse = np.unique(hashes.astype(np.uint64), return_inverse=True)
        counts = np.bincount(inverse, partial_counts).astype(np.int64)
        ranks = (-counts).argsort(kind="stable").argsort()
        table.write(
            shard,
            hashes,
            np.array([BEGIN_TOKEN + 1 + ranks * table.shards + shard, counts]),
        )

    table.store.fill(
        reduce_by_shard(
            map_to_shards(texts, count_partition), table.shards, assign_word_ids
        )
    )


def count_ngrams(
    texts: DataFrame,
    vocabulary: HashArrays,
    tables: Sequence[HashArrays],
    block_bytes: int,
) -> None:
    """Populate ``tables`` (one per order, unigrams first) in a single job with one shuffle per order."""

    def count_partition(batches: Batches) -> Iterator[ShardMessage]:
        lookup = vocabulary.open(2)
        for block in blocks(batches, block_bytes):
            hashes, lengths = hash_tokens(block["data"].to_pylist())
            distinct, inverse = np.unique(hashes, return_inverse=True)
            grams = ngrams(lookup(distinct)[0].take(inverse), lengths, len(tables))
            stat_ids, increments = (
                np.full(len(hashes), value, np.uint8) for value in (COUNT, 1)
            )
            yield from _to_shard_messages(
                [*grams, stat_ids, increments], tables[-1].shards
            )

    def reduce_shard(
        order: int, shard: int, payloads: Iterator[bytes]
    ) -> Iterable[ShardMessage]:
        *words, stat_ids, increments = _unpack(payloads, order + 2)
        keys, inverse = np.unique(hash_columns(words), return_inverse=True)
        values = np.zeros(
            (1 + CONTEXT_VALUES * (order < len(tables)), len(keys)), np.int64
        )
        np.add.at(
            values.ravel(),
            stat_ids * np.int64(len(keys)) + inverse,
            increments.astype(np.int64),
        )
        if order < len(tables):
            values[TOTAL] += values[ONCE] + 2 * values[TWICE]
        tables[order - 1].write(shard, keys, values)
        if order == 1:
            return ()
        source_idx = np.empty(len(keys), np.int64)
        source_idx[inverse] = np.arange(len(inverse))
        # An all-padding sequence is a valid context but is never counted as an n-gram.
        observed = values[COUNT] > 0
        distinct = [row.take(source_idx[observed]) for row in words]
        return _to_shard_messages(
            _lower_order_updates(distinct, values[COUNT][observed]),
            tables[order - 2].shards,
        )

    messages = map_to_shards(texts, count_partition)
    for order in range(len(tables), 0, -1):
        messages = reduce_by_shard(
            messages, tables[order - 1].shards, functools.partial(reduce_shard, order)
        )
    vocabulary.store.fill(messages)


def shard_size(corpus_bytes: int, max_shard_bytes: int) -> int:
    """Return the bytes of text per shard, which is also the block size for counting and scoring.

    Every block exchanges data with every shard. Both grow with the square root of the corpus size,
    up to the memory limit, so that each exchange has enough n-grams to amortize its fixed cost.
    """
    return min(
        max(math.isqrt(corpus_bytes * _BYTES_PER_MESSAGE), MIN_SHARD_BYTES),
        max_shard_bytes,
    )


def count_corpus(
    texts: DataFrame, order: int, shards: int, block_bytes: int
) -> tuple[HashArrays, list[HashArrays]]:
    """Build the vocabulary and the n-gram tables of orders 1 to ``order`` from the binary column ``data``."""
    cores = texts.sparkSession.sparkContext.defaultParallelism
    # A block of text has several times fewer distinct words than distinct n-grams.
    shards, word_shards = max(shards, cores), max(shards // 4, cores)
    store = ArrayStore.create(texts.sparkSession, "ngrams")
    vocabulary = HashArrays(store, "words", word_shards, stored_bits=64)
    tables = [
        HashArrays(store, f"{n}-grams", shards if n > 1 else word_shards)
        for n in range(1, order + 1)
    ]
    count_words(texts, vocabulary, block_bytes)
    count_ngrams(texts, vocabulary, tables, block_bytes)
    return vocabulary, tables
