"""Vectorised operations on the Arrow batches that a task receives."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterator[pa.RecordBatch]

BLOCK_BYTES = 1 << 20
_LONG_WORD_BYTES = 32


def slice_by_bytes(texts: pa.Array, target_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``target_bytes`` each to bound memory use. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    boundaries = [
        *run_starts((np.cumsum(sizes) - sizes) // target_bytes).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BLOCK_BYTES
) -> Batches:
    """Split batches so that the ``data`` column of each holds about ``target_bytes``."""
    return (
        batch[part]
        for batch in batches
        for part in slice_by_bytes(batch["data"], target_bytes)
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= min_rows:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]


def group_indices(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a ``(label, indices)`` pair for each distinct label. Labels must be small non-negative integers."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    starts = run_starts(labels[order])
    return zip(labels[order[starts]].tolist(), np.split(order, starts[1:]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including ``len(data)``."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words separated by ASCII whitespace."""
    byte_values = np.frombuffer(data, np.uint8)
    in_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, ignoring ASCII case, and the word count of each text."""
    data = b" ".join(texts).lower()
    starts, ends = word_spans(data)
    lengths = ends - starts
    chunks = sliding_uint64(data)
    masks = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
    seeds = lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashes = mix64(seeds ^ (chunks[starts] & masks[np.minimum(lengths, 8)]))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunk = chunks[starts[pending] + offset] & masks[np.minimum(remaining_bytes, 8)]
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining_bytes > 8]
    for word_index in pending:
        hashes[word_index] = xxhash.xxh3_64_intdigest(
            data[starts[word_index] : ends[word_index]]
        )
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)
