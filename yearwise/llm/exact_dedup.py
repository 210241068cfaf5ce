"""Exact deduplication with an extendible hash index on shared storage (Fagin et al., 1979).

The index stores each distinct text once, so each incremental load is checked against all earlier ones.
A directory maps the leading bits of a text's hash key to a bucket, which is a key range stored in a
Parquet folder. An overflowing bucket is split in two, and the directory doubles if the split exceeds
its global depth. A load rewrites only the affected buckets.

Texts are stored only for comparison with others that have the same key. The final load therefore omits
the bytes of texts with a unique key, so most of a corpus is neither shuffled nor written.
"""

import hashlib
import itertools
import operator
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, shiftright
from pyspark.sql.types import StructType

from yearwise.llm.batches import BLOCK_BYTES, Batches, blocks
from yearwise.llm.corpus import prepare_for_skew_join, text_bytes
from yearwise.llm.findings import build_bitmap_prefilter
from yearwise.session import create_empty_df
from yearwise.sources import files, snapshots
from yearwise.sources.scratch import materialize, scratch_folder

BUCKET_BYTES = 32 << 20
# Limits the size of the directory, which is collected and broadcast. At this depth buckets grow instead of splitting.
MAX_DEPTH = 22

_ENTRY_TYPES = "key long, data binary, keep_id long, group_size long"
_STORED_TYPES = f"{_ENTRY_TYPES}, sha256 binary"
_ENTRY = pa.schema(
    {
        "key": pa.int64(),
        "data": pa.binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
    }
)
_ARRIVAL = pa.schema(
    {"doc_id": pa.int64(), "key": pa.int64(), "sha256": pa.binary(), "size": pa.int32()}
)
_ENTRY_OVERHEAD = 64

Entry = tuple[int, bytes, int | None, int]


@dataclass(frozen=True)
class Bucket:
    """A bucket of keys whose first ``depth`` bits equal ``prefix``, with about ``size`` bytes in ``folder``."""

    prefix: int
    depth: int
    size: int = 0
    folder: str | None = None

    def cells(self, depth: int) -> slice:
        """Return this bucket's slice of a table indexed by ``depth`` leading bits."""
        return slice(
            self.prefix << depth - self.depth, self.prefix + 1 << depth - self.depth
        )


class BucketDirectory:
    """Maps the leading ``depth`` bits of a key to its bucket number."""

    def __init__(self, buckets: Iterable[Bucket]):
        self.buckets = list(buckets)
        self.depth = max(bucket.depth for bucket in self.buckets)
        self.numbers = np.empty(1 << self.depth, np.int32)
        for number, bucket in enumerate(self.buckets):
            self.numbers[bucket.cells(self.depth)] = number

    def split(self, number: int) -> None:
        """Split a bucket on its next key bit. Both halves point to the original folder until they are written."""
        parent = self.buckets[number]
        if parent.depth == self.depth:
            self.numbers, self.depth = self.numbers.repeat(2), self.depth + 1
        low, high = (
            Bucket(
                2 * parent.prefix + bit,
                parent.depth + 1,
                parent.size // 2,
                parent.folder,
            )
            for bit in (0, 1)
        )
        self.numbers[high.cells(self.depth)] = len(self.buckets)
        self.buckets[number] = low
        self.buckets.append(high)

    def make_room(self, incoming_bytes: np.ndarray, capacity: int) -> list[int]:
        """Split buckets until the ``incoming_bytes`` per key prefix fit, and return the bucket numbers to rewrite."""
        depth = len(incoming_bytes).bit_length() - 1
        changed = set()
        number = 0
        while number < len(self.buckets):
            bucket = self.buckets[number]
            added_bytes = int(incoming_bytes[bucket.cells(depth)].sum())
            if (
                added_bytes
                and bucket.size + added_bytes > capacity
                and bucket.depth < depth
            ):
                changed |= {number, len(self.buckets)}
                self.split(number)
                continue
            if added_bytes:
                self.buckets[number] = replace(bucket, size=bucket.size + added_bytes)
                changed.add(number)
            number += 1
        return sorted(changed)


def _merge_duplicate_entries(entries: Iterable[Entry]) -> Iterator[Entry]:
    """Merge duplicates in entries sorted by key, resolving hash collisions by chaining and comparing bytes."""
    for key, group in itertools.groupby(entries, operator.itemgetter(0)):
        chain = []
        for _, data, keep_id, group_size in group:
            entry = next((entry for entry in chain if entry[0] == data), None)
            if entry is None:
                chain.append([data, keep_id, group_size])
            else:
                entry[1:] = (
                    max(
                        (n for n in (entry[1], keep_id) if n is not None), default=None
                    ),
                    entry[2] + group_size,
                )
        yield from ((key, *entry) for entry in chain)


def _entry_batches(entries: Iterable[Entry]) -> Batches:
    buffered, buffered_bytes = [], 0
    for entry in entries:
        buffered.append(entry)
        buffered_bytes += len(entry[1]) + _ENTRY_OVERHEAD
        if buffered_bytes >= BLOCK_BYTES:
            yield pa.record_batch(list(zip(*buffered)), schema=_ENTRY)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.record_batch(list(zip(*buffered)), schema=_ENTRY)


def _to_normalised_entries(batch: pa.RecordBatch, key_bits: int) -> list[Entry]:
    texts = (text.as_py().lower() for text in batch["data"])
    return [
        (xxhash.xxh3_64_intdigest(text) >> 64 - key_bits, text, doc_id, 1)
        for text, doc_id in zip(texts, batch["doc_id"].to_pylist())
    ]


def _with_sha256(entries: pa.RecordBatch) -> pa.RecordBatch:
    digests = [hashlib.sha256(text.as_buffer()).digest() for text in entries["data"]]
    return entries.append_column("sha256", pa.array(digests, pa.binary()))


def _fingerprint_block(block: pa.RecordBatch, key_bits: int) -> pa.RecordBatch:
    entries = _to_normalised_entries(block, key_bits)
    rows = [
        (doc_id, key, hashlib.sha256(text).digest(), len(text))
        for key, text, doc_id, _ in entries
    ]
    return pa.record_batch(list(zip(*rows)), schema=_ARRIVAL)


class TextIndex:
    """A deduplication index opened from, or created in, ``folder``. Supports one writer at a time.

    Fewer ``key_bits`` give longer collision chains but the same groups. An existing index uses its stored value.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = 63,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.bucket_bytes = bucket_bytes
        snapshot = snapshots.latest(spark, folder)
        state = (
            snapshot.notes if snapshot else {"key_bits": key_bits, "buckets": [(0, 0)]}
        )
        self.key_bits = state["key_bits"]
        self.closed = state.get("closed", False)
        self.directory = BucketDirectory(Bucket(*fields) for fields in state["buckets"])

    def entries(self, buckets: Iterable[Bucket] | None = None) -> DataFrame:
        """Read the distinct normalised texts in ``buckets`` (default: all). ``data`` may be null in a closed index."""
        selected = self.directory.buckets if buckets is None else buckets
        paths = sorted(
            {f"{self.folder}/{bucket.folder}" for bucket in selected if bucket.folder}
        )
        if not paths:
            return create_empty_df(self.spark, StructType.fromDDL(_STORED_TYPES))
        return self.spark.read.schema(_STORED_TYPES).parquet(*paths)

    def add(self, docs: DataFrame, last: bool = False) -> DataFrame:
        """Atomically upsert ``docs`` into the index and return their rows as ``find_exact_duplicates`` does.

        Set ``last`` on the final load to get the same rows using far less disk. This closes the index
        unless ``docs`` is empty.
        """
        if self.closed:
            raise ValueError(f"The index in {self.folder} has had its last delivery")
        key_bits = self.key_bits
        texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("data"))
        fingerprints = materialize(
            texts.mapInArrow(
                lambda batches: (
                    _fingerprint_block(block, key_bits) for block in blocks(batches)
                ),
                "doc_id long, key long, sha256 binary, size int",
            )
        )
        entry_sizes, singletons = fingerprints, None
        if last:
            prefilter = build_bitmap_prefilter(
                materialize(self._sharing_a_key(fingerprints)), ["doc_id"]
            )
            (texts, _), (candidates, singletons) = prefilter(texts), prefilter(
                fingerprints
            )
            entry_sizes = candidates.union(singletons.withColumn("size", lit(0)))
        directory = BucketDirectory(self.directory.buckets)
        changed = directory.make_room(
            self._bytes_by_prefix(entry_sizes), self.bucket_bytes
        )
        if changed:
            self._rewrite(texts, singletons, directory, changed)
        groups = self.entries(directory.buckets[number] for number in changed)
        return fingerprints.join(groups, ["key", "sha256"]).select(
            "doc_id",
            "keep_id",
            "group_size",
            col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
            lower(F.hex("sha256")).alias("text_sha256"),
        )

    def _sharing_a_key(self, fingerprints: DataFrame) -> DataFrame:
        """Return the ids of incoming rows that share a key with another incoming row or a stored entry."""
        keys = fingerprints.select("key").union(self.entries().select("key"))
        duplicate_keys = keys.groupBy("key").count().where("count > 1")
        return fingerprints.join(
            prepare_for_skew_join(duplicate_keys), "key", "left_semi"
        ).select("doc_id")

    def _bytes_by_prefix(self, fingerprints: DataFrame) -> np.ndarray:
        """Return a histogram of bytes per key prefix, a few bits finer than the resulting directory.

        Duplicates are counted once because they will be merged.
        """
        entry_bytes = col("size").cast("long") + _ENTRY_OVERHEAD
        total_bytes = (fingerprints.agg(F.sum(entry_bytes)).first()[0] or 0) + sum(
            b.size for b in self.directory.buckets
        )
        target_depth = max(
            (total_bytes // self.bucket_bytes).bit_length() + 2, self.directory.depth
        )
        depth = min(target_depth, MAX_DEPTH, self.key_bits)
        prefix_sizes = (
            fingerprints.groupBy("key")
            .agg(F.max(entry_bytes).alias("size"))
            .groupBy(shiftright("key", self.key_bits - depth).alias("prefix"))
            .agg(F.sum("size").alias("size"))
            .toArrow()
        )
        histogram = np.zeros(1 << depth, np.int64)
        histogram[prefix_sizes["prefix"].to_numpy()] = prefix_sizes["size"].to_numpy()
        return histogram

    def _rewrite(
        self,
        texts: DataFrame,
        singletons: DataFrame | None,
        directory: BucketDirectory,
        changed: list[int],
    ) -> None:
        """Rewrite each changed bucket in one task, using a streaming merge of its stored and new entries.

        ``singletons`` holds rows of the final load that have a unique key and can skip the merge.
        """
        key_bits = self.key_bits
        shift = self.key_bits - directory.depth
        closed = singletons is not None
        partition_ids = self.spark.sparkContext.broadcast(
            np.searchsorted(changed, directory.numbers).astype(np.int32)
        )

        def with_partition_id(entries: pa.RecordBatch) -> pa.RecordBatch:
            return entries.append_column(
                "owner",
                pa.array(partition_ids.value[entries["key"].to_numpy() >> shift]),
            )

        def combine(batches: Batches) -> Batches:
            # Merge duplicates within each batch before the shuffle, so a frequent text does not skew its partition.
            for batch in batches:
                entries = sorted(
                    _to_normalised_entries(batch, key_bits), key=operator.itemgetter(0)
                )
                yield from map(
                    with_partition_id, _entry_batches(_merge_duplicate_entries(entries))
                )

        def merge_partition(batches: Batches) -> Batches:
            columns = (
                block.select(_ENTRY.names).to_pydict().values()
                for block in blocks(batches)
            )
            merged = _merge_duplicate_entries(
                entry for values in columns for entry in zip(*values)
            )
            return (
                with_partition_id(_with_sha256(entries))
                for entries in _entry_batches(merged)
            )

        shuffle_schema = f"{_ENTRY_TYPES}, owner int"
        stored = self.entries(directory.buckets[number] for number in changed).drop(
            "sha256"
        )
        merged = (
            texts.mapInArrow(combine, shuffle_schema)
            .union(
                stored.mapInArrow(
                    lambda batches: map(with_partition_id, batches), shuffle_schema
                )
            )
            .repartitionById(len(changed), "owner")
            .sortWithinPartitions("key")
            .mapInArrow(merge_partition, f"{_STORED_TYPES}, owner int")
        )
        if closed:
            hash_only = singletons.selectExpr(
                "key",
                "binary(NULL) AS data",
                "doc_id AS keep_id",
                "1L AS group_size",
                "sha256",
            )
            routed = hash_only.mapInArrow(
                lambda batches: map(with_partition_id, batches),
                f"{_STORED_TYPES}, owner int",
            )
            merged = merged.union(routed.repartitionById(len(changed), "owner"))
        snapshot = snapshots.Draft(self.spark, self.folder)
        table_path = snapshot.write(
            {"buckets": snapshots.OutputSpec(merged, partition_by=["owner"])}
        ).path("buckets")
        written_partitions = set(files.list_names(self.spark, table_path))
        for partition_id, number in enumerate(changed):
            name = f"owner={partition_id}"
            folder = (
                f"{table_path.removeprefix(f'{self.folder}/')}/{name}"
                if name in written_partitions
                else None
            )
            directory.buckets[number] = replace(
                directory.buckets[number], folder=folder
            )
        snapshot.publish(
            key_bits=key_bits,
            closed=closed,
            buckets=[astuple(bucket) for bucket in directory.buckets],
        )
        self.directory, self.closed = directory, closed


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group identical texts, ignoring ASCII case, using a temporary index.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the group's largest id),
    ``group_size`` (its row count), ``kept`` and ``text_sha256`` of the normalised text. A null text
    is treated as empty. Identical rows are each counted, and are kept or dropped together. A row with
    a null id is kept only if every id in its group is null.
    """
    return TextIndex(
        docs.sparkSession, scratch_folder(docs.sparkSession, "text-index")
    ).add(docs, last=True)
