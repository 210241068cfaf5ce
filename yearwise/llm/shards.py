"""Sharded data structures too large to broadcast, built by tasks and memory-mapped by workers."""

import itertools
import operator
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from yearwise.llm.batches import Batches
from yearwise.sources import files
from yearwise.sources.scratch import scratch_folder

# A destination shard ID and a serialized array payload for that shard's reducer.
ShardMessage = tuple[int, bytes]
ShardReducer = Callable[[int, Iterator[bytes]], Iterable[ShardMessage] | None]

_MESSAGE_SCHEMA = "shard int, payload binary"
_MESSAGES_PER_BATCH = 64


def _as_batches(messages: Iterable[ShardMessage]) -> Batches:
    messages = iter(messages)
    while chunk := list(itertools.islice(messages, _MESSAGES_PER_BATCH)):
        shards, payloads = zip(*chunk)
        yield pa.record_batch(
            {"shard": pa.array(shards, pa.int32()), "payload": pa.array(payloads)}
        )


def map_to_shards(
    df: DataFrame, mapper: Callable[[Batches], Iterable[ShardMessage]]
) -> DataFrame:
    """Apply ``mapper`` to each partition and return the resulting shard messages."""
    return df.mapInArrow(lambda batches: _as_batches(mapper(batches)), _MESSAGE_SCHEMA)


def reduce_by_shard(
    messages: DataFrame, num_shards: int, reducer: ShardReducer
) -> DataFrame:
    """Shuffle messages by shard, call ``reducer`` once per shard (even if empty) and return its messages."""

    def reduce_partition(batches: Batches) -> Iterator[ShardMessage]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["payload"])
        )
        for shard, group in itertools.groupby(rows, operator.itemgetter(0)):
            yield from reducer(
                shard, (payload.as_py() for _, payload in group if payload.is_valid)
            ) or ()

    placeholders = messages.sparkSession.range(0, num_shards, 1, 1).selectExpr(
        "int(id)", "binary(null)"
    )
    return map_to_shards(
        messages.union(placeholders).repartitionById(num_shards, "shard"),
        reduce_partition,
    )


@dataclass(frozen=True)
class ArrayStore:
    """A directory of immutable array files under the cluster's shared checkpoint directory."""

    uri: str

    @classmethod
    def create(cls, spark: SparkSession, label: str) -> "ArrayStore":
        """Create an empty store."""
        folder = scratch_folder(spark, label)
        files.make_folder(spark, folder)
        return cls(files.qualify_path(spark, folder))

    @property
    def mounted(self) -> bool:
        """Whether workers can memory-map the files in place."""
        return self.uri.startswith("file:")

    def fill(self, df: DataFrame) -> None:
        """Evaluate ``df``, whose tasks write the files. If the store is remote, distribute them to executors."""
        rdd = df._jdf.rdd()
        rdd.count()
        # Shuffle files would otherwise accumulate on executor disks until a later garbage collection.
        rdd.cleanShuffleDependencies(False)
        if not self.mounted:
            df.sparkSession.sparkContext.addFile(self.uri, recursive=True)

    def write(self, name: str, **arrays: np.ndarray) -> None:
        """Write a file atomically from a task. A retried task overwrites the same file."""
        file_system, root = pyarrow.fs.FileSystem.from_uri(
            self.uri.replace("s3a://", "s3://", 1)
        )
        batch = pa.record_batch(
            {
                key: pa.LargeListArray.from_arrays([0, len(array)], array)
                for key, array in arrays.items()
            }
        )
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)
        file_system.move(temp_path, f"{root}/{name}")

    def map(self, name: str) -> dict[str, np.ndarray]:
        """Memory-map a file's arrays from a task. Workers on the same machine share the pages."""
        if self.mounted:
            root = pyarrow.fs.FileSystem.from_uri(self.uri)[1]
        else:
            root = SparkFiles.get(self.uri.rpartition("/")[2])
        with pa.memory_map(f"{root}/{name}") as source:
            batch = pa.ipc.open_file(source.read_buffer()).get_batch(0)
        return {key: batch[key].values.to_numpy() for key in batch.schema.names}
