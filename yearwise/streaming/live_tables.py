"""Merge-on-read tables updated by a stream, at a cost proportional to the data each batch touches.

Tables are hash-bucketed. A batch atomically commits only its changed rows across all tables, and
reads only the buckets containing its keys, merging their base rows with the latest revision of each
key. A bucket that accumulates enough revisions is compacted into a new base. The latest manifest
lists all base and revision folders. It also records its batch id, so a batch that Spark replays
after a restart is not applied twice.
"""

import copy
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    greatest,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from yearwise.operators.joins import filter_by_keys
from yearwise.operators.ranking import last_per_key
from yearwise.session import create_empty_df, get_parallelism
from yearwise.sources import files
from yearwise.sources.snapshots import (
    Draft,
    OutputSpec,
    get_current_snapshot,
    find_earliest_snapshot,
)

BUCKETS_SETTING = "spark.yearwise.streamBuckets"
MERGE_INTERVAL_SETTING = "spark.yearwise.revisionsPerMerge"
DEFAULT_MERGE_INTERVAL = 25
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

Trigger = Mapping[str, Any]

_METADATA_SCHEMA = "_batch bigint, _present boolean"


class TableSpec(NamedTuple):
    """A table's initial rows (or just its schema) and key. A table without a key is append-only.

    ``bucket_by`` lists the lookup columns and defaults to the key. Their values must never change
    for a given key. The maximum initial value of ``id_column``, at least 0, initializes a counter
    named after the table.
    """

    initial: DataFrame | StructType
    key: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    id_column: str | None = None


def with_tombstones(upserts: DataFrame, keys: DataFrame) -> DataFrame:
    """Add tombstones that delete each of ``keys`` unless it has a row in ``upserts``."""
    tombstones = keys.withColumn("_present", lit(False))
    return upserts.withColumn("_present", lit(True)).unionByName(
        tombstones, allowMissingColumns=True
    )


@dataclass(frozen=True)
class Version:
    """A snapshot of a stream's tables as of one committed batch; ``notes`` is that batch's manifest."""

    spark: SparkSession
    folder: str
    notes: Mapping[str, Any]

    def read(
        self,
        name: str,
        matching: DataFrame | None = None,
        buckets: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered to the keys in ``matching``, which must include the bucket columns.

        Pass the result of ``buckets_touched`` as ``buckets`` to avoid an extra scan of ``matching``.
        """
        if matching is None:
            return self.read_buckets(name, self.notes["layout"][name]["buckets"])
        if not self.notes["layout"][name]["buckets"]:
            return create_empty_df(self.spark, self.schema(name))
        if buckets is None:
            buckets = [
                f"bucket={bucket_id}"
                for (bucket_id,) in matching.select(self.bucket(name))
                .distinct()
                .collect()
            ]
        return self.read_buckets(name, buckets, matching)

    def read_buckets(
        self, name: str, buckets: Iterable[str], matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the given buckets, merging base rows with their revisions."""
        table = self.notes["layout"][name]
        schema = self.schema(name)
        selected = {
            bucket: table["buckets"][bucket]
            for bucket in buckets
            if bucket in table["buckets"]
        }

        def read_layer(layer: str, columns: StructType) -> DataFrame:
            paths = [
                f"{self.folder}/{snapshot}/{name}/{bucket}"
                for bucket in selected
                for snapshot in selected[bucket][layer]
            ]
            df = (
                self.spark.read.schema(columns).parquet(*paths)
                if paths
                else create_empty_df(self.spark, columns)
            )
            return (
                df
                if matching is None
                else filter_by_keys(df, matching, matching.columns)
            )

        base = read_layer("base", schema)
        if not any(layers["revisions"] for layers in selected.values()):
            return base.selectExpr(*schema.names)
        revisions = read_layer(
            "revisions", StructType([*schema, *StructType.fromDDL(_METADATA_SCHEMA)])
        )
        if table["key"]:
            base = base.join(revisions.select(*table["key"]), table["key"], "left_anti")
            # Within a batch, an upsert takes precedence over a tombstone for the same key.
            revisions = last_per_key(
                revisions, table["key"], ["_batch", "_present"]
            ).where("_present")
            # Spark skips the shuffle after a union of two sides partitioned by the key, but may then concatenate
            # their partitions, which fails the next join. ``coalesce`` discards this side's output partitioning.
            revisions = revisions.coalesce(max(2, get_parallelism(self.spark)))
        return base.selectExpr(*schema.names).union(revisions.selectExpr(*schema.names))

    def schema(self, name: str) -> StructType:
        """Return a table's schema."""
        return StructType.fromJson(self.notes["layout"][name]["schema"])

    def bucket(self, name: str) -> Column:
        """Return the expression for a row's bucket id. A table without bucket columns has a single bucket."""
        schema = self.schema(name)
        columns = [
            col(column).cast(schema[column].dataType)
            for column in self.notes["layout"][name]["bucket_by"]
        ]
        return pmod(xxhash64(lit(0), *columns), self.notes["bucket_count"])

    def buckets_touched(self, name: str) -> Column:
        """Return an aggregate that collects the rows' distinct buckets, aliased to the table name."""
        return collect_set(
            concat(lit("bucket="), self.bucket(name).cast("string"))
        ).alias(name)


class Revision:
    """An uncommitted version that stages writes on top of the committed version ``before``.

    ``counters`` are values persisted in the manifest between batches, such as id high-water marks.
    """

    def __init__(self, before: Version, batch_id: int | None):
        self.before, self._batch_id = before, batch_id
        self.counters = dict(before.notes["counters"])
        self._layout = copy.deepcopy(before.notes["layout"])
        self._draft = Draft(before.spark, before.folder)
        self._observers: dict[str, tuple[Observation, Sequence[Column]]] = {}

    def observe(self, name: str, *aggregates: Column) -> Observation:
        """Compute aggregates during a table's next write, to avoid reading the rows back."""
        observation = Observation()
        self._observers[name] = observation, aggregates
        return observation

    def write(self, **tables: DataFrame) -> list[DataFrame]:
        """Write the tables' changed rows concurrently and return DataFrames that read the written files."""
        written = self._write(
            {name: self._stamped(df) for name, df in tables.items()}, "revisions"
        )
        return [df.drop("_batch", "_present", "bucket") for df in written]

    def replace_buckets(
        self, tables: Mapping[str, DataFrame], replaced: Mapping[str, Iterable[str]]
    ) -> None:
        """Write new base files that supersede all data in the ``replaced`` buckets."""
        for name, buckets in replaced.items():
            for bucket in buckets:
                del self._layout[name]["buckets"][bucket]
        self._write(tables, "base")

    def publish(self, **notes: Any) -> Version:
        """Atomically commit all staged writes."""
        notes |= {
            "batch": self._batch_id,
            "counters": self.counters,
            "layout": self._layout,
        }
        published = self._draft.publish(
            bucket_count=self.before.notes["bucket_count"], **notes
        )
        return Version(self.before.spark, self.before.folder, published.notes)

    def _write(self, tables: Mapping[str, DataFrame], layer: str) -> list[DataFrame]:
        written = self._draft.write(
            {name: self._bucketed(name, df) for name, df in tables.items()}
        )
        for name in tables:
            for bucket in files.list_names(written.spark, written.path(name)):
                layers = self._layout[name]["buckets"].setdefault(
                    bucket, {"base": [], "revisions": []}
                )
                layers[layer].append(written.folder.rpartition("/")[2])
        return [written[name] for name in tables]

    def _bucketed(self, name: str, df: DataFrame) -> OutputSpec:
        bucketed = df.withColumn("bucket", self.before.bucket(name)).hint(
            "rebalance", "bucket"
        )
        if name in self._observers:
            # Observe after the shuffle: Spark drops an observation placed before it if the input is empty.
            observation, aggregates = self._observers.pop(name)
            bucketed = bucketed.observe(observation, *aggregates)
        return OutputSpec(bucketed, partition_by=["bucket"])

    def _stamped(self, df: DataFrame) -> DataFrame:
        is_present = col("_present") if "_present" in df.columns else lit(True)
        return df.withColumns(
            {"_batch": lit(self._batch_id).cast("bigint"), "_present": is_present}
        )


@dataclass(frozen=True)
class LiveTables:
    """The tables of one stream, stored with its checkpoint in ``folder``."""

    spark: SparkSession
    folder: str

    def create(
        self, counters: Callable[[], Mapping[str, Any]] = dict, **tables: TableSpec
    ) -> Version:
        """Return the initial version, committing the tables and ``counters()`` if no previous run has."""
        if earliest := find_earliest_snapshot(self.spark, self.folder):
            return Version(self.spark, self.folder, earliest.notes)
        initial_data = {
            name: spec.initial
            for name, spec in tables.items()
            if isinstance(spec.initial, DataFrame)
        }
        layout = {
            name: {
                "schema": (
                    initial_data[name].schema if name in initial_data else spec.initial
                ).jsonValue(),
                "key": list(spec.key),
                "bucket_by": list(spec.bucket_by or spec.key),
                "buckets": {},
            }
            for name, spec in tables.items()
        }
        bucket_count = int(
            self.spark.conf.get(
                BUCKETS_SETTING, str(self.spark.sparkContext.defaultParallelism)
            )
        )
        manifest = {
            "bucket_count": bucket_count,
            "counters": counters(),
            "layout": layout,
        }
        revision = Revision(Version(self.spark, self.folder, manifest), None)
        max_id_observations = [
            revision.observe(name, greatest(F.max(spec.id_column), lit(0)).alias(name))
            for name, spec in tables.items()
            if spec.id_column and name in initial_data
        ]
        revision.replace_buckets(initial_data, {})
        for observation in max_id_observations:
            revision.counters |= observation.get
        return revision.publish()

    def version(self) -> Version:
        """Return the latest committed version, which stays consistent while the stream is running."""
        return Version(
            self.spark, self.folder, get_current_snapshot(self.spark, self.folder).notes
        )

    def read(self, name: str) -> DataFrame:
        """Read a table as of the last committed batch."""
        return self.version().read(name)

    def follow(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, Revision], object],
        trigger: Trigger,
    ) -> StreamingQuery:
        """Start the stream, calling ``process_batch`` to write the changed rows for each micro-batch."""
        merge_interval = int(
            self.spark.conf.get(MERGE_INTERVAL_SETTING, str(DEFAULT_MERGE_INTERVAL))
        )

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            before = self.version()
            if before.notes["batch"] is None or batch_id > before.notes["batch"]:
                revision = Revision(before, batch_id)
                process_batch(batch, revision)
                _compact_buckets(revision.publish(), merge_interval)

        writer = stream.writeStream.trigger(**trigger).foreachBatch(commit_batch)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()


def _compact_buckets(version: Version, merge_interval: int) -> None:
    to_compact = {
        name: [
            bucket
            for bucket, layers in table["buckets"].items()
            if len(layers["revisions"]) >= merge_interval
        ]
        for name, table in version.notes["layout"].items()
    }
    if any(to_compact.values()):
        revision = Revision(version, version.notes["batch"])
        compacted = {
            name: version.read_buckets(name, buckets)
            for name, buckets in to_compact.items()
            if buckets
        }
        revision.replace_buckets(compacted, to_compact)
        revision.publish(merged=True)
