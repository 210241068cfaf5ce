"""Publish a job's outputs atomically as versioned snapshots.

A target directory holds versioned snapshots. A job writes its tables to a new version and commits
it by writing the manifest last; readers use the latest snapshot with a manifest. An interrupted job
therefore exposes no partial output, a rerun supersedes the previous result, and a job can read the
snapshot it is about to replace. Nothing is deleted or overwritten; retention is left to the owner.
Each target supports only one writer at a time.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yearwise.functions.text import quoted
from yearwise.session import create_empty_df, run_concurrently
from yearwise.sources import files

MANIFEST = "_manifest.json"


@dataclass(frozen=True)
class OutputSpec:
    """A table to publish with a custom file format or partitioning."""

    rows: DataFrame
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()


# A StructType value represents an empty table, for which no files are written.
Tables = Mapping[str, DataFrame | OutputSpec | StructType]


@dataclass(frozen=True)
class Snapshot:
    """A complete set of published tables. Use ``snapshot[name]`` to read a table."""

    spark: SparkSession
    folder: str
    tables: Mapping[str, Mapping[str, Any]]
    notes: Mapping[str, Any]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        file_format = self.tables[name]["format"]
        schema = self.schema(name)
        if file_format is None:
            return create_empty_df(self.spark, schema)
        df = self.spark.read.load(self.path(name), file_format, schema)
        # Spark moves partition columns to the end on read, so restore the original order.
        return (
            df if df.columns == schema.names else df.select(*map(quoted, schema.names))
        )

    def path(self, name: str) -> str:
        """Return the path of a table or attachment."""
        return f"{self.folder}/{name}"

    def schema(self, name: str) -> StructType:
        """Return the schema that a table was written with."""
        return StructType.fromJson(self.tables[name]["schema"])

    def attachment(self, name: str) -> Any:
        """Read and parse a small JSON file published with the tables."""
        return json.loads(files.read_text(self.spark, self.path(name)))


def _numbers(spark: SparkSession, target: str) -> list[int]:
    names = files.list_names(spark, target)
    return sorted(
        (int(name[1:]) for name in names if name[0] == "v" and name[1:].isdigit())
    )


def _snapshot_path(target: str, version: int) -> str:
    return f"{target.rstrip('/')}/v{version:08d}"


def _iter_complete_snapshots(
    spark: SparkSession, target: str, versions: Iterable[int]
) -> Iterator[Snapshot]:
    for snapshot_dir in (_snapshot_path(target, version) for version in versions):
        if files.exists(spark, f"{snapshot_dir}/{MANIFEST}"):
            yield Snapshot(
                spark,
                snapshot_dir,
                **json.loads(files.read_text(spark, f"{snapshot_dir}/{MANIFEST}")),
            )


def history(spark: SparkSession, target: str) -> Iterator[Snapshot]:
    """Iterate over a target's complete snapshots, newest first."""
    return _iter_complete_snapshots(spark, target, reversed(_numbers(spark, target)))


def find_earliest_snapshot(spark: SparkSession, target: str) -> Snapshot | None:
    """Return a target's earliest complete snapshot, or None if there is none."""
    return next(_iter_complete_snapshots(spark, target, _numbers(spark, target)), None)


def latest(spark: SparkSession, target: str) -> Snapshot | None:
    """Return a target's latest complete snapshot, or None if there is none."""
    return next(history(spark, target), None)


def get_current_snapshot(spark: SparkSession, target: str) -> Snapshot:
    """Return a target's latest complete snapshot, raising ``FileNotFoundError`` if there is none."""
    snapshot = latest(spark, target)
    if snapshot is None:
        raise FileNotFoundError(f"Nothing has been published in {target}")
    return snapshot


class Draft:
    """An uncommitted snapshot. Its tables are readable as soon as they are written, but only by the writing job."""

    def __init__(self, spark: SparkSession, target: str):
        self._tables: dict[str, dict[str, Any]] = {}
        snapshot_dir = _snapshot_path(
            target, max(_numbers(spark, target), default=0) + 1
        )
        self._snapshot = Snapshot(spark, snapshot_dir, self._tables, {})

    def path(self, name: str) -> str:
        """Return the output path for a table or attachment."""
        return self._snapshot.path(name)

    def write(self, tables: Tables) -> Snapshot:
        """Write tables concurrently and return a snapshot of everything written so far."""
        run_concurrently(
            self._snapshot.spark, lambda name: self._write(name, tables[name]), tables
        )
        return self._snapshot

    def attach(self, name: str, content: Any) -> None:
        """Write a small JSON file alongside the tables."""
        files.write_text(
            self._snapshot.spark,
            self._snapshot.path(name),
            json.dumps(content, indent=2),
        )

    def publish(self, tables: Tables | None = None, **notes: Any) -> Snapshot:
        """Write any remaining tables and commit the snapshot, storing ``notes`` as metadata in its manifest."""
        self.write(tables or {})
        self.attach(MANIFEST, {"tables": self._tables, "notes": notes})
        return replace(self._snapshot, notes=notes)

    def _write(self, name: str, table: DataFrame | OutputSpec | StructType) -> None:
        if isinstance(table, StructType):
            self._tables[name] = {"format": None, "schema": table.jsonValue()}
            return
        spec = table if isinstance(table, OutputSpec) else OutputSpec(table)
        writer = (
            files.table_writer(spec.rows)
            .format(spec.file_format)
            .partitionBy(*spec.partition_by)
        )
        writer.save(self._snapshot.path(name))
        self._tables[name] = {
            "format": spec.file_format,
            "schema": spec.rows.schema.jsonValue(),
        }


def publish(spark: SparkSession, target: str, tables: Tables, **notes: Any) -> Snapshot:
    """Write the tables to a new snapshot and commit it."""
    return Draft(spark, target).publish(tables, **notes)
