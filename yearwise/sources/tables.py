"""Read typed tables, partition them for storage and register them in the catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from yearwise import schema
from yearwise.functions.text import quoted
from yearwise.sources.snapshots import OutputSpec, Snapshot

DECLARED_SCHEMAS = {
    "wide_panel": schema.WIDE_PANEL,
    "countries": schema.COUNTRIES,
    "exchange_rates": schema.EXCHANGE_RATES,
    "economic_indicators": schema.ECONOMIC_INDICATORS,
    "economic_records": schema.ECONOMIC_RECORDS,
    "record_changes": schema.RECORD_CHANGES,
    "document_changes": schema.DOCUMENT_CHANGES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, using its declared schema if it has one."""
    reader = (
        spark.read.schema(DECLARED_SCHEMAS[name])
        if name in DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def partition_by_year(df: DataFrame, *cluster_columns: str) -> OutputSpec:
    """Return an output spec partitioned by year and range-clustered by ``cluster_columns``.

    Each file covers a narrow value range, so Parquet statistics allow data skipping for filters on
    the leading columns. End ``cluster_columns`` with a unique column to spread a skewed key across files.
    """
    sort_columns = ["year", *cluster_columns]
    return OutputSpec(
        df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns),
        partition_by=["year"],
    )


def register_tables(
    snapshot: Snapshot, database: str, table_names: Sequence[str]
) -> None:
    """Register a snapshot's Parquet tables as SQL views named ``database.name``. This is idempotent."""
    spark = snapshot.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    for name in table_names:
        view = f"{quoted(database)}.{quoted(name)}"
        location = quoted(snapshot.path(name))
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.{location}")
