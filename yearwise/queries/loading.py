"""Queries that load, export and validate the stores."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from yearwise.plans import loading, maintenance
from yearwise.queries.common import (
    create_scratch_stores,
    stage_csv_files,
    stage_json_payloads,
    records_with_stored_id,
    denormalize_records,
    written,
)
from yearwise.schema import IDENTITY_HEADERS
from yearwise.sources.panel_csv import count_lines_per_file
from yearwise.sources.scratch import scratch_folder
from yearwise.sources.tables import read_table
from yearwise.stores import constraints
from yearwise.stores.documents import measure_paths
from yearwise.stores.relational import RelationalStore


def ingest_panel_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid CSV lines into typed rows with their source file and line number."""
    source = stage_csv_files(spark, data_dir)
    return loading.ingest_csv_files(spark, source, scratch_folder(spark, "panel"))[
        "panel"
    ]


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each CSV file's valid lines, and its rejected lines by reason."""
    return count_lines_per_file(spark, stage_csv_files(spark, data_dir))


def load_relational_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into a new relational store and return its denormalized records."""
    source = stage_csv_files(spark, data_dir)
    loaded = loading.load_relational(spark, source, scratch_folder(spark, "relational"))
    return denormalize_records(
        RelationalStore.published(loaded), "record_id", "rates_id"
    )


def reload_relational_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relational store's records after an insert-only merge of the current release."""
    initial_store = RelationalStore.read(spark, data_dir)
    panel = read_table(spark, data_dir, "wide_panel")
    merged = loading.merge_release(
        panel, scratch_folder(spark, "relational"), initial_store
    )
    return records_with_stored_id(RelationalStore.published(merged), initial_store)


def load_document_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into a document collection and return the flattened documents."""
    source = stage_csv_files(spark, data_dir)
    loaded = loading.load_documents(spark, source, scratch_folder(spark, "documents"))
    return loaded["economic_records"].selectExpr(
        "_id AS id", *IDENTITY_HEADERS, *measure_paths()
    )


def json_payload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved JSON responses into typed records."""
    source = stage_json_payloads(spark, data_dir)
    return loading.ingest_payloads(spark, source, scratch_folder(spark, "records"))[
        "records"
    ]


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the documents to JSON and read them back with their raw JSON text."""
    documents = read_table(spark, data_dir, "economic_records")
    export = loading.export_documents(documents, scratch_folder(spark, "export"))
    return loading.read_export(export).selectExpr(
        "_id AS id",
        "country_name",
        "year",
        *measure_paths(["population", "gdp"]),
        "json_text"
    )


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write table copies clustered by year and country, then count their rows and countries per year."""
    country_columns = {
        "exchange_rates": "country_id",
        "economic_indicators": "country_id",
        "economic_records": "country_name",
    }
    tables = [read_table(spark, data_dir, name) for name in country_columns]
    clustered_tables = loading.cluster_stores(
        *tables, scratch_folder(spark, "clustered")
    )
    counts = [
        clustered_tables[name]
        .groupBy(lit(name).alias("table_name"), "year")
        .agg(
            count("*").alias("row_count"),
            count_distinct(country_column).alias("country_count"),
        )
        for name, country_column in country_columns.items()
    ]
    return functools.reduce(DataFrame.union, counts)


def sync_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy missing country-years between the stores and return them as written to the target store."""
    return maintenance.sync_stores(create_scratch_stores(spark, data_dir))


def release_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values the release adds, withdraws or revises per year and measure, with revision sizes."""
    panel = read_table(spark, data_dir, "wide_panel")
    store = RelationalStore.read(spark, data_dir)
    return maintenance.audit_release(panel, store, scratch_folder(spark, "audit"))[
        "summary"
    ]


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release rows that violate relational constraints, with the violation type."""
    panel = read_table(spark, data_dir, "wide_panel")
    return written("violations", constraints.find_constraint_violations(panel))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country ids referenced by the release or a store but missing from the countries table."""
    table_names = (
        "wide_panel",
        "exchange_rates",
        "economic_indicators",
        "economic_records",
    )
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return constraints.find_foreign_key_violations(
        tables, read_table(spark, data_dir, "countries")
    )
