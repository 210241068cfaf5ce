"""Queries that run each streaming job to completion on a replay of its input."""

import math

from pyspark.sql import DataFrame, SparkSession

from yearwise.queries.common import (
    documents_with_origin,
    existing_id_or_null,
    stage_csv_files,
    load_default_bundle,
    rates_with_merge_status,
    records_with_stored_id,
)
from yearwise.schema import FACT_KEY, MEASURES
from yearwise.sources.scratch import scratch_folder
from yearwise.sources.tables import read_table
from yearwise.stores.relational import RelationalStore
from yearwise.streaming import stores, views
from yearwise.streaming.live_tables import LiveTables
from yearwise.streaming.replay import DEFAULT_BATCH_COUNT, replay_as_stream


def _replay_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return replay_as_stream(
        read_table(spark, data_dir, name), scratch_folder(spark, name)
    )


def _create_scratch_tables(spark: SparkSession) -> LiveTables:
    return LiveTables(spark, scratch_folder(spark, "stream"))


def stream_panel_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ingested CSV row for each country and year."""
    source_dir = stage_csv_files(spark, data_dir)
    live_tables = _create_scratch_tables(spark)
    files_per_batch = math.ceil(
        read_table(spark, data_dir, "panel_files").count() / DEFAULT_BATCH_COUNT
    )
    views.start_csv_ingest_stream(
        spark, source_dir, live_tables.folder, max(files_per_batch, 1)
    ).awaitTermination()
    return live_tables.read("panel").selectExpr(
        *FACT_KEY, "file_id", "country_name", "currency", *MEASURES
    )


def stream_latest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count and latest flattened record for each country."""
    documents = _replay_table(spark, data_dir, "economic_records")
    live_tables = _create_scratch_tables(spark)
    views.start_latest_documents_stream(
        documents, live_tables.folder
    ).awaitTermination()
    return live_tables.read("latest")


def stream_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's forward-filled GDP with its lag and five-row moving average."""
    panel = _replay_table(spark, data_dir, "wide_panel")
    live_tables = _create_scratch_tables(spark)
    views.start_trend_stream(panel, live_tables.folder).awaitTermination()
    return live_tables.read("trend").drop("observed")


def stream_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's forecast from its most recently fetched payload that can be scored."""
    payloads = _replay_table(spark, data_dir, "api_payloads")
    live_tables = _create_scratch_tables(spark)
    views.start_forecast_stream(
        payloads, load_default_bundle(spark, data_dir), live_tables.folder
    ).awaitTermination()
    return live_tables.read("forecasts")


def stream_rate_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange rates table after upserting the rates from create operations."""
    changes = _replay_table(spark, data_dir, "record_changes")
    live_tables = _create_scratch_tables(spark)
    countries, rates = (
        read_table(spark, data_dir, name) for name in ("countries", "exchange_rates")
    )
    stores.start_rate_upsert_stream(
        changes, countries, rates, live_tables.folder
    ).awaitTermination()
    return rates_with_merge_status(live_tables.read("exchange_rates"), rates)


def stream_record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relational store's records after applying all changes, with newly assigned ids set to null."""
    changes = _replay_table(spark, data_dir, "record_changes")
    live_tables = _create_scratch_tables(spark)
    initial_store = RelationalStore.read(spark, data_dir)
    stores.start_record_change_stream(
        changes, initial_store, live_tables.folder
    ).awaitTermination()
    final_version = live_tables.version()
    max_ids = final_version.notes["counters"]
    country_id = existing_id_or_null(
        "country_id", initial_store.countries, "country_id", max_ids["countries"]
    )
    records = records_with_stored_id(
        RelationalStore.of(final_version.read),
        initial_store,
        max_ids["economic_indicators"],
    )
    return records.select(
        country_id.alias("stored_country_id"),
        "country_name",
        "year",
        "stored_id",
        "currency",
        *MEASURES
    )


def stream_document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened document store after applying all changes."""
    changes = _replay_table(spark, data_dir, "document_changes")
    live_tables = _create_scratch_tables(spark)
    initial_documents = read_table(spark, data_dir, "economic_records")
    stores.start_document_change_stream(
        changes, initial_documents, live_tables.folder
    ).awaitTermination()
    return documents_with_origin(
        live_tables.read("economic_records"), live_tables.read("created")
    ).drop("id")
