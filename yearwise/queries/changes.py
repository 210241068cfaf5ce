"""Queries that validate writes and apply them to the stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from yearwise.plans import changes
from yearwise.queries.common import (
    documents_with_origin,
    create_scratch_stores,
    rates_with_merge_status,
    records_with_stored_id,
    written,
)
from yearwise.schema import FACT_KEY, MEASURES, PATCHABLE_MEASURES
from yearwise.sources.scratch import scratch_folder
from yearwise.sources.snapshots import Snapshot
from yearwise.sources.tables import read_table
from yearwise.stores import document_changes, record_changes
from yearwise.stores.change_log import ChangeLog
from yearwise.stores.documents import measure_paths
from yearwise.stores.relational import RelationalStore


def _read_change_log(
    spark: SparkSession, data_dir: str, name: str, op: str | None
) -> DataFrame:
    log = read_table(spark, data_dir, name)
    return log.where(col("op") == op) if op else log


def _apply_record_log(
    spark: SparkSession, data_dir: str, op: str | None = None
) -> Snapshot:
    log = _read_change_log(spark, data_dir, "record_changes", op)
    initial = RelationalStore.read(spark, data_dir)
    return changes.apply_record_log(log, scratch_folder(spark, "relational"), initial)


def _apply_document_log(
    spark: SparkSession, data_dir: str, op: str | None = None
) -> Snapshot:
    log = _read_change_log(spark, data_dir, "document_changes", op)
    initial = read_table(spark, data_dir, "economic_records")
    return changes.apply_document_log(log, scratch_folder(spark, "documents"), initial)


def validate_write_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each raw write request, with its parsed fields if accepted."""
    requests = read_table(spark, data_dir, "write_requests")
    return changes.validate_requests(requests, scratch_folder(spark, "requests"))[
        "verdicts"
    ]


def write_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw write requests and dry-run them against both stores."""
    requests = read_table(spark, data_dir, "write_requests")
    documents = read_table(spark, data_dir, "economic_records")
    return changes.dry_run_requests(
        requests, RelationalStore.read(spark, data_dir), documents
    )


def commit_change_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit both change logs and return the id assigned to each successful create."""
    logs = [
        read_table(spark, data_dir, name)
        for name in ("record_changes", "document_changes")
    ]
    return changes.commit_logs(
        create_scratch_stores(spark, data_dir), *logs, scratch_folder(spark, "receipts")
    )["receipts"]


def apply_record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full change log and return the relational store's records."""
    store = RelationalStore.published(_apply_record_log(spark, data_dir))
    return records_with_stored_id(store, RelationalStore.read(spark, data_dir))


def record_change_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each relational store change when the log is applied in order."""
    log = ChangeLog.of_records(read_table(spark, data_dir, "record_changes"))
    return written(
        "outcomes", record_changes.outcomes(RelationalStore.read(spark, data_dir), log)
    )


def lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the country and year for each record id referenced in the change log."""
    log = read_table(spark, data_dir, "record_changes")
    return record_changes.named_records(log, RelationalStore.read(spark, data_dir))


def get_or_create_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country referenced by each create, inserting it if the name is new."""
    log, countries = (
        read_table(spark, data_dir, name) for name in ("record_changes", "countries")
    )
    return changes.register_countries(
        log, countries, scratch_folder(spark, "countries")
    )["resolved"]


def insert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the creates and return the inserted records with their resulting rates."""
    snapshot = _apply_record_log(spark, data_dir, "create")
    inserted = RelationalStore.published(snapshot).facts_among(snapshot["created"])
    records = inserted.records_with_rates().join(snapshot["created"], list(FACT_KEY))
    return records.selectExpr("seq", "record_id", *FACT_KEY, *MEASURES)


def upsert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rates supplied by creates and return the merged rates table."""
    log, countries, rates = (
        read_table(spark, data_dir, name)
        for name in ("record_changes", "countries", "exchange_rates")
    )
    merged = changes.merge_rates(log, countries, rates, scratch_folder(spark, "rates"))
    return rates_with_merge_status(merged["exchange_rates"], rates)


def patch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the updates and return each record's patchable values with a ``modified`` flag."""
    snapshot = _apply_record_log(spark, data_dir, "update")
    edited = snapshot["edited"].withColumnRenamed("target", "record_id")
    records = (
        RelationalStore.published(snapshot)
        .records_with_rates()
        .join(edited, "record_id", "left")
    )
    return records.selectExpr(
        "record_id", *FACT_KEY, *PATCHABLE_MEASURES, "modified IS TRUE AS modified"
    )


def delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the deletes and return the keys and ids remaining in the two fact tables."""
    store = RelationalStore.published(_apply_record_log(spark, data_dir, "delete"))
    return store.records_with_rates("full").select(*FACT_KEY, "record_id", "rates_id")


def apply_document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full change log and return the flattened documents."""
    snapshot = _apply_document_log(spark, data_dir)
    return documents_with_origin(
        snapshot["economic_records"], snapshot["created"]
    ).drop("id")


def document_change_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each document store change when the log is applied in order."""
    log = ChangeLog.of_documents(read_table(spark, data_dir, "document_changes"))
    documents = read_table(spark, data_dir, "economic_records")
    return written("outcomes", document_changes.outcomes(documents, log))


def append_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the creates and return all documents, flattened."""
    snapshot = _apply_document_log(spark, data_dir, "create")
    return documents_with_origin(snapshot["economic_records"], snapshot["created"])


def patch_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the updates and return each document's patchable values with matched and modified flags."""
    snapshot = _apply_document_log(spark, data_dir, "update")
    edited = snapshot["edited"].withColumnRenamed("target", "_id")
    return (
        snapshot["economic_records"]
        .join(edited, "_id", "left")
        .selectExpr(
            "_id AS id",
            *measure_paths(PATCHABLE_MEASURES),
            "modified IS NOT NULL AS matched",
            "modified IS TRUE AS modified",
        )
    )


def delete_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the deletes and return the remaining documents."""
    documents = _apply_document_log(spark, data_dir, "delete")["economic_records"]
    return documents.selectExpr("_id AS id", "country_name", "year")
