"""Queries that expose the stores' read models and serve logged read requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from yearwise.plans.serving import serve_reads
from yearwise.queries.common import written
from yearwise.sources.scratch import scratch_folder
from yearwise.sources.tables import read_table
from yearwise.stores.reads import (
    ReadModel,
    build_document_read_model,
    reconcile,
    build_relational_read_model,
)
from yearwise.stores.relational import RelationalStore


def _load_relational_read_model(spark: SparkSession, data_dir: str) -> ReadModel:
    return build_relational_read_model(RelationalStore.read(spark, data_dir))


def _load_document_read_model(spark: SparkSession, data_dir: str) -> ReadModel:
    return build_document_read_model(read_table(spark, data_dir, "economic_records"))


def _load_requests(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    return read_table(spark, data_dir, "read_requests").where(
        col("endpoint") == endpoint
    )


def flat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all relational records in the 13-field response schema."""
    return written("flat_records", _load_relational_read_model(spark, data_dir).records)


def flatten_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all documents to the 13-field response schema."""
    return written("flat_records", _load_document_read_model(spark, data_dir).records)


def records_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records for each history request to the relational store."""
    return _load_relational_read_model(spark, data_dir).answers(
        _load_requests(spark, data_dir, "all")
    )


def records_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record for each latest-record request to the relational store."""
    return _load_relational_read_model(spark, data_dir).latest(
        _load_requests(spark, data_dir, "latest")
    )


def records_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records for each date-range request to the relational store."""
    return _load_relational_read_model(spark, data_dir).answers(
        _load_requests(spark, data_dir, "range")
    )


def doc_records_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened documents for each history request to the document store."""
    return _load_document_read_model(spark, data_dir).answers(
        _load_requests(spark, data_dir, "all")
    )


def doc_records_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened document for each latest-record request to the document store."""
    return _load_document_read_model(spark, data_dir).latest(
        _load_requests(spark, data_dir, "latest")
    )


def doc_records_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened documents for each date-range request to the document store."""
    return _load_document_read_model(spark, data_dir).answers(
        _load_requests(spark, data_dir, "range")
    )


def serve_read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response status, record count and year range for each read request."""
    requests = read_table(spark, data_dir, "read_requests")
    store = RelationalStore.read(spark, data_dir)
    documents = read_table(spark, data_dir, "economic_records")
    return serve_reads(requests, store, documents, scratch_folder(spark, "answers"))[
        "statuses"
    ]


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the relational and document stores by country and year."""
    return reconcile(
        _load_relational_read_model(spark, data_dir),
        _load_document_read_model(spark, data_dir),
    )
