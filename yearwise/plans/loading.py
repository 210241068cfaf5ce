"""Load data into the stores and export it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    format_string,
    from_json,
    inline,
    lit,
    struct,
)

from yearwise.operators.cleaning import all_not_null
from yearwise.plans.changes import get_metadata_tables
from yearwise.schema import ECONOMIC_RECORDS, REQUIRED_COLUMNS
from yearwise.session import create_small_file_session
from yearwise.sources.panel_csv import (
    LINE_ORDER,
    accepted_lines,
    line_counts,
    read_csv_files,
    rejected_lines,
)
from yearwise.sources.payloads import read_payloads, typed_records
from yearwise.sources.scratch import materialize
from yearwise.sources.snapshots import (
    Draft,
    OutputSpec,
    Snapshot,
    Tables,
    latest,
    publish,
)
from yearwise.sources.tables import partition_by_year
from yearwise.stores import document_reports, relational_reports
from yearwise.stores.documents import laid_out, nest_documents, sortable_hex
from yearwise.stores.panel import find_rows_missing_required, tidy
from yearwise.stores.relational import TABLES, RelationalStore, find_new_rows

REPORTS = "reports"


def _row_count(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()


def _merge_and_publish(
    store: RelationalStore,
    panel: DataFrame,
    order_by: list[str],
    target: str,
    extra_tables: Tables,
) -> Snapshot:
    """Merge new panel rows into the store and publish it with ``merge_counts`` and ``extra_tables``."""
    pending_snapshot = Draft(panel.sparkSession, target)
    merged = pending_snapshot.write(
        {**store.plus(find_new_rows(store, panel, order_by)).laid_out(), **extra_tables}
    )
    rows_added = {
        name: _row_count(merged[name]) - _row_count(getattr(store, name))
        for name in TABLES
    }
    count_structs = [
        struct(lit(name).alias("table_name"), count.alias("rows_added"))
        for name, count in rows_added.items()
    ]
    counts = panel.agg(F.count("*").alias("offered")).withColumn(
        "added", array(*count_structs)
    )
    counts = counts.select("offered", inline("added"))
    return pending_snapshot.publish(
        {
            "merge_counts": counts.selectExpr(
                "table_name", "rows_added", "offered - rows_added AS rows_ignored"
            )
        }
    )


def ingest_csv_files(spark: SparkSession, source: str, target: str) -> Snapshot:
    """Ingest a directory of CSV files into ``panel``, ``rejected`` and ``line_counts``."""
    parsed = materialize(read_csv_files(spark, source))
    tables = {"panel": accepted_lines(parsed), "rejected": rejected_lines(parsed)}
    return publish(spark, target, tables | {"line_counts": line_counts(parsed)})


def load_relational(spark: SparkSession, source: str, target: str) -> Snapshot:
    """Load CSV files into the relational store at ``target``, creating it if needed.

    Existing rows take precedence, followed by the first line per key, so the load is idempotent.
    Publishes the three tables with ``rejected``, ``line_counts`` and ``merge_counts``,
    then the five standard reports under ``<target>/reports``.
    """
    parsed = materialize(read_csv_files(spark, source))
    previous = latest(spark, target)
    store = (
        RelationalStore.published(previous)
        if previous
        else RelationalStore.empty(spark)
    )
    extra_tables = {
        "rejected": rejected_lines(parsed),
        "line_counts": line_counts(parsed),
        **get_metadata_tables(previous),
    }
    snapshot = _merge_and_publish(
        store, accepted_lines(parsed), list(LINE_ORDER), target, extra_tables
    )
    reports = relational_reports.standard_reports(RelationalStore.published(snapshot))
    publish(spark, f"{target}/{REPORTS}", reports)
    return snapshot


def merge_release(
    panel: DataFrame, target: str, initial: RelationalStore | None = None
) -> Snapshot:
    """Insert a release's new countries, records and rates into the store at ``target``.

    ``initial`` seeds the store if the target has no snapshot. Publishes the three
    tables with ``rejected`` and ``merge_counts``.
    """
    spark = panel.sparkSession
    previous = latest(spark, target)
    store = (
        RelationalStore.published(previous)
        if previous
        else initial or RelationalStore.empty(spark)
    )
    extra_tables = {
        "rejected": find_rows_missing_required(panel, REQUIRED_COLUMNS),
        **get_metadata_tables(previous),
    }
    return _merge_and_publish(
        store,
        tidy(panel).where(all_not_null(REQUIRED_COLUMNS)),
        ["row_id"],
        target,
        extra_tables,
    )


def load_documents(spark: SparkSession, source: str, target: str) -> Snapshot:
    """Overwrite the collection at ``target`` with one document per valid CSV line.

    Ids increase in file and line order. Publishes ``economic_records``, ``rejected`` and ``line_counts``,
    then the five standard reports, a document count and a preview under ``<target>/reports``.
    """
    parsed = materialize(read_csv_files(spark, source))
    document_id = concat(sortable_hex(col("file_id")), format_string("%08x", "line_no"))
    documents = laid_out(nest_documents(accepted_lines(parsed), document_id))
    tables = {"rejected": rejected_lines(parsed), "line_counts": line_counts(parsed)}
    snapshot = publish(spark, target, {"economic_records": documents, **tables})

    published_documents = snapshot["economic_records"]
    reports = document_reports.build_standard_reports(published_documents) | {
        "size": published_documents.agg(F.count("*").alias("documents")),
        "preview": OutputSpec(document_reports.preview(published_documents), "text"),
    }
    publish(spark, f"{target}/{REPORTS}", reports)
    return snapshot


def ingest_payloads(spark: SparkSession, source: str, target: str) -> Snapshot:
    """Ingest a directory of JSON responses into typed ``records`` and ``rejected`` payloads."""
    parsed = materialize(
        typed_records(read_payloads(create_small_file_session(spark), source)), spark
    )
    records = parsed.where("reason IS NULL").drop("reason")
    rejected = parsed.where("reason IS NOT NULL").select("payload_id", "reason")
    return publish(spark, target, {"records": records, "rejected": rejected})


def cluster_stores(
    rates: DataFrame, indicators: DataFrame, documents: DataFrame, target: str
) -> Snapshot:
    """Publish copies of the three large tables, clustered for reads by year and country."""
    tables = {
        "exchange_rates": partition_by_year(rates, "country_id"),
        "economic_indicators": partition_by_year(indicators, "country_id"),
        "economic_records": laid_out(documents),
    }
    return publish(rates.sparkSession, target, tables)


def export_documents(documents: DataFrame, target: str) -> Snapshot:
    """Publish the collection as JSON Lines files in ``documents``, including null fields."""
    output_spec = OutputSpec(document_reports.to_json_lines(documents), "text")
    return publish(documents.sparkSession, target, {"documents": output_spec})


def read_export(snapshot: Snapshot) -> DataFrame:
    """Parse exported documents with the declared schema, keeping the raw JSON as ``json_text``."""
    parsed = snapshot["documents"].withColumn(
        "document", from_json("value", ECONOMIC_RECORDS)
    )
    return parsed.selectExpr("document.*", "value AS json_text")
