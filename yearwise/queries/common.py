"""Shared query helpers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from yearwise.models.bundles import ModelBundle, named_bundle
from yearwise.plans.changes import BothStores
from yearwise.schema import FACT_KEY, IDENTITY_HEADERS, MEASURES, RATES
from yearwise.sources.landing import write_landing_files
from yearwise.sources.scratch import scratch_folder
from yearwise.sources.snapshots import OutputSpec, publish
from yearwise.sources.tables import read_table
from yearwise.stores.documents import measure_paths
from yearwise.stores.relational import RelationalStore

DEFAULT_BUNDLE_NAME = "gdp_scaled"


def written(name: str, df: DataFrame, file_format: str = "parquet") -> DataFrame:
    """Publish one table to a new scratch directory and read it back."""
    spark = df.sparkSession
    return publish(
        spark, scratch_folder(spark, name), {name: OutputSpec(df, file_format)}
    )[name]


def stage_csv_files(spark: SparkSession, data_dir: str) -> str:
    """Write one CSV file per row of ``panel_files`` to a new scratch directory and return its path."""
    csv_files = read_table(spark, data_dir, "panel_files")
    return write_landing_files(
        csv_files, "file_id", "csv_text", scratch_folder(spark, "deliveries"), "csv"
    )


def stage_json_payloads(spark: SparkSession, data_dir: str) -> str:
    """Write one JSON file per row of ``api_payloads`` to a new scratch directory and return its path."""
    payloads = read_table(spark, data_dir, "api_payloads")
    return write_landing_files(
        payloads, "payload_id", "body", scratch_folder(spark, "payloads"), "json"
    )


def create_scratch_stores(spark: SparkSession, data_dir: str) -> BothStores:
    """Create scratch targets for both stores, seeded from the standard tables."""
    paths = scratch_folder(spark, "relational"), scratch_folder(spark, "documents")
    documents = read_table(spark, data_dir, "economic_records")
    return BothStores(spark, *paths, RelationalStore.read(spark, data_dir), documents)


def load_default_bundle(spark: SparkSession, data_dir: str) -> ModelBundle:
    """Load the saved GDP model used for scoring by default."""
    return named_bundle(
        read_table(spark, data_dir, "model_bundles"), DEFAULT_BUNDLE_NAME
    )


def existing_id_or_null(
    column: str,
    initial: DataFrame,
    id_column: str = "id",
    highest_id: int | None = None,
) -> Column:
    """Return the id if it was in the initial table, otherwise null.

    Relies on new ids exceeding all initial ids. The table is scanned only if ``highest_id`` is omitted.
    """
    max_id = (
        initial.agg(F.max(id_column)).scalar() if highest_id is None else highest_id
    )
    return when(col(column) <= max_id, col(column))


def denormalize_records(store: RelationalStore, *id_columns: Column | str) -> DataFrame:
    """Join each record to its country and rates, placing ``id_columns`` after the key."""
    records = store.with_country(store.records_with_rates())
    return records.select(*FACT_KEY, *id_columns, "country_name", "currency", *MEASURES)


def records_with_stored_id(
    store: RelationalStore, initial: RelationalStore, highest_id: int | None = None
) -> DataFrame:
    """Return denormalized records with ``stored_id``, which is null for newly inserted records."""
    stored_id = existing_id_or_null(
        "record_id", initial.economic_indicators, highest_id=highest_id
    )
    return denormalize_records(store, stored_id.alias("stored_id"))


def documents_with_origin(documents: DataFrame, created: DataFrame) -> DataFrame:
    """Flatten documents and add ``origin``: the create's seq for new documents, otherwise the stored id."""
    return documents.join(created, "_id", "left").selectExpr(
        "coalesce(string(seq), _id) AS origin",
        "_id AS id",
        *IDENTITY_HEADERS,
        *measure_paths()
    )


def rates_with_merge_status(merged: DataFrame, initial: DataFrame) -> DataFrame:
    """Return merged rates with their ``stored_id`` and ``action`` (kept, overwritten or inserted)."""
    action = (
        when(isnull("seq"), "kept")
        .when(isnull("stored_id"), "inserted")
        .otherwise("overwritten")
    )
    with_stored_id = merged.withColumn("stored_id", existing_id_or_null("id", initial))
    return with_stored_id.select(*FACT_KEY, "stored_id", *RATES, action.alias("action"))
