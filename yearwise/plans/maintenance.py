"""Synchronize the stores and audit them against a new release."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, count_if, expr, lit

from yearwise.operators.cleaning import all_not_null
from yearwise.operators.ranking import first_per_key
from yearwise.operators.series import Series
from yearwise.operators.summaries import describe_series
from yearwise.plans.changes import (
    BothStores,
    get_metadata_tables,
    open_documents,
    open_relational,
)
from yearwise.schema import (
    FACT_KEY,
    IDENTITY_HEADERS,
    INDICATORS,
    MEASURES,
    RATES,
    REQUIRED_COLUMNS,
)
from yearwise.session import run_concurrently
from yearwise.sources.scratch import materialize, materialize_all
from yearwise.sources.snapshots import Draft, Snapshot, publish
from yearwise.stores import sync
from yearwise.stores.document_changes import find_unused_id_prefix
from yearwise.stores.documents import (
    laid_out,
    measure_paths,
    nest_documents,
    sortable_hex,
)
from yearwise.stores.panel import tidy
from yearwise.stores.relational import RelationalStore

CHANGE_TYPES = ("added", "withdrawn", "revised")


def sync_stores(stores: BothStores) -> DataFrame:
    """Backfill each store with country-years found only in the other, leaving existing rows unchanged.

    Each store gets a new snapshot listing its new rows in ``copied``; the document snapshot also
    lists ``skipped`` documents. A row exists in both stores once its copy is published, so rerunning
    after an interruption copies only the remaining rows. Returns all copied rows as stored.
    """
    spark = stores.spark
    previous_relational, store = open_relational(
        spark, stores.relational, stores.initial_records
    )
    previous_documents, documents = open_documents(
        spark, stores.documents, stores.initial_documents
    )
    unmatched_records, unmatched_documents = materialize_all(
        *sync.find_unmatched_rows(store, documents)
    )

    def backfill_relational() -> DataFrame:
        new_rows, copied = sync.documents_to_records(store, unmatched_documents)
        tables = (
            store.plus(new_rows).laid_out()
            | get_metadata_tables(previous_relational)
            | {"copied": copied}
        )
        snapshot = publish(spark, stores.relational, tables)
        filtered_store = RelationalStore.published(snapshot).facts_among(
            snapshot["copied"]
        )
        inserted = filtered_store.with_country(
            filtered_store.records_with_rates()
        ).join(snapshot["copied"], list(FACT_KEY))
        return inserted.selectExpr(
            "'relational' AS target", "_id AS source_id", *IDENTITY_HEADERS, *MEASURES
        )

    def backfill_documents() -> DataFrame:
        new_id = concat(lit(find_unused_id_prefix(documents)), sortable_hex(col("id")))
        tables = get_metadata_tables(previous_documents) | {
            "economic_records": laid_out(
                documents.unionByName(nest_documents(unmatched_records, new_id))
            ),
            "copied": unmatched_records.select("id", new_id.alias("_id")),
            "skipped": documents.withColumn("reason", sync.skip_reason()).where(
                "reason IS NOT NULL"
            ),
        }
        snapshot = publish(spark, stores.documents, tables)
        inserted = snapshot["economic_records"].join(snapshot["copied"], "_id")
        return inserted.selectExpr(
            "'document' AS target",
            "string(id) AS source_id",
            *IDENTITY_HEADERS,
            *measure_paths(),
        )

    return DataFrame.union(
        *run_concurrently(
            spark,
            lambda backfill: backfill(),
            [backfill_relational, backfill_documents],
        )
    )


def _compare_measures(
    release: DataFrame, stored: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return one row per matching key and measure, with both values and the ``change`` type, if any."""

    def build_comparison_sql(measure: str) -> str:
        old = f"stored.{measure}"
        new = f"release.{measure}"
        change = f"""CASE WHEN {old} <=> {new} THEN NULL WHEN {old} IS NULL THEN 'added'
                          WHEN {new} IS NULL THEN 'withdrawn' ELSE 'revised' END"""
        return f"'{measure}', double({old}), double({new}), {change}"

    unpivot_expr = f"stack({len(measures)}, {', '.join(map(build_comparison_sql, measures))}) AS (measure, stored, released, change)"
    return (
        release.alias("release")
        .join(stored.alias("stored"), list(FACT_KEY))
        .selectExpr(*FACT_KEY, unpivot_expr)
    )


def audit_release(panel: DataFrame, store: RelationalStore, target: str) -> Snapshot:
    """Report a release's revisions to stored values, which a merge would silently ignore.

    Deduplicates the release by keeping the first row per key. Publishes every added, withdrawn or
    revised value as ``revisions``, with a ``summary`` by year and measure. ``size`` is the absolute
    change relative to the stored value, or null if that value is 0.
    """
    valid_rows = (
        tidy(panel)
        .where(all_not_null(REQUIRED_COLUMNS))
        .select(*FACT_KEY, "row_id", *MEASURES)
    )
    release = materialize(first_per_key(valid_rows, FACT_KEY, ["row_id"]))
    compared = _compare_measures(release, store.exchange_rates, RATES).union(
        _compare_measures(release, store.economic_indicators, INDICATORS)
    )
    relative_change = expr("try_divide(abs(released - stored), abs(stored))")
    count_exprs = [
        count_if(col("change") == change_type).alias(change_type)
        for change_type in CHANGE_TYPES
    ]
    pending_snapshot = Draft(panel.sparkSession, target)
    revisions = pending_snapshot.write(
        {
            "revisions": compared.where("change IS NOT NULL").withColumn(
                "size", relative_change
            )
        }
    )["revisions"]

    group_keys = ["year", "measure"]
    sizes = revisions.where("size IS NOT NULL").selectExpr(
        *group_keys, "country_id", "size AS value"
    )
    size_stats = describe_series(Series.of(sizes, group_keys, ["value", "country_id"]))
    summary = (
        compared.groupBy(*group_keys)
        .agg(count("*").alias("compared"), *count_exprs)
        .join(
            size_stats.selectExpr(
                *group_keys, "median AS median_size", "max_value AS max_size"
            ),
            group_keys,
            "left",
        )
    )
    return pending_snapshot.publish({"summary": summary})
