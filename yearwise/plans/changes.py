"""Validate write requests and apply change logs to the stores.

Each store snapshot includes a ledger of processed seq values and the id assigned to each successful
create. The data and ledger are published atomically, so an interrupted run never leaves a change
partially applied, and a rerun skips changes processed by the last completed run.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from yearwise.operators.joins import upsert_rows
from yearwise.operators.ranking import with_surrogate_ids
from yearwise.schema import FACT_KEY
from yearwise.session import run_concurrently
from yearwise.sources import write_requests
from yearwise.sources.scratch import materialize, materialize_all
from yearwise.sources.snapshots import (
    Draft,
    Snapshot,
    get_current_snapshot,
    latest,
    publish,
)
from yearwise.stores import document_changes, record_changes
from yearwise.stores.change_log import ChangeLog, has_changed_value, compact_edits
from yearwise.stores.documents import laid_out
from yearwise.stores.relational import FACT_TABLES, HIGHEST_IDS, RelationalStore

LEDGER_TABLE = "seen_changes"


@dataclass(frozen=True)
class BothStores:
    """Target paths for both stores, with the initial data to use when no snapshot exists yet."""

    spark: SparkSession
    relational: str
    documents: str
    initial_records: RelationalStore | None = None
    initial_documents: DataFrame | None = None


def open_relational(
    spark: SparkSession, target: str, initial: RelationalStore | None
) -> tuple[Snapshot | None, RelationalStore]:
    """Return the latest snapshot at ``target`` and its store, falling back to ``initial``."""
    previous = (
        get_current_snapshot(spark, target)
        if initial is None
        else latest(spark, target)
    )
    return previous, RelationalStore.published(previous) if previous else initial


def open_documents(
    spark: SparkSession, target: str, initial: DataFrame | None
) -> tuple[Snapshot | None, DataFrame]:
    """Return the latest snapshot at ``target`` and its collection, falling back to ``initial``."""
    previous = (
        get_current_snapshot(spark, target)
        if initial is None
        else latest(spark, target)
    )
    return previous, previous["economic_records"] if previous else initial


def get_metadata_tables(previous: Snapshot | None) -> dict[str, DataFrame]:
    """Return the ledger and highest-id tables, if present, to carry forward to the next snapshot."""
    return {
        name: previous[name]
        for name in (LEDGER_TABLE, HIGHEST_IDS)
        if previous and name in previous
    }


def _pending_changes(changes: DataFrame, previous: Snapshot | None) -> DataFrame:
    """Return the changes not yet recorded in the store's ledger."""
    ledger = get_metadata_tables(previous).get(LEDGER_TABLE)
    return (
        changes
        if ledger is None
        else materialize(changes.distinct().join(ledger, "seq", "left_anti"))
    )


def _update_ledger(
    pending: DataFrame, created: DataFrame, previous: Snapshot | None
) -> DataFrame:
    entries = pending.select("seq").distinct().join(created, "seq", "left")
    ledger = get_metadata_tables(previous).get(LEDGER_TABLE)
    return (
        entries
        if ledger is None
        else entries.unionByName(ledger, allowMissingColumns=True)
    )


def _build_quarantine(changes: DataFrame, failures: DataFrame) -> DataFrame:
    return changes.distinct().join(failures.drop("op"), "seq")


def _build_edit_report(edits_with_current_values: DataFrame) -> DataFrame:
    is_deleted = isnotnull("deleted_at")
    is_modified = ~is_deleted & has_changed_value()
    return edits_with_current_values.select(
        "target", is_deleted.alias("deleted"), is_modified.alias("modified")
    )


def validate_requests(requests: DataFrame, target: str) -> Snapshot:
    """Split raw write requests into ``record_changes``, ``document_changes`` and ``rejected``.

    ``verdicts`` contains the validation result for every request.
    """
    validated = materialize(write_requests.judge_requests(requests))
    tables = {
        "verdicts": write_requests.verdicts(validated),
        "record_changes": write_requests.accepted_changes(validated, "relational"),
        "document_changes": write_requests.accepted_changes(validated, "document"),
        "rejected": write_requests.rejected_requests(validated),
    }
    return publish(requests.sparkSession, target, tables)


def dry_run_requests(
    requests: DataFrame, store: RelationalStore, documents: DataFrame
) -> DataFrame:
    """Simulate raw write requests in id order and return their outcomes without modifying the stores.

    ``outcome`` is the validation result for invalid requests, and the store's result otherwise.
    """
    validated = materialize(write_requests.judge_requests(requests))
    record_log = ChangeLog.of_records(
        write_requests.accepted_changes(validated, "relational")
    )
    document_log = ChangeLog.of_documents(
        write_requests.accepted_changes(validated, "document")
    )
    outcomes = (
        record_changes.outcomes(store, record_log)
        .union(document_changes.outcomes(documents, document_log))
        .selectExpr("seq AS request_id", "outcome")
    )
    return validated.join(outcomes, "request_id", "left").selectExpr(
        "request_id", "store", "op", "coalesce(outcome, verdict) AS outcome"
    )


def apply_record_log(
    changes: DataFrame, target: str, initial: RelationalStore | None = None
) -> Snapshot:
    """Apply a change log to the relational store at ``target``.

    ``initial`` seeds the store if the target has no snapshot. Besides the three updated tables,
    publishes ``created`` (the key and ``id`` of each successful create), ``edited`` (whether each
    matched record was deleted or modified) and ``rejected`` (the failed changes).
    """
    spark = changes.sparkSession
    previous, store = open_relational(spark, target, initial)
    changes = _pending_changes(changes, previous)
    log = ChangeLog.of_records(changes)

    creates = log.creates()
    edits, country_lookup = materialize_all(
        record_changes.resolve_edit_keys(compact_edits(log.edits()), store),
        record_changes.build_country_lookup(creates, store.countries),
    )
    country_lookup = record_changes.assign_new_country_ids(
        country_lookup, store.countries
    )
    create_outcomes = materialize(
        record_changes.judge_creates(creates, country_lookup, store, edits)
    )
    created = create_outcomes.where("outcome = 'created'")

    highest_ids = [store.highest_id(name).alias(name) for name in FACT_TABLES]
    numbered_creates = with_surrogate_ids(created, "ticket", lit(0), ["seq"])
    failed_creates = create_outcomes.where("outcome != 'created'").select(
        "seq", "op", "outcome", "reason"
    )
    tables = record_changes.apply_to_facts(
        store, edits, numbered_creates, store.highest_id
    ).laid_out() | {
        "countries": store.countries.unionByName(
            record_changes.get_new_countries(country_lookup)
        ),
        "edited": _build_edit_report(
            edits.join(record_changes.held_values(store, edits), "target")
        ),
        "rejected": _build_quarantine(
            changes, failed_creates.union(log.invalid()).union(log.not_found(edits))
        ),
        HIGHEST_IDS: spark.range(1, numPartitions=1).select(*highest_ids),
    }
    pending_snapshot = Draft(spark, target)
    records = pending_snapshot.write(tables)["economic_indicators"]
    created_ids = (
        created.select("seq", *FACT_KEY)
        .join(records, list(FACT_KEY))
        .select("seq", "id", *FACT_KEY)
    )
    return pending_snapshot.publish(
        {
            LEDGER_TABLE: _update_ledger(
                changes,
                pending_snapshot.write({"created": created_ids})["created"],
                previous,
            )
        }
    )


def apply_document_log(
    changes: DataFrame, target: str, initial: DataFrame | None = None
) -> Snapshot:
    """Apply a change log to the document store at ``target``.

    ``initial`` seeds the collection if the target has no snapshot. Besides the updated
    ``economic_records``, publishes ``created`` (the id of each new document), ``edited`` (whether each
    matched document was deleted or modified) and ``rejected`` (the failed changes).
    """
    spark = changes.sparkSession
    previous, documents = open_documents(spark, target, initial)
    changes = _pending_changes(changes, previous)
    log = ChangeLog.of_documents(changes)

    matched_edits = materialize(
        compact_edits(log.edits()).join(
            document_changes.get_patchable_values(documents), "target"
        )
    )
    prefix = document_changes.find_unused_id_prefix(documents)
    new_documents = document_changes.build_new_documents(log, prefix)
    tables = {
        "economic_records": laid_out(
            document_changes.edited(documents, matched_edits).unionByName(new_documents)
        ),
        "edited": _build_edit_report(matched_edits),
        "rejected": _build_quarantine(
            changes, log.invalid().union(log.not_found(matched_edits))
        ),
    }
    pending_snapshot = Draft(spark, target)
    new_ids = (
        pending_snapshot.write(tables)["economic_records"]
        .select("_id")
        .where(col("_id").startswith(prefix))
    )
    created_ids = (
        document_changes.receipts(log, prefix).join(new_ids, "_id").select("seq", "_id")
    )
    return pending_snapshot.publish(
        {
            LEDGER_TABLE: _update_ledger(
                changes,
                pending_snapshot.write({"created": created_ids})["created"],
                previous,
            )
        }
    )


def commit_logs(
    stores: BothStores, record_log: DataFrame, document_log: DataFrame, target: str
) -> Snapshot:
    """Apply a change log to each store and publish ``receipts`` with the id of every successful create.

    The ids are read from the stores' ledgers, so reruns produce the same receipts. Failed changes
    appear in the ``rejected`` table of the store snapshot that first processed them.
    """

    def commit_log(store_name: str) -> DataFrame:
        if store_name == "relational":
            log = record_log
            id_exprs = ["string(id) AS id", "country_id"]
            ledger = apply_record_log(log, stores.relational, stores.initial_records)[
                LEDGER_TABLE
            ]
        else:
            log = document_log
            id_exprs = ["_id AS id", "bigint(NULL) AS country_id"]
            ledger = apply_document_log(
                log, stores.documents, stores.initial_documents
            )[LEDGER_TABLE]
        creates = (
            log.where("op = 'create'").select("seq", "country_name", "year").distinct()
        )
        created = (
            ledger.selectExpr("seq", *id_exprs)
            .where("id IS NOT NULL")
            .join(creates, "seq")
        )
        return created.select(lit(store_name).alias("store"), "*")

    store_receipts = run_concurrently(
        stores.spark, commit_log, ["relational", "document"]
    )
    return publish(stores.spark, target, {"receipts": DataFrame.union(*store_receipts)})


def register_countries(
    changes: DataFrame, countries: DataFrame, target: str
) -> Snapshot:
    """Look up or insert the country referenced by each create.

    Publishes the updated ``countries``, each create's country in ``resolved``, and ``rejected``.
    """
    log = ChangeLog.of_records(changes)
    country_lookup = materialize(
        record_changes.build_country_lookup(log.creates(), countries)
    )
    country_lookup = record_changes.assign_new_country_ids(country_lookup, countries)
    resolved = record_changes.resolve_countries(log.creates(), country_lookup)
    length_errors = resolved.where("refused").select(
        "seq", lit(record_changes.TOO_LONG).alias("reason")
    )
    tables = {
        "countries": countries.unionByName(
            record_changes.get_new_countries(country_lookup)
        ),
        "resolved": resolved.where("NOT refused").drop("refused"),
        "rejected": _build_quarantine(
            changes, length_errors.union(log.invalid().select("seq", "reason"))
        ),
    }
    return publish(changes.sparkSession, target, tables)


def merge_rates(
    changes: DataFrame, countries: DataFrame, rates: DataFrame, target: str
) -> Snapshot:
    """Upsert both rates for each country and year where a create supplies at least one rate.

    Publishes ``exchange_rates``, with an extra ``seq`` column identifying the create that wrote each
    row, and ``rejected`` with the rate changes that could not be applied.
    """
    log = ChangeLog.of_records(changes)
    upserts = record_changes.build_rate_upserts(
        record_changes.get_latest_rate_changes(log), countries, rates
    )
    tables = {
        "exchange_rates": upsert_rows(rates, materialize(upserts), FACT_KEY),
        "rejected": record_changes.get_rejected_rate_changes(log, countries),
    }
    return publish(changes.sparkSession, target, tables)
