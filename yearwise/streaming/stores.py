"""Update the stores from change streams that may contain late or duplicate events.

A late change can invalidate the results of earlier batches, so each stream also persists every
batch's compacted edits and, for records, its creates. A batch recomputes the affected rows from the
initial store and this history. A restart reuses the initial store from the first run.
"""

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from yearwise.operators.joins import filter_by_keys, upsert_rows
from yearwise.operators.ranking import with_surrogate_ids
from yearwise.schema import FACT_KEY
from yearwise.session import run_concurrently
from yearwise.sources.scratch import materialize, materialize_all
from yearwise.stores import document_changes, record_changes
from yearwise.stores.change_log import ChangeLog, compact_edits
from yearwise.stores.relational import FACT_TABLES, RelationalStore
from yearwise.streaming.live_tables import (
    AVAILABLE_NOW_TRIGGER,
    LiveTables,
    Revision,
    TableSpec,
    Trigger,
    Version,
    with_tombstones,
)

_NAME_YEAR_KEY = ["name_key", "year"]


def _get_high_water_mark(df: DataFrame, column: str, previous_max: int = 0) -> int:
    return df.agg(greatest(F.max(column), lit(previous_max))).first()[0]


def start_rate_upsert_stream(
    changes: DataFrame,
    countries: DataFrame,
    rates: DataFrame,
    target: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert the latest rates into ``exchange_rates``; ``seq`` identifies the create that last set each row."""

    def process_batch(batch: DataFrame, revision: Revision) -> None:
        incoming = materialize(record_changes.get_latest_rate_changes(ChangeLog(batch)))
        max_id = revision.counters["id"]
        incoming = incoming.join(
            revision.before.read("names", matching=incoming.select("name_key")),
            "name_key",
        )
        existing = revision.before.read(
            "exchange_rates", matching=incoming.select(*FACT_KEY)
        )
        upserts = incoming.join(
            existing.selectExpr(*FACT_KEY, "seq AS held_seq"), list(FACT_KEY), "left"
        )
        upserts = with_surrogate_ids(
            upserts.where("(seq <= held_seq) IS NOT TRUE"),
            "new_id",
            lit(max_id),
            FACT_KEY,
        )
        (written,) = revision.write(
            exchange_rates=record_changes.build_rate_rows(existing, upserts)
        )
        revision.counters["id"] = _get_high_water_mark(written, "id", max_id)

    tables = LiveTables(changes.sparkSession, target)
    tables.create(
        lambda: {"id": _get_high_water_mark(rates, "id")},
        names=TableSpec(
            record_changes.deduplicate_countries_by_name(countries).select(
                "name_key", "country_id"
            ),
            ["name_key"],
        ),
        exchange_rates=TableSpec(
            rates.withColumn("seq", lit(None).cast("bigint")), FACT_KEY
        ),
    )
    return tables.follow(ChangeLog.of_records(changes).rows, process_batch, trigger)


def start_document_change_stream(
    changes: DataFrame,
    initial: DataFrame,
    target: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Apply changes to ``economic_records``, writing new ids to ``created`` and invalid changes to ``rejected``."""
    stream = ChangeLog.of_documents(changes)
    tables = LiveTables(changes.sparkSession, target)
    initial_version = tables.create(
        lambda: {"id_prefix": document_changes.find_unused_id_prefix(initial)},
        economic_records=TableSpec(initial, ["_id"]),
        edits=TableSpec(compact_edits(stream.edits()).schema, bucket_by=["target"]),
        created=TableSpec(document_changes.receipts(stream, prefix="").schema, ["seq"]),
        rejected=TableSpec(stream.invalid().schema, ["seq"]),
    )

    def process_batch(batch: DataFrame, revision: Revision) -> None:
        log = ChangeLog(batch)
        prefix = revision.counters["id_prefix"]
        new_edits, _, _ = revision.write(
            edits=compact_edits(log.edits()),
            created=document_changes.receipts(log, prefix),
            rejected=log.invalid(),
        )
        prior_edits = revision.before.read("edits", matching=new_edits.select("target"))
        affected_ids = new_edits.selectExpr("target AS _id")
        edited = document_changes.edited(
            initial_version.read("economic_records", matching=affected_ids),
            compact_edits(new_edits.unionByName(prior_edits)),
        )
        documents = edited.unionByName(
            document_changes.build_new_documents(log, prefix)
        )
        revision.write(economic_records=with_tombstones(documents, affected_ids))

    return tables.follow(stream.rows, process_batch, trigger)


def _get_country_lookup_updates(
    creates: DataFrame, existing: DataFrame, max_id: int
) -> DataFrame:
    """Return lookup rows for country names that a batch adds for the first time or at an earlier ``seq``."""
    first_create = record_changes.first_valid_create("ticket")
    return (
        creates.groupBy("name_key")
        .agg(first_create.alias("founder"))
        .join(existing, "name_key", "left")
        .where("IF(country_id IS NULL, founder IS NOT NULL, founder.seq < added_at)")
        .select(
            "name_key",
            coalesce("country_id", col("founder.ticket") + max_id).alias("country_id"),
            "founder.country_name",
            "founder.currency",
            col("founder.seq").alias("added_at"),
        )
    )


def _write_batch_changes(
    log: ChangeLog, initial_version: Version, revision: Revision
) -> tuple[DataFrame, DataFrame, set[str]]:
    """Write a batch's creates with surrogate ids (``ticket``) and its compacted edits with their targets' keys.

    Return the creates, the edits and the buckets of their country names.
    """
    targets_obs = Observation()
    compacted_edits = materialize(
        compact_edits(log.edits()).observe(
            targets_obs, initial_version.buckets_touched("homes")
        )
    )
    target_keys = initial_version.read(
        "homes", compacted_edits.select("target"), targets_obs.get["homes"]
    )

    max_create_id = lit(revision.counters["ticket"])
    name_buckets = initial_version.buckets_touched("names")
    creates_obs = revision.observe(
        "creates",
        name_buckets,
        greatest(F.max("ticket"), max_create_id).alias("ticket"),
    )
    edits_obs = revision.observe("edits", name_buckets)
    creates, edits = revision.write(
        creates=with_surrogate_ids(
            log.creates().distinct(), "ticket", max_create_id, ["seq"]
        ),
        edits=compacted_edits.join(target_keys, "target"),
    )
    revision.counters["ticket"] = creates_obs.get["ticket"]
    return creates, edits, {*creates_obs.get["names"], *edits_obs.get["names"]}


def _recompute_facts(
    creates: DataFrame,
    edits: DataFrame,
    initial: RelationalStore,
    initial_version: Version,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return fact table revisions and create outcomes from the full change history of the affected country-years.

    ``initial`` holds the lookup rows for these countries and the affected buckets of the initial fact tables.
    """
    outcomes = materialize(
        record_changes.judge_creates(
            creates.drop("ticket"), initial.countries, initial, edits
        )
    )

    # ``ticket`` increases across batches, so taking the minimum per country-year keeps record ids stable.
    first_create_ids = creates.groupBy(*_NAME_YEAR_KEY).agg(
        F.min("ticket").alias("ticket")
    )
    created = materialize(
        outcomes.where("outcome = 'created'").join(first_create_ids, _NAME_YEAR_KEY)
    )
    affected = initial.facts_among(
        created.select(*FACT_KEY).union(edits.select(*FACT_KEY))
    )
    # Applying the changes reads the rates several times, but the records only once.
    affected = replace(affected, exchange_rates=materialize(affected.exchange_rates))
    facts = record_changes.apply_to_facts(
        affected, edits, created, initial_version.notes["counters"].get
    )

    # Only a delete removes a record. An exchange rate row is also removed if the accepted create
    # for its key has no rates.
    deleted = edits.where("deleted_at IS NOT NULL").select(*FACT_KEY)
    revisions = {
        "exchange_rates": with_tombstones(
            facts.exchange_rates, deleted.union(created.select(*FACT_KEY))
        ),
        "economic_indicators": with_tombstones(facts.economic_indicators, deleted),
    }
    return revisions, outcomes


def _apply_record_batch(
    log: ChangeLog, initial_version: Version, revision: Revision
) -> None:
    """Recompute the country-years affected by a batch. Each write collects the buckets that later steps read."""
    before = revision.before
    # The ``names`` and ``creates`` tables are both bucketed by ``name_key``.
    creates, edits, name_buckets = _write_batch_changes(log, initial_version, revision)
    affected_keys = creates.select(*_NAME_YEAR_KEY).union(edits.select(*_NAME_YEAR_KEY))
    existing_names = materialize(
        before.read("names", affected_keys.select("name_key").distinct(), name_buckets)
    )
    names_obs = revision.observe("names", before.buckets_touched("creates"))
    (name_updates,) = revision.write(
        names=_get_country_lookup_updates(
            creates, existing_names, revision.counters["countries"]
        )
    )
    country_lookup = materialize(
        upsert_rows(existing_names, name_updates, ["name_key"])
    )

    keys_obs = Observation()
    creates_obs = Observation()
    edits_obs = Observation()
    fact_buckets = [initial_version.buckets_touched(name) for name in FACT_TABLES]
    stale_keys = before.read(
        "creates", name_updates.select("name_key"), names_obs.get["creates"]
    ).select(*_NAME_YEAR_KEY)
    affected_keys = (
        affected_keys.union(stale_keys)
        .distinct()
        .join(country_lookup.select("name_key", "country_id"), "name_key", "left")
    )
    resolved_keys = materialize(
        affected_keys.observe(keys_obs, before.buckets_touched("edits"), *fact_buckets)
    )
    creates = creates.unionByName(
        before.read("creates", resolved_keys.select(*_NAME_YEAR_KEY), name_buckets)
    )
    edits = edits.unionByName(
        before.read(
            "edits", resolved_keys.select(*_NAME_YEAR_KEY), keys_obs.get["edits"]
        )
    )
    creates, edits = materialize_all(
        creates.observe(creates_obs, before.buckets_touched("rejected")),
        compact_edits(edits, *FACT_KEY).observe(edits_obs, *fact_buckets),
    )

    rates, records = (
        initial_version.read_buckets(name, {*keys_obs.get[name], *edits_obs.get[name]})
        for name in FACT_TABLES
    )
    records = materialize(
        filter_by_keys(
            records,
            resolved_keys.select(*FACT_KEY).union(edits.select(*FACT_KEY)),
            FACT_KEY,
        )
    )
    facts, outcomes = _recompute_facts(
        creates, edits, RelationalStore(country_lookup, rates, records), initial_version
    )
    # A create rejected for exceeding a new country's length limits becomes valid if an earlier
    # create adds that country.
    invalid_creates = outcomes.where("outcome = 'invalid'").select(
        "seq", "op", "outcome", "reason"
    )
    previously_rejected = before.read(
        "rejected", outcomes.select("seq"), creates_obs.get["rejected"]
    ).select("seq")
    revision.write(
        **facts,
        countries=record_changes.get_new_countries(name_updates),
        rejected=with_tombstones(
            invalid_creates.union(log.invalid()), previously_rejected
        ),
    )


def start_record_change_stream(
    changes: DataFrame,
    initial: RelationalStore,
    target: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Apply changes to the three relational tables, writing invalid changes to ``rejected``.

    A batch recomputes only the affected country-years. It recomputes all years of a country only
    if it changes which create adds that country. New countries, records and exchange rate rows get
    stable ids above the initial maximum.
    """
    stream = ChangeLog.of_records(changes)
    record_keys = initial.named_records().selectExpr(
        "record_id AS target", *FACT_KEY, "lower(country) AS name_key"
    )
    country_lookup = record_changes.deduplicate_countries_by_name(
        initial.countries
    ).withColumn("added_at", lit(None).cast("bigint"))

    tables = LiveTables(changes.sparkSession, target)
    initial_version = tables.create(
        lambda: {
            "countries": _get_high_water_mark(initial.countries, "country_id"),
            "ticket": 0,
        },
        countries=TableSpec(initial.countries, ["country_id"]),
        exchange_rates=TableSpec(initial.exchange_rates, FACT_KEY, id_column="id"),
        economic_indicators=TableSpec(
            initial.economic_indicators, FACT_KEY, id_column="id"
        ),
        names=TableSpec(country_lookup, ["name_key"]),
        homes=TableSpec(record_keys, ["target"]),
        creates=TableSpec(
            stream.creates().withColumn("ticket", col("seq")).schema,
            bucket_by=["name_key"],
        ),
        edits=TableSpec(
            compact_edits(stream.edits()).join(record_keys, "target").schema,
            bucket_by=_NAME_YEAR_KEY,
        ),
        rejected=TableSpec(stream.invalid().schema, ["seq"]),
    )

    def process_batch(batch: DataFrame, revision: Revision) -> None:
        # Persist the batch so that each use does not re-read and decode all its columns from the source.
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            _apply_record_batch(ChangeLog(batch), initial_version, revision)
        finally:
            batch.unpersist()

    return tables.follow(stream.rows, process_batch, trigger)
