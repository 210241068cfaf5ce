"""Creates, updates and deletes on the relational store.

Order matters in only three cases, each resolved per key:

* A new country name is inserted by its first create that satisfies the length limits.
* An existing record is removed by its first delete, which frees its (country, year) key.
* A (country, year) key is assigned to the first create once the country exists and the key is free.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from yearwise.operators.joins import filter_by_keys, salted_join, upsert_rows
from yearwise.operators.ranking import (
    first_per_key,
    highest,
    last_per_key,
    with_surrogate_ids,
)
from yearwise.operators.series import Series
from yearwise.schema import (
    FACT_KEY,
    INDICATORS,
    MAX_CURRENCY_LENGTH,
    MAX_NAME_LENGTH,
    PATCHABLE_MEASURES,
    RATES,
)
from yearwise.sources.scratch import materialize
from yearwise.stores.change_log import ChangeLog, compact_edits
from yearwise.stores.relational import RelationalStore

TOO_LONG = "name_or_currency_too_long"

_SENDS_A_RATE = " OR ".join(f"{name} IS NOT NULL" for name in RATES)


def deduplicate_countries_by_name(countries: DataFrame) -> DataFrame:
    """Deduplicate countries by lowercase name, keeping the one with the lowest id."""
    keyed = countries.withColumn("name_key", lower("country_name"))
    return first_per_key(keyed, ["name_key"], ["country_id"])


def first_valid_create(*extra_columns: str) -> Column:
    """Aggregate a name's creates to the first one within the length limits.

    The result is a struct of ``seq``, ``country_name``, ``currency`` and any ``extra_columns``.
    """
    within_limits = expr(
        f"length(country_name) <= {MAX_NAME_LENGTH} AND length(currency) <= {MAX_CURRENCY_LENGTH}"
    )
    return min_by(
        struct("seq", "country_name", "currency", *extra_columns),
        when(within_limits, col("seq")),
    )


def build_country_lookup(creates: DataFrame, countries: DataFrame) -> DataFrame:
    """Build a lookup from each ``name_key`` in the creates to its country.

    New countries have a null id, and ``added_at`` holds the seq that inserts them. New names with
    no create within the length limits are excluded.
    """
    return (
        creates.groupBy("name_key")
        .agg(first_valid_create().alias("founder"))
        .join(deduplicate_countries_by_name(countries), "name_key", "left")
        .where("country_id IS NOT NULL OR founder IS NOT NULL")
        .selectExpr(
            "name_key",
            "country_id",
            "IF(country_id IS NULL, founder.country_name, country_name) AS country_name",
            "IF(country_id IS NULL, founder.currency, currency) AS currency",
            "IF(country_id IS NULL, founder.seq, NULL) AS added_at",
        )
    )


def assign_new_country_ids(directory: DataFrame, countries: DataFrame) -> DataFrame:
    """Assign the next consecutive ids to the lookup's new countries, in insertion order."""
    numbered = Series.of(
        directory.where("country_id IS NULL"), [], ["added_at"]
    ).with_position("turn")
    new_countries = numbered.to_frame().withColumn(
        "country_id", highest(countries, "country_id") + col("turn") + 1
    )
    return directory.where("country_id IS NOT NULL").unionByName(
        new_countries.drop("turn")
    )


def get_new_countries(directory: DataFrame) -> DataFrame:
    """Return the rows to insert into the countries table, given a lookup with ids assigned."""
    return directory.where("added_at IS NOT NULL").select(
        "country_id", "country_name", "currency"
    )


def resolve_countries(creates: DataFrame, directory: DataFrame) -> DataFrame:
    """Resolve each create to its country.

    ``added`` flags the create that inserted the country. ``refused`` flags creates whose country
    did not exist as of their ``seq``.
    """
    create_keys = creates.select("seq", "name_key").distinct()
    return salted_join(create_keys, directory, ["name_key"], "seq", "left").selectExpr(
        "seq",
        "country_id",
        "country_name",
        "currency",
        "seq <=> added_at AS added",
        "country_id IS NULL OR (seq < added_at) IS TRUE AS refused",
    )


def named_records(changes: DataFrame, store: RelationalStore) -> DataFrame:
    """Return each record id referenced by updates or deletes, with its change count and stored key."""
    edits_by_record = changes.where("op != 'create' AND record_id IS NOT NULL").groupBy(
        "record_id"
    )
    counts = edits_by_record.agg(count_distinct("seq").alias("change_count"))
    records = store.with_country(
        store.economic_indicators.withColumnRenamed("id", "record_id")
    )
    return counts.join(records, "record_id", "left").selectExpr(
        "record_id",
        "change_count",
        "country_id IS NOT NULL AS found",
        *FACT_KEY,
        "country_name",
    )


def resolve_edit_keys(net_edits: DataFrame, store: RelationalStore) -> DataFrame:
    """Return the net edits that match an existing record, with its (country, year) key."""
    records = store.economic_indicators.select(col("id").alias("target"), *FACT_KEY)
    return net_edits.join(records, "target")


def held_values(store: RelationalStore, edits: DataFrame) -> DataFrame:
    """Return the targeted records' current patchable values, given edits with resolved keys."""
    return (
        store.facts_among(edits)
        .records_with_rates()
        .selectExpr(
            "record_id AS target",
            "rates_id IS NOT NULL AS holds_rates",
            *PATCHABLE_MEASURES,
        )
    )


def judge_creates(
    creates: DataFrame, directory: DataFrame, store: RelationalStore, edits: DataFrame
) -> DataFrame:
    """Return each distinct create with its ``country_id``, ``outcome`` and any failure ``reason``."""
    key_columns = ["name_key", "year"]
    records = filter_by_keys(store.economic_indicators, directory, ["country_id"])
    key_states = (
        creates.select(*key_columns)
        .distinct()
        .join(
            directory.selectExpr("name_key", "country_id", "added_at", "TRUE AS known"),
            "name_key",
        )
        .join(records.selectExpr(*FACT_KEY, "TRUE AS held"), list(FACT_KEY), "left")
        .join(edits.select(*FACT_KEY, "deleted_at"), list(FACT_KEY), "left")
    )
    has_country = expr("known IS TRUE AND (seq < added_at) IS NOT TRUE")
    is_eligible = has_country & expr("held IS NULL OR (seq > deleted_at) IS TRUE")
    is_rejected = ~is_eligible | (col("rivals") > 0)
    distinct_creates = creates.drop("country_name", "currency").dropDuplicates(
        ["seq", *key_columns]
    )
    return (
        Series.of(distinct_creates, key_columns, ["seq"], like=creates)
        .attach(key_states, "left")
        .with_sum_before("rivals", is_eligible.cast("int"))
        .select(
            *distinct_creates.columns,
            "country_id",
            lit("create").alias("op"),
            when(~has_country, "invalid")
            .when(is_rejected, "duplicate")
            .otherwise("created")
            .alias("outcome"),
            when(~has_country, TOO_LONG).when(is_rejected, "key_held").alias("reason"),
        )
    )


def _apply_edits(
    table: DataFrame, edits: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Apply edits to a fact table, dropping deleted rows and patching updated ones."""
    patched = {
        name: f"coalesce(sent_{name}, {name}) AS {name}"
        for name in measures
        if name in PATCHABLE_MEASURES
    }
    return (
        table.join(edits, list(FACT_KEY), "left")
        .where("deleted_at IS NULL")
        .selectExpr(*[patched.get(name, name) for name in table.columns])
    )


def build_rate_rows(rates: DataFrame, incoming_rates: DataFrame) -> DataFrame:
    """Build rate rows to upsert, reusing each key's existing id or falling back to ``new_id``."""
    existing_ids = filter_by_keys(rates, incoming_rates, FACT_KEY).select(
        *FACT_KEY, "id"
    )
    return incoming_rates.join(existing_ids, list(FACT_KEY), "left").selectExpr(
        "coalesce(id, new_id) AS id", *FACT_KEY, *RATES, "seq"
    )


def apply_to_facts(
    facts: RelationalStore,
    edits: DataFrame,
    created: DataFrame,
    highest_id: Callable[[str], Column | int],
) -> RelationalStore:
    """Apply edits with resolved keys and successful creates to ``facts``, which is all or part of a store.

    A new row's id is its table's ``highest_id`` plus the create's ``ticket``, a unique positive offset.
    """
    id_offset = col("ticket")
    new_records = created.select(
        (id_offset + highest_id("economic_indicators")).alias("id"),
        *FACT_KEY,
        *INDICATORS,
    )
    incoming_rates = created.where(_SENDS_A_RATE).withColumn(
        "new_id", id_offset + highest_id("exchange_rates")
    )
    rates = _apply_edits(facts.exchange_rates, edits, RATES)
    return replace(
        facts,
        exchange_rates=upsert_rows(
            rates,
            build_rate_rows(rates, incoming_rates).drop("seq"),
            FACT_KEY,
            like=incoming_rates,
        ),
        economic_indicators=_apply_edits(
            facts.economic_indicators, edits, INDICATORS
        ).unionByName(new_records),
    )


def outcomes(store: RelationalStore, log: ChangeLog) -> DataFrame:
    """Return ``seq``, ``op`` and ``outcome`` for every change without applying the log."""
    edits = materialize(
        resolve_edit_keys(compact_edits(log.edits()), store).select(
            *FACT_KEY, "deleted_at"
        )
    )
    creates = log.creates()
    create_outcomes = judge_creates(
        creates, build_country_lookup(creates, store.countries), store, edits
    )
    partial_outcomes = create_outcomes.select("seq", "op", "outcome").unionByName(
        log.invalid().drop("reason")
    )
    return partial_outcomes.unionByName(log.edit_outcomes(held_values(store, edits)))


def get_latest_rate_changes(log: ChangeLog) -> DataFrame:
    """Return both rates from the latest create that has either, per name and year. Supports streaming."""
    rate_changes = (
        log.creates().where(_SENDS_A_RATE).select("name_key", "year", "seq", *RATES)
    )
    return last_per_key(rate_changes, ["name_key", "year"], ["seq"])


def build_rate_upserts(
    latest_changes: DataFrame, countries: DataFrame, rates: DataFrame
) -> DataFrame:
    """Build rate upserts for existing countries from ``get_latest_rate_changes``, with the source ``seq``."""
    incoming_rates = latest_changes.join(
        deduplicate_countries_by_name(countries).select("name_key", "country_id"),
        "name_key",
    )
    return build_rate_rows(
        rates,
        with_surrogate_ids(incoming_rates, "new_id", highest(rates, "id"), FACT_KEY),
    )


def get_rejected_rate_changes(log: ChangeLog, countries: DataFrame) -> DataFrame:
    """Return creates that have a rate but are invalid or reference an unknown country, with the reason."""
    output_columns = ["seq", "country_name", "year", *RATES]
    invalid_changes = log.rows.where("op = 'create' AND flaw IS NOT NULL").where(
        _SENDS_A_RATE
    )
    rate_changes = (
        log.creates()
        .where(_SENDS_A_RATE)
        .select("name_key", *output_columns)
        .distinct()
    )
    country_lookup = deduplicate_countries_by_name(countries).select(
        "name_key", "country_id"
    )
    unmatched = salted_join(
        rate_changes, country_lookup, ["name_key"], "seq", "left"
    ).where("country_id IS NULL")
    return unmatched.selectExpr(*output_columns, "'unknown_country' AS reason").union(
        invalid_changes.select(*output_columns, "flaw").distinct()
    )
