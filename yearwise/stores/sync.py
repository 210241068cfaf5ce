"""Find country-years that exist in only one of the two stores and convert them for the other.

The stores share no ids, so the join key is the case-insensitive country name and the year.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    lower,
    substring,
    when,
)

from yearwise.operators.cleaning import first_missing_reason
from yearwise.operators.ranking import first_per_key, last_per_key, with_surrogate_ids
from yearwise.schema import (
    DEFAULT_CURRENCY,
    FACT_KEY,
    INDICATORS,
    MAX_CURRENCY_LENGTH,
    MAX_NAME_LENGTH,
    RATES,
)
from yearwise.sources.scratch import materialize
from yearwise.stores import record_changes
from yearwise.stores.documents import rates_with_fallback, measure_paths
from yearwise.stores.relational import RelationalStore

_JOIN_KEY = ["name_key", "year"]


def skip_reason() -> Column:
    """Return the reason a document cannot be synced to the relational store, or null if it can."""
    too_long = when(length("country_name") > MAX_NAME_LENGTH, "name_too_long")
    return coalesce(first_missing_reason(["country_name", "year"]), too_long)


def find_unmatched_rows(
    store: RelationalStore, documents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the flat records and documents missing from the other store, keeping the highest id per key."""
    name_key = lower("country_name").alias("name_key")
    records = store.with_country(store.economic_indicators).select("*", name_key)
    flat_docs = documents.where(skip_reason().isNull()).select(
        "_id",
        name_key,
        "country_name",
        "currency",
        "year",
        *rates_with_fallback(),
        *measure_paths(INDICATORS)
    )
    # Any number of documents can share a key, so deduplicate them before joining.
    unmatched_records = last_per_key(
        records.join(flat_docs.select(*_JOIN_KEY).distinct(), _JOIN_KEY, "left_anti"),
        _JOIN_KEY,
        ["id"],
    )
    unmatched_docs = last_per_key(flat_docs, _JOIN_KEY, ["_id"]).join(
        records, _JOIN_KEY, "left_anti"
    )
    return (
        unmatched_records.join(store.exchange_rates.drop("id"), list(FACT_KEY), "left"),
        unmatched_docs,
    )


def documents_to_records(
    store: RelationalStore, documents: DataFrame
) -> tuple[RelationalStore, DataFrame]:
    """Return the relational rows to insert for flat documents, and the mapping from ``_id`` to fact key.

    Unknown names are added as countries, ordered by their first document. Existing exchange rate
    rows are not overwritten.
    """
    currency = substring(
        coalesce("currency", lit(DEFAULT_CURRENCY)), 1, MAX_CURRENCY_LENGTH
    )
    country_candidates = documents.select(
        "name_key", "_id", "country_name", currency.alias("currency")
    )
    country_lookup = (
        first_per_key(country_candidates, ["name_key"], ["_id"])
        .join(
            record_changes.deduplicate_countries_by_name(store.countries).select(
                "name_key", "country_id"
            ),
            "name_key",
            "left",
        )
        .withColumn("added_at", when(isnull("country_id"), col("_id")))
    )
    country_lookup = materialize(
        record_changes.assign_new_country_ids(
            materialize(country_lookup), store.countries
        )
    )
    keyed_docs = documents.join(
        country_lookup.select("name_key", "country_id"), "name_key"
    )

    def assign_ids(table: str, new_rows: DataFrame) -> DataFrame:
        return with_surrogate_ids(new_rows, "id", store.highest_id(table), FACT_KEY)

    rates = keyed_docs.select(*FACT_KEY, *RATES).join(
        store.exchange_rates, list(FACT_KEY), "left_anti"
    )
    inserts = RelationalStore(
        record_changes.get_new_countries(country_lookup),
        assign_ids("exchange_rates", rates),
        assign_ids("economic_indicators", keyed_docs.select(*FACT_KEY, *INDICATORS)),
    )
    return inserts, keyed_docs.select("_id", *FACT_KEY)
