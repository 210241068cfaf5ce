"""Standard reports on the relational store. Reports cover all countries unless ``country`` is given."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    element_at,
    rint,
    sort_array,
    struct,
)

from yearwise.functions.json_values import to_json_with_nulls
from yearwise.functions.numbers import format_thousands
from yearwise.functions.text import matches_name, padded
from yearwise.operators.ranking import highest, last_per_key, top_k
from yearwise.schema import (
    FACT_KEY,
    FLAT_MEASURES,
    RECENT_YEARS,
    REPORT_YEAR,
    DEFAULT_TOP_K,
)
from yearwise.stores.relational import RelationalStore

DECADE_YEARS = (1970, 1980, 1990, 2000, 2010, 2021)


def _join_countries(
    store: RelationalStore, facts: DataFrame, country: str | None
) -> DataFrame:
    joined = store.with_country(facts)
    return (
        joined
        if country is None
        else joined.where(matches_name("country_name", country))
    )


def _get_latest_records(store: RelationalStore) -> DataFrame:
    records = store.economic_indicators.select(
        *FACT_KEY, "gdp", "population", "per_capita_gni"
    )
    return last_per_key(records, ["country_id"], ["year"])


def top_gdp(store: RelationalStore, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` countries by GDP in the store's latest year, even if that year is incomplete."""
    records = store.economic_indicators
    latest = records.where(col("year") == highest(records, "year")).where(
        "gdp IS NOT NULL"
    )
    top_records = top_k(latest.select(*FACT_KEY, "gdp"), k, by="gdp", ties="country_id")
    joined = store.with_country(broadcast(top_records))
    return joined.select("rank", "country_id", "country_name", "year", "gdp")


def trade_in_year_range(
    store: RelationalStore,
    years: tuple[int, int] = RECENT_YEARS,
    country: str | None = None,
) -> DataFrame:
    """Return GDP, exports and imports for an inclusive range of years."""
    records = store.economic_indicators.where(col("year").between(*years))
    return _join_countries(store, records, country).select(
        *FACT_KEY, "country_name", "gdp", "exports", "imports"
    )


def mean_gdp_by_currency(
    store: RelationalStore, year: int = REPORT_YEAR, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` currencies by mean country GDP in ``year``, rounded to whole dollars."""
    records = store.economic_indicators.where(col("year") == year).where(
        "gdp IS NOT NULL"
    )
    means = (
        store.with_country(records)
        .groupBy("currency")
        .agg(rint(avg("gdp")).alias("avg_gdp"), count("*").alias("num_countries"))
    )
    return top_k(means, k, by="avg_gdp", ties="currency")


def latest_indicators(store: RelationalStore, country: str | None = None) -> DataFrame:
    """Return GDP, population and per capita GNI from each country's latest record, including nulls."""
    return _join_countries(store, _get_latest_records(store), country).select(
        "country_id", "country_name", "year", "gdp", "population", "per_capita_gni"
    )


def gdp_with_rates(
    store: RelationalStore,
    years: Sequence[int] = DECADE_YEARS,
    country: str | None = None,
) -> DataFrame:
    """Return GDP inner-joined with exchange rates for the given years."""
    joined = store.records_with_rates("inner").where(col("year").isin(*years))
    return _join_countries(store, joined, country).select(
        *FACT_KEY, "country_name", "gdp", "ama_exchange_rate"
    )


def standard_reports(
    store: RelationalStore, country: str | None = None
) -> dict[str, DataFrame]:
    """Return the five post-load reports, keyed by name."""
    return {
        "top_gdp": top_gdp(store),
        "recent_years": trade_in_year_range(store, country=country),
        "currency_means": mean_gdp_by_currency(store),
        "latest": latest_indicators(store, country),
        "gdp_with_rates": gdp_with_rates(store, country=country),
    }


def format_latest_records(store: RelationalStore, name_width: int = 30) -> DataFrame:
    """Format each country's latest record as text, with a padded name and thousands separators."""
    latest = _get_latest_records(store).join(
        store.exchange_rates, list(FACT_KEY), "left"
    )
    return store.with_country(latest).select(
        *FACT_KEY,
        padded("country_name", name_width).alias("name_text"),
        *[
            format_thousands(col(name)).alias(f"{name}_text")
            for name in ("gdp", "population", "per_capita_gni")
        ],
        format_thousands(col("ama_exchange_rate"), decimals=2).alias("rate_text"),
    )


def build_response_envelopes(store: RelationalStore) -> DataFrame:
    """Build the client-facing JSON responses for each country's history and latest record."""
    # Year is the first struct field, so sorting the structs orders the history chronologically.
    json_keys = {
        "year": "Year",
        "country": "Country",
        "date": "Date",
        "record_id": "record_id",
    }
    record = struct(
        *[col(name).alias(key) for name, key in (json_keys | FLAT_MEASURES).items()]
    )
    history = struct("country", col("record_count").alias("count"), "data")
    latest = struct("country", element_at("data", -1).alias("data"))
    return (
        store.flat_records("country_id")
        .groupBy("country_id", "country")
        .agg(
            count("*").alias("record_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            sort_array(collect_list(record)).alias("data"),
        )
        .withColumns(
            {
                "history_json": to_json_with_nulls(history),
                "latest_json": to_json_with_nulls(latest),
            }
        )
        .drop("data")
    )
