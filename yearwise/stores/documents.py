"""The document store: one nested row per document, with a uniqueness constraint on the id only."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit, nullifzero, struct, when

from yearwise.functions.dates import year_start_text
from yearwise.functions.numbers import coalesce_nonzero
from yearwise.schema import (
    ECONOMIC_RECORDS,
    FLAT_MEASURES,
    IDENTITY_HEADERS,
    MEASURES,
    MEASURE_PARENTS,
    RATES,
    SUB_DOCUMENTS,
)
from yearwise.sources.snapshots import OutputSpec
from yearwise.sources.tables import partition_by_year

# Maps each rate's field name in ``exchange_rates`` to its legacy field name in ``trade``.
_LEGACY_RATE_FIELDS = dict(zip(RATES, ECONOMIC_RECORDS["trade"].dataType.names))


def measure_paths(measures: Iterable[str] = MEASURES) -> list[str]:
    """Return the measures' dotted paths; selecting them gives flat columns, null if the parent is null."""
    return [f"{MEASURE_PARENTS[name]}.{name}" for name in measures]


def sortable_hex(number: Column) -> Column:
    """Encode a ``bigint`` as 16 hex digits that preserve numeric order, including for negatives."""
    return format_string("%016x", number.bitwiseXOR(lit(-(2**63))))


def nest_documents(df: DataFrame, document_id: Column) -> DataFrame:
    """Convert flat rows with the 26 panel columns into documents with all four sub-documents."""
    return df.select(
        document_id.alias("_id"),
        *IDENTITY_HEADERS,
        *[
            struct(*measures).alias(parent)
            for parent, measures in SUB_DOCUMENTS.items()
        ],
        lit(None).cast(ECONOMIC_RECORDS["trade"].dataType).alias("trade"),
    )


def laid_out(documents: DataFrame) -> OutputSpec:
    """Return the collection's output spec, optimized for reads by year and by country."""
    return partition_by_year(documents, "country_name", "_id")


def select_nested_measures(*measures: str) -> list[Column]:
    """Prune sub-documents to the given measures; a null sub-document stays null."""
    parents = dict.fromkeys(MEASURE_PARENTS[name] for name in measures)
    return [
        when(
            col(parent).isNotNull(),
            struct(
                *measure_paths(
                    name for name in measures if MEASURE_PARENTS[name] == parent
                )
            ),
        ).alias(parent)
        for parent in parents
    ]


def rates_with_fallback() -> list[Column]:
    """Return both rates, falling back to the legacy ``trade`` field when a rate is null or 0."""
    return [
        coalesce_nonzero(f"exchange_rates.{new}", f"trade.{old}").alias(new)
        for new, old in _LEGACY_RATE_FIELDS.items()
    ]


def flat_records(documents: DataFrame) -> DataFrame:
    """Flatten documents into the 13-field read model, using ``rates_with_fallback``."""
    rates = {
        name: rate.alias(name)
        for name, rate in zip(_LEGACY_RATE_FIELDS.values(), rates_with_fallback())
    }
    return documents.select(
        col("_id").alias("id"),
        col("country_name").alias("country"),
        "year",
        year_start_text(nullifzero("year")).alias("date"),
        *[
            rates[name] if name in rates else f"{MEASURE_PARENTS[name]}.{name}"
            for name in FLAT_MEASURES
        ],
    )
