"""The relational store: a country dimension and two fact tables keyed by country and year.

The (country, year) key is unique in each fact table, so a country has at most one row per year.
Joins and aggregations on country id therefore cannot be skewed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring

from yearwise.functions.dates import year_start_text
from yearwise.functions.text import trimmed
from yearwise.operators.joins import filter_by_keys
from yearwise.operators.ranking import first_per_key, highest, with_surrogate_ids
from yearwise.schema import (
    FACT_KEY,
    FLAT_MEASURES,
    INDICATORS,
    MAX_CURRENCY_LENGTH,
    MAX_NAME_LENGTH,
    MEASURES,
    RATES,
    REQUEST_IMF_RATE,
    STORED_IMF_RATE,
)
from yearwise.session import create_empty_df
from yearwise.sources.scratch import materialize
from yearwise.sources.snapshots import OutputSpec, Snapshot
from yearwise.sources.tables import DECLARED_SCHEMAS, partition_by_year, read_table

FACT_TABLES = ("exchange_rates", "economic_indicators")
TABLES = ("countries", *FACT_TABLES)
HIGHEST_IDS = "highest_ids"


@dataclass(frozen=True)
class RelationalStore:
    """The three tables. A row of ``economic_indicators`` is called a record.

    ``highest_ids`` has one row with the highest id that each fact table has ever held, so that the
    id of a deleted row is never given out again.
    """

    countries: DataFrame
    exchange_rates: DataFrame
    economic_indicators: DataFrame
    highest_ids: DataFrame | None = None

    @classmethod
    def of(cls, get_table: Callable[[str], DataFrame]) -> Self:
        """Build a store by calling ``get_table`` with each table name."""
        return cls(*map(get_table, TABLES))

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read a store from a directory of Parquet tables."""
        return cls.of(lambda name: read_table(spark, data_dir, name))

    @classmethod
    def published(cls, snapshot: Snapshot) -> Self:
        """Load a store from a job's published snapshot."""
        store = cls.of(lambda name: snapshot[name])
        return (
            replace(store, highest_ids=snapshot[HIGHEST_IDS])
            if HIGHEST_IDS in snapshot
            else store
        )

    @classmethod
    def empty(cls, spark: SparkSession) -> Self:
        """Create a store of empty tables with the declared schemas."""
        return cls.of(lambda name: create_empty_df(spark, DECLARED_SCHEMAS[name]))

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables by name, with their declared columns in schema order."""
        return {
            name: getattr(self, name).selectExpr(*DECLARED_SCHEMAS[name].names)
            for name in TABLES
        }

    def laid_out(self) -> dict[str, DataFrame | OutputSpec]:
        """Return the tables to publish, with fact tables optimized for reads by year and by country."""
        tables = self.tables()
        return tables | {
            name: partition_by_year(tables[name], "country_id") for name in FACT_TABLES
        }

    def highest_id(self, table: str) -> Column:
        """Return a fact table's id high-water mark as a scalar subquery; new ids must exceed it."""
        ids = getattr(self, table).select("id")
        return highest(
            (
                ids
                if self.highest_ids is None
                else ids.union(self.highest_ids.select(table))
            ),
            "id",
        )

    def facts_among(self, keys: DataFrame) -> Self:
        """Return the store with its fact tables filtered to the (country, year) pairs in ``keys``."""
        return replace(
            self,
            exchange_rates=filter_by_keys(self.exchange_rates, keys, FACT_KEY),
            economic_indicators=filter_by_keys(
                self.economic_indicators, keys, FACT_KEY
            ),
        )

    def records_with_rates(self, how: str = "left") -> DataFrame:
        """Join records to rates on country and year, keeping the ids from both tables."""
        rates = self.exchange_rates.withColumnRenamed("id", "rates_id")
        records = self.economic_indicators.withColumnRenamed("id", "record_id")
        return records.join(rates, list(FACT_KEY), how)

    def with_country(self, facts: DataFrame) -> DataFrame:
        """Add each row's ``country_name`` and ``currency``."""
        return facts.join(self.countries, "country_id")

    def flat_records(self, *extra_columns: str) -> DataFrame:
        """Return the 13-field read model for every record, followed by any stored ``extra_columns``."""
        # Join countries first so that a filter on country name reduces the input to the larger join.
        return self.flattened(self.named_records(), *extra_columns)

    def named_records(self) -> DataFrame:
        """Return every record with its ``record_id`` and ``country`` name, but without rates."""
        column_mapping = {"id": "record_id", "country_name": "country"}
        return self.with_country(self.economic_indicators).withColumnsRenamed(
            column_mapping
        )

    def flattened(self, records: DataFrame, *extra_columns: str) -> DataFrame:
        """Join rates to rows from ``named_records`` and select the read model columns."""
        rates = self.exchange_rates.withColumnsRenamed(
            {"id": "rates_id", STORED_IMF_RATE: REQUEST_IMF_RATE}
        )
        return records.join(rates, list(FACT_KEY), "left").select(
            "record_id",
            "country",
            "year",
            year_start_text(col("year")).alias("date"),
            *FLAT_MEASURES,
            *extra_columns,
        )

    def plus(self, other: Self) -> Self:
        """Return the store with another store's rows appended to each table."""
        return self.of(
            lambda name: getattr(self, name).unionByName(getattr(other, name))
        )


def find_new_rows(
    store: RelationalStore, panel: DataFrame, order_by: Sequence[str]
) -> RelationalStore:
    """Return a wide panel's rows to insert into each table: the first per new key, by ``order_by``.

    Names and currencies are trimmed and truncated to the length limits. Fact rows get ids above the
    existing ones. The merge is idempotent: merging the same panel again adds no rows.
    """
    deduplicated = first_per_key(
        panel.select(*FACT_KEY, *order_by, *MEASURES), FACT_KEY, order_by
    )
    staged_rows = materialize(
        with_surrogate_ids(deduplicated, "ticket", lit(0), FACT_KEY)
    )

    def find_new_facts(table: str, measures: Sequence[str]) -> DataFrame:
        new_rows = staged_rows.join(getattr(store, table), list(FACT_KEY), "left_anti")
        return new_rows.select(
            (store.highest_id(table) + col("ticket")).alias("id"), *FACT_KEY, *measures
        )

    panel_countries = first_per_key(
        panel.select("country_id", *order_by, "country_name", "currency"),
        ["country_id"],
        order_by,
    )
    new_countries = panel_countries.join(
        store.countries, "country_id", "left_anti"
    ).select(
        "country_id",
        substring(trimmed("country_name"), 1, MAX_NAME_LENGTH).alias("country_name"),
        substring(trimmed("currency"), 1, MAX_CURRENCY_LENGTH).alias("currency"),
    )
    return RelationalStore(
        new_countries,
        find_new_facts("exchange_rates", RATES),
        find_new_facts("economic_indicators", INDICATORS),
    )
