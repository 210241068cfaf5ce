"""Cleaning of the released wide panel, and per-country time series from the panel and both stores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from yearwise.functions.dates import year_start
from yearwise.functions.text import trimmed
from yearwise.operators.cleaning import clean_numbers, first_missing_reason, trim_values
from yearwise.operators.features import add_lag_features
from yearwise.operators.gaps import interpolate
from yearwise.operators.series import Series
from yearwise.schema import (
    FACT_KEY,
    FLAT_MEASURES,
    MEASURES,
    REQUEST_IMF_RATE,
    STORED_IMF_RATE,
)
from yearwise.stores.documents import flat_records
from yearwise.stores.relational import RelationalStore

COUNTRY_KEY = ("country_name",)

_FLAT_MEASURE_NAMES = tuple(FLAT_MEASURES)
_HAS_COUNTRY_AND_YEAR = "country_name IS NOT NULL AND year IS NOT NULL"


def tidy(panel: DataFrame) -> DataFrame:
    """Trim country names and normalize missing numbers to null, keeping all rows."""
    return clean_numbers(trim_values(panel, COUNTRY_KEY), MEASURES)


def filter_by_country(panel: DataFrame, country: str | None) -> DataFrame:
    """Filter by trimmed country name, or return all rows if ``country`` is None."""
    return (
        panel
        if country is None
        else panel.where(trimmed("country_name") == trimmed(lit(country)))
    )


def get_valid_series_rows(
    panel: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the cleaned rows that have the country name and year required for a series."""
    return tidy(panel.where(_HAS_COUNTRY_AND_YEAR)).selectExpr(
        "row_id", *COUNTRY_KEY, "year", *measures
    )


def find_rows_missing_required(
    panel: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Return rows with a null in any required column, adding a ``reason`` column."""
    return panel.withColumn("reason", first_missing_reason(required_columns)).where(
        "reason IS NOT NULL"
    )


def panel_series(panel: DataFrame, measures: Sequence[str] = MEASURES) -> Series:
    """Build per-country series ordered by year; duplicate years are kept in file order."""
    return Series.of(
        get_valid_series_rows(panel, measures), COUNTRY_KEY, ["year", "row_id"]
    )


def filled_series(panel: DataFrame, measures: Sequence[str] = MEASURES) -> Series:
    """Return ``panel_series`` with gaps interpolated and leading and trailing nulls filled."""
    return interpolate(panel_series(panel, measures), measures)


def with_trend(series: Series) -> Series:
    """Add lagged GDP and the five-row moving average, as ``gdp_lag_1`` and ``gdp_ma_5``."""
    return add_lag_features(series, "gdp", lags=[1], windows=[5])


def _select_flat_with_date(
    df: DataFrame, columns: Sequence[str], measures: Sequence[str] = _FLAT_MEASURE_NAMES
) -> DataFrame:
    renamed = df.withColumnRenamed(STORED_IMF_RATE, REQUEST_IMF_RATE)
    return renamed.select(*columns, year_start(col("year")).alias("date"), *measures)


def flat_panel_series(panel: DataFrame) -> Series:
    """Build a release's series with the columns saved models expect: the flat measures and ``date``."""
    order_by = ["year", "row_id"]
    return Series.of(
        _select_flat_with_date(get_valid_series_rows(panel), [*COUNTRY_KEY, *order_by]),
        COUNTRY_KEY,
        order_by,
    )


def record_series(store: RelationalStore) -> Series:
    """Build a series of the flat measures and ``date`` per country id in the relational store."""
    records = _select_flat_with_date(store.records_with_rates(), FACT_KEY)
    return Series.of(records, ["country_id"], ["year"], like=store.economic_indicators)


def document_series(
    documents: DataFrame, measures: Sequence[str] = _FLAT_MEASURE_NAMES
) -> Series:
    """Build a series of the flat measures and ``date`` per exact country name in the document store.

    Duplicate years are kept, ordered by id.
    """
    records = flat_records(documents.where(_HAS_COUNTRY_AND_YEAR)).withColumnRenamed(
        "country", "country_name"
    )
    order_by = ["year", "id"]
    return Series.of(
        _select_flat_with_date(records, [*COUNTRY_KEY, *order_by], measures),
        COUNTRY_KEY,
        order_by,
    )
