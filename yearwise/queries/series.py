"""Gap filling and feature engineering queries for time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, xxhash64

from yearwise.models.experiment import model_table
from yearwise.operators import gaps
from yearwise.operators.cleaning import all_not_null, clean_numbers
from yearwise.operators.features import FeatureConfig, add_lag_features, build_features
from yearwise.operators.series import Series
from yearwise.plans.exploration import clean_release
from yearwise.schema import RATES
from yearwise.sources.scratch import scratch_folder
from yearwise.sources.tables import read_table
from yearwise.stores.panel import (
    document_series,
    filled_series,
    panel_series,
    with_trend,
)

_PANEL_ROW = ("row_id", "country_name", "year")
_DOCUMENT = ("id", "country_name", "year")


def _read_document_series(
    spark: SparkSession, data_dir: str, measures: Sequence[str]
) -> Series:
    return document_series(read_table(spark, data_dir, "economic_records"), measures)


def clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release as ordered series with gaps filled in all 22 measures."""
    panel = read_table(spark, data_dir, "wide_panel")
    return clean_release(panel, scratch_folder(spark, "series"))["series"]


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's gap-filled GDP with its lag-1 value and five-row moving average."""
    trend = with_trend(
        filled_series(read_table(spark, data_dir, "wide_panel"), ["gdp"])
    )
    return trend.select(*_PANEL_ROW, "gdp", "gdp_lag_1", "gdp_ma_5")


def wealth_vs_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled GNI per capita and population by country and year."""
    measures = ["per_capita_gni", "population"]
    filled = filled_series(read_table(spark, data_dir, "wide_panel"), measures)
    return filled.select(*_PANEL_ROW, *measures)


def fill_across_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled model's inputs with a global row position and gaps filled across countries."""
    measures = [
        "population",
        *RATES,
        "per_capita_gni",
        "exports",
        "imports",
        "gni_usd",
        "gdp",
    ]
    series = panel_series(read_table(spark, data_dir, "wide_panel"), measures)
    return gaps.fill_across_series(series, measures).select(
        *_PANEL_ROW, "position", *measures
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four-feature model table with each row's train/test split and training fold."""
    return model_table(read_table(spark, data_dir, "wide_panel"))


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate four measures in each document series, preserving leading nulls."""
    measures = ["gdp", "population", "final_consumption_expenditure", "per_capita_gni"]
    filled = gaps.interpolate(
        _read_document_series(spark, data_dir, measures), measures, fill_start=False
    )
    return filled.select(*_DOCUMENT, *measures)


def forward_backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's GDP and exports with forward fill, backward fill, and both in that order."""
    measures = ("gdp", "exports")
    with_neighbours = _read_document_series(spark, data_dir, measures).with_nearest(
        measures
    )
    suffixes_by_method = {
        "forward": ["before"],
        "backward": ["after"],
        "filled": ["before", "after"],
    }
    filled_columns = [
        coalesce(name, *[f"{name}_{suffix}" for suffix in suffixes]).alias(
            f"{name}_{method}"
        )
        for name in measures
        for method, suffixes in suffixes_by_method.items()
    ]
    return with_neighbours.select(*_DOCUMENT, *filled_columns)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in its series and GDP lagged by one, three and seven rows."""
    lagged = add_lag_features(
        _read_document_series(spark, data_dir, ["gdp"]), "gdp", lags=[1, 3, 7]
    )
    numbered = lagged.with_position("position")
    return numbered.select(
        *_DOCUMENT, "position", "gdp", "gdp_lag_1", "gdp_lag_3", "gdp_lag_7"
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's 3-, 5- and 7-row GDP moving averages and the mean of the 5 preceding rows."""
    with_averages = add_lag_features(
        _read_document_series(spark, data_dir, ["gdp"]),
        "gdp",
        windows=[3, 5, 7],
        prior_windows=[5],
    )
    return with_averages.select(
        *_DOCUMENT, "gdp", "gdp_ma_3", "gdp_ma_5", "gdp_ma_7", "gdp_prior_ma_5"
    )


def event_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the models' preprocessing to each user's time series of event values."""
    # Break ties between exact duplicates by file path and row index, so a run of them can be split into chunks.
    tiebreaker = xxhash64("_metadata.file_path", "_metadata.row_index").alias("place")
    events = read_table(spark, data_dir, "events").where(
        "user_id IS NOT NULL AND ts IS NOT NULL"
    )
    events = clean_numbers(
        events.select("event_id", "user_id", "ts", "value", tiebreaker), ["value"]
    )
    series = Series.of(
        events.withColumn("observed", col("value")),
        ["user_id"],
        ["ts", "event_id", "observed", "place"],
    )
    config = FeatureConfig(timestamp_col="ts", target_col="value")
    complete_rows = build_features(series, config).where(
        all_not_null(config.built_features)
    )
    return complete_rows.select(
        "event_id", "user_id", "ts", "value", *config.built_features
    )
