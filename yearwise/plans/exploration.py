"""Clean and profile the time series in a release."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from yearwise.operators.correlation import correlation_matrix, correlations_with
from yearwise.operators.distributions import density, histogram
from yearwise.operators.quality import missing_counts
from yearwise.operators.regression_line import fit_line
from yearwise.operators.series import Series
from yearwise.operators.summaries import STATISTICS, describe_series, sorted_values
from yearwise.schema import CSV_HEADERS, MEASURES
from yearwise.sources.scratch import materialize
from yearwise.sources.snapshots import Draft, Snapshot, publish
from yearwise.stores.panel import (
    COUNTRY_KEY,
    filled_series,
    filter_by_country,
    find_rows_missing_required,
    get_valid_series_rows,
    with_trend,
)

# Measures used for summary statistics, distribution plots and the correlation matrix.
SUMMARY_MEASURES = (
    "gdp",
    "population",
    "final_consumption_expenditure",
    "per_capita_gni",
)
PLOT_MEASURES = ("gdp", "population", "final_consumption_expenditure")
CORRELATION_MEASURES = ("gdp", "population", "final_consumption_expenditure", "exports")


def clean_release(panel: DataFrame, target: str) -> Snapshot:
    """Publish a release as ordered, gap-filled ``series``, and rows with missing keys as ``rejected``."""
    tables = {
        "series": filled_series(panel).select(
            "row_id", *COUNTRY_KEY, "year", "position", *MEASURES
        ),
        "rejected": find_rows_missing_required(panel, [*COUNTRY_KEY, "year"]),
    }
    return publish(panel.sparkSession, target, tables)


def explore(panel: DataFrame, target: str, country: str | None = None) -> Snapshot:
    """Run the exploratory analysis for one or all countries and publish one table per chart.

    ``missing`` counts missing values before imputation. ``summary``, ``trend``, ``histograms``,
    ``densities``, ``lag_lines``, ``correlations`` and ``wealth`` describe the imputed series.
    """
    panel = filter_by_country(panel, country)
    trend = with_trend(
        filled_series(
            panel, list(dict.fromkeys(SUMMARY_MEASURES + CORRELATION_MEASURES))
        )
    )
    unfilled = get_valid_series_rows(panel, ["country_id", "currency", *MEASURES])
    null_counts = missing_counts(unfilled, COUNTRY_KEY, list(CSV_HEADERS))
    pending_snapshot = Draft(panel.sparkSession, target)
    staged = pending_snapshot.write({"trend": trend.to_frame(), "missing": null_counts})
    # Statistics, histograms and densities all reuse these partitions.
    values = sorted_values(
        staged["trend"], COUNTRY_KEY, "row_id", SUMMARY_MEASURES
    ).spread()
    values.rows.persist()
    try:
        return pending_snapshot.publish(
            _build_chart_tables(staged["trend"], staged["missing"], values)
        )
    finally:
        values.rows.unpersist()


def _build_chart_tables(
    filled: DataFrame, null_counts: DataFrame, values: Series
) -> dict[str, DataFrame]:
    statistics = materialize(describe_series(values))
    is_plot_measure = col("measure").isin(*PLOT_MEASURES)

    join_keys = [*COUNTRY_KEY, "measure"]
    year_ranges = filled.groupBy(*COUNTRY_KEY).agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    summary = (
        correlations_with(filled, COUNTRY_KEY, "gdp", SUMMARY_MEASURES)
        .join(null_counts.withColumnRenamed("column_name", "measure"), join_keys)
        .join(statistics, join_keys, "left")
        .join(year_ranges, list(COUNTRY_KEY))
        .fillna({"value_count": 0})
        .withColumnRenamed("correlation", "gdp_correlation")
        .select(
            *join_keys,
            "first_year",
            "last_year",
            "missing_count",
            *STATISTICS,
            "gdp_correlation"
        )
    )
    return {
        "summary": summary,
        "histograms": histogram(
            values.where(is_plot_measure), statistics.where(is_plot_measure)
        ),
        "densities": density(
            values.where(is_plot_measure), statistics.where(is_plot_measure)
        ),
        "lag_lines": fit_line(filled, COUNTRY_KEY, "gdp_lag_1", "gdp"),
        "correlations": correlation_matrix(filled, COUNTRY_KEY, CORRELATION_MEASURES),
        "wealth": filled.select(
            "row_id", *COUNTRY_KEY, "year", "per_capita_gni", "population"
        ),
    }
