"""Data profiling queries for the release: gaps, distributions, correlations and autocorrelation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearwise.operators import (
    correlation,
    distributions,
    quality,
    regression_line,
    summaries,
)
from yearwise.operators.ranking import top_k
from yearwise.operators.series import Series
from yearwise.plans.exploration import CORRELATION_MEASURES, PLOT_MEASURES, explore
from yearwise.schema import CSV_HEADERS, MEASURES
from yearwise.sources.scratch import materialize, scratch_folder
from yearwise.sources.tables import read_table
from yearwise.stores.panel import (
    COUNTRY_KEY,
    filled_series,
    get_valid_series_rows,
    tidy,
    with_trend,
)


def _read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wide_panel")


def _get_plot_values_and_stats(
    spark: SparkSession, data_dir: str
) -> tuple[Series, DataFrame]:
    valid_df = get_valid_series_rows(_read_panel(spark, data_dir), PLOT_MEASURES)
    values = summaries.sorted_values(valid_df, COUNTRY_KEY, "row_id", PLOT_MEASURES)
    return values, materialize(summaries.describe_series(values))


def _build_gdp_trend(spark: SparkSession, data_dir: str) -> Series:
    return with_trend(filled_series(_read_panel(spark, data_dir), ["gdp"]))


def explore_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full exploratory analysis and return its summary per country and main measure."""
    return explore(_read_panel(spark, data_dir), scratch_folder(spark, "exploration"))[
        "summary"
    ]


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the release's missing values per country and column, with a total per country."""
    return quality.missing_counts(
        tidy(_read_panel(spark, data_dir)), COUNTRY_KEY, list(CSV_HEADERS)
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and duplicate years per country; either makes a one-row lag differ from a one-year lag."""
    return quality.period_coverage(
        get_valid_series_rows(_read_panel(spark, data_dir), []), COUNTRY_KEY, "year"
    )


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each measure."""
    return summaries.describe(tidy(_read_panel(spark, data_dir)), MEASURES)


def approx_describe_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max and approximate quartiles of each measure per year."""
    valid_year_df = tidy(_read_panel(spark, data_dir)).where("year IS NOT NULL")
    return summaries.approx_describe(valid_year_df, ["year"], MEASURES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's correlation matrix of GDP, population, final consumption and exports."""
    valid_df = get_valid_series_rows(_read_panel(spark, data_dir), CORRELATION_MEASURES)
    return correlation.correlation_matrix(valid_df, COUNTRY_KEY, CORRELATION_MEASURES)


def gdp_correlates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all other measures by their absolute correlation with GDP."""
    other_measures = [name for name in MEASURES if name != "gdp"]
    correlations = correlation.correlations_with(
        tidy(_read_panel(spark, data_dir)), [], "gdp", other_measures
    )
    ranked = top_k(
        correlations, len(other_measures), by=F.abs("correlation"), ties="measure"
    )
    return ranked.select(*correlations.columns, "rank")


def histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-country histograms of observed GDP, population and final consumption."""
    return distributions.histogram(*_get_plot_values_and_stats(spark, data_dir))


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates to overlay on the ``histogram_bins`` histograms."""
    return distributions.density(*_get_plot_values_and_stats(spark, data_dir))


def lag_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress GDP on its lag-1 value per country and return the coefficients and R-squared."""
    return regression_line.fit_line(
        _build_gdp_trend(spark, data_dir).to_frame(), COUNTRY_KEY, "gdp_lag_1", "gdp"
    )


def lag_regression_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each ``lag_regression`` line at 100 points, with a 95% bootstrap confidence band."""
    return regression_line.line_with_confidence_band(
        _build_gdp_trend(spark, data_dir), "gdp_lag_1", "gdp"
    )
