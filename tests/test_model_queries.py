"""Test model-fitting and approximate queries against NumPy or expected invariants."""

import datetime

import numpy as np
import pandas as pd
import pytest
from tests.support.tables import run_duckdb_query
from yearwise.queries import common_sql, profiles, series_sql
from yearwise.schema import FLAT_MEASURES, MEASURES


def query_to_pandas(data_dir, statement):
    return pd.DataFrame(run_duckdb_query(data_dir, statement))


def load_train_test_split(data_dir):
    pdf = query_to_pandas(data_dir, series_sql.CHRONOLOGICAL_SPLIT)
    return pdf[pdf.split == "train"], pdf[pdf.split == "test"]


def fit_least_squares(train_pdf, features, label):
    """Fit ordinary least squares on standardized features and return a prediction function."""
    features = list(features)
    means = train_pdf[features].mean()
    scales = train_pdf[features].std(ddof=0).replace(0, 1)

    def build_design_matrix(pdf):
        return np.column_stack([np.ones(len(pdf)), (pdf[features] - means) / scales])

    weights = np.linalg.lstsq(
        build_design_matrix(train_pdf), train_pdf[label], rcond=1e-12
    )[0]
    return lambda pdf: build_design_matrix(pdf) @ weights


def rmse(actual, predicted):
    return float(np.sqrt(np.mean((actual - predicted) ** 2)))


@pytest.mark.query(run=profiles.approx_describe_by_year)
def test_approx_describe_by_year(result, data_dir):
    panel_pdf = query_to_pandas(
        data_dir, f"WITH {common_sql.PANEL_CTE} SELECT * FROM tidy"
    )
    groups = (
        panel_pdf.melt("year", list(MEASURES)).dropna().groupby(["year", "variable"])
    )
    rows = list(result.to_pandas().itertuples())
    assert len(rows) == groups.ngroups
    for row in rows:
        values = groups.get_group((row.year, row.measure)).value
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.min_value <= row.q1 <= row.median <= row.q3 <= row.max_value
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


@pytest.mark.query(run=profiles.lag_regression_band)
def test_lag_regression_band(result, data_dir):
    trend_pdf = query_to_pandas(data_dir, series_sql.TREND_FEATURES)
    country_groups = trend_pdf.dropna(subset=["gdp_lag_1"]).groupby("country_name")
    bands_pdf = result.sort_by("point").to_pandas()
    assert set(bands_pdf.country_name) == {
        name for name, group in country_groups if group.gdp_lag_1.nunique() > 1
    }

    rng, within_bounds = np.random.default_rng(0), []
    for name, band in bands_pdf.groupby("country_name"):
        x, y = country_groups.get_group(name)[["gdp_lag_1", "gdp"]].to_numpy().T
        grid = np.linspace(x.min(), x.max(), 100)
        tolerance = 1e-9 * np.abs(y).max()
        np.testing.assert_allclose(band.x, grid, atol=tolerance)
        np.testing.assert_allclose(
            band.fitted, np.polynomial.Polynomial.fit(x, y, 1)(grid), atol=tolerance
        )

        sample_indices = rng.integers(len(x), size=(5000, len(x)))
        sample_indices = sample_indices[np.ptp(x[sample_indices], axis=1) > 0]
        mean_x = x[sample_indices].mean(axis=1, keepdims=True)
        mean_y = y[sample_indices].mean(axis=1, keepdims=True)
        dx = x[sample_indices] - mean_x
        dy = y[sample_indices] - mean_y
        bootstrap_fits = mean_y + ((dx * dy).sum(axis=1) / (dx * dx).sum(axis=1))[
            :, None
        ] * (grid - mean_x)
        low_min, low_max, high_min, high_max = np.percentile(
            bootstrap_fits, [0.5, 6, 94, 99.5], axis=0
        )
        low_within_bounds = band.band_low.between(
            low_min - tolerance, low_max + tolerance
        )
        within_bounds.append(
            low_within_bounds
            & band.band_high.between(high_min - tolerance, high_max + tolerance)
        )
    assert np.mean(within_bounds) >= 0.98
