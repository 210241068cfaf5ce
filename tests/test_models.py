"""Test model fitting on small datasets with known or brute-force solutions."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from yearwise.models.linear import fit_linear
from yearwise.operators.series import Series
from yearwise.schema import WIDE_PANEL
from yearwise.sources.tables import read_table


def brute_force_tree_predictions(x, y, x_test, max_depth=np.inf, min_samples_split=2):
    """Fit a regression tree by exhaustive split search and return its predictions for x_test."""
    splits = [
        (
            np.var(y[left_mask]) * left_mask.sum()
            + np.var(y[~left_mask]) * (~left_mask).sum(),
            feature,
            threshold,
        )
        for feature, values in enumerate(map(np.unique, x.T))
        for threshold in (values[1:] + values[:-1]) / 2
        for left_mask in [x[:, feature] <= threshold]
    ]
    predictions = np.full(len(x_test), y.mean())
    if splits and max_depth > 0 and len(y) >= min_samples_split and np.ptp(y) > 0:
        min_sse = min(splits)[0]
        _, feature, threshold = next(
            split for split in splits if split[0] <= min_sse + 1e-12
        )
        for compare in (np.less_equal, np.greater):
            train_mask = compare(x[:, feature], threshold)
            test_mask = compare(x_test[:, feature], threshold)
            predictions[test_mask] = brute_force_tree_predictions(
                x[train_mask],
                y[train_mask],
                x_test[test_mask],
                max_depth - 1,
                min_samples_split,
            )
    return predictions


@pytest.fixture(scope="module")
def table():
    rng, num_rows = np.random.default_rng(5), 240
    pdf = pd.DataFrame(
        {"a": rng.integers(0, 12, num_rows) * 1.0, "b": rng.random(num_rows).round(1)}
    )
    pdf["y"] = pdf.a**2 + 20 * pdf.b + rng.normal(size=num_rows)
    fold = pd.Series([0, 1, 2, None] * (num_rows // 4), dtype="Int32")
    return pdf.assign(
        id=range(num_rows),
        fold=fold,
        series=np.where(np.arange(num_rows) < 200, "long", "short"),
    )


def test_fit_linear_handles_constant_and_collinear_features(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(
        {"a": rng.normal(size=50), "b": rng.normal(size=50) * 1e9, "flat": 0.1}
    )
    pdf = pdf.assign(twin=pdf.a * 2, y=3 * pdf.a - 2e-9 * pdf.b + 5)
    df = spark.createDataFrame(pdf)
    features = ["a", "twin", "flat", "b"]
    model = fit_linear(df, features, "y")
    assert (model.weights[2], model.scaler.scales[2]) == (0, 1)
    np.testing.assert_allclose(
        df.select(model.score(features)).toPandas().iloc[:, 0], pdf.y, atol=1e-6
    )
    assert fit_linear(df, ["flat"], "y").intercept == pytest.approx(pdf.y.mean())
    with pytest.raises(ValueError, match="no complete rows"):
        fit_linear(df.limit(0), features, "y")
