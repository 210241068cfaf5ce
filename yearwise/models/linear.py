"""Standardizing features and fitting least-squares models, pooled or one per series."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    exp,
    expr,
    lit,
    pandas_udf,
    stddev_pop,
    when,
)

from yearwise.functions.statistics import r2, rmse, has_multiple_values
from yearwise.functions.text import quoted
from yearwise.operators.series import Series

# A feature correlation matrix with a smaller determinant is treated as singular (no unique solution).
MIN_DETERMINANT = 1e-10
# An error below this fraction of the mean label is rounding noise.
NEGLIGIBLE_ERROR = 1e-7


def _double_literal(value: float) -> str:
    return f"({float(value)!r}D)"


@dataclass(frozen=True)
class Scaler:
    """The mean and the scale of each feature, in feature order."""

    means: Sequence[float]
    scales: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Self:
        """Compute means and population standard deviations; a constant feature gets scale 1 and maps to 0."""
        return cls.from_spreads(_feature_stats(df, features))

    @classmethod
    def from_spreads(cls, stats: Sequence[tuple[float, float]]) -> Self:
        """Build a scaler from each feature's mean and standard deviation."""
        return cls([mean for mean, _ in stats], [stddev or 1.0 for _, stddev in stats])

    def terms(self, columns: Sequence[str]) -> list[str]:
        """Return SQL expressions that standardize the columns."""
        return [
            f"(({quoted(name)} - {_double_literal(mean)}) / {_double_literal(scale)})"
            for name, mean, scale in zip(columns, self.means, self.scales, strict=True)
        ]

    def transform(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add each standardized feature as ``z_<feature>``."""
        scaled = zip(features, self.terms(features))
        return df.withColumns({f"z_{name}": expr(term) for name, term in scaled})


def _feature_stats(df: DataFrame, columns: Sequence[str]) -> list[tuple[float, float]]:
    """Return each column's mean and population standard deviation, both exact for a constant column."""
    stats = df.agg(
        *[
            when(
                has_multiple_values(value), array(avg(value), stddev_pop(value))
            ).otherwise(array(F.min(value), lit(0.0)))
            for value in map(col, columns)
        ]
    ).first()
    if any(mean is None for mean, _ in stats):
        raise ValueError("There are no complete rows to learn from")
    return [tuple(column_stats) for column_stats in stats]


@dataclass(frozen=True)
class LinearModel:
    """A ``linear`` regressor or a ``logistic`` classifier, applied as a column expression."""

    weights: Sequence[float]
    intercept: float
    scaler: Scaler | None = None
    kind: str = "linear"

    def score(self, columns: Sequence[str]) -> Column:
        """Return the intercept plus the weighted, optionally standardized features; null if any feature is null."""
        terms = self.scaler.terms(columns) if self.scaler else map(quoted, columns)
        weighted = [
            f"{_double_literal(weight)} * {term}"
            for weight, term in zip(self.weights, terms, strict=True)
        ]
        return expr(" + ".join([_double_literal(self.intercept), *weighted]))

    def prediction(self, score: Column) -> Column:
        """Return the score for a regressor; for a classifier, 1 if the score is positive and 0 otherwise."""
        return (score > 0).cast("double") if self.kind == "logistic" else score

    def confidence(self, score: Column) -> Column:
        """Return the probability of the predicted class, or null for a regressor."""
        return (
            1 / (1 + exp(-F.abs(score)))
            if self.kind == "logistic"
            else lit(None).cast("double")
        )


def fit_linear(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit ordinary least squares with an intercept on standardized features.

    Constant features get weight 0 and are excluded from the fit, as they would make the system singular.
    """
    *stats, (mean_label, _) = _feature_stats(df, [*features, label])
    scaler = Scaler.from_spreads(stats)
    nonconstant_cols = [
        f"z_{name}" for name, (_, stddev) in zip(features, stats) if stddev
    ]
    if not nonconstant_cols:
        return LinearModel([0.0] * len(features), mean_label, scaler)
    assembler = VectorAssembler(inputCols=nonconstant_cols, outputCol="features")
    # tol and maxIter matter only if collinear features force a fallback to the iterative solver.
    regression = LinearRegression(
        labelCol=label, solver="normal", regParam=0.0, tol=1e-15, maxIter=10_000
    )
    model = regression.fit(assembler.transform(scaler.transform(df, features)))
    weights = dict(zip(nonconstant_cols, model.coefficients.toArray().tolist()))
    return LinearModel(
        [weights.get(f"z_{name}", 0.0) for name in features], model.intercept, scaler
    )


def _solve_normal_equations(covariances: pd.Series) -> pd.DataFrame:
    """Return the weights and feature correlation determinant for each [cov(X, X) | cov(X, y)] matrix."""
    systems = np.array([np.stack(rows) for rows in covariances])
    stddevs = np.sqrt(np.einsum("sii->si", systems[:, :, :-1]))
    inv_stddevs = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
    correlations = np.nan_to_num(
        systems[:, :, :-1] * inv_stddevs[:, :, None] * inv_stddevs[:, None, :]
    )
    pseudoinverse = np.linalg.pinv(correlations, rcond=1e-13, hermitian=True)
    weights = (
        np.einsum("sij,sj->si", pseudoinverse, systems[:, :, -1] * inv_stddevs)
        * inv_stddevs
    )
    return pd.DataFrame(
        {"weights": list(weights), "determinant": np.linalg.det(correlations)}
    )


def fit_per_series(series: Series, features: Sequence[str], label: str) -> DataFrame:
    """Fit a separate least-squares model with an intercept for each series.

    Spark aggregates the covariances, so a series of any length is reduced to one small linear system.
    Constant or collinear features give the minimum-norm solution and a ``determinant`` near 0.
    """

    def covariance_sql(a: str, b: str) -> str:
        a, b = quoted(a), quoted(b)
        return f"IF(min({a}) < max({a}) AND min({b}) < max({b}), covar_pop({min(a, b)}, {max(a, b)}), 0)"

    system_sql = ", ".join(
        f"array({', '.join(covariance_sql(a, b) for b in (*features, label))})"
        for a in features
    )
    solve_udf = pandas_udf(
        _solve_normal_equations, "weights array<double>, determinant double"
    )
    return (
        series.summarize(
            array(*map(avg, features)).alias("means"),
            avg(label).alias("mean_label"),
            expr(f"array({system_sql})").alias("system"),
        )
        .withColumn("solution", solve_udf("system"))
        .select(*series.keys, "means", "mean_label", "solution.*")
    )


def evaluate_per_series(
    series: Series, features: Sequence[str], label: str
) -> DataFrame:
    """Fit each series on its ``train`` rows and compute ``rmse`` and ``r2`` on its ``test`` rows.

    ``fitted`` is true if the solution is unique and there are more training rows than parameters.
    """
    is_train = col("split") == "train"
    models = fit_per_series(series.where(is_train), features, label)
    prediction = col("mean_label") + sum(
        col("weights")[i] * (col(name) - col("means")[i])
        for i, name in enumerate(features)
    )
    actual = when(~is_train, col(label))
    is_exact_fit = rmse(actual, prediction) < NEGLIGIBLE_ERROR * avg(actual)
    is_fitted = (count_if(is_train) > len(features) + 1) & (
        F.max("determinant") > MIN_DETERMINANT
    )
    return series.attach(models, "left").summarize(
        count_if(is_train).alias("train_rows"),
        count_if(~is_train).alias("test_rows"),
        is_fitted.alias("fitted"),
        when(is_exact_fit, 0.0).otherwise(rmse(actual, prediction)).alias("rmse"),
        when(is_exact_fit & ~has_multiple_values(actual), 1.0)
        .otherwise(r2(actual, prediction))
        .alias("r2"),
    )
