"""Aggregate expressions that safely handle constant values, small samples and nulls.

Constant input is always detected by comparing min and max. A variance merged from partial aggregates
can be nonzero due to rounding error, and the built-in ``corr`` fails on zero variance in ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    signum,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)


def has_multiple_values(value: Column) -> Column:
    """Return whether a group has at least two distinct values, or null if it has no non-null values."""
    return F.min(value) < F.max(value)


def sample_stddev(value: Column) -> Column:
    """Compute the sample standard deviation: null for fewer than two values, exactly 0 for constant input."""
    return when(has_multiple_values(value), stddev_samp(value)).when(
        count(value) > 1, 0.0
    )


def _complete_pairs(x: Column, y: Column) -> tuple[Column, Column]:
    return when(y.isNotNull(), x), when(x.isNotNull(), y)


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs, or null if x or y is constant across them."""
    x, y = _complete_pairs(x, y)
    cov_xy = covar_pop(x, y)
    var_x = covar_pop(x, x)
    var_y = covar_pop(y, y)
    # This form avoids overflow from multiplying the variances and returns exactly 1 when x equals y.
    corr = try_divide(cov_xy, var_x) * sqrt(try_divide(var_x, var_y))
    clamped_corr = when(F.abs(corr) > 1, signum(corr)).otherwise(corr)
    return when(has_multiple_values(x) & has_multiple_values(y), clamped_corr)


def slope_and_intercept(x: Column, y: Column) -> tuple[Column, Column]:
    """Compute the least-squares slope and intercept of y on x, or null for fewer than two distinct x values."""
    x, y = _complete_pairs(x, y)
    raw_slope = try_divide(covar_pop(x, y), covar_pop(x, x))
    slope = when(
        has_multiple_values(x), when(has_multiple_values(y), raw_slope).otherwise(0.0)
    )
    return slope, avg(y) - slope * avg(x)


def _mean_squared_error(label: Column, prediction: Column) -> Column:
    error = label - prediction
    return avg(error * error)


def rmse(label: Column, prediction: Column) -> Column:
    """Compute the root mean squared error."""
    return sqrt(_mean_squared_error(label, prediction))


def r2(label: Column, prediction: Column) -> Column:
    """Compute ``1 - SSE/SST``, which can be negative. A constant label scores 1 if predicted exactly, else 0."""
    mse = _mean_squared_error(label, prediction)
    r_squared = 1 - try_divide(mse, var_pop(label))
    return when(has_multiple_values(label), r_squared).otherwise(
        (mse == 0).cast("double")
    )
