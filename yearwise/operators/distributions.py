"""Histograms and kernel density estimates as DataFrames for plotting.

Both take the series returned by ``sorted_values`` and their statistics from ``describe_series``.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    posexplode,
    sequence,
    sqrt,
    try_divide,
    when,
)

from yearwise.functions.search import last_index_where
from yearwise.operators.series import Series

DENSITY_POINTS = 200
# Spark uses whole-stage codegen for an aggregate only if it has at most 100 columns, keys included.
_POINTS_PER_BLOCK = 50
# Twice the square root of any row count stays far below this.
_MAX_BINS = 1 << 29


def automatic_bin_count() -> Column:
    """Return the Freedman-Diaconis bin count, clamped between Sturges' count and 2 * sqrt(n)."""
    count = col("value_count")
    value_range = col("max_value") - col("min_value")
    # The bit length of n - 1 is ceil(log2(n)), free of rounding errors at powers of two.
    sturges = length(F.bin(count - 1)) + 1
    freedman_diaconis = try_divide(
        value_range * cbrt(count), 2 * (col("q3") - col("q1"))
    )
    num_bins = greatest(sturges, ceil(least(2 * sqrt(count), freedman_diaconis)))
    return when(value_range == 0, 1).otherwise(num_bins).cast("int")


def histogram(series: Series, stats_df: DataFrame) -> DataFrame:
    """Count each series' values in equal-width bins, including empty ones; only the last is right-inclusive.

    A constant series has one bin of width 1 around its value.
    """
    keys = list(series.keys)
    padding = when(col("min_value") == col("max_value"), 0.5).otherwise(0.0)
    bin_params_df = stats_df.select(
        *keys,
        automatic_bin_count().alias("_bins"),
        (col("min_value") - padding).alias("_low"),
        (col("max_value") + padding).alias("_high"),
    ).withColumn("_width", (col("_high") - col("_low")) / col("_bins"))
    value = col("value")
    last_bin = col("_bins") - 1

    def lower_edge(index: Column) -> Column:
        return col("_low") + index * col("_width")

    def is_in_or_above_bin(index: Column) -> Column:
        return (index <= last_bin) & (lower_edge(index) <= value)

    # Division finds the bin unless rounding puts it on the wrong side of an edge.
    estimated_bin = least(
        try_divide(value - col("_low"), "_width").try_cast("int"), last_bin
    )
    verified_bin = when(
        is_in_or_above_bin(estimated_bin) & ~is_in_or_above_bin(estimated_bin + 1),
        estimated_bin,
    )
    counts_df = (
        series.attach(bin_params_df)
        .rows.groupBy(
            *keys,
            verified_bin.otherwise(
                last_index_where(is_in_or_above_bin, _MAX_BINS)
            ).alias("bin"),
        )
        .agg(F.count("*").alias("value_count"))
    )

    index = col("bin")
    bins_df = bin_params_df.withColumn("bin", explode(sequence(lit(0), last_bin)))
    return bins_df.join(counts_df, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        lower_edge(index).alias("lower_edge"),
        when(index == last_bin, col("_high"))
        .otherwise(lower_edge(index + 1))
        .alias("upper_edge"),
        coalesce("value_count", lit(0)).alias("value_count"),
    )


def _join_shape_params(series: Series, params_df: DataFrame) -> Series:
    """Shuffle hash join each segment to its row of ``params_df``, so that no task buffers and sorts the values."""
    segment_params_df = series.cuts.replicate(params_df) if series.cuts else params_df
    return Series(series.rows, series.partition_keys, series.order).attach(
        segment_params_df.hint("shuffle_hash")
    )


def density(
    series: Series, stats_df: DataFrame, num_points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth, from each series' minimum to its maximum.

    ``scaled_count`` is the density scaled to the series' histogram counts. Constant series are
    excluded. Each grid point is a plain sum over the values, so per-segment partial sums can be combined.
    """
    count = col("value_count")
    value_range = col("_extent")
    bandwidth = col("_bandwidth")
    params_df = stats_df.where("min_value < max_value").select(
        *series.keys,
        "value_count",
        "min_value",
        (col("max_value") - col("min_value")).alias("_extent"),
        (col("stddev") * F.pow(count, -1 / 5)).alias("_bandwidth"),
        automatic_bin_count().alias("_bins"),
    )

    # Rescale to grid units, so that the grid points lie at 0, 1, 2 and so on.
    step = value_range / (num_points - 1)
    grid_cols = {
        "_at": (col("value") - col("min_value")) / step,
        "_decay": F.pow(step / bandwidth, 2) / 2,
    }
    block_points = [
        f"(_first_point + {i}D)" for i in range(min(num_points, _POINTS_PER_BLOCK))
    ]
    kernel_sums = ", ".join(
        f"sum(exp((_at - {point}) * ({point} - _at) * _decay))"
        for point in block_points
    )
    density_value = col("_sum") / (count * bandwidth * math.sqrt(2 * math.pi))
    return (
        _join_shape_params(series.spread(), params_df)
        .with_columns(grid_cols)
        .select(
            "*",
            explode(lit(list(range(0, num_points, _POINTS_PER_BLOCK)))).alias(
                "_first_point"
            ),
        )
        .groupBy(*params_df.columns, "_first_point")
        .agg(expr(f"array({kernel_sums})").alias("_sums"))
        .select(
            *params_df.columns,
            "_first_point",
            posexplode("_sums").alias("_offset", "_sum"),
        )
        .withColumn("point", col("_first_point") + col("_offset"))
        .where(col("point") < num_points)
        .select(
            *series.keys,
            "point",
            (col("min_value") + col("point") * value_range / (num_points - 1)).alias(
                "x"
            ),
            density_value.alias("density"),
            (density_value * count * value_range / col("_bins")).alias("scaled_count"),
        )
    )
