"""Summary statistics with exact or approximate quartiles.

Spark's exact ``percentile`` holds all of a group's values in one task. The exact quartiles here
are computed from the ranks of a ``Series`` sorted by value instead. Large groups are first bucketed
into a histogram, so that only the values near their quartiles are ranked.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    col,
    exists,
    floor,
    lit,
    log10,
    percentile_approx,
    signum,
    sqrt,
    var_pop,
    when,
)

from yearwise.functions.statistics import sample_stddev
from yearwise.operators.series import Series
from yearwise.sources.scratch import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
STATISTICS = ("value_count", "mean", "stddev", "min_value", *QUARTILES, "max_value")

# This sketch accuracy limits a quantile's relative rank error to 1/2000.
SKETCH_ACCURACY = 2000
BUCKETS_PER_DECADE = 100


def unpivot_measures(
    df: DataFrame, id_columns: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot to long format: ``id_columns``, ``measure`` and its non-null ``value`` as a double."""
    unpivoted_df = df.unpivot(list(id_columns), list(measures), "measure", "value")
    return unpivoted_df.where("value IS NOT NULL").withColumn(
        "value", col("value").cast("double")
    )


def sorted_values(
    df: DataFrame, keys: Sequence[str], row_id: str, measures: Sequence[str]
) -> Series:
    """Build one series per group and measure, with values in ascending order."""
    unpivoted_df = unpivot_measures(df, [*keys, row_id], measures)
    return Series.of(unpivoted_df, [*keys, "measure"], ["value", row_id])


def _quartiles(rank: Column, frequency: Column, count: Column) -> list[Column]:
    """Interpolate the quartiles of ``count`` values, where each row spans ``frequency`` ranks from ``rank``."""

    def get_value_at(target_rank: Column) -> Column:
        return F.max(
            when(target_rank.between(rank, rank + frequency - 1), col("value"))
        )

    quartiles = []
    for name, probability in QUARTILES.items():
        quartile_rank = (count - 1) * probability
        low = get_value_at(floor(quartile_rank))
        high = get_value_at(ceil(quartile_rank))
        quartiles.append((low + (high - low) * F.max(quartile_rank % 1)).alias(name))
    return quartiles


def describe_series(series: Series) -> DataFrame:
    """Compute exact ``STATISTICS`` for each series from ``sorted_values``. Only short series are fully sorted."""
    if not (series.cuts and series.keys):
        return _describe_by_rank(series)
    short_series = Series(
        series.where(~series.is_cut).to_frame(), series.keys, series.order
    )
    long_series_df = series.cuts.long_series(series.rows).select(*series.keys, "value")
    return _describe_by_rank(short_series).unionByName(
        checkpoint(_describe_by_bucket(long_series_df, series.keys))
    )


def _describe_by_rank(series: Series) -> DataFrame:
    return series.with_position("_rank", length="_count").summarize(
        F.count("*").alias("value_count"),
        avg("value").alias("mean"),
        sample_stddev(col("value")).alias("stddev"),
        F.min("value").alias("min_value"),
        *_quartiles(col("_rank"), lit(1), col("_count")),
        F.max("value").alias("max_value"),
    )


def _magnitude_buckets(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a fine-grained log-scale histogram per group, including each bucket's first rank."""
    value = col("value")
    bucket_size = col("_size")
    group_window = Window.partitionBy(*keys)
    return (
        values_df.groupBy(
            *keys, signum(value), floor(log10(F.abs(value)) * BUCKETS_PER_DECADE)
        )
        .agg(
            F.count("*").alias("_size"),
            avg(value).alias("_mean"),
            var_pop(value).alias("_variance"),
            F.min(value).alias("_low"),
            F.max(value).alias("_high"),
        )
        .select(*keys, "_size", "_mean", "_variance", "_low", "_high")
        .withColumns(
            {
                "_first_rank": F.sum(bucket_size).over(group_window.orderBy("_low"))
                - bucket_size,
                "value_count": F.sum(bucket_size).over(group_window),
                "mean": F.sum(bucket_size * col("_mean")).over(group_window)
                / F.sum(bucket_size).over(group_window),
            }
        )
    )


def _describe_by_bucket(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact ``STATISTICS`` for a bounded number of groups in two scans, without a full sort.

    The first scan builds a histogram, whose bucket count is bounded by the range of doubles.
    The second ranks only the values in buckets that contain a quartile: at most six per group.
    """
    buckets_df = checkpoint(_magnitude_buckets(values_df, keys))
    count = col("value_count")
    first_rank = col("_first_rank")
    bucket_size = col("_size")

    sum_of_squares = F.sum(
        bucket_size * (col("_variance") + F.pow(col("_mean") - col("mean"), 2))
    )
    stddev = when(
        F.min("_low") < F.max("_high"), sqrt(sum_of_squares / (count - 1))
    ).when(count > 1, 0.0)
    moments_df = buckets_df.groupBy(*keys, "value_count", "mean").agg(
        stddev.alias("stddev"),
        F.min("_low").alias("min_value"),
        F.max("_high").alias("max_value"),
    )

    quartile_ranks = array(
        *[(count - 1) * probability for probability in QUARTILES.values()]
    )
    quartile_buckets_df = buckets_df.where(
        exists(
            quartile_ranks,
            lambda rank: (rank > first_rank - 1) & (rank < first_rank + bucket_size),
        )
    )
    frequencies_df = (
        values_df.join(broadcast(quartile_buckets_df), list(keys))
        .where("value BETWEEN _low AND _high")
        .groupBy(*keys, "value_count", "_first_rank", "value")
        .agg(F.count("*").alias("_copies"))
    )
    bucket_series = Series.of(
        checkpoint(frequencies_df), [*keys, "_first_rank"], ["value"]
    )
    quartiles_df = (
        bucket_series.with_sum_before("_rank", col("_copies"))
        .rows.groupBy(*keys)
        .agg(*_quartiles(first_rank + col("_rank"), col("_copies"), count))
    )
    return moments_df.join(quartiles_df, list(keys))


def describe(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute exact ``STATISTICS`` per measure over a whole table in two scans, without a full sort."""
    measures_df = df.sparkSession.tvf.explode(lit(list(measures))).toDF("measure")
    stats_df = measures_df.join(
        _describe_by_bucket(unpivot_measures(df, [], measures), ["measure"]),
        "measure",
        "left",
    )
    return stats_df.fillna({"value_count": 0}).select("measure", *STATISTICS)


def approx_describe(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the count, min, max and approximate quartiles per group and measure in one pass."""
    approx_quartiles = percentile_approx(
        "value", list(QUARTILES.values()), SKETCH_ACCURACY
    )
    return (
        unpivot_measures(df, keys, measures)
        .groupBy(*keys, "measure")
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            *[approx_quartiles[i].alias(name) for i, name in enumerate(QUARTILES)],
            F.max("value").alias("max_value"),
        )
    )
