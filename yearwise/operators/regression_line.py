"""Per-series least-squares linear regression with bootstrap confidence bands."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    flatten,
    lit,
    pandas_udf,
    posexplode,
    regr_count,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from yearwise.functions.statistics import slope_and_intercept, pearson
from yearwise.operators.cleaning import all_not_null
from yearwise.operators.segments import SEGMENT
from yearwise.operators.series import Series
from yearwise.session import get_parallelism
from yearwise.sources.scratch import materialize

BAND_POINTS = 100
RESAMPLES = 1000
BAND_PERCENTILES = (2.5, 97.5)

_SUMS = ("n", "x", "y", "xx", "xy")
_MOMENTS = (*_SUMS, "lowest", "highest")
_BAND_SCHEMA = "band_low array<double>, band_high array<double>"
_CELLS_PER_BLOCK = 1 << 20


def fit_line(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Regress y on x per group, returning ``pair_count``, ``slope``, ``intercept`` and ``r2``."""
    slope, intercept = slope_and_intercept(col(x), col(y))
    return df.groupBy(*keys).agg(
        regr_count(y, x).alias("pair_count"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        F.pow(pearson(col(x), col(y)), 2).alias("r2"),
    )


def _make_rng(seed: int) -> np.random.Generator:
    return np.random.default_rng(int(seed) % 2**64)


def _resample(
    x: np.ndarray, y: np.ndarray, sample_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Compute ``_MOMENTS`` per resample, where resample i draws ``sample_sizes[i]`` pairs with replacement."""
    rng, num_pairs = _make_rng(seed), len(x)
    terms = np.column_stack([np.ones(num_pairs), x, y, x * x, x * y])
    block_size = max(1, _CELLS_PER_BLOCK // num_pairs)
    moments = []
    for block in np.split(
        sample_sizes, range(block_size, len(sample_sizes), block_size)
    ):
        flat_indices = np.repeat(np.arange(len(block)) * num_pairs, block)
        flat_indices += rng.integers(num_pairs, size=len(flat_indices))
        draw_counts = np.bincount(
            flat_indices, minlength=len(block) * num_pairs
        ).reshape(-1, num_pairs)
        min_x = np.where(draw_counts > 0, x, np.inf).min(axis=1)
        max_x = np.where(draw_counts > 0, x, -np.inf).max(axis=1)
        moments.append(np.column_stack([draw_counts @ terms, min_x, max_x]))
    return np.concatenate(moments)


def _band(moments: np.ndarray, num_points: int) -> list[np.ndarray]:
    """Compute percentiles of the bootstrap predictions at ``num_points`` evenly spaced x in [0, 1]."""
    n, x, y, xx, xy = moments[moments[:, -2] < moments[:, -1], : len(_SUMS)].T
    slopes = (xy - x * y / n) / (xx - x * x / n)
    predictions = np.sort(
        np.outer(np.linspace(0, 1, num_points), slopes) + (y - slopes * x) / n, axis=1
    )
    return [
        predictions[:, round(percentile / 100 * (len(n) - 1))].copy()
        for percentile in BAND_PERCENTILES
    ]


def _bootstrap_unsegmented_bands(
    chunks_df: DataFrame, keys: list[str], num_points: int, num_resamples: int
) -> DataFrame:
    @pandas_udf(_BAND_SCHEMA)
    def compute_band(xs: pd.Series, ys: pd.Series, seeds: pd.Series) -> pd.DataFrame:
        bands = [
            _band(_resample(x, y, np.full(num_resamples, len(x)), seed), num_points)
            for x, y, seed in zip(xs, ys, seeds)
        ]
        return pd.DataFrame(bands, columns=["band_low", "band_high"])

    repartitioned_df = chunks_df.repartition(get_parallelism(chunks_df.sparkSession))
    return repartitioned_df.select(
        *keys, compute_band("_pairs.x", "_pairs.y", "_seed").alias("_band")
    )


def _bootstrap_segmented_bands(
    chunks_df: DataFrame, keys: list[str], num_points: int, num_resamples: int
) -> DataFrame:
    """Compute bands by allocating draws across segments, resampling each one and merging the moments."""

    def allocate_draws(segments_pdf: pd.DataFrame) -> pd.DataFrame:
        segments_pdf = segments_pdf.sort_values(SEGMENT)
        sizes = segments_pdf["_size"].to_numpy(np.int64)
        rng = _make_rng(segments_pdf["_seed"].iloc[0] ^ 1)
        sample_sizes = rng.multinomial(
            sizes.sum(), sizes / sizes.sum(), size=num_resamples
        )
        return segments_pdf[[*keys, SEGMENT]].assign(_draws=list(sample_sizes.T))

    @pandas_udf(", ".join(f"{name} array<double>" for name in _MOMENTS))
    def resample_segments(
        xs: pd.Series, ys: pd.Series, sample_sizes: pd.Series, seeds: pd.Series
    ) -> pd.DataFrame:
        moments = [
            list(_resample(*segment).T) for segment in zip(xs, ys, sample_sizes, seeds)
        ]
        return pd.DataFrame(moments, columns=_MOMENTS)

    @pandas_udf(_BAND_SCHEMA)
    def compute_band(moments: pd.Series) -> pd.DataFrame:
        bands = [
            _band(flat_moments.reshape(-1, len(_MOMENTS)), num_points)
            for flat_moments in moments
        ]
        return pd.DataFrame(bands, columns=["band_low", "band_high"])

    draws_schema = StructType(
        [
            *chunks_df.select(*keys, SEGMENT).schema,
            StructField("_draws", ArrayType(LongType())),
        ]
    )
    draws_df = (
        chunks_df.select(*keys, SEGMENT, "_size", "_seed")
        .groupBy(*keys)
        .applyInPandas(allocate_draws, draws_schema)
    )
    per_resample = arrays_zip(*[f"_all.{name}" for name in _MOMENTS])
    sums = [F.sum(f"_one.{name}") for name in _SUMS]
    return (
        chunks_df.join(draws_df, [*keys, SEGMENT])
        .repartition(get_parallelism(chunks_df.sparkSession))
        .select(
            *keys,
            resample_segments("_pairs.x", "_pairs.y", "_draws", "_seed").alias("_all"),
        )
        .select(*keys, posexplode(per_resample).alias("_resample", "_one"))
        .groupBy(*keys, "_resample")
        .agg(
            array(*sums, F.min("_one.lowest"), F.max("_one.highest")).alias("_moments")
        )
        .groupBy(*keys)
        .agg(flatten(collect_list("_moments")).alias("_moments"))
        .select(*keys, compute_band("_moments").alias("_band"))
    )


def line_with_confidence_band(
    series: Series,
    x: str,
    y: str,
    num_points: int = BAND_POINTS,
    num_resamples: int = RESAMPLES,
    seed: int = 42,
) -> DataFrame:
    """Evaluate each series' regression line at evenly spaced x, with a 95% pairs-bootstrap confidence band.

    Series with fewer than two distinct x values produce no rows. Resamples with constant x are skipped.
    """
    keys = list(series.keys)
    pairs = series.where(all_not_null([x, y]))
    slope, _ = slope_and_intercept(col(x), col(y))
    fits_df = pairs.summarize(
        slope.alias("_slope"),
        avg(x).alias("_mean_x"),
        avg(y).alias("_mean_y"),
        F.min(x).alias("_low"),
        (F.max(x) - F.min(x)).alias("_extent"),
    ).where("_extent > 0")
    fits_df = materialize(fits_df)

    def predict(x_value: Column) -> Column:
        return col("_mean_y") + col("_slope") * (x_value - col("_mean_x"))

    # Using residuals and scaling x to [0, 1] keeps the resampled sums of squares well conditioned.
    pair = struct(
        ((col(x) - col("_low")) / col("_extent")).alias("x"),
        (col(y) - predict(col(x))).alias("y"),
    )
    chunks_df = (
        pairs.attach(fits_df)
        .rows.groupBy(*pairs.partition_keys, pairs.is_cut.alias("_cut"))
        .agg(sort_array(collect_list(pair)).alias("_pairs"), count("*").alias("_size"))
        .withColumn("_seed", xxhash64(*keys, lit(seed)))
    )
    if pairs.cuts:
        chunks_df = materialize(chunks_df)
        segments_df = chunks_df.where("_cut").withColumn(
            "_seed", xxhash64("_seed", SEGMENT)
        )
        bands_df = _bootstrap_unsegmented_bands(
            chunks_df.where("NOT _cut"), keys, num_points, num_resamples
        ).union(
            _bootstrap_segmented_bands(segments_df, keys, num_points, num_resamples)
        )
    else:
        bands_df = _bootstrap_unsegmented_bands(
            chunks_df, keys, num_points, num_resamples
        )

    grid_x = col("_low") + col("point") * col("_extent") / (num_points - 1)
    offsets = arrays_zip("_band.band_low", "_band.band_high")
    return (
        bands_df.join(fits_df, keys)
        .select(*fits_df.columns, posexplode(offsets).alias("point", "_offset"))
        .select(
            *keys,
            "point",
            grid_x.alias("x"),
            predict(grid_x).alias("fitted"),
            (predict(grid_x) + col("_offset.band_low")).alias("band_low"),
            (predict(grid_x) + col("_offset.band_high")).alias("band_high"),
        )
    )
