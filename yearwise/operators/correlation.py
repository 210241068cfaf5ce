"""Pearson correlations over pairwise-complete observations."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    inline,
    lit,
    regr_count,
    sequence,
    struct,
)

from yearwise.functions.statistics import pearson


def pair_correlations(
    df: DataFrame, keys: Sequence[str], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute ``pair_count`` and ``correlation`` for each group and column pair in a single pass."""
    if not keys:
        # An all-null row does not affect the results, but gives every pair an output row even for empty input.
        null_row_df = df.sparkSession.range(1, numPartitions=1).drop("id")
        df = df.unionByName(null_row_df, allowMissingColumns=True)
    measures = list(dict.fromkeys(name for pair in pairs for name in pair))
    measure_indices = [
        lit([measures.index(pair[side]) for pair in pairs])[col("_pair")]
        for side in (0, 1)
    ]
    x, y = (col("_values")[index] for index in measure_indices)
    measure_a, measure_b = (lit(measures)[index] for index in measure_indices)
    return (
        df.select(*keys, array(*measures).cast("array<double>").alias("_values"))
        .withColumn("_pair", explode(sequence(lit(0), lit(len(pairs) - 1))))
        .select(*keys, "_pair", x.alias("_x"), y.alias("_y"))
        .groupBy(*keys, "_pair")
        .agg(
            regr_count("_y", "_x").alias("pair_count"),
            pearson(col("_x"), col("_y")).alias("correlation"),
        )
        .select(
            *keys,
            measure_a.alias("measure_a"),
            measure_b.alias("measure_b"),
            "pair_count",
            "correlation"
        )
    )


def correlation_matrix(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return each group's full correlation matrix in long format, by computing one triangle and mirroring it."""
    triangle_df = pair_correlations(
        df, keys, list(combinations_with_replacement(measures, 2))
    )
    mirrored = struct(
        col("measure_b").alias("measure_a"), col("measure_a").alias("measure_b")
    )
    cells = array_distinct(array(struct("measure_a", "measure_b"), mirrored))
    return triangle_df.select(*keys, inline(cells), "pair_count", "correlation")


def correlations_with(
    df: DataFrame, keys: Sequence[str], target: str, measures: Sequence[str]
) -> DataFrame:
    """Compute the correlation of each ``measure`` with the target column, per group."""
    correlations = pair_correlations(df, keys, [(name, target) for name in measures])
    return correlations.withColumnRenamed("measure_a", "measure").drop("measure_b")
