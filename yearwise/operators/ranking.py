"""Deduplication, ranking and surrogate ids, without sorting a whole group in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    max_by,
    min_by,
    negative,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

ID_BUCKETS = 1 << 16


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_fields = [field for field in rows.schema if field.name not in keys]
    if len(order) == 1 and all(
        isinstance(field.dataType, NumericType) for field in value_fields
    ):
        # Numeric columns allow hash aggregation, whereas structs force sort-based aggregation.
        return rows.groupBy(*keys).agg(
            *[agg_func(field.name, *order).alias(field.name) for field in value_fields]
        )
    row_struct = struct(*[field.name for field in value_fields])
    return (
        rows.groupBy(*keys)
        .agg(agg_func(row_struct, struct(*order)).alias("_row"))
        .select(*keys, "_row.*")
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``, which must be unique per key. Nulls sort first."""
    return _deduplicate_by_key(rows, keys, order, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``, which must be unique per key. Nulls sort first."""
    return _deduplicate_by_key(rows, keys, order, max_by)


def top_k(rows: DataFrame, k: int, by: Column | str, ties: str) -> DataFrame:
    """Return the ``k`` rows with the highest ``by``, nulls last, with a 1-based ``rank``.

    Ties are broken by the ``ties`` column, ascending with nulls first.
    """
    sort_key = struct(
        isnull(by).alias("unknown"), negative(by).alias("descending"), ties
    )
    keyed_df = rows.select(sort_key.alias("standing"), struct("*").alias("row"))
    top_df = keyed_df.orderBy("standing").limit(k)
    collected_df = top_df.agg(
        sort_array(collect_list(struct("standing", "row"))).alias("podium")
    )
    ranked_df = collected_df.select(posexplode("podium.row").alias("index", "row"))
    return ranked_df.select((col("index") + 1).alias("rank"), "row.*")


def highest(rows: DataFrame, column: str) -> Column:
    """Return a column's maximum, or 0 for an empty table, as a scalar subquery."""
    return rows.agg(coalesce(F.max(column), lit(0))).scalar()


def with_surrogate_ids(
    rows: DataFrame, id_column: str, id_offset: Column, natural_key: Sequence[str]
) -> DataFrame:
    """Assign unique ids greater than ``id_offset``; the same input always produces the same ids.

    Rows are hash-bucketed by their unique ``natural_key`` and numbered within each bucket,
    so no task depends on another task's row count. The ids can have gaps.
    """
    bucket = pmod(xxhash64(*natural_key), lit(ID_BUCKETS))
    row_index = (
        row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key))
        .cast("bigint")
        - 1
    )
    return rows.withColumn(id_column, row_index * ID_BUCKETS + bucket + 1).withColumn(
        id_column, col(id_column) + id_offset
    )
