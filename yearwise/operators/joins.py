"""Join helpers for skewed keys and inputs of very different sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from yearwise.operators.series import Series


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with few rows per key, distributing skewed keys across tasks.

    This handles skewed joins against an aggregate, which adaptive query execution cannot split.
    The join keys must not be null.
    """
    return Series.of(df, keys, [row_id]).attach(lookup_df, how).to_frame()


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``keys_df``.

    A left or anti join can never broadcast its left side. Prefiltering the large right side
    lets Spark broadcast a small ``keys_df`` here, and then shuffle only the matching rows.
    """
    return df.join(keys_df.select(*keys), list(keys), "left_semi")


def upsert_rows(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``, replacing rows with matching keys and inserting the rest.

    ``like`` is an optional key source that has the same keys as ``updates_df`` and is cheaper to compute.
    """
    unchanged_df = target_df.join(
        (updates_df if like is None else like).select(*keys), list(keys), "left_anti"
    )
    return unchanged_df.unionByName(updates_df, allowMissingColumns=True)
