"""Gap filling for series. All methods use row position rather than time and preserve non-null values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count, expr

from yearwise.functions.text import quoted
from yearwise.operators.series import Series
from yearwise.sources.scratch import materialize


def _with_suffixes(columns: Sequence[str], *suffixes: str) -> list[str]:
    return [f"{name}_{suffix}" for name in columns for suffix in suffixes]


def _coalesce_suffixed(name: str, *suffixes: str) -> Column:
    return coalesce(*map(quoted, [name, *_with_suffixes([name], *suffixes)]))


def fill_gaps(
    series: Series, columns: Sequence[str], sides: Sequence[str] = ("before", "after")
) -> Series:
    """Fill nulls with the nearest non-null value, trying ``sides`` in order.

    The default forward-fills and then backfills any remaining nulls.
    """
    filled = {name: _coalesce_suffixed(name, *sides) for name in columns}
    return (
        series.with_nearest(columns, sides)
        .with_columns(filled)
        .drop(*_with_suffixes(columns, *sides))
    )


def interpolate(
    series: Series, columns: Sequence[str], fill_start: bool = True
) -> Series:
    """Linearly interpolate interior gaps by row position, which is added as ``position``.

    Trailing nulls are forward-filled. Leading nulls are backfilled if ``fill_start`` is set, and
    otherwise stay null. The filled columns are cast to double.
    """
    suffixes = ("before", "before_at", "after", "after_at")

    def interpolate_column(name: str) -> Column:
        # The gap lies between value y0 at position x0 and value y1 at position x1.
        y0, x0, y1, x1 = map(quoted, _with_suffixes([name], *suffixes))
        interpolated = f"{y0} + ({y1} - {y0}) * (position - {x0}) / ({x1} - {x0})"
        return expr(
            f"coalesce({quoted(name)}, {interpolated}, {y0}, {y1 if fill_start else 'NULL'})"
        )

    return (
        series.with_columns({name: expr(f"double({quoted(name)})") for name in columns})
        .with_nearest(columns, position="position")
        .with_columns({name: interpolate_column(name) for name in columns})
        .drop(*_with_suffixes(columns, *suffixes))
    )


def fill_across_series(series: Series, columns: Sequence[str]) -> Series:
    """Forward-fill, then backfill, as if all series were concatenated in key order.

    A series' leading nulls take the last value of an earlier series. ``position`` is a zero-based
    index over the whole table. Only one summary row per series is sorted globally.
    """
    series = series.with_nearest(columns, ["before"]).with_position("position")

    def boundary_value(agg_name: str, name: str) -> Column:
        return expr(
            f"{agg_name}({quoted(name)}, position) FILTER (WHERE {quoted(name)} IS NOT NULL)"
        )

    summary_df = series.summarize(
        count("*").alias("_rows"),
        *[boundary_value("min_by", name).alias(f"{name}_first") for name in columns],
        *[boundary_value("max_by", name).alias(f"{name}_last") for name in columns],
    )
    initial_values = [
        coalesce(
            *map(quoted, _with_suffixes([name], "last_before", "first", "first_after"))
        )
        for name in columns
    ]
    initial_values_df = (
        Series.of(materialize(summary_df), [], series.keys)
        .with_sum_before("_offset", col("_rows"))
        .with_nearest(_with_suffixes(columns, "first", "last"))
        .select(*series.keys, "_offset", *initial_values)
        .toDF(*series.keys, "_offset", *_with_suffixes(columns, "opening"))
    )
    filled = {name: _coalesce_suffixed(name, "before", "opening") for name in columns}
    return (
        series.attach(initial_values_df)
        .with_columns(filled | {"position": col("position") + col("_offset")})
        .drop("_offset", *_with_suffixes(columns, "before", "opening"))
    )
