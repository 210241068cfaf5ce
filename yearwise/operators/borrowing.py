"""Replicating boundary rows across the segments of a series so that window functions can run per segment.

To fill gaps and then look back ``reach`` rows, a segment needs the preceding ``reach`` rows and,
for each column with gaps, the nearest non-null row before those and the nearest after the segment,
however many segments away. With these overlap rows in its partition, ordinary window functions give
the segment's own rows exactly the same results as on the unsegmented series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from yearwise.functions.text import quoted
from yearwise.functions.windows import (
    preceding_rows_frame,
    nearest_after,
    nearest_before,
    unbounded_frame,
)
from yearwise.operators.segments import SEGMENT, SegmentBoundaries
from yearwise.sources.scratch import checkpoint

BORROWED = "_borrowed"
POSITION = "_position"


def _boundary_rows(
    rows: DataFrame, boundaries: SegmentBoundaries, gaps: Sequence[str], reach: int
) -> DataFrame:
    """Select the rows other segments may need: per segment, at most ``reach`` plus two per column in ``gaps``."""
    segment_window = Window.partitionBy(*boundaries.keys, SEGMENT).orderBy(
        *boundaries.order
    )
    full_frame = unbounded_frame(segment_window)
    non_null_bounds = [
        expr(bound_sql).over(full_frame)
        for name in map(quoted, gaps)
        for bound_sql in (
            f"min(IF({name} IS NULL, NULL, _row))",
            f"max(IF({name} IS NULL OR _row > _size - {reach}, NULL, _row))",
        )
    ]
    in_tail = col("_row") > col("_size") - reach
    return (
        boundaries.long_series(rows)
        .withColumns(
            {
                "_row": row_number().over(segment_window),
                "_size": count("*").over(full_frame),
            }
        )
        .withColumn(
            "_edge",
            (
                in_tail | col("_row").isin(*non_null_bounds)
                if non_null_bounds
                else in_tail
            ),
        )
        .where("_edge")
    )


def _replicate_boundary_rows(
    boundary_df: DataFrame,
    boundaries: SegmentBoundaries,
    gaps: Sequence[str],
    reach: int,
) -> DataFrame:
    """Replicate each boundary row, with its position in the series, to every segment that may need it."""
    series_window = Window.partitionBy(*boundaries.keys).orderBy(SEGMENT, "_row")
    first_segment, last_segment = (
        agg(SEGMENT).over(unbounded_frame(series_window)) for agg in (F.min, F.max)
    )
    segment_offset = F.sum(expr("IF(_row = _size, _size, 0)")).over(
        preceding_rows_frame(series_window)
    )

    def if_not_null(name: str, value: str) -> str:
        return f"IF({quoted(name)} IS NULL, NULL, {value})"

    def segment_range(name: str) -> tuple[Column, Column]:
        """Return the segment range between the column's previous and next non-null values; null if this value is null."""
        start = coalesce(
            nearest_before(if_not_null(name, SEGMENT), series_window), "_first"
        )
        end = coalesce(
            nearest_after(if_not_null(name, "_horizon"), series_window), "_last"
        )
        return when(isnotnull(quoted(name)), start), when(isnotnull(quoted(name)), end)

    starts, ends = zip((col(SEGMENT), col("_horizon")), *map(segment_range, gaps))
    target_segments = sequence(array_min(array(*starts)), array_max(array(*ends)))
    return (
        boundary_df.withColumns(
            {
                POSITION: coalesce(segment_offset, lit(0)) + col("_row") - 1,
                # The last segment whose lookback can include this row.
                "_horizon": coalesce(
                    lead(SEGMENT, reach).over(series_window), last_segment
                ),
                "_first": first_segment,
                "_last": last_segment,
            }
        )
        .withColumn("_needing", target_segments)
        .withColumn(SEGMENT, explode(array_remove("_needing", col(SEGMENT))))
    )


def with_overlap_rows(
    rows: DataFrame, boundaries: SegmentBoundaries, gaps: Sequence[str], reach: int
) -> DataFrame:
    """Add each segment's overlap rows, flagged as ``BORROWED``, and every row's ``POSITION``.

    Takes one pass over the segmented series. ``reach`` must be at least 1.
    """
    overlap_df = _replicate_boundary_rows(
        _boundary_rows(rows, boundaries, gaps, reach), boundaries, gaps, reach
    )
    overlap_df = checkpoint(overlap_df.select(*map(quoted, rows.columns), POSITION))

    segment_window = Window.partitionBy(*boundaries.keys, SEGMENT).orderBy(
        *boundaries.order
    )
    segment_offset = coalesce(nearest_before(POSITION, segment_window) + 1, lit(0))
    local_index = count_if(isnull(POSITION)).over(preceding_rows_frame(segment_window))
    return rows.unionByName(overlap_df, allowMissingColumns=True).withColumns(
        {
            BORROWED: isnotnull(POSITION),
            POSITION: coalesce(POSITION, segment_offset + local_index),
        }
    )
