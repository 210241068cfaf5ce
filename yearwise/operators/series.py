"""Skew-tolerant window operations on ordered series of any length.

A window partitioned by series sends each series to one task, which fails when one of them holds
a large share of the table. ``Series`` partitions its windows by segment instead (see ``segments``)
and gives each segment the minimal context it needs from the others:

* counts and running totals get the other segments' totals from a broadcast summary, which has
  one row per segment and is thus bounded by ``MAX_CUTS``;
* nearest values and lags use a few overlap rows copied from other segments (see ``borrowing``).

Each takes one extra pass over the long series only. A chain of operations shuffles the table
once, and reduces to plain window functions when there are no long series.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    row_number,
    struct,
)

from yearwise.functions.text import quoted
from yearwise.functions.windows import (
    preceding_rows_frame,
    nearest_after,
    nearest_before,
    unbounded_frame,
)
from yearwise.operators.borrowing import BORROWED, POSITION, with_overlap_rows
from yearwise.operators.segments import (
    IS_CUT,
    SEGMENT,
    SegmentBoundaries,
    find_segment_boundaries,
)
from yearwise.session import get_parallelism
from yearwise.sources.scratch import checkpoint

# Overlaps include at least this many preceding rows, so typical lags after a fill need no extra pass.
DEFAULT_LOOKBACK = 8

_NEAREST = {"before": nearest_before, "after": nearest_after}


class _OverlapSpec(NamedTuple):
    """The nearest-value columns (``gaps``) and lookback (``reach``) for which the overlap rows are valid."""

    gaps: frozenset[str]
    reach: int


@dataclass(frozen=True)
class Series:
    """All series of a table: rows grouped by ``keys`` and sorted by ``order``, nulls first.

    ``order`` must be unique within each series. Create instances with ``Series.of``; use the
    constructor directly only for series that are already known to be short.
    """

    _frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cuts: SegmentBoundaries | None = None
    _loan: _OverlapSpec | None = None
    _is_spread: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
    ) -> Self:
        """Group rows into series, scanning the key and order columns once to find those to segment.

        The keys must not be null. With no keys, the whole table is one series. ``like`` is an optional
        DataFrame to sample instead, which has the same keys and order and is cheaper to compute.
        """
        boundaries = find_segment_boundaries(df if like is None else like, keys, order)
        return cls(boundaries.assign(df) if boundaries else df, keys, order, boundaries)

    @property
    def rows(self) -> DataFrame:
        """The rows, including all ``partition_keys`` columns and excluding overlap rows."""
        return (
            self._frame.where(f"NOT {BORROWED}").drop(BORROWED, POSITION)
            if self._loan
            else self._frame
        )

    @property
    def partition_keys(self) -> list[str]:
        """Columns that partition the rows into groups small enough for one task."""
        return [*self.keys, SEGMENT] if self.cuts else list(self.keys)

    @property
    def is_cut(self) -> Column:
        """Whether a row's series is split into multiple segments."""
        return col(IS_CUT) if self.cuts else lit(False)

    def to_frame(self) -> DataFrame:
        """Return the rows as a DataFrame without the internal segment columns."""
        return self.rows.drop(SEGMENT, IS_CUT) if self.cuts else self.rows

    def select(self, *columns: Column | str) -> DataFrame:
        """Return the selected columns as a DataFrame."""
        return self.rows.select(*columns)

    def summarize(self, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per series."""
        return self.rows.groupBy(*self.keys).agg(*aggregates)

    def with_columns(self, columns: Mapping[str, Column]) -> Self:
        """Add or replace columns using row-wise expressions. Key and order columns must not change."""
        overlap = self._loan and self._loan._replace(
            gaps=self._loan.gaps - columns.keys()
        )
        return (
            replace(self, _frame=self._frame.withColumns(dict(columns)), _loan=overlap)
            if columns
            else self
        )

    def extend(self, add_columns: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a row-wise transformation that only adds columns."""
        return replace(self, _frame=add_columns(self._frame))

    def where(self, condition: Column | str) -> Self:
        """Filter rows; subsequent operations see only the matching rows."""
        return self._with_own(self.rows.where(condition))

    def drop(self, *columns: str) -> Self:
        """Remove columns."""
        return replace(self, _frame=self._frame.drop(*columns)) if columns else self

    def spread(self) -> Self:
        """Repartition by ``partition_keys`` with enough parallelism for expensive per-row work."""
        if self._is_spread:
            return self
        num_partitions = get_parallelism(self._frame.sparkSession)
        return replace(
            self,
            _frame=self._frame.repartition(num_partitions, *self.partition_keys),
            _is_spread=True,
        )

    def attach(self, per_series_df: DataFrame, how: str = "inner") -> Self:
        """Join a table with one row per series to every row, salting the join key with the segment id."""
        lookup_df = self.cuts.replicate(per_series_df) if self.cuts else per_series_df
        return replace(
            self, _frame=self._frame.join(lookup_df, self.partition_keys, how)
        )

    def with_position(self, name: str, length: str | None = None) -> Self:
        """Add a 0-based row index within each series and, optionally, the series length as ``length``."""
        if self._loan and not length:
            return self.with_columns({name: col(POSITION)})
        local_exprs = {name: row_number().over(self._window).cast("bigint") - 1}
        offset_exprs = {
            name: F.sum("_total").over(preceding_rows_frame(self._segments))
        }
        if length:
            local_exprs[length] = count("*").over(unbounded_frame(self._window))
            offset_exprs[length] = F.sum("_total").over(
                unbounded_frame(self._segments)
            ) - col("_total")
        return self._add_up(local_exprs, count("*"), offset_exprs)

    def with_sum_before(self, name: str, amount: Column) -> Self:
        """Add the running total of ``amount`` over the preceding rows of the series, 0 for the first row."""
        local_sum = coalesce(
            F.sum(amount).over(preceding_rows_frame(self._window)), lit(0)
        )
        offset = F.sum("_total").over(preceding_rows_frame(self._segments))
        return self._add_up({name: local_sum}, F.sum(amount), {name: offset})

    def with_nearest(
        self,
        columns: Sequence[str],
        directions: Sequence[str] = tuple(_NEAREST),
        position: str | None = None,
    ) -> Self:
        """Add ``<column>_before`` and ``<column>_after``: the nearest non-null values in other rows.

        If ``position`` is given, also add the row index under that name, and the indices of the
        source rows as ``<column>_before_at`` and ``<column>_after_at``.
        """
        series = self._borrowing(columns, 0)
        series = series.with_position(position) if position else series
        window, nearest_exprs = self._window, {}
        for name in columns:
            for direction in directions:
                nearest_exprs[f"{name}_{direction}"] = _NEAREST[direction](
                    quoted(name), window
                )
                if position:
                    non_null_position = (
                        f"IF({quoted(name)} IS NULL, NULL, {quoted(position)})"
                    )
                    nearest_exprs[f"{name}_{direction}_at"] = _NEAREST[direction](
                        non_null_position, window
                    )
        return series.with_columns(nearest_exprs)

    def with_lags(self, column: str, lags: Mapping[str, int]) -> Self:
        """Add lagged values of ``column``; ``lags`` maps output column names to row offsets."""
        if any(offset < 0 for offset in lags.values()):
            raise ValueError("A lag cannot be negative")
        window = self._window
        series = self._borrowing([], max(lags.values(), default=0)).with_columns(
            {
                name: lag(quoted(column), offset).over(window)
                for name, offset in lags.items()
            }
        )
        # The overlap rows' own lags are incomplete, so they must not be reused for another lookback.
        return replace(series, _loan=series._loan and series._loan._replace(reach=0))

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.partition_keys).orderBy(*self.order)

    @property
    def _segments(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SEGMENT)

    def _with_own(self, df: DataFrame) -> Self:
        return replace(self, _frame=df, _loan=None)

    def _borrowing(self, fill_columns: Sequence[str], lookback: int) -> Self:
        """Ensure overlap rows cover nearest-value lookups on ``fill_columns`` and lags up to ``lookback``."""
        if not self.cuts or (
            self._loan
            and self._loan.gaps >= set(fill_columns)
            and self._loan.reach >= lookback
        ):
            return self
        overlap = _OverlapSpec(frozenset(fill_columns), max(lookback, DEFAULT_LOOKBACK))
        return replace(
            self,
            _frame=with_overlap_rows(self.rows, self.cuts, fill_columns, overlap.reach),
            _loan=overlap,
        )

    def _add_up(
        self,
        local_exprs: Mapping[str, Column],
        segment_total: Column,
        offset_exprs: Mapping[str, Column],
    ) -> Self:
        """Add columns that sum a segment-local value and an offset from the other segments' ``_total``."""
        if not self.cuts:
            return self.with_columns(local_exprs)
        totals_df = (
            self.cuts.long_series(self.rows)
            .groupBy(*self.partition_keys)
            .agg(segment_total.alias("_total"))
        )
        offsets = struct(*[expr.alias(name) for name, expr in offset_exprs.items()])
        offsets_df = checkpoint(
            totals_df.select(*self.partition_keys, offsets.alias("_others"))
        )
        sums = {
            name: expr + coalesce(col("_others")[name], lit(0))
            for name, expr in local_exprs.items()
        }
        joined_df = self.rows.join(broadcast(offsets_df), self.partition_keys, "left")
        return self._with_own(joined_df.withColumns(sums).drop("_others"))
