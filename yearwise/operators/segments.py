"""Split series that are too long for one task into consecutive segments.

As in range partitioning, a sample is used to detect long series and choose their boundaries.
Boundaries only affect how work is distributed: any choice gives the same results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    from_json,
    isnotnull,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegralType, StringType

from yearwise.functions.search import last_index_where
from yearwise.functions.windows import unbounded_frame

SEGMENT = "_segment"
IS_CUT = "_is_cut"

SEGMENT_ROWS_SETTING = "spark.yearwise.segmentRows"
DEFAULT_SEGMENT_ROWS = 20_000
# Segments grow once a table would need more boundaries than this, which limits the per-segment
# data that is collected or broadcast regardless of input size.
MAX_CUTS = 50_000
# Maximum number of long-series keys to push down as a scan filter; more would prune little data.
MAX_PUSHED_KEYS = 1000
SAMPLED_PER_SEGMENT = 20
SEED = 42

_RANGE = ("_first_segment", "_last_segment")
_MICROSECONDS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def segment_rows(spark: SparkSession) -> int:
    """Return the row count above which a series is split into segments."""
    return int(spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS)))


@dataclass(frozen=True)
class SegmentBoundaries:
    """The boundaries at which a table's long series are split into segments.

    ``places`` is a constant, sorted array of ``count`` (keys, order) structs. In a long series,
    a row's segment id is the number of boundaries at or before it. ``may_be_cut`` is true
    for every such row, and is simple enough for predicate pushdown.
    """

    keys: Sequence[str]
    order: Sequence[str]
    places: Column
    count: int
    may_be_cut: Column

    def long_series(self, assigned_df: DataFrame) -> DataFrame:
        """Filter the output of ``assign`` to the rows of segmented series."""
        return assigned_df.where(self.may_be_cut & col(IS_CUT))

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``IS_CUT`` and each row's ``SEGMENT``, which is always 0 for an unsegmented series."""
        sort_key = struct(*self.keys, *self.order)
        segment_id = last_index_where(
            lambda i: try_element_at(self.places, i) <= sort_key, self.count
        )
        annotated_df = self._with_segment_range(rows) if self.keys else rows
        is_segmented = isnotnull("_first_segment") if self.keys else lit(True)
        columns = {
            IS_CUT: is_segmented,
            SEGMENT: coalesce(when(is_segmented, segment_id), lit(0)),
        }
        return annotated_df.withColumns(columns).drop(*_RANGE)

    def replicate(self, per_series_df: DataFrame) -> DataFrame:
        """Replicate each series-level row once per segment of its series."""
        segment_ids = sequence(*[coalesce(bound, lit(0)) for bound in _RANGE])
        return (
            self._with_segment_range(per_series_df)
            .withColumn(SEGMENT, explode(segment_ids))
            .drop(*_RANGE)
        )

    def _with_segment_range(self, rows: DataFrame) -> DataFrame:
        """Add each long series' first and last segment id, broadcasting at most ``MAX_CUTS`` rows."""
        segment_ranges_df = (
            rows.sparkSession.range(1, numPartitions=1)
            .select(posexplode(self.places).alias("index", "place"))
            .groupBy(*[col("place")[key].alias(key) for key in self.keys])
            .agg(F.min("index"), F.max("index") + 1)
            .toDF(*self.keys, *_RANGE)
        )
        return rows.join(broadcast(segment_ranges_df), list(self.keys), "left")


def _sampling_rate(rows_per_segment: float) -> float:
    return min(1.0, SAMPLED_PER_SEGMENT / rows_per_segment)


def _choose_segment_rows(
    sample_df: DataFrame, keys: Sequence[str], min_length: int
) -> float | None:
    """Return the target segment length, or None if no series is estimated to exceed it."""
    lengths_df = sample_df.groupBy(*keys).agg(
        (F.count("*") / _sampling_rate(min_length)).alias("_length")
    )
    longest_df = (
        lengths_df.select("_length")
        .where(col("_length") > min_length)
        .orderBy(desc("_length"))
    )
    # Series beyond the limit are shorter than the mean of those within it, so they are not split.
    oversized_lengths = [length for (length,) in longest_df.take(MAX_CUTS)]
    target_length = max(min_length, sum(oversized_lengths) / MAX_CUTS)
    return (
        target_length
        if oversized_lengths and oversized_lengths[0] > target_length
        else None
    )


def find_segment_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SegmentBoundaries | None:
    """Find segment boundaries for long series in one scan; return None if every series fits in one task."""
    min_length = segment_rows(rows.sparkSession)
    sample_df = (
        rows.select(*keys, *order).sample(_sampling_rate(min_length), SEED).persist()
    )
    try:
        length = _choose_segment_rows(sample_df, keys, min_length)
        if length is None:
            return None
        return _boundaries_from_sample(
            length,
            sample_df.sample(
                _sampling_rate(length) / _sampling_rate(min_length), SEED + 1
            ),
            keys,
            order,
        )
    finally:
        sample_df.unpersist()


def _boundaries_from_sample(
    length: float, sample_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SegmentBoundaries | None:
    rate = _sampling_rate(length)
    series_window = Window.partitionBy(*keys).orderBy(*order)
    boundaries_df = sample_df.select(
        struct("*").alias("_place"),
        row_number().over(series_window).alias("_rank"),
        F.count("*").over(unbounded_frame(series_window)).alias("_sampled"),
    ).where(col("_rank") % round(length * rate) == 0)
    # If sampling yields more than MAX_CUTS boundaries, drop the excess evenly from the shortest series.
    leading_field = sample_df.schema[0]
    boundaries_json, count, segmented_keys = (
        boundaries_df.orderBy(desc("_sampled"), xxhash64("_rank"))
        .limit(MAX_CUTS)
        .agg(
            to_json(sort_array(collect_list("_place")), _MICROSECONDS),
            F.count("*"),
            F.slice(
                collect_set(col("_place")[leading_field.name]), 1, MAX_PUSHED_KEYS + 1
            ),
        )
        .first()
    )
    if not count:
        return None
    can_push_down = (
        keys
        and isinstance(leading_field.dataType, StringType | IntegralType)
        and len(segmented_keys) <= MAX_PUSHED_KEYS
    )
    pushdown_filter = (
        col(leading_field.name).isin(segmented_keys) if can_push_down else lit(True)
    )
    return SegmentBoundaries(
        keys,
        order,
        from_json(lit(boundaries_json), ArrayType(sample_df.schema), _MICROSECONDS),
        count,
        pushdown_filter,
    )
