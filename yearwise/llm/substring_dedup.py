"""Remove long byte strings that occur more than once, using one suffix array per shard.

A suffix array only finds duplicates within its shard, so identical windows must be co-located. Each
window's *anchor* is its minimizer: the smallest hash among its shorter substrings, which depends only
on its content. A window with a unique anchor cannot be a duplicate and is not shuffled. Every other
anchor uses one of the text buckets that contain it as its partition key (``home``), which maps to one
shard. The anchors of a repeated passage choose the same bucket, so its windows are shuffled together
as one *segment*.

A hot anchor is too frequent for one bucket, so its segments are salted across several. Each bucket is
searched and forwards one copy of every distinct window to the next pass, which uses longer anchors to
separate them. Every pass reduces the number of copies about 100-fold, so few passes are needed and
shard sizes stay bounded.
"""

import functools
import itertools
import operator
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from yearwise.llm.batches import Batches, blocks, run_starts
from yearwise.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    with_row_key,
    prepare_for_skew_join,
    text_bytes,
)
from yearwise.llm.findings import join_findings
from yearwise.llm.induced_sort import permuted_lcp_array, suffix_array
from yearwise.session import get_parallelism
from yearwise.sources.scratch import materialize

SHARD_BYTES = 512 << 10
# A bucket is a byte range of this length in one text, which bounds how many anchors can map to it.
BUCKET_BYTES = 8 << 10

_LOCATION_COLUMNS = [*ROW_KEY, "offset"]
_LOCATION_SCHEMA = f"{ROW_KEY_SCHEMA}, offset long"
_STRIDE = 1 << 16
_PERIODIC_WINDOWS = 1 << 10
_HASH_BASE = 0x9E3779B97F4A7C15
# Each row is a repeated span or, if ``data`` is not null, windows forwarded to the next pass.
_MATCH_SCHEMA = pa.schema(
    {**dict.fromkeys([*_LOCATION_COLUMNS, "end"], pa.int64()), "data": pa.binary()}
)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _anchor_runs(batches: Batches, width: int, pass_number: int) -> Batches:
    """Yield runs of windows that share an anchor. ``sightings`` is 2 if the anchor recurs within the run."""
    anchor_bytes = (width // 4 + 1, width - width // 16, width)[min(pass_number, 2)]
    # Vary the hash function per pass so that collisions do not persist across passes.
    multiplier = _HASH_BASE + 8 * pass_number
    powers = np.cumprod(np.full(_STRIDE + width, multiplier, np.uint64))
    inverses = (
        np.cumprod(np.full(_STRIDE + width, pow(multiplier, -1, 1 << 64), np.uint64))
        * powers[2]
    )
    positions = np.arange(_STRIDE + width, dtype=np.uint64)
    for block in blocks(batches):
        texts = block["data"].to_pylist()
        byte_values = np.frombuffer(b"".join(texts), np.uint8)
        bounds = np.cumsum([0, *map(len, texts)])
        runs = []
        for base in range(0, len(byte_values) - width + 1, _STRIDE):
            chunk = byte_values[base : base + _STRIDE + width - 1]
            sums = np.cumulative_sum(chunk * powers[: len(chunk)], include_initial=True)
            hashes = (sums[anchor_bytes:] - sums[:-anchor_bytes]) * inverses[
                : len(sums) - anchor_bytes
            ]
            minimizers = _sliding_minimum(
                hashes >> 32 << 32 | positions[: len(hashes)], width - anchor_bytes + 1
            )

            changes = run_starts(minimizers)
            anchors = hashes[minimizers[changes] & 0xFFFFFFFF]
            # In periodic text the minimizer keeps moving to an equal anchor, so split only at intervals.
            splits = [
                changes[run_starts(anchors)],
                changes[run_starts(changes // _PERIODIC_WINDOWS)],
                bounds - base,
            ]
            splits = np.unique(np.concatenate(splits).clip(0, len(minimizers)))
            rows = np.searchsorted(bounds, base + splits[:-1], "right") - 1
            ends = np.minimum(splits[1:], bounds[rows + 1] - base - width + 1)
            rows, starts, ends = (
                column[splits[:-1] < ends] for column in (rows, splits[:-1], ends)
            )
            anchors = hashes[minimizers[starts] & 0xFFFFFFFF].view(np.int64)
            occurrences = 1 + (minimizers[starts] != minimizers[ends - 1])
            offsets = base - bounds[rows]
            runs.append(
                (
                    rows,
                    anchors,
                    offsets + starts,
                    offsets + ends + width - 1,
                    occurrences,
                )
            )
        if runs:
            rows, *columns = np.concatenate(runs, axis=1)
            names = [*_LOCATION_COLUMNS, "anchor", "start", "end", "sightings"]
            yield pa.record_batch(
                [*block.select(_LOCATION_COLUMNS).take(rows).columns, *columns], names
            )


def _extract_segments(batches: Batches) -> Batches:
    """Extract each text's ``runs``, merging adjacent overlapping runs in the same bucket unless it is hot."""
    for block in blocks(batches):
        texts, rows = (
            block["data"].to_pylist(),
            block["runs"].value_parent_indices().to_numpy(),
        )
        starts, ends, buckets, is_hot = map(
            np.asarray, block["runs"].flatten().flatten()
        )
        is_boundary = (
            (rows[1:] != rows[:-1])
            | (buckets[1:] != buckets[:-1])
            | (starts[1:] > ends[:-1])
        )
        first_idx = np.flatnonzero(
            np.append(True, is_boundary | is_hot[1:] | is_hot[:-1])
        )
        rows, starts, ends = (
            rows[first_idx],
            starts[first_idx],
            np.maximum.reduceat(ends, first_idx),
        )
        data = pa.array(
            [texts[row][start:end] for row, start, end in zip(rows, starts, ends)],
            pa.binary(),
        )
        columns = [
            block["offset"].to_numpy()[rows] + starts,
            buckets[first_idx],
            is_hot[first_idx],
            data,
        ]
        row_keys = block.select(ROW_KEY).take(rows)
        yield pa.record_batch(
            [*row_keys.columns, *columns],
            [*_LOCATION_COLUMNS, "home", "crowded", "data"],
        )


def _candidate_segments(
    texts: DataFrame, width: int, pass_number: int, skew_threshold: int
) -> DataFrame:
    """Return the segments with recurring anchors, along with their bucket (``home``).

    Hot anchors (``crowded``) are salted into one bucket per ``skew_threshold`` occurrences.
    """
    runs = materialize(
        texts.mapInArrow(
            lambda batches: _anchor_runs(batches, width, pass_number),
            f"{_LOCATION_SCHEMA}, anchor long, start long, end long, sightings long",
        )
    )
    bucket = xxhash64(*_LOCATION_COLUMNS, expr(f"start div {BUCKET_BYTES}"))
    anchor_stats = runs.groupBy("anchor").agg(
        F.sum("sightings").alias("total"), F.min(bucket).alias("home")
    )
    salt = pmod(
        xxhash64(*_LOCATION_COLUMNS, "start"), ceil(col("total") / skew_threshold)
    )
    candidate_runs = (
        runs.join(prepare_for_skew_join(anchor_stats.where("total > 1")), "anchor")
        .withColumn("crowded", col("total") > skew_threshold)
        .withColumn(
            "home",
            when(col("crowded"), xxhash64("anchor", salt)).otherwise(col("home")),
        )
        .groupBy(*_LOCATION_COLUMNS)
        .agg(
            sort_array(collect_set(struct("start", "end", "home", "crowded"))).alias(
                "runs"
            )
        )
    )
    segment_schema = f"{_LOCATION_SCHEMA}, home long, crowded boolean, data binary"
    return join_findings(texts, candidate_runs, _LOCATION_COLUMNS).mapInArrow(
        _extract_segments, segment_schema
    )


def _classify_windows(
    data: bytes, weights: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return start-position masks for repeated windows and first occurrences. ``weights`` counts copies."""
    suffixes = suffix_array(data)
    group_starts = np.flatnonzero(
        (permuted_lcp_array(data, suffixes) < width).take(suffixes)
    )
    sorted_weights = weights.take(suffixes)
    totals = np.add.reduceat(sorted_weights, group_starts, dtype=np.int32)
    is_repeated = np.empty(len(data), bool)
    is_first = np.zeros(len(data) + 1, bool)
    is_repeated[suffixes] = (totals > 1).repeat(np.diff(group_starts, append=len(data)))
    is_first[
        np.minimum.reduceat(
            np.where(sorted_weights > 0, suffixes, len(data)), group_starts
        )
    ] = True
    return is_repeated & (weights > 0), is_first[:-1]


def _search_shard(
    locations: dict[bytes, list], hot_segments: set[bytes], width: int
) -> Batches:
    """Yield a shard's repeated spans and forwarded windows, given the ``locations`` of each distinct segment."""
    segments = list(locations)
    lengths = np.array([len(segment) for segment in locations])
    ends = np.cumsum(lengths)
    # Count a suffix once per copy of its segment, or not at all if its window crosses the segment boundary.
    weights = np.array(
        [min(len(copies), 2) for copies in locations.values()], np.int8
    ).repeat(lengths)
    weights[np.arange(width, ends[-1] + width) > ends.repeat(lengths)] = 0
    is_repeated, is_first = _classify_windows(b"".join(segments), weights, width)
    is_forwarded = is_first & np.array(
        [segment in hot_segments for segment in segments]
    ).repeat(lengths)

    def mask_to_spans(mask: np.ndarray) -> Iterator[tuple[bytes, int, int]]:
        spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        segment_ids = np.searchsorted(ends, spans[:, 0], "right")
        spans += [0, width - 1] - (ends - lengths)[segment_ids, None]
        return (
            (segments[segment_id], *span)
            for segment_id, span in zip(segment_ids.tolist(), spans.tolist())
        )

    matches = []
    for segment, start, end in mask_to_spans(is_repeated):
        matches += [
            (*row_key, offset + start, offset + end, None)
            for *row_key, offset in locations[segment]
        ]
    for segment, start, end in mask_to_spans(is_forwarded):
        *row_key, offset = locations[segment][0]
        matches.append((*row_key, offset + start, offset + end, segment[start:end]))
    if matches:
        yield pa.record_batch(list(zip(*matches)), schema=_MATCH_SCHEMA)


def _search_partition(batches: Batches, width: int) -> Batches:
    """Pack whole buckets into shards and search each shard. The input must be sorted by bucket."""
    rows = (
        row for block in blocks(batches) for row in zip(*block.to_pydict().values())
    )
    locations = defaultdict(list)
    hot_segments = set()
    size = 0
    for _, segments in itertools.groupby(rows, operator.itemgetter(0)):
        for _, is_hot, data, *location in segments:
            size += 100 if data in locations else len(data)
            locations[data].append(location)
            if is_hot:
                hot_segments.add(data)
        if size >= SHARD_BYTES:
            yield from _search_shard(locations, hot_segments, width)
            locations = defaultdict(list)
            hot_segments = set()
            size = 0
    if locations:
        yield from _search_shard(locations, hot_segments, width)


def _find_repeated_spans(
    texts: DataFrame, width: int, skew_threshold: int
) -> Iterator[DataFrame]:
    """Yield the repeated spans found in each pass. Spans may overlap."""
    for pass_number in itertools.count():
        matches = materialize(
            _candidate_segments(texts, width, pass_number, skew_threshold)
            .select("home", "crowded", "data", *_LOCATION_COLUMNS)
            .repartition(get_parallelism(texts.sparkSession), "home")
            .sortWithinPartitions("home")
            .mapInArrow(
                lambda batches: _search_partition(batches, width),
                f"{_LOCATION_SCHEMA}, end long, data binary",
            )
        )
        yield matches.where("data IS NULL").select(
            *ROW_KEY, col("offset").alias("start"), "end"
        )
        texts = matches.where("data IS NOT NULL").drop("end")
        if texts.isEmpty():
            return


def _remove_text_spans(data: bytes, spans: list[dict] | None) -> dict:
    merged, kept_parts, cursor = [], [], 0
    for span in spans or ():
        if not merged or span["start"] > cursor:
            kept_parts.append(data[cursor : span["start"]])
            merged.append(span)
        cursor = merged[-1]["end"] = max(cursor, span["end"])
    return {
        "n_bytes": len(data),
        "removed": merged,
        "kept": b"".join([*kept_parts, data[cursor:]]),
    }


def _remove_spans(batches: Batches) -> Batches:
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    result_schema = pa.schema(
        {"n_bytes": pa.int64(), "removed": pa.list_(span_type), "kept": pa.binary()}
    )
    for block in blocks(batches):
        rows = list(
            map(
                _remove_text_spans,
                block["data"].to_pylist(),
                block["spans"].to_pylist(),
            )
        )
        yield pa.RecordBatch.from_pylist(rows, result_schema).add_column(
            0, "doc_id", block["doc_id"]
        )


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, crowd: int = 100
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs at another position.

    All occurrences are removed, including repeats within a document, and matches never cross document
    boundaries. ``crowd`` is the skew threshold: anchors that occur more often are salted, which affects
    performance but not the result.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges
    (``start`` inclusive, ``end`` exclusive) and the ``kept`` bytes, which may end inside a UTF-8
    character. Null text is treated as empty. IDs are ignored, so a repeated row counts as a duplicate.
    """
    if min(min_bytes, crowd) < 2:
        raise ValueError("min_bytes and crowd must be at least 2")
    docs = with_row_key(docs).select("doc_id", *ROW_KEY, text_bytes().alias("data"))
    texts = docs.select(*ROW_KEY, lit(0).cast("long").alias("offset"), "data")
    spans = functools.reduce(
        DataFrame.unionByName, _find_repeated_spans(texts, min_bytes, crowd)
    )
    row_spans = spans.groupBy(*ROW_KEY).agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    joined = join_findings(docs, row_spans, ROW_KEY, "left").select(
        col("doc_id").cast("long"), "data", "spans"
    )
    result_schema = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"
    return joined.mapInArrow(_remove_spans, result_schema)
