"""Weighted source mixing in which every contiguous range of the mix approximates the target weights.

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count.
The mix is a sequence of slots, one per block. Slot ``i`` maps to the point ``i / phi`` modulo 1,
where ``phi`` is the golden ratio, and is assigned to the source whose cumulative weight interval
contains that point. A source's k-th slot receives its k-th block.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    from_json,
    lit,
    row_number,
    shiftright,
    struct,
    try_element_at,
    xxhash64,
)

from yearwise.functions.search import last_index_where
from yearwise.llm.batches import Batches, blocks, word_spans
from yearwise.llm.corpus import ROW_KEY, with_row_key, text_bytes
from yearwise.session import get_parallelism
from yearwise.sources.scratch import materialize

# Weights are specified per source, so per-source totals are collected and broadcast.
MAX_SOURCES = 100_000

Source = str | None

_ROW_COLUMNS = [*ROW_KEY, "number"]
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


@dataclass(frozen=True)
class CorpusWordCounts:
    """Word counts per row (the ``size`` column) and per source."""

    rows: DataFrame
    sizes: Mapping[Source, int]

    @property
    def sources(self) -> list[Source]:
        """Source names sorted by code point, nulls last."""
        return sorted(self.sizes, key=lambda source: (source is None, source))


@dataclass(frozen=True)
class MixPlan:
    """The document spans selected for a mix, with usage statistics.

    ``pieces`` has one row per span of ``n_words`` words starting at ``first_word``, with its ``slot``,
    ``position`` within the slot and ``epoch``. ``usage`` has one row per input row, with its ``size``,
    the number of words ``taken`` from it, and its source's size and target.
    """

    pieces: DataFrame
    usage: DataFrame


def count_corpus_words(docs: DataFrame) -> CorpusWordCounts:
    """Count words, splitting on ASCII whitespace. Null texts count as 0; null sources form their own group."""

    @arrow_udf("long")
    def word_count(texts: pa.Array) -> pa.Array:
        return pa.array([len(text.as_py().split()) for text in texts], pa.int64())

    doc_sizes = materialize(
        with_row_key(docs).select(
            "doc_id", *ROW_KEY, "source", word_count(text_bytes()).alias("size")
        )
    )
    source_sizes = dict(doc_sizes.groupBy("source").sum("size").head(MAX_SOURCES + 1))
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(f"More than {MAX_SOURCES} sources: group them before mixing")
    return CorpusWordCounts(doc_sizes, source_sizes)


def allocate_budget(
    budget: float, weights: Mapping[Source, float], limits: Mapping[Source, float]
) -> dict[Source, Fraction]:
    """Allocate a budget by weight, redistributing any excess over a source's limit to those with capacity."""
    if budget < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("The budget and the weights must not be negative")
    weights = {
        source: Fraction(weights[source]) for source in limits if weights.get(source)
    }
    targets = dict.fromkeys(limits, Fraction(0))
    remaining_budget = Fraction(budget)
    remaining_weight = sum(weights.values())
    for source in sorted(
        weights, key=lambda source: Fraction(limits[source]) / weights[source]
    ):
        targets[source] = min(
            Fraction(limits[source]),
            remaining_budget * weights[source] / remaining_weight,
        )
        remaining_budget = remaining_budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def golden_stride(num_slots: int) -> int:
    """Return a stride near ``num_slots / phi`` and coprime to ``num_slots``, so each quota is met exactly.

    Smaller continued fraction terms of ``stride / num_slots`` give more evenly distributed points.
    """

    def continued_fraction_cost(stride: int) -> float:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total if dividend == 1 else math.inf

    ideal = round(num_slots * _INVERSE_GOLDEN_RATIO)
    return min(
        range(max(1, ideal - 100), ideal + 101),
        key=lambda stride: (continued_fraction_cost(stride), abs(stride - ideal)),
    )


def _with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    range_id: Column,
    order_by: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` per key. ``range_id`` range-partitions the sort order."""
    df = df.withColumns({"stretch": range_id, "amount": amount})
    range_offset = F.sum("amount").over(
        Window.partitionBy(*keys).orderBy("stretch")
    ) - col("amount")
    range_totals = df.groupBy(*keys, "stretch").agg(F.sum("amount").alias("amount"))
    window = (
        Window.partitionBy(*keys, "stretch")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.join(
            range_totals.select(*keys, "stretch", range_offset.alias("base")),
            [*keys, "stretch"],
        )
        .withColumn(
            "before", col("base") + F.sum("amount").over(window) - col("amount")
        )
        .drop("stretch", "amount", "base")
    )


def _schedule_blocks(
    spark: SparkSession, block_counts: Sequence[int], num_ranges: int
) -> DataFrame:
    """Assign each ``slot`` a source index (``number``) and a ``block`` index within that source."""
    num_slots = sum(block_counts)
    bounds = from_json(lit(str(np.cumsum(block_counts).tolist())), "array<long>")
    modulus = max(num_slots, 1)
    point = (col("slot").cast("decimal(19)") * golden_stride(modulus) % modulus).cast(
        "long"
    )
    source_idx = last_index_where(
        lambda i: try_element_at(bounds, i) <= col("point"), len(block_counts)
    )
    points = (
        spark.range(0, num_slots, 1, get_parallelism(spark))
        .toDF("slot")
        .withColumn("point", point)
    )
    assignments = points.select("slot", source_idx.cast("long").alias("number"))
    range_id = expr(f"slot div {-(-modulus // num_ranges)}")
    ranked = _with_prefix_sum(assignments, ["number"], range_id, ["slot"], lit(1))
    return ranked.withColumnRenamed("before", "block")


def plan_mix(
    word_counts: CorpusWordCounts,
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix of ``budget`` words, allocated by weight, using each document at most ``max_epochs`` times.

    Each source contributes its target rounded to the nearest word, so its last document and block
    may be truncated. Each epoch is shuffled separately, and the mix is deterministic for a given
    seed. Sources without a weight contribute nothing. Rows with null or duplicate ids are all
    included; usage is split evenly across identical rows.
    """
    spark = word_counts.rows.sparkSession
    source_sizes = word_counts.sizes
    sources = word_counts.sources
    targets = allocate_budget(
        budget,
        weights,
        {source: max_epochs * source_sizes[source] for source in sources},
    )
    quota_columns = {
        "number": pa.array(range(len(sources)), pa.int64()),
        "name": pa.array(sources, pa.string()),
        "source_size": pa.array([source_sizes[name] for name in sources], pa.int64()),
        "target": pa.array([float(targets[name]) for name in sources], pa.float64()),
        "quota": pa.array([round(targets[name]) for name in sources], pa.int64()),
    }
    quotas = spark.createDataFrame(pa.table(quota_columns))
    distinct_docs = (
        word_counts.rows.groupBy("doc_id", *ROW_KEY, "source", "size")
        .agg(count("*").alias("copies"))
        .join(broadcast(quotas), col("source").eqNullSafe(col("name")))
    )
    distinct_docs = materialize(distinct_docs.drop("name"))

    num_ranges = 4 * get_parallelism(spark)
    block_counts = [-(-round(targets[name]) // block_words) for name in sources]
    epoch_docs = (
        distinct_docs.where("size > 0 AND quota > 0")
        .withColumn("epoch", expr("explode(sequence(0, (quota - 1) div source_size))"))
        .withColumn("copy", expr("explode(sequence(1, copies))"))
        .withColumn("draw", xxhash64(*ROW_KEY, "copy", "epoch", lit(seed)))
    )
    range_id = shiftright("draw", 64 - num_ranges.bit_length())
    order_by = ["draw", *ROW_KEY, "copy"]
    pieces = (
        _with_prefix_sum(
            epoch_docs, ["number", "epoch"], range_id, order_by, col("size")
        )
        .withColumn("start", expr("epoch * source_size + before"))
        .withColumn("end", expr("least(start + size, quota)"))
        .where("start < end")
        .withColumn(
            "block",
            expr(
                f"explode(sequence(start div {block_words}, (end - 1) div {block_words}))"
            ),
        )
        .withColumn("first", expr(f"greatest(start, block * {block_words})"))
        .join(_schedule_blocks(spark, block_counts, num_ranges), ["number", "block"])
        .selectExpr(
            "slot",
            f"first - block * {block_words} AS position",
            "doc_id",
            "source",
            "epoch",
            "first - start AS first_word",
            f"least(end, (block + 1) * {block_words}) - first AS n_words",
            *_ROW_COLUMNS,
        )
    )
    usage = (
        distinct_docs.join(
            pieces.groupBy(*_ROW_COLUMNS).agg(F.sum("n_words").alias("total")),
            _ROW_COLUMNS,
            "left",
        )
        .withColumn("copy", expr("explode(sequence(0, copies - 1))"))
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "(nvl(total, 0) + copy) div copies AS taken",
            "source",
        )
    )
    return MixPlan(pieces.drop("number"), usage)


def _extract_pieces(batches: Batches) -> Batches:
    for block in blocks(batches):
        texts = block["data"].to_pylist()
        data, pieces = b" ".join(texts), pa.RecordBatch.from_struct_array(
            block["pieces"].flatten()
        )
        starts, ends = word_spans(data)
        doc_offsets = np.searchsorted(
            starts, np.cumsum([0, *[len(text) + 1 for text in texts]])
        )
        piece_offsets = (
            doc_offsets[block["pieces"].value_parent_indices()]
            + pieces["first_word"].to_numpy()
        )
        byte_spans = zip(
            starts[piece_offsets].tolist(),
            ends[piece_offsets + pieces["n_words"].to_numpy() - 1].tolist(),
        )
        piece_texts = pa.array(
            [data[start:end] for start, end in byte_spans], pa.binary()
        )
        yield pieces.append_column("text", piece_texts.view(pa.string()))


def mixed_texts(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the planned pieces with their ``text``. Sort by ``slot`` and ``position`` for the training stream."""
    pieces = plan.pieces.drop(*ROW_KEY)
    pieces_by_row = plan.pieces.groupBy(*ROW_KEY).agg(
        collect_list(struct(*pieces.columns)).alias("pieces")
    )
    return (
        with_row_key(docs)
        .select(*ROW_KEY, text_bytes().alias("data"))
        .join(pieces_by_row, ROW_KEY)
        .withColumn(
            "copy", row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY))
        )
        .where("copy = 1")
        .select("data", "pieces")
        .mapInArrow(
            _extract_pieces,
            ", ".join(
                f"{name} {dtype}"
                for name, dtype in [*pieces.dtypes, ("text", "string")]
            ),
        )
    )
