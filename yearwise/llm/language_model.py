"""Text scoring with an interpolated, modified Kneser-Ney model (Chen and Goodman, 1998)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from yearwise.llm.batches import Batches, blocks
from yearwise.llm.corpus import text_bytes
from yearwise.llm.hash_arrays import HashArrays, hash_columns
from yearwise.llm.ngram_counts import (
    BEGIN_TOKEN,
    CONTEXT_VALUES,
    MAX_SHARD_BYTES,
    count_corpus,
    ngrams,
    shard_size,
    hash_tokens,
)

# Standard discounts for counts 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class CountStats:
    """A table's ``total`` count and its counts-of-counts for 1, 2, 3, 4 and 5+."""

    total: int
    frequencies: Sequence[int]

    @property
    def discounts(self) -> np.ndarray:
        """Kneser-Ney discounts for counts 0, 1, 2 and 3+."""
        n = self.frequencies
        if all(n[:3]):
            estimates = [
                k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[k] / n[k - 1]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0.0, *estimates])
        return np.array(FALLBACK_DISCOUNTS)


@dataclass(frozen=True)
class LanguageModel:
    """A model's table locations and count statistics (vocabulary first, then one per n-gram order)."""

    vocabulary: HashArrays
    tables: Sequence[HashArrays]
    tallies: Sequence[CountStats]
    shard_bytes: int

    @property
    def train_tokens(self) -> int:
        """Number of training tokens, including end-of-text tokens."""
        return self.tallies[0].total

    @property
    def distinct_tokens(self) -> int:
        """Number of distinct training tokens."""
        return sum(self.tallies[0].frequencies)


def _table_widths(order: int) -> list[int]:
    """Return the number of values per key in the vocabulary and in each n-gram table."""
    return [2, *[1 + CONTEXT_VALUES] * (order - 1), 1]


def _compute_count_stats(
    spark: SparkSession, tables: Sequence[HashArrays]
) -> list[CountStats]:
    def aggregate_shards(batches: Batches) -> Batches:
        shards = [shard for batch in batches for shard in batch["id"].to_pylist()]
        sums = np.zeros((len(tables), 6), np.int64)
        for table_idx, (table, width) in enumerate(
            zip(tables, _table_widths(len(tables) - 1))
        ):
            for values, key_counts in (
                table.values(shard, width) for shard in shards if shard < table.shards
            ):
                counts = values[1 if table_idx == 0 else 0]
                sums[table_idx, 0] += counts @ key_counts
                np.add.at(
                    sums[table_idx], np.minimum(counts, 5), key_counts * (counts > 0)
                )
        yield pa.record_batch({"place": np.arange(sums.size), "amount": sums.ravel()})

    shards = spark.range(max(table.shards for table in tables))
    sums = dict(
        shards.mapInArrow(aggregate_shards, "place long, amount long")
        .groupBy("place")
        .sum("amount")
        .collect()
    )
    return [
        CountStats(sums[6 * n], [sums[6 * n + k] for k in range(1, 6)])
        for n in range(len(tables))
    ]


def train_language_model(
    docs: DataFrame, order: int = 3, max_shard_bytes: int = MAX_SHARD_BYTES
) -> LanguageModel:
    """Train an unpruned n-gram model, writing its count tables to the shared checkpoint directory.

    Texts are split on ASCII whitespace, ignoring ASCII case, and an end-of-text token is appended.
    A null or empty text has only that token. Duplicate rows are counted each time. With empty input,
    the vocabulary contains only the unknown token. ``max_shard_bytes`` limits per-task memory;
    increase it for terabyte-scale corpora.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = docs.select(text_bytes().alias("data"))
    corpus_bytes = texts.agg(F.sum(length("data") + 1)).first()[0] or 0
    shard_bytes = shard_size(corpus_bytes, max_shard_bytes)
    vocabulary, tables = count_corpus(
        texts, order, -(-corpus_bytes // shard_bytes), shard_bytes
    )
    return LanguageModel(
        vocabulary,
        tables,
        _compute_count_stats(docs.sparkSession, [vocabulary, *tables]),
        shard_bytes,
    )


def _score_batches(batches: Batches, model: LanguageModel) -> Batches:
    order = len(model.tables)
    unigram_stats = model.tallies[1]
    vocab_lookup, *ngram_lookups = (
        table.open(width)
        for table, width in zip([model.vocabulary, *model.tables], _table_widths(order))
    )
    empty_context = np.array(
        [
            unigram_stats.total,
            *unigram_stats.frequencies[:2],
            sum(unigram_stats.frequencies[2:]),
        ]
    )[:, None]
    for block in blocks(batches, model.shard_bytes // 2):
        hashes, lengths = hash_tokens(block["data"].to_pylist())
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        token_ids, raw_counts = vocab_lookup(unique_hashes)
        grams = ngrams(token_ids.take(inverse), lengths, order)
        doc_starts = np.cumsum(lengths) - lengths

        probability, context = 1 / (model.distinct_tokens + 1), empty_context
        for n, (lookup, stats) in enumerate(zip(ngram_lookups, model.tallies[1:]), 1):
            entries = lookup(hash_columns(grams[-n:] if n > 1 else [token_ids]))
            discounts, total = stats.discounts, context[0]
            discounted_counts = entries[0] - discounts.take(entries[0], mode="clip")
            backoff_mass = sum(
                discount * num_types
                for discount, num_types in zip(discounts[1:], context[1:])
            )
            probability = np.where(
                total > 0,
                (discounted_counts + backoff_mass * probability) / np.maximum(total, 1),
                probability,
            )
            if n == 1:
                probability = probability.take(inverse)
                entries = entries.take(inverse, axis=1)
            # The n-gram ending at token i is the context for token i + 1 at the next order.
            context = np.roll(entries[1:], 1, axis=1)
            context[:, doc_starts] = lookup(hash_columns(np.full((n, 1), BEGIN_TOKEN)))[
                1:
            ]

        add_one_probability = (raw_counts + 1) / (
            model.train_tokens + model.distinct_tokens + 1
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_tokens": lengths,
                "n_known": np.add.reduceat(
                    (raw_counts > 0).take(inverse), doc_starts, dtype=np.int64
                ),
                "base_score": np.add.reduceat(
                    np.log10(add_one_probability).take(inverse), doc_starts
                ),
                "score": np.add.reduceat(np.log10(probability), doc_starts),
            }
        )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every row, regardless of its id, against the memory-mapped model without a shuffle.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (log10
    probability under an add-one smoothed unigram model), ``score`` (log10 probability under
    ``model``) and ``perplexity``. Out-of-vocabulary words are treated as a single unknown token,
    which gets one unigram's share of the discounted mass.
    """
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("data"))
    scores = texts.mapInArrow(
        lambda batches: _score_batches(batches, model), _SCORE_SCHEMA
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))
