"""Corpus operators with production settings, each exposed as a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels`` and ``benchmark`` as ``<name>.parquet``. Every query
returns one row per document, with digests in place of long texts and lists.
"""

import itertools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, length, lit, sha2, size, sort_array

from yearwise.llm.corpus import in_fold, text_bytes
from yearwise.llm.decontamination import find_contamination
from yearwise.llm.exact_dedup import find_exact_duplicates
from yearwise.llm.language_id import identify_languages, train_language_centroids
from yearwise.llm.language_model import score_texts, train_language_model
from yearwise.llm.line_dedup import drop_repeated_lines
from yearwise.llm.mixing import MixPlan, plan_mix, count_corpus_words
from yearwise.llm.near_dedup import find_near_duplicates
from yearwise.llm.substring_dedup import remove_repeated_substrings
from yearwise.llm.token_counts import count_tokens
from yearwise.llm.toxicity import ClassifierChain, score_categories, train_chain
from yearwise.sources.tables import read_table

TOKENIZER_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
TOXIC_ABOVE = 0.5
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def standard_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Train a classifier chain on the ``labels`` table: spam (a quality of 0), then toxic."""
    labels = read_table(spark, data_dir, "labels").withColumn(
        "spam", col("quality") == 0
    )
    return train_chain(_read_documents(spark, data_dir), labels, ["spam", "toxic"])


def is_toxic() -> Column:
    """Return the toxicity predicate for rows scored with ``standard_chain``."""
    return col("toxic_probability") > TOXIC_ABOVE


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus word count in at most two epochs, cycling source weights 3, 1, 2."""
    word_counts = count_corpus_words(docs)
    weights = dict(zip(word_counts.sources, itertools.cycle(SOURCE_WEIGHTS)))
    return plan_mix(
        word_counts, weights, MIX_SHARE * sum(word_counts.sizes.values()), max_epochs=2
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once in the corpus and summarize each document."""
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 4,096-token context window.

    The model is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(_read_documents(spark, data_dir), model_path).select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict languages by nearest centroid, training on 4/5 of the corpus and rejecting distant matches."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    return identify_languages(
        docs, train_language_centroids(docs.where(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest").alias("lang_pred"),
        "score",
        "rejected",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and the probability from each classifier in the chain."""
    return score_categories(
        _read_documents(spark, data_dir), standard_chain(spark, data_dir)
    ).select(
        "doc_id", is_toxic().alias("toxic"), "toxic_probability", "spam_probability"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that also occur in a document with a smaller ID and summarize each document."""
    return drop_repeated_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2(text_bytes(), 256).alias("kept_sha256")
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates using five-word shingles and a Jaccard similarity of at least 0.75."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix uses from each document, with its source's target."""
    return standard_mix(_read_documents(spark, data_dir)).usage


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the largest ID in each group as kept."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on 6/7 of the corpus."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(2, 7)
    model = train_language_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: words covered and items matched."""
    matches = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return matches.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )
