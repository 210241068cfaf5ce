"""Build a training mix from raw documents: filter, deduplicate, decontaminate and weight by source.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. All stages but the last preserve the input columns, regardless of name.
Empty input produces empty output, texts are read without truncation, and duplicate rows are kept or
dropped together. Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from yearwise.llm.decontamination import find_contamination
from yearwise.llm.findings import join_findings
from yearwise.llm.line_dedup import drop_repeated_lines
from yearwise.llm.mixing import mixed_texts
from yearwise.llm.near_dedup import find_near_duplicates
from yearwise.llm.queries import is_toxic, standard_chain, standard_mix
from yearwise.llm.toxicity import score_categories
from yearwise.session import create_session
from yearwise.sources.scratch import materialize
from yearwise.sources.tables import read_table

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches unless the session already configures a batch size.

    Executors and Python workers retain their largest buffers, so memory use accumulates over the five stages.
    """
    spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, BATCH_BYTES))


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting other columns in a ``row`` struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unpack_columns(packed_df: DataFrame) -> DataFrame:
    return packed_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labels in ``sf_dir``. Null text scores as empty."""
    return _unpack_columns(
        score_categories(_pack_columns(docs), standard_chain(spark, sf_dir)).where(
            ~is_toxic()
        )
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that occur in a document with a lower ID and update ``n_chars``. Rows left empty are kept."""
    _limit_arrow_batch_size(spark)
    deduped_df = drop_repeated_lines(_pack_columns(docs))
    if "n_chars" in docs.columns:
        n_chars = when(col("n_dropped") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        deduped_df = deduped_df.withColumn(
            "row", col("row").withField("n_chars", n_chars)
        )
    return _unpack_columns(deduped_df)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group, plus all rows with no words or a null ID."""
    _limit_arrow_batch_size(spark)
    duplicate_ids_df = find_near_duplicates(docs).where("NOT kept").select("doc_id")
    return _unpack_columns(
        join_findings(_pack_columns(docs), duplicate_ids_df, ["doc_id"], "left_anti")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark word 10-gram, or a shorter item in full. Rows with null text are kept."""
    contamination_df = find_contamination(
        _pack_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_columns(contamination_df.where(size("hit_words") == 0))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix as text chunks, each with its slot and position.

    A null source is treated as a separate source. Documents with no words produce no chunks.
    """
    _limit_arrow_batch_size(spark)
    return mixed_texts(docs, standard_mix(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result to shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables",
        help="folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the mix")
    arguments = parser.parse_args()
    run(create_session("corpus-pipeline"), arguments.tables).sort(
        "slot", "position"
    ).write.parquet(arguments.output)
