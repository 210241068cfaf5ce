"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from yearwise.session import get_parallelism

# Composite key that identifies a row even if its id is null or not unique. Only exact duplicates match on both.
ROW_KEY = ["_id", "_digest"]
ROW_KEY_SCHEMA = "_id long, _digest long"
MAX_ID = 2**63 - 1

_SAMPLES_PER_BUCKET = 50


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b""))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add the ``ROW_KEY`` columns. A null id maps to ``MAX_ID``."""
    return docs.withColumns(
        {
            "_id": coalesce(col("doc_id").cast("long"), lit(MAX_ID)),
            "_digest": xxhash64("text"),
        }
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null ids match every fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(True))


def prepare_for_skew_join(aggregates: DataFrame) -> DataFrame:
    """Prepare per-key aggregates for a join back to their rows, so that Spark can split a hot key.

    Adaptive query execution only splits a skewed join between two fresh shuffles. ``coalesce`` moves no
    data, but hides from the planner that the aggregates are already partitioned by the join key. The hint
    prevents a runtime switch to a broadcast join, which would read the shuffled hot key in one task.
    """
    return aggregates.coalesce(max(2, get_parallelism(aggregates.sparkSession))).hint(
        "merge"
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample at most ``sample_size`` rows per stratum, selected by a hash of ``doc_id``.

    Rows are downsampled and then ranked within small buckets, so no task processes a whole stratum.
    The strata are class labels: their row counts are broadcast, so the caller must limit their cardinality.
    """
    sample_score = (xxhash64("doc_id", lit(seed)) / 2.0**64) + 0.5
    num_buckets = -(-sample_size // _SAMPLES_PER_BUCKET)
    bucket = pmod(F.hash("doc_id"), num_buckets)
    df = df.withColumn("_stratum", struct(*strata))
    stratum_sizes = df.groupBy("_stratum").agg(count("*").alias("_size"))
    return (
        df.join(broadcast(stratum_sizes), "_stratum")
        .where(sample_score * col("_size") <= 1.25 * sample_size + 25)
        .withColumn(
            "_turn",
            row_number().over(
                Window.partitionBy("_stratum", bucket).orderBy(sample_score, "doc_id")
            ),
        )
        .where((col("_turn") - 1) * num_buckets + bucket < sample_size)
        .drop("_stratum", "_size", "_turn")
    )
