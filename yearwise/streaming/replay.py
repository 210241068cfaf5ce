"""Replay a stored table as a stream, to backfill or test a streaming job."""

from pyspark.sql import DataFrame

DEFAULT_BATCH_COUNT = 3


def replay_as_stream(
    df: DataFrame, folder: str, batch_count: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Write a table to a new folder and return it as a stream of roughly equal micro-batches.

    Round-robin partitioning ignores row order, so many rows arrive late and duplicates are spread
    across batches.
    """
    files_per_batch = max(1, len(df.inputFiles()))
    df.repartition(batch_count * files_per_batch).write.parquet(folder)
    reader = df.sparkSession.readStream.schema(df.schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)
