"""Persist intermediate results in the cluster's shared checkpoint directory."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from yearwise.session import run_concurrently
from yearwise.sources.files import table_writer

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a warehouse subdirectory that executors can also access."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        root.rstrip("/")
        if root
        else f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch"
    )


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_scratch_root(spark)}/yearwise-{app_id}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint. Cheaper than ``materialize`` for small aggregates."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(_get_scratch_root(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage, and the table survives executor loss. Spark also gets accurate size
    statistics, so it broadcasts a small table instead of shuffling the large side of a join. Pass
    ``spark`` to read the result in another session, since a stateful stream's session disables
    adaptive query execution.
    """
    spark = spark or rows.sparkSession
    path = scratch_folder(spark, "table")
    table_writer(rows).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, materialize, dfs)
