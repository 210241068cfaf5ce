"""SparkSession configuration and helpers."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
# Roughly the amount of JSON one core parses in the ~10 ms it takes to open a file on remote storage.
SMALL_FILE_OPEN_COST = "64k"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Do not treat JSON objects with duplicate keys as malformed.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Listing a few dozen year partitions is not worth a Spark job on every read.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Jobs compile hundreds of generated classes, and streams need the same ones in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording a Python call site per expression dominates planning time for wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    app_name: str = "yearwise", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding ``DEFAULT_SETTINGS``."""
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def create_small_file_session(spark: SparkSession) -> SparkSession:
    """Clone the session with a low file open cost to pack many small files per task, unless one is already set.

    With Spark's default of 4 MB per file, the task count would scale with file count rather than data size.
    """
    # Unlike ``newSession``, cloning preserves runtime configuration such as storage credentials.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set(
        OPEN_COST_SETTING, spark.conf.get(OPEN_COST_SETTING, SMALL_FILE_OPEN_COST)
    )
    return session


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count to use for stages with a high per-row cost.

    Adaptive query execution sizes partitions by bytes, so it would coalesce these stages into too few tasks.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently, so the jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        # Wrapping per item gives each thread its own copy of the caller's job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
