"""Serve a log of read requests from both stores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from yearwise.session import run_concurrently
from yearwise.sources.snapshots import Snapshot, publish
from yearwise.stores.reads import (
    ReadModel,
    build_document_read_model,
    parse_requests,
    build_relational_read_model,
)
from yearwise.stores.relational import RelationalStore


def serve_reads(
    requests: DataFrame, store: RelationalStore, documents: DataFrame, target: str
) -> Snapshot:
    """Assign a status to each request and fetch the matching records for ``ok`` requests.

    Publishes ``statuses``, the ``unanswered`` requests, and ``relational_answers`` and
    ``document_answers`` with one row per request and record, numbered in year order.
    """
    spark = requests.sparkSession

    def execute_reads(model: ReadModel) -> tuple[DataFrame, DataFrame]:
        ranges = model.stretches(requests)
        renamed_ranges = ranges.withColumnRenamed("country", "requested_country")
        records = model.records_in(
            renamed_ranges,
            "requested_country",
            "start_date",
            "end_date",
            "record_count",
        )
        return ranges, records.sortWithinPartitions("request_id", "position")

    models = [build_relational_read_model(store), build_document_read_model(documents)]
    ranges, results = zip(*run_concurrently(spark, execute_reads, models))

    invalid_requests = parse_requests(requests).where("NOT valid")
    status = when(~col("valid"), "bad_request").when(col("record_count") > 0, "ok")
    statuses = (
        DataFrame.unionByName(*ranges)
        .unionByName(invalid_requests, allowMissingColumns=True)
        .fillna({"record_count": 0})
        .withColumn("status", status.otherwise("not_found"))
    )
    tables = {
        f"{model.store}_answers": records for model, records in zip(models, results)
    } | {
        "statuses": statuses.select(
            "request_id", "status", "record_count", "first_year", "last_year"
        ),
        "unanswered": statuses.where("status != 'ok'").select(
            *requests.columns, "status"
        ),
    }
    return publish(spark, target, tables)
