"""Materialized views updated incrementally from a stream. Read them with ``LiveTables(spark, target).read``.

There is no watermark, so late rows are never dropped and results do not depend on input order or batching.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnull,
    lit,
    lower,
    max_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from yearwise.models.bundles import ModelBundle
from yearwise.models.payload_scoring import forecast_payloads, unscored
from yearwise.operators.gaps import fill_gaps
from yearwise.operators.ranking import first_per_key, last_per_key
from yearwise.operators.series import Series
from yearwise.schema import FACT_KEY
from yearwise.sources import panel_csv
from yearwise.sources.scratch import materialize
from yearwise.stores.documents import flat_records
from yearwise.stores.panel import COUNTRY_KEY, get_valid_series_rows, with_trend
from yearwise.streaming.live_tables import (
    AVAILABLE_NOW_TRIGGER,
    LiveTables,
    Revision,
    TableSpec,
    Trigger,
)

_FORECAST_SCHEMA = (
    "country string, payload_id bigint, scored_date date, prediction double"
)
_UNSCORED_SCHEMA = (
    "payload_id bigint, bundle_name string, reason string, missing string"
)


def _select_rows_to_upsert(
    incoming: DataFrame,
    existing: DataFrame,
    deduplicate: Callable[..., DataFrame],
    key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Deduplicate incoming and existing rows together by key and return the incoming rows that remain."""
    candidates = incoming.withColumn("arrived", lit(True)).unionByName(
        existing, allowMissingColumns=True
    )
    return deduplicate(candidates, key, order_by).where("arrived").drop("arrived")


def start_csv_ingest_stream(
    spark: SparkSession,
    source: str,
    target: str,
    files_per_batch: int = 1000,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Ingest CSV files into ``panel`` and ``rejected`` as they arrive.

    For each country-year, keep the line from the lowest-numbered file, even if that file arrives
    late. Ties are broken by file name.
    """
    schema = StructType(
        [*panel_csv.ACCEPTED_SCHEMA, panel_csv.REJECTED_SCHEMA["file_name"]]
    )

    def process_batch(lines: DataFrame, revision: Revision) -> None:
        parsed = materialize(panel_csv.parse_lines(lines))
        accepted = parsed.where("reason IS NULL").selectExpr(*schema.names)
        existing = revision.before.read(
            "panel", matching=accepted.select(*FACT_KEY).distinct()
        )
        revision.write(
            panel=_select_rows_to_upsert(
                accepted,
                existing,
                first_per_key,
                FACT_KEY,
                ["file_id", "file_name", "line_no"],
            ),
            rejected=panel_csv.rejected_lines(parsed),
        )

    # The default maxFileAge would skip files more than a week older than the newest one.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    lines = panel_csv.with_file_metadata(reader.text(source, **panel_csv.TEXT_OPTIONS))
    tables = LiveTables(spark, target)
    tables.create(
        panel=TableSpec(schema, FACT_KEY), rejected=TableSpec(panel_csv.REJECTED_SCHEMA)
    )
    return tables.follow(lines, process_batch, trigger)


def start_latest_documents_stream(
    documents: DataFrame, target: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain ``latest``: the document count and latest flat record per lowercase country name."""
    records = flat_records(documents).where("country IS NOT NULL")
    summary_columns = [
        lower("country").alias("country_key"),
        lit(1).cast("bigint").alias("record_count"),
        *records.columns,
    ]

    def process_batch(batch: DataFrame, revision: Revision) -> None:
        seen_ids = revision.before.read("seen", matching=batch.select("id"))
        new_records = materialize(
            batch.dropDuplicates(["id"])
            .join(seen_ids, "id", "left_anti")
            .select(*summary_columns)
        )
        existing = revision.before.read(
            "latest", matching=new_records.select("country_key").distinct()
        )
        latest_record = max_by(struct(*records.columns), struct("year", "id"))
        summaries = (
            new_records.unionByName(existing)
            .groupBy("country_key")
            .agg(
                F.sum("record_count").alias("record_count"),
                latest_record.alias("newest"),
            )
        )
        revision.write(
            latest=summaries.select("country_key", "record_count", "newest.*"),
            seen=new_records.select("id"),
        )

    tables = LiveTables(documents.sparkSession, target)
    tables.create(
        latest=TableSpec(records.select(*summary_columns).schema, ["country_key"]),
        seen=TableSpec(records.select("id").schema, bucket_by=["id"]),
    )
    return tables.follow(records, process_batch, trigger)


def start_trend_stream(
    panel: DataFrame, target: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain ``trend``: raw GDP (``observed``), forward-filled GDP, its lag and five-row moving average.

    A batch recomputes each series from its earliest incoming row, with a four-row lookback, and
    upserts the rows whose features changed. Redelivered rows are ignored.
    """
    valid_rows = get_valid_series_rows(panel, ["gdp"]).withColumnRenamed(
        "gdp", "observed"
    )
    features = ("gdp", "gdp_lag_1", "gdp_ma_5")
    sort_key = struct("year", "row_id")

    def process_batch(batch: DataFrame, revision: Revision) -> None:
        start_keys = materialize(
            batch.groupBy(*COUNTRY_KEY).agg(F.min(sort_key).alias("start"))
        )
        existing = revision.before.read(
            "trend", matching=start_keys.select(*COUNTRY_KEY)
        ).join(start_keys, list(COUNTRY_KEY))
        desc_window = Window.partitionBy(*COUNTRY_KEY).orderBy(
            desc("year"), desc("row_id")
        )
        preceding = existing.where(sort_key < col("start")).withColumn(
            "back", row_number().over(desc_window)
        )
        to_recompute = existing.where(sort_key >= col("start")).select(
            *batch.columns, struct(*features).alias("written")
        )
        combined = (
            batch.unionByName(to_recompute, allowMissingColumns=True)
            .groupBy(*batch.columns)
            .agg(col("observed").alias("gdp"), F.max("written").alias("written"))
            .unionByName(
                preceding.where("back < 5").select(*batch.columns, "gdp", "back"),
                allowMissingColumns=True,
            )
        )
        trend = with_trend(
            fill_gaps(
                Series.of(materialize(combined), COUNTRY_KEY, ["year", "row_id"]),
                ["gdp"],
                ["before"],
            )
        )
        changed = trend.where(
            isnull("back") & ~struct(*features).eqNullSafe(col("written"))
        )
        revision.write(trend=changed.select(*batch.columns, *features))

    schema = valid_rows.withColumns(dict.fromkeys(features, col("observed"))).schema
    tables = LiveTables(panel.sparkSession, target)
    tables.create(trend=TableSpec(schema, ["row_id"], COUNTRY_KEY))
    return tables.follow(valid_rows, process_batch, trigger)


def start_forecast_stream(
    payloads: DataFrame,
    bundle: ModelBundle,
    target: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain ``forecasts`` from each country's last fetched scorable payload, writing failures to ``unscored``."""
    schema = StructType.fromDDL(_FORECAST_SCHEMA)

    def process_batch(batch: DataFrame, revision: Revision) -> None:
        reason = coalesce("reason", when(isnull("country"), "no_country"))
        results = materialize(
            forecast_payloads(batch, [bundle], with_country=True).withColumn(
                "reason", reason
            )
        )
        scored = results.where("reason IS NULL").select(*schema.names)
        existing = revision.before.read(
            "forecasts", matching=scored.select("country").distinct()
        )
        revision.write(
            forecasts=_select_rows_to_upsert(
                scored, existing, last_per_key, ["country"], ["payload_id"]
            ),
            unscored=unscored(results),
        )

    tables = LiveTables(payloads.sparkSession, target)
    tables.create(
        forecasts=TableSpec(schema, ["country"]),
        unscored=TableSpec(StructType.fromDDL(_UNSCORED_SCHEMA)),
    )
    return tables.follow(payloads, process_batch, trigger)
