"""CLI for the batch jobs. Each command's arguments and options are derived from its function signature."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from yearwise.operators.cleaning import trim_headers
from yearwise.plans import (
    changes,
    exploration,
    forecasting,
    loading,
    maintenance,
    serving,
    training,
)
from yearwise.queries.catalog import get_query_registry
from yearwise.session import create_session
from yearwise.sources.panel_csv import read_release
from yearwise.sources.snapshots import Snapshot, get_current_snapshot, publish
from yearwise.sources.tables import register_tables
from yearwise.stores.relational import RelationalStore


def _read_panel(spark: SparkSession, path: str, csv: bool) -> DataFrame:
    return read_release(spark, path) if csv else trim_headers(spark.read.parquet(path))


def _load_store(spark: SparkSession, path: str) -> RelationalStore:
    return RelationalStore.published(get_current_snapshot(spark, path))


def load_relational(spark: SparkSession, source: str, store: str) -> Snapshot:
    """Load CSV files into the relational store, creating it if it does not exist."""
    return loading.load_relational(spark, source, store)


def load_documents(spark: SparkSession, source: str, store: str) -> Snapshot:
    """Overwrite the document store with records from CSV files."""
    return loading.load_documents(spark, source, store)


def validate(spark: SparkSession, requests: str, target: str) -> Snapshot:
    """Validate raw write requests and produce one change log per store."""
    return changes.validate_requests(spark.read.parquet(requests), target)


def apply_record_log(spark: SparkSession, log: str, store: str) -> Snapshot:
    """Apply a change log to the relational store."""
    return changes.apply_record_log(spark.read.parquet(log), store)


def apply_document_log(spark: SparkSession, log: str, store: str) -> Snapshot:
    """Apply a change log to the document store."""
    return changes.apply_document_log(spark.read.parquet(log), store)


def commit(
    spark: SparkSession,
    record_log: str,
    document_log: str,
    relational: str,
    documents: str,
    target: str,
) -> Snapshot:
    """Apply a change log to each store and write acknowledgements for the create operations."""
    logs = map(spark.read.parquet, (record_log, document_log))
    return changes.commit_logs(
        changes.BothStores(spark, relational, documents), *logs, target
    )


def sync(spark: SparkSession, relational: str, documents: str) -> DataFrame:
    """Backfill each store's missing country-year records from the other store."""
    return (
        maintenance.sync_stores(changes.BothStores(spark, relational, documents))
        .groupBy("target")
        .count()
    )


def audit(
    spark: SparkSession, panel: str, relational: str, target: str, csv: bool = False
) -> Snapshot:
    """Compare a release with the relational store and list added, removed and changed values."""
    return maintenance.audit_release(
        _read_panel(spark, panel, csv), _load_store(spark, relational), target
    )


def answer(
    spark: SparkSession, requests: str, relational: str, documents: str, target: str
) -> Snapshot:
    """Serve a log of read requests from the relational and document stores."""
    store = _load_store(spark, relational)
    documents_df = get_current_snapshot(spark, documents)["economic_records"]
    return serving.serve_reads(
        spark.read.parquet(requests), store, documents_df, target
    )


def export(spark: SparkSession, documents: str, target: str) -> Snapshot:
    """Export the document store as JSON Lines."""
    return loading.export_documents(
        get_current_snapshot(spark, documents)["economic_records"], target
    )


def clean(spark: SparkSession, panel: str, target: str, csv: bool = False) -> Snapshot:
    """Convert a release into sorted, gap-filled series."""
    return exploration.clean_release(_read_panel(spark, panel, csv), target)


def explore(
    spark: SparkSession,
    panel: str,
    target: str,
    country: str | None = None,
    csv: bool = False,
) -> Snapshot:
    """Profile a release's missing values, distributions, trends and correlations."""
    return exploration.explore(_read_panel(spark, panel, csv), target, country)


def compare(
    spark: SparkSession,
    panel: str,
    target: str,
    country: str | None = None,
    per_country: bool = False,
    csv: bool = False,
) -> Snapshot:
    """Compare linear, tuned decision tree and tuned random forest models on a release or one of its countries."""
    job = (
        training.compare_models_per_country if per_country else training.compare_models
    )
    return job(_read_panel(spark, panel, csv), target, country)


def train(
    spark: SparkSession,
    panel: str,
    artifacts: str,
    model: str = "linear",
    fill: str = "carry",
    csv: bool = False,
) -> DataFrame:
    """Train and save a pooled GDP model (linear, tree or forest). Fill methods: carry, interpolate or across_series."""
    release_df = _read_panel(spark, panel, csv)
    config = replace(training.GDP_CONFIG, fill=fill)
    if model == "linear":
        return training.train_model(release_df, artifacts, config)
    return training.train_models(release_df, {model: artifacts}, config)


def forecast(
    spark: SparkSession, payloads: str, artifacts: str, target: str
) -> Snapshot:
    """Score a directory of JSON responses with a saved model."""
    return forecasting.forecast_folder(spark, payloads, artifacts, target)


def forecast_store(
    spark: SparkSession, relational: str, artifacts: str, target: str
) -> Snapshot:
    """Score every country in the relational store with a saved model."""
    return forecasting.forecast_records(
        _load_store(spark, relational), artifacts, target
    )


def forecast_range(
    spark: SparkSession,
    relational: str,
    artifacts: str,
    country: str,
    start_date: str,
    end_date: str,
    target: str,
) -> DataFrame:
    """Score one country using its records within a date range."""
    request = forecasting.range_request(spark, country, start_date, end_date)
    return forecasting.forecast_ranges(
        _load_store(spark, relational), artifacts, request, target
    )["forecasts"]


def sql(spark: SparkSession, target: str, statement: str) -> DataFrame:
    """Run SQL against a job's latest snapshot, with tables registered as published.<table>."""
    snapshot = get_current_snapshot(spark, target)
    parquet_tables = [
        name for name, table in snapshot.tables.items() if table["format"] == "parquet"
    ]
    register_tables(
        snapshot,
        "published",
        [name for name in parquet_tables if snapshot[name].inputFiles()],
    )
    return spark.sql(statement)


def query(
    spark: SparkSession, name: str, data_dir: str, target: str | None = None
) -> Snapshot | DataFrame:
    """Run a named query and show its first rows, or publish the full result if a target is given."""
    queries = get_query_registry()
    if name not in queries:
        raise SystemExit(f"Unknown query {name}. The queries are: {', '.join(queries)}")
    result = queries[name](spark, data_dir)
    return publish(spark, target, {name: result}) if target else result


COMMANDS = (
    load_relational,
    load_documents,
    validate,
    apply_record_log,
    apply_document_log,
    commit,
    sync,
    audit,
    answer,
    export,
    clean,
    explore,
    compare,
    train,
    forecast,
    forecast_store,
    forecast_range,
    sql,
    query,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="yearwise", description="Panel time series on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler in COMMANDS:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        for name, parameter in list(inspect.signature(handler).parameters.items())[1:]:
            option = "--" + name.replace("_", "-")
            if parameter.default is parameter.empty:
                subparser.add_argument(name)
            elif parameter.default is False:
                subparser.add_argument(option, action="store_true")
            else:
                subparser.add_argument(option, default=parameter.default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its output paths or show the resulting DataFrame."""
    args = vars(_build_parser().parse_args(argv))
    result = args.pop("run")(create_session(), **args)
    if isinstance(result, Snapshot):
        print("\n".join(result.path(name) for name in sorted(result.tables)))
    else:
        result.show(truncate=False)
