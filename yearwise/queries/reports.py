"""Reporting queries for the relational and document stores."""

from pyspark.sql import DataFrame, SparkSession

from yearwise.queries.common import written
from yearwise.sources.tables import read_table
from yearwise.stores import document_reports, relational_reports
from yearwise.stores.documents import measure_paths
from yearwise.stores.relational import RelationalStore


def top_gdp_latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by GDP in the relational store's latest year."""
    return relational_reports.top_gdp(RelationalStore.read(spark, data_dir))


def indicators_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's GDP, exports and imports from 2015 to 2021."""
    return relational_reports.trade_in_year_range(RelationalStore.read(spark, data_dir))


def avg_gdp_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten currencies by mean GDP in 2021."""
    return relational_reports.mean_gdp_by_currency(
        RelationalStore.read(spark, data_dir)
    )


def latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GDP, population and GNI per capita from each country's latest record."""
    return relational_reports.latest_indicators(RelationalStore.read(spark, data_dir))


def gdp_with_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's GDP and exchange rate for one year per decade."""
    return relational_reports.gdp_with_rates(RelationalStore.read(spark, data_dir))


def formatted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each country's latest record as string columns for display."""
    return relational_reports.format_latest_records(
        RelationalStore.read(spark, data_dir)
    )


def series_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each country's history and latest-record responses as JSON."""
    envelopes = relational_reports.build_response_envelopes(
        RelationalStore.read(spark, data_dir)
    )
    return written("responses", envelopes, "json")


def doc_top_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by GDP in 2021."""
    return document_reports.top_gdp(read_table(spark, data_dir, "economic_records"))


def doc_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nested GDP, exports and population fields of documents from 2015 to 2021."""
    return document_reports.indicators_in_year_range(
        read_table(spark, data_dir, "economic_records")
    )


def doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten country names by document count."""
    return document_reports.top_countries_by_document_count(
        read_table(spark, data_dir, "economic_records")
    )


def doc_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's latest document with its nested fields flattened."""
    latest_df = document_reports.latest_documents(
        read_table(spark, data_dir, "economic_records")
    )
    return latest_df.selectExpr(
        "country_name",
        "country_id",
        "currency",
        "year",
        *measure_paths(),
        "trade.ama_exchange_rate AS trade_ama_exchange_rate",
        "trade.imf_exchange_rate AS trade_imf_exchange_rate",
    )


def doc_avg_gni_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten currencies by mean GNI per capita across documents for 2021."""
    return document_reports.mean_gni_by_currency(
        read_table(spark, data_dir, "economic_records")
    )
