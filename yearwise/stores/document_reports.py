"""Standard reports on the document store. Names are matched exactly and duplicates are included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, struct

from yearwise.functions.json_values import to_json_with_nulls
from yearwise.operators.ranking import last_per_key, top_k
from yearwise.schema import RECENT_YEARS, REPORT_YEAR, DEFAULT_TOP_K
from yearwise.stores.documents import select_nested_measures


def _filter_by_country(documents: DataFrame, country: str | None) -> DataFrame:
    return (
        documents
        if country is None
        else documents.where(col("country_name") == country)
    )


def top_gdp(
    documents: DataFrame, year: int = REPORT_YEAR, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` documents by GDP for a year."""
    gdp = col("economic_indicators.gdp")
    candidates = documents.where((col("year") == year) & gdp.isNotNull())
    return top_k(
        candidates.select("_id", "country_name", *select_nested_measures("gdp")),
        k,
        gdp,
        "_id",
    ).drop("_id")


def indicators_in_year_range(
    documents: DataFrame,
    years: tuple[int, int] = RECENT_YEARS,
    country: str | None = None,
) -> DataFrame:
    """Return the nested GDP, exports and population fields for an inclusive year range."""
    filtered = _filter_by_country(documents, country).where(col("year").between(*years))
    return filtered.select(
        "country_name", "year", *select_nested_measures("gdp", "exports", "population")
    )


def top_countries_by_document_count(
    documents: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` countries by document count."""
    counts = documents.groupBy("country_name").agg(F.count("*").alias("record_count"))
    return top_k(counts, k, by="record_count", ties="country_name")


def latest_documents(documents: DataFrame, country: str | None = None) -> DataFrame:
    """Return each country's latest document without its id; the highest id breaks ties within a year."""
    candidates = _filter_by_country(documents, country).where(
        "country_name IS NOT NULL"
    )
    return last_per_key(candidates, ["country_name"], ["year", "_id"]).drop("_id")


def mean_gni_by_currency(
    documents: DataFrame, year: int = REPORT_YEAR, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` currencies by mean GNI per capita across a year's documents."""
    gni = col("demographics.per_capita_gni")
    means = (
        documents.where((col("year") == year) & gni.isNotNull())
        .groupBy("currency")
        .agg(avg(gni).alias("avg_gni"), F.count("*").alias("num_countries"))
    )
    return top_k(means, k, by="avg_gni", ties="currency")


def to_json_lines(documents: DataFrame) -> DataFrame:
    """Serialize each document to one JSON line in ``value``, keeping null fields."""
    return documents.select(to_json_with_nulls(struct("*")).alias("value"))


def preview(documents: DataFrame, count: int = 2) -> DataFrame:
    """Return up to ``count`` arbitrary documents as JSON for inspection."""
    return to_json_lines(documents.limit(count))


def build_standard_reports(
    documents: DataFrame, country: str | None = None
) -> dict[str, DataFrame]:
    """Build the five post-load reports, keyed by name."""
    return {
        "top_gdp": top_gdp(documents),
        "recent_years": indicators_in_year_range(documents, country=country),
        "document_counts": top_countries_by_document_count(documents),
        "latest": latest_documents(documents, country),
        "currency_means": mean_gni_by_currency(documents),
    }
