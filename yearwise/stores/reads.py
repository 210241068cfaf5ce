"""Bulk history, latest-record and date-range queries over the flat records of either store.

Each result is a contiguous slice of one country's history, sorted by year and id. Requests are
first resolved to slices using only per-year record counts, which is enough to determine their
status. Records are then joined to the slices in bounded tiles, because the records, the requests
or both can be skewed by country. Latest-record queries use an aggregate instead of the history.
"""

import datetime
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    lower,
    max_by,
    pmod,
    when,
    xxhash64,
)

from yearwise.functions.dates import parse_date
from yearwise.functions.text import matches_name, trimmed
from yearwise.operators.joins import filter_by_keys, salted_join
from yearwise.operators.ranking import last_per_key
from yearwise.operators.segments import segment_rows
from yearwise.operators.series import Series
from yearwise.schema import FLAT_MEASURES
from yearwise.session import get_parallelism
from yearwise.sources.scratch import materialize
from yearwise.stores.documents import flat_records
from yearwise.stores.relational import RelationalStore

# Approximate number of one country's requests and records in each join tile.
TILE_REQUESTS = 256
TILE_RECORDS = 1024

QUESTION = ["name_key", "endpoint", "from_year", "to_year"]


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add normalized query parameters and a ``valid`` flag to each request.

    Range requests use only the year of each date. Other endpoints ignore dates and get 0 for both years.
    """
    is_range = col("endpoint") == "range"
    parsed = requests.withColumns(
        {
            "name_key": lower(trimmed("country")),
            "from_year": when(is_range, F.year(parse_date("start_date"))).otherwise(0),
            "to_year": when(is_range, F.year(parse_date("end_date"))).otherwise(0),
        }
    )
    return parsed.withColumn(
        "valid", expr("country IS NOT NULL AND (from_year <= to_year) IS TRUE")
    )


def _with_name_key(records: DataFrame) -> DataFrame:
    return records.where("country IS NOT NULL").withColumn("name_key", lower("country"))


@dataclass(frozen=True)
class ReadModel:
    """A store's records, their id column, and the name that identifies the store in requests.

    ``index`` has one row per record with its id, ``country`` and ``year``. ``flatten`` converts those
    rows into flat records. It may require a join, so it is applied after filtering.
    """

    store: str
    index: DataFrame
    id_column: str
    flatten: Callable[[DataFrame], DataFrame]

    @property
    def records(self) -> DataFrame:
        """All flat records."""
        return self.flatten(self.index)

    def history(
        self, country: str, start_date: str | None = None, end_date: str | None = None
    ) -> DataFrame:
        """Return a country's records in year order, optionally limited to the year range of two ISO dates."""
        records = self.records.where(matches_name("country", country))
        if start_date is not None or end_date is not None:
            start_year, end_year = (
                datetime.date.fromisoformat(text or "").year
                for text in (start_date, end_date)
            )
            if start_year > end_year:
                raise ValueError(
                    f"{end_date} lies in an earlier year than {start_date}"
                )
            records = records.where(col("year").between(start_year, end_year))
        return records.orderBy("year", self.id_column)

    def newest(self, country: str) -> DataFrame:
        """Return a country's latest record, if any."""
        return (
            self.history(country).orderBy(desc("year"), desc(self.id_column)).limit(1)
        )

    def latest(self, requests: DataFrame) -> DataFrame:
        """Return the latest record for each ``latest`` request that matches a country."""
        return self._latest(
            self._asked(requests.where("endpoint = 'latest'")).select(
                "request_id", "name_key"
            )
        )

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return the records matching each request, with their 1-based ``position`` in year order."""
        return self.records_in(self.stretches(requests))

    def stretches(self, requests: DataFrame) -> DataFrame:
        """Resolve each valid request for this store to a slice: its size, year range and ``start`` offset."""
        valid_requests = self._asked(requests)
        year_counts = (
            _with_name_key(self.index)
            .groupBy("name_key", "year")
            .agg(count("*").alias("records"))
        )

        year = col("year")
        is_latest = col("endpoint") == "latest"
        in_range = (col("endpoint") != "range") | year.between(
            col("from_year"), col("to_year")
        )
        in_or_before_range = in_range | year.isNull() | (year < col("from_year"))
        match_count = coalesce(F.sum(when(in_range, col("records"))), lit(0))
        slice_size = when(is_latest, least(match_count, lit(1))).otherwise(match_count)
        last_year = F.max(when(in_range, year))
        query_slices = (
            valid_requests.select(*QUESTION)
            .distinct()
            .join(year_counts, "name_key", "left")
            .groupBy(*QUESTION)
            .agg(
                F.sum("records").alias("history_length"),
                slice_size.alias("record_count"),
                (F.sum(when(in_or_before_range, col("records"))) - slice_size).alias(
                    "start"
                ),
                when(is_latest, last_year)
                .otherwise(F.min(when(in_range, year)))
                .alias("first_year"),
                last_year.alias("last_year"),
            )
        )
        return materialize(
            salted_join(valid_requests, query_slices, QUESTION, "request_id")
        )

    def records_in(self, slices: DataFrame, *request_columns: str) -> DataFrame:
        """Return one row per request and record in its slice, with any additional ``request_columns``."""
        non_empty = slices.where("record_count > 0")
        latest_requests = non_empty.where("endpoint = 'latest'").select(
            "request_id", *request_columns, "name_key"
        )
        history_slices = non_empty.where("endpoint != 'latest'")
        max_history_length, has_latest_requests = non_empty.selectExpr(
            "nvl(max(history_length) FILTER (WHERE endpoint != 'latest'), 0)",
            "any(endpoint = 'latest')",
        ).first()
        records = self._tiled(
            history_slices,
            request_columns,
            max_history_length <= segment_rows(slices.sparkSession),
        )
        if not has_latest_requests:
            return records
        return records.unionByName(
            self._latest(latest_requests).withColumn("position", lit(1).cast("bigint"))
        )

    def _latest(self, requests: DataFrame) -> DataFrame:
        candidates = filter_by_keys(
            _with_name_key(self.index),
            requests.select("name_key").distinct(),
            ["name_key"],
        )
        latest_records = self.flatten(
            last_per_key(candidates, ["name_key"], ["year", self.id_column])
        )
        return salted_join(
            requests, _with_name_key(latest_records), ["name_key"], "request_id"
        ).drop("name_key")

    def _tiled(
        self, slices: DataFrame, request_columns: tuple[str, ...], fits_in_segment: bool
    ) -> DataFrame:
        """Run a salted join, replicating each history block once per ``TILE_REQUESTS`` requests that overlap it."""
        block_key = ["name_key", "block"]
        tile_key = ["name_key", "block", "lane"]
        block_ids_expr = (
            f"sequence(start DIV {TILE_RECORDS}, (start + size - 1) DIV {TILE_RECORDS})"
        )
        request_blocks = slices.select(
            "request_id",
            *request_columns,
            "name_key",
            "start",
            col("record_count").alias("size"),
        ).withColumn("block", explode(expr(block_ids_expr)))
        salt_counts = materialize(
            request_blocks.groupBy(*block_key).agg(
                ceil(count("*") / TILE_REQUESTS).alias("lanes")
            )
        )
        request_blocks = request_blocks.join(salt_counts, block_key).withColumn(
            "lane", pmod(xxhash64("request_id"), "lanes")
        )

        histories = _with_name_key(
            self.flatten(
                filter_by_keys(_with_name_key(self.index), salt_counts, ["name_key"])
            )
        )
        records = (
            (Series if fits_in_segment else Series.of)(
                histories, ["name_key"], ["year", self.id_column]
            )
            .with_position("index")
            .to_frame()
            .withColumn("block", expr(f"index DIV {TILE_RECORDS}"))
            .join(salt_counts, block_key)
            .withColumn("lane", explode(expr("sequence(0, lanes - 1)")))
        )

        # The output can be far larger than either input, so input size must not determine the partition count.
        num_partitions = get_parallelism(slices.sparkSession)
        return (
            records.repartition(num_partitions, *tile_key)
            .join(request_blocks.repartition(num_partitions, *tile_key), tile_key)
            .withColumn("position", col("index") - col("start") + 1)
            .where("position BETWEEN 1 AND size")
            .select("request_id", *request_columns, "position", *self.records.columns)
        )

    def _asked(self, requests: DataFrame) -> DataFrame:
        return parse_requests(requests.where(col("store") == self.store)).where("valid")


def build_relational_read_model(store: RelationalStore) -> ReadModel:
    """Build the read model for the relational store."""
    return ReadModel("relational", store.named_records(), "record_id", store.flattened)


def build_document_read_model(documents: DataFrame) -> ReadModel:
    """Build the read model for the document store."""
    records = flat_records(documents)
    return ReadModel("document", records, "id", lambda df: df.select(*records.columns))


def reconcile(relational: ReadModel, document: ReadModel) -> DataFrame:
    """Compare the two stores' records by lowercase country name and year.

    If a store has multiple records for a key, the one with the highest id is compared.
    """

    def aggregate_by_country_year(model: ReadModel) -> DataFrame:
        return (
            model.records.where("country IS NOT NULL AND year IS NOT NULL")
            .groupBy(lower("country").alias("country_key"), "year")
            .agg(
                count("*").alias(f"{model.store}_count"),
                *[
                    max_by(name, model.id_column).alias(f"{model.store}_{name}")
                    for name in FLAT_MEASURES
                ],
            )
        )

    mismatch_count_expr = " + ".join(
        f"int(relational_{name} IS DISTINCT FROM document_{name})"
        for name in FLAT_MEASURES
    )
    return (
        aggregate_by_country_year(relational)
        .join(aggregate_by_country_year(document), ["country_key", "year"], "full")
        .fillna({"relational_count": 0, "document_count": 0})
        .selectExpr(
            "country_key",
            "year",
            "relational_count",
            "document_count",
            f"IF(relational_count > 0 AND document_count > 0, {mismatch_count_expr}, NULL) AS differing_count",
        )
        .withColumn(
            "status",
            when(col("document_count") == 0, "only_relational")
            .when(col("relational_count") == 0, "only_document")
            .when(col("differing_count") > 0, "differs")
            .otherwise("same"),
        )
    )
