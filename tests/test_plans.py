"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from yearwise.operators import borrowing
from yearwise.queries import profiles, reads, reports, series
from yearwise.stores.reads import TILE_RECORDS, TILE_REQUESTS, ReadModel


@pytest.fixture
def plan(spark, sample_dir, capsys):
    def explain(query):
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan_text, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [series.trend_features, series.chronological_split, series.forward_backward_fill],
)
def test_chained_windows_shuffle_and_sort_once(plan, query):
    plan_text = plan(query)
    assert (
        count_operators(plan_text, "Exchange"),
        count_operators(plan_text, "Sort"),
    ) == (1, 1)


def test_segmented_series_are_scanned_once_and_partitioned_by_segment(plan, cut_at):
    cut_at(100)
    plan_text = plan(series.interpolate_linear)
    assert (
        count_operators(plan_text, "Scan parquet"),
        count_operators(plan_text, "Sort"),
    ) == (1, 1)
    assert re.search(r"hashpartitioning\(country_name#\d+, _segment#\d+", plan_text)


def test_segment_overlap_scan_reads_only_long_series(plan, cut_at, monkeypatch):
    cut_at(100)
    monkeypatch.setattr(borrowing, "checkpoint", lambda df: df)
    pushed_filters = re.findall(r"PushedFilters: .*", plan(series.lag_features))
    assert sorted(
        bool(re.search(r"(In|EqualTo)\(country_name", line)) for line in pushed_filters
    ) == [False, True]


def test_rates_are_joined_only_to_latest_records(spark, sample_dir, capsys):
    reads.records_latest(spark, sample_dir).explain()
    max_by_aggregates = re.findall(r"partial_max_by.*", capsys.readouterr().out)
    assert max_by_aggregates and not any(
        "exchange_rate" in aggregate for aggregate in max_by_aggregates
    )


def shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    node_name = plan.nodeName()
    accessor = {"AdaptiveSparkPlan": "executedPlan"}.get(
        node_name, "plan" if "QueryStage" in node_name else ""
    )
    children = (
        [getattr(plan, accessor)()]
        if accessor
        else map(plan.children().apply, range(plan.children().size()))
    )
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(map(shuffled_rows, children))


@pytest.mark.parametrize(
    "endpoint, rows_per_request",
    [("latest", 1), ("range", 2 + TILE_RECORDS / TILE_REQUESTS)],
)
def test_many_small_reads_do_not_replicate_long_history(
    spark, endpoint, rows_per_request
):
    records_df = spark.range(15_000).selectExpr(
        "id", "'Avalon' AS country", "IF(id = 14999, 2021, 2000) AS year"
    )
    requests_df = spark.range(25_600).selectExpr(
        "id AS request_id",
        f"inline(array(named_struct('store', 'document', 'endpoint', '{endpoint}', 'country', 'avalon')))",
        "'2021-01-01' AS start_date",
        "'2021-12-31' AS end_date",
    )
    result_df = ReadModel(
        "document", records_df, "id", lambda df: df.select(*records_df.columns)
    ).answers(requests_df)
    assert [(row.id, row.position) for row in result_df.collect()] == [
        (14_999, 1)
    ] * 25_600
    assert (
        shuffled_rows(result_df._jdf.queryExecution().executedPlan())
        <= 15_000 + 25_600 * rows_per_request
    )


def test_scan_uses_predicate_pushdown_and_nested_schema_pruning(plan):
    plan_text = plan(reports.doc_avg_gni_by_currency)
    assert "EqualTo(year,2021)" in plan_text
    assert (
        "ReadSchema: struct<currency:string,year:int,demographics:struct<per_capita_gni:double>>"
        in plan_text
    )


def test_year_filter_is_pushed_down_to_both_fact_tables(plan):
    assert plan(reports.gdp_with_rates).count("In(year,") == 2


def test_top_rows_are_selected_before_shuffle(plan):
    assert count_operators(plan(reports.doc_top_gdp), "TakeOrderedAndProject") == 1
    assert "partial_max_by" in plan(reports.doc_latest)


@pytest.mark.parametrize(
    "query",
    [
        reads.records_range,
        reports.top_gdp_latest_year,
        profiles.describe_measures,
        profiles.density_curve,
        profiles.correlation_matrix,
        series.fill_across_series,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(plan, cut_at, query):
    cut_at(40)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan(query)
    )
