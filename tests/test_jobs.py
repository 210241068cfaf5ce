"""Tests for the batch jobs' auxiliary outputs and rerun behavior."""

import json
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from tests.support.replay import DocumentReplay, RecordReplay, ordered_changes
from tests.support.tables import (
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
    read_parquet_rows,
)
from yearwise import cli
from yearwise.plans import changes, exploration, loading, maintenance, serving
from yearwise.queries import reads_sql, series_sql
from yearwise.queries.common import (
    create_scratch_stores,
    stage_csv_files,
    stage_json_payloads,
)
from yearwise.schema import DOCUMENT_CHANGES, ECONOMIC_RECORDS, RATES, RECORD_CHANGES
from yearwise.sources.snapshots import Draft, get_current_snapshot
from yearwise.sources.tables import read_table
from yearwise.stores import reads
from yearwise.stores.document_changes import find_unused_id_prefix
from yearwise.stores.relational import TABLES, RelationalStore

FAILURES = ("invalid", "duplicate", "not_found")


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture
def store(spark, awkward_dir):
    return RelationalStore.read(spark, awkward_dir)


def assert_same_tables(left, right, table_names):
    for name in table_names:
        assert_same_rows(left[name], collect_rows(right[name]), rel=0)


def assert_partitioned_by_year(df):
    """Assert that the table is partitioned by year and that a year filter prunes partitions."""
    assert all("/year=" in path for path in df.inputFiles())
    plan = df.where("year = 2020")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*year#\d+ = 2020", plan)


def assert_snapshot_integrity(snapshot):
    country_ids = [row["country_id"] for row in collect_rows(snapshot["countries"])]
    assert len(set(country_ids)) == len(country_ids)
    for name in TABLES[1:]:
        fact_rows = collect_rows(snapshot[name])
        assert_partitioned_by_year(snapshot[name])
        assert len({row["id"] for row in fact_rows}) == len(fact_rows)
        assert len({(row["country_id"], row["year"]) for row in fact_rows}) == len(
            fact_rows
        )
        assert {row["country_id"] for row in fact_rows} <= set(country_ids)


def test_relational_load_is_idempotent(spark, awkward_dir, tmp_path):
    source = stage_csv_files(spark, awkward_dir)
    target = str(tmp_path)
    first, second = (loading.load_relational(spark, source, target) for _ in range(2))
    assert_snapshot_integrity(second)
    assert_same_tables(first, second, TABLES)
    assert {row.rows_added for row in second["merge_counts"].collect()} == {0}

    line_counts = first["line_counts"].first()
    assert (
        0 < line_counts.lines_rejected == first["rejected"].where("line != ''").count()
    )
    for merge_counts in first["merge_counts"].collect():
        assert merge_counts.rows_added == first[merge_counts.table_name].count()
        assert (
            merge_counts.rows_added + merge_counts.rows_ignored
            == line_counts.lines_accepted
        )
    reports = get_current_snapshot(spark, f"{target}/reports")
    assert len(reports.tables) == 5
    assert reports["latest"].count() == first["countries"].count()


def test_document_load_overwrites_collection(spark, awkward_dir, tmp_path):
    source = stage_csv_files(spark, awkward_dir)
    target = str(tmp_path)
    first, second = (loading.load_documents(spark, source, target) for _ in range(2))
    assert_same_tables(first, second, ["economic_records"])
    assert second["economic_records"].schema == ECONOMIC_RECORDS
    reports = get_current_snapshot(spark, f"{target}/reports")
    assert (
        reports["size"].first().documents
        == second["line_counts"].first().lines_accepted
    )
    previewed_fields = [
        list(json.loads(line)) for (line,) in reports["preview"].collect()
    ]
    assert previewed_fields == [ECONOMIC_RECORDS.names] * 2


def test_merge_release_is_deterministic_and_idempotent(table, store, tmp_path):
    panel_df = table("wide_panel")
    first, second = (
        loading.merge_release(panel_df, str(tmp_path / "a"), store) for _ in range(2)
    )
    repartitioned = loading.merge_release(
        panel_df.repartition(5), str(tmp_path / "b"), store
    )
    assert_snapshot_integrity(first)
    assert_same_tables(first, second, TABLES)
    assert_same_tables(first, repartitioned, TABLES)
    assert {row.reason for row in first["rejected"].collect()} == {
        "missing_country_id",
        "missing_country_name",
        "missing_year",
    }


def test_apply_record_log_is_idempotent_and_quarantines_failures(
    awkward_dir, table, store, tmp_path
):
    first = changes.apply_record_log(table("record_changes"), str(tmp_path), store)
    replay = RecordReplay(awkward_dir)
    assert_snapshot_integrity(first)
    assert_same_rows(first["countries"], list(replay.countries.values()))
    rate_ids = {
        (row.country_id, row.year): row.id for row in first["exchange_rates"].collect()
    }
    assert rate_ids.keys() == replay.rates.keys()
    assert all(row["id"] in (None, rate_ids[key]) for key, row in replay.rates.items())
    failures = [row for row in replay.outcomes if row["outcome"] in FAILURES]
    assert_same_rows(
        first["rejected"].where("reason IS NOT NULL").select("seq", "op", "outcome"),
        failures,
    )

    loading.merge_release(table("wide_panel").limit(0), str(tmp_path))
    second = changes.apply_record_log(table("record_changes"), str(tmp_path))
    assert_same_tables(first, second, [*TABLES, changes.LEDGER_TABLE])
    assert second["rejected"].isEmpty()


def test_deleted_record_id_is_not_reused(spark, store, tmp_path):
    def apply_change(**change):
        log_df = spark.createDataFrame([change], RECORD_CHANGES).checkpoint()
        return changes.apply_record_log(log_df, str(tmp_path), initial_store)[
            "economic_indicators"
        ]

    single_record_df = store.economic_indicators.limit(1).withColumn("id", lit(10**12))
    initial_store = replace(store, economic_indicators=single_record_df)
    assert apply_change(seq=1, op="delete", record_id=10**12).isEmpty()
    assert (
        apply_change(seq=2, op="create", country_name="Avalon", year=1999).first().id
        > 10**12
    )


def test_country_ids_start_at_one_in_empty_store(spark, table, tmp_path):
    snapshot = changes.apply_record_log(
        table("record_changes"), str(tmp_path), RelationalStore.empty(spark)
    )
    assert_snapshot_integrity(snapshot)
    ids = sorted(row.country_id for row in snapshot["countries"].collect())
    assert ids == list(range(1, len(ids) + 1))


def test_merge_rates_quarantines_unmatched_rows_and_assigns_unique_ids(
    awkward_dir, table, tmp_path
):
    inputs = map(table, ("record_changes", "countries", "exchange_rates"))
    snapshot = changes.merge_rates(*inputs, str(tmp_path))
    known_names = {
        row["country_name"].lower()
        for row in read_parquet_rows(awkward_dir, "countries")
    }
    expected = [
        change["seq"]
        for change in ordered_changes(
            read_parquet_rows(awkward_dir, "record_changes"), "create"
        )
        if any(change[name] is not None for name in RATES)
        and (
            None in (change["country_name"], change["year"])
            or change["country_name"].lower() not in known_names
        )
    ]
    assert sorted(row.seq for row in snapshot["rejected"].collect()) == expected
    assert (
        snapshot["exchange_rates"]
        .groupBy("id")
        .count()
        .where("count > 1 OR id IS NULL")
        .isEmpty()
    )


def test_apply_document_log_is_idempotent_and_preserves_unedited_data(
    awkward_dir, table, tmp_path
):
    first = changes.apply_document_log(
        table("document_changes"), str(tmp_path), table("economic_records")
    )
    failures = [
        row
        for row in DocumentReplay(awkward_dir).outcomes
        if row["outcome"] in FAILURES
    ]
    assert_same_rows(
        first["rejected"].where("reason IS NOT NULL").select("seq", "op", "outcome"),
        failures,
    )

    assert_partitioned_by_year(first["economic_records"])
    current_by_id = {row["_id"]: row for row in collect_rows(first["economic_records"])}
    edits_by_id = {
        row.target: row
        for row in first["edited"].where("deleted OR modified").collect()
    }
    for original in read_parquet_rows(awkward_dir, "economic_records"):
        edit = edits_by_id.get(original["_id"])
        assert (current_by_id.get(original["_id"]) == original) == (edit is None)
        if edit and edit.modified:
            assert all(
                current_by_id[edit.target][field] == original[field]
                for field in ("trade", "sector_breakdown")
            )

    second = changes.apply_document_log(table("document_changes"), str(tmp_path))
    assert_same_tables(first, second, ["economic_records"])


def test_commit_logs_returns_same_receipts_on_rerun(
    spark, awkward_dir, table, tmp_path
):
    stores = create_scratch_stores(spark, awkward_dir)
    logs = [table("record_changes"), table("document_changes")]
    first, second = (
        changes.commit_logs(stores, *logs, str(tmp_path)) for _ in range(2)
    )
    assert_same_tables(first, second, ["receipts"])
    stored_df = get_current_snapshot(spark, stores.relational)[
        "economic_indicators"
    ].selectExpr("string(id)", "year")
    stored_df = stored_df.union(
        get_current_snapshot(spark, stores.documents)["economic_records"].select(
            "_id", "year"
        )
    )
    assert second["receipts"].select("id", "year").subtract(stored_df).isEmpty()


def test_sync_stores_resumes_after_failure_and_is_idempotent(
    spark, awkward_dir, table, monkeypatch
):
    stores = create_scratch_stores(spark, awkward_dir)
    original_publish = Draft.publish

    def fail_on_document_publish(pending_snapshot, tables):
        if "economic_records" in tables:
            raise OSError("stopped")
        return original_publish(pending_snapshot, tables)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Draft, "publish", fail_on_document_publish)
        maintenance.sync_stores(stores)
    assert {row.target for row in maintenance.sync_stores(stores).collect()} == {
        "document"
    }
    assert maintenance.sync_stores(stores).isEmpty()

    relational = get_current_snapshot(spark, stores.relational)
    documents = get_current_snapshot(spark, stores.documents)
    assert_snapshot_integrity(relational)
    assert (
        documents["economic_records"]
        .groupBy("_id")
        .count()
        .where("count > 1")
        .isEmpty()
    )
    for snapshot, name in [
        (documents, "economic_records"),
        *[(relational, name) for name in TABLES],
    ]:
        assert table(name).subtract(snapshot[name]).isEmpty()
    assert {"missing_country_name", "missing_year"} <= {
        row.reason for row in documents["skipped"].collect()
    }


@pytest.mark.parametrize(
    ("prefixes", "free"),
    [
        ([], "00000000"),
        (["0000000f"], "00000010"),
        (["ffffffff", "fffffffe"], "fffffffd"),
    ],
)
def test_new_document_id_prefix_avoids_collisions(spark, prefixes, free):
    stored_df = spark.createDataFrame(
        [(prefix + "f" * 16,) for prefix in prefixes], "_id string"
    )
    assert find_unused_id_prefix(stored_df) == free


def test_validation_routes_each_request_to_change_log_or_quarantine(table, tmp_path):
    requests_df = table("write_requests")
    snapshot = changes.validate_requests(requests_df, str(tmp_path))
    assert snapshot["record_changes"].schema == RECORD_CHANGES
    assert snapshot["document_changes"].schema == DOCUMENT_CHANGES
    output_tables = ("record_changes", "document_changes", "rejected")
    ids = [row[0] for name in output_tables for row in snapshot[name].collect()]
    assert sorted(ids) == list(range(requests_df.count()))
    assert (
        snapshot["rejected"]
        .select(*requests_df.columns)
        .subtract(requests_df)
        .isEmpty()
    )


def test_serve_reads_returns_complete_results_with_small_tiles(
    awkward_dir, table, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(reads, "TILE_REQUESTS", 3)
    monkeypatch.setattr(reads, "TILE_RECORDS", 7)
    snapshot = serving.serve_reads(
        table("read_requests"), store, table("economic_records"), str(tmp_path)
    )
    expected = run_duckdb_query(awkward_dir, reads_sql.DOC_RECORDS_ALL)
    expected += run_duckdb_query(awkward_dir, reads_sql.DOC_RECORDS_RANGE)
    expected += [
        row | {"position": 1}
        for row in run_duckdb_query(awkward_dir, reads_sql.DOC_RECORDS_LATEST)
    ]
    assert_same_rows(snapshot["document_answers"].select(*expected[0]), expected)

    response_rows = collect_rows(snapshot["document_answers"]) + collect_rows(
        snapshot["relational_answers"]
    )
    record_counts = dict(
        snapshot["statuses"]
        .where("status = 'ok'")
        .select("request_id", "record_count")
        .collect()
    )
    assert Counter(row["request_id"] for row in response_rows) == record_counts
    assert snapshot["unanswered"].count() == table("read_requests").count() - len(
        record_counts
    )


def test_single_country_reads_filter_dates_by_year(store):
    model = reads.build_relational_read_model(store)
    years = [row.year for row in model.history(" avalon ").collect()]
    assert years == sorted(years)
    assert model.newest("avalon").first().year == years[-1]
    assert (
        model.history("avalon", "2015-12-31", "2015-01-01").count()
        == years.count(2015)
        > 0
    )
    assert model.newest("nowhere").isEmpty()
    for invalid_range in (
        ("2016-01-01", "2015-12-31"),
        ("soon", "2015-12-31"),
        ("2015-01-01", None),
    ):
        with pytest.raises(ValueError):
            model.history("avalon", *invalid_range)


def test_explore_publishes_all_chart_tables_for_country(awkward_dir, table, tmp_path):
    snapshot = exploration.explore(table("wide_panel"), str(tmp_path), country="Élan")
    trend = run_duckdb_query(
        awkward_dir,
        f"SELECT * FROM ({series_sql.TREND_FEATURES}) WHERE country_name = 'Élan'",
    )
    assert_same_rows(snapshot["trend"].select(*trend[0]), trend)
    row_counts = {
        name: snapshot[name].count() for name in snapshot.tables if name != "histograms"
    }
    assert row_counts == {
        "summary": 4,
        "missing": 27,
        "trend": len(trend),
        "wealth": len(trend),
        "densities": 600,
        "lag_lines": 1,
        "correlations": 16,
    }
    totals = snapshot["histograms"].groupBy("measure").sum("value_count").collect()
    assert dict(totals) == dict.fromkeys(exploration.PLOT_MEASURES, len(trend))


def test_cli_trains_from_csv_and_forecasts(spark, sample_dir, tmp_path, capsys):
    model_dir = str(tmp_path / "model")
    target = str(tmp_path / "forecasts")
    cli.main(
        [
            "train",
            stage_csv_files(spark, sample_dir),
            model_dir,
            "--csv",
            "--fill",
            "interpolate",
        ]
    )
    cli.main(["forecast", stage_json_payloads(spark, sample_dir), model_dir, target])
    stdout = capsys.readouterr().out
    assert (
        "GDP_lag_7" in stdout
        and get_current_snapshot(spark, target).path("forecasts") in stdout
    )
    assert (
        get_current_snapshot(spark, target)["forecasts"]
        .where("prediction IS NOT NULL")
        .count()
        > 10
    )
    with pytest.raises(SystemExit, match="trend_features"):
        cli.main(["query", "trend", sample_dir])


def test_cli_scores_date_range_with_saved_tree_and_runs_sql(
    spark, sample_dir, tmp_path, capsys
):
    relational_dir, model_dir, target = (
        str(tmp_path / name) for name in ("relational", "model", "forecasts")
    )
    store = RelationalStore.read(spark, sample_dir)
    Draft(spark, relational_dir).publish(store.laid_out())
    name = (
        store.flat_records()
        .dropna()
        .groupBy("country")
        .count()
        .orderBy("count", "country")
        .tail(1)[0]
        .country
    )
    cli.main(
        ["train", f"{sample_dir}/wide_panel.parquet", model_dir, "--model", "tree"]
    )
    for start_date, status in (("1970-01-01", "ok"), ("2021-01-01", "too_short")):
        cli.main(
            [
                "forecast-range",
                relational_dir,
                model_dir,
                name,
                start_date,
                "2021-12-31",
                target,
            ]
        )
        assert get_current_snapshot(spark, target)["forecasts"].first().status == status
    cli.main(
        [
            "sql",
            relational_dir,
            "SELECT count(year) AS records FROM published.economic_indicators",
        ]
    )
    assert f"|{store.economic_indicators.count()} " in capsys.readouterr().out
