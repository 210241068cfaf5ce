"""Test file ingestion, file output and atomic snapshot publishing."""

import csv
import itertools
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.functions import input_file_name, raise_error

from tests.support import parsing
from tests.support.tables import assert_same_rows
from yearwise.plans.loading import ingest_payloads
from yearwise.session import OPEN_COST_SETTING, create_small_file_session
from yearwise.sources import panel_csv, write_requests
from yearwise.sources.landing import write_landing_files
from yearwise.sources.scratch import CHECKPOINT_SETTING, materialize, scratch_folder
from yearwise.sources.snapshots import get_current_snapshot, latest, publish
from yearwise.sources.tables import partition_by_year, register_tables


def test_failed_job_preserves_previous_snapshot(spark, tmp_path):
    target = str(tmp_path)
    assert latest(spark, target) is None
    first = publish(spark, target, {"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(1).select(raise_error("stopped").cast("int").alias("id"))
    with pytest.raises(PySparkException):
        publish(spark, target, {"a": spark.range(2), "b": failing_df})
    assert get_current_snapshot(spark, target).folder == first.folder

    publish(
        spark,
        target,
        {"a": first["a"].union(first["b"]).union(first["b"])},
        note="rerun",
    )
    rerun = get_current_snapshot(spark, target)
    assert (rerun["a"].count(), "b" in rerun, rerun.notes) == (
        3,
        False,
        {"note": "rerun"},
    )
    assert first["a"].count() == 1


def test_registered_tables_are_queryable_in_sql(spark, tmp_path):
    for size in (2, 5):
        register_tables(
            publish(spark, str(tmp_path), {"facts": spark.range(size)}),
            "economy",
            ["facts"],
        )
        assert spark.sql("SELECT count(*) FROM economy.facts").first()[0] == size


def test_year_filter_prunes_partitions(spark, tmp_path):
    df = spark.range(60).selectExpr("nullif(int(id % 3), 0) AS year", "id")
    published_df = publish(spark, str(tmp_path), {"rows": partition_by_year(df, "id")})[
        "rows"
    ]
    assert published_df.dtypes == df.dtypes
    assert published_df.orderBy("id").collect() == df.collect()
    scanned_files = (
        published_df.where("year = 2").select(input_file_name()).distinct().collect()
    )
    assert all("/year=2/" in path for (path,) in scanned_files)


def test_scratch_tables_use_checkpoint_dir(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(spark.conf.get(CHECKPOINT_SETTING) in path for path in paths)


def test_scratch_tables_fall_back_to_warehouse_without_checkpoint_dir():
    context = SimpleNamespace(applicationId="app", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context,
        conf={"spark.sql.warehouse.dir": "hdfs://shared/warehouse"},
    )
    assert scratch_folder(session, "table").startswith(
        "hdfs://shared/warehouse/_scratch/"
    )


def test_line_numbers_and_header_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f"Avalon,{year},1" if year % 7 else "" for year in range(2, 600)]
    (tmp_path / "v1.2 delivery 3 + notes.csv").write_text(
        "\r\n".join(["Country,Year,CountryID", *lines])
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        rows = panel_csv.accepted_lines(
            panel_csv.read_csv_files(spark, str(tmp_path))
        ).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((row.file_id, row.line_no, row.year) for row in rows) == [
        (3, year, year) for year in range(2, 600) if year % 7
    ]


def test_files_are_ordered_by_number_or_date_and_then_by_path(spark, tmp_path):
    expected_ids = {
        "notes.csv": 0,
        "north 1.csv": 1,
        "south 1.csv": 2,
        "east_2.csv": 3,
        "9.csv": 9,
    }
    expected_ids |= {
        "b 2024-03-01.csv": 20240301,
        "2024-03-15.csv": 20240315,
        "a 2024-04-01.csv": 20240401,
    }
    for name in expected_ids:
        (tmp_path / name).write_text(
            f"Country,Year,CountryID\n{name},2000,1", encoding="utf-8"
        )
    lines_df = panel_csv.read_csv_files(spark, str(tmp_path))
    assert dict(lines_df.select("country_name", "file_id").collect()) == expected_ids


def test_task_count_does_not_scale_with_small_file_count(spark, tmp_path):
    session = spark.newSession()
    context = spark.sparkContext
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")

    def count_ingest_tasks(num_files):
        source = tmp_path / f"landed {num_files}"
        tracker = context.statusTracker()
        source.mkdir()
        for file_id in range(num_files):
            # Synthetic response.
            (source / f"{file_id}.json").write_text('[{"GDP": 1}]')
        previous_job_ids = set(tracker.getJobIdsForGroup())
        assert (
            ingest_payloads(session, str(source), str(tmp_path / "records"))[
                "records"
            ].count()
            == num_files
        )
        jobs = [
            tracker.getJobInfo(job_id)
            for job_id in set(tracker.getJobIdsForGroup()) - previous_job_ids
        ]
        stages = [
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        ]
        return sum(stage.numTasks for stage in stages if stage)

    assert count_ingest_tasks(20 * context.defaultParallelism) < 2 * count_ingest_tasks(
        2 * context.defaultParallelism
    )


def test_null_empty_and_duplicate_payloads_remain_distinct_within_a_task(
    spark, tmp_path
):
    # Synthetic response bodies.
    bodies = [
        None,
        "[]",
        '[{"GDP": 1}, null, {"GDP": 1}]',
        '{"data": [{"Country": null}]}',
    ] * 10
    payloads_df = spark.createDataFrame(
        list(enumerate(bodies)), "id bigint, body string"
    )
    source = write_landing_files(
        payloads_df, "id", "body", str(tmp_path / "landed"), "json"
    )
    (tmp_path / "landed" / "resent 39.json").write_text(bodies[-1])
    ingested = ingest_payloads(spark, source, str(tmp_path / "records"))

    records = [(n, position, 1) for n in range(2, 40, 4) for position in (1, 3)]
    records += [(n, 1, None) for n in (*range(3, 40, 4), 40)]
    assert sorted(
        ingested["records"].select("payload_id", "position", "gdp").collect()
    ) == sorted(records)
    rejected = [
        (n, "empty_list" if n % 4 else "no_body") for n in range(40) if n % 4 < 2
    ]
    assert sorted(ingested["rejected"].collect()) == rejected


def test_small_file_session_inherits_config_without_modifying_parent(spark):
    session = spark.newSession()
    active_session = SparkSession.getActiveSession()
    session.conf.set("spark.sql.files.ignoreMissingFiles", "true")
    assert (
        create_small_file_session(session).conf.get(
            "spark.sql.files.ignoreMissingFiles"
        )
        == "true"
    )
    assert session.conf.get(OPEN_COST_SETTING, None) is None
    assert SparkSession.getActiveSession() is active_session
    session.conf.set(OPEN_COST_SETTING, "1m")
    assert create_small_file_session(session).conf.get(OPEN_COST_SETTING) == "1m"


def corrupt_json_variants(text):
    """Yield every truncation, single-character deletion and insertion of a JSON-significant character."""
    for i in range(len(text)):
        yield from (text[:i], text[:i] + text[i + 1 :])
        yield from (text[:i] + char + text[i:] for char in '{}[],:"\\\t0x')


def test_validation_of_corrupt_request_bodies_matches_strict_parser(spark):
    # Synthetic request, deliberately corrupted at every position.
    valid_body = '{"country_name": "A", "year": 20, "gdp": 1.5, "currency": {"a": [1, 2]}, "imports": [3, 4]}'
    requests = [
        {
            "request_id": i,
            "store": "relational",
            "op": "create",
            "target_id": "",
            "body": body,
        }
        for i, body in enumerate(corrupt_json_variants(valid_body))
    ]
    validated = write_requests.judge_requests(spark.createDataFrame(requests))
    assert_same_rows(
        write_requests.verdicts(validated), list(map(parsing.request_verdict, requests))
    )


def test_quoted_csv_fields_round_trip(spark, tmp_path):
    names = [
        "".join(chars)
        for size in range(5)
        for chars in itertools.product('a", \\', repeat=size)
    ]
    with open(tmp_path / "1.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [
                ["Currency", "Year", "CountryID", "Country"],
                *[[name, 2000, 1, name] for name in names],
            ]
        )
    lines = parsing.parse_data_lines(
        [{"file_id": 1, "csv_text": (tmp_path / "1.csv").read_text()}]
    )
    accepted_df = panel_csv.accepted_lines(
        panel_csv.read_csv_files(spark, str(tmp_path))
    )
    assert_same_rows(accepted_df, [line for line in lines if line["country_name"]])
