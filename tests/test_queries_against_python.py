"""Test queries that cannot be expressed in SQL against row-by-row Python reference implementations."""

import datetime
import json
import math
from collections import Counter

import pandas as pd
import pytest

from tests.support import parsing, scoring
from tests.support.replay import DocumentReplay, RecordReplay
from tests.support.tables import (
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
    read_parquet_rows,
)
from yearwise.queries import changes, loading, reads_sql, reports, streams
from yearwise.schema import FLAT_MEASURES, REQUIRED_COLUMNS


def without(rows, *columns):
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def only(rows, columns):
    return [{name: row[name] for name in columns} for row in rows]


def assert_unique(rows, column):
    assert len({row[column] for row in rows} - {None}) == len(rows)


def read_valid_lines(data_dir):
    lines = parsing.parse_data_lines(read_parquet_rows(data_dir, "panel_files"))
    return [
        line
        for line in lines
        if all(line[name] is not None for name in REQUIRED_COLUMNS)
    ]


def first_line_per_key(data_dir, *key_columns):
    return {
        tuple(line[name] for name in key_columns): line
        for line in reversed(read_valid_lines(data_dir))
    }


def get_bundle(data_dir, bundle_name):
    return next(
        row
        for row in read_parquet_rows(data_dir, "model_bundles")
        if row["bundle_name"] == bundle_name
    )


def expected_forecasts(data_dir, bundle_name=None):
    bundles = (
        [get_bundle(data_dir, bundle_name)]
        if bundle_name
        else read_parquet_rows(data_dir, "model_bundles")
    )
    payloads = read_parquet_rows(data_dir, "api_payloads")
    return [
        scoring.forecast_payload(payload, bundle)
        for payload in payloads
        for bundle in bundles
    ]


@pytest.mark.query(run=loading.ingest_panel_csv)
def test_ingest_panel_csv(result, data_dir):
    assert_same_rows(result, read_valid_lines(data_dir), rel=0)


@pytest.mark.query(run=loading.delivery_quality)
def test_delivery_quality(result, data_dir):
    file_counts = {
        row["file_id"]: Counter(file_id=row["file_id"])
        for row in read_parquet_rows(data_dir, "panel_files")
    }
    for line in parsing.parse_data_lines(read_parquet_rows(data_dir, "panel_files")):
        reject_reasons = [
            f"missing_{name}" for name in REQUIRED_COLUMNS if line[name] is None
        ]
        metric_names = [
            "lines_read",
            "lines_rejected" if reject_reasons else "lines_accepted",
            *reject_reasons[:1],
        ]
        file_counts[line["file_id"]].update(metric_names)
    assert_same_rows(result, only(file_counts.values(), result.column_names))


@pytest.mark.query(run=loading.load_relational_store)
def test_load_relational_store(result, data_dir):
    countries = first_line_per_key(data_dir, "country_id")
    expected = []
    for line in first_line_per_key(data_dir, "country_id", "year").values():
        name, currency = (
            countries[line["country_id"],][column]
            for column in ("country_name", "currency")
        )
        expected.append(
            line | {"country_name": name[:100], "currency": currency and currency[:50]}
        )
    rows = collect_rows(result)
    for column in ("record_id", "rates_id"):
        assert_unique(rows, column)
        assert all(row[column] > 0 for row in rows)
    assert_same_rows(
        without(rows, "record_id", "rates_id"), without(expected, "file_id", "line_no")
    )


@pytest.mark.query(run=loading.load_document_store)
def test_load_document_store_assigns_ids_in_source_order(result, data_dir):
    rows = collect_rows(result.sort_by("id"))
    assert_unique(rows, "id")
    assert all(parsing.is_document_id(row["id"]) for row in rows)
    assert without(rows, "id") == without(
        read_valid_lines(data_dir), "file_id", "line_no"
    )


@pytest.mark.query(run=streams.stream_panel_load)
def test_stream_panel_load(result, data_dir):
    expected = without(
        first_line_per_key(data_dir, "country_id", "year").values(), "line_no"
    )
    assert_same_rows(result, expected)


@pytest.mark.query(run=loading.json_payload_scan)
def test_json_payload_scan(result, data_dir):
    expected = [
        {"payload_id": payload["payload_id"], "position": position}
        | parsing.parse_record(record)
        for payload in read_parquet_rows(data_dir, "api_payloads")
        for position, record in parsing.parse_payload_records(payload["body"]).items()
    ]
    assert_same_rows(result, expected, rel=0)


@pytest.mark.query(run=loading.json_export)
def test_json_export_is_lossless(result, data_dir):
    documents = {
        row["_id"]: row for row in read_parquet_rows(data_dir, "economic_records")
    }
    rows = collect_rows(result)
    assert len(rows) == len(documents)
    for row in rows:
        document = documents[row["id"]]
        assert json.loads(row["json_text"]) == document
        assert (row["country_name"], row["year"]) == (
            document["country_name"],
            document["year"],
        )
        assert row["gdp"] == (document["economic_indicators"] or {}).get("gdp")
        assert row["population"] == (document["demographics"] or {}).get("population")


@pytest.mark.query(run=reports.series_envelope)
def test_series_envelope(result, data_dir):
    field_mapping = {
        "country": "Country",
        "year": "Year",
        "date": "Date",
        "record_id": "record_id",
    }
    country_id_by_record = {
        row["id"]: row["country_id"]
        for row in read_parquet_rows(data_dir, "economic_indicators")
    }
    records_by_country = {}
    for row in run_duckdb_query(data_dir, reads_sql.FLAT_RECORDS + " ORDER BY e.year"):
        record = {
            field: row[name] for name, field in (field_mapping | FLAT_MEASURES).items()
        }
        records_by_country.setdefault(
            country_id_by_record[row["record_id"]], []
        ).append(record)

    rows = collect_rows(result)
    assert sorted(row["country_id"] for row in rows) == sorted(records_by_country)
    for row in rows:
        records = records_by_country[row["country_id"]]
        name = records[0]["Country"]
        assert json.loads(row["history_json"]) == {
            "country": name,
            "count": len(records),
            "data": records,
        }
        assert json.loads(row["latest_json"]) == {"country": name, "data": records[-1]}
        assert (row["country"], row["record_count"]) == (name, len(records))
        assert (row["first_year"], row["last_year"]) == (
            records[0]["Year"],
            records[-1]["Year"],
        )


@pytest.mark.query(run=changes.validate_write_requests)
def test_validate_write_requests(result, data_dir):
    expected = [
        parsing.request_verdict(row)
        for row in read_parquet_rows(data_dir, "write_requests")
    ]
    assert_same_rows(result, expected)


@pytest.mark.query(run=changes.commit_change_logs)
def test_commit_change_logs(result, data_dir):
    record_replay = RecordReplay(data_dir)
    document_replay = DocumentReplay(data_dir)
    inserted = {
        ("relational", row["seq"]): key[0]
        for key, row in record_replay.records.items()
        if row["id"] is None
    }
    inserted |= {
        ("document", int(row["origin"])): None for row in document_replay.created
    }
    logs = {"relational": "record_changes", "document": "document_changes"}
    log_entries = {
        (store, row["seq"]): row
        for store, log in logs.items()
        for row in read_parquet_rows(data_dir, log)
    }
    expected = [
        log_entries[key] | {"store": key[0], "country_id": country_id}
        for key, country_id in inserted.items()
    ]
    rows = collect_rows(result)
    assert_same_rows(
        without(rows, "id"),
        only(expected, ["store", "seq", "country_id", "country_name", "year"]),
    )

    assert_unique(rows, "id")
    max_record_id = max(
        row["id"] for row in read_parquet_rows(data_dir, "economic_indicators")
    )
    existing_document_ids = {
        row["_id"] for row in read_parquet_rows(data_dir, "economic_records")
    }
    for row in rows:
        if row["store"] == "relational":
            assert int(row["id"]) > max_record_id
        else:
            assert (
                parsing.is_document_id(row["id"])
                and row["id"] not in existing_document_ids
            )


@pytest.mark.query(run=changes.write_request_outcomes)
def test_write_request_outcomes(result, data_dir):
    requests = read_parquet_rows(data_dir, "write_requests")
    outcomes = {
        row["request_id"]: parsing.request_verdict(row)["verdict"] for row in requests
    }
    valid_requests = [row for row in requests if outcomes[row["request_id"]] == "ok"]
    for store, replay_cls in (
        ("relational", RecordReplay),
        ("document", DocumentReplay),
    ):
        log = [
            parsing.parse_change_request(row)
            for row in valid_requests
            if row["store"] == store
        ]
        outcomes |= {
            row["seq"]: row["outcome"] for row in replay_cls(data_dir, log=log).outcomes
        }
    expected = [row | {"outcome": outcomes[row["request_id"]]} for row in requests]
    assert_same_rows(result, only(expected, result.column_names))


@pytest.mark.query(run=changes.apply_record_changes)
def test_apply_record_changes(result, data_dir):
    assert_same_rows(result, RecordReplay(data_dir).final_records())


@pytest.mark.query(run=streams.stream_record_changes)
def test_stream_record_changes(result, data_dir):
    replay = RecordReplay(data_dir)
    stored_ids = {country_id: country_id for country_id in replay.stored_countries}
    expected = [
        row | {"stored_country_id": stored_ids.get(row["country_id"])}
        for row in replay.final_records()
    ]
    assert_same_rows(result, without(expected, "country_id"))


@pytest.mark.query(run=changes.record_change_outcomes)
def test_record_change_outcomes(result, data_dir):
    assert_same_rows(result, RecordReplay(data_dir).outcomes)


@pytest.mark.query(run=changes.get_or_create_countries)
def test_get_or_create_countries(result, data_dir):
    expected = RecordReplay(data_dir, "create").resolved
    assert_same_rows(result, expected)


@pytest.mark.query(run=changes.insert_records)
def test_insert_records(result, data_dir):
    replay = RecordReplay(data_dir, "create")
    expected = [
        row | {"seq": replay.records[row["country_id"], row["year"]]["seq"]}
        for row in replay.final_records()
        if row["stored_id"] is None
    ]
    rows = collect_rows(result)
    assert_unique(rows, "record_id")
    assert all(row["record_id"] > max(replay.live) for row in rows)
    assert_same_rows(
        without(rows, "record_id"),
        without(expected, "stored_id", "country_name", "currency"),
    )


@pytest.mark.query(run=changes.apply_document_changes)
def test_apply_document_changes(result, data_dir):
    expected = DocumentReplay(data_dir).final_documents()
    assert_same_rows(result, expected)


@pytest.mark.query(run=streams.stream_document_changes)
def test_stream_document_changes(result, data_dir):
    expected = DocumentReplay(data_dir).final_documents()
    assert_same_rows(result, expected)


@pytest.mark.query(run=changes.document_change_outcomes)
def test_document_change_outcomes(result, data_dir):
    assert_same_rows(result, DocumentReplay(data_dir).outcomes)


@pytest.mark.query(run=changes.append_documents)
def test_append_documents(result, data_dir):
    replay = DocumentReplay(data_dir, "create")
    rows = collect_rows(result)
    assert_unique(rows, "id")
    max_stored_id = max(replay.stored)
    for row in rows:
        assert (
            row["id"] == row["origin"]
            if row["origin"] in replay.stored
            else row["id"] > max_stored_id
        )
    assert_same_rows(without(rows, "id"), replay.final_documents())


@pytest.mark.query(run=streams.stream_forecasts)
def test_stream_forecasts(result, data_dir):
    forecasts = sorted(
        expected_forecasts(data_dir, "gdp_scaled"), key=lambda row: row["payload_id"]
    )
    latest_by_country = {
        row["country"]: row for row in forecasts if row["country"] is not None
    }
    assert_same_rows(result, only(latest_by_country.values(), result.column_names))
