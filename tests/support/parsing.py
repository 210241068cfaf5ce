"""Reference parsers for CSV files, API payloads and write requests, using stdlib ``csv`` and ``json``."""

import csv
import datetime
import json
import math
import re

from yearwise.schema import (
    CSV_HEADERS,
    FLAT_MEASURES,
    MEASURES,
    PATCHABLE_MEASURES,
    REQUEST_MEASURES,
)


def number(value):
    if isinstance(value, str):
        if not re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value.strip(), re.ASCII
        ):
            return None
    elif type(value) not in (int, float):
        return None
    return float(value) if math.isfinite(float(value)) else None


def integer(value, bits=32):
    is_int_string = isinstance(value, str) and re.fullmatch(
        r"[+-]?\d+", value.strip(), re.ASCII
    )
    is_integral = type(value) in (int, float) and value == int(value)
    return (
        int(value)
        if (is_int_string or is_integral)
        and -(2 ** (bits - 1)) <= int(value) < 2 ** (bits - 1)
        else None
    )


def date(value):
    if isinstance(value, str) and re.fullmatch(r"\d{4}-\d\d-\d\d", value, re.ASCII):
        try:
            return datetime.date.fromisoformat(value)
        except ValueError:
            pass
    return None


def string(value):
    return value if isinstance(value, str) else None


def json_value(text):
    def reject_non_finite(constant):
        raise ValueError(constant)

    try:
        return json.loads(text or "", parse_constant=reject_non_finite)
    except ValueError:
        return None


def parse_data_lines(panel_files):
    """Yield a parsed row for each non-empty data line, ordered by file ID and line number."""
    for file in sorted(panel_files, key=lambda file: file["file_id"]):
        header, *lines = file["csv_text"].removeprefix(chr(0xFEFF)).split("\n")
        headers = [name.strip() for name in next(csv.reader([header]))]
        for line_no, line in enumerate(lines, start=2):
            cells = dict(
                zip(headers, (cell.strip() for cell in next(csv.reader([line]))))
            )
            raw_row = {
                name: cells.get(header, "") for name, header in CSV_HEADERS.items()
            }
            row = {"file_id": file["file_id"], "line_no": line_no}
            row |= {
                "country_id": integer(raw_row["country_id"], 64),
                "year": integer(raw_row["year"]),
            }
            row |= {
                k: None if raw_row[k] in ("", "NA") else raw_row[k]
                for k in ("country_name", "currency")
            }
            row |= {name: number(raw_row[name]) for name in MEASURES}
            if row["population"] is not None:
                row["population"] = int(row["population"])
            if line not in ("", "\r"):
                yield row


def parse_payload_records(body):
    """Return the payload's records keyed by 1-based position."""
    value = json_value(body)
    entries = value.get("data") if isinstance(value, dict) else value
    entries = entries if isinstance(entries, list) else []
    return {
        position: entry
        for position, entry in enumerate(entries, start=1)
        if isinstance(entry, dict)
    }


def parse_record(record):
    record_id = integer(record.get("record_id"), 64)
    return {
        "record_ref": string(record.get("id")) if record_id is None else str(record_id),
        "country": string(record.get("Country")),
        "year": integer(record.get("Year")),
        "date": date(record.get("Date")),
    } | {name: number(record.get(field)) for name, field in FLAT_MEASURES.items()}


def is_document_id(text):
    return bool(re.fullmatch("[0-9a-fA-F]{24}", text or ""))


def request_verdict(request):
    base_result = {"request_id": request["request_id"]}
    base_result |= dict.fromkeys(["country_name", "year", "currency", "measure_count"])
    op = request["op"]
    target_id = request["target_id"]
    is_valid_id = (
        is_document_id(target_id)
        if request["store"] == "document"
        else integer(target_id, 64) is not None
    )
    if op != "create" and not is_valid_id:
        return base_result | {"verdict": "bad_id"}
    if op == "delete":
        return base_result | {"verdict": "ok"}
    body = json_value(request["body"])
    if not isinstance(body, dict):
        return base_result | {"verdict": "bad_json"}

    parsers = dict.fromkeys(
        (
            REQUEST_MEASURES
            if op == "create"
            else REQUEST_MEASURES[: len(PATCHABLE_MEASURES)]
        ),
        number,
    )
    if op == "create":
        parsers |= {"country_name": string, "currency": string, "year": integer}
    parsed_fields = {
        name: parse(body[name])
        for name, parse in parsers.items()
        if body.get(name) is not None
    }
    if op == "create" and not {"country_name", "year"} <= parsed_fields.keys():
        return base_result | {"verdict": "missing_field"}
    if None in parsed_fields.values():
        return base_result | {"verdict": "bad_type"}
    if not parsed_fields:
        return base_result | {"verdict": "empty_patch"}
    result = base_result | {
        "verdict": "ok",
        "measure_count": len(parsed_fields.keys() & set(REQUEST_MEASURES)),
    }
    if op == "create":
        result |= {"currency": "US Dollar"} | {
            k: v for k, v in parsed_fields.items() if k not in REQUEST_MEASURES
        }
    return result


def parse_change_request(request):
    """Convert a valid write request to a change log entry."""
    body = {} if request["op"] == "delete" else json_value(request["body"])
    return (
        request_verdict(request)
        | {"seq": request["request_id"], "op": request["op"]}
        | {
            "record_id": integer(request["target_id"], 64),
            "document_id": request["target_id"],
        }
        | {name: number(body.get(name)) for name in REQUEST_MEASURES}
    )
