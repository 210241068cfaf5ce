"""Validate raw create, update and delete requests and convert them to change logs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnull,
    lit,
    size,
    transform,
    when,
)

from yearwise.functions.json_values import (
    as_string,
    as_whole_number,
    is_given,
    parse_json,
)
from yearwise.functions.numbers import parse_integer, parse_number
from yearwise.functions.text import document_id
from yearwise.schema import DEFAULT_CURRENCY, PATCHABLE_MEASURES, REQUEST_MEASURES

# The key column that identifies the target of an update or delete in each store's change log.
TARGET_COLUMNS = {"relational": "record_id", "document": "document_id"}

_DESCRIPTIVE_FIELDS = {
    "country_name": as_string,
    "currency": as_string,
    "year": as_whole_number,
}


def _count_present(array_column: str) -> Column:
    return size(array_compact(array_column))


def _body_fields(field_names: Sequence[str]) -> Column:
    return array(*[f"parsed.{name}" for name in field_names])


def judge_requests(requests: DataFrame) -> DataFrame:
    """Validate each request, adding a ``verdict`` column and typed fields for accepted requests.

    The verdict is the first matching error among ``bad_id``, ``bad_json``, ``missing_field``,
    ``bad_type`` and ``empty_patch``, or ``ok`` if none applies. Fields that the operation does not
    support are ignored. Only rejected requests keep their ``body``.
    """
    is_create = col("op") == "create"
    is_update = col("op") == "update"
    schema_fields = [f"{name}: variant" for name in _DESCRIPTIVE_FIELDS]
    schema_fields += [f"{name}: string" for name in REQUEST_MEASURES]
    raw_measures = when(is_create, _body_fields(REQUEST_MEASURES)).when(
        is_update, _body_fields(REQUEST_MEASURES[: len(PATCHABLE_MEASURES)])
    )

    def get_target_id(store: str, parsed_id: Column) -> Column:
        return when(~is_create & (col("store") == store), parsed_id)

    def has_field(name: str) -> Column:
        return is_given(col(f"parsed.{name}"))

    parsed_df = (
        requests.withColumn(
            "parsed", parse_json(col("body"), f"struct<{', '.join(schema_fields)}>")
        )
        .withColumn("sent", raw_measures)
        .withColumns(
            {
                "record_id": get_target_id(
                    "relational", parse_integer("target_id", "bigint")
                ),
                "document_id": get_target_id("document", document_id("target_id")),
                "measures": transform("sent", parse_number),
                **{
                    name: parser(col(f"parsed.{name}"))
                    for name, parser in _DESCRIPTIVE_FIELDS.items()
                },
            }
        )
    )

    has_type_error = _count_present("measures") < _count_present("sent")
    for name in _DESCRIPTIVE_FIELDS:
        has_type_error |= is_create & has_field(name) & isnull(name)
    verdict = (
        when(~is_create & isnull("record_id") & isnull("document_id"), "bad_id")
        .when(~is_create & ~is_update, "ok")
        .when(isnull("parsed"), "bad_json")
        .when(
            is_create & ~(has_field("country_name") & has_field("year")),
            "missing_field",
        )
        .when(has_type_error, "bad_type")
        .when(is_update & (_count_present("sent") == 0), "empty_patch")
        .otherwise("ok")
    )
    is_valid = col("verdict") == "ok"
    return parsed_df.withColumn("verdict", verdict).select(
        *[name for name in requests.columns if name != "body"],
        when(~is_valid, col("body")).alias("body"),
        "verdict",
        *TARGET_COLUMNS.values(),
        when(is_valid & is_create, col("country_name")).alias("country_name"),
        when(is_valid & is_create, col("year")).alias("year"),
        when(is_valid & is_create, coalesce("currency", lit(DEFAULT_CURRENCY))).alias(
            "currency"
        ),
        when(is_valid & (is_create | is_update), _count_present("measures")).alias(
            "measure_count"
        ),
        when(is_valid, col("measures")).alias("measures"),
    )


def verdicts(validated_df: DataFrame) -> DataFrame:
    """Return each request's validation result, with summary fields for accepted requests."""
    return validated_df.select(
        "request_id", "verdict", "country_name", "year", "currency", "measure_count"
    )


def accepted_changes(validated_df: DataFrame, store: str) -> DataFrame:
    """Convert a store's accepted requests to a change log, using the request id as ``seq``."""
    return validated_df.where(
        (col("verdict") == "ok") & (col("store") == store)
    ).selectExpr(
        "request_id AS seq",
        "sent_at",
        "op",
        TARGET_COLUMNS[store],
        *_DESCRIPTIVE_FIELDS,
        *[f"get(measures, {i}) AS {name}" for i, name in enumerate(REQUEST_MEASURES)],
    )


def rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return rejected requests with their original fields and validation result."""
    return validated_df.where("verdict != 'ok'").select(
        "request_id", "sent_at", "store", "op", "target_id", "body", "verdict"
    )
