"""Tests for column expressions on edge-case values."""

import datetime
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import parsing
from yearwise.functions import dates, numbers, statistics, text
from yearwise.functions.search import last_index_where
from yearwise.operators.cleaning import clean_numbers, trim_headers

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate(spark, column_fn, values, value_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"i int, v {value_type}")
    return [row[1] for row in sorted(df.select("i", column_fn(col("v"))).collect())]


def test_trim_removes_only_leading_and_trailing_unicode_whitespace(spark):
    padded = [
        "\t a b\N{NO-BREAK SPACE}\n",
        "\N{IDEOGRAPHIC SPACE}",
        "a\nb ",
        "\N{ZERO WIDTH SPACE}a",
        None,
    ]
    assert evaluate(spark, text.trimmed, padded) == [
        "a b",
        "",
        "a\nb",
        "\N{ZERO WIDTH SPACE}a",
        None,
    ]


def test_name_matching_is_literal_and_case_insensitive(spark):
    stored_names = [
        "St. Élan (North)",
        "StX Élan (North)",
        "St. Elan (North)",
        " St. Élan (North)",
    ]
    matches = evaluate(
        spark, lambda name: text.matches_name(name, " st. élan (north)\t"), stored_names
    )
    assert matches == [True, False, False, False]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.text("0123456789+-.eEdfxN, \t", max_size=6), min_size=150, max_size=150)
)
def test_number_parsing_matches_strict_reference_parser(spark, texts):
    texts = [
        *texts,
        "1e400",
        "-1e400",
        "NaN",
        "Infinity",
        "inf",
        "0x1p3",
        "1\n",
        "2147483648",
        None,
    ]
    assert evaluate(spark, numbers.parse_number, texts) == list(
        map(parsing.number, texts)
    )
    assert evaluate(spark, numbers.parse_integer, texts) == list(
        map(parsing.integer, texts)
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.floats(-1e30, 1e30) | st.integers(-(10**6), 10**6).map(lambda n: n / 1000),
        min_size=80,
    )
)
def test_format_thousands_rounds_exact_value_half_to_even(spark, values):
    values = [
        *values,
        0.5,
        1.5,
        2.5,
        -0.3,
        0.125,
        0.005,
        0.015,
        2.675,
        999.995,
        2.0**62,
        1e23,
    ]
    for decimals in (0, 2):
        formatted = evaluate(
            spark, lambda v: numbers.format_thousands(v, decimals), values, "double"
        )
        assert formatted == [f"{value:,.{decimals}f}" for value in values]


def test_parse_date_accepts_only_valid_iso_dates(spark):
    date_strings = [
        "2020-02-29",
        "1582-10-10",
        "2021-02-29",
        "2021-1-01",
        "2021-01-01T00",
        "0000-01-01",
        "2021",
    ]
    assert evaluate(spark, dates.parse_date, date_strings) == list(
        map(parsing.date, date_strings)
    )


def test_parse_timestamp_uses_iso_or_custom_format(spark):
    timestamp = datetime.datetime(2015, 2, 1)
    assert evaluate(
        spark, dates.parse_timestamp, ["2015-02-01T00:00", "01/02/2015"]
    ) == [timestamp, None]
    parsed = evaluate(
        spark, lambda v: dates.parse_timestamp(v, "dd/MM/yyyy"), ["01/02/2015", "soon"]
    )
    assert parsed == [timestamp, None]


def test_year_start_day_of_week_uses_monday_as_zero(spark):
    def get_weekday(year):
        return dates.calendar_features(dates.year_start(year))["day_of_week"]

    assert evaluate(spark, get_weekday, [2021, 2024, 0, 10000, None], "int") == [
        4,
        0,
        None,
        None,
        None,
    ]


def test_binary_search_finds_every_index(spark):
    indices = evaluate(
        spark, lambda v: last_index_where(lambda i: i <= v, 16), list(range(17)), "int"
    )
    assert indices == list(range(17))


def test_statistics_handle_constant_columns_and_nulls(spark):
    rows = [(1.0, 1.0, 0.1), (2.0, None, 0.1), (3.0, 2.0, 0.1), (4.0, 7.0, 0.1)]
    x, y, constant = map(col, ("x", "y", "constant"))
    stats_df = spark.createDataFrame(rows, "x double, y double, constant double").agg(
        statistics.pearson(x, y),
        statistics.pearson(x, constant),
        statistics.sample_stddev(constant),
        statistics.slope_and_intercept(x, constant)[0],
        statistics.slope_and_intercept(constant, x)[0],
        statistics.r2(constant, constant),
        statistics.r2(constant, x),
        statistics.r2(x, constant),
    )
    assert stats_df.first() == (
        pytest.approx(0.848555),
        None,
        0,
        0,
        None,
        1,
        0,
        pytest.approx(-4.608),
    )


def test_correlation_does_not_overflow_on_large_values(spark):
    x = col("id") * 1e140
    assert spark.range(5).agg(
        statistics.pearson(x, x), statistics.pearson(x, -x)
    ).first() == (1, -1)


def test_trims_headers_and_cleans_numbers_for_arbitrary_schema(spark):
    raw_df = spark.createDataFrame(
        [(" 1e3 ", math.nan), ("1d", -math.inf), ("2", 2.0)], [" a.b\t", "c "]
    )
    cleaned_df = clean_numbers(trim_headers(raw_df), ["a.b", "c"])
    assert cleaned_df.columns == ["a.b", "c"]
    assert cleaned_df.collect() == [(1000, None), (None, None), (2, 2)]
