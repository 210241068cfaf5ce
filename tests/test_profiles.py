"""Edge-case tests for summary statistics and distributions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit, raise_error

from tests.support.tables import assert_same_rows, collect_rows
from yearwise.operators import segments
from yearwise.operators.correlation import correlations_with
from yearwise.operators.distributions import density, histogram
from yearwise.operators.regression_line import line_with_confidence_band
from yearwise.operators.series import Series
from yearwise.operators.summaries import describe, describe_series, sorted_values
from yearwise.sources.scratch import materialize


def compute_histogram(spark, values):
    df = spark.createDataFrame(
        [(i, float(value)) for i, value in enumerate(values)], "id int, x double"
    )
    series = sorted_values(df, [], "id", ["x"])
    return histogram(series, describe_series(series)).orderBy("bin").toPandas()


@pytest.mark.parametrize(
    "values",
    [
        [1, 2, 3, 10],
        [5, 5, 5],
        [7],
        np.arange(64) / 10,
        [0] * 30 + [1],
        np.arange(200) ** 3,
    ],
    ids=[
        "short",
        "constant",
        "single",
        "on the edges",
        "no spread between quartiles",
        "long tail",
    ],
)
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(np.array(values, float), "auto")
    bins = compute_histogram(spark, values)
    assert list(bins.value_count) == list(counts)
    assert [*bins.lower_edge, bins.upper_edge.iloc[-1]] == list(edges)


def test_bins_below_double_precision_count_each_value_once(spark):
    values = [1e16 + 2 * (i % 3) for i in range(100)]
    bins = compute_histogram(spark, values)
    assert bins.value_count.sum() == len(values)
    for row in bins[:-1].itertuples():
        assert row.value_count == sum(
            row.lower_edge <= value < row.upper_edge for value in values
        )


@pytest.mark.parametrize(
    "segment_rows, points", [(1000, 200), (20, 200), (20, 73), (1000, 2)]
)
def test_density_matches_numpy_and_skips_degenerate_series(
    spark, cut_at, segment_rows, points
):
    cut_at(segment_rows)
    valid = {
        "short": [1.0, 1.0, 4.0],
        "long": [float(n % 9) for n in range(120)] + [1e4],
    }
    degenerate = {
        "constant": [2.0, 2.0],
        "single": [3.0],
        "missing": [],
        None: [1.0, 2.0],
    }
    rows = [
        (key, i // 2, x)
        for key, values in (valid | degenerate).items()
        for i, x in enumerate([*values, None])
    ]
    series = sorted_values(
        spark.createDataFrame(rows, "key string, id int, x double"),
        ["key"],
        "id",
        ["x"],
    )

    expected = []
    for key, values in valid.items():
        bandwidth = np.std(values, ddof=1) * len(values) ** -0.2
        for point, x in enumerate(np.linspace(min(values), max(values), points)):
            expected_density = np.exp(-(((x - values) / bandwidth) ** 2) / 2).mean() / (
                bandwidth * np.sqrt(2 * np.pi)
            )
            expected.append(
                {"key": key, "point": point, "x": x, "density": expected_density}
            )
    stats_df = describe_series(series)
    assert_same_rows(
        density(series, stats_df, points).select(*expected[0]), expected, absolute=0
    )
    assert density(series.where("id < 0"), stats_df, points).isEmpty()


@pytest.mark.parametrize("segment_rows", [1000, 20], ids=["whole", "cut"])
def test_density_uses_whole_stage_codegen_without_sorting(spark, capsys, segment_rows):
    session = spark.newSession()
    session.conf.set(segments.SEGMENT_ROWS_SETTING, str(segment_rows))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    series = sorted_values(
        session.range(200).selectExpr("id", "id % 2 AS key", "sin(id) AS x"),
        ["key"],
        "id",
        ["x"],
    )
    density(series, materialize(describe_series(series))).explain()
    plan_text = capsys.readouterr().out
    # An asterisk marks operators that use whole-stage code generation.
    sum_aggregates = [line for line in plan_text.splitlines() if "sum(EXP(" in line]
    assert sum_aggregates and all(
        "*(" in line.partition("HashAggregate")[0] for line in sum_aggregates
    )
    assert "Sort" not in plan_text


def test_describe_is_exact_for_ties_mixed_signs_and_narrow_ranges(spark, cut_at):
    cut_at(500)
    rng, num_rows = np.random.default_rng(1), 5002
    pdf = pd.DataFrame(
        {
            "signed": rng.standard_cauchy(num_rows),
            "mostly_zero": np.where(
                rng.random(num_rows) < 0.6, 0, rng.normal(size=num_rows)
            ),
            "narrow": 1e6 + 1 + rng.random(num_rows),
            "two_values": np.arange(num_rows) % 2 * 1000.0,
            "constant": np.full(num_rows, 0.5),
        }
    )
    result = (
        describe(spark.createDataFrame(pdf), list(pdf)).toPandas().set_index("measure")
    )
    np.testing.assert_allclose(result.loc[list(pdf)], pdf.describe().T, rtol=1e-9)


def test_empty_input_returns_one_row_per_measure(spark):
    empty_df = spark.range(0).selectExpr("double(id) AS x", "double(id) AS y")
    assert describe(empty_df, ["x"]).collect() == [("x", 0, *[None] * 7)]
    assert correlations_with(empty_df, [], "y", ["x"]).collect() == [("x", 0, None)]


def test_long_series_does_not_affect_other_confidence_bands(spark, cut_at):
    cut_at(200)
    df = spark.range(2060).selectExpr(
        "least(id DIV 20, 3) AS key", "double(id) AS x", "id + 9 * sin(id) AS y"
    )
    short_series, all_series = (
        Series.of(input_df, ["key"], ["x"]) for input_df in (df.where("key < 3"), df)
    )
    assert all_series.cuts and not short_series.cuts
    assert_same_rows(
        line_with_confidence_band(all_series, "x", "y").where("key < 3"),
        collect_rows(line_with_confidence_band(short_series, "x", "y")),
    )


def test_describe_long_series_skips_per_value_segment_lookup(
    spark, cut_at, monkeypatch
):
    df = spark.range(3000).selectExpr(
        "id",
        "IF(id < 20, id % 2, 2 + id % 3) AS key",
        "IF(key = 4, id % 3 - 1, exp(hash(id) / 3e8)) AS x",
    )
    expected = collect_rows(describe_series(sorted_values(df, ["key"], "id", ["x"])))
    cut_at(100)
    with monkeypatch.context() as patch:
        patch.setattr(
            segments,
            "last_index_where",
            lambda *_: raise_error(lit("searched")).cast("int"),
        )
        series = sorted_values(df, ["key"], "id", ["x"])
    assert series.cuts
    assert_same_rows(describe_series(series), expected)
