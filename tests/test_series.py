"""Test that series operators match pandas regardless of how the series are segmented."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support.tables import collect_column
from yearwise.operators import segments
from yearwise.operators.features import (
    FeatureConfig,
    add_lag_features,
    build_features,
    split_by_time,
)
from yearwise.operators.gaps import fill_across_series, fill_gaps, interpolate
from yearwise.operators.joins import salted_join
from yearwise.operators.series import Series

MEASURES = ["dense", "sparse", "once"]


@pytest.fixture(scope="module")
def panel():
    """Build series of 1 to 400 rows, with gaps ranging from one row to almost the entire series."""
    rng = np.random.default_rng(3)
    keys = np.repeat(np.arange(12), [400, 1, 2, 3, 9, 17, 60, 150, 5, 33, 8, 90])
    pdf = pd.DataFrame({"key": keys, "time": np.arange(len(keys))})
    for name, density in zip(MEASURES, (0.7, 0.06, 0.004)):
        observed = rng.random(len(keys)) < density
        pdf[name] = np.where(observed, rng.normal(size=len(keys)), np.nan)
    return pdf


@pytest.fixture(params=[10_000, 45, 3, 1], ids=lambda size: f"segments of {size}")
def series(request, spark, cut_at, panel):
    cut_at(request.param)
    df = spark.createDataFrame(panel.sample(frac=1, random_state=1)).replace(
        np.nan, None
    )
    result = Series.of(df.checkpoint(), ["key"], ["time"])
    assert (result.cuts is None) == (request.param > len(panel))
    return result


def assert_equals_frame(series, expected):
    actual = series.select("time", *expected).orderBy("time").toPandas()
    np.testing.assert_allclose(
        actual[list(expected)].astype(float), pd.DataFrame(expected), atol=1e-12
    )


def make_series(spark, values, years=None):
    rows = [
        ("a", year, value) for year, value in zip(years or range(len(values)), values)
    ]
    return Series.of(
        spark.createDataFrame(rows, "key string, year int, x double"), ["key"], ["year"]
    )


def test_positions_lengths_and_running_totals(series, panel):
    result = series.with_position("position", "length").with_sum_before(
        "total", col("sparse")
    )
    amounts = panel["sparse"].fillna(0)
    expected = {
        "position": panel.groupby("key").cumcount(),
        "length": panel.groupby("key")["time"].transform("size"),
        "total": amounts.groupby(panel["key"]).cumsum() - amounts,
    }
    assert_equals_frame(result, expected)


def test_lag_features_after_interpolation(series, panel):
    result = add_lag_features(
        interpolate(series, MEASURES), "sparse", [1, 7], [5], prior_windows=[8]
    )
    filled = panel.groupby("key")[MEASURES].transform(lambda x: x.interpolate().bfill())
    by_key = filled["sparse"].groupby(panel["key"])
    expected = dict(filled) | {
        "position": by_key.cumcount(),
        "sparse_lag_1": by_key.shift(1),
        "sparse_lag_7": by_key.shift(7),
        "sparse_ma_5": by_key.transform(lambda x: x.rolling(5).mean()),
        "sparse_prior_ma_8": by_key.transform(lambda x: x.rolling(8).mean().shift()),
    }
    assert_equals_frame(result, expected)


def test_segment_overlap_is_rebuilt_when_chained_operators_exceed_it(series, panel):
    result = fill_gaps(series, ["sparse"], ["after"]).with_lags("sparse", {"far": 30})
    result = result.with_lags("far", {"farther": 2})
    result = result.with_columns({"sparse": when(col("dense") > 1, col("sparse"))})
    result = fill_gaps(result, ["sparse", "once"])

    key = panel["key"]
    backfilled = panel["sparse"].groupby(key).bfill()
    expected = {
        "far": backfilled.groupby(key).shift(30),
        "farther": backfilled.groupby(key).shift(32),
        "sparse": backfilled.where(panel["dense"] > 1)
        .groupby(key)
        .ffill()
        .groupby(key)
        .bfill(),
        "once": panel["once"].groupby(key).ffill().groupby(key).bfill(),
    }
    assert_equals_frame(result, expected)


def test_filtered_rows_are_excluded_from_lags_and_positions(series, panel):
    filtered = fill_gaps(series, ["once"]).where("sparse IS NOT NULL")
    result = filtered.with_lags("sparse", {"previous": 2}).with_position(
        "position", "length"
    )
    by_key = panel.dropna(subset="sparse").groupby("key")["sparse"]
    expected = {
        "previous": by_key.shift(2),
        "position": by_key.cumcount(),
        "length": by_key.transform("size"),
    }
    assert_equals_frame(result, expected)


def test_filling_across_series(series, panel):
    result = add_lag_features(fill_across_series(series, MEASURES), "once", lags=[3])
    filled = panel[MEASURES].ffill().bfill()
    lagged = filled["once"].groupby(panel["key"]).shift(3)
    assert_equals_frame(
        result, dict(filled) | {"position": panel["time"], "once_lag_3": lagged}
    )


def test_skewed_series_is_split_even_within_one_year(spark, cut_at):
    cut_at(1000)
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 50) AS key", "2021 AS year", "id"
    )
    series = Series.of(df, ["key"], ["year", "id"])
    max_partition_size = (
        series.rows.groupBy(*series.partition_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_partition_size < 2500


def test_segment_boundary_count_is_capped(spark, cut_at, monkeypatch):
    monkeypatch.setattr(segments, "MAX_CUTS", 10)
    cut_at(100)
    series = Series.of(spark.range(30_000), [], ["id"])
    assert 5 <= series.cuts.count <= 10
    assert series.with_position("position").rows.where("position != id").isEmpty()


def test_salted_join_matches_plain_join(spark, cut_at):
    cut_at(50)
    skewed_df = spark.range(1500).selectExpr("id", "IF(id % 3 = 0, 7, id % 100) AS key")
    lookup_df = spark.range(0, 60).selectExpr("id AS key", "id * 2 AS doubled")
    for how in ("inner", "left"):
        assert sorted(
            salted_join(skewed_df, lookup_df, ["key"], "id", how).collect()
        ) == sorted(skewed_df.join(lookup_df, "key", how).collect())


def test_interpolation_uses_row_position_not_year(spark):
    series = make_series(
        spark,
        [None, 10.0, None, None, 40.0, None],
        [2000, 2001, 2002, 2005, 2006, 2007],
    )
    assert collect_column(interpolate(series, ["x"]).rows, "x", "year") == [
        10,
        10,
        20,
        30,
        40,
        40,
    ]
    assert collect_column(
        interpolate(series, ["x"], fill_start=False).rows, "x", "year"
    )[:2] == [None, 10]
    assert collect_column(fill_gaps(series, ["x"]).rows, "x", "year") == [
        10,
        10,
        10,
        10,
        40,
        40,
    ]


def test_moving_average_requires_full_window(spark):
    means = add_lag_features(
        make_series(spark, [1.0, 2.0, 3.0, None, 5.0, 6.0, 7.0]), "x", windows=[3]
    )
    assert collect_column(means.rows, "x_ma_3", "year") == [
        None,
        None,
        2,
        None,
        None,
        None,
        6,
    ]


def test_split_by_time_on_short_series(spark):
    df = spark.range(1, 50).selectExpr(
        "id AS length", "explode(sequence(1, id)) AS time"
    )
    split_pdf = (
        split_by_time(Series.of(df, ["length"], ["time"]))
        .rows.orderBy("time")
        .toPandas()
    )
    for length, group in split_pdf.groupby("length"):
        folds = np.array_split(range(int(length * 0.8)), 3)
        expected = [fold for fold, indices in enumerate(folds) for _ in indices]
        assert list(group.fold.dropna()) == expected
        assert list(group.split) == ["train"] * len(expected) + ["test"] * (
            length - len(expected)
        )


def test_feature_config_defaults_and_validation(spark):
    config = FeatureConfig.from_dict(
        {"timestamp_col": "day", "target_col": "x", "lags": [], "note": 1}
    )
    assert config.built_features == ["x_ma_3", "x_ma_7", "day_of_week", "month"]
    assert FeatureConfig.from_dict(config.to_dict()) == config
    with pytest.raises(ValueError, match="day"):
        build_features(make_series(spark, [1.0]), config)
    with pytest.raises(ValueError, match="negative"):
        add_lag_features(make_series(spark, [1.0]), "x", lags=[-1])
