"""Lag, moving-average and calendar features, and the chronological train/test split."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, fields, replace
from typing import Any, Self

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from yearwise.functions.dates import (
    CALENDAR_FEATURES,
    calendar_features,
    parse_timestamp,
)
from yearwise.functions.text import quoted
from yearwise.operators.gaps import fill_across_series, fill_gaps, interpolate
from yearwise.operators.series import Series

TRAIN_PERCENT = 80
FOLDS = 3

FILL_METHODS = {
    "carry": fill_gaps,
    "interpolate": interpolate,
    "across_series": fill_across_series,
}


@dataclass(frozen=True)
class FeatureConfig:
    """Feature engineering settings for a series. Field names match the JSON keys."""

    timestamp_col: str
    target_col: str
    base_features: Sequence[str] = ()
    lags: Sequence[int] = (1, 3, 7)
    moving_average_windows: Sequence[int] = (3, 7)
    fill: str = "carry"

    def __post_init__(self) -> None:
        if self.fill not in FILL_METHODS:
            raise ValueError(
                f"The fill method must be one of {list(FILL_METHODS)}, not {self.fill!r}"
            )

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> Self:
        """Load a saved configuration, using defaults for omitted lags, windows and fill method."""
        provided = {
            f.name: settings[f.name]
            for f in fields(cls)
            if settings.get(f.name) is not None
        }
        return cls(
            **{
                name: v if isinstance(v, str) else tuple(v)
                for name, v in provided.items()
            }
        )

    def to_dict(self) -> dict[str, Any]:
        """Serialize the configuration to the format that ``from_dict`` reads."""
        return asdict(self)

    def renamed(self, rename_column: Callable[[str], str]) -> Self:
        """Return a copy with ``rename_column`` applied to every column name."""
        return replace(
            self,
            timestamp_col=rename_column(self.timestamp_col),
            target_col=rename_column(self.target_col),
            base_features=tuple(map(rename_column, self.base_features)),
        )

    def for_lone_series(self) -> Self:
        """Return the configuration for scoring each series independently, without filling across series."""
        return replace(self, fill="carry") if self.fill == "across_series" else self

    @property
    def filled(self) -> list[str]:
        """The columns whose gaps are filled: the base features and the target."""
        return list(dict.fromkeys([*self.base_features, self.target_col]))

    @property
    def history_features(self) -> list[str]:
        """Names of the target's lags and moving averages."""
        lags = [f"{self.target_col}_lag_{offset}" for offset in self.lags]
        return lags + [
            f"{self.target_col}_ma_{size}" for size in self.moving_average_windows
        ]

    @property
    def built_features(self) -> list[str]:
        """Names of all features that the configuration adds."""
        return [*self.history_features, *CALENDAR_FEATURES]


def row_mean(columns: Sequence[str]) -> Column:
    """Return the row-wise mean, or null if any value is null. Pass columns oldest first for reproducible sums."""
    if not columns:
        raise ValueError("A moving average needs at least one row")
    sum_sql = " + ".join(f"CAST({quoted(name)} AS DOUBLE)" for name in columns)
    return expr(f"({sum_sql}) / {len(columns)}")


def add_lag_features(
    series: Series,
    column: str,
    lags: Sequence[int] = (),
    windows: Sequence[int] = (),
    prior_windows: Sequence[int] = (),
) -> Series:
    """Add ``<column>_lag_k``, ``<column>_ma_n`` and ``<column>_prior_ma_n``.

    A moving average ends at the current row; a prior one ends at the previous row to avoid target
    leakage. An average is null unless its window is complete and contains no nulls.
    """
    window_offsets = {f"{column}_ma_{size}": range(size) for size in windows}
    window_offsets |= {
        f"{column}_prior_ma_{size}": range(1, size + 1) for size in prior_windows
    }
    lag_offsets = {
        f"_back_{offset}": offset
        for offset in sorted(set(lags).union(*window_offsets.values()))
    }
    features = {f"{column}_lag_{offset}": col(f"_back_{offset}") for offset in lags}
    for name, offsets in window_offsets.items():
        features[name] = row_mean([f"_back_{offset}" for offset in reversed(offsets)])
    return (
        series.with_lags(column, lag_offsets).with_columns(features).drop(*lag_offsets)
    )


def build_features(series: Series, config: FeatureConfig) -> Series:
    """Fill gaps in the target and base features, then add the configured features.

    Base features missing from the table are skipped. Rows with insufficient history, or whose time
    string is not an ISO date or timestamp, are kept with nulls in the affected features.
    """
    dtypes = dict(series.rows.dtypes)
    missing_cols = {config.timestamp_col, config.target_col} - dtypes.keys()
    if missing_cols:
        raise ValueError(
            f"The table lacks the configured columns {sorted(missing_cols)}"
        )
    filled = FILL_METHODS[config.fill](
        series, [name for name in config.filled if name in dtypes]
    )
    lagged = add_lag_features(
        filled, config.target_col, config.lags, config.moving_average_windows
    )
    timestamp = col(quoted(config.timestamp_col))
    is_string = dtypes[config.timestamp_col] == "string"
    return lagged.with_columns(
        calendar_features(parse_timestamp(timestamp) if is_string else timestamp)
    )


def split_by_time(
    series: Series, train_percent: int = TRAIN_PERCENT, num_folds: int = FOLDS
) -> Series:
    """Add ``split`` and ``fold``: each series' earlier rows are ``train``, the rest ``test``.

    The training rows are divided into contiguous folds of near-equal size, with larger folds first.
    """
    return (
        series.with_position("_index", length="_length")
        .with_columns({"_train": expr(f"_length * {train_percent} DIV 100")})
        .with_columns(
            {
                "_size": expr(f"_train DIV {num_folds}"),
                "_larger": expr(f"_train % {num_folds}"),
            }
        )
        .with_columns(
            {
                "split": expr("IF(_index < _train, 'train', 'test')"),
                "fold": expr(
                    """CASE WHEN _index < _larger * (_size + 1) THEN _index DIV (_size + 1)
                            WHEN _index < _train THEN (_index - _larger) DIV _size END"""
                ).cast("int"),
            }
        )
        .drop("_index", "_length", "_train", "_size", "_larger")
    )
