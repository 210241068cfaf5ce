"""Reference pandas implementation that scores one time series at a time with saved models."""

import json
import math

import numpy as np
import pandas as pd

from tests.support import parsing


def parse_preprocess_config(bundle):
    return {"lags": [1, 3, 7], "moving_average_windows": [3, 7]} | json.loads(
        bundle["preprocess_config"]
    )


def with_features(df, config):
    """Fill nulls and add lag, moving average and calendar features. Expects rows sorted by time."""
    df, target_col = df.copy(), config["target_col"]
    for name in {target_col, *config["base_features"]} & set(df):
        df[name] = df[name].astype(float).ffill().bfill()
    features = {
        f"{target_col}_lag_{k}": df[target_col].shift(k) for k in config["lags"]
    }
    features |= {
        f"{target_col}_ma_{n}": df[target_col].rolling(n).mean()
        for n in config["moving_average_windows"]
    }
    dates = df[config["timestamp_col"]]
    return df.assign(
        **features,
        day_of_week=[d.weekday() for d in dates],
        month=[d.month for d in dates],
    )


def score(bundle, features):
    features = np.array(features, float)
    if bundle["scaler"]:
        features = (features - bundle["scaler"]["means"]) / bundle["scaler"]["scales"]
    return float(bundle["intercept"] + features @ bundle["weights"])


def prepare_records(records, config):
    timestamp_col = config["timestamp_col"]
    numeric_cols = {config["target_col"], *config["base_features"]}
    fields = list({name for record in records for name in record})
    valid_records = [
        {
            name: parsing.number(value) if name in numeric_cols else value
            for name, value in record.items()
        }
        | {timestamp_col: parsing.date(record[timestamp_col])}
        for record in records
        if parsing.date(record.get(timestamp_col))
    ]
    df = pd.DataFrame(
        sorted(valid_records, key=lambda record: record[timestamp_col]),
        columns=fields,
        dtype=object,
    )
    return with_features(df, config).dropna()


def forecast_payload(payload, bundle):
    """Score a payload with a model bundle and return the status, prediction and diagnostics."""
    config = parse_preprocess_config(bundle)
    records = list(parsing.parse_payload_records(payload["body"]).values())
    result = dict.fromkeys(
        ["missing", "scored_date", "prediction", "confidence", "country"]
    ) | {
        "payload_id": payload["payload_id"],
        "bundle_name": bundle["bundle_name"],
        "records_fetched": len(records),
        "records_used": 0,
        "usable": pd.DataFrame(),
    }
    if not records:
        return result | {"status": "no_records"}
    for config_key, status in (
        ("timestamp_col", "no_time_column"),
        ("target_col", "no_target_column"),
    ):
        if not any(config[config_key] in record for record in records):
            return result | {"status": status}
    features_df = prepare_records(records, config)
    result |= {"records_used": len(features_df), "usable": features_df}
    if features_df.empty:
        return result | {"status": "too_short"}
    missing_features = [
        name for name in bundle["feature_order"] if name not in features_df
    ]
    if missing_features:
        return result | {
            "status": "missing_features",
            "missing": ",".join(missing_features),
        }

    latest_row = features_df.iloc[-1]
    raw_score = score(bundle, latest_row[bundle["feature_order"]])
    result |= {
        "status": "ready",
        "prediction": raw_score,
        "scored_date": latest_row[config["timestamp_col"]],
    }
    if bundle["model_kind"] == "logistic":
        probability = 0.5 + 0.5 * math.tanh(raw_score / 2)
        result |= {
            "prediction": float(raw_score > 0),
            "confidence": max(probability, 1 - probability),
        }
    return result | {"country": parsing.string(latest_row.get("Country"))}
