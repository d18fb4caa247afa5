"""Declared schemas and the fixed feature order.

The model input is positional, so the order of ``FEATURES`` is part of the contract
between the feature job, the store, training and scoring.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 model inputs in model order: 12 core features, then 3 optional market features.
FEATURES = [
    "volatility_10m",
    "volatility_30m",
    "volatility_ratio",
    "rsi_14",
    "volume_spike",
    "volume_trend",
    "price_range_30m",
    "sma_10_vs_sma_30",
    "max_drawdown_30m",
    "candle_body_avg",
    "hour_of_day",
    "day_of_week",
    "fear_greed",
    "market_cap_change_24h",
    "btc_dominance",
]
CORE_FEATURES = FEATURES[:12]
OPTIONAL_FEATURES = FEATURES[12:]
INT_FEATURES = ["hour_of_day", "day_of_week"]
FLOAT_FEATURES = [f for f in FEATURES if f not in INT_FEATURES]

# Class names of the served label, negative class first.
CLASS_NAMES = ["CALM", "VOLATILE"]

CANDLE_VALUES = ["open", "high", "low", "close", "volume"]

FEATURE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("created_timestamp", T.TimestampType()),
    ]
    + [
        T.StructField(f, T.IntegerType() if f in INT_FEATURES else T.FloatType())
        for f in FEATURES
    ]
    + [T.StructField("label", T.IntegerType())]
)

CANDLE_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_interval", T.StringType()),
        T.StructField("open_time", T.LongType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("seq", T.IntegerType()),
    ]
)

PRICE_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("coin_id", T.StringType()),
        T.StructField("request", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

PREDICTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("prediction_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("features", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("prediction", T.StringType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("ttl", T.LongType()),
        T.StructField("actual_label", T.StringType()),
        T.StructField("backfilled_at", T.StringType()),
        T.StructField("latency_ms", T.DoubleType()),
    ]
)

METRIC_POINT_SCHEMA = T.StructType(
    [
        T.StructField("metric_name", T.StringType()),
        T.StructField("namespace", T.StringType()),
        T.StructField("dimensions", T.MapType(T.StringType(), T.StringType())),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

INDEX_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("request", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

COIN_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("coin_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("request", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

TRAINING_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("model_scope", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("state", T.StringType()),
        T.StructField("n_train", T.IntegerType()),
        T.StructField("n_test", T.IntegerType()),
        T.StructField(
            "metrics",
            T.StructType(
                [
                    T.StructField("accuracy", T.DoubleType()),
                    T.StructField("f1", T.DoubleType()),
                    T.StructField("roc_auc", T.DoubleType()),
                ]
            ),
        ),
        T.StructField(
            "best_params",
            T.StructType(
                [
                    T.StructField("max_depth", T.IntegerType()),
                    T.StructField("learning_rate", T.DoubleType()),
                    T.StructField("n_estimators", T.IntegerType()),
                    T.StructField("subsample", T.DoubleType()),
                ]
            ),
        ),
        T.StructField(
            "feature_importance",
            T.ArrayType(
                T.StructType(
                    [T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())]
                )
            ),
        ),
        T.StructField("duration_s", T.DoubleType()),
    ]
)

MODEL_FILE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("base_margin", T.FloatType()),
        T.StructField(
            "nodes",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("tree", T.IntegerType()),
                        T.StructField("node", T.IntegerType()),
                        T.StructField("feature", T.IntegerType()),
                        T.StructField("threshold", T.FloatType()),
                        T.StructField("leaf", T.FloatType()),
                    ]
                )
            ),
        ),
    ]
)

# Declared schema of each stored table, by table name.
TABLE_SCHEMAS = {
    "candle_snapshots": CANDLE_SNAPSHOT_SCHEMA,
    "price_responses": PRICE_RESPONSE_SCHEMA,
    "index_responses": INDEX_RESPONSE_SCHEMA,
    "coin_responses": COIN_RESPONSE_SCHEMA,
    "feature_rows": FEATURE_ROW_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
    "training_runs": TRAINING_RUN_SCHEMA,
    "metric_points": METRIC_POINT_SCHEMA,
    "model_files": MODEL_FILE_SCHEMA,
}
