"""Feature-store laws, the as-of join's TTL edges, ingest validation and backfill reruns."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.operators import store
from candlewick.schema import FEATURES
from candlewick.sources import tables


def _sorted(df, keys):
    return df.toPandas().sort_values(keys).reset_index(drop=True)


@pytest.mark.parametrize("cutoff", ["2026-01-20T00:00:00Z", "2026-03-01T00:00:00Z", "2027-01-01T00:00:00Z"])
def test_incremental_snapshot_equals_rebuild(spark, sf001, cutoff):
    rows = tables.feature_rows(spark, sf001)
    cut = F.lit(cutoff).cast("timestamp")
    previous = store.materialize_online_features(rows.where(F.col("created_timestamp") <= cut))
    advanced = store.advance_snapshot(previous, rows.where(F.col("created_timestamp") > cut))
    full = store.materialize_online_features(rows)
    pd.testing.assert_frame_equal(_sorted(advanced, ["symbol"]), _sorted(full, ["symbol"]))


def test_compaction_is_idempotent(spark, sf001):
    rows = tables.feature_rows(spark, sf001)
    once = store.compact_feature_store(rows)
    twice = store.compact_feature_store(once)
    union = store.compact_feature_store(rows.unionByName(once))
    keys = ["symbol", "event_timestamp"]
    pd.testing.assert_frame_equal(_sorted(once, keys), _sorted(twice, keys))
    pd.testing.assert_frame_equal(_sorted(once, keys), _sorted(union, keys))


def test_as_of_join_ttl_edges(spark):
    t0 = dt.datetime(2026, 1, 2, 0, 0)
    feats = spark.createDataFrame(
        [("S", t0, t0) + tuple(1.0 if f not in ("hour_of_day", "day_of_week") else 1 for f in FEATURES)],
        "symbol string, event_timestamp timestamp, created_timestamp timestamp, "
        + ", ".join(f"{f} {'int' if f in ('hour_of_day', 'day_of_week') else 'float'}" for f in FEATURES),
    )
    probes = spark.createDataFrame(
        [("p1", "S", t0 - dt.timedelta(minutes=1)), ("p2", "S", t0), ("p3", "S", t0 + dt.timedelta(minutes=75)),
         ("p4", "S", t0 + dt.timedelta(minutes=76)), ("p5", "OTHER", t0)],
        "prediction_id string, symbol string, probe_time timestamp",
    )
    got = store.point_in_time_join(probes, feats).toPandas().set_index("prediction_id")
    assert got.loc["p1"].event_timestamp is pd.NaT or pd.isna(got.loc["p1"].event_timestamp)
    assert got.loc["p2"].event_timestamp == t0 and got.loc["p3"].event_timestamp == t0
    assert pd.isna(got.loc["p4"].event_timestamp) and pd.isna(got.loc["p5"].event_timestamp)


# Raw responses below are made up for the test: a clean exchange page with numbers as
# text, an aggregator page 5 and 6 wide, a page with a null close, a truncated body, a
# rate-limit error and an empty page.
RESPONSES = [
    (1, "exchange", "AAA-USD", None, "symbol=AAAUSD&interval=15m&limit=2", 200,
     '[[0,"1.0","2.0","0.5","1.5","10",899999,"1","1","1","1","0"],[0,"9","9","9","9","9",1,"1","1","1","1","0"],[900000,1.5,2.5,1.0,2.0,11,1,1,1,1,1,"0"]]'),
    (2, "aggregator", "AAA-USD", "aaa", "vs_currency=usd&days=1", 200, "[[0,1,2,0.5,1.5],[1800000,1.5,2,1,1.8,7.5]]"),
    (3, "exchange", "AAA-USD", None, "symbol=AAAUSD&interval=15m", 200, '[[0,"1","2","0.5",null,"10",1,"1",1,"1","1","0"]]'),
    (4, "exchange", "AAA-USD", None, "symbol=AAAUSD&interval=15m", 200, '[[0,"1","2","0.5","1.5"'),
    (5, "aggregator", "AAA-USD", "aaa", "vs_currency=usd&days=90", 429, '{"status":{"error_code":429}}'),
    (6, "exchange", "AAA-USD", None, "symbol=AAAUSD&interval=1h", 200, "[]"),
]


def test_strict_candle_check_fails_on_null(spark):
    from pyspark.errors import PySparkException

    from candlewick.operators.candles import quarantine_bad_candles, validate_candles

    # three made-up rows one minute apart; the close of the second is missing
    rows = [
        ("s1", dt.datetime(2026, 1, 1), "exchange", "A-USD", "15m", 0, 1.0, 1.0, 1.0, 1.0, 1.0, 0),
        ("s1", dt.datetime(2026, 1, 1), "exchange", "A-USD", "15m", 60_000, 1.0, 1.0, 1.0, None, 1.0, 1),
        ("s1", dt.datetime(2026, 1, 1), "exchange", "A-USD", "15m", 120_000, 1.0, 1.0, 1.0, 1.0, float("nan"), 2),
    ]
    df = spark.createDataFrame(rows, tables_schema())
    reasons = [r.reason for r in quarantine_bad_candles(df).orderBy("seq").collect()]
    assert reasons == ["Null value in close", "Null value in volume"]
    with pytest.raises(PySparkException, match="Null value"):
        validate_candles(df).select("symbol").collect()


def tables_schema():
    from candlewick.schema import CANDLE_SNAPSHOT_SCHEMA

    return CANDLE_SNAPSHOT_SCHEMA
