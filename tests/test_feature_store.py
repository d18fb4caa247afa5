"""The lasting feature store: upserts equal compaction and leave other dates alone."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick import jobs
from candlewick.operators.store import compact_feature_store
from candlewick.plans.feature_store import read_features, upsert_features
from candlewick.session import new_folder
from candlewick.sources import tables

KEY = ["symbol", "event_timestamp"]


def ordered(df, keys=KEY):
    return df.toPandas().sort_values(keys).reset_index(drop=True)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upserts_equal_compacting_everything(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    whole = compact_feature_store(tables.feature_rows(spark, data))
    pd.testing.assert_frame_equal(ordered(jobs.upsert_feature_store(spark, data)), ordered(whole))


def test_an_upsert_rewrites_only_its_dates(spark, sf001):
    rows = compact_feature_store(tables.feature_rows(spark, sf001)).where("event_timestamp is not null")
    path = new_folder(spark, "store")
    assert read_features(spark, path).count() == 0
    assert upsert_features(rows.where("false"), path) == []
    dates = upsert_features(rows, path)
    before = read_features(spark, path)
    files = set(before.inputFiles())

    day = F.to_date("event_timestamp") == F.lit(dates[1]).cast("date")
    newer = rows.where(day).withColumns(
        {"created_timestamp": F.col("created_timestamp") + F.expr("interval 1 day"), "label": F.lit(7)}
    )
    older = rows.where(day).withColumns(
        {"created_timestamp": F.col("created_timestamp") - F.expr("interval 1 day"), "label": F.lit(8)}
    )
    assert upsert_features(newer, path) == [dates[1]]
    assert upsert_features(older, path) == [dates[1]]
    after = read_features(spark, path)
    kept = {x for x in files if f"event_date={dates[1]}" not in x}
    assert files & set(after.inputFiles()) == kept
    assert after.where(day).select("label").distinct().collect() == [(7,)]
    pd.testing.assert_frame_equal(ordered(after.where(~day)), ordered(rows.where(~day)))
    # A reader that began before the upserts still has its rows.
    assert before.where("label in (7, 8)").count() == 0 and before.count() == after.count()
    one = read_features(spark, path, first=dates[1], last=dates[1])
    assert one.count() == rows.where(day).count()
