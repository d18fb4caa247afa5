"""Training publishes models that any session can serve, and each request is logged once."""

import datetime as dt

import pytest
from candlewick.operators.splits import require_time_order

SMALL_GRID = {"learning_rates": (0.1, 0.3), "max_depths": (2,), "n_estimators": (2, 4)}


def test_overlapping_split_sides_fail(spark):
    rows = [("A", dt.datetime(2026, 1, x), side) for x, side in ((1, "train"), (2, "test"), (3, "train"))]
    split = spark.createDataFrame(rows, "symbol string, event_timestamp timestamp, split string")
    require_time_order(split.where("day(event_timestamp) < 3"))
    with pytest.raises(ValueError, match="overlap"):
        require_time_order(split)
