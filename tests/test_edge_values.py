"""Values worked out by hand or by a plain loop for cases that are easy to get wrong."""

from __future__ import annotations

import json
import time

import pytest
from pyspark.sql import functions as F
from candlewick.functions.time import scalar_timestamp
from candlewick.operators.store import training_set
from candlewick.streaming.common import has_batches, write_batch


def test_scalar_timestamp_in_the_hour_that_clocks_repeat(spark):
    frame = spark.createDataFrame([(1762065000,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    assert frame.select(F.unix_seconds(scalar_timestamp(frame, F.max("t"))).alias("s")).first()["s"] == 1762065000


def test_batches_are_found_by_uri(spark, tmp_path):
    root = f"file://{tmp_path}/stream"
    assert not has_batches(spark, root)
    write_batch(spark.range(1), root, 0)
    assert has_batches(spark, root)


