"""Streamed predictions resolved once their 30-minute horizon has passed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.time import scalar_timestamp
from candlewick.operators.monitoring import minutes
from candlewick.operators.outcomes import HORIZON_MINUTES, realized_outcomes
from candlewick.session import materialize
from candlewick.streaming.common import batch_path, read_batches, write_batch

OUTCOME_SCHEMA = "prediction_id string, t timestamp, p0 double, p1 double, outcome string"
WAITING_SCHEMA = "prediction_id string, symbol string, ts string"


def start(log: DataFrame, daily_prices: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Resolve each prediction in the first micro-batch whose newest request is 30 minutes later.

    A batch reads its own rows and those that the batch before it left waiting, which are no more
    than the last 30 minutes of requests, and writes what it resolves and what still waits under its
    own id. The newest request always waits, so it carries the stream's time along. A replayed
    batch finds the same rows and replaces its own output. Requests without a readable time are
    resolved at once, as UNKNOWN.
    """
    waiting_dir, outcome_dir = os.path.join(out_dir, "waiting"), os.path.join(out_dir, "outcomes")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("prediction_id", "symbol", "ts")
        if batch_id > 0:
            rows = rows.unionByName(batch.sparkSession.read.schema(WAITING_SCHEMA).parquet(batch_path(waiting_dir, batch_id - 1)))
        rows = materialize(rows)
        time = F.col("ts").try_cast("timestamp")
        due = F.coalesce(time + minutes(HORIZON_MINUTES) <= scalar_timestamp(rows, F.max(time)), F.lit(True))
        write_batch(rows.where(~due), waiting_dir, batch_id)
        write_batch(realized_outcomes(rows.where(due), daily_prices), outcome_dir, batch_id)

    writer = log.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def flush(spark: SparkSession, daily_prices: DataFrame, out_dir: str) -> None:
    """At the end of the input, resolve every prediction still waiting.

    They are written in place of the next batch. If the stream goes on after all, that batch
    replaces them, and they are resolved when they are due.
    """
    waiting_dir = os.path.join(out_dir, "waiting")
    last = read_batches(spark, waiting_dir, WAITING_SCHEMA + ", batch_id int").agg(F.max("batch_id")).first()[0]
    if last is not None:
        rest = spark.read.schema(WAITING_SCHEMA).parquet(batch_path(waiting_dir, last))
        write_batch(realized_outcomes(rest, daily_prices), os.path.join(out_dir, "outcomes"), last + 1)


def outcomes_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """All outcomes so far, one per prediction."""
    rows = read_batches(spark, os.path.join(out_dir, "outcomes"), OUTCOME_SCHEMA + ", batch_id int")
    return rows.dropDuplicates(["prediction_id"]).select("prediction_id", "t", "p0", "p1", "outcome")
