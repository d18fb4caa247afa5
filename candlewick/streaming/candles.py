"""Price responses parsed as they land; each finished candle kept once, newest fetch winning."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.candles import is_unfinished
from candlewick.sources.prices import accepted_candles, classify_responses, rejected_responses
from candlewick.streaming.common import latest_by, read_batches, write_batch

KEY = ["symbol", "bar_interval", "open_time"]


def start(responses: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Each micro-batch: validate, quarantine rejects, keep finished candles.

    Candidates are written per batch id; the view keeps, per bar, the row with the
    greatest ``fetched_at`` then ``snapshot_id``, so late responses for old ranges
    still count and a replayed batch changes nothing.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_responses(batch).cache()
        write_batch(rejected_responses(classified), os.path.join(out_dir, "quarantine"), batch_id)
        finished = accepted_candles(classified).where(~is_unfinished())
        write_batch(finished, os.path.join(out_dir, "candles"), batch_id)
        classified.unpersist()

    writer = responses.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def candles_view(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_batches(spark, os.path.join(out_dir, "candles")).drop("batch_id")
    latest = latest_by(rows, KEY, ["fetched_at", "snapshot_id"])
    return latest.select(
        *KEY, "source", "open", "high", "low", "close", "volume", "snapshot_id", "fetched_at"
    )


def batch_candles(responses: DataFrame) -> DataFrame:
    """The same result in batch: accepted, finished, newest fetch per bar."""
    return finished_candles(classify_responses(responses))


def finished_candles(classified: DataFrame) -> DataFrame:
    """Each finished bar of the accepted responses once, the newest fetch winning."""
    rows = accepted_candles(classified).where(~is_unfinished())
    return latest_by(rows, KEY, ["fetched_at", "snapshot_id"]).select(
        *KEY, "source", "open", "high", "low", "close", "volume", "snapshot_id", "fetched_at"
    )
