"""Feature rows maintained as landed candles stream in.

Each series keeps its clean bars in streaming state (see :mod:`candlewick.streaming.bars`). A
micro-batch yields the short stretches of bars that it affects, and the batch job's
operators compute features and labels on those alone. The daily context tables are computed
beforehand, since backward filling needs the whole history. A row's newest write counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.time import millis_to_timestamp
from candlewick.operators.candles import has_missing_value, is_unfinished
from candlewick.operators.features import RSI_SPAN, SERIES_KEYS, complete, compute_features, rsi_value
from candlewick.operators.labels import with_labels
from candlewick.plans.features_job import to_feature_rows
from candlewick.session import materialize
from candlewick.streaming.bars import STRETCH, VALUES, SeriesBars
from candlewick.streaming.common import keyed_state, latest_by, read_batches, write_batch

KEY = ["symbol", "event_timestamp"]


def affected_bars(snapshots: DataFrame, bar_interval: str = "15m") -> DataFrame:
    """The stretches of each series that newly landed bars affect, as a stateful stream."""
    good = snapshots.where(~has_missing_value(snapshots) & ~is_unfinished() & (F.col("bar_interval") == bar_interval))
    bars = good.select(*SERIES_KEYS, "open_time", *VALUES, F.unix_micros("fetched_at").alias("fetched_us"), "seq", "snapshot_id")
    return bars.groupBy(*SERIES_KEYS).transformWithStateInPandas(
        SeriesBars(), outputStructType=STRETCH, outputMode="Update", timeMode="None"
    )


def feature_rows_for(stretches: DataFrame, sentiment: DataFrame, market: DataFrame) -> DataFrame:
    """Feature rows of the affected bars; ``complete`` is false where a stored row has to go."""
    average = stretches.select(*SERIES_KEYS, "open_time", "gain_avg", "loss_avg", "changed")
    rsi = rsi_value(F.col("gain_avg"), F.col("loss_avg"), F.lit(RSI_SPAN))
    rows = materialize(
        compute_features(stretches.drop("gain_avg", "loss_avg", "changed"), sentiment, market)
        .join(average, [*SERIES_KEYS, "open_time"])
        # A stretch begins in the middle of a series, so its RSI comes from the carried averages.
        .withColumn("rsi_14", F.when(F.col("rsi_14").isNotNull(), rsi))
    )
    labelled = with_labels(complete(rows), SERIES_KEYS)
    kept = to_feature_rows(labelled.where("changed")).withColumn("complete", F.lit(True))
    gone = rows.where("changed").select("symbol", millis_to_timestamp("open_time").alias("event_timestamp"))
    gone = gone.join(kept, KEY, "left_anti").withColumn("complete", F.lit(False))
    return kept.unionByName(gone, allowMissingColumns=True)


def start(
    snapshots: DataFrame,
    sentiment: DataFrame,
    market: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    rows_dir = os.path.join(out_dir, "feature_rows")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        stretches = materialize(batch)
        if not stretches.isEmpty():
            write_batch(feature_rows_for(stretches, sentiment, market), rows_dir, batch_id)

    with keyed_state(snapshots.sparkSession):
        writer = affected_bars(snapshots).writeStream.outputMode("update")
        writer = writer.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 minutes")
        return writer.start()


def feature_rows_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per symbol and event time the newest write, without rows that are no longer complete."""
    rows = read_batches(spark, os.path.join(out_dir, "feature_rows"))
    return latest_by(rows, KEY, ["batch_id"]).where("complete").select(*[x for x in rows.columns if x not in ("complete", "batch_id")])
