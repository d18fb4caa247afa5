"""Online snapshot and predictions kept current as feature rows stream in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.scoring import first_missing_feature, prediction_id, version_label
from candlewick.operators.store import advance_snapshot, compact_feature_store, materialize_online_features
from candlewick.operators.trees import score_with_trees
from candlewick.session import materialize
from candlewick.streaming.common import has_batches, latest_by, read_batches, write_batch

KEY = ["symbol", "event_timestamp"]


def _score(models: DataFrame, rows: DataFrame) -> DataFrame:
    versions = models.select("symbol", version_label(F.col("model_version")).alias("model_version"), "base_margin", "nodes")
    return score_with_trees(rows, versions).select(
        *KEY,
        "created_timestamp",
        F.col("predicted_class").alias("prediction"),
        F.col("probability_volatile").alias("probability"),
        "model_version",
    )


def start(
    feature_rows: DataFrame,
    models: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Each micro-batch advances the snapshot, records the newest write per key and
    scores the batch's complete rows; outputs are keyed by batch id."""
    snap_dir = os.path.join(out_dir, "snapshot")
    writes_dir = os.path.join(out_dir, "writes")
    pred_dir = os.path.join(out_dir, "predictions")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = materialize(compact_feature_store(batch))
        if has_batches(spark, snap_dir):
            prev = read_batches(spark, snap_dir).where(F.col("batch_id") < batch_id)
            newest = prev.agg(F.max("batch_id")).first()[0]
            snap = advance_snapshot(prev.where(F.col("batch_id") == newest).drop("batch_id"), batch) if newest is not None else materialize_online_features(batch)
        else:
            snap = materialize_online_features(batch)
        write_batch(snap, snap_dir, batch_id)
        write_batch(rows.select(*KEY, "created_timestamp", first_missing_feature().isNull().alias("complete")), writes_dir, batch_id)
        write_batch(_score(models, rows.where(first_missing_feature().isNull())), pred_dir, batch_id)

    writer = feature_rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def predictions_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """One prediction per key whose newest write is complete, scored from that write."""
    writes = latest_by(read_batches(spark, os.path.join(out_dir, "writes")).drop("batch_id"), KEY, ["created_timestamp"])
    preds = read_batches(spark, os.path.join(out_dir, "predictions")).drop("batch_id").dropDuplicates([*KEY, "created_timestamp"])
    current = preds.join(writes.where("complete").select(*KEY, "created_timestamp"), [*KEY, "created_timestamp"], "left_semi")
    return current.select(
        prediction_id(F.col("symbol"), F.col("event_timestamp"), F.col("model_version")).alias("prediction_id"),
        *KEY,
        "prediction",
        "probability",
        "model_version",
    )
