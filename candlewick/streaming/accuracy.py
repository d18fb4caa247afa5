"""Sliding 120-minute live accuracy over the prediction stream, every 30 minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.monitoring import MIN_RESOLVED
from candlewick.streaming.common import read_batches, write_batch

WINDOW = "120 minutes"
SLIDE = "30 minutes"


def window_counts(log: DataFrame) -> DataFrame:
    """Counts of resolved predictions per window of their request time; they add up over batches."""
    timed = log.withColumn("t", F.col("ts").try_cast("timestamp")).where(F.col("actual_label").isNotNull())
    return timed.groupBy(F.window("t", WINDOW, SLIDE).alias("w")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("actual_label") == "UNKNOWN").alias("n_unknown"),
        F.count_if(F.col("prediction") == F.col("actual_label")).alias("hits"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_rows", "n_unknown", "hits")


def with_accuracy(counts: DataFrame) -> DataFrame:
    """Windows with their accuracy, null where too few predictions are resolved."""
    accuracy = F.when(F.col("n_rows") >= MIN_RESOLVED, F.col("hits") / F.col("n_rows"))
    return counts.select("window_start", "window_end", "n_rows", "n_unknown", accuracy.alias("accuracy"))


def batch_accuracy(log: DataFrame) -> DataFrame:
    """The same windows computed in batch over the whole log."""
    return with_accuracy(window_counts(log))


def start(log: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's own counts; however late a row is, it counts in its window."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(window_counts(batch), out_dir, batch_id)

    writer = log.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 minutes")
    return writer.start()


def accuracy_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accuracy per window over all batches so far."""
    counts = read_batches(spark, out_dir).groupBy("window_start", "window_end")
    return with_accuracy(counts.agg(*[F.sum(x).alias(x) for x in ("n_rows", "n_unknown", "hits")]))
