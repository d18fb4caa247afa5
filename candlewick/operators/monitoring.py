"""Live monitoring over the prediction log and the metric stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.time import iso_to_timestamp, scalar_timestamp, utc_stamp
from candlewick.functions.versions import parse_model_version

ACCURACY_WINDOW_MINUTES = 120
MIN_RESOLVED = 10
LATENCY_WINDOW_MINUTES = 5
BUCKET_SECONDS = 300
ACCURACY_ALARM_BELOW = 0.55
ACCURACY_ALARM_PERIODS = 2
DRIFT_ALARM_ABOVE = 0.15
# A drift score above this means 2 or more of the 15 features drifted.
RETRAIN_DRIFT_ABOVE = 0.13

# The statistic each metric is rolled up with.
METRIC_STATS = {
    "RollingAccuracy": "avg",
    "PredictionLatency": "avg",
    "DriftScore": "max",
    "ModelVersion": "max",
    "RetrainCount": "sum",
}


def with_time(log: DataFrame) -> DataFrame:
    """Add ``t``, the request time parsed from ISO-8601 text."""
    return log.withColumn("t", iso_to_timestamp("ts"))


def minutes(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(n))


def model_version_numbers(log: DataFrame) -> DataFrame:
    """Distinct version strings with their integer version and prediction count."""
    return log.groupBy("model_version").agg(F.count("*").alias("n_predictions")).select(
        "model_version",
        parse_model_version("model_version").alias("version_number"),
        "n_predictions",
    )


def live_accuracy_by_version(log: DataFrame) -> DataFrame:
    """Daily live accuracy per model version; UNKNOWN outcomes count as wrong."""
    timed = with_time(log)
    agg = timed.groupBy("model_version", F.to_date("t").alias("day")).agg(
        F.count("*").alias("n_predictions"),
        F.count("actual_label").alias("n_resolved"),
        F.count_if(F.col("actual_label") == "UNKNOWN").alias("n_unknown"),
        F.count_if(F.col("prediction") == F.col("actual_label")).alias("n_correct"),
    )
    return agg.withColumn(
        "accuracy",
        F.when(F.col("n_resolved") > 0, F.col("n_correct") / F.col("n_resolved")),
    )


def rolling_accuracy(log: DataFrame, as_of: Column | None = None, window_minutes: int = ACCURACY_WINDOW_MINUTES) -> DataFrame:
    """Share of resolved predictions since ``as_of - window`` that match their outcome.

    Null under 10 resolved rows. ``as_of`` defaults to the newest request time.
    """
    timed = with_time(log)
    as_of = as_of if as_of is not None else scalar_timestamp(timed, F.max("t"))
    counted = timed.where(
        (F.col("t") >= as_of - minutes(window_minutes)) & F.col("actual_label").isNotNull()
    )
    agg = counted.agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("actual_label") == "UNKNOWN").alias("n_unknown"),
        F.count_if(F.col("prediction") == F.col("actual_label")).alias("_hits"),
    )
    return agg.select(
        as_of.alias("as_of"),
        "n_rows",
        "n_unknown",
        F.when(F.col("n_rows") >= MIN_RESOLVED, F.col("_hits") / F.col("n_rows")).alias("accuracy"),
    )


def recent_latency(log: DataFrame, as_of: Column | None = None, window_minutes: int = LATENCY_WINDOW_MINUTES) -> DataFrame:
    """Mean serving latency over ``[as_of - window, as_of]``; null with no rows."""
    timed = with_time(log)
    as_of = as_of if as_of is not None else scalar_timestamp(timed, F.max("t"))
    rows = timed.where((F.col("t") >= as_of - minutes(window_minutes)) & (F.col("t") <= as_of))
    return rows.agg(F.count("*").alias("n_rows"), F.avg("latency_ms").alias("mean_latency_ms")).select(
        as_of.alias("as_of"), "n_rows", "mean_latency_ms"
    )


def bucket_start(ts: Column, seconds: int = BUCKET_SECONDS) -> Column:
    """``ts`` floored to a multiple of ``seconds`` since the epoch."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def metric_symbol(dimensions: str = "dimensions") -> Column:
    return F.try_element_at(F.col(dimensions), F.lit("symbol"))


def distinct_points(points: DataFrame) -> DataFrame:
    """Metric points with exact repeats removed.

    Maps cannot be compared, so the dimensions take part as their sorted entries.
    """
    others = [c for c in points.columns if c != "dimensions"]
    return (
        points.withColumn("_dims", F.array_sort(F.map_entries("dimensions")))
        .dropDuplicates([*others, "_dims"])
        .drop("_dims")
    )


def stat_of(value: Column) -> list[Column]:
    """The partial statistics a rollup needs: sum, maximum and counts."""
    return [
        F.sum(value).alias("_sum"),
        F.max(value).alias("_max"),
        F.count(value).alias("_values"),
        F.count("*").alias("n_points"),
    ]


def finish_stat(metric: Column) -> Column:
    return (
        F.when(metric.isin("RollingAccuracy", "PredictionLatency"), F.try_divide(F.col("_sum"), F.col("_values")))
        .when(metric.isin("DriftScore", "ModelVersion"), F.col("_max"))
        .when(metric == "RetrainCount", F.col("_sum"))
    )


def metric_rollup(points: DataFrame) -> DataFrame:
    """5-minute buckets per metric and symbol, each metric with its own statistic.

    Identical repeated points count once; points are placed by ``ts``.
    """
    keyed = (
        points.where(F.col("metric_name").isin(*METRIC_STATS))
        .withColumn("symbol", metric_symbol())
        .withColumn("bucket_start", bucket_start(F.col("ts")))
    )
    # One shuffle by bucket key serves both the removal of repeated points and the
    # rollup; buckets are 5 minutes wide, so no key is hot.
    clustered = keyed.repartition("metric_name", "symbol", "bucket_start")
    known = distinct_points(clustered)
    agg = known.groupBy("metric_name", "symbol", "bucket_start").agg(*stat_of(F.col("value")))
    return agg.select(
        "metric_name", "symbol", "bucket_start", finish_stat(F.col("metric_name")).alias("stat"), "n_points"
    )


def metric_alarms(rollup: DataFrame) -> DataFrame:
    """Alarm episodes: low accuracy in 2 consecutive buckets, high drift in 1.

    A missing bucket never breaches. Episodes are maximal runs of consecutive
    on-buckets (gaps and islands over bucket numbers); ``recovered_at`` is the bucket
    after the last one.
    """
    bucket_no = F.floor(F.unix_seconds("bucket_start") / BUCKET_SECONDS)
    acc = rollup.where(
        (F.col("metric_name") == "RollingAccuracy") & (F.col("stat") < ACCURACY_ALARM_BELOW)
    ).select("symbol", bucket_no.alias("b"))
    prev = acc.select("symbol", (F.col("b") + 1).alias("b"))
    acc_on = acc.join(prev, (acc.b == prev.b) & acc.symbol.eqNullSafe(prev.symbol), "left_semi").withColumn(
        "alarm", F.lit("accuracy")
    )
    drift_on = rollup.where(
        (F.col("metric_name") == "DriftScore") & (F.col("stat") > DRIFT_ALARM_ABOVE)
    ).select("symbol", bucket_no.alias("b")).withColumn("alarm", F.lit("drift"))
    on = acc_on.unionByName(drift_on).distinct()
    w = Window.partitionBy("alarm", "symbol").orderBy("b")
    islands = on.withColumn("_island", F.col("b") - F.row_number().over(w))
    ep = islands.groupBy("alarm", "symbol", "_island").agg(
        F.min("b").alias("first_b"), F.max("b").alias("last_b"), F.count("*").alias("n_buckets")
    )
    return ep.select(
        "alarm",
        "symbol",
        F.timestamp_seconds(F.col("first_b") * BUCKET_SECONDS).alias("first_bucket"),
        F.timestamp_seconds(F.col("last_b") * BUCKET_SECONDS).alias("last_bucket"),
        "n_buckets",
        F.timestamp_seconds((F.col("last_b") + 1) * BUCKET_SECONDS).alias("recovered_at"),
    )


def retrain_requests(points: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """One request per drift reading above the retrain threshold, id ``drift_<stamp>``.

    Readings sharing an id give one request (earliest ``ts``, then ``received_at``,
    then smallest symbol); ids already in ``earlier`` are skipped.
    """
    drift = (
        distinct_points(
            points.where((F.col("metric_name") == "DriftScore") & (F.col("value") > RETRAIN_DRIFT_ABOVE))
        )
        .withColumn("symbol", metric_symbol())
        .withColumn("request_id", F.concat(F.lit("drift_"), utc_stamp(F.col("ts"))))
    )
    picked = drift.groupBy("request_id").agg(
        F.min_by(
            F.struct("ts", "symbol", "value"),
            F.struct("ts", "received_at", F.col("symbol").isNull().alias("_nulls_last"), "symbol"),
        ).alias("r")
    )
    out = picked.select(
        "request_id",
        F.col("r.ts").alias("requested_at"),
        F.col("r.symbol").alias("symbol"),
        F.col("r.value").alias("drift_score"),
        F.lit("feature_drift").alias("reason"),
    )
    if earlier is not None:
        out = out.join(earlier.select("request_id"), "request_id", "left_anti")
    return out
