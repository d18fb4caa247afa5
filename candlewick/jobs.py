"""Named jobs over a folder of the project's tables.

Each function takes a session and the folder holding the Parquet tables and returns
the job's result as a DataFrame. Jobs that land data write under the session's work
folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.time import scalar_timestamp
from candlewick.operators import backtest
from candlewick.operators import candles as candle_ops
from candlewick.operators import as_known, drift, evaluation, monitoring, outcomes, registry, scoring, splits, store, training, trees
from candlewick.operators.context import candle_dates, daily_sentiment as fill_sentiment
from candlewick.operators.context import market_context
from candlewick.operators.features import price_features
from candlewick.operators.labels import label_volatility as label_rows
from candlewick.operators.monitoring import with_time
from candlewick.plans import monitor_job, serving_job, training_job
from candlewick.plans.feature_store import read_features, upsert_features
from candlewick.plans.features_job import MarketInputs, complete_features, features_for
from candlewick.plans.features_job import feature_table, split_feature_sets, write_feature_table
from candlewick.plans.history_job import complete_history, filled_snapshot
from candlewick.plans.outcomes_job import backfill_outcomes
from candlewick.plans.store_job import write_snapshot
from candlewick.session import materialize, new_folder, work_root
from candlewick.sources import market as market_src
from candlewick.sources import prices as price_src
from candlewick.sources import tables


def _market_inputs(spark: SparkSession, data_dir: str) -> MarketInputs:
    return MarketInputs(
        snapshots=tables.candle_snapshots(spark, data_dir),
        index_responses=tables.index_responses(spark, data_dir),
        coin_responses=tables.coin_responses(spark, data_dir),
    )


# ---------------------------------------------------------------- candles


def clean_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean candle per bar from every landed snapshot; the newest snapshot wins."""
    return candle_ops.clean_candles(tables.candle_snapshots(spark, data_dir))


def quarantine_bad_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed candle rows with a missing value, with the first bad column as reason."""
    return candle_ops.quarantine_bad_candles(tables.candle_snapshots(spark, data_dir))


def read_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's newest landed snapshot, rows unchanged."""
    return candle_ops.read_latest_snapshot(tables.candle_snapshots(spark, data_dir))


def candle_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: bars, bars landed more than once, revised bars, unfinished rows."""
    return candle_ops.candle_revisions(tables.candle_snapshots(spark, data_dir))


# ---------------------------------------------------------------- market context


def parse_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mood-index value per UTC date from raw index responses."""
    return market_src.parse_sentiment(tables.index_responses(spark, data_dir))


def parse_market_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated market-cap samples from market-chart responses."""
    return market_src.parse_market_caps(tables.coin_responses(spark, data_dir))


def parse_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coins' market-share percentages from global-market responses."""
    return market_src.parse_dominance(tables.index_responses(spark, data_dir))


def parse_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily USD prices from history responses, with the current row marked."""
    return market_src.parse_daily_prices(tables.coin_responses(spark, data_dir))


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mood index over each symbol's candle dates, filled forward, backward, then 50."""
    inputs = _market_inputs(spark, data_dir)
    dates = candle_dates(candle_ops.clean_candles(inputs.snapshots))
    return fill_sentiment(dates, market_src.parse_sentiment(inputs.index_responses))


def market_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily market-cap change and dominance over each symbol's candle dates."""
    inputs = _market_inputs(spark, data_dir)
    dates = candle_dates(candle_ops.clean_candles(inputs.snapshots))
    return market_context(dates, inputs.coin_responses, inputs.index_responses)


# ---------------------------------------------------------------- features and labels


def compute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 15 features for every clean candle of every symbol."""
    return features_for(_market_inputs(spark, data_dir))


def features_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of every 15-minute bar from only what had been fetched when it first arrived."""
    inputs = _market_inputs(spark, data_dir)
    current = features_for(inputs, bar_interval="15m")
    return as_known.features_as_known(inputs.snapshots, inputs.index_responses, inputs.coin_responses, current)


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI(14) per clean candle from exponential averages of gains and losses."""
    candles = candle_ops.clean_candles(tables.candle_snapshots(spark, data_dir))
    return price_features(candles).select("symbol", "bar_interval", "open_time", "rsi_14")


def label_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label complete feature rows by the close range over their next 30 rows."""
    return label_rows(complete_features(_market_inputs(spark, data_dir)))


def volatile_share_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and label: labelled candles, their share of the series, their mean volatility.

    The share of label 1 is the fraction of candles that precede a swing above 2%.
    The aggregate is partial per task before its shuffle, and the per-series total is
    a window over the already-aggregated rows (at most two per series).
    """
    feats = complete_features(_market_inputs(spark, data_dir))
    labelled = label_rows(feats).join(
        feats.select("symbol", "bar_interval", "open_time", "volatility_30m"),
        ["symbol", "bar_interval", "open_time"],
    )
    per_label = labelled.groupBy("symbol", "bar_interval", "label").agg(
        F.count("*").alias("n_rows"),
        F.avg("volatility_30m").alias("mean_volatility_30m"),
    )
    series = Window.partitionBy("symbol", "bar_interval")
    return per_label.select(
        "symbol",
        "bar_interval",
        F.col("label").cast("int").alias("label"),
        "n_rows",
        (F.col("n_rows") / F.sum("n_rows").over(series)).alias("share"),
        "mean_volatility_30m",
    )


# ---------------------------------------------------------------- ingest


def ingest_price_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw price responses, land accepted candles by snapshot, quarantine the rest."""
    result = price_src.ingest_price_snapshots(
        tables.price_responses(spark, data_dir),
        new_folder(spark, "snapshots"),
        new_folder(spark, "quarantine"),
    )
    return result.accepted


def plan_ingest_requests(
    spark: SparkSession, data_dir: str, as_of: str = "2026-03-30T00:00:00Z"
) -> DataFrame:
    """Per symbol: a paged 90-day backfill when nothing is stored, else the latest page."""
    return price_src.plan_ingest_requests(
        tables.price_responses(spark, data_dir),
        tables.candle_snapshots(spark, data_dir),
        F.lit(as_of).cast("timestamp"),
    )


def backfill_history(spark: SparkSession, data_dir: str, as_of: str = "2026-03-30T00:00:00Z") -> DataFrame:
    """Every 15-minute slot of the last 90 days, gaps in the stored bars filled from history pages.

    The filled bars are landed as a new snapshot, and the pages that gave no bars are listed.
    """
    end = F.lit(as_of).cast("timestamp")
    found = complete_history(tables.candle_snapshots(spark, data_dir), tables.price_responses(spark, data_dir), end)
    series = materialize(found.series)
    filled_snapshot(series, end).write.parquet(new_folder(spark, "history-snapshot"))
    found.unusable.write.parquet(new_folder(spark, "unusable-pages"))
    return series


# ---------------------------------------------------------------- feature store


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, label and store feature rows for every symbol; returns the stored rows."""
    result = write_feature_table(feature_table(_market_inputs(spark, data_dir)), new_folder(spark, "features"))
    return result.rows


def feature_split_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled 15-minute rows with an unshuffled 80/20 time split per symbol."""
    return split_feature_sets(_market_inputs(spark, data_dir)).full


def compact_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per symbol and event time, written to a new location."""
    compacted = store.compact_feature_store(tables.feature_rows(spark, data_dir))
    path = new_folder(spark, "compacted")
    compacted.write.parquet(path)
    return spark.read.parquet(path)


def upsert_feature_store(
    spark: SparkSession, data_dir: str, cutoff: str = "2026-03-01T00:00:00Z"
) -> DataFrame:
    """Build a feature store from the rows written up to ``cutoff``, then merge in all later writes.

    The second step rewrites only the dates that later writes fall on; the result equals
    compacting all rows at once.
    """
    rows = tables.feature_rows(spark, data_dir)
    late = F.coalesce(F.col("created_timestamp") > F.lit(cutoff).cast("timestamp"), F.lit(False))
    path = new_folder(spark, "feature-store")
    upsert_features(rows.where(~late), path)
    upsert_features(rows.where(late), path)
    return read_features(spark, path)


def materialize_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's newest feature row, written as a new snapshot and checked."""
    snap = store.materialize_online_features(tables.feature_rows(spark, data_dir))
    return write_snapshot(snap, new_folder(spark, "online")).snapshot


def materialize_incremental(
    spark: SparkSession, data_dir: str, cutoff: str = "2026-03-01T00:00:00Z"
) -> DataFrame:
    """Advance the snapshot built at ``cutoff`` with rows written since; equals a rebuild."""
    rows = tables.feature_rows(spark, data_dir)
    cut = F.lit(cutoff).cast("timestamp")
    previous = write_snapshot(
        store.materialize_online_features(rows.where(F.col("created_timestamp") <= cut)),
        new_folder(spark, "online"),
    ).snapshot
    advanced = store.advance_snapshot(previous, rows.where(F.col("created_timestamp") > cut))
    return write_snapshot(advanced, new_folder(spark, "online")).snapshot


def feature_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing core (error) and optional (warning) features of the online snapshot."""
    return store.feature_completeness(store.materialize_online_features(tables.feature_rows(spark, data_dir)))


def _newest_event(rows: DataFrame):
    return scalar_timestamp(rows, F.max("event_timestamp"))


def lookup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current features for every symbol that has been requested, honoring the TTL."""
    rows = tables.feature_rows(spark, data_dir)
    return store.lookup_features(rows, tables.prediction_log(spark, data_dir), _newest_event(rows))


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged prediction with the feature row that was current at its time."""
    probes = with_time(tables.prediction_log(spark, data_dir)).select(
        "prediction_id", "symbol", F.col("t").alias("probe_time")
    )
    compacted = store.compact_feature_store(tables.feature_rows(spark, data_dir))
    return store.point_in_time_join(probes, compacted)


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: values logged when serving against those stored for the same moment."""
    probes = with_time(tables.prediction_log(spark, data_dir)).select(
        "symbol", F.col("t").alias("probe_time"), "features"
    )
    compacted = store.compact_feature_store(tables.feature_rows(spark, data_dir))
    pairs = store.point_in_time_join(probes, compacted)
    return scoring.serving_skew(pairs.where(F.col("event_timestamp").isNotNull()))


def feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of each symbol's online features against the 75-minute TTL."""
    rows = tables.feature_rows(spark, data_dir)
    return store.feature_freshness(store.materialize_online_features(rows), _newest_event(rows))


def recent_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's newest 60 stored feature rows."""
    return store.recent_feature_rows(store.compact_feature_store(tables.feature_rows(spark, data_dir)))


def model_input_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered 15-float model input per stored row, or the first missing feature."""
    return store.model_input_rows(store.compact_feature_store(tables.feature_rows(spark, data_dir)))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest write per key with its label, incomplete rows dropped."""
    return store.training_set(tables.feature_rows(spark, data_dir)).drop("created_timestamp")


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows split per symbol in time order: first 80% train, the rest test."""
    return splits.time_split(store.training_set(tables.feature_rows(spark, data_dir))).select(
        "symbol", "event_timestamp", "position", "split"
    )


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    split = splits.time_split(store.training_set(tables.feature_rows(spark, data_dir)))
    return split.where(F.col("split") == "train")


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three expanding validation folds over each symbol's training split."""
    return splits.expanding_folds(_train_rows(spark, data_dir)).select(
        "symbol", "event_timestamp", "fold", "role"
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class weight per symbol from its training split."""
    return splits.class_weights(_train_rows(spark, data_dir))


# ---------------------------------------------------------------- drift


def ks_drift_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS statistic and exact p-value per symbol and feature."""
    return drift.ks_drift_by_feature(tables.feature_rows(spark, data_dir))


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: drifted features, drift score and verdict."""
    return drift.drift_summary(drift.ks_drift_by_feature(tables.feature_rows(spark, data_dir)))


def champion_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: its newest feature rows against the stored baseline of its champion."""
    compacted = materialize(store.compact_feature_store(tables.feature_rows(spark, data_dir)))
    return drift.champion_drift(drift_baseline(spark, data_dir), compacted)


def pooled_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """All symbols pooled: the last 7 days against all earlier rows, per feature."""
    return drift.pooled_drift(tables.feature_rows(spark, data_dir))


# ---------------------------------------------------------------- registry


def promotion_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the champion-challenger gate over the run history."""
    return registry.promotion_decisions(tables.training_runs(spark, data_dir))


def current_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model scope: champion run, version number and archived runs."""
    return registry.current_champion(registry.promotion_decisions(tables.training_runs(spark, data_dir)))


def run_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model scope: runs by state, promotions, median and best F1."""
    runs = tables.training_runs(spark, data_dir)
    return registry.run_history_summary(runs, registry.promotion_decisions(runs))


def drift_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-time feature rows of each current champion, written by champion run."""
    champions = registry.current_champion(registry.promotion_decisions(tables.training_runs(spark, data_dir)))
    baseline = registry.drift_baseline(champions, store.training_set(tables.feature_rows(spark, data_dir)))
    path = new_folder(spark, "drift-baseline")
    baseline.write.partitionBy("champion_run_id").parquet(path)
    # Read under the written schema: a run with no champion rows leaves no files.
    return spark.read.schema(baseline.schema).parquet(path).select(*baseline.columns)


# ---------------------------------------------------------------- live evaluation and monitoring


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live accuracy and positive-class F1 per model version."""
    log = tables.prediction_log(spark, data_dir).where(F.col("actual_label").isNotNull())
    return evaluation.classification_metrics(
        log, ["model_version"], F.col("prediction"), F.col("actual_label"), "VOLATILE"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of logged VOLATILE probabilities per model version."""
    log = tables.prediction_log(spark, data_dir).where(F.col("actual_label").isin("VOLATILE", "CALM"))
    return evaluation.roc_auc(log, ["model_version"], F.col("probability"), F.col("actual_label") == "VOLATILE")


def accuracy_on_training_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged predictions judged by the label that models train on, per model version.

    A prediction belongs to the feature row that was current at its time.
    """
    probes = with_time(tables.prediction_log(spark, data_dir)).select(
        "symbol", F.col("t").alias("probe_time"), "prediction", "probability", "model_version"
    )
    labelled = build_feature_table(spark, data_dir)
    judged = store.point_in_time_join(probes, labelled, values=["label"])
    return evaluation.accuracy_on_labels(materialize(judged))


def model_version_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged model-version strings parsed to integers."""
    return monitoring.model_version_numbers(tables.prediction_log(spark, data_dir))


def live_accuracy_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily live accuracy per model version."""
    return monitoring.live_accuracy_by_version(tables.prediction_log(spark, data_dir))


def rolling_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live accuracy over the last 120 minutes of the log."""
    return monitoring.rolling_accuracy(tables.prediction_log(spark, data_dir))


def recent_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean serving latency over the last 5 minutes of the log."""
    return monitoring.recent_latency(tables.prediction_log(spark, data_dir))


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric points rolled into 5-minute buckets per metric and symbol."""
    return monitoring.metric_rollup(tables.metric_points(spark, data_dir))


def metric_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm episodes of the accuracy and drift alarms."""
    return monitoring.metric_alarms(monitoring.metric_rollup(tables.metric_points(spark, data_dir)))


def retrain_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain requests from drift readings, one per request id."""
    return monitoring.retrain_requests(tables.metric_points(spark, data_dir))


# ---------------------------------------------------------------- outcomes


def pending_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions without an outcome aged 25 to 40 minutes."""
    return outcomes.pending_predictions(tables.prediction_log(spark, data_dir))


def expire_predictions(
    spark: SparkSession, data_dir: str, as_of: str = "2026-02-15T00:00:00Z"
) -> DataFrame:
    """Prediction-log rows whose time to live has not passed."""
    return outcomes.expire_predictions(tables.prediction_log(spark, data_dir), F.lit(as_of).cast("timestamp"))


def realized_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """VOLATILE, CALM or UNKNOWN per prediction from daily prices."""
    return outcomes.realized_outcomes(
        tables.prediction_log(spark, data_dir),
        market_src.current_daily_prices(tables.coin_responses(spark, data_dir)),
    )


def backfill_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve pending predictions and return the merged log view."""
    return backfill_outcomes(
        tables.prediction_log(spark, data_dir),
        tables.coin_responses(spark, data_dir),
        new_folder(spark, "outcomes"),
    ).merged


# ---------------------------------------------------------------- models



def model_folder(spark: SparkSession, data_dir: str) -> str:
    """The lasting folder of the models trained on these tables as they are now.

    Its name follows from what the tables hold, so any session finds the models of an
    earlier one, and none serves a model of older rows.
    """
    rows = tables.feature_rows(spark, data_dir).agg(F.count("*"), F.max("created_timestamp")).first()
    runs = tables.training_runs(spark, data_dir).agg(F.count("*"), F.max("created_at")).first()
    name = hashlib.sha256(repr((data_dir, tuple(rows), tuple(runs))).encode()).hexdigest()[:16]
    return os.path.join(work_root(spark), "models", name)


def published_models(spark: SparkSession, data_dir: str) -> training_job.Published:
    """The newest run of each symbol on these tables; trains only where there is none yet."""
    folder = model_folder(spark, data_dir)
    found = training_job.published(spark, folder)
    if found is None:
        retrain_model(spark, data_dir)
        found = training_job.published(spark, folder)
    return found


def retrain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """One new run per symbol: search, evaluate, check, record and gate."""
    return training_job.retrain(
        tables.feature_rows(spark, data_dir), tables.training_runs(spark, data_dir), model_folder(spark, data_dir)
    )


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """One class-weighted boosted-tree model per symbol (rate 0.1, depth 3, 50 trees) on its
    training split; returns each model's fit on its own rows."""
    train = training_job.split_rows(tables.feature_rows(spark, data_dir)).where("split = 'train'")
    models = training.fit_classifier(materialize(training.training_rows(train)))
    actual = F.when(F.col("label") == 1, "VOLATILE").otherwise("CALM")
    return evaluation.classification_metrics(
        trees.score_with_trees(train, models), ["symbol"], F.col("predicted_class"), actual, "VOLATILE"
    ).select("symbol", F.col("n").alias("n_rows"), F.col("accuracy").alias("train_accuracy"), F.col("f1").alias("train_f1"))


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosting settings per symbol chosen by mean positive-class F1 over three folds."""
    return published_models(spark, data_dir).search


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized per-feature importance of each symbol's chosen model."""
    return training.feature_importance(published_models(spark, data_dir).models)


def backtest_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported model, champion or not, on its symbol's one common holdout."""
    split = splits.time_split(store.training_set(tables.feature_rows(spark, data_dir)))
    return backtest.backtest_saved_models(
        tables.model_files(spark, data_dir), tables.training_runs(spark, data_dir), split.where("split = 'test'")
    )


def promotion_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each promoted model against the one it displaced, on the rows of the time it served."""
    return backtest.promotion_payoff(
        tables.model_files(spark, data_dir),
        tables.training_runs(spark, data_dir),
        store.training_set(tables.feature_rows(spark, data_dir)),
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retraining replayed over the stored history, each week predicted from before it."""
    return backtest.walk_forward_backtest(store.training_set(tables.feature_rows(spark, data_dir)))


def validate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each saved model back and count bad scores on its holdout plus a row of zeros."""
    test = training_job.split_rows(tables.feature_rows(spark, data_dir)).where("split = 'test'")
    return training_job.check_scores(published_models(spark, data_dir).models, test)


def _complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    compacted = store.compact_feature_store(tables.feature_rows(spark, data_dir))
    return compacted.where(scoring.first_missing_feature().isNull())


def score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete stored feature row with its symbol's newly chosen model."""
    version = scoring.version_label(F.col("model_version")).alias("model_version")
    models = published_models(spark, data_dir).models.select("symbol", version, "base_margin", "nodes")
    return trees.score_with_trees(_complete_rows(spark, data_dir), models).select(
        scoring.prediction_id(F.col("symbol"), F.col("event_timestamp"), F.col("model_version")).alias("prediction_id"),
        "symbol",
        "event_timestamp",
        F.col("predicted_class").alias("prediction"),
        F.col("probability_volatile").alias("probability"),
        "model_version",
    )


def score_with_champion_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete stored feature row with the exported file of its symbol's champion.

    Symbols whose champion has no usable file are left out.
    """
    champions = current_champion(spark, data_dir).select(
        F.col("model_scope").alias("symbol"), F.col("champion_run_id").alias("run_id")
    )
    models = tables.model_files(spark, data_dir).join(champions, "run_id").drop("exported_at")
    return trees.score_with_trees(_complete_rows(spark, data_dir), models).select(
        "symbol",
        "event_timestamp",
        F.col("predicted_class").alias("prediction"),
        F.col("probability_volatile").alias("probability"),
        "run_id",
    )


def serve_batch_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested symbol's current features, score them and append to the log."""
    rows = tables.feature_rows(spark, data_dir)
    served = serving_job.serve_batch(
        rows,
        tables.prediction_log(spark, data_dir),
        published_models(spark, data_dir).models,
        _newest_event(rows),
        new_folder(spark, "serving"),
    )
    return served.predictions


def monitoring_folder(spark: SparkSession, data_dir: str) -> str:
    """The lasting folder of metric points and retrain requests of these tables."""
    return os.path.join(work_root(spark), "monitoring", hashlib.sha256(data_dir.encode()).hexdigest()[:16])


def monitor_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift, live accuracy, model version and latency per symbol, appended as metric points."""
    rows = tables.feature_rows(spark, data_dir)
    detected = materialize(drift.drift_summary(drift.ks_drift_by_feature(rows)))
    cycle = materialize(
        monitor_job.monitor_cycle(
            rows, tables.prediction_log(spark, data_dir), tables.metric_points(spark, data_dir), detected
        )
    )
    monitor_job.publish(cycle, detected, monitoring_folder(spark, data_dir))
    return cycle
