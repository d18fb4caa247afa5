"""Comparing models on the same rows, and retraining replayed over the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.evaluation import classification_metrics, roc_auc
from candlewick.operators.labels import HORIZON_ROWS
from candlewick.operators.registry import current_champion, promotion_decisions
from candlewick.operators.series import number_rows
from candlewick.operators.splits import class_weights, day_bucket
from candlewick.operators.training import WHOLE, fit_classifier
from candlewick.operators.trees import score_with_trees
from candlewick.schema import CLASS_NAMES, FEATURES
from candlewick.session import materialize


def backtest_saved_models(model_files: DataFrame, runs: DataFrame, holdout: DataFrame) -> DataFrame:
    """Accuracy, F1 and ROC AUC of every saved model on its symbol's one holdout.

    The F1 that decided a promotion was measured on the newest rows of its own day, so two
    runs' values don't compare. Here all models of a symbol score the same labelled rows.
    ``holdout_rank`` orders a symbol's models by F1, ties by age. A model's figures don't
    depend on other models. Runs without a usable file, or whose symbol has no holdout, are
    left out.
    """
    scopes = runs.select("run_id", F.col("model_scope").alias("symbol"), "created_at", "metrics.f1")
    models = model_files.select("run_id", "base_margin", "nodes").join(scopes.select("run_id", "symbol"), "run_id")
    scored = materialize(
        score_with_trees(holdout.select("symbol", "label", *FEATURES), models).select(
            "run_id", "label", "probability_volatile", "predicted_class"
        )
    )
    volatile = CLASS_NAMES[1]
    actual = F.when(F.col("label") == 1, volatile).otherwise(CLASS_NAMES[0])
    metrics = classification_metrics(scored, ["run_id"], F.col("predicted_class"), actual, volatile)
    areas = roc_auc(scored, ["run_id"], F.col("probability_volatile"), F.col("label") == 1)
    champions = current_champion(promotion_decisions(runs)).select(F.col("champion_run_id").alias("run_id"))
    champions = champions.withColumn("is_champion", F.lit(True))
    place = Window.partitionBy("symbol").orderBy(F.desc("holdout_f1"), "created_at", "run_id")
    return (
        metrics.withColumnRenamed("f1", "holdout_f1")
        .join(areas.select("run_id", "roc_auc"), "run_id")
        .join(scopes, "run_id")
        .join(champions, "run_id", "left")
        .select(
            "run_id",
            "symbol",
            F.col("n").alias("n_rows"),
            "accuracy",
            F.col("holdout_f1").alias("f1"),
            "roc_auc",
            F.col("f1").alias("recorded_f1"),
            F.row_number().over(place).alias("holdout_rank"),
            F.coalesce("is_champion", F.lit(False)).alias("is_champion"),
        )
    )


def promotion_payoff(model_files: DataFrame, runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Each promoted model against the one it displaced, on the rows of the time it served.

    A promoted run serves from its creation to its symbol's next promotion. ``f1`` and
    ``previous_f1`` are null without rows or without a usable file, and so is ``paid_off``, which
    tells whether the promoted model did better. ``rows`` has labels and all features.
    """
    order = Window.partitionBy("model_scope").orderBy("created_at", "run_id")
    terms = materialize(
        promotion_decisions(runs)
        .where("decision = 'promoted'")
        .select(
            "run_id",
            F.col("model_scope").alias("symbol"),
            F.col("created_at").alias("served_from"),
            F.lead("created_at").over(order).alias("served_until"),
            F.lag("run_id").over(order).alias("previous_run_id"),
        )
    )
    # A symbol has few promotions, and its terms don't overlap: a row falls into one at most.
    served = materialize(
        rows.join(terms.select("symbol", "run_id", "served_from", "served_until"), "symbol")
        .where("event_timestamp >= served_from and (served_until is null or event_timestamp < served_until)")
        .select(F.col("run_id").alias("symbol"), "label", *FEATURES)
    )
    pairs = terms.select("run_id", F.explode(F.create_map(F.lit(True), "run_id", F.lit(False), "previous_run_id")).alias("own", "model"))
    files = model_files.select(F.col("run_id").alias("model"), "base_margin", "nodes")
    models = pairs.join(files, "model").select(F.col("run_id").alias("symbol"), "own", "base_margin", "nodes")
    actual = F.when(F.col("label") == 1, CLASS_NAMES[1]).otherwise(CLASS_NAMES[0])
    scores = classification_metrics(
        score_with_trees(served, models), ["symbol", "own"], F.col("predicted_class"), actual, CLASS_NAMES[1]
    )
    both = scores.groupBy(F.col("symbol").alias("run_id")).agg(
        F.max(F.when(F.col("own"), F.col("f1"))).alias("f1"), F.max(F.when(~F.col("own"), F.col("f1"))).alias("previous_f1")
    )
    sizes = served.groupBy(F.col("symbol").alias("run_id")).agg(F.count("*").alias("n_rows"))
    return (
        terms.join(sizes, "run_id", "left")
        .join(both, "run_id", "left")
        .select(
            "run_id",
            "symbol",
            "served_from",
            "served_until",
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            "f1",
            "previous_run_id",
            "previous_f1",
            (F.col("f1") > F.col("previous_f1")).alias("paid_off"),
        )
    )


def walk_forward_backtest(rows: DataFrame, unknown: int = HORIZON_ROWS) -> DataFrame:
    """Each week of each symbol, predicted by a model trained on what was known before it.

    A week (from Monday, UTC) is tested whole. Its model learns from all earlier rows but the newest
    ``unknown``, whose labels come from rows of that week. The models of all weeks and
    symbols are one training run. Weeks whose train rows have a single label are left out.
    ``rows`` has labels and all features.
    """
    week = F.to_date(F.date_trunc("week", "event_timestamp")).alias("week_start")
    numbered = number_rows(rows, ["symbol"], "event_timestamp", day_bucket("event_timestamp"))
    numbered = materialize(numbered.select("symbol", week, "pos", "label", *FEATURES))
    weeks = materialize(
        numbered.groupBy("symbol", "week_start")
        .agg((F.min("pos") - unknown).alias("n_train"))
        .withColumn("model", F.concat_ws(" ", "week_start", "symbol"))
    )
    train = numbered.drop("week_start").join(weeks.where("n_train > 0"), "symbol").where("pos < n_train")
    sizes = materialize(class_weights(train, ["model"]).where("n_pos > 0 and n_neg > 0"))
    learned = train.join(sizes.select("model", "pos_weight"), "model").select(
        F.col("model").alias("symbol"),
        *FEATURES,
        "label",
        F.when(F.col("label") == 1, F.col("pos_weight")).otherwise(1.0).alias("weight"),
        F.lit(2**WHOLE).alias("fits_in"),
        F.lit(0).alias("checked_in"),
    )
    models = fit_classifier(materialize(learned))
    tested = numbered.join(weeks, ["symbol", "week_start"]).select(F.col("model").alias("symbol"), "label", *FEATURES)
    actual = F.when(F.col("label") == 1, CLASS_NAMES[1]).otherwise(CLASS_NAMES[0])
    found = classification_metrics(
        score_with_trees(tested, models), ["symbol"], F.col("predicted_class"), actual, CLASS_NAMES[1]
    ).withColumnRenamed("symbol", "model")
    return weeks.join(found, "model").select(
        "symbol",
        "week_start",
        F.col("n_train").cast("long").alias("n_train"),
        F.col("n").alias("n_test"),
        "tp",
        "fp",
        "fn",
        (F.col("n") - F.col("tp") - F.col("fp") - F.col("fn")).alias("tn"),
        "f1",
    )
