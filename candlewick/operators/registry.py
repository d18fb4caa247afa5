"""The model registry as views over the append-only run log.

A run is promoted when its holdout F1 is strictly above the standing champion's
(0.0 with no champion); ties are rejected. The champion, its version number and the
archive are derived from the replayed decisions instead of being stored as state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.series import number_rows
from candlewick.schema import FEATURES


def promotion_decisions(runs: DataFrame) -> DataFrame:
    """Replay the champion-challenger gate per model scope in run order.

    A run without an F1 gets no decision and changes nothing. For the others the
    champion F1 is the best F1 of earlier decided runs, or 0.0.
    """
    f1 = F.col("metrics.f1")
    w = (
        Window.partitionBy("model_scope")
        .orderBy("created_at", "run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    champion = F.coalesce(F.max(f1).over(w), F.lit(0.0))
    return runs.select(
        "run_id",
        "model_scope",
        "created_at",
        f1.alias("f1"),
        F.when(f1.isNotNull(), champion).alias("champion_f1"),
        F.when(f1.isNull(), F.lit(None).cast("string"))
        .when(f1 > champion, "promoted")
        .otherwise("rejected")
        .alias("decision"),
    )


def current_champion(decisions: DataFrame) -> DataFrame:
    """Per scope with a promotion: the last promoted run, its version and the archive size."""
    agg = decisions.groupBy("model_scope").agg(
        F.max_by(
            F.struct("run_id", "f1", "created_at"),
            F.when(F.col("decision") == "promoted", F.struct("created_at", "run_id")),
        ).alias("champ"),
        F.count_if(F.col("decision") == "promoted").alias("n_promoted"),
        F.count_if(F.col("decision").isNotNull()).alias("n_decided"),
    )
    return agg.where(F.col("n_promoted") > 0).select(
        "model_scope",
        F.col("champ.run_id").alias("champion_run_id"),
        F.col("n_promoted").cast("int").alias("model_version"),
        F.col("champ.f1").alias("champion_f1"),
        F.col("champ.created_at").alias("promoted_at"),
        (F.col("n_decided") - 1).cast("long").alias("n_archived"),
    )


def run_history_summary(runs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per scope: runs by state, promotions, median and best F1, first and last run."""
    joined = runs.select("run_id", "model_scope", "state", "created_at", F.col("metrics.f1").alias("f1")).join(
        decisions.select("run_id", "decision"), "run_id", "left"
    )
    return joined.groupBy("model_scope").agg(
        F.count("*").alias("n_runs"),
        F.count_if(F.col("state") == "finished").alias("n_finished"),
        F.count_if(F.col("state") == "crashed").alias("n_crashed"),
        F.count_if(F.col("decision") == "promoted").alias("n_promoted"),
        F.median("f1").alias("median_f1"),
        F.max("f1").alias("best_f1"),
        F.min("created_at").alias("first_run"),
        F.max("created_at").alias("last_run"),
    )


def drift_baseline(champions: DataFrame, train_rows: DataFrame, share: float = 0.8) -> DataFrame:
    """Per champion: the train side of its symbol's training rows at promotion time.

    Rows with ``event_timestamp <= promoted_at``, n of them in time order; the first
    ``floor(share * n)`` are kept with their 15 features.
    """
    cands = train_rows.join(
        champions.select(F.col("model_scope").alias("symbol"), "champion_run_id", "promoted_at"),
        "symbol",
    ).where(F.col("event_timestamp") <= F.col("promoted_at"))
    numbered = number_rows(
        cands,
        ["champion_run_id"],
        "event_timestamp",
        F.floor(F.unix_seconds("event_timestamp") / 86_400),
        pos="_pos",
        total="_n",
    )
    return numbered.where(F.col("_pos") < F.floor(F.col("_n") * F.lit(share))).select(
        "champion_run_id", "symbol", "event_timestamp", *FEATURES
    )
