"""Time-ordered splits: train/test per symbol and expanding validation folds.

Positions come from the two-pass numbering in :mod:`candlewick.operators.series`,
so no task holds a whole symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.series import number_rows

TRAIN_SHARE = 0.8
N_FOLDS = 3


def day_bucket(ts: str) -> F.Column:
    return F.floor(F.unix_seconds(F.col(ts)) / 86_400)


def time_split(
    rows: DataFrame,
    keys: list[str] | None = None,
    order: str = "event_timestamp",
    bucket: F.Column | None = None,
    share: float = TRAIN_SHARE,
) -> DataFrame:
    """Add ``position`` (zero-based, in ``order``) and ``split``: the first
    ``floor(share * n)`` rows of each series are 'train', the others 'test'.

    Series where either side would be empty are left out (see :func:`split_rejects`).
    """
    keys = keys or ["symbol"]
    bucket = bucket if bucket is not None else day_bucket(order)
    numbered = number_rows(rows, keys, order, bucket, pos="_pos", total="_n")
    n_train = F.floor(F.col("_n") * F.lit(share))
    return (
        numbered.where((n_train > 0) & (n_train < F.col("_n")))
        .withColumn("split", F.when(F.col("_pos") < n_train, "train").otherwise("test"))
        .withColumn("position", F.col("_pos").cast("int"))
        .drop("_pos", "_n")
    )


def split_rejects(rows: DataFrame, keys: list[str] | None = None, share: float = TRAIN_SHARE) -> DataFrame:
    """Series whose train or test side would be empty, with their row count."""
    keys = keys or ["symbol"]
    counts = rows.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    n_train = F.floor(F.col("n_rows") * F.lit(share))
    return counts.where((n_train == 0) | (n_train >= F.col("n_rows")))


def require_time_order(split: DataFrame, keys: list[str] | None = None, order: str = "event_timestamp") -> None:
    """Fail if a series has test rows that are not newer than all of its train rows."""
    ends = split.groupBy(*(keys or ["symbol"])).agg(
        F.max(F.when(F.col("split") == "train", F.col(order))).alias("last_train"),
        F.min(F.when(F.col("split") == "test", F.col(order))).alias("first_test"),
    )
    mixed = ends.where("last_train >= first_test").first()
    if mixed:
        raise ValueError(f"train and test times overlap: {mixed.asDict()}")


def expanding_folds(
    train: DataFrame, keys: list[str] | None = None, order: str = "event_timestamp", n_folds: int = N_FOLDS
) -> DataFrame:
    """Expanding-window folds: fold k validates on ``t = n // (folds + 1)`` rows from
    ``n - (folds - k) t`` and fits on every earlier row, with no gap."""
    keys = keys or ["symbol"]
    numbered = number_rows(train, keys, order, day_bucket(order), pos="_pos", total="_n")
    t = F.floor(F.col("_n") / F.lit(n_folds + 1))
    folds = numbered.where(t > 0).withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))))
    val_start = F.col("_n") - (F.lit(n_folds) - F.col("fold")) * t
    val_end = val_start + t
    role = F.when(F.col("_pos") < val_start, "fit").when(F.col("_pos") < val_end, "validate")
    return (
        folds.withColumn("role", role)
        .where(F.col("role").isNotNull())
        .withColumn("fold", F.col("fold").cast("int"))
        .drop("_pos", "_n")
    )


def class_weights(train: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Positive-class weight per series: negatives over positives, 1.0 without positives."""
    keys = keys or ["symbol"]
    counts = train.groupBy(*keys).agg(
        F.count_if(F.col("label") == 1).alias("n_pos"), F.count_if(F.col("label") == 0).alias("n_neg")
    )
    return counts.withColumn(
        "pos_weight",
        F.when(F.col("n_pos") == 0, F.lit(1.0)).otherwise(
            F.col("n_neg").cast("double") / F.col("n_pos").cast("double")
        ),
    )
