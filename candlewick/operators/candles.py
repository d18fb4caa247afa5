"""Landed candle snapshots to one clean series per symbol, plus data-quality views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.safe import is_missing
from candlewick.functions.time import interval_ms
from candlewick.schema import CANDLE_VALUES

SERIES_KEYS = ["symbol", "bar_interval"]
BAR_KEYS = ["symbol", "bar_interval", "open_time"]


def has_missing_value(df: DataFrame) -> F.Column:
    """True when any of open, high, low, close or volume is null or NaN."""
    out = F.lit(False)
    for c in CANDLE_VALUES:
        out = out | is_missing(c)
    return out


def is_unfinished(open_time="open_time", bar_interval="bar_interval", fetched_at="fetched_at"):
    """A bar still open when it was fetched: ``open_time + bar length > fetched_at`` in ms."""
    return (F.col(open_time) + interval_ms(bar_interval)) > F.unix_millis(F.col(fetched_at))


def clean_candles(snapshots: DataFrame) -> DataFrame:
    """Merge every landed snapshot into one clean row per bar; the newest snapshot wins.

    Drops rows with a missing value and bars unfinished at fetch time, then keeps per
    ``(symbol, bar_interval, open_time)`` the row with the greatest ``fetched_at``, then
    ``snapshot_id``, then the lowest ``seq``. The pick is an aggregate (``max_by`` on a
    total order), so the result ignores row order and file split, repeated rows
    collapse, and each task pre-aggregates before the shuffle.
    """
    good = snapshots.where(~has_missing_value(snapshots) & ~is_unfinished())
    picked = good.groupBy(*BAR_KEYS).agg(
        F.max_by(
            F.struct(*CANDLE_VALUES, "snapshot_id", "fetched_at"),
            F.struct("fetched_at", "snapshot_id", (-F.col("seq")).alias("first_seq")),
        ).alias("row")
    )
    return picked.select(*BAR_KEYS, *[F.col(f"row.{c}").alias(c) for c in CANDLE_VALUES],
                         F.col("row.snapshot_id").alias("snapshot_id"),
                         F.col("row.fetched_at").alias("fetched_at"))


def quarantine_bad_candles(snapshots: DataFrame) -> DataFrame:
    """Landed rows that fail the null check, with ``Null value in <first bad column>``."""
    reason = F.coalesce(
        *[F.when(is_missing(c), F.lit(f"Null value in {c}")) for c in CANDLE_VALUES]
    )
    return snapshots.select(
        "snapshot_id", "seq", "symbol", "open_time", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def validate_candles(snapshots: DataFrame) -> DataFrame:
    """Strict mode: fail the batch on the first row with a missing value.

    The check sits in a filter, so column pruning cannot remove it; the error names
    the snapshot, sequence number, symbol and column of an offending row.
    """
    reason = F.coalesce(
        *[F.when(is_missing(c), F.lit(f"Null value in {c}")) for c in CANDLE_VALUES]
    )
    message = F.concat(
        reason,
        F.lit(" at snapshot "),
        F.col("snapshot_id").cast("string"),
        F.lit(" seq "),
        F.coalesce(F.col("seq").cast("string"), F.lit("?")),
        F.lit(" symbol "),
        F.coalesce(F.col("symbol"), F.lit("?")),
    )
    return snapshots.where(F.when(reason.isNull(), F.lit(True)).otherwise(F.raise_error(message)))


def read_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Every row of each symbol's newest snapshot (greatest ``snapshot_id`` as text).

    The newest id per symbol is a tiny aggregate joined back on ``(symbol,
    snapshot_id)``; with snapshots stored partitioned by id the join prunes files.
    """
    newest = snapshots.groupBy("symbol").agg(F.max("snapshot_id").alias("snapshot_id"))
    return snapshots.join(newest, ["symbol", "snapshot_id"], "left_semi").select(*snapshots.columns)


def candle_revisions(snapshots: DataFrame) -> DataFrame:
    """Per series: bars, bars landed in several snapshots, bars revised, unfinished rows."""
    good = snapshots.where(~has_missing_value(snapshots))
    per_bar = good.groupBy(*BAR_KEYS).agg(
        F.count_distinct("snapshot_id").alias("n_snap"),
        F.count_distinct(*[F.col(c) for c in CANDLE_VALUES]).alias("n_values"),
    )
    bars = per_bar.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("n_bars"),
        F.count_if(F.col("n_snap") >= 2).alias("n_multi"),
        F.count_if(F.col("n_values") >= 2).alias("n_revised"),
    )
    unfinished = (
        good.where(is_unfinished())
        .select(*SERIES_KEYS, "snapshot_id", "open_time")
        .distinct()
        .groupBy(*SERIES_KEYS)
        .agg(F.count("*").alias("n_unfinished"))
    )
    return bars.join(unfinished, SERIES_KEYS, "left").select(
        *SERIES_KEYS,
        "n_bars",
        "n_multi",
        "n_revised",
        F.coalesce("n_unfinished", F.lit(0)).cast("long").alias("n_unfinished"),
    )
