"""The feature store as tables: compaction, online snapshots, lookups and as-of joins.

The offline store is append-only; a key may be written again later. Every read takes
the newest write per ``(symbol, event_timestamp)``. Snapshots and lookups take the
newest event per symbol. All of these are aggregates with a partial step before the
shuffle, so a hot symbol costs one pre-aggregated row per task, not a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.safe import is_missing, nan_to_null
from candlewick.schema import CORE_FEATURES, FEATURES, FLOAT_FEATURES, OPTIONAL_FEATURES

KEY = ["symbol", "event_timestamp"]
# Time to live of an online feature row.
FEATURE_TTL_MINUTES = 75


def _clean_features(df: DataFrame, prefix: str = "") -> list[Column]:
    """Feature columns with NaN turned into null."""
    return [
        (nan_to_null(F.col(prefix + f)) if f in FLOAT_FEATURES else F.col(prefix + f)).alias(f)
        for f in FEATURES
    ]


def compact_feature_store(rows: DataFrame) -> DataFrame:
    """One current row per ``(symbol, event_timestamp)``: the greatest ``created_timestamp``.

    Identical repeated rows collapse; NaN becomes null. Idempotent: compacting the
    result again, or its union with the input, gives the same table.
    """
    picked = rows.groupBy(*KEY).agg(
        F.max_by(F.struct("created_timestamp", *FEATURES, "label"), "created_timestamp").alias("r")
    )
    return picked.select(
        *KEY, F.col("r.created_timestamp").alias("created_timestamp"), *_clean_features(picked, "r."),
        F.col("r.label").alias("label"),
    )


def materialize_online_features(
    rows: DataFrame, start: Column | None = None, end: Column | None = None
) -> DataFrame:
    """Each symbol's newest feature row with ``event_timestamp`` in ``[start, end]``.

    Equal to taking the newest event of the compacted store: the newest event's
    newest write wins. One aggregate keyed by symbol, no label.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("event_timestamp") >= start)
    if end is not None:
        cond = cond & (F.col("event_timestamp") <= end)
    picked = rows.where(cond).groupBy("symbol").agg(
        F.max_by(
            F.struct("event_timestamp", "created_timestamp", *FEATURES),
            F.struct("event_timestamp", "created_timestamp"),
        ).alias("r")
    )
    return picked.select(
        "symbol",
        F.col("r.event_timestamp").alias("event_timestamp"),
        F.col("r.created_timestamp").alias("created_timestamp"),
        *_clean_features(picked, "r."),
    )


def advance_snapshot(previous: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merge rows written since the previous snapshot's cutoff into it.

    Per symbol the newest by ``event_timestamp`` then ``created_timestamp`` over the
    previous row and the new rows; equal to a full rebuild.
    """
    cols = ["symbol", "event_timestamp", "created_timestamp", *FEATURES]
    return materialize_online_features(
        previous.select(*cols).unionByName(new_rows.select(*cols))
    )


def feature_completeness(snapshot: DataFrame) -> DataFrame:
    """Missing core features are errors, missing optional ones warnings."""

    def missing(names: list[str]) -> Column:
        return F.array_compact(F.array(*[F.when(is_missing(F.col(n).cast("double")), F.lit(n)) for n in names]))

    checked = snapshot.select(
        "symbol",
        missing(CORE_FEATURES).alias("missing_core"),
        missing(OPTIONAL_FEATURES).alias("missing_optional"),
    )
    return checked.withColumn(
        "status",
        F.when(F.size("missing_core") > 0, "error")
        .when(F.size("missing_optional") > 0, "warning")
        .otherwise("ok"),
    )


def expired(as_of: Column, event_ts: Column, ttl_minutes: int = FEATURE_TTL_MINUTES) -> Column:
    """True when ``as_of - event_ts`` is longer than the time to live."""
    return F.unix_micros(as_of) - F.unix_micros(event_ts) > F.lit(ttl_minutes * 60_000_000)


def lookup_features(
    rows: DataFrame, requests: DataFrame, as_of: Column, ttl_minutes: int = FEATURE_TTL_MINUTES
) -> DataFrame:
    """Current features for each requested symbol at ``as_of``.

    Unknown symbols and rows older than the time to live come back with null time and
    features; every request gets exactly one row.
    """
    snap = materialize_online_features(rows, end=as_of)
    joined = requests.select("symbol").distinct().join(snap, "symbol", "left")
    stale = F.col("event_timestamp").isNull() | expired(as_of, F.col("event_timestamp"), ttl_minutes)
    return joined.select(
        "symbol",
        F.when(~stale, F.col("event_timestamp")).alias("event_timestamp"),
        *[F.when(~stale, F.col(f)).alias(f) for f in FEATURES],
    )


def point_in_time_join(
    probes: DataFrame,
    features: DataFrame,
    probe_time: str = "probe_time",
    ttl_minutes: int = FEATURE_TTL_MINUTES,
    values: Sequence[str] = FEATURES,
) -> DataFrame:
    """For each probe, the newest feature row of its symbol at or before its time and
    at most ``ttl_minutes`` old (a left as-of join): its time and its ``values``.

    ``features`` must hold one row per ``(symbol, event_timestamp)`` (a compacted
    store). The timeline is cut into buckets one TTL wide; a feature row is placed in
    its own bucket and the next one, so each probe finds every candidate inside its
    own ``(symbol, bucket)``. Probes and candidates are then unioned and a running
    ``last`` picks the newest candidate: windows are bounded by the TTL, not by the
    length of a symbol's history, and no candidate pairs are formed.
    """
    ttl_us = ttl_minutes * 60_000_000
    probe_struct = F.struct(*[F.col(c) for c in probes.columns])
    probe_type = probes.select(probe_struct.alias("p")).schema["p"].dataType
    feats = features.select(
        "symbol",
        F.col("event_timestamp").alias("_t"),
        F.lit(0).alias("_side"),
        F.struct("event_timestamp", *values).alias("_feat"),
        F.lit(None).cast(probe_type).alias("_probe"),
    )
    bucket = F.floor(F.unix_micros("_t") / F.lit(ttl_us))
    feats = feats.withColumn("_bucket", F.explode(F.array(bucket, bucket + 1)))
    probe_rows = probes.select(
        "symbol",
        F.col(probe_time).alias("_t"),
        F.lit(1).alias("_side"),
        F.lit(None).cast(feats.schema["_feat"].dataType).alias("_feat"),
        probe_struct.alias("_probe"),
    ).withColumn("_bucket", F.floor(F.unix_micros("_t") / F.lit(ttl_us)))
    both = feats.unionByName(probe_rows)
    w = (
        Window.partitionBy("symbol", "_bucket")
        .orderBy("_t", "_side")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = both.withColumn("_match", F.last("_feat", ignorenulls=True).over(w)).where(
        F.col("_side") == 1
    )
    fresh = F.col("_match").isNotNull() & ~expired(
        F.col("_t"), F.col("_match.event_timestamp"), ttl_minutes
    )
    return matched.select(
        "_probe.*",
        F.when(fresh, F.col("_match.event_timestamp")).alias("event_timestamp"),
        *[F.when(fresh, F.col(f"_match.{f}")).alias(f) for f in values],
    )


def feature_freshness(snapshot: DataFrame, as_of: Column, ttl_minutes: int = FEATURE_TTL_MINUTES) -> DataFrame:
    """Age in minutes of each symbol's online row and whether it is within the TTL."""
    age = (F.unix_micros(as_of) - F.unix_micros("event_timestamp")).cast("double") / 60_000_000.0
    return snapshot.select(
        "symbol",
        "event_timestamp",
        age.alias("age_minutes"),
        ((age >= 0) & (age <= ttl_minutes)).alias("fresh"),
    )


def recent_feature_rows(compacted: DataFrame, n: int = 60) -> DataFrame:
    """Each symbol's newest ``n`` rows with rank 1 for the newest.

    The rank filter plans as a window group limit, which keeps only ``n`` rows per
    symbol in each task before the shuffle.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("event_timestamp").desc())
    return (
        compacted.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("symbol", "event_timestamp", F.col("rank").cast("int").alias("rank"), *FEATURES)
    )


def model_input_rows(compacted: DataFrame) -> DataFrame:
    """The ordered 15-value float input per row, or null with the first missing feature."""
    first_missing = F.coalesce(
        *[F.when(is_missing(F.col(f).cast("double")), F.lit(f)) for f in FEATURES]
    )
    vector = F.array(*[F.col(f).cast("float") for f in FEATURES])
    return compacted.select(
        *KEY,
        F.when(first_missing.isNull(), vector).alias("features"),
        first_missing.alias("missing_feature"),
    )


def training_set(rows: DataFrame) -> DataFrame:
    """Latest write per key with a label and all 15 features present; an empty store is an error."""
    if rows.isEmpty():
        raise ValueError("no labelled rows: the feature store is empty")
    compacted = compact_feature_store(rows)
    cond = F.col("label").isNotNull()
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    return compacted.where(cond)
