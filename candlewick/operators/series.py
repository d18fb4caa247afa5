"""Row positions and chunked windows for long time series.

A window partitioned by series key puts a whole series into one task. That is fine
for thousands of short series, but one symbol may carry a third of all rows, so the
feature and label windows run on chunks instead:

1. :func:`number_rows` numbers each series in two passes: a count per
   ``(series, time bucket)``, a running sum over those small counts, then a
   ``row_number`` inside each bucket plus its offset. No task sees a whole series.
2. :func:`chunk_with_halo` cuts the numbered rows into chunks of ``chunk_rows`` and
   copies the last ``back`` rows of each chunk into the next one (and the first
   ``ahead`` rows into the previous one), so row frames that reach that far are exact
   inside every chunk. Copies are flagged and dropped after the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.session import materialize

# Rows per bucket in the first numbering pass: one UTC day of the bar's time.
DAY_MS = 86_400_000
# Rows in a range of a running sum.
RANGE_ROWS = 500_000


def number_rows(
    df: DataFrame,
    keys: list[str],
    order: str,
    bucket: Column,
    pos: str = "pos",
    total: str | None = None,
) -> DataFrame:
    """Add a zero-based position ``pos`` per series (``keys``) in ``order``.

    ``order`` must be unique within a series. ``bucket`` must be non-decreasing in
    ``order`` (a time floor). With ``total`` set, also add the series length.
    """
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*keys, "_bucket").agg(F.count("*").alias("_count"))
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    offsets = counts.select(
        *keys,
        "_bucket",
        F.coalesce(
            F.sum("_count").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        *([F.sum("_count").over(Window.partitionBy(*keys)).alias(total)] if total else []),
    )
    joined = tagged.join(offsets, [*keys, "_bucket"])
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(order)
    return joined.withColumn(pos, F.row_number().over(in_bucket) - 1 + F.col("_offset")).drop(
        "_bucket", "_offset"
    )


def chunk_with_halo(
    df: DataFrame, pos: str, chunk_rows: int, back: int = 0, ahead: int = 0
) -> DataFrame:
    """Assign ``chunk`` = pos // chunk_rows and copy edge rows into neighbour chunks.

    Adds ``chunk`` and ``halo`` (true on copies). ``back`` and ``ahead`` must not exceed
    ``chunk_rows``.
    """
    if back > chunk_rows or ahead > chunk_rows:
        raise ValueError("a halo cannot exceed a chunk")
    p = F.col(pos)
    own = F.floor(p / chunk_rows)
    offset = p % chunk_rows
    targets = F.array(
        F.struct(own.alias("chunk"), F.lit(False).alias("halo")),
        F.when(offset >= chunk_rows - back, F.struct((own + 1).alias("chunk"), F.lit(True).alias("halo"))),
        F.when((offset < ahead) & (own > 0), F.struct((own - 1).alias("chunk"), F.lit(True).alias("halo"))),
    )
    return (
        df.withColumn("_target", F.explode(F.array_compact(targets)))
        .withColumn("chunk", F.col("_target.chunk"))
        .withColumn("halo", F.col("_target.halo"))
        .drop("_target")
    )


def running_sums(df: DataFrame, keys: list[str], order: str, cols: list[str], range_rows: int = RANGE_ROWS) -> DataFrame:
    """Running sums of ``cols`` per group in ``order``, without a window over a group.

    ``df`` holds one row per ``(keys, order)``. All rows are cut into ranges of about
    ``range_rows`` in the order of group and value, so more data makes more ranges and not
    longer ones. The ranges' totals get a running sum, and a window inside each range adds its
    own. Adds ``cum_<col>`` (sum over rows with ``order`` up to this one) and ``total_<col>``
    (the group's total). The ranges are written before they are used: a second pass could
    draw other borders.
    """
    df = materialize(df)
    ranges = max(1, -(-df.count() // range_rows))
    # Keys are joined as one struct, in which nulls are equal.
    tagged = df.repartitionByRange(ranges, *keys, order).select("*", F.struct(*keys).alias("_key"), F.spark_partition_id().alias("_b"))
    tagged = materialize(tagged)
    sums = tagged.groupBy("_key", "_b").agg(*[F.sum(c).alias(c) for c in cols])
    before = Window.partitionBy("_key").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("_key")
    offsets = sums.select(
        "_key",
        "_b",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_off_{c}") for c in cols],
        *[F.sum(c).over(whole).alias(f"total_{c}") for c in cols],
    )
    joined = tagged.join(offsets, ["_key", "_b"])
    inside = Window.partitionBy("_key", "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        *[c for c in df.columns],
        *[(F.sum(c).over(inside) + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in cols],
        *[F.col(f"total_{c}") for c in cols],
    )
