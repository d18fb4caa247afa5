"""A lasting feature store in which an upsert rewrites only the dates that its rows fall on.

A store is a folder. Each upsert writes the rows of the touched dates anew, in a folder of
its own that is partitioned by event date, and then appends to ``dates`` which folder now
holds which date. Readers follow ``dates``, so they find one current row per key without
compacting anything, never see half an upsert, and read only the dates asked for. Nothing
is overwritten or deleted: whoever reads while an upsert runs keeps the rows they started
with. A store takes one upsert at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.store import compact_feature_store
from candlewick.schema import FEATURE_ROW_SCHEMA
from candlewick.session import use_utc

_DATES = "event_date string, folder string, version long"
#: The date under which rows without an event time are kept.
NO_DATE = "none"


def _places(spark: SparkSession, path: str) -> dict[str, tuple[str, int]]:
    """The folder that holds each date, and the upsert that wrote it; one entry per calendar day."""
    try:
        dates = spark.read.schema(_DATES).parquet(f"{path}/dates")
        newest = dates.groupBy("event_date").agg(F.max(F.struct("version", "folder")).alias("at")).collect()
    except AnalysisException:
        return {}  # nothing has been stored yet
    return {x["event_date"]: (x["at"]["folder"], x["at"]["version"]) for x in newest}


def _rows_of(spark: SparkSession, path: str, places: dict[str, tuple[str, int]], dates: Sequence[str]) -> DataFrame:
    folders = [f"{path}/{places[x][0]}/event_date={x}" for x in dates if x in places]
    if not folders:
        return spark.createDataFrame([], FEATURE_ROW_SCHEMA)
    return spark.read.schema(FEATURE_ROW_SCHEMA).parquet(*folders)


def read_features(spark: SparkSession, path: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """The current row of each symbol and event time, for the UTC dates from ``first`` to ``last``.

    Dates are written ``yyyy-mm-dd``. Without either, rows that have no event time are included.
    A store that holds nothing yet has no rows.
    """
    places = _places(use_utc(spark), path)
    dated = first is not None or last is not None
    wanted = [
        x for x in sorted(places)
        if not dated or x != NO_DATE and (first is None or x >= first) and (last is None or x <= last)
    ]
    return _rows_of(spark, path, places, wanted)


def upsert_features(rows: DataFrame, path: str) -> list[str]:
    """Merge feature rows into the store at ``path`` and return the dates that were rewritten.

    Per symbol and event time the row with the greatest ``created_timestamp`` stays, wherever
    it comes from, so a late upsert of old rows changes nothing and a repeated one is harmless.
    """
    spark = use_utc(rows.sparkSession)
    date = F.coalesce(F.to_date("event_timestamp").cast("string"), F.lit(NO_DATE))
    touched = sorted(x[0] for x in rows.select(date).distinct().collect())
    if not touched:
        return []
    places = _places(spark, path)
    stored = _rows_of(spark, path, places, touched)
    merged = compact_feature_store(stored.unionByName(rows.select(*stored.columns)))
    folder = f"rows-{uuid.uuid4().hex[:12]}"
    dated = merged.withColumn("event_date", date)
    # Clustered by date, a date has few files; large dates are split over tasks.
    dated.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(f"{path}/{folder}")
    version = 1 + max((number for _, number in places.values()), default=0)
    entries = spark.createDataFrame([(x, folder, version) for x in touched], _DATES)
    entries.coalesce(1).write.mode("append").parquet(f"{path}/dates")
    return touched
