"""History pages read on the workers, and series completed from them."""

import datetime as dt
import json

from pyspark.sql import functions as F

from candlewick import jobs
from candlewick.plans.history_job import complete_history, filled_snapshot
from candlewick.sources import tables

STEP = 900_000
AS_OF = "2026-01-03T00:00:00Z"
END = int(dt.datetime(2026, 1, 3, tzinfo=dt.timezone.utc).timestamp() * 1000)


def page(first: int, count: int, price: float) -> str:
    """A made-up exchange page of ``count`` bars."""
    return json.dumps([[first + i * STEP, *[str(price)] * 4, "1", 0, "1", 1, "1", "1", "0"] for i in range(count)])


def test_gaps_are_filled_once_and_stored_bars_stay(spark, sf001):
    as_of = F.lit("2026-03-30T00:00:00Z").cast("timestamp")
    snapshots, responses = tables.candle_snapshots(spark, sf001), tables.price_responses(spark, sf001)
    first = jobs.backfill_history(spark, sf001)
    landed = filled_snapshot(first, as_of)
    assert landed.count() > 0
    second = complete_history(snapshots.unionByName(landed), responses, as_of).series
    assert second.where("filled_from = 'page'").count() == 0
    assert first.drop("filled_from").exceptAll(second.drop("filled_from")).count() == 0
    assert {x["count"] for x in first.groupBy("symbol").count().collect()} == {8640}
