"""Complete candle series from the exchange's history pages."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.time import interval_ms
from candlewick.operators.candles import clean_candles
from candlewick.schema import CANDLE_SNAPSHOT_SCHEMA, CANDLE_VALUES
from candlewick.session import materialize
from candlewick.sources.prices import BACKFILL_DAYS, classify_responses, rejected_responses
from candlewick.streaming.candles import finished_candles

RESPONSE = (
    "response_id long, source string, symbol string, coin_id string, request string, "
    "fetched_at timestamp, http_status int, body string"
)


class History(NamedTuple):
    """``series``: every slot of every symbol; ``unusable``: the pages that gave no bars, and why."""

    series: DataFrame
    unusable: DataFrame


def read_pages(plan: DataFrame, read_page: Callable[[str, int, int, int], tuple[int, str]], interval: str = "15m") -> DataFrame:
    """Fetch every planned request on the workers and return raw exchange responses.

    ``plan`` comes from :func:`candlewick.sources.prices.plan_ingest_requests`. ``read_page`` takes
    the symbol, first and last epoch ms and the row limit, and returns a status and a body; it
    runs once per planned page, so a failed page costs a retry of its own task only. Response ids
    follow from the request. Save the result before using it twice, or pages are fetched again.
    """

    def fetched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            pages = [read_page(x.symbol, int(x.start_ms), int(x.end_ms), int(x.limit)) for x in frame.itertuples()]
            yield frame.assign(
                http_status=[status for status, _ in pages],
                body=[body for _, body in pages],
                fetched_at=pd.Timestamp.now("UTC"),
            )[["symbol", "start_ms", "limit", "fetched_at", "http_status", "body"]]

    # Requests are few and slow, and keep their number of tasks however small the plan is.
    spread = plan.repartition(plan.sparkSession.sparkContext.defaultParallelism, "symbol", "start_ms")
    pages = spread.mapInPandas(
        fetched, "symbol string, start_ms long, limit int, fetched_at timestamp, http_status int, body string"
    )
    request = F.format_string("symbol=%s&interval=%s&limit=%d&startTime=%d", F.replace("symbol", F.lit("-")), F.lit(interval), "limit", "start_ms")
    return pages.select(
        F.xxhash64("symbol", "start_ms", "fetched_at").alias("response_id"),
        F.lit("exchange").alias("source"),
        "symbol",
        F.lit(None).cast("string").alias("coin_id"),
        request.alias("request"),
        "fetched_at",
        "http_status",
        "body",
    )


def complete_history(
    snapshots: DataFrame, responses: DataFrame, as_of: Column, interval: str = "15m", days: int = BACKFILL_DAYS
) -> History:
    """Each symbol's bar for every slot of the ``days`` before ``as_of``, stored ones first.

    A slot without a stored bar takes the page bar of the newest fetch (``filled_from`` is
    ``page``), and without either its values are null: nothing is interpolated. Every symbol
    with a bar of any time has all slots.
    """
    of_interval = F.col("bar_interval") == interval
    classified = materialize(classify_responses(responses).drop("body"))
    stored = clean_candles(snapshots.where(of_interval)).select("symbol", "open_time", F.struct(*CANDLE_VALUES).alias("stored"))
    page = finished_candles(classified).where(of_interval).select("symbol", "open_time", F.struct(*CANDLE_VALUES).alias("page"))
    bars = materialize(
        stored.withColumn("page", F.lit(None).cast(page.schema["page"].dataType))
        .unionByName(page.withColumn("stored", F.lit(None).cast(stored.schema["stored"].dataType)))
        .groupBy("symbol", "open_time")
        .agg(F.max("stored").alias("stored"), F.max("page").alias("page"))
    )
    step = interval_ms(F.lit(interval))
    end, span = F.unix_millis(as_of), F.lit(days * 86_400_000)
    first = F.ceil((end - span) / step) * step
    slots = bars.select("symbol").distinct().withColumn("open_time", F.explode(F.sequence(first, end - 1, step)))
    value = F.coalesce("stored", "page")
    series = slots.join(bars, ["symbol", "open_time"], "left").select(
        "symbol",
        "open_time",
        *[value[x].alias(x) for x in CANDLE_VALUES],
        F.when(F.col("stored").isNotNull(), "stored").when(F.col("page").isNotNull(), "page").alias("filled_from"),
    )
    return History(series, rejected_responses(classified))


def filled_snapshot(series: DataFrame, as_of: Column, interval: str = "15m") -> DataFrame:
    """The bars that came from pages, as a snapshot to land beside the others.

    It counts as fetched at ``as_of``, so that any later fetch of a bar wins.
    """
    step = interval_ms(F.lit(interval))
    extra = {
        "snapshot_id": F.concat(F.date_format(as_of, "yyyyMMdd'T'HHmmss'Z'"), F.lit("_history")),
        # A bar that ends after ``as_of`` was finished when its page was fetched, too.
        "fetched_at": F.greatest(as_of, F.timestamp_millis(F.col("open_time") + step)),
        "source": F.lit("exchange"),
        "bar_interval": F.lit(interval),
        "seq": (F.col("open_time") / step).cast("int"),
    }
    return series.where("filled_from = 'page'").select(
        *[extra.get(x.name, F.col(x.name)).cast(x.dataType).alias(x.name) for x in CANDLE_SNAPSHOT_SCHEMA]
    )
