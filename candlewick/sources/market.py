"""Market-wide and per-coin responses to tidy tables.

Bodies arrive as JSON text with the dirt of a live feed: error statuses, truncated
bodies, missing objects, numbers written as text. Each parser reads the body under a
declared schema, keeps only usable values and never fails the job on a bad body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.time import millis_to_timestamp

MOOD_SCHEMA = "struct<data: array<struct<timestamp: string, value: string>>>"
MARKET_CHART_SCHEMA = "struct<market_caps: array<array<double>>>"


def mood_entries(index_responses: DataFrame) -> DataFrame:
    """Every usable entry of the mood-index responses, with its place in its response.

    Entries with a missing or non-numeric timestamp or value are ignored.
    """
    return (
        index_responses.where((F.col("endpoint") == "mood_index") & (F.col("http_status") == 200))
        .select(
            "response_id",
            "fetched_at",
            F.posexplode(F.from_json("body", MOOD_SCHEMA)["data"]).alias("pos", "entry"),
        )
        .select(
            "response_id",
            "fetched_at",
            "pos",
            F.trim(F.col("entry.timestamp")).try_cast("long").alias("epoch_s"),
            F.trim(F.col("entry.value")).try_cast("double").alias("value"),
        )
        .where(F.col("epoch_s").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))
        .withColumn("date", F.to_date(F.timestamp_seconds("epoch_s")))
    )


def parse_sentiment(index_responses: DataFrame) -> DataFrame:
    """One mood-index value per UTC date.

    Within a response the first usable entry of a date wins; across responses the
    newest response holding the date wins (greatest ``fetched_at``, then
    ``response_id``). One aggregate, keyed by date, with a partial pre-aggregation per task.
    """
    best = mood_entries(index_responses).groupBy("date").agg(
        F.max_by(
            F.struct("value", "response_id"),
            F.struct("fetched_at", "response_id", (-F.col("pos")).alias("first")),
        ).alias("pick")
    )
    return best.select(
        "date",
        F.col("pick.value").alias("fear_greed"),
        F.col("pick.response_id").alias("response_id"),
    )


def market_cap_samples(coin_responses: DataFrame) -> DataFrame:
    """All ``[epoch ms, cap]`` pairs of market-chart responses, with the fetch time."""
    charts = coin_responses.where(
        (F.col("endpoint") == "market_chart") & (F.col("http_status") == 200)
    )
    pairs = charts.select(
        "response_id",
        "symbol",
        "fetched_at",
        F.posexplode(F.from_json("body", MARKET_CHART_SCHEMA)["market_caps"]).alias(
            "position", "pair"
        ),
    )
    sample_time = millis_to_timestamp(F.get(F.col("pair"), 0).cast("long"))
    return pairs.select(
        "response_id",
        "symbol",
        "fetched_at",
        F.col("position").cast("int").alias("position"),
        sample_time.alias("sample_time"),
        F.to_date(sample_time).alias("sample_date"),
        F.get(F.col("pair"), 1).alias("market_cap"),
    ).where(F.col("sample_time").isNotNull())


def parse_market_caps(coin_responses: DataFrame) -> DataFrame:
    """Dated market-cap samples, one row per pair of every market-chart response."""
    return market_cap_samples(coin_responses).select(
        "response_id", "symbol", "position", "sample_time", "sample_date", "market_cap"
    )


def parse_dominance(index_responses: DataFrame) -> DataFrame:
    """Market-share percentages per response and coin code.

    Only JSON numbers count; text such as ``n/a``, nulls and missing objects give no row.
    The body is parsed as a variant so a number and a numeric string stay distinct.
    """
    shares = index_responses.where(
        (F.col("endpoint") == "global") & (F.col("http_status") == 200)
    ).select(
        "response_id",
        "fetched_at",
        F.explode(
            F.try_variant_get(
                F.try_parse_json("body"), "$.data.market_cap_percentage", "map<string,variant>"
            )
        ).alias("code", "v"),
    )
    kind = F.schema_of_variant("v")
    is_number = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    return shares.where(is_number).select(
        "response_id",
        "fetched_at",
        "code",
        F.try_variant_get("v", "$", "double").alias("share"),
    )


def parse_daily_prices(coin_responses: DataFrame) -> DataFrame:
    """Daily USD prices from history responses, marking the current row per symbol and date.

    ``is_current`` picks, among rows with a price, the greatest ``fetched_at`` then
    ``response_id`` of each ``(symbol, price_date)``.
    """
    rows = coin_responses.where(
        (F.col("endpoint") == "history") & (F.col("http_status") == 200)
    ).select(
        "response_id",
        "symbol",
        "fetched_at",
        F.try_to_date(
            F.regexp_extract("request", r"(?:^|&)date=([0-9]{2}-[0-9]{2}-[0-9]{4})", 1),
            "dd-MM-yyyy",
        ).alias("price_date"),
        F.try_variant_get(
            F.try_parse_json("body"), "$.market_data.current_price.usd", "double"
        ).alias("price_usd"),
    )
    current = (
        rows.where(F.col("price_usd").isNotNull())
        .groupBy("symbol", "price_date")
        .agg(F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("cur_id"))
    )
    return rows.join(
        current.select(F.col("cur_id").alias("response_id"), F.lit(True).alias("is_current")),
        "response_id",
        "left",
    ).select(
        "response_id",
        "symbol",
        "price_date",
        "price_usd",
        F.coalesce("is_current", F.lit(False)).alias("is_current"),
    )


def current_daily_prices(coin_responses: DataFrame) -> DataFrame:
    """``(symbol, price_date, price_usd)`` for the current row of each symbol and date."""
    return (
        parse_daily_prices(coin_responses)
        .where("is_current")
        .select("symbol", "price_date", "price_usd")
    )
