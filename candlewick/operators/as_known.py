"""Features of every candle as they could first be computed, without later revisions.

Each series is replayed in the order in which its data was fetched. What a fetch brought is
put into the series as known so far, and the bars it brought first get their features from
that state. The replay only carries running averages and daily values; the row windows of
the new bars are computed by the same code as for whole series.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.time import utc_date_of_millis
from candlewick.operators.candles import has_missing_value, is_unfinished
from candlewick.operators.context import DEFAULT_DOMINANCE, DOMINANCE_RANGE, NEUTRAL_MOOD
from candlewick.operators.features import BACK_ROWS, RSI_ALPHA, RSI_SPAN, SERIES_KEYS, price_features, rsi_value
from candlewick.schema import CANDLE_VALUES, FEATURES
from candlewick.session import materialize
from candlewick.sources.market import market_cap_samples, mood_entries, parse_dominance

DAY_MS = 86_400_000
#: Relative difference above which two values of a feature count as different.
TOLERANCE = 1e-6

EVENT = ["symbol", "at", "kind", "time", "value", *CANDLE_VALUES]
KNOWN = (
    "symbol string, bar_interval string, open_time long, open double, high double, low double, close double, "
    "volume double, at long, place long, fresh boolean, gain_avg double, loss_avg double, "
    "fear_greed double, market_cap_change_24h double, btc_dominance double"
)


def _changes(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Rows that differ in ``values`` from the fetch before (column ``at``) of the same keys."""
    w = Window.partitionBy(*keys).orderBy("at")
    value = F.struct(*values)
    return rows.withColumn("before", F.lag(value).over(w)).where(~F.col("before").eqNullSafe(value)).drop("before")


def fetch_events(
    snapshots: DataFrame, index_responses: DataFrame, coin_responses: DataFrame, bar_interval: str
) -> DataFrame:
    """What each fetch changed for each symbol: bars, candle dates, mood, market caps and shares.

    Fetches that repeat what was known leave no row, so the events grow with the bars and
    their revisions, not with how often they were read.
    """
    at = F.unix_micros("fetched_at").alias("at")
    good = snapshots.where(~has_missing_value(snapshots) & ~is_unfinished())
    bars = (
        good.where(F.col("bar_interval") == bar_interval)
        .select("symbol", F.col("open_time").alias("time"), at, "snapshot_id", "seq", *CANDLE_VALUES)
        # One shuffle serves both the choice within a fetch and the comparison between fetches.
        .repartition("symbol", "time")
        .groupBy("symbol", "time", "at")
        .agg(F.max_by(F.struct(*CANDLE_VALUES), F.struct("snapshot_id", -F.col("seq"))).alias("bar"))
        .select("symbol", "time", "at", "bar.*")
    )
    dates = good.groupBy("symbol", utc_date_of_millis("open_time").alias("date")).agg(
        F.unix_micros(F.min("fetched_at")).alias("at")
    )
    dates = materialize(dates)

    mood = mood_entries(index_responses).groupBy("date", at).agg(
        F.max_by("value", F.struct("response_id", -F.col("pos"))).alias("value")
    )
    mood = _changes(mood, ["date"], ["value"]).join(dates.select("symbol", "date"), "date")

    newest = F.struct("sample_time", "fetched_at", "response_id")
    caps = (
        market_cap_samples(coin_responses)
        .where(F.col("market_cap").isNotNull())
        .groupBy("symbol", F.col("sample_date").alias("date"), at)
        .agg(F.max_by("market_cap", newest).alias("value"), F.max(newest).alias("order"))
    )
    # A later fetch may bring an earlier sample of the day, which doesn't count.
    so_far = Window.partitionBy("symbol", "date").orderBy("at")
    caps = caps.withColumn("best", F.max("order").over(so_far)).where("order = best")
    caps = _changes(caps, ["symbol", "date"], ["value"])

    shares = parse_dominance(index_responses).groupBy("code", at).agg(
        F.max_by("share", "response_id").alias("value")
    )
    symbols = dates.select("symbol", F.lower(F.substring_index("symbol", "-", 1)).alias("code")).distinct()
    shares = _changes(shares, ["code"], ["value"]).join(symbols, "code")

    day = F.unix_date("date").cast("long").alias("time")
    parts = [
        _changes(bars, ["symbol", "time"], CANDLE_VALUES).withColumn("kind", F.lit("bar")),
        dates.select("symbol", "at", day, F.lit("date").alias("kind")),
        mood.select("symbol", "at", day, "value", F.lit("mood").alias("kind")),
        caps.select("symbol", "at", day, "value", F.lit("cap").alias("kind")),
        shares.select("symbol", "at", "value", F.lit("share").alias("kind")),
    ]
    events = parts[0]
    for part in parts[1:]:
        events = events.unionByName(part, allowMissingColumns=True)
    return events.select(*EVENT)


class KnownSeries:
    """One symbol's bars and daily values as known after the fetches put in so far."""

    def __init__(self) -> None:
        self.times: list[int] = []
        self.bars: list[tuple] = []
        self.averages: list[tuple[float, float] | None] = []
        self.dates: list[int] = []
        self.mood: dict[int, float] = {}
        self.caps: dict[int, float] = {}
        self.cap_days: list[int] = []
        self.share: float | None = None

    def put(self, events: list[tuple]) -> list[int]:
        """Take in what one fetch brought; returns the places of bars not known before."""
        fresh, changed = [], []
        for kind, time, value, *bar in events:
            if kind == "bar":
                time = int(time)
                place = bisect_left(self.times, time)
                if place == len(self.times) or self.times[place] != time:
                    self.times.insert(place, time)
                    self.bars.insert(place, None)
                    self.averages.insert(place, None)
                    fresh.append(time)
                self.bars[place] = tuple(bar)
                changed.append(time)
            elif kind == "date":
                insort(self.dates, int(time))
            elif kind == "mood":
                self.mood[int(time)] = value
            elif kind == "cap":
                if int(time) not in self.caps:
                    insort(self.cap_days, int(time))
                self.caps[int(time)] = value
            else:
                self.share = value
        if changed:
            self._average(bisect_left(self.times, min(changed)), bisect_left(self.times, max(changed)))
        return [bisect_left(self.times, x) for x in sorted(fresh)]

    def _average(self, first: int, last: int) -> None:
        """Carry the averages of gains and losses on from a changed bar until nothing changes."""
        close = CANDLE_VALUES.index("close")
        for place in range(first, len(self.times)):
            new = None
            if place:
                move = self.bars[place][close] - self.bars[place - 1][close]
                new = gain, loss = max(move, 0.0), max(-move, 0.0)
                if place > 1:
                    old_gain, old_loss = self.averages[place - 1]
                    new = old_gain + RSI_ALPHA * (gain - old_gain), old_loss + RSI_ALPHA * (loss - old_loss)
            if place > last and new == self.averages[place]:
                return
            self.averages[place] = new

    def context(self, day: int) -> tuple[float, float, float]:
        """Mood, market-cap change and dominance of a candle date."""
        anchor = DEFAULT_DOMINANCE if self.share is None else self.share
        return (
            self._filled(day, self.mood.get, NEUTRAL_MOOD),
            self._filled(day, self._cap_change, 0.0),
            self._filled(day, lambda x: self._dominance(x, anchor), anchor if self.caps else DEFAULT_DOMINANCE),
        )

    def _filled(self, day: int, value_of, default: float) -> float:
        """The value of the last candle date up to ``day`` that has one, else of the first after it."""
        here = bisect_right(self.dates, day)
        for places in (range(here - 1, -1, -1), range(here, len(self.dates))):
            for place in places:
                value = value_of(self.dates[place])
                if value is not None:
                    return value
        return default

    def _before(self, day: int) -> float | None:
        place = bisect_left(self.cap_days, day)
        return self.caps[self.cap_days[place - 1]] if place else None

    def _cap_change(self, day: int) -> float | None:
        if day not in self.caps:
            return None
        before = self._before(day)
        if before is None:
            return 0.0
        return 100.0 * (self.caps[day] / before - 1.0) if before else None

    def _dominance(self, day: int, anchor: float) -> float | None:
        if day not in self.caps:
            return None
        before = self._before(day)
        if before == 0:
            return None
        low, high = DOMINANCE_RANGE
        return min(max(anchor if before is None else anchor * self.caps[self.cap_days[0]] / before, low), high)

    def stretches(self, symbol: str, at: int, fresh: list[int]) -> Iterator[tuple]:
        """The new bars, each run of them behind the bars that its windows reach back to."""
        days = {x: self.context(x) for x in {self.times[place] // DAY_MS for place in fresh}}
        new, end = set(fresh), 0
        for place in fresh:
            if place >= end + BACK_ROWS or not end:
                run, end = f"{at}:{place}", max(place - BACK_ROWS, 0)
            for i in range(end, place + 1):
                context = days[self.times[i] // DAY_MS] if i in new else (None, None, None)
                averages = self.averages[i] or (None, None)
                yield (symbol, run, self.times[i], *self.bars[i], at, i, i in new, *averages, *context)
            end = place + 1


def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replay events sorted by symbol and fetch time; one series is held at a time."""
    names = [x.split()[0] for x in KNOWN.split(", ")]
    rows = (row for batch in batches for row in batch[EVENT].itertuples(index=False, name=None))
    out: list[tuple] = []
    for symbol, of_symbol in groupby(rows, itemgetter(0)):
        series = KnownSeries()
        for at, events in groupby(of_symbol, itemgetter(1)):
            fresh = series.put([x[2:] for x in events])
            out += series.stretches(symbol, at, fresh)
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=names)
                out = []
    yield pd.DataFrame(out, columns=names)


def _differs(one: Column, other: Column) -> Column:
    apart = F.abs(one - other) > TOLERANCE * F.greatest(F.abs(one), F.abs(other))
    return F.when(one.isNull() | other.isNull(), one.isNull() != other.isNull()).otherwise(apart)


def features_as_known(
    snapshots: DataFrame,
    index_responses: DataFrame,
    coin_responses: DataFrame,
    current: DataFrame,
    bar_interval: str = "15m",
) -> DataFrame:
    """The 15 features of every clean bar from only what had been fetched when it first arrived.

    Training on these rows sees no later revisions, no pages that closed older gaps
    afterwards and no daily values fetched later. ``known_at`` is the first fetch that
    brought the bar finished and whole; bars of the same fetch know each other.
    ``current`` has the features over all data; ``n_changed`` counts those that
    have moved since by more than a millionth, or come or gone.

    The replay of a series is one task, as each state follows from the one before. It holds
    the series' distinct bars, which the calendar bounds (35,000 a year at 15 minutes).
    Repeated reads of the same values, most of what is landed, are dropped before it.
    """
    events = fetch_events(snapshots, index_responses, coin_responses, bar_interval)
    ordered = events.repartition("symbol").sortWithinPartitions("symbol", "at")
    known = materialize(ordered.mapInPandas(replay, KNOWN))
    # Each run of new bars is a short series of its own; its RSI comes from the carried averages.
    windows = price_features(known.select(*SERIES_KEYS, "open_time", *CANDLE_VALUES))
    carried = known.where("fresh").drop(*CANDLE_VALUES)
    rsi = rsi_value(F.col("gain_avg"), F.col("loss_avg"), F.col("place"))
    first = windows.join(carried, [*SERIES_KEYS, "open_time"]).withColumn("rsi_14", rsi)
    now = current.where(F.col("bar_interval") == bar_interval).select(
        "symbol", "open_time", *[F.col(x).alias(f"{x}_now") for x in FEATURES]
    )
    changed = sum((_differs(F.col(x), F.col(f"{x}_now")).cast("int") for x in FEATURES), F.lit(0))
    return first.join(now, ["symbol", "open_time"]).select(
        "symbol", "open_time", F.timestamp_micros("at").alias("known_at"), *FEATURES, changed.alias("n_changed")
    )
