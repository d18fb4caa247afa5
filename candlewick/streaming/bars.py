"""A series' bars in streaming state, and the stretch of it that new bars affect."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from candlewick.operators.features import BACK_ROWS, RSI_ALPHA
from candlewick.operators.labels import HORIZON_ROWS

DAY_MS = 86_400_000
VALUES = ["open", "high", "low", "close", "volume"]
COLUMNS = ["open_time", *VALUES, "gain_avg", "loss_avg", "fetched_us", "seq"]
TIME, CLOSE, GAIN, LOSS, FETCHED, SEQ = (COLUMNS.index(x) for x in ("open_time", "close", "gain_avg", "loss_avg", "fetched_us", "seq"))

STRETCH = (
    "symbol string, bar_interval string, open_time long, open double, high double, low double, close double, "
    "volume double, gain_avg double, loss_avg double, changed boolean"
)


class SeriesBars(StatefulProcessor):
    """Keeps each series' clean bars by day; returns the bars that a batch affects.

    A new or revised bar changes the row frames over it, the exponential averages after it
    until they agree with the stored ones again, and the labels of the complete rows before
    it. Those rows come out as ``changed``, together with the neighbours that computing them
    needs. A batch that changes no value returns nothing. Only affected days are read.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getMapState("days", "day long", "bars binary, snapshots string")
        self.calendar = handle.getValueState("calendar", "days binary")

    def close(self) -> None:
        """Nothing is held outside the state."""

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        stored = self.calendar.get() if self.calendar.exists() else None
        days = set(np.frombuffer(stored[0], dtype=np.int64).tolist()) if stored else set()
        changed = []
        landed = pd.concat(list(rows))
        for day, part in landed.groupby(landed["open_time"] // DAY_MS):
            changed += self._merge(int(day), part, int(day) in days)
            days.add(int(day))
        if not changed:
            return
        known = np.array(sorted(days), dtype=np.int64)
        self.calendar.update((known.tobytes(),))
        bars, affected = self._affected(known.tolist(), min(changed), max(changed))
        found = pd.DataFrame(bars[:, :FETCHED], columns=COLUMNS[:FETCHED]).astype({"open_time": "int64"})
        found.insert(0, "symbol", key[0])
        found.insert(1, "bar_interval", key[1])
        found["changed"] = affected
        yield found

    def _read(self, day: int) -> tuple[np.ndarray, list[str]]:
        bars, snapshots = self.days.getValue((day,))
        return np.frombuffer(bars).reshape(-1, len(COLUMNS)).copy(), snapshots.split("\n")

    def _write(self, day: int, bars: np.ndarray, snapshots: list[str]) -> None:
        self.days.updateValue((day,), (bars.tobytes(), "\n".join(snapshots)))

    def _merge(self, day: int, landed: pd.DataFrame, known: bool) -> list[int]:
        """Put bars into their day, the newest fetch winning; returns the times whose values changed."""
        bars, names = self._read(day) if known else (np.empty((0, len(COLUMNS))), [])
        kept = {int(x[TIME]): (x, name) for x, name in zip(bars, names, strict=True)}
        landed = landed.assign(gain_avg=np.nan, loss_avg=np.nan)
        changed = set()
        for bar, name in zip(landed[COLUMNS].to_numpy(dtype=float), landed["snapshot_id"], strict=True):
            time = int(bar[TIME])
            if time in kept:
                old, old_name = kept[time]
                if (bar[FETCHED], name, -bar[SEQ]) <= (old[FETCHED], old_name, -old[SEQ]):
                    continue
                if (bar[1:GAIN] == old[1:GAIN]).all():
                    bar[[GAIN, LOSS]] = old[[GAIN, LOSS]]
                else:
                    changed.add(time)
            else:
                changed.add(time)
            kept[time] = bar, name
        order = sorted(kept)
        self._write(day, np.array([kept[x][0] for x in order]), [kept[x][1] for x in order])
        return list(changed)

    def _affected(self, days: list[int], first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """The bars around a change from ``first`` to ``last``, and which of them it affects."""
        changed, low, high = days.index(first // DAY_MS), days.index(first // DAY_MS), days.index(last // DAY_MS)
        parts = {x: self._read(days[x]) for x in range(low, high + 1)}

        def joined() -> np.ndarray:
            return np.concatenate([parts[x][0] for x in sorted(parts)])

        # Back to the complete rows whose labels look at the first change.
        while low > 0 and (_complete(joined()) & (joined()[:, TIME] < first)).sum() < HORIZON_ROWS:
            low -= 1
            parts[low] = self._read(days[low])
        earlier = joined()
        earlier = earlier[earlier[:, TIME] < first]
        previous, agreed = (earlier[-1] if len(earlier) else None), None
        for day in range(changed, len(days)):
            if day not in parts:
                parts[day], high = self._read(days[day]), day
            agreed = _average(parts[day][0], first, last, previous)
            self._write(days[day], *parts[day])
            if agreed is not None:
                break
            previous = parts[day][0][-1]
        # On to the last row frame over the change, and to the rows that its label looks at.
        while True:
            bars = joined()
            times, complete = bars[:, TIME], _complete(bars)
            end = min(int(np.searchsorted(times, last, side="right")) + BACK_ROWS - 1, len(bars))
            end = max(end, len(bars) if agreed is None else int(np.searchsorted(times, agreed)))
            later = np.flatnonzero(complete[end:])
            if len(later) >= HORIZON_ROWS or high + 1 == len(days):
                break
            high += 1
            parts[high] = self._read(days[high])
        before = np.flatnonzero(complete & (times < first))
        start = int(before[-HORIZON_ROWS]) if len(before) >= HORIZON_ROWS else 0
        stop = end + int(later[HORIZON_ROWS - 1]) + 1 if len(later) >= HORIZON_ROWS else len(bars)
        begin = max(start - BACK_ROWS, 0)
        place = np.arange(begin, stop)
        return bars[begin:stop], (place >= start) & (place < end)


def _average(bars: np.ndarray, first: int, last: int, previous: np.ndarray | None) -> float | None:
    """Carry the averages of gains and losses on from the bar at ``first``, in place.

    Stops behind ``last`` where they agree with the stored ones, and returns that bar's time.
    """
    for bar in bars[bars[:, TIME].searchsorted(first) :]:
        new = np.array([np.nan, np.nan])
        if previous is not None:
            move = bar[CLOSE] - previous[CLOSE]
            step, before = np.array([max(move, 0.0), max(-move, 0.0)]), previous[GAIN : LOSS + 1]
            new = step if np.isnan(before[0]) else before + RSI_ALPHA * (step - before)
        if bar[TIME] > last and np.allclose(new, bar[GAIN : LOSS + 1], rtol=1e-13, atol=0):
            return bar[TIME]
        bar[GAIN : LOSS + 1] = new
        previous = bar
    return None


def _complete(bars: np.ndarray) -> np.ndarray:
    """Bars that surely have all features, judged by the closes given."""
    complete = np.zeros(len(bars), dtype=bool)
    if len(bars) >= BACK_ROWS:
        close = bars[:, CLOSE]
        with np.errstate(divide="ignore", invalid="ignore"):
            returns = close[1:] / close[:-1]
            frames = np.lib.stride_tricks.sliding_window_view(returns, BACK_ROWS - 1)
            complete[BACK_ROWS - 1 :] = np.isfinite(frames).all(axis=1) & (np.ptp(frames, axis=1) > 1e-12)
    return complete
