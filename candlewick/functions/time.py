"""Time conversions as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bar lengths in milliseconds for the interval names the price sources use.
INTERVAL_MS = {
    "1m": 60_000,
    "5m": 300_000,
    "15m": 900_000,
    "30m": 1_800_000,
    "1h": 3_600_000,
    "4h": 14_400_000,
    "1d": 86_400_000,
}
# An interval name outside the table is read as 15 minutes.
DEFAULT_INTERVAL_MS = 900_000


def interval_ms(name: Column | str) -> Column:
    """Bar length in ms for an interval name; unknown names give 15 minutes."""
    col = F.col(name) if isinstance(name, str) else name
    lookup = F.create_map(*[x for k, v in INTERVAL_MS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.element_at(lookup, col), F.lit(DEFAULT_INTERVAL_MS)).cast("long")


def interval_ms_value(name: str) -> int:
    """Bar length in ms for an interval name, on the driver."""
    return INTERVAL_MS.get(name, DEFAULT_INTERVAL_MS)


def iso_to_timestamp(text: Column | str) -> Column:
    """Parse ISO-8601 text (``Z`` or ``+00:00``, optional fraction) to a timestamp.

    Unparseable text gives null rather than failing the job.
    """
    col = F.col(text) if isinstance(text, str) else text
    return col.try_cast("timestamp")


def millis_to_timestamp(ms: Column | str) -> Column:
    col = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_millis(col)


def utc_date_of_millis(ms: Column | str) -> Column:
    return F.to_date(millis_to_timestamp(ms))


def utc_stamp(ts: Column | str) -> Column:
    """Compact UTC stamp ``yyyyMMddTHHmmssZ`` (whole seconds)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, "yyyyMMdd'T'HHmmss'Z'")


def minutes_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in minutes, as a double, negative when ``later`` is earlier."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 60_000_000.0


def to_timestamp_value(value) -> Column:
    """A literal timestamp from a ``datetime`` or ISO text."""
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    return F.lit(value).cast("timestamp")


def scalar_timestamp(df, expr: Column) -> Column:
    """Evaluate a one-row timestamp aggregate once and return it as a literal.

    A default such as "the newest event time" is used in several expressions; as a
    literal it is computed by one small job instead of once per expression.
    """
    # Microseconds, as a local time on the driver is ambiguous when clocks go back.
    value = df.select(F.unix_micros(expr).alias("v")).first()["v"]
    return F.timestamp_micros(F.lit(value).cast("long"))
