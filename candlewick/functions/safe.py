"""Null-safe arithmetic: a zero denominator, NaN or a bad cast gives null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so that comparisons and counts treat it as missing."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: Column | str) -> Column:
    """True for null or NaN."""
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``; null when ``den`` is 0 or either side is null."""
    return F.try_divide(num, den)


def clip(c: Column, lower: float | None = None, upper: float | None = None) -> Column:
    """Clip to ``[lower, upper]``, keeping nulls null."""
    out = c
    if lower is not None:
        out = F.when(out.isNotNull(), F.greatest(out, F.lit(lower)))
    if upper is not None:
        out = F.when(out.isNotNull(), F.least(out, F.lit(upper)))
    return out
