"""Exact rounded means of durations in minutes.

The mean trip length is reported in minutes rounded half away from zero to two places.
Averaging ``tripduration / 60`` as doubles and rounding that double makes exact ties
(e.g. a mean of exactly 1.005) depend on summation order.  Durations are whole seconds,
so the mean in minutes is the rational ``s / (60 n)`` with ``s`` the sum and ``n`` the
count of non-null durations; rounding it to hundredths is the integer division

    q = (200 |s| + 60 n) div (120 n),   result = sign(s) * q / 100,

which is exact, independent of partitioning and keeps ``s`` and ``n`` as the only state.
Those two mergeable values are what partial aggregation ships across each shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _rounded_sql(total: str, count: str, unit: int, places: int) -> str:
    scale = 10**places
    s, n = f"CAST({total} AS DECIMAL(38,0))", f"CAST({count} AS DECIMAL(38,0))"
    q = f"((abs({s}) * {2 * scale} + {n} * {unit}) div ({n} * {2 * unit}))"
    return f"CASE WHEN {n} > 0 THEN sign({s}) * CAST({q} AS DOUBLE) / {float(scale)!r} END"


def rounded_quotient(total: Column | str, count: Column | str, unit: int, places: int = 2) -> Column:
    """``total / (unit * count)`` rounded half away from zero to ``places`` decimals, exactly.

    ``total`` and ``count`` are integral; the result is NULL when ``count`` is 0 or NULL.
    """
    if isinstance(total, str) and isinstance(count, str):
        return F.expr(_rounded_sql(_q(total), _q(count), unit, places))
    s = _as_column(total).cast("decimal(38,0)")
    n = _as_column(count).cast("decimal(38,0)")
    scale = 10**places
    num = F.abs(s) * F.lit(2 * scale) + n * F.lit(unit)
    den = n * F.lit(2 * unit)
    q = F.call_function("div", num, den)
    value = (F.signum(s) * q.cast("double")) / F.lit(float(scale))
    return F.when(n > 0, value)


def mean_minutes(total_seconds: Column | str, count: Column | str) -> Column:
    """Mean in minutes, rounded to two places, from a sum of seconds and a count."""
    return rounded_quotient(total_seconds, count, SECONDS_PER_MINUTE, 2)


def mean_minutes_agg(seconds: str = "tripduration") -> Column:
    """Aggregate: rounded mean of ``seconds / 60`` over non-null values; NULL when none."""
    c = _q(seconds)
    return F.expr(_rounded_sql(f"sum({c})", f"count({c})", SECONDS_PER_MINUTE, 2))


def minutes(seconds: Column | str = "tripduration") -> Column:
    """Per-row duration in minutes rounded half away from zero to two places."""
    return F.round(_as_column(seconds) / F.lit(SECONDS_PER_MINUTE), 2)
