"""Weather measures: missing-value codes and text-typed wind speeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value codes of the daily weather format.
TEMPERATURE_MISSING = 9999.9
WIND_MISSING = 999.9
PRECIP_MISSING = 99.99


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_code(value: Column | str, code: float) -> Column:
    """The value, or NULL where it equals the format's missing-value ``code``."""
    v = _c(value)
    return F.when(v != F.lit(code), v)


def wind_number(wdsp: Column | str) -> Column:
    """Wind speed text read as a number after trimming; NULL if not a number or missing."""
    text = F.trim(_c(wdsp))
    v = F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), text.try_cast("double"))
    return F.when(v != F.lit(WIND_MISSING), v)


def present_temperature(value: Column | str) -> Column:
    """A temperature, or NULL where it is the missing-value code."""
    return null_if_code(value, TEMPERATURE_MISSING)


def present_precip(value: Column | str) -> Column:
    """A precipitation amount, or NULL where it is the missing-value code."""
    return null_if_code(value, PRECIP_MISSING)
