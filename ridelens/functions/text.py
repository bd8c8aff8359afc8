"""Text normalisation and rendering for forgiving name lookups and row search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def collapse_blanks(c: Column) -> Column:
    """Trim and collapse every run of white space to one space."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def normalised_name(c: Column) -> Column:
    """Trimmed, blank-collapsed, upper-cased name."""
    return F.upper(collapse_blanks(c))


def normalised_station_name(c: Column) -> Column:
    """Name normalised for comparing spellings; ``' and '`` reads as ``' & '``."""
    return F.regexp_replace(normalised_name(c), " AND ", " & ")


def as_text(c: Column, dtype: T.DataType) -> Column:
    """A value rendered as text: numbers in plain decimal form, timestamps as
    ``yyyy-MM-dd HH:mm:ss`` with a fraction only when it is not zero."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        s = c.cast("string")
        plain = F.regexp_replace(
            F.regexp_replace(c.cast("decimal(38,12)").cast("string"), r"0+$", ""), r"\.$", ".0"
        )
        return F.when(F.isnan(c) | ~s.contains("E"), s).otherwise(plain)
    return c.cast("string")
