"""Ordering of results whose size is bounded by the calendar, not by the data.

A global ``orderBy`` range-partitions its input, which needs a sampling job to pick the
range bounds.  A result with one row per day (or hour, month, bucket ...) holds a few
thousand rows whatever the trip volume, so it is cheaper to gather it into one
partition and sort there.  Use this only for such bounded results; unbounded outputs
keep ``orderBy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def sort_bounded(df: DataFrame, *cols: Column | str) -> DataFrame:
    """``df`` sorted by ``cols`` in a single partition (for calendar-bounded results)."""
    return df.repartition(1).sortWithinPartitions(*cols)
