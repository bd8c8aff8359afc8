"""Repeated trip rows: results and the share of the table that one task holds."""

from __future__ import annotations

from collections import Counter

import pytest

from ridelens.plans import quality
from ridelens.sources.tables import TRIP_COLUMNS, TRIPS_SCHEMA
from tests.tables import trip


@pytest.fixture
def trips(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 20)
    rows = [trip(f"2014-01-01 08:{i % 60:02d}:00", None, i % 150, bikeid=i % 300) for i in range(400)]
    rows += [trip(bikeid=None)] * 90 + [trip(bikeid=1), trip(bikeid=2), trip(bikeid=2)]
    rows = [tuple(r[c] for c in TRIP_COLUMNS) for r in rows]
    return rows, spark.createDataFrame(rows, TRIPS_SCHEMA).repartition(3)


def rows_per_task(df):
    """Most rows of a result that came from one task."""
    return max(df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect())


def test_duplicate_rows(trips):
    rows, table = trips
    want = {row: n for row, n in Counter(rows).items() if n > 1}
    got = quality.trips_duplicate_rows(table)
    assert got.columns == [*TRIP_COLUMNS, "copies"]
    assert {tuple(r)[:-1]: r.copies for r in got.collect()} == want
    assert "hashpartitioning" in (plan := got._jdf.queryExecution().executedPlan().toString()) and ", 25), REPARTITION_BY_NUM" in plan


def test_deduplicated_rows_are_dealt_by_their_number(trips):
    rows, table = trips
    got = quality.deduplicated_trips(table)
    assert Counter(map(tuple, got.collect())) == Counter({row for row in rows if row[1] is not None})
    # 300 distinct rows over 25 tasks: the session's eight partitions would hold about 38 each.
    assert rows_per_task(got) <= 30
