"""Approximate statistics against exact answers, and models against direct solutions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ridelens.plans import dataset, trips
from ridelens.sources.shards import read_shards
from ridelens.sources.tables import read_trips
from tests.conftest import table_dir


def test_approx_distinct_bikes_within_bounds(spark):
    src = read_trips(spark, table_dir("sf0.01"))
    approx = trips.approx_distinct_bikes_per_day(src)
    exact = trips.daily_distinct_bikes(src).select("ride_date", "distinct_bikes", F.col("num_rides").alias("n2"))
    for r in approx.join(exact, "ride_date").collect():
        assert r.num_rides == r.n2
        if r.distinct_bikes > 100:
            assert abs(r.approx_bikes - r.distinct_bikes) <= 0.05 * r.distinct_bikes
        else:
            assert abs(r.approx_bikes - r.distinct_bikes) <= 2


def test_approx_median_is_a_value_near_the_middle(spark):
    src = read_trips(spark, table_dir("odd"))
    got = {r.ride_date: r for r in trips.approx_median_duration_daily(src).collect()}
    per_day = {}
    for r in src.where("starttime IS NOT NULL AND tripduration IS NOT NULL").select(
        F.to_date("starttime").alias("d"), "tripduration"
    ).collect():
        per_day.setdefault(r.d, []).append(r.tripduration)
    assert set(got) == set(per_day)
    for d, values in per_day.items():
        values.sort()
        n = len(values)
        assert got[d].n == n
        v = got[d].median_min * 60
        assert any(abs(v - x) < 1e-6 for x in values)
        below = sum(1 for x in values if x < v - 1e-6)
        upto = sum(1 for x in values if x <= v + 1e-6)
        assert below - 0.01 * n - 1 <= n / 2 <= upto + 0.01 * n + 1


def test_duration_quantiles_ranks(spark):
    src = read_trips(spark, table_dir("sf0.01"))
    values = sorted(r.tripduration for r in src.where("tripduration IS NOT NULL").collect())
    n = len(values)
    for r in trips.duration_quantiles(src).collect():
        assert r.n == n
        lo = sum(1 for x in values if x < r.seconds)
        hi = sum(1 for x in values if x <= r.seconds)
        target = r.p * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def _daily(spark, folder):
    root = table_dir(folder)
    return dataset.rides_with_weather(read_trips(spark, root), read_shards(spark, root, "13", "18"), sort=False)


def test_duration_outliers_use_each_days_fence(spark):
    import datetime as dt

    from ridelens.plans import quality
    from ridelens.sources.tables import TRIPS_SCHEMA
    from tests.tables import trip

    # Made-up days: durations 1..100 s plus two long trips on one day, and a day without outliers.
    rows = [trip(f"2014-01-01 00:{i // 60:02d}:{i % 60:02d}", None, i) for i in range(1, 101)]
    rows += [trip("2014-01-01 10:00:00", None, 1000), trip("2014-01-01 11:00:00", None, 5000)]
    rows += [trip(f"2014-01-02 00:00:{i:02d}", None, 50 + i) for i in range(20)]
    rows += [trip(None, None, 99999), trip("2014-01-02 05:00:00", None, None)]
    df = spark.createDataFrame([tuple(r[f.name] for f in TRIPS_SCHEMA.fields) for r in rows], TRIPS_SCHEMA)
    got = quality.trip_duration_outliers_daily(df).collect()
    assert sorted(r.tripduration for r in got) == [1000, 5000]
    assert all(r.ride_date == dt.date(2014, 1, 1) and r.fence < 1000 for r in got)
