"""Level shifts against every way to cut a series, and bikes per period against exact counts."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelens.plans.fleet import daily_bike_summaries, distinct_bikes_any_period, run_distinct_bikes_any_period
from ridelens.plans.trends import best_periods, ridership_level_shifts, run_ridership_level_shifts
from ridelens.plans.trips import rides_per_day
from ridelens.sources.tables import TRIPS_SCHEMA, read_trips
from tests.conftest import table_dir


def every_cut(x, shortest, penalty):
    """The cheapest periods of all that are long enough; the fewest at a tie."""
    n, best = len(x), None
    for k in range(max(n // shortest, 1)):
        for cuts in combinations(range(1, n), k):
            edges = [0, *cuts, n]
            if k == 0 or min(b - a for a, b in zip(edges, edges[1:])) >= shortest:
                cost = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() + penalty for a, b in zip(edges, edges[1:]))
                if best is None or cost < best[0] - 1e-9:
                    best = cost, edges[:-1]
    return best[1]


def test_best_periods():
    rng = np.random.default_rng(2)
    for _ in range(120):
        n, shortest = rng.integers(1, 13), int(rng.integers(1, 5))
        x = rng.normal(size=n) * 0.3 + rng.integers(0, 3, size=n).cumsum() * rng.choice([0, 0.5])
        penalty = float(rng.choice([0.05, 0.3, 2]))
        assert best_periods(x, shortest, penalty) == every_cut(x, shortest, penalty)
    assert best_periods(np.ones(100), 28, 0.0) == [0]


def test_level_shifts_cover_all_days(spark):
    root = table_dir("sf0.01")
    got = run_ridership_level_shifts(spark, root).collect()
    days = rides_per_day(read_trips(spark, root)).agg(F.count("*"), F.min("ride_date"), F.max("ride_date")).first()
    assert (sum(r.ride_days for r in got), got[0].first_date, got[-1].last_date) == tuple(days)
    assert all(r.ride_days >= 28 for r in got) and got[0].change is None
    assert all(b.first_date > a.last_date and b.change == pytest.approx(b.level / a.level - 1) for a, b in zip(got, got[1:]))
    assert ridership_level_shifts(spark.createDataFrame([], TRIPS_SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bikes_per_period(spark, folder):
    rides = read_trips(spark, table_dir(folder)).where("starttime IS NOT NULL").select(F.to_date("starttime").alias("day"), "bikeid").toPandas()
    got = {(r.first_day, r.last_day): r for r in run_distinct_bikes_any_period(spark, table_dir(folder)).collect()}
    assert len(got) == len({(d.year, d.month) for d in rides["day"]}) + len({d.year for d in rides["day"]})
    periods = [(dt.date(2015, 2, 3), dt.date(2015, 2, 3)), (dt.date(2014, 1, 9), dt.date(2016, 5, 2)), (dt.date(1999, 1, 1), dt.date(1999, 1, 2))]
    chosen = distinct_bikes_any_period(daily_bike_summaries(read_trips(spark, table_dir(folder))), periods * 2).collect()
    assert len(chosen) <= 2
    for r in [*got.values(), *chosen]:
        inside = rides[(rides["day"] >= r.first_day) & (rides["day"] <= r.last_day)]
        exact = inside["bikeid"].nunique()
        assert r.num_rides == len(inside) and abs(r.approx_bikes - exact) <= (0.05 * exact if exact > 100 else 2)
