"""Bikes in use and bikes needed, on trips made up for the test."""

from __future__ import annotations

import datetime as dt

from ridelens.plans.fleet import peak_bikes_in_use_daily, station_daily_bike_need
from ridelens.sources.tables import TRIPS_SCHEMA
from tests.tables import trip, ts


def _trips(spark, *rows):
    return spark.createDataFrame([tuple(r[f.name] for f in TRIPS_SCHEMA.fields) for r in rows], TRIPS_SCHEMA)


def test_peak_counts_trips_over_midnight_and_quiet_days(spark):
    rows = [
        trip("2014-01-01 08:00:00", "2014-01-01 09:00:00", bikeid=1),
        trip("2014-01-01 08:00:00", "2014-01-01 09:00:00", bikeid=1),  # recorded twice
        trip("2014-01-01 09:00:00", "2014-01-04 00:00:00", bikeid=2),  # starts as the first returns, ends at midnight
        trip("2014-01-03 10:00:00", "2014-01-03 11:00:00", bikeid=3),
        trip("2014-01-05 10:00:00", "2014-01-05 09:00:00", bikeid=4),  # stops before it starts
    ]
    got = [tuple(r) for r in peak_bikes_in_use_daily(_trips(spark, *rows)).collect()]
    assert got == [
        (dt.date(2014, 1, 1), 1, ts("2014-01-01 08:00:00")),
        (dt.date(2014, 1, 2), 1, ts("2014-01-02 00:00:00")),
        (dt.date(2014, 1, 3), 2, ts("2014-01-03 10:00:00")),
    ]
    assert peak_bikes_in_use_daily(_trips(spark)).collect() == []


def test_need_follows_the_balance_of_each_date(spark):
    rows = [
        trip("2014-01-01 08:00:00", "2014-01-01 09:00:00", start_station_id=1, end_station_id=2),
        trip("2014-01-01 08:30:00", "2014-01-01 08:40:00", start_station_id=1, end_station_id=1),
        trip("2014-01-01 09:00:00", "2014-01-02 00:10:00", start_station_id=2, end_station_id=None),
        trip("2014-01-01 23:00:00", None, start_station_id=None, end_station_id=2),
    ]
    got = {(r.station_id, r.flow_date.day): tuple(r)[2:] for r in station_daily_bike_need(_trips(spark, *rows)).collect()}
    # At station 2 one bike arrives in the instant another leaves, so nothing is needed.
    assert got == {(1, 1): (2, 0, ts("2014-01-01 08:30:00")), (2, 1): (0, 0, None)}
