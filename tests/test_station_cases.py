"""Hand-made cases for station, calendar and weather reports.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from ridelens.plans import dataset, enriched, stations, trips, weather
from tests.tables import station, trip, weather as wrow, write_tables

D = dt.date


def ride(start, stop, seconds, a, b, a_name=None, b_name=None, **cols):
    return trip(start, stop, seconds, start_station_id=a, end_station_id=b, start_station_name=a_name, end_station_name=b_name, **cols)


TRIPS = [
    ride("2015-12-31 23:50:00", "2016-01-01 00:10:00", 1200, 1, 2, "Oak & Elm", "Pier", gender="male"),
    ride("2016-01-01 08:00:00", "2016-01-01 08:05:00", 300, 1, 2, "Oak & Elm ", "Pier", gender="female"),
    ride("2016-01-03 08:30:00", "2016-01-03 08:31:01", 61, 2, 1, "Pier", "OAK AND ELM", gender=""),
    ride("2016-01-04 09:00:00", None, None, 2, None, "Pier", None, gender="Unknown"),
    ride("2016-01-04 09:59:59", "2016-01-04 10:00:00", 1, None, 1, None, "Oak & Elm"),
    ride(None, "2016-01-04 10:00:00", 60, 1, 2, "Oak & Elm", "Dock"),
]

SHARDS = {
    "15": [wrow("725030", "2015", "12", "31", 40.0, 50.0, 30.0, "5.0", 0.1)],
    "16": [
        wrow("725030", "2016", "01", "01", 30.0, 9999.9, 20.0, "999.9", 0.5),
        wrow("725030", "2016", "01", "01", 32.0, 40.0, 22.0, "7.0", 99.99),
        wrow("725030", "2016", "01", "09", 34.0, 44.0, 24.0, "9.0", 0.25),
        wrow("725033", "2016", "01", "01", 29.0, 39.0, 19.0, "6.0", 0.1),
        wrow("725999", "2016", "01", "01", 99.0, 99.0, 99.0, "6.0", 9.0),
    ],
    "17": [wrow("725030", "2017", "01", "01", 36.0, 46.0, 26.0, "8.0", 0.25)],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    # The second station is 11 km from the first, the third 130 km.
    found = [
        station("725030", "LA GUARDIA AIRPORT", 40.8, -73.9, "14732"),
        station("725033", "NEAR LA GUARDIA", 40.9, -73.9, "14732"),
        station("725999", "FAR AWAY", 42.0, -73.9, "14732"),
    ]
    for begin, name in (("19730101", "OLD FIELD"), ("19900101", "OLD FIELD"), ("20050101", "NEW FIELD")):
        found.append({**station("700001", name), "begin": begin, "elev": "+0003.0" if begin < "1980" else "+0004.0"})
    return write_tables(spark, str(tmp_path_factory.mktemp("cases") / "tables"), TRIPS, SHARDS, found)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_start_stations(spark, root):
    # Two rides each; the smaller id goes first.  The ride without a start time does not count.
    assert rows(stations.run_top_start_stations(spark, root)) == [(1, 1, "Oak & Elm", 2, 0.5), (2, 2, "Pier", 2, 0.5)]


def test_station_name_variants(spark, root):
    # Case, outer blanks and '&' for 'and' are one normalised name; every row counts.
    assert sorted(rows(stations.run_station_name_variants(spark, root))) == [(1, "Oak & Elm", 3, 1), (2, "Pier", 2, 2)]


def test_station_hourly_flow(spark, root):
    found = {(r.station_id, r.hour_start.strftime("%m-%d %H")): (r.departures, r.arrivals, r.net_flow) for r in stations.run_station_hourly_flow(spark, root).collect()}
    assert found == {
        (1, "12-31 23"): (1, 0, -1),
        (2, "01-01 00"): (0, 1, 1),
        (1, "01-01 08"): (1, 0, -1),
        (2, "01-01 08"): (0, 1, 1),
        (2, "01-03 08"): (1, 0, -1),
        (1, "01-03 08"): (0, 1, 1),
        (2, "01-04 09"): (1, 0, -1),
        (1, "01-04 10"): (0, 1, 1),
    }


def test_popular_routes(spark, root):
    assert rows(stations.run_popular_routes(spark, root)) == [(1, 1, 2, 2, 12.5), (2, 2, 1, 1, 1.02)]


def test_weekly_ride_stats(spark, root):
    # The last day of 2015 and the first three of 2016 share the last ISO week of 2015.
    assert rows(trips.run_weekly_ride_stats(spark, root)) == [(2015, 53, 3, 3, 8.67), (2016, 1, 2, 1, 0.02)]


def test_daily_rides_by_gender(spark, root):
    assert sorted(rows(trips.run_daily_rides_by_gender(spark, root))) == [
        (D(2015, 12, 31), "male", 1, 20.0),
        (D(2016, 1, 1), "female", 1, 5.0),
        (D(2016, 1, 3), "unknown", 1, 1.02),
        (D(2016, 1, 4), "unknown", 2, 0.02),
    ]


def test_daily_join_report(spark, root):
    # Four ride days; five weather rows on four days, one of them twice.
    found = dataset.run_daily_join_report(spark, root).collect()[0].asDict()
    assert found == {
        "ride_days": 4,
        "weather_rows": 5,
        "weather_days": 4,
        "null_date_rows": 0,
        "joined_rows": 3,
        "matched_days": 2,
        "ride_only_days": 2,
        "weather_only_days": 2,
        "doubled_days": 1,
    }


def test_monthly_weather_normals(spark, root):
    # Missing codes leave no trace in the means; January has rain of two years.
    found = {r.month: tuple(r)[2:] for r in weather.run_monthly_weather_normals(spark, root).collect() if r.stn == "725030"}
    assert found[12] == (1, 40.0, 50.0, 30.0, 5.0, 0.1)
    assert found[1] == pytest.approx((4, 33.0, 130 / 3, 23.0, 8.0, 0.5))


def test_weather_station_history(spark, root):
    found = {r.begin: (r.prev_begin, r.changed) for r in weather.run_weather_station_history(spark, root).collect()}
    assert found == {"19900101": ("19730101", ["elev"]), "20050101": ("19900101", ["name"])}


def test_trips_with_weather(spark, root):
    found = enriched.run_trips_with_weather_job(spark, root)
    days = [r.ride_date for r in found.collect()]
    # Every started ride once, also on the day with two weather rows and on days without any.
    assert sorted(days) == [D(2015, 12, 31), D(2016, 1, 1), D(2016, 1, 3), D(2016, 1, 4), D(2016, 1, 4)]
    assert {r.ride_date: r.temp_f for r in found.collect()} == {D(2015, 12, 31): 40.0, D(2016, 1, 1): 31.0, D(2016, 1, 3): None, D(2016, 1, 4): None}


def test_all_stations_nearby(spark, root):
    found = sorted(rows(dataset.run_daily_dataset_all_stations_nearby(spark, root)))
    assert found == [(D(2015, 12, 31), 1, 1, 40.0, 0.1), (D(2016, 1, 1), 1, 2, pytest.approx(91 / 3), pytest.approx(0.3))]


def test_stations_side_by_side(spark, root):
    found = enriched.run_station_weather_side_by_side(spark, root)
    assert found.columns[5:] == [f"{m}_{s}_14732" for s in ("725030", "725033") for m in ("temp_f", "precip_in")]
    assert rows(found) == [
        (D(2015, 12, 31), "Thursday", 12, 20.0, 1, 40.0, 0.1, None, None),
        (D(2016, 1, 1), "Friday", 1, 5.0, 1, 31.0, 0.5, 29.0, 0.1),
    ]
