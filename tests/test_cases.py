"""Hand-written cases for the daily queries: rounding, counting, dates and joins.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from ridelens.plans import dataset, trips, weather
from ridelens.sinks.files import TableExistsError
from ridelens.sources.shards import read_shards
from ridelens.sources.tables import TRIPS_SCHEMA, read_trips
from tests.tables import trip, weather as wrow, write_tables

D = dt.date

TRIPS = [
    trip("2013-07-01 00:00:00", "2013-07-01 00:10:00", 600),
    trip("2013-07-01 23:59:59", "2013-07-02 00:02:04", 125),
    trip("2013-07-01 12:00:00", None, None),
    trip("2013-07-02 08:15:30", None, None),
    trip("2016-02-29 07:05:00", "2016-02-29 07:06:01", 61),
    trip("2018-05-31 18:00:00", "2018-05-31 18:01:30", 90),
    trip(None, None, 300),
    trip(None, None, None),
]

SHARDS = {
    "12": [wrow("725030", "2012", "12", "31", 35.0, 39.0, 30.0, "9.0", 0.0)],
    "13": [
        wrow("725030", "2013", "07", "01", 75.5, 80.1, 71.0, "7.2", 0.4),
        wrow("725031", "2013", "07", "01", 70.0, 74.0, 66.0, "5.0", 0.0),
        wrow("725030", "2013", "7", "2", 77.0, 82.0, 72.0, "6.0", None),
    ],
    "16": [wrow("725030", "2016", "02", "29", 50.0, 61.0, 44.0, "999.9", 0.0)],
    "18": [wrow("725030", "2018", "12", "31", 40.0, 47.0, 35.0, "8.0", 1.1)],
    "19": [wrow("725030", "2019", "01", "01", 48.0, 58.0, 40.0, "12.0", 0.1)],
}


@pytest.fixture
def root(spark, scratch_dir):
    return write_tables(spark, scratch_dir, TRIPS, SHARDS)


def test_preview_and_count(spark, root):
    preview = trips.run_preview_trips(spark, root).collect()
    assert len(preview) == 6
    assert all(r.starttime is not None for r in preview)
    assert trips.run_count_trips(spark, root).collect()[0].TRIP == 5


def test_preview_columns_for_a_midnight_crossing(spark, root):
    rows = {r.starttime: r for r in trips.preview_trips(read_trips(spark, root), n=10, ordered=True).collect()}
    r = rows[dt.datetime(2013, 7, 1, 23, 59, 59)]
    assert (r.TRIP_DURATION_Minutes, r.start_time_HOUR, r.start_time_MINUTE, r.stop_time_HOUR, r.stop_time_MINUTE) == (
        2.08, 23, 59, 0, 2
    )
    assert rows[dt.datetime(2013, 7, 1, 12, 0)].stop_time_HOUR is None


def test_daily_stats_counts_and_means(spark, root):
    rows = [tuple(r) for r in trips.run_daily_ride_stats(spark, root).collect()]
    assert rows == [
        (D(2013, 7, 1), 3, 6.04),
        (D(2013, 7, 2), 1, None),
        (D(2016, 2, 29), 1, 1.02),
        (D(2018, 5, 31), 1, 1.5),
    ]


def test_mean_tie_rounds_half_away_from_zero(spark):
    day = [trip(f"2014-01-01 0{i}:00:00", None, 60) for i in range(9)] + [trip("2014-01-01 09:00:00", None, 63)]
    df = spark.createDataFrame([tuple(r[f.name] for f in TRIPS_SCHEMA.fields) for r in day], TRIPS_SCHEMA)
    assert trips.daily_ride_stats(df).collect()[0].avg_duration_min == 1.01


def test_negative_mean_rounds_away_from_zero(spark):
    from ridelens.functions.means import mean_minutes

    out = spark.createDataFrame([(-603, 10), (603, 10), (0, 0)], "s long, n long").select(mean_minutes("s", "n").alias("m"))
    assert [r.m for r in out.collect()] == [-1.01, 1.01, None]


def test_station_weather_rows_dates_and_order(spark, root):
    rows = weather.run_station_weather(spark, root).collect()
    assert [r.obs_date for r in rows] == [D(2013, 7, 1), D(2013, 7, 2), D(2016, 2, 29), D(2018, 12, 31)]
    assert rows[1].precip_in is None
    assert rows[2].wind_speed_knots == "999.9"


def test_rides_with_weather_rows(spark, root):
    rows = dataset.run_rides_with_weather(spark, root).collect()
    assert [(r.ride_date, r.day_of_week, r.month) for r in rows] == [
        (D(2013, 7, 1), "Monday", 7),
        (D(2013, 7, 2), "Tuesday", 7),
        (D(2016, 2, 29), "Monday", 2),
    ]
    assert dataset.run_rides_with_weather(spark, root).columns == [
        "ride_date", "day_of_week", "month", "avg_duration_min", "num_rides",
        "temp_f", "max_temp_f", "min_temp_f", "wind_speed_knots", "precip_in",
    ]


def test_doubled_weather_day_gives_two_rows(spark, scratch_dir):
    shards = {k: list(v) for k, v in SHARDS.items()}
    shards["13"].append(wrow("725030", "2013", "07", "01", 76.0, 81.0, 70.0, "7.0", 0.3))
    root = write_tables(spark, scratch_dir, TRIPS, shards)
    assert dataset.run_rides_with_weather(spark, root).count() == 4


def test_null_month_stays_in_weather_and_leaves_join(spark, scratch_dir):
    shards = {k: list(v) for k, v in SHARDS.items()}
    shards["13"].append(wrow("725030", "2013", None, "05"))
    root = write_tables(spark, scratch_dir, TRIPS, shards)
    sw = weather.run_station_weather(spark, root).collect()
    assert len(sw) == 5 and sw[-1].obs_date is None
    assert dataset.run_rides_with_weather(spark, root).count() == 3


def test_impossible_date_fails_station_weather(spark, scratch_dir):
    shards = {k: list(v) for k, v in SHARDS.items()}
    shards["13"].append(wrow("725030", "2013", "02", "30"))
    root = write_tables(spark, scratch_dir, TRIPS, shards)
    with pytest.raises(Exception, match="no real date"):
        weather.run_station_weather(spark, root).collect()
    # The lenient reading keeps the row with a NULL date instead.
    lenient = weather.run_weather_all_stations_daily(spark, root).where("obs_date IS NULL").count()
    assert lenient == 1


def test_empty_trips(spark, scratch_dir):
    root = write_tables(spark, scratch_dir, [], SHARDS)
    assert trips.run_count_trips(spark, root).collect()[0].TRIP == 0
    for job in (trips.run_preview_trips, trips.run_rides_per_day, trips.run_daily_ride_stats, dataset.run_rides_with_weather):
        df = job(spark, root)
        assert df.count() == 0 and len(df.columns) > 0
    rng = trips.run_ride_date_range(spark, root).collect()[0]
    assert rng.n_days == 0 and rng.first_ride_date is None and rng.span_days is None


def test_build_dataset_refuses_existing_table(spark, root, scratch_dir):
    daily = dataset.rides_with_weather(read_trips(spark, root), read_shards(spark, root, "13", "18"))
    spark.sql("CREATE DATABASE IF NOT EXISTS case_build")
    first = dataset.build_dataset(spark, daily, f"{scratch_dir}/csv1", "case_build.build_dataset")
    assert first.count() == 3
    with pytest.raises(TableExistsError):
        dataset.build_dataset(spark, daily, f"{scratch_dir}/csv2", "case_build.build_dataset")
    assert spark.table("case_build.build_dataset").count() == 3


def test_shard_suffix_is_text_from_the_table_name(spark, scratch_dir):
    shards = {"13": [wrow("725030", "1999", "07", "01")], "130": [wrow("725030", "2013", "07", "09")],
              "19": [wrow("725030", "2013", "07", "03")]}
    root = write_tables(spark, scratch_dir, TRIPS, shards)
    got = sorted((r.suffix, r.year) for r in read_shards(spark, root, "13", "18").collect())
    # '130' lies between '13' and '18' as text; the year column is not consulted.
    assert got == [("13", "1999"), ("130", "2013")]
