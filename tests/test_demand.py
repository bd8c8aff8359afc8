"""Station reports, carried weather and the demand forecast on hand-made trips; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from ridelens.plans.demand import run_station_demand_forecast, run_weather_as_of_ride_day, station_demand_forecast
from ridelens.plans.station_reports import run_departures_with_subtotals, station_idle_spells
from ridelens.plans.stations import station_daily_departures
from ridelens.sources.shards import read_shards
from ridelens.sources.tables import read_trips
from tests.conftest import table_dir
from tests.tables import trip, ts, weather, write_tables


def test_weather_is_carried_forward(spark, scratch_dir):
    trips = [trip(f"2013-07-{day:02} 10:00:00", None, 60) for day in (1, 3, 4, 6)]
    shards = {"13": [weather("725030", "2013", "07", "02", 70.0, prcp=0.1), weather("725030", "2013", "7", "2", 80.0, prcp=99.99), weather("725030", "2013", "07", "05", 9999.9, wdsp=" x"), weather("725031", "2013", "07", "04")]}
    rows = run_weather_as_of_ride_day(spark, write_tables(spark, scratch_dir + "/t", trips, shards)).collect()
    got = [(r.ride_date.day, r.weather_date and r.weather_date.day, r.age_days, r.temp_f, r.wind_speed_knots, r.precip_in) for r in rows]
    assert got == [(1, None, None, None, None, None), (3, 2, 1, 75.0, 5.0, 0.1), (4, 2, 2, 75.0, 5.0, 0.1), (6, 5, 1, None, None, 0.0)]


def test_subtotals(spark, scratch_dir):
    rows = [("2013-07-01 10:00:00", 60, 1, "Customer"), ("2013-07-09 10:00:00", 63, 1, " Customer "), ("2013-08-01 10:00:00", None, None, "")]
    trips = [trip(start, None, seconds, start_station_id=station, usertype=kind) for start, seconds, station, kind in rows]
    found = run_departures_with_subtotals(spark, write_tables(spark, scratch_dir + "/t", [*trips, trip(None, None, 5)])).collect()
    got = {(r.level, r.start_station_id, r.usertype, r.month and r.month.month): (r.departures, r.avg_duration_min) for r in found}
    assert len(found) == len(got) == 15
    assert got["total", None, None, None] == (3, 1.03) and got["station", None, None, None] == (1, None)
    assert got["station+usertype+month", 1, "Customer", 7] == (2, 1.03) and got["usertype", None, "unknown", None] == (1, None)


def test_idle_spells(spark, scratch_dir):
    trips = [
        trip("2013-07-01 10:59:59", "2013-07-01 11:05:00", 60, start_station_id=1, end_station_id=2),
        trip("2013-07-02 11:00:00", "2013-07-02 12:00:00", 60, start_station_id=1, end_station_id=2),
        trip("2013-07-03 11:30:00", "2013-07-09 00:00:00", 60, start_station_id=1, end_station_id=None),
        trip("2013-07-03 11:30:00", None, 60, start_station_id=None, end_station_id=1),
    ]
    source = read_trips(spark, write_tables(spark, scratch_dir + "/t", trips + trips[:1]))
    one = (1, ts("2013-07-01 11:00:00"), ts("2013-07-02 11:00:00"), 24)
    two = (2, ts("2013-07-01 12:00:00"), ts("2013-07-02 12:00:00"), 24)
    assert sorted(map(tuple, station_idle_spells(source).collect())) == [one, two]
    assert station_idle_spells(source, 25).count() == 0
    assert station_idle_spells(source, 23).count() == 3


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_mean(spark, folder):
    rows = run_station_demand_forecast(spark, table_dir(folder)).toPandas()
    assert len(rows) == rows["start_station_id"].nunique() * rows["ride_date"].nunique() > 0
    assert (rows["predicted"] >= 0).all()
    error, plain = ((rows[c] - rows["departures"]).pow(2).sum() for c in ("predicted", "baseline"))
    assert error < plain


def test_forecast_never_sees_later_rides(spark):
    root = table_dir("sf0.01")
    trips, shards = read_trips(spark, root), read_shards(spark, root, "13", "18")
    # The same days stay, but each later trip now leaves from one station, fifty times over.
    later = trips.where("starttime >= '2018-01-01'").selectExpr("* EXCEPT (start_station_id)", "519L AS start_station_id", "explode(sequence(1, 50)) AS n").drop("n")
    one, other = (station_demand_forecast(t, shards).select("start_station_id", "ride_date", "baseline", "predicted").toPandas().sort_values(["start_station_id", "ride_date"], ignore_index=True) for t in (trips, trips.where("starttime < '2018-01-01'").unionByName(later)))
    assert one.shape == other.shape and (one["start_station_id"] == other["start_station_id"]).all()
    assert one["predicted"].to_numpy() == pytest.approx(other["predicted"].to_numpy()) and one["baseline"].to_numpy() == pytest.approx(other["baseline"].to_numpy())


def test_forecast_rows(spark, scratch_dir):
    days = [dt.date(2017, 12, 1) + dt.timedelta(d) for d in range(35)]
    trips = [trip(f"{d} 08:00:00", None, 60, start_station_id=1 + i % 2) for i, d in enumerate(days)] + [trip("2018-01-02 09:00:00", None, 60, start_station_id=9)]
    shards = {s: [weather("725030", str(d.year), f"{d.month:02}", f"{d.day:02}") for d in days if d.year == 2000 + int(s)] for s in ("17", "18")}
    root = write_tables(spark, scratch_dir + "/t", trips, shards)
    got = {(r.start_station_id, r.ride_date.day): r for r in run_station_demand_forecast(spark, root).collect()}
    assert set(got) == {(s, d) for s in (1, 2) for d in (1, 2, 3, 4)}
    counts = {(r.start_station_id, r.ride_date.day): r.departures for r in station_daily_departures(read_trips(spark, root)).where("ride_date >= '2018-01-01'").collect()}
    assert all(r.departures == counts.get(key, 0) and r.baseline == pytest.approx((16 if key[0] == 1 else 15) / 31) for key, r in got.items())
