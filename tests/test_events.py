"""Event streams, bike itineraries and the stored tables on hand-made trips; all rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridelens.plans.itineraries import frequent_bike_itineraries
from ridelens.plans.prepared import bike_station_directory
from ridelens.sources.tables import TRIPS_SCHEMA, read_trips
from ridelens.streaming.daily import trip_stream
from ridelens.streaming.events import stream_empty_station_alerts, stream_match_starts_and_stops
from tests.tables import trip, ts, write_tables


def _trips(spark, folder, rows):
    return read_trips(spark, write_tables(spark, folder, rows))


def test_starts_and_stops_in_any_order(spark, scratch_dir):
    """Files that arrive after a restart close rides and reopen others."""
    ride = lambda start, stop, bike=1, end=9: trip(start and f"2013-07-01 {start}:00", stop and f"2013-07-0{stop}:00", 60, bikeid=bike, start_station_id=5, end_station_id=end)
    early = [ride("10:00", "1 10:00"), ride("10:00", None), ride("12:00", "3 08:00", end=None), ride(None, "3 08:00", end=7), ride("10:00", "1 10:30", bike=None)]
    late = [ride("11:00", "1 12:00"), ride(None, "1 09:00"), ride("23:00", None, bike=2)]
    inbox = f"{scratch_dir}/inbox"

    def drained():
        stream = lambda *columns: trip_stream(spark, f"{inbox}/*.parquet", 1).select(*columns)
        rows = stream_match_starts_and_stops(stream("bikeid", "starttime", "start_station_id"), stream("bikeid", "stoptime", "end_station_id"), f"{scratch_dir}/out", f"{scratch_dir}/state")
        return sorted((r.bikeid, r.starttime.hour, r.stoptime, r.end_station_id) for r in rows.collect())

    _trips(spark, f"{scratch_dir}/a", early).coalesce(1).write.parquet(f"{inbox}/1.parquet")
    assert drained() == [(1, 10, None, None), (1, 12, ts("2013-07-03 08:00:00"), 7)]
    _trips(spark, f"{scratch_dir}/b", late).coalesce(1).write.parquet(f"{inbox}/2.parquet")
    want = [(1, 10, None, None), (1, 11, ts("2013-07-01 12:00:00"), 9), (1, 12, ts("2013-07-03 08:00:00"), 7), (2, 23, None, None)]
    assert drained() == want == drained()


def test_late_departures_withdraw_alerts(spark, scratch_dir):
    leave = lambda at, station=1: trip(at, None, 60, start_station_id=station)
    early = [leave("2013-07-01 10:00:00"), leave("2013-07-03 10:00:00"), leave("2013-07-04 09:59:59"), leave("2013-07-05 09:59:59", None), leave(None)]
    late = [leave("2013-07-02 10:00:00"), leave("2013-07-02 12:00:00"), leave("2013-07-02 12:00:00")]
    inbox = f"{scratch_dir}/inbox"

    def drained():
        rows = stream_empty_station_alerts(trip_stream(spark, f"{inbox}/*.parquet", 1), f"{scratch_dir}/out", f"{scratch_dir}/state").collect()
        return sorted((str(r.last_departure), str(r.alert_at), str(r.resumed_at)) for r in rows)

    _trips(spark, f"{scratch_dir}/a", early).coalesce(1).write.parquet(f"{inbox}/1.parquet")
    last = ("2013-07-04 09:59:59", "2013-07-05 09:59:59", "None")
    assert drained() == [("2013-07-01 10:00:00", "2013-07-02 10:00:00", "2013-07-03 10:00:00"), last]
    _trips(spark, f"{scratch_dir}/b", late).coalesce(1).write.parquet(f"{inbox}/2.parquet")
    assert drained() == [("2013-07-01 10:00:00", "2013-07-02 10:00:00", "2013-07-02 10:00:00"), last]


def test_itineraries(spark, scratch_dir):
    def bike(number, *stations):
        return [trip(f"2013-07-0{day} 10:00:00", None, 60, bikeid=number, start_station_id=a, end_station_id=b) for day, (a, b) in enumerate(stations, 1)]

    rows = bike(1, (1, 2), (2, 1), (1, 2), (2, 3)) + bike(2, (1, 2), (2, 1), (1, 2), (3, 4)) + bike(3, (2, 3), (4, 5))
    source = _trips(spark, f"{scratch_dir}/t", rows + rows[:3])
    got = {tuple(r.itinerary): (r.num_bikes, r.num_runs) for r in frequent_bike_itineraries(source).collect()}
    assert got == {(1, 2, 1): (2, 2), (2, 1, 2): (2, 2), (1, 2, 1, 2): (2, 2)}
    assert frequent_bike_itineraries(source, "0.7").count() == 0
    assert frequent_bike_itineraries(spark.createDataFrame([], TRIPS_SCHEMA)).count() == 0


def test_directory_takes_the_usual_name_and_place(spark, scratch_dir):
    at = lambda name, lat, lon: trip("2013-07-01 10:00:00", None, 60, start_station_id=1, start_station_name=name, start_station_latitude=lat, start_station_longitude=lon, end_station_id=None)
    rows = [at(" B ", 1.0, 2.0), at("B", 1.0, None), at("A", 1.0, None), at("A ", 1.0, 1.0), at("  ", None, 1.0), at(None, None, None), at("", None, None)]
    got = bike_station_directory(_trips(spark, f"{scratch_dir}/t", rows)).select("station_name", "latitude", "longitude", "departures", "arrivals", F.col("last_used").isNotNull())
    assert [tuple(r) for r in got.collect()] == [("A", 1.0, 1.0, 7, 0, True)]
