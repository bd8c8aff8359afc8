"""Custom operators against brute force on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from ridelens.functions.geo import EARTH_RADIUS_KM
from ridelens.operators.nearest import nearest
from ridelens.operators.sequences import consecutive_pairs
from ridelens.plans import stations, trips, weather
from ridelens.sources.tables import TRIPS_SCHEMA
from tests.tables import trip


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_is_exact_for_far_dateline_and_polar_points(spark):
    rng = random.Random(5)
    queries = [(1, 0.0, 0.0), (2, 10.0, 179.95), (3, 89.9, 45.0), (4, -45.0, -100.0), (5, 40.7, -73.9)]
    cands = [(50.0, 100.0, "A", "1"), (-60.0, -170.0, "B", "1"), (10.0, -179.95, "C", "1"), (89.95, -135.0, "D", "1"),
             (40.75, -73.95, "E", "1"), (40.75, -73.95, "E", "0")]
    cands += [(rng.uniform(-80, 80), rng.uniform(-180, 180), f"R{i}", "9") for i in range(40)]
    q = spark.createDataFrame(queries, "q_id long, q_lat double, q_lon double")
    c = spark.createDataFrame(cands, "c_lat double, c_lon double, usaf string, wban string")
    got = {r.q_id: (r.usaf, r.wban, r.dist) for r in nearest(q, c, ["usaf", "wban"]).collect()}
    for qid, lat, lon in queries:
        best = min(cands, key=lambda x: (_haversine((lat, lon), (x[0], x[1])), x[2], x[3]))
        assert got[qid][:2] == (best[2], best[3])
        assert abs(got[qid][2] - _haversine((lat, lon), (best[0], best[1]))) < 1e-6


def test_consecutive_pairs_across_empty_days_and_repeats(spark):
    rows = [
        trip("2014-01-01 08:00:00", "2014-01-01 08:10:00", 600, bikeid=1, start_station_id=1, end_station_id=2),
        trip("2014-01-01 08:00:00", "2014-01-01 08:10:00", 600, bikeid=1, start_station_id=1, end_station_id=2),
        trip("2014-01-01 18:00:00", "2014-01-01 18:10:00", 600, bikeid=1, start_station_id=2, end_station_id=3),
        trip("2014-01-05 07:00:00", "2014-01-05 07:10:00", 600, bikeid=1, start_station_id=4, end_station_id=5),
        trip("2014-01-05 09:00:00", None, None, bikeid=1, start_station_id=5, end_station_id=6),
        trip("2014-01-02 09:00:00", "2014-01-02 09:05:00", 300, bikeid=2, start_station_id=7, end_station_id=8),
    ]
    df = spark.createDataFrame([tuple(r[f.name] for f in TRIPS_SCHEMA.fields) for r in rows], TRIPS_SCHEMA)
    moves = sorted((r.bikeid, r.from_station_id, r.to_station_id, r.taken_at) for r in stations.bike_rebalancing_moves(df).collect())
    # Bike 1 is left at 3 on 1 January and taken from 4 four days later: one move.
    assert moves == [(1, 3, 4, dt.datetime(2014, 1, 5, 7, 0))]
    pairs = consecutive_pairs(df, "bikeid", F.to_date("starttime"), ["starttime"], ["end_station_id"], dedupe_columns=df.columns)
    assert pairs.count() == 3


def test_rolling_window_counts_missing_days_as_zero(spark):
    rows = [trip("2014-01-01 08:00:00"), trip("2014-01-01 09:00:00"), trip("2014-01-05 08:00:00"), trip("2014-01-09 08:00:00")]
    df = spark.createDataFrame([tuple(r[f.name] for f in TRIPS_SCHEMA.fields) for r in rows], TRIPS_SCHEMA)
    got = [tuple(r) for r in trips.rolling_7day_rides(df).collect()]
    assert got == [
        (dt.date(2014, 1, 1), 2, 2, 1, 2 / 7),
        (dt.date(2014, 1, 5), 1, 3, 2, 3 / 7),
        (dt.date(2014, 1, 9), 1, 2, 2, 2 / 7),
    ]


def test_weekday_hour_matrix_has_every_cell_for_empty_input(spark):
    df = spark.createDataFrame([], TRIPS_SCHEMA)
    out = trips.weekday_hour_matrix(df).collect()
    assert len(out) == 168 and all(r.num_rides == 0 for r in out)
    assert len(trips.hourly_ride_profile(df).collect()) == 24


def test_gap_interpolation_fills_linearly(spark):
    days = spark.createDataFrame(
        [(dt.date(2014, 1, 1), 10.0), (dt.date(2014, 1, 4), 16.0), (dt.date(2014, 1, 2), 9999.9), (dt.date(2014, 1, 4), 18.0)],
        "obs_date date, temp_f double",
    )
    got = [tuple(r) for r in weather.weather_gap_interpolation(days).collect()]
    assert [(d, f) for d, _, f in got] == [
        (dt.date(2014, 1, 1), False),
        (dt.date(2014, 1, 2), True),
        (dt.date(2014, 1, 3), True),
        (dt.date(2014, 1, 4), False),
    ]
    assert [t for _, t, _ in got] == pytest.approx([10.0, 37 / 3, 44 / 3, 17.0])


def test_yearly_growth_needs_the_previous_calendar_year(spark):
    rows = [trip("2013-07-01 08:00:00"), trip("2014-07-01 08:00:00"), trip("2014-07-02 08:00:00"), trip("2016-07-01 08:00:00")]
    df = spark.createDataFrame([tuple(r[f.name] for f in TRIPS_SCHEMA.fields) for r in rows], TRIPS_SCHEMA)
    got = [(r.year, r.num_rides, r.growth) for r in trips.yearly_ride_totals(df).collect()]
    assert got == [(2013, 1, None), (2014, 2, 1.0), (2016, 1, None)]


def test_any_case_lookup_ignores_case_and_blanks(spark):
    rows = [("LA GUARDIA AIRPORT", "1"), ("La  Guardia ", "2"), ("LAGUARDIA", "3"), (None, "4")]
    st = spark.createDataFrame(rows, "name string, usaf string")
    assert sorted(r.usaf for r in weather.find_stations_any_case(st, "la guardia").collect()) == ["1", "2"]
    assert sorted(r.usaf for r in weather.find_stations(st).collect()) == ["1"]


def test_bike_moves_match_brute_force_on_random_histories(spark):
    rng = random.Random(23)
    rows = []
    for bike in range(1, 6):
        t = dt.datetime(2014, 3, 1, 6, 0)
        for _ in range(rng.randint(5, 40)):
            # Gaps from minutes to several days; some trips repeat exactly or tie on start.
            t += dt.timedelta(minutes=rng.choice([5, 30, 90, 600, 1440, 4000]))
            a, b = rng.randint(1, 4), rng.randint(1, 4)
            dur = rng.choice([60, 300, 900])
            r = trip(t.isoformat(sep=" "), (t + dt.timedelta(seconds=dur)).isoformat(sep=" "), dur,
                     bikeid=bike, start_station_id=a, end_station_id=b)
            rows.append(r)
            if rng.random() < 0.15:
                rows.append(dict(r))
            if rng.random() < 0.1:
                rows.append(dict(r, end_station_id=(b % 4) + 1, start_station_name="tie"))
    df = spark.createDataFrame([tuple(r[f.name] for f in TRIPS_SCHEMA.fields) for r in rows], TRIPS_SCHEMA)
    got = sorted(tuple(r) for r in stations.bike_rebalancing_moves(df).collect())

    cols = [f.name for f in TRIPS_SCHEMA.fields]
    order = ["starttime", "stoptime", "tripduration", "start_station_id"] + [
        c for c in cols if c not in ("starttime", "stoptime", "tripduration", "start_station_id")
    ]

    def sort_key(r):
        return tuple((r[c] is not None, r[c] if r[c] is not None else 0) for c in order)

    expected = []
    distinct = {tuple(r[c] for c in cols): r for r in rows}.values()
    for bike in {r["bikeid"] for r in distinct}:
        history = sorted((r for r in distinct if r["bikeid"] == bike), key=sort_key)
        for prev, cur in zip(history, history[1:]):
            if cur["start_station_id"] != prev["end_station_id"]:
                expected.append((bike, prev["end_station_id"], cur["start_station_id"], prev["stoptime"], cur["starttime"]))
    assert got == sorted(expected)


def test_rolling_window_matches_brute_force_on_random_days(spark):
    rng = random.Random(31)
    start = dt.date(2015, 1, 1)
    counts = {}
    rows = []
    for _ in range(300):
        day = start + dt.timedelta(days=rng.randint(0, 120))
        counts[day] = counts.get(day, 0) + 1
        rows.append(trip(f"{day.isoformat()} {rng.randint(0, 23):02d}:00:00"))
    rows.append(trip(None, None, 60))
    df = spark.createDataFrame([tuple(r[f.name] for f in TRIPS_SCHEMA.fields) for r in rows], TRIPS_SCHEMA)
    got = [tuple(r) for r in trips.rolling_7day_rides(df).collect()]
    expected = []
    for day in sorted(counts):
        window = [counts[d] for d in counts if 0 <= (day - d).days <= 6]
        expected.append((day, counts[day], sum(window), len(window), sum(window) / 7))
    assert got == expected


def test_nearest_matches_brute_force_for_random_global_points(spark):
    rng = random.Random(41)
    queries = [(i, rng.uniform(-89.9, 89.9), rng.uniform(-180, 180)) for i in range(40)]
    # Few candidates, so many queries need several rounds of wider cells.
    cands = [(rng.uniform(-89.9, 89.9), rng.uniform(-180, 180), f"S{i:02d}", "0") for i in range(12)]
    q = spark.createDataFrame(queries, "q_id long, q_lat double, q_lon double")
    c = spark.createDataFrame(cands, "c_lat double, c_lon double, usaf string, wban string")
    got = {r.q_id: (r.usaf, r.dist) for r in nearest(q, c, ["usaf", "wban"]).collect()}
    assert set(got) == {qid for qid, _, _ in queries}
    for qid, lat, lon in queries:
        best = min(cands, key=lambda x: (_haversine((lat, lon), (x[0], x[1])), x[2]))
        assert got[qid][0] == best[2]
        assert abs(got[qid][1] - _haversine((lat, lon), (best[0], best[1]))) < 1e-6
