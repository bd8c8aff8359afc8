"""Hand-made cases at the edges: folder names, time zones, the date line and odd text."""

from __future__ import annotations

import math
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ridelens.functions.dates import date_problem, hour_start
from ridelens.functions.measures import wind_number
from ridelens.operators.nearest import nearest
from ridelens.plans.quality import search_trip_rows, trips_duration_mismatch
from ridelens.sources.shards import read_shards, shard_roots
from ridelens.sources.tables import TRIPS_SCHEMA, WEATHER_SCHEMA


@pytest.mark.parametrize("folder", ["gsod20_all", "with space", "plain"])
def test_shards_below_any_root(spark, scratch_dir, folder):
    root = f"{scratch_dir}/{folder}"
    for year in (12, 13, 14):
        rows = spark.createDataFrame([(str(year),)], "stn string")
        rows.select(*[F.col("stn") if f.name == "stn" else F.lit(None).cast(f.dataType).alias(f.name) for f in WEATHER_SCHEMA]).write.parquet(f"{root}/gsod20{year}.parquet")
    assert len(shard_roots(spark, root, "13", "14")) == 2
    got = read_shards(spark, root, "13", "14", with_table_name=True).collect()
    assert sorted((r.suffix, r.shard, r.stn) for r in got) == [("13", "gsod2013", "13"), ("14", "gsod2014", "14")]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_wall_clock_across_the_clock_change(spark, zone):
    start, stop = datetime(2018, 3, 11, 1, 30), datetime(2018, 3, 11, 2, 30, 0, 500_000)
    values = {"starttime": start, "stoptime": stop, "tripduration": 3600}
    trips = spark.createDataFrame([tuple(values.get(f.name) for f in TRIPS_SCHEMA)], TRIPS_SCHEMA)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert trips_duration_mismatch(trips).count() == 0
        assert trips_duration_mismatch(trips, 0.4).first()["difference"] == 0.5
        assert trips.select(hour_start("stoptime")).first()[0] == datetime(2018, 3, 11, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def angle(a, b):
    (la, lo), (ma, mo) = [[math.radians(x) for x in p] for p in (a, b)]
    return 2 * math.asin(math.sqrt(math.sin((la - ma) / 2) ** 2 + math.cos(la) * math.cos(ma) * math.sin((lo - mo) / 2) ** 2))


def test_nearest_with_few_candidates_near_the_date_line(spark):
    rng = random.Random(2)
    for n in (1, 2, 5, 12):
        places = [(rng.uniform(-90, 90), rng.choice([rng.uniform(-180, 180), rng.uniform(160, 180), rng.uniform(-180, -160)])) for _ in range(n)]
        asked = [(0.0, -179.9), (0.0, 180.0), (89.0, 10.0)] + [(rng.uniform(-80, 80), rng.choice([-1, 1]) * rng.uniform(150, 180)) for _ in range(40)]
        queries = spark.createDataFrame([(i, *p) for i, p in enumerate(asked)], "q_id int, q_lat double, q_lon double")
        stations = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "name int, c_lat double, c_lon double")
        got = {r.q_id: r.name for r in nearest(queries, stations, ["name"]).collect()}
        assert got == {i: min(range(n), key=lambda j: angle(p, places[j])) for i, p in enumerate(asked)}


def test_odd_text(spark):
    wind = spark.createDataFrame([(w,) for w in (" 5.5", "NaN", "5d", "Infinity", "999.9", ".5", "", None, "5\n")], "w string")
    assert [r[0] for r in wind.select(wind_number("w")).collect()] == [5.5, None, None, None, None, 0.5, None, None, None]
    parts = spark.createDataFrame([("2018", "12\n", "1"), ("2018", "12", "1")], "y string, m string, d string")
    assert [r[0] for r in parts.select(date_problem("y", "m", "d")).collect()] == ["not_a_number", None]
    names = ["İstanbul St", "ΟΔΟΣ 1", "Main St"]
    trips = spark.createDataFrame([tuple(n if f.name == "start_station_name" else None for f in TRIPS_SCHEMA) for n in names], TRIPS_SCHEMA)
    for term, hits in (("ist", 1), ("İST", 1), ("οδοσ", 1), ("ST", 2)):
        assert search_trip_rows(trips, term).count() == hits
