"""Plan properties: shard pruning, pushdown, no Python UDFs and stable results."""

from __future__ import annotations

import pytest

from tests.conftest import table_dir


def _scan_files(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    found = []

    def walk(p):
        if "Scan" in p.nodeName():
            metrics = p.metrics()
            if metrics.contains("numFiles"):
                found.append(metrics.apply("numFiles").value())
        children = p.children()
        for i in range(children.size()):
            walk(children.apply(i))

    walk(plan)
    return found


def test_shard_range_reads_only_its_files(spark):
    from ridelens.sources.shards import read_shards

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        in_range = _scan_files(read_shards(spark, table_dir("sf0.01"), "13", "18").where("stn = '725030'"))
        everything = _scan_files(read_shards(spark, table_dir("sf0.01")).where("stn = '725030'"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert in_range == [6] and everything == [8]


def test_filters_and_columns_reach_the_scan(spark):
    from ridelens.plans import trips

    plan = trips.run_daily_ride_stats(spark, table_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(starttime)" in plan
    assert "ReadSchema: struct<tripduration:bigint,starttime:timestamp_ntz>" in plan


def test_no_python_udf_in_any_plan(spark):
    from ridelens.plans import dataset, quality, stations, trips, weather

    root = table_dir("sf0.001")
    jobs = [trips.run_daily_ride_stats, dataset.run_rides_with_weather, stations.run_bike_rebalancing_moves,
            quality.run_search_trip_rows, weather.run_monthly_weather_normals, stations.run_station_name_variants]
    for job in jobs:
        text = job(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_results_do_not_depend_on_partition_count(spark, partitions):
    from ridelens.plans import dataset

    root = table_dir("odd")
    base = sorted((tuple(r) for r in dataset.run_rides_with_weather(spark, root).collect()), key=repr)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        again = sorted((tuple(r) for r in dataset.run_rides_with_weather(spark, root).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert again == base


def test_results_do_not_depend_on_session_time_zone(spark):
    from ridelens.plans import trips

    root = table_dir("sf0.01")
    base = trips.run_hourly_ride_profile(spark, root).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        again = trips.run_hourly_ride_profile(spark, root).collect()
        days = trips.run_rides_per_day(spark, root).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert again == base
    assert days == trips.run_rides_per_day(spark, root).count()


def test_invariants_of_the_daily_roll_up(spark):
    from pyspark.sql import functions as F

    from ridelens.plans import dataset, trips, weather
    from ridelens.sources.tables import read_trips

    root = table_dir("odd")
    daily = trips.run_rides_per_day(spark, root)
    started = read_trips(spark, root).where("starttime IS NOT NULL").count()
    assert daily.agg(F.sum("num_rides")).first()[0] == started
    joined = {r.ride_date for r in dataset.run_rides_with_weather(spark, root).collect()}
    ride_days = {r.ride_date for r in daily.collect()}
    weather_days = {r.obs_date for r in weather.run_station_weather(spark, root).collect() if r.obs_date}
    assert joined == ride_days & weather_days


def test_shards_held_as_catalog_tables(spark, scratch_dir):
    from ridelens.sources.shards import read_shard_tables, read_shards
    from ridelens.sources.tables import table_path

    root = table_dir("sf0.001")
    spark.sql("CREATE DATABASE IF NOT EXISTS shard_tables_case")
    for y in range(12, 20):
        spark.read.parquet(table_path(root, f"gsod20{y}")).write.mode("overwrite").saveAsTable(f"shard_tables_case.gsod20{y}")
    from_tables = read_shard_tables(spark, "13", "18", database="shard_tables_case")
    from_files = read_shards(spark, root, "13", "18")
    assert from_tables.columns == from_files.columns
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    assert rows(from_tables) == rows(from_files)


@pytest.mark.parametrize(
    "job_name,keys",
    [
        ("trips.run_daily_ride_stats", ["ride_date"]),
        ("weather.run_station_weather", ["obs_date"]),
        ("dataset.run_rides_with_weather", ["ride_date"]),
        ("trips.run_hourly_ride_profile", ["start_hour"]),
        ("trips.run_weekday_hour_matrix", ["day_number", "start_hour"]),
        ("trips.run_monthly_ride_stats", ["year", "month"]),
        ("trips.run_rolling_7day_rides", ["ride_date"]),
        ("stations.run_top_start_stations", ["rank"]),
        ("weather.run_weather_for_found_stations", ["stn", "obs_date"]),
    ],
)
def test_sorted_results_come_in_order(spark, job_name, keys):
    from ridelens.plans import dataset, stations, trips, weather

    modules = {"trips": trips, "weather": weather, "dataset": dataset, "stations": stations}
    mod, fn = job_name.split(".")
    rows = getattr(modules[mod], fn)(spark, table_dir("sf0.01")).collect()
    assert rows

    def key(r):
        # NULLs sort last in these results.
        return tuple((r[k] is None, r[k] if r[k] is not None else 0) for k in keys)

    assert [key(r) for r in rows] == sorted(key(r) for r in rows)


def test_empty_shard_range_gives_empty_result_with_columns(spark):
    from ridelens.plans import weather
    from ridelens.sources.shards import read_shard_tables, read_shards

    root = table_dir("sf0.001")
    files = read_shards(spark, root, "50", "60")
    assert files.count() == 0 and files.columns[0] == "suffix" and "stn" in files.columns
    assert weather.station_weather(files).count() == 0
    tables = read_shard_tables(spark, "50", "60", database="default")
    assert tables.count() == 0 and tables.columns == files.columns


def _trip_scans(df) -> int:
    """Scans of the trip table in the plan that ran; reused shuffles do not count."""
    df.collect()
    ran = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return ran.count("FileScan parquet")


def test_station_queries_scan_the_trips_once(spark):
    from ridelens.plans import stations
    from ridelens.sources.tables import read_trips

    trips = read_trips(spark, table_dir("sf0.01"))
    assert _trip_scans(stations.bike_rebalancing_moves(trips)) == 1
    assert _trip_scans(stations.bike_station_locations(trips)) == 1


def test_jobs_read_catalog_tables(spark):
    from ridelens.plans import dataset
    from ridelens.sources.shards import read_shards
    from ridelens.sources.tables import table_path

    root = table_dir("sf0.001")
    spark.sql("CREATE DATABASE IF NOT EXISTS catalog_jobs_case")
    for name in ["trips", *[f"gsod20{y}" for y in range(12, 20)]]:
        spark.read.parquet(table_path(root, name)).write.mode("overwrite").saveAsTable(f"catalog_jobs_case.{name}")
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    from_tables = rows(dataset.run_rides_with_weather(spark, "catalog:catalog_jobs_case"))
    assert from_tables and from_tables == rows(dataset.run_rides_with_weather(spark, root))
    named = read_shards(spark, "catalog:catalog_jobs_case", "13", "14", with_table_name=True)
    assert {(r.suffix, r.shard) for r in named.select("suffix", "shard").distinct().collect()} == {("13", "gsod2013"), ("14", "gsod2014")}
