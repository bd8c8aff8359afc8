"""Round trips through Parquet, CSV and catalog tables, and versioned outputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from ridelens.plans import dataset, quality, trips, weather
from ridelens.sinks.versioned import current_path, current_version, publish, read_current, write_version
from ridelens.sinks.files import OutputExistsError
from ridelens.sources.files import read_parquet_glob
from ridelens.sources.shards import read_shards
from ridelens.sources.tables import DAILY_SCHEMA, TRIPS_SCHEMA, read_trips
from tests.conftest import table_dir


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_snapshot_keeps_rows_nulls_and_types(spark, scratch_dir):
    src = read_trips(spark, table_dir("odd"))
    back = dataset.snapshot_parquet(src, f"{scratch_dir}/snap", TRIPS_SCHEMA)
    assert back.schema == src.schema
    assert _multiset(back) == _multiset(src)


def test_sample_is_a_sub_multiset(spark, scratch_dir):
    src = read_trips(spark, table_dir("sf0.001"))
    back = dataset.sample_parquet(src, f"{scratch_dir}/sample", TRIPS_SCHEMA, n=100)
    rows = _multiset(back)
    assert len(rows) == 100
    pool = {}
    for r in src.collect():
        pool[tuple(r)] = pool.get(tuple(r), 0) + 1
    for r in rows:
        assert pool.get(r, 0) > 0
        pool[r] -= 1


def test_preview_rows_come_from_trips(spark):
    root = table_dir("odd")
    starts = {(r.starttime, r.stoptime) for r in read_trips(spark, root).where("starttime IS NOT NULL").collect()}
    preview = trips.run_preview_trips(spark, root).collect()
    assert len(preview) == 10
    assert all((r.starttime, r.stoptime) in starts for r in preview)


def test_csv_round_trip_keeps_blanks_empty_strings_and_microseconds(spark, scratch_dir):
    # Made-up daily rows with a leading blank, an empty string and NULLs.
    rows = [
        (dt.date(2013, 7, 1), "Monday", 7, 1.01, 3, 75.5, 80.1, 71.0, " 7.2", None),
        (dt.date(2013, 7, 2), "Tuesday", 7, None, 1, None, 82.0, 72.0, "", 0.0),
        (dt.date(2016, 2, 29), "Monday", 2, 1.02, 1, 50.0, 61.0, 44.0, None, 0.4),
    ]
    df = spark.createDataFrame(rows, DAILY_SCHEMA)
    back = dataset.export_csv(df, f"{scratch_dir}/daily", DAILY_SCHEMA)
    assert back.schema == DAILY_SCHEMA
    assert _multiset(back) == _multiset(df)
    header = spark.read.text(f"{scratch_dir}/daily").first()[0]
    assert header == ",".join(DAILY_SCHEMA.fieldNames())


def test_preview_csv_keeps_microseconds(spark, scratch_dir):
    src = trips.preview_trips(read_trips(spark, table_dir("sf0.001")))
    back = dataset.export_csv(src, f"{scratch_dir}/preview", dataset.PREVIEW_SCHEMA)
    assert _multiset(back) == _multiset(src.select(*dataset.PREVIEW_SCHEMA.fieldNames()))


def test_parquet_glob_reads_only_matching_files(spark, scratch_dir):
    src = read_trips(spark, table_dir("sf0.001"))
    folder = f"{scratch_dir}/many"
    src.repartition(4).write.parquet(f"{folder}/bq-results-a")
    src.limit(7).write.parquet(f"{folder}/other")
    # One matching folder of four part files plus a non-matching folder.
    got = read_parquet_glob(spark, folder, "bq-results*", TRIPS_SCHEMA)
    assert _multiset(got) == _multiset(src)


def test_versioned_output_keeps_previous_version_until_commit(spark, scratch_dir):
    out = f"{scratch_dir}/versions"
    one = spark.createDataFrame([(1,)], "x long")
    publish(one, out, "v1")
    write_version(spark.createDataFrame([(2,)], "x long"), out, "v2")
    assert current_version(spark, out) == "v1"
    assert [r.x for r in read_current(spark, out, one.schema).collect()] == [1]


def test_daily_dataset_job_rerun_is_idempotent(spark, scratch_dir):
    root = table_dir("sf0.001")
    out = f"{scratch_dir}/daily"
    first = _multiset(dataset.daily_dataset_job(spark, root, out))
    second = _multiset(dataset.daily_dataset_job(spark, root, out))
    assert first == second
    expected = _multiset(dataset.rides_with_weather(read_trips(spark, root), read_shards(spark, root, "13", "18")))
    assert first == expected
    report = dataset.daily_dataset_report(spark, out)
    assert report["rejected"] == read_trips(spark, root).where("starttime IS NULL").count()
    assert spark.read.parquet(f"{out}/_versions/{current_version(spark, out)}").columns[-1] == "ride_year"


def test_incremental_refresh_matches_full_build_and_skips_repeats(spark, scratch_dir):
    root = table_dir("odd")
    all_trips = read_trips(spark, root)
    early = all_trips.where("starttime < timestamp_ntz'2015-06-01 00:00:00' OR starttime IS NULL")
    late = all_trips.where("starttime >= timestamp_ntz'2015-06-01 00:00:00'")
    store = f"{scratch_dir}/state"
    assert dataset.merge_daily_batch(spark, store, early, "early")
    assert dataset.merge_daily_batch(spark, store, late, "late")
    assert not dataset.merge_daily_batch(spark, store, late, "late")
    shards = read_shards(spark, root, "13", "18")
    got = dataset.daily_table_from_state(dataset.daily_state(spark, store), shards)
    assert _multiset(got) == _multiset(dataset.rides_with_weather(all_trips, shards))


def test_trips_deduplicated_is_partitioned_by_year_and_month(spark, scratch_dir):
    src = read_trips(spark, table_dir("odd"))
    out = quality.trips_deduplicated(src, f"{scratch_dir}/dedup")
    assert out.count() == src.where("starttime IS NOT NULL").distinct().count()
    import os

    stored = current_path(spark, f"{scratch_dir}/dedup")
    years = [d for d in os.listdir(stored) if d.startswith("start_year=")]
    assert years and all(any(m.startswith("start_month=") for m in os.listdir(f"{stored}/{y}")) for y in years)


def test_bad_dates_go_to_quarantine_and_clean_rows_are_written(spark, scratch_dir):
    root = table_dir("odd")
    shards = read_shards(spark, root, with_table_name=True)
    quarantined = weather.weather_bad_dates_quarantine(shards, f"{scratch_dir}/clean")
    q = quarantined.count()
    clean = spark.read.parquet(current_path(spark, f"{scratch_dir}/clean"))
    assert q > 0
    assert clean.count() + q == shards.count()
    assert clean.where("obs_date IS NULL").count() == 0


def test_partitioned_weather_read_skips_out_of_range_suffixes(spark, scratch_dir):
    root = table_dir("sf0.001")
    path = f"{scratch_dir}/by_suffix"
    weather.shards_to_partitioned(read_shards(spark, root), path)
    df = weather.read_partitioned_weather(spark, path, "13", "18")
    assert sorted(r.suffix for r in df.select("suffix").distinct().collect()) == ["13", "14", "15", "16", "17", "18"]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "suffix" in plan


def test_daily_csv_export_is_one_file_with_one_header(spark, scratch_dir):
    import os

    root = table_dir("sf0.001")
    daily = dataset.rides_with_weather(read_trips(spark, root), read_shards(spark, root, "13", "18"))
    dataset.export_csv(daily, f"{scratch_dir}/daily", DAILY_SCHEMA)
    folder = f"{scratch_dir}/daily"
    parts = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(parts) == 1
    lines = open(f"{folder}/{parts[0]}").read().splitlines()
    assert lines[0] == ",".join(DAILY_SCHEMA.fieldNames())
    assert sum(1 for line in lines if line == lines[0]) == 1


def test_sql_text_that_fails_to_parse_names_the_fault(spark):
    from pyspark.errors import ParseException

    src = read_trips(spark, table_dir("sf0.001"))
    with pytest.raises(ParseException, match="PARSE_SYNTAX_ERROR"):
        dataset.daily_ride_stats_sql(spark, src, "SELECT to_date(starttime AS ride_date FROM trips GROUP BY 1")
    same = dataset.daily_ride_stats_sql(spark, src)
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, trips.daily_ride_stats(src).collect()))


def test_exports_are_plain_folders_and_never_replace_one(spark, scratch_dir):
    rows, other = spark.createDataFrame([(1,), (3,)], "x long"), spark.createDataFrame([(2,)], "x long")
    exports = {
        "snapshot": (dataset.snapshot_parquet, spark.read.parquet),
        "sample": (dataset.sample_parquet, spark.read.parquet),
        "csv": (dataset.export_csv, lambda path: spark.read.csv(path, header=True, schema="x long")),
    }
    for name, (export, read) in exports.items():
        path = f"{scratch_dir}/{name}"
        assert _multiset(export(rows, path, rows.schema)) == _multiset(rows)
        with pytest.raises(OutputExistsError):
            export(other, path, rows.schema)
        assert _multiset(read(path)) == _multiset(rows)


def test_csv_scan_detects_header_and_types(spark):
    from ridelens.plans import columns

    root = table_dir("sf0.001")
    got = columns.run_csv_scan(spark, root)
    types = dict(got.dtypes)
    assert got.columns == DAILY_SCHEMA.fieldNames()
    assert types["ride_date"] == "date" and types["month"] in ("int", "bigint") and types["num_rides"] in ("int", "bigint")
    expected = dataset.rides_with_weather(read_trips(spark, root), read_shards(spark, root, "13", "18"))
    assert got.count() == expected.count()


def test_catalog_job_fails_without_inputs_and_keeps_earlier_output(spark, scratch_dir):
    root = table_dir("sf0.001")
    spark.sql("CREATE DATABASE IF NOT EXISTS catalog_daily_case")
    for name in ("trips", "gsod2013", "gsod2019"):
        if not spark.catalog.tableExists(f"catalog_daily_case.{name}"):
            spark.catalog.createTable(f"catalog_daily_case.{name}", path=f"{root}/{name}.parquet", source="parquet")
    output = f"{scratch_dir}/daily"
    job = lambda trips, low, high: dataset.catalog_daily_dataset_job(spark, f"catalog_daily_case.{trips}", "catalog_daily_case.gsod20", output, low=low, high=high)
    stored = _multiset(job("trips", "13", "18"))
    assert stored == _multiset(dataset.rides_with_weather(read_trips(spark, root), read_shards(spark, root, "13", "13")))
    with pytest.raises(FileNotFoundError):
        job("trips", "14", "18")
    with pytest.raises(AnalysisException):
        job("no_trips", "13", "18")
    assert _multiset(dataset.read_daily_dataset(spark, output)) == stored
