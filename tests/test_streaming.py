"""Streaming jobs: draining, resuming from a checkpoint, late rows and repeats."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridelens.plans import dataset, trips
from ridelens.plans.weather import station_weather
from ridelens.sources.shards import read_shards
from ridelens.sources.tables import TRIP_COLUMNS, read_trips
from ridelens.streaming import daily, dedup
from tests.conftest import table_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split_into_files(spark, src, folder, parts):
    """Write ``src`` as ``parts`` files in random row order (late rows included).

    A random key is drawn once and stored, so each row lands in exactly one file.
    """
    keyed = f"{folder}/keyed"
    src.withColumn("_k", F.rand(11)).write.parquet(keyed)
    stored = spark.read.parquet(keyed)
    paths = []
    for i in range(parts):
        p = f"{folder}/part-{i:03d}"
        chunk = stored.where((F.col("_k") >= i / parts) & (F.col("_k") < (i + 1) / parts)).orderBy("_k").drop("_k")
        chunk.coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stage(spark, paths, inbox, upto):
    """Make the first ``upto`` files visible in the stream's folder."""
    for i, p in enumerate(paths[:upto]):
        spark.read.parquet(p).coalesce(1).write.mode("ignore").parquet(f"{inbox}/batch-{i:03d}.parquet")


def test_daily_stats_survive_a_restart(spark, scratch_dir):
    src = read_trips(spark, table_dir("odd"))
    paths = _split_into_files(spark, src, f"{scratch_dir}/staged", 4)
    inbox, out, ckpt = f"{scratch_dir}/inbox", f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    _stage(spark, paths, inbox, 2)
    partial = daily.stream_daily_ride_stats(spark, f"{inbox}/*.parquet", out, ckpt, max_files_per_trigger=1)
    assert partial.count() > 0
    # The stream stops; two more files arrive; the restarted stream resumes.
    _stage(spark, paths, inbox, 4)
    final = daily.stream_daily_ride_stats(spark, f"{inbox}/*.parquet", out, ckpt, max_files_per_trigger=1)
    assert _rows(final) == _rows(trips.daily_ride_stats(src))


def test_rides_with_weather_stream_equals_batch(spark, scratch_dir):
    root = table_dir("sf0.001")
    src = read_trips(spark, root)
    paths = _split_into_files(spark, src, f"{scratch_dir}/staged", 3)
    inbox = f"{scratch_dir}/inbox"
    _stage(spark, paths, inbox, 3)
    shards = read_shards(spark, root, "13", "18")
    got = daily.stream_rides_with_weather(
        spark, f"{inbox}/*.parquet", station_weather(shards, sort=False), f"{scratch_dir}/t", f"{scratch_dir}/c", 1
    )
    assert _rows(got) == _rows(dataset.rides_with_weather(src, shards))


def test_hourly_counts_stream(spark, scratch_dir):
    root = table_dir("sf0.001")
    src = read_trips(spark, root)
    paths = _split_into_files(spark, src, f"{scratch_dir}/staged", 2)
    inbox = f"{scratch_dir}/inbox"
    _stage(spark, paths, inbox, 2)
    got = daily.stream_hourly_counts(spark, f"{inbox}/*.parquet", f"{scratch_dir}/t", f"{scratch_dir}/c", 1)
    expected = (
        src.where("starttime IS NOT NULL")
        .groupBy(F.date_trunc("hour", "starttime").cast("timestamp_ntz").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("num_rides"), F.count_distinct("start_station_id").alias("active_stations"))
    )
    assert _rows(got) == _rows(expected)


def test_dedup_stream_stores_each_row_once_across_batches_and_restarts(spark, scratch_dir):
    src = read_trips(spark, table_dir("odd"))
    # Every row twice, the copies landing in other files than their originals.
    doubled = src.unionByName(src)
    paths = _split_into_files(spark, doubled, f"{scratch_dir}/staged", 4)
    inbox, table, quarantine, ckpt = (f"{scratch_dir}/{n}" for n in ("inbox", "table", "quarantine", "ckpt"))
    _stage(spark, paths, inbox, 2)
    dedup.stream_dedup_trips(spark, f"{inbox}/*.parquet", table, quarantine, ckpt, max_files_per_trigger=1)
    _stage(spark, paths, inbox, 4)
    got = dedup.stream_dedup_trips(spark, f"{inbox}/*.parquet", table, quarantine, ckpt, max_files_per_trigger=1)
    expected = src.where("starttime IS NOT NULL").dropDuplicates(TRIP_COLUMNS)
    assert _rows(got) == _rows(expected)
    assert dedup.read_quarantine(spark, quarantine).count() == doubled.where("starttime IS NULL").count()
