"""The daily rides-with-weather data set and the jobs that export, store and refresh it.

Plan shape: the trips are aggregated per day first (a partial aggregate per scan task,
then one shuffle on the date); only then is the one-row-per-day result joined with the
station's weather, which is also about one row per day.  The aggregate's output is
already hash-partitioned on the date, so the join shuffles only the small weather side,
and adaptive execution turns it into a broadcast join when the measured side is small.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.operators.ordering import sort_bounded
from ridelens.functions.dates import ride_date, weekday_name
from ridelens.functions.geo import great_circle_km
from ridelens.functions.means import mean_minutes
from ridelens.plans.stations import station_daily_departures
from ridelens.plans.trips import daily_ride_stats, daily_sums, preview_trips, rides_per_day
from ridelens.plans.weather import (
    DEFAULT_HIGH,
    DEFAULT_LOW,
    DEFAULT_STATION,
    _obs_date,
    station_weather,
    weather_missing_codes_nulled,
)
from ridelens.sinks.files import TableExistsError, create_table_as, export_csv_folder, export_parquet, write_csv
from ridelens.sinks.versioned import (
    commit,
    current_version,
    publish,
    read_commits,
    read_current,
    write_version,
)
from ridelens.sinks.workspace import fresh_dir, materialize, run_id
from ridelens.sources.files import read_csv, read_parquet_glob
from ridelens.sources.shards import read_shard_tables, read_shards, shard_tables
from ridelens.sources.sql import run_sql
from ridelens.sources.tables import (
    DAILY_COLUMNS,
    DAILY_SCHEMA,
    TRIPS_SCHEMA,
    read_stations,
    read_trips,
    with_schema,
)

log = logging.getLogger(__name__)

PREVIEW_SCHEMA = T.StructType(
    [
        T.StructField("starttime", T.TimestampNTZType()),
        T.StructField("stoptime", T.TimestampNTZType()),
        T.StructField("TRIP_DURATION_Minutes", T.DoubleType()),
        T.StructField("start_time_HOUR", T.LongType()),
        T.StructField("start_time_MINUTE", T.LongType()),
        T.StructField("stop_time_HOUR", T.LongType()),
        T.StructField("stop_time_MINUTE", T.LongType()),
    ]
)


def _calendar_select(daily: DataFrame, weather: DataFrame) -> DataFrame:
    joined = daily.join(weather, daily["ride_date"] == weather["obs_date"], "inner")
    return joined.select(
        daily["ride_date"],
        weekday_name(daily["ride_date"]).alias("day_of_week"),
        F.month(daily["ride_date"]).cast("long").alias("month"),
        "avg_duration_min",
        "num_rides",
        "temp_f",
        "max_temp_f",
        "min_temp_f",
        "wind_speed_knots",
        "precip_in",
    )


def rides_with_weather(
    trips: DataFrame, shards: DataFrame, station: str = DEFAULT_STATION, sort: bool = True
) -> DataFrame:
    """Daily rides and exact mean minutes joined (inner) to the station's weather of that
    date, with weekday name and month; a date with two weather rows gives two rows."""
    out = _calendar_select(daily_ride_stats(trips, sort=False), station_weather(shards, station, sort=False))
    return sort_bounded(out, "ride_date") if sort else out


# The same data set written as Spark SQL with two named subqueries.  Views: ``trips`` and
# ``weather_shards`` (shard rows with their ``suffix``); parameters are bound by name.
RIDES_WITH_WEATHER_SPARK_SQL = """
WITH rides_by_day AS (
  SELECT to_date(starttime) AS ride_date,
         count(*) AS num_rides,
         sum(tripduration) AS duration_sum,
         count(tripduration) AS duration_n
  FROM trips
  WHERE starttime IS NOT NULL
  GROUP BY to_date(starttime)
),
station_days AS (
  SELECT CASE WHEN year IS NULL OR mo IS NULL OR da IS NULL THEN NULL
              ELSE to_date(concat(year, '-', mo, '-', da), 'yyyy-M-d') END AS obs_date,
         temp AS temp_f, min AS min_temp_f, max AS max_temp_f,
         wdsp AS wind_speed_knots, prcp AS precip_in
  FROM weather_shards
  WHERE stn = :station AND suffix BETWEEN :low AND :high
)
SELECT r.ride_date,
       date_format(r.ride_date, 'EEEE') AS day_of_week,
       CAST(month(r.ride_date) AS BIGINT) AS month,
       CASE WHEN r.duration_n > 0 THEN
         sign(r.duration_sum) * CAST((abs(CAST(r.duration_sum AS DECIMAL(38,0))) * 200 + r.duration_n * 60)
                                     div (r.duration_n * 120) AS DOUBLE) / 100
       END AS avg_duration_min,
       r.num_rides, w.temp_f, w.max_temp_f, w.min_temp_f, w.wind_speed_knots, w.precip_in
FROM rides_by_day r
JOIN station_days w ON r.ride_date = w.obs_date
ORDER BY r.ride_date
"""

# Daily ride statistics as Spark SQL over the view ``trips``; ``:seconds_per_minute`` is a
# named parameter.  The mean is rounded half away from zero from the exact sum and count.
DAILY_RIDE_STATS_SPARK_SQL = """
SELECT to_date(starttime) AS ride_date,
       count(*) AS num_rides,
       CASE WHEN count(tripduration) > 0 THEN
         sign(sum(tripduration)) * CAST(
           (abs(CAST(sum(tripduration) AS DECIMAL(38,0))) * 200 + count(tripduration) * :seconds_per_minute)
           div (count(tripduration) * 2 * :seconds_per_minute) AS DOUBLE) / 100
       END AS avg_duration_min
FROM trips
WHERE starttime IS NOT NULL
GROUP BY to_date(starttime)
ORDER BY ride_date
"""


def rides_with_weather_sql(
    spark: SparkSession, trips: DataFrame, shards: DataFrame, station: str = DEFAULT_STATION,
    low: str = DEFAULT_LOW, high: str = DEFAULT_HIGH,
) -> DataFrame:
    """``rides_with_weather`` expressed as SQL text with two named subqueries."""
    return run_sql(
        spark,
        RIDES_WITH_WEATHER_SPARK_SQL,
        {"trips": trips, "weather_shards": shards},
        {"station": station, "low": low, "high": high},
    )


def daily_ride_stats_sql(spark: SparkSession, trips: DataFrame, text: str = DAILY_RIDE_STATS_SPARK_SQL) -> DataFrame:
    """Run daily-statistics SQL ``text`` over ``trips`` registered as the view ``trips``."""
    return run_sql(spark, text, {"trips": trips}, {"seconds_per_minute": 60})


def export_csv(df: DataFrame, path: str, schema: T.StructType, single_file: bool = True) -> DataFrame:
    """Write ``df`` as a CSV folder with a header at ``path``, which must not exist yet, and
    return it read back with ``schema``.

    ``single_file`` writes one part file with one header line; use it for bounded
    results such as the daily data set or a preview.
    """
    out = df.select(*schema.fieldNames())
    return export_csv_folder(out.coalesce(1) if single_file else out, path, schema)


def build_dataset(
    spark: SparkSession, daily: DataFrame, csv_path: str, table: str = "build_dataset"
) -> DataFrame:
    """Pass the daily data set through a CSV file and store it as the new table ``table``.

    Fails, leaving the existing table untouched, when ``table`` already exists.
    """
    if spark.catalog.tableExists(table):
        raise TableExistsError(f"table {table} already exists")
    write_csv(daily.select(*DAILY_COLUMNS), csv_path, mode="errorifexists")
    return create_table_as(spark, read_csv(spark, csv_path, DAILY_SCHEMA), table)


_STORED_DAILY_SCHEMA = T.StructType([*DAILY_SCHEMA.fields, T.StructField("ride_year", T.IntegerType())])


def daily_dataset_job(
    spark: SparkSession,
    root: str,
    output: str,
    station: str = DEFAULT_STATION,
    low: str = DEFAULT_LOW,
    high: str = DEFAULT_HIGH,
) -> DataFrame:
    """Build the daily data set from the raw tables under ``root`` and publish it at
    ``output`` as Parquet partitioned by ride year (see ``publish_daily_dataset``)."""
    shards = read_shards(spark, root, low, high)
    return publish_daily_dataset(read_trips(spark, root), shards, output, {"station": station, "low": low, "high": high})


def catalog_daily_dataset_job(
    spark: SparkSession,
    trip_table: str,
    weather_prefix: str,
    output: str,
    station: str = DEFAULT_STATION,
    low: str = DEFAULT_LOW,
    high: str = DEFAULT_HIGH,
) -> DataFrame:
    """The same job over catalog tables, for example ``bikes.trips`` and ``noaa.gsod20``.

    Weather is read from every table named ``weather_prefix`` plus a suffix in range.  A missing
    trip table, or no weather table in range, fails the job and leaves earlier output as it is.
    """
    database, _, prefix = weather_prefix.rpartition(".")
    trips = with_schema(spark.table(trip_table), TRIPS_SCHEMA)
    if not shard_tables(spark, low, high, prefix, database or None):
        raise FileNotFoundError(f"no weather table {weather_prefix}* between {low} and {high}")
    shards = read_shard_tables(spark, low, high, prefix, database or None)
    return publish_daily_dataset(trips, shards, output, {"station": station, "low": low, "high": high})


def publish_daily_dataset(trips: DataFrame, shards: DataFrame, output: str, settings: dict) -> DataFrame:
    """Build the daily data set of ``settings["station"]`` and publish it at ``output``.

    All trips are grouped by start date in one
    scan; rows without a start time form the NULL group, whose size is the number of
    rejected rows.  That small result (one row per day) is written once to the shared
    checkpoint folder, so the rejected count and the data set come from the same stored
    rows and stay exact when tasks are retried.  The counts are logged and kept in the
    commit record.  The new output becomes visible only after it is completely written,
    so a failed run leaves the previous one.
    """
    spark = trips.sparkSession
    per_day = trips.groupBy(ride_date().alias("ride_date")).agg(
        F.count(F.lit(1)).alias("num_rides"),
        F.sum("tripduration").alias("duration_sum"),
        F.count("tripduration").alias("duration_n"),
    )
    per_day = materialize(per_day, "daily_dataset_days")
    totals = per_day.agg(
        F.sum("num_rides").alias("rows"),
        F.sum(F.when(F.col("ride_date").isNull(), F.col("num_rides"))).alias("rejected"),
    ).first()
    daily = per_day.where(F.col("ride_date").isNotNull()).select(
        "ride_date", "num_rides", mean_minutes("duration_sum", "duration_n").alias("avg_duration_min")
    )
    weather = station_weather(shards, settings["station"], sort=False)
    out = _calendar_select(daily, weather).withColumn("ride_year", F.year("ride_date"))
    version = run_id()
    write_version(out, output, version, partition_by=["ride_year"])
    report = {
        "rows": int(totals["rows"] or 0),
        "rejected": int(totals["rejected"] or 0),
        **settings,
    }
    log.info("daily data set %s: %s", version, report)
    commit(spark, output, version, json.dumps(report))
    return read_daily_dataset(spark, output)


def read_daily_dataset(spark: SparkSession, output: str) -> DataFrame:
    """The newest published daily data set at ``output``."""
    df = read_current(spark, output, _STORED_DAILY_SCHEMA)
    if df is None:
        raise FileNotFoundError(f"no published daily data set at {output}")
    return df.select(*DAILY_COLUMNS)


def daily_dataset_report(spark: SparkSession, output: str) -> dict:
    """Input counts recorded with the newest published daily data set."""
    version = current_version(spark, output)
    row = read_commits(spark, output).where(F.col("version") == version).select("note").first()
    return json.loads(row["note"]) if row and row["note"] else {}


# Incremental refresh: the stored state keeps per-day sums and counts, so folding in a
# batch is a sum per day and the rounded means stay exact.
_STATE_SCHEMA = T.StructType(
    [
        T.StructField("ride_date", T.DateType()),
        T.StructField("num_rides", T.LongType()),
        T.StructField("duration_sum", T.LongType()),
        T.StructField("duration_n", T.LongType()),
    ]
)


def applied_batches(spark: SparkSession, store: str) -> list[str]:
    """Batch ids already folded into the daily state at ``store``."""
    version = current_version(spark, store)
    if version is None:
        return []
    row = read_commits(spark, store).where(F.col("version") == version).select("note").first()
    return list(json.loads(row["note"]).get("batches", [])) if row and row["note"] else []


def merge_daily_batch(spark: SparkSession, store: str, batch: DataFrame, batch_id: str) -> bool:
    """Upsert the days of trip batch ``batch`` into the daily state at ``store``.

    Days the batch touches get their counts and sums added, new days are inserted.  A
    batch id already applied is skipped (returns False), so a repeated merge never
    double-counts.
    """
    done = applied_batches(spark, store)
    if batch_id in done:
        log.info("batch %s already applied to %s; skipped", batch_id, store)
        return False
    incoming = daily_sums(batch)
    current = read_current(spark, store, _STATE_SCHEMA)
    if current is not None:
        incoming = current.unionByName(incoming).groupBy("ride_date").agg(
            F.sum("num_rides").alias("num_rides"),
            F.sum("duration_sum").alias("duration_sum"),
            F.sum("duration_n").alias("duration_n"),
        )
    publish(incoming, store, run_id(), note=json.dumps({"batches": [*done, batch_id]}))
    return True


def daily_state(spark: SparkSession, store: str) -> DataFrame:
    """Current per-day state (ride_date, num_rides, duration_sum, duration_n)."""
    df = read_current(spark, store, _STATE_SCHEMA)
    return df if df is not None else spark.createDataFrame([], _STATE_SCHEMA)


def daily_table_from_state(state: DataFrame, shards: DataFrame, station: str = DEFAULT_STATION) -> DataFrame:
    """The daily data set from stored per-day state and the station's weather."""
    daily = state.select(
        "ride_date", "num_rides", mean_minutes("duration_sum", "duration_n").alias("avg_duration_min")
    )
    return sort_bounded(_calendar_select(daily, station_weather(shards, station, sort=False)), "ride_date")


def daily_join_report(trips: DataFrame, shards: DataFrame, station: str = DEFAULT_STATION) -> DataFrame:
    """One row accounting for the days the daily join keeps, loses and doubles."""
    ride_days = rides_per_day(trips).select("ride_date", F.lit(1).alias("r"))
    weather = station_weather(shards, station, sort=False).groupBy("obs_date").agg(
        F.count(F.lit(1)).alias("w")
    )
    both = ride_days.join(weather, ride_days["ride_date"] == weather["obs_date"], "full_outer")
    has_r = F.col("r").isNotNull()
    has_w = F.col("w").isNotNull() & F.col("obs_date").isNotNull()
    return both.agg(
        F.count_if(has_r).alias("ride_days"),
        F.coalesce(F.sum("w"), F.lit(0)).cast("long").alias("weather_rows"),
        F.count_if(has_w).alias("weather_days"),
        F.coalesce(F.sum(F.when(F.col("obs_date").isNull() & F.col("w").isNotNull(), F.col("w"))), F.lit(0))
        .cast("long")
        .alias("null_date_rows"),
        F.coalesce(F.sum(F.when(has_r & has_w, F.col("w"))), F.lit(0)).cast("long").alias("joined_rows"),
        F.count_if(has_r & has_w).alias("matched_days"),
        F.count_if(has_r & ~has_w).alias("ride_only_days"),
        F.count_if(has_w & ~has_r).alias("weather_only_days"),
        F.count_if(has_r & has_w & (F.col("w") > 1)).alias("doubled_days"),
    )


def missing_ride_days(trips: DataFrame, shards: DataFrame, station: str = DEFAULT_STATION) -> DataFrame:
    """Dates the station reported weather but no ride started, and whether each lies
    inside the span of ride dates.

    Ride dates and weather dates meet in one full outer join (one row per date, so the
    span of ride dates is a window over a calendar-bounded result), and the trips are
    scanned once.
    """
    ride_days = rides_per_day(trips).select("ride_date")
    weather_days = (
        station_weather(shards, station, sort=False)
        .where(F.col("obs_date").isNotNull())
        .select("obs_date")
        .distinct()
    )
    both = ride_days.join(weather_days, ride_days["ride_date"] == weather_days["obs_date"], "full_outer")
    everything = Window.partitionBy()
    spanned = both.select(
        "ride_date",
        "obs_date",
        F.min("ride_date").over(everything).alias("lo"),
        F.max("ride_date").over(everything).alias("hi"),
    )
    missing = spanned.where(F.col("ride_date").isNull())
    inside = F.coalesce(F.col("obs_date").between(F.col("lo"), F.col("hi")), F.lit(False))
    return sort_bounded(missing.select("obs_date", inside.alias("inside_ride_span")), "obs_date")


def ride_days_without_weather(trips: DataFrame, shards: DataFrame, station: str = DEFAULT_STATION) -> DataFrame:
    """Ride dates with no weather row of the station: the days the daily join loses."""
    daily = rides_per_day(trips)
    weather = station_weather(shards, station, sort=False).select("obs_date")
    return (
        daily.join(weather, daily["ride_date"] == weather["obs_date"], "left_anti")
        .select("ride_date", "num_rides")
    ).transform(lambda df: sort_bounded(df, "ride_date"))


def station_departures_with_weather(trips: DataFrame, shards: DataFrame, station: str = DEFAULT_STATION) -> DataFrame:
    """Departures per bike station and day beside that day's weather (inner join)."""
    deps = station_daily_departures(trips)
    weather = station_weather(shards, station, sort=False).select("obs_date", "temp_f", "precip_in")
    return deps.join(weather, deps["ride_date"] == weather["obs_date"]).select(
        "start_station_id", "ride_date", "departures", "temp_f", "precip_in"
    )


def daily_dataset_all_stations_nearby(
    trips: DataFrame,
    stations: DataFrame,
    shards: DataFrame,
    centre_station: str = DEFAULT_STATION,
    radius_km: float = 30.0,
) -> DataFrame:
    """Daily rides joined to the mean weather of every station within ``radius_km`` of
    the centre (the mean position of the ``centre_station`` records).

    Weather rows are kept once each (a semi join on the nearby station ids).
    """
    centre = stations.where(F.col("usaf") == centre_station).agg(
        F.avg("lat").alias("lat"), F.avg("lon").alias("lon")
    )
    dist = great_circle_km(F.col("lat"), F.col("lon"), centre.select("lat").scalar(), centre.select("lon").scalar())
    nearby = stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & (dist <= radius_km)).select(
        F.col("usaf").alias("stn")
    )
    weather = (
        weather_missing_codes_nulled(shards)
        .withColumn("obs_date", _obs_date("null"))
        .where(F.col("obs_date").isNotNull())
        .join(nearby, "stn", "left_semi")
        .groupBy("obs_date")
        .agg(
            F.count_distinct("stn").alias("n_stations"),
            F.avg("temp_f").alias("mean_temp_f"),
            F.avg("precip_in").alias("mean_precip_in"),
        )
    )
    daily = daily_ride_stats(trips, sort=False)
    return daily.join(weather, daily["ride_date"] == weather["obs_date"]).select(
        "ride_date", "num_rides", "n_stations", "mean_temp_f", "mean_precip_in"
    )


# Jobs over the raw tables under ``root``.


def _inputs(spark: SparkSession, root: str):
    return read_trips(spark, root), read_shards(spark, root, DEFAULT_LOW, DEFAULT_HIGH)


def run_rides_with_weather(spark: SparkSession, root: str) -> DataFrame:
    return rides_with_weather(*_inputs(spark, root))


def run_rides_with_weather_sql(spark: SparkSession, root: str) -> DataFrame:
    trips = read_trips(spark, root)
    return rides_with_weather_sql(spark, trips, read_shards(spark, root))


def run_build_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Creates ``build_dataset`` in a database of its own for this run."""
    rid = run_id().replace("-", "_").lower()
    database = f"ridelens_{rid}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    csv_path = fresh_dir(spark, "build_dataset_csv")
    return build_dataset(spark, rides_with_weather(*_inputs(spark, root)), csv_path, f"{database}.build_dataset")


def run_export_daily_csv(spark: SparkSession, root: str) -> DataFrame:
    return export_csv(rides_with_weather(*_inputs(spark, root)), fresh_dir(spark, "daily_csv"), DAILY_SCHEMA)


def run_export_preview_csv(spark: SparkSession, root: str) -> DataFrame:
    return export_csv(preview_trips(read_trips(spark, root)), fresh_dir(spark, "preview_csv"), PREVIEW_SCHEMA)


def snapshot_parquet(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Copy ``df`` to a plain Parquet folder at ``path``, which must not exist yet, and read it back."""
    return export_parquet(df, path, schema)


def sample_parquet(df: DataFrame, path: str, schema: T.StructType, n: int = 1000) -> DataFrame:
    """Write ``n`` arbitrary rows of ``df`` to a Parquet folder at ``path`` and read them back.

    The rows are taken first, which reads only as many files as it needs; a limit inside the write
    would start a task for every part of the table.
    """
    taken = df.sparkSession.createDataFrame(df.limit(n).toArrow(), df.schema)
    return export_parquet(taken.coalesce(1), path, schema)


def run_snapshot_trips_parquet(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_parquet(read_trips(spark, root), fresh_dir(spark, "trips_snapshot"), TRIPS_SCHEMA)


def run_sample_trips_parquet(spark: SparkSession, root: str) -> DataFrame:
    return sample_parquet(read_trips(spark, root), fresh_dir(spark, "trips_sample"), TRIPS_SCHEMA)


def run_read_trips_parquet_glob(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet_glob(spark, root, "trips*.parquet", TRIPS_SCHEMA)


def run_run_sql_text(spark: SparkSession, root: str) -> DataFrame:
    return daily_ride_stats_sql(spark, read_trips(spark, root))


def run_daily_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_dataset_job(spark, root, fresh_dir(spark, "daily_dataset"))


def run_daily_join_report(spark: SparkSession, root: str) -> DataFrame:
    return daily_join_report(*_inputs(spark, root))


def run_missing_ride_days(spark: SparkSession, root: str) -> DataFrame:
    return missing_ride_days(*_inputs(spark, root))


def run_ride_days_without_weather(spark: SparkSession, root: str) -> DataFrame:
    return ride_days_without_weather(*_inputs(spark, root))


def run_station_departures_with_weather(spark: SparkSession, root: str) -> DataFrame:
    return station_departures_with_weather(*_inputs(spark, root))


def run_daily_dataset_all_stations_nearby(spark: SparkSession, root: str) -> DataFrame:
    trips, shards = _inputs(spark, root)
    return daily_dataset_all_stations_nearby(trips, read_stations(spark, root), shards)
