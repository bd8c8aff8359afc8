"""Single operators of the daily queries, each as a job over the whole raw tables.

These are the building blocks the composed queries use (scans, filters, projections
and scalar functions), exposed on their own so each can be run, inspected with
``explain`` and checked in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.dates import date_from_parts, ride_date, weekday_name
from ridelens.functions.means import SECONDS_PER_MINUTE, minutes, mean_minutes_agg
from ridelens.plans.dataset import rides_with_weather
from ridelens.plans.trips import rides, rides_per_day
from ridelens.plans.weather import DEFAULT_HIGH, DEFAULT_LOW, DEFAULT_STATION
from ridelens.sinks.files import write_csv
from ridelens.sinks.workspace import fresh_dir
from ridelens.sources.files import read_csv
from ridelens.sources.shards import read_shards
from ridelens.sources.tables import read_trips


def run_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole trip table with its declared schema."""
    return read_trips(spark, root)


def run_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Export the daily data set as CSV and read it back detecting header and types."""
    path = fresh_dir(spark, "csv_scan")
    daily = rides_with_weather(read_trips(spark, root), read_shards(spark, root, DEFAULT_LOW, DEFAULT_HIGH))
    write_csv(daily, path)
    return read_csv(spark, path)


def run_trips_with_start(spark: SparkSession, root: str) -> DataFrame:
    """Trips whose start time is not NULL (the filter reaches the Parquet scan)."""
    return rides(read_trips(spark, root))


def run_station_shard_rows(spark: SparkSession, root: str) -> DataFrame:
    """All shard rows of the followed station, every year."""
    return read_shards(spark, root).where(F.col("stn") == DEFAULT_STATION)


def run_station_shard_rows_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Shard rows of the followed station whose shard suffix lies in the range."""
    shards = read_shards(spark, root)
    return shards.where((F.col("stn") == DEFAULT_STATION) & F.col("suffix").between(DEFAULT_LOW, DEFAULT_HIGH))


def run_daily_calendar_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily rides and mean minutes grouped by date, weekday name and month together."""
    d = ride_date()
    return (
        rides(read_trips(spark, root))
        .groupBy(d.alias("ride_date"), weekday_name(d).alias("day_of_week"), F.month(d).cast("long").alias("month"))
        .agg(F.count(F.lit(1)).alias("num_rides"), mean_minutes_agg("tripduration").alias("avg_duration_min"))
    )


def run_trip_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Each trip's duration in fractional minutes."""
    trips = read_trips(spark, root)
    return trips.select("tripduration", (F.col("tripduration") / SECONDS_PER_MINUTE).alias("minutes"))


def run_trip_minutes_rounded(spark: SparkSession, root: str) -> DataFrame:
    """Each trip's duration in minutes rounded half away from zero to two places."""
    trips = read_trips(spark, root)
    return trips.select("tripduration", minutes("tripduration").alias("minutes"))


def run_trip_clock_parts(spark: SparkSession, root: str) -> DataFrame:
    """Hour and minute of each trip's start and stop."""
    return read_trips(spark, root).select(
        "starttime",
        "stoptime",
        F.hour("starttime").cast("long").alias("start_hour"),
        F.minute("starttime").cast("long").alias("start_minute"),
        F.hour("stoptime").cast("long").alias("stop_hour"),
        F.minute("stoptime").cast("long").alias("stop_minute"),
    )


def run_trip_months(spark: SparkSession, root: str) -> DataFrame:
    """Each trip's start month 1-12."""
    return read_trips(spark, root).select("starttime", F.month("starttime").cast("long").alias("month"))


def run_trip_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each trip's wall-clock start date."""
    return read_trips(spark, root).select("starttime", ride_date().alias("ride_date"))


def run_weather_date_text(spark: SparkSession, root: str) -> DataFrame:
    """Year, month and day of every shard row joined with hyphens (NULL if a part is)."""
    shards = read_shards(spark, root)
    text = F.concat(F.col("year"), F.lit("-"), F.col("mo"), F.lit("-"), F.col("da"))
    return shards.select("suffix", "stn", "year", "mo", "da", text.alias("date_text"))


def run_weather_dates_parsed(spark: SparkSession, root: str) -> DataFrame:
    """The followed station's date parts parsed strictly into dates."""
    shards = read_shards(spark, root).where(F.col("stn") == DEFAULT_STATION)
    return shards.select("suffix", "year", "mo", "da", date_from_parts("year", "mo", "da", "fail").alias("obs_date"))


def run_ride_day_names(spark: SparkSession, root: str) -> DataFrame:
    """Each ride date with its full English weekday name."""
    daily = rides_per_day(read_trips(spark, root))
    return daily.select("ride_date", weekday_name("ride_date").alias("day_of_week"))
