"""Trips and ride days with more weather beside them than the daily data set holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.functions.dates import date_from_parts, ride_date, weekday_name
from ridelens.functions.measures import present_precip, present_temperature, wind_number
from ridelens.operators.ordering import sort_bounded
from ridelens.plans.trips import daily_ride_stats, started
from ridelens.plans.weather import DEFAULT_HIGH, DEFAULT_LOW, DEFAULT_PATTERN, DEFAULT_STATION, station_weather
from ridelens.sinks.files import replace_parquet
from ridelens.sinks.workspace import fresh_dir, materialize
from ridelens.sources.shards import read_shards
from ridelens.sources.tables import TRIP_COLUMNS, TRIPS_SCHEMA, read_stations, read_trips

_MEASURES = ("temp_f", "max_temp_f", "min_temp_f", "wind_speed_knots", "precip_in")
_STORED_SCHEMA = T.StructType(
    [
        T.StructField("ride_date", T.DateType()),
        *TRIPS_SCHEMA.fields,
        *[T.StructField(name, T.DoubleType()) for name in _MEASURES],
        T.StructField("ride_year", T.IntegerType()),
        T.StructField("ride_month", T.IntegerType()),
    ]
)


def _present_means() -> list[Column]:
    present = {
        "temp_f": present_temperature,
        "max_temp_f": present_temperature,
        "min_temp_f": present_temperature,
        "wind_speed_knots": wind_number,
        "precip_in": present_precip,
    }
    return [F.avg(read(name)).alias(name) for name, read in present.items()]


def trips_with_weather(trips: DataFrame, shards: DataFrame, station: str = DEFAULT_STATION) -> DataFrame:
    """Every started trip with the station's weather of its date, null where there is none.

    Several weather rows of a date are averaged over their present values, so weather neither
    drops nor repeats a trip.  The weather, one row per date, is stored first: Spark then knows
    its size and need not shuffle the trips by date.
    """
    per_day = station_weather(shards, station, sort=False).where("obs_date is not null").groupBy("obs_date").agg(*_present_means())
    dated = trips.where(started()).withColumn("ride_date", ride_date())
    weather = materialize(per_day, "weather_days")
    return dated.join(weather, F.col("ride_date") == F.col("obs_date"), "left").select("ride_date", *TRIP_COLUMNS, *_MEASURES)


def trips_with_weather_job(trips: DataFrame, shards: DataFrame, output: str, station: str = DEFAULT_STATION) -> DataFrame:
    """Store ``trips_with_weather`` at ``output``, partitioned by year and month, and read it back."""
    parts = ["ride_year", "ride_month"]
    rows = trips_with_weather(trips, shards, station).select("*", F.year("ride_date").alias(parts[0]), F.month("ride_date").alias(parts[1]))
    return replace_parquet(rows.hint("rebalance", *parts), output, _STORED_SCHEMA, partition_by=parts).drop(*parts)


def station_weather_side_by_side(trips: DataFrame, stations: DataFrame, shards: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Ride days with temperature and precipitation of each found station in columns of its own.

    A station is found when its name contains ``pattern`` and both of its ids report weather.
    Its columns are ``temp_f_USAF_WBAN`` and ``precip_in_USAF_WBAN``, means over the date's present
    values.  Only the ids of found stations, a few rows of the catalogue, reach the driver.
    """
    named = stations.where(F.col("name").contains(pattern)).select(F.col("usaf").alias("stn"), "wban").distinct()
    readings = (
        shards.withColumn("obs_date", date_from_parts("year", "mo", "da", "null"))
        .where("obs_date is not null")
        .join(named, ["stn", "wban"])
        .groupBy("obs_date", "stn", "wban")
        .agg(F.avg(present_temperature("temp")).alias("temp_f"), F.avg(present_precip("prcp")).alias("precip_in"))
    )
    readings = materialize(readings, "found_station_days")
    found = readings.select("stn", "wban").distinct().orderBy("stn", "wban").collect()
    columns = [
        F.max(F.when((F.col("stn") == r.stn) & (F.col("wban") == r.wban), F.col(measure))).alias(f"{measure}_{r.stn}_{r.wban}")
        for r in found
        for measure in ("temp_f", "precip_in")
    ]
    by_day = readings.groupBy("obs_date").agg(F.count(F.lit(1)).alias("n"), *columns).drop("n")
    joined = daily_ride_stats(trips, sort=False).join(by_day, F.col("ride_date") == F.col("obs_date"))
    out = joined.select(
        "ride_date",
        weekday_name(F.col("ride_date")).alias("day_of_week"),
        F.month("ride_date").cast("long").alias("month"),
        "avg_duration_min",
        "num_rides",
        *by_day.columns[1:],
    )
    return sort_bounded(out, "ride_date")


def run_trips_with_weather_job(spark: SparkSession, root: str) -> DataFrame:
    shards = read_shards(spark, root, DEFAULT_LOW, DEFAULT_HIGH)
    return trips_with_weather_job(read_trips(spark, root), shards, fresh_dir(spark, "trips_with_weather"))


def run_station_weather_side_by_side(spark: SparkSession, root: str) -> DataFrame:
    shards = read_shards(spark, root, DEFAULT_LOW, DEFAULT_HIGH)
    return station_weather_side_by_side(read_trips(spark, root), read_stations(spark, root), shards)
