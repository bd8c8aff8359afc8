"""Stored tables that other work starts from: the ridership model's days and the bike station directory.

Both jobs scan the trips once and publish the result as a new version of the output, so a rerun
replaces the table only when it is complete.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.functions.dates import weekday_number
from ridelens.plans.demand import MEASURES, daily_readings
from ridelens.plans.trips import rides_per_day
from ridelens.plans.weather import DEFAULT_HIGH, DEFAULT_LOW, DEFAULT_STATION
from ridelens.sinks.files import replace_parquet
from ridelens.sinks.workspace import fresh_dir, materialize
from ridelens.sources.shards import read_shards
from ridelens.sources.tables import read_trips

TEST_FROM = dt.date(2018, 1, 1)


def daily_model_table(trips: DataFrame, shards: DataFrame, test_from: dt.date = TEST_FROM, station: str = DEFAULT_STATION) -> DataFrame:
    """One row per ride date with calendar, cleaned weather and the rides of earlier days.

    ``rides_1d`` and ``rides_7d`` are the rides one and seven calendar days before, ``mean_28d``
    the mean of the ride dates in the 28 days before; NULL where there were none.  No feature looks
    at the day itself or later ones.  Days from ``test_from`` on are the ``test`` part.  There is
    one row per calendar day, so one task can order them however many trips there are.
    """
    days = rides_per_day(trips).withColumn("day", F.unix_date("ride_date"))
    by_day = Window.orderBy("day")
    featured = days.select(
        "ride_date",
        F.when(F.col("ride_date") >= F.lit(test_from), "test").otherwise("train").alias("part"),
        "num_rides",
        weekday_number("ride_date").cast("long").alias("day_number"),
        F.month("ride_date").cast("long").alias("month"),
        F.sum("num_rides").over(by_day.rangeBetween(-1, -1)).alias("rides_1d"),
        F.sum("num_rides").over(by_day.rangeBetween(-7, -7)).alias("rides_7d"),
        F.avg("num_rides").over(by_day.rangeBetween(-28, -1)).alias("mean_28d"),
    )
    joined = featured.join(daily_readings(shards, station), F.col("ride_date") == F.col("weather_date"), "left")
    return joined.select("ride_date", "part", "num_rides", "day_number", "month", *MEASURES, "rides_1d", "rides_7d", "mean_28d")


def bike_station_directory(trips: DataFrame) -> DataFrame:
    """One row per bike station id: usual name and position, departures, arrivals and time in use.

    Name and position are the most frequent ones over both ends of all trips; ties go to the
    smallest.  Blank names and incomplete positions do not compete.  Trips are first counted by
    station, name and position, a small table from which everything else follows.
    """
    ends = [
        F.struct(
            F.col(f"{end}_station_id").alias("station_id"),
            F.nullif(F.trim(f"{end}_station_name"), F.lit("")).alias("name"),
            F.col(f"{end}_station_latitude").alias("latitude"),
            F.col(f"{end}_station_longitude").alias("longitude"),
            F.col(time).alias("at"),
            F.lit(end == "start").alias("departs"),
        )
        for end, time in (("start", "starttime"), ("end", "stoptime"))
    ]
    counted = materialize(
        trips.select(F.inline(F.array(*ends)))
        .where(F.col("station_id").isNotNull())
        .groupBy("station_id", "name", "latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("departs").alias("departures"), F.min("at").alias("first_used"), F.max("at").alias("last_used")),
        "station-ends",
    )

    def usual(*columns: str) -> DataFrame:
        present = counted.dropna(subset=list(columns)).groupBy("station_id", *columns).agg(F.sum("n").alias("n"))
        return present.groupBy("station_id").agg(F.min(F.struct(-F.col("n"), *columns)).alias("usual")).select("station_id", *[f"usual.{c}" for c in columns])

    totals = counted.groupBy("station_id").agg(
        F.sum("departures").alias("departures"),
        (F.sum("n") - F.sum("departures")).alias("arrivals"),
        F.min("first_used").alias("first_used"),
        F.max("last_used").alias("last_used"),
    )
    joined = totals.join(usual("name"), "station_id", "left").join(usual("latitude", "longitude"), "station_id", "left")
    return joined.select("station_id", F.col("name").alias("station_name"), "latitude", "longitude", "departures", "arrivals", "first_used", "last_used")


def run_daily_model_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Builds and stores the model table."""
    table = daily_model_table(read_trips(spark, root), read_shards(spark, root, DEFAULT_LOW, DEFAULT_HIGH))
    return replace_parquet(table, fresh_dir(spark, "daily_model_table"), table.schema)


def run_bike_station_directory(spark: SparkSession, root: str) -> DataFrame:
    """Builds and stores the directory."""
    directory = bike_station_directory(read_trips(spark, root))
    return replace_parquet(directory, fresh_dir(spark, "bike_station_directory"), directory.schema)
