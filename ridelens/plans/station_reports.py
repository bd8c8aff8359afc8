"""Reports per bike station: departures with all subtotals, and long spells without a ride."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.functions.dates import hour_start
from ridelens.functions.means import mean_minutes
from ridelens.plans.trips import started
from ridelens.sources.tables import read_trips


def departures_with_subtotals(trips: DataFrame) -> DataFrame:
    """Departures and exact mean minutes by station, rider type and month, with every subtotal.

    ``level`` names the columns a row is grouped by, joined by ``+``, or is ``total``; the others
    are NULL.  Rides without a station form a group of their own.  The trips are grouped once; the
    eight levels are sums of those few rows.
    """
    usertype = F.coalesce(F.nullif(F.trim("usertype"), F.lit("")), F.lit("unknown"))
    month = F.trunc("starttime", "month")
    finest = (
        trips.where(started())
        .groupBy("start_station_id", usertype.alias("usertype"), month.alias("month"))
        .agg(F.count(F.lit(1)).alias("rides"), F.sum("tripduration").alias("seconds"), F.count("tripduration").alias("timed"))
    )
    parts = {"station": "start_station_id", "usertype": "usertype", "month": "month"}
    chosen = [F.when(F.grouping(column) == 0, name) for name, column in parts.items()]
    sums = finest.cube(*parts.values()).agg(
        F.concat_ws("+", *chosen).alias("names"), F.sum("rides").alias("departures"), F.sum("seconds").alias("seconds"), F.sum("timed").alias("timed")
    )
    level = F.when(F.col("names") == "", "total").otherwise(F.col("names"))
    return sums.select(level.alias("level"), *parts.values(), "departures", mean_minutes("seconds", "timed").alias("avg_duration_min"))


def station_idle_spells(trips: DataFrame, min_hours: int = 24) -> DataFrame:
    """Runs of at least ``min_hours`` whole clock hours in which no ride left or reached a station.

    A spell lies between two hours in use: ``idle_from`` is its first hour, ``idle_until`` the next
    hour in use.  A side of a trip without a station or time is skipped.
    """
    sides = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), hour_start("starttime").alias("used")),
        F.struct(F.col("end_station_id").alias("station_id"), hour_start("stoptime").alias("used")),
    )
    used = trips.where(started()).select(F.inline(sides)).where("station_id IS NOT NULL AND used IS NOT NULL").distinct()
    following = F.lead("used").over(Window.partitionBy("station_id").orderBy("used"))
    idle = F.expr("timestampdiff(HOUR, used, idle_until) - 1")
    return (
        used.withColumn("idle_until", following)
        .withColumn("idle_hours", idle.cast("long"))
        .where(F.col("idle_hours") >= max(min_hours, 1))
        .select("station_id", F.expr("timestampadd(HOUR, 1, used)").alias("idle_from"), "idle_until", "idle_hours")
    )


def run_departures_with_subtotals(spark: SparkSession, root: str) -> DataFrame:
    return departures_with_subtotals(read_trips(spark, root))


def run_station_idle_spells(spark: SparkSession, root: str) -> DataFrame:
    return station_idle_spells(read_trips(spark, root))
