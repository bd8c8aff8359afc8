"""Chains of stations that many bikes run through, found level by level.

A longer chain can only be frequent if both the chain without its last trip and the one without
its first are.  Each level therefore joins the runs that are left with those starting one trip
later, and the rows shrink quickly.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.functions.dates import ride_date
from ridelens.plans.quality import deduplicated_trips
from ridelens.plans.stations import both_ends
from ridelens.sinks.workspace import materialize
from ridelens.sources.tables import read_trips

MIN_SHARE = "0.01"


def numbered_trips(trips: DataFrame) -> DataFrame:
    """``bikeid``, ``place`` (from 1 in the bike's order), ``origin`` and ``destination`` of every distinct usable trip.

    Trips are numbered within a bike's day, and days are then shifted by the trips before them, so
    no task orders a bike's whole history.
    """
    usable = deduplicated_trips(trips.where(F.col("bikeid").isNotNull() & both_ends()))
    order = Window.partitionBy("bikeid", "day").orderBy("starttime", F.col("stoptime").asc_nulls_last(), "start_station_id", "end_station_id")
    placed = usable.withColumn("day", ride_date()).select(
        "bikeid", "day", F.row_number().over(order).alias("place"), F.col("start_station_id").alias("origin"), F.col("end_station_id").alias("destination")
    )
    placed = materialize(placed, "bike-day-trips")
    earlier = Window.partitionBy("bikeid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = placed.groupBy("bikeid", "day").agg(F.count(F.lit(1)).alias("n"))
    days = days.select("bikeid", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return placed.join(days, ["bikeid", "day"]).select("bikeid", (F.col("before") + F.col("place")).alias("place"), "origin", "destination")


def frequent_bike_itineraries(trips: DataFrame, min_share: str = MIN_SHARE) -> DataFrame:
    """Itineraries of two or more successive trips, each starting where the last one ended, that at
    least ``min_share`` of all bikes, and no fewer than two, ran through.

    ``num_bikes`` counts different bikes and ``num_runs`` every run, overlapping ones included.
    Chains have no upper length.
    """
    steps = materialize(numbered_trips(trips), "bike-trips")
    bikes = steps.select("bikeid").distinct().count()
    needed = max(2, math.ceil(Fraction(min_share) * bikes))
    runs = steps.select("bikeid", "place", F.array("origin", "destination").alias("itinerary"))
    levels = []
    while True:
        following = runs.select("bikeid", (F.col("place") - 1).alias("place"), F.col("itinerary").alias("next"))
        # Longer runs overlap in all but one trip; single trips must meet at a station.
        meets = F.element_at("itinerary", -1) == F.element_at("next", -2)
        longer = runs.join(following, ["bikeid", "place"]).where(meets)
        longer = materialize(longer.select("bikeid", "place", F.concat("itinerary", F.slice("next", -1, 1)).alias("itinerary")), "bike-runs")
        per_bike = longer.groupBy("itinerary", "bikeid").agg(F.count(F.lit(1)).alias("n"))
        found = per_bike.groupBy("itinerary").agg(F.count(F.lit(1)).alias("num_bikes"), F.sum("n").alias("num_runs"))
        levels.append(materialize(found.where(F.col("num_bikes") >= needed), "frequent-itineraries"))
        if levels[-1].isEmpty():
            return reduce(DataFrame.unionByName, levels)
        runs = longer.join(levels[-1].select("itinerary"), "itinerary", "left_semi")


def run_frequent_bike_itineraries(spark: SparkSession, root: str) -> DataFrame:
    return frequent_bike_itineraries(read_trips(spark, root))
