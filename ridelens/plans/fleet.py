"""How many bikes and docks are needed, from the moments at which bikes leave and return.

Every trip becomes two changes, one where it starts and one where it ends.  Changes at the same
instant are summed before the running total is taken within each day, so no trip is compared
with another and only one row per instant reaches a day's task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.functions.dates import ride_date
from ridelens.operators.ordering import sort_bounded
from ridelens.plans.quality import deduplicated_trips
from ridelens.plans.trips import started
from ridelens.sinks.workspace import materialize
from ridelens.sources.tables import read_trips

# Two to this power counters a sketch: a standard error below one percent.
SKETCH_SIZE = 14
# Last day of the calendar month and year of a ride date.
CALENDAR_PERIODS = {"month": "last_day(ride_date)", "year": "make_date(year(ride_date), 12, 31)"}


def _midnight(at: str) -> Column:
    return F.to_date(at).cast("timestamp_ntz")


def _change(at: Column, change: int) -> Column:
    return F.struct(at.alias("at"), F.lit(change).alias("change"))


def peak_bikes_in_use_daily(trips: DataFrame) -> DataFrame:
    """The most bikes under way at one moment of each date, and the first such moment.

    A trip counts from its start up to, but not including, its stop, on every date it touches.
    Repeated rows count once; trips without a later stop are left out.
    """
    rides = deduplicated_trips(trips.where(F.col("stoptime") > F.col("starttime")))
    # Every date with a change also gets its midnight, when bikes may be out from the day before.
    changes = F.array(
        _change(F.col("starttime"), 1), _change(F.col("stoptime"), -1), _change(_midnight("starttime"), 0), _change(_midnight("stoptime"), 0)
    )
    instants = rides.select(F.inline(changes)).groupBy("at").agg(F.sum("change").alias("change")).withColumn("use_date", F.to_date("at"))
    level = F.sum("change").over(Window.partitionBy("use_date").orderBy("at"))
    days = (
        instants.withColumn("level", level)
        .groupBy("use_date")
        .agg(F.sum("change").alias("net"), F.max("level").alias("top"), F.min_by("at", F.struct(-F.col("level"), F.col("at"))).alias("peak_at"))
    )
    # From here on there is one row per date.
    calendar = Window.orderBy("use_date")
    carried = days.select(
        "*",
        F.sum("net").over(calendar).alias("left_out"),
        F.date_sub(F.lead("use_date").over(calendar), 1).alias("until"),
    )
    busy = carried.select("use_date", (F.col("left_out") - F.col("net") + F.col("top")).alias("peak_bikes"), "peak_at")
    between = carried.where((F.col("left_out") > 0) & (F.col("until") > F.col("use_date"))).select(
        F.explode(F.sequence(F.date_add("use_date", 1), F.col("until"))).alias("use_date"), F.col("left_out").alias("peak_bikes")
    )
    quiet = between.withColumn("peak_at", _midnight("use_date"))
    return busy.where("peak_bikes > 0").unionByName(quiet).transform(lambda df: sort_bounded(df, "use_date"))


def station_daily_bike_need(trips: DataFrame) -> DataFrame:
    """Bikes and free docks each station must hold at midnight to get through the day.

    A station's balance starts each date at 0, falls with every bike taken and rises with every
    bike returned.  Its lowest and highest points give the need; ``lowest_at`` is the first moment
    of the lowest one, null if no bike is needed.  Repeated rows count once.
    """
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("starttime").alias("at"), F.lit(-1).alias("change")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("stoptime").alias("at"), F.lit(1).alias("change")),
    )
    instants = (
        deduplicated_trips(trips)
        .select(F.inline(ends))
        .where("station_id is not null and at is not null")
        .groupBy("station_id", "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("flow_date", F.to_date("at"))
    )
    balance = F.sum("change").over(Window.partitionBy("station_id", "flow_date").orderBy("at"))
    lowest = F.min(F.struct("balance", "at"))
    return (
        instants.withColumn("balance", balance)
        .groupBy("station_id", "flow_date")
        .agg(lowest.alias("lowest"), F.max("balance").alias("highest"))
        .select(
            "station_id",
            "flow_date",
            F.greatest(-F.col("lowest.balance"), F.lit(0)).cast("long").alias("bikes_needed"),
            F.greatest("highest", F.lit(0)).cast("long").alias("docks_needed"),
            F.when(F.col("lowest.balance") < 0, F.col("lowest.at")).alias("lowest_at"),
        )
    )


def run_peak_bikes_in_use_daily(spark: SparkSession, root: str) -> DataFrame:
    return peak_bikes_in_use_daily(read_trips(spark, root))


def run_station_daily_bike_need(spark: SparkSession, root: str) -> DataFrame:
    return station_daily_bike_need(read_trips(spark, root))


def daily_bike_summaries(trips: DataFrame) -> DataFrame:
    """One small row per start date: its rides, and a sketch of the bikes used that can be merged
    with those of other days."""
    return trips.where(started()).groupBy(ride_date().alias("ride_date")).agg(
        F.count(F.lit(1)).alias("num_rides"), F.hll_sketch_agg("bikeid", SKETCH_SIZE).alias("bikes")
    )


def distinct_bikes_any_period(summaries: DataFrame, periods: Sequence[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Rides and about how many different bikes each period saw, from ``daily_bike_summaries`` alone.

    ``periods`` are first and last days, both inclusive; without them, every calendar month and year
    with a ride.  Periods without a ride give no row.
    """
    if periods is None:
        spans = [F.struct(F.trunc("ride_date", unit).cast("date").alias("first_day"), F.expr(last).alias("last_day")) for unit, last in CALENDAR_PERIODS.items()]
        days = summaries.select("*", F.inline(F.array(*spans)))
    else:
        wanted = summaries.sparkSession.createDataFrame(sorted(set(periods)), "first_day date, last_day date")
        days = summaries.join(wanted, F.col("ride_date").between(F.col("first_day"), F.col("last_day")))
    return days.groupBy("first_day", "last_day").agg(
        F.sum("num_rides").alias("num_rides"), F.hll_sketch_estimate(F.hll_union_agg("bikes")).alias("approx_bikes")
    )


def run_distinct_bikes_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Stores the daily summaries, then answers every calendar month and year from them."""
    return distinct_bikes_any_period(materialize(daily_bike_summaries(read_trips(spark, root)), "daily-bike-summaries"))
