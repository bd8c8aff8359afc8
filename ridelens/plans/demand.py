"""Weather carried forward to days without a reading, and the daily demand forecast per bike station."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.functions.measures import present_precip, present_temperature, wind_number
from ridelens.operators.ordering import sort_bounded
from ridelens.plans.stations import station_daily_departures
from ridelens.plans.trips import daily_ride_stats
from ridelens.plans.weather import DEFAULT_HIGH, DEFAULT_LOW, DEFAULT_STATION, station_weather
from ridelens.sinks.workspace import materialize
from ridelens.sources.shards import read_shards
from ridelens.sources.tables import read_trips

MEASURES = ["temp_f", "max_temp_f", "min_temp_f", "wind_speed_knots", "precip_in"]
FORECAST_FROM = dt.date(2018, 1, 1)
# Days before the forecast that tell a station's present share of all rides.
RECENT_DAYS = 365
# Rides that a station's recent days must count like, of its older history.
OLDER_WEIGHT = 0.1


def daily_readings(shards: DataFrame, station: str = DEFAULT_STATION) -> DataFrame:
    """One row per day with weather: the mean of each measure's present values, NULL if there is none."""
    present = {c: present_temperature(c) for c in MEASURES[:3]} | {"wind_speed_knots": wind_number("wind_speed_knots"), "precip_in": present_precip("precip_in")}
    rows = station_weather(shards, station, sort=False).where(F.col("obs_date").isNotNull())
    return rows.groupBy(F.col("obs_date").alias("weather_date")).agg(*[F.avg(value).alias(c) for c, value in present.items()])


def weather_as_of_ride_day(trips: DataFrame, shards: DataFrame, station: str = DEFAULT_STATION) -> DataFrame:
    """Daily rides, each with the station's latest weather on or before that day, sorted by date.

    Days of rides and of weather are lined up by date and the last reading is carried forward.  Both
    sides hold one row per calendar day, so one task can order them however many trips there are.
    """
    rides = daily_ride_stats(trips, sort=False).select("ride_date", F.struct("num_rides", "avg_duration_min").alias("rides"))
    readings = daily_readings(shards, station).select("weather_date", F.struct("weather_date", *MEASURES).alias("reading"))
    days = rides.join(readings, F.col("ride_date") == F.col("weather_date"), "full").select(F.coalesce("ride_date", "weather_date").alias("day"), "rides", "reading")
    latest = F.last("reading", ignorenulls=True).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    found = days.withColumn("latest", latest).where(F.col("rides").isNotNull())
    age = F.datediff("day", "latest.weather_date").cast("long")
    out = found.select(F.col("day").alias("ride_date"), "rides.*", "latest.weather_date", age.alias("age_days"), *[f"latest.{c}" for c in MEASURES])
    return sort_bounded(out, "ride_date")


def _day_model(days: DataFrame, start: dt.date) -> DataFrame:
    """Expected rides in the whole network on each day from ``start`` on, learned from the days before.

    A linear model of the logarithm of daily rides on weather, weekday, month and a yearly trend.
    Missing measures take their mean over the days before ``start``.
    """
    means = days.where(F.col("ride_date") < F.lit(start)).agg(*[F.avg(c).alias(c) for c in MEASURES]).first()
    rows = days.select(
        "ride_date",
        F.log("num_rides").alias("label"),
        *[F.coalesce(F.col(c), F.lit(means[c] or 0.0)).alias(c) for c in ("temp_f", "wind_speed_knots", "precip_in")],
        (F.dayofweek("ride_date") - 1).cast("double").alias("weekday"),
        (F.month("ride_date") - 1).cast("double").alias("month"),
        (F.datediff("ride_date", F.lit(start)) / 365.25).alias("years"),
    )
    stages = [
        OneHotEncoder(inputCols=["weekday", "month"], outputCols=["weekdays", "months"], handleInvalid="keep"),
        VectorAssembler(inputCols=["temp_f", "wind_speed_knots", "precip_in", "years", "weekdays", "months"], outputCol="features"),
        LinearRegression(regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(rows.where(F.col("ride_date") < F.lit(start)))
    return model.transform(rows.where(F.col("ride_date") >= F.lit(start))).select("ride_date", F.exp("prediction").alias("network"))


def station_demand_forecast(trips: DataFrame, shards: DataFrame, start: dt.date = FORECAST_FROM, station: str = DEFAULT_STATION) -> DataFrame:
    """Forecast of daily departures per bike station for the days with weather from ``start`` on.

    One row per such day and per station with a departure before ``start``: ``departures`` (0 when
    there was none), ``baseline`` (the station's mean over all earlier ride days) and ``predicted``:
    the rides expected in the network on that day times the station's share of them on weekends or
    working days.  Only rides before ``start`` are learned from, recent ones more than older ones.
    """
    counts = materialize(station_daily_departures(trips).select("start_station_id", "ride_date", "departures"), "station-departures")
    rides = materialize(daily_ride_stats(trips, sort=False).select("ride_date", "num_rides"), "daily-rides")
    days = materialize(rides.join(daily_readings(shards, station), F.col("ride_date") == F.col("weather_date")).drop("weather_date"), "daily-rides")
    before = F.col("ride_date") < F.lit(start)
    weekend = F.dayofweek("ride_date").isin(1, 7)
    past = rides.where(before).agg(F.max("ride_date").alias("last"), F.count(F.lit(1)).alias("days")).first()
    if not past["days"] or days.where(before).isEmpty():
        return counts.where("false").select("start_station_id", "ride_date", "departures", F.lit(0.0).alias("baseline"), F.lit(0.0).alias("predicted"))
    weight = F.when(F.datediff(F.lit(past["last"]), "ride_date") < RECENT_DAYS, 1.0).otherwise(OLDER_WEIGHT)
    all_rides = rides.where(before).groupBy(weekend.alias("weekend")).agg(F.sum(F.col("num_rides") * weight).alias("all_rides"))
    known = counts.where(before).groupBy("start_station_id").agg(
        (F.sum("departures") / past["days"]).alias("baseline"),
        F.sum(F.when(weekend, F.col("departures") * weight).otherwise(0.0)).alias("weekends"),
        F.sum(F.when(weekend, 0.0).otherwise(F.col("departures") * weight)).alias("workdays"),
    )
    ahead = _day_model(days, start).withColumn("weekend", weekend).join(all_rides, "weekend", "left")
    # Every station is due on every day: each carries the list of days, which the calendar bounds.
    ahead = ahead.agg(F.collect_list(F.struct("ride_date", "weekend", F.coalesce(F.col("network") / F.col("all_rides"), F.lit(0.0)).alias("rate"))).alias("days"))
    due = known.join(ahead).select("start_station_id", "baseline", "weekends", "workdays", F.inline("days"))
    predicted = F.when(F.col("weekend"), F.col("weekends")).otherwise(F.col("workdays")) * F.col("rate")
    found = due.join(counts.where(~before), ["start_station_id", "ride_date"], "left")
    return found.select("start_station_id", "ride_date", F.coalesce("departures", F.lit(0)).alias("departures"), "baseline", predicted.alias("predicted"))


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_trips(spark, root), read_shards(spark, root, DEFAULT_LOW, DEFAULT_HIGH)


def run_weather_as_of_ride_day(spark: SparkSession, root: str) -> DataFrame:
    return weather_as_of_ride_day(*_inputs(spark, root))


def run_station_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return station_demand_forecast(*_inputs(spark, root))
