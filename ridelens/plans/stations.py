"""Bike-station demand: departures, arrivals, routes, bike moves and name spellings.

All per-station results are grouped aggregations whose partial step runs in the scan
tasks, so the busiest start station (about a tenth of all trips) is pre-aggregated in
every task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.functions.dates import hour_start, ride_date
from ridelens.functions.means import mean_minutes_agg
from ridelens.functions.text import normalised_station_name
from ridelens.operators.nearest import nearest
from ridelens.operators.ordering import sort_bounded
from ridelens.operators.ranking import top_k
from ridelens.operators.sequences import consecutive_pairs
from ridelens.plans.trips import started
from ridelens.sources.shards import read_shards
from ridelens.sources.tables import TRIP_COLUMNS, read_stations, read_trips


def both_ends():
    """Predicate: both station ids of the trip are known."""
    return F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()


def _names_per_id(pairs: DataFrame, id_col: str) -> DataFrame:
    """Per id, from (id, name, c) rows with distinct names: rows counted, the most frequent
    trimmed name (ties: the smallest; NULL when all names are NULL), the number of
    distinct exact names and of distinct normalised names.  One chain of aggregations,
    so the trips under ``pairs`` are scanned once.
    """
    trimmed = pairs.groupBy(id_col, F.trim("name").alias("t")).agg(
        F.sum("c").alias("c"), F.count("name").alias("spellings")
    )
    return trimmed.groupBy(id_col).agg(
        F.sum("c").alias("rows"),
        F.min_by("t", F.when(F.col("t").isNotNull(), F.struct(-F.col("c"), F.col("t")))).alias("station_name"),
        F.sum("spellings").alias("n_variants"),
        F.count_distinct(normalised_station_name(F.col("t"))).alias("n_normalised"),
    )


def top_start_stations(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest start stations by rides (ties: smaller id), with their share of
    all counted rides and their most frequent trimmed name."""
    base = trips.where(started() & F.col("start_station_id").isNotNull())
    pairs = base.groupBy("start_station_id", F.col("start_station_name").alias("name")).agg(
        F.count(F.lit(1)).alias("c")
    )
    per_station = _names_per_id(pairs, "start_station_id").select(
        "start_station_id", "station_name", F.col("rows").alias("num_rides")
    )
    # One row per start station id (the station catalogue), so the total is a window
    # over a bounded result rather than a second pass over the trips.
    with_share = per_station.withColumn(
        "share", F.col("num_rides") / F.sum("num_rides").over(Window.partitionBy())
    )
    ranked = top_k(with_share, k, [F.col("num_rides").desc(), F.col("start_station_id").asc()])
    return ranked.select("rank", "start_station_id", "station_name", "num_rides", "share").transform(
        lambda df: sort_bounded(df, "rank")
    )


def station_daily_departures(trips: DataFrame) -> DataFrame:
    """Departures and exact mean minutes per start station and start date."""
    return (
        trips.where(started() & F.col("start_station_id").isNotNull())
        .groupBy("start_station_id", ride_date().alias("ride_date"))
        .agg(
            F.count(F.lit(1)).alias("departures"),
            mean_minutes_agg("tripduration").alias("avg_duration_min"),
        )
    )


def station_net_flow_daily(trips: DataFrame) -> DataFrame:
    """Per station and start date: departures, arrivals and arrivals minus departures.

    Each trip yields a departure row and an arrival row from one scan; both are counted in
    one grouped aggregation.
    """
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )
    flows = (
        trips.where(started())
        .select(ride_date().alias("ride_date"), F.inline(ends))
        .where(F.col("station_id").isNotNull())
        .groupBy("station_id", "ride_date")
        .agg(F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
    )
    return flows.withColumn("net_flow", F.col("arrivals") - F.col("departures"))


def station_hourly_flow(trips: DataFrame) -> DataFrame:
    """Per station and clock hour: departures (trips starting there in that hour) and
    arrivals (trips ending there in that hour, by their stop time), the base series for
    rebalancing forecasts.

    Trips without a start time are skipped; a NULL station or stop time is skipped on its
    side only.  One scan yields a departure and an arrival row per trip, counted in one
    grouped aggregation.
    """
    ends = F.array(
        F.struct(
            F.col("start_station_id").alias("station_id"),
            hour_start("starttime").alias("hour_start"),
            F.lit(1).alias("dep"),
            F.lit(0).alias("arr"),
        ),
        F.struct(
            F.col("end_station_id").alias("station_id"),
            hour_start("stoptime").alias("hour_start"),
            F.lit(0).alias("dep"),
            F.lit(1).alias("arr"),
        ),
    )
    flows = (
        trips.where(started())
        .select(F.inline(ends))
        .where(F.col("station_id").isNotNull() & F.col("hour_start").isNotNull())
        .groupBy("station_id", "hour_start")
        .agg(F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
    )
    return flows.withColumn("net_flow", F.col("arrivals") - F.col("departures"))


def popular_routes(trips: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most travelled (start, end) station pairs with exact mean minutes."""
    routes = (
        trips.where(started() & both_ends())
        .groupBy("start_station_id", "end_station_id")
        .agg(F.count(F.lit(1)).alias("num_rides"), mean_minutes_agg("tripduration").alias("avg_duration_min"))
    )
    return top_k(
        routes,
        k,
        [F.col("num_rides").desc(), F.col("start_station_id").asc(), F.col("end_station_id").asc()],
    ).select("rank", "start_station_id", "end_station_id", "num_rides", "avg_duration_min").transform(
        lambda df: sort_bounded(df, "rank")
    )


def round_trip_share_daily(trips: DataFrame) -> DataFrame:
    """Per start date: rides with both stations known and the share returning to start."""
    return (
        trips.where(started() & both_ends())
        .groupBy(ride_date().alias("ride_date"))
        .agg(
            F.count(F.lit(1)).alias("num_rides"),
            F.count_if(F.col("start_station_id") == F.col("end_station_id")).alias("round_trips"),
        )
        .withColumn("share", F.col("round_trips") / F.col("num_rides"))
    )


def bike_rebalancing_moves(trips: DataFrame) -> DataFrame:
    """Bikes that start a trip at a different station from where their previous trip ended.

    Exact repeated rows are dropped first.  A bike's trips are ordered by starttime,
    stoptime, tripduration and start station; the work is split by bike and start date.
    """
    usable = trips.where(
        F.col("bikeid").isNotNull() & started() & F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    )
    pairs = consecutive_pairs(
        usable,
        entity="bikeid",
        segment=ride_date(),
        order=["starttime", "stoptime", "tripduration", "start_station_id"],
        carry=["end_station_id", "stoptime"],
        dedupe_columns=TRIP_COLUMNS,
    )
    return pairs.where(F.col("start_station_id") != F.col("prev_end_station_id")).select(
        "bikeid",
        F.col("prev_end_station_id").alias("from_station_id"),
        F.col("start_station_id").alias("to_station_id"),
        F.col("prev_stoptime").alias("left_at"),
        F.col("starttime").alias("taken_at"),
    )


def station_name_variants(trips: DataFrame) -> DataFrame:
    """Station ids recorded under two or more exact names, with the number of spellings
    left after normalising and the most frequent trimmed name over both trip ends."""
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_station_name").alias("name")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("end_station_name").alias("name")),
    )
    pairs = (
        trips.select(F.inline(ends))
        .where(F.col("station_id").isNotNull() & F.col("name").isNotNull())
        .groupBy("station_id", "name")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return (
        _names_per_id(pairs, "station_id")
        .where(F.col("n_variants") >= 2)
        .select("station_id", "station_name", "n_variants", "n_normalised")
    )


def bike_station_locations(trips: DataFrame) -> DataFrame:
    """Each start station's coordinates from its earliest-starting row with both
    coordinates (ties: smaller latitude, then longitude).

    Trips are first reduced to the earliest start at each recorded position, which takes
    one scan; a station has few positions, and its earliest one wins.
    """
    lat, lon = F.col("start_station_latitude"), F.col("start_station_longitude")
    located = trips.where(started() & F.col("start_station_id").isNotNull() & lat.isNotNull() & lon.isNotNull()).select(
        F.col("start_station_id").alias("station_id"), "starttime", lat.alias("lat"), lon.alias("lon")
    )
    positions = located.groupBy("station_id", "lat", "lon").agg(F.min("starttime").alias("starttime"))
    return positions.groupBy("station_id").agg(F.min(F.struct("starttime", "lat", "lon")).alias("at")).select(
        "station_id", "at.lat", "at.lon"
    )


def reporting_weather_stations(stations: DataFrame, shards: DataFrame) -> DataFrame:
    """Station records with coordinates whose id reports in ``shards``."""
    reporting = shards.select(F.col("stn").alias("usaf")).where(F.col("usaf").isNotNull()).distinct()
    return stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).join(reporting, "usaf", "left_semi")


def nearest_weather_station(trips: DataFrame, stations: DataFrame, shards: DataFrame) -> DataFrame:
    """For each bike station, the nearest reporting weather station (ties: smaller usaf,
    then wban) and its great-circle distance."""
    queries = bike_station_locations(trips).select(
        F.col("station_id").alias("q_id"), F.col("lat").alias("q_lat"), F.col("lon").alias("q_lon")
    )
    candidates = reporting_weather_stations(stations, shards).select(
        F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"), "usaf", "wban"
    )
    found = nearest(queries, candidates, ["usaf", "wban"])
    return found.select(F.col("q_id").alias("station_id"), "usaf", "wban", F.col("dist").alias("distance_km"))


# Jobs over the raw tables under ``root``.


def run_top_start_stations(spark: SparkSession, root: str) -> DataFrame:
    return top_start_stations(read_trips(spark, root))


def run_station_daily_departures(spark: SparkSession, root: str) -> DataFrame:
    return station_daily_departures(read_trips(spark, root))


def run_station_net_flow_daily(spark: SparkSession, root: str) -> DataFrame:
    return station_net_flow_daily(read_trips(spark, root))


def run_station_hourly_flow(spark: SparkSession, root: str) -> DataFrame:
    return station_hourly_flow(read_trips(spark, root))


def run_popular_routes(spark: SparkSession, root: str) -> DataFrame:
    return popular_routes(read_trips(spark, root))


def run_round_trip_share_daily(spark: SparkSession, root: str) -> DataFrame:
    return round_trip_share_daily(read_trips(spark, root))


def run_bike_rebalancing_moves(spark: SparkSession, root: str) -> DataFrame:
    return bike_rebalancing_moves(read_trips(spark, root))


def run_station_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return station_name_variants(read_trips(spark, root))


def run_nearest_weather_station(spark: SparkSession, root: str) -> DataFrame:
    return nearest_weather_station(
        read_trips(spark, root), read_stations(spark, root), read_shards(spark, root, "13", "18")
    )
