"""Trip-level roll-ups: previews, counts, daily statistics and calendar profiles.

Every daily statistic is a single grouped aggregation over the trip scan.  Spark plans a
partial aggregate in each scan task, so a day (or hour, or station) holding a large share
of all trips is reduced to one row per task before the shuffle and causes no skew.  Mean
durations carry only a sum and a count across the shuffle (see ``functions.means``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.operators.ordering import sort_bounded
from ridelens.functions.dates import ride_date, weekday_name, weekday_name_of_number, weekday_number
from ridelens.functions.geo import great_circle_km
from ridelens.functions.means import mean_minutes, mean_minutes_agg, minutes
from ridelens.sources.tables import read_trips


def started():
    """Predicate: the trip has a start time (junk rows have none)."""
    return F.col("starttime").isNotNull()


def rides(trips: DataFrame) -> DataFrame:
    """Trips that have a start time: the junk rows without one are excluded."""
    return trips.where(started())


def preview_trips(trips: DataFrame, n: int = 10, ordered: bool = False) -> DataFrame:
    """``n`` trips with a start, duration in minutes and hour and minute of start and stop.

    Which trips is open; a plain limit reads only as many files as it needs.  With
    ``ordered`` the first ``n`` by (starttime, stoptime, tripduration), NULLs last.
    """
    src = rides(trips)
    if ordered:
        src = src.orderBy(
            F.col("starttime").asc_nulls_last(),
            F.col("stoptime").asc_nulls_last(),
            F.col("tripduration").asc_nulls_last(),
        )
    return src.limit(n).select(
        "starttime",
        "stoptime",
        minutes("tripduration").alias("TRIP_DURATION_Minutes"),
        F.hour("starttime").cast("long").alias("start_time_HOUR"),
        F.minute("starttime").cast("long").alias("start_time_MINUTE"),
        F.hour("stoptime").cast("long").alias("stop_time_HOUR"),
        F.minute("stoptime").cast("long").alias("stop_time_MINUTE"),
    )


def count_trips(trips: DataFrame) -> DataFrame:
    """One row: the number of trips with a duration (``TRIP``); 0 for an empty table."""
    return trips.agg(F.count("tripduration").alias("TRIP"))


def daily_sums(trips: DataFrame) -> DataFrame:
    """Per ride date: rides, and the sum and count of non-null durations (mergeable state)."""
    return rides(trips).groupBy(ride_date().alias("ride_date")).agg(
        F.count(F.lit(1)).alias("num_rides"),
        F.sum("tripduration").alias("duration_sum"),
        F.count("tripduration").alias("duration_n"),
    )


def rides_per_day(trips: DataFrame) -> DataFrame:
    """Rides per calendar start date; days without rides are absent."""
    return rides(trips).groupBy(ride_date().alias("ride_date")).agg(
        F.count(F.lit(1)).alias("num_rides")
    )


def daily_ride_stats(trips: DataFrame, sort: bool = True) -> DataFrame:
    """Per start date: ride count and exact rounded mean duration in minutes."""
    out = rides(trips).groupBy(ride_date().alias("ride_date")).agg(
        F.count(F.lit(1)).alias("num_rides"),
        mean_minutes_agg("tripduration").alias("avg_duration_min"),
    )
    return sort_bounded(out, "ride_date") if sort else out


def hourly_ride_profile(trips: DataFrame) -> DataFrame:
    """Rides and mean duration per hour of day 0-23; every hour present."""
    by_hour = rides(trips).groupBy(F.hour("starttime").cast("long").alias("start_hour")).agg(
        F.count(F.lit(1)).alias("num_rides"),
        F.sum("tripduration").alias("s"),
        F.count("tripduration").alias("n"),
    )
    hours = trips.sparkSession.range(24).select(F.col("id").alias("start_hour"))
    return (
        hours.join(by_hour, "start_hour", "left")
        .select(
            "start_hour",
            F.coalesce("num_rides", F.lit(0)).cast("long").alias("num_rides"),
            mean_minutes("s", "n").alias("avg_duration_min"),
        )
    ).transform(lambda df: sort_bounded(df, "start_hour"))


def weekday_hour_matrix(trips: DataFrame) -> DataFrame:
    """Ride counts for all 7 x 24 weekday-hour cells (Monday = 1), zero where none."""
    counts = (
        rides(trips)
        .groupBy(
            weekday_number(ride_date()).alias("day_number"),
            F.hour("starttime").cast("long").alias("start_hour"),
        )
        .agg(F.count(F.lit(1)).alias("num_rides"))
    )
    cells = trips.sparkSession.range(7 * 24).select(
        (F.floor(F.col("id") / 24) + 1).cast("long").alias("day_number"),
        (F.col("id") % 24).alias("start_hour"),
    )
    return (
        cells.join(counts, ["day_number", "start_hour"], "left")
        .select(
            "day_number",
            weekday_name_of_number("day_number").alias("day_of_week"),
            "start_hour",
            F.coalesce("num_rides", F.lit(0)).cast("long").alias("num_rides"),
        )
    ).transform(lambda df: sort_bounded(df, "day_number", "start_hour"))


def monthly_ride_stats(trips: DataFrame) -> DataFrame:
    """Per calendar month: rides, active days, exact mean minutes and rides per day.

    Rolls the daily sums up, so the distinct-day count needs no distinct aggregation.
    """
    return (
        daily_sums(trips)
        .groupBy(
            F.year("ride_date").cast("long").alias("year"),
            F.month("ride_date").cast("long").alias("month"),
        )
        .agg(
            F.sum("num_rides").alias("num_rides"),
            F.count(F.lit(1)).alias("ride_days"),
            F.sum("duration_sum").alias("s"),
            F.sum("duration_n").alias("n"),
        )
        .select(
            "year",
            "month",
            "num_rides",
            "ride_days",
            mean_minutes("s", "n").alias("avg_duration_min"),
            (F.col("num_rides") / F.col("ride_days")).alias("rides_per_day"),
        )
    ).transform(lambda df: sort_bounded(df, "year", "month"))


def weekday_ride_stats(trips: DataFrame) -> DataFrame:
    """Mean rides per ride day by weekday; days without rides are not counted."""
    return (
        rides_per_day(trips)
        .groupBy(weekday_name("ride_date").alias("day_of_week"))
        .agg(F.count(F.lit(1)).alias("ride_days"), F.sum("num_rides").alias("total_rides"))
        .withColumn("mean_daily_rides", F.col("total_rides") / F.col("ride_days"))
    )


def yearly_ride_totals(trips: DataFrame) -> DataFrame:
    """Rides and ride days per calendar year, with growth over the previous calendar year.

    Each year's totals are also sent to the following year, so the growth needs one
    aggregation over one scan instead of a self-join.
    """
    yearly = (
        rides_per_day(trips)
        .groupBy(F.year("ride_date").cast("long").alias("y"))
        .agg(F.sum("num_rides").alias("n"), F.count(F.lit(1)).alias("d"))
    )
    spread = yearly.select(F.inline(F.array(
        F.struct((F.col("y")).alias("year"), F.lit(0).alias("lag"), "n", "d"),
        F.struct((F.col("y") + 1).alias("year"), F.lit(1).alias("lag"), "n", "d"),
    )))
    return (
        spread.groupBy("year")
        .agg(
            F.sum(F.when(F.col("lag") == 0, F.col("n"))).alias("num_rides"),
            F.sum(F.when(F.col("lag") == 0, F.col("d"))).alias("ride_days"),
            F.sum(F.when(F.col("lag") == 1, F.col("n"))).alias("prev"),
        )
        .where(F.col("num_rides").isNotNull())
        .select("year", "num_rides", "ride_days", (F.col("num_rides") / F.col("prev") - 1).alias("growth"))
    ).transform(lambda df: sort_bounded(df, "year"))


def daily_rides_by_usertype(trips: DataFrame) -> DataFrame:
    """Daily rides and mean minutes per rider type (trimmed; empty or NULL is 'unknown')."""
    kind = F.trim("usertype")
    kind = F.when(kind.isNull() | (kind == ""), F.lit("unknown")).otherwise(kind)
    return rides(trips).groupBy(ride_date().alias("ride_date"), kind.alias("usertype")).agg(
        F.count(F.lit(1)).alias("num_rides"),
        mean_minutes_agg("tripduration").alias("avg_duration_min"),
    )


def daily_rides_by_gender(trips: DataFrame) -> DataFrame:
    """Daily rides and mean minutes per recorded gender; empty, NULL and any 'unknown' are one."""
    gender = F.trim("gender")
    gender = F.when(gender.isNull() | F.lower(gender).isin("", "unknown"), F.lit("unknown")).otherwise(gender)
    return rides(trips).groupBy(ride_date().alias("ride_date"), gender.alias("gender")).agg(
        F.count(F.lit(1)).alias("num_rides"),
        mean_minutes_agg("tripduration").alias("avg_duration_min"),
    )


def weekly_ride_stats(trips: DataFrame) -> DataFrame:
    """Per ISO week: rides, active days and exact mean minutes."""
    return (
        daily_sums(trips)
        .groupBy(
            F.expr("extract(YEAROFWEEK FROM ride_date)").cast("long").alias("iso_year"),
            F.weekofyear("ride_date").cast("long").alias("iso_week"),
        )
        .agg(
            F.sum("num_rides").alias("num_rides"),
            F.count(F.lit(1)).alias("ride_days"),
            F.sum("duration_sum").alias("s"),
            F.sum("duration_n").alias("n"),
        )
        .select("iso_year", "iso_week", "num_rides", "ride_days", mean_minutes("s", "n").alias("avg_duration_min"))
    ).transform(lambda df: sort_bounded(df, "iso_year", "iso_week"))


def rolling_7day_rides(trips: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day sums and means of daily rides, missing days counting as zero.

    Each day's count is sent to the ``days`` dates whose window contains it, tagged with
    its offset, and summed there: one grouped aggregation over one scan, so no window
    runs over one partition and no self-join re-reads the trips.
    """
    daily = rides_per_day(trips)
    spread = daily.select(
        F.posexplode(F.sequence(F.col("ride_date"), F.date_add("ride_date", days - 1))).alias("offset", "ride_date"),
        F.col("num_rides").alias("n"),
    )
    windows = spread.groupBy("ride_date").agg(
        F.sum(F.when(F.col("offset") == 0, F.col("n"))).alias("num_rides"),
        F.sum("n").alias(f"rides_{days}d"),
        F.count(F.lit(1)).alias(f"days_{days}d"),
    )
    return (
        windows.where(F.col("num_rides").isNotNull())
        .select(
            "ride_date",
            "num_rides",
            f"rides_{days}d",
            f"days_{days}d",
            (F.col(f"rides_{days}d") / F.lit(float(days))).alias(f"mean_{days}d"),
        )
    ).transform(lambda df: sort_bounded(df, "ride_date"))


def rider_age_profile(trips: DataFrame, low: int = 16, high: int = 90) -> DataFrame:
    """Rides and mean minutes per rider age decade; implausible or unknown ages 'unknown'."""
    age = F.year("starttime").cast("long") - F.col("birth_year")
    decade = F.floor(age / 10).cast("long") * 10
    band = F.when(
        F.col("birth_year").isNull() | (age < low) | (age > high), F.lit("unknown")
    ).otherwise(F.concat(decade.cast("string"), F.lit("-"), (decade + 9).cast("string")))
    return rides(trips).groupBy(band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("num_rides"),
        mean_minutes_agg("tripduration").alias("avg_duration_min"),
    )


def duration_histogram(trips: DataFrame, overflow_minutes: int = 120) -> DataFrame:
    """Trips per whole minute of duration; ``overflow_minutes`` and longer share one bucket,
    negative durations fall in bucket -1."""
    d = F.col("tripduration")
    bucket = (
        F.when(d < 0, F.lit(-1))
        .when(d >= overflow_minutes * 60, F.lit(overflow_minutes))
        .otherwise(F.floor(d / 60))
        .cast("long")
    )
    counts = (
        trips.where(d.isNotNull())
        .groupBy(bucket.alias("minute_bucket"))
        .agg(F.count(F.lit(1)).alias("num_trips"))
    )
    # At most overflow_minutes + 2 rows: the total is taken over the aggregated buckets.
    total = F.sum("num_trips").over(Window.partitionBy())
    return counts.select(
        "minute_bucket", "num_trips", (F.col("num_trips") / total).alias("share")
    ).transform(lambda df: sort_bounded(df, "minute_bucket"))


def ride_date_range(trips: DataFrame) -> DataFrame:
    """First and last ride date, number of ride dates, span and missing dates (one row)."""
    return (
        rides_per_day(trips)
        .agg(
            F.min("ride_date").alias("first_ride_date"),
            F.max("ride_date").alias("last_ride_date"),
            F.count(F.lit(1)).alias("n_days"),
        )
        .withColumn(
            "span_days",
            (F.datediff("last_ride_date", "first_ride_date") + 1).cast("long"),
        )
        .withColumn("missing_days", F.col("span_days") - F.col("n_days"))
    )


def daily_distinct_bikes(trips: DataFrame) -> DataFrame:
    """Per ride date: rides, distinct bikes and rides per bike."""
    return (
        rides(trips)
        .groupBy(ride_date().alias("ride_date"))
        .agg(
            F.count(F.lit(1)).alias("num_rides"),
            F.count_distinct("bikeid").alias("distinct_bikes"),
        )
        .withColumn(
            "rides_per_bike",
            F.when(F.col("distinct_bikes") > 0, F.col("num_rides") / F.col("distinct_bikes")),
        )
    )


def approx_distinct_bikes_per_day(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per ride date: exact rides and a HyperLogLog++ estimate of distinct bikes.

    The sketch is merged across tasks, so no per-day set of bike ids is ever shuffled.
    """
    return rides(trips).groupBy(ride_date().alias("ride_date")).agg(
        F.count(F.lit(1)).alias("num_rides"),
        F.approx_count_distinct("bikeid", rsd).alias("approx_bikes"),
    )


def approx_median_duration_daily(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per ride date: count of durations and an approximate median in minutes.

    ``percentile_approx`` returns one of the inputs, with rank error at most n/accuracy.
    """
    return (
        rides(trips)
        .where(F.col("tripduration").isNotNull())
        .groupBy(ride_date().alias("ride_date"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("tripduration", 0.5, accuracy).alias("median_s"),
        )
        .select("ride_date", "n", (F.col("median_s") / F.lit(60.0)).alias("median_min"))
    )


DEFAULT_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def duration_quantiles(
    trips: DataFrame, probabilities: Sequence[float] = DEFAULT_PROBABILITIES, accuracy: int = 10000
) -> DataFrame:
    """Approximate duration percentiles over the whole history, with the exact count."""
    d = F.col("tripduration")
    summary = trips.where(d.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(d, [float(p) for p in probabilities], accuracy).alias("q"),
    )
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return summary.select(
        F.inline(F.arrays_zip(probs.alias("p"), F.col("q").alias("seconds"))), "n"
    ).select("p", "n", "seconds")


def trip_distance_daily(trips: DataFrame) -> DataFrame:
    """Per ride date: trips between two different stations, mean distance and speed."""
    coords = [
        "start_station_latitude",
        "start_station_longitude",
        "end_station_latitude",
        "end_station_longitude",
    ]
    cond = started() & (F.col("start_station_id") != F.col("end_station_id"))
    for c in coords:
        cond = cond & F.col(c).isNotNull()
    km = great_circle_km(*[F.col(c) for c in coords])
    speed = F.when(F.col("tripduration") > 0, km / (F.col("tripduration") / F.lit(3600.0)))
    return (
        trips.where(cond)
        .groupBy(ride_date().alias("ride_date"))
        .agg(F.count(F.lit(1)).alias("n_trips"), F.avg(km).alias("mean_km"), F.avg(speed).alias("mean_kmh"))
    )


def ridership_anomaly_days(trips: DataFrame, threshold: float = 3.0, min_days: int = 3) -> DataFrame:
    """Ride days whose count is more than ``threshold`` sample standard deviations from the
    mean of the days sharing its calendar month and weekday (over all years).

    The groups hold one row per ride day, so the window partitions are bounded by the
    calendar, not by the number of trips.
    """
    daily = rides_per_day(trips)
    group = Window.partitionBy(F.month("ride_date"), F.dayofweek("ride_date"))
    scored = daily.select(
        "ride_date",
        "num_rides",
        F.avg("num_rides").over(group).alias("expected"),
        F.stddev_samp("num_rides").over(group).alias("sd"),
        F.count(F.lit(1)).over(group).alias("group_days"),
    ).withColumn("z", (F.col("num_rides") - F.col("expected")) / F.col("sd"))
    return (
        scored.where(
            (F.col("group_days") >= min_days) & (F.col("sd") > 0) & (F.abs("z") > threshold)
        )
        .select("ride_date", "num_rides", "expected", "z")
    ).transform(lambda df: sort_bounded(df, "ride_date"))


# Jobs over the raw tables under ``root``.


def run_preview_trips(spark: SparkSession, root: str) -> DataFrame:
    return preview_trips(read_trips(spark, root))


def run_count_trips(spark: SparkSession, root: str) -> DataFrame:
    return count_trips(read_trips(spark, root))


def run_rides_per_day(spark: SparkSession, root: str) -> DataFrame:
    return rides_per_day(read_trips(spark, root))


def run_daily_ride_stats(spark: SparkSession, root: str) -> DataFrame:
    return daily_ride_stats(read_trips(spark, root))


def run_hourly_ride_profile(spark: SparkSession, root: str) -> DataFrame:
    return hourly_ride_profile(read_trips(spark, root))


def run_weekday_hour_matrix(spark: SparkSession, root: str) -> DataFrame:
    return weekday_hour_matrix(read_trips(spark, root))


def run_monthly_ride_stats(spark: SparkSession, root: str) -> DataFrame:
    return monthly_ride_stats(read_trips(spark, root))


def run_weekday_ride_stats(spark: SparkSession, root: str) -> DataFrame:
    return weekday_ride_stats(read_trips(spark, root))


def run_yearly_ride_totals(spark: SparkSession, root: str) -> DataFrame:
    return yearly_ride_totals(read_trips(spark, root))


def run_daily_rides_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return daily_rides_by_gender(read_trips(spark, root))


def run_weekly_ride_stats(spark: SparkSession, root: str) -> DataFrame:
    return weekly_ride_stats(read_trips(spark, root))


def run_daily_rides_by_usertype(spark: SparkSession, root: str) -> DataFrame:
    return daily_rides_by_usertype(read_trips(spark, root))


def run_rolling_7day_rides(spark: SparkSession, root: str) -> DataFrame:
    return rolling_7day_rides(read_trips(spark, root))


def run_rider_age_profile(spark: SparkSession, root: str) -> DataFrame:
    return rider_age_profile(read_trips(spark, root))


def run_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    return duration_histogram(read_trips(spark, root))


def run_ride_date_range(spark: SparkSession, root: str) -> DataFrame:
    return ride_date_range(read_trips(spark, root))


def run_daily_distinct_bikes(spark: SparkSession, root: str) -> DataFrame:
    return daily_distinct_bikes(read_trips(spark, root))


def run_approx_distinct_bikes_per_day(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_bikes_per_day(read_trips(spark, root))


def run_approx_median_duration_daily(spark: SparkSession, root: str) -> DataFrame:
    return approx_median_duration_daily(read_trips(spark, root))


def run_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return duration_quantiles(read_trips(spark, root))


def run_trip_distance_daily(spark: SparkSession, root: str) -> DataFrame:
    return trip_distance_daily(read_trips(spark, root))


def run_ridership_anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    return ridership_anomaly_days(read_trips(spark, root))
