"""Weather-station lookup and daily weather from the yearly shards.

The shard scans read only the shard files whose suffix is in range (a file-metadata
filter) and only the columns a plan uses; the station filter is pushed into the Parquet
reader.  The station list is small next to the shards and is joined by hash on ``usaf``;
adaptive execution broadcasts it at run time when its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.operators.ordering import sort_bounded
from ridelens.functions.dates import date_from_parts, date_problem, iso_date_text
from ridelens.functions.measures import (
    PRECIP_MISSING,
    TEMPERATURE_MISSING,
    null_if_code,
    wind_number,
)
from ridelens.functions.text import normalised_name
from ridelens.operators.sequences import consecutive_pairs
from ridelens.sinks.versioned import current_path, publish
from ridelens.sinks.workspace import fresh_dir
from ridelens.sources.shards import read_shards
from ridelens.sources.tables import STATIONS_COLUMNS, WEATHER_COLUMNS, WEATHER_SCHEMA, read_stations

DEFAULT_PATTERN = "LA GUARDIA"
DEFAULT_STATION = "725030"
DEFAULT_LOW = "13"
DEFAULT_HIGH = "18"

_MEASURES = [
    ("temp", "temp_f"),
    ("min", "min_temp_f"),
    ("max", "max_temp_f"),
    ("wdsp", "wind_speed_knots"),
    ("prcp", "precip_in"),
]


def _obs_date(on_invalid: str):
    return date_from_parts("year", "mo", "da", on_invalid).alias("obs_date")


def _renamed_measures():
    return [F.col(src).alias(dst) for src, dst in _MEASURES]


def find_stations(stations: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Station records whose name contains ``pattern`` exactly (case and blanks count)."""
    return stations.where(F.col("name").contains(pattern)).select("name", "usaf")


def find_stations_any_case(stations: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Station records whose normalised name contains the normalised ``pattern``
    (trimmed, white space collapsed, upper case)."""
    target = normalised_name(F.lit(pattern))
    return stations.where(normalised_name(F.col("name")).contains(target)).select("name", "usaf")


def station_weather(
    shards: DataFrame, station: str = DEFAULT_STATION, sort: bool = True
) -> DataFrame:
    """One station's daily weather with a real date and renamed measures.

    ``shards`` is the output of ``read_shards`` for the wanted suffix range.  Date parts
    that form no real date fail the job; measures pass unchanged, codes included.
    """
    out = shards.where(F.col("stn") == F.lit(station)).select(_obs_date("fail"), *_renamed_measures())
    return sort_bounded(out, F.col("obs_date").asc_nulls_last()) if sort else out


def station_weather_iso_text(shards: DataFrame, station: str = DEFAULT_STATION) -> DataFrame:
    """``station_weather`` with the date shown as zero-padded ``yyyy-MM-dd`` text."""
    sw = station_weather(shards, station)
    return sw.select(iso_date_text("obs_date").alias("obs_date"), *[dst for _, dst in _MEASURES])


def weather_all_stations_daily(shards: DataFrame) -> DataFrame:
    """Every station's daily rows with a date (NULL when the parts form none) and renamed
    measures."""
    return shards.select("stn", _obs_date("null"), *_renamed_measures())


def weather_for_found_stations(
    stations: DataFrame, shards: DataFrame, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Daily weather of every station the name search finds (a semi join, so a station
    id found twice does not double rows), sorted by station and date."""
    found = find_stations(stations, pattern).select(F.col("usaf").alias("stn"))
    return (
        weather_all_stations_daily(shards.join(found, "stn", "left_semi"))
        .orderBy(F.col("stn").asc_nulls_last(), F.col("obs_date").asc_nulls_last())
    )


def weather_shards_in_range(shards: DataFrame) -> DataFrame:
    """Shard rows with their suffix and the measures the daily data set uses."""
    return shards.select("suffix", "stn", "year", "mo", "da", "temp", "max", "min", "wdsp", "prcp")


def weather_missing_codes_nulled(shards: DataFrame) -> DataFrame:
    """Daily weather with the format's missing-value codes turned into NULLs."""
    return shards.select(
        "stn",
        "year",
        "mo",
        "da",
        null_if_code("temp", TEMPERATURE_MISSING).alias("temp_f"),
        null_if_code("max", TEMPERATURE_MISSING).alias("max_temp_f"),
        null_if_code("min", TEMPERATURE_MISSING).alias("min_temp_f"),
        wind_number("wdsp").alias("wind_speed_knots"),
        null_if_code("prcp", PRECIP_MISSING).alias("precip_in"),
    )


def classify_weather_dates(shards: DataFrame) -> DataFrame:
    """Shard rows with ``reason`` (why the date parts form no date, or NULL) and
    ``obs_date``."""
    return shards.select(
        "*",
        date_problem("year", "mo", "da").alias("reason"),
        _obs_date("null"),
    )


def weather_quarantine(classified: DataFrame) -> DataFrame:
    """Rows of ``classify_weather_dates`` whose date parts form no real date."""
    return classified.where(F.col("reason").isNotNull()).select("shard", "stn", "year", "mo", "da", "reason")


def weather_clean(classified: DataFrame) -> DataFrame:
    """Rows of ``classify_weather_dates`` with a valid date: the source columns plus
    ``obs_date``."""
    return classified.where(F.col("reason").isNull()).select(*WEATHER_COLUMNS, "obs_date")


def weather_station_history(stations: DataFrame) -> DataFrame:
    """Station records whose name, call sign or elevation differ from the previous record
    of the same station (``usaf`` and ``wban``), in order of ``begin``.

    Placeholder ids such as ``999999`` gather many records under one key, so records are
    paired inside (station, begin year) partitions with the pair that crosses years added
    from a small summary (``operators.sequences``); exact repeated records are dropped.
    """
    keyed = stations.withColumn("_station", F.concat_ws("|", "usaf", "wban"))
    pairs = consecutive_pairs(
        keyed,
        entity="_station",
        segment=F.substring("begin", 1, 4),
        order=["begin"],
        carry=["begin", "name", "call", "elev"],
        dedupe_columns=STATIONS_COLUMNS,
    )
    changed = F.filter(
        F.array(
            *[
                F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c))
                for c in ("name", "call", "elev")
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return (
        pairs.withColumn("changed", changed)
        .where(F.size("changed") > 0)
        .select(
            "usaf", "wban", F.col("prev_begin"), "begin", "changed",
            F.col("prev_name"), "name", F.col("prev_call"), "call", F.col("prev_elev"), "elev",
        )
    )


def weather_bad_dates_quarantine(shards: DataFrame, clean_path: str) -> DataFrame:
    """Publish rows with valid dates as the clean table at ``clean_path`` and return the
    quarantined rows."""
    classified = classify_weather_dates(shards)
    publish(weather_clean(classified), clean_path)
    return weather_quarantine(classified)


def weather_duplicate_station_days(shards: DataFrame) -> DataFrame:
    """Station-days with more than one row: row count and count of distinct full rows.

    Two grouped aggregations, each partially aggregated before its shuffle: first per
    distinct full row (NULLs equal), then per station-day.
    """
    dated = shards.select(*WEATHER_COLUMNS, _obs_date("null")).where(F.col("obs_date").isNotNull())
    per_row = dated.groupBy(*WEATHER_COLUMNS, "obs_date").agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy("stn", "obs_date")
        .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") > 1)
    )


def weather_station_coverage(stations: DataFrame, shards: DataFrame) -> DataFrame:
    """Per station and year: distinct reported days, days in the year and coverage."""
    days = (
        shards.select("stn", _obs_date("null"))
        .where(F.col("obs_date").isNotNull())
        .distinct()
        .groupBy("stn", F.year("obs_date").cast("long").alias("year"))
        .agg(F.count(F.lit(1)).alias("days_reported"))
    )
    names = (
        stations.where(F.col("name").isNotNull())
        .groupBy(F.col("usaf").alias("stn"))
        .agg(F.min("name").alias("station_name"))
    )
    in_year = F.datediff(
        F.make_date((F.col("year") + 1).cast("int"), F.lit(1), F.lit(1)),
        F.make_date(F.col("year").cast("int"), F.lit(1), F.lit(1)),
    ).cast("long")
    return days.join(names, "stn", "left").select(
        "stn",
        "year",
        "station_name",
        "days_reported",
        in_year.alias("days_in_year"),
        (F.col("days_reported") / in_year).alias("coverage"),
    )


def weather_orphan_stations(stations: DataFrame, shards: DataFrame) -> DataFrame:
    """Reporting station ids with no station record: rows and first and last shard year."""
    shard_year = (F.lit(2000) + F.col("suffix").try_cast("long")).cast("long")
    known = stations.select(F.col("usaf").alias("stn"))
    return (
        shards.where(F.col("stn").isNotNull())
        .groupBy("stn")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min(shard_year).alias("first_year"),
            F.max(shard_year).alias("last_year"),
        )
        .join(known, "stn", "left_anti")
    )


def monthly_weather_normals(shards: DataFrame) -> DataFrame:
    """Per station and calendar month: mean temperatures and wind over all years, and the
    mean monthly precipitation total (sum over the distinct years present).

    Rolled up from per-year sums and counts, so no distinct aggregation is needed.
    """
    clean = (
        weather_missing_codes_nulled(shards)
        .withColumn("obs_date", _obs_date("null"))
        .where(F.col("obs_date").isNotNull())
    )
    measures = ["temp_f", "max_temp_f", "min_temp_f", "wind_speed_knots", "precip_in"]
    yearly = clean.groupBy(
        "stn", F.month("obs_date").cast("long").alias("month"), F.year("obs_date").alias("y")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(m).alias(f"{m}_s") for m in measures],
        *[F.count(m).alias(f"{m}_n") for m in measures],
    )
    agg = yearly.groupBy("stn", "month").agg(
        F.sum("rows").alias("n_days"),
        F.count(F.lit(1)).alias("years"),
        *[F.sum(f"{m}_s").alias(f"{m}_s") for m in measures],
        *[F.sum(f"{m}_n").alias(f"{m}_n") for m in measures],
    )

    def mean(m):
        return F.when(F.col(f"{m}_n") > 0, F.col(f"{m}_s") / F.col(f"{m}_n"))

    return agg.select(
        "stn",
        "month",
        "n_days",
        mean("temp_f").alias("mean_temp_f"),
        mean("max_temp_f").alias("mean_max_f"),
        mean("min_temp_f").alias("mean_min_f"),
        mean("wind_speed_knots").alias("mean_wind_knots"),
        F.when(F.col("precip_in_n") > 0, F.col("precip_in_s") / F.col("years")).alias("total_precip_in"),
    )


def weather_gap_interpolation(station_days: DataFrame) -> DataFrame:
    """One station's daily mean temperature on every date from its first to its last
    present value, filling missing dates linearly in time.

    ``station_days`` is ``station_weather`` for one station.  Each observed date, paired
    with the next observed date by ``lead``, generates itself and the missing dates up to
    that next one.  The series holds one row per calendar date of that station, so its
    ordered window is bounded by the calendar.
    """
    temp = null_if_code("temp_f", TEMPERATURE_MISSING)
    observed = (
        station_days.where(F.col("obs_date").isNotNull())
        .groupBy("obs_date")
        .agg(F.avg(temp).alias("t"))
        .where(F.col("t").isNotNull())
    )
    in_order = Window.orderBy("obs_date")
    paired = observed.select(
        F.col("obs_date").alias("d0"),
        F.col("t").alias("t0"),
        F.lead("obs_date").over(in_order).alias("d1"),
        F.lead("t").over(in_order).alias("t1"),
    )
    last_filled = F.coalesce(F.date_sub("d1", 1), F.col("d0"))
    dates = paired.select("*", F.explode(F.sequence("d0", last_filled)).alias("obs_date"))
    d, d0, d1 = (F.unix_date(F.col(c)).cast("double") for c in ("obs_date", "d0", "d1"))
    line = F.col("t0") + (F.col("t1") - F.col("t0")) * (d - d0) / (d1 - d0)
    filled = F.col("obs_date") != F.col("d0")
    return dates.select(
        "obs_date",
        F.when(filled, line).otherwise(F.col("t0")).alias("temp_f"),
        filled.alias("filled"),
    ).transform(lambda df: sort_bounded(df, "obs_date"))


def shards_to_partitioned(shards: DataFrame, path: str) -> None:
    """Publish every shard row with its string ``suffix`` as one data set partitioned by it."""
    publish(shards.select("suffix", *WEATHER_COLUMNS), path, partition_by=["suffix"])


def read_partitioned_weather(spark: SparkSession, path: str, low: str, high: str) -> DataFrame:
    """Read the partitioned weather data set for suffixes in ``[low, high]``; the suffix
    filter prunes partition folders."""
    schema = T.StructType([*WEATHER_SCHEMA.fields, T.StructField("suffix", T.StringType())])
    df = spark.read.schema(schema).parquet(current_path(spark, path))
    return df.where(F.col("suffix").between(low, high)).select("suffix", *WEATHER_COLUMNS)


# Jobs over the raw tables under ``root``.


def run_find_stations(spark: SparkSession, root: str) -> DataFrame:
    return find_stations(read_stations(spark, root))


def run_find_stations_any_case(spark: SparkSession, root: str) -> DataFrame:
    return find_stations_any_case(read_stations(spark, root))


def run_station_weather(spark: SparkSession, root: str) -> DataFrame:
    return station_weather(read_shards(spark, root, DEFAULT_LOW, DEFAULT_HIGH))


def run_station_weather_iso_text(spark: SparkSession, root: str) -> DataFrame:
    return station_weather_iso_text(read_shards(spark, root, DEFAULT_LOW, DEFAULT_HIGH))


def run_weather_all_stations_daily(spark: SparkSession, root: str) -> DataFrame:
    return weather_all_stations_daily(read_shards(spark, root, DEFAULT_LOW, DEFAULT_HIGH))


def run_weather_for_found_stations(spark: SparkSession, root: str) -> DataFrame:
    return weather_for_found_stations(
        read_stations(spark, root), read_shards(spark, root, DEFAULT_LOW, DEFAULT_HIGH)
    )


def run_weather_shards_in_range(spark: SparkSession, root: str) -> DataFrame:
    return weather_shards_in_range(read_shards(spark, root, DEFAULT_LOW, DEFAULT_HIGH))


def run_weather_missing_codes_nulled(spark: SparkSession, root: str) -> DataFrame:
    return weather_missing_codes_nulled(read_shards(spark, root, DEFAULT_LOW, DEFAULT_HIGH))


def run_weather_station_history(spark: SparkSession, root: str) -> DataFrame:
    return weather_station_history(read_stations(spark, root))


def run_weather_bad_dates_quarantine(spark: SparkSession, root: str) -> DataFrame:
    clean_path = fresh_dir(spark, "weather_clean")
    return weather_bad_dates_quarantine(read_shards(spark, root, with_table_name=True), clean_path)


def run_weather_duplicate_station_days(spark: SparkSession, root: str) -> DataFrame:
    return weather_duplicate_station_days(read_shards(spark, root))


def run_weather_station_coverage(spark: SparkSession, root: str) -> DataFrame:
    return weather_station_coverage(read_stations(spark, root), read_shards(spark, root))


def run_weather_orphan_stations(spark: SparkSession, root: str) -> DataFrame:
    return weather_orphan_stations(read_stations(spark, root), read_shards(spark, root))


def run_monthly_weather_normals(spark: SparkSession, root: str) -> DataFrame:
    return monthly_weather_normals(read_shards(spark, root, DEFAULT_LOW, DEFAULT_HIGH))


def run_weather_gap_interpolation(spark: SparkSession, root: str) -> DataFrame:
    shards = read_shards(spark, root, DEFAULT_LOW, DEFAULT_HIGH)
    return weather_gap_interpolation(station_weather(shards, sort=False))


def run_weather_shards_to_partitioned(spark: SparkSession, root: str) -> DataFrame:
    path = fresh_dir(spark, "weather_by_suffix")
    shards_to_partitioned(read_shards(spark, root), path)
    return read_partitioned_weather(spark, path, DEFAULT_LOW, DEFAULT_HIGH)
