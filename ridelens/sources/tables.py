"""Declared schemas and readers for the raw tables.

Every table is read with an explicit schema so that a job never depends on schema
inference and a changed file is caught at read time rather than deep inside a plan.
A table lives at ``{root}/{name}.parquet``: a single file or a folder of part files.
A root of the form ``catalog:DATABASE`` names the tables of a catalog database instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_ROOT = "catalog:"

TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("tripduration", T.LongType()),
        T.StructField("starttime", T.TimestampNTZType()),
        T.StructField("stoptime", T.TimestampNTZType()),
        T.StructField("start_station_id", T.LongType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("start_station_latitude", T.DoubleType()),
        T.StructField("start_station_longitude", T.DoubleType()),
        T.StructField("end_station_id", T.LongType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("end_station_latitude", T.DoubleType()),
        T.StructField("end_station_longitude", T.DoubleType()),
        T.StructField("bikeid", T.LongType()),
        T.StructField("usertype", T.StringType()),
        T.StructField("birth_year", T.LongType()),
        T.StructField("gender", T.StringType()),
    ]
)

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("usaf", T.StringType()),
        T.StructField("wban", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("call", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("elev", T.StringType()),
        T.StructField("begin", T.StringType()),
        T.StructField("end", T.StringType()),
    ]
)

WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("stn", T.StringType()),
        T.StructField("wban", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("mo", T.StringType()),
        T.StructField("da", T.StringType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("count_temp", T.LongType()),
        T.StructField("dewp", T.DoubleType()),
        T.StructField("slp", T.DoubleType()),
        T.StructField("visib", T.DoubleType()),
        T.StructField("wdsp", T.StringType()),
        T.StructField("mxpspd", T.StringType()),
        T.StructField("gust", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
        T.StructField("flag_max", T.StringType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("flag_min", T.StringType()),
        T.StructField("prcp", T.DoubleType()),
        T.StructField("flag_prcp", T.StringType()),
        T.StructField("sndp", T.DoubleType()),
        T.StructField("fog", T.StringType()),
        T.StructField("rain_drizzle", T.StringType()),
        T.StructField("snow_ice_pellets", T.StringType()),
        T.StructField("thunder", T.StringType()),
    ]
)

# The daily rides-with-weather data set, in its published column order.
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("ride_date", T.DateType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("month", T.LongType()),
        T.StructField("avg_duration_min", T.DoubleType()),
        T.StructField("num_rides", T.LongType()),
        T.StructField("temp_f", T.DoubleType()),
        T.StructField("max_temp_f", T.DoubleType()),
        T.StructField("min_temp_f", T.DoubleType()),
        T.StructField("wind_speed_knots", T.StringType()),
        T.StructField("precip_in", T.DoubleType()),
    ]
)

TRIP_COLUMNS = [f.name for f in TRIPS_SCHEMA.fields]
STATIONS_COLUMNS = [f.name for f in STATIONS_SCHEMA.fields]
WEATHER_COLUMNS = [f.name for f in WEATHER_SCHEMA.fields]
DAILY_COLUMNS = [f.name for f in DAILY_SCHEMA.fields]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (works for local and object-store roots)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def catalog_database(root: str) -> str | None:
    """The database a ``catalog:DATABASE`` root names, or None for a folder."""
    return root.removeprefix(CATALOG_ROOT) if root.startswith(CATALOG_ROOT) else None


def with_schema(table: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` from ``table``, cast to their declared types."""
    return table.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Read one table with its declared schema."""
    database = catalog_database(root)
    if database:
        return with_schema(spark.table(f"{database}.{name}"), schema)
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trips", TRIPS_SCHEMA)


def read_stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stations", STATIONS_SCHEMA)
