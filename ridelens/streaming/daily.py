"""Streaming daily and hourly ride statistics.

Trip files are read as a file stream with the declared trip schema.  The running state
is a streaming aggregation keyed by day (or by hour and station): its size is bounded by
the calendar and the station catalogue, not by the number of trips, and every late row
still updates its key because no watermark drops anything.  Each micro-batch emits the
complete result (one row per day), which ``foreachBatch`` publishes as a new version of
the output (``sinks.versioned``); the hourly counts, whose keys are many more, append
only the keys each batch changed to a change log.  A retried batch writes a new folder for its
version or re-appends equal rows, and a stop and restart from the checkpoint resumes
after the last committed batch, so no file is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ridelens.operators.ordering import sort_bounded
from ridelens.functions.dates import hour_start, ride_date
from ridelens.functions.means import mean_minutes
from ridelens.plans.dataset import _calendar_select
from ridelens.plans.weather import DEFAULT_HIGH, DEFAULT_LOW, DEFAULT_STATION, station_weather
from ridelens.sinks.versioned import publish, read_current
from ridelens.sinks.workspace import fresh_dir, run_id
from ridelens.sources.shards import read_shards
from ridelens.sources.tables import DAILY_SCHEMA, TRIPS_SCHEMA

# A backlog is worked off in batches of this many files.
FILES_PER_TRIGGER = 1000

DAILY_STATE_SCHEMA = T.StructType(
    [
        T.StructField("ride_date", T.DateType()),
        T.StructField("num_rides", T.LongType()),
        T.StructField("duration_sum", T.LongType()),
        T.StructField("duration_n", T.LongType()),
    ]
)

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("num_rides", T.LongType()),
        T.StructField("active_stations", T.LongType()),
    ]
)


def trip_stream(spark: SparkSession, source: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Trip rows of the Parquet files at ``source`` (a folder or a glob) as a stream."""
    return spark.readStream.schema(TRIPS_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)


def _version(batch_id: int) -> str:
    # One folder per attempt: a retried batch writes a new folder and commits it later.
    return f"batch-{batch_id:012d}-{run_id()}"


def drain(query_writer, checkpoint: str) -> None:
    """Process everything the source holds now, in batches, then stop."""
    query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def stream_daily_sums(stream: DataFrame) -> DataFrame:
    """Streaming per-day rides, duration sums and counts over rows with a start."""
    return (
        stream.where(F.col("starttime").isNotNull())
        .groupBy(ride_date().alias("ride_date"))
        .agg(
            F.count(F.lit(1)).alias("num_rides"),
            F.sum("tripduration").alias("duration_sum"),
            F.count("tripduration").alias("duration_n"),
        )
    )


def daily_stats_from_state(state: DataFrame) -> DataFrame:
    return state.select(
        "ride_date", "num_rides", mean_minutes("duration_sum", "duration_n").alias("avg_duration_min")
    ).transform(lambda df: sort_bounded(df, "ride_date"))


def stream_daily_ride_stats(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Drain the trip files now at ``source`` into the daily statistics table at
    ``output`` and return that table (ride_date, num_rides, avg_duration_min)."""
    sums = stream_daily_sums(trip_stream(spark, source, max_files_per_trigger))

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        publish(batch, output, _version(batch_id))

    drain(sums.writeStream.outputMode("complete").foreachBatch(publish_batch), checkpoint)
    return read_daily_stats(spark, output)


def read_daily_stats(spark: SparkSession, output: str) -> DataFrame:
    state = read_current(spark, output, DAILY_STATE_SCHEMA)
    if state is None:
        state = spark.createDataFrame([], DAILY_STATE_SCHEMA)
    return daily_stats_from_state(state)


_HOURLY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("start_station_id", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("month", T.DateType()),
    ]
)


def stream_hourly_counts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Rides and distinct active start stations per clock hour of a trip stream.

    The streaming state is one count per (hour, start station).  In update mode each
    micro-batch emits only the keys it changed, with their full current counts, and
    appends them to a change log at ``output`` tagged with the batch id and partitioned
    by month.  A key's current count is its row from the latest batch, so a retried batch
    (which appends the same rows again) changes nothing, and a live stream writes only
    the hours it touches.
    """
    stream = trip_stream(spark, source, max_files_per_trigger)
    per_station = (
        stream.where(F.col("starttime").isNotNull())
        .groupBy(hour_start("starttime").alias("hour_start"), "start_station_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "hour_start", "start_station_id", "n", F.lit(batch_id).cast("long").alias("batch_id"),
            F.trunc(F.to_date("hour_start"), "month").alias("month"),
        ).write.mode("append").partitionBy("month").parquet(output)

    drain(per_station.writeStream.outputMode("update").foreachBatch(append_changes), checkpoint)
    return read_hourly_counts(spark, output)


def read_hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    """The per-hour table from the hourly change log at ``output``."""
    try:
        log = spark.read.schema(_HOURLY_LOG_SCHEMA).parquet(output)
    except AnalysisException:
        return spark.createDataFrame([], HOURLY_SCHEMA)
    current = log.groupBy("month", "hour_start", "start_station_id").agg(F.max_by("n", "batch_id").alias("n"))
    return current.groupBy("hour_start").agg(
        F.sum("n").alias("num_rides"), F.count("start_station_id").alias("active_stations")
    )


def stream_rides_with_weather(
    spark: SparkSession,
    source: str,
    weather: DataFrame,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """The daily rides-with-weather rows kept current from a trip stream; ``weather`` is
    the static ``station_weather`` table joined in each batch."""
    sums = stream_daily_sums(trip_stream(spark, source, max_files_per_trigger))

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        daily = batch.select(
            "ride_date", "num_rides", mean_minutes("duration_sum", "duration_n").alias("avg_duration_min")
        )
        publish(_calendar_select(daily, weather), output, _version(batch_id))

    drain(sums.writeStream.outputMode("complete").foreachBatch(publish_batch), checkpoint)
    out = read_current(spark, output, DAILY_SCHEMA)
    return out if out is not None else spark.createDataFrame([], DAILY_SCHEMA)


# Jobs over the raw tables under ``root``: the trip files are read as a stream.


def _trip_files(root: str) -> str:
    return f"{root.rstrip('/')}/trips*.parquet"


def run_stream_daily_ride_stats(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_dir(spark, "stream_daily_ride_stats")
    return stream_daily_ride_stats(spark, _trip_files(root), f"{work}/table", f"{work}/checkpoint")


def run_stream_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_dir(spark, "stream_hourly_counts")
    return stream_hourly_counts(spark, _trip_files(root), f"{work}/table", f"{work}/checkpoint")


def run_stream_rides_with_weather(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_dir(spark, "stream_rides_with_weather")
    weather = station_weather(read_shards(spark, root, DEFAULT_LOW, DEFAULT_HIGH), DEFAULT_STATION, sort=False)
    return stream_rides_with_weather(spark, _trip_files(root), weather, f"{work}/table", f"{work}/checkpoint")
