"""Rides matched from separate feeds of starts and stops, and alerts for silent stations.

Events may arrive in any order and however late, so nothing may expire behind a watermark.  The
streams only store what arrived, each file once; rides and alerts are read from the stored events,
and a late event corrects them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ridelens.functions.dates import ride_date
from ridelens.operators.sequences import consecutive_pairs
from ridelens.sinks.workspace import fresh_dir
from ridelens.streaming.daily import FILES_PER_TRIGGER, drain, trip_stream

SILENCE_HOURS = 24
STARTS = "bikeid long, starttime timestamp_ntz, start_station_id long"
STOPS = "bikeid long, stoptime timestamp_ntz, end_station_id long"
SPANS = "start_station_id long, span timestamp_ntz, first timestamp_ntz, last timestamp_ntz"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def match_starts_and_stops(starts: DataFrame, stops: DataFrame) -> DataFrame:
    """Each distinct start with the same bike's next stop; open if the bike started again before it.

    Of stops at one instant the smallest station counts.  Only a bike's next instant with any event
    can end a ride, so events are paired with their successor and no start meets all stops.
    """
    begun = starts.select("bikeid", F.col("starttime").alias("at"), F.lit(None).cast("long").alias("end_station_id"), F.lit(False).alias("stopped"))
    ended = stops.select("bikeid", F.col("stoptime").alias("at"), "end_station_id", F.lit(True).alias("stopped"))
    instants = begun.unionByName(ended).groupBy("bikeid", "at").agg(F.min("end_station_id").alias("end_station_id"), F.max("stopped").alias("stopped"))
    pairs = consecutive_pairs(instants, "bikeid", ride_date("at"), ["at"], ["at"]).where("stopped")
    ends = pairs.select("bikeid", F.col("prev_at").alias("starttime"), F.col("at").alias("stoptime"), "end_station_id")
    return starts.distinct().join(ends, ["bikeid", "starttime"], "left").select("bikeid", "starttime", "start_station_id", "stoptime", "end_station_id")


def stream_match_starts_and_stops(starts: DataFrame, stops: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Drain the streams ``starts`` (``bikeid``, ``starttime``, ``start_station_id``) and ``stops``
    (``bikeid``, ``stoptime``, ``end_station_id``) into ``output`` and return all rides so far.

    Events without a bike or a time are left out.
    """
    spark = starts.sparkSession
    for name, stream in (("starts", starts.dropna(subset=["bikeid", "starttime"])), ("stops", stops.dropna(subset=["bikeid", "stoptime"]))):
        drain(stream.writeStream.format("parquet").option("path", f"{output}/{name}"), f"{checkpoint}/{name}")
    return match_starts_and_stops(_stored(spark, f"{output}/starts", STARTS), _stored(spark, f"{output}/stops", STOPS))


def silent_stations(spans: DataFrame, silence_hours: int = SILENCE_HOURS) -> DataFrame:
    """Departures that no other followed at their station for ``silence_hours``.

    ``spans`` holds the first and last departure per station and span of that many hours; a longer
    gap never fits into one span.  The latest departure anywhere tells how late it is.
    """
    merged = spans.groupBy("start_station_id", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    latest = spans.agg(F.max("last").alias("latest")).select("latest").scalar()
    alert_at = F.col("last") + F.make_dt_interval(hours=F.lit(silence_hours))
    resumed = F.lead("first").over(Window.partitionBy("start_station_id").orderBy("span"))
    rows = merged.where(F.col("start_station_id").isNotNull()).select("start_station_id", "last", alert_at.alias("alert_at"), resumed.alias("resumed_at"))
    return rows.where(F.coalesce("resumed_at", latest) >= F.col("alert_at")).select(
        F.col("start_station_id").alias("station_id"), F.col("last").alias("last_departure"), "alert_at", "resumed_at"
    )


def stream_empty_station_alerts(stream: DataFrame, output: str, checkpoint: str, silence_hours: int = SILENCE_HOURS) -> DataFrame:
    """Drain a trip stream into ``output`` and return the present alerts (see ``silent_stations``).

    A batch stores its first and last departure per station and span.  Storing a batch twice
    changes neither, so a retry does no harm.  ``output`` belongs to one value of ``silence_hours``.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        spans = batch.where(F.col("starttime").isNotNull()).groupBy("start_station_id", F.window("starttime", f"{silence_hours} hours").alias("w"))
        found = spans.agg(F.min("starttime").alias("first"), F.max("starttime").alias("last"))
        found.select("start_station_id", F.col("w.start").alias("span"), "first", "last").write.mode("append").parquet(output)

    drain(stream.writeStream.foreachBatch(store), checkpoint)
    return silent_stations(_stored(stream.sparkSession, output, SPANS), silence_hours)


def _trips(spark: SparkSession, root: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    return trip_stream(spark, f"{root.rstrip('/')}/trips*.parquet", max_files_per_trigger)


def run_stream_match_starts_and_stops(spark: SparkSession, root: str) -> DataFrame:
    """The trip files stand for both feeds: their starts are one stream and their stops another."""
    work = fresh_dir(spark, "stream_match_starts_and_stops")
    starts = _trips(spark, root).select("bikeid", "starttime", "start_station_id")
    stops = _trips(spark, root).select("bikeid", "stoptime", "end_station_id")
    return stream_match_starts_and_stops(starts, stops, f"{work}/events", f"{work}/checkpoint")


def run_stream_empty_station_alerts(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_dir(spark, "stream_empty_station_alerts")
    return stream_empty_station_alerts(_trips(spark, root), f"{work}/spans", f"{work}/checkpoint")
