"""Streaming removal of repeated trip rows before they reach the stored trip table.

The stored table itself is the memory of rows already seen: each micro-batch drops its
own repeats, then anti-joins the rest against only those partitions (start months) of the
stored table that the batch touches (the months are named, so the others are never
read), and appends what is new.  State therefore never
grows beyond the table that is kept anyway, copies are caught however far apart they
arrive, and a retried batch appends nothing twice because its rows are already stored.
Rows without a start time go unchanged to a quarantine folder, one sub-folder per batch
attempt; readers keep only the latest attempt of each batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ridelens.functions.dates import ride_date
from ridelens.sinks.workspace import fresh_dir, run_id
from ridelens.streaming.daily import FILES_PER_TRIGGER, drain, trip_stream
from ridelens.sources.tables import TRIP_COLUMNS, TRIPS_SCHEMA

STORED_SCHEMA = T.StructType([*TRIPS_SCHEMA.fields, T.StructField("start_month", T.DateType())])


def read_stored_trips(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.schema(STORED_SCHEMA).parquet(table)
    except AnalysisException:
        return None


def append_new_rows(batch: DataFrame, table: str, quarantine: str, batch_id: int) -> None:
    """Fold one batch of trip rows into the stored table and the quarantine."""
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        junk = batch.where(F.col("starttime").isNull())
        junk.write.parquet(f"{quarantine}/batch_id={batch_id}/attempt={run_id()}")
        fresh = (
            batch.where(F.col("starttime").isNotNull())
            .dropDuplicates(TRIP_COLUMNS)
            .withColumn("start_month", F.trunc(ride_date(), "month"))
        )
        stored = read_stored_trips(spark, table)
        if stored is not None:
            # The months a batch touches are a handful of values; naming them prunes the
            # stored table's partitions before it is read.
            months = [r.start_month for r in fresh.select("start_month").distinct().collect()]
            touched = stored.where(F.col("start_month").isin(months))
            same = reduce(lambda a, b: a & b, [fresh[c].eqNullSafe(touched[c]) for c in TRIP_COLUMNS])
            fresh = fresh.join(touched, same & (fresh["start_month"] == touched["start_month"]), "left_anti")
        fresh.write.mode("append").partitionBy("start_month").parquet(table)
    finally:
        batch.unpersist()


def stream_dedup_trips(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Drain the trip files at ``source`` into the deduplicated trip table at ``table``
    and return its rows (the fifteen trip columns)."""
    stream = trip_stream(spark, source, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new_rows(batch, table, quarantine, batch_id)

    drain(stream.writeStream.foreachBatch(handle), checkpoint)
    stored = read_stored_trips(spark, table)
    if stored is None:
        return spark.createDataFrame([], TRIPS_SCHEMA)
    return stored.select(*TRIP_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Quarantined rows without a start time (with the ``batch_id`` that brought them),
    from the latest attempt of each batch."""
    schema = T.StructType(
        [*TRIPS_SCHEMA.fields, T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())]
    )
    rows = spark.read.schema(schema).parquet(quarantine)
    latest = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return rows.join(latest, ["batch_id", "attempt"], "left_semi").drop("attempt")


def run_stream_dedup_trips(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_dir(spark, "stream_dedup_trips")
    return stream_dedup_trips(
        spark, f"{root.rstrip('/')}/trips*.parquet", f"{work}/table", f"{work}/quarantine", f"{work}/checkpoint"
    )
