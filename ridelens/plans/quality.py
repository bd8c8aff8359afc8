"""Data-quality views of the raw trips: repeats, faulty rows and free-text search.

Repeated-row detection groups by all fifteen columns, so a task holds its share of the trips
in memory.  The rows are dealt to as many tasks as they need, which keeps that share small
however long the table is.  The junk rows without a start are often identical to each other and
can make one group very large; they are counted in several tasks first.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.functions.dates import ride_date
from ridelens.functions.text import as_text
from ridelens.plans.trips import started
from ridelens.sinks.files import replace_parquet
from ridelens.sinks.workspace import fresh_dir, materialize
from ridelens.sources.tables import TRIP_COLUMNS, TRIPS_SCHEMA, read_trips


# Full trip rows that one task groups, and tasks that share the rows without a start.
ROWS_PER_TASK = 250_000
JUNK_SHARES = 64


def _row_tasks(trips: DataFrame) -> int:
    """Number of tasks among which to deal full trip rows."""
    return max(1, math.ceil(trips.count() / ROWS_PER_TASK))


def trips_duplicate_rows(trips: DataFrame) -> DataFrame:
    """Distinct full trip rows occurring more than once, with their number of copies."""
    share = F.when(started(), F.lit(0)).otherwise(F.pmod(F.monotonically_increasing_id(), F.lit(JUNK_SHARES)).cast("int"))
    dealt = trips.select(*TRIP_COLUMNS, share.alias("share")).repartition(_row_tasks(trips), *TRIP_COLUMNS, "share")
    counted = dealt.groupBy(*TRIP_COLUMNS, "share").agg(F.count(F.lit(1)).alias("copies"))
    # Rows with a start have been counted in one task; only repeated ones go on.
    return (
        counted.where(~started() | (F.col("copies") > 1))
        .groupBy(*TRIP_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
        .where(F.col("copies") > 1)
    )


def deduplicated_trips(trips: DataFrame) -> DataFrame:
    """Each distinct full trip row that has a start time, once."""
    return trips.where(started()).repartition(_row_tasks(trips), *TRIP_COLUMNS).dropDuplicates(TRIP_COLUMNS)


def trips_deduplicated(trips: DataFrame, path: str) -> DataFrame:
    """Store the deduplicated trips as Parquet partitioned by start year and month (a new
    committed version at ``path``) and return the stored rows."""
    out = deduplicated_trips(trips).select(
        *TRIP_COLUMNS,
        F.year("starttime").alias("start_year"),
        F.month("starttime").alias("start_month"),
    )
    schema = T.StructType(
        [*TRIPS_SCHEMA.fields, T.StructField("start_year", T.IntegerType()), T.StructField("start_month", T.IntegerType())]
    )
    stored = replace_parquet(out.hint("rebalance", "start_year", "start_month"), path, schema, partition_by=["start_year", "start_month"])
    return stored.select(*TRIP_COLUMNS)


def trips_duration_mismatch(trips: DataFrame, slack_seconds: float = 1.0) -> DataFrame:
    """Trips whose duration differs from stop minus start by more than the slack."""
    gap = F.expr("cast(cast(cast(stoptime - starttime as interval second) as decimal(20, 6)) as double)")
    complete = started() & F.col("stoptime").isNotNull() & F.col("tripduration").isNotNull()
    return (
        trips.where(complete)
        .select("starttime", "stoptime", "tripduration", "start_station_id", "bikeid", gap.alias("gap_seconds"))
        .withColumn("difference", F.col("gap_seconds") - F.col("tripduration"))
        .where(F.abs("difference") > F.lit(slack_seconds))
    )


def trips_quality_report(trips: DataFrame) -> DataFrame:
    """One row per check with the number of faulty rows and their share of all rows.

    All checks are counted in one aggregation over one scan, then turned into rows.
    """
    d = F.col("tripduration")
    checks = {
        "rows": F.lit(True),
        "null_starttime": F.col("starttime").isNull(),
        "null_tripduration": d.isNull(),
        "null_start_station": F.col("start_station_id").isNull(),
        "null_end_station": F.col("end_station_id").isNull(),
        "duration_under_60s": d.isNotNull() & (d < 60),
        "duration_over_24h": d > 86400,
        "stop_before_start": F.col("stoptime") < F.col("starttime"),
        "birth_year_before_1920": F.col("birth_year") < 1920,
        "empty_usertype": F.col("usertype").isNull() | F.col("usertype").rlike(r"^\s*$"),
    }
    counts = trips.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks.items()])
    long = counts.withColumn("_total", F.col("rows")).unpivot(["_total"], list(checks), "check", "bad_rows")
    return long.select(
        "check", "bad_rows", F.when(F.col("_total") > 0, F.col("bad_rows") / F.col("_total")).alias("share")
    )


def search_trip_rows(trips: DataFrame, term: str) -> DataFrame:
    """Trip rows where any column, rendered as text, contains ``term`` ignoring case."""
    if not term:
        raise ValueError("search term must be a non-empty string")
    # These two letters have a lower case that depends on language or place; both sides use the plain one.
    plain = str.maketrans("İΣ", "iσ")
    needle = F.lit(term.translate(plain).lower())
    hit = F.lit(False)
    for field in trips.schema.fields:
        text = as_text(F.col(field.name), field.dataType)
        hit = hit | F.coalesce(F.lower(F.translate(text, "İΣ", "iσ")).contains(needle), F.lit(False))
    return trips.where(hit)


def trip_duration_outliers_daily(trips: DataFrame, k: float = 3.0, accuracy: int = 10000) -> DataFrame:
    """Trips far longer than is usual for their day, to review before analysis.

    A trip is flagged when its duration exceeds its start date's far-out fence
    ``p75 + k * (p75 - p25)``, with the quartiles of that day's non-null durations taken
    by ``percentile_approx`` (mergeable sketches, so a busy day is never gathered in one
    task).  The per-day fences, one row per day, are stored before they join back to the
    trips: Spark then knows their size and need not shuffle the trips by day.
    """
    timed = trips.where(started() & F.col("tripduration").isNotNull()).withColumn("ride_date", ride_date())
    fences = (
        timed.groupBy("ride_date")
        .agg(F.percentile_approx("tripduration", [0.25, 0.5, 0.75], accuracy).alias("q"))
        .select(
            "ride_date",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("median"),
            F.col("q")[2].alias("p75"),
        )
        .withColumn("fence", F.col("p75") + F.lit(k) * (F.col("p75") - F.col("p25")))
    )
    return timed.join(materialize(fences, "duration_fences"), "ride_date").where(F.col("tripduration") > F.col("fence")).select(
        "ride_date", "starttime", "stoptime", "tripduration", "start_station_id", "bikeid",
        "median", "p25", "p75", "fence",
    )


DEFAULT_SEARCH_TERM = "Clinton"


# Jobs over the raw tables under ``root``.


def run_trips_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return trips_duplicate_rows(read_trips(spark, root))


def run_trips_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    return trips_deduplicated(read_trips(spark, root), fresh_dir(spark, "trips_deduplicated"))


def run_trips_duration_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return trips_duration_mismatch(read_trips(spark, root))


def run_trip_duration_outliers_daily(spark: SparkSession, root: str) -> DataFrame:
    return trip_duration_outliers_daily(read_trips(spark, root))


def run_trips_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return trips_quality_report(read_trips(spark, root))


def run_search_trip_rows(spark: SparkSession, root: str) -> DataFrame:
    return search_trip_rows(read_trips(spark, root), DEFAULT_SEARCH_TERM)
