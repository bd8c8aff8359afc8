"""Shared working folders for jobs that write intermediate or exported files.

Jobs write under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), read
from the session.  Only when the session names none does the library choose one, under
the catalog warehouse folder, and set it.  Every run gets a fresh, uniquely named folder,
so concurrent or repeated runs never touch each other's files and nothing is removed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, choosing and setting one if it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not sc.master.startswith("local") and warehouse.startswith(("file:", "/")):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    chosen = f"{warehouse}/_ridelens_checkpoints"
    sc.setCheckpointDir(chosen)
    return sc.getCheckpointDir().rstrip("/")


def run_id() -> str:
    """A unique id for one run that sorts by creation time (nanoseconds, then random)."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new folder path, unique to this call, under the shared root."""
    return f"{shared_root(spark)}/ridelens/{job}/{run_id()}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet to a fresh folder under the shared root and return it
    read back.

    This cuts the lineage of an intermediate result that later steps read several times:
    it is computed exactly once, and a lost executor recomputes nothing upstream of it.
    """
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
