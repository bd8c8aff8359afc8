"""Outputs replaced only when a run succeeds.

A versioned output folder holds one sub-folder per published version and a commit log::

    {path}/_versions/{version}/...   data of one version
    {path}/_commits/                 one small JSON file per published version

A version becomes visible only after its data is completely written, when a commit
record naming it is appended.  Readers take the newest commit, so a failed or stopped
run leaves the previous output in place, and rerunning a job publishes an equal version.
Old versions stay on storage until an operator removes them.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("committed_at_ms", T.LongType()),
        T.StructField("note", T.StringType()),
    ]
)


def version_path(path: str, version: str) -> str:
    return f"{path.rstrip('/')}/_versions/{version}"


def commits_path(path: str) -> str:
    return f"{path.rstrip('/')}/_commits"


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """All commit records of a versioned output (empty when nothing was published)."""
    try:
        return spark.read.schema(_COMMIT_SCHEMA).json(commits_path(path))
    except AnalysisException:
        return spark.createDataFrame([], _COMMIT_SCHEMA)


def current_version(spark: SparkSession, path: str) -> str | None:
    """The newest published version, or None."""
    row = (
        read_commits(spark, path)
        .orderBy(F.col("committed_at_ms").desc(), F.col("version").desc())
        .select("version")
        .first()
    )
    return None if row is None else row["version"]


def write_version(
    df: DataFrame, path: str, version: str, partition_by: Sequence[str] = (), fmt: str = "parquet"
) -> None:
    """Write the data of ``version`` into a new folder; invisible to readers until it is
    committed.  ``fmt`` is ``"parquet"`` or ``"csv"`` (with a header line)."""
    target = version_path(path, version)
    if fmt == "csv":
        from ridelens.sinks.files import write_csv

        write_csv(df, target, mode="errorifexists")
        return
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def commit(spark: SparkSession, path: str, version: str, note: str = "") -> None:
    """Make ``version`` the current one by appending its commit record."""
    record = spark.createDataFrame([(version, int(time.time() * 1000), note)], _COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").json(commits_path(path))


def publish(
    df: DataFrame,
    path: str,
    version: str | None = None,
    partition_by: Sequence[str] = (),
    note: str = "",
    fmt: str = "parquet",
) -> str:
    """Write ``df`` as a new version of the output at ``path`` and then commit it.

    Each call writes a new folder (a fresh version id when none is given), so nothing
    earlier is overwritten or removed; the newest commit is what readers see.
    """
    from ridelens.sinks.workspace import run_id

    version = version or run_id()
    write_version(df, path, version, partition_by, fmt)
    commit(df.sparkSession, path, version, note)
    return version


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The newest published version read with ``schema``, or None when there is none."""
    version = current_version(spark, path)
    if version is None:
        return None
    return spark.read.schema(schema).parquet(version_path(path, version))


def current_path(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest published version at ``path``, or None."""
    version = current_version(spark, path)
    return None if version is None else version_path(path, version)
