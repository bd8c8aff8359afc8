"""Yearly weather shards read as one table.

The shards are tables ``gsod2012`` ... ``gsod2019``; a shard's suffix is the text after
``gsod20`` in its name, not its ``year`` column.  One listing of the root names the shards,
and only those whose suffix lies in range are handed to the Parquet reader, so out-of-range
years are never opened and no per-row test of the range is needed.  The suffix column itself is derived from each
row's file path (``_metadata.file_path``) and is computed only when a plan uses it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.sources.tables import WEATHER_SCHEMA, catalog_database, with_schema

SHARD_PREFIX = "gsod20"


def _shard_name_pattern(prefix: str) -> str:
    # The table name is the last path element that starts with the prefix, with an
    # optional ".parquet" ending; a table may be one file or a folder of part files.
    return f"^.*/({prefix}[^/]+?)(?:\\.parquet)?(?:/[^/]*)*$"


def _table_name_sql(prefix: str) -> str:
    pattern = _shard_name_pattern(prefix).replace("\\", "\\\\")
    return f"regexp_extract(_metadata.file_path, '{pattern}', 1)"


def shard_table_name(prefix: str = SHARD_PREFIX) -> Column:
    """Name of the shard table a row was read from, e.g. ``gsod2013``."""
    return F.expr(_table_name_sql(prefix))


def shard_suffix(prefix: str = SHARD_PREFIX) -> Column:
    """Shard suffix of a row, compared as text (``'13'`` for ``gsod2013``)."""
    return F.expr(f"substring({_table_name_sql(prefix)}, {len(prefix) + 1})")


def shard_roots(
    spark: SparkSession, root: str, low: str | None, high: str | None, prefix: str = SHARD_PREFIX
) -> list[str]:
    """Files or folders directly under ``root`` that hold a shard with its suffix in ``[low, high]``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root.rstrip("/"))
    entries = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    keep = []
    for entry in entries:
        name = entry.getPath().getName()
        suffix = name.removesuffix(".parquet")[len(prefix) :]
        if not name.startswith(prefix) or not suffix:
            continue
        if (low is None or suffix >= low) and (high is None or suffix <= high):
            keep.append(entry.getPath().toString())
    return sorted(keep)


def read_shards(
    spark: SparkSession,
    root: str,
    low: str | None = None,
    high: str | None = None,
    prefix: str = SHARD_PREFIX,
    schema: T.StructType = WEATHER_SCHEMA,
    with_table_name: bool = False,
) -> DataFrame:
    """All rows of the shards whose suffix lies in ``[low, high]`` (inclusive, as text).

    Returns ``suffix`` (and ``shard``, the table name, when ``with_table_name``) and the
    source columns.  Either bound may be None to leave that side open.  ``root`` is a folder
    or ``catalog:DATABASE``.
    """
    database = catalog_database(root)
    if database:
        return read_shard_tables(spark, low, high, prefix, database, schema, with_table_name)
    files = shard_roots(spark, root, low, high, prefix)
    cols = [shard_suffix(prefix).alias("suffix")]
    if with_table_name:
        cols.append(shard_table_name(prefix).alias("shard"))
    if not files:
        empty = spark.createDataFrame([], schema)
        return empty.select(
            F.lit(None).cast("string").alias("suffix"),
            *([F.lit(None).cast("string").alias("shard")] if with_table_name else []),
            "*",
        )
    df = spark.read.schema(schema).parquet(*files)
    return df.select(*cols, *[F.col(f.name) for f in schema.fields])


def shard_tables(
    spark: SparkSession, low: str | None, high: str | None, prefix: str = SHARD_PREFIX, database: str | None = None
) -> list[str]:
    """Names of the catalog tables ``{prefix}{suffix}`` with their suffix in ``[low, high]``."""
    names = sorted(t.name for t in spark.catalog.listTables(database) if t.name.startswith(prefix))
    return [n for n in names if (low is None or n[len(prefix):] >= low) and (high is None or n[len(prefix):] <= high)]


def read_shard_tables(
    spark: SparkSession,
    low: str | None = None,
    high: str | None = None,
    prefix: str = SHARD_PREFIX,
    database: str | None = None,
    schema: T.StructType = WEATHER_SCHEMA,
    with_table_name: bool = False,
) -> DataFrame:
    """The shards held as catalog tables ``{prefix}{suffix}``: every table whose suffix
    lies in ``[low, high]`` (as text), combined by column name with its ``suffix`` (and
    ``shard``, the table name, when ``with_table_name``).

    Only the matching tables are read; each keeps its own scan and pushdown.
    """
    def labelled(table: DataFrame, suffix: str | None, name: str | None) -> DataFrame:
        shard = [F.lit(name).cast("string").alias("shard")] if with_table_name else []
        return table.select(F.lit(suffix).cast("string").alias("suffix"), *shard, "*")

    parts = []
    for name in shard_tables(spark, low, high, prefix, database):
        qualified = f"{database}.{name}" if database else name
        parts.append(labelled(with_schema(spark.table(qualified), schema), name[len(prefix):], name))
    if not parts:
        return labelled(spark.createDataFrame([], schema), None, None)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
