"""File readers: Parquet file sets named by a glob, and CSV with or without a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Text forms used for CSV files both when writing and when reading them back.
CSV_DATE_FORMAT = "yyyy-MM-dd"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Unquoted empty fields are NULL, a quoted "" is the empty string.  Spark maps both to
# NULL unless the reader's null marker differs from the empty value, hence this marker.
_CSV_READ_NULL_MARKER = "\u0000"


def read_parquet_glob(
    spark: SparkSession, folder: str, pattern: str, schema: T.StructType
) -> DataFrame:
    """Every row of every Parquet file in ``folder`` whose name matches ``pattern``."""
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{pattern}")


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, header: bool = True
) -> DataFrame:
    """Read CSV written with a header line.

    With ``schema`` the columns get exactly those types; without one Spark infers them
    (integers become ``int``, so pass a schema for a faithful round trip).
    """
    reader = (
        spark.read.option("header", header)
        .option("dateFormat", CSV_DATE_FORMAT)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
    )
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.option("nullValue", _CSV_READ_NULL_MARKER).schema(schema).csv(path)
