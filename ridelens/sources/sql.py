"""Run Spark SQL text over DataFrames registered by name."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def register_tables(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession,
    text: str,
    tables: Mapping[str, DataFrame] | None = None,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Parse and plan ``text`` against ``tables``; named parameters are bound from ``args``.

    Parsing is eager: malformed text raises ``ParseException`` naming the fault before any
    data is read.
    """
    register_tables(tables or {})
    return spark.sql(text, args=dict(args or {}))
