"""Exact duplicate documents: group by a 128-bit content hash, compare the bytes inside each
group, and keep the smallest id.

Texts count as equal when they are identical after every run of white space has become one
space.  The scan combines equal texts before the shuffle, so thousands of copies of one text
reach it as one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.text import WHITE_RUN, read_corpus


def md5_bytes(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """One row per document with the document that stands for its text.

    Columns: ``doc_id``, ``keep_id`` (smallest id with an equal text), ``group_size``,
    ``kept`` and ``text_sha256`` (of the normalised text).  A null text equals an empty one.
    Of rows that repeat both id and text, one at most is kept.  Rows with a null id are kept
    only where the whole group has no id.  Two texts that share ``content_hash`` but differ in
    their bytes stay apart.  Other columns of ``docs`` are not read.
    """
    texts = docs.select(
        F.col(id_column).alias("doc_id"),
        F.regexp_replace(F.coalesce(F.col(text_column), F.lit("")), WHITE_RUN, " ").alias("body"),
    ).withColumn("content_hash", content_hash(F.col("body")))
    groups = (
        texts.groupBy("content_hash", "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("content_hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = (
        texts.select("doc_id", "content_hash", F.sha2("body", 256).alias("text_sha256"))
        .groupBy("doc_id", "content_hash", "text_sha256")
        .agg(F.count(F.lit(1)).alias("repeats"))
    )
    return (
        members.join(groups, ["content_hash", "text_sha256"])
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
            "text_sha256",
        )
    )


def run_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document under ``root`` with the copy that stays."""
    return exact_copies(read_corpus(spark, root, "documents"))
