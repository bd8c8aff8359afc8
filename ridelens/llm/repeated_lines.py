"""Repeated lines: boilerplate that many documents share stays in one of them.

Line hashes are range-partitioned with the document and sorted by document and position, so a
line that a third of all documents share spreads over many tasks.  Each document then gets a
compressed bitmap of the lines to keep, 64 lines a word; only words with a dropped line are
stored, and no text takes part before the bitmaps are applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.text import WHITE_SPACE, free_prefix, lower_ascii, read_corpus
from ridelens.sinks.workspace import materialize

MIN_CHARS = 40
MIN_DOCUMENTS = 5


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _text_mark(text: Column) -> Column:
    """Tells apart rows that share an id but not a text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``text_mark`` and ``keep`` (word number to 64 keep bits) of each document
    that loses a line."""
    key = lower_ascii(F.btrim(F.col("line"), F.lit(WHITE_SPACE)))
    lines = (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", _text_mark(F.col("text")).alias("text_mark"), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
        .select("doc_id", "text_mark", "pos", key.alias("key"))
        .where(F.length("key") >= min_chars)
        .select("doc_id", "text_mark", "pos", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("hash2"))
    )
    line = ["hash", "hash2"]
    holders = materialize(
        lines.repartitionByRange(*line, "doc_id", "text_mark")
        .sortWithinPartitions(*line, "doc_id", "text_mark", "pos")
        .groupBy(*line, "doc_id", "text_mark")
        .agg(F.collect_list("pos").alias("positions")),
        "line-holders",
    )
    shared = (
        holders.groupBy(*line)
        .agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last_id"))
        .where(F.col("documents") >= min_documents)
    )
    dropped = holders.join(shared, line).where(F.col("doc_id") < F.col("last_id")).select("doc_id", "text_mark", F.explode("positions").alias("pos"))
    return (
        dropped.groupBy("doc_id", "text_mark", F.expr("pos div 64").cast("int").alias("word"))
        .agg(F.bitwise_not(F.bit_or(F.expr("shiftleft(1L, pos % 64)"))).alias("bits"))
        .groupBy("doc_id", "text_mark")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with ``text`` rid of lines that other documents repeat, plus ``n_lines`` (before)
    and ``n_dropped``.

    Lines are compared without outer white space and with A-Z lower-cased.  A line of at least
    ``min_chars`` characters held by at least ``min_documents`` documents stays only in the
    document with the largest id, there at each of its places.  A null text is one empty line
    and comes back empty.  Rows with a null id neither count nor lose lines; rows that repeat id
    and text count once and lose the same lines.  All other columns pass through, whatever their names;
    the two new ones replace any of the same name.
    """
    p = free_prefix(docs)
    maps = keep_bitmaps(docs, min_chars, min_documents).select(*[F.col(c).alias(p + c) for c in ("doc_id", "text_mark", "keep")])
    kept = F.expr(
        f"filter({p}lines, (line, i) -> {p}keep is null"
        f" or coalesce(shiftright(element_at({p}keep, cast(i div 64 as int)), i % 64) & 1, 1) = 1)"
    )
    return (
        docs.join(maps, (F.col("doc_id") == F.col(f"{p}doc_id")) & (_text_mark(F.col("text")) == F.col(f"{p}text_mark")), "left")
        .withColumn(f"{p}lines", _lines(F.col("text")))
        .withColumn(f"{p}kept", kept)
        .withColumn("n_lines", F.size(f"{p}lines").cast("long"))
        .withColumn("n_dropped", (F.size(f"{p}lines") - F.size(f"{p}kept")).cast("long"))
        .withColumn("text", F.array_join(f"{p}kept", "\n"))
        .drop(*[p + c for c in ("doc_id", "text_mark", "keep", "lines", "kept")])
    )


def run_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document under ``root``: line counts and the digest of the text that stays."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
