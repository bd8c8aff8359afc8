"""Mix sources to target weights with hash thresholds instead of a sort.

Every document has a fixed hash.  Words are summed by source and hash bucket; the bucket in
which a source's budget runs out is split again by the next hash bits until single documents
remain.  A document is taken once more when its hash lies below its source's threshold, so a
larger budget always takes a superset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.text import free_prefix, read_corpus, word_count
from ridelens.sinks.workspace import materialize

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEAT = 2
BUCKET_BITS = 12
LEVELS = 3
HASH_BITS = BUCKET_BITS * LEVELS


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share: float = TOTAL_SHARE, max_repeat: int = MAX_REPEAT) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words of each source in ``sizes``
    (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn and share ``total_share``
    of all words.  No target exceeds ``max_repeat`` times its source; what is cut off goes to the
    others by weight.  Filling the sources in order of limit by weight finds that split in one pass.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_repeat))
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(total_share) - F.coalesce(F.sum("limit").over(filled), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    rows = rows.withColumn("level", left / weight_left).withColumn("at_limit", F.col("limit") <= F.col("level") * F.col("weight"))
    level = F.max(F.when(~F.col("at_limit"), F.col("level"))).over(everything)
    return rows.withColumn("target", F.when(F.col("at_limit"), F.col("limit")).otherwise(level * F.col("weight"))).select("source", "source_size", "target")


def mixed_sizes(docs: DataFrame, weights=WEIGHTS, total_share: float = TOTAL_SHARE, max_repeat: int = MAX_REPEAT, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Columns: ``doc_id``, ``text_mark`` (hash of the text), ``size`` in words, ``source_size``,
    ``target`` (both of the document's source) and ``copies`` (0 to ``max_repeat``).  A null text has no words.  Each
    source's words taken differ from its target by half a document at most, unless documents share
    their hash: rows that repeat id and text are taken alike.  The same input and ``seed`` give the
    same result on any cluster.
    """
    sized = materialize(
        docs.select(
            "doc_id",
            "source",
            F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_mark"),
            word_count(F.col("text")).alias("size"),
        ).withColumn("hash", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_mark"), 64 - HASH_BITS)),
        "mix-sizes",
    )
    # One row per source: whole copies of everything, then a budget for one further copy of some.
    plan = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_share, max_repeat)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = materialize(
        plan.withColumn("whole", whole.cast("int"))
        .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("threshold", F.lit(0).cast("long"))
        .withColumn("last_bucket", F.lit(0.0)),
        "mix-plan",
    )
    for level in range(1, LEVELS + 1):
        plan = materialize(_refine(sized, plan, HASH_BITS - BUCKET_BITS * level), "mix-plan")
    chosen = plan.select(F.col("source").alias("_source"), "source_size", "target", "whole", "threshold", "budget", "last_bucket")
    extra = (F.col("hash") < F.col("threshold")) | ((F.col("hash") == F.col("threshold")) & (F.col("budget") * 2 > F.col("last_bucket")))
    return sized.join(chosen, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "text_mark", "size", "source_size", "target", (F.col("whole") + extra.cast("int")).alias("copies")
    )


def _refine(sized: DataFrame, plan: DataFrame, shift: int) -> DataFrame:
    """Split each source's boundary bucket by the next hash bits and find where its budget ends."""
    bounds = plan.select(F.col("source").alias("_source"), F.col("threshold").alias("_threshold"))
    inside = F.shiftright("hash", shift + BUCKET_BITS) == F.col("_threshold")
    buckets = (
        sized.join(bounds, F.col("source").eqNullSafe(F.col("_source")))
        .where(inside)
        .groupBy("source", F.shiftright("hash", shift).alias("bucket"))
        .agg(F.sum("size").alias("words"))
    )
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    kept = plan.select(F.col("source").alias("_source"), "source_size", "target", "whole", "budget")
    over = buckets.withColumn("upto", upto).join(kept, F.col("source").eqNullSafe(F.col("_source"))).where(F.col("upto") > F.col("budget"))
    first = over.groupBy("_source").agg(F.min(F.struct("bucket", "upto", "words")).alias("first"))
    past_end = F.shiftleft(F.col("threshold") + 1, BUCKET_BITS)
    return (
        plan.join(first, F.col("source").eqNullSafe(F.col("_source")), "left")
        .select(
            "source",
            "source_size",
            "target",
            "whole",
            F.when(F.col("first").isNull(), F.lit(0.0)).otherwise(F.col("budget") - (F.col("first.upto") - F.col("first.words"))).alias("budget"),
            F.coalesce(F.col("first.bucket"), past_end).alias("threshold"),
            F.coalesce(F.col("first.words"), F.lit(0)).cast("double").alias("last_bucket"),
        )
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: rows appear once per copy taken, the others are left out.

    Options are those of ``mixed_sizes``.  Rows without words go, as they add nothing to a mix.
    All columns pass through, whatever their names.
    """
    p = free_prefix(docs)
    taken = mixed_sizes(docs, **options).where("copies > 0 and size > 0").dropDuplicates(["doc_id", "text_mark"])
    plan = taken.select(*[F.col(c).alias(p + c) for c in ("doc_id", "text_mark", "copies")])
    same_text = F.xxhash64(F.coalesce("text", F.lit(""))) == F.col(f"{p}text_mark")
    return (
        docs.join(plan, F.col("doc_id").eqNullSafe(F.col(f"{p}doc_id")) & same_text)
        .withColumn(f"{p}copy", F.explode(F.sequence(F.lit(1), F.col(f"{p}copies"))))
        .drop(*[p + c for c in ("doc_id", "text_mark", "copies", "copy")])
    )


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix over every document under ``root``, with the words taken from each."""
    mix = mixed_sizes(read_corpus(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
