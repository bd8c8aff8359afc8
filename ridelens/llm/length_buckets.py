"""Pack documents into padded batches: optimal length buckets, then batches by token budget.

The histogram of all lengths decides the bucket boundaries: dynamic programming finds the set
that adds the fewest padding tokens.  Inside a bucket, documents fall into shards of some dozens
of batches by hash, so no bucket is ever gathered in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.text import free_prefix, read_corpus

BUCKETS = 16
TOKEN_BUDGET = 65_536
BATCHES_PER_SHARD = 64
TOKEN = "\\p{L}{1,6}|\\p{N}|[^\\p{L}\\p{N}\\x20\\x09-\\x0D]"


def token_estimate(text: Column) -> Column:
    """Tokens a subword vocabulary would roughly need: pieces of up to six letters, digits and marks."""
    return F.coalesce(F.regexp_count(text, F.lit(TOKEN)), F.lit(0)).cast("long")


def rounded_length(length: Column) -> Column:
    """``length`` rounded up to nine significant bits: exact up to 512, within 0.4% above.

    The histogram of all lengths therefore has at most 256 rows per doubling of the longest text.
    """
    step = F.call_function("shiftleft", F.lit(1).cast("long"), F.greatest(F.length(F.bin(length)) - 9, F.lit(0)))
    return F.greatest(F.ceil(length / step) * step, F.lit(1)).cast("long")


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length buckets with the least total padding.

    ``lengths`` are distinct and ascending.  A bucket pads each of its documents to its bound.
    """
    n = len(lengths)
    if n <= buckets:
        return [int(x) for x in lengths]
    before = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    best = np.full(n + 1, np.inf)
    best[0] = 0
    choice = np.zeros((buckets, n + 1), dtype=np.int64)
    for k in range(buckets):
        nxt = np.full(n + 1, np.inf)
        nxt[0] = 0
        for end in range(1, n + 1):
            # Padded tokens; the documents' own tokens are the same for every choice.
            cost = best[:end] + lengths[end - 1] * (before[end] - before[:end])
            choice[k, end] = start = int(np.argmin(cost))
            nxt[end] = cost[start]
        best = nxt
    bounds, end = [], n
    for k in range(buckets - 1, -1, -1):
        if end == 0:
            break
        bounds.append(int(lengths[end - 1]))
        end = choice[k, end]
    return bounds[::-1]


def pack_documents(docs: DataFrame, length: Column, buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET) -> DataFrame:
    """``docs`` with ``n_tokens``, ``padded_length``, ``batch_id`` and ``slot``.

    All rows of a batch are padded to the same length, and rows times that length stay within
    ``token_budget``; a longer document is a batch of its own.  Every row is packed: a null or
    negative length counts as 0, and empty documents take a slot of the shortest bucket.  Repeated
    rows take a slot each, in different batches where their shard has several.  An empty table gives an empty result.  The new columns replace any of
    the same name.
    """
    sized = docs.withColumn("n_tokens", F.greatest(F.coalesce(length, F.lit(0)), F.lit(0)).cast("long"))
    histogram = sized.groupBy(rounded_length(F.col("n_tokens")).alias("length")).count().orderBy("length").toPandas()
    lengths, counts = histogram["length"].to_numpy(dtype=np.int64), histogram["count"].to_numpy(dtype=np.int64)
    bounds = bucket_bounds(lengths, counts, buckets) or [1]
    bucket, rows, shards = F.lit(None).cast("long"), F.lit(1), F.lit(1)
    low = 0
    for bound in bounds:
        members = int(counts[(lengths > low) & (lengths <= bound)].sum())
        capacity = max(1, token_budget // bound)
        inside = (F.col("n_tokens") <= bound) & ((F.col("n_tokens") > low) if low else F.lit(True))
        bucket = F.when(inside, F.lit(bound)).otherwise(bucket)
        rows = F.when(inside, F.lit(capacity)).otherwise(rows)
        shards = F.when(inside, F.lit(-(-members // (capacity * BATCHES_PER_SHARD)))).otherwise(shards)
        low = bound
    order = F.xxhash64(*[F.col(c) for c in ("doc_id", "n_tokens") if c in sized.columns])
    p = free_prefix(docs)
    shard = Window.partitionBy("padded_length", f"{p}shard")
    # Neighbours in the order go to different batches, so copies of a document do too.
    batches = F.ceil(F.count(F.lit(1)).over(shard) / F.col(f"{p}rows"))
    return (
        sized.withColumn("padded_length", bucket.cast("long"))
        .withColumn(f"{p}rows", rows)
        .withColumn(f"{p}shard", F.pmod(F.xxhash64(F.lit(7), order), shards))
        .withColumn(f"{p}place", F.row_number().over(shard.orderBy(order)) - 1)
        .withColumn(f"{p}batches", batches)
        .withColumn("batch_id", F.concat_ws("-", "padded_length", f"{p}shard", F.col(f"{p}place") % F.col(f"{p}batches")))
        .withColumn("slot", F.floor(F.col(f"{p}place") / F.col(f"{p}batches")).cast("int"))
        .drop(*[p + c for c in ("rows", "shard", "place", "batches")])
    )


def run_length_buckets(spark: SparkSession, root: str) -> DataFrame:
    """The padded batch and slot of every document under ``root``."""
    docs = read_corpus(spark, root, "documents").select("doc_id", token_estimate(F.col("text")).alias("n_tokens"))
    return pack_documents(docs, F.col("n_tokens"))
