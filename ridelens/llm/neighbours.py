"""Approximate nearest neighbours by cosine: inverted lists with an adaptive dimension scan.

Vectors are scaled to unit length and rotated at random, so any block of coordinates tells
something of the whole distance.  Queries scan the lists nearest to them block by block; a
candidate leaves as soon as a hypothesis test on its partial distance says it is too far.  The
few that remain are scored exactly on the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.text import read_corpus
from ridelens.sinks.workspace import materialize

NEIGHBOURS = 5
TRAINING_ROWS = 20_000
MAX_LISTS = 1024
# Share of the sample's true neighbours that must lie in the probed lists, and queries to tell by.
WANTED_RECALL = 0.97
RECALL_QUERIES = 500
# Rows of one list, or queries for it, that one task takes; larger lists are split.
PART_ROWS = 20_000
BLOCK = 16
# Standard errors by which a partial distance must exceed the threshold.
CONFIDENCE = 2.1


def usable(vector: Column) -> Column:
    """True for vectors with only finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def stack(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.float64)


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def cosines(query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Cosine in double precision; equal vectors give equal results wherever they stand."""
    dots = (candidates * query).sum(axis=1)
    return dots / (np.sqrt((candidates * candidates).sum(axis=1)) * np.sqrt((query * query).sum()))


def train_lists(vectors: np.ndarray, lists: int, seed: int, rounds: int = 12) -> np.ndarray:
    """Unit-length centres of ``lists`` groups by spherical k-means."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), lists, replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    return centres


def lists_to_probe(vectors: np.ndarray, centres: np.ndarray, k: int) -> int:
    """How many of its nearest lists a query must scan, told by brute force over the sample."""
    near = vectors @ centres.T
    home, asked = near.argmax(axis=1), range(min(RECALL_QUERIES, len(vectors)))
    depths = []
    for q in asked:
        scores = vectors @ vectors[q]
        scores[q] = -2
        best = np.argpartition(-scores, min(k, len(scores) - 1))[:k]
        place = np.empty(len(centres), dtype=int)
        place[np.argsort(-near[q], kind="stable")] = np.arange(1, len(centres) + 1)
        depths.append(place[home[best]])
    return int(np.quantile(np.concatenate(depths), WANTED_RECALL, method="higher"))


def adaptive_scan(query: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Positions of the candidates that may be among the ``k`` nearest; both are unit and rotated."""
    n, size = candidates.shape
    if n <= 4 * k:
        return np.arange(n)
    # The first rows set the threshold, which then only falls.
    sample = ((candidates[: 32 * k] - query) ** 2).sum(axis=1)
    first = np.argpartition(sample, k - 1)[:k]
    limit = sample[first].max()
    alive, partial = np.arange(n), np.zeros(n)
    for start in range(0, size, BLOCK):
        end = min(start + BLOCK, size)
        partial = partial + ((candidates[alive, start:end] - query[start:end]) ** 2).sum(axis=1)
        slack = (1 + CONFIDENCE / math.sqrt(end)) ** 2 if end < size else 1.0
        keep = partial * (size / end) <= limit * slack + 1e-9
        alive, partial = alive[keep], partial[keep]
    # The test may err on the rows that set the threshold; with them there are always k.
    return np.union1d(alive, first)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, seed: int = 23) -> DataFrame:
    """The ``k`` nearest other rows found for each query row.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in double
    precision; ties go to the smaller ``vec_id``.  Every usable row is indexed.  Null or zero
    vectors, vectors with null or non-finite components, of another length than most, or without
    an id take no part.  Rows that repeat an id are never neighbours of one another.  The lists
    are trained on ``TRAINING_ROWS`` rows at most, which also tell how many lists to scan.  A query
    goes on to further lists until those scanned hold ``k`` other ids, so it gets fewer than ``k``
    neighbours only if the table has no more.
    """
    session = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query"))
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    result = "query_id long, rank int, vec_id long, score double"
    if not sizes:
        return session.createDataFrame([], result)
    size, count = sizes[0]
    rows = rows.where(F.size("embedding") == size)
    share = min(1.0, TRAINING_ROWS / count)
    sample = rows.where(F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(1_000_000)) <= int(share * 1_000_000)).limit(TRAINING_ROWS)
    sample = unit(stack(sample.select("embedding").toPandas()["embedding"]))
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]
    lists = max(1, min(MAX_LISTS, round(math.sqrt(count)), len(sample)))
    centres = train_lists(sample @ turn, lists, seed)
    probed = lists_to_probe(sample @ turn, centres, k)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(list=(unit(stack(batch["embedding"])) @ turn @ centres.T).argmax(axis=1))

    schema = "vec_id long, embedding array<float>, is_query boolean, list int"
    indexed = materialize(rows.withColumn("embedding", F.col("embedding").cast("array<float>")).mapInPandas(placed, schema), "vector-lists")
    filled = np.array(sorted(r["list"] for r in indexed.select("list").distinct().collect()))
    # An id that is repeated over several lists counts in one of them.
    homes = indexed.groupBy("vec_id").agg(F.min("list").alias("list")).groupBy("list").count().collect()
    ids_in = np.zeros(len(centres), dtype=np.int64)
    ids_in[[r["list"] for r in homes]] = [r["count"] for r in homes]

    def asking(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = unit(stack(batch["query"])) @ turn @ centres[filled].T
                order = filled[np.argsort(-near, axis=1, kind="stable")]
                # One more than k, as the query's own id may be among them.
                short = (np.cumsum(ids_in[order], axis=1) < k + 1).sum(axis=1)
                yield batch.assign(probes=[o[: max(probed, n + 1)] for o, n in zip(order, short)])

    queries = indexed.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    queries = materialize(queries.mapInPandas(asking, "query_id long, query array<float>, probes array<int>"), "vector-queries")
    queries = queries.select("query_id", "query", F.explode("probes").alias("list"))
    # Long lists and busy ones fall into parts; every part of one meets every part of the other.
    members = indexed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("parts"))
    asked = queries.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("query_parts"))
    plan = members.join(asked, "list")
    part, query_part = F.pmod(F.xxhash64("vec_id"), "parts").cast("int"), F.pmod(F.xxhash64("query_id"), "query_parts").cast("int")
    left = indexed.join(plan, "list").select("list", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("query_parts") - 1)).alias("query_part"), "vec_id", "embedding")
    right = queries.join(plan, "list").select("list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), query_part.alias("query_part"), "query_id", "query")

    def scanned(key: tuple, candidates: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(candidates) and len(asking):
            ids, original = candidates["vec_id"].to_numpy(), stack(candidates["embedding"])
            order = np.argsort(ids, kind="stable")
            ids, original = ids[order], original[order]
            turned = unit(original) @ turn
            # So many rows hold k ids besides the query's own, however often each is repeated.
            enough = (k + 1) * int(np.unique(ids, return_counts=True)[1].max())
            for query_id, query in zip(asking["query_id"], asking["query"]):
                query = np.asarray(query, dtype=np.float64)
                alive = adaptive_scan((unit(query[None]) @ turn)[0], turned, enough)
                alive = alive[ids[alive] != query_id]
                scores = cosines(query, original[alive])
                best = np.lexsort((ids[alive], -scores))
                out += list(dict.fromkeys((query_id, ids[alive[i]], scores[i]) for i in best[:enough]))[:k]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    where = ["list", "part", "query_part"]
    found = left.groupBy(*where).cogroup(right.groupBy(*where)).applyInPandas(scanned, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors under ``root`` for every fiftieth id."""
    return nearest_neighbours(read_corpus(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
