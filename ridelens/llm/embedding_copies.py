"""Near duplicates among embeddings, found by nearest-neighbour descent.

1. Vectors so close to one of them that all must be linked with each other form a ball.  A large
   group of copies thereby counts as a few balls, and its links are known without listing them.
2. The centres of the balls get a first list of neighbours from rough groups of alike vectors.
   Lists hold only neighbours so near that both may be linked with a third vector; most vectors of a
   large table have none, and cost nothing further.
3. Round by round, vectors that share a neighbour are compared and the lists keep the nearest.  A
   list that holds nothing but near duplicates may lack some: it gets twice the room.
4. Some vectors are compared with all others to measure the recall; if too many links are missing,
   vectors from more groups are listed and the descent goes on with longer lists.
5. Neighbours near enough to hold links are confirmed on the original vectors.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.components import connected_components
from ridelens.llm.neighbours import stack, train_lists, unit, usable
from ridelens.llm.text import read_corpus
from ridelens.sinks.workspace import materialize

log = logging.getLogger(__name__)

SIMILAR = 0.95
# Rows that shape the rough groups, and rows of one group that a task takes; longer ones are split.
TRAINING_ROWS = 20_000
MAX_GROUPS = 1024
PART_ROWS = 4096
# Nearest groups of a vector that its first list is taken from, and how many there may be in the end.
HOMES = 4
MAX_HOMES = 16
# Neighbours kept at first, and neighbours of one vector that a round compares with each other.
ROOM = 8
COMPARED = 12
MAX_ROUNDS = 20
AUDITED = 1000
WANTED_RECALL = 0.98
# Angles that differ by less are decided on the original vectors; the second holds for short codes.
MARGIN = 1e-6
CODE_MARGIN = 0.03

GRAPH = "node long, other long, score double, near boolean"


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length, as rows; the components never become Python objects."""
    return pc.list_flatten(vectors).to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)


def angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def balls(vectors: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Position of each unit vector's centre and the angle to it, at most ``radius``."""
    n, limit = len(vectors), math.cos(radius)
    mates = np.concatenate([(vectors[i : i + 512] @ vectors.T >= limit).sum(axis=1) for i in range(0, n, 512)])
    centre, away = np.arange(n), np.zeros(n)
    left = np.flatnonzero(mates > 1)
    left = left[np.argsort(-mates[left], kind="stable")]
    while len(left):
        cosine = vectors[left] @ vectors[left[0]]
        near = cosine >= limit
        near[0] = True
        centre[left[near]], away[left[near]] = left[0], angle(cosine[near])
        away[left[0]] = 0
        left = left[~near]
    return centre, away


def first_lists(ids: np.ndarray, vectors: np.ndarray, radii: np.ndarray, reach: float, room: int) -> pd.DataFrame:
    """The ``room`` nearest others of each row within one group, as far as they are near enough to matter."""
    out, room = [pd.DataFrame({"node": ids[:0], "other": ids[:0], "score": radii[:0], "near": ids[:0] > 0})], min(room, len(ids) - 1)
    for start in range(0, len(ids) if room else 0, 512):
        scores = vectors[start : start + 512] @ vectors.T
        rows = np.arange(len(scores))
        scores[rows, rows + start] = -2
        rows = np.flatnonzero(scores.max(axis=1) >= math.cos(min(math.pi, 2 * (reach + radii.max()) + CODE_MARGIN)))
        if len(rows):
            best = np.argpartition(-scores[rows], room - 1, axis=1)[:, :room]
            found = np.take_along_axis(scores[rows], best, axis=1)
            gap = angle(found) - radii[best] - radii[rows + start, None] - CODE_MARGIN
            a, b = np.nonzero(gap <= 2 * reach)
            out.append(pd.DataFrame({"node": ids[rows[a] + start], "other": ids[best[a, b]], "score": found[a, b].astype(float), "near": gap[a, b] <= reach}))
    return pd.concat(out)


def encode(vectors: np.ndarray) -> list[bytes]:
    """One byte a component: enough to rank neighbours."""
    return [row.tobytes() for row in np.rint(vectors * (127 / np.abs(vectors).max(axis=1, keepdims=True))).astype(np.int8)]


def decode(codes: Sequence[bytes]) -> np.ndarray:
    """Unit vectors of the codes."""
    vectors = np.frombuffer(b"".join(codes), dtype=np.int8).reshape(len(codes), -1).astype(np.float32)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compare_shared(reach: float):
    """Compare the vectors that have one neighbour in common; at least one of a pair must be new there."""

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for ids, codes, radii, fresh, bars in zip(*(batch[c] for c in ("nodes", "codes", "radii", "fresh", "bars"))):
                ids, distinct = np.unique(np.asarray(ids), return_index=True)
                fresh = np.asarray(fresh, dtype=bool)[distinct]
                if len(ids) < 2 or not fresh.any():
                    continue
                radii, bars = np.asarray(radii)[distinct], np.asarray(bars)[distinct]
                vectors = decode([codes[i] for i in distinct])
                scores = vectors @ vectors.T
                better = (scores > bars[:, None]) & (fresh[:, None] | fresh) & ~np.eye(len(ids), dtype=bool)
                a, b = np.nonzero(better)
                gap = angle(scores[a, b]) - radii[a] - radii[b] - CODE_MARGIN
                found = pd.DataFrame({"node": ids[a], "other": ids[b], "score": scores[a, b].astype(float), "near": gap <= reach})
                out.append(found[gap <= 2 * reach])
            if out:
                yield pd.concat(out)

    return compared


def _merged(lists: DataFrame) -> DataFrame:
    """The nearest neighbours for which each list has room; a list of near duplicates only gets twice the room."""
    pairs = lists.groupBy("node", "other").agg(F.max("score").alias("score"), F.bool_or("near").alias("near"), F.bool_and("fresh").alias("fresh"), F.max("room").alias("room"))
    node = Window.partitionBy("node")
    kept = pairs.withColumn("room", F.max("room").over(node)).withColumn("place", F.row_number().over(node.orderBy(F.desc("score"), "other"))).where("place <= room")
    full = F.count_if("near").over(node) == F.col("room")
    return kept.select("node", "other", "score", "near", (F.col("fresh") | full).alias("fresh"), F.when(full, F.col("room") * 2).otherwise(F.col("room")).alias("room"), full.alias("full"))


def _descend(graph: DataFrame, centres: DataFrame, reach: float, seed: int) -> DataFrame:
    """One round: compare vectors that share a neighbour and keep the nearest."""
    turn = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("fresh"), F.xxhash64("other", F.lit(seed))))
    graph = graph.withColumn("taken", turn <= COMPARED)
    ahead = graph.where("taken").select(F.col("node").alias("hub"), F.col("other").alias("node"), "fresh")
    back = graph.select(F.col("other").alias("hub"), "node", "fresh")
    turn = F.row_number().over(Window.partitionBy("hub").orderBy(F.desc("fresh"), F.xxhash64("node", F.lit(seed))))
    back = back.withColumn("turn", turn).where(F.col("turn") <= COMPARED).drop("turn")
    bars = graph.groupBy("node").agg(F.when(F.count(F.lit(1)) < F.max("room"), -1.0).otherwise(F.min("score")).alias("bar"))
    known = centres.select("node", "code", "radius").join(bars, "node")
    shared = ahead.union(back).join(known, "node").groupBy("hub").agg(F.collect_list(F.struct("node", "code", "radius", "fresh", "bar")).alias("all"))
    shared = shared.selectExpr("all.node AS nodes", "all.code AS codes", "all.radius AS radii", "all.fresh AS fresh", "all.bar AS bars")
    found = shared.mapInPandas(compare_shared(reach), GRAPH).selectExpr("*", "true AS fresh", "0 AS room")
    old = graph.selectExpr("node", "other", "score", "near", "fresh AND NOT taken AS fresh", "room")
    return materialize(_merged(old.unionByName(found)), "neighbour-lists")


def _audit(centres: DataFrame, count: int, reach: float) -> DataFrame:
    """All neighbours near enough to hold links of about ``AUDITED`` centres, compared with every other."""
    share = int(min(1.0, AUDITED / count) * 1_000_000)
    asked = centres.where(F.pmod(F.xxhash64("node", F.lit(7)), F.lit(1_000_000)) <= share).select("node", "embedding", "radius").limit(2 * AUDITED).toPandas()
    ids, vectors, radii = asked["node"].to_numpy(), unit(stack(asked["embedding"])) if len(asked) else None, asked["radius"].to_numpy()

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and len(ids):
                others, away = batch["node"].to_numpy(), batch["radius"].to_numpy()
                scores = vectors @ unit(matrix(batch["embedding"])).T
                a, b = np.nonzero(scores >= np.cos(np.minimum(np.pi, reach + radii + away.max() + 2 * MARGIN))[:, None])
                near = (angle(scores[a, b]) <= reach + radii[a] + away[b] + MARGIN) & (ids[a] != others[b])
                a, b = a[near], b[near]
                yield pa.RecordBatch.from_pydict({"node": ids[a], "other": others[b], "score": scores[a, b], "near": np.ones(len(a), dtype=bool)})

    return materialize(centres.select("node", "embedding", "radius").mapInArrow(compared, GRAPH), "audited-neighbours")


def _first_graph(centres: DataFrame, homes: int, reach: float) -> DataFrame:
    """First lists of all centres, from those that share one of their ``homes`` nearest groups."""

    def listed(rows: pd.DataFrame) -> pd.DataFrame:
        return first_lists(rows["node"].to_numpy(), decode(rows["code"].tolist()), rows["radius"].to_numpy(), reach, ROOM)

    placed = centres.select("node", "code", "radius", F.explode(F.slice("groups", 1, homes)).alias("group"))
    sizes = placed.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("parts"))
    # Large groups fall into parts, and every two parts meet.
    placed = placed.join(F.broadcast(sizes), "group").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    placed = placed.withColumn("mate", F.explode(F.expr("if(parts = 1, array(0), array_remove(sequence(0, parts - 1), part))")))
    placed = placed.select("node", "code", "radius", "group", F.least("part", "mate").alias("part"), F.greatest("part", "mate").alias("mate"))
    return placed.groupBy("group", "part", "mate").applyInPandas(listed, GRAPH).selectExpr("*", "true AS fresh", f"{ROOM} AS room")


def near_neighbours(centres: DataFrame, reach: float) -> DataFrame:
    """Pairs (``a``, ``b``), both ways, of centres near enough to hold links."""
    homes = HOMES
    graph = materialize(_merged(_first_graph(centres, homes, reach)), "neighbour-lists")
    truth, links = _audit(centres, centres.count(), reach), -1
    wanted = truth.count()
    for seed in range(MAX_ROUNDS):
        graph = _descend(graph, centres, reach, seed)
        state = graph.agg(F.count_if("near").alias("links"), F.count_if("full").alias("full")).first()
        settled = state["links"] - links <= 0.001 * state["links"] and not state["full"]
        links = state["links"]
        if settled:
            recall = truth.join(graph.where("near"), ["node", "other"], "left_semi").count() / max(wanted, 1)
            log.info("round %d: %d links, recall %.3f of %d", seed + 1, links, recall, wanted)
            if recall >= WANTED_RECALL or not wanted:
                break
            graph = graph.selectExpr("node", "other", "score", "near", "true AS fresh", "room * 2 AS room", "full")
            if homes < MAX_HOMES:
                homes *= 2
                graph = materialize(_merged(graph.drop("full").union(_first_graph(centres, homes, reach))), "neighbour-lists")
    near = graph.where("near").select("node", "other").union(truth.select("node", "other"))
    return materialize(near.union(near.select("other", "node")).distinct().toDF("a", "b"), "near-neighbours")


def _pair_cosines(left: pd.Series, right: pd.Series) -> np.ndarray:
    a, b = stack(left), stack(right)
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def _links(members: DataFrame, centres: DataFrame, pairs: DataFrame, similar: float) -> DataFrame:
    """``vec_id``, its ``ball``, another ball and how many vectors there are linked with it (``n``)."""
    reach = math.acos(similar)

    def decided(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cosine = _pair_cosines(batch["embedding"], batch["centre"])
                away, single = angle(cosine), batch["size"] == 1
                n = np.where(single, cosine >= similar, np.where(away + batch["radius"] <= reach - MARGIN, batch["size"], 0))
                open_ = ~single & (n == 0) & (away - batch["radius"] <= reach + MARGIN)
                yield pd.DataFrame({"vec_id": batch["vec_id"], "ball": batch["ball"], "b": batch["b"], "n": n, "open": open_})

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                linked = batch[_pair_cosines(batch["embedding"], batch["member"]) >= similar]
                yield linked.groupby(["vec_id", "ball", "b"], as_index=False).size().rename(columns={"size": "n"})

    balls_ = centres.select(F.col("node").alias("b"), F.col("embedding").alias("centre"), "radius", "size")
    met = members.join(pairs, F.col("ball") == F.col("a")).join(balls_, "b").select("vec_id", "ball", "embedding", "b", "centre", "radius", "size")
    met = materialize(met.mapInPandas(decided, "vec_id long, ball long, b long, n long, open boolean"), "ball-links")
    # Few vectors lie so that some of a ball are near enough and others are not.
    own = members.select("vec_id", "embedding")
    others = members.select(F.col("ball").alias("b"), F.col("embedding").alias("member"))
    rest = met.where("open").select("vec_id", "ball", "b").join(own, "vec_id").join(others, "b")
    rest = rest.select("vec_id", "ball", "b", "embedding", "member").mapInPandas(compared, "vec_id long, ball long, b long, n long")
    return materialize(met.where("n > 0").select("vec_id", "ball", "b", "n").union(rest), "ball-links")


def _grouped(rows: DataFrame, count: int, size: int, radius: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """Balls: their members, and their centres with the nearest groups of each."""
    share = int(min(1.0, TRAINING_ROWS / count) * 1_000_000)
    sample = rows.where(F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1_000_000)) <= share).select("embedding").limit(TRAINING_ROWS).toPandas()["embedding"]
    sample = unit(stack(sample)) if len(sample) else np.eye(1, size)
    groups = train_lists(sample, max(1, min(MAX_GROUPS, round(math.sqrt(count)), len(sample))), seed)
    homes = min(MAX_HOMES, len(groups))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                far = -(unit(matrix(batch["embedding"])) @ groups.T)
                best = np.argpartition(far, homes - 1, axis=1)[:, :homes]
                order = np.argsort(np.take_along_axis(far, best, axis=1), axis=1, kind="stable")
                best = np.take_along_axis(best, order, axis=1).astype(np.int32)
                yield batch.append_column("groups", pa.ListArray.from_arrays(np.arange(len(best) + 1, dtype=np.int32) * homes, best.ravel()))

    kind = rows.schema["embedding"].dataType.simpleString()
    dealt = materialize(rows.mapInArrow(placed, f"vec_id long, embedding {kind}, groups array<int>"), "vector-groups")

    def balled(rows: pa.Table) -> pa.Table:
        rows = rows.select(["vec_id", "embedding", "groups"]).sort_by("vec_id")
        centre, away = balls(unit(matrix(rows["embedding"])), radius)
        return rows.append_column("ball", rows["vec_id"].take(pa.array(centre))).append_column("away", pa.array(away))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.append_column("code", pa.array(encode(matrix(batch["embedding"])), pa.binary()))

    dealt = dealt.withColumn("group", F.col("groups")[0])
    sizes = dealt.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("parts"))
    parts = dealt.join(F.broadcast(sizes), "group").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).groupBy("group", "part")
    members = materialize(parts.applyInArrow(balled, f"vec_id long, embedding {kind}, groups array<int>, ball long, away double"), "vector-balls")
    sizes = members.groupBy("ball").agg(F.count(F.lit(1)).alias("size"), F.max("away").alias("radius"))
    centres = members.where("vec_id = ball").select("ball", "embedding", "groups").join(sizes, "ball").withColumnRenamed("ball", "node")
    centres = centres.select("node", "embedding", "groups", "size", "radius")
    centres = materialize(centres.mapInArrow(coded, f"node long, embedding {kind}, groups array<int>, size long, radius double, code binary"), "ball-centres")
    return members.select("vec_id", "embedding", "ball"), centres


def embedding_copies(vectors: DataFrame, similar: float = SIMILAR, seed: int = 29) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of each row.

    Vectors are linked when their cosine, in double precision, is at least ``similar``; a component
    is all that links reach, named by its smallest id, and that vector is kept.  Null or zero
    vectors, those with null or non-finite components, of another length than most, or without an
    id are linked with nothing and kept.  Rows that repeat an id are one vector, the first in order
    if they differ, and get equal results.  Other columns are not read.
    """
    rows = vectors.select("vec_id", "embedding").where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    rows = materialize(rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return vectors.selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id", "true AS kept")
    size, count = sizes
    reach = math.acos(similar)
    # Two vectors within half the reach of a third are always linked.
    members, centres = _grouped(rows.where(F.size("embedding") == size), count, size, reach / 2 - MARGIN, seed)
    links = _links(members, centres, near_neighbours(centres, reach), similar)
    components = connected_components(links.select(F.col("ball").alias("a"), "b").distinct())
    named = members.select("vec_id", "ball").join(components, F.col("ball") == F.col("node"), "left").select("vec_id", "ball", F.coalesce("component", "ball").alias("component"))
    smallest = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    outside = links.groupBy("vec_id").agg(F.sum("n").alias("outside"))
    found = (
        named.join(smallest, "component")
        .join(centres.select(F.col("node").alias("ball"), "size"), "ball")
        .join(outside, "vec_id", "left")
        .select("vec_id", (F.col("size") - 1 + F.coalesce("outside", F.lit(0))).alias("n_links"), "component_id")
    )
    out = vectors.select("vec_id").join(found, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def run_embedding_copies(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all vectors under ``root``."""
    return embedding_copies(read_corpus(spark, root, "embeddings"))
