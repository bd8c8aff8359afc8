"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.sinks.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (a node of the same component) for every node of ``links``
    (``a``, ``b``).

    In each round every node moves to the neighbour with the smallest hash and the links follow;
    links inside one place vanish.  Hash order keeps chains short, so the rounds grow with the
    logarithm of the longest path.  Only the number of links left reaches the driver.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    left = materialize(both.where("a <> b").distinct(), "components")
    moves = []
    while not left.isEmpty():
        nearest = F.min(F.struct(F.xxhash64("b").alias("order"), F.col("b").alias("to")))
        own = F.struct(F.xxhash64("a").alias("order"), F.col("a").alias("to"))
        move = left.groupBy("a").agg(nearest.alias("near")).select(F.col("a").alias("node"), F.least("near", own)["to"].alias("to"))
        moves.append(move := materialize(move, "components"))
        left = (
            left.join(move.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a")
            .join(move.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b")
            .where("to_a <> to_b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
            .distinct()
        )
        left = materialize(left, "components")
    if not moves:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves[0].select("node", F.col("to").alias("component"))
    for move in moves[1:]:
        step = move.select(F.col("node").alias("component"), "to")
        found = found.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return found
