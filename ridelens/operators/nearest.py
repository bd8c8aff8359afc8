"""Exact nearest neighbour on the sphere without comparing all pairs.

Candidates are bucketed into latitude-longitude grid cells.  Each query point looks only
at candidates in its own cell and the eight around it.  The best candidate found is
final when it is closer than any point outside that 3 x 3 block can be: a point outside
the block differs from the query by at least the latitude margin, or lies beyond a
meridian at least the longitude margin ``m`` away, which is at angular distance
``asin(cos(lat) * sin(m))`` or more.  Queries not settled are retried with cells twice as
large or nearly so; every size divides the circle, so all cells are equally wide.  At 120 degrees the block covers the globe, so every query is settled exactly.

Each round is an equi-join on the cell, which adaptive execution sizes from measured data.  Inputs and round
results are written once to the shared checkpoint folder and read back.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.geo import EARTH_RADIUS_KM, great_circle_km
from ridelens.sinks.workspace import materialize

CELL_DEGREES = (0.25, 0.5, 1, 2, 4, 8, 15, 30, 60, 120)


def _cells(lat, lon, size: float):
    nx = math.ceil(360.0 / size)
    ny = math.ceil(180.0 / size)
    cx = F.least(F.floor((lon + 180.0) / size), F.lit(nx - 1)).cast("long")
    cy = F.least(F.floor((lat + 90.0) / size), F.lit(ny - 1)).cast("long")
    return cx, cy, nx, ny


def _round(queries: DataFrame, candidates: DataFrame, size: float, tie_cols) -> DataFrame:
    cx, cy, nx, ny = _cells(F.col("q_lat"), F.col("q_lon"), size)
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    q = queries.select("q_id", "q_lat", "q_lon", cx.alias("qx"), cy.alias("qy"))
    q = q.select(
        "*",
        F.explode(F.array_distinct(F.transform(offsets, lambda d: F.pmod(F.col("qx") + d, F.lit(nx))))).alias("cx"),
    ).select("*", F.explode(F.transform(offsets, lambda d: F.col("qy") + d)).alias("cy"))
    q = q.where((F.col("cy") >= 0) & (F.col("cy") < ny))
    ccx, ccy, _, _ = _cells(F.col("c_lat"), F.col("c_lon"), size)
    c = candidates.select("*", ccx.alias("cx"), ccy.alias("cy"))
    # A left join keeps query points whose block holds no candidate (best is then NULL).
    pairs = q.join(c, ["cx", "cy"], "left").withColumn(
        "dist", great_circle_km(F.col("q_lat"), F.col("q_lon"), F.col("c_lat"), F.col("c_lon"))
    )
    best = pairs.groupBy("q_id", "q_lat", "q_lon", "qx", "qy").agg(
        F.min_by(F.struct("dist", *tie_cols), F.struct("dist", *tie_cols)).alias("best")
    )
    # Margins of the searched block, in degrees; None-like large values where the block
    # already reaches a pole or wraps all the way round.
    inf = F.lit(1.0e9)
    south = F.when(F.col("qy") - 1 >= 0, F.col("q_lat") - ((F.col("qy") - 1) * size - 90.0)).otherwise(inf)
    north = F.when(F.col("qy") + 1 <= ny - 1, ((F.col("qy") + 2) * size - 90.0) - F.col("q_lat")).otherwise(inf)
    if 3 * size >= 360.0:
        lon_bound = inf
    else:
        west = F.col("q_lon") - ((F.col("qx") - 1) * size - 180.0)
        east = ((F.col("qx") + 2) * size - 180.0) - F.col("q_lon")
        m = F.least(F.least(west, east), F.lit(90.0))
        lon_bound = F.degrees(F.asin(F.cos(F.radians("q_lat")) * F.sin(F.radians(m))))
    bound_deg = F.least(south, north, lon_bound)
    guarantee = F.when(bound_deg >= inf, inf).otherwise(F.radians(bound_deg) * EARTH_RADIUS_KM)
    settled = F.coalesce(F.col("best.dist") < guarantee, F.lit(False))
    return best.select("q_id", "q_lat", "q_lon", "best", settled.alias("settled"))


def nearest(
    queries: DataFrame,
    candidates: DataFrame,
    tie_cols: list[str],
    start_cell_deg: float = 0.25,
) -> DataFrame:
    """For each query (``q_id``, ``q_lat``, ``q_lon``), the candidate (``c_lat``,
    ``c_lon``, ``tie_cols``...) at the smallest great-circle distance, ties broken by
    ``tie_cols`` in order.  Returns ``q_id``, ``dist`` and the ``tie_cols``.

    Each round's result (every query point, settled or not) is written once to the
    session's shared checkpoint folder; later rounds read the unsettled points from it,
    and the candidates are written once when a second round is needed, so no round
    recomputes its inputs.
    """
    remaining = queries.select("q_id", "q_lat", "q_lon")
    sizes = [size for size in CELL_DEGREES if size >= start_cell_deg]
    settled_parts = []
    for size in sizes:
        rnd = materialize(_round(remaining, candidates, size, tie_cols), "nearest_round")
        final = size == sizes[-1]
        done = rnd if final else rnd.where("settled")
        settled_parts.append(done.where(F.col("best").isNotNull()).select("q_id", "best"))
        if final:
            break
        remaining = rnd.where(~F.col("settled")).select("q_id", "q_lat", "q_lon")
        if remaining.isEmpty():
            break
        if size == sizes[0]:
            candidates = materialize(candidates, "nearest_candidates")
    out = settled_parts[0]
    for part in settled_parts[1:]:
        out = out.unionByName(part)
    return out.select("q_id", F.col("best.dist").alias("dist"), *[F.col(f"best.{c}").alias(c) for c in tie_cols])
