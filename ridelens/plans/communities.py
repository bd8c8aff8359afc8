"""Areas of bike stations that mostly exchange bikes with each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.plans.trips import started
from ridelens.sources.tables import read_trips

# A move must raise modularity by more than this.
MIN_GAIN = 1e-10


def station_links(trips: DataFrame) -> DataFrame:
    """Rides between each two different stations, both directions together: ``a`` < ``b``, ``weight``."""
    start, end = F.col("start_station_id"), F.col("end_station_id")
    return (
        trips.where(started() & (start != end))
        .groupBy(F.least(start, end).alias("a"), F.greatest(start, end).alias("b"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def modularity(links: np.ndarray, group: np.ndarray) -> float:
    """Share of link weight inside groups, less what chance would give.

    ``links`` is symmetric; a member's own links stand on the diagonal, counted twice.
    """
    total = links.sum()
    inside = np.bincount(group, (links * (group[:, None] == group)).sum(axis=1))
    return float((inside / total - (np.bincount(group, links.sum(axis=1)) / total) ** 2).sum())


def settle(links: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Move one member at a time to its best group until no move raises modularity."""
    group, total, degree, n = group.copy(), links.sum(), links.sum(axis=1), len(links)
    weight = np.bincount(group, degree, n)
    moved = True
    while moved:
        moved = False
        for i in range(n):
            old = group[i]
            weight[old] -= degree[i]
            near = np.bincount(group, links[i], n)
            near[old] -= links[i, i]
            gain = 2 * (near / total - degree[i] * weight / total**2)
            # Of the empty groups, which are all alike, one stands for a group of its own.
            new = int(gain.argmax())
            if gain[new] <= gain[old] + MIN_GAIN:
                new = old
            moved |= new != old
            group[i] = new
            weight[new] += degree[i]
    return np.unique(group, return_inverse=True)[1]


def _grown(links: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Settle members, then whole groups, until neither changes; ends with settled members."""
    while True:
        group = settle(links, group)
        member = np.eye(group.max() + 1)[group]
        merged = settle(member.T @ links @ member, np.arange(member.shape[1]))
        if merged.max() == group.max():
            return group
        group = merged[group]


def best_groups(links: np.ndarray) -> np.ndarray:
    """A settled grouping of high modularity, above 0 if a split in two can reach that."""
    found = _grown(links, np.arange(len(links)))
    if modularity(links, found) > MIN_GAIN:
        return found
    # All fell into one group, which no single move improves: split along the main directions.
    degree = links.sum(axis=1)
    _, directions = np.linalg.eigh(links - np.outer(degree, degree) / links.sum())
    for direction in directions.T[:-6:-1]:
        order = direction.argsort(kind="stable")
        for cut in range(1, len(order)):
            group = np.zeros(len(order), dtype=np.int64)
            group[order[:cut]] = 1
            if modularity(links, group) > MIN_GAIN:
                return _grown(links, group)
    return found


def _communities(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches) or [pd.DataFrame({"a": [], "b": [], "weight": []})]).sort_values(["a", "b"])
    if rows.empty:
        return
    ids, ends = np.unique(rows[["a", "b"]].to_numpy(dtype=np.int64), return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    links = np.zeros((len(ids), len(ids)))
    links[a, b] = links[b, a] = rows["weight"]
    group = best_groups(links)
    smallest = np.full(group.max() + 1, ids.max())
    np.minimum.at(smallest, group, ids)
    yield pd.DataFrame({"station_id": ids, "community": smallest[group], "modularity": modularity(links, group)})


def station_communities(trips: DataFrame) -> DataFrame:
    """Each station with rides to another one, the smallest station id of its ``community`` and the
    ``modularity`` of the whole grouping.

    No station could change its community and raise the modularity.  Trips are reduced to one row
    per pair of stations where they lie.  Only those rows, whose number the station catalogue
    bounds however many trips there are, meet in one task.
    """
    return station_links(trips).repartition(1).mapInPandas(_communities, "station_id long, community long, modularity double")


def run_station_communities(spark: SparkSession, root: str) -> DataFrame:
    return station_communities(read_trips(spark, root))
