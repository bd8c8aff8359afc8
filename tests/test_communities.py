"""Station communities against all groupings of small graphs, and a hand-made case."""

from __future__ import annotations

import numpy as np
import pytest

from ridelens.plans.communities import best_groups, modularity, run_station_communities
from tests.tables import trip, write_tables


def groupings(n):
    """Every way to group ``n`` members."""
    found = [[]]
    for _ in range(n):
        found = [g + [k] for g in found for k in range(max(g, default=-1) + 2)]
    return [np.array(g) for g in found]


def plain_modularity(links, group):
    m, total = links.sum() / 2, 0.0
    for g in set(group.tolist()):
        inside = [i for i in range(len(group)) if group[i] == g]
        w = sum(links[i, j] for i in inside for j in inside if i < j)
        total += w / m - (sum(links[i].sum() for i in inside) / (2 * m)) ** 2
    return total


@pytest.mark.parametrize("n", [2, 3, 5, 7])
def test_settled_and_positive(n):
    rng = np.random.default_rng(n)
    every = groupings(n)
    for _ in range(40):
        links = np.triu(rng.integers(0, 9, (n, n)) * (rng.random((n, n)) < rng.random()), 1).astype(float)
        links += links.T
        links = links[links.any(axis=1)][:, links.any(axis=1)]
        if not len(links):
            continue
        group = best_groups(links)
        score = plain_modularity(links, group)
        assert modularity(links, group) == pytest.approx(score)
        for i in range(len(links)):
            for other in range(len(links) + 1):
                moved = group.copy()
                moved[i] = other
                assert plain_modularity(links, moved) <= score + 1e-9
        if len(links) == n:
            assert score > 1e-12 or max(modularity(links, g) for g in every) < 1e-9


def test_two_areas(spark, scratch_dir):
    def rides(a, b, n):
        return [trip("2015-05-01 08:00:00", start_station_id=a, end_station_id=b)] * n

    rows = rides(7, 3, 4) + rides(3, 9, 3) + rides(9, 7, 2) + rides(20, 11, 5) + rides(11, 15, 4) + rides(15, 20, 1) + rides(9, 11, 1)
    rows += rides(7, 7, 50) + rides(7, None, 3) + [trip(None, start_station_id=7, end_station_id=11)] * 30
    got = run_station_communities(spark, write_tables(spark, scratch_dir, rows)).collect()
    assert {r.station_id: r.community for r in got} == {3: 3, 7: 3, 9: 3, 11: 11, 15: 11, 20: 11}
    expected = 9 / 20 - (19 / 40) ** 2 + 10 / 20 - (21 / 40) ** 2
    assert {round(r.modularity, 12) for r in got} == {round(expected, 12)}


def test_no_links(spark, scratch_dir):
    rows = [trip("2015-05-01 08:00:00", start_station_id=7, end_station_id=7)]
    assert run_station_communities(spark, write_tables(spark, scratch_dir, rows)).collect() == []
