"""Near duplicates among embeddings against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from ridelens.llm import embedding_copies as operator
from ridelens.llm.embedding_copies import balls, embedding_copies, first_lists
from tests.llm.test_near_copies import components

SCHEMA = "vec_id long, embedding array<float>, label int"


def all_pairs(vectors, similar=0.95):
    """Links and smallest reachable position of each vector, from every pair."""
    vectors = np.array(vectors, dtype=np.float32).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = vectors @ vectors.T >= similar
    np.fill_diagonal(linked, False)
    return linked, components(len(vectors), list(zip(*np.nonzero(linked))))


def clustered(rng, size=32):
    """Alone, in pairs, in tight groups, and in loose groups whose members are only partly linked."""
    rows = [rng.normal(size=(600, size))]
    for members, noise in [(2, 0.1)] * 60 + [(3, 0.2)] * 30 + [(150, 0.08), (60, 0.22), (40, 0.25), (30, 0.3)]:
        rows.append(rng.normal(size=size) + noise * rng.normal(size=(members, size)))
    rows.append(np.repeat(rng.normal(size=(1, size)), 80, axis=0))
    rows = np.concatenate(rows)
    return rows[rng.permutation(len(rows))]


@pytest.mark.parametrize("part_rows", [4096, 50])
def test_against_all_pairs(spark, monkeypatch, part_rows):
    monkeypatch.setattr(operator, "PART_ROWS", part_rows)
    vectors = clustered(np.random.default_rng(4))
    linked, want = all_pairs(vectors)
    docs = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA).selectExpr("*", "1 AS node", "2 AS ball", "'x' AS size")
    got = {r.vec_id: r for r in embedding_copies(docs.repartition(4)).collect()}
    assert len(got) == len(vectors)
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= linked.sum(axis=1)).all()
    assert found.sum() >= 0.98 * linked.sum()
    assert np.mean([got[i].component_id == c for i, c in enumerate(want)]) >= 0.98
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_odd_vectors(spark):
    big = 2**60 + 1
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (big, [2.0, 0.01]), (5, None), (6, []), (7, [0.0, 0.0]), (8, [1.0, None]), (9, [nan, 1.0]), (10, [inf, 1.0])]
    rows += [(None, [1.0, 0.0]), (11, [1.0, 0.0, 0.0]), (12, [0.0, 3.0]), (13, [-1.0, 0.0]), (2, [1.0, 0.1]), (2, [1.0, 0.1])]
    got = embedding_copies(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    alone = [(i, 0, i, True) for i in (None, 5, 6, 7, 8, 9, 10, 11, 12, 13)]
    want = [*alone, (1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), (big, 2, 1, False)]
    order = lambda r: (r[0] is not None, r[0] or 0)
    assert sorted(map(tuple, got.collect()), key=order) == sorted(want, key=order)
    assert embedding_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    assert embedding_copies(spark.createDataFrame([(1, None, 0), (3, [1.0], 0)], SCHEMA)).count() == 2


def test_members_of_a_ball_are_all_linked():
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=8) + 0.15 * rng.normal(size=(400, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    radius = np.arccos(0.95) / 2 - 1e-6
    centre, away = balls(vectors, radius)
    assert (away <= radius + 1e-9).all() and (centre[centre] == centre).all() and len(set(centre)) < 400
    for c in set(centre):
        ball = vectors[centre == c]
        assert (ball @ ball.T >= 0.95).all()


def test_lists_hold_only_neighbours_that_may_share_a_link():
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(1200, 64))
    vectors[1] = vectors[0] + 0.05 * rng.normal(size=64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    found = first_lists(np.arange(1200), vectors, np.zeros(1200), np.arccos(0.95), 8)
    assert sorted(zip(found["node"], found["other"], found["near"])) == [(0, 1, True), (1, 0, True)]
