"""Nearest neighbours against brute force: recall, exact scores and ties."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelens.llm.neighbours import nearest_neighbours, run_neighbours
from tests.conftest import table_dir


def brute_force(ids, vectors, queries, k=5):
    scaled = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    out = {}
    for q in queries:
        scores = np.round(scaled @ scaled[q], 12)
        out[ids[q]] = [(ids[i], scores[i]) for i in np.lexsort((ids, -scores)) if i != q][:k]
    return out


def test_recall_on_test_tables(spark):
    root = table_dir("sf0.1")
    table = spark.read.parquet(f"{root}/embeddings.parquet").where("embedding is not null").toPandas()
    ids, vectors = table["vec_id"].to_numpy(), np.array(table["embedding"].tolist(), dtype=float)
    want = brute_force(ids, vectors, np.flatnonzero(ids % 50 == 0))
    rows = run_neighbours(spark, root).collect()
    hits = sum(r.vec_id in {i for i, _ in want[r.query_id]} for r in rows)
    assert len(rows) == 5 * len(want) and hits >= 0.9 * len(rows)


def test_odd_vectors(spark):
    rng = np.random.default_rng(3)
    plain = [(i, [float(x) for x in rng.standard_normal(4).astype("float32")]) for i in range(40)]
    odd = [(100, None), (101, [0.0] * 4), (102, [1.0, None, 0.0, 0.0]), (103, [float("nan"), 1.0, 1.0, 1.0]), (104, [float("inf")] * 4), (105, [1.0, 2.0]), (None, [1.0] * 4)]
    same = [(i, plain[0][1]) for i in range(200, 300)]
    rows = spark.createDataFrame(plain + odd + same, "vec_id long, embedding array<float>").withColumn("list", F.lit("x")).withColumn("rank", F.lit(1))
    got = nearest_neighbours(rows, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()
    assert {r.query_id for r in got} == {0, 10, 20, 30, *range(200, 300, 10)}
    first = [(r.vec_id, r.rank) for r in got if r.query_id == 0]
    assert first == [(200, 1), (201, 2), (202, 3), (203, 4), (204, 5)]
    assert all(r.score == pytest.approx(1) for r in got if r.query_id == 200)
    assert nearest_neighbours(rows.limit(0), F.lit(True)).count() == 0
    two = nearest_neighbours(rows.where("vec_id < 3"), F.lit(True)).collect()
    assert len(two) == 6


def test_outliers_and_repeats_get_all_neighbours(spark):
    rng = np.random.default_rng(5)
    # Equal vectors find their neighbours in one list; single rows that have a list of their own do not.
    points = rng.standard_normal((50, 32))
    equal = [(i, points[i % 30]) for i in range(1000)]
    alone = [(5000 + i, points[30 + i]) for i in range(20)]
    # One id with many rows near a query must not take the places of others.
    repeated = [(6000, points[0] + 0.001 * rng.standard_normal(32)) for _ in range(60)] + [(6001, points[0])] * 60
    rows = [(i, [float(x) for x in v]) for i, v in equal + alone + repeated]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_neighbours(table, (F.col("vec_id") >= 5000) | (F.col("vec_id") < 5)).collect()
    ranks = {q: sorted(r.rank for r in got if r.query_id == q) for q in [*range(5), *range(5000, 5020), 6000, 6001]}
    assert ranks == {q: [1, 2, 3, 4, 5] for q in ranks}
    assert all(r.vec_id != r.query_id for r in got)
