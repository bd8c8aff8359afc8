"""Passage removal against a plain count of all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelens.llm.repeated_passages import cut_repeated_passages
from tests.llm.rows import documents, pseudo_words, words


def cut(texts, size):
    lists = [words(t) for t in texts]
    count = Counter(tuple(w[i : i + size]) for w in lists for i in range(len(w) - size + 1))
    out = []
    for w in lists:
        gone = {j for i in range(len(w) - size + 1) if count[tuple(w[i : i + size])] > 1 for j in range(i, i + size)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


@pytest.mark.parametrize("size", [35, 12])
def test_repeated_passages(spark, size):
    rng = random.Random(size)
    shared = [pseudo_words(rng, n) for n in (size - 1, size, size + 1, 3 * size, 200)]
    texts = [None, "", " \n", "one", "a " * (size - 1), "b " * size, "c " * (size + 1), "ab cd " * size, "Ä b " * 80]
    for _ in range(150):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            parts += pseudo_words(rng, rng.randrange(60))
            passage = rng.choice(shared)
            start = rng.randrange(len(passage))
            parts += passage[start:] if rng.random() < 0.5 else passage[: start + 1]
        texts.append(rng.choice([" ", "\n", "\t "]).join(parts))
    texts += texts[20:30] + ["word " * 30_000]
    docs = documents(spark, texts).withColumn("start", F.lit(1)).withColumn("spans", F.lit("x")).repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in cut_repeated_passages(docs, size).collect()}
    assert [got[i] for i in range(len(texts))] == cut(texts, size)
    assert cut_repeated_passages(docs.limit(0)).count() == 0


def test_null_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = spark.createDataFrame([(None, text), (1, text), (2, "x"), (2, text + " y"), (3, "z " + text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in cut_repeated_passages(rows).collect())
    assert got == [(0, 50, 0), (1, 50, 50), (2, 1, 0), (2, 51, 50), (3, 51, 50)]
