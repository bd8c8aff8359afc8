"""Near copies against all pairs, and components against union-find."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ridelens.llm.components import connected_components
from ridelens.llm import near_copies as operator
from ridelens.llm.near_copies import keep_one_of_each, near_copies
from tests.llm.rows import documents, lower, pseudo_words, words


def components(n, links):
    parent = list(range(n))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return [top(i) for i in range(n)]


def shingle_set(text):
    w = words(lower(text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def changed(rng, base, edits):
    out = list(base)
    for _ in range(edits):
        at = rng.randrange(len(out))
        out[at : at + rng.randrange(2)] = [f"n{rng.randrange(10**6)}"] * rng.randrange(2)
    return out


@pytest.mark.parametrize("family_sets,block_sets", [(64, 500), (4, 7)])
def test_near_copies(spark, monkeypatch, family_sets, block_sets):
    monkeypatch.setattr(operator, "FAMILY_SETS", family_sets)
    monkeypatch.setattr(operator, "BLOCK_SETS", block_sets)
    rng = random.Random(11)
    texts = [None, "", " ", "one", "ONE", "one two", "a b c d e", "A B C D E", "a b c d e f", "x " * 60, "x " * 90, "Ä b c d e", "ä b c d e"]
    passage = pseudo_words(rng, 60)
    for size in (20, 60, 150, 150, 400):
        base = pseudo_words(rng, size)
        for _ in range(50):
            copy = changed(rng, base, rng.randrange(1 + size // 20))
            texts.append(" ".join(copy + (passage if rng.random() < 0.3 else [])))
        texts += [" ".join(base).upper()] * 3
    # A chain: each text shares most of its words with the next.
    long = pseudo_words(rng, 400)
    texts += [" ".join(long[i : i + 150]) for i in range(0, 250, 10)]
    texts += [" ".join(pseudo_words(rng, 80) + passage) for _ in range(100)]
    sets = [shingle_set(t) for t in texts]
    links = [(i, j) for i, j in combinations(range(len(texts)), 2) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0]
    want = components(len(texts), links)
    docs = documents(spark, texts).withColumn("n", F.lit("x")).withColumn("token", F.lit("x"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs.repartition(4)).collect()}
    assert [got[i] for i in range(len(texts))] == [(len(s), c) for s, c in zip(sets, want)]
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(want)


def test_odd_ids(spark):
    rows = [(None, "a b c d e f"), (None, None), (3, "a b c d e f"), (3, "a b c d e f"), (2, "a b c d e f"), (2, "other words in here are these")]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got.collect()) == [(0, 0), (0, 2), (2, 2), (2, 2), (3, 2), (3, 2)]
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_keep_one_with_odd_ids(spark):
    base = [f"w{i}" for i in range(40)]
    near = " ".join([*base[:-1], "other"])
    text, clean = " ".join(base), "words that stand in no other document at all"
    rows = [(1, text), (2, near), (2, clean), (2, clean), (None, near), (None, text.upper()), (None, "p q r s t u"), (None, "P q r s t u"), (4, None), (5, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, (r.text or "").lower()) for r in kept) == [(0, "p q r s t u"), (1, text), (2, clean), (4, ""), (5, "")]


def test_components(spark):
    rng = random.Random(12)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200 + rng.randrange(90), 200 + rng.randrange(90)) for _ in range(70)]
    want = components(300, links)
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node for r in rows} == {n for a, b in links if a != b for n in (a, b)}
    names = {(want[r.node], r.component) for r in rows}
    assert len(names) == len({a for a, _ in names}) == len({b for _, b in names})


def test_large_family_does_not_pair_off(spark, monkeypatch):
    """Texts around one original, many of them just too far from each other to be near copies."""
    rng = random.Random(13)
    base = pseudo_words(rng, 150)
    texts = [" ".join(changed(rng, base, 3 + i % 3)) for i in range(400)]
    sets = [shingle_set(t) for t in texts]
    links = [(i, j) for i, j in combinations(range(len(texts)), 2) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want, confirmed, compared = components(len(texts), links), operator._confirmed, []
    assert 20 < len(set(want)) < 400

    def counted(pairs, sets):
        compared.append(pairs.count())
        return confirmed(pairs, sets)

    monkeypatch.setattr(operator, "_confirmed", counted)
    got = {r.doc_id: r.component_id for r in near_copies(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == want
    assert sum(compared) <= 3 * len(texts)
