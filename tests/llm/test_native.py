"""Exact copies, repeated lines, source mix and length buckets against plain Python."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelens.llm.exact_copies import exact_copies
from ridelens.llm.length_buckets import bucket_bounds, pack_documents, rounded_length, token_estimate
from ridelens.llm.main_text import extract_main_text
from ridelens.llm.near_copies import keep_one_of_each
from ridelens.llm.repeated_lines import drop_repeated_lines
from ridelens.llm.source_mix import mix_documents, mixed_sizes, source_targets
from tests.llm.rows import documents, lower, words

TEXTS = ["a  b", "a b", None, "", " ", "\n\t", "a b ", "A b", "a b", "é x", "é x", "x" * 50_000, "x" * 50_000]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies(spark, weak):
    docs = documents(spark, TEXTS).withColumn("body", F.lit(1)).withColumn("content_hash", F.lit("x"))
    got = exact_copies(docs, content_hash=lambda c: F.length(c)) if weak else exact_copies(docs)
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    want = {(i, norm.index(t), norm.count(t), norm.index(t) == i, sha(t)) for i, t in enumerate(norm)}
    assert {tuple(r) for r in got.collect()} == want


def test_exact_copies_repeated_and_null_ids(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    got = exact_copies(rows).collect()
    assert len(got) == 5
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in got if r.kept) == [(0, 0, 1), (1, 1, 4)]
    assert exact_copies(rows.limit(0)).count() == 0


def drop_lines(texts):
    """Each document's kept lines, for ids 0, 1, ..."""
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    gone = {k: max(v) for k, v in holders.items() if len(v) >= 5}
    return [[x for x in (t or "").split("\n") if gone.get(key(x), i) == i] for i, t in enumerate(texts)]


def test_repeated_lines(spark):
    rng = random.Random(3)
    shared = ["Ünder the terms of this made-up licence, line %02d." % i for i in range(8)]
    texts = [None, "", "\n", shared[0], "\n".join(["x"] * 70 + [shared[0], shared[0].upper().replace("Ü", "Ü")])]
    for _ in range(60):
        lines = [rng.choice(["", " ", "short", "\t" + rng.choice(shared) + " ", rng.choice(shared).upper(), f"own {rng.random()} " + "z" * 40]) for _ in range(rng.randrange(150))]
        texts.append("\n".join(lines))
    docs = documents(spark, texts).withColumn("hash", F.lit(1)).withColumn("keep", F.lit("x")).withColumn("pos", F.lit(2))
    got = drop_repeated_lines(docs)
    assert set(docs.columns) < set(got.columns)
    want = {(i, len((t or "").split("\n")), len((t or "").split("\n")) - len(k), "\n".join(k)) for i, (t, k) in enumerate(zip(texts, drop_lines(texts)))}
    assert {tuple(r) for r in got.select("doc_id", "n_lines", "n_dropped", "text").collect()} == want
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def fill(sizes, total, weights, most):
    """Share by weight, cut off at the limit and share the excess again until none is above."""
    target, open_ = {}, dict(zip(sizes, weights))
    while open_:
        level = (total - sum(target.values())) / sum(open_.values())
        over = [s for s, w in open_.items() if level * w > most * sizes[s]]
        if not over:
            return target | {s: level * w for s, w in open_.items()}
        target |= {s: float(most * sizes[s]) for s in over}
        for s in over:
            del open_[s]
    return target


def test_source_targets(spark):
    rng = random.Random(5)
    for n in (1, 2, 3, 7, 30):
        sizes = {f"s{i:02d}": rng.choice([0, 1, 10, 1000, 5000]) + i for i in range(n)}
        got = {r.source: r.target for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
        want = fill(sizes, 1.5 * sum(sizes.values()), itertools.cycle((5, 2, 1)), 2)
        assert got == pytest.approx(want)


def test_source_mix(spark):
    rng = random.Random(6)
    texts = [None, "", " \t"] + ["w " * rng.choice([1, 5, 50, 300]) for _ in range(900)]
    docs = documents(spark, texts, sources=("a", "b", "a", None, "ä", "a", "z", "a", "c", "")).withColumn("size", F.lit(9)).withColumn("hash", F.lit(9))
    rows = mixed_sizes(docs).collect()
    assert sorted((r.doc_id, r.size) for r in rows) == [(i, len(words(t))) for i, t in enumerate(texts)]
    source = {r.doc_id: r.source for r in docs.collect()}
    taken, total, target = Counter(), Counter(), {}
    for r in rows:
        assert 0 <= r.copies <= 2
        taken[source[r.doc_id]] += r.size * r.copies
        total[source[r.doc_id]] += r.size
        target[source[r.doc_id]] = (r.target, r.source_size)
    order = sorted(total, key=lambda s: (s is None, s or ""))
    want = fill({s: total[s] for s in order}, 1.5 * sum(total.values()), itertools.cycle((5, 2, 1)), 2)
    for s in order:
        assert target[s] == (pytest.approx(want[s]), total[s])
        assert abs(taken[s] - want[s]) <= 150
    assert sorted(rows) == sorted(mixed_sizes(docs.repartition(7)).collect())
    copies = {r.doc_id: r.copies for r in rows if r.size}
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({k: v for k, v in copies.items() if v})
    assert mixed_sizes(docs.limit(0)).count() == 0


def test_bucket_bounds_are_optimal():
    rng = random.Random(7)
    for _ in range(30):
        lengths = np.array(sorted(rng.sample(range(1, 60), 9)))
        counts = np.array([rng.randrange(1, 20) for _ in lengths])
        pad = lambda bounds: sum(c * min(b - x for b in bounds if b >= x) for x, c in zip(lengths, counts))
        best = min(pad((*some, lengths[-1])) for some in itertools.combinations(lengths[:-1], 2))
        assert pad(bucket_bounds(lengths, counts, 3)) == best


def test_length_buckets(spark):
    rng = random.Random(8)
    lengths = [None, 0, -3, 70_000] + [rng.choice([1, 3, 40, 500, 600, 3000]) + rng.randrange(9) for _ in range(3000)]
    docs = spark.createDataFrame([(i % 2500, n) for i, n in enumerate(lengths)], "doc_id long, n long").withColumn("slot", F.lit("x"))
    rows = pack_documents(docs, F.col("n"), buckets=6, token_budget=10_000).collect()
    assert len(rows) == len(lengths)
    batches = defaultdict(list)
    for r in rows:
        assert r.n_tokens == max(r.n or 0, 0) <= r.padded_length
        batches[r.batch_id].append(r)
    for batch in batches.values():
        assert len({r.padded_length for r in batch}) == 1
        assert len(batch) == 1 or len(batch) * batch[0].padded_length <= 10_000
        assert sorted(r.slot for r in batch) == list(range(len(batch)))
    assert len({r.padded_length for r in rows}) <= 6
    assert pack_documents(docs.limit(0), F.col("n")).count() == 0


def test_copies_go_to_different_batches(spark):
    docs = spark.range(100).selectExpr("id % 50 AS doc_id", "500 AS n")
    slots = pack_documents(docs, F.col("n"), token_budget=10_000).select("doc_id", "batch_id")
    assert slots.distinct().count() == 100


def test_any_extra_columns_pass_through(spark):
    """Columns named like helpers keep their values, large numbers beside nulls included."""
    names = ["_id", "_mark", "_copies", "_shard", "__mark", "_lines", "_rows", "text_mark", "copies", "hash"]
    large = F.when(F.col("doc_id") != 1, F.col("doc_id") + 2**60 + 1)
    shared = "one line that every one of these documents holds"
    docs = documents(spark, [f"{shared}\nonly {i} has this" for i in range(8)]).select("*", *[large.alias(n) for n in names])
    pages = docs.withColumn("html", F.concat(F.lit("<p>"), "text"))
    want = {r.doc_id: tuple(r)[1:] for r in docs.select("doc_id", *names).collect()}
    results = [
        drop_repeated_lines(docs),
        mix_documents(docs),
        pack_documents(docs, F.length("text")),
        keep_one_of_each(docs),
        extract_main_text(pages),
    ]
    for result in results:
        assert set(docs.columns) <= set(result.columns)
        rows = result.select("doc_id", *names).collect()
        assert rows and all(want[r.doc_id] == tuple(r)[1:] for r in rows)


def test_rounded_length_and_estimate(spark):
    got = {r.id: r.n for r in spark.range(0, 5000).select("id", rounded_length(F.col("id")).alias("n")).collect()}
    assert all(got[i] == max(i, 1) for i in range(513)) and all(i <= got[i] <= i * 1.004 + 1 for i in got)
    row = spark.createDataFrame([("Über 42, ok?", None)], "a string, b string").select(token_estimate(F.col("a")), token_estimate(F.col("b"))).first()
    assert tuple(row) == (6, 0)
