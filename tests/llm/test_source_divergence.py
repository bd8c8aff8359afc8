"""Source divergence against the SQL statement and a plain Python version."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from ridelens.llm import source_divergence as operator
from ridelens.llm.source_divergence import SOURCE_DIVERGENCE_SQL, merge_price, run_source_divergence, share, source_divergence
from tests.conftest import table_dir
from tests.llm.rows import lower

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows):
    """All rows of the report, for (lang, source, text) ``rows``."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall(lower(text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= 3]
        groups = {s: c for (g, s), c in counts.items() if g == lang}
        groups[None] = sum(groups.values(), Counter())
        p = {s: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept} for s, c in groups.items()}
        for source in groups.keys() - {None}:
            value = lambda t, q: (p[source][t] - p[q][t]) ** 2 // p[q][t]
            pairs = [(sum(value(t, o) for t in kept), o) for o in groups.keys() - {None, source}]
            terms = [(value(t, None), t) for t in kept if groups[source][t] and p[source][t] > p[None][t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, 200)):
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                out += [(lang, source, part, item, v, rank) for rank, (v, item) in enumerate(found[:limit], 1)]
    return sorted(out)


def odd_rows():
    rng = random.Random(3)
    words = ["der", "Die", "das", "é", "É", "naïve", "a1b", "x-y", "𝄞", "_", "İ"] + [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    rows = []
    for _ in range(300):
        source = rng.choice(["hot", "hot", "b", "ä", None, ""])
        rows.append((rng.choice(["en", "de", None]), source, " ".join(words[min(int(rng.expovariate(0.02)), len(words) - 1)] for _ in range(rng.randrange(60)))))
    # Sources without terms, a language without kept terms, and one with a single source.
    return rows + [("en", "mute", None), ("en", "digits", "12 34"), ("xx", "a", "once"), ("xx", "b", None), ("yy", "a", "same same"), ("yy", "a", "same"), ("yy", "a", "same")]


@pytest.mark.parametrize("block_terms", [50_000, 30])
def test_against_plain_version(spark, monkeypatch, block_terms):
    monkeypatch.setattr(operator, "BLOCK_TERMS", block_terms)
    rows = odd_rows()
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 AS term", "2 AS n", "'x' AS block", "'y' AS total")
    got = source_divergence(docs.repartition(4))
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == plain(rows)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_matches_sql(spark, folder):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{table_dir(folder)}/documents.parquet')")
    want = con.sql(SOURCE_DIVERGENCE_SQL).fetchall()
    assert want and sorted(map(tuple, run_source_divergence(spark, table_dir(folder)).collect())) == sorted(want)


def test_shares_of_large_counts_are_exact():
    for count, total in [(0, 1), (10**12, 10**12 + 7), (123_456_789_012, 9 * 10**14), (5, 10**15)]:
        assert int(share(count, total)) == 1 + 10**9 * (count + 1) // total


def test_merge_is_symmetric():
    rng = np.random.default_rng(1)
    for sizes in [(0, 5), (5, 0), (3, 40), (40, 3), (20, 20)]:
        a, b = ((np.sort(rng.choice(60, n, replace=False)), rng.integers(0, 9, n)) for n in sizes)
        forward, backward, terms = merge_price(a, b, 900, 70)
        assert merge_price(b, a, 70, 900) == (backward, forward, terms)
        assert terms == len(set(a[0]) | set(b[0]))
