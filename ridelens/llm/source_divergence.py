"""How differently the sources of a language use words.

Each source of a language has a smoothed share for every term that the language keeps.  Two reports
follow from these shares: how far every source lies from every other one, and which terms a source
uses more than its language does.

Term counts are added up once, before anything is compared.  The kept terms of a language are then
dealt into blocks of bounded size, and a block of one source becomes two arrays: sorted term
numbers and counts.  One task takes one unordered pair of sources and one block, walks the shorter
array through the longer one, and prices shared and one-sided terms in both directions.  Terms that
neither source has all cost the same and are priced by their number.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.text import LOWER_ASCII, read_corpus
from ridelens.sinks.workspace import materialize

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Shares are whole numbers of a billionth.
SCALE_STEPS, STEP = 3, 1000
# Terms that one task holds of a source, and counted entries that a task gathers before it passes them on.
BLOCK_TERMS = 50_000
GATHERED = 1_000_000


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source; a row with an empty term
    stands for every group met."""
    counts, documents = {}, {}

    def gathered() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            seen, size = documents[lang, source], len(terms) + 1
            columns = {
                "lang": pa.repeat(lang, size),
                "source": pa.repeat(source, size),
                "term": pa.array(["", *terms], pa.string()),
                "n": pa.array([0, *terms.values()], pa.int64()),
                "docs": pa.array([0, *map(seen.__getitem__, terms)], pa.int64()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            terms = TERM.findall(text.translate(LOWER_ASCII))
            counts.setdefault((lang, source), Counter()).update(terms)
            documents.setdefault((lang, source), Counter()).update(set(terms))
        if sum(map(len, counts.values())) > GATHERED:
            yield from gathered()
            counts, documents = {}, {}
    yield from gathered()


def share(count: np.ndarray | int, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(10^9 * (count + 1) / total), by long division so that no product overflows."""
    rest, out = np.asarray(count, dtype=np.int64) + 1, 0
    for _ in range(SCALE_STEPS):
        digit, rest = np.divmod(rest * STEP, total)
        out = out * STEP + digit
    return out + 1


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def merge_price(left: tuple, right: tuple, left_total: int, right_total: int) -> tuple[int, int, int]:
    """Price of the terms that either side has, seen from the left and from the right, and their number.

    A side is its sorted term numbers and their counts.
    """
    if len(left[0]) > len(right[0]):
        backward, forward, terms = merge_price(right, left, right_total, left_total)
        return forward, backward, terms
    (short, short_n), (long, long_n) = left, right
    p, q = share(short_n, left_total), share(long_n, right_total)
    p_absent, q_absent = share(0, left_total), share(0, right_total)
    at = np.searchsorted(long, short)
    both = np.flatnonzero(at < len(long))
    both = both[long[at[both]] == short[both]]
    # First as if each term stood on one side only, then the shared ones are put right.
    paired_p, paired_q = np.full(len(short), q_absent), np.full(len(long), p_absent)
    paired_p[both] = q[at[both]]
    alone = np.ones(len(long), dtype=bool)
    alone[at[both]] = False
    forward = price(p, paired_p).sum() + price(paired_q[alone], q[alone]).sum()
    backward = price(paired_p, p).sum() + price(q[alone], paired_q[alone]).sum()
    return int(forward), int(backward), len(short) + int(alone.sum())


def _pair_block(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Prices of one pair of sources over one block; a side without a term there has no row."""
    none = np.empty(0, dtype=np.int64)
    some = (left if len(left) else right).iloc[0]
    sides = [(side["ids"].iloc[0], side["counts"].iloc[0]) if len(side) else (none, none) for side in (left, right)]
    forward, backward, terms = merge_price(*sides, int(some["total_a"]), int(some["total_b"]))
    return pd.DataFrame({"lang": [some["lang"]], "a": [some["a"]], "b": [some["b"]], "forward": [forward], "backward": [backward], "terms": [terms]})


def _share(count: str, total: str) -> str:
    return f"(1 + cast(({count} + 1) as decimal(20, 0)) * {STEP**SCALE_STEPS} div ({total}))"


def _kept_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """``lang``, ``source``, ``term`` and ``n`` of all kept terms, ``lang_n`` over all sources, and
    ``first`` on one row of each term; an empty term stands for each group."""
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    # One shuffle by language and term serves the sums by source and those over all sources.
    summed = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    whole = Window.partitionBy("lang", "term")
    first = (F.row_number().over(whole.orderBy("source")) == 1) & (F.col("term") != "")
    summed = summed.select("lang", "source", "term", "n", F.sum("n").over(whole).alias("lang_n"), F.sum("docs").over(whole).alias("lang_docs"), first.alias("first"))
    return materialize(summed.where((F.col("term") == "") | (F.col("lang_docs") >= min_documents)).drop("lang_docs"), "kept-terms")


def _blocks(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Sorted term numbers (``ids``) and ``counts`` of each source and block of its language's terms."""
    sizes = groups.groupBy("lang").agg(F.ceil(F.max("kept_terms") / BLOCK_TERMS).alias("blocks"))
    dealt = terms.join(sizes, "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks").cast("int"))
    numbered = dealt.withColumn("id", F.dense_rank().over(Window.partitionBy("lang", "block").orderBy("term")))
    blocks = numbered.groupBy("lang", "block", "source").agg(F.array_sort(F.collect_list(F.struct("id", "n"))).alias("terms"))
    return materialize(blocks.selectExpr("lang", "block", "source", "terms.id AS ids", "terms.n AS counts"), "term-blocks")


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (the other source) and ``value`` of every ordered pair."""
    a, b = (groups.select("lang", F.col("source").alias(s), F.col("total").alias(f"total_{s}"), *(["kept_terms"] if s == "a" else [])) for s in "ab")
    pairs = a.join(b, "lang").where("a < b")
    blocks = _blocks(terms, groups)
    task = ["lang", "a", "b", "block"]
    sides = []
    for side in "ab":
        placed = blocks.withColumnRenamed("source", side).join(pairs, ["lang", side])
        sides.append(placed.select(*[F.col(c).alias(c) for c in (*task, "ids", "counts", "total_a", "total_b")]))
    merged = sides[0].groupBy(*task).cogroup(sides[1].groupBy(*task)).applyInPandas(_pair_block, "lang string, a string, b string, forward long, backward long, terms long")
    priced = merged.groupBy("lang", "a", "b").agg(*[F.sum(c).alias(c) for c in ("forward", "backward", "terms")])
    p, q = _share("0", "total_a"), _share("0", "total_b")
    rows = pairs.join(priced, ["lang", "a", "b"], "left").selectExpr(
        "lang", "a", "b", "coalesce(forward, 0) AS forward", "coalesce(backward, 0) AS backward",
        "kept_terms - coalesce(terms, 0) AS absent", f"if(kept_terms = 0, 1, {p}) AS p", f"if(kept_terms = 0, 1, {q}) AS q",
    )
    both = F.expr(
        "inline(array(struct(a AS source, b AS item, forward + absent * ((p - q) * (p - q) div q) AS value),"
        " struct(b AS source, a AS item, backward + absent * ((p - q) * (p - q) div p) AS value)))"
    )
    return rows.select("lang", both)


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms typical of each source.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1 per source and
    part, highest value first, ties by item).  In part ``pair`` the item is another source of the
    language and all are listed; in part ``term`` it is a term that the source uses more than the
    language as a whole, and the ``top_terms`` first are listed.

    Terms are runs of letters A-Z, lower-cased, and of characters beyond ASCII.  A language keeps
    those in at least ``min_documents`` of its documents.  Null text, language and source count as
    empty.  Rows that repeat are documents of their own; a source without terms is compared like any
    other; no rows give no rows.
    """
    kept = _kept_terms(docs, min_documents)
    by_lang = kept.groupBy("lang").agg(F.sum("n").alias("lang_sum"), F.count_if("first").alias("kept_terms"))
    groups = kept.groupBy("lang", "source").agg(F.sum("n").alias("n")).join(by_lang, "lang")
    groups = groups.selectExpr("lang", "source", "n + kept_terms AS total", "lang_sum + kept_terms AS lang_total", "kept_terms")
    groups = materialize(groups, "term-groups")
    terms = kept.where("term <> ''")
    typical = (
        terms.where("n > 0")
        .join(groups, ["lang", "source"])
        .selectExpr("lang", "source", "term AS item", f"{_share('n', 'total')} AS p", f"{_share('lang_n', 'lang_total')} AS q")
        .where("p > q")
        .selectExpr("lang", "source", "'term' AS part", "item", "(p - q) * (p - q) div q AS value")
    )
    distances = _pairs(terms, groups).selectExpr("lang", "source", "'pair' AS part", "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return distances.withColumn("rank", F.row_number().over(order)).unionByName(ranked)


def run_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Distances between sources and their typical terms for all documents under ``root``."""
    return source_divergence(read_corpus(spark, root, "documents"))


# The same reports as DuckDB SQL over the view ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents
),
words AS (SELECT id, lang, source, unnest(terms) AS term FROM texts),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 3),
groups AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
  SELECT g.lang, g.source, k.term, count(w.id) AS n, any_value(k.n) AS lang_n
  FROM groups g JOIN kept k USING (lang) LEFT JOIN words w ON w.lang = g.lang AND w.source = g.source AND w.term = k.term
  GROUP BY ALL
),
shares AS (
  SELECT lang, source, term, n,
         1 + 1000000000::HUGEINT * (n + 1) // (sum(n) OVER (PARTITION BY lang, source) + count(*) OVER (PARTITION BY lang, source)) AS p,
         1 + 1000000000::HUGEINT * (lang_n + 1) // (sum(lang_n) OVER (PARTITION BY lang, source) + count(*) OVER (PARTITION BY lang, source)) AS q
  FROM counts
),
valued AS (
  SELECT g.lang, g.source, 'pair' AS part, o.source AS item, coalesce(sum((a.p - b.p) * (a.p - b.p) // b.p), 0) AS value
  FROM groups g JOIN groups o ON g.lang = o.lang AND g.source <> o.source
  LEFT JOIN shares a ON a.lang = g.lang AND a.source = g.source
  LEFT JOIN shares b ON b.lang = o.lang AND b.source = o.source AND b.term = a.term
  GROUP BY ALL
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM valued)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank
FROM ranked WHERE part = 'pair' OR rank <= 200
"""
