"""Near-duplicate documents: Jaccard join of word n-grams with adaptive multi-match prefixes.

A document's set holds its distinct runs of five words.  All sets are sorted rarest token first.
Two similar sets then share a token within a short prefix, and ``m`` tokens within a prefix that
is ``m - 1`` longer.  Documents whose prefix meets many others get the longer prefix and must
share more of it before their sets are compared.

The join works on distinct sets, and in steps that keep groups of copies from pairing off:

1. A set with more than a fifth of its tokens found nowhere else has no partner and leaves.
2. Each remaining set is compared with the most central holder of its prefix tokens.  A group of
   copies thereby hangs together by one link each.
3. Large families of sets that share much of their prefixes but are not all similar are compared in
   blocks, which return links, not pairs.
4. The prefix join only pairs sets that are not linked yet and did not meet in a block.

The result is exact: links are confirmed on whole sets, and no partner is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.components import connected_components
from ridelens.llm.text import LOWER_ASCII, WORD, free_prefix, read_corpus, window_hashes, word_hashes
from ridelens.sinks.workspace import materialize

SHINGLE_WORDS = 5
# Similarity is SHARED of every WHOLE tokens in the union: 4 of 5, or 0.8.
SHARED, WHOLE = 4, 5
# Tokens counted to find sets without a partner; more than a fifth, or none could be told.
COUNTED_SHARE = 0.3
TOKEN_BITS = 40
MAX_MATCHES = 6
FILTER_BITS = 2**24
# Comparing two whole sets costs about as much as this many prefix rows.
COMPARE_COST = 20
# Sets that meet around one centre are a family.  Larger ones are compared in blocks, in which so many
# sets and tokens meet; each turn picks other centres.
FAMILY_SETS = 64
FAMILY_TURNS = 2
BLOCK_SETS = 500
BLOCK_TOKENS = 4096


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words, or of the whole text if it is shorter."""
    words = word_hashes(WORD.findall(text.translate(LOWER_ASCII))) if text else np.empty(0, dtype=np.uint64)
    return np.unique(window_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else words


def _set_key(tokens: np.ndarray) -> int | None:
    return int(np.int64(xxhash.xxh3_64_intdigest(tokens.tobytes()) - 2**63)) if len(tokens) else None


def _set_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Key and size of each document's set, and the tokens with the smallest hashes."""
    shift, limit = np.uint64(64 - TOKEN_BITS), np.uint64(int(COUNTED_SHARE * 2**64))
    for batch in batches:
        keys, sizes, counted = [], [], []
        for text in batch["text"]:
            tokens = shingles(text if isinstance(text, str) else None)
            keys.append(_set_key(tokens))
            sizes.append(len(tokens))
            counted.append((tokens[: np.searchsorted(tokens, limit)] >> shift).astype(np.int64))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "set_key": pd.array(keys, dtype="Int64"), "n_shingles": sizes, "counted": counted})


def _full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(text) for text in batch["text"]]
        own = [_set_key(s) == key for s, key in zip(sets, batch["set_key"])]
        yield pd.DataFrame({"set_key": batch["set_key"], "n": [len(s) for s in sets], "tokens": [s.view(np.int64) for s in sets]})[own]


def shared_needed(n: Column, m: Column) -> Column:
    """Tokens that sets of ``n`` and ``m`` tokens must share to be similar."""
    return F.ceil(SHARED * (n + m) / F.lit(SHARED + WHOLE))


def _own_tokens(sets: DataFrame) -> DataFrame:
    """How many of its counted tokens a set shares with no other (``holder``, ``own``)."""
    tokens = sets.select(F.explode("counted").alias("token"), F.col("set_key").alias("holder"))
    single = tokens.groupBy("token").agg(F.min("holder").alias("holder"), F.max("holder").alias("other")).where("holder = other")
    return single.groupBy("holder").agg(F.count(F.lit(1)).alias("own"))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar."""
    left = sets.select(F.col("set_key").alias("a"), F.col("n").alias("n_a"), F.col("tokens").alias("tokens_a"))
    right = sets.select(F.col("set_key").alias("b"), F.col("n").alias("n_b"), F.col("tokens").alias("tokens_b"))
    shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return pairs.join(left, "a").join(right, "b").where(shared >= shared_needed(F.col("n_a"), F.col("n_b"))).select("a", "b")


def _prefixes(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sets reduced to tokens that others hold too, and the prefix rows of each set.

    Prefix rows: ``token``, ``set_key``, ``n``, ``place`` (from 1, in the order of all tokens by
    frequency) and ``matches``, the number of prefix tokens a partner must share.
    """
    rows = sets.select("set_key", "n", F.explode("tokens").alias("token"))
    frequent = rows.groupBy("token").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    ranked = materialize(
        rows.join(frequent, "token").groupBy("set_key", "n").agg(F.array_sort(F.collect_set(F.struct("df", "token"))).alias("ranked")),
        "near-copy-sets",
    )
    shared = ranked.select("set_key", "n", F.col("ranked.token").alias("tokens"))
    own = F.col("n") - F.size("ranked")
    spare = F.col("n") - F.ceil(F.col("n") * SHARED / WHOLE)
    # Against a set of equal size, a prefix for m matches meets s rows and leaves s / m sets to compare at most.
    equal = F.col("n") - shared_needed(F.col("n"), F.col("n"))
    matches = F.expr(
        f"array_min(transform(sequence(1, cast(least({MAX_MATCHES}, n) as int)), m -> struct("
        "aggregate(slice(ranked, 1, cast(greatest(equal + m - own, 0) as int)), 0D, (s, t) -> s + t.df)"
        f" * (1 + {COMPARE_COST} / m) as cost, m))).m"
    )
    prefix = F.expr("slice(ranked, 1, cast(greatest(spare + matches - own, 0) as int))")
    rows = (
        ranked.withColumn("own", own)
        .withColumn("spare", spare)
        .withColumn("equal", equal)
        .withColumn("matches", matches)
        .select("set_key", "n", "own", "matches", F.posexplode(prefix).alias("at", "item"))
        .select(F.col("item.token").alias("token"), "set_key", "n", (F.col("own") + F.col("at") + 1).cast("int").alias("place"), "matches")
    )
    return shared, materialize(rows, "near-copy-prefixes")


def _texts_of(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``set_key`` and ``text`` of the documents in ``keys``, moving few other texts.

    A bitmap of hashed ids, of ``FILTER_BITS`` bits whatever the input, is broadcast first.  It
    holds back most texts that have no key; the join then decides.
    """
    slot = f"pmod(xxhash64(doc_id), {FILTER_BITS}L)"
    marks = keys.groupBy(F.expr(f"{slot} div 64").alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast({slot} % 64 as int))")).alias("bits"))
    rows = docs.select("doc_id", "text").join(F.broadcast(marks), F.expr(f"{slot} div 64 = word"))
    return rows.where(F.expr(f"shiftright(bits, cast({slot} % 64 as int)) & 1 = 1")).select("doc_id", "text").join(keys, "doc_id").select("set_key", "text")


def _centres(rows: DataFrame, order: Column) -> DataFrame:
    """For each set the ``centre`` of most of its prefix tokens: the first holder by ``order``."""
    central = rows.groupBy("token").agg(F.min(F.struct(order.alias("order"), "set_key"))["set_key"].alias("centre"))
    votes = rows.join(central, "token").groupBy("set_key", "centre").agg(F.count(F.lit(1)).alias("votes"))
    # A set votes for another one before itself.
    best = F.max(F.struct((F.col("centre") != F.col("set_key")).alias("other"), "votes", "centre"))
    return votes.groupBy("set_key").agg(best["centre"].alias("centre"))


def _grouped(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with the ``group`` that ``links`` put each set in, for tokens that several groups hold."""
    group = connected_components(links).select(F.col("node").alias("set_key"), F.col("component").alias("found"))
    grouped = rows.join(group, "set_key", "left").withColumn("group", F.coalesce("found", "set_key")).drop("found")
    grouped = materialize(grouped, "near-copy-prefixes")
    mixed = grouped.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high").select("token")
    return materialize(grouped.join(mixed, "token"), "near-copy-prefixes")


def linked_in_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that connect all similar sets of one block, at most one a set."""
    n, keys = rows["n"].to_numpy(), rows["set_key"].to_numpy()
    holder = np.repeat(np.arange(len(rows)), rows["tokens"].map(len))
    _, token, holders = np.unique(np.concatenate(rows["tokens"].to_numpy()), return_inverse=True, return_counts=True)
    shared = np.zeros((len(rows), len(rows)), dtype=np.float32)
    token, holder = token[holders[token] > 1], holder[holders[token] > 1]
    order = np.argsort(token, kind="stable")
    token, holder = token[order], holder[order]
    for low in range(0, len(holders), BLOCK_TOKENS):
        here = slice(*np.searchsorted(token, [low, low + BLOCK_TOKENS]))
        held = np.zeros((len(rows), BLOCK_TOKENS), dtype=np.float32)
        held[holder[here], token[here] - low] = 1
        shared += held @ held.T
    similar = (SHARED + WHOLE) * shared.astype(np.int64) >= SHARED * (n[:, None] + n)
    np.fill_diagonal(similar, True)
    group, last = np.arange(len(rows)), None
    while last is None or (group != last).any():
        last, group = group, np.where(similar, group, len(rows)).min(axis=1)
    return pd.DataFrame({"a": keys, "b": keys[group]})[keys != keys[group]]


def _compared_in_blocks(families: DataFrame, sets: DataFrame) -> DataFrame:
    """Links within each of the ``families`` (``set_key``, ``family``, ``size``), two parts at a time."""
    parts = F.ceil(F.col("size") / BLOCK_SETS)
    dealt = families.withColumn("part", F.pmod(F.xxhash64("set_key"), parts)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    dealt = dealt.select("set_key", "family", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    return dealt.join(sets, "set_key").groupBy("family", "low", "high").applyInPandas(linked_in_block, "a long, b long")


def similar_sets(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar sets of ``keys`` (``set_key``, ``doc_id``)."""
    texts = _texts_of(docs, keys)
    sets, prefixes = _prefixes(materialize(texts.mapInPandas(_full_sets, "set_key long, n int, tokens array<long>"), "near-copy-sets"))
    # The holder with the fewest tokens before a shared one is the least changed of its group.
    stars = _centres(prefixes, F.col("place")).where("set_key <> centre").select(F.col("set_key").alias("a"), F.col("centre").alias("b"))
    links = materialize(_confirmed(stars, sets), "near-copy-links")
    rows = _grouped(prefixes, links)
    for turn in range(FAMILY_TURNS):
        chosen = _centres(rows, F.xxhash64("set_key", F.lit(turn))).withColumnRenamed("centre", "family")
        large = chosen.groupBy("family").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > FAMILY_SETS)
        families = materialize(chosen.join(large, "family").select("set_key", "family", "size"), "near-copy-families")
        links = links.union(materialize(_compared_in_blocks(families, sets), "near-copy-links"))
        rows = rows.join(families.select("set_key", F.col("family").alias(f"family{turn}")), "set_key", "left")
    rows = _grouped(rows.drop("group"), links)
    families = [f"family{turn}" for turn in range(FAMILY_TURNS)]
    x, y = (rows.select("token", *[F.col(c).alias(f"{c}_{s}") for c in ("set_key", "n", "place", "matches", "group", *families)]) for s in "xy")
    need, matches = shared_needed(F.col("n_x"), F.col("n_y")), F.least("matches_x", "matches_y")
    for family in families:
        x = x.withColumn(f"{family}_x", F.coalesce(f"{family}_x", F.lit(0)))
    pairs = (
        x.join(y, "token")
        .where("group_x <> group_y and (n_x < n_y or n_x = n_y and set_key_x < set_key_y)")
        .where(" and ".join(f"{family}_x <> coalesce({family}_y, 1)" for family in families))
        .where((F.col("place_x") <= F.col("n_x") - need + matches) & (F.col("place_y") <= F.col("n_y") - need + matches))
        .where(F.col("n_x") >= need)
        .groupBy("set_key_x", "set_key_y", matches.alias("matches"))
        .agg(F.count(F.lit(1)).alias("shared"))
        .where("shared >= matches")
        .select(F.col("set_key_x").alias("a"), F.col("set_key_y").alias("b"))
    )
    return links.union(_confirmed(pairs, sets))


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document.

    Documents are linked when their sets of five-word runs have a Jaccard similarity of at least
    0.8; a component is all that links reach, named by its smallest id.  Texts are compared with
    A-Z lower-cased.  A text of fewer than five words is one run; a null text or one without words
    has an empty set and is linked with nothing.  Rows that repeat an id are documents like any
    other; a null id takes part but names no component.  Other columns of ``docs`` are not read.
    """
    schema = "doc_id long, set_key long, n_shingles long, counted array<long>"
    sets = materialize(docs.select("doc_id", "text").mapInPandas(_set_rows, schema), "near-copy-keys")
    keys = sets.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    open_keys = keys.join(_own_tokens(sets), F.col("set_key") == F.col("holder"), "left").where(F.coalesce("own", F.lit(0)) <= F.col("n") - F.ceil(F.col("n") * SHARED / WHOLE))
    links = similar_sets(docs, materialize(open_keys.select("set_key", "doc_id"), "near-copy-keys"))
    components = connected_components(links)
    named = keys.join(components, F.col("set_key") == F.col("node"), "left").select("set_key", "doc_id", F.coalesce("component", "set_key").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = named.join(smallest, "component").select("set_key", "component_id")
    rows = sets.select("doc_id", "n_shingles", "set_key").join(found, "set_key", "left")
    return rows.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: of each component, the document with the smallest id stays.

    Documents are told apart by id and text, so an id may repeat with other texts, and a null id
    is one like any other but the last to stay.  Of rows that repeat both id and text, one stays.
    """
    # Absent values are marked, as the hash passes over them.
    mark = F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")
    name = f"{free_prefix(docs)}mark"
    marked = docs.withColumn(name, mark)
    found = near_copies(marked.select(F.col(name).alias("doc_id"), "text"))
    component = found.groupBy(F.col("doc_id").alias(name)).agg(F.min("component_id").alias("component"))
    ids = marked.groupBy(name).agg(F.min("doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", name))[name]
    stays = component.join(ids, name).groupBy("component").agg(first.alias(name)).select(name)
    return marked.join(stays, name, "left_semi").dropDuplicates([name]).select(*docs.columns)


def run_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The near-copy component of every document under ``root``."""
    return near_copies(read_corpus(spark, root, "documents"))
