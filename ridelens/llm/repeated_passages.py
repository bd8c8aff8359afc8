"""Repeated passages: seed on winnowed anchors, extend, and keep repeats over the length threshold.

Every window of ``MIN_WORDS`` words names one of its short word runs as its anchor, always the
one with the smallest hash, so equal windows name equal anchors.  Documents meet on their
anchors.  There each anchor is extended both ways by comparing the windows around it; what
repeats grows together into maximal passages.  Only hashes travel, one row per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.text import WORD, mix, read_corpus, window_hashes, word_hashes
from ridelens.sinks.workspace import materialize

MIN_WORDS = 35
ANCHOR_WORDS = 8
HASH_BYTES = 6


def window_anchors(hashes: np.ndarray, size: int) -> np.ndarray:
    """For each window of ``size`` words, the position of its anchor (the last of equal ones)."""
    runs = mix(window_hashes(hashes, ANCHOR_WORDS))
    span = size - ANCHOR_WORDS + 1
    views = np.lib.stride_tricks.sliding_window_view(runs, span)
    # Blocks bound the memory of very long texts.
    found = [views[i : i + 4096, ::-1].argmin(axis=1) for i in range(0, len(views), 4096)]
    return np.arange(len(views)) + span - 1 - np.concatenate(found)


def _anchor_rows(size: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, mark, text in zip(batch["doc_id"], batch["text_mark"], batch["text"]):
                words = word_hashes(WORD.findall(text))
                if len(words) < size:
                    continue
                anchors = window_anchors(words, size)
                runs = window_hashes(words, ANCHOR_WORDS)
                packed = window_hashes(words, size).view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
                # Windows with the same anchor are neighbours.
                starts = np.flatnonzero(np.diff(anchors, prepend=-1))
                ends = np.append(starts[1:], len(anchors))
                for s, e in zip(starts.tolist(), ends.tolist()):
                    out.append((int(runs[anchors[s]].view(np.int64)), doc_id, mark, s, packed[s * HASH_BYTES : e * HASH_BYTES]))
            yield pd.DataFrame(out, columns=["anchor", "doc_id", "text_mark", "start", "windows"])

    return rows


def _repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Windows seen before in this partition, merged into runs of neighbouring starts.

    All windows of an anchor are in one partition.  Of each distinct window only the first
    place is remembered, until a second one turns up.
    """
    seen = np.empty(0, dtype=np.uint64)
    first = {name: np.empty(0, dtype=np.int64) for name in ("doc_id", "text_mark", "start")}
    for batch in batches:
        lengths = batch["windows"].map(len).to_numpy() // HASH_BYTES
        if not len(lengths):
            continue
        raw = np.frombuffer(b"".join(batch["windows"]), dtype=np.uint8).reshape(-1, HASH_BYTES)
        wide = np.zeros((len(raw), 8), dtype=np.uint8)
        wide[:, :HASH_BYTES] = raw
        anchor = np.repeat(batch["anchor"].to_numpy(dtype=np.int64).view(np.uint64), lengths)
        window = mix(wide.view(np.uint64).ravel() ^ mix(anchor))
        within = np.arange(len(window)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        place = {name: np.repeat(batch[name].to_numpy(dtype=np.int64), lengths) for name in first}
        place["start"] = place["start"] + within
        # The remembered places come first, so a stable sort keeps them ahead of this batch.
        keys = np.concatenate([seen, window])
        place = {name: np.concatenate([first[name], place[name]]) for name in first}
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        new = np.append(True, keys[1:] != keys[:-1])
        repeated = ~new | np.append(keys[1:] == keys[:-1], False)
        hit = {name: v[order][repeated] for name, v in place.items()}
        yield _merged(hit)
        seen, first = keys[new], {name: v[order][new] for name, v in place.items()}


def _merged(hit: dict[str, np.ndarray]) -> pd.DataFrame:
    """Runs of consecutive window starts, one row each."""
    order = np.lexsort((hit["start"], hit["text_mark"], hit["doc_id"]))
    doc_id, mark, start = (hit[name][order] for name in ("doc_id", "text_mark", "start"))
    if not len(start):
        return pd.DataFrame({"doc_id": doc_id, "text_mark": mark, "first": start, "last": start})
    fresh = np.append(True, (doc_id[1:] != doc_id[:-1]) | (mark[1:] != mark[:-1]) | (start[1:] > start[:-1] + 1))
    ends = np.append(np.flatnonzero(fresh)[1:] - 1, len(start) - 1)
    return pd.DataFrame({"doc_id": doc_id[fresh], "text_mark": mark[fresh], "first": start[fresh], "last": start[ends]})


def repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Repeated word ranges per document: ``doc_id``, ``text_mark`` and ``spans``, an array of
    (``first``, ``last``) window starts; ``last`` + ``min_words`` is the end, exclusive.

    Ranges may touch or overlap.
    """
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("text_mark"), "text")
    rows = texts.mapInPandas(_anchor_rows(min_words), "anchor long, doc_id long, text_mark long, start int, windows binary")
    found = rows.repartition("anchor").mapInPandas(_repeats, "doc_id long, text_mark long, first int, last int")
    return found.groupBy("doc_id", "text_mark").agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def _cut(min_words: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, spans in zip(batch["text"], batch["_spans"]):
                words = WORD.findall(text) if isinstance(text, str) else []
                gone = np.zeros(len(words), dtype=bool)
                for span in spans if spans is not None else ():
                    gone[span["first"] : span["last"] + min_words] = True
                counts.append(len(words))
                removed.append(int(gone.sum()))
                texts.append(" ".join([w for w, g in zip(words, gone.tolist()) if not g] if removed[-1] else words))
            yield batch.drop(columns="_spans").assign(text=texts, n_words=counts, n_removed=removed)

    return rows


def cut_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``text`` (words outside repeated passages, joined by one space), ``n_words``
    and ``n_removed`` of each document.

    A passage of at least ``min_words`` words is cut wherever it stands if it occurs twice or
    more, in one document or several; passages are judged on the input, not on what is left.
    A null text has no words.  Rows with a null id are returned uncut and repeat nothing.  Rows that
    repeat a document's id and text are copies like any other: both lose the text.
    """
    spans = materialize(repeated_spans(docs, min_words), "passage-spans")
    spans = spans.select(F.col("doc_id").alias("_id"), "text_mark", F.col("spans").alias("_spans"))
    rows = docs.select("doc_id", "text").join(spans, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("text_mark")), "left")
    return rows.select("doc_id", "text", "_spans").mapInPandas(_cut(min_words), "doc_id long, text string, n_words long, n_removed long")


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document under ``root``: word counts and the digest of the text that stays."""
    cut = cut_repeated_passages(read_corpus(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
