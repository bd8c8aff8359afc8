"""Shared readers and text rules of the corpus operators.

White space is the six ASCII characters space, tab, line feed, vertical tab, form feed and
carriage return; everything between two runs of them is a word.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.sources.tables import table_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_RUN = "[\\x20\\x09-\\x0D]+"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = str.maketrans(UPPER, UPPER.lower())


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``pages``, ``embeddings``) under ``root``."""
    return spark.read.parquet(table_path(root, name))


def free_prefix(*tables: DataFrame) -> str:
    """A run of underscores with which no column of ``tables`` starts, for names of helper columns."""
    prefix = "_"
    while any(c.startswith(prefix) for table in tables for c in table.columns):
        prefix += "_"
    return prefix


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, every other character unchanged."""
    return F.translate(text, UPPER, UPPER.lower())


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def word_hashes(words: list[str]) -> np.ndarray:
    """64-bit hash of each word, each distinct word hashed once."""
    known = {w: xxhash.xxh3_64_intdigest(w.encode("utf-8", "surrogatepass")) for w in set(words)}
    return np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of each run of ``size`` consecutive words; empty if there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    # Windows double in length until two overlapping ones cover the wanted size.
    out, covered = mix(hashes + np.uint64(size)), 1
    while covered < size:
        step = min(covered, size - covered)
        out = mix(out[: len(out) - step] * np.uint64(0x9E3779B97F4A7C15) + mix(out[step:] + np.uint64(step)))
        covered += step
    return out
