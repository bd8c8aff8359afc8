"""Language identification: known words first, shorter and shorter character n-grams after.

Each word adds its log frequency in every language.  A word the model has not seen is scored at
each of its places by the longest known character n-gram that starts there.

Words and n-grams are kept as 64-bit hashes with the languages they occur in, so a model is a few
flat arrays: all words of the labelled sample count, however rare, and their number does not matter
to the driver.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.llm.text import mix, read_corpus, word_hashes

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
GRAM = 4
# Labelled documents to learn from, shared out evenly over the languages.
SAMPLE_DOCUMENTS = 20_000
# Added to every frequency, so that no word rules a language out.
SMOOTHING = 0.1
# N-grams weigh by the square root of their words' frequency, kept to three decimals.
WEIGHT = 1000
TEXTS_AT_ONCE = 1000


def letter_words(text: str) -> list[str]:
    """Lower-cased runs of letters."""
    words = LETTERS.findall(text.lower())
    if all(map(str.isalpha, words)):
        return words
    # Superscript digits and the like count as word characters but are no letters.
    return [part for w in words for part in "".join(c if c.isalpha() else " " for c in w).split()]


def gram_places(words: list[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Every place of the padded words: the word it is in, the characters left there, and the hash
    of the n-gram that starts there, for each size from 1 to ``GRAM``."""
    points = np.frombuffer("".join(f" {w} " for w in words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 2
    word = np.repeat(np.arange(len(words)), lengths)
    left = np.cumsum(lengths)[word] - np.arange(len(points))
    ahead = np.concatenate([points, np.zeros(GRAM, dtype=np.uint32)]).astype(np.uint64)
    codes, code = [], np.zeros(len(points), dtype=np.uint64)
    for size in range(GRAM):
        code = mix(code * np.uint64(0x9E3779B97F4A7C15) + ahead[size : size + len(points)] + np.uint64(size + 1))
        codes.append(code)
    return word, left, codes


@dataclass
class Frequencies:
    """How much more each entry speaks for its languages than for one where it never occurs."""

    keys: np.ndarray
    starts: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, languages: np.ndarray, counts: np.ndarray) -> Frequencies:
        order = np.argsort(keys, kind="stable")
        keys, starts = np.unique(keys[order], return_index=True)
        gains = np.log1p(counts[order] / SMOOTHING).astype(np.float32)
        return cls(keys, np.append(starts, len(order)), languages[order].astype(np.int32), gains)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def add_to(self, scores: np.ndarray, rows: np.ndarray, at: np.ndarray) -> None:
        """Add the gains of the entries ``at`` to the given rows of ``scores``."""
        first, n = self.starts[at], self.starts[at + 1] - self.starts[at]
        entries = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        np.add.at(scores, (np.repeat(rows, n), self.languages[entries]), self.gains[entries])


@dataclass
class LanguageModel:
    """Log frequencies of words and n-grams in the order of ``languages``."""

    languages: list[str]
    prior: np.ndarray
    words: Frequencies
    grams: Frequencies
    # Scores of a word, and of an n-gram of each size, in a language where it never occurs.
    no_word: np.ndarray
    no_gram: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """One row per word and one column per language."""
        at = self.words.find(word_hashes(words))
        scores, known = np.tile(self.no_word, (len(words), 1)), np.flatnonzero(at >= 0)
        self.words.add_to(scores, known, at[known])
        unseen = np.flatnonzero(at < 0)
        if len(unseen):
            scores[unseen] = self._unseen([words[i] for i in unseen])
        return scores

    def _unseen(self, words: list[str]) -> np.ndarray:
        word, left, codes = gram_places(words)
        open_ = left > 1
        scores, places = np.zeros((len(words), len(self.languages))), np.zeros(len(words))
        for size in range(GRAM, 0, -1):
            here = np.flatnonzero(open_ & (left >= size))
            at = self.grams.find(codes[size - 1][here])
            here, at = here[at >= 0], at[at >= 0]
            self.grams.add_to(scores, word[here], at)
            found = np.bincount(word[here], minlength=len(words))
            scores += found[:, None] * self.no_gram[size - 1]
            places += found
            open_[here] = False
        # The n-grams overlap: together they weigh as much as two independent ones.
        return scores * (2 / np.maximum(places, 1))[:, None]

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Most likely language of each text and its posterior probability."""
        counts = [Counter(letter_words(text or "")) if self.languages else {} for text in texts]
        place = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(counts)))}
        rows = self.word_scores(list(place)) if place else None
        names, scores = [], []
        for words in counts:
            if not words:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            own = np.fromiter(map(place.__getitem__, words), dtype=np.int64, count=len(words))
            total = self.prior + np.fromiter(words.values(), dtype=float, count=len(words)) @ rows[own]
            odds = np.exp(total - total.max())
            best = int(odds.argmax())
            names.append(self.languages[best])
            scores.append(float(odds[best] / odds.sum()))
        return names, scores


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = defaultdict(Counter)
        for lang, text in zip(batch["lang"], batch["text"]):
            counts[lang].update(letter_words(text))
        rows = [(lang, w, n) for lang, words in counts.items() for w, n in words.items()]
        yield pd.DataFrame(rows, columns=["lang", "word", "n"]).astype({"n": "int64"})


def _hash_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words (size 0) and their n-grams by hash, with their weight."""
    for batch in batches:
        if not len(batch):
            continue
        words, lang, n = batch["word"].tolist(), batch["lang"].to_numpy(), batch["n"].to_numpy()
        yield pd.DataFrame({"lang": lang, "size": 0, "key": word_hashes(words).view(np.int64), "n": n})
        word, left, codes = gram_places(words)
        weight = np.rint(np.sqrt(n) * WEIGHT).astype(np.int64)
        for size, code in enumerate(codes, 1):
            fits = left >= size
            rows = pd.DataFrame({"lang": lang[word[fits]], "size": size, "key": code[fits].view(np.int64), "n": weight[word[fits]]})
            yield rows.groupby(["lang", "size", "key"], as_index=False)["n"].sum()


def _sample(labelled: DataFrame, size: int) -> tuple[DataFrame, dict[str, int]]:
    """About ``size`` distinct labelled texts, as many of each language if there are enough, and the
    number of rows of each language."""
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().orderBy("lang").collect()}
    if not counts:
        return rows, counts
    shares = {lang: int(min(size / len(counts) / n, 1) * 1_000_000) for lang, n in counts.items()}
    share = F.create_map(*[F.lit(v) for item in shares.items() for v in item])[F.col("lang")]
    return rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share).distinct(), counts


def train_language_model(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` of ``labelled``; rows without either are skipped.

    About ``sample_documents`` distinct texts are read, chosen by a hash of the text and shared out
    evenly over the languages, so that rare ones are learned too.  All their words count.
    """
    sample, documents = _sample(labelled, sample_documents)
    languages = list(documents)
    words = sample.mapInPandas(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    hashed = words.mapInPandas(_hash_words, "lang string, size int, key long, n long")
    table = hashed.groupBy("lang", "size", "key").agg(F.sum("n").alias("n")).toArrow()
    place = {lang: i for i, lang in enumerate(languages)}
    named = table.column("lang").combine_chunks().dictionary_encode()
    lang = np.array([place[name] for name in named.dictionary.to_pylist()], dtype=np.int64)[named.indices.to_numpy()]
    size, n = table.column("size").to_numpy(), table.column("n").to_numpy().astype(float)
    key = table.column("key").to_numpy().view(np.uint64)
    n[size > 0] /= WEIGHT
    totals = np.zeros((GRAM + 1, len(languages)))
    np.add.at(totals, (size, lang), n)
    absent, is_word = np.log(SMOOTHING / (totals + 1)), size == 0
    rows = np.array([documents[name] for name in languages], dtype=float)
    return LanguageModel(
        languages=languages,
        prior=np.log(rows / rows.sum()),
        words=Frequencies.of(key[is_word], lang[is_word], n[is_word]),
        grams=Frequencies.of(key[~is_word], lang[~is_word], n[~is_word]),
        no_word=absent[0],
        no_gram=absent[1:],
    )


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the whole ``text`` alone.

    A null text or one without a letter is ``und`` with score 0.  Repeated rows get the same
    answer.  All other columns pass through unchanged; the new ones replace any of the same name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = docs.drop("lang_pred", "score")
    schema = T.StructType([*rest.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    at, names = rest.columns.index("text"), schema.fieldNames()

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(start, TEXTS_AT_ONCE)
                found, scores = shared.value.predict(batch.column(at).to_pylist())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())], names)

    return rest.mapInArrow(predicted, schema)


def run_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document under ``root``; a quarter of them stay out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus(spark, root, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = train_language_model(docs.where(~F.col("held_out")))
    return predict_language(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
