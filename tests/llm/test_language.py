"""Language identification: held-out accuracy on the test tables and odd texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ridelens.llm.language import letter_words, predict_language, run_language, train_language_model
from tests.conftest import table_dir
from tests.llm.rows import documents


def test_held_out_accuracy(spark):
    root = table_dir("sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang", F.length("text").alias("n"))
    rows = run_language(spark, root).join(docs, "doc_id").where("held_out and lang is not null and n > 20").collect()
    assert len(rows) > 150
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    known = [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "de"), ("x", None)] * 5
    model = train_language_model(spark.createDataFrame(known, "text string, lang string"))
    assert model.languages == ["de", "en"]
    texts = [None, "", "12 ²½ !?", "the dogs", "Hunde und", "the " * 100_000, "日本", "the " + "x" * 100_000]
    docs = documents(spark, texts).withColumn("score", F.lit("x"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict_language(docs, model).collect()}
    assert [got[i][0] for i in range(6)] == ["und", "und", "und", "en", "de", "en"]
    assert got[0][1] == 0 and got[6][0] in ("de", "en") and got[7][0] == "en"
    assert predict_language(docs.limit(0), model).count() == 0


def test_text_without_spaces_counts_whole(spark):
    known = [("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 5
    model = train_language_model(spark.createDataFrame(known, "text string, lang string"))
    assert model.predict(["derhundunddiekatze" * 3 + "thecatandthedog" * 40])[0] == ["en"]


def test_no_labels(spark):
    docs = documents(spark, ["some text"])
    model = train_language_model(docs.withColumn("lang", F.lit(None).cast("string")))
    assert [r.lang_pred for r in predict_language(docs, model).collect()] == ["und"]


def plain_scores(known, text):
    """Posterior of each language by the same backoff, stated on dictionaries."""
    words, grams = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for t, lang in set(known):
        words[lang].update(letter_words(t))
    for lang, counts in words.items():
        for w, n in counts.items():
            for size in range(1, 5):
                for i in range(len(w) + 3 - size):
                    grams[size][lang][f" {w} "[i : i + size]] += math.sqrt(n)
    found = {}
    for lang, counts in words.items():
        total = math.log(sum(k == lang for _, k in known) / len(known))
        for w in letter_words(text):
            if any(w in c for c in words.values()):
                total += math.log((counts[w] + 0.1) / (sum(counts.values()) + 1))
                continue
            padded, parts = f" {w} ", []
            for i in range(len(padded) - 1):
                for size in range(min(4, len(padded) - i), 0, -1):
                    g = padded[i : i + size]
                    if any(g in c for c in grams[size].values()):
                        parts.append(math.log((grams[size][lang][g] + 0.1) / (sum(grams[size][lang].values()) + 1)))
                        break
            total += 2 * sum(parts) / max(len(parts), 1)
        found[lang] = total
    top = max(found.values())
    odds = {lang: math.exp(v - top) for lang, v in found.items()}
    return {lang: v / sum(odds.values()) for lang, v in odds.items()}


def test_scores_against_plain_backoff(spark):
    rng = random.Random(8)
    letters = {"aa": "abcde ", "bb": "cdefg ", "cc": "aegh\u00e9 "}
    made_up = lambda lang, n: "".join(rng.choice(letters[lang]) for _ in range(n))
    known = [(made_up(lang, rng.randrange(5, 60)), lang) for lang in ("aa", "aa", "bb", "cc") for _ in range(12)]
    model = train_language_model(spark.createDataFrame(known, "text string, lang string"))
    for text in [made_up(rng.choice(["aa", "bb", "cc"]), rng.randrange(2, 12)) for _ in range(150)]:
        names, scores = model.predict([text])
        if letter_words(text):
            want = plain_scores(known, text)
            assert scores[0] == pytest.approx(max(want.values()), rel=1e-3) == pytest.approx(want[names[0]], rel=1e-3)


def test_rare_language_is_learned(spark):
    common = [(f"the cat number {chr(97 + i % 26)}{chr(97 + i // 26)} and the dog", "en") for i in range(600)]
    rare = [("der Hund und die Katze", "de"), ("die Maus und der Hund", "de")]
    model = train_language_model(spark.createDataFrame(common + rare, "text string, lang string"), sample_documents=40)
    assert model.predict(["die Katze und die Maus", "the dog and the cat"])[0] == ["de", "en"]


def test_other_columns_pass_unchanged(spark):
    big = 2**60 + 1
    docs = spark.createDataFrame([("the cat", big, "x"), ("der Hund", None, None)], "text string, number long, lang_pred string").coalesce(1)
    model = train_language_model(spark.createDataFrame([("the cat", "en"), ("der Hund", "de")], "text string, lang string"))
    assert [(r.number, r.lang_pred) for r in predict_language(docs, model).collect()] == [(big, "en"), (None, "de")]
