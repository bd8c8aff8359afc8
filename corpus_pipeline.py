"""From raw documents to padded training batches, one operator a stage.

Each stage takes the documents that the one before it kept and returns them with the same
columns; the last returns them packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.language import UNKNOWN, predict_language, train_language_model
from ridelens.llm.length_buckets import pack_documents, token_estimate
from ridelens.llm.near_copies import keep_one_of_each
from ridelens.llm.repeated_lines import drop_repeated_lines
from ridelens.llm.source_mix import mix_documents
from ridelens.llm.text import read_corpus
from ridelens.sinks.workspace import materialize


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in ``lang`` where it is missing.

    If no document has a ``lang`` to learn from, only those without a letter go.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predict_language(docs, model).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that other documents repeat."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents until each source has its share of words."""
    return mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document to a padded batch."""
    return pack_documents(docs, token_estimate(F.col("text")))


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("length buckets", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``, storing the result of each."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
