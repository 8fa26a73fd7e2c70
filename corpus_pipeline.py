"""From crawled documents to token ids: the stages of the training-text pipeline.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is written
and read again as the next stage's ``docs``. All but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.llm import bpe, decontamination, language_id, near_duplicates, personal_data
from trapline.llm.storage import read, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognisable language; without any labels to learn from, only those without letters."""
    return language_id.keep_identified(docs, language_id.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    copies = near_duplicates.near_duplicates(docs).filter("not kept")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    overlap = decontamination.benchmark_overlap(docs, read(spark, root, "benchmark"))
    return docs.join(overlap.filter("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data, and terms that disclose it, in every text."""
    return personal_data.redact(docs, personal_data.find_personal_data(docs))


def encode_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text, with their count."""
    encoded = bpe.encode_documents(docs, bpe.tokenizer_source())
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("personal_data", hide_personal_data),
    ("tokens", encode_text),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name)
    return docs
