"""Prepare a text corpus: known language, one of each near duplicate, no benchmark leaks, no secrets, token counts.

Each stage takes the documents its predecessor kept and returns documents of
the same columns; the last one returns each document's tokenization instead.
``run`` writes every stage's result to the shared checkpoint folder, so a lost
executor never costs more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevlane.llm.byte_bpe import round_trip
from sevlane.llm.common import staged
from sevlane.llm.decontamination import drop_contaminated
from sevlane.llm.language import keep_known_languages, language_samples
from sevlane.llm.near_duplicates import keep_one_of_each
from sevlane.llm.queries import table, tokenizer_path
from sevlane.llm.secrets import calibrate, redact_secrets


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in any language."""
    return keep_known_languages(docs, language_samples(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of every secret; ``n_chars`` follows the text."""
    clean = redact_secrets(docs, calibrate(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every document and check that its ids decode to its text."""
    return round_trip(docs, tokenizer_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", near_duplicates),
    ("benchmark_leaks", benchmark_leaks),
    ("secrets", secrets),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
