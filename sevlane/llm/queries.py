"""Corpus jobs over a folder of tables, one function of ``(spark, folder)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevlane.llm.byte_bpe import round_trip
from sevlane.llm.common import crc_fold, new_folder
from sevlane.llm.decontamination import contamination
from sevlane.llm.language import identify_language, language_samples
from sevlane.llm.neighbours import nearest_neighbours
from sevlane.llm.page_text import extract_text
from sevlane.llm.repeated_bytes import remove_repeats
from sevlane.llm.secrets import calibrate, find_secrets
from sevlane.llm.token_files import read_token_files, write_token_files
from sevlane.llm.toxicity import score_toxicity, train_toxicity
from sevlane.sources.tables import table_path

FOLDS = 5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids as Simple-8b files, then report each document's place in them."""
    path = new_folder(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language; one fold in five is held out of learning."""
    docs = table(spark, folder, "documents")
    samples = language_samples(docs.where(crc_fold("doc_id", FOLDS) != 0))
    return identify_language(docs, samples).select("doc_id", (crc_fold("doc_id", FOLDS) == 0).alias("held_out"), "lang_pred", "score")


def tokenizer_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to byte-level BPE ids, decode them again, and report digests of both."""
    return round_trip(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document stand in windows of ten words of a benchmark item."""
    return contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find credentials in every document, by pattern and by randomness."""
    docs = table(spark, folder, "documents")
    return find_secrets(docs, calibrate(docs))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity; one fold in five is held out of learning."""
    docs = table(spark, folder, "documents")
    model = train_toxicity(docs.where(crc_fold("doc_id", FOLDS) != 0), table(spark, folder, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id",
        (crc_fold("doc_id", FOLDS) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("sentences").alias("n_sentences"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article text of every page."""
    return extract_text(table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Search the ten nearest vectors of every hundredth one among all vectors."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every string of 200 bytes that starts in two places or more, and report a digest of what is left."""
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
