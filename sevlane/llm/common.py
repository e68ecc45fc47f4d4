"""Helpers shared by the corpus operators: staged tables and bounded broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevlane.sources.tables import checkpoint_root

#: Setting that deletes a query's shuffle files as soon as it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Rows of a few numbers each that every executor can hold at once.
BROADCAST_ROWS = 1_000_000


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name below the shared checkpoint root that no other run uses."""
    return f"{checkpoint_root(spark).rstrip('/')}/sevlane/corpus/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return the written table.

    The table cuts the lineage: when an executor is lost, later steps read
    files again instead of computing the text work anew. ``release`` deletes
    the table once nothing reads it any more. ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")  # nothing reads the shuffle files of a finished write
    try:
        df.write.options(**options).parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    written = spark.read.schema(df.schema).parquet(path)
    written.staged_path = path
    return written


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` if it has at most ``rows`` rows, else leave the join to a shuffle.

    ``df`` should be cheap to count, such as a staged table, and have
    narrow rows.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def crc_fold(key: str, folds: int):
    """Fold of a document: unsigned crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds
