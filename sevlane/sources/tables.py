"""Declared-schema readers for the raw tables.

Schemas are fixed in code and never inferred. Column pruning and filters still
reach the Parquet scan, because the declared schema only fixes types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sevlane import schema as S


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_accident_reports(spark: SparkSession, path: str) -> DataFrame:
    """Raw accident report versions, as loaded (copies and revisions included)."""
    return spark.read.schema(S.ACCIDENT_REPORTS_SCHEMA).parquet(path)


def read_score_requests(spark: SparkSession, path: str) -> DataFrame:
    """Raw scoring requests, redelivered copies included."""
    return spark.read.schema(S.SCORE_REQUESTS_SCHEMA).parquet(path)


def read_prediction_log(spark: SparkSession, path: str) -> DataFrame:
    """Stored model predictions on labelled accidents."""
    return spark.read.schema(S.PREDICTION_LOG_SCHEMA).parquet(path)


def read_casualty_records(spark: SparkSession, path: str) -> DataFrame:
    """People hurt in accidents, with their outcome once it is known."""
    return spark.read.schema(S.CASUALTY_RECORDS_SCHEMA).parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream progress and model bundles below
    it. Raises when the session names none, because a machine-local folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    return root
