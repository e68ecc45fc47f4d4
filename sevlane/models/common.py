"""Helpers shared by the estimators: staging tables, and rows held as arrays."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from sevlane.sources.tables import checkpoint_root

#: Rows of a block of arrays: few enough for what is computed from them to stay in a core's cache.
BLOCK_ROWS = 1_000


def new_stage(spark: SparkSession, name: str) -> str:
    """A folder name below the checkpoint root that no other run uses."""
    return f"{checkpoint_root(spark).rstrip('/')}/sevlane/stage/{name}-{uuid.uuid4().hex[:12]}"


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run named with ``new_stage`` and wrote."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def stage(df: DataFrame, name: str, cache: bool = True) -> DataFrame:
    """Write ``df`` below the checkpoint root and read it back, cached unless told otherwise.

    Iterative fits scan their input many times; the written table cuts the
    lineage (a lost executor re-reads files instead of recomputing splits)
    and the cache keeps the scans in memory.
    """
    spark = df.sparkSession
    path = new_stage(spark, name)
    df.write.mode("errorifexists").parquet(path)
    staged = spark.read.parquet(path)
    if cache:
        staged = staged.cache()
    staged.staged_path = path
    return staged


def release(df: DataFrame) -> None:
    """Uncache a table made by ``stage`` and delete the folder it wrote.

    Only folders that ``stage`` created in this process are removed.
    """
    df.unpersist()
    path = df.__dict__.pop("staged_path", None)
    if path is not None:
        delete(df.sparkSession, path)


def held_as_arrays(rows: DataFrame) -> RDD:
    """Rows of an array of doubles and then numbers, kept as bytes in the layout they have.

    A fit that looks at its rows in every one of many short jobs starts such a job
    far sooner than a query, and ``arrays`` needs no work for a single row.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), BLOCK_ROWS):
                batch = whole.slice(at, BLOCK_ROWS)
                numbers = [c.cast(pa.float64()).to_numpy(zero_copy_only=False) for c in batch.columns[1:]]
                parts = [batch.column(0).flatten().to_numpy(zero_copy_only=False), *numbers]
                yield pa.RecordBatch.from_arrays([pa.array([len(batch)]), pa.array([[c.tobytes() for c in parts]])], ["n", "columns"])

    return rows.mapInArrow(pack, "n long, columns array<binary>").rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK)


def arrays(blocks: Iterable[tuple]) -> Iterator[list[np.ndarray]]:
    """The columns of each block of ``held_as_arrays``: a matrix, then a vector for each number."""
    for n, columns in blocks:
        first, *others = (np.frombuffer(c) for c in columns)
        yield [first.reshape(n, -1), *others]
