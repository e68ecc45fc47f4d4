"""Where jobs keep their outputs: folders below the shared checkpoint root.

A job's folder is named after the job and a digest of its inputs (paths,
sizes and modification times, read through the Hadoop file system), so a
rerun on unchanged input finds its earlier outputs and stream progress, and
changed input gets a fresh folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from sevlane.sources.tables import checkpoint_root


def _status(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return f"{path}:absent"
    st = fs.getFileStatus(p)
    if st.isDirectory():
        summary = fs.getContentSummary(p)
        return f"{path}:{summary.getLength()}:{summary.getFileCount()}:{st.getModificationTime()}"
    return f"{path}:{st.getLen()}:{st.getModificationTime()}"


def stream_dir(spark: SparkSession, job: str, source: str, *others: str) -> str:
    """Folder of a stream's output and progress.

    A source folder counts by its path, so that the stream goes on where it
    stopped when new files have arrived in it. A single file counts by its
    content, as in ``job_dir``.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(source)
    folder = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()
    params = "|".join([source, *others])
    return job_dir(spark, job, *([] if folder else [source]), params=params)


def input_digest(spark: SparkSession, *paths: str, params: str = "") -> str:
    """Short digest of the inputs' identity and of the job parameters."""
    text = "|".join(_status(spark, p) for p in paths) + "|" + params
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def job_dir(spark: SparkSession, job: str, *inputs: str, params: str = "") -> str:
    """``<checkpoint root>/sevlane/<job>/<digest of inputs>``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/sevlane/{job}/{input_digest(spark, *inputs, params=params)}"


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a job's own folder, in place of its last output there, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
