"""Structured Streaming jobs over the request and accident-report streams.

All jobs read files with a declared schema, keep their progress in a
checkpoint folder, and write through ``foreachBatch`` into folders named by
batch id. A batch that is replayed after a failure overwrites its own
folder, so a restart neither loses nor repeats rows. ``trigger`` defaults to
``availableNow``: process everything that has arrived, then stop; pass a
processing-time trigger to run continuously.

Redelivered requests are dropped with a streaming ``dropDuplicates`` on
``request_id``; its state holds every request id seen, because copies may
arrive any time later. The RocksDB state store keeps that state
on local disk with checkpointed snapshots, so these jobs select it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevlane import schema as S
from sevlane.models.bundle import Bundle
from sevlane.operators import requests as R
from sevlane.operators.curation import current_versions
from sevlane.operators.response import response_columns


def _read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder, or one file of its folder.

    A file source watches a folder; a single table file is watched through
    its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(spark: SparkSession, query_builder, checkpoint: str, trigger: dict | None):
    """Run a stream until it ends. A query takes the session's settings as they are when it starts."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
    return query


def request_features(accepted: DataFrame) -> DataFrame:
    """The nine request integers as a double feature array, in model order."""
    return accepted.withColumn("features", F.array(*[F.col(k).cast("double") for k in S.REQUEST_KEYS]))


def score_parsed(accepted: DataFrame, bundle: Bundle) -> DataFrame:
    """Responses for accepted requests, each scored by the model it names."""
    scored = bundle.route(request_features(accepted), "model", "features")
    return scored.select(
        "request_id",
        "model",
        *response_columns(model="model", index="prediction", probs="probability"),
    )


RESPONSE_COLUMNS = ["request_id", "model", "severity", "severity_index", "color", "algo", "probabilities"]


def read_batches(spark: SparkSession, path: str, columns) -> DataFrame:
    """Union of all batch folders below ``path`` (the batch column dropped)."""
    return spark.read.parquet(path).select(*columns)


def score_requests_stream(spark: SparkSession, source: str, bundle: Bundle, out: str,
                          trigger: dict | None = None, max_files: int | None = None) -> DataFrame:
    """Score arriving requests; write responses and rejects per batch.

    Returns the responses written so far (all of them once the stream has
    caught up).
    """
    stream = _read_stream(spark, source, S.SCORE_REQUESTS_SCHEMA, max_files)
    parsed = R.dedupe_requests(R.parse_requests(stream))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        accepted, rejects = R.split_rejects(batch)
        rejects.write.mode("overwrite").parquet(f"{out}/rejects/batch={batch_id}")
        score_parsed(accepted, bundle).write.mode("overwrite").parquet(f"{out}/responses/batch={batch_id}")
        batch.unpersist()

    _run(spark, parsed.writeStream.foreachBatch(write), f"{out}/checkpoint", trigger)
    return read_batches(spark, f"{out}/responses", RESPONSE_COLUMNS)


def _overwrite_result(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Complete mode: every batch carries the whole aggregate, so the
        # latest batch folder is the current result.
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def _latest_batch(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    top = df.agg(F.max("batch")).first()[0]
    return df.filter(F.col("batch") == top).drop("batch")


def _hour(column: str):
    """Start of the hour, as local time without a zone (``date_trunc`` would go through the session's)."""
    parts = [F.year(column), F.month(column), F.dayofmonth(column), F.hour(column)]
    return F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))


def request_counts_stream(spark: SparkSession, source: str, out: str, trigger: dict | None = None,
                          max_files: int | None = None, hot_client: str = "ops-console-01") -> DataFrame:
    """Hourly requests, accepted, rejected and hot-client counts, kept current."""
    stream = _read_stream(spark, source, S.SCORE_REQUESTS_SCHEMA, max_files)
    parsed = R.dedupe_requests(R.parse_requests(stream))
    counts = parsed.groupBy(_hour("received_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("error").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("error").isNotNull(), 1)).alias("rejected"),
        F.count(F.when(F.col("client_id") == hot_client, 1)).alias("hot_client"),
    )
    _run(spark, counts.writeStream.outputMode("complete").foreachBatch(_overwrite_result(f"{out}/result")),
         f"{out}/checkpoint", trigger)
    return _latest_batch(spark, f"{out}/result").withColumn(
        "hour_start", F.col("hour_start").cast("timestamp_ntz")
    )


def daily_distinct_clients(spark: SparkSession, source: str, out: str, trigger: dict | None = None,
                           max_files: int | None = None, lg_k: int = 16) -> DataFrame:
    """Per day: exact distinct requests and a sketch estimate of distinct clients.

    Clients are counted with a mergeable HLL sketch (``hll_sketch_agg``) whose
    state per day is bounded by ``2^lg_k`` registers whatever the traffic;
    small days stay in the sketch's exact list mode.
    """
    stream = _read_stream(spark, source, S.SCORE_REQUESTS_SCHEMA, max_files)
    unique = stream.dropDuplicates(["request_id"])
    daily = unique.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.hll_sketch_agg("client_id", lg_k).alias("_sketch")
    )
    _run(spark, daily.writeStream.outputMode("complete").foreachBatch(_overwrite_result(f"{out}/result")),
         f"{out}/checkpoint", trigger)
    result = _latest_batch(spark, f"{out}/result")
    return result.select("day", "requests", F.hll_sketch_estimate("_sketch").alias("clients_approx"))


#: Every so many batches, the table is merged into one base folder.
COMPACT_EVERY = 10


def upsert_accident_reports(spark: SparkSession, source: str, out: str, trigger: dict | None = None,
                            max_files: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Merge arriving report batches into a table keyed by accident, latest wins.

    Each batch is reduced to its latest version per accident and written as
    its own folder. Every ``compact_every`` batches, the last base table and
    the batches after it are merged into a new base, so that a reader merges
    one base and fewer than ``compact_every`` batches however long the stream
    has run. Equal ``ingested_at`` rows are identical, so replaying a batch or
    changing the arrival order leaves the result unchanged.
    """
    stream = _read_stream(spark, source, S.ACCIDENT_REPORTS_SCHEMA, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        current_versions(batch).write.mode("overwrite").parquet(f"{out}/versions/batch={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            merged = read_upserted(batch.sparkSession, out, before=batch_id)
            merged.write.mode("overwrite").parquet(f"{out}/base/upto={batch_id}")

    _run(spark, stream.writeStream.foreachBatch(write), f"{out}/checkpoint", trigger)
    return read_upserted(spark, out)


def _bases(spark: SparkSession, out: str) -> list[int]:
    """Last batch of each completely written base table."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{out}/base/upto=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return [int(f.getPath().getParent().getName().split("=")[1]) for f in found or []]


def read_upserted(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The merged table: the latest version per accident in the last base and the batches after it.

    With ``before``, only bases older than that batch count.
    """
    columns = S.ACCIDENT_REPORTS_SCHEMA.fieldNames()
    last = max((b for b in _bases(spark, out) if before is None or b < before), default=-1)
    versions = spark.read.parquet(f"{out}/versions").where(F.col("batch") > last).select(*columns)
    if last >= 0:
        versions = versions.unionByName(spark.read.parquet(f"{out}/base/upto={last}").select(*columns))
    return current_versions(versions)
