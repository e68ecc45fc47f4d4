"""Token-id files: whole texts as Simple-8b words, in ascending key order.

A token file is a Parquet folder. Each row is a block of whole documents:
their keys, how many ids each has, the packed words, and the word offset of
every run of 256 ids. Spark's writer commits the folder, so a lost executor
leaves no half-written block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevlane.llm import simple8b
from sevlane.llm.byte_bpe import codec, read_tokenizer
from sevlane.session import ship_package

#: Ids after which a block ends, always at the end of a document.
BLOCK_IDS = 200_000


def write_token_files(
    df: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Write the ids of each whole text and ``end_id`` after it, in ascending order of ``key``.

    A null text counts as empty. Rows that repeat a key follow one another in
    order of their texts. Columns other than ``key`` and ``text`` are ignored.
    """
    ship_package(df.sparkSession)
    content = df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    kind = df.schema[key].dataType.simpleString()
    schema = (
        f"part int, block int, start long, n_ids long, keys array<{kind}>, n_tokens array<int>, "
        "words binary, run_offsets array<int>"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, start, block = codec(content.value), TaskContext.get().partitionId(), 0, 0
        end = np.array([end_id], "<u4")
        keys, ids, size = [], [], 0

        def packed() -> pa.RecordBatch:
            words, offsets = simple8b.encode(np.concatenate([x for pair in ids for x in (pair, end)]))
            row = [part, block, start, size, keys, [len(x) + 1 for x in ids], words.astype("<u8").tobytes(), offsets]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(key_type), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int32())]
            names = ["part", "block", "start", "n_ids", "keys", "n_tokens", "words", "run_offsets"]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], names)

        for batch in batches:
            key_type = batch.schema.field(0).type
            for k, x in zip(batch.column(0).to_pylist(), own.encode(batch.column(1).to_pylist()), strict=True):
                keys.append(k)
                ids.append(x)
                size += len(x) + 1
                if size >= BLOCK_IDS:
                    yield packed()
                    keys, ids, start, size, block = [], [], start + size, 0, block + 1
        if keys:
            yield packed()

    ordered = df.select(key, text).repartitionByRange(key).sortWithinPartitions(key, text)
    ordered.mapInArrow(run, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Read token files back: one row per document with its place and a digest of its ids.

    Columns: ``key``, ``start`` (ids of all documents before it),
    ``n_tokens`` (with the end id) and ``ids_crc32`` (unsigned crc32 of its
    ids as little-endian unsigned 32-bit integers).
    """
    ship_package(spark)
    blocks = spark.read.parquet(path)
    sizes = {r.part: r.n for r in blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()}
    before, total = {}, 0
    for part in sorted(sizes):  # one number for each written partition
        before[part], total = total, total + sizes[part]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = simple8b.decode(np.frombuffer(row["words"], "<u8")).astype("<u4")
                n = np.array(row["n_tokens"], np.int64)
                ends = np.cumsum(n)
                data = memoryview(ids.tobytes())
                crcs = [zlib.crc32(data[4 * (e - k) : 4 * e]) for e, k in zip(ends.tolist(), n.tolist(), strict=True)]
                starts = before[row["part"]] + row["start"] + ends - n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["keys"], batch.schema.field("keys").type.value_type), pa.array(starts), pa.array(n), pa.array(crcs, pa.int64())],
                    ["key", "start", "n_tokens", "ids_crc32"],
                )

    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    read = blocks.select("part", "start", "keys", "n_tokens", "words")
    return read.mapInArrow(run, f"key {kind}, start long, n_tokens long, ids_crc32 long").withColumnRenamed("key", key)
