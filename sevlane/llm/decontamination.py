"""Benchmark decontamination: find test passages inside training documents.

A window is ``n`` consecutive words of a benchmark item; a shorter item is one
window as a whole. Windows are hashed, every run of words in the documents is
hashed alike and joined with them, and hits are verified word by word. All of
it is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sevlane.llm.common import broadcast_if_small

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same words in text whose A-Z is still in upper case.
CASED_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """Words of a text after lower-casing A-Z: digits, a-z and everything beyond ASCII."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))


def benchmark_windows(benchmark: DataFrame, n: int, item: str = "item_id", text: str = "text") -> DataFrame:
    """``window`` (its words), ``size`` and ``items`` (the ids that hold it) of every distinct window."""
    split = benchmark.select(F.col(item).alias("item"), words(text).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (n - 1), F.lit(1)))
    windows = F.transform(starts, lambda i: F.slice("words", i, n))
    return (
        split.select("item", F.explode(windows).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item").alias("items"))
        .select("window", F.size("window").alias("size"), F.xxhash64("window").alias("hash"), "items")
    )


def find_windows(
    documents: DataFrame, windows: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``start`` (word position from 1), ``size`` and ``items`` of each window in each document.

    The windows go to every executor only while they are few; beyond that the
    hashes of the documents are shuffled to them.
    """
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]  # at most n different ones
    runs = [_hashed_runs(k) for k in sizes] or [F.array().cast("array<struct<start:int,hash:bigint>>")]
    split = documents.select(F.col(key).alias("key"), words(text).alias("words"))
    # The runs are a column of their own, so that explode and join stay in generated code and copy no words.
    # An outer explode keeps the optimizer from filtering on the runs first, which would compute them twice.
    return (
        split.select("key", "words", (F.flatten(F.array(*runs)) if len(runs) > 1 else runs[0]).alias("runs"))
        .select("key", "words", F.explode_outer("runs").alias("run"))
        .select("key", "words", "run.start", "run.hash")
        .join(broadcast_if_small(windows), "hash")
        .where(F.slice("words", F.col("start"), F.col("size")).eqNullSafe(F.col("window")))
        .select("key", "start", "size", "items")
    )


def _hashed_runs(size: int) -> Column:
    """Start and hash of every run of ``size`` words."""
    none = F.array().cast("array<int>")
    starts = F.when(F.size("words") >= size, F.sequence(F.lit(1), F.size("words") - (size - 1))).otherwise(none)
    return F.transform(starts, lambda i: F.struct(i.alias("start"), F.xxhash64(F.slice("words", i, size)).alias("hash")))


def contamination(
    documents: DataFrame, benchmark: DataFrame, n: int = 10, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """How much of each document stands in benchmark items.

    Columns: ``key``, ``n_words``, ``n_hit`` (words inside any window that
    occurs), ``n_items`` (items with such windows), ``items_sha256`` (of their
    ids, sorted as text, with commas between) and ``contaminated``. A null or
    empty text has no words. Items without an id still mark words, but have no
    id to list. Repeated items count once. ``key`` must be unique.
    """
    windows = benchmark_windows(benchmark, n).persist()
    hits = find_windows(documents, windows, key, text)
    # Each hit adds the words that no earlier hit of its document covers.
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end"))))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["end"]), F.lit(0))).alias("n"),
            F.greatest(a["end"], s["end"]).alias("end"),
        ),
        lambda a: a["n"].cast("long"),
    )
    ids = F.array_sort(F.transform(F.array_distinct(F.flatten("items")), lambda i: i.cast("string")))
    found = (
        hits.groupBy("key")
        .agg(spans.alias("spans"), F.collect_set("items").alias("items"))
        .select("key", covered.alias("n_hit"), ids.alias("ids"))
    )
    counted = documents.select(
        F.col(key).alias("key"), F.coalesce(F.regexp_count(text, F.lit(CASED_WORD)), F.lit(0)).cast("long").alias("n_words")
    )
    listed = F.coalesce("ids", F.array().cast("array<string>"))
    hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.join(found, "key", "left").select(
        F.col("key").alias(key),
        "n_words",
        hit.alias("n_hit"),
        F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, n: int = 10, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The documents, with all their columns, in which no benchmark window occurs."""
    hit = find_windows(documents, benchmark_windows(benchmark, n).persist(), key, text).select(F.col("key").alias("_hit")).distinct()
    return documents.join(hit, documents[key] == hit["_hit"], "left_anti")


def remove_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, n: int = 10, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The documents with every word inside a benchmark window taken out of their text.

    Texts that hold no window stay as they are. In the others the words that
    remain, and what stood after each of them, keep their order.
    """
    hits = find_windows(documents, benchmark_windows(benchmark, n).persist(), key, text)
    found = hits.groupBy(F.col("key").alias("_key")).agg(F.collect_set(F.struct("start", "size")).alias("_hits"))
    parts = F.split(F.regexp_replace(text, f"({CASED_WORD})", "\u0001$1"), "\u0001")
    inside = lambda i: F.exists("_hits", lambda h: (i >= h["start"]) & (i < h["start"] + h["size"]))
    kept = F.filter(parts, lambda _, i: ~inside(i))
    joined = documents.join(found, documents[key] == found["_key"], "left")
    changed = F.when(F.col("_hits").isNull(), F.col(text)).otherwise(F.array_join(kept, ""))
    return joined.select(*[changed.alias(c) if c == text else documents[c] for c in documents.columns])
