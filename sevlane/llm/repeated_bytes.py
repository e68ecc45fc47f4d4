"""Find and remove byte strings that occur more than once anywhere in a corpus.

The common-prefix intervals of a suffix array are the strings that repeat. One
array over a whole corpus would move every suffix, so the array is cut into
pieces that share a passage:

1. Of every window of ``span`` bytes the least hash of a short gram names its
   anchor. Equal windows have equal anchors in the same place, so a repeated
   window is found among the passages around equal anchors. A passage is all
   windows of one anchor, about a third of ``span`` more than one window.
2. Anchors are counted by gram. Most grams occur once and are done. If all
   passages around a gram are equal they repeat as a whole.
3. Where they differ, as at both ends of a shared passage, each different
   passage is fetched once. The suffixes of a gram's passages are sorted, and a
   scan with a stack lists the intervals of the common-prefix tree that are
   ``span`` bytes deep. An interval whose strings all follow the same byte is
   left out: the same strings stand in the interval one byte to the left.
   Every other one is a repeat, and all its suffixes are its occurrences.
4. A gram with more than ``MOST_PASSAGES`` different passages is not handled in
   one task: its windows are counted by hash over the cluster instead.

Texts move twice, packed: to fetch passages and to remove repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevlane.llm.common import staged
from sevlane.session import ship_package

GRAM = 32
#: Different passages around one gram that a task sorts together.
MOST_PASSAGES = 10_000
#: Bytes of passages whose suffixes are sorted together, in whole groups.
BLOCK_BYTES = 1_000_000
#: Suffixes whose further bytes are compared together, in whole groups.
BLOCK_SUFFIXES = 100_000
FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
HIGH, LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)


def window_hashes(data: bytes, size: int) -> np.ndarray:
    """A hash of the ``size`` (16 or more) bytes from each position on."""
    a, b, c = FACTORS
    known, hashes = 8, np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)) * a
    while known < size:
        step = min(known, size - known)
        hashes = hashes ^ (hashes >> np.uint64(32))
        hashes = hashes[:-step] * b + hashes[step:] * c
        known += step
    return hashes ^ (hashes >> np.uint64(29))


def anchors(data: bytes, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gram, first window and number of windows of each anchor of a text of ``span`` bytes or more."""
    grams = window_hashes(data, GRAM)
    least = (grams & HIGH) | np.arange(len(grams), dtype=np.uint64)  # the first of equal grams wins
    known, width = 1, span - GRAM + 1
    while known < width:
        step = min(known, width - known)
        least = np.minimum(least[:-step], least[step:])
        known += step
    at = least & LOW
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    return grams[at[first]].view(np.int64), first, np.diff(np.append(first, len(at)))


def common_prefix_intervals(depths: list[int], least: int) -> list[tuple[int, int, int]]:
    """First suffix, last suffix and depth of each interval at least ``least`` deep.

    ``depths[i]`` is the common prefix of suffixes ``i - 1`` and ``i``; the
    scan keeps the open intervals, each deeper than the one below it, on a stack.
    """
    found, stack = [], []
    for i, depth in enumerate([*depths, 0]):
        first = i - 1
        while stack and stack[-1][1] > depth:
            first, inner = stack.pop()
            found.append((first, i - 1, inner))
        if depth >= least and (not stack or stack[-1][1] < depth):
            stack.append((first, depth))
    return found


def repeats(passages: list[bytes], span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal strings of ``span`` or more bytes that occur at least twice in ``passages``, with all occurrences.

    Returns the string's hash, the passage, the start in it and the length of
    each occurrence. A string that reaches a passage's start is reported
    whatever precedes it.
    """
    sizes = np.array([len(p) for p in passages])
    begins = np.cumsum(sizes) - sizes
    data = b"".join(passages) + bytes(span)
    owner = np.repeat(np.arange(len(passages)), np.maximum(sizes - span + 1, 0))
    place = np.arange(len(owner)) - np.searchsorted(owner, np.arange(len(passages)))[owner] + begins[owner]
    hashes = window_hashes(data, span)[place]

    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    group = np.cumsum(np.concatenate([[True], ~same])) - 1
    place, owner = place[order], owner[order]
    raw = np.frombuffer(data, np.uint8)
    before = np.where(place > begins[owner], raw[place - 1].astype(np.int64), -1 - np.arange(len(place)))
    diverse = np.concatenate([[False], same & (before[1:] != before[:-1])])
    wanted = np.bincount(group, diverse)[group] > 0
    group, place, owner, before = group[wanted], place[wanted], owner[wanted], before[wanted]

    found = []
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(group)]])
    blocks = np.unique(cuts[np.searchsorted(cuts, np.arange(0, len(group) + BLOCK_SUFFIXES, BLOCK_SUFFIXES).clip(max=len(group)))])
    words = np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))
    for a, b in zip(blocks, blocks[1:], strict=False):
        start, left = place[a:b], begins[owner[a:b]] + sizes[owner[a:b]] - place[a:b]
        columns = []
        for at in range(0, int(left.max()), 8):
            inside = np.clip(left - at, 0, 8).astype(np.uint64)
            word = words[np.minimum(start + at, len(words) - 1)].astype(np.uint64)
            keep = np.where(inside == 0, np.uint64(0), ~np.uint64(0) << (np.uint64(8) * (np.uint64(8) - np.maximum(inside, np.uint64(1)))))
            columns.append(word & keep)
        order = np.lexsort([left, *columns[: span // 8 - 1 : -1], group[a:b]])
        rows = np.stack(columns)[:, order]
        differ = rows[:, 1:] ^ rows[:, :-1]
        column = np.argmax(differ != 0, 0)
        first = differ[column, np.arange(differ.shape[1])]
        equal_bytes = 8 * column + sum((first < np.uint64(1 << 8 * k)).astype(np.int64) for k in range(1, 8))
        left, start, own, previous = left[order], start[order], owner[a:b][order], before[a:b][order]
        depths = np.minimum(np.where(first == 0, span * 9, equal_bytes), np.minimum(left[1:], left[:-1]))
        intervals = np.array(common_prefix_intervals([0, *depths.tolist()], span), np.int64).reshape(-1, 3)
        changes = np.cumsum(np.concatenate([[0], previous[1:] != previous[:-1]]))
        intervals = intervals[changes[intervals[:, 1]] > changes[intervals[:, 0]]]
        count = intervals[:, 1] - intervals[:, 0] + 1
        of = np.repeat(np.arange(len(intervals)), count)
        member = np.arange(len(of)) - (np.cumsum(count) - count)[of] + intervals[of, 0]
        names = [xxhash.xxh3_64_intdigest(data[s : s + d]) for s, d in zip(start[intervals[:, 0]].tolist(), intervals[:, 2].tolist(), strict=True)]
        found.append((np.array(names, np.uint64).view(np.int64)[of], own[member], start[member] - begins[own[member]], intervals[of, 2]))
    return tuple(np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in range(4))


def packed_texts(df: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, a ``uid`` of key and text, and the packed UTF-8 bytes of each text, a null one as empty."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(3)
        for batch in batches:
            texts = [press.compress((x or "").encode()) for x in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.binary())], ["key", "uid", "packed"])

    rows = df.select(df[key].alias("key"), F.xxhash64(df[key], df[text]).alias("uid"), df[text].alias("text"))
    return rows.mapInArrow(pack, f"key {df.schema[key].dataType.simpleString()}, uid long, packed binary")


def _anchors(df: DataFrame, key: str, text: str, span: int) -> DataFrame:
    """``gram``, ``passage`` (a hash of all windows together), ``uid``, ``start`` and ``length`` of each anchor's passage."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uid, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = (content.as_py() or "").encode()
                if len(data) < span:
                    continue
                grams, first, windows = anchors(data, span)
                lengths = windows + span - 1
                view = memoryview(data)
                hashes = [xxhash.xxh3_64_intdigest(view[s : s + n]) for s, n in zip(first.tolist(), lengths.tolist(), strict=True)]
                columns = [grams, np.array(hashes, np.uint64).view(np.int64), np.full(len(grams), uid), first.astype(np.int32), lengths.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "passage", "uid", "start", "length"])

    texts = df.select(F.xxhash64(df[key], df[text]), df[text])
    return texts.mapInArrow(run, "gram long, passage long, uid long, start int, length int")


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of intervals, as disjoint ones in order that do not touch."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > ends[:-1]])
    return starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)]


def _tree_repeats(passages: DataFrame, span: int, merged: bool) -> DataFrame:
    """``repeat``, ``passage``, ``uid``, ``start`` and ``length`` of the repeats within each gram's passages.

    ``merged`` joins overlapping repeats of a passage, without a ``repeat``,
    and leaves out passages that are known to repeat as a whole.
    """
    columns = ["repeat", "passage", "uid", "start", "length"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, last = [], 0, None

        def search() -> pa.RecordBatch:
            names, uids, bases, several, bodies = (list(x) for x in zip(*rows, strict=True))
            repeat, own, start, length = repeats(bodies, span)
            if merged and len(own):
                single = ~np.array(several)[own]
                own, start, length = own[single], start[single], length[single]
                if len(own):  # passages lie far apart on one line, so one call merges all of them
                    apart = 4 * span
                    first, end = merge_spans(own * apart + start, own * apart + start + length)
                    own, start, length = first // apart, first % apart, end - first
                repeat = np.zeros(len(own), np.int64)
            found = repeat, np.array(names, np.int64)[own], np.array(uids, np.int64)[own], np.array(bases, np.int64)[own] + start, length
            return pa.RecordBatch.from_arrays([pa.array(x) for x in found], columns)

        for batch in batches:
            for gram, *row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if gram != last and size >= BLOCK_BYTES:
                    yield search()
                    rows, size = [], 0
                if gram != last or row[0] != rows[-1][0]:  # a repeated row brings its passage twice
                    rows.append(row)
                    size += len(row[-1])
                last = gram
        if rows:
            yield search()

    ordered = passages.select("gram", "passage", "uid", "start", "several", "body").repartition("gram").sortWithinPartitions("gram", "passage")
    return ordered.mapInArrow(run, "repeat long, passage long, uid long, start long, length long")


def _window_repeats(passages: DataFrame, span: int, merged: bool) -> DataFrame:
    """The same for grams with very many passages: every repeated window by itself, counted over the cluster."""
    windows = passages.dropDuplicates(["gram", "passage"]).select(
        "passage", "uid", "several", "start", "body", F.explode(F.sequence(F.lit(0), F.length("body") - span)).alias("at")
    )
    window = F.substring("body", F.col("at") + 1, F.lit(span))
    hashed = windows.select("passage", "uid", "several", F.xxhash64(window).alias("repeat"), F.xxhash64(F.lit(1), window).alias("more"), (F.col("start") + F.col("at")).cast("long").alias("start"))
    recurring = hashed.groupBy("repeat", "more").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    found = hashed.where("not several") if merged else hashed
    return found.join(recurring, ["repeat", "more"]).select("repeat", "passage", "uid", "start", F.lit(span).cast("long").alias("length"))


def _search(df: DataFrame, key: str, text: str, span: int, most_passages: int, merged: bool) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Passages around grams that occur more than once, the different ones among them, and the repeats inside those."""
    if span < 2 * GRAM:
        raise ValueError(f"span must be {2 * GRAM} or more")
    ship_package(df.sparkSession)
    found = _anchors(df, key, text, span)
    grams = found.groupBy("gram").agg(F.count("*").alias("n"), (F.min("passage") != F.max("passage")).alias("mixed")).where("n > 1").drop("n")
    # written first, so that both sides of the join are shuffled and the many anchors of one gram can be dealt out
    shared = staged(found.join(staged(grams, "grams"), "gram"), "shared")

    counted = shared.where("mixed").groupBy("gram", "passage").agg((F.count("*") > 1).alias("several"), F.min(F.struct("uid", "start", "length")).alias("at"))
    classes = staged(counted.select("gram", "passage", "several", "at.*"), "classes")
    crowded = classes.groupBy("gram").agg((F.count("*") > most_passages).alias("crowded"))
    place = F.struct("gram", "passage", "start", "length", "several", "crowded")
    wanted = classes.join(crowded, "gram").groupBy("uid").agg(F.collect_list(place).alias("wanted"))
    names = ["gram", "passage", "start", "several", "crowded"]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for uid, packed, places in zip(*batch.columns, strict=True):
                data, rows = unpack.decompress(packed.as_py()), places.values
                spans = zip(rows.field("start").to_pylist(), rows.field("length").to_pylist(), strict=True)
                bodies = pa.array([data[s : s + n] for s, n in spans], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([uid.as_py()] * len(rows)), *[rows.field(c) for c in names], bodies], ["uid", *names, "body"])

    texts = packed_texts(df, key, text).join(wanted, "uid").select("uid", "packed", "wanted")
    bodies = texts.mapInArrow(fetch, "uid long, gram long, passage long, start int, several boolean, crowded boolean, body binary")
    if crowded.where("crowded").isEmpty():
        return shared, classes, _tree_repeats(bodies, span, merged)
    bodies = staged(bodies, "passages")
    return shared, classes, _tree_repeats(bodies.where("not crowded"), span, merged).union(_window_repeats(bodies.where("crowded"), span, merged))


def repeated_passages(
    df: DataFrame, key: str = "doc_id", text: str = "text", span: int = 200, most_passages: int = MOST_PASSAGES
) -> DataFrame:
    """All occurrences of strings of ``span`` (64 or more) bytes that repeat within or across texts.

    Columns: ``repeat`` (a hash of the string), ``uid`` (``xxhash64`` of key
    and text), ``start`` and ``length`` in bytes. Longer repeats come as chains
    of overlapping ones, of up to twice ``span`` bytes each. Together they cover
    exactly the bytes of all strings of ``span`` bytes that start in two places
    or more. Repeated rows count as two texts. Null and short texts have none.
    """
    shared, classes, parts = _search(df, key, text, span, most_passages, merged=False)
    start, length = F.col("start").cast("long").alias("start"), F.col("length").cast("long").alias("length")
    whole = shared.where("not mixed").select(F.col("passage").alias("repeat"), "uid", start, length)
    members = shared.where("mixed").select("passage", F.col("uid").alias("member"), F.col("start").alias("base"))
    several = classes.where("several").select(F.col("passage").alias("repeat"), "passage", "uid", start, length)
    first = classes.select("passage", F.col("start").alias("first"))
    inner = parts.union(several).join(first, "passage").join(members, "passage")
    return whole.union(inner.select("repeat", F.col("member").alias("uid"), F.col("base") + F.col("start") - F.col("first"), "length"))


def _repeated_places(df: DataFrame, key: str, text: str, span: int, most_passages: int) -> DataFrame:
    """``uid``, ``start`` and ``length`` of stretches that together cover all repeats."""
    shared, classes, parts = _search(df, key, text, span, most_passages, merged=True)
    several = classes.where("several").select("gram", "passage")
    whole = shared.where("not mixed").unionByName(shared.where("mixed").join(several, ["gram", "passage"], "left_semi"))
    return whole.select("uid", "start", "length").union(parts.select("uid", F.col("start").cast("int"), F.col("length").cast("int")))


def remove_repeats(
    df: DataFrame, key: str = "doc_id", text: str = "text", span: int = 200, most_passages: int = MOST_PASSAGES
) -> DataFrame:
    """Remove from each text every byte of a string of ``span`` bytes that also starts anywhere else.

    One row per row of ``df``: ``key``, ``n_bytes``, ``n_removed``, ``spans``
    (start and end of each removed stretch) and ``kept``, the remaining UTF-8
    bytes. All occurrences go, the first one too; strings are judged on the
    texts as given. Removal may cut a character in two. Null texts count as
    empty. Keys may be null or repeat; other columns are ignored.
    """
    places = _repeated_places(df, key, text, span, most_passages)
    places = places.groupBy("uid").agg(F.collect_set(F.struct("start", "length")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for packed, found in zip(batch.column(1), batch.column(2), strict=True):
                data, gone = unpack.decompress(packed.as_py()), []
                if found.is_valid:
                    starts, lengths = (found.values.field(k).to_numpy() for k in ("start", "length"))
                    gone = list(zip(*[x.tolist() for x in merge_spans(starts, starts + lengths)], strict=True))
                edges = [0, *[x for pair in gone for x in pair], len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                spans.append([{"start": a, "end": b} for a, b in gone])
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.list_(span_type)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_bytes", "n_removed", "spans", "kept"])

    texts = packed_texts(df, key, text).join(places, "uid", "left").select("key", "packed", "places")
    schema = f"key {df.schema[key].dataType.simpleString()}, n_bytes long, n_removed long, spans array<struct<start:bigint,end:bigint>>, kept binary"
    return texts.mapInArrow(cut, schema).withColumnRenamed("key", key)
