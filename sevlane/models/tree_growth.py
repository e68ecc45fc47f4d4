"""Growth of random-forest trees from counts of equal rows.

Rows with equal features and label are counted once, and each tree draws how
often it takes every one of them: Poisson(n) for n equal rows, which is the
same as a Poisson(1) draw for each. Nodes with more different rows than
``ROWS_OF_A_TASK`` are split by histograms that all tasks add up, one level
at a time. The rows of each smaller node then meet in one task, which grows
the rest of its branch. Which features a node tries follows from the seed and
its place, so the trees do not depend on where a node was split.

A node's place is 1 for the root and ``2 i`` and ``2 i + 1`` below place ``i``.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Different rows of a node that one task may hold.
ROWS_OF_A_TASK = 1_000_000

#: Different rows that are worth a task that draws for all trees, and how many such tasks a session may have for fewer rows.
ROWS_OF_A_DRAW = 10_000
LEAST_DRAWS = 32

#: Drawn rows are handed on in batches of about this size.
BATCH_BYTES = 4_000_000

NODES = "tree int, place long, feature int, threshold double, gain double, stats array<double>, n long"


@dataclass
class Growth:
    """What all trees have in common: rules, class ``weights`` and for each feature its ascending ``cuts``."""

    seed: int
    trees: int
    max_depth: int
    min_rows: int
    weights: np.ndarray
    cuts: list[np.ndarray]

    @property
    def bins(self) -> int:
        return max(map(len, self.cuts)) + 1


def cut_points(rows: DataFrame, features: str, bins: int) -> list[np.ndarray]:
    """Where each feature may be split: between all its values, or at ``bins`` quantiles if it has more values."""
    each = rows.select(F.posexplode(features).alias("feature", "x"))
    values = each.distinct()
    many = {r["feature"]: r["count"] > bins for r in values.groupBy("feature").count().collect()}
    few = values.where(F.col("feature").isin([f for f in many if not many[f]])).collect()
    cuts = {f: np.unique([r["x"] for r in few if r["feature"] == f]) for f in many if not many[f]}
    cuts = {f: (x[1:] + x[:-1]) / 2 for f, x in cuts.items()}
    if any(many.values()):
        shares = [k / bins for k in range(1, bins)]
        wide = each.where(F.col("feature").isin([f for f in many if many[f]]))
        cuts |= {r["feature"]: np.unique(r["q"]) for r in wide.groupBy("feature").agg(F.percentile_approx("x", shares).alias("q")).collect()}
    return [cuts[f] for f in sorted(cuts)]


def tried_features(g: Growth, tree: int, places: np.ndarray) -> np.ndarray:
    """The features that each node tries: the square root of their number, rounded up."""
    p = len(g.cuts)
    z = places.astype(np.uint64)[:, None] * np.uint64(p) + np.arange(p, dtype=np.uint64)
    z += np.uint64((g.seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        z = (z ^ (z >> np.uint64(shift))) * np.uint64(factor)
    return np.argsort(z ^ (z >> np.uint64(31)), axis=1)[:, : math.ceil(math.sqrt(p))]


def over_classes(rows: np.ndarray) -> np.ndarray:
    """Sum over the last axis, class by class: numpy is slow along so short an axis."""
    return sum(rows[..., c] for c in range(rows.shape[-1]))


def gini(weighted: np.ndarray) -> np.ndarray:
    total = np.maximum(over_classes(weighted), 1e-100)
    return 1 - over_classes(weighted**2) / total**2


def best_splits(g: Growth, counts: np.ndarray, tried: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature (-1: none), last bin on the left and Gini gain of each node.

    ``counts`` has the rows by node, tried feature, bin and class.
    """
    left = counts.cumsum(2)
    total, left = left[:, :, -1:], left[:, :, :-1]
    right = total - left
    share = over_classes(left * g.weights) / np.maximum(over_classes(total * g.weights), 1e-100)
    gain = gini(total * g.weights) - share * gini(left * g.weights) - (1 - share) * gini(right * g.weights)
    gain[np.minimum(over_classes(left), over_classes(right)) < g.min_rows] = -1.0
    flat = gain.reshape(len(gain), -1)
    if not flat.shape[1]:
        return np.full(len(gain), -1), np.zeros(len(gain), int), np.full(len(gain), -1.0)
    best, nodes = flat.argmax(1), np.arange(len(gain))
    which, cut = np.divmod(best, gain.shape[2])
    found = flat[nodes, best]
    return np.where(found > 1e-12, tried[nodes, which], -1), cut, found


def node_batch(g: Growth, tree: int, places: np.ndarray, feature: np.ndarray, cut: np.ndarray, gain: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Nodes as rows of ``NODES``; ``counts`` has their rows by class."""
    threshold = [g.cuts[f][c] if f >= 0 else 0.0 for f, c in zip(feature.tolist(), cut.tolist(), strict=True)]
    columns = [
        pa.array(np.full(len(places), tree, np.int32)), pa.array(places.astype(np.int64)), pa.array(feature.astype(np.int32)), pa.array(threshold, pa.float64()),
        pa.array(gain), pa.array(list(counts * g.weights), pa.list_(pa.float64())), pa.array(counts.sum(1).astype(np.int64)),
    ]
    return pa.RecordBatch.from_arrays(columns, ["tree", "place", "feature", "threshold", "gain", "stats", "n"])


def grow(g: Growth, tree: int, root: int, x: np.ndarray, label: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
    """All nodes from ``root`` down, level by level, for rows with bins ``x`` that are taken ``n`` times."""
    classes, places, at = len(g.weights), np.array([root]), np.zeros(len(x), np.int64)
    n = n.astype(float)  # as bincount would make it each time
    while len(places):
        m, p = len(places), len(g.cuts)
        counts = np.bincount(at * classes + label, n, m * classes).reshape(m, classes)
        feature, cut, gain = np.full(m, -1), np.zeros(m, int), np.full(m, -1.0)
        if int(places[0]).bit_length() <= g.max_depth:
            tried, flat = tried_features(g, tree, places), x.ravel()
            row, cell = np.arange(0, len(flat), p), at * (g.bins * classes) + label
            cells = [np.bincount(cell + flat.take(row + tried[:, j].take(at)) * np.int64(classes), n, m * g.bins * classes) for j in range(tried.shape[1])]
            feature, cut, gain = best_splits(g, np.stack([c.reshape(m, g.bins, classes) for c in cells], 1), tried)
        yield node_batch(g, tree, places, feature, cut, gain, counts)
        split = feature >= 0
        if not split.all():
            stay = np.flatnonzero(split.take(at))
            x, label, n, at = x.take(stay, 0), label.take(stay), n.take(stay), at.take(stay)
        right = x.ravel().take(np.arange(0, x.size, p) + feature.take(at)) > cut.take(at)
        at = 2 * (np.cumsum(split) - 1).take(at) + right
        places = (2 * places[split][:, None] + np.arange(2)).ravel()


def drawn(g: Growth, batches: Iterator[pa.RecordBatch], above: dict) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each batch of counted rows and each tree: the rows it takes, how often, and the node they have come to.

    ``above`` has feature and cut of each ``(tree, place)`` split so far.
    """
    part = TaskContext.get().partitionId()
    splits: dict[int, list] = {}
    for (tree, place), (feature, cut) in sorted(above.items()):
        splits.setdefault(tree, []).append((place, feature, cut))
    for k, batch in enumerate(batches):
        values = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
        x = np.stack([np.searchsorted(c, values[:, f]) for f, c in enumerate(g.cuts)], 1).astype(np.uint8)
        label, n = (batch.column(i).to_numpy() for i in (1, 2))
        for tree in range(g.trees):
            times = np.random.default_rng([g.seed, tree, part, k]).poisson(n)
            took = times > 0
            mine, place = x[took], np.ones(int(took.sum()), np.int64)
            for node, feature, cut in splits.get(tree, []):
                here = np.flatnonzero(place == node)
                place[here] = 2 * node + (mine[here, feature] > cut)
            yield tree, mine, label[took], times[took], place


def split_together(g: Growth, counted: DataFrame, above: dict, wanted: set) -> list:
    """Counts by feature, bin and class of the ``wanted`` nodes, added up over all tasks, and the best split of each.

    One row a node: ``tree``, ``place``, ``feature``, ``cut``, ``gain``, its rows by
    class, and the different rows left and right of the cut.
    """
    p, classes = len(g.cuts), len(g.weights)
    shape = (p, g.bins, classes + 1)  # the last column counts different rows

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        for tree, x, label, n, place in drawn(g, batches, above):
            for node in np.unique(place).tolist():
                if (tree, node) in wanted:
                    here, total = place == node, sums.setdefault((tree, node), np.zeros(shape))
                    for f in range(p):
                        b = x[here, f].astype(np.int64)
                        total[f, :, :-1] += np.bincount(b * classes + label[here], n[here], g.bins * classes).reshape(g.bins, classes)
                        total[f, :, -1] += np.bincount(b, minlength=g.bins)
        for (tree, node), total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([tree], pa.int32()), pa.array([node]), pa.array([total.tobytes()])], ["tree", "place", "counts"])

    def choose(parts: pd.DataFrame) -> pd.DataFrame:
        tree, place = int(parts["tree"].iloc[0]), int(parts["place"].iloc[0])
        total = sum(np.frombuffer(c).reshape(shape) for c in parts["counts"])
        tried = tried_features(g, tree, np.array([place]))
        feature, cut, gain = (v[0] for v in best_splits(g, total[None, tried[0], :, :-1], tried))
        different = total[max(feature, 0), :, -1]
        return pd.DataFrame([(tree, place, feature, cut, gain, total[0, :, :-1].sum(0), different[: cut + 1].sum(), different[cut + 1 :].sum())])

    sums = counted.mapInArrow(add, "tree int, place long, counts binary")
    found = "tree int, place long, feature int, cut int, gain double, rows array<double>, left_size long, right_size long"
    return sums.groupBy("tree", "place").applyInPandas(choose, found).collect()


def grow_trees(counted: DataFrame, g: Growth, rows_of_a_task: int = ROWS_OF_A_TASK) -> DataFrame:
    """The nodes of all trees as ``NODES``, from rows ``(features, label, n)`` in a fixed layout."""
    spark = counted.sparkSession
    above, done, ready, rows = {}, [], [], 0
    size = counted.count()
    open_nodes = {(tree, 1): size for tree in range(g.trees)}
    while open_nodes:
        large = {node for node, size in open_nodes.items() if size > rows_of_a_task and node[1].bit_length() <= g.max_depth}
        ready += [node for node in open_nodes if node not in large]
        rows += sum(size for node, size in open_nodes.items() if node not in large)
        open_nodes = {}
        for r in split_together(g, counted, above, large) if large else []:
            node = [np.array([r[c]]) for c in ("place", "feature", "cut", "gain")]
            done += node_batch(g, r["tree"], *node, np.array([r["rows"]])).to_pylist()
            if r["feature"] >= 0:
                above[(r["tree"], r["place"])] = (r["feature"], r["cut"])
                open_nodes |= {(r["tree"], 2 * r["place"]): r["left_size"], (r["tree"], 2 * r["place"] + 1): r["right_size"]}
    number = {node: k for k, node in enumerate(ready)}
    # Small branches share a task, as starting one takes longer than growing them.
    tasks = min(len(ready), max(2 * spark.sparkContext.defaultParallelism, rows // rows_of_a_task + 1))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(dealt: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*dealt), (pa.int32(), *[pa.binary()] * 3))], ["branch", "x", "label", "n"])

        dealt, size = [], 0
        for tree, x, label, n, place in drawn(g, batches, above):
            for node in np.unique(place).tolist():
                if (tree, node) in number:
                    here = place == node
                    dealt.append((number[(tree, node)], *(a[here].astype(kind).tobytes() for a, kind in ((x, np.uint8), (label, np.uint8), (n, np.int64)))))
                    size += sum(map(len, dealt[-1][1:]))
            if size > BATCH_BYTES:
                yield batch(dealt)
                dealt, size = [], 0
        if dealt:
            yield batch(dealt)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A partition has every branch whose number leaves its own as the remainder, one after the other.
        found = itertools.groupby((row for batch in batches for row in batch.to_pylist()), lambda row: row["branch"])
        branch, parts = next(found, (None, ()))
        for k in range(TaskContext.get().partitionId(), len(ready), tasks):
            parts = list(parts) if branch == k else []  # a tree that drew no row at all becomes an empty leaf
            x, label, n = (np.frombuffer(b"".join(row[c] for row in parts), kind) for c, kind in (("x", np.uint8), ("label", np.uint8), ("n", np.int64)))
            yield from grow(g, *ready[k], x.reshape(-1, len(g.cuts)), label.astype(np.int64), n)
            if branch == k:
                branch, parts = next(found, (None, ()))

    branches = counted.mapInArrow(deal, "branch int, x binary, label binary, n binary").repartitionById(tasks, F.col("branch") % tasks)
    branches = branches.sortWithinPartitions("branch")
    grown = branches.mapInArrow(finish, NODES)
    return grown.unionByName(spark.createDataFrame(done, NODES)) if done else grown
