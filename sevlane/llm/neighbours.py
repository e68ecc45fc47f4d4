"""Approximate nearest neighbours with a forest of random-projection trees.

Trees are fitted on a bounded sample; every row is then indexed by walking
down all of them. A query visits the leaves nearest to it over all trees in
one shared priority queue, ordered by how far it would have to cross splits.
All rows in a visited leaf are candidates and are ranked by exact distance.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sevlane.session import ship_package


@dataclass
class Tree:
    """A full binary tree: node ``i`` splits by ``planes[i]`` at ``cuts[i]`` into ``2i+1`` and ``2i+2``."""

    planes: np.ndarray
    cuts: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf (from 0) of each vector."""
        node = np.zeros(len(vectors), np.int64)
        for _ in range((len(self.cuts) + 1).bit_length() - 1):
            side = np.einsum("ij,ij->i", vectors, self.planes[node]) > self.cuts[node]
            node = 2 * node + 1 + side
        return node - len(self.cuts)


def fit_tree(sample: np.ndarray, depth: int, rng: np.random.Generator) -> Tree:
    """Split the sample at the median along a random direction, ``depth`` times."""
    planes, cuts = np.zeros((2**depth - 1, sample.shape[1])), np.zeros(2**depth - 1)
    groups = [np.arange(len(sample))]
    for i in range(len(cuts)):
        own = groups[i]
        direction = rng.standard_normal(sample.shape[1])
        planes[i] = direction / np.linalg.norm(direction)
        along = sample[own] @ planes[i]
        cuts[i] = np.median(along) if len(own) else 0.0
        groups += [own[along <= cuts[i]], own[along > cuts[i]]]
    return Tree(planes, cuts)


def search_leaves(forest: list[Tree], query: np.ndarray, visits: int, held: np.ndarray, least: int) -> np.ndarray:
    """For each tree and leaf whether ``query`` visits it, nearest first.

    It visits ``visits`` leaves in all, and more until those of one tree have
    ``least`` rows or none is left. ``held`` counts the rows by tree and leaf.
    """
    seen = np.zeros((len(forest), len(forest[0].cuts) + 1), bool)
    sides = [t.planes @ query - t.cuts for t in forest]
    queue = [(0.0, t, 0) for t in range(len(forest))]
    met = np.zeros(len(forest), np.int64)
    while queue and (visits > 0 or met.max() < least):
        far, t, node = heapq.heappop(queue)
        while node < len(sides[t]):
            margin = float(sides[t][node])
            heapq.heappush(queue, (max(far, abs(margin)), t, 2 * node + 1 + (margin <= 0)))
            node = 2 * node + 1 + (margin > 0)
        seen[t, node - len(sides[t])] = True
        met[t] += held[t, node - len(sides[t])]
        visits -= 1
    return seen


def usable(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``v`` of the rows whose vector is complete, finite and not all zero."""
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists("v", lambda x: x != 0)
    return df.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v")).where(F.col("v").isNotNull() & fine)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    trees: int = 16,
    depth: int = 8,
    visited: float = 0.1,
    sample: int = 10_000,
    block: int = 2_000,
    seed: int = 7,
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``, by Euclidean distance.

    Columns: ``query_id``, ``rank`` (from 1), ``key`` and ``score`` (the
    distance, in double precision); ties go to the smaller key. A row is no
    neighbour of its own key. Each query visits the share ``visited`` of all
    leaves, and more if they have too few rows. Rows whose vector is null,
    zero, incomplete or not of the commonest length take no part. Queries go to the rows in blocks
    of about ``block``; every row is indexed.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows, asked = usable(vectors, key, vector), usable(queries, key, vector)
    kind = vectors.schema[key].dataType.simpleString()
    result = f"query_id {kind}, id {kind}, score double"
    lengths = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if not lengths:
        return spark.createDataFrame([], f"query_id {kind}, rank int, {key} {kind}, score double")
    rows, asked = rows.where(F.size("v") == lengths["size"]), asked.where(F.size("v") == lengths["size"])
    rng = np.random.default_rng(seed)
    points = np.array([r.v for r in rows.orderBy(F.xxhash64("id"), "id").limit(sample).collect()])
    forest = spark.sparkContext.broadcast([fit_tree(points, depth, rng) for _ in range(trees)])
    visits = max(trees, round(visited * trees * 2**depth))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros((trees, 2**depth), np.int64)
        for batch in batches:
            if batch.num_rows:
                own += [np.bincount(t.leaves(_matrix(batch.column(0))), minlength=2**depth) for t in forest.value]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(own.size)), pa.array(own.ravel())], ["leaf", "n"])

    held = np.zeros(trees * 2**depth, np.int64)
    for r in rows.select("v").mapInArrow(count, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).collect():
        held[r.leaf] = r.n
    held = held.reshape(trees, -1)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                seen = [np.packbits(search_leaves(forest.value, q, visits, held, k + 1)).tobytes() for q in _matrix(batch.column(1))]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(seen, pa.binary())], ["id", "v", "seen"])

    planned = asked.mapInArrow(visit, f"id {kind}, v array<double>, seen binary").persist()
    blocks = max(1, -(-planned.count() // block))

    def against(part: int) -> DataFrame:
        own = planned.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == part).collect()
        shared = spark.sparkContext.broadcast([(r.id, np.array(r.v), bytes(r.seen)) for r in own])

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                ids, points = batch.column(0).to_numpy(zero_copy_only=False), _matrix(batch.column(1))
                leaves = [t.leaves(points) for t in forest.value]
                found = []
                for query, v, seen in shared.value:
                    open_leaves = np.unpackbits(np.frombuffer(seen, np.uint8)).reshape(trees, -1).astype(bool)
                    near = ids != query
                    near &= np.logical_or.reduce([o[leaf] for o, leaf in zip(open_leaves, leaves, strict=True)])
                    at = np.flatnonzero(near)
                    far = np.sqrt(((points[at] - v) ** 2).sum(1))
                    best = np.lexsort((ids[at], far))[:k]
                    found.append((np.full(len(best), query), ids[at[best]], far[best]))
                if found:
                    columns = [np.concatenate(x) for x in zip(*found, strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "id", "score"])

        return rows.mapInArrow(search, result)

    found = against(0)
    for part in range(1, blocks):
        found = found.union(against(part))
    order = Window.partitionBy("query_id").orderBy("score", "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
