"""Tree growth: the same trees wherever a node is split, and trees without rows."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from sevlane.models.forest import ForestParams, fit_forest, predict_forest
from sevlane.models.tree_growth import Growth, cut_points, grow_trees
from sevlane.session import ship_package


def _nodes(df):
    return {(r["tree"], r["place"]): (r["feature"], r["threshold"], round(r["gain"], 9), [round(s, 6) for s in r["stats"]], r["n"]) for r in df.collect()}


def test_nodes_split_by_all_tasks_or_by_one_are_the_same(spark):
    ship_package(spark)
    rng = np.random.default_rng(5)
    rows = [([float(v) for v in rng.integers(0, 9, 4)] + [float(rng.normal())], int(rng.integers(0, 3)), int(rng.integers(1, 6))) for _ in range(800)]
    counted = spark.createDataFrame(rows, "features array<double>, label int, n long").repartition(3, "features").sortWithinPartitions("features", "label").cache()
    g = Growth(1, 6, 7, 2, np.array([1.0, 0.5, 2.0]), cut_points(counted, "features", 16))
    assert [len(c) for c in g.cuts] == [8, 8, 8, 8, 15]
    whole = _nodes(grow_trees(counted, g))
    assert max(place for _, place in whole) >= 64
    assert _nodes(grow_trees(counted, g, rows_of_a_task=60)) == whole


def test_every_tree_exists_when_there_are_few_rows(spark):
    df = spark.createDataFrame([(1, [0.0], 0), (2, [1.0], 1)], "accident_id long, features array<double>, label int")
    model = fit_forest(df, ForestParams(num_trees=40, max_depth=3))
    assert model.getNumTrees == 40
    sums = predict_forest(model, df).select(F.aggregate("probability", F.lit(0.0), lambda a, x: a + x)).collect()
    assert all(abs(s[0] - 1) < 1e-9 for s in sums)


def test_few_rows_are_not_dealt_to_many_tasks(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [float(v) for v in rng.integers(0, 6, 3)], int(rng.integers(0, 3))) for i in range(300)]
    df = spark.createDataFrame(rows, "accident_id long, features array<double>, label int")
    usual, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for parts in ("32", "70"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            found.append(fit_forest(df, ForestParams(num_trees=5, max_depth=4)).toDebugString.split("\n", 1)[1])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert found[0] == found[1]


def test_equal_features_go_through_the_trees_once(spark, monkeypatch):
    rows = [(i, [float(i % 4)] if i % 5 else [7.0], int(i % 4 > 1)) for i in range(100)]
    df = spark.createDataFrame(rows, "accident_id long, features array<double>, label int")
    model = fit_forest(df, ForestParams(num_trees=5, max_depth=3))
    seen, transform = [], RandomForestClassificationModel.transform
    monkeypatch.setattr(RandomForestClassificationModel, "transform", lambda m, rows: seen.append(rows.count()) or transform(m, rows))
    scored = predict_forest(model, df)
    assert seen == [5]
    assert scored.columns == [*df.columns, "prediction", "probability"]
    by_features = {}
    for r in scored.collect():
        by_features.setdefault(tuple(r["features"]), set()).add((r["prediction"], tuple(r["probability"])))
    assert scored.count() == 100 and all(len(found) == 1 for found in by_features.values())


def test_small_branches_share_tasks(spark):
    ship_package(spark)
    rows = [([float(i % 7), float(i % 5)], i % 2, 1) for i in range(70)]
    counted = spark.createDataFrame(rows, "features array<double>, label int, n long").coalesce(1)
    g = Growth(1, 60, 3, 2, np.array([1.0, 1.0]), cut_points(counted, "features", 16))
    grown = grow_trees(counted, g)
    assert grown.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    assert {tree for tree, place in _nodes(grown) if place == 1} == set(range(60))
