"""Class-balanced random forest on raw features.

Trees are grown by ``tree_growth`` and handed over as a Spark ML forest, so
that they are stored, loaded and applied like any other. A node splits only
if at least ``min_instances_per_node`` rows go to each side
(``min_samples_split=5`` of a single-machine forest becomes 2 rows per child).
Two leaves that predict the same class are merged into their parent, as Spark
ML does.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevlane import schema as S
from sevlane.models.common import delete, new_stage, release, stage
from sevlane.models.tree_growth import LEAST_DRAWS, ROWS_OF_A_DRAW, Growth, cut_points, gini, grow_trees
from sevlane.operators.features import balanced_weights, class_weight_map
from sevlane.session import ship_package


@dataclass
class ForestParams:
    num_trees: int = 200
    max_depth: int = 12
    min_instances_per_node: int = 2
    seed: int = 42
    max_bins: int = 32


def fit_forest(train: DataFrame, params: ForestParams = ForestParams(), features: str = "features",
               key: str = S.KEY) -> RandomForestClassificationModel:
    """Fit on (features array, label) rows, weighted by balanced class weights.

    Equal rows are counted, so ``key`` is not looked at; the other models need it.
    """
    spark = train.sparkSession
    ship_package(spark)
    by_class = class_weight_map(balanced_weights(train))
    weights = np.array([by_class.get(c, 0.0) for c in range(int(max(by_class)) + 1)])
    equal = train.groupBy(F.col(features).alias("features"), F.col("label").cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    counted = stage(equal, "forest-rows", cache=False)
    # What a tree draws depends on the layout of the rows, so it is fixed here. Every task draws for all trees, so few rows get few tasks.
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(LEAST_DRAWS, counted.count() // ROWS_OF_A_DRAW + 1))
    laid = counted.repartition(parts, "features", "label").sortWithinPartitions("features", "label")
    g = Growth(params.seed, params.num_trees, params.max_depth, params.min_instances_per_node, weights, cut_points(counted, "features", params.max_bins))
    model = as_spark_forest(grow_trees(laid, g), g)
    release(counted)
    return model


def merged_leaves(nodes: pd.DataFrame) -> pd.DataFrame:
    """One tree's nodes numbered from the root, without leaves that predict what their sibling does."""
    nodes = nodes.sort_values("place", ignore_index=True)
    place, stats = nodes["place"].to_numpy(), np.stack(nodes["stats"])
    leaf, gone, prediction = (nodes["feature"] < 0).to_numpy(), np.zeros(len(nodes), bool), stats.argmax(1)
    left = np.searchsorted(place, 2 * place)
    depth = np.frexp(place)[1]
    for level in range(depth.max() - 1, 0, -1):
        i = np.flatnonzero(~leaf & (depth == level))
        a, b = left[i], left[i] + 1
        same = leaf[a] & leaf[b] & (prediction[a] == prediction[b])
        leaf[i[same]] = gone[a[same]] = gone[b[same]] = True
    number = np.cumsum(~gone) - 1
    child = np.where(leaf, -1, number[np.minimum(left, len(nodes) - 1)])
    out = nodes.assign(id=number, prediction=prediction.astype(float), impurity=gini(stats), left=child, right=np.where(leaf, -1, child + 1))
    out.loc[leaf, ["feature", "gain"]] = -1
    return out[~gone][["tree", "id", "prediction", "impurity", "stats", "n", "gain", "left", "right", "feature", "threshold"]]


def as_spark_forest(nodes: DataFrame, g: Growth) -> RandomForestClassificationModel:
    """Write trees the way Spark ML stores a forest, and load them."""
    spark = nodes.sparkSession
    path = new_stage(spark, "forest")
    flat = "tree int, id int, prediction double, impurity double, stats array<double>, n long, gain double, left int, right int, feature int, threshold double"
    cut = F.when(F.col("feature") >= 0, F.array("threshold")).otherwise(F.array().cast("array<double>"))
    split = F.struct(F.col("feature").alias("featureIndex"), cut.alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories"))
    node = F.struct("id", "prediction", "impurity", F.col("stats").alias("impurityStats"), F.col("n").alias("rawCount"), "gain",
                    F.col("left").alias("leftChild"), F.col("right").alias("rightChild"), split.alias("split"))
    trees = nodes.groupBy("tree").applyInPandas(merged_leaves, flat)
    trees.select(F.col("tree").alias("treeID"), node.alias("nodeData")).write.parquet(f"{path}/data")

    def described(kind: str, name: str, rules: dict, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.classification.{kind}", "timestamp": int(time.time() * 1000),
                           "sparkVersion": spark.version, "uid": name, "paramMap": rules, "defaultParamMap": {}} | more)

    rules = {"maxDepth": g.max_depth, "minInstancesPerNode": g.min_rows, "impurity": "gini", "seed": g.seed}
    sizes = {"numFeatures": len(g.cuts), "numClasses": len(g.weights)}
    of_trees = [(t, described("DecisionTreeClassificationModel", f"tree_{t}", rules, **sizes), 1.0) for t in range(g.trees)]
    spark.createDataFrame(of_trees, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    whole = described("RandomForestClassificationModel", path.rsplit("/", 1)[1], rules | {"numTrees": g.trees}, numTrees=g.trees, **sizes)
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    model = RandomForestClassificationModel.load(path)
    delete(spark, path)
    return model


def predict_forest(model: RandomForestClassificationModel, df: DataFrame, features: str = "features") -> DataFrame:
    """Add ``prediction`` (most probable class, ties to the lower) and ``probability``.

    Probabilities are the trees' averaged leaf class shares. A row goes through
    every tree, which costs far more than a join, so equal features are scored
    once. A stream cannot be joined with itself; its rows are scored one by one.
    """
    m = model.copy()
    m.setFeaturesCol("_fv").setPredictionCol("_pred").setProbabilityCol("_prob").setRawPredictionCol("_raw")
    tasks = df.sparkSession.sparkContext.defaultParallelism  # few, as each has to load the trees
    rows = df if df.isStreaming else df.select(F.col(features).alias("_equal")).distinct().repartition(tasks)
    scored = m.transform(rows.withColumn("_fv", array_to_vector(F.col(features if df.isStreaming else "_equal"))))
    scored = scored.withColumn("prediction", F.col("_pred").cast("int")).withColumn(
        "probability", vector_to_array(F.col("_prob"))
    ).drop("_fv", "_pred", "_prob", "_raw")
    return scored if df.isStreaming else df.join(scored, F.col(features).eqNullSafe(F.col("_equal"))).drop("_equal")


def feature_importances(model: RandomForestClassificationModel, names=S.FEATURES) -> list[tuple[str, float]]:
    """Impurity-decrease importances from the distributed fit, normalised to 1."""
    values = model.featureImportances.toArray().tolist()
    return list(zip(names, values))
