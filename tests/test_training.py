"""Training runs with small settings: stored bundle, folds, scoring in batch and by stream."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from sevlane import schema as S
from sevlane.functions.columns import key_hash
from sevlane.models.forest import ForestParams
from sevlane.models.mlp import MLPParams, trainer_layout
from sevlane.models.svm import SVMParams
from sevlane.operators.sampling import fold_sizes
from sevlane.plans import tables, training

SMALL = training.TrainParams(
    forest=ForestParams(num_trees=5, max_depth=4),
    svm=SVMParams(landmarks=16, max_iter=10),
    mlp=MLPParams(hidden=(8,), max_epochs=3),
    folds=2,
)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_run_stores_what_it_returns(spark, folder):
    metrics = _by(training.train_and_compare_job(spark, folder, SMALL), "model")
    assert set(metrics) == {(m,) for m in S.MODEL_KEYS}
    stored = spark.read.parquet(f"{training.trained(spark, folder, SMALL)}/test_predictions")
    hits = stored.groupBy("model").agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    for r in hits.collect():
        assert metrics[(r["model"],)]["accuracy"] == pytest.approx(r["accuracy"], abs=5.1e-5)


def test_reloaded_bundle_predicts_as_the_fitted_one(spark, folder):
    stored = _by(spark.read.parquet(f"{training.trained(spark, folder, SMALL)}/test_predictions"), "model", S.KEY)
    scored = _by(training.save_and_load_bundle(spark, folder, SMALL), "model", S.KEY)
    assert stored and set(stored) <= set(scored)
    for k, r in stored.items():
        assert scored[k]["prediction"] == r["prediction"]
        assert scored[k]["probability"] == pytest.approx(r["probability"], abs=1e-12)
    one = _by(training.score_accidents(spark, folder, "nn", SMALL), "model", S.KEY)
    assert {k: r["prediction"] for k, r in one.items()} == {k: r["prediction"] for k, r in scored.items() if k[0] == "nn"}


def test_fold_rows_follow_the_fold_rule(spark, folder):
    train = tables.training_rows(spark, folder)
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    sizes = fold_sizes(counts, 2)
    got = _by(training.cross_validate_job(spark, folder, SMALL), "model", "fold")
    for m in S.MODEL_KEYS:
        for f in range(2):
            assert got[(m, f)]["n"] == sum(n for (fold, _), n in sizes.items() if fold == f)
        assert got[(m, None)]["n"] == sum(counts.values())
        assert got[(m, None)]["accuracy"] == pytest.approx((got[(m, 0)]["accuracy"] + got[(m, 1)]["accuracy"]) / 2)


def test_hold_out_leaves_no_staged_tables(spark, folder):
    stages = os.path.join(spark.conf.get("spark.checkpoint.dir").replace("file:", ""), "sevlane", "stage")
    first = training.svm_holdout_predictions(spark, folder, SMALL).count()
    before = set(os.listdir(stages))
    assert training.svm_holdout_predictions(spark, folder, SMALL).count() == first > 0
    assert set(os.listdir(stages)) == before


@pytest.mark.parametrize("rows", [10, 5000])
def test_network_has_the_same_trainers_at_every_size(spark, rows):
    params = MLPParams(max_fit_rows=2000)
    df = spark.range(rows).select(F.col("id").alias("_key"), key_hash(1, "mlp", "id").alias("_h"))
    laid = trainer_layout(df, params)
    assert laid.rdd.getNumPartitions() == params.trainers
    assert laid.count() == rows if rows <= 2000 else 1800 < laid.count() < 2200


def test_other_table_with_four_classes(spark, scratch):
    """Another key, two features and four classes through the whole job; the rows are made up."""
    df = spark.range(400).select(
        F.col("id").alias("part_id"),
        F.array((F.col("id") % 4).cast("double"), (F.col("id") % 7).cast("double")).alias("features"),
        (F.col("id") % 4).cast("int").alias("label"),
    )
    task = training.Task("part_id", ("kind", "week"), 4)
    metrics = training.train_and_compare(spark, df, os.path.join(scratch, "run"), SMALL, cross_validation=False, task=task)
    assert _by(metrics, "model")[("rf",)]["accuracy"] > 0.9
    predictions = spark.read.parquet(os.path.join(scratch, "run", "test_predictions"))
    assert {len(r["probability"]) for r in predictions.collect()} == {4}
