"""Model checks: gradients, non-linear rings, probabilities and bundle reloads."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sevlane.models import mlp as M
from sevlane.models.forest import ForestParams, fit_forest, predict_forest
from sevlane.models.svm import SVMParams, couple, fit_svm
from sevlane.operators.sampling import stratified_split, validation_split


@pytest.fixture(scope="module")
def rings(spark):
    """Three noisy concentric rings of radius 1, 2 and 3, 500 points each."""
    rng = np.random.default_rng(7)
    rows = []
    for label, radius in enumerate([1.0, 2.0, 3.0]):
        for i in range(500):
            a = rng.uniform(0, 2 * math.pi)
            r = radius + rng.normal(0, 0.1)
            rows.append((label * 1000 + i, [r * math.cos(a), r * math.sin(a)], label))
    df = spark.createDataFrame(rows, "accident_id long, scaled array<double>, label int")
    split = stratified_split(df)
    return split.filter("split = 'train'").drop("split"), split.filter("split = 'test'").drop("split")


def _accuracy(pred):
    return pred.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def _max_sum_error(pred):
    total = F.aggregate("probability", F.lit(0.0), lambda a, x: a + x)
    return pred.select(F.max(F.abs(total - 1.0))).first()[0]


def test_network_gradients_match_finite_differences():
    sizes = [3, 5, 4, 3]
    params = M.init_weights(sizes, 1)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(6, 3))
    y = rng.integers(0, 3, 6)
    _, grads = M.loss_and_grads(params, x, y, 0.01)
    flat = M.flatten(params)
    num = np.zeros_like(flat)
    for i in range(len(flat)):
        up, down = flat.copy(), flat.copy()
        up[i] += 1e-6
        down[i] -= 1e-6
        lu, _ = M.loss_and_grads(M.unflatten(up, sizes), x, y, 0.01)
        ld, _ = M.loss_and_grads(M.unflatten(down, sizes), x, y, 0.01)
        num[i] = (lu - ld) / 2e-6
    assert np.max(np.abs(num - M.flatten(grads))) < 1e-6


def test_epoch_takes_the_steps_of_its_gradients():
    p, rng = M.MLPParams(batch_size=7, alpha=0.1), np.random.default_rng(3)
    x, y = rng.normal(size=(30, 3)), rng.integers(0, 3, 30)
    start = M.init_weights([3, 5, 4, 3], 1)
    state = M.AdamState(start, [w * 0 for w in start], [w * 0 for w in start], 2)
    total, steps = M.adam_epoch(state, x, y, p, np.random.default_rng(8))
    params, m, v, expected = [w.copy() for w in start], [w * 0 for w in start], [w * 0 for w in start], 0.0
    order = np.random.default_rng(8).permutation(30)
    for t, at in enumerate(range(0, 30, 7), 3):
        own = order[at : at + 7]
        loss, grads = M.loss_and_grads(params, x[own], y[own], p.alpha)
        expected += loss * len(own)
        for i, g in enumerate(grads):
            m[i], v[i] = 0.9 * m[i] + 0.1 * g, 0.999 * v[i] + 0.001 * g * g
            params[i] = params[i] - 0.001 * math.sqrt(1 - 0.999**t) / (1 - 0.9**t) * m[i] / (np.sqrt(v[i]) + 1e-8)
    assert (steps, state.t) == (5, 7) and total == pytest.approx(expected)
    for found, wanted in ((state.params, params), (state.m, m), (state.v, v)):
        assert np.allclose(M.flatten(found), M.flatten(wanted), rtol=1e-9, atol=1e-12)


def test_network_solves_rings(rings):
    train, test = rings
    roles = validation_split(train)
    model = M.fit_mlp(roles.filter("role = 'fit'"), roles.filter("role = 'validation'"), M.MLPParams())
    pred = model.transform(test)
    assert _accuracy(pred) > 0.95
    assert _max_sum_error(pred) < 1e-9
    best = [row for row in model.curve if row[3]]
    assert len(best) == 1
    assert [row[0] for row in model.curve] == list(range(1, len(model.curve) + 1))


def test_svm_solves_rings(rings):
    train, test = rings
    model = fit_svm(train, SVMParams())
    pred = model.transform(test)
    assert _accuracy(pred) > 0.95
    assert _max_sum_error(pred) < 1e-9


def test_pairwise_coupling_is_a_distribution():
    r = np.array([[0.9, 0.8, 0.3], [0.5, 0.5, 0.5], [0.01, 0.99, 0.99]])
    p = couple(r, [0, 1, 2], [(0, 1), (0, 2), (1, 2)])
    assert np.allclose(p.sum(axis=1), 1.0)
    assert (p >= 0).all()
    assert np.allclose(p[1], 1 / 3)


def test_forest_probabilities_and_importances(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        x = rng.integers(0, 10, 3).astype(float).tolist()
        rows.append((i, x, int(x[0] > 4) + int(x[1] > 6)))
    df = spark.createDataFrame(rows, "accident_id long, features array<double>, label int")
    model = fit_forest(df, ForestParams(num_trees=20, max_depth=5))
    pred = predict_forest(model, df)
    assert _max_sum_error(pred) < 1e-9
    assert _accuracy(pred) > 0.9
    imp = model.featureImportances.toArray()
    assert imp.sum() == pytest.approx(1.0) and imp[2] < imp[0]


def test_svm_keeps_equal_rows_once(spark, monkeypatch):
    from sevlane.models import svm

    rng = np.random.default_rng(4)
    rows = [(i, [float(v) for v in rng.integers(-2, 3, 2)]) for i in range(900)]
    df = spark.createDataFrame([(i, x, int(x[0] + 0.5 * x[1] > 0)) for i, x in rows], "accident_id long, scaled array<double>, label int")
    kept, stage = [], svm.stage

    def counted(table, name):
        staged = stage(table, name)
        kept.append(staged.agg(F.count("*"), F.sum("_n")).first())
        return staged

    monkeypatch.setattr(svm, "stage", counted)
    model = fit_svm(df, SVMParams(landmarks=20))
    assert kept[0][0] <= 50 and kept[0][1] == 900
    assert _accuracy(model.transform(df)) > 0.95


def test_an_epoch_of_the_network_is_one_short_job(spark, rings):
    train, _ = rings
    roles = validation_split(train).cache()
    roles.count()  # so that both fits find it cached
    fit, validation = (roles.filter(F.col("role") == role) for role in ("fit", "validation"))
    context, jobs = spark.sparkContext, []
    for epochs in (2, 6):
        context.setJobGroup(f"network-{epochs}", "")
        assert len(M.fit_mlp(fit, validation, M.MLPParams(hidden=(4,), max_epochs=epochs)).curve) == epochs
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"network-{epochs}")))
    context.setLocalProperty("spark.jobGroup.id", None)
    roles.unpersist()
    assert jobs[1] - jobs[0] == 4


def test_held_arrays_keep_every_row_in_order(spark, monkeypatch):
    from sevlane.models import common

    monkeypatch.setattr(common, "BLOCK_ROWS", 7)
    df = spark.range(0, 40, 1, 3).select(F.array(F.col("id") + 0.5, F.col("id") * 2.0).alias("x"), F.col("id").cast("int"), (F.col("id") > 5).alias("late"))
    parts = [list(common.arrays(part)) for part in common.held_as_arrays(df).glom().collect()]
    assert len(parts) == 3 and all(len(x) <= 7 for part in parts for x, _, _ in part)
    x, number, late = (np.concatenate(c) for c in zip(*(block for part in parts for block in part)))
    assert number.tolist() == list(range(40)) and late.tolist() == [i > 5 for i in range(40)]
    assert x.tolist() == [[i + 0.5, i * 2.0] for i in range(40)]
