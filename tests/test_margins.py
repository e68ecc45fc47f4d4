"""Error margins against plain resampling, and confusion counts from streams in odd orders."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from sevlane.operators.margins import score_margins
from sevlane.plans import tables


def test_margins_agree_with_brute_force(spark):
    """Two made-up models on 400 accidents, some with several predictions."""
    rng = np.random.default_rng(8)
    keys = np.concatenate([np.arange(400), rng.integers(0, 60, 200)])
    label = keys % 3
    rows = []
    for model, skill in (("a", 0.8), ("b", 0.77)):
        predicted = np.where(rng.random(600) < skill, label, rng.integers(0, 3, 600))
        rows += [(int(k), model, int(c), int(p)) for k, c, p in zip(keys, label, predicted, strict=True)]
    df = spark.createDataFrame(rows, "accident_id long, model string, label int, predicted int")
    found = score_margins(df).orderBy("metric", "model").collect()
    assert found == score_margins(df.repartition(7)).orderBy("metric", "model").collect()

    data, scores = np.array([(k, m == "b", c == p) for k, m, c, p in rows]), []
    for _ in range(3_000):
        n = np.bincount(rng.integers(0, 400, 400), minlength=400)[data[:, 0]]
        scores.append([np.average(data[data[:, 1] == m, 2], weights=n[data[:, 1] == m]) for m in (0, 1)])
    low, high = np.quantile(scores, [0.025, 0.975], axis=0)
    best = np.array(scores)
    for i, r in enumerate(found[:2]):
        width = high[i] - low[i]
        assert r["value"] == pytest.approx(data[data[:, 1] == i, 2].mean()) and r["n"] == 600
        assert abs(r["low"] - low[i]) < width / 10 and abs(r["high"] - high[i]) < width / 10
        wins = (best[:, i] > best[:, 1 - i]).mean() + (best[:, 0] == best[:, 1]).mean() / 2
        assert abs(r["best_share"] - wins) < 0.05
    assert sum(r["best_share"] for r in found[2:]) == pytest.approx(1)
    assert score_margins(df.where("model = 'c'")).count() == 0


def test_values_are_those_of_the_whole_log(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    accuracy = {r["model"]: r["accuracy"] for r in tables.accuracy_by_model(spark, folder).where("eval_set = 'holdout'").collect()}
    f1 = {r["model"]: r["f1"] for r in tables.weighted_scores(spark, folder).where("eval_set = 'holdout'").collect()}
    found = tables.model_score_margins(spark, folder).collect()
    assert len(found) == 2 * len(accuracy) > 0
    for r in found:
        assert r["value"] == pytest.approx((accuracy if r["metric"] == "accuracy" else f1)[r["model"]], abs=1e-4 if r["metric"] == "accuracy" else 1e-9)
        assert r["low"] <= r["value"] <= r["high"]
