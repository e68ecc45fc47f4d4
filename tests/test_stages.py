"""Models as Spark ML stages: one saved pipeline, and a search over folds."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import Pipeline, PipelineModel

from sevlane.models.stages import BalancedForest, FeatureScaler, KernelSVM, Network
from sevlane.operators.features import fit_scaler
from sevlane.plans import tables, tuning
from tests.test_training import SMALL


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize(
    "last", [Network(hidden=[8], maxEpochs=3, alpha=0.01), KernelSVM(landmarks=16, C=2.0), BalancedForest(numTrees=4, maxDepth=3)]
)
def test_saved_pipeline_predicts_as_the_fitted_one(spark, folder, scratch, last):
    rows = tables.training_rows(spark, folder).cache()
    fitted = Pipeline(stages=[FeatureScaler(), last]).fit(rows)
    fitted.save(f"{scratch}/pipeline")
    loaded = PipelineModel.load(f"{scratch}/pipeline")
    assert [s.uid for s in loaded.stages] == [s.uid for s in fitted.stages]
    assert loaded.stages[1].getFeaturesCol() == last.getFeaturesCol()
    assert loaded.stages[0].fitted.means == pytest.approx(fit_scaler(rows).means)
    raw = rows.select("accident_id", "features")  # neither label nor scaled features are needed
    before, after = (m.transform(raw).select("accident_id", "prediction", "probability").orderBy("accident_id").collect() for m in (fitted, loaded))
    assert [r["prediction"] for r in before] == [r["prediction"] for r in after]
    assert all(a["probability"] == pytest.approx(b["probability"], abs=1e-12) for a, b in zip(before, after, strict=True))


def test_search_chooses_by_folds_alone(spark, folder):
    rows = tuning.tune_models(spark, folder, SMALL).collect()
    assert len(rows) == 9
    for model in ("rf", "svm", "nn"):
        own = sorted((r for r in rows if r["model"] == model), key=lambda r: r["value"])
        chosen = [r for r in own if r["chosen"]]
        assert len(chosen) == 1 and chosen[0] == max(own, key=lambda r: (r["cv_accuracy"], -r["value"]))
        assert [r["test_accuracy"] is not None for r in own] == [r["chosen"] or i == 1 for i, r in enumerate(own)]
