"""Search of better model settings by cross-validation."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevlane.models.common import release, stage
from sevlane.models.stages import BalancedForest, FeatureScaler, KernelSVM, Network
from sevlane.operators.sampling import stratified_folds
from sevlane.plans.tables import feature_table
from sevlane.plans.training import TrainParams, split_table
from sevlane.plans.workspace import job_dir, written
from sevlane.sources.tables import table_path


def candidates(params: TrainParams) -> dict[str, tuple[Pipeline, str, list]]:
    """For each model its pipeline, the setting to search and its values, the usual one in the middle."""
    forest = BalancedForest(numTrees=params.forest.num_trees, seed=params.forest.seed)
    svm = KernelSVM(landmarks=params.svm.landmarks, calibrate=False, seed=params.svm.seed)
    network = Network(hidden=list(params.mlp.hidden), maxEpochs=params.mlp.max_epochs, seed=params.mlp.seed)
    return {
        "rf": (Pipeline(stages=[forest]), "maxDepth", [6, 12, 18]),
        "svm": (Pipeline(stages=[FeatureScaler(), svm]), "C", [1.0, 10.0, 100.0]),
        "nn": (Pipeline(stages=[FeatureScaler(), network]), "alpha", [0.0001, 0.001, 0.01]),
    }


def tune_models(spark: SparkSession, folder: str, params: TrainParams = TrainParams(), workers: int = 3) -> DataFrame:
    """Cross-validated accuracy of three settings per model, and test accuracy of the best and the usual one.

    Scaler, class weights and model are refitted inside every fold. The best
    setting of each model is chosen by the folds alone, ties to the smaller
    value, refitted on all training rows and stored with its scaler below
    ``models`` in the job's folder. Test accuracies are those of the stored
    pipelines, loaded again.
    """
    out = job_dir(spark, "tune", table_path(folder, "accident_reports"), params=params.digest())
    split = split_table(feature_table(spark, folder), params)
    train, test = (split.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    folded = stage(stratified_folds(train, k=params.folds, seed=params.seed), "tuning-folds")
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy")
    rows = []
    for model, (pipeline, setting, values) in candidates(params).items():
        searched = pipeline.getStages()[-1].getParam(setting)
        grid = ParamGridBuilder().addGrid(searched, values).build()
        found = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=accuracy, numFolds=params.folds, foldCol="fold", parallelism=workers).fit(folded)
        best, usual = max(range(len(values)), key=lambda i: (found.avgMetrics[i], -i)), len(values) // 2
        tested = {}
        for i in {best, usual}:
            fitted = found.bestModel if i == best else pipeline.fit(folded, grid[i])
            path = f"{out}/models/{model}-{'best' if i == best else 'usual'}"
            fitted.write().overwrite().save(path)
            tested[i] = accuracy.evaluate(PipelineModel.load(path).transform(test))
        rows += [(model, setting, float(v), float(found.avgMetrics[i]), i == best, tested.get(i)) for i, v in enumerate(values)]
    release(folded)
    release(split)
    schema = "model string, setting string, value double, cv_accuracy double, chosen boolean, test_accuracy double"
    return written(spark.createDataFrame(rows, schema).coalesce(1), out + "/results")
