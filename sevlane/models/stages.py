"""The scaler and the three models as Spark ML stages.

They take part in a ``Pipeline``, are tuned with ``CrossValidator`` and are
saved and loaded as one ``PipelineModel``, so a model never parts from the
scaler it was fitted with. Rows have an array of features, an integer label
and a key; the key decides which rows a fit holds back, so it has to be there
when fitting, not when predicting. Predictions are doubles, as Spark's
evaluators expect.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasInputCol, HasLabelCol, HasOutputCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevlane import schema as S
from sevlane.models.bundle import load_mlp, load_svm, save_mlp, save_svm
from sevlane.models.forest import ForestParams, fit_forest, predict_forest
from sevlane.models.mlp import MLPParams, fit_mlp
from sevlane.models.svm import SVMParams, fit_svm
from sevlane.operators.features import ScalerModel, fit_scaler
from sevlane.operators.sampling import validation_split


class _Writer(MLWriter):
    """Saves a fitted stage: its settings, then what was fitted."""

    def __init__(self, stage: FittedStage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage.save_fitted(self.sparkSession, f"{path}/fitted")


class _Reader(MLReader):
    def __init__(self, kind: type):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> FittedStage:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = self.kind(self.kind.load_fitted(self.sparkSession, f"{path}/fitted"))
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage


class FittedStage(Model, MLReadable, MLWritable):
    """A fitted stage that holds ``fitted`` and knows how to store it."""

    def __init__(self, fitted=None):
        super().__init__()
        self.fitted = fitted

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)

    def save_fitted(self, spark: SparkSession, path: str) -> None:
        raise NotImplementedError

    @staticmethod
    def load_fitted(spark: SparkSession, path: str):
        raise NotImplementedError


class FeatureScalerModel(FittedStage, HasInputCol, HasOutputCol):
    def _transform(self, df: DataFrame) -> DataFrame:
        return self.fitted.transform(df, self.getInputCol(), self.getOutputCol())

    def save_fitted(self, spark: SparkSession, path: str) -> None:
        self.fitted.to_frame(spark).write.parquet(path)

    @staticmethod
    def load_fitted(spark: SparkSession, path: str) -> ScalerModel:
        return ScalerModel.from_rows(spark.read.parquet(path).collect())


class FeatureScaler(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Brings each feature to mean 0 and population deviation 1; a constant one only to mean 0."""

    def __init__(self, inputCol: str = "features", outputCol: str = "scaled"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _fit(self, df: DataFrame) -> FeatureScalerModel:
        width = len(df.select(self.getInputCol()).first()[0])
        names = S.FEATURES if width == len(S.FEATURES) else [str(i) for i in range(width)]
        return self._copyValues(FeatureScalerModel(fit_scaler(df, self.getInputCol(), names)))


class _Classifier(Estimator, HasFeaturesCol, HasLabelCol, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    keyCol = Param(Params._dummy(), "keyCol", "column that identifies a row", TypeConverters.toString)

    def __init__(self, **settings):
        super().__init__()
        self._setDefault(labelCol="label", keyCol=S.KEY, seed=42)
        self._set(**settings)

    def _rows(self, df: DataFrame) -> DataFrame:
        value = self.getOrDefault
        return df.select(value("keyCol"), F.col(value("featuresCol")).alias("features"), F.col(value("labelCol")).cast("int").alias("label"))


class _ClassifierModel(FittedStage, HasFeaturesCol, HasLabelCol, HasSeed):
    keyCol = _Classifier.keyCol

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.predict(df, self.getFeaturesCol()).withColumn("prediction", F.col("prediction").cast("double"))

    def predict(self, df: DataFrame, features: str) -> DataFrame:
        return self.fitted.transform(df, features)


class BalancedForestModel(_ClassifierModel):
    def predict(self, df: DataFrame, features: str) -> DataFrame:
        return predict_forest(self.fitted, df, features)

    def save_fitted(self, spark: SparkSession, path: str) -> None:
        self.fitted.save(path)

    @staticmethod
    def load_fitted(spark: SparkSession, path: str) -> RandomForestClassificationModel:
        return RandomForestClassificationModel.load(path)


class BalancedForest(_Classifier):
    """Random forest with class-balanced weights, on the features as they are."""

    maxDepth = Param(Params._dummy(), "maxDepth", "greatest depth of a tree", TypeConverters.toInt)
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)

    def __init__(self, **settings):
        super().__init__(**{"featuresCol": "features", "maxDepth": ForestParams.max_depth, "numTrees": ForestParams.num_trees} | settings)

    def _fit(self, df: DataFrame) -> BalancedForestModel:
        value = self.getOrDefault
        params = ForestParams(num_trees=value("numTrees"), max_depth=value("maxDepth"), seed=value("seed"))
        return self._copyValues(BalancedForestModel(fit_forest(self._rows(df), params, key=value("keyCol"))))


class KernelSVMModel(_ClassifierModel):
    def save_fitted(self, spark: SparkSession, path: str) -> None:
        save_svm(self.fitted, spark, path)

    load_fitted = staticmethod(load_svm)


class KernelSVM(_Classifier):
    """Class-balanced RBF-kernel SVM on scaled features."""

    C = Param(Params._dummy(), "C", "weight of margin errors", TypeConverters.toFloat)
    landmarks = Param(Params._dummy(), "landmarks", "rows that stand for the kernel", TypeConverters.toInt)
    calibrate = Param(Params._dummy(), "calibrate", "whether to fit probabilities too", TypeConverters.toBoolean)

    def __init__(self, **settings):
        super().__init__(**{"featuresCol": "scaled", "C": SVMParams.C, "landmarks": SVMParams.landmarks, "calibrate": True} | settings)

    def _fit(self, df: DataFrame) -> KernelSVMModel:
        value = self.getOrDefault
        params = SVMParams(C=value("C"), landmarks=value("landmarks"), seed=value("seed"))
        fitted = fit_svm(self._rows(df), params, "features", value("keyCol"), value("calibrate"))
        return self._copyValues(KernelSVMModel(fitted))


class NetworkModel(_ClassifierModel):
    def save_fitted(self, spark: SparkSession, path: str) -> None:
        save_mlp(self.fitted, spark, path)

    load_fitted = staticmethod(load_mlp)


class Network(_Classifier):
    """ReLU network on scaled features; a tenth of the rows decides when to stop."""

    alpha = Param(Params._dummy(), "alpha", "weight of the L2 penalty", TypeConverters.toFloat)
    hidden = Param(Params._dummy(), "hidden", "units of each hidden layer", TypeConverters.toListInt)
    maxEpochs = Param(Params._dummy(), "maxEpochs", "most passes over the rows", TypeConverters.toInt)
    classes = Param(Params._dummy(), "classes", "number of classes", TypeConverters.toInt)

    def __init__(self, **settings):
        defaults = {"featuresCol": "scaled", "alpha": MLPParams.alpha, "hidden": list(MLPParams.hidden), "maxEpochs": MLPParams.max_epochs, "classes": 3}
        super().__init__(**defaults | settings)

    def _fit(self, df: DataFrame) -> NetworkModel:
        value = self.getOrDefault
        params = replace(MLPParams(), alpha=value("alpha"), hidden=tuple(value("hidden")), max_epochs=value("maxEpochs"), seed=value("seed"))
        roles = validation_split(self._rows(df), "label", value("keyCol"), seed=value("seed"))
        fit, held = (roles.where(F.col("role") == role) for role in ("fit", "validation"))
        return self._copyValues(NetworkModel(fit_mlp(fit, held, params, "features", value("classes"), value("keyCol"))))
