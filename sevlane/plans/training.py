"""The training job and the model queries built on it.

``train_and_compare`` curates the labelled table, draws the stratified
hold-out, persists both as a staged table, fits the scaler on training rows
only, fits the forest, the SVM and the network, cross-validates each model
on five stratified folds of the training rows (refitting scaler, weights and
model inside every fold), evaluates on the test rows, and stores the bundle,
the metrics, the reports and the test predictions. Its folder is keyed by a
digest of the input, so later jobs on the same input load the stored
bundle instead of retraining.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevlane import schema as S
from sevlane.models.bundle import Bundle, load_bundle, save_bundle
from sevlane.models.common import release, stage
from sevlane.models.exact_svm import ExactSVMParams, fit_exact_svm
from sevlane.models.forest import ForestParams, feature_importances, fit_forest, predict_forest
from sevlane.models.mlp import MLPParams, fit_mlp
from sevlane.models.mlp_in_step import fit_mlp_in_step, weight_table
from sevlane.models.svm import SVMParams, fit_svm
from sevlane.operators import evaluation as E
from sevlane.operators.curation import curated_accidents
from sevlane.operators.features import assemble_features, fit_scaler
from sevlane.operators.sampling import stratified_folds, stratified_split, validation_split
from sevlane.operators.synth import synthesize
from sevlane.plans.tables import feature_table
from sevlane.plans.workspace import exists, job_dir, written
from sevlane.sources import files
from sevlane.sources.tables import read_accident_reports, table_path


#: Part of every stored run's name. Raise it when a change of code changes the models.
TRAINING_VERSION = 4


@dataclass(frozen=True)
class Task:
    """What a labelled table calls its key and features, and how many classes its label has.

    The table itself has the key, a ``features`` array in this order and an
    integer ``label`` from 0, as ``assemble_features`` makes it.
    """

    key: str = S.KEY
    features: tuple = tuple(S.FEATURES)
    n_classes: int = 3


@dataclass
class TrainParams:
    forest: ForestParams = field(default_factory=ForestParams)
    svm: SVMParams = field(default_factory=SVMParams)
    mlp: MLPParams = field(default_factory=MLPParams)
    test_size: float = 0.2
    folds: int = 5
    seed: int = 42
    validation_fraction: float = 0.1
    cv_scope: str = "train"  # or "all": cross-validate over test rows too

    def digest(self) -> str:
        return f"{TRAINING_VERSION}|{self!r}"


def split_table(table: DataFrame, params: TrainParams, task: Task = Task()) -> DataFrame:
    """The feature table with ``split``, written once and read back."""
    return stage(stratified_split(table, "label", task.key, params.test_size, params.seed), "split")


def fit_model(key: str, train: DataFrame, params: TrainParams, task: Task = Task(), calibrate: bool = True):
    """Fit one model on training rows; returns (model, scaler or None).

    Without ``calibrate`` the SVM predicts classes only.
    """
    if key == "rf":
        return fit_forest(train, params.forest, key=task.key), None
    scaler = fit_scaler(train, names=task.features)
    scaled = scaler.transform(train)
    if key == "svm":
        return fit_svm(scaled, params.svm, key=task.key, calibrate=calibrate), scaler
    roles = validation_split(scaled, "label", task.key, params.validation_fraction, params.seed)
    fit, validation = (roles.filter(F.col("role") == role) for role in ("fit", "validation"))
    return fit_mlp(fit, validation, params.mlp, n_classes=task.n_classes, key=task.key), scaler


def fit_bundle(train: DataFrame, params: TrainParams, task: Task = Task()) -> Bundle:
    """Fit the scaler and all three models on the same rows."""
    with ThreadPoolExecutor(max_workers=3) as pool:
        fits = {k: pool.submit(fit_model, k, train, params, task) for k in S.MODEL_KEYS}
        models = {k: fit.result() for k, fit in fits.items()}
    return Bundle(models["svm"][1], models["rf"][0], models["svm"][0], models["nn"][0])


def predict_model(key: str, model, scaler, df: DataFrame) -> DataFrame:
    if key == "rf":
        return predict_forest(model, df)
    return model.transform(scaler.transform(df), "scaled").drop("scaled")


def cross_validate(train: DataFrame, params: TrainParams, models=S.MODEL_KEYS, workers: int = 3,
                   task: Task = Task()) -> DataFrame:
    """Fold accuracies per (model, fold) plus a mean row per model (fold null).

    Folds come from ``stratified_folds``; every fit sees only the other
    folds. Fits are independent and are submitted from driver threads.
    """
    spark = train.sparkSession
    folded = stage(stratified_folds(train.drop("split") if "split" in train.columns else train, "label", task.key,
                                    params.folds, params.seed), "folds")
    tasks = [(m, f) for m in models for f in range(params.folds)]

    def run(model_fold):
        m, f = model_fold
        fit_rows = folded.filter(F.col("fold") != f).drop("fold")
        held = folded.filter(F.col("fold") == f).drop("fold")
        model, scaler = fit_model(m, fit_rows, params, task, calibrate=False)
        pred = predict_model(m, model, scaler, held)
        row = pred.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")).first()
        return (m, f, int(row["n"]), float(row["acc"]))

    with ThreadPoolExecutor(max_workers=workers) as pool:
        rows = list(pool.map(run, tasks))
    release(folded)
    df = spark.createDataFrame(rows, "model string, fold int, n bigint, accuracy double")
    means = df.groupBy("model").agg(
        F.lit(None).cast("int").alias("fold"), F.sum("n").alias("n"), F.avg("accuracy").alias("accuracy")
    )
    return df.unionByName(means)


def evaluate(predictions: DataFrame, cv: DataFrame | None):
    """(compare rows, report rows) from test predictions keyed by model."""
    counts = E.confusion_counts(predictions, "label", "prediction", ["model"])
    per_class = E.per_class_scores(counts, ["model"])
    acc = E.accuracy(counts, ["model"])
    weighted = E.weighted_scores(per_class, ["model"])
    cv_mean = cv.filter(F.col("fold").isNull()).select("model", F.col("accuracy").alias("cv_accuracy")) if cv is not None else None
    return E.compare_models(acc, weighted, cv_mean), E.classification_report(per_class, acc, ["model"])


def train_and_compare(spark: SparkSession, table: DataFrame, out: str, params: TrainParams = TrainParams(),
                      cross_validation: bool = True, task: Task = Task()) -> DataFrame:
    """Run the whole training job on a labelled feature table; store everything under ``out``."""
    split = split_table(table, params, task)
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    bundle = fit_bundle(train, params, task)
    save_bundle(bundle, spark, f"{out}/bundle")
    preds = None
    for k in S.MODEL_KEYS:
        p = bundle.score(test, k).select(task.key, F.lit(k).alias("model"), "label", "prediction", "probability")
        preds = p if preds is None else preds.unionByName(p)
    preds.write.mode("overwrite").parquet(f"{out}/test_predictions")
    preds = spark.read.parquet(f"{out}/test_predictions")
    scope = split.drop("split") if params.cv_scope == "all" else train
    cv = cross_validate(scope, params, task=task) if cross_validation else None
    if cv is not None:
        cv.write.mode("overwrite").parquet(f"{out}/cv")
    compared, reports = evaluate(preds, cv)
    files.write_reports(compared, reports, f"{out}/reports")
    split.select(task.key, "label", "split").write.mode("overwrite").parquet(f"{out}/split")
    release(split)
    spark.createDataFrame([("done",)], "status string").write.mode("overwrite").parquet(f"{out}/_complete")
    return spark.read.schema(files.METRICS_SCHEMA).json(f"{out}/reports/metrics")


def trained(spark: SparkSession, folder: str, params: TrainParams = TrainParams()) -> str:
    """Folder of the training job for this input, training first if absent."""
    src = table_path(folder, "accident_reports")
    out = job_dir(spark, "train", src, params=params.digest())
    if not exists(spark, f"{out}/_complete"):
        train_and_compare(spark, feature_table(spark, folder), out, params)
    return out


def train_and_compare_job(spark: SparkSession, folder: str, params: TrainParams = TrainParams()) -> DataFrame:
    """Metrics per model of the stored training run on this folder's reports."""
    out = trained(spark, folder, params)
    return spark.read.schema(files.METRICS_SCHEMA).json(f"{out}/reports/metrics")


def cross_validate_job(spark: SparkSession, folder: str, params: TrainParams = TrainParams()) -> DataFrame:
    """Fold accuracies of the stored training run."""
    return spark.read.parquet(f"{trained(spark, folder, params)}/cv")


@contextmanager
def _holdout(spark: SparkSession, folder: str, params: TrainParams) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Training and test rows of the folder's accidents; their table goes when the block ends."""
    split = split_table(feature_table(spark, folder), params)
    try:
        yield tuple(split.filter(F.col("split") == part).drop("split") for part in ("train", "test"))
    finally:
        release(split)


def _holdout_predictions(spark: SparkSession, folder: str, key: str, params: TrainParams) -> DataFrame:
    """Fit one model on the training rows and write what it predicts for the test rows."""
    out = job_dir(spark, f"holdout_{key}", table_path(folder, "accident_reports"), params=params.digest())
    with _holdout(spark, folder, params) as (train, test):
        model, scaler = fit_model(key, train, params)
        return written(predict_model(key, model, scaler, test).select(S.KEY, "label", "prediction", "probability"), out)


def forest_holdout_predictions(spark: SparkSession, folder: str, params: TrainParams = TrainParams()) -> DataFrame:
    """Forest predictions with class probabilities on the test split."""
    return _holdout_predictions(spark, folder, "rf", params)


def forest_holdout_report(spark: SparkSession, folder: str, params: TrainParams = TrainParams()) -> DataFrame:
    """Per-class hold-out report of the forest."""
    pred = forest_holdout_predictions(spark, folder, params)
    counts = E.confusion_counts(pred, "label", "prediction")
    per_class = E.per_class_scores(counts)
    report = E.classification_report(per_class, E.accuracy(counts))
    return report.orderBy("order").drop("order")


def rank_importances(spark: SparkSession, folder: str, params: TrainParams = TrainParams()) -> DataFrame:
    """Forest impurity importances in percent, ranked ascending, with the median flag."""
    from pyspark.sql import Window

    with _holdout(spark, folder, params) as (train, _):
        model = fit_forest(train, params.forest)
    pairs = [(i, n, float(v) * 100.0) for i, (n, v) in enumerate(feature_importances(model))]
    df = spark.createDataFrame(pairs, "position int, feature string, importance_pct double")
    # Nine rows: the window and the median run over the importance table only.
    ranked = df.withColumn("rank", F.row_number().over(Window.orderBy("importance_pct", "position")).cast("int"))
    median = F.median("importance_pct").over(Window.partitionBy())
    return ranked.withColumn("above_median", F.col("importance_pct") >= median).select(
        "feature", "importance_pct", "rank", "above_median"
    )


def svm_holdout_predictions(spark: SparkSession, folder: str, params: TrainParams = TrainParams()) -> DataFrame:
    """SVM votes with coupled probabilities on the test split."""
    return _holdout_predictions(spark, folder, "svm", params)


def mlp_holdout_predictions(spark: SparkSession, folder: str, params: TrainParams = TrainParams()) -> DataFrame:
    """Network predictions with class probabilities on the test split."""
    return _holdout_predictions(spark, folder, "nn", params)


def mlp_training_curve(spark: SparkSession, folder: str, params: TrainParams = TrainParams()) -> DataFrame:
    """Loss and validation accuracy of every epoch of the network."""
    with _holdout(spark, folder, params) as (train, _):
        model, _ = fit_model("nn", train, params)
    rows = [(int(e), float(loss), float(acc), bool(best)) for e, loss, acc, best in model.curve]
    return spark.createDataFrame(rows, "epoch int, loss double, val_accuracy double, best boolean")


def _curated_features(spark: SparkSession, folder: str) -> DataFrame:
    return assemble_features(curated_accidents(read_accident_reports(spark, table_path(folder, "accident_reports"))))


def save_and_load_bundle(spark: SparkSession, folder: str, params: TrainParams = TrainParams()) -> DataFrame:
    """Score every curated accident with each model of the reloaded bundle."""
    out = trained(spark, folder, params)
    bundle = load_bundle(spark, f"{out}/bundle")
    table = stage(_curated_features(spark, folder), "curated")
    parts = [bundle.score(table, k).select(S.KEY, F.lit(k).alias("model"), "prediction", "probability") for k in S.MODEL_KEYS]
    scored = written(parts[0].unionByName(parts[1]).unionByName(parts[2]), f"{out}/scored")
    release(table)
    return scored


def score_accidents(spark: SparkSession, folder: str, model: str = "rf", params: TrainParams = TrainParams()) -> DataFrame:
    """Batch-score every curated accident with one stored model."""
    if model not in S.MODEL_KEYS:
        raise ValueError(f"unknown model key {model!r}")
    from sevlane.operators.scorecard import severity_name

    bundle = load_bundle(spark, f"{trained(spark, folder, params)}/bundle")
    scored = bundle.score(_curated_features(spark, folder), model)
    return scored.select(S.KEY, F.lit(model).alias("model"), "prediction",
                         severity_name("prediction").alias("severity"), "probability")


def train_on_synthetic(spark: SparkSession, folder: str, params: TrainParams = TrainParams(), train_rows: int = 2400) -> DataFrame:
    """Train and compare on synthetic accidents over this folder's keys.

    ``train_rows`` rows are drawn with exact per-class quotas; every other
    row is test data.
    """
    src = table_path(folder, "accident_reports")
    out = job_dir(spark, "train_synthetic", src, params=params.digest() + f"|{train_rows}")
    if exists(spark, f"{out}/_complete"):
        return spark.read.schema(files.METRICS_SCHEMA).json(f"{out}/reports/metrics")
    keys = read_accident_reports(spark, src).select(S.KEY).distinct()
    n = keys.count()
    if n < train_rows + 20_000:
        raise ValueError(f"need at least {train_rows + 20_000} keys, got {n}")
    rows = synthesize(keys, S.KEY, params.seed)
    files.write_csv(rows, f"{out}/dataset")
    table = assemble_features(rows)
    local = replace(params, test_size=Fraction(n - train_rows, n))
    return train_and_compare(spark, table, out, local)


def train_network_in_step(spark: SparkSession, folder: str, params: TrainParams = TrainParams()) -> DataFrame:
    """Weights of the network whose trainers take every step together, one row per unit."""
    out = job_dir(spark, "network_in_step", table_path(folder, "accident_reports"), params=params.digest())
    with _holdout(spark, folder, params) as (train, _):
        scaled = fit_scaler(train).transform(train)
        roles = validation_split(scaled, "label", S.KEY, params.validation_fraction, params.seed)
        fit, validation = (roles.filter(F.col("role") == role) for role in ("fit", "validation"))
        return written(weight_table(fit_mlp_in_step(fit, validation, params.mlp), spark), out)


def exact_svm_support(spark: SparkSession, folder: str, params: ExactSVMParams = ExactSVMParams()) -> DataFrame:
    """Support vectors of the exact kernel SVM on the training rows, for each pair of classes."""
    out = job_dir(spark, "exact_svm", table_path(folder, "accident_reports"), params=repr(params))
    with _holdout(spark, folder, TrainParams()) as (train, _):
        support = fit_exact_svm(fit_scaler(train).transform(train), params)
        return written(support, out)
