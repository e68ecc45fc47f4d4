"""Class-balanced RBF-kernel SVM, one-vs-one, on standardised features.

Exact kernel training grows at least quadratically with rows, so the kernel
is approximated with the Nystroem method (Williams & Seeger 2001): ``m``
landmark rows, taken by smallest key hash, give the map
``phi(x) = k(x, L) K_LL^(-1/2)``, whose inner products approximate the RBF
kernel ``exp(-gamma ||x - z||^2)``. Each pair of classes then gets a linear
soft-margin SVM on ``phi`` with the objective
``C * sum(w_i * hinge_i) + ||w||^2 / 2``. All pairs are fitted in the same
passes over the rows (``hinge``).

Prediction is a vote over the pairs, ties to the lowest class. Probabilities
come from a Platt sigmoid per pair (Platt 1999), fitted on margins of rows
the calibrating model did not see, coupled across pairs by the second
method of Wu, Lin & Weng (2004). The voted class may differ from the most
probable one.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sevlane.functions.columns import key_hash
from sevlane.models.common import release, stage
from sevlane.models.hinge import Problem, fit_hinge, rbf
from sevlane.operators.features import balanced_weights, class_weight_map, with_weights
from sevlane.operators.sampling import stratified_split
from sevlane.session import ship_package

#: Different rows that are worth a task of their own.
ROWS_OF_A_TASK = 5_000


@dataclass
class SVMParams:
    C: float = 10.0
    gamma: float | None = None
    landmarks: int = 256
    max_iter: int = 100
    tol: float = 1e-3  # a step that promises less than this share of the objective is the last
    seed: int = 42
    calibration_fraction: float = 0.2
    eig_floor: float = 1e-8


@dataclass
class SVMModel:
    classes: list
    pairs: list
    gamma: float
    landmarks: np.ndarray
    projection: np.ndarray
    coef: np.ndarray
    intercept: np.ndarray
    platt: np.ndarray

    def transform(self, df: DataFrame, features: str = "scaled") -> DataFrame:
        """Add ``prediction`` (pairwise vote) and ``probability`` (coupled Platt)."""
        ship_package(df.sparkSession)
        udf = svm_udf(self)
        return df.withColumn("_svm", udf(F.col(features))).select(
            "*", F.col("_svm.prediction").alias("prediction"), F.col("_svm.probability").alias("probability")
        ).drop("_svm")


def nystroem_projection(landmarks: np.ndarray, gamma: float, floor: float) -> np.ndarray:
    """``K_LL^(-1/2)`` from the eigendecomposition, dropping tiny eigenvalues."""
    k = rbf(landmarks, landmarks, gamma)
    vals, vecs = np.linalg.eigh(k)
    keep = vals > floor * max(vals.max(), 1.0)
    return vecs[:, keep] / np.sqrt(vals[keep])


def couple(r: np.ndarray, classes: list, pairs: list) -> np.ndarray:
    """Class probabilities from pairwise ones, per row (Wu, Lin & Weng, method 2).

    ``r[:, p]`` is P(first class of pair p | one of the two). Solves
    ``min sum_{i<j} (r_ji p_i - r_ij p_j)^2`` subject to ``sum p = 1``.
    """
    k = len(classes)
    n = r.shape[0]
    rr = np.zeros((n, k, k))
    index = {c: i for i, c in enumerate(classes)}
    for p, (a, b) in enumerate(pairs):
        i, j = index[a], index[b]
        rr[:, i, j] = r[:, p]
        rr[:, j, i] = 1.0 - r[:, p]
    q = np.zeros((n, k, k))
    for i in range(k):
        for j in range(k):
            if i != j:
                q[:, i, i] += rr[:, j, i] ** 2
                q[:, i, j] = -rr[:, j, i] * rr[:, i, j]
    a = np.zeros((n, k + 1, k + 1))
    a[:, :k, :k] = q
    a[:, :k, k] = 1.0
    a[:, k, :k] = 1.0
    rhs = np.zeros((n, k + 1))
    rhs[:, k] = 1.0
    sol = np.linalg.solve(a, rhs[..., None])[..., 0][:, :k]
    sol = np.clip(sol, 0.0, None)
    return sol / sol.sum(axis=1, keepdims=True)


def score_arrays(model: SVMModel, x: np.ndarray):
    """(votes winner, coupled probabilities, margins) for a feature matrix."""
    phi = rbf(x, model.landmarks, model.gamma) @ model.projection
    margins = phi @ model.coef.T + model.intercept
    k = len(model.classes)
    votes = np.zeros((x.shape[0], k))
    index = {c: i for i, c in enumerate(model.classes)}
    for p, (a, b) in enumerate(model.pairs):
        first = margins[:, p] > 0
        votes[first, index[a]] += 1
        votes[~first, index[b]] += 1
    winner = np.array(model.classes)[votes.argmax(axis=1)]
    z = margins * model.platt[:, 0] + model.platt[:, 1]
    r = np.clip(1.0 / (1.0 + np.exp(-z)), 1e-7, 1 - 1e-7)
    return winner, couple(r, model.classes, model.pairs), margins


_SCORE_TYPE = T.StructType(
    [T.StructField("prediction", T.IntegerType()), T.StructField("probability", T.ArrayType(T.DoubleType()))]
)


def svm_udf(model: SVMModel):
    @F.pandas_udf(_SCORE_TYPE)
    def score(col: pd.Series) -> pd.DataFrame:
        x = np.stack(col.to_numpy()) if len(col) else np.zeros((0, model.landmarks.shape[1]))
        if not len(col):
            return pd.DataFrame({"prediction": pd.Series([], dtype="int32"), "probability": []})
        winner, prob, _ = score_arrays(model, x)
        return pd.DataFrame({"prediction": winner.astype("int32"), "probability": list(prob)})

    return score


def _platt(margins: DataFrame, pairs) -> np.ndarray:
    """Sigmoid (A, B) per pair: P(first class) = 1 / (1 + exp(-(A m + B)))."""

    def fit(idx: int) -> tuple[float, float]:
        a, b = pairs[idx]
        rows = margins.filter(F.col("label").isin(a, b)).select(
            array_to_vector(F.array(F.col("_m")[idx])).alias("_f"),
            F.when(F.col("label") == a, 1.0).otherwise(0.0).alias("_y"), F.col("_n").cast("double").alias("_n"),
        )
        lr = LogisticRegression(featuresCol="_f", labelCol="_y", weightCol="_n", regParam=0.0, maxIter=100, standardization=False)
        m = lr.fit(rows)
        return float(m.coefficients[0]), float(m.intercept)

    with ThreadPoolExecutor(max_workers=len(pairs)) as pool:
        return np.array(list(pool.map(fit, range(len(pairs)))))


def fit_svm(train: DataFrame, params: SVMParams = SVMParams(), features: str = "scaled", key: str = "accident_id",
            calibrate: bool = True) -> SVMModel:
    """Fit on (key, scaled features array, label) rows with balanced weights.

    ``calibrate=False`` skips the fits behind the probabilities, for callers
    that only need the predicted class.
    """
    spark = train.sparkSession
    ship_package(spark)
    classes = sorted(r["label"] for r in train.select("label").distinct().collect())
    pairs = list(itertools.combinations(classes, 2))
    gamma = params.gamma
    if gamma is None:
        from sevlane.operators.features import kernel_gamma

        n_features = len(train.select(features).first()[0])
        gamma = kernel_gamma(train, features, n_features)["raw"][1]
    # Landmarks: the m rows with the smallest hash of their key (a bounded top-k).
    h = key_hash(params.seed, "landmarks", key)
    picked = train.select(features, h.alias("_h"), key).orderBy("_h", key).limit(params.landmarks).collect()
    landmarks = np.array([r[features] for r in picked], dtype=float)
    projection = nystroem_projection(landmarks, gamma, params.eig_floor)

    weights = class_weight_map(balanced_weights(train))
    if calibrate:
        train = stratified_split(train, "label", key, params.calibration_fraction, params.seed, stream="calibration",
                                 out="_role", names=("fit", "calibrate"))
    else:
        train = train.withColumn("_role", F.lit("fit"))
    # Equal rows have equal kernel features, so they are kept once, with the sum of their weights.
    equal = train.groupBy(F.col(features).alias("x"), "label", F.col("_role").alias("role")).agg(F.count(F.lit(1)).alias("_n"))
    weighed = with_weights(equal, weights).withColumn("weight", F.col("weight") * F.col("_n"))
    data = stage(weighed, "svm-rows")
    # Sums depend on the order of the rows in their last digits, so it is fixed here.
    tasks = min(spark.sparkContext.defaultParallelism, data.count() // ROWS_OF_A_TASK + 1)
    laid = data.repartition(tasks, "x", "label").sortWithinPartitions("x", "label", "role")
    problems = [Problem(a, b) for a, b in pairs] + [Problem(a, b, True) for a, b in pairs if calibrate]
    coef, intercept = fit_hinge(laid, problems, landmarks, gamma, projection, params.C, params.max_iter, params.tol)
    k = len(pairs)
    model = SVMModel(classes, pairs, float(gamma), landmarks, projection, coef[:k], intercept[:k], np.tile([1.0, 0.0], (k, 1)))
    if calibrate:
        unseen = replace(model, coef=coef[k:], intercept=intercept[k:])

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def margin(col: pd.Series) -> pd.Series:
            return pd.Series(list(score_arrays(unseen, np.stack(col.to_numpy()))[2]) if len(col) else [], dtype=object)

        margins = laid.filter(F.col("role") == "calibrate").select("label", "_n", margin("x").alias("_m")).cache()
        model.platt = _platt(margins, pairs)
        margins.unpersist()
    release(data)
    return model
