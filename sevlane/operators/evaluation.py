"""Evaluation of predictions: confusion counts and the metrics derived from them.

Predictions are scanned once into a count table keyed by the grouping columns,
the actual class and the predicted class. Accuracy, per-class, weighted and
report rows are small aggregates over that table, so their cost does not grow
with the number of predictions.

Scores that have an empty denominator are 0, as in the usual
``zero_division=0`` convention. F1 is ``2·tp / (support + predicted)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sevlane import schema as S
from sevlane.functions.columns import lookup, percent_half_up, round_half_up, safe_ratio

CLASSES = (0, 1, 2)


def confusion_counts(df: DataFrame, label: str = "label", pred: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """Rows per (by..., actual, predicted) that occur; nulls dropped."""
    return (
        df.filter(F.col(label).isNotNull() & F.col(pred).isNotNull())
        .groupBy(*by, F.col(label).alias("actual"), F.col(pred).alias("predicted"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def confusion_matrix(counts: DataFrame, by: Sequence[str] = (), classes=CLASSES) -> DataFrame:
    """Dense matrix in long form: every (actual, predicted) pair of ``classes``."""
    cells = [(a, p) for a in classes for p in classes]
    agg = counts.groupBy(*by).agg(
        *[
            F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n")).otherwise(0)).alias(f"c{a}_{p}")
            for a, p in cells
        ]
    )
    grid = F.array(
        *[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}_{p}").alias("n")) for a, p in cells]
    )
    return agg.select(*by, F.inline(grid)).withColumn("n", F.col("n").cast("bigint"))


def confusion_matrix_wide(counts: DataFrame, by: Sequence[str] = (), classes=CLASSES) -> DataFrame:
    """One row per actual class with a count column per predicted class."""
    long = confusion_matrix(counts, by, classes)
    wide = long.groupBy(*by, "actual").pivot("predicted", list(classes)).agg(F.sum("n"))
    preds = [F.coalesce(F.col(str(p)), F.lit(0)).cast("bigint").alias(f"pred_{p}") for p in classes]
    out = wide.select(*by, "actual", *preds)
    support = None
    for p in classes:
        support = F.col(f"pred_{p}") if support is None else support + F.col(f"pred_{p}")
    return out.withColumn("support", support)


def accuracy(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows, correct rows and their share per group."""
    return counts.groupBy(*by).agg(
        F.sum("n").cast("bigint").alias("n"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).cast("bigint").alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("n"))


def per_class_scores(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One-vs-rest precision, recall and F1 for each class seen in a group.

    A group's classes are the union of its actual and predicted values. Each
    count row is split into an "actual" and a "predicted" contribution, so one
    aggregation gives tp, support and predicted counts.
    """
    parts = F.array(
        F.struct(
            F.col("actual").alias("label"),
            F.col("n").alias("support"),
            F.lit(0).cast("bigint").alias("predicted_n"),
            F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0).cast("bigint").alias("tp"),
        ),
        F.struct(
            F.col("predicted").alias("label"),
            F.lit(0).cast("bigint").alias("support"),
            F.col("n").alias("predicted_n"),
            F.lit(0).cast("bigint").alias("tp"),
        ),
    )
    sums = counts.select(*by, F.inline(parts)).groupBy(*by, "label").agg(
        F.sum("tp").alias("tp"), F.sum("support").alias("support"), F.sum("predicted_n").alias("predicted_n")
    )
    return sums.select(
        *by,
        "label",
        safe_ratio(F.col("tp"), F.col("predicted_n")).alias("precision"),
        safe_ratio(F.col("tp"), F.col("support")).alias("recall"),
        safe_ratio(F.lit(2) * F.col("tp"), F.col("support") + F.col("predicted_n")).alias("f1"),
        F.col("support").cast("bigint").alias("support"),
        F.col("predicted_n").cast("bigint").alias("predicted_n"),
    )


def weighted_scores(per_class: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Support-weighted precision, recall and F1 per group."""
    total = F.sum("support")

    def wavg(c: str) -> Column:
        return safe_ratio(F.sum(F.col(c) * F.col("support")), total).alias(c)

    return per_class.groupBy(*by).agg(wavg("precision"), wavg("recall"), wavg("f1"))


def classification_report(per_class: DataFrame, acc: DataFrame, by: Sequence[str] = (), digits: int = 2) -> DataFrame:
    """Report rows: classes, then ``accuracy``, ``macro avg``, ``weighted avg``.

    Class rows are named Slight, Serious, Fatal for 0, 1, 2 (other classes by
    their number). The accuracy row holds the accuracy in ``f1``. Scores are
    rounded half up to ``digits`` decimals; ``order`` sorts rows for display.
    A report over a single group needs no ``by``.
    """
    if not by:
        one = F.lit(1).alias("_g")
        out = classification_report(per_class.select("*", one), acc.select("*", one), ["_g"], digits)
        return out.drop("_g")
    name = F.coalesce(lookup(S.SEVERITY_NAMES, "label"), F.col("label").cast("string"))
    classes = per_class.select(
        *by,
        name.alias("row_name"),
        "precision",
        "recall",
        "f1",
        "support",
        F.col("label").cast("double").alias("order"),
    )
    groups = per_class.groupBy(*by).agg(
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        safe_ratio(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
        safe_ratio(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
        safe_ratio(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("wf"),
    ).join(acc.select(*by, F.col("n").alias("total"), "accuracy"), list(by))
    summary = F.array(
        F.struct(
            F.lit("accuracy").alias("row_name"),
            F.lit(None).cast("double").alias("precision"),
            F.lit(None).cast("double").alias("recall"),
            F.col("accuracy").alias("f1"),
            F.col("total").alias("support"),
            F.lit(1e9).alias("order"),
        ),
        F.struct(
            F.lit("macro avg").alias("row_name"),
            F.col("mp").alias("precision"),
            F.col("mr").alias("recall"),
            F.col("mf").alias("f1"),
            F.col("total").alias("support"),
            F.lit(1e9 + 1).alias("order"),
        ),
        F.struct(
            F.lit("weighted avg").alias("row_name"),
            F.col("wp").alias("precision"),
            F.col("wr").alias("recall"),
            F.col("wf").alias("f1"),
            F.col("total").alias("support"),
            F.lit(1e9 + 2).alias("order"),
        ),
    )
    rows = classes.unionByName(groups.select(*by, F.inline(summary)))
    return rows.select(
        *by,
        "row_name",
        round_half_up(F.col("precision"), digits).alias("precision"),
        round_half_up(F.col("recall"), digits).alias("recall"),
        round_half_up(F.col("f1"), digits).alias("f1"),
        F.col("support").cast("bigint").alias("support"),
        "order",
    )


def fold_accuracy_summary(fold_acc: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Per group: number of folds, fold accuracies in fold order, their mean.

    The input has one row per (group, fold), so the per-group list holds at
    most the number of folds.
    """
    return fold_acc.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("fold"), F.col("accuracy")))), lambda s: s["accuracy"]
        ).alias("fold_accuracies"),
        F.avg("accuracy").alias("cv_accuracy"),
    )


def compare_models(holdout_acc: DataFrame, holdout_weighted: DataFrame, cv: DataFrame | None) -> DataFrame:
    """One results row per model with five metrics at four decimals.

    ``holdout_acc`` and ``holdout_weighted`` are keyed by ``model``; ``cv``
    has ``model`` and ``cv_accuracy`` (or is None).
    """
    base = holdout_acc.select("model", "accuracy").join(
        holdout_weighted.select("model", "f1", "precision", "recall"), "model", "left"
    )
    if cv is not None:
        base = base.join(cv.select("model", "cv_accuracy"), "model", "left")
    else:
        base = base.withColumn("cv_accuracy", F.lit(None).cast("double"))
    name = F.coalesce(lookup(S.MODEL_NAMES, "model"), F.col("model"))
    return base.select(
        "model",
        name.alias("model_name"),
        *[round_half_up(F.col(c), 4).alias(c) for c in ("accuracy", "cv_accuracy", "f1", "precision", "recall")],
    )


COMPARE_METRICS = [("Test Accuracy %", "accuracy"), ("Weighted F1 %", "f1"), ("5-Fold CV Acc %", "cv_accuracy")]


def compare_models_long(compared: DataFrame) -> DataFrame:
    """Long percent view of the comparison: one row per model and metric."""
    cells = F.array(
        *[F.struct(F.lit(label).alias("metric"), F.col(c).alias("value")) for label, c in COMPARE_METRICS]
    )
    return compared.select("model", "model_name", F.inline(cells)).select(
        "model", "model_name", "metric", percent_half_up(F.col("value"), 1).alias("percent")
    )


def class_shares(df: DataFrame, col: str, by: Sequence[str], classes=CLASSES, out: str = "predicted") -> DataFrame:
    """Rows per (by..., value) with classes always present and other values kept.

    ``percent`` is 100 x n / rows of the group, rounded to one decimal.
    """
    counts = df.groupBy(*by, F.col(col).alias(out)).agg(F.count(F.lit(1)).alias("n"))
    zeros = counts.select(*by).distinct().select(
        *by, F.explode(F.array(*[F.lit(c) for c in classes])).alias(out), F.lit(0).cast("bigint").alias("n")
    )
    merged = counts.unionByName(zeros).groupBy(*by, out).agg(F.sum("n").cast("bigint").alias("n"))
    total = F.sum("n").over(Window.partitionBy(*by))
    return merged.withColumn("percent", round_half_up(F.lit(100.0) * F.col("n") / total, 1))
