"""Operators over the stored prediction log.

Stored predictions are evaluated against the *current* label of their
accident: the log is joined to one (accident_id, label, force_code) row per
accident, taken from the current versions. Both sides are keyed by
``accident_id``, so the join is one shuffle (skewed keys are split by AQE).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sevlane import schema as S
from sevlane.functions.columns import clean_code
from sevlane.operators import evaluation as E
from sevlane.operators.curation import current_versions

PROBLEM_ORDER = ["model", "predicted", "length", "null_probability", "range", "sum", "fold", "eval_set", "accident"]


def current_labels(reports: DataFrame) -> DataFrame:
    """(accident_id, label, force_code) of each accident's current version."""
    cur = current_versions(reports.select(S.KEY, "ingested_at", S.LABEL, "force_code"))
    return cur.select(S.KEY, F.col(S.LABEL).alias("label"), clean_code("force_code").alias("force_code"))


def labelled_predictions(log: DataFrame, reports: DataFrame) -> DataFrame:
    """Every log row whose accident's current label is known, with that label."""
    labels = current_labels(reports).filter(F.col("label").isNotNull())
    return log.join(labels, S.KEY)


def prediction_counts(labelled: DataFrame, by=("model", "eval_set")) -> DataFrame:
    """Confusion counts of labelled predictions per group."""
    return E.confusion_counts(labelled, "label", "predicted", by)


def cv_fold_accuracy(labelled: DataFrame) -> DataFrame:
    """Accuracy per (model, fold) of cross-validation rows with folds 1-5."""
    cv = labelled.filter((F.col("eval_set") == "cv") & F.col("fold").between(1, 5))
    return E.accuracy(E.confusion_counts(cv, "label", "predicted", ["model", "fold"]), ["model", "fold"])


def cv_accuracy(labelled: DataFrame) -> DataFrame:
    """Per model: folds, fold accuracies in fold order and their plain mean."""
    return E.fold_accuracy_summary(cv_fold_accuracy(labelled), ["model"])


def holdout_metrics(labelled: DataFrame):
    """(accuracy, per-class, weighted) tables of the hold-out rows by model."""
    hold = labelled.filter(F.col("eval_set") == "holdout")
    counts = E.confusion_counts(hold, "label", "predicted", ["model"])
    per_class = E.per_class_scores(counts, ["model"])
    return E.accuracy(counts, ["model"]), per_class, E.weighted_scores(per_class, ["model"])


def compare_logged_models(labelled: DataFrame) -> DataFrame:
    """One results row per model with hold-out rows, from the stored log."""
    acc, _, weighted = holdout_metrics(labelled)
    return E.compare_models(acc, weighted, cv_accuracy(labelled))


def logged_classification_report(labelled: DataFrame) -> DataFrame:
    """Hold-out classification report rows per model, in display order."""
    acc, per_class, _ = holdout_metrics(labelled)
    return E.classification_report(per_class, acc, ["model"])


def _three_present() -> Column:
    p = F.col("probabilities")
    return (F.size(p) == 3) & F.coalesce(~F.exists(p, lambda x: x.isNull()), F.lit(False))


def top_class(p: Column) -> Column:
    """Index of the largest of three values, ties to the lower index."""
    return F.when((p[0] >= p[1]) & (p[0] >= p[2]), 0).when(p[1] >= p[2], 1).otherwise(2)


def vote_probability_disagreement(log: DataFrame) -> DataFrame:
    """Rows whose predicted class is not their most probable class."""
    p = F.col("probabilities")
    rows = log.filter(_three_present()).select(
        "log_id",
        "model",
        "predicted",
        top_class(p).alias("top_class"),
        (F.greatest(p[0], p[1], p[2]) / (p[0] + p[1] + p[2])).alias("top_probability"),
    )
    return rows.filter(F.col("predicted") != F.col("top_class"))


def validate_prediction_log(log: DataFrame, reports: DataFrame) -> DataFrame:
    """Each malformed log row with its problems, in a fixed order.

    The accident check is a left join to the distinct accident ids.
    """
    known = reports.select(S.KEY).distinct().withColumn("_known", F.lit(True))
    p = F.col("probabilities")
    size = F.coalesce(F.size(p), F.lit(-1))
    has_null = F.coalesce(F.exists(p, lambda x: x.isNull()), F.lit(False))
    out_of_range = F.coalesce(F.exists(p, lambda x: (x < 0) | (x > 1)), F.lit(False))
    total = F.aggregate(p, F.lit(0.0), lambda a, x: a + x)
    checks = {
        "model": ~F.coalesce(F.col("model").isin(*S.MODEL_KEYS), F.lit(False)),
        "predicted": ~F.coalesce(F.col("predicted").between(0, 2), F.lit(False)),
        "length": size != 3,
        "null_probability": has_null,
        "range": out_of_range,
        "sum": (size == 3) & ~has_null & (F.abs(total - F.lit(1.0)) > F.lit(0.001)),
        "fold": ((F.col("eval_set") == "cv") & ~F.coalesce(F.col("fold").between(1, 5), F.lit(False)))
        | ((F.col("eval_set") == "holdout") & F.col("fold").isNotNull()),
        "eval_set": ~F.coalesce(F.col("eval_set").isin("holdout", "cv"), F.lit(False)),
        "accident": F.col("_known").isNull(),
    }
    problems = F.array_compact(F.array(*[F.when(F.coalesce(checks[k], F.lit(False)), F.lit(k)) for k in PROBLEM_ORDER]))
    joined = log.join(known, S.KEY, "left")
    return joined.select("log_id", problems.alias("problems")).filter(F.size("problems") > 0)


def predicted_class_distribution(log: DataFrame) -> DataFrame:
    """How often each (model, eval_set) predicts each class, 0-2 always shown."""
    return E.class_shares(log, "predicted", ["model", "eval_set"])


def prediction_drift_by_month(labelled: DataFrame) -> DataFrame:
    """Monthly predicted against recorded class shares per model."""
    base = labelled.select("model", F.trunc(F.to_date("scored_at"), "month").alias("month"), "predicted", "label")
    agg = base.groupBy("model", "month").agg(
        *[F.count(F.when(F.col("predicted") == c, 1)).alias(f"p{c}") for c in E.CLASSES],
        *[F.count(F.when(F.col("label") == c, 1)).alias(f"l{c}") for c in E.CLASSES],
        F.count(F.lit(1)).alias("total"),
    )
    cells = F.array(
        *[F.struct(F.lit(c).alias("severity_class"), F.col(f"p{c}").alias("p"), F.col(f"l{c}").alias("l")) for c in E.CLASSES]
    )
    return agg.select("model", "month", F.inline(cells), "total").select(
        "model",
        "month",
        "severity_class",
        (F.col("p") / F.col("total")).alias("predicted_share"),
        (F.col("l") / F.col("total")).alias("label_share"),
        ((F.col("p") - F.col("l")) / F.col("total")).alias("gap"),
    )


def accuracy_by_force(labelled: DataFrame) -> DataFrame:
    """Hold-out accuracy per (model, cleaned force)."""
    hold = labelled.filter(F.col("eval_set") == "holdout")
    return E.accuracy(E.confusion_counts(hold, "label", "predicted", ["model", "force_code"]), ["model", "force_code"])


def probability_reliability(labelled: DataFrame) -> DataFrame:
    """How often each class was recorded where a model gave it a certain probability.

    Probabilities are taken as parts of their sum, so that percentages count
    like fractions, and sorted into ten bins. Rows without three finite,
    non-negative values and a positive sum are left out.
    """
    p = F.col("probabilities")
    total = p[0] + p[1] + p[2]
    usable = _three_present() & F.forall(p, lambda x: (x >= 0) & (x < float("inf"))) & (total > 0)
    cells = F.array(*[
        F.struct(F.lit(c).alias("severity_class"), F.round(p[c] / total, 6).alias("p"), (F.col("label") == c).alias("hit"))
        for c in E.CLASSES
    ])
    rows = labelled.filter(usable).select("model", F.inline(cells))
    return rows.groupBy("model", "severity_class", F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("p").alias("mean_probability"),
        F.avg(F.col("hit").cast("double")).alias("observed_share"),
    )
