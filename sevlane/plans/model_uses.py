"""Jobs that put trained models to use: open casualties, what-if scenarios, stored answers, label review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sevlane import schema as S
from sevlane.models.bundle import Bundle, load_bundle, save_bundle
from sevlane.models.common import release, stage
from sevlane.operators.features import assemble_features
from sevlane.operators.response import percent_struct
from sevlane.operators.sampling import stratified_folds
from sevlane.operators.scorecard import severity_name
from sevlane.plans.tables import curated, feature_table
from sevlane.plans.training import Task, TrainParams, fit_bundle, fit_model, predict_model, split_table, trained
from sevlane.plans.workspace import job_dir, written
from sevlane.sources.tables import read_casualty_records, table_path

CASUALTY_TASK = Task("casualty_id", tuple(S.CASUALTY_FEATURES), 4)


def score_with_each(bundle: Bundle, df: DataFrame) -> DataFrame:
    """Every row once for each model, with ``model``, ``prediction`` and ``probability``."""
    rf, svm, nn = (bundle.score(df, k).withColumn("model", F.lit(k)) for k in S.MODEL_KEYS)
    return rf.unionByName(svm).unionByName(nn)


def predict_open_casualty_outcomes(spark: SparkSession, folder: str, params: TrainParams = TrainParams()) -> DataFrame:
    """Train on casualties whose outcome is known; predict the test rows and the open cases.

    Casualties with a missing or non-finite feature are left out. The scaler
    and the models are stored as one bundle beside the predictions.
    """
    src = table_path(folder, "casualty_records")
    out = job_dir(spark, "casualties", src, params=params.digest())
    table = assemble_features(read_casualty_records(spark, src), S.CASUALTY_FEATURES, "outcome", "casualty_id")
    finite = F.forall("features", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    table = stage(table.filter(finite & (F.col("label").isNull() | F.col("label").between(0, 3))), "casualties")
    split = split_table(table.filter(F.col("label").isNotNull()), params, CASUALTY_TASK)
    save_bundle(fit_bundle(split.filter(F.col("split") == "train").drop("split"), params, CASUALTY_TASK), spark, f"{out}/bundle")
    asked = split.filter(F.col("split") == "test").withColumnRenamed("split", "role").unionByName(
        table.filter(F.col("label").isNull()).withColumn("role", F.lit("open"))
    )
    scored = score_with_each(load_bundle(spark, f"{out}/bundle"), asked)
    result = written(scored.select("model", "casualty_id", "role", "label", "prediction", "probability"), f"{out}/predictions")
    release(split)
    release(table)
    return result


def scenarios() -> dict[str, dict[str, Column]]:
    """What each scenario makes of a feature."""
    return {
        "recorded": {},
        "sober": {"Alcohol_Involved": F.lit(0)},
        "belted": {"Seatbelt_Worn": F.lit(1)},
        "slower": {"Speed_Limit_kmh": F.least("Speed_Limit_kmh", F.lit(50))},
    }


def intervention_effect(spark: SparkSession, folder: str, params: TrainParams = TrainParams()) -> DataFrame:
    """How severities would shift if nobody had drunk, everyone wore a seatbelt, or limits were 50 at most.

    Accidents with equal features get equal answers, so they are counted
    first. However many accidents there are, the models score no more rows
    than there are combinations of feature values.
    """
    bundle = load_bundle(spark, f"{trained(spark, folder, params)}/bundle")
    counts = stage(curated(spark, folder).groupBy(*S.FEATURES).agg(F.count(F.lit(1)).alias("n")), "combinations")
    cases = None
    for name, new in scenarios().items():
        changed = F.lit(False)
        for c, value in new.items():
            changed = changed | (value != F.col(c))
        features = F.array(*[new.get(c, F.col(c)).cast("double") for c in S.FEATURES])
        case = counts.select(F.lit(name).alias("scenario"), "n", changed.alias("changed"), features.alias("features"))
        cases = case if cases is None else cases.unionByName(case)
    classes = F.array(*[
        F.struct(
            F.lit(c).alias("severity_class"),
            F.when(F.col("prediction") == c, F.col("n")).otherwise(0).alias("p"),
            (F.col("probability")[c] * F.col("n")).alias("e"),
        )
        for c in range(3)
    ])
    rows = score_with_each(bundle, cases).select("model", "scenario", F.when(F.col("changed"), F.col("n")).otherwise(0).alias("c"), F.inline(classes))
    totals = rows.groupBy("model", "scenario", "severity_class").agg(
        F.sum("c").alias("changed"), F.sum("p").alias("predicted"), F.sum("e").alias("expected")
    )
    recorded = F.max(F.when(F.col("scenario") == "recorded", F.col("expected"))).over(Window.partitionBy("model", "severity_class"))
    out = job_dir(spark, "interventions", table_path(folder, "accident_reports"), params=params.digest())
    result = written(totals.withColumn("difference", F.col("expected") - recorded), out)
    release(counts)
    return result


def precompute_form_answers(spark: SparkSession, folder: str, params: TrainParams = TrainParams()) -> DataFrame:
    """Each stored model's answer to every combination of values that the entry form offers, written as a table."""
    bundle = load_bundle(spark, f"{trained(spark, folder, params)}/bundle")
    grid = spark.range(1).select()
    for key, feature in zip(S.REQUEST_KEYS, S.FEATURES, strict=True):
        grid = grid.select("*", F.explode(F.array(*map(F.lit, S.domain_values(feature)))).alias(key))
        if key == "speed":  # the first two make enough rows to deal out
            grid = grid.repartition("hour", "speed")
    asked = grid.withColumn("features", F.array(*[F.col(k).cast("double") for k in S.REQUEST_KEYS]))
    answers = score_with_each(bundle, asked).select(
        "model", *S.REQUEST_KEYS, severity_name("prediction").alias("severity"),
        F.col("prediction").alias("severity_index"), percent_struct("probability").alias("probabilities"),
    )
    return written(answers, job_dir(spark, "form_answers", table_path(folder, "accident_reports"), params=params.digest()))


def ranked(df: DataFrame, order: list[str], out: str) -> DataFrame:
    """Number all rows from 1 in ``order`` in ``out``, without bringing them into one task.

    Rows are dealt out by ranges of ``order`` and written, which fixes the
    ranges; each range is then numbered on its own, after the rows before it.
    """
    dealt = stage(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranges", cache=False)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    sizes = dealt.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return dealt.withColumn(out, own).join(offsets, "_part").withColumn(out, F.col(out) + F.col("_before")).drop("_part", "_before")


def audit_recorded_severity(spark: SparkSession, folder: str, params: TrainParams = TrainParams()) -> DataFrame:
    """Rank labelled accidents by how little a forest that never saw them believes their recorded severity."""
    folded = stage(stratified_folds(feature_table(spark, folder), k=params.folds, seed=params.seed), "audit")
    judged = None
    for fold in range(params.folds):
        model, scaler = fit_model("rf", folded.filter(F.col("fold") != fold).drop("fold"), params)
        part = predict_model("rf", model, scaler, folded.filter(F.col("fold") == fold))
        judged = part if judged is None else judged.unionByName(part)
    judged = judged.select(S.KEY, "label", "fold", "prediction", "probability",
                           F.element_at("probability", F.col("label") + 1).alias("label_probability"))
    out = job_dir(spark, "severity_audit", table_path(folder, "accident_reports"), params=params.digest())
    result = written(ranked(judged, ["label_probability", S.KEY], "doubt_rank"), out)
    release(folded)
    return result
