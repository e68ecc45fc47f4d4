"""Jobs over the raw tables of a folder: curation, profiles, requests, logs.

Each job takes the SparkSession and the folder that holds the
``accident_reports``, ``score_requests`` and ``prediction_log`` tables, reads
them with their declared schemas and returns a DataFrame. Jobs that must
leave files behind write them below the shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevlane import schema as S
from sevlane.operators import curation as C
from sevlane.operators import evaluation as E
from sevlane.operators import features as FT
from sevlane.operators import margins as MG
from sevlane.operators import predlog as PL
from sevlane.operators import profiling as P
from sevlane.operators import requests as R
from sevlane.operators import response as RS
from sevlane.operators import sampling as SM
from sevlane.operators import scorecard as SC
from sevlane.operators import synth as SY
from sevlane.plans.workspace import exists, job_dir, written
from sevlane.sources import files
from sevlane.sources.tables import read_accident_reports, read_prediction_log, read_score_requests, table_path


def reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_accident_reports(spark, table_path(folder, "accident_reports"))


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_score_requests(spark, table_path(folder, "score_requests"))


def prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_prediction_log(spark, table_path(folder, "prediction_log"))


# ---- accident curation ------------------------------------------------------


def current_accident_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Latest loaded version of every accident, columns unchanged."""
    return C.current_versions(reports(spark, folder))


def quarantine_accident_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Current versions unusable as model input, with every reason."""
    return C.quarantine_accident_reports(reports(spark, folder))


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-domain feature names of every current accident."""
    return C.check_domains(reports(spark, folder))


def severity_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents whose severity changed between first and current version."""
    return C.severity_revisions(reports(spark, folder))


def report_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per force: how late first reports arrive after the accident."""
    return C.report_lateness(reports(spark, folder))


def repeat_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file: rows, exact repeats, accidents and new versions."""
    return C.repeat_load_audit(reports(spark, folder))


CURATED_COLUMNS = [
    S.KEY, "force_code", "occurred_at", "ingested_at", *S.FEATURES, S.LABEL,
]


def ingest_accident_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the curated table and the quarantine, then return the curated rows.

    Current versions are computed once and written to a checkpoint folder,
    so the curated and quarantine outputs come from one shuffle. Both
    outputs are replaced on every run.
    """
    src = table_path(folder, "accident_reports")
    out = out or job_dir(spark, "ingest", src)
    current = C.with_clean_force(C.current_versions(read_accident_reports(spark, src)))
    current.withColumn("_curated", C.is_curated()).write.mode("overwrite").parquet(f"{out}/current")
    staged = spark.read.parquet(f"{out}/current")
    staged.filter("_curated").select(*CURATED_COLUMNS).write.mode("overwrite").parquet(f"{out}/curated")
    C.quarantine(staged.filter(~F.col("_curated"))).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/curated")


def curated(spark: SparkSession, folder: str) -> DataFrame:
    return C.curated_accidents(reports(spark, folder))


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    return C.labelled_accidents(reports(spark, folder))


def accident_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Curated labelled accidents as (accident_id, features, label)."""
    return FT.assemble_features(labelled(spark, folder))


#: Part of the stored feature table's name. Raise it when a change of code changes its rows.
FEATURES_VERSION = 1


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """``accident_feature_table`` as a stored table, curated once for each state of the reports."""
    out = job_dir(spark, "features", table_path(folder, "accident_reports"), params=f"version {FEATURES_VERSION}")
    if exists(spark, f"{out}/_SUCCESS"):
        return spark.read.parquet(out)
    return written(accident_feature_table(spark, folder), out)


def export_dataset_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the labelled training records as CSV, then read them back."""
    out = out or job_dir(spark, "export_csv", table_path(folder, "accident_reports"))
    files.write_csv(labelled(spark, folder), out)
    return files.read_csv(spark, out)


# ---- risk score and profiles ------------------------------------------------


def risk_score(spark: SparkSession, folder: str) -> DataFrame:
    return SC.risk_score(C.current_versions(reports(spark, folder)))


def formula_severity(spark: SparkSession, folder: str) -> DataFrame:
    return SC.formula_severity(C.current_versions(reports(spark, folder)))


def risk_term_contributions(spark: SparkSession, folder: str) -> DataFrame:
    return SC.risk_term_contributions(curated(spark, folder))


def formula_vs_recorded(spark: SparkSession, folder: str) -> DataFrame:
    return SC.formula_vs_recorded(labelled(spark, folder))


def calibrate_severity_cuts(spark: SparkSession, folder: str) -> DataFrame:
    return SC.calibrate_severity_cuts(SC.risk_score(curated(spark, folder)))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return P.class_distribution(C.current_versions(reports(spark, folder)))


def class_distribution_by_force(spark: SparkSession, folder: str) -> DataFrame:
    cur = C.with_clean_force(C.current_versions(reports(spark, folder)))
    return P.class_distribution_by_force(cur.filter(F.col(S.LABEL).isNotNull()))


def feature_value_shares(spark: SparkSession, folder: str) -> DataFrame:
    return P.feature_value_shares(C.current_versions(reports(spark, folder)))


def severity_share_by_feature(spark: SparkSession, folder: str) -> DataFrame:
    return P.severity_share_by_feature(labelled(spark, folder))


def monthly_severity_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.monthly_severity_counts(C.current_versions(reports(spark, folder)))


def decode_severity(spark: SparkSession, folder: str) -> DataFrame:
    return RS.decode_severity(C.current_versions(reports(spark, folder)))


def synthesize_accidents(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return SY.synthesize_accidents(reports(spark, folder), seed)


def generate_dataset(spark: SparkSession, folder: str, out: str | None = None, seed: int = 42) -> DataFrame:
    """Generate synthetic accidents, export them as CSV, return class counts."""
    src = table_path(folder, "accident_reports")
    out = out or job_dir(spark, "generate_dataset", src, params=f"seed={seed}")
    files.write_csv(SY.synthesize_accidents(read_accident_reports(spark, src), seed), out)
    return P.class_distribution(files.read_csv(spark, out))


# ---- splits, scaling and weights --------------------------------------------


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    table = feature_table(spark, folder)
    return SM.stratified_split(table).select(S.KEY, "label", "split")


def split_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.sql import Window

    counts = stratified_split(spark, folder).groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("split"))
    return counts.withColumn("percent", F.round(F.lit(100.0) * F.col("n") / total, 1))


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    table = feature_table(spark, folder)
    return SM.stratified_split(table).filter(F.col("split") == "train").drop("split")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    return SM.stratified_folds(training_rows(spark, folder)).select(S.KEY, "label", "fold")


def fold_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (fold, class) of the training folds, zero cells included."""
    from pyspark.sql import Window

    folds = stratified_folds(spark, folder)
    counts = folds.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n"))
    labels = counts.select("label").distinct()
    grid = labels.select("label", F.explode(F.sequence(F.lit(0), F.lit(4))).alias("fold"), F.lit(0).cast("bigint").alias("n"))
    merged = counts.unionByName(grid).groupBy("fold", "label").agg(F.sum("n").cast("bigint").alias("n"))
    return merged.withColumn("fold_total", F.sum("n").over(Window.partitionBy("fold")))


def network_validation_split(spark: SparkSession, folder: str) -> DataFrame:
    return SM.validation_split(training_rows(spark, folder)).select(S.KEY, "label", "role")


def fit_scaler(spark: SparkSession, folder: str) -> DataFrame:
    return FT.fit_scaler(accident_feature_table(spark, folder)).to_frame(spark)


def apply_scaler(spark: SparkSession, folder: str) -> DataFrame:
    scaler = FT.fit_scaler(accident_feature_table(spark, folder))
    table = FT.assemble_features(curated(spark, folder))
    return table.select(S.KEY, scaler.transform_column("features").alias("scaled"), "label")


def balanced_weights(spark: SparkSession, folder: str) -> DataFrame:
    return FT.balanced_weights(accident_feature_table(spark, folder))


def kernel_gamma(spark: SparkSession, folder: str) -> DataFrame:
    table = accident_feature_table(spark, folder)
    return FT.kernel_gamma_frame(spark, FT.kernel_gamma(table))


# ---- scoring requests -------------------------------------------------------


def dedupe_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    return R.dedupe_requests(requests(spark, folder))


def parse_requests(spark: SparkSession, folder: str) -> DataFrame:
    return R.parse_request_table(requests(spark, folder))


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return R.parse_unique(requests(spark, folder))


def request_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return R.split_rejects(_parsed(spark, folder))[1]


def request_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.request_error_summary(_parsed(spark, folder))


def requests_by_client_model(spark: SparkSession, folder: str) -> DataFrame:
    return R.requests_by_client_model(_parsed(spark, folder))


def request_domain_flags(spark: SparkSession, folder: str) -> DataFrame:
    return R.request_domain_flags(_parsed(spark, folder))


def reject_rate_by_client(spark: SparkSession, folder: str) -> DataFrame:
    return R.reject_rate_by_client(_parsed(spark, folder))


# ---- stored predictions -----------------------------------------------------


def _labelled_log(spark: SparkSession, folder: str) -> DataFrame:
    return PL.labelled_predictions(prediction_log(spark, folder), reports(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    counts = PL.prediction_counts(_labelled_log(spark, folder))
    return E.confusion_matrix(counts, ["model", "eval_set"])


def model_score_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy and F1 of each model with error margins."""
    return MG.score_margins(_labelled_log(spark, folder).where(F.col("eval_set") == "holdout"))


def confusion_matrix_wide(spark: SparkSession, folder: str) -> DataFrame:
    counts = PL.prediction_counts(_labelled_log(spark, folder))
    return E.confusion_matrix_wide(counts, ["model", "eval_set"])


def accuracy_by_model(spark: SparkSession, folder: str) -> DataFrame:
    return E.accuracy(PL.prediction_counts(_labelled_log(spark, folder)), ["model", "eval_set"])


def per_class_scores(spark: SparkSession, folder: str) -> DataFrame:
    return E.per_class_scores(PL.prediction_counts(_labelled_log(spark, folder)), ["model", "eval_set"])


def weighted_scores(spark: SparkSession, folder: str) -> DataFrame:
    per_class = E.per_class_scores(PL.prediction_counts(_labelled_log(spark, folder)), ["model", "eval_set"])
    return E.weighted_scores(per_class, ["model", "eval_set"])


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return PL.logged_classification_report(_labelled_log(spark, folder)).orderBy("model", "order").drop("order")


def cv_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return PL.cv_accuracy(_labelled_log(spark, folder))


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    return PL.compare_logged_models(_labelled_log(spark, folder))


def compare_models_long(spark: SparkSession, folder: str) -> DataFrame:
    return E.compare_models_long(PL.compare_logged_models(_labelled_log(spark, folder)))


def predicted_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return PL.predicted_class_distribution(prediction_log(spark, folder))


def vote_probability_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    return PL.vote_probability_disagreement(prediction_log(spark, folder))


def validate_prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    return PL.validate_prediction_log(prediction_log(spark, folder), reports(spark, folder))


def format_response(spark: SparkSession, folder: str) -> DataFrame:
    return RS.format_response(prediction_log(spark, folder))


def prediction_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return PL.prediction_drift_by_month(_labelled_log(spark, folder))


def accuracy_by_force(spark: SparkSession, folder: str) -> DataFrame:
    return PL.accuracy_by_force(_labelled_log(spark, folder))


def store_and_load_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the logged metrics and reports as JSON and read them back."""
    out = out or job_dir(spark, "reports", table_path(folder, "prediction_log"), table_path(folder, "accident_reports"))
    lab = _labelled_log(spark, folder)
    files.write_reports(PL.compare_logged_models(lab), PL.logged_classification_report(lab), out)
    return files.read_reports(spark, out)


# ---- monitoring -------------------------------------------------------------


def feature_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly feature-value shares against those of the training rows."""
    return P.feature_drift_by_month(curated(spark, folder))


def request_latency_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted requests by hour of day, model and kind of client, with the busiest hour."""
    return R.request_latency_profile(_parsed(spark, folder))


def probability_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded shares of each class by the probability that models gave it."""
    return PL.probability_reliability(_labelled_log(spark, folder))


def generate_matching_dataset(spark: SparkSession, folder: str, out: str | None = None, times: int = 10, seed: int = 42) -> DataFrame:
    """Synthetic accidents that share the recorded ones' value shares, also exported as CSV."""
    src = table_path(folder, "accident_reports")
    out = out or job_dir(spark, "matching_dataset", src, params=f"{times}|{seed}")
    table = written(labelled(spark, folder).select(*S.FEATURES, S.LABEL), f"{out}/recorded")
    rows = SY.generate_matching(table, times * table.count(), seed)
    files.write_csv(rows, f"{out}/csv")
    return rows
