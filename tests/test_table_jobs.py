"""Table jobs against their reference SQL, on regular and on odd data."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from sevlane import schema as S
from sevlane.plans import reference_sql as Q
from sevlane.plans import tables as T

from .compare import assert_same_rows

CASES = {
    "current_accident_reports": Q.CURRENT_ACCIDENT_REPORTS_SQL,
    "quarantine_accident_reports": Q.QUARANTINE_ACCIDENT_REPORTS_SQL,
    "check_domains": Q.CHECK_DOMAINS_SQL,
    "severity_revisions": Q.SEVERITY_REVISIONS_SQL,
    "report_lateness": Q.REPORT_LATENESS_SQL,
    "repeat_load_audit": Q.REPEAT_LOAD_AUDIT_SQL,
    "accident_feature_table": Q.ACCIDENT_FEATURE_TABLE_SQL,
    "risk_score": Q.RISK_SCORE_SQL,
    "formula_severity": Q.FORMULA_SEVERITY_SQL,
    "risk_term_contributions": Q.RISK_TERM_CONTRIBUTIONS_SQL,
    "formula_vs_recorded": Q.FORMULA_VS_RECORDED_SQL,
    "class_distribution": Q.CLASS_DISTRIBUTION_SQL,
    "class_distribution_by_force": Q.CLASS_DISTRIBUTION_BY_FORCE_SQL,
    "feature_value_shares": Q.FEATURE_VALUE_SHARES_SQL,
    "severity_share_by_feature": Q.SEVERITY_SHARE_BY_FEATURE_SQL,
    "monthly_severity_counts": Q.MONTHLY_SEVERITY_COUNTS_SQL,
    "decode_severity": Q.DECODE_SEVERITY_SQL,
    "synthesize_accidents": Q.SYNTHESIZE_ACCIDENTS_SQL,
    "fit_scaler": Q.FIT_SCALER_SQL,
    "balanced_weights": Q.BALANCED_WEIGHTS_SQL,
    "dedupe_score_requests": Q.DEDUPE_SCORE_REQUESTS_SQL,
    "confusion_matrix": Q.CONFUSION_MATRIX_SQL,
    "confusion_matrix_wide": Q.CONFUSION_MATRIX_WIDE_SQL,
    "accuracy_by_model": Q.ACCURACY_BY_MODEL_SQL,
    "per_class_scores": Q.PER_CLASS_SCORES_SQL,
    "weighted_scores": Q.WEIGHTED_SCORES_SQL,
    "classification_report": Q.CLASSIFICATION_REPORT_SQL,
    "cv_accuracy": Q.CV_ACCURACY_SQL,
    "compare_models": Q.COMPARE_MODELS_SQL,
    "compare_models_long": Q.COMPARE_MODELS_LONG_SQL,
    "predicted_class_distribution": Q.PREDICTED_CLASS_DISTRIBUTION_SQL,
    "vote_probability_disagreement": Q.VOTE_PROBABILITY_DISAGREEMENT_SQL,
    "validate_prediction_log": Q.VALIDATE_PREDICTION_LOG_SQL,
    "format_response": Q.FORMAT_RESPONSE_SQL,
    "prediction_drift_by_month": Q.PREDICTION_DRIFT_BY_MONTH_SQL,
    "accuracy_by_force": Q.ACCURACY_BY_FORCE_SQL,
    "feature_drift_by_month": Q.FEATURE_DRIFT_BY_MONTH_SQL,
    "probability_reliability": Q.PROBABILITY_RELIABILITY_SQL,
    "split_class_counts": Q.SPLIT_CLASS_COUNTS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    path = os.path.join(data_dir, folder)
    df = getattr(T, name)(spark, path)
    assert_same_rows(df, path, CASES[name])


def test_request_profile_counts_every_accepted_request_once(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    accepted = T._parsed(spark, folder).where("error IS NULL").select("received_at", "model", "client_id").collect()
    hours = Counter()
    for r in accepted:
        client = r["client_id"] or ""
        kind = "console" if client == "ops-console-01" else "kiosk" if client.startswith("kiosk-") else "other"
        hours[(r["received_at"].date(), r["received_at"].hour, r["model"], kind)] += 1
    rows = T.request_latency_profile(spark, folder).collect()
    assert len(rows) == len({(r["hour_of_day"], r["model"], r["client_class"]) for r in rows}) == 216
    for r in rows:
        own = [n for k, n in hours.items() if k[1:] == (r["hour_of_day"], r["model"], r["client_class"])]
        whole = sum(n for k, n in hours.items() if k[1] == r["hour_of_day"])
        assert (r["accepted"], r["peak"]) == (sum(own), max(own, default=0))
        assert r["share"] == (pytest.approx(sum(own) / whole) if whole else None)


def test_matching_dataset_has_the_recorded_shares(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    source = T.labelled(spark, folder).toPandas()
    rows = T.generate_matching_dataset(spark, folder, out=os.path.join(scratch, "out")).toPandas()
    n = len(rows)
    assert sorted(rows["row_id"]) == list(range(10 * len(source)))
    for c in [*S.FEATURES, S.LABEL]:
        want, got = source[c].value_counts(normalize=True), rows[c].value_counts(normalize=True)
        assert set(got.index) <= set(want.index)
        assert (want - got.reindex(want.index).fillna(0)).abs().max() <= 2.5 / n**0.5 + 0.001
