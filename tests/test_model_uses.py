"""Uses of trained models, with small settings."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sevlane import schema as S
from sevlane.plans import model_uses, tables, training

from .test_training import SMALL


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_open_casualties_get_an_outcome_from_each_model(spark, folder):
    rows = model_uses.predict_open_casualty_outcomes(spark, folder, SMALL).collect()
    source = spark.read.parquet(os.path.join(folder, "casualty_records.parquet")).dropna(subset=S.CASUALTY_FEATURES)
    still_open = {r[0] for r in source.where("outcome IS NULL").select("casualty_id").collect()}
    for m in S.MODEL_KEYS:
        assert {r["casualty_id"] for r in rows if r["model"] == m and r["role"] == "open"} == still_open
    assert len(rows) == len({(r["model"], r["casualty_id"]) for r in rows})
    for r in rows:
        assert len(r["probability"]) == 4 and sum(r["probability"]) == pytest.approx(1, abs=1e-9)
        assert (r["label"] is None) == (r["role"] == "open")


def test_scenarios_agree_with_scoring_each_accident(spark, folder):
    rows = {(r["model"], r["scenario"], r["severity_class"]): r for r in model_uses.intervention_effect(spark, folder, SMALL).collect()}
    assert len(rows) == 36
    accidents = tables.curated(spark, folder).select(*S.FEATURES).collect()
    scored = training.save_and_load_bundle(spark, folder, SMALL).collect()
    for m in S.MODEL_KEYS:
        own = [r for r in scored if r["model"] == m]
        for c in range(3):
            r = rows[(m, "recorded", c)]
            assert (r["changed"], r["difference"]) == (0, 0)
            assert r["predicted"] == sum(x["prediction"] == c for x in own)
            assert r["expected"] == pytest.approx(sum(x["probability"][c] for x in own))
            assert rows[(m, "sober", c)]["changed"] == sum(a["Alcohol_Involved"] == 1 for a in accidents)
            assert rows[(m, "belted", c)]["changed"] == sum(a["Seatbelt_Worn"] == 0 for a in accidents)
            assert rows[(m, "slower", c)]["changed"] == sum(a["Speed_Limit_kmh"] > 50 for a in accidents)


def test_form_answers_cover_the_form_and_equal_scoring(spark, folder):
    answers = model_uses.precompute_form_answers(spark, folder, SMALL)
    assert answers.count() == answers.select("model", *S.REQUEST_KEYS).distinct().count() == 777_600
    accidents = tables.curated(spark, folder).select(S.KEY, *[F.col(f).alias(k) for f, k in zip(S.FEATURES, S.REQUEST_KEYS)])
    scored = training.save_and_load_bundle(spark, folder, SMALL).join(accidents, S.KEY)
    both = scored.join(answers, ["model", *S.REQUEST_KEYS])
    assert both.count() == scored.count()
    assert both.where("prediction != severity_index").count() == 0


def test_audit_ranks_every_labelled_accident(spark, folder):
    rows = model_uses.audit_recorded_severity(spark, folder, SMALL).collect()
    assert len(rows) == tables.accident_feature_table(spark, folder).count()
    rows.sort(key=lambda r: (r["label_probability"], r[S.KEY]))
    assert [r["doubt_rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(r["label_probability"] == r["probability"][r["label"]] for r in rows)
