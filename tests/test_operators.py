"""Operator laws on small tables that the tests build, with odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sevlane import schema as S
from sevlane.operators import evaluation as E
from sevlane.operators import features as FT
from sevlane.operators import sampling as SM
from sevlane.plans import tables


def _rows_with_classes(spark, sizes, start=0):
    rows, key = [], start
    for label, n in enumerate(sizes):
        for _ in range(n):
            rows.append((key, label, float(key % 7)))
            key += 1
    return spark.createDataFrame(rows, "accident_id long, label int, x double")


@pytest.mark.parametrize(
    "sizes,test",
    [((1305, 1350, 345), (261, 270, 69)), ((7, 5, 3), (1, 1, 1))],
)
def test_split_sizes_are_exact(spark, sizes, test):
    df = _rows_with_classes(spark, sizes)
    split = SM.stratified_split(df)
    got = {r["label"]: r["n"] for r in split.filter("split = 'test'").groupBy("label").count().withColumnRenamed("count", "n").collect()}
    assert tuple(got[c] for c in range(3)) == test
    assert split.count() == sum(sizes)


def test_split_rejects_a_single_row_class(spark):
    with pytest.raises(ValueError):
        SM.stratified_split(_rows_with_classes(spark, (5, 1)))


def test_split_ignores_partitioning_and_order(spark):
    df = _rows_with_classes(spark, (300, 200, 50))
    a = {r["accident_id"]: r["split"] for r in SM.stratified_split(df.repartition(7)).collect()}
    b = {r["accident_id"]: r["split"] for r in SM.stratified_split(df.orderBy(F.desc("accident_id")).coalesce(1)).collect()}
    assert a == b


def test_bucketed_rank_equals_whole_class_rank(spark):
    df = _rows_with_classes(spark, (400, 300, 90))
    small = SM.stratified_rank(df, "label", "accident_id", 42, "split", bits=6)
    whole = SM.stratified_rank(df, "label", "accident_id", 42, "split", bits=0)
    assert {r["accident_id"]: r["_rank"] for r in small.collect()} == {r["accident_id"]: r["_rank"] for r in whole.collect()}


def test_fold_sizes(spark):
    folds = SM.stratified_folds(_rows_with_classes(spark, (7, 5, 3)), k=5)
    got = {(r["fold"], r["label"]): r["count"] for r in folds.groupBy("fold", "label").count().collect()}
    expected = {0: [2, 2, 1, 1, 1], 1: [1, 1, 1, 1, 1], 2: [0, 0, 1, 1, 1]}
    for label, sizes in expected.items():
        assert [got.get((f, label), 0) for f in range(5)] == sizes
    assert SM.fold_sizes({0: 7, 1: 5, 2: 3}, 5)[(0, 0)] == 2


def test_balanced_weights(spark):
    w = {r["label"]: r["weight"] for r in FT.balanced_weights(_rows_with_classes(spark, (1044, 1080, 276))).collect()}
    assert w[0] == pytest.approx(0.766284, abs=1e-6)
    assert w[1] == pytest.approx(0.740741, abs=1e-6)
    assert w[2] == pytest.approx(2.898551, abs=1e-6)


def test_scaler_uses_population_deviation_and_unit_scale(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    scaler = FT.fit_scaler(df, names=["a", "b"])
    assert scaler.means == pytest.approx([2.0, 5.0])
    assert scaler.scales == pytest.approx([0.816497, 1.0], abs=1e-6)
    out = scaler.transform(spark.createDataFrame([([4.0, 7.0],)], "features array<double>")).first()["scaled"]
    assert out == pytest.approx([2.449490, 2.0], abs=1e-6)


def test_kernel_gamma_pooled_variance(spark):
    df = spark.createDataFrame([([0.0, 2.0],), ([4.0, 6.0],)], "features array<double>")
    raw = FT.kernel_gamma(df, "features", 2)["raw"]
    assert raw == pytest.approx((5.0, 0.1))


# Feature rows of the worked score examples (hour, speed, weather, road,
# light, vehicles, alcohol, seatbelt, surface) and their scores and classes.
SCORE_CASES = [
    ((12, 30, 0, 0, 0, 1, 0, 1, 0), 0.0, 0),
    ((14, 50, 0, 0, 0, 2, 0, 1, 0), 1.077778, 0),
    ((5, 30, 0, 0, 0, 1, 0, 1, 0), 0.65, 0),
    ((6, 30, 0, 0, 0, 1, 0, 1, 0), 0.0, 0),
    ((12, 120, 0, 0, 0, 1, 0, 1, 0), 3.5, 1),
    ((23, 70, 1, 1, 1, 3, 0, 0, 1), 5.455556, 1),
    ((0, 70, 1, 1, 1, 3, 0, 0, 1), 6.105556, 2),
    ((3, 120, 2, 3, 2, 5, 1, 0, 2), 12.55, 2),
]


def _expand(spark, matrices):
    rows = []
    for model, m in matrices.items():
        for a, row in enumerate(m):
            for p, n in enumerate(row):
                rows += [(model, a, p)] * n
    return spark.createDataFrame(rows, "model string, label int, prediction int")


# Confusion matrices that reproduce published hold-out figures, plus an edge
# case where one class is never predicted.
GOLDEN = {
    "rf": ([[219, 42, 0], [27, 227, 16], [0, 13, 56]], 0.8367, 0.8389, 0.8373),
    "svm": ([[226, 35, 0], [31, 224, 15], [0, 14, 55]], 0.8417, 0.8421, 0.8419),
    "nn": ([[233, 28, 0], [33, 231, 6], [0, 17, 52]], 0.8600, 0.8608, 0.8596),
    "edge": ([[1, 1, 0], [0, 1, 0], [0, 1, 0]], 0.5000, 0.5833, 0.4583),
}


def test_golden_metrics(spark):
    df = _expand(spark, {k: v[0] for k, v in GOLDEN.items()})
    counts = E.confusion_counts(df, "label", "prediction", ["model"])
    per_class = E.per_class_scores(counts, ["model"])
    acc = {r["model"]: r["accuracy"] for r in E.accuracy(counts, ["model"]).collect()}
    w = {r["model"]: r for r in E.weighted_scores(per_class, ["model"]).collect()}
    for model, (_, a, p, f1) in GOLDEN.items():
        assert round(acc[model], 4) == a
        assert round(w[model]["precision"], 4) == p
        assert round(w[model]["f1"], 4) == f1
        assert w[model]["recall"] == pytest.approx(acc[model])
    report = E.classification_report(per_class, E.accuracy(counts, ["model"]), ["model"])
    rf = {r["row_name"]: r for r in report.filter("model = 'rf'").collect()}
    assert (rf["Slight"]["precision"], rf["Slight"]["recall"], rf["Slight"]["f1"]) == (0.89, 0.84, 0.86)
    assert rf["Fatal"]["f1"] == 0.79 and rf["macro avg"]["f1"] == 0.83 and rf["accuracy"]["support"] == 600


@pytest.mark.parametrize("job", ["accident_feature_table", "check_domains", "risk_score", "class_distribution"])
def test_free_text_is_not_read(spark, data_dir, job):
    plan = getattr(tables, job)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Accident_Severity" in plan or "Hour_of_Day" in plan
    assert "narrative" not in plan
