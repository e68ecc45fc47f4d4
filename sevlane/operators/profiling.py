"""Class and feature profiles of accident tables.

Every "all classes present" result is built from one aggregate with
conditional counts that is then unpivoted with ``inline``; there is no join
against a grid of classes and no cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sevlane import schema as S
from sevlane.functions.columns import in_domain, round_half_up
from sevlane.operators.scorecard import severity_name

CLASSES = (0, 1, 2)


def class_distribution(df: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Rows per class with their percentage (one decimal), in label order.

    Classes 0, 1 and 2 always appear; any other label that occurs gets its own
    row. Null labels are not counted.
    """
    counts = df.filter(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    # The aggregate has one row per distinct label, so the fixed classes are
    # added by a union over that small result instead of a join.
    fixed = counts.sparkSession.createDataFrame([(c, 0) for c in CLASSES], "label int, n bigint")
    merged = counts.unionByName(fixed).groupBy("label").agg(F.sum("n").alias("n"))
    # The window runs over the few aggregated label rows, not raw rows.
    total = F.sum("n").over(Window.partitionBy())
    return (
        merged.select(
            "label",
            severity_name("label").alias("name"),
            F.col("n").cast("bigint").alias("n"),
            round_half_up(F.lit(100.0) * F.col("n") / total, 1).alias("percent"),
        )
        .orderBy("label")
    )


def class_distribution_by_force(labelled_current: DataFrame) -> DataFrame:
    """Class counts and shares per cleaned force, classes 0-2 always present."""
    agg = labelled_current.groupBy("force_code").agg(
        *[F.count(F.when(F.col(S.LABEL) == c, 1)).alias(f"n{c}") for c in CLASSES],
        F.count(F.lit(1)).alias("total"),
    )
    cells = F.array(*[F.struct(F.lit(c).alias("label"), F.col(f"n{c}").alias("n")) for c in CLASSES])
    return agg.select("force_code", F.inline(cells), "total").select(
        "force_code", "label", "n", round_half_up(F.lit(100.0) * F.col("n") / F.col("total"), 1).alias("percent")
    )


def feature_value_shares(current: DataFrame) -> DataFrame:
    """How often each recorded value of each feature occurs, nulls included.

    The nine features are stacked into (feature, value) pairs in one narrow
    projection, so the whole profile is one aggregation.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in S.FEATURES])
    stacked = current.select(F.inline(pairs))
    counts = stacked.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    domain = None
    for c in S.FEATURES:
        test = in_domain("value", S.DOMAINS[c])
        domain = F.when(F.col("feature") == c, test) if domain is None else domain.when(F.col("feature") == c, test)
    # Each feature's counts add up to all accidents, so the denominator is a
    # sum over the small aggregated result, partitioned by feature.
    total = F.sum("n").over(Window.partitionBy("feature"))
    return counts.select("feature", "value", "n", (F.col("n") / total).alias("share"), domain.alias("in_domain"))


def severity_share_by_feature(labelled: DataFrame) -> DataFrame:
    """Class mix of each in-domain value of each feature.

    One row per (feature, value, label) for every value that occurs and
    labels 0-2, so absent classes show n = 0.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in S.FEATURES])
    stacked = labelled.select(F.col(S.LABEL).alias("label"), F.inline(pairs))
    agg = stacked.groupBy("feature", "value").agg(
        *[F.count(F.when(F.col("label") == c, 1)).alias(f"n{c}") for c in CLASSES],
        F.count(F.lit(1)).alias("total"),
    )
    cells = F.array(*[F.struct(F.lit(c).alias("label"), F.col(f"n{c}").alias("n")) for c in CLASSES])
    return agg.select("feature", "value", F.inline(cells), "total").select(
        "feature", "value", "label", "n", (F.col("n") / F.col("total")).alias("share")
    )


def monthly_severity_counts(current: DataFrame) -> DataFrame:
    """Accidents per month of occurrence and class, classes 0-2 always present."""
    base = current.filter(F.col("occurred_at").isNotNull() & F.col(S.LABEL).isNotNull()).select(
        F.trunc(F.to_date("occurred_at"), "month").alias("month"), F.col(S.LABEL).alias("label")
    )
    agg = base.groupBy("month").agg(
        *[F.count(F.when(F.col("label") == c, 1)).alias(f"n{c}") for c in CLASSES],
        F.count(F.lit(1)).alias("total"),
    )
    cells = F.array(*[F.struct(F.lit(c).alias("label"), F.col(f"n{c}").alias("n")) for c in CLASSES])
    return agg.select("month", F.inline(cells), "total").select(
        "month", "label", "n", (F.col("n") / F.col("total")).alias("share")
    )


def feature_drift_by_month(curated: DataFrame) -> DataFrame:
    """Each month's share of every feature value beside its share in the training rows.

    Training rows are the labelled ones. One row per month with accidents,
    feature and allowed value. ``unseen`` marks values that occur in the month
    but in no training row, so the models know nothing of them. Everything is
    counted in one pass, by month; the months are then few rows.
    """
    cells = [(f, v) for f in S.FEATURES for v in S.domain_values(f)]
    known = F.col(S.LABEL).isNotNull()
    monthly = curated.groupBy(F.trunc(F.to_date("occurred_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("_all"),
        F.count(F.when(known, 1)).alias("_known"),
        *[F.count(F.when(F.col(f) == v, 1)).alias(f"n{i}") for i, (f, v) in enumerate(cells)],
        *[F.count(F.when(known & (F.col(f) == v), 1)).alias(f"t{i}") for i, (f, v) in enumerate(cells)],
    )
    stacked = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(v).alias("value"), F.col(f"n{i}").alias("n"), F.col(f"t{i}").alias("_t"))
        for i, (f, v) in enumerate(cells)
    ])
    over_months = Window.partitionBy("feature", "value")
    rows = monthly.select("month", "_all", "_known", F.inline(stacked)).select(
        "month", "feature", "value", "n",
        (F.col("n") / F.col("_all")).alias("month_share"),
        F.sum("_t").over(over_months).alias("_seen"),
        F.sum("_known").over(over_months).alias("_rows"),
    )
    training_share = F.try_divide("_seen", "_rows")
    return rows.filter(F.col("month").isNotNull()).select(
        "month", "feature", "value", "n", "month_share",
        training_share.alias("training_share"),
        (F.col("month_share") - training_share).alias("gap"),
        ((F.col("n") > 0) & (F.col("_seen") == 0)).alias("unseen"),
    )
