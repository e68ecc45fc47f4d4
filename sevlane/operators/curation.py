"""Curation of raw accident reports: current versions, quarantine, audits.

Raw reports hold several versions per accident plus exact repeat loads. The
current version is the row with the greatest ``ingested_at``; rows that share
``accident_id`` and ``ingested_at`` are identical copies.

All per-accident reductions use ``max_by``/``min_by`` aggregates, which Spark
combines map-side before the shuffle. A hot accident key therefore reaches the
reducer as one partial row per input partition instead of all its rows, which
a ``row_number`` window could not avoid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sevlane import schema as S
from sevlane.functions.columns import all_valid, clean_code, in_domain, micros_between

_DAY_MICROS = 86_400 * 1_000_000


def _latest(df: DataFrame, order: str, pick) -> DataFrame:
    """Each column is picked on its own, so that columns nobody uses are never read."""
    return df.groupBy(S.KEY).agg(*[pick(c, order).alias(c) for c in df.columns if c != S.KEY])


def current_versions(reports: DataFrame) -> DataFrame:
    """One row per accident: its version with the greatest ``ingested_at``.

    Columns are returned unchanged; repeat loads collapse because copies are
    identical.
    """
    return _latest(reports, "ingested_at", F.max_by)


def first_versions(reports: DataFrame) -> DataFrame:
    """One row per accident: its version with the smallest ``ingested_at``."""
    return _latest(reports, "ingested_at", F.min_by)


def with_clean_force(df: DataFrame) -> DataFrame:
    """Replace ``force_code`` by its trimmed, upper-cased form."""
    return df.withColumn("force_code", clean_code("force_code"))


def is_curated() -> Column:
    """A version is usable as model input when all nine features are valid."""
    return all_valid()


def curated_accidents(reports: DataFrame) -> DataFrame:
    """Current versions whose nine features are non-null and in domain.

    The label may be null; ``force_code`` is cleaned.
    """
    return with_clean_force(current_versions(reports)).filter(is_curated())


def labelled_accidents(reports: DataFrame) -> DataFrame:
    """Curated accidents that carry a label."""
    return curated_accidents(reports).filter(F.col(S.LABEL).isNotNull())


def quarantine_reasons() -> Column:
    """Every reason a version is unusable, in feature order.

    ``null:<column>`` for a null feature, ``domain:<column>`` for a value
    outside the feature's domain. The array is empty for a usable version.
    """
    reasons = [
        F.when(F.col(c).isNull(), F.lit(f"null:{c}")).when(~in_domain(c), F.lit(f"domain:{c}"))
        for c in S.FEATURES
    ]
    return F.array_compact(F.array(*reasons))


def quarantine(current: DataFrame) -> DataFrame:
    """Current versions with at least one reason, and their reasons."""
    return (
        current.select(S.KEY, "ingested_at", quarantine_reasons().alias("reasons"))
        .filter(F.size("reasons") > 0)
    )


def quarantine_accident_reports(reports: DataFrame) -> DataFrame:
    """Quarantine list of the current versions of raw reports."""
    return quarantine(current_versions(reports))


def domain_flags() -> Column:
    """Names of features whose non-null value is outside its domain."""
    flags = [F.when(F.col(c).isNotNull() & ~in_domain(c), F.lit(c)) for c in S.FEATURES]
    return F.array_compact(F.array(*flags))


def check_domains(reports: DataFrame) -> DataFrame:
    """Flag out-of-domain features of every current accident; removes nothing."""
    return (
        current_versions(reports)
        .select(S.KEY, domain_flags().alias("out_of_domain"))
        .withColumn("n_flags", F.size("out_of_domain").cast("int"))
    )


def severity_revisions(reports: DataFrame) -> DataFrame:
    """Accidents whose severity differs between the first and current version.

    Null is treated as a value: null to 1 is a change, null to null is not.
    Versions are distinct ``ingested_at`` values.
    """
    per_version = reports.select(S.KEY, "ingested_at", S.LABEL).dropDuplicates([S.KEY, "ingested_at"])
    agg = per_version.groupBy(S.KEY).agg(
        F.min_by(S.LABEL, "ingested_at").alias("first_severity"),
        F.max_by(S.LABEL, "ingested_at").alias("current_severity"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("current_ingested_at"),
        F.count(F.lit(1)).cast("int").alias("versions"),
    )
    days = F.floor(micros_between("first_ingested_at", "current_ingested_at") / F.lit(_DAY_MICROS))
    return (
        agg.filter((F.col("versions") >= 2) & ~F.col("first_severity").eqNullSafe(F.col("current_severity")))
        .withColumn("days_between", days.cast("int"))
    )


def report_lateness(reports: DataFrame, late_days: int = 30) -> DataFrame:
    """How late each force's first reports arrive after the accident happened.

    Uses the first version of each accident; accidents whose first version has
    no ``occurred_at`` are left out.
    """
    first = first_versions(reports.select(S.KEY, "ingested_at", "occurred_at", "force_code"))
    lag = micros_between("occurred_at", "ingested_at")
    return (
        first.filter(F.col("occurred_at").isNotNull())
        .select(clean_code("force_code").alias("force_code"), lag.alias("lag_us"))
        .groupBy("force_code")
        .agg(
            F.count(F.lit(1)).alias("accidents"),
            F.count(F.when(F.col("lag_us") > F.lit(late_days * _DAY_MICROS), 1)).alias("late"),
            F.max("lag_us").alias("max_lag_us"),
        )
        .select(
            "force_code",
            "accidents",
            "late",
            (F.col("late") / F.col("accidents")).alias("late_share"),
            F.floor(F.col("max_lag_us") / F.lit(_DAY_MICROS)).cast("int").alias("max_lag_days"),
        )
    )


def repeat_load_audit(reports: DataFrame) -> DataFrame:
    """Rows, exact repeats, accidents and new versions per source file.

    ``revisions`` counts the file's distinct (accident, ingested_at) versions
    whose accident also has an earlier version anywhere in the table.
    """
    cols = reports.columns
    distinct_rows = (
        reports.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy("source_file")
        .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    )
    first_seen = reports.groupBy(S.KEY).agg(F.min("ingested_at").alias("_first"))
    versions = (
        reports.select("source_file", S.KEY, "ingested_at")
        .distinct()
        .join(first_seen, S.KEY)
        .groupBy("source_file")
        .agg(
            F.count_distinct(S.KEY).alias("accidents"),
            F.count(F.when(F.col("ingested_at") > F.col("_first"), 1)).alias("revisions"),
        )
    )
    return distinct_rows.join(versions, "source_file").select(
        "source_file",
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
        "accidents",
        "revisions",
    )
