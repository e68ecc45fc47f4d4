"""Feature vectors, standardisation, class weights and the kernel width.

All statistics come from one aggregate pass each (``avg``, ``stddev_pop``,
``var_pop``, ``count``), combined map-side, and return a handful of numbers.
Applying them is plain column arithmetic with literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sevlane import schema as S


def assemble_features(df: DataFrame, cols=S.FEATURES, label: str = S.LABEL, key: str = S.KEY) -> DataFrame:
    """``key``, a double array of ``cols`` in the given order, and ``label``.

    Codes stay ordered numbers (no one-hot encoding).
    """
    return df.select(
        key, F.array(*[F.col(c).cast("double") for c in cols]).alias("features"), F.col(label).alias("label")
    )


def _element_stats(df: DataFrame, col: str, p: int) -> list:
    aggs = []
    for i in range(p):
        x = F.col(col)[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}"), F.var_pop(x).alias(f"v{i}")]
    row = df.agg(F.count(F.lit(1)).alias("n"), *aggs).first()
    return row


@dataclass
class ScalerModel:
    """Per-feature mean and scale fitted on training rows."""

    means: list
    scales: list
    n: int
    names: list

    def transform_column(self, col: Column | str) -> Column:
        """``(x_i - mean_i) / scale_i`` for every element of an array column."""
        col = F.col(col) if isinstance(col, str) else col
        return F.array(
            *[(col[i] - F.lit(float(m))) / F.lit(float(s)) for i, (m, s) in enumerate(zip(self.means, self.scales))]
        )

    def transform(self, df: DataFrame, input_col: str = "features", output_col: str = "scaled") -> DataFrame:
        return df.withColumn(output_col, self.transform_column(input_col))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, self.names[i], float(m), float(s), int(self.n)) for i, (m, s) in enumerate(zip(self.means, self.scales))]
        return spark.createDataFrame(rows, "position int, feature string, mean double, scale double, n bigint")

    @classmethod
    def from_rows(cls, rows) -> "ScalerModel":
        rows = sorted(rows, key=lambda r: r["position"])
        return cls([r["mean"] for r in rows], [r["scale"] for r in rows], rows[0]["n"] if rows else 0,
                   [r["feature"] for r in rows])


def fit_scaler(df: DataFrame, col: str = "features", names=S.FEATURES) -> ScalerModel:
    """Mean and population standard deviation per feature.

    A constant feature (deviation 0) gets scale 1. Raises on an empty input
    or a null feature, since neither can be standardised.
    """
    p = len(names)
    row = _element_stats(df, col, p)
    n = row["n"]
    if not n:
        raise ValueError("cannot fit a scaler on no rows")
    means, scales = [], []
    for i in range(p):
        if row[f"m{i}"] is None:
            raise ValueError(f"feature {names[i]} is null on every row")
        means.append(row[f"m{i}"])
        s = row[f"s{i}"]
        scales.append(1.0 if not s else s)
    return ScalerModel(means, scales, n, list(names))


def balanced_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Class weight ``n / (K x n_class)`` per label present.

    The sum of the weights over all rows equals ``n``.
    """
    from pyspark.sql import Window

    counts = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n_class"))
    # One row per class: the window totals a tiny table.
    whole = Window.partitionBy()
    n = F.sum("n_class").over(whole)
    k = F.count(F.lit(1)).over(whole)
    return counts.select("label", "n_class", (n / (k * F.col("n_class"))).alias("weight"))


def class_weight_map(weights: DataFrame) -> dict:
    """Label -> weight, collected from the one-row-per-class weight table."""
    return {r["label"]: r["weight"] for r in weights.collect()}


def with_weights(df: DataFrame, weights: dict, label: str = "label", out: str = "weight") -> DataFrame:
    """Attach each row's class weight as a literal-map lookup."""
    items = []
    for k, v in weights.items():
        items += [F.lit(k), F.lit(float(v))]
    return df.withColumn(out, F.create_map(*items)[F.col(label)])


def pooled_variance(means: list, variances: list) -> float:
    """Variance of all cells together: mean of variances + variance of means."""
    p = len(means)
    grand = sum(means) / p
    return sum(v + (m - grand) ** 2 for m, v in zip(means, variances)) / p


def kernel_gamma(df: DataFrame, col: str = "features", p: int = len(S.FEATURES), scaler: ScalerModel | None = None):
    """``1 / (p x pooled variance)`` on raw and on standardised features.

    Returns ``{"raw": (variance, gamma), "scaled": (variance, gamma)}``. The
    scaled figures come from the same single pass: standardised features
    have mean 0 and variance ``var_i / scale_i^2``.
    """
    row = _element_stats(df, col, p)
    means = [row[f"m{i}"] for i in range(p)]
    variances = [row[f"v{i}"] for i in range(p)]
    if any(m is None for m in means):
        raise ValueError("kernel width needs at least one row")
    scales = scaler.scales if scaler else [1.0 if not row[f"s{i}"] else row[f"s{i}"] for i in range(p)]
    shifts = scaler.means if scaler else means
    raw = pooled_variance(means, variances)
    scaled = pooled_variance([(m - c) / s for m, c, s in zip(means, shifts, scales)],
                             [v / (s * s) for v, s in zip(variances, scales)])

    def gamma(v):
        return 1.0 / (p * v) if v > 0 else 1.0

    return {"raw": (raw, gamma(raw)), "scaled": (scaled, gamma(scaled))}


def kernel_gamma_frame(spark: SparkSession, gammas: dict) -> DataFrame:
    rows = [(b, float(v), float(g)) for b, (v, g) in gammas.items()]
    return spark.createDataFrame(rows, "basis string, pooled_variance double, gamma double")
