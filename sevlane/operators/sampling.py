"""Exact stratified hold-out splits and folds, repeatable under any layout.

Rows are ranked inside their class by a seeded key hash, and the class's quota
of ranks decides membership, so per-class sizes are exact and each row's fate
depends only on (seed, stream, key).

Ranking a whole class in one window would put a third of the table in one
task. Instead the hash's top bits form buckets: rows are counted per
(class, bucket), running offsets are taken over that small count table, and
rows are ranked only within their (class, bucket). Because buckets are hash
prefixes, offset + rank in bucket equals the rank in the whole class. There
are always ``2^BUCKET_BITS`` buckets a class, so a class of ten billion rows
has about 2.4 million in each.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sevlane.functions.columns import key_hash

_HASH_BITS = 52
BUCKET_BITS = 12


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class. The result has one entry per class, so it is small."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def split_quotas(counts: dict, test_size: float) -> dict:
    """Per-class (train, test) sizes of an exact stratified hold-out.

    The test total is ceil(n x test_size) in exact arithmetic. Training rows
    are shared among classes by largest remainder of n_c x n_train / n, ties
    to the lower label; each class's test share is the rest. A class with
    fewer than two rows cannot be split.
    """
    if None in counts:
        raise ValueError("labels must not be null")
    small = [c for c, n in counts.items() if n < 2]
    if small:
        raise ValueError(f"classes with fewer than two rows cannot be stratified: {sorted(small)}")
    n = sum(counts.values())
    frac = test_size if isinstance(test_size, Fraction) else Fraction(str(test_size))
    n_test = math.ceil(n * frac)
    n_train = n - n_test
    if n_test < 1 or n_train < 1:
        raise ValueError("test_size leaves an empty train or test set")
    train = class_quotas(counts, n_train)
    return {c: (train[c], counts[c] - train[c]) for c in sorted(counts)}


def stratified_rank(df: DataFrame, label: str, key: str, seed: int, stream: str, bits: int = BUCKET_BITS) -> DataFrame:
    """Add ``_rank``: 1..n_c within each class, in (hash, key) order."""
    hashed = df.withColumn("_h", key_hash(seed, stream, key)).withColumn(
        "_bucket", F.shiftright(F.col("_h"), _HASH_BITS - bits)
    )
    in_bucket = Window.partitionBy(label, "_bucket").orderBy("_h", key)
    ranked = hashed.withColumn("_r", F.row_number().over(in_bucket))
    # One row per class and bucket.
    sizes = hashed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(running), F.lit(0))).drop("_size")
    return (
        ranked.join(offsets, [label, "_bucket"])
        .withColumn("_rank", F.col("_offset") + F.col("_r"))
        .drop("_h", "_bucket", "_r", "_offset")
    )


def _class_map(values: dict):
    items = []
    for k, v in values.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def stratified_split(
    df: DataFrame,
    label: str = "label",
    key: str = "accident_id",
    test_size: float = 0.2,
    seed: int = 42,
    stream: str = "split",
    out: str = "split",
    names=("train", "test"),
) -> DataFrame:
    """Add ``split`` = train/test with exact per-class test sizes.

    The lowest-ranked rows of each class form its test share.
    """
    counts = class_counts(df, label)
    quotas = split_quotas(counts, test_size)
    ranked = stratified_rank(df, label, key, seed, stream)
    n_test = _class_map({c: t for c, (_, t) in quotas.items()})[F.col(label)]
    return ranked.withColumn(out, F.when(F.col("_rank") <= n_test, F.lit(names[1])).otherwise(F.lit(names[0]))).drop(
        "_rank"
    )


def class_quotas(counts: dict, size: int) -> dict:
    """``size`` rows shared among classes in proportion to ``counts`` by largest remainder, ties to the lower label."""
    n, labels = sum(counts.values()), sorted(counts)
    exact = {c: Fraction(counts[c] * size, n) for c in labels}
    quotas = {c: math.floor(exact[c]) for c in labels}
    by_remainder = sorted(labels, key=lambda c: (quotas[c] - exact[c], c))
    for c in by_remainder[: size - sum(quotas.values())]:
        quotas[c] += 1
    return quotas


def nested_samples(
    df: DataFrame, sizes: list[int], label: str = "label", key: str = "accident_id", seed: int = 42, stream: str = "sample"
) -> DataFrame:
    """Add ``sample``: the index in ascending ``sizes`` of the smallest sample a row belongs to.

    Sample ``i`` is all rows with ``sample <= i``, so each lies within the
    next. It has exactly ``sizes[i]`` rows, shared among classes by largest
    remainder. Rows beyond the largest size get null.
    """
    counts = class_counts(df, label)
    if None in counts:
        raise ValueError("labels must not be null")
    if sizes != sorted(sizes) or sizes[-1] > sum(counts.values()):
        raise ValueError("sizes must ascend and not exceed the rows")
    quotas = [class_quotas(counts, size) for size in sizes]
    if any(small[c] > large[c] for small, large in zip(quotas, quotas[1:]) for c in counts):
        raise ValueError("sizes are too close for samples with exact class shares to lie within each other")
    ranked = stratified_rank(df, label, key, seed, stream)
    within = [F.when(F.col("_rank") <= _class_map(q)[F.col(label)], F.lit(i)) for i, q in enumerate(quotas)]
    return ranked.withColumn("sample", F.coalesce(*within)).drop("_rank")


def fold_sizes(counts: dict, k: int) -> dict:
    """Rows per (fold, class) that ``stratified_folds`` produces."""
    sizes, below = {}, 0
    for c in sorted(counts):
        last = below + counts[c] - 1
        for f in range(k):
            # Integers x in [below, last] with x mod k == f.
            sizes[(f, c)] = (last - f) // k - (below - 1 - f) // k
        below += counts[c]
    return sizes


def stratified_folds(
    df: DataFrame, label: str = "label", key: str = "accident_id", k: int = 5, seed: int = 42, stream: str = "fold"
) -> DataFrame:
    """Add ``fold`` in 0..k-1, balanced within and across classes.

    fold = (rows in lower classes + rank - 1) mod k, so per-class and total
    fold sizes differ by at most one.
    """
    counts = class_counts(df, label)
    if None in counts:
        raise ValueError("labels must not be null")
    below, acc = {}, 0
    for c in sorted(counts):
        below[c] = acc
        acc += counts[c]
    ranked = stratified_rank(df, label, key, seed, stream)
    offset = _class_map(below)[F.col(label)]
    return ranked.withColumn("fold", F.pmod(offset + F.col("_rank") - F.lit(1), F.lit(k)).cast("int")).drop("_rank")


def validation_split(
    train: DataFrame, label: str = "label", key: str = "accident_id", fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Add ``role`` = fit/validation: the network's early-stopping hold-out."""
    return stratified_split(
        train, label, key, fraction, seed, stream="validation", out="role", names=("fit", "validation")
    )
