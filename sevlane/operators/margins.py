"""Error margins of model scores by resampling accidents.

Drawing accidents with replacement gives each about a Poisson(1) number of
copies. That number is taken from a hash of the accident's key and the
resample, so all predictions of an accident count equally often, wherever they
lie, and a repeated run gives the same margins. Predictions are read once: each
task adds up a confusion matrix for every resample, and only these are moved.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevlane import schema as S
from sevlane.functions.columns import key_hash
from sevlane.session import ship_package

#: Poisson(1) probabilities of at most 0, 1, 2, ... copies.
COPIES = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
#: Predictions whose copies are drawn at once.
BLOCK_ROWS = 2_000


def copies(hashes: np.ndarray, resamples: int) -> np.ndarray:
    """How often each key counts in the input itself (once, first column) and in each resample."""
    z = hashes.astype(np.uint64)[:, None] + np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        z = (z ^ (z >> np.uint64(shift))) * np.uint64(factor)
    drawn = ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53
    return np.column_stack([np.ones(len(hashes), np.int64), np.searchsorted(COPIES, drawn, side="right")])


def resampled_counts(df: DataFrame, key: str, label: str, pred: str, by: str, resamples: int, seed: int) -> DataFrame:
    """``by``, ``actual``, ``predicted`` and an array of counts: the input's, then each resample's."""
    ship_package(df.sparkSession)
    schema = f"{by} string, actual int, predicted int, counts array<bigint>"
    rows = df.where(F.col(label).isNotNull() & F.col(pred).isNotNull()).select(
        F.col(by).cast("string").alias(by), F.col(label).cast("int").alias("actual"), F.col(pred).cast("int").alias("predicted"), key_hash(seed, "resample", key).alias("h")
    )

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, np.ndarray] = {}
        for frame in frames:
            for at in range(0, len(frame), BLOCK_ROWS):
                block = frame.iloc[at : at + BLOCK_ROWS]
                drawn = copies(block["h"].to_numpy(), resamples)
                for cell, index in block.groupby([by, "actual", "predicted"], dropna=False).indices.items():
                    sums[cell] = sums.get(cell, 0) + drawn[index].sum(0)
        yield pd.DataFrame([(*cell, counts) for cell, counts in sums.items()], columns=[by, "actual", "predicted", "counts"])

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        return frame.iloc[:1].assign(counts=[np.sum(np.stack(frame["counts"].to_numpy()), axis=0)])

    return rows.mapInPandas(add, schema).groupBy(by, "actual", "predicted").applyInPandas(merge, schema)


def accuracy_and_f1(cells: dict[tuple[int, int], np.ndarray]) -> dict[str, np.ndarray]:
    """Accuracy and support-weighted F1 of each resample, 0 where it is empty."""
    total = sum(cells.values())
    right = sum((n for (a, p), n in cells.items() if a == p), np.zeros_like(total))
    f1 = np.zeros(len(total))
    for c in {a for a, _ in cells}:
        support = sum(n for (a, _), n in cells.items() if a == c)
        either = support + sum((n for (_, p), n in cells.items() if p == c), np.zeros_like(total))
        f1 += support * 2 * cells.get((c, c), np.zeros_like(total)) / np.maximum(either, 1)
    return {"accuracy": right / np.maximum(total, 1), "f1": f1 / np.maximum(total, 1)}


def score_margins(
    df: DataFrame, key: str = S.KEY, label: str = "label", pred: str = "predicted", by: str = "model", resamples: int = 1_000, seed: int = 42
) -> DataFrame:
    """Accuracy and weighted F1 of each model with 95 % margins, and how surely it is the best.

    Columns: ``by``; ``metric`` (``accuracy`` or ``f1``); ``n`` predictions;
    ``value``; ``low`` and ``high``, the 2.5 % and 97.5 % quantiles over
    resampled accidents; ``best_share``, the share of resamples in which the
    model is best, ties shared equally. Rows without label or prediction do
    not count. Without any rows the result is empty.
    """
    found: dict[str, dict] = {}
    for r in resampled_counts(df, key, label, pred, by, resamples, seed).collect():  # one row per model and pair of classes
        found.setdefault(r[by], {})[(r["actual"], r["predicted"])] = np.array(r["counts"])
    names = sorted(found, key=lambda name: (name is not None, name))
    scores, rows = [accuracy_and_f1(found[name]) for name in names], []
    for metric in ("accuracy", "f1") if names else ():
        values = np.stack([s[metric] for s in scores])
        best = values[:, 1:] == values[:, 1:].max(0)
        shares = (best / best.sum(0)).mean(1)
        low, high = np.quantile(values[:, 1:], [0.025, 0.975], axis=1)
        for i, name in enumerate(names):
            n = int(sum(counts[0] for counts in found[name].values()))
            rows.append((name, metric, n, *(float(x) for x in (values[i, 0], low[i], high[i], shares[i]))))
    return df.sparkSession.createDataFrame(rows, f"{by} string, metric string, n bigint, value double, low double, high double, best_share double")
