"""Linear soft-margin classifiers on kernel features, fitted by Newton steps.

The objective is ``C * sum(w_i * hinge_i) + ||w||^2 / 2``. The corner of the
hinge is rounded over a width that shrinks from step to step, so that second
derivatives exist; the last width hardly moves the optimum. A step takes one
pass over the rows, whose sums are a gradient and a curvature matrix of fixed
size, and some dozen steps are enough. Problems on the same rows, such as all
pairs of classes, share their passes.

Rows hold their plain features only: kernel values are computed in each pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevlane.models.common import arrays, held_as_arrays

#: Widths of the rounded corner, in margins.
WIDTHS = (4.0, 1.5, 0.6, 0.25, 0.1, 0.05)
#: Multiples of a step whose objective is computed, in case the step is too long or too short.
SHARES = np.array([1, 2, *0.5 ** np.arange(1, 8)])


def rbf(x: np.ndarray, z: np.ndarray, gamma: float) -> np.ndarray:
    d = (x * x).sum(1)[:, None] + (z * z).sum(1)[None, :] - 2.0 * x @ z.T
    return np.exp(-gamma * np.maximum(d, 0.0))


@dataclass
class Problem:
    """Class ``a`` against class ``b``, on all rows or only those with the ``role`` "fit", and how far its fit has come."""

    a: int
    b: int
    only_fit: bool = False
    at: np.ndarray = field(default_factory=lambda: np.zeros(0))
    step: np.ndarray = field(default_factory=lambda: np.zeros(0))
    value: float = np.inf
    width: int = 0
    share: float = 1.0
    steps: int = 0
    done: bool = False


def rounded_hinge(margin: np.ndarray, width: float) -> np.ndarray:
    short = np.maximum(1 - margin, 0)
    return np.where(short < width, short * short / (2 * width), short - width / 2)


def _sums(problems: dict[int, Problem], landmarks: np.ndarray, gamma: float, lift: np.ndarray):
    """Losses at all ``SHARES`` of each problem's step, and gradient and curvature at its end, both on kernel features."""
    starts, steps = (lift @ np.stack([getattr(p, name) for p in problems.values()], 1) for name in ("at", "step"))
    rules = [(p.a, p.b, p.only_fit, WIDTHS[p.width], SHARES if p.step.any() else SHARES[:1]) for p in problems.values()]
    numbers, size = list(problems), len(lift)

    def run(blocks: Iterator[tuple]) -> Iterator[tuple[int, bytes]]:
        losses, slopes, curves = np.zeros((len(rules), len(SHARES))), np.zeros((len(rules), size)), np.zeros((len(rules), size, size))
        for x, label, weight, role in arrays(blocks):
            k = np.column_stack([rbf(x, landmarks, gamma), np.ones(len(x))])
            start, step, pull = k @ starts, k @ steps, np.zeros((len(rules), len(x)))
            for i, (a, b, only_fit, width, shares) in enumerate(rules):
                mine = np.flatnonzero(((label == a) | (label == b)) & ((role > 0) | (not only_fit)))
                y, w = np.where(label[mine] == a, 1.0, -1.0), weight[mine]
                for j, share in enumerate(shares):
                    losses[i, j] += w @ rounded_hinge(y * (start[mine, i] + share * step[mine, i]), width)
                short = 1 - y * (start[mine, i] + step[mine, i])
                pull[i, mine] = w * y * np.clip(short / width, 0, 1)
                corner = (short > 0) & (short < width)
                near = k[mine[corner]] * np.sqrt(w[corner] / width)[:, None]
                curves[i] += near.T @ near
            slopes -= pull @ k
        for number, *sums in zip(numbers, losses, slopes, curves):
            yield number, np.concatenate([part.ravel() for part in sums]).tobytes()

    return run


def _add(parts: list[bytes]) -> np.ndarray:
    return sum(map(np.frombuffer, sorted(parts)))  # the same sum in whatever order the parts arrive


def advance(p: Problem, sums: np.ndarray, C: float, max_steps: int, tol: float) -> None:
    """Accept the step that ``sums`` belong to, or the best share of it, and find the next one."""
    size = len(p.at)
    losses, slope, curve = sums[: len(SHARES)], sums[len(SHARES) : len(SHARES) + size], sums[len(SHARES) + size :].reshape(size, size)
    penalised = np.append(np.ones(size - 1), 0.0)
    moved = p.step.any()
    values = [C * loss + 0.5 * float(penalised @ (p.at + share * p.step) ** 2) for share, loss in zip(SHARES if moved else SHARES[:1], losses)]
    if values[0] > p.value:
        best = int(np.argmin(values))
        p.at, p.step = p.at + SHARES[best] * p.step * (values[best] < p.value), np.zeros(size)
        p.done, p.value = values[best] >= p.value and p.width == len(WIDTHS) - 1, np.inf
        p.width, p.share = min(p.width + (values[best] >= p.value), len(WIDTHS) - 1), min(p.share * SHARES[best], 1.0)
        return
    if moved and values[1] < values[0]:
        p.share = min(2 * p.share, 1.0)
    p.at, p.value, p.steps = p.at + p.step, values[0], p.steps + 1
    slope = C * slope + penalised * p.at
    p.step = -np.linalg.solve(C * curve + np.diag(penalised + 1e-9), slope)
    gain, last = -float(slope @ p.step) / 2, p.width == len(WIDTHS) - 1
    near = gain <= tol * p.value
    p.step *= p.share  # as much of it as was right last time
    if p.steps >= max_steps or last and near:
        p.done = True
    elif near:
        # Near enough for this width. The objective is another one from here on.
        p.width, p.value, p.share = p.width + 1, np.inf, 1.0


def fit_hinge(points: DataFrame, problems: list[Problem], landmarks: np.ndarray, gamma: float, projection: np.ndarray,
              C: float, max_steps: int, tol: float) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients on the projected kernel features and intercepts, a row for each problem.

    ``points`` has the columns ``x`` (array), ``label``, ``weight`` and ``role``. A width is done with when its next
    step promises less than the share ``tol`` of the objective.
    """
    for p in problems:
        p.at, p.step = np.zeros(projection.shape[1] + 1), np.zeros(projection.shape[1] + 1)
    lift = np.zeros((len(landmarks) + 1, projection.shape[1] + 1))
    lift[:-1, :-1], lift[-1, -1] = projection, 1
    data = held_as_arrays(points.select("x", "label", "weight", (F.col("role") == "fit").cast("int")))
    while left := {i: p for i, p in enumerate(problems) if not p.done}:
        parts = data.mapPartitions(_sums(left, landmarks, gamma, lift))
        for i, sums in parts.groupByKey(len(left)).mapValues(_add).collect():
            losses, slope, curve = np.split(sums, [len(SHARES), len(SHARES) + len(lift)])
            curve = lift.T @ curve.reshape(len(lift), -1) @ lift
            advance(problems[i], np.concatenate([losses, lift.T @ slope, curve.ravel()]), C, max_steps, tol)
    data.unpersist()
    return np.stack([p.at[:-1] for p in problems]), np.array([p.at[-1] for p in problems])
