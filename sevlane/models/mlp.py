"""ReLU network with softmax output, trained with Adam on Spark partitions.

Training runs one Spark job per epoch. Every partition starts from the
broadcast state (weights and Adam moments), runs mini-batch Adam over its
own rows, and returns its new state with its row count. The driver receives
one state of fixed size from each trainer, and their average (weighted by
rows, as in federated averaging) starts the next epoch. Rows are held as
arrays, so that an epoch takes little more than its steps.

The rows always lie in ``trainers`` partitions, whatever their number, and
each trainer takes its share of a batch, so the training rule is the same at
every input size. ``max_fit_rows`` bounds what the trainers hold in memory:
beyond it, the rows with the smallest key hashes are fitted.

The same job also scores the validation rows with the *incoming* state, so
epoch e's job reports the validation accuracy of epoch e-1's weights and the
early-stopping rule needs no extra pass; one last pass scores the final
epoch. Loss is mean cross-entropy plus ``alpha/2 * ||W||^2 / batch`` per
batch. Early stopping follows the usual rule: stop once validation accuracy
has failed to beat the best by ``tol`` for more than ``patience`` epochs,
and keep the best weights.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sevlane.functions.columns import key_hash
from sevlane.models.common import arrays, held_as_arrays, release, stage
from sevlane.session import ship_package


@dataclass
class MLPParams:
    hidden: tuple = (128, 64, 32)
    alpha: float = 0.001
    learning_rate: float = 0.001
    batch_size: int = 200
    max_epochs: int = 500
    tol: float = 1e-4
    patience: int = 10
    seed: int = 42
    trainers: int = 4
    max_fit_rows: int = 4_000_000
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8


def layer_sizes(n_in: int, n_out: int, hidden) -> list:
    return [n_in, *hidden, n_out]


def init_weights(sizes, seed: int) -> list:
    """Glorot-uniform weights and biases, bound sqrt(6 / (fan_in + fan_out))."""
    rng = np.random.default_rng(seed)
    params = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        bound = math.sqrt(6.0 / (a + b))
        params.append(rng.uniform(-bound, bound, (a, b)))
        params.append(rng.uniform(-bound, bound, b))
    return params


def flatten(params) -> np.ndarray:
    return np.concatenate([p.ravel() for p in params])


def unflatten(vec: np.ndarray, sizes) -> list:
    out, i = [], 0
    for a, b in zip(sizes[:-1], sizes[1:]):
        out.append(vec[i : i + a * b].reshape(a, b))
        i += a * b
        out.append(vec[i : i + b])
        i += b
    return out


def forward(params, x: np.ndarray) -> list:
    """Activations of every layer; the last is the softmax output."""
    acts = [x]
    n_layers = len(params) // 2
    h = x
    for layer in range(n_layers):
        z = h @ params[2 * layer] + params[2 * layer + 1]
        if layer < n_layers - 1:
            h = np.maximum(z, 0.0)
        else:
            z = z - z.max(axis=1, keepdims=True)
            e = np.exp(z)
            h = e / e.sum(axis=1, keepdims=True)
        acts.append(h)
    return acts


def predict_proba(params, x: np.ndarray) -> np.ndarray:
    return forward(params, x)[-1]


def loss_and_grads(params, x: np.ndarray, y: np.ndarray, alpha: float):
    """Mean cross-entropy plus L2 penalty over one batch, and its gradients."""
    n = x.shape[0]
    acts = forward(params, x)
    p = acts[-1]
    k = p.shape[1]
    onehot = np.zeros((n, k))
    onehot[np.arange(n), y] = 1.0
    ce = -np.sum(onehot * np.log(np.clip(p, 1e-10, 1.0))) / n
    weights = params[0::2]
    penalty = 0.5 * alpha * sum(float(np.sum(w * w)) for w in weights) / n
    grads = [None] * len(params)
    delta = (p - onehot) / n
    n_layers = len(params) // 2
    for layer in range(n_layers - 1, -1, -1):
        grads[2 * layer] = acts[layer].T @ delta + alpha * params[2 * layer] / n
        grads[2 * layer + 1] = delta.sum(axis=0)
        if layer > 0:
            delta = (delta @ params[2 * layer].T) * (acts[layer] > 0)
    return ce + penalty, grads


@dataclass
class AdamState:
    params: list
    m: list
    v: list
    t: int = 0


def adam_epoch(state: AdamState, x: np.ndarray, y: np.ndarray, p: MLPParams, rng) -> tuple[float, int]:
    """One pass of mini-batch Adam over (x, y) in shuffled order.

    A step follows ``loss_and_grads``. Weights, moments and gradients each lie in
    one array that is changed in place, as new arrays would take much of a step.
    """
    n, sizes = x.shape[0], [state.params[0].shape[0], *map(len, state.params[1::2])]
    order = rng.permutation(n)
    x, onehot = x[order], np.eye(sizes[-1])[y[order]]
    flat, m, v = (flatten(part) for part in (state.params, state.m, state.v))
    gradient, change = np.empty_like(flat), np.empty_like(flat)
    params, grads = unflatten(flat, sizes), unflatten(gradient, sizes)
    is_weight = flatten([np.full(w.shape, float(i % 2 == 0)) for i, w in enumerate(params)])
    total, steps = 0.0, 0
    for start in range(0, n, p.batch_size):
        target = onehot[start : start + p.batch_size]
        acts = forward(params, x[start : start + p.batch_size])
        decay = flat * is_weight
        total += 0.5 * p.alpha * float(decay @ flat) - float(np.log(np.clip((acts[-1] * target).sum(1), 1e-10, 1.0)).sum())
        delta = (acts[-1] - target) / len(target)
        for layer in range(len(params) // 2 - 1, -1, -1):
            np.matmul(acts[layer].T, delta, out=grads[2 * layer])
            delta.sum(axis=0, out=grads[2 * layer + 1])
            if layer > 0:
                delta = (delta @ params[2 * layer].T) * (acts[layer] > 0)
        decay *= p.alpha / len(target)
        gradient += decay
        state.t += 1
        steps += 1
        lr = p.learning_rate * math.sqrt(1 - p.beta2**state.t) / (1 - p.beta1**state.t)
        m *= p.beta1
        m += np.multiply(gradient, 1 - p.beta1, out=change)
        v *= p.beta2
        np.multiply(gradient, gradient, out=change)
        change *= 1 - p.beta2
        v += change
        np.sqrt(v, out=change)
        change += p.eps
        np.divide(m, change, out=change)
        change *= lr
        flat -= change
    state.params, state.m, state.v = (unflatten(part, sizes) for part in (flat, m, v))
    return total, steps


@dataclass
class MLPModel:
    sizes: list
    params: list
    curve: list = field(default_factory=list)

    def predict_arrays(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prob = predict_proba(self.params, x)
        return prob.argmax(axis=1), prob

    def transform(self, df: DataFrame, features: str = "scaled") -> DataFrame:
        """Add ``prediction`` and ``probability`` (softmax, ties to the lower class)."""
        ship_package(df.sparkSession)
        return df.withColumn("_mlp", mlp_udf(self.sizes, flatten(self.params))(F.col(features))).select(
            "*", F.col("_mlp.prediction").alias("prediction"), F.col("_mlp.probability").alias("probability")
        ).drop("_mlp")


_SCORE_TYPE = T.StructType(
    [T.StructField("prediction", T.IntegerType()), T.StructField("probability", T.ArrayType(T.DoubleType()))]
)


def mlp_udf(sizes, flat: np.ndarray):
    """Arrow-batched forward pass; the weights travel in the closure."""
    sizes = list(sizes)

    @F.pandas_udf(_SCORE_TYPE)
    def score(col: pd.Series) -> pd.DataFrame:
        params = unflatten(flat, sizes)
        x = np.stack(col.to_numpy()) if len(col) else np.zeros((0, sizes[0]))
        prob = predict_proba(params, x)
        return pd.DataFrame({"prediction": prob.argmax(axis=1).astype("int32"), "probability": list(prob)})

    return score


def _epoch_fn(bcast, sizes, p: MLPParams, epoch: int, step: int):
    """One trainer's epoch: its rows, loss, steps, right and all validation rows, and its state times its rows."""

    def run(part: int, blocks):
        flat_state = bcast.value
        params, m, v = (unflatten(vec.copy(), sizes) for vec in np.split(flat_state, 3))
        held = list(arrays(blocks)) or [[np.zeros((0, sizes[0])), np.zeros(0), np.zeros(0)]]
        x, y, is_val = (np.concatenate(column) for column in zip(*held))
        y, is_val = y.astype(np.int64), is_val > 0
        val_correct = 0
        if is_val.any():
            val_correct = int((predict_proba(params, x[is_val]).argmax(axis=1) == y[is_val]).sum())
        fit_x, fit_y = x[~is_val], y[~is_val]
        state = AdamState(params, m, v, step)
        rng = np.random.default_rng([p.seed, epoch, part])
        loss, steps = (0.0, 0)
        if len(fit_y):
            loss, steps = adam_epoch(state, fit_x, fit_y, p, rng)
        rows = len(fit_y)
        out = np.concatenate([flatten(state.params), flatten(state.m), flatten(state.v)]) * rows
        yield {"rows": rows, "loss": loss, "steps": steps, "val_correct": val_correct, "val_rows": int(is_val.sum()), "state": out}

    return run


def fitted_rows(rows: DataFrame, params: MLPParams) -> DataFrame:
    """All rows, or about ``params.max_fit_rows`` of them with the smallest key hashes ``_h``."""
    share = min(1.0, params.max_fit_rows / max(rows.count(), 1))
    return rows.where(F.col("_h") < int(2**52 * share))


def trainer_layout(rows: DataFrame, params: MLPParams) -> DataFrame:
    """Deal rows with a key hash ``_h`` and ``_key`` to ``params.trainers`` partitions in a fixed order."""
    return fitted_rows(rows, params).repartition(params.trainers, "_h").sortWithinPartitions("_h", "_key").drop("_h", "_key")


def fit_mlp(fit: DataFrame, validation: DataFrame, params: MLPParams = MLPParams(), features: str = "scaled",
            n_classes: int = 3, key: str = "accident_id") -> MLPModel:
    """Train on ``fit`` rows, early-stop on ``validation`` rows.

    Both inputs carry an array feature column and an integer ``label``.
    Returns the model with the best validation weights and its per-epoch
    curve ``(epoch, loss, val_accuracy, best)``.
    """
    spark = fit.sparkSession
    ship_package(spark)
    n_in = len(fit.select(features).first()[0])
    sizes = layer_sizes(n_in, n_classes, params.hidden)
    cols = [F.col(key).alias("_key"), F.col(features).alias("x"), F.col("label").cast("int").alias("label")]
    rows = fit.select(*cols, F.lit(False).alias("is_val"))
    vrows = validation.select(*cols, F.lit(True).alias("is_val"))
    both = stage(rows.unionByName(vrows).withColumn("_h", key_hash(params.seed, "mlp", "_key")), "mlp-train", cache=False)
    data = held_as_arrays(trainer_layout(both, params))
    local = replace(params, batch_size=max(1, params.batch_size // params.trainers), alpha=params.alpha / params.trainers)

    weights = init_weights(sizes, params.seed)
    zeros = [np.zeros_like(w) for w in weights]
    state_vec = np.concatenate([flatten(weights), flatten(zeros), flatten(zeros)])
    size = state_vec.shape[0] // 3
    t = 0
    best_acc, best_params, no_gain = -1.0, None, 0
    curve = []
    pending = None  # (epoch, loss) whose validation accuracy the next job reports

    def run_epoch(epoch: int, vec: np.ndarray):
        bcast = spark.sparkContext.broadcast(vec)
        states = data.mapPartitionsWithIndex(_epoch_fn(bcast, sizes, local, epoch, t)).collect()
        bcast.unpersist()
        return states

    def finish(epoch_loss, val_correct, val_rows, epoch, params_vec):
        nonlocal best_acc, best_params, no_gain
        acc = val_correct / val_rows if val_rows else 0.0
        if acc < best_acc + params.tol:
            no_gain += 1
        else:
            no_gain = 0
        is_best = acc > best_acc
        if is_best:
            best_acc = acc
            best_params = params_vec.copy()
            for row in curve:
                row[3] = False
        curve.append([epoch, epoch_loss, acc, is_best])
        return no_gain > params.patience

    epoch = 0
    stopped = False
    prev_vec = None
    while epoch < params.max_epochs and not stopped:
        epoch += 1
        summed = run_epoch(epoch, state_vec)
        total_rows = sum(r["rows"] for r in summed)
        if pending is not None:
            stopped = finish(pending[1], sum(r["val_correct"] for r in summed),
                             sum(r["val_rows"] for r in summed), pending[0], prev_vec)
            if stopped:
                break
        new_vec = np.sum([r["state"] for r in summed], axis=0) / max(total_rows, 1)
        t += max(r["steps"] for r in summed)
        pending = (epoch, sum(r["loss"] for r in summed) / max(total_rows, 1))
        prev_vec = new_vec[:size].copy()
        state_vec = new_vec
    if not stopped and pending is not None:
        # Score the last epoch's weights once more to close the curve.
        vec = state_vec.copy()
        summed = run_epoch(epoch + 1, vec)
        finish(pending[1], sum(r["val_correct"] for r in summed), sum(r["val_rows"] for r in summed), pending[0], prev_vec)
    data.unpersist()
    release(both)
    final = best_params if best_params is not None else state_vec[:size]
    return MLPModel(sizes, unflatten(final, sizes), [tuple(r) for r in curve])
