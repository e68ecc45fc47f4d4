"""Toxicity by multiple-instance learning.

Only whole documents are labelled. Each sentence gets a probability from a
logistic model of its words and word beginnings, and a document is toxic
unless all its sentences are clean (noisy-or). Fitting the documents' labels
so teaches which sentences offend.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevlane.session import ship_package

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that are features beside the whole word.
BEGINNINGS = (4, 5, 6)
REMEMBERED = 400_000


def features(word: str) -> list[str]:
    """A word, marked as whole, and its beginnings."""
    return [f"{word}.", *(word[:k] for k in BEGINNINGS if len(word) >= k)]


@dataclass
class ToxicityModel:
    """Weights of words and word beginnings, and the logit of a sentence without any."""

    weights: dict[str, float]
    bias: float

    def __post_init__(self):
        self.remembered: dict[str, float] = {}

    def _word(self, word: str) -> float:
        found = self.remembered.get(word)
        if found is None:
            if len(self.remembered) >= REMEMBERED:
                self.remembered.clear()
            found = self.remembered[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return found

    def score(self, text: str | None, least: float = 0.5) -> tuple[float, list[tuple[int, int, float]]]:
        """Probability that a whole text is toxic, and its sentences of probability ``least`` or more.

        A text without sentences scores 0 and has none.
        """
        clean, worst = 0.0, []
        for m in SENTENCE.finditer(text or ""):
            logit = self.bias + sum(map(self._word, WORD.findall(m[0].lower())))
            odds = math.exp(min(logit, 50.0))
            clean += math.log1p(odds)
            if odds >= least / (1 - least):
                worst.append((m.start(), m.end(), odds / (1 + odds)))
        return -math.expm1(-clean), worst


def fit_noisy_or(
    texts: list[str], toxic: list[int], weight: dict[int, float], vocabulary: int = 3000, steps: int = 400
) -> ToxicityModel:
    """Fit sentence weights to document labels; ``weight`` is how many documents each one of a label stands for.

    Features are the ``vocabulary`` that best tell toxic documents apart.
    """
    y = np.array(toxic, bool)
    if y.all() or not y.any():
        return ToxicityModel({}, -20.0 if not y.any() else 0.0)
    count = {True: Counter(), False: Counter()}
    for text, label in zip(texts, y.tolist(), strict=True):
        count[label].update({f for w in set(WORD.findall(text.lower())) for f in features(w)})
    n, m = int(y.sum()), int((~y).sum())
    lead = {}
    for f, k in count[True].items():
        a, b = k / n, count[False][f] / m
        if k > 1 and a > b:
            lead[f] = (a - b) / math.sqrt((a + b) * (1 / n + 1 / m))
    chosen = sorted(lead, key=lambda f: (-lead[f], f))[:vocabulary]
    place = {f: i for i, f in enumerate(chosen)}
    sentence, feature, document = [], [], []
    for d, text in enumerate(texts):
        for part in SENTENCE.findall(text.lower()):
            own = [place[f] for w in WORD.findall(part) for f in features(w) if f in place]
            sentence += [len(document)] * len(own)
            feature += own
            document.append(d)
    sentence, feature, document = (np.array(x, np.int64) for x in (sentence, feature, document))
    share = np.where(y, weight[1], weight[0]) / (n * weight[1] + m * weight[0])
    w, first, second = np.zeros(len(chosen) + 1), 0.0, 0.0
    w[-1] = -6.0
    for step in range(1, steps + 1):  # Adam over all sampled documents, with weights shrunk towards 0
        logit = w[-1] + np.bincount(sentence, w[feature], len(document))
        p = 1 / (1 + np.exp(-np.clip(logit, -50, 50)))
        clean = np.exp(-np.bincount(document, np.logaddexp(0, logit), len(y)))
        pull = np.where(y, -clean / np.maximum(1 - clean, 1e-12), 1.0) * share
        slope = pull[document] * p
        grad = np.append(np.bincount(feature, slope[sentence], len(chosen)) + 2e-5 * np.sign(w[:-1]), slope.sum())
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
        w -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel({f: float(x) for f, x in zip(chosen, w, strict=False) if abs(x) > 0.05}, float(w[-1]))


def train_toxicity(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", sample: int = 3000
) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents of each label, those with the smallest hash of their key.

    Each sampled document is weighted by how many it stands for. Rows without
    a label or text are left out.
    """
    known = documents.where(F.length(text) > 0).select(key).join(labels.where(F.col(toxic).isin(0, 1)).select(key, toxic), key)
    total = {r[toxic]: r["n"] for r in known.groupBy(toxic).agg(F.count("*").alias("n")).collect()}
    chosen = None
    for label in (0, 1):
        own = known.where(F.col(toxic) == label).orderBy(F.xxhash64(key), key).limit(sample)
        chosen = own if chosen is None else chosen.union(own)
    rows = documents.select(key, text).join(F.broadcast(chosen), key).where(F.length(text) > 0).orderBy(key).collect()
    taken = Counter(r[toxic] for r in rows)
    weight = {k: total.get(k, 0) / max(taken[k], 1) for k in (0, 1)}
    return fit_noisy_or([r[text] for r in rows], [r[toxic] for r in rows], weight)


def score_toxicity(df: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``score`` and the offending ``sentences`` (start, end in characters, score) of each whole text.

    A null or empty text scores 0. Only the text is read.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast((model.weights, model.bias))
    sentences = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(*shared.value)
        for batch in batches:
            found = [own.score(x) for x in batch.column(1).to_pylist()]
            worst = [[dict(zip(("start", "end", "score"), s, strict=True)) for s in f[1]] for f in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.float64()), pa.array(worst, sentences)], ["key", "score", "sentences"])

    kind = df.schema[key].dataType.simpleString()
    schema = f"key {kind}, score double, sentences array<struct<start:int,end:int,score:double>>"
    return df.select(key, text).mapInArrow(run, schema).withColumnRenamed("key", key)
