"""Language identification by cross-parsing entropy.

Each language has a bounded sample of labelled text, indexed by a suffix
automaton. A text is parsed greedily into the longest phrases that occur in
the sample. Phrases times the bits that address one of them, per character, is
the cross-parsing estimate of entropy; the language with the least wins.
Phrases end with their word, so a worker can remember the count of each word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sevlane.session import ship_package

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
REMEMBERED = 150_000


class SuffixAutomaton:
    """The smallest automaton that accepts every substring of a text."""

    def __init__(self, text: str):
        self.next: list[dict[str, int]] = [{}]
        link, length, last = [-1], [0], 0
        for c in text:
            new, p = len(self.next), last
            self.next.append({})
            length.append(length[last] + 1)
            link.append(0)
            while p >= 0 and c not in self.next[p]:
                self.next[p][c] = new
                p = link[p]
            if p >= 0:
                q = self.next[p][c]
                if length[p] + 1 < length[q]:
                    copy = len(self.next)
                    self.next.append(dict(self.next[q]))
                    length.append(length[p] + 1)
                    link.append(link[q])
                    while p >= 0 and self.next[p].get(c) == q:
                        self.next[p][c] = copy
                        p = link[p]
                    link[q] = q = copy
                link[new] = q
            last = new

    def phrases(self, text: str) -> int:
        """Longest matches that parse ``text`` from left to right; an unseen character is one phrase."""
        count, state, states = 0, 0, self.next
        for c in text:
            before, state = state, states[state].get(c)
            if state is None:
                count += before > 0
                state = states[0].get(c)
                if state is None:
                    count += 1
                    state = 0
        return count + (state > 0)


class LanguageModel:
    """Suffix automata of sample texts by language."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        parts = [" " + " ".join(WORD.findall(samples[x].lower())) for x in self.languages]
        self.automata = [SuffixAutomaton(x) for x in parts]
        self.bits = np.log2([len(x) + 1 for x in parts])
        self.remembered: dict[str, int] = {}
        self.counts = np.zeros((REMEMBERED, len(parts)), np.int32)

    def _learn(self, words: set[str]) -> None:
        for word in words:
            self.remembered[word] = i = len(self.remembered)
            if i == len(self.counts):
                self.counts = np.concatenate([self.counts, np.zeros_like(self.counts)])
            self.counts[i] = [a.phrases(" " + word) for a in self.automata]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a whole text and how far it leads the second, from 0.5 (level) towards 1.

        ``("und", 0.0)`` if the text has no letter or no language was learned.
        A single learned language scores 1.
        """
        words = WORD.findall((text or "").lower())
        if not self.languages or not any(c.isalpha() for word in words for c in word):
            return UNKNOWN, 0.0
        found = list(map(self.remembered.get, words))
        if None in found:
            if len(self.remembered) >= REMEMBERED:
                self.remembered.clear()
            self._learn({x for x in words if x not in self.remembered})
            found = list(map(self.remembered.__getitem__, words))
        bits = self.counts[found].sum(0) * self.bits
        best, *rest = np.argsort(bits, kind="stable").tolist()
        return self.languages[best], float(bits[rest[0]] / (bits[best] + bits[rest[0]])) if rest else 1.0


_MODELS: dict[int, LanguageModel] = {}


def _model(samples: dict[str, str]) -> LanguageModel:
    key = hash(tuple(sorted(samples.items())))
    if key not in _MODELS:
        _MODELS.clear()
        _MODELS[key] = LanguageModel(samples)
    return _MODELS[key]


def language_samples(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", documents: int = 200, chars: int = 60_000
) -> dict[str, str]:
    """A sample of text for each language that ``labelled`` names.

    The sample is bounded: ``chars`` characters from ``documents`` documents of
    each language, those with the smallest hash of their key. Rows without a
    language or text are left out.
    """
    rank = Window.partitionBy(lang).orderBy(F.xxhash64(key), key)
    usable = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(key, lang)
    chosen = usable.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= documents).select(key)
    rows = (
        labelled.join(F.broadcast(chosen.distinct()), key)  # at most ``documents`` keys a language
        .where(F.col(lang).isNotNull() & (F.length(text) > 0))
        .groupBy(lang)
        .agg(F.sort_array(F.collect_list(F.struct(F.xxhash64(key).alias("h"), F.left(text, F.lit(chars)).alias("t")))).alias("texts"))
        .select(F.col(lang).alias("lang"), F.left(F.array_join("texts.t", " "), F.lit(chars)).alias("sample"))
    )
    return {r["lang"]: r["sample"] for r in rows.collect()}


def identify_language(df: DataFrame, samples: dict[str, str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` of each whole text.

    A null text or one without a letter is ``und`` with score 0. Only the text
    is read, so columns of other meaning or clashing name have no effect.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(samples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(shared.value)
        for batch in batches:
            found = [model.predict(x) for x in batch.column(1).to_pylist()]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["key", "lang_pred", "score"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(run, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)


def keep_known_languages(df: DataFrame, samples: dict[str, str], text: str = "text") -> DataFrame:
    """The rows of ``df``, with all their columns, whose text is in some learned language.

    Rows whose text is null or has no letter go.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(samples)
    place = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(shared.value)
        for batch in batches:
            yield batch.filter(pa.array([model.predict(x)[0] != UNKNOWN for x in batch.column(place).to_pylist()], pa.bool_()))

    return df.mapInArrow(run, df.schema)
