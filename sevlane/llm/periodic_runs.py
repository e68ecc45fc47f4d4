"""Stretches of words that repeat with a fixed period, found through a dictionary of basic factors.

Every factor of 1, 2, 4, 8, ... words gets a number, the same one for equal
factors; a factor's number comes from those of its two halves. Inside a run
of period ``q`` the next occurrence of a factor of ``q`` to ``2 q - 1`` words
lies exactly ``q`` words on. So the successors of neighbouring positions that
lie equally far on, within a factor's length, form a progression, and each
progression is one run: its first position, its count, the factor's length and
the distance give where the run begins and ends. Taking only distances above
half a factor's length finds each run once.

Factors that occur once are left out of the next length, so ordinary prose
takes three or four short rounds. Each text is handled by itself, inside
Spark's tasks; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sevlane.session import ship_package

#: Fewer repeats than this many times the period would need factors shorter than the period.
LEAST_EXPONENT = 3


def periodic_runs(names: np.ndarray, least_length: int = 6, least_exponent: int = 4) -> np.ndarray:
    """Maximal runs of a sequence of numbers: rows of start, length and smallest period, by start, then period.

    A run holds at least ``least_length`` items and ``least_exponent`` (3 or
    more) times its period.
    """
    if least_exponent < LEAST_EXPONENT:
        raise ValueError(f"least_exponent must be {LEAST_EXPONENT} or more")
    n, length, found = len(names), 1, []
    at, names = np.arange(n), np.asarray(names, np.int64)
    while len(at) > 1 and length // 2 < n // least_exponent:
        order = np.argsort(names, kind="stable")
        place, name = at[order], names[order]
        same = name[1:] == name[:-1]
        distance = np.diff(place)
        near = same & (distance <= length) & (distance > length // 2)
        if near.any():
            first, apart = place[:-1][near], distance[near]
            order = np.argsort(first)
            first, apart = first[order], apart[order]
            begins = np.flatnonzero(np.r_[True, (np.diff(first) != 1) | (np.diff(apart) != 0)])
            count = np.diff(np.r_[begins, len(first)])
            period = apart[begins]
            found.append(np.stack([first[begins], count - 1 + length + period, period], 1))

        recurs = np.r_[False, same] | np.r_[same, False]
        number = np.full(n + length, -1)
        number[place[recurs]] = np.cumsum(np.r_[True, ~same])[recurs]
        at = np.sort(place[recurs])
        at = at[number[at + length] >= 0]
        names = number[at] * (n + 1) + number[at + length]
        length *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    runs = runs[runs[:, 1] >= np.maximum(least_length, least_exponent * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8 bytes."""
    return (text or "").encode().split()


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """Words without the repeats: of each run only its first period stays, unless another run drops that too."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def find_periodic_runs(
    df: DataFrame, key: str = "doc_id", text: str = "text", least_length: int = 6, least_exponent: int = 4
) -> DataFrame:
    """Find each text's periodic runs and drop their repeats.

    One row per input row: ``key``; ``n_words``; ``runs``, an array of word
    ``start``, ``length`` and ``period`` by start, then period; ``strongest``,
    the run with most repeats of its period (ties: first start, then smallest
    period), null without runs; and ``collapsed``, the words left, joined by
    one space. A null or blank text has no words and no runs. Repeated rows
    and keys are handled row by row. Other columns are ignored, whatever
    their names.
    """
    ship_package(df.sparkSession)
    run = "struct<start:bigint,length:bigint,period:bigint>"
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, runs, strongest, left = [], [], [], []
            for content in batch.column(1):
                words, ids = words_of(content.as_py()), {}
                names = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
                table = periodic_runs(names, least_length, least_exponent)
                rows = [dict(zip(("start", "length", "period"), row, strict=True)) for row in table.tolist()]
                counts.append(len(words))
                runs.append(rows)
                strongest.append(max(rows, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None))
                left.append(b" ".join(collapse(words, table) if rows else words).decode())
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(runs, pa.list_(run_type)), pa.array(strongest, run_type), pa.array(left, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_words", "runs", "strongest", "collapsed"])

    kind = df.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_words long, runs array<{run}>, strongest {run}, collapsed string"
    return df.select(df[key].alias("key"), df[text].alias("text")).mapInArrow(find, schema).withColumnRenamed("key", key)
