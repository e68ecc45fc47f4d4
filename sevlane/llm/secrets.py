"""Secret scan: known credential patterns, and strings that pass as random.

Three patterns find assignments, access keys and long hexadecimal strings. A
battery of randomness tests adds strings no pattern knows. For each long run
of code characters it infers the encoding and tests that its alphabet is used
evenly (chi-squared), that the order is free of runs, and that neighbours are
uncorrelated. A string is reported if all three tests let it pass as random
and it is far likelier as one than by the character pairs of ordinary text. How
far is set by false-discovery control (Benjamini-Hochberg) over the strings of
the whole corpus, separately for each range of lengths.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevlane.session import ship_package

ASSIGN = re.compile(
    r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_RUN = 12, 18, 16

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Alphabets from narrow to wide; a string's encoding is the first that has all its characters.
ALPHABETS = ("0123456789abcdef", "0123456789ABCDEF", LOWER, UPPER + "234567", LOWER + DIGITS, UPPER + LOWER, UPPER + LOWER + DIGITS, UPPER + LOWER + DIGITS + "+/_-=")
RUN = np.zeros(256, bool)
RUN[list((UPPER + LOWER + DIGITS + "+/_-=").encode())] = True
#: A test rejects randomness below this probability (three tests, Bonferroni).
REJECT = 0.001 / 3
#: Ranges of length with thresholds of their own begin at these lengths.
BANDS = (16, 24, 32, 48, 64, 128)
STEP = 0.1  # width of the bins in which evidence is counted
#: Code characters without regard to case, as headings and names differ from text in case only.
FOLDED = LOWER + DIGITS + "+/_-="
PLACE = np.full(256, -1)
PLACE[list(FOLDED.encode())] = np.arange(len(FOLDED))
PLACE[list(UPPER.encode())] = np.arange(len(UPPER))


def long_runs(data: bytes) -> list[tuple[int, int]]:
    """Byte ranges of the maximal runs of at least 16 code characters."""
    inside = np.concatenate([[False], RUN[np.frombuffer(data, np.uint8)], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= LEAST_RUN
    return list(zip(starts[long].tolist(), ends[long].tolist(), strict=True))


def _normal_tail(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def evidence(run: str, ordinary: np.ndarray) -> float | None:
    """Log of how much likelier ``run`` is as a random string than as ordinary text.

    ``ordinary`` has the log probability of each folded character after each
    other. Ordinary text reaches evidence ``x`` with a probability of at most
    ``exp(-x)``. None if a test rejects that the string is random, or if it is
    all digits, which counts and ids are too.
    """
    if run.isdigit():
        return None
    alphabet = next(a for a in ALPHABETS if not set(run).difference(a))
    size, n = len(alphabet), len(run)
    at = np.array([alphabet.index(c) for c in run])
    chi = float((np.bincount(at, minlength=size) ** 2).sum()) * size / n - n
    uneven = ((chi / (size - 1)) ** (1 / 3) - 1 + 2 / (9 * (size - 1))) / math.sqrt(2 / (9 * (size - 1)))
    high = at >= size / 2
    up, down = int(high.sum()), int((~high).sum())
    if uneven > 0 and _normal_tail(uneven) < REJECT or not up or not down:
        return None
    runs, mean = 1 + int((high[1:] != high[:-1]).sum()), 1 + 2 * up * down / n
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    serial = float(np.corrcoef(at[:-1], at[1:])[0, 1]) if at[:-1].std() and at[1:].std() else 1.0
    if _normal_tail((runs - mean) / spread) < REJECT or _normal_tail(serial * math.sqrt(n)) < REJECT:
        return None
    folded = PLACE[list(run.encode())]
    share = np.bincount(PLACE[list(alphabet.encode())], minlength=len(FOLDED)) / size
    return float((np.log(share[folded[1:]]) - ordinary[folded[:-1], folded[1:]]).sum())


@dataclass(frozen=True)
class Calibration:
    """Log probabilities of character pairs in ordinary text, and the evidence from which each length range reports."""

    ordinary: np.ndarray
    thresholds: tuple[float, ...]


def _band(n: int) -> int:
    return sum(n >= b for b in BANDS) - 1


def _counts(df: DataFrame, text: str, count) -> dict[int, int]:
    """Sum over all whole texts of the counts that ``count`` adds to a dictionary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, int] = {}
        for batch in batches:
            for x in batch.column(0).to_pylist():
                count(x or "", found)
        yield pa.RecordBatch.from_pydict({"k": pa.array(found.keys(), pa.int64()), "n": pa.array(found.values(), pa.int64())})

    rows = df.select(text).mapInArrow(run, "k long, n long").groupBy("k").agg(F.sum("n").alias("n"))
    return {r.k: r.n for r in rows.collect()}  # character pairs, or length ranges times bins


def calibrate(df: DataFrame, text: str = "text", rate: float = 0.001) -> Calibration:
    """Learn character pairs and thresholds from all texts of ``df``.

    ``rate`` is the share of false discoveries allowed in each length range.
    """
    ship_package(df.sparkSession)

    size = len(FOLDED)

    def pairs(x: str, found: dict[int, int]) -> None:
        at = PLACE[np.frombuffer(x.encode(), np.uint8)]
        counts = np.bincount((at[:-1] * size + at[1:])[(at[:-1] >= 0) & (at[1:] >= 0)], minlength=size * size)
        for pair in np.flatnonzero(counts).tolist():
            found[pair] = found.get(pair, 0) + int(counts[pair])

    seen = _counts(df, text, pairs)
    counts = np.array([seen.get(pair, 0) + 1 for pair in range(size * size)]).reshape(size, size)
    ordinary = np.log(counts / counts.sum(1, keepdims=True))

    def bins(x: str, found: dict[int, int]) -> None:
        data = x.encode()
        for a, b in long_runs(data):
            far = evidence(data[a:b].decode(), ordinary)
            k = _band(b - a) * 100_000 + (0 if far is None else 1 + min(int(max(far, 0) / STEP), 99_000))
            found[k] = found.get(k, 0) + 1

    binned = _counts(df, text, bins)
    thresholds = []
    for band in range(len(BANDS)):
        own = sorted(((k % 100_000, n) for k, n in binned.items() if k // 100_000 == band), reverse=True)
        total, above, least = sum(n for _, n in own), 0, math.inf
        for k, n in own:
            above += n
            if k and math.exp((1 - k) * STEP) <= rate * above / total:
                least = (k - 1) * STEP
        thresholds.append(least)
    return Calibration(ordinary, tuple(thresholds))


def secret_spans(text: str, calibration: Calibration) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of each secret in code points, in order of start and kind.

    ``kind`` indexes ``KINDS``. Random strings inside another span are left out.
    """
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    data = text.encode()
    runs = long_runs(data)
    shift = (lambda i: i) if len(data) == len(text) else (lambda i: len(data[:i].decode()))
    random = []
    for a, b in runs:
        run, at = data[a:b].decode(), shift(a)
        found += [(at + m.start(), 1, at + m.end()) for m in ACCESS.finditer(run) if len(m[0]) >= LEAST_ACCESS]
        found += [(at + m.start(), 2, at + m.end()) for m in HEX.finditer(run)]
        if calibration.thresholds[_band(b - a)] < math.inf:
            far = evidence(run, calibration.ordinary)
            if far is not None and far >= calibration.thresholds[_band(b - a)]:
                random.append((at, 3, at + b - a))
    return sorted(found + [r for r in random if not any(f[0] < r[2] and r[0] < f[2] for f in found)])


def find_secrets(df: DataFrame, calibration: Calibration, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets in each whole text; a null text has none.

    Columns: ``key``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256``
    (of the pattern spans as ``kind:start:end``, with commas between),
    ``spans`` (all spans, written likewise) and ``n_random``.
    """
    ship_package(df.sparkSession)
    schema = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for x in batch.column(1).to_pylist():
                spans = secret_spans(x or "", calibration)
                kinds = [k for _, k, _ in spans]
                write = lambda some: ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in some)
                base = write(s for s in spans if s[1] < 3)
                rows.append((kinds.count(0), kinds.count(1), kinds.count(2), hashlib.sha256(base.encode()).hexdigest(), write(spans), kinds.count(3)))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            types = [pa.string() if "string" in c else pa.int64() for c in schema.split(",")]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], ["key", *(c.split()[0] for c in schema.split(","))])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(run, f"key {kind}, {schema}").withColumnRenamed("key", key)


def redact_secrets(df: DataFrame, calibration: Calibration, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """All rows and columns of ``df``, with ``mark`` in place of each secret in the text."""
    ship_package(df.sparkSession)

    def clean(x: str | None) -> str | None:
        parts, end = [], 0
        for a, _, b in secret_spans(x or "", calibration):
            if b > end:
                parts += [x[end:a], mark] if a >= end else []
                end = b
        return "".join([*parts, x[end:]]) if parts else x

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            i = batch.schema.get_field_index("text")
            yield batch.set_column(i, batch.schema.field(i), pa.array([clean(x) for x in batch.column(i).to_pylist()], batch.schema.field(i).type))

    columns = df.columns
    inner = df.toDF(*["text" if c == text else f"c{i}" for i, c in enumerate(columns)])
    return inner.mapInArrow(run, inner.schema).toDF(*columns)
