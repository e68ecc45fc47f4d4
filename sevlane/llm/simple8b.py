"""Simple-8b: unsigned integers packed into 64-bit words.

The top four bits of a word select how many values it holds and how wide each
is; the first value stands in the lowest bits. Selector 14 is an escape: the
next word holds one value of more than 60 bits as it is. Values are packed in
runs of ``RUN``, each beginning a new word, and the word offset of every run is
kept, so that any run can be decoded alone and all runs at once as arrays.
"""

from __future__ import annotations

import numpy as np

#: Values in a word, by selector, and the bits of each.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 64])
ESCAPE = 14
#: The largest value of each width but the last.
LARGEST = np.array([2 ** int(b) - 1 for b in BITS[:-1]], np.uint64)
RUN = 256


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of ``values`` and the word offset of each run.

    Every word takes as many of the next values as fit. The words' starts are
    found for all runs together, one word a step.
    """
    values = np.ascontiguousarray(values, np.uint64)
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    width = BITS[np.searchsorted(LARGEST, values)].astype(np.uint8)
    selector, widest = np.full(n, ESCAPE, np.uint8), width.copy()
    left = np.minimum(n - np.arange(n), RUN - np.arange(n) % RUN)  # values to the end of the run
    done = 1
    for s in range(ESCAPE - 1, -1, -1):
        while done < min(COUNTS[s], n):
            np.maximum(widest[: n - done], width[done:], out=widest[: n - done])
            done += 1
        fits = (widest <= BITS[s]) & (left >= COUNTS[s])
        if not fits.any():  # then no longer word fits either
            break
        selector[fits] = s
    at, run_end, starts = np.arange(0, n, RUN), np.minimum(np.arange(RUN, n + RUN, RUN), n), []
    while len(at):
        starts.append(at)
        at = at + COUNTS[selector[at]]
        more = at < run_end
        at, run_end = at[more], run_end[more]
    first = np.sort(np.concatenate(starts))
    chosen = selector[first]
    escaped = chosen == ESCAPE
    place = np.cumsum(1 + escaped) - 1 - escaped
    words = np.zeros(len(first) + int(escaped.sum()), np.uint64)
    words[place] = chosen.astype(np.uint64) << np.uint64(60)
    words[place[escaped] + 1] = values[first[escaped]]
    for s in np.unique(chosen[~escaped]).tolist():
        own = np.flatnonzero(chosen == s)
        for i in range(COUNTS[s]):
            words[place[own]] |= values[first[own] + i] << np.uint64(i * BITS[s])
    return words, place[np.searchsorted(first, np.arange(0, n, RUN))]


def decode(words: np.ndarray) -> np.ndarray:
    """The values in ``words``, which begin with a run."""
    words = np.ascontiguousarray(words, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for i in np.flatnonzero(selector == ESCAPE):  # the word after an escape can look like one
        if not raw[i]:
            raw[i + 1] = True
    counts = np.where(raw, 1, np.where(selector == ESCAPE, 0, COUNTS[np.minimum(selector, ESCAPE)]))
    start = np.cumsum(counts) - counts
    values = np.empty(int(counts.sum()), np.uint64)
    values[start[raw]] = words[raw]
    for s in range(ESCAPE):
        own = np.flatnonzero((selector == s) & ~raw)
        if len(own):
            shifts = np.arange(COUNTS[s], dtype=np.uint64) * np.uint64(BITS[s])
            mask = (np.uint64(1) << np.uint64(BITS[s])) - np.uint64(1)
            values[start[own][:, None] + np.arange(COUNTS[s])] = (words[own][:, None] >> shifts) & mask
    return values
