"""Periodic runs against a search of every start and period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sevlane.llm.periodic_runs import find_periodic_runs, periodic_runs


def brute_force(items, least_length=6, least_exponent=4):
    """Maximal runs by trying each period at each start."""
    n, found = len(items), []
    for period in range(1, n // least_exponent + 1):
        i = 0
        while i + period < n:
            end = i
            while end + period < n and items[end] == items[end + period]:
                end += 1
            length = end - i + period
            if end > i and length >= max(least_length, least_exponent * period):
                stretch = items[i : i + length]
                smaller = any(all(stretch[j] == stretch[j + p] for j in range(length - p)) for p in range(1, period))
                if not smaller:
                    found.append((i, length, period))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_runs_equal_brute_force(letters):
    rng = random.Random(letters)
    for _ in range(150):
        items = rng.choices(range(letters), k=rng.randrange(0, 70))
        for _ in range(rng.randrange(3)):
            unit = rng.choices(range(letters), k=rng.randrange(1, 9))
            at = rng.randrange(len(items) + 1)
            items[at:at] = (unit * 7)[: rng.randrange(len(unit) * 7 + 1)]
        for exponent in (3, 4):
            found = [tuple(r) for r in periodic_runs(np.array(items, np.int64), 6, exponent).tolist()]
            assert found == brute_force(items, 6, exponent)


def test_too_small_exponent_is_refused():
    with pytest.raises(ValueError, match="3 or more"):
        periodic_runs(np.arange(3), least_exponent=2)


def test_texts_lose_their_repeats(spark, docs, empty):
    rows = [
        (1, "go on  and\ton " + "la di da " * 5 + "end", "mine"),
        (1, "no no no no no no", "mine"),
        (2, None, "mine"),
        (3, " \n ", "mine"),
        (4, "x\u00a0y " * 7 + "é", "mine"),
        (5, "ab " * 50_000, "mine"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(find_periodic_runs(df).collect(), key=lambda r: (r.doc_id, r.collapsed))
    assert [(r.doc_id, r.n_words, r.collapsed) for r in found] == [
        (1, 20, "go on and on la di da end"),
        (1, 6, "no"),
        (2, 0, ""),
        (3, 0, ""),
        (4, 8, "x\u00a0y é"),
        (5, 50_000, "ab"),
    ]
    assert [tuple(r.strongest) if r.strongest else None for r in found] == [(4, 15, 3), (0, 6, 1), None, None, (0, 7, 1), (0, 50_000, 1)]
    assert find_periodic_runs(docs).count() == docs.count()
    assert find_periodic_runs(empty).count() == 0
