"""Repeated byte strings against a count of every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from sevlane.llm.repeated_bytes import common_prefix_intervals, remove_repeats, repeated_passages, repeats

SPAN = 64


def brute_force(texts, span=SPAN):
    """Bytes left of each text, and its number of removed stretches."""
    data = [(t or "").encode() for t in texts]
    windows = Counter(d[i : i + span] for d in data for i in range(len(d) - span + 1))
    found = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - span + 1):
            if windows[d[i : i + span]] > 1:
                gone[i : i + span] = b"\1" * span
        found.append((bytes(b for b, g in zip(d, gone, strict=True) if not g), sum(g > p for g, p in zip(gone, b"\0" + gone, strict=False))))
    return found


def test_intervals_of_a_common_prefix_tree():
    assert sorted(common_prefix_intervals([0, 5, 7, 5, 1, 6, 3], 3)) == [(0, 3, 5), (1, 2, 7), (4, 5, 6), (4, 6, 3)]
    assert common_prefix_intervals([0], 3) == []


def test_all_occurrences_of_maximal_repeats():
    rng = random.Random(1)
    unit = bytes(rng.choices(range(256), k=80))
    more = unit + bytes(rng.choices(range(256), k=20))
    passages = [b"a" + more + b"x", b"b" + more + b"y\0", b"c" + unit + b"\0", b"c" + unit + b"\0\0", bytes(90)]
    rows = set(zip(*[x.tolist() for x in repeats(passages, SPAN)][1:], strict=True))
    assert {(0, 1, 100), (1, 1, 100), (0, 1, 80), (1, 1, 80), (2, 1, 80), (3, 1, 80), (2, 0, 82), (3, 0, 82)} <= rows
    assert {r for r in rows if r[0] == 4}


def made_texts(seed):
    """Texts with shared passages in varying surroundings, near copies, copies, periodic and odd ones."""
    rng = random.Random(seed)
    letters = lambda n: "".join(rng.choices("abcdeé \0", k=n))
    shared = [letters(rng.randrange(40, 300)) for _ in range(6)]
    texts = []
    for _ in range(70):
        parts = [letters(rng.randrange(0, 90))]
        for _ in range(rng.randrange(3)):
            passage = rng.choice(shared)
            a = rng.randrange(0, 30)
            parts += [passage[a : len(passage) - rng.randrange(0, 30)], letters(rng.randrange(0, 5) ** 3)]
        texts.append("".join(parts))
    changed = list(texts[3] + letters(500))
    texts += ["".join(changed)]
    changed[250] = "#"
    return [*texts, "".join(changed), texts[5], texts[5], "ab" * 150, "z" * 400, None, "", "short", "é" * 33, letters(20_000)]


@pytest.mark.parametrize("most_passages", [20_000, 2])
def test_removal_equals_brute_force(spark, most_passages):
    texts = made_texts(most_passages)
    rows = [(i if i % 9 else None, t, "x") for i, t in enumerate(texts)] + [(5, texts[5], "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, uid string").repartition(5)
    found = sorted((r.doc_id or -1, bytes(r.kept), len(r.spans), r.n_bytes, r.n_removed) for r in remove_repeats(df, span=SPAN, most_passages=most_passages).collect())
    wanted = []
    for (key, text, _), (kept, spans) in zip(rows, brute_force([r[1] for r in rows]), strict=True):
        size = len((text or "").encode())
        wanted.append((key or -1, kept, spans, size, size - len(kept)))
    assert found == sorted(wanted)


def test_occurrences_hold_equal_strings(spark):
    texts = [t for t in made_texts(7) if t]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    uids = {r.uid: texts[r.doc_id].encode() for r in df.selectExpr("doc_id", "xxhash64(doc_id, text) AS uid").collect()}
    for most_passages in (20_000, 2):
        found, covered = {}, {}
        for r in repeated_passages(df, span=SPAN, most_passages=most_passages).collect():
            found.setdefault(r.repeat, []).append(uids[r.uid][r.start : r.start + r.length])
            covered.setdefault(r.uid, set()).update(range(r.start, r.start + r.length))
        assert all(len(set(strings)) == 1 and len(strings) > 1 for strings in found.values())
        kept = [bytes(b for i, b in enumerate(data) if i not in covered.get(uid, ())) for uid, data in uids.items()]
        assert sorted(kept) == sorted(k for k, _ in brute_force(texts))


def test_corpus_without_repeats(spark, empty):
    assert remove_repeats(empty).count() == 0
    df = spark.createDataFrame([(1, "abc " * 20), (2, None)], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeats(df).collect()] == [0, 0]
    with pytest.raises(ValueError, match="64 or more"):
        remove_repeats(df, span=50)
