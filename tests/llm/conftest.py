"""Small documents for the corpus operators, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, key string"


@pytest.fixture(scope="session")
def words():
    """Made-up vocabulary."""
    rng = random.Random(5)
    return ["".join(rng.choice("eeeeeeaaaaaiiiinnnntttooorrssldu") for _ in range(rng.randrange(2, 9))) for _ in range(900)]


@pytest.fixture(scope="session")
def docs(spark, words):
    """Texts with copies, near copies, null, empty, one-word and long ones, and columns that operators use inside."""
    rng = random.Random(6)
    texts = [" ".join(rng.choices(words, k=rng.randrange(5, 160))) for _ in range(60)]
    near = texts[0].split() + rng.choices(words, k=120)
    texts += [" ".join(near), " ".join([*near[:-1], "changed"]), " ".join(near), None, "", " \n ", "!!", "word", "word", "Émile É é 3"]
    texts.append(" ".join(rng.choices(words, k=30_000)))
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
