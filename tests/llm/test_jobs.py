"""The corpus jobs and the pipeline over a small folder of tables."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

import corpus_pipeline
from sevlane.llm import queries

COPY, LEAK, NULL, EMPTY, LONG = 100, 101, 102, 103, 104


@pytest.fixture(scope="module")
def texts():
    """Made-up texts in two made-up languages, with a copy, a benchmark passage, a null, an empty and a very long one."""
    rng = random.Random(9)
    syllables = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ver", "ung", "ein", "or"]}
    words = lambda lang, n: ["".join(rng.choices(syllables[lang], k=rng.randrange(2, 5))) for _ in range(n)]
    rows = {i: (" ".join(words(lang, 50)), lang) for i, lang in enumerate(["aa", "bb"] * 30)}
    item = " ".join(words("aa", 12))
    rows |= {COPY: rows[0], LEAK: (" ".join([*words("aa", 20), item, *words("aa", 20)]), "aa"), NULL: (None, "aa"), EMPTY: ("", None)}
    rows[LONG] = " ".join(words("bb", 40_000)), None
    return rows, item


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows, item = texts
    docs = [(i, text, lang, "web", len(text or ""), "extra") for i, (text, lang) in rows.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, key string"
    spark.createDataFrame(docs, schema).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("one", item), ("none", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_languages_of_all_documents(spark, folder, texts):
    found = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert found.keys() == texts[0].keys()
    for i, (text, lang) in texts[0].items():
        assert found[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert found[i].lang_pred == ((lang or "bb") if text else "und")


def test_benchmark_items_in_documents(spark, folder, texts):
    found = {r.doc_id: r for r in queries.benchmark_leaks(spark, folder).collect()}
    assert found.keys() == texts[0].keys()
    assert {i for i, r in found.items() if r.contaminated} == {LEAK}
    assert (found[LEAK].n_words, found[LEAK].n_hit, found[LEAK].n_items) == (52, 12, 1)
    assert found[LEAK].items_sha256 == hashlib.sha256(b"one").hexdigest()


def test_pipeline_keeps_clean_documents(spark, folder, texts):
    kept = [r.doc_id for r in corpus_pipeline.run(spark, folder).collect()]
    assert len(kept) == len(set(kept)) and len({0, COPY} & set(kept)) == 1
    assert set(kept) | {0, COPY} == texts[0].keys() - {LEAK, NULL, EMPTY}
