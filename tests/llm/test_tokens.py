"""Token files and byte-level BPE against the tokenizer libraries."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from sevlane.llm import simple8b
from sevlane.llm.byte_bpe import codec, encode, read_tokenizer, round_trip
from sevlane.llm.common import new_folder
from sevlane.llm.token_files import read_token_files, write_token_files

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    with open(path("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize(
    "values",
    [[], [0] * 700, [2**64 - 1, 3, 2**60, 2**60 - 1, 14 << 60, 14 << 60], [5, 2**40] * 300, [7] * 256, list(range(50_000))],
)
def test_simple8b_round_trip_whole_and_by_run(values):
    values = np.array(values, np.uint64)
    encoded, offsets = simple8b.encode(values)
    assert (simple8b.decode(encoded) == values).all()
    bounds = [*offsets, len(encoded)]
    for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
        assert (simple8b.decode(encoded[a:b]) == values[i * simple8b.RUN : (i + 1) * simple8b.RUN]).all()


def test_codec_equals_library_on_odd_texts(library):
    rng = random.Random(1)
    parts = ["a", "b", "It's", "  ", " ", "\n", "\t", "=", "-_", "12", "½", "é", "你", "😀", "\x1c", "\x85", "<|endoftext|>", "!", "\r", "\xa0"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(4000)]
    for name in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json"):
        own = codec(read_tokenizer(path(name)))
        for text, ids in zip(texts, own.encode(texts), strict=True):
            assert ids.tolist() == library.encode_ordinary(text)
            assert own.decode(ids.tolist()) == text.encode()


def test_offsets_cover_split_characters(spark, docs):
    text = "é 你😀 a"
    row = encode(spark.createDataFrame([(1, text)], "doc_id long, text string"), path("byte_bpe_50k.json"), offsets=True).first()
    assert row.starts[0] == 0 and row.ends[-1] == len(text)
    assert all(a < b for a, b in zip(row.starts, row.ends, strict=True)) and row.starts == sorted(row.starts)


def test_round_trip_digests(docs, empty, library):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = round_trip(docs, path("byte_bpe_50k.tiktoken")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.intact) == (len(ids), True)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    assert round_trip(empty, path("byte_bpe_50k.tiktoken")).count() == 0


def test_token_files_hold_all_ids_in_order(spark, docs, empty):
    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    folder = new_folder(spark, "test")
    write_token_files(docs.repartition(5), folder, path("byte_bpe_50k.json"), end_id=2)
    found = {r.doc_id: r for r in read_token_files(spark, folder).collect()}
    start = 0
    for r in docs.orderBy("doc_id").collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        assert tuple(found.pop(r.doc_id))[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not found
    folder = new_folder(spark, "test")
    write_token_files(empty, folder, path("byte_bpe_50k.json"), end_id=2)
    assert read_token_files(spark, folder).count() == 0
