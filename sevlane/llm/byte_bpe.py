"""Byte-level BPE: texts to token ids with character offsets, and ids back to bytes.

The vocabulary writes every byte as one printable character. ``byte_alphabet``
gives that mapping; decoding reverses it, so that tokens which hold only part
of a multi-byte character join up again.

Encoding goes through the ``tokenizers`` library. The split pattern never lets
a token cross from a non-space character into white space, so a text can be cut
before each run of white space and every distinct cut be encoded once. A worker
remembers them up to a fixed number, which changes speed and never results.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from sevlane.session import ship_package

#: White space as the split pattern's \\s has it.
SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
CUT = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Texts without any of these have single spaces and line ends between words.
UNEVEN = ("  ", " \n", "\n ", "\n\n", *SPACE.replace(" ", "").replace("\n", ""))
MARKS = "!\"#$%&'()*,-./:;?@[]_{|}"
REMEMBERED = 500_000
#: Cuts after which a worker encodes the texts that it has gathered.
AT_ONCE = 30_000


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the rest follow from
    U+0100 on in order.
    """
    kept = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    moved = iter(range(0x100, 0x200))
    return {b: chr(b if b in kept else next(moved)) for b in range(256)}


def tokenizer_from_ranks(ranks: bytes) -> Tokenizer:
    """A ``tokenizers`` model of a rank file (base64 token and rank per line).

    A rank file merges any two neighbours whose bytes together are a token,
    lowest rank first. So every split of a token into two tokens is a merge.
    """
    alphabet = byte_alphabet()
    rank = {base64.b64decode(t): int(r) for t, r in (line.split() for line in ranks.splitlines() if line)}
    name = {t: "".join(alphabet[b] for b in t) for t in rank}
    merges = [
        (name[t[:k]], name[t[k:]])
        for t in sorted(rank, key=rank.__getitem__)
        for k in range(1, len(t))
        if t[:k] in rank and t[k:] in rank
    ]
    tokenizer = Tokenizer(models.BPE({name[t]: r for t, r in rank.items()}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer


class Codec:
    """Encodes and decodes with one tokenizer file (``.json`` or rank file)."""

    def __init__(self, content: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if content[:1] == b"{":
            self.tokenizer = Tokenizer.from_str(content.decode())
            self.tokenizer.encode_special_tokens = True
        else:
            self.tokenizer = tokenizer_from_ranks(content)
        back = {c: b for b, c in byte_alphabet().items()}
        added = self.tokenizer.get_added_tokens_decoder()
        self.token_bytes = [b""] * (1 + max(self.tokenizer.get_vocab().values(), default=-1))
        for token, i in self.tokenizer.get_vocab().items():
            plain = i in added or any(c not in back for c in token)
            self.token_bytes[i] = token.encode() if plain else bytes(map(back.__getitem__, token))
        self.sizes = np.array([len(x) for x in self.token_bytes])
        self.decimal = [str(i) for i in range(len(self.token_bytes))]
        self.remembered: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids (unsigned 32-bit) of each whole text; null counts as empty."""
        waiting, new, size = [], set(), 0
        for text in texts:
            if not waiting and len(self.remembered) > REMEMBERED:
                self.remembered.clear()
            keys = self._keys(text or "")
            found = list(map(self.remembered.get, keys))
            gaps = [i for i, x in enumerate(found) if x is None] if None in found else []
            missing = [keys[i] for i in gaps]
            waiting.append((found, gaps, missing))
            new.update(missing)
            size += len(keys)
            if size >= AT_ONCE:
                yield from self._ids(waiting, new)
                waiting, new, size = [], set(), 0
        yield from self._ids(waiting, new)

    def _ids(self, texts: list[tuple[list, list[int], list[str]]], new: set[str]) -> list[np.ndarray]:
        """Ids of texts given as the ids of their cuts, with gaps where a cut is one of the ``new`` ones."""
        if new:
            self._learn(new)
        for found, gaps, missing in texts:
            for i, key in zip(gaps, missing, strict=True):
                found[i] = self.remembered[key]
        return [np.frombuffer(b"".join(found), "<u4") for found, _, _ in texts]

    @staticmethod
    def _keys(text: str) -> list[str]:
        """The cuts of a text: a word after one space without that space, other cuts after a \\r, or as they are after one \\n."""
        if not text:
            return []
        if text[0] not in SPACE and text[-1] not in SPACE and not any(x in text for x in UNEVEN):
            keys = text.replace("\n", " \n").split(" ")
            keys[0] = "\r" + keys[0]
            return keys
        single = lambda cut: len(cut) > 1 and cut[1] not in SPACE
        return [c[1:] if c[0] == " " and single(c) else c if c[0] == "\n" and single(c) else "\r" + c for c in CUT.findall(text)]

    def _learn(self, keys: set[str]) -> None:
        """Remember the ids of ``keys``. Letters and the marks after them never share a token, so both parts are looked up alone."""
        known, parts = self.remembered, {}
        for key in keys:
            word = key.rstrip(MARKS)
            if len(word) < len(key) and word.isalpha():
                parts[key] = word, "\r" + key[len(word) :]
        new = keys.difference(parts).union(*parts.values()).difference(known)
        marked = [x for x in new if x[0] == "\r"]
        alone = [x for x in marked if x[1] in SPACE]
        for key, found in zip(alone, self.tokenizer.encode_batch_fast([x[1:] for x in alone], add_special_tokens=False) if alone else (), strict=True):
            known[key] = np.array(found.ids, "<u4").tobytes()
        # A cut without white space before it is written after a line end, which is one token of its own.
        after_line = [x for x in marked if x[1] not in SPACE]
        others = list(new.difference(marked))
        if joined := after_line + others:
            written = ["\n" + x[1:] for x in after_line] + [x if x[0] == "\n" else " " + x for x in others]
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(written)], add_special_tokens=False)[0].ids, "<u4")
            ends = 4 * (np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(x.encode()) for x in written])) + 1)
            starts = np.concatenate([[0], ends[:-1]])
            starts[: len(after_line)] += 4
            data = ids.tobytes()
            known.update(zip(joined, map(data.__getitem__, map(slice, starts.tolist(), ends.tolist())), strict=True))
        for key, (word, marks) in parts.items():
            known[key] = known[word] + known[marks]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ``ids`` stand for; characters split over tokens are whole again."""
        return b"".join(map(self.token_bytes.__getitem__, ids))

    def offsets(self, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Character start and end (exclusive) of each token in the decoded text.

        A token that holds part of a character spans that whole character.
        """
        data = np.frombuffer(self.decode(ids), np.uint8)
        first = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # characters begun before each byte
        ends = np.cumsum([len(self.token_bytes[i]) for i in ids], dtype=np.int64)
        starts = np.concatenate([[0], ends[:-1]])[: len(ends)]
        inside = np.append((data & 0xC0) == 0x80, False)
        return first[starts] - inside[starts], first[ends]


_CODECS: dict[bytes, Codec] = {}


def codec(content: bytes) -> Codec:
    """The worker's codec for a tokenizer file's content, built once per process."""
    key = hashlib.sha256(content).digest()
    if key not in _CODECS:
        _CODECS[key] = Codec(content)
    return _CODECS[key]


def read_tokenizer(path: str) -> bytes:
    """Content of a tokenizer file, which is broadcast so that executors need no copy of it."""
    with open(path, "rb") as file:
        return file.read()


def encode(df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", offsets: bool = False) -> DataFrame:
    """``key``, ``ids`` and, if asked for, ``starts`` and ``ends`` in characters of each whole text.

    A null text counts as empty and gives empty arrays. Other columns of
    ``df`` are ignored, so their names can't clash.
    """
    ship_package(df.sparkSession)
    content = df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(content.value)
        for batch in batches:
            ids = [x.tolist() for x in own.encode(batch.column(1).to_pylist())]
            out = {"key": batch.column(0), "ids": pa.array(ids, pa.list_(pa.int32()))}
            if offsets:
                spans = [own.offsets(x) for x in ids]
                out |= {name: pa.array([s[k] for s in spans], pa.list_(pa.int32())) for k, name in enumerate(("starts", "ends"))}
            yield pa.RecordBatch.from_pydict(out)

    kind = df.schema[key].dataType.simpleString()
    more = ", starts array<int>, ends array<int>" if offsets else ""
    return df.select(key, text).mapInArrow(run, f"key {kind}, ids array<int>{more}").withColumnRenamed("key", key)


def round_trip(df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each whole text, decode its ids again, and return digests of both.

    Columns: ``key``, ``n_tokens``, ``ids_sha256`` (of the decimal ids, one
    space between) and ``decoded_sha256`` (of the decoded bytes), both
    lower-case hex, and ``intact``, whether the decoded bytes are the text.
    A null text counts as empty.
    """
    ship_package(df.sparkSession)
    content = df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(content.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            rows = []
            for source, ids in zip(texts, own.encode(texts), strict=True):
                listed = ids.tolist()
                decoded = own.decode(listed)
                written = " ".join(map(own.decimal.__getitem__, listed)).encode()
                rows.append((len(listed), hashlib.sha256(written).hexdigest(), hashlib.sha256(decoded).hexdigest(), decoded == (source or "").encode()))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = (pa.int64(), pa.string(), pa.string(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["key", "n_tokens", "ids_sha256", "decoded_sha256", "intact"],
            )

    kind = df.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, intact boolean"
    return df.select(key, text).mapInArrow(run, schema).withColumnRenamed("key", key)
