"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word, exactly one token can be the last of its encoding.  It
is a token that the prefix ends with, found by an automaton over the vocabulary,
and that may follow the last token of the prefix before it.  Following these last
tokens back from the end gives the ids that merging would give, in time linear in
the word's length.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.bytelevel import Vocabulary, WordEncoder

NEVER = 1 << 40
#: Pairs of tokens whose test a worker remembers.
CACHE_PAIRS = 1_000_000


class PrefixEncoder:
    """Encodes words with the merges of a vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokens = vocabulary.tokens
        self.width = len(tokens)
        self.merges = {a * self.width + b: rank for rank, (a, b) in enumerate(vocabulary.merges)}
        made: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(vocabulary.merges):
            made.setdefault(vocabulary.ids[tokens[a] + tokens[b]], (a, b, rank))
        self.made = made
        self.pairs: dict[int, bool] = {}
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.automaton = ahocorasick.Automaton()
        whole: set[int] = set()
        for number in sorted(vocabulary.ids.values(), key=lambda x: len(tokens[x])):
            parts = made.get(number)
            if parts is None or parts[0] in whole and parts[1] in whole and self._may_follow(parts[0], parts[1], parts[2]):
                whole.add(number)
                self.automaton.add_word(tokens[number].decode("latin-1"), (number, len(tokens[number])))
        self.automaton.make_automaton()

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens that stand at the left (0) or right (1) edge while ``token`` is merged, each with the merge that ends it."""
        if (found := self.edges.get((token, side))) is None:
            found, ends, now = [(token, NEVER)], NEVER, token
            while now in self.made:
                ends = self.made[now][2]
                now = self.made[now][side]
                found.append((now, ends))
            self.edges[token, side] = found
        return found

    def _may_follow(self, a: int, b: int, before: int = NEVER) -> bool:
        """Whether merging the bytes of ``a`` and ``b`` leaves these two tokens, by merges ranked under ``before``.

        It doesn't when tokens on both sides of the border merge before either is
        used up.  Of equal merges the leftmost comes first.
        """
        for x, x_ends in self._edge(a, 1):
            for y, y_ends in self._edge(b, 0):
                rank = self.merges.get(x * self.width + y)
                if rank is not None and rank < before and rank < x_ends and rank <= y_ends:
                    return False
        return True

    def encode(self, word: str) -> list[int]:
        """The ids of a word."""
        data = word.encode()
        last = [-1] * (len(data) + 1)
        back = [0] * (len(data) + 1)
        pairs, width, end = self.pairs, self.width, 0
        for stop, (token, length) in self.automaton.iter(data.decode("latin-1")):
            if stop < end:
                continue
            if start := stop + 1 - length:
                pair = last[start] * width + token
                if pair not in pairs:
                    if len(pairs) > CACHE_PAIRS:
                        pairs.clear()
                    pairs[pair] = self._may_follow(last[start], token)
                if not pairs[pair]:
                    continue
            end = stop + 1
            last[end], back[end] = token, start
        ids = []
        while end:
            ids.append(last[end])
            end = back[end]
        return ids[::-1]


def read_vocabulary(path: str | None = None) -> str:
    """The content of a tokenizer file, by default the byte-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def decode(ids: bytes, tokens: list[bytes]) -> str:
    """The text of 32-bit ids; bytes that are no UTF-8 become U+FFFD."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_ENCODERS: dict[int, tuple[WordEncoder, list[bytes]]] = {}


def _encoder(content: str) -> tuple[WordEncoder, list[bytes]]:
    """The worker's encoder, which outlives a task."""
    key = hash(content)
    if key not in _ENCODERS:
        vocabulary = Vocabulary(content)
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(vocabulary, PrefixEncoder(vocabulary).encode), vocabulary.tokens
    return _ENCODERS[key]


def encode_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """``(key, ids)`` for each row: the text's token ids as an array; NULL text is empty."""
    return _mapped(docs, key, text, tokenizer, "ids array<int>", lambda ids, _: {"ids": np.frombuffer(ids, "<i4")})


def decode_ids(rows: DataFrame, key: str = "doc_id", ids: str = "ids", tokenizer: str | None = None) -> DataFrame:
    """``(key, text)`` for each row of token ids; NULL ids are empty."""
    sent = rows.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _encoder(sent.value)[1]
        for batch in batches:
            texts = [decode(np.array(x.as_py() or [], "<u4").tobytes(), tokens) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [key, "text"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, ids).mapInArrow(run, f"`{key}` {kind}, text string")


def round_trip_digests(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Encode and decode each text and return ``(key, n_tokens, ids_sha256, decoded_sha256)``.

    The first digest covers the ids as little-endian unsigned 32-bit integers, the
    second the decoded text in UTF-8.  Ids and texts never leave the task.
    """
    def digests(ids: bytes, tokens: list[bytes]) -> dict:
        return {
            "n_tokens": len(ids) // 4,
            "ids_sha256": hashlib.sha256(ids).hexdigest(),
            "decoded_sha256": hashlib.sha256(decode(ids, tokens).encode()).hexdigest(),
        }

    return _mapped(docs, key, text, tokenizer, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _mapped(docs: DataFrame, key: str, text: str, tokenizer: str | None, schema: str, make) -> DataFrame:
    """``key`` and what ``make`` returns for each text's ids and the vocabulary's tokens."""
    spark: SparkSession = docs.sparkSession
    sent = spark.sparkContext.broadcast(read_vocabulary(tokenizer))
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = _encoder(sent.value)
        for batch in batches:
            rows = [make(encoder.encode(x.as_py()), tokens) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[n] for r in rows]) for n in names)], ["key", *names])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {kind}, {schema}").withColumnRenamed("key", key)
