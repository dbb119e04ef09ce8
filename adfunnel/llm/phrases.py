"""Exact phrase and proximity search over a stored positional index of a corpus.

The index is cut into segments of whole documents, as search engines do: each
holds the sorted hashes of its terms and, for each term, the ascending positions
where it stands.  A phrase is found by taking its rarest term's positions, shifted
to where the phrase would start, and intersecting them with the other terms' lists
from rare to frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.storage import file_system, shared_folder, stored

#: Text bytes in one index segment; a longer document has a segment of its own.
SEGMENT_BYTES = 16 << 20
#: Words of the searched texts that a task holds at a time, besides a longer item.
BLOCK_WORDS = 500_000
#: A-Z become a-z; digits, letters and all bytes beyond ASCII stay; the rest parts words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
INDEX_SCHEMA = "docs binary, starts binary, lengths binary, terms binary, offsets binary, positions binary"


def text_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in lower case."""
    return (text or b"").translate(WORD_BYTES).split()


class _Terms(dict):
    """Numbers each new word."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _segment(texts: list[bytes | None], docs: list[int | None]) -> dict[str, bytes]:
    terms, found = _Terms(), []
    for text in texts:
        words = text_words(text)
        found.append(np.fromiter(map(terms.__getitem__, words), np.int32, len(words)))
    lengths = np.array([len(x) for x in found], np.int64)
    starts = np.concatenate(([0], np.cumsum(lengths + 1)))[:-1]  # a gap after each document
    numbers = np.concatenate(found) if found else np.empty(0, np.int32)
    place = np.arange(len(numbers)) + np.repeat(np.arange(len(found)), lengths)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, terms), np.uint64, len(terms))
    order = np.argsort(hashes)
    rank = np.empty(len(terms), np.int32)
    rank[order] = np.arange(len(terms), dtype=np.int32)
    ranks = rank[numbers]
    counts = np.bincount(ranks, minlength=len(terms))
    return {
        "docs": np.array([-1 if d is None else d for d in docs], np.int64).tobytes(), "starts": starts.tobytes(),
        "lengths": lengths.tobytes(), "terms": hashes[order].tobytes(),
        "offsets": np.concatenate(([0], np.cumsum(counts))).astype(np.int64).tobytes(),
        "positions": place[np.argsort(ranks, kind="stable")].astype(np.int64 if place.size and place[-1] >> 31 else np.int32).tobytes(),
    }


def positional_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the postings of every word of every text and return the index, one row a segment."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: list[bytes | None] = []
        keys: list[int | None] = []
        size = 0
        for batch in batches:
            for doc, value in zip(batch.column(0), batch.column(1).cast(pa.binary()), strict=True):
                texts.append(value.as_py())
                keys.append(doc.as_py())
                size += len(texts[-1] or b"")
                if size >= SEGMENT_BYTES:
                    yield pa.RecordBatch.from_pylist([_segment(texts, keys)])
                    texts, keys, size = [], [], 0
        if keys:
            yield pa.RecordBatch.from_pylist([_segment(texts, keys)])

    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return stored(rows.mapInArrow(run, INDEX_SCHEMA), "index")


class Segment:
    """The postings of some documents."""

    def __init__(self, row: dict[str, bytes]) -> None:
        read = {k: np.frombuffer(row[k], np.int64) for k in ("docs", "starts", "lengths", "offsets")}
        self.docs, self.starts, self.lengths, self.offsets = (read[k] for k in ("docs", "starts", "lengths", "offsets"))
        self.terms = np.frombuffer(row["terms"], np.uint64)
        width = len(row["positions"]) // max(1, int(self.offsets[-1]))
        self.positions = np.frombuffer(row["positions"], np.int64 if width == 8 else np.int32)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each term's number here, or -1."""
        if not len(self.terms):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1)

    def postings(self, number: int) -> np.ndarray:
        return self.positions[self.offsets[number]:self.offsets[number + 1]]

    def phrase(self, numbers: np.ndarray) -> np.ndarray:
        """Where the terms stand one after the other."""
        sizes = self.offsets[numbers + 1] - self.offsets[numbers]
        order = np.argsort(sizes, kind="stable")
        starts = self.postings(numbers[order[0]]) - order[0]
        for offset in order[1:].tolist():
            if not starts.size:
                break
            where = self.postings(numbers[offset])
            at = np.minimum(np.searchsorted(where, starts + offset), len(where) - 1)
            starts = starts[where[at] == starts + offset]
        return starts

    def near(self, numbers: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of places where the terms follow in order, at most ``slop`` other words between two."""
        ends = starts = self.postings(numbers[0])
        for number in numbers[1:]:
            where = self.postings(number)
            at = np.searchsorted(ends, where) - 1
            fits = (at >= 0) & (where - ends[np.maximum(at, 0)] <= slop + 1)
            starts, ends = starts[at[fits]], where[fits]
            if not ends.size:
                break
        one = self.document(starts) == self.document(ends)
        return starts[one], ends[one]

    def document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1


def _matches(segment: Segment, items: list[tuple[str | None, np.ndarray]], window: int, slop: int) -> list[dict]:
    spans: dict[int, list[tuple[int, int]]] = {}
    names: dict[int, set[str | None]] = {}
    for name, hashes in items:
        numbers = segment.numbers(hashes)
        size = min(window, len(numbers))
        missing = np.concatenate(([0], np.cumsum(numbers < 0)))
        for at in np.flatnonzero(missing[size:] == missing[:-size]).tolist():
            terms = numbers[at:at + size]
            if slop:
                starts, ends = segment.near(terms, slop)
            else:
                starts = segment.phrase(terms)
                ends = starts + size - 1
            for doc, a, b in zip(segment.document(starts).tolist(), starts.tolist(), ends.tolist(), strict=True):
                names.setdefault(doc, set()).add(name)
                own = spans.setdefault(doc, [])
                if own and own[-1][0] <= a <= own[-1][1] + 1:
                    own[-1] = (own[-1][0], max(b, own[-1][1]))
                else:
                    own.append((a, b))
    return [
        {
            "key": int(segment.docs[doc]),
            "items": sorted(x for x in names[doc] if x is not None),
            "spans": [{"start": a - int(segment.starts[doc]), "stop": b - int(segment.starts[doc]) + 1} for a, b in sorted(set(own))],
        }
        for doc, own in spans.items()
    ]


def _store_items(items: DataFrame, item: str, text: str, block_words: int) -> str:
    """Write the searched texts as term hashes, in blocks of about ``block_words``, and return their folder."""
    def block(names: list[str | None], terms: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{
            "names": names, "lengths": np.array([len(x) for x in terms], np.int64).tobytes(), "terms": np.concatenate(terms).tobytes(),
        }], pa.schema([("names", pa.list_(pa.string())), ("lengths", pa.binary()), ("terms", pa.binary())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list[str | None] = []
        terms: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for name, value in zip(batch.column(0), batch.column(1).cast(pa.binary()), strict=True):
                if words := text_words(value.as_py()):
                    names.append(name.as_py())
                    terms.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
                    size += len(words)
                if size >= block_words:
                    yield block(names, terms)
                    names, terms, size = [], [], 0
        if names:
            yield block(names, terms)

    folder = shared_folder(items.sparkSession, "items")
    rows = items.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    # Small row groups let a task read one block at a time.
    rows.mapInArrow(run, "names array<string>, lengths binary, terms binary").write.option("parquet.block.size", 8 << 20).parquet(folder)
    return folder


def _stored_items(folder: str) -> Iterator[list[tuple[str | None, np.ndarray]]]:
    """The blocks of searched texts, one after the other."""
    system, root = file_system(folder)
    for file in system.get_file_info(pyarrow.fs.FileSelector(root)):
        if file.path.endswith(".parquet"):
            with system.open_input_file(file.path) as source:
                for batch in pyarrow.parquet.ParquetFile(source).iter_batches(1):
                    for row in batch.to_pylist():
                        ends = np.cumsum(np.frombuffer(row["lengths"], np.int64))
                        yield list(zip(row["names"], np.split(np.frombuffer(row["terms"], np.uint64), ends[:-1]), strict=True))


def find_phrases(
    index: DataFrame, items: DataFrame, item: str = "item_id", text: str = "text", window: int = 13, slop: int = 0,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Documents that hold a window of ``window`` consecutive words of an item.

    An item with fewer words is one window; an item without words matches nothing.
    With ``slop`` the words must follow in order with at most that many others
    between two.  Returns ``(key, items, spans)`` for each document with a match and
    each block of items: the items' ids as sorted strings, and the matched word ranges.
    An item with a NULL id counts in the spans only.

    The items are stored in blocks of about ``block_words`` words, and a task holds one
    of them at a time, so their number isn't bounded by memory.
    """
    folder = _store_items(items, item, text, block_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.schema([
            ("key", pa.int64()), ("items", pa.list_(pa.string())),
            ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
        ])
        for batch in batches:
            for row in range(batch.num_rows):
                segment = Segment({name: batch.column(name)[row].as_py() for name in batch.schema.names})
                for block in _stored_items(folder):
                    if found := _matches(segment, block, window, slop):
                        yield pa.RecordBatch.from_pylist(found, wanted)

    return index.mapInArrow(run, "key long, items array<string>, spans array<struct<start: long, stop: long>>")


def document_lengths(index: DataFrame) -> DataFrame:
    """``(key, n_words)`` of every indexed document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, lengths in zip(batch.column(0), batch.column(1), strict=True):
                arrays = [pa.array(np.frombuffer(x.as_py(), np.int64)) for x in (docs, lengths)]
                yield pa.RecordBatch.from_arrays(arrays, ["key", "n_words"])

    return index.select("docs", "lengths").mapInArrow(run, "key long, n_words long")


def contamination(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text", window: int = 13, words_per_hit: int = 20,
) -> DataFrame:
    """How much of each document is benchmark text.

    A document word is hit when it lies in an occurrence of a benchmark window; a
    document is contaminated when at least one in ``words_per_hit`` of its words is.
    Returns ``(key, n_words, n_hit, items, contaminated)`` for each row with a key;
    rows without one are left out, and a NULL text has no words.
    """
    index = positional_index(docs, key, text)
    found = (
        find_phrases(index, benchmark, item, item_text, window)
        .select("key", "items", F.explode("spans").alias("span"))
        .select("key", "items", F.explode(F.sequence("span.start", F.col("span.stop") - 1)).alias("word"))
        .groupBy("key").agg(
            F.count_distinct("word").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return document_lengths(index).join(found, "key", "left").select(
        F.col("key").alias(key), "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * words_per_hit >= F.col("n_words"))).alias("contaminated"),
    )
