"""Token ids as binary files: one concatenated id array with Elias-Fano coded document boundaries.

A file holds the ids of consecutive documents, then a footer.  The footer codes
where each document ends in about ``2 + log2(ids / documents)`` bits, and a table of
every 256th upper bit lets a reader find one document's ids without decoding the
other boundaries.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adfunnel.llm.bpe import read_vocabulary
from adfunnel.llm.bytelevel import Vocabulary, WordEncoder, byte_letters
from adfunnel.llm.storage import file_system, stored

MAGIC = b"TOKIDS01"
TRAILER = "<QQQQQBB6x8s"
SELECT_EVERY = 256
#: Stands for a missing document key.
NO_KEY = -(1 << 63)
#: Ids that are read at once.
READ_IDS = 1 << 22
FILES_SCHEMA = "file int, path string, n_docs long, n_ids long"


class EliasFano:
    """A non-decreasing sequence of whole numbers in near-minimal space, with direct access."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray) -> None:
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        count, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(1, count)).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.int64)
        low = np.packbits(((values[:, None] >> shifts) & 1).astype(np.uint8), bitorder="little")
        ones = (values >> low_bits) + np.arange(count)
        bits = np.zeros((top >> low_bits) + count + 1, np.uint8)
        bits[ones] = 1
        return cls(count, low_bits, low, np.packbits(bits, bitorder="little"), ones[::SELECT_EVERY].astype("<i8"))

    def _low(self, start: int, stop: int) -> np.ndarray:
        first, last = start * self.low_bits, stop * self.low_bits
        bits = np.unpackbits(self.low[first // 8:(last + 7) // 8], bitorder="little")[first % 8:][:last - first]
        return bits.reshape(stop - start, self.low_bits) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return ((ones - np.arange(self.count)) << self.low_bits) | self._low(0, self.count)

    def select(self, index: int) -> int:
        """The value at ``index``: its upper bits by the nearest sample and a short scan."""
        at = int(self.samples[index // SELECT_EVERY])
        byte, left = at // 8, index % SELECT_EVERY
        left += int(np.bitwise_count(self.high[byte] & np.uint8((1 << at % 8) - 1)))
        while left >= (ones := int(np.bitwise_count(self.high[byte]))):
            left -= ones
            byte += 1
        place = 8 * byte + int(np.flatnonzero(np.unpackbits(self.high[byte:byte + 1], bitorder="little"))[left])
        return ((place - index) << self.low_bits) | int(self._low(index, index + 1)[0])


class TokenFile:
    """Reads one file; only the footer and the ids that are asked for."""

    def __init__(self, path: str) -> None:
        system, name = file_system(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        length = struct.calcsize(TRAILER)
        head = self.file.read_at(length, size - length)
        self.n_docs, self.n_ids, low, high, samples, self.width, low_bits, magic = struct.unpack(TRAILER, head)
        if magic != MAGIC:
            raise ValueError(f"{path} is no token file")
        at = self.n_ids * self.width
        parts = []
        for length, kind in ((8 * self.n_docs, "<i8"), (low, "u1"), (high, "u1"), (samples, "<i8")):
            parts.append(np.frombuffer(self.file.read_at(length, at), kind))
            at += length
        self.keys = parts[0]
        self.ends = EliasFano(self.n_docs, low_bits, *parts[1:])

    def ids(self, start: int, stop: int) -> np.ndarray:
        data = self.file.read_at((stop - start) * self.width, start * self.width)
        return np.frombuffer(data, f"<u{self.width}").astype("<u4")

    def document(self, index: int) -> np.ndarray:
        return self.ids(self.ends.select(index - 1) if index else 0, self.ends.select(index))


def write_token_files(
    docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text", end_id: int = 2, tokenizer: str | None = None
) -> DataFrame:
    """Encode each text, append ``end_id`` and write the ids in ascending order of ``key``.

    Returns the files that make up the result, ``(file, path, n_docs, n_ids)`` with
    ``file`` ascending like the keys.  A task that runs again writes a file of its
    own name, so a lost or doubled task leaves at most a file that isn't listed.
    NULL texts are empty, NULL keys come first, and equal keys stay next to each other.
    """
    sent = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(sent.value)
        width = 2 if max(encoder.top, end_id) < 1 << 16 else 4
        path = f"{folder}/{uuid.uuid4().hex}.ids"
        keys: list[np.ndarray] = []
        sizes: list[int] = []
        end = np.array([end_id], "<u4").tobytes()
        out = None
        for batch in batches:
            if out is None and batch.num_rows:
                system, name = file_system(path)
                system.create_dir(name.rpartition("/")[0], recursive=True)
                out = system.open_output_stream(name, compression=None)
            keys.append(batch.column(0).fill_null(NO_KEY).to_numpy(zero_copy_only=False))
            for value in batch.column(1):
                ids = encoder.encode(value.as_py()) + end
                sizes.append(len(ids) // 4)
                out.write(ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes())
        if out is None:
            return
        ends = EliasFano.of(np.cumsum(sizes))
        parts = [np.concatenate(keys).astype("<i8"), ends.low, ends.high, ends.samples]
        for part in parts:
            out.write(part.tobytes())
        out.write(struct.pack(TRAILER, len(sizes), sum(sizes), *(x.nbytes for x in parts[1:]), width, ends.low_bits, MAGIC))
        out.close()
        row = {"file": TaskContext.get().partitionId(), "path": path, "n_docs": len(sizes), "n_ids": sum(sizes)}
        yield pa.RecordBatch.from_pylist([row], pa.schema([("file", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return stored(rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(run, FILES_SCHEMA), "token-files")


def read_token_files(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row for each document in the files: ``(key, start, n_tokens, ids_crc32)``.

    ``start`` counts the ids of all documents before it; the checksum covers the
    ids as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["path"])
                ends = file.ends.values()
                starts = np.concatenate(([0], ends[:-1]))
                sums, at = [], 0
                while at < file.n_docs:
                    stop = max(at + 1, int(np.searchsorted(ends, starts[at] + READ_IDS, side="right")))
                    ids = file.ids(int(starts[at]), int(ends[stop - 1])).view(np.uint8)
                    edges = (4 * (np.append(starts[at:stop], ends[stop - 1]) - starts[at])).tolist()
                    sums += [zlib.crc32(ids[a:b]) for a, b in zip(edges, edges[1:])]
                    at = stop
                yield pa.RecordBatch.from_arrays([
                    pa.array(file.keys, mask=file.keys == NO_KEY), pa.array(starts + row["before"]),
                    pa.array(ends - starts), pa.array(sums, pa.int64()),
                ], ["key", "start", "n_tokens", "ids_crc32"])

    before = F.sum("n_ids").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("file", "path", F.coalesce(before, F.lit(0)).alias("before"))
    return (
        placed.repartition(max(1, files.count()), "file")
        .mapInArrow(run, "key long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("key", key)
    )


class _LibraryEncoder(WordEncoder):
    """Words by the tokenizers library's own model."""

    def __init__(self, content: str) -> None:
        vocabulary = Vocabulary(content)
        model = Tokenizer.from_str(content).model
        letters = {byte: letter for letter, byte in byte_letters().items()}
        super().__init__(vocabulary, lambda word: [
            token.id for token in model.tokenize(word.encode().decode("latin-1").translate(letters))
        ])
        self.top = len(vocabulary.tokens) - 1


_ENCODERS: dict[int, _LibraryEncoder] = {}


def _encoder(content: str) -> _LibraryEncoder:
    """The worker's encoder, which outlives a task."""
    key = hash(content)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = _LibraryEncoder(content)
    return _ENCODERS[key]
