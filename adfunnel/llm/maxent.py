"""A language model of hashed features with a class-factored softmax.

The probability of a token is that of its class given the words before it, times
that of the token in its class given the word before.  Classes are octaves of
frequency, so they follow from the tokens' counts.  The class is a softmax over
hashed features: the word before, the two words before, and the second word before
on its own.  Their weights are learned by gradient steps.

Within a class, a token's share of the counts is multiplied by a weight for each pair
of words seen in training.  There are as many weights as pairs, kept in slices that
grow in number with the corpus.  All pairs of one first word and one class share a
slice, so their weights are set at once to where the gradient of the likelihood, less
a penalty on the weights' size, is zero.

Corpora are kept as blocks of numbered tokens.  Counts and weights are brought to the
words and pairs of each block, not to each token, and no task needs them all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.storage import file_system, shared_folder, stored

#: Each class spans an octave of frequency; the last holds all that is rarer.
CLASSES = 32
FEATURE_ROWS = 1 << 14
SLICES = 32
#: Odd multipliers that mix the hashes of the words before into a feature.
MIX = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))
BLOCK_BYTES = 16 << 20
CHUNK_TOKENS = 1 << 15
#: A pair's key has so many bits of its second word; those above tell the first word and the class.
WORD_BITS = 26
#: Training tokens for each slice of pair weights.
SLICE_TOKENS = 1 << 21
#: Size of the penalty on the weights: what it takes off the count of each pair.
PENALTY = 0.75
#: Pair weights are stored in steps of one part in so many.
WEIGHT_STEPS = 1 << 11
BLOCK_COLUMNS = ("block", "keys", "known", "train", "lengths", "tokens", "hashes")
#: No word holds a line feed, so this key is free for the end of a text.
END = b"\n"


class _Words(dict):
    """Numbers each new word."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def token_blocks(docs: DataFrame) -> DataFrame:
    """Cut ``docs(key, text, train)`` into stored blocks of whole documents with a vocabulary of their own."""
    def block(number: int, keys: list, trains: list, tokens: list[np.ndarray], words: _Words) -> pa.RecordBatch:
        lengths = np.array([len(x) for x in tokens], np.int64)
        numbers = np.concatenate(tokens)
        learned = np.repeat(np.array(trains, bool), lengths)
        row = {
            "block": (TaskContext.get().partitionId() << 24) + number,
            "keys": np.array([k or 0 for k in keys], np.int64).tobytes(), "known": np.array([k is not None for k in keys], bool).tobytes(),
            "train": np.array(trains, bool).tobytes(), "lengths": lengths.tobytes(), "tokens": numbers.tobytes(),
            "hashes": np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).tobytes(),
            "counts": np.bincount(numbers[learned], minlength=len(words)).astype(np.int64).tobytes(),
        }
        return pa.RecordBatch.from_pylist([row])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, keys, trains, tokens, words = 0, 0, [], [], [], _Words()
        for batch in batches:
            for key, text, train in zip(batch.column(0), batch.column(1).cast(pa.binary()), batch.column(2), strict=True):
                data = text.as_py() or b""
                found = data.lower().split()
                found.append(END)
                keys.append(key.as_py())
                trains.append(train.as_py())
                tokens.append(np.fromiter(map(words.__getitem__, found), np.int32, len(found)))
                size += len(data)
                if size >= BLOCK_BYTES:
                    yield block(number, keys, trains, tokens, words)
                    number, size, keys, trains, tokens, words = number + 1, 0, [], [], [], _Words()
        if keys:
            yield block(number, keys, trains, tokens, words)

    schema = "block long, keys binary, known binary, train binary, lengths binary, tokens binary, hashes binary, counts binary"
    return stored(docs.select("key", "text", "train").mapInArrow(run, schema), "blocks")


def block_counts(blocks: DataFrame) -> tuple[DataFrame, str]:
    """Counts ``(hash, n)`` of all words, and a folder with a file for each block that has its words' counts."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, hashes, counts in zip(*batch.columns, strict=True):
                hashes, counts = np.frombuffer(hashes.as_py(), np.int64), np.frombuffer(counts.as_py(), np.int64)
                for at in range(0, len(hashes), 1 << 16):
                    part = slice(at, at + (1 << 16))
                    place = np.arange(at, at + len(hashes[part]), dtype=np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(place), number.as_py())), pa.array(place), pa.array(hashes[part]), pa.array(counts[part])],
                        ["block", "place", "hash", "n"],
                    )

    folder = shared_folder(blocks.sparkSession, "counts")

    def write(table: pa.Table) -> pa.Table:
        number = table.column("block")[0].as_py()
        places = table.column("place").to_numpy()
        counts = np.zeros(len(places), np.int64)
        counts[places] = table.column("n").to_numpy()
        system, name = file_system(f"{folder}/{number}.counts")
        system.create_dir(name.rpartition("/")[0], recursive=True)
        with system.open_output_stream(name, compression=None) as out:
            out.write(counts.tobytes())
        return pa.table({"block": [number]})

    rows = blocks.select("block", "hashes", "counts").mapInArrow(words, "block long, place int, hash long, n long")
    totals = stored(rows.groupBy("hash").agg(F.sum("n").alias("n")), "vocabulary")
    rows.select("block", "place", "hash").join(totals, "hash").select("block", "place", "n").groupBy("block").applyInArrow(write, "block long").count()
    return totals, folder


@dataclass
class MaxentModel:
    """Feature weights by class, and what the counts say."""

    n_tokens: int
    n_words: int
    class_counts: np.ndarray
    class_mass: np.ndarray
    weights: np.ndarray

    def classes(self, counts: np.ndarray) -> np.ndarray:
        """The class of a word by its count; unseen words are in the class of those seen once."""
        octaves = np.log2(max(1, self.n_tokens) / np.maximum(1, counts))
        return np.clip(octaves.astype(np.int64), 0, CLASSES - 1)

    def shares(self, counts: np.ndarray) -> np.ndarray:
        """What part of its class's counts each word has, by its own count."""
        return (counts + 1) / np.maximum(1, self.class_mass[self.classes(counts)])

    def logits(self, rows: np.ndarray) -> np.ndarray:
        """Log-probability of each class for tokens with the feature ``rows``."""
        out = np.log((self.class_counts + 0.5) / (self.class_counts + 0.5).sum()).astype(np.float32) + self.weights[rows[0]]
        for feature in rows[1:]:
            out += self.weights[feature]
        out -= out.max(axis=1, keepdims=True)
        out -= np.log(np.exp(out).sum(axis=1, keepdims=True))
        return out


class Block:
    """A block of documents with the counts of its words in the whole corpus."""

    def __init__(self, row: dict[str, bytes], folder: str) -> None:
        self.keys, self.lengths, self.hashes = (np.frombuffer(row[x], kind) for x, kind in (("keys", np.int64), ("lengths", np.int64), ("hashes", np.uint64)))
        self.known, self.train = (np.frombuffer(row[x], bool) for x in ("known", "train"))
        self.tokens = np.frombuffer(row["tokens"], np.int32)
        self.starts = np.cumsum(self.lengths) - self.lengths
        system, name = file_system(f"{folder}/{row['block']}.counts")
        with system.open_input_file(name) as file:
            self.counts = np.frombuffer(file.read(), np.int64)

    def pairs(self, model: MaxentModel) -> tuple[np.ndarray, np.ndarray]:
        """The sorted keys of all pairs of neighbouring words, and the place of each token's pair among them."""
        before = np.zeros(len(self.tokens), np.uint64)
        before[1:] = self.hashes[self.tokens[:-1]]
        before[self.starts] = 0
        keys = (before ^ (before >> np.uint64(32))) * MIX[0] + (model.classes(self.counts).astype(np.uint64) * MIX[1])[self.tokens]
        keys = (keys ^ (keys >> np.uint64(29))) * MIX[2]
        keys &= ~np.uint64((1 << WORD_BITS) - 1)
        keys |= (self.hashes >> np.uint64(64 - WORD_BITS))[self.tokens]
        return np.unique(keys, return_inverse=True)

    def chunks(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Stretches of tokens, with a row of hashed features for each kind."""
        place = np.arange(len(self.tokens), dtype=np.int32) - np.repeat(self.starts, self.lengths).astype(np.int32)
        shift = np.uint64(64 - FEATURE_ROWS.bit_length() + 1)
        for at in range(0, len(self.tokens), CHUNK_TOKENS):
            part = slice(at, min(at + CHUNK_TOKENS, len(self.tokens)))
            before = np.concatenate((np.zeros(max(0, 2 - at), np.uint64), self.hashes[self.tokens[max(0, at - 2):part.stop]]))
            one = np.where(place[part] >= 1, before[1:-1], np.uint64(0))
            two = np.where(place[part] >= 2, before[:-2], np.uint64(0))
            mixed = (one * MIX[0], (one ^ (two * MIX[1])) * MIX[2], (two + MIX[1]) * MIX[3])
            yield part, np.stack([(x ^ (x >> np.uint64(29))) * MIX[0] >> shift for x in mixed]).astype(np.int64)


def _learn(block: Block, model: MaxentModel, squares: np.ndarray, visits: np.ndarray, half: int, rounds: int, rate: float) -> None:
    """Gradient steps on a share of the block's training documents, one for each chunk."""
    classes = model.classes(block.counts)
    chosen = np.repeat(block.train & (np.arange(len(block.train)) % rounds == half), block.lengths)
    for part, rows in block.chunks():
        own = chosen[part]
        if not own.any():
            continue
        rows = rows[:, own]
        slope = np.exp(model.logits(rows))
        slope[np.arange(len(slope)), classes[block.tokens[part][own]]] -= 1
        for feature in rows:
            order = np.argsort(feature.astype(np.uint16), kind="stable")
            sorted_rows = feature[order]
            first = np.flatnonzero(np.r_[True, sorted_rows[1:] != sorted_rows[:-1]])
            total, at = np.add.reduceat(slope[order], first, axis=0), sorted_rows[first]
            squares[at] += total * total
            model.weights[at] -= rate * total / np.sqrt(squares[at] + 1)
            visits[at] += np.diff(np.r_[first, len(order)])


def train(blocks: DataFrame, folder: str, totals: DataFrame, rounds: int = 2, rate: float = 0.2) -> MaxentModel:
    """Learn the class weights; each training document is used in one of ``rounds`` rounds.

    In a round every task starts from the same weights and follows the gradient over
    its blocks.  The rows of the weight table are then averaged by how often each
    task met them, first within teams of tasks and then over all teams.
    """
    spark = blocks.sparkSession
    size = totals.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("v")).first()
    model = MaxentModel(size["n"], size["v"], np.zeros(CLASSES), np.zeros(CLASSES), np.zeros((FEATURE_ROWS, CLASSES), np.float32))
    octaves = F.log2(F.lit(float(max(1, model.n_tokens))) / F.greatest("n", F.lit(1)))
    by_class = totals.where("n > 0").groupBy(F.least(octaves.cast("int"), F.lit(CLASSES - 1)).alias("k")).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") + 1).alias("mass")
    )
    for row in by_class.collect():
        model.class_counts[row["k"]], model.class_mass[row["k"]] = row["n"], row["mass"]
    model.class_mass[model.classes(np.zeros(1))[0]] += 1  # a word not seen in training
    teams = math.isqrt(blocks.count()) + 1
    for half in range(rounds):
        sent = spark.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start = sent.value
            own = MaxentModel(start.n_tokens, start.n_words, start.class_counts, start.class_mass, start.weights.copy())
            squares, visits = np.zeros_like(own.weights), np.zeros(FEATURE_ROWS)
            for batch in batches:
                for row in range(batch.num_rows):
                    _learn(Block({x: batch.column(x)[row].as_py() for x in batch.schema.names}, folder), own, squares, visits, half, rounds, rate)
            if visits.any():
                yield _slices(own.weights * visits[:, None], visits)

        def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights, visits = np.zeros((FEATURE_ROWS, CLASSES)), np.zeros(FEATURE_ROWS)
            for batch in batches:
                _add_slices(batch.to_pylist(), weights, visits)
            if visits.any():
                yield _slices(weights, visits)

        schema = "slice int, weights binary, visits binary"
        parts = blocks.select(*BLOCK_COLUMNS).mapInArrow(run, schema).withColumn("team", F.spark_partition_id() % teams)
        parts = parts.repartition(teams, "team").drop("team").mapInArrow(mix, schema)
        weights, visits = np.zeros((FEATURE_ROWS, CLASSES)), np.zeros(FEATURE_ROWS)
        _add_slices(parts.repartition(SLICES, "slice").mapInArrow(mix, schema).toLocalIterator(), weights, visits)
        met = visits > 0
        model.weights[met] = (weights[met] / visits[met, None]).astype(np.float32)
    return model


def pair_weights(groups: np.ndarray, seen: np.ndarray, share: np.ndarray) -> np.ndarray:
    """What the word before adds to the log-probability of each pair's second word in its class.

    ``groups`` tells, in ascending order, the pair's first word and class; ``seen`` is how
    often the pair was met in training, and ``share`` the second word's share of its class.
    A pair has a weight if it was met more often than its share predicts, less the
    penalty.  All other words of the class divide what is left by their shares.
    """
    first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[first, len(groups)])
    total = np.maximum(np.add.reduceat(seen, first), 1)
    wanted = (seen - PENALTY) / np.repeat(total, sizes)
    rest = np.ones(len(first))
    for _ in range(4):  # as weights come in, the rest shrinks and further pairs stand out from it
        weighted = wanted > share * np.repeat(rest, sizes)
        rest = (1 - np.add.reduceat(np.where(weighted, wanted, 0), first)) / (1 - np.add.reduceat(np.where(weighted, share, 0), first))
    return np.log(np.where(weighted, wanted / share, np.repeat(rest, sizes)))


def _packed(values: np.ndarray) -> bytes:
    """Compressed with equal bytes of neighbouring values side by side."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    size = np.dtype(kind).itemsize
    planes = (np.frombuffer(zstandard.decompress(x.as_py()), np.uint8).reshape(size, -1) for x in column)
    return [np.ascontiguousarray(x.T).view(kind).ravel() for x in planes]


def learn_pairs(blocks: DataFrame, folder: str, model: MaxentModel) -> None:
    """Write a file for each block with the weights of its pairs, in the order of their keys."""
    slices = max(1, -(-model.n_tokens // SLICE_TOKENS))
    bounds = np.array([(i << 64) // slices >> WORD_BITS << WORD_BITS for i in range(1, slices)], np.uint64)
    sent = blocks.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, folder)
                keys, places = block.pairs(sent.value)
                seen = np.bincount(places[np.repeat(block.train, block.lengths)], minlength=len(keys)).astype(np.uint32)
                counts = np.empty(len(keys), np.int64)
                counts[places] = block.counts[block.tokens]
                cuts = [0, *np.searchsorted(keys, bounds), len(keys)]
                for number, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    if start < stop:
                        part = [_packed(x[start:stop]) for x in (keys, seen, counts)]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([number]), pa.array([row["block"]]), *[pa.array([x], pa.binary()) for x in part]],
                            ["slice", "block", "keys", "seen", "counts"],
                        )

    def learn(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        parts = _unpacked(table["keys"], np.uint64)
        keys, places = np.unique(np.concatenate(parts), return_inverse=True)
        seen = np.bincount(places, np.concatenate(_unpacked(table["seen"], np.uint32)))
        counts = np.empty(len(keys), np.int64)
        counts[places] = np.concatenate(_unpacked(table["counts"], np.int64))
        weights = pair_weights(keys >> np.uint64(WORD_BITS), seen, sent.value.shares(counts))
        weights = np.rint(weights * WEIGHT_STEPS).astype(np.int32)[places]
        packed = [_packed(x) for x in np.split(weights, np.cumsum([len(x) for x in parts])[:-1])]
        return pa.table({"block": table["block"], "slice": table["slice"], "weights": pa.array(packed, pa.binary())})

    def write(table: pa.Table) -> pa.Table:
        number = table["block"][0].as_py()
        system, name = file_system(f"{folder}/{number}.pairs")
        with system.open_output_stream(name, compression=None) as out:
            out.write(_packed(np.concatenate(_unpacked(table.sort_by("slice")["weights"], np.int32))))
        return pa.table({"block": [number]})

    counted = blocks.select(*BLOCK_COLUMNS).mapInArrow(count, "slice long, block long, keys binary, seen binary, counts binary")
    learned = counted.groupBy("slice").applyInArrow(learn, "block long, slice long, weights binary")
    learned.groupBy("block").applyInArrow(write, "block long").count()


def _slices(weights: np.ndarray, visits: np.ndarray) -> pa.RecordBatch:
    """The slices of a weight table that were visited, as means over the visits."""
    parts = [
        {"slice": i, "weights": (w / np.maximum(1, v)[:, None]).astype(np.float32).tobytes(), "visits": v.tobytes()}
        for i, (w, v) in enumerate(zip(np.split(weights, SLICES), np.split(visits, SLICES), strict=True)) if v.any()
    ]
    return pa.RecordBatch.from_pylist(parts, pa.schema([("slice", pa.int32()), ("weights", pa.binary()), ("visits", pa.binary())]))


def _add_slices(rows, weights: np.ndarray, visits: np.ndarray) -> None:
    size = FEATURE_ROWS // SLICES
    for row in rows:
        at = slice(row["slice"] * size, (row["slice"] + 1) * size)
        met = np.frombuffer(row["visits"])
        weights[at] += np.frombuffer(row["weights"], np.float32).reshape(size, CLASSES) * met[:, None]
        visits[at] += met


def score(blocks: DataFrame, folder: str, model: MaxentModel) -> DataFrame:
    """``(key, n_tokens, n_known, train_tokens, base_score, score)`` for each document of the blocks."""
    sent = blocks.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, folder)
                classes = model.classes(block.counts)
                base = np.log10((block.counts + 1) / (model.n_tokens + model.n_words + 1))
                within = np.log10(model.shares(block.counts))
                system, name = file_system(f"{folder}/{row['block']}.pairs")
                with system.open_input_file(name) as file:
                    weights = _unpacked(pa.chunked_array([[file.read()]]), np.int32)[0] / WEIGHT_STEPS
                by_pair = weights[block.pairs(model)[1]] / math.log(10)
                scores = np.empty(len(block.tokens))
                for part, rows in block.chunks():
                    tokens = block.tokens[part]
                    scores[part] = model.logits(rows)[np.arange(len(tokens)), classes[tokens]] / math.log(10) + within[tokens] + by_pair[part]
                known = np.add.reduceat((block.counts[block.tokens] > 0).astype(np.int64), block.starts)
                yield pa.RecordBatch.from_arrays([
                    pa.array(block.keys, mask=~block.known), pa.array(block.lengths), pa.array(known),
                    pa.array(np.full(len(known), model.n_tokens)), pa.array(np.add.reduceat(base[block.tokens], block.starts)),
                    pa.array(np.add.reduceat(scores, block.starts)),
                ], ["key", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = "key long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.select(*BLOCK_COLUMNS).mapInArrow(run, schema)


def score_texts(docs: DataFrame, train_on, key: str = "doc_id", text: str = "text", rounds: int = 2) -> DataFrame:
    """Learn from the rows of ``docs`` where ``train_on`` holds and score all of them.

    Tokens are words between ASCII blanks with A-Z in lower case, then one end.
    ``base_score`` is the log10 probability by add-one counts, ``score`` that of the
    model.  A NULL text is empty; a row with a NULL key is scored like any other.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.coalesce(train_on, F.lit(False)).alias("train"))
    blocks = token_blocks(rows)
    totals, folder = block_counts(blocks)
    model = train(blocks, folder, totals, rounds)
    learn_pairs(blocks, folder, model)
    return score(blocks, folder, model).withColumnRenamed("key", key)
