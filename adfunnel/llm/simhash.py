"""Near-duplicate documents by SimHash fingerprints.

The 64 bits of a fingerprint are 32 segments of two.  The bit count of each
segment, 0 to 2, embeds the fingerprint in a space where the Manhattan distance
never exceeds the number of differing bits.  A grid over that space therefore
finds every pair within range, and an exact bit comparison decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.components import connected_components
from adfunnel.llm.storage import stored

HASH_SEED = 42
SEGMENTS = 32
#: Rows of a grid cell that are compared in one piece; fuller cells are dealt out as pairs of pieces.
CELL_ROWS = 16384
#: Rows that are worked on at once.
CHUNK_ROWS = 200_000


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: each bit is the majority of that bit over the shingles' hashes.

    ASCII letters are lower-cased.  A text shorter than a shingle counts as one
    shingle, and a text without words has the fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    last = ends[min(shingle_words, len(words)) - 1:]
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:count].tolist(), last.tolist(), strict=True)), "<u8", count
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 65536):
        octets = hashes[at:at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.add.reduce(np.unpackbits(octets, axis=1, bitorder="little"), axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4) -> DataFrame:
    """One row ``(key, bits)`` for each row of ``docs``; ``bits`` is the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [text_fingerprint(x.as_py(), shingle_words) for x in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))], ["key", "bits"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "key long, bits long").withColumnRenamed("key", key)


def grid_cells(points: DataFrame, max_distance: int) -> DataFrame:
    """Place ``points(node, bits)`` in grid cells such that all pairs within range share one.

    The segments are split into ``max_distance + 3`` groups.  A Manhattan distance
    within range touches at most ``max_distance`` of them, so two such points have
    equal counts in at least three groups.  There is a grid for each choice of three.
    """
    even = 0x5555555555555555
    low, high = F.col("bits").bitwiseAND(even), F.shiftrightunsigned("bits", 1).bitwiseAND(even)
    counts = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    groups = np.array_split(np.arange(SEGMENTS), max_distance + 3)
    masks = [sum(3 << (2 * int(s)) for g in three for s in g) for three in combinations(groups, 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    cells = F.array(*(F.struct(F.lit(i).alias("grid"), F.col("counts").bitwiseAND(m).alias("cell")) for i, m in enumerate(signed)))
    return points.withColumn("counts", counts).select("node", "bits", F.inline(cells))


def deal_full_cells(cells: DataFrame, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Add ``part`` so that no (grid, cell, part) holds many more than ``2 * cell_rows`` rows.

    A fuller cell is cut into pieces, and every pair of pieces becomes a part of its
    own.  Each pair of rows still meets in some part.
    """
    full = (
        cells.groupBy("grid", "cell").count().where(F.col("count") > cell_rows)
        .select("grid", "cell", F.ceil(F.col("count") / cell_rows).cast("int").alias("pieces"))
    )
    piece = F.pmod(F.xxhash64("bits"), F.col("pieces")).cast("int")
    parts = F.transform(
        F.sequence(F.lit(0), F.col("pieces") - 1),
        lambda other: F.least(piece, other) * F.col("pieces") + F.greatest(piece, other),
    )
    return cells.join(full, ["grid", "cell"], "left").select(
        "grid", "cell", F.explode(F.coalesce(parts, F.array(F.lit(0)))).alias("part"), "node", "bits"
    )


def _forest(same: np.ndarray, nodes: np.ndarray, bits: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows within range of each other in a cell, as (node, root).

    ``same`` holds each row's first row after its cell.  Row i meets row i + 1, then
    i + 2 and so on, for all cells at once; only links that join two groups are kept.
    """
    points, index, at = np.unique(bits, return_index=True, return_inverse=True)
    root = np.arange(len(points))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    rows, shift = np.flatnonzero(np.arange(1, len(bits) + 1) < same), 1
    while rows.size:
        near = rows[np.bitwise_count(bits[rows] ^ bits[rows + shift]) <= max_distance]
        a, b = root[at[near]], root[at[near + shift]]
        new = a != b
        if new.any():
            for x, y in zip(a[new].tolist(), b[new].tolist(), strict=True):
                x, y = find(x), find(y)
                root[max(x, y)] = min(x, y)
            while (up := root[root]).tolist() != root.tolist():
                root = up
        shift += 1
        rows = rows[rows + shift < same[rows]]
    member = np.flatnonzero(root != np.arange(len(points)))
    return nodes[index[member]], nodes[index[root[member]]]


def links_within_cells(cells: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all rows of a cell that differ in few enough bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, (rows[:3, 1:] != rows[:3, :-1]).any(axis=0)])
            same = np.repeat(np.r_[starts[1:], rows.shape[1]], np.diff(np.r_[starts, rows.shape[1]]))
            a, b = _forest(same, rows[3], rows[4].view(np.uint64), max_distance)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            held.append(np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]))
            if sum(x.shape[1] for x in held) >= CHUNK_ROWS:
                rows = np.concatenate(held, axis=1)
                other = np.flatnonzero((rows[:3] != rows[:3, -1:]).any(axis=0))
                cut = int(other[-1]) + 1 if other.size else 0
                held = [rows[:, cut:]]
                if cut:
                    yield links(np.ascontiguousarray(rows[:, :cut]))
        if held and sum(x.shape[1] for x in held):
            yield links(np.concatenate(held, axis=1))

    keys = ["grid", "cell", "part"]
    return (
        cells.select(*keys, "node", "bits").repartition(*keys).sortWithinPartitions(*keys)
        .mapInArrow(run, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """One row ``(key, bits, component_id)`` for each row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest key that links reach, itself included.  Rows
    with equal fingerprints are one point, however many they are, so the grid's work
    grows with different fingerprints only.  NULL and empty texts share the
    fingerprint zero and link like any other.  A row with a NULL key gets the
    component of its fingerprint but never names one.
    """
    prints = stored(fingerprints(docs, key, text, shingle_words), "fingerprints")
    points = stored(prints.groupBy("bits").agg(F.min(key).alias("node")).where("node is not null"), "points")
    links = links_within_cells(deal_full_cells(grid_cells(points, max_distance)), max_distance)
    found = connected_components(links)
    groups = points.join(found, "node", "left").select("bits", F.coalesce("component_id", "node").alias("component_id"))
    return prints.join(groups, "bits", "left").select(key, "bits", "component_id")
