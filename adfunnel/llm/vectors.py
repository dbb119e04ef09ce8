"""Near-duplicate vectors: balanced binary codes, multi-index Hamming tables and exact reranking.

Iterative quantisation learns a rotation after which the signs of a vector's
components are a balanced binary code.  Vectors at a small angle have codes that
differ in few bits, so their codes agree almost in at least one of several parts.
Each part has a table of its own; what meets there is compared by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.components import connected_components
from adfunnel.llm.storage import bounded_sample, stored

BITS = 64
#: Parts of the code; two parts meet in a table when they differ in two bits at most.
TABLES = 4
#: Pairs whose codes differ in more bits aren't compared by cosine.
MOST_BITS = 22


def unit_vectors(vectors: DataFrame, key: str, embedding: str) -> DataFrame:
    """``(key, unit)``: the vector in length 1 as 64-bit floats, or NULL where it has no direction.

    That is so for NULL, empty and zero vectors and those with NULL or non-finite components.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for value in batch.column(1):
                components = value.values.to_numpy(zero_copy_only=False).astype("<f8") if value.is_valid else np.empty(0)
                top = np.abs(components).max(initial=0)
                if not np.isfinite(top) or top == 0:
                    units.append(None)
                    continue
                scaled = components / top
                units.append((scaled / np.sqrt(scaled @ scaled)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(units, pa.binary())], ["key", "unit"])

    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(embedding).cast("array<double>").alias("embedding"))
    return rows.mapInArrow(run, "key long, unit binary")


def learn_rotation(sample: np.ndarray, bits: int = BITS, rounds: int = 40, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection of iterative quantisation: principal directions, rotated until signs lose least."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, _, directions = np.linalg.svd(centred.T @ centred)
    directions = directions[:bits].T
    flat = centred @ directions
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((flat.shape[1], flat.shape[1])))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(flat @ turn).T @ flat)
        turn = (left @ right).T
    return mean, directions @ turn


def binary_codes(points: DataFrame, mean: np.ndarray, projection: np.ndarray) -> DataFrame:
    """``(node, code)`` of ``points(node, unit)``; vectors of another length than the sample's have the code 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros((batch.num_rows, 64), np.uint8)
            for row, unit in enumerate(batch.column(1)):
                vector = np.frombuffer(unit.as_py(), "<f8")
                if len(vector) == len(mean):
                    codes[row, :projection.shape[1]] = (vector - mean) @ projection > 0
            packed = np.packbits(codes, axis=1, bitorder="little").view("<i8").ravel()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed)], ["node", "code"])

    return points.select("node", "unit").mapInArrow(run, "node long, code long")


def candidate_pairs(codes: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of nodes whose codes nearly agree in a part, each pair once.

    Both sides enter a table under their part and under its neighbours at one bit,
    so parts at two bits meet halfway.  Of all places where a pair meets, only the
    first table's, and there one fixed entry, passes it on.
    """
    width = BITS // TABLES
    mask = (1 << width) - 1

    def part(code, table: int):
        return F.shiftrightunsigned(code, table * width).bitwiseAND(mask)

    entries = F.array(*(
        F.struct(F.lit(table).alias("table"), part(F.col("code"), table).bitwiseXOR(flip).alias("entry"))
        for table in range(TABLES) for flip in (0, *(1 << bit for bit in range(width)))
    ))
    placed = codes.select("node", "code", F.inline(entries))
    a, b = placed.alias("a"), placed.select("table", "entry", F.col("node").alias("other"), F.col("code").alias("code2")).alias("b")
    met = a.join(b, ["table", "entry"]).where("node < other")
    differ = F.col("code").bitwiseXOR(F.col("code2"))
    first = F.coalesce(*(F.when(F.bit_count(part(differ, table)) <= 2, table) for table in range(TABLES)))
    own, apart = (
        F.element_at(F.array(*(part(code, table) for table in range(TABLES))), F.col("table") + 1)
        for code in (F.col("code"), differ)
    )
    lowest = apart.bitwiseAND(F.negate(apart))
    return met.where(
        (F.bit_count(differ) <= MOST_BITS) & (F.col("table") == first) & (F.col("entry") == own.bitwiseXOR(lowest))
    ).select(F.col("node").alias("a"), F.col("other").alias("b"))


def linked_pairs(pairs: DataFrame, points: DataFrame, min_cosine: float) -> DataFrame:
    """The pairs whose cosine, in double precision, is at least ``min_cosine``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [
                len(a := x.as_py()) == len(b := y.as_py()) and float(np.frombuffer(a, "<f8") @ np.frombuffer(b, "<f8")) >= min_cosine
                for x, y in zip(batch.column(2), batch.column(3), strict=True)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    left, right = (points.select(F.col("node").alias(end), F.col("unit").alias(f"unit_{end}")) for end in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "unit_a", "unit_b").mapInArrow(run, "a long, b long")


def near_duplicate_vectors(
    vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", min_cosine: float = 0.95, max_sample: int = 10_000
) -> DataFrame:
    """``(key, n_links, component_id)`` for each row of ``vectors``.

    ``n_links`` counts the other vectors at a cosine of at least ``min_cosine``, and
    ``component_id`` is the smallest key that links reach, itself included.  A vector
    without direction links with nothing.  Vectors that repeat exactly are one point
    with a count.  The rotation is learned from at most ``max_sample`` vectors; every
    vector is indexed.
    """
    units = stored(unit_vectors(vectors, key, embedding), "units")
    points = stored(
        units.where("unit is not null and key is not null").groupBy("unit").agg(F.min("key").alias("node"), F.count("*").alias("copies")),
        "points",
    )
    sample = [np.frombuffer(row["unit"], "<f8") for row in bounded_sample(points.select("node", "unit"), "node", max_sample).collect()]
    sample = [x for x in sample if len(x) == len(sample[0])]
    mean, projection = learn_rotation(np.array(sample)) if sample else (np.zeros(1), np.zeros((1, 1)))
    codes = stored(binary_codes(points, mean, projection), "codes")
    links = stored(linked_pairs(candidate_pairs(codes), points, min_cosine), "links")
    sides = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    copies = points.select(F.col("node").alias("b"), "copies")
    linked = sides.join(copies, "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("others"))
    groups = (
        points.join(linked, "node", "left").join(connected_components(links), "node", "left")
        .select("unit", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "node").alias("component_id"))
    )
    alone = F.col("key").isNull()
    return units.join(groups, "unit", "left").select(
        F.col("key").alias(key), F.when(alone, 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.when(~alone, F.coalesce("component_id", "key")).alias("component_id"),
    )
