"""A manifest of table rows as Merkle trees, cut into blocks that are stored in van Emde Boas order.

Every row is a leaf; each group of rows has a tree of its own, and the groups' roots
are the leaves of one tree above them.  A tree is cut into aligned blocks of
equal height.  Inside a block the nodes stand in van Emde Boas order: the
upper half of the levels first, then each subtree of the lower half, every part laid
out the same way.  The nodes on a path then lie close together at any page or cache
size, and a node's place follows from its level and number alone.  The roots of the
blocks are the leaves of the next blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.llm.storage import stored

#: Levels below a block's root; a block has up to two to this power of leaves.
BLOCK_LEVELS = 12
PATH = "array<struct<left string, right string>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values, each written as its length in bytes, ``:`` and its text, or as ``-`` for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def place(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of level ``depth`` stand in a tree of ``levels`` levels."""
    at = np.zeros(len(index), np.int64)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        depth -= upper
        levels -= upper
        at += (1 << upper) - 1 + (index >> depth) * ((1 << levels) - 1)
        index = index & ((1 << depth) - 1)
    return at


def _numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with their ``position`` in the order of their tree, and its ``size``.

    The rows are sorted over all tasks, so a large tree spreads over many.  A row's
    position is its place in its task plus the counts of the tasks before.
    """
    ordered = stored(
        rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
        .withColumn("spot", F.monotonically_increasing_id()).withColumn("part", F.shiftright("spot", 33)),
        "leaves",
    )
    whole = Window.partitionBy(tree)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(tree, "part").agg(F.min("spot").alias("first"), F.count("*").alias("rows")).select(
        tree, "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(whole).alias("size"),
    )
    return ordered.join(parts, [tree, "part"]).withColumn("position", F.col("spot") + F.col("shift")).drop("spot", "part", "shift")


def _hash_block(table: pa.Table, block_levels: int) -> pa.Table:
    """All nodes over one block's leaves."""
    order = np.argsort(table["position"].to_numpy())
    size = table["size"][0].as_py()
    below = min(block_levels, (size - 1).bit_length())
    nodes = np.zeros((2 << below) - 1, "V32")
    level = b"".join(table["digest"].take(order).to_pylist())
    for depth in range(below, -1, -1):
        digests = np.frombuffer(level, "V32")
        nodes[place(below + 1, depth, np.arange(len(digests)))] = digests
        if depth:
            text = level.hex().encode()
            level = b"".join(sha256(text[i:i + 128]).digest() for i in range(0, len(text), 128))
    return pa.table({
        "tree": table["tree"][:1], "block": table["block"][:1], "size": pa.array([size], pa.int64()),
        "root": pa.array([level], pa.binary()), "nodes": pa.array([nodes.tobytes()], pa.binary()),
    })


def _grow(leaves: DataFrame, block_levels: int) -> list[tuple[DataFrame, DataFrame]]:
    """The ``(leaves, blocks)`` of each layer of blocks, lowest first."""
    layers = []
    while not layers or not leaves.isEmpty():
        leaves = leaves.withColumn("block", F.shiftright("position", block_levels))
        parts = leaves.select("tree", "block", "position", "size", "digest").groupBy("tree", "block")
        blocks = stored(parts.applyInArrow(
            lambda table: _hash_block(table, block_levels), "tree string, block long, size long, root binary, nodes binary"
        ), "blocks")
        layers.append((leaves, blocks))
        leaves = blocks.where(F.col("size") > 1 << block_levels).select(
            "tree", F.col("block").alias("position"), F.ceil(F.col("size") / (1 << block_levels)).alias("size"),
            F.col("root").alias("digest"), F.lit(None).cast("string").alias("row"),
        )
    return layers


def _paths_in_block(leaves: pa.Table, block: pa.Table, block_levels: int) -> pa.Table:
    """Each leaf's siblings up to the block's root, then the path from there."""
    below = min(block_levels, (block["size"][0].as_py() - 1).bit_length())
    nodes = np.frombuffer(block["nodes"][0].as_py(), "V32")
    index = leaves["position"].to_numpy() & ((1 << block_levels) - 1)
    count = len(index)
    left, right = [], []
    for depth in range(below, 0, -1):
        text = nodes[place(below + 1, depth, index ^ 1)].tobytes().hex()
        siblings = [text[i:i + 64] for i in range(0, len(text), 64)]
        left.append([s if i & 1 else "" for i, s in zip(index.tolist(), siblings)])
        right.append(["" if i & 1 or i + 1 == count else s for i, s in zip(index.tolist(), siblings)])
        index, count = index >> 1, (count + 1) >> 1
    above = block["path"][0].as_py()
    left += [[step["left"]] * len(index) for step in above]
    right += [[step["right"]] * len(index) for step in above]
    steps = pa.StructArray.from_arrays(
        [pa.array([s for row in zip(*side) for s in row], pa.string()) for side in (left, right)], ["left", "right"]
    )
    ends = pa.array(np.arange(len(index) + 1, dtype=np.int32) * len(left))
    return pa.table({
        "tree": leaves["tree"], "position": leaves["position"], "row": leaves["row"], "path": pa.ListArray.from_arrays(ends, steps),
        **{name: pa.array(block[name].to_pylist() * len(index), pa.string()) for name in ("subroot", "root")},
    })


def _paths(layers: list[tuple[DataFrame, DataFrame]], top: DataFrame, block_levels: int) -> DataFrame:
    """``(tree, position, row, path, subroot, root)`` for the lowest leaves.

    ``top`` has ``(tree, path, subroot, root)``: the path from each tree's root on.
    """
    found = None
    for leaves, blocks in reversed(layers):
        blocks = blocks.select("tree", "block", "size", "nodes")
        placed = blocks.where(F.col("size") <= 1 << block_levels).join(top, "tree")
        if found is not None:
            inner = found.select("tree", F.col("position").alias("block"), "path", "subroot", "root")
            placed = placed.unionByName(blocks.join(inner, ["tree", "block"]))
        schema = T.StructType([
            *T.StructType.fromDDL("tree string, position long"), leaves.schema["row"],
            *T.StructType.fromDDL(f"path {PATH}, subroot string, root string"),
        ])
        found = (
            leaves.select("tree", "block", "position", "row").groupBy("tree", "block")
            .cogroup(placed.groupBy("tree", "block"))
            .applyInArrow(lambda leaves, block: _paths_in_block(leaves, block, block_levels), schema)
        )
    return found


def prove_rows(
    rows: DataFrame, group: str, key: str, digest: str, keep: Sequence[str] = (), block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Build the manifest of ``rows`` and prove each of them.

    Returns ``key``, ``digest`` and the columns ``keep``, then ``subroot`` (the root of
    the row's group), ``root`` (that of all rows) and ``path``: for each level up to
    the root the digests to the left and to the right, empty where there is none.
    Fold a digest along the path with :func:`fold`.

    In a group the leaves ascend by ``key``, NULL first, then by digest.  Two nodes
    that follow each other make one of the next level; a last single node is hashed
    alone.  Groups ascend by the bytes of their name, NULL first.  Repeated rows are
    leaves of their own, and an empty table gives an empty one.
    """
    carried = F.struct(*dict.fromkeys([key, digest, *keep]))
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = stored(rows.select(name.alias("tree"), F.col(key).alias("key"), F.unhex(digest).alias("digest"), carried.alias("row")), "digests")
    trees = _grow(_numbered(leaves, "tree", "key", "digest"), block_levels)
    groups = reduce(DataFrame.unionAll, [
        blocks.where(F.col("size") <= 1 << block_levels).select(F.struct("tree", F.lower(F.hex("root")).alias("subroot")).alias("row"), F.col("root").alias("digest"))
        for _, blocks in trees
    ])
    above = _grow(_numbered(groups.withColumn("tree", F.lit("")), "tree", "row"), block_levels)
    end = rows.sparkSession.createDataFrame([("", [], None, None)], f"tree string, path {PATH}, subroot string, root string")
    top = stored(_paths(above, end, block_levels).select("row.*", "path", fold("row.subroot", "path").alias("root")), "paths")
    return _paths(trees, top, block_levels).select("row.*", "subroot", "root", "path")


def fold(digest: Column | str, path: Column | str) -> Column:
    """The root that follows from a leaf's digest and its path."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, start, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]).cast("binary"), 256))


def audit_rows(
    rows: DataFrame, group: str, key: str, digest: str, claimed: str, block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Check a later state of each row against the manifest of ``rows``.

    ``digest`` holds each row's digest when the manifest is made, and ``claimed`` that
    of the row as found later.  Returns ``key, leaf, subroot, root, proof_sha256``
    (digest of the row's siblings up to the root, left to right), ``folded_root``
    (the root that the later row leads to) and ``verified``.
    """
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    return prove_rows(rows, group, key, digest, [claimed], block_levels).select(
        key, F.col(digest).alias("leaf"), "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
        fold(claimed, "path").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
