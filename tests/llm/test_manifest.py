"""Merkle manifests against trees that the test builds level by level; all rows are made up."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from adfunnel.llm import merkle

SCHEMA = "id long, kind string, tree string, path string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def reduced(level: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``level`` and each leaf's siblings, from the leaf up."""
    siblings, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for leaf, place in enumerate(at):
            siblings[leaf] += level[place ^ 1:(place ^ 1) + 1]
            at[leaf] = place // 2
        level = [digest(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], siblings


def expected(rows):
    groups = {}
    for row in rows:
        leaf = digest(*map(field, row))
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf))
    names = sorted(groups, key=lambda k: (k is not None, (k or "").encode()))
    trees = {name: reduced([leaf for *_, leaf in sorted(groups[name])]) for name in names}
    root, above = reduced([trees[name][0] for name in names])
    return root, sorted(
        (leaf, trees[name][0], digest(*siblings, *above[i]))
        for i, name in enumerate(names) for (*_, leaf), siblings in zip(sorted(groups[name]), trees[name][1])
    )


@pytest.mark.parametrize("block_levels", [4, 12])
def test_manifest_equals_plain_trees(spark, block_levels):
    rows = [(i, "big", "t" * (i % 5), "é") for i in range(77)] + [(i, "Ünd", None, "") for i in range(16)]
    rows += [(5, None, "x", None), (None, None, "y", "z"), (None, None, "y", "z"), (9, "", "", ""), (1, "one", "x" * 100_000, "")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaf = merkle.row_digest("id", "kind", "tree", "path")
    changed = F.when(F.col("id") % 7 == 0, merkle.row_digest("id", "kind", F.lit("changed"), "path")).otherwise(leaf)
    out = merkle.audit_rows(table.withColumns({"leaf": leaf, "now": changed}), "kind", "id", "leaf", "now", block_levels).collect()
    root, proofs = expected(rows)
    assert {r["root"] for r in out} == {root}
    assert sorted((r["leaf"], r["subroot"], r["proof_sha256"]) for r in out) == proofs
    assert all(r["verified"] == (r["id"] is None or r["id"] % 7 != 0) == (r["folded_root"] == root) for r in out)


def test_manifest_of_one_row_and_of_none(spark):
    table = spark.createDataFrame([(1, "a", "", "")], SCHEMA).withColumn("leaf", merkle.row_digest("id"))
    row = merkle.audit_rows(table, "kind", "id", "leaf", "leaf").first()
    assert row["leaf"] == row["subroot"] == row["root"] == digest("1:1") and row["proof_sha256"] == digest() and row["verified"]
    assert merkle.audit_rows(table.limit(0), "kind", "id", "leaf", "leaf").count() == 0


@pytest.mark.parametrize("levels", range(1, 11))
def test_places_fill_a_tree_and_keep_subtrees_together(levels):
    places = [merkle.place(levels, depth, np.arange(1 << depth)) for depth in range(levels)]
    assert sorted(np.concatenate(places).tolist()) == list(range((1 << levels) - 1))
    upper = levels // 2
    if upper:
        assert max(p.max() for p in places[:upper]) == (1 << upper) - 2
