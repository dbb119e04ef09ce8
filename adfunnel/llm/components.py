"""Connected components of a link table, as repeated joins and minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give each node of ``links(a, b)`` the smallest node that it can reach.

    Returns ``(node, component_id)`` for every node that has a smaller one in its
    component.  Links with a NULL end, links of a node to itself and repeated
    links change nothing; an empty table gives an empty one.

    Each round hangs all neighbours of a node under its smallest neighbour, first
    the larger ones and then the smaller ones, so paths shrink by a constant
    factor and a component ends as a star.  Minimums are combined before they are
    shuffled, and no node's neighbours are ever gathered in one row.
    """
    pairs = stored(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        .where("a is not null and b is not null and node > low").distinct(),
        "links",
    )
    before = None
    while (now := pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, low))")).first()) != before and now[0]:
        before = now
        both = pairs.unionAll(pairs.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.least("node", F.min("low")).alias("root"))
        larger = (
            both.where("low > node").join(least, "node")
            .select(F.col("low").alias("node"), F.col("root").alias("low")).distinct()
        )
        least = larger.groupBy("node").agg(F.min("low").alias("root"))
        smaller = larger.join(least, "node").where("low > root").select(F.col("low").alias("node"), F.col("root").alias("low"))
        pairs = stored(smaller.unionAll(least.select("node", F.col("root").alias("low"))).distinct(), "links")
    return pairs.select("node", F.col("low").alias("component_id"))
