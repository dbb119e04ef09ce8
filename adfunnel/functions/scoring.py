"""Engagement score per user from the funnel actions the user took."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weight of one action by its funnel code; any other code weighs 0.
ACTION_WEIGHTS = {"01": 1, "02": 2, "03": 2, "04": 3, "05": 5}


def score_users(
    df: DataFrame,
    user: str = "device_num",
    action: str = "release_status",
    by: Sequence[str] = (),
    weights: Mapping[str, int] = ACTION_WEIGHTS,
) -> DataFrame:
    """Sum of action weights per user (and per ``by`` columns).

    Returns ``by..., user, score, action_count``.  The weight lookup is a
    literal map, so the whole job is one partially aggregated group-by.
    """
    pairs = []
    for code, weight in weights.items():
        pairs += [F.lit(code), F.lit(int(weight))]
    weight = F.coalesce(F.create_map(*pairs)[F.col(action)], F.lit(0))
    return df.groupBy(*by, user).agg(
        F.sum(weight).cast("long").alias("score"),
        F.count(F.lit(1)).alias("action_count"),
    )
