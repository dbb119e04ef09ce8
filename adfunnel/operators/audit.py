"""Data-quality audits and ranked reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_conflict_audit(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per ``key``: distinct non-null ``value``s and the count of rows with a non-null value.

    Returns ``key, {value}_count, record_count`` ordered by the distinct count,
    highest first.  Values compare as exact text (case, spaces and accents
    matter).  A key with many rows costs nothing extra: the distinct count is
    partially aggregated on (key, value) before any shuffle.
    """
    counted = f"{value}_count"
    return (
        df.groupBy(key)
        .agg(F.count_distinct(value).alias(counted), F.count(value).alias("record_count"))
        .orderBy(F.col(counted).desc(), F.col(key))
    )


def top_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    n: int = 100,
    where: Column | str | None = None,
) -> DataFrame:
    """The first ``n`` rows of ``df`` (optionally filtered) in ``order``.

    Ties are broken on the remaining columns so the result is deterministic.
    Spark plans this as a per-partition top-n followed by a merge of at most
    ``n`` rows per partition, never a full sort.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    rows = df if where is None else df.where(where)
    keys = [F.col(o) if isinstance(o, str) else o for o in order]
    named = {o for o in order if isinstance(o, str)}
    keys += [F.col(c).asc_nulls_last() for c in rows.columns if c not in named]
    return rows.orderBy(*keys).limit(n)
