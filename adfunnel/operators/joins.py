"""Session joins that keep the left rows as they are and stay balanced when many share one key.

A session can hold many events of each stage, so joining two stages as they are
would return every pair.  ``one_per_session`` first picks one right-hand row per
day and session; each left row then meets one row at most.

A NULL join key never matches, yet a plain outer join still hashes every
NULL-keyed row to the same shuffle partition; on the raw log that is up to 2%
of all rows in one task.  ``left_join_spread_nulls`` gives each NULL-keyed
row a private, deterministic key that cannot match, so those rows spread over
all partitions, and restores NULL afterwards.  Hot non-NULL keys are left to
AQE's skew-join splitting, which the session enables.  Both sides of a
session join grow with the log, so the join is always a shuffled sort-merge
join and never a broadcast built from a size estimate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# First characters of a real key and of a stand-in, which therefore never match.
_REAL, _STAND_IN = "=", "-"


def one_per_session(
    rows: DataFrame, day: str, key: str, rank: Column, values: Sequence[str], names: Sequence[str] | None = None
) -> DataFrame:
    """The row with the highest ``rank`` of each day and session: ``day``, ``key`` and ``values``.

    Rows of equal rank are told apart by the highest ``values``, compared in their
    order with NULL lowest, so the choice never depends on how rows are distributed.
    ``names`` renames the values.  Rows without a session are dropped.
    """
    names = list(names or values)
    best = F.max(F.struct(rank.alias("__rank"), *[F.col(c).alias(n) for c, n in zip(values, names, strict=True)]))
    picked = rows.where(F.col(key).isNotNull()).groupBy(day, key).agg(best.alias("__best"))
    return picked.select(day, key, *[F.col(f"__best.{n}").alias(n) for n in names])


def left_join_spread_nulls(
    left: DataFrame,
    right: DataFrame,
    day: str,
    key: str,
    spread_by: Sequence[str],
    unmatched: Column | None = None,
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING (day, key), with NULL keys spread out.

    ``spread_by`` names left columns whose hash spreads the NULL-keyed rows;
    the hash is deterministic, so a recomputed task routes rows the same way.
    ``right`` rows with a NULL key are dropped, as they can never match.
    Left rows where ``unmatched`` holds are passed through unjoined as well.

    The join key is a new text on both sides.  An aggregated ``right`` is
    therefore shuffled once more, one row per session, and Spark can split a hot
    session's left rows, which it only does where both inputs are shuffles.
    """
    tmp = f"__{key}_join"
    stand_in = F.concat(F.lit(_STAND_IN), F.xxhash64(*[F.col(c) for c in spread_by]).cast("string"))
    real = F.concat(F.lit(_REAL), F.col(key))
    own_key = real if unmatched is None else F.when(~unmatched, real)
    keyed_left = left.withColumn(tmp, F.coalesce(own_key, stand_in))
    keyed_right = right.where(F.col(key).isNotNull()).withColumn(tmp, real).drop(key)
    # Both sides grow with the log, so neither is ever broadcast.
    joined = keyed_left.join(keyed_right.hint("merge"), [day, tmp], "left")
    return joined.drop(tmp)
