"""Shaping a DataFrame to a table layout and sizing its output files."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.schemas import DAY


def conform_table(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Iterable[str] = (),
    add: Iterable[tuple[str, str]] = (),
    schema: T.StructType | str | None = None,
    sort_names: bool = False,
) -> DataFrame:
    """Keep, drop and append typed columns.

    ``keep`` selects columns in the given order; ``drop`` removes columns;
    ``add`` appends ``(name, type)`` columns filled with NULL; ``schema``
    finally reorders and casts by name to a target layout (missing nullable
    columns become NULL, extra columns are an error).  ``sort_names`` orders
    the columns by name, keeping ``bdp_day`` last.
    """
    out = df.select(*keep) if keep is not None else df
    out = out.drop(*list(drop))
    for name, kind in add:
        out = out.withColumn(name, F.lit(None).cast(kind))
    if schema is not None:
        target = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        missing = [f for f in target.fields if f.name not in out.columns]
        for field in missing:
            out = out.withColumn(field.name, F.lit(None).cast(field.dataType))
        out = out.to(target)
    if sort_names:
        names = sorted(c for c in out.columns if c != DAY)
        out = out.select(*names, *([DAY] if DAY in out.columns else []))
    return out


def compact_partitions(
    df: DataFrame,
    factor: int = 4,
    files_per_day: int | None = None,
    day: str = DAY,
) -> DataFrame:
    """Cut the number of output files without changing any row.

    With ``files_per_day`` the rows are hash-distributed on the day plus a
    deterministic spread of ``files_per_day`` buckets, so each day is written
    as that many files of similar size.  Otherwise the partition count is
    divided by ``factor`` (at least 1) with ``coalesce``, which needs no
    shuffle.
    """
    if files_per_day is not None:
        if files_per_day < 1:
            raise ValueError("files_per_day must be at least 1")
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_day))
        return df.repartition(F.col(day), bucket)
    if factor < 1:
        raise ValueError("factor must be at least 1")
    return df.coalesce(max(1, df.rdd.getNumPartitions() // factor))
