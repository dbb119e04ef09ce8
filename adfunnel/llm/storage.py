"""Intermediate tables and binary files on storage that every executor can read."""

from __future__ import annotations

import uuid

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the session's checkpoint folder.

    Where the session names none, the warehouse folder gets one.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        context.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, label: str, options: dict[str, int] | None = None) -> DataFrame:
    """Write ``frame`` to a new shared folder and read it back, which cuts its lineage.

    ``options`` are further ones of the Parquet writer.
    """
    path = shared_folder(frame.sparkSession, label)
    frame.write.options(compression="zstd", **(options or {})).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and path behind ``uri``; a path without a scheme is local."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = uri.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(uri)


def lowest_rows(rows: DataFrame, key: str, most: int) -> DataFrame:
    """The rows among which are the ``most`` with the lowest hash of ``key``, and few others.

    Hashes fall into 4,096 equal ranges; the ranges that hold the first ``most`` rows stay.
    """
    span = F.shiftright(F.xxhash64(key), 52)
    seen = 0
    for row in sorted(rows.groupBy(span.alias("span")).count().collect()):
        seen += row["count"]
        if seen >= most:
            return rows.where(span <= row["span"])
    return rows


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, spread evenly by a hash of ``key`` and the same on every run.

    Each task passes on up to ``most`` rows to be sorted, so those that can't be in the
    sample are left out before; otherwise their number grows with that of the tasks.
    """
    return lowest_rows(rows, key, most).orderBy(F.xxhash64(key), key).limit(most)


def fold_of(key: str, folds: int):
    """CRC-32 of the key's text modulo ``folds``; NULL for a NULL key."""
    return F.crc32(F.col(key).cast("string")) % folds
