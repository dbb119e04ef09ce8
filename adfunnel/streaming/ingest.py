"""Keep the warehouse current as new log files land.

A file stream over the landing folder discovers new files (the stream's
checkpoint remembers which were processed).  Each micro-batch merges its rows
into the stored days of the raw layer that they belong to, and recomputes those
days in every chosen subject.  Nothing is read from the landing folder twice, so
its older files can be archived.  Replaying a batch after a failure gives the
same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adfunnel.plans import pipelines
from adfunnel.schemas import DAY, LOG_SCHEMA
from adfunnel.sources.warehouse import Warehouse


def ingest_rows(wh: Warehouse, rows: DataFrame, subjects: Sequence[str] = pipelines.DETAIL_SUBJECTS) -> None:
    """Merge new log rows into the raw layer and recompute their days in ``subjects``.

    Rows without a day belong to no partition and are left out.
    """
    days = sorted(r[0] for r in rows.select(DAY).distinct().collect() if r[0] is not None)
    if not days:
        return
    pipelines.merge_log(wh, rows, days)
    for subject in subjects:
        pipelines.backfill_days(wh, subject, days)


def start_log_ingest(
    spark: SparkSession,
    wh: Warehouse,
    landing_dir: str,
    checkpoint_dir: str,
    subjects: Sequence[str] = pipelines.DETAIL_SUBJECTS,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start ingesting new log files from ``landing_dir``.

    ``available_now`` processes everything landed so far and stops; otherwise
    the query keeps running and picks up new files as they arrive.
    ``checkpoint_dir`` must be on storage every executor and the driver share.
    """
    stream = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", str(files_per_batch))

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_rows(wh, batch, subjects)

    writer = stream.parquet(landing_dir).writeStream.foreachBatch(run_batch)
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
