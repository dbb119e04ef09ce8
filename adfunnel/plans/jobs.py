"""Warehouse jobs over the raw inputs: each takes ``(spark, data_dir)``, writes, and returns what it stored.

All jobs share one warehouse with fixed database and table names, in the folder
that the session names in ``spark.sql.warehouse.dir``.  The first job over a log
stores it in the raw layer; later ones read it from there, whichever job they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.operators import bidding, detail
from adfunnel.plans import pipelines
from adfunnel.schemas import DAY, STATUS_TARGETED
from adfunnel.session import warehouse_root
from adfunnel.sources import warehouse as W
from adfunnel.sources.inputs import read_log, read_users


def shared_warehouse(spark: SparkSession, data_dir: str) -> tuple[W.Warehouse, list[str]]:
    """The warehouse with the log of ``data_dir`` in its raw layer, and every day from the log's first to its last."""
    wh = W.create_warehouse(spark, warehouse_root(spark))
    return wh, pipelines.load_landed_log(wh, read_log(spark, data_dir))


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare all layers and tables, load the raw log, and list the tables with their stored days."""
    wh, _ = shared_warehouse(spark, data_dir)
    return W.describe_warehouse(wh)


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring every subject up to date over the log's whole day range; return the stored exposure-by-source mart."""
    wh, days = shared_warehouse(spark, data_dir)
    if days:
        pipelines.backfill_all(wh, days[0], days[-1], changed_only=True)
    return W.scan_table(spark, wh.table("funnel_mart.exposure_by_source"), days=days)


def refresh_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the customer subjects for the log's last three days; return those days of the audience mart."""
    wh, days = shared_warehouse(spark, data_dir)
    if days:
        pipelines.refresh_recent(wh, "customer", days[-1], lookback=2)
        pipelines.refresh_recent(wh, "customer_marts", days[-1], lookback=2)
    return W.scan_table(spark, wh.table("funnel_mart.audience_by_source"), days=days[-3:])


def registrations_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored registration totals up to date; return them for every day of the log."""
    wh, days = shared_warehouse(spark, data_dir)
    if days:
        for subject in ("register", "register_marts"):
            pipelines.backfill(wh, subject, days[0], days[-1], changed_only=True)
    return W.scan_table(spark, wh.table(pipelines.REGISTRATION_TOTALS), days=days)


def split_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every detail table from the stored log; return rows stored per table and day."""
    wh, days = shared_warehouse(spark, data_dir)
    pipelines.split_stages(wh, days)
    counts = [
        W.scan_table(spark, wh.table(table), days=days).groupBy(DAY).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table.split(".")[1]).alias("table_name"), DAY, "row_count")
        for subject in pipelines.DETAIL_SUBJECTS for table in pipelines.SUBJECTS[subject]
    ]
    return reduce(DataFrame.unionByName, counts)


def overwrite_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store customer detail, replacing the days that the log holds, and read them back."""
    wh, days = shared_warehouse(spark, data_dir)
    table = wh.table("funnel_detail.customers")
    W.publish_days(detail.customer_detail(_raw(wh, days), single_parse=True), table, days)
    return W.scan_table(spark, table, days=days)


def replace_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store settled bids, then replace the log's last day alone, and read all days back."""
    wh, days = shared_warehouse(spark, data_dir)
    pipelines.backfill_days(wh, "bidding", days)
    table = wh.table("funnel_detail.bids")
    for day in days[-1:]:
        W.replace_day(bidding.bidding_detail_distinct(_raw(wh, [day])), table, day)
    return W.scan_table(spark, table, days=days)


def append_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append registered users to days emptied before, and read them back."""
    wh, days = shared_warehouse(spark, data_dir)
    table = wh.table("funnel_detail.registered_users")
    W.clear_days(spark, table, days)
    W.append_partitions(detail.register_users(_raw(wh, days)), table)
    return W.scan_table(spark, table, days=days)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targeting events of the stored log, projected to session, device, source and day."""
    wh, days = shared_warehouse(spark, data_dir)
    return W.scan_table(
        spark, wh.table(pipelines.RAW_LOG), days=days, where=F.col("release_status") == STATUS_TARGETED,
        exprs=["release_session", "device_num", "sources", DAY],
    )


def compact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored log's days as files of Spark's advised size, and read them back."""
    wh, days = shared_warehouse(spark, data_dir)
    W.overwrite_partitions(_raw(wh, days), wh.table(pipelines.RAW_LOG), cluster_by=pipelines.RAW_CLUSTER)
    return _raw(wh, days)


def snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the registered-user table as an unpartitioned snapshot, replacing the last one, and read it back."""
    wh = W.create_warehouse(spark, warehouse_root(spark))
    target = f"{wh.database('funnel_raw')}.shop_user_snapshot"
    W.snapshot_table(read_users(spark, data_dir), target, path=wh.location("funnel_raw", "shop_user_snapshot"))
    return spark.read.table(target)


def _raw(wh: W.Warehouse, days: list[str]) -> DataFrame:
    return W.scan_table(wh.spark, wh.table(pipelines.RAW_LOG), days=days)
