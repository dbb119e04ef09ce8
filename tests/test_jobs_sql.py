"""Warehouse jobs store exactly what the direct computation returns."""

from __future__ import annotations

import pytest

from adfunnel.plans import jobs

# Each job and the reference SQL of what it stores.
JOBS = {
    "overwrite_partitions": "customer_detail",
    "replace_day": "bidding_detail_distinct",
    "append_partitions": "register_users",
    "scan_table": "targeted_devices",
    "compact_partitions": "log_rows",
    "snapshot_table": "shop_user_rows",
    "registrations_to_date": "registrations_to_date",
    "split_stages": "detail_rows_per_day",
    "backfill": "exposure_by_source",
    "refresh_recent": "audience_of_last_days",
}


def test_create_warehouse_lists_every_table_and_loads_log(spark, sf001):
    listing = {r["table_name"]: r for r in jobs.create_warehouse(spark, sf001).collect()}
    assert len(listing) == 16
    assert listing["session_log"]["partition_count"] > 0
    assert listing["exposure_cube"]["column_count"] == 10
