"""Incremental ingestion recomputes exactly the days that received new files."""

from __future__ import annotations

import uuid

from adfunnel.sources import warehouse as W
from adfunnel.streaming.ingest import start_log_ingest
from rows import log_rows, payload

PROFILE = payload(idcard="000000199003071234", area_code="110105")


def _land(spark, folder, rows):
    log_rows(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_replaces_touched_days(spark, scratch_root):
    wh = W.create_warehouse(spark, f"{scratch_root}/wh", prefix=f"i{uuid.uuid4().hex[:8]}_")
    landing, checkpoint = f"{scratch_root}/landing", f"{scratch_root}/checkpoint"
    _land(spark, landing, [
        {"release_session": "a", "release_status": "01", "device_num": "d1", "exts": PROFILE, "bdp_day": "20240301"},
        {"release_session": "b", "release_status": "03", "device_num": "d2", "exts": PROFILE, "bdp_day": "20240302"},
    ])
    start_log_ingest(spark, wh, landing, checkpoint).awaitTermination()
    assert wh.read("customers").count() == 1
    assert wh.read("exposures").count() == 1
    # A late targeting row for the first day arrives in a new file.
    _land(spark, landing, [
        {"release_session": "c", "release_status": "01", "device_num": "d3", "exts": PROFILE, "bdp_day": "20240301"},
    ])
    start_log_ingest(spark, wh, landing, checkpoint).awaitTermination()
    customers = wh.read("customers")
    assert sorted(r["device_num"] for r in customers.collect()) == ["d1", "d3"]
    assert wh.read("session_log").count() == 3
    assert wh.read("exposures").count() == 1


def test_late_file_keeps_rows_whose_files_are_archived(spark, scratch_root):
    wh = W.create_warehouse(spark, f"{scratch_root}/wh", prefix=f"i{uuid.uuid4().hex[:8]}_")
    first = {"release_session": "a", "device_num": "d1", "exts": PROFILE, "release_req_id": "r1"}
    late = {"release_session": "b", "device_num": "d2", "exts": PROFILE, "release_req_id": "r2"}
    _land(spark, f"{scratch_root}/before", [first])
    start_log_ingest(spark, wh, f"{scratch_root}/before", f"{scratch_root}/c1", ["customer"]).awaitTermination()
    # This folder holds the late file only; the second checkpoint stands for a replay of it.
    _land(spark, f"{scratch_root}/after", [late, late])
    for run in ("c2", "c3"):
        start_log_ingest(spark, wh, f"{scratch_root}/after", f"{scratch_root}/{run}", ["customer"]).awaitTermination()
        for table in ("session_log", "customers"):
            assert sorted(r["device_num"] for r in wh.read(table).collect()) == ["d1", "d2", "d2"]
