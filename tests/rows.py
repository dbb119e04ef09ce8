"""Small hand-built log rows for edge-case tests (all values are made up for the tests)."""

from __future__ import annotations

import json

from adfunnel.schemas import LOG_SCHEMA

_DEFAULTS = {
    "release_req_id": None, "release_session": "s1", "release_status": "01", "device_num": "D1",
    "device_type": "1", "sources": "src", "channels": "ch01", "exts": None, "ct": 1709251200000,
    "bdp_day": "20240301",
}


def payload(**keys) -> str:
    return json.dumps(keys)


def log_rows(spark, rows: list[dict]):
    """A log DataFrame from partial rows; request ids are numbered when absent."""
    full = []
    for i, row in enumerate(rows):
        merged = {**_DEFAULTS, **row}
        if merged["release_req_id"] is None:
            merged["release_req_id"] = f"req-{i:04d}"
        full.append(tuple(merged[f.name] for f in LOG_SCHEMA.fields))
    return spark.createDataFrame(full, LOG_SCHEMA)
