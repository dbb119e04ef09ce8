"""Detail (DW) tables cut from the raw delivery log, one funnel stage each.

None of these deduplicate: a targeting or impression logged twice stays
twice, exactly as delivered.  Stage and day filters are written first so they
reach the Parquet scan, and payload keys are read only for the stage that
carries them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.demographics import add_demographics
from adfunnel.functions.eventtime import epoch_millis
from adfunnel.functions.payload import flatten_payload, payload_field
from adfunnel.operators.joins import left_join_spread_nulls, one_per_session
from adfunnel.schemas import (
    DAY,
    HEAD,
    PROFILE,
    PROFILE_PAYLOAD_KEYS,
    REGISTER_PAYLOAD_KEY,
    SESSION,
    STATUS_EXPOSURE,
    STATUS_REGISTER,
    STATUS_TARGETED,
)


def stage_events(log: DataFrame, status: str, days: Iterable[str] | None = None) -> DataFrame:
    """Rows of one funnel stage, optionally limited to the given business days."""
    cond = F.col("release_status") == F.lit(status)
    if days is not None:
        cond = cond & F.col(DAY).isin(list(days))
    return log.where(cond)


def _profiled_stage(log: DataFrame, status: str, as_of, days, single_parse: bool) -> DataFrame:
    rows = flatten_payload(stage_events(log, status, days), PROFILE_PAYLOAD_KEYS, single_parse=single_parse)
    return add_demographics(rows, as_of).select(*HEAD, *PROFILE, "ct", DAY)


def customer_detail(
    log: DataFrame, as_of=None, days: Iterable[str] | None = None, single_parse: bool = False
) -> DataFrame:
    """Targeting events (stage 01) with their payload profile, age and gender.

    Pass ``single_parse=True`` when every column is kept (storing the table);
    leave it off when only a few profile columns feed a mart.
    """
    return _profiled_stage(log, STATUS_TARGETED, as_of, days, single_parse)


def exposure_detail(
    log: DataFrame, as_of=None, days: Iterable[str] | None = None, single_parse: bool = False
) -> DataFrame:
    """Impressions (stage 03) with the profile carried in the impression's own payload."""
    return _profiled_stage(log, STATUS_EXPOSURE, as_of, days, single_parse)


def profiled_events(log: DataFrame, as_of=None) -> DataFrame:
    """Targeting events and impressions with their payload profiles, from one read of the log."""
    rows = log.where(F.col("release_status").isin(STATUS_TARGETED, STATUS_EXPOSURE))
    return add_demographics(flatten_payload(rows, PROFILE_PAYLOAD_KEYS), as_of).select(*HEAD, *PROFILE, "ct", DAY)


def show_detail(log: DataFrame, days: Iterable[str] | None = None) -> DataFrame:
    """Impressions without request id, payload or profile."""
    return stage_events(log, STATUS_EXPOSURE, days).select(*HEAD, "ct", DAY)


def register_events(log: DataFrame, days: Iterable[str] | None = None) -> DataFrame:
    """Registration events (stage 06), keeping the raw payload."""
    return stage_events(log, STATUS_REGISTER, days).select(*HEAD, "exts", "ct", DAY)


def register_users(events: DataFrame) -> DataFrame:
    """Registrations with the registering phone number as ``user_id``; ``ct`` becomes ``ctime``."""
    return stage_events(events, STATUS_REGISTER).select(
        payload_field(REGISTER_PAYLOAD_KEY).alias("user_id"), *HEAD, F.col("ct").alias("ctime"), DAY
    )


def exposure_with_profile(log: DataFrame, customers: DataFrame, days: Iterable[str] | None = None) -> DataFrame:
    """Impressions, each with the profile of its session's latest targeting on the same day.

    The ten profile columns come from customer detail and are NULL when the
    session was never targeted that day.
    """
    shows = stage_events(log, STATUS_EXPOSURE, days).select("release_req_id", *HEAD, "ct", DAY)
    profiles = one_per_session(customers, DAY, SESSION, epoch_millis(F.col("ct")), PROFILE)
    joined = left_join_spread_nulls(shows, profiles, DAY, SESSION, ["release_req_id", "ct"])
    return joined.select(*HEAD, *PROFILE, "ct", DAY)


TRACE_COLUMNS = [
    "release_session", "c_status", "device_num", "device_type", "sources", "channels", "idcard",
    "c_ct", "s_ct", DAY,
]


def customer_exposure_trace(customers: DataFrame, shows: DataFrame) -> DataFrame:
    """Targeting events, each with its session's first impression on the same day and both times.

    Device columns come from the impression, so they are NULL for sessions
    that were never shown; ``c_ct`` and ``s_ct`` are the two event times.
    """
    left = customers.select(
        SESSION, F.col("release_status").alias("c_status"), "idcard", F.col("ct").alias("c_ct"), DAY,
        F.col("device_num").alias("__c_device"),
    )
    shown = ["device_num", "device_type", "sources", "channels"]
    right = one_per_session(
        shows, DAY, SESSION, -epoch_millis(F.col("ct")), [*shown, "ct"], [*shown, "s_ct"]
    )
    joined = left_join_spread_nulls(left, right, DAY, SESSION, ["c_ct", "__c_device", "idcard"])
    return joined.select(*TRACE_COLUMNS)
