"""Subject pipelines: recompute a subject's warehouse tables for a range of days.

A subject is one area of the warehouse.  Detail subjects read the raw log
from the raw layer; mart subjects read stored detail tables.  Each run builds
one plan per output table over all requested days, replaces exactly those
days, and clears days of the range that no longer have any rows, so a rerun
is idempotent and a multi-day run equals the union of single-day runs.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.operators import bidding, detail, marts
from adfunnel.schemas import DAY
from adfunnel.sources.jdbc import JdbcConnection, export_jdbc
from adfunnel.sources.warehouse import Warehouse, day_states, overwrite_partitions, publish_days, scan_table, stored_days

RAW_LOG = "funnel_raw.session_log"
# Order of rows within each stored day of the raw log: by stage, then session.
RAW_CLUSTER = ["release_status", "release_session"]
# Each day of this table continues the totals of the day before.
REGISTRATION_TOTALS = "funnel_mart.registrations_to_date"
# Their many rows leave the tasks that compute them day by day, and are written there.
CUBES = {"funnel_mart.audience_cube", "funnel_mart.exposure_cube"}
# Property of the raw table that tells which landed log it holds.
LANDED = "adfunnel.landed"


def days_between(begin: str, end: str) -> list[str]:
    """Every ``yyyyMMdd`` day from ``begin`` to ``end``, both included."""
    try:
        first = _dt.datetime.strptime(begin, "%Y%m%d").date()
        last = _dt.datetime.strptime(end, "%Y%m%d").date()
    except (TypeError, ValueError) as exc:
        raise ValueError(f"days must be yyyyMMdd text, got {begin!r} and {end!r}") from exc
    if first > last:
        raise ValueError(f"begin {begin} is after end {end}")
    return [(first + _dt.timedelta(days=i)).strftime("%Y%m%d") for i in range((last - first).days + 1)]


def recent_days(day: str, lookback: int = 2) -> list[str]:
    """``day`` and the ``lookback`` days before it."""
    if lookback < 0:
        raise ValueError("lookback must not be negative")
    last = _dt.datetime.strptime(day, "%Y%m%d").date()
    return days_between((last - _dt.timedelta(days=lookback)).strftime("%Y%m%d"), day)


def _log(wh: Warehouse, days: list[str]) -> DataFrame:
    return scan_table(wh.spark, wh.table(RAW_LOG), days=days)


def _stored(wh: Warehouse, table: str, days: list[str]) -> DataFrame:
    return scan_table(wh.spark, wh.table(table), days=days)


def _registrations_to_date(wh: Warehouse, days: list[str]) -> DataFrame:
    """Totals for ``days``, which follow the last stored day before them."""
    earlier = [day for day in stored_days(wh.spark, wh.table(REGISTRATION_TOTALS)) if day < days[0]]
    return marts.registrations_to_date(
        _stored(wh, "funnel_detail.registered_users", days), _stored(wh, REGISTRATION_TOTALS, earlier[-1:]), days[0], days[-1]
    )


# Each subject maps output tables to a builder of (warehouse, days) -> rows.
Builder = Callable[[Warehouse, list[str]], DataFrame]

SUBJECTS: dict[str, dict[str, Builder]] = {
    "customer": {
        "funnel_detail.customers": lambda wh, days: detail.customer_detail(_log(wh, days), single_parse=True),
    },
    "exposure": {
        "funnel_detail.exposures": lambda wh, days: detail.exposure_detail(_log(wh, days), single_parse=True),
    },
    "show": {
        "funnel_detail.shows": lambda wh, days: detail.show_detail(_log(wh, days)),
    },
    "bidding": {
        "funnel_detail.bids": lambda wh, days: bidding.bidding_detail_distinct(_log(wh, days)),
    },
    "register": {
        "funnel_detail.registrations": lambda wh, days: detail.register_events(_log(wh, days)),
        "funnel_detail.registered_users": lambda wh, days: detail.register_users(
            _stored(wh, "funnel_detail.registrations", days)
        ),
    },
    "customer_marts": {
        "funnel_mart.audience_by_source": lambda wh, days: marts.audience_by_source(
            _stored(wh, "funnel_detail.customers", days)
        ),
        "funnel_mart.audience_by_segment": lambda wh, days: marts.audience_by_segment(
            _stored(wh, "funnel_detail.customers", days)
        ),
        "funnel_mart.audience_cube": lambda wh, days: marts.audience_cube(
            _stored(wh, "funnel_detail.customers", days)
        ),
    },
    "exposure_marts": {
        "funnel_mart.exposure_by_source": lambda wh, days: marts.exposure_by_source(
            _stored(wh, "funnel_detail.exposures", days), _stored(wh, "funnel_mart.audience_by_source", days)
        ),
        "funnel_mart.exposure_by_segment": lambda wh, days: marts.exposure_by_segment(
            _stored(wh, "funnel_detail.exposures", days),
            _stored(wh, "funnel_mart.audience_by_segment", days),
        ),
        "funnel_mart.exposure_cube": lambda wh, days: marts.exposure_cube(
            _stored(wh, "funnel_detail.customers", days).unionByName(_stored(wh, "funnel_detail.exposures", days))
        ),
    },
    "register_marts": {
        "funnel_mart.registrations_by_platform": lambda wh, days: marts.registrations_by_platform(
            _stored(wh, "funnel_detail.registered_users", days)
        ),
        REGISTRATION_TOTALS: _registrations_to_date,
    },
    "funnel_marts": {
        "funnel_mart.funnel_by_source": lambda wh, days: marts.funnel_by_source(_log(wh, days)),
    },
}

# The stored tables that each output is computed from, day by day; the raw log where none is named.
SOURCES = {
    "funnel_detail.registered_users": ["funnel_detail.registrations"],
    "funnel_mart.audience_by_source": ["funnel_detail.customers"],
    "funnel_mart.audience_by_segment": ["funnel_detail.customers"],
    "funnel_mart.audience_cube": ["funnel_detail.customers"],
    "funnel_mart.exposure_by_source": ["funnel_detail.exposures", "funnel_mart.audience_by_source"],
    "funnel_mart.exposure_by_segment": ["funnel_detail.exposures", "funnel_mart.audience_by_segment"],
    "funnel_mart.exposure_cube": ["funnel_detail.customers", "funnel_detail.exposures"],
    "funnel_mart.registrations_by_platform": ["funnel_detail.registered_users"],
    REGISTRATION_TOTALS: ["funnel_detail.registered_users"],
}

# Other ways to compute a stored table, by the name that a backfill asks for them with.
VARIANTS: dict[str, dict[str, Builder]] = {
    # Impressions carry the profile of their session's latest targeting, not that of their own payload.
    "session_profile": {
        "funnel_detail.exposures": lambda wh, days: detail.exposure_with_profile(
            _log(wh, days), _stored(wh, "funnel_detail.customers", days)
        ),
    },
    # The audience's total_count repeats the number of devices.
    "device_totals": {
        "funnel_mart.audience_by_source": lambda wh, days: marts.audience_by_source(
            _stored(wh, "funnel_detail.customers", days), total=marts.TOTAL_DEVICES
        ),
        "funnel_mart.audience_by_segment": lambda wh, days: marts.audience_by_segment(
            _stored(wh, "funnel_detail.customers", days), total=marts.TOTAL_DEVICES
        ),
        "funnel_mart.audience_cube": lambda wh, days: marts.audience_cube(
            _stored(wh, "funnel_detail.customers", days), total=marts.TOTAL_DEVICES
        ),
    },
}
VARIANT_SOURCES = {"session_profile": [RAW_LOG, "funnel_detail.customers"], "device_totals": ["funnel_detail.customers"]}

# Subjects in dependency order: a subject only reads tables of earlier ones.
SUBJECT_ORDER = ["customer", "exposure", "show", "bidding", "register", "customer_marts", "exposure_marts",
                 "register_marts", "funnel_marts"]
# Subjects that read the raw log alone.
DETAIL_SUBJECTS = SUBJECT_ORDER[:5]


def backfill(
    wh: Warehouse, subject: str, begin: str, end: str, changed_only: bool = False, variants: Iterable[str] = ()
) -> dict[str, list[str]]:
    """Recompute every table of ``subject`` for the days from ``begin`` to ``end``.

    Returns, per table, the days that became empty and were cleared.
    """
    return backfill_days(wh, subject, days_between(begin, end), changed_only, variants)


def backfill_days(
    wh: Warehouse, subject: str, days: Iterable[str], changed_only: bool = False, variants: Iterable[str] = ()
) -> dict[str, list[str]]:
    """Recompute every table of ``subject`` for the given (not necessarily contiguous) days.

    Each day is stored with marks of the source days that it was computed from.  With
    ``changed_only``, a day whose marks are still the same is left alone; after a change
    of the code that computes a table, run without it once.

    ``variants`` names entries of ``VARIANTS``, which compute some of the tables in another
    way.  A day stored in one way counts as changed when it is asked for in another.
    """
    chosen = {table: name for name in variants for table in VARIANTS[name]}
    if subject not in SUBJECTS:
        raise KeyError(f"unknown subject {subject!r}; use one of {SUBJECT_ORDER}")
    days = sorted(set(days))
    for day in days:
        days_between(day, day)
    cleared = {}
    for table, build in SUBJECTS[subject].items():
        variant = chosen.get(table)
        build = VARIANTS[variant][table] if variant else build
        states = day_states(wh)
        stored = states.get(table.split(".")[1], {})
        wanted = [day for day in days if not changed_only or stored.get(day, ("", None))[1] != _marks(states, table, day, variant)]
        if table == REGISTRATION_TOTALS and wanted:
            wanted = _days_to_continue(wh, wanted)
        inputs = {day: _marks(states, table, day, variant) for day in wanted}
        cleared[table] = publish_days(
            build(wh, wanted), wh.table(table), wanted, rebalance=table not in CUBES, inputs=inputs
        ) if wanted else []
    return cleared


def _days_to_continue(wh: Warehouse, days: list[str]) -> list[str]:
    """All days whose totals change with ``days``: from the last stored total before them to the last one stored."""
    stored = stored_days(wh.spark, wh.table(REGISTRATION_TOTALS))
    earlier = [day for day in stored if day < days[0]]
    known = stored_days(wh.spark, wh.table("funnel_detail.registered_users"))
    first = days_between(earlier[-1], days[0])[1] if earlier else min([days[0], *known])
    return days_between(first, max([*days, *stored]))


def _marks(states: dict[str, dict[str, tuple[str, str | None]]], table: str, day: str, variant: str | None) -> str:
    sources = VARIANT_SOURCES[variant] if variant else SOURCES.get(table, [RAW_LOG])
    names = [source.split(".")[1] for source in sources]
    marks = [f"{name}:{states.get(name, {}).get(day, ('', None))[0]}" for name in names]
    return " ".join([variant, *marks] if variant else marks)


def backfill_all(
    wh: Warehouse, begin: str, end: str, changed_only: bool = False, variants: Iterable[str] = ()
) -> dict[str, list[str]]:
    """Backfill every subject, in dependency order."""
    cleared, variants = {}, list(variants)
    for subject in SUBJECT_ORDER:
        cleared.update(backfill(wh, subject, begin, end, changed_only, variants))
    return cleared


def refresh_recent(
    wh: Warehouse, subject: str, day: str, lookback: int = 2, variants: Iterable[str] = ()
) -> dict[str, list[str]]:
    """Recompute ``day`` and the ``lookback`` days before it (late rows land up to two days late)."""
    days = recent_days(day, lookback)
    return backfill(wh, subject, days[0], days[-1], variants=variants)


def split_stages(wh: Warehouse, days: Iterable[str]) -> dict[str, list[str]]:
    """Recompute every detail table for the given days from the stored log.

    The log lies sorted by stage, so each table's read skips the row groups of
    the other stages and nothing has to be kept in memory between them.
    """
    cleared = {}
    for subject in DETAIL_SUBJECTS:
        cleared.update(backfill_days(wh, subject, days))
    return cleared


def load_log(wh: Warehouse, log: DataFrame) -> None:
    """Store the raw log in the raw layer, replacing the days it holds.

    Rows are clustered by funnel stage within each file, so every detail job,
    which filters on one stage, skips the row groups of the other stages.
    """
    _mark_landed(wh, "")
    overwrite_partitions(log, wh.table(RAW_LOG), cluster_by=RAW_CLUSTER)


def load_landed_log(wh: Warehouse, log: DataFrame) -> list[str]:
    """Store a log read from files, unless the raw layer holds these very files already.

    Returns every day from the log's first to its last.  All of them are replaced,
    and days outside that range stay as they are.
    """
    about = log.agg(
        F.min(DAY), F.max(DAY), F.count(F.lit(1)), F.min("_metadata.file_path"), F.max("_metadata.file_path"),
        F.max("_metadata.file_modification_time"),
    ).first()
    if about[0] is None:
        return []
    days = days_between(about[0], about[1])
    landed = hashlib.sha256(repr(tuple(about)).encode()).hexdigest()
    known = wh.spark.sql(f"SHOW TBLPROPERTIES {wh.table(RAW_LOG)}").where(F.col("key") == LANDED).first()
    if known is None or known["value"] != landed:
        _mark_landed(wh, "")
        publish_days(log, wh.table(RAW_LOG), days, cluster_by=RAW_CLUSTER)
        _mark_landed(wh, landed)
    return days


def merge_log(wh: Warehouse, new: DataFrame, days: Iterable[str]) -> None:
    """Add newly landed rows to the stored ``days`` of the raw log.

    A stored row that lands again, equal in every column, request id included, is the
    same event delivered twice and is stored once.  Merging the same rows a second time,
    as after a failure, therefore changes nothing.
    """
    days = list(days)
    stored = _log(wh, days)
    new = new.where(F.col(DAY).isin(days)).select(*stored.columns)
    _mark_landed(wh, "")
    publish_days(stored.exceptAll(new).unionByName(new), wh.table(RAW_LOG), days, cluster_by=RAW_CLUSTER)


def _mark_landed(wh: Warehouse, landed: str) -> None:
    wh.spark.sql(f"ALTER TABLE {wh.table(RAW_LOG)} SET TBLPROPERTIES ('{LANDED}' = '{landed}')")


def publish_mart(
    wh: Warehouse,
    conn: JdbcConnection,
    table: str,
    days: Iterable[str] | None = None,
    target: str | None = None,
    mode: str = "append",
    columns: list[str] | None = None,
    connections: int = 8,
) -> None:
    """Export the stored rows of a mart (optionally some days, some columns) to a business database.

    ``target`` defaults to the mart's table name.  Appending the same days twice stores
    them twice, so publish each day once or use ``mode="overwrite"``.
    """
    rows = scan_table(wh.spark, wh.table(table), days=list(days) if days is not None else None)
    export_jdbc(rows, conn, target or table.split(".")[-1], mode=mode, exprs=columns, connections=connections)
