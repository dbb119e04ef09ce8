"""Reports over the raw inputs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the raw Parquet inputs
(``ods_release_session``, ``shop_user``, ``employee``, ``sync_control``).
Every report covers all rows and all days of its inputs in one plan.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions import demographics, eventtime, identifiers, payload, scoring
from adfunnel.operators import audit, bidding, conform, detail, marts
from adfunnel.schemas import BID_PAYLOAD_KEYS, DAY, DEVICE_TYPE_CODES, HEAD, PROFILE_PAYLOAD_KEYS, STATUS_CODES
from adfunnel.sources.inputs import read_employees, read_log, read_users

# Audience cells that every task may hold at once; a cell takes some 100 bytes.
MAP_SIDE_ROWS = 200_000
SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the report ``name`` returns, over views named like the inputs."""
    return (SQL_DIR / f"{name}.sql").read_text()


# Detail tables ---------------------------------------------------------------

def customer_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targeting events with profile, age and gender."""
    return detail.customer_detail(read_log(spark, data_dir), single_parse=True)


def exposure_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions with the profile from their own payload."""
    return detail.exposure_detail(read_log(spark, data_dir), single_parse=True)


def show_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions without payload."""
    return detail.show_detail(read_log(spark, data_dir))


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of the arrival stage (05), the stage no detail table keeps."""
    return detail.stage_events(read_log(spark, data_dir), "05")


def register_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration events with their raw payload."""
    return detail.register_events(read_log(spark, data_dir))


def register_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations with the registering phone number."""
    return detail.register_users(detail.register_events(read_log(spark, data_dir)))


def exposure_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions with the profile of the same session's targeting rows."""
    log = read_log(spark, data_dir)
    return detail.exposure_with_profile(log, detail.customer_detail(log))


def customer_exposure_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targeting events with the same session's impressions and both times."""
    log = read_log(spark, data_dir)
    return detail.customer_exposure_trace(detail.customer_detail(log), detail.show_detail(log))


# Bidding ----------------------------------------------------------------------

def bid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bidding events with their payload fields."""
    return bidding.bid_events(read_log(spark, data_dir))


def settle_fixed_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled fixed-price bids."""
    return bidding.settle_fixed_price(bidding.bid_events(read_log(spark, data_dir)))


def settle_auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled auction bids."""
    return bidding.settle_auctions(bidding.bid_events(read_log(spark, data_dir)))


def settle_auctions_across_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled auction bids, with win notices from the day before and after where the bid's own day has none."""
    return bidding.settle_auctions(bidding.bid_events(read_log(spark, data_dir)), notice_days=1)


def bidding_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """All settled bids, duplicates kept."""
    return bidding.bidding_detail(read_log(spark, data_dir))


def bidding_detail_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """All settled bids, whole-row duplicates removed."""
    return bidding.bidding_detail_distinct(read_log(spark, data_dir))


# Marts ------------------------------------------------------------------------

def audience_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targeted devices and deliveries per day and source, channel and device type."""
    return marts.audience_by_source(detail.customer_detail(read_log(spark, data_dir)))


def audience_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targeted devices and deliveries per day and K6 segment (open age bands)."""
    return marts.audience_by_segment(detail.customer_detail(read_log(spark, data_dir)))


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targeted devices and deliveries over all 64 K6 subsets per day."""
    return marts.audience_cube(detail.customer_detail(read_log(spark, data_dir)))


def attach_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each impression with the distinct-device audience of its day and K3."""
    log = read_log(spark, data_dir)
    audience = marts.audience_by_source(detail.customer_detail(log))
    return marts.attach_audience(detail.show_detail(log), audience, map_side_rows=MAP_SIDE_ROWS)


def exposure_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's targeted devices per K3 that saw an impression."""
    log = read_log(spark, data_dir)
    audience = marts.audience_by_source(detail.customer_detail(log))
    return marts.exposure_by_source(detail.exposure_detail(log), audience)


def exposure_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach and rate per day and K6 segment (open age bands)."""
    log = read_log(spark, data_dir)
    audience = marts.audience_by_segment(detail.customer_detail(log))
    return marts.exposure_by_segment(detail.exposure_detail(log), audience)


def exposure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach and rate over all 64 K6 subsets per day."""
    return marts.exposure_cube(detail.profiled_events(read_log(spark, data_dir)))


def funnel_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices per day and source at each step from targeting to registration, with step rates."""
    return marts.funnel_by_source(read_log(spark, data_dir))


def registrations_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per day, platform, source and channel."""
    log = read_log(spark, data_dir)
    return marts.registrations_by_platform(detail.register_users(detail.register_events(log)))


def registrations_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations up to each day, per platform, source and channel."""
    log = read_log(spark, data_dir)
    return marts.registrations_by_platform(detail.register_users(detail.register_events(log)), cumulative=True)


def top_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 day and K3 cells with the largest targeted audience."""
    audience = audience_by_source(spark, data_dir)
    return audit.top_rows(audience, [F.col("user_count").desc(), F.col("total_count").desc()], n=100)


# Audits -------------------------------------------------------------------------

def key_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff numbers carrying more than one name: distinct names and named records per number."""
    return audit.key_conflict_audit(read_employees(spark, data_dir), "snum", "name")


# Enrichment ---------------------------------------------------------------------

def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with the bidding and profile payload keys as columns."""
    log = read_log(spark, data_dir)
    keys = list(dict.fromkeys(PROFILE_PAYLOAD_KEYS + BID_PAYLOAD_KEYS + ["user_register"]))
    return payload.flatten_payload(log, keys, single_parse=True).select("release_req_id", "release_status", *keys, DAY)


def add_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and gender of targeting and impression rows as of their business day."""
    log = read_log(spark, data_dir).where(F.col("release_status").isin("01", "03"))
    rows = log.select("release_req_id", "release_status", payload.payload_field("idcard").alias("idcard"), DAY)
    return demographics.add_demographics(rows)


def add_exact_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed years of age of targeted people on their business day."""
    rows = detail.customer_detail(read_log(spark, data_dir)).select("release_session", "idcard", "age", DAY)
    return demographics.add_exact_age(rows)


def add_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict age bands of targeted people."""
    rows = detail.customer_detail(read_log(spark, data_dir)).select("release_session", "idcard", "age", DAY)
    return demographics.add_age_band(rows)


def add_age_band_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open age bands of targeted people."""
    rows = detail.customer_detail(read_log(spark, data_dir)).select("release_session", "idcard", "age", DAY)
    return demographics.add_age_band_open(rows)


def add_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day part (UTC) of every log row's event time."""
    rows = read_log(spark, data_dir).select("release_req_id", "release_status", "ct", DAY)
    return eventtime.add_day_part(rows)


def normalize_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-up text times of registered users as timestamp, day and hour; bad text is NULL."""
    users = read_users(spark, data_dir).select("id", "reg_time")
    return eventtime.normalize_event_time(users, "reg_time", out="reg").select("id", "reg_ts", "reg_day", "reg_hour")


def normalize_log_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event times of the log (epoch milliseconds) as UTC timestamp, day and hour."""
    rows = read_log(spark, data_dir).select("release_req_id", "ct", DAY)
    return eventtime.normalize_event_time(rows, "ct", out="event")


def flag_stage_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targeting-to-impression order and whether 30 minutes or more passed, per traced session."""
    trace = customer_exposure_trace(spark, data_dir)
    return eventtime.flag_stage_delay(trace, "c_ct", "s_ct", limit=30, unit="MINUTE")


def score_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement score per day and device from the funnel actions logged for it."""
    return scoring.score_users(read_log(spark, data_dir), by=[DAY])


# Identifier rules of the log: strip spaces from ids, upper-case device ids,
# zero-pad the one-digit device type.
LOG_CLEANING_RULES = {
    "device_num": ["strip", "upper"],
    "device_type": ["strip", ("zero_pad", 1)],
    "sources": ["strip", "lower"],
    "channels": ["strip", "lower"],
}


def clean_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log keys with whitespace removed and case and width normalised."""
    rows = read_log(spark, data_dir).select("release_req_id", *HEAD, DAY)
    return identifiers.clean_identifiers(rows, LOG_CLEANING_RULES)


# Checks applied to every log row.
LOG_RULES = [
    ("req_id_present", "release_req_id", "not_empty", None),
    ("status_known", "release_status", "in", STATUS_CODES),
    ("session_present", "release_session", "not_empty", None),
    ("device_present", "device_num", "not_empty", None),
    ("device_type_known", "device_type", "in", DEVICE_TYPE_CODES),
    ("source_present", "sources", "not_empty", None),
    ("channel_known", "channels", "contains", "ch"),
    ("day_digits", DAY, "digits", None),
]


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with the names of the checks it fails."""
    rows = read_log(spark, data_dir).select("release_req_id", *HEAD, DAY)
    return identifiers.validate_events(rows, LOG_RULES).select("release_req_id", "violations", "is_valid", DAY)


def hash_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered users with phone number and device id replaced by SHA-256 digests."""
    users = detail.register_users(detail.register_events(read_log(spark, data_dir)))
    return identifiers.hash_identifiers(users, ["user_id", "device_num"], "sha256")


def conform_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer detail reshaped to the stored audience-input layout (columns by name, typed)."""
    customers = detail.customer_detail(read_log(spark, data_dir))
    return conform.conform_table(
        customers, drop=["longitude", "latitude"], add=[("age_range", "string")], sort_names=True
    )
