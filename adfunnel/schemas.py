"""Column lists, code lists and table layouts of the funnel warehouse.

The raw log has one row per funnel event.  ``release`` in a column name means
*ad delivery*; ``bdp_day`` is the business day (``yyyyMMdd`` text) a row was
loaded into and is the partition column of every warehouse table.
"""

from __future__ import annotations

from pyspark.sql import types as T

DAY = "bdp_day"
SESSION = "release_session"

# Funnel stage codes held in release_status.
STATUS_NOT_TARGETED = "00"
STATUS_TARGETED = "01"
STATUS_BIDDING = "02"
STATUS_EXPOSURE = "03"
STATUS_CLICK = "04"
STATUS_ARRIVAL = "05"
STATUS_REGISTER = "06"
STATUS_CODES = ("00", "01", "02", "03", "04", "05", "06")

# Steps of the funnel from targeting to registration, in order.
FUNNEL_STEPS = {
    "targeted": STATUS_TARGETED, "bid": STATUS_BIDDING, "exposed": STATUS_EXPOSURE, "clicked": STATUS_CLICK,
    "arrived": STATUS_ARRIVAL, "registered": STATUS_REGISTER,
}

# device_type codes: 1 Android, 2 iOS, 9 other.
DEVICE_TYPE_CODES = ("1", "2", "9")

# Bid types and statuses carried in a bidding payload.
BID_TYPE_AUCTION = "RTB"
BID_TYPE_FIXED_PRICE = "PMP"
BID_STATUS_BID = "01"
BID_STATUS_WIN_NOTICE = "02"
BID_RESULT_WON = "1"
BID_RESULT_LOST = "0"

# Columns every detail table starts with.
HEAD = ["release_session", "release_status", "device_num", "device_type", "sources", "channels"]

# Payload keys of targeting (01) and impression (03) events, in table order.
PROFILE_PAYLOAD_KEYS = [
    "idcard", "area_code", "longitude", "latitude", "matter_id", "model_code", "model_version", "aid",
]
# Profile columns of the customer and exposure detail tables, in table order.
PROFILE = [
    "idcard", "age", "gender", "area_code", "longitude", "latitude", "matter_id", "model_code",
    "model_version", "aid",
]
# Payload keys of bidding events (02).
BID_PAYLOAD_KEYS = ["bidding_type", "bidding_status", "bidding_price", "aid"]
# Payload key of registration events (06): the registering user's phone number.
REGISTER_PAYLOAD_KEY = "user_register"

# Mart grouping keys.
K3 = ["sources", "channels", "device_type"]
K6 = K3 + ["age_range", "gender", "area_code"]

LOG_SCHEMA = T.StructType([
    T.StructField("release_req_id", T.StringType()),
    T.StructField("release_session", T.StringType()),
    T.StructField("release_status", T.StringType()),
    T.StructField("device_num", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("sources", T.StringType()),
    T.StructField("channels", T.StringType()),
    T.StructField("exts", T.StringType()),
    T.StructField("ct", T.LongType()),
    T.StructField("bdp_day", T.StringType()),
])

_S, _I, _L, _D = "string", "int", "bigint", "double"


def _ddl(cols: list[tuple[str, str]]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in cols)


_HEAD_COLS = [(c, _S) for c in HEAD]
_PROFILE_COLS = [
    ("idcard", _S), ("age", _I), ("gender", _S), ("area_code", _S), ("longitude", _S), ("latitude", _S),
    ("matter_id", _S), ("model_code", _S), ("model_version", _S), ("aid", _S),
]

# Data columns (without bdp_day) of each warehouse table, keyed by layer.table.
TABLES: dict[str, list[tuple[str, str]]] = {
    "funnel_raw.session_log": [
        ("release_req_id", _S), *_HEAD_COLS, ("exts", _S), ("ct", _L),
    ],
    "funnel_detail.customers": [*_HEAD_COLS, *_PROFILE_COLS, ("ct", _L)],
    "funnel_detail.exposures": [*_HEAD_COLS, *_PROFILE_COLS, ("ct", _L)],
    "funnel_detail.bids": [
        *_HEAD_COLS, ("bidding_type", _S), ("bidding_price", _S), ("cost_price", _S),
        ("bidding_result", _S), ("aid", _S), ("ct", _L),
    ],
    "funnel_detail.shows": [*_HEAD_COLS, ("ct", _L)],
    "funnel_detail.registrations": [*_HEAD_COLS, ("exts", _S), ("ct", _L)],
    "funnel_detail.registered_users": [("user_id", _S), *_HEAD_COLS, ("ctime", _L)],
    "funnel_mart.audience_by_source": [(c, _S) for c in K3] + [("user_count", _L), ("total_count", _L)],
    "funnel_mart.audience_by_segment": [(c, _S) for c in K6] + [("user_count", _L), ("total_count", _L)],
    "funnel_mart.audience_cube": (
        [(c, _S) for c in K6] + [("user_count", _L), ("total_count", _L), ("grouping_id", _L)]
    ),
    "funnel_mart.exposure_by_source": [(c, _S) for c in K3] + [("exposure_count", _L), ("exposure_rates", _D)],
    "funnel_mart.exposure_by_segment": (
        [(c, _S) for c in K6] + [("exposure_count", _L), ("exposure_rates", _D)]
    ),
    "funnel_mart.exposure_cube": (
        [(c, _S) for c in K6] + [("exposure_count", _L), ("exposure_rates", _D), ("grouping_id", _L)]
    ),
    "funnel_mart.registrations_by_platform": [
        ("platform", _S), ("sources", _S), ("channels", _S), ("register_count", _L),
    ],
    "funnel_mart.registrations_to_date": [
        ("platform", _S), ("device_type", _S), ("sources", _S), ("channels", _S), ("register_count", _L),
    ],
    "funnel_mart.funnel_by_source": [
        ("sources", _S), *[(f"{step}_devices", _L) for step in FUNNEL_STEPS],
        *[(f"{step}_rate", _D) for step in list(FUNNEL_STEPS)[1:]],
    ],
}

LAYERS = ("funnel_raw", "funnel_detail", "funnel_mart")


def table_ddl(table: str) -> str:
    """Column DDL of a warehouse table, partition column last."""
    return _ddl(TABLES[table] + [(DAY, _S)])


def table_columns(table: str) -> list[str]:
    """Column names of a warehouse table, partition column last."""
    return [name for name, _ in TABLES[table]] + [DAY]


def table_schema(table: str) -> T.StructType:
    return T.StructType.fromDDL(table_ddl(table))
