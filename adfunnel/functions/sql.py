"""SQL functions for analysts who query the warehouse with ``spark.sql``.

Both are SQL-bodied temporary functions, which Spark inlines into the plan,
so they run inside whole-stage code generation like any built-in; no Python
is called per row.

* ``getAgeRange(age INT)``: the strict age band ('1' for 1-17 ... '5' for
  46-100, otherwise '').
* ``getTimeSegment(ct BIGINT)``: the UTC day part of an epoch time in
  milliseconds or seconds ('0' for hours 0-6, '1' for 7-10, '2' for 11-13, '3' for 14-18, '4' for
  19-23); '' when ``ct`` is not positive, NULL when it is NULL.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from adfunnel.functions.demographics import STRICT_AGE_BANDS
from adfunnel.functions.eventtime import DAY_PARTS, SECONDS_BELOW


def _age_range_body() -> str:
    cases = " ".join(f"WHEN age BETWEEN {low} AND {high} THEN '{code}'" for code, low, high in STRICT_AGE_BANDS)
    return f"CASE {cases} ELSE '' END"


def _time_segment_body() -> str:
    millis = f"ct * IF(abs(ct) < {SECONDS_BELOW}, 1000, 1)"
    hour = f"hour(timestampadd(MILLISECOND, {millis}, TIMESTAMP_NTZ'1970-01-01 00:00:00'))"
    cases = " ".join(f"WHEN {hour} BETWEEN {low} AND {high} THEN '{code}'" for code, low, high in DAY_PARTS)
    return f"CASE WHEN ct <= 0 THEN '' {cases} END"


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the session's SQL functions; returns their names."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION getAgeRange(age INT) RETURNS STRING RETURN {_age_range_body()}"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION getTimeSegment(ct BIGINT) RETURNS STRING "
        f"RETURN {_time_segment_body()}"
    )
    return ["getAgeRange", "getTimeSegment"]
