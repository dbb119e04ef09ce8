"""Event-time handling: epoch milliseconds and text times to calendar fields.

All conversions are independent of the session time zone: epoch values are
turned into a UTC wall clock arithmetically and then moved to the zone asked
for, and text times are parsed as wall-clock times without a zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

# Day parts by local hour (inclusive bounds).
DAY_PARTS = [("0", 0, 6), ("1", 7, 10), ("2", 11, 13), ("3", 14, 18), ("4", 19, 23)]

_EPOCH_NTZ_SQL = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_UNITS = ("YEAR", "QUARTER", "MONTH", "WEEK", "DAY", "HOUR", "MINUTE", "SECOND", "MILLISECOND")


# Epoch values below this are seconds: as milliseconds they would lie before March 1973.
SECONDS_BELOW = 100_000_000_000


def epoch_millis(ct: Column) -> Column:
    """An epoch time in seconds or milliseconds as milliseconds, told apart by its size."""
    return F.when(F.abs(ct) < SECONDS_BELOW, ct * 1000).otherwise(ct)


def millis_to_local(ct: Column, tz: str = "UTC") -> Column:
    """An epoch time in milliseconds or seconds as a wall-clock ``timestamp_ntz`` in ``tz``."""
    utc = F.timestamp_add("MILLISECOND", epoch_millis(ct), F.expr(_EPOCH_NTZ_SQL))
    return utc if tz == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def parse_wall_clock(text: Column, pattern: str = DEFAULT_TIME_PATTERN) -> Column:
    """Text parsed with the whole ``pattern`` as ``timestamp_ntz``; NULL if it is not a real time."""
    valid = F.try_to_timestamp(text, F.lit(pattern)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(text, F.lit(pattern)))


def day_part(ms: Column, tz: str = "UTC") -> Column:
    """Day part of an epoch-millisecond time; '' when it is not positive, NULL stays NULL."""
    hour = F.hour(millis_to_local(ms, tz))
    part = F.when(ms <= 0, F.lit(""))
    for code, low, high in DAY_PARTS:
        part = part.when(hour.between(low, high), code)
    return part


def add_day_part(df: DataFrame, ct: str = "ct", tz: str = "UTC", out: str = "day_part") -> DataFrame:
    return df.withColumn(out, day_part(F.col(ct), tz))


def normalize_event_time(
    df: DataFrame,
    col: str,
    pattern: str | None = None,
    shift: tuple[str, int] | None = None,
    tz: str = "UTC",
    out: str | None = None,
) -> DataFrame:
    """Add ``{out}_ts`` (timestamp_ntz), ``{out}_day`` (yyyyMMdd) and ``{out}_hour`` (0-23).

    A numeric ``col`` is read as epoch milliseconds and shown in ``tz``; a
    non-positive value gives NULL.  A text ``col`` is parsed with ``pattern``
    (default ``yyyy-MM-dd HH:mm:ss``) as a wall-clock time; text that does not
    match the whole pattern or is not a real date and time gives NULL.
    ``shift`` moves the result by a calendar amount, e.g. ``("DAY", -1)``.
    """
    out = out or col
    kind = df.schema[col].dataType.typeName()
    source = F.col(col)
    if kind in ("long", "integer", "short", "byte", "decimal", "double", "float"):
        ts = F.when(source > 0, millis_to_local(source.cast("long"), tz))
    elif kind == "string":
        ts = parse_wall_clock(source, pattern or DEFAULT_TIME_PATTERN)
    elif kind in ("timestamp", "timestamp_ntz"):
        ts = source.cast("timestamp_ntz")
    else:
        raise TypeError(f"cannot read a time from column {col!r} of type {kind}")
    if shift is not None:
        unit, amount = shift
        if unit.upper() not in _UNITS:
            raise ValueError(f"unknown shift unit {unit!r}")
        ts = F.timestamp_add(unit.upper(), F.lit(int(amount)), ts)
    return (
        df.withColumn(f"{out}_ts", ts)
        .withColumn(f"{out}_day", F.date_format(F.col(f"{out}_ts"), "yyyyMMdd"))
        .withColumn(f"{out}_hour", F.hour(F.col(f"{out}_ts")).cast("int"))
    )


def flag_stage_delay(
    trace: DataFrame,
    start: str = "c_ct",
    end: str = "s_ct",
    limit: int = 30,
    unit: str = "MINUTE",
    order_col: str = "stage_order",
    over_col: str = "over_limit",
) -> DataFrame:
    """Compare two epoch times, in seconds or milliseconds, of one funnel trace.

    ``stage_order`` is -1, 0 or 1 as ``start`` is before, equal to or after
    ``end``; ``over_limit`` says whether at least ``limit`` whole ``unit``s
    passed between them.  NULL in either time gives NULL in both.
    """
    if unit.upper() not in _UNITS:
        raise ValueError(f"unknown unit {unit!r}")
    s, e = F.col(start), F.col(end)
    elapsed = F.abs(F.timestamp_diff(unit.upper(), millis_to_local(s), millis_to_local(e)))
    return trace.withColumns({
        order_col: F.signum(epoch_millis(s) - epoch_millis(e)).cast("int"),
        over_col: elapsed >= F.lit(limit),
    })
