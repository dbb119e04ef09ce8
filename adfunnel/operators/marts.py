"""Audience, reach and exposure-rate marts (DM) and their cubes.

Measures are exact distinct device counts.  Distinct counts do not add up
across sources or days, so each mart is computed from detail rows, never from
a finer mart.  Every grouping includes ``bdp_day``.

Keys:  K3 = sources, channels, device_type;  K6 = K3 + age_range, gender, area_code.

Rates divide reach by the audience of the same cell.  Audiences are
aggregated before they are joined, so each join meets at most one audience
row per cell; the small aggregated side is broadcast by AQE only after its
measured size passes the session's threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.demographics import age_band, age_band_open
from adfunnel.schemas import DAY, FUNNEL_STEPS, K3, K6, STATUS_EXPOSURE, STATUS_TARGETED

TOTAL_EVENTS = "events"
TOTAL_DEVICES = "devices"


def _total(total: str):
    if total == TOTAL_EVENTS:
        return F.count("release_session")
    if total == TOTAL_DEVICES:
        return F.count_distinct("device_num")
    raise ValueError(f"total must be {TOTAL_EVENTS!r} or {TOTAL_DEVICES!r}, got {total!r}")


def audience_by_source(customers: DataFrame, total: str = TOTAL_EVENTS) -> DataFrame:
    """Per day and K3: ``user_count`` distinct devices, ``total_count`` targeting rows with a session.

    ``total="devices"`` makes ``total_count`` repeat the distinct device count.
    """
    return customers.groupBy(DAY, *K3).agg(
        F.count_distinct("device_num").alias("user_count"), _total(total).alias("total_count")
    ).select(*K3, "user_count", "total_count", DAY)


def audience_by_segment(customers: DataFrame, total: str = TOTAL_EVENTS) -> DataFrame:
    """The audience measures per day and K6, open age bands, no subtotals."""
    banded = customers.withColumn("age_range", age_band_open(F.col("age")))
    return banded.groupBy(DAY, *K6).agg(
        F.count_distinct("device_num").alias("user_count"), _total(total).alias("total_count")
    ).select(*K6, "user_count", "total_count", DAY)


# Rows that a task expands at once.  Each becomes up to 32 cells, which should fit its memory.
_ROWS_PER_TASK = 30_000
# Parts of a day's devices; a device's rows are all in one part.
_DEVICE_PARTS = 1024


def _per_device(rows: DataFrame, dims: Sequence[str], *measures: Column) -> DataFrame:
    """One row per day, cell and device, before the cube multiplies rows."""
    return rows.groupBy(DAY, *dims, "device_num").agg(*measures)


def _every_subset(rows: DataFrame, dims: Sequence[str], flags: Sequence[str], sums: Sequence[str], n_rows: int) -> DataFrame:
    """Measures of every subset of ``dims`` per day, with ``grouping_id``.

    Each of ``flags`` (0 or 1) counts the devices that have it anywhere in the cell; it is 0
    where the device is NULL.  Each of ``sums`` is added up.  ``n_rows`` is about the number
    of rows, from which that of the tasks follows.

    The last dimension is the finest.  Rows that share it and the day are dealt to one task,
    which finishes all subsets with that dimension, so their many cells are never
    shuffled.  The other subsets have few cells; their rows are dealt by device, and each
    task passes on sums.  Each task ends with the cells of few days, so the result can be
    stored by day as it lies.
    """
    *coarse, finest = dims
    tasks = n_rows // _ROWS_PER_TASK + 1
    fine = _subsets(rows.repartitionByRange(tasks, DAY, finest), coarse, [finest], flags, sums, 0)
    part = F.pmod(F.xxhash64("device_num"), F.lit(_DEVICE_PARTS))
    parts = rows.drop(finest).withColumn("__part", part).repartition(DAY, "__part")
    rest = _subsets(parts, coarse, ["__part"], flags, sums, 1).groupBy(DAY, "grouping_id", *coarse).agg(
        *[F.sum(m).alias(m) for m in [*flags, *sums]]
    )
    rest = rest.withColumn(finest, F.lit(None).cast(rows.schema[finest].dataType))
    return fine.unionByName(rest.hint("rebalance", DAY))


def _subsets(
    rows: DataFrame, dims: Sequence[str], fixed: Sequence[str], flags: Sequence[str], sums: Sequence[str], last_bit: int
) -> DataFrame:
    """Measures of every subset of ``dims`` within each day and ``fixed``, by which the rows are already dealt.

    A device with one cell there counts once in each subset, so only devices with several
    cells have to be told apart after the rows are multiplied.
    """
    within = [DAY, *fixed]
    devices = _per_device(rows, [*fixed, *dims], *[F.max(f).alias(f) for f in flags], *[F.sum(s).alias(s) for s in sums])
    cells = F.count(F.lit(1)).over(Window.partitionBy(*within, "device_num"))
    ids = [mask * 2 + last_bit for mask in range(1 << len(dims))]
    expanded = devices.withColumn("__device", F.when(cells > 1, F.col("device_num"))).select(
        *within, *dims, "__device", *flags, *sums, F.explode(F.array(*[F.lit(i).cast("long") for i in ids])).alias("grouping_id")
    )
    kept = {
        d: F.when(F.col("grouping_id").bitwiseAND(F.lit(1 << (len(dims) - i))) == 0, F.col(d)) for i, d in enumerate(dims)
    }
    counts = [F.sum(m).alias(m) for m in [*flags, *sums]]
    told_apart = expanded.withColumns(kept).groupBy(*within, "grouping_id", *dims, "__device").agg(*counts)
    once = {f: F.when(F.col("__device").isNull(), F.col(f)).otherwise(F.least(F.col(f), F.lit(1))) for f in flags}
    return told_apart.withColumns(once).groupBy(*within, "grouping_id", *dims).agg(*counts)


def audience_cube(customers: DataFrame, dims: Sequence[str] = tuple(K6), total: str = TOTAL_EVENTS) -> DataFrame:
    """Audience measures over every subset of ``dims`` (strict age bands), per day.

    ``grouping_id`` (Spark's bit order: 1 marks a rolled-up dimension) tells a
    subtotal from a cell whose dimension is really NULL.
    """
    dims = list(dims)
    _total(total)
    rows = customers.withColumn("age_range", age_band(F.col("age"))).select(
        DAY, *dims, "device_num", F.col("device_num").isNotNull().cast("int").alias("__devices"),
        F.col("release_session").isNotNull().cast("int").alias("__n"),
    )
    # Both parts of the cube use this result's shuffle, so the customers are read once.
    devices = _per_device(rows, dims, F.max("__devices").alias("__devices"), F.sum("__n").alias("__n"))
    cube = _every_subset(devices, dims, ["__devices"], ["__n"], customers.count())
    total_col = F.col("__n") if total == TOTAL_EVENTS else F.col("__devices")
    return cube.select(
        *dims, F.col("__devices").alias("user_count"), total_col.alias("total_count"), "grouping_id", DAY
    )


def attach_audience(
    facts: DataFrame, audience: DataFrame, keys: Sequence[str] = tuple(K3), map_side_rows: int = 0
) -> DataFrame:
    """Inner join that adds ``user_count``; rows with a NULL key or no audience drop out.

    With ``map_side_rows`` the audience is computed first and counted.  If it has at most
    so many rows, every task gets all of it and the facts aren't shuffled.  That suits
    single events, of which one source may hold a third.  A larger audience is joined by
    shuffles on both sides, where Spark can split a hot source's facts.

    Without it nothing runs until the result is used.  AQE may then broadcast a K3 audience,
    which has one row per day and source, channel and device type, once it has measured
    it; finer audiences grow with the data and are always joined by sort-merge.
    """
    side = audience.select(DAY, *keys, "user_count")
    if map_side_rows:
        side = side.persist()
        if side.count() <= map_side_rows:
            return facts.join(F.broadcast(side), [DAY, *keys], "inner")
        # A key that the audience isn't grouped by yet makes both inputs of the join shuffles.
        cell = F.xxhash64(DAY, *keys)
        joined = facts.withColumn("__cell", cell).join(side.withColumn("__cell", cell).hint("merge"), ["__cell", DAY, *keys], "inner")
        return joined.drop("__cell")
    if set(keys) - set(K3):
        side = side.hint("merge")
    return facts.join(side, [DAY, *keys], "inner")


def _reach(exposures: DataFrame, keys: Sequence[str]) -> DataFrame:
    return exposures.groupBy(DAY, *keys).agg(F.count_distinct("device_num").alias("exposure_count"))


def _rate(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "exposure_rates", F.try_divide(F.col("exposure_count").cast("double"), F.col("user_count").cast("double"))
    )


def exposure_by_source(exposures: DataFrame, audience: DataFrame) -> DataFrame:
    """Per day and K3: distinct exposed devices and their share of the K3 audience.

    ``audience`` is :func:`audience_by_source` output.  The rate is not capped
    at 1, since an impression's device need not be among the targeted ones.
    """
    joined = attach_audience(_reach(exposures, K3), audience, K3)
    return _rate(joined).select(*K3, "exposure_count", "exposure_rates", DAY)


def exposure_by_segment(exposures: DataFrame, audience: DataFrame) -> DataFrame:
    """Reach and rate per day and K6 (open age bands) against :func:`audience_by_segment`."""
    banded = exposures.withColumn("age_range", age_band_open(F.col("age")))
    joined = attach_audience(_reach(banded, K6), audience, K6)
    return _rate(joined).select(*K6, "exposure_count", "exposure_rates", DAY)


# Bits that tell which stages a device was seen at.
_TARGETED, _SHOWN = 1, 2


def exposure_cube(events: DataFrame, dims: Sequence[str] = tuple(K6)) -> DataFrame:
    """Reach and rate over every subset of ``dims`` (strict age bands), per day.

    ``events`` holds targeting events and impressions with their profiles.  Only
    impressions whose day and K3 have a targeting audience count.  Each cell's rate
    divides by its distinct targeted devices; without any the rate is NULL.  ``dims``
    includes K3.

    The events are read and collapsed to devices once.  The K3 cells with an audience
    are found in that result, whose shuffle Spark then uses for both inputs of the join.
    """
    dims = list(dims)
    banded = events.withColumn("age_range", age_band(F.col("age")))
    stage = F.when(F.col("release_status") == STATUS_TARGETED, _TARGETED).when(
        F.col("release_status") == STATUS_EXPOSURE, _SHOWN
    )
    devices = _per_device(banded, dims, F.bit_or(stage).alias("__stages"))
    cells = devices.groupBy(*[F.col(c).alias(f"__{c}") for c in [DAY, *K3]]).agg(
        F.max(F.col("__stages").bitwiseAND(_TARGETED)).alias("__audience")
    )
    same_cell = F.lit(True)
    for c in [DAY, *K3]:
        same_cell = same_cell & F.col(c).eqNullSafe(F.col(f"__{c}"))
    counts = (F.col("__audience") == _TARGETED) & F.concat(*K3).isNotNull()
    known = F.col("device_num").isNotNull()
    targeted = F.col("__stages").bitwiseAND(_TARGETED) > 0
    shown = counts & (F.col("__stages").bitwiseAND(_SHOWN) > 0)
    rows = devices.join(cells, same_cell).select(
        DAY, *dims, "device_num",
        *[F.coalesce(c, F.lit(False)).cast("int").alias(name) for name, c in
          {"user_count": known & targeted, "exposure_count": known & shown, "__reached": shown}.items()],
    )
    cube = _every_subset(rows, dims, ["user_count", "exposure_count"], ["__reached"], events.count()).where("__reached > 0")
    return _rate(cube).select(*dims, "exposure_count", "exposure_rates", "grouping_id", DAY)


def funnel_by_source(log: DataFrame) -> DataFrame:
    """Per day and source: distinct devices at each funnel step, and each step's share of the one before.

    Every step counts its own devices, whether or not they were seen at an earlier
    step, so a rate can exceed 1; it is NULL where the step before has no device.
    """
    steps = list(FUNNEL_STEPS)
    reached = [F.max((F.col("release_status") == code).cast("long")).alias(step) for step, code in FUNNEL_STEPS.items()]
    devices = (
        log.where(F.col("release_status").isin(list(FUNNEL_STEPS.values())) & F.col("device_num").isNotNull())
        .groupBy(DAY, "sources", "device_num").agg(*reached)
        .groupBy(DAY, "sources").agg(*[F.sum(step).alias(f"{step}_devices") for step in steps])
    )
    rates = [
        F.try_divide(F.col(f"{step}_devices").cast("double"), F.col(f"{before}_devices").cast("double"))
        .alias(f"{step}_rate")
        for before, step in zip(steps, steps[1:])
    ]
    return devices.select("sources", *[f"{step}_devices" for step in steps], *rates, DAY)


# Platform label of each known device_type code; any other code is 'other'.
PLATFORM_LABELS = {"1": "android", "2": "iOS"}


def platform_label(device_type: str | Column) -> Column:
    """'android' for 1, 'iOS' for 2, 'other' for anything else."""
    c = F.col(device_type) if isinstance(device_type, str) else device_type
    label = None
    for code, name in PLATFORM_LABELS.items():
        label = F.when(c == code, name) if label is None else label.when(c == code, name)
    return label.otherwise("other")


def registrations_by_platform(users: DataFrame, cumulative: bool = False) -> DataFrame:
    """Registrations per day and raw (device_type, sources, channels), labelled by platform.

    Unknown device types keep their own rows, so two of them give two
    ``other`` rows.  ``cumulative=True`` counts everything up to each day,
    with a row on every day from a group's first registration to the last day
    present in the input.
    """
    keys = ["device_type", "sources", "channels"]
    daily = users.groupBy(DAY, *keys).agg(F.count(F.lit(1)).alias("register_count"))
    if cumulative:
        daily = _running_totals(daily, keys, "register_count", daily.agg(F.max(DAY)).scalar())
    return daily.select(
        platform_label("device_type").alias("platform"), "sources", "channels", "register_count", DAY
    )


def registrations_to_date(users: DataFrame, before: DataFrame, first: str, last: str) -> DataFrame:
    """Registrations up to each day from ``first`` to ``last``, continued from the totals of an earlier day.

    ``before`` has this function's result for one earlier day, or no rows; ``users`` has the
    registrations since.  So a new day costs its own registrations and one row for each
    group, however long the history is.
    """
    keys = ["device_type", "sources", "channels"]
    counts = users.groupBy(DAY, *keys).agg(F.count(F.lit(1)).alias("register_count"))
    opening = before.select(F.lit(first).alias(DAY), *keys, "register_count")
    moves = counts.unionByName(opening).groupBy(DAY, *keys).agg(F.sum("register_count").alias("register_count"))
    return _running_totals(moves, keys, "register_count", F.lit(last)).select(
        platform_label("device_type").alias("platform"), *keys, "register_count", DAY
    )


def _running_totals(daily: DataFrame, keys: Sequence[str], measure: str, last_day: Column) -> DataFrame:
    """Fill every calendar day from a group's first day to ``last_day`` with a running sum.

    Groups are already one row per day, so each window partition holds at
    most one row per calendar day, however many events the group had.
    """
    first, last = (F.to_date(F.col(c), "yyyyMMdd") for c in ("__first", "__last"))
    spine = (
        daily.groupBy(*keys).agg(F.min(DAY).alias("__first"))
        .withColumn("__last", last_day)
        .select(*keys, F.explode(F.sequence(first, last)).alias("__d"))
        .select(*keys, F.date_format("__d", "yyyyMMdd").alias(DAY))
    )
    right = daily.select(*[F.col(c).alias(f"__r_{c}") for c in [DAY, *keys]], F.col(measure).alias("__m"))
    cond = spine[DAY] == right[f"__r_{DAY}"]
    for k in keys:
        cond = cond & spine[k].eqNullSafe(right[f"__r_{k}"])
    filled = spine.join(right, cond, "left")
    w = Window.partitionBy(*keys).orderBy(DAY).rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(*keys, DAY, F.sum(F.coalesce(F.col("__m"), F.lit(0))).over(w).cast("long").alias(measure))
