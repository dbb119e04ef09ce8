"""Plan shape: filters reach the scan, no Python evaluation, no cartesian products."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

import pytest

from adfunnel.operators import detail, marts
from adfunnel.plans import reports
from adfunnel.sources import warehouse as W
from adfunnel.sources.inputs import read_log
from rows import log_rows

REPORTS = sorted(p.stem for p in reports.SQL_DIR.glob("*.sql") if hasattr(reports, p.stem))
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian_operators(spark, sf001, name):
    plan = _plan(getattr(reports, name)(spark, sf001))
    assert not [op for op in FORBIDDEN if op in plan]


def test_stage_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(detail.customer_detail(read_log(spark, sf001)))
    assert "PushedFilters: [IsNotNull(release_status), EqualTo(release_status,01)]" in plan


def test_marts_read_only_needed_columns(spark, sf001):
    plan = _plan(reports.audience_by_source(spark, sf001))
    read_schema = plan.split("ReadSchema: ", 1)[1].split(">", 1)[0]
    assert "longitude" not in read_schema and "ct:" not in read_schema


def test_day_filter_prunes_partitions(spark, scratch_root, sf001):
    wh = W.create_warehouse(spark, scratch_root, prefix=f"p{uuid.uuid4().hex[:8]}_")
    table = wh.table("customers")
    W.overwrite_partitions(detail.customer_detail(read_log(spark, sf001)), table)
    plan = _plan(W.scan_table(spark, table, days=["20250601"]))
    assert "PartitionFilters: [isnotnull(bdp_day" in plan and "20250601" in plan.split("PartitionFilters", 1)[1]


def test_null_session_rows_spread_over_join_partitions(spark):
    from pyspark.sql import functions as F

    from adfunnel.operators.joins import left_join_spread_nulls

    left = spark.range(2000).select(
        F.lit("20240301").alias("bdp_day"), F.lit(None).cast("string").alias("release_session"),
        F.col("id").cast("string").alias("release_req_id"),
    )
    right = spark.createDataFrame([("20240301", "s1", "x")], "bdp_day string, release_session string, v string")
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = left_join_spread_nulls(left, right, "bdp_day", "release_session", ["release_req_id"])
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    assert sum(sizes) == 2000
    assert max(sizes) < 2000 * 0.5  # no single task holds the NULL-keyed rows
    assert joined.where(F.col("release_session").isNotNull() | F.col("v").isNotNull()).count() == 0


@contextmanager
def skewed_at_2kb(spark):
    """Spark splits partitions of a join from 2 KB on and never broadcasts."""
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2KB",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_hot_session_is_split_over_tasks(spark):
    hot = [{"release_session": "hot", "release_status": "03", "device_num": f"{i * 7919:x}"} for i in range(8000)]
    others = [{"release_session": f"s{i}", "release_status": s} for i in range(200) for s in ("01", "03")]
    log = log_rows(spark, hot + others).repartition(8)
    with skewed_at_2kb(spark):
        joined = detail.exposure_with_profile(log, detail.customer_detail(log))
        joined.collect()
        plan = _plan(joined)
    assert "SortMergeJoin(skew=true)" in plan


def test_impressions_meet_a_small_audience_without_a_shuffle(spark, sf001):
    joined = reports.attach_audience(spark, sf001)
    joined.collect()
    # What the audience itself was computed by stands below its in-memory table.
    facts = _plan(joined).split("== Initial Plan ==")[0].split("InMemoryTableScan")[0]
    assert "BroadcastHashJoin" in facts and "FileScan parquet" in facts and "hashpartitioning" not in facts


def test_hot_source_is_split_where_the_audience_is_large(spark):
    hot = [{"sources": "hot", "release_status": "03", "device_num": f"{i * 7919:x}"} for i in range(8000)]
    others = [{"sources": f"s{i}", "release_status": s} for i in range(200) for s in ("01", "03")]
    log = log_rows(spark, [*hot, *others, {"sources": "hot"}]).repartition(8)
    with skewed_at_2kb(spark):
        audience = marts.audience_by_source(detail.customer_detail(log))
        joined = marts.attach_audience(detail.show_detail(log), audience, map_side_rows=100)
        assert len(joined.collect()) == 8200
        plan = _plan(joined)
    assert "SortMergeJoin(skew=true)" in plan


@pytest.mark.parametrize("name", ["bidding_detail", "exposure_with_profile", "customer_exposure_trace",
                                  "exposure_by_segment"])
def test_growing_joins_never_broadcast_even_under_a_large_threshold(spark, sf001, name):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(1 << 30))
    try:
        plan = _plan(getattr(reports, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan
    # The only join allowed to broadcast is the semi join on the day's K3 cells, a set bounded by
    # configuration; every join whose sides grow with the data stays a sort-merge join.
    broadcasts = [line for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert all("LeftSemi" in line for line in broadcasts)


@pytest.mark.parametrize("name", ["audience_cube", "exposure_cube"])
def test_cubes_read_the_log_once(spark, sf001, name):
    cube = getattr(reports, name)(spark, sf001)
    cube.collect()
    final = _plan(cube).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert "isFinalPlan=true" in final


def test_reading_the_log_deals_rows_out_only_when_asked(spark, sf001):
    assert "RoundRobinPartitioning" not in _plan(read_log(spark, sf001))
    assert "RoundRobinPartitioning" in _plan(read_log(spark, sf001, partitions=5))
