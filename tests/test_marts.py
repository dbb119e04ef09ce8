"""Marts and cubes on hand-built audiences, and properties on the real tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from adfunnel.operators import audit, detail, marts
from adfunnel.plans import reports
from adfunnel.sources.inputs import read_log
from rows import log_rows, payload

PROFILE = payload(idcard="000000199003071234", area_code="110105")


def _targets(spark, devices, status="01", **extra):
    return [{"release_session": f"{status}-{i}", "release_status": status, "device_num": d, "exts": PROFILE, **extra}
            for i, d in enumerate(devices)]


def test_audience_and_reach(spark):
    log = log_rows(spark, _targets(spark, ["a", "a", "b"]) + _targets(spark, ["a", "a"], status="03"))
    customers = detail.customer_detail(log)
    a1 = marts.audience_by_source(customers).first()
    assert (a1["user_count"], a1["total_count"]) == (2, 3)
    a1d = marts.audience_by_source(customers, total="devices").first()
    assert (a1d["user_count"], a1d["total_count"]) == (2, 2)
    a4 = marts.exposure_by_source(detail.exposure_detail(log), marts.audience_by_source(customers)).first()
    assert (a4["exposure_count"], a4["exposure_rates"]) == (1, 0.5)


def test_rate_is_not_capped(spark):
    log = log_rows(spark, _targets(spark, ["a"]) + _targets(spark, ["a", "b"], status="03"))
    customers = detail.customer_detail(log)
    a4 = marts.exposure_by_source(detail.exposure_detail(log), marts.audience_by_source(customers)).first()
    assert a4["exposure_rates"] == 2.0


def test_impressions_without_audience_drop_out(spark):
    log = log_rows(spark, _targets(spark, ["a"]) + [
        {"release_session": "x", "release_status": "03", "device_num": "z", "sources": None, "exts": PROFILE},
        {"release_session": "y", "release_status": "03", "device_num": "z", "sources": "other", "exts": PROFILE},
    ])
    customers, exposures = detail.customer_detail(log), detail.exposure_detail(log)
    assert marts.exposure_by_source(exposures, marts.audience_by_source(customers)).count() == 0
    assert marts.exposure_cube(customers.unionByName(exposures)).count() == 0


def test_cube_total_counts_a_device_once(spark):
    log = log_rows(spark, _targets(spark, ["a"], sources="s1") + _targets(spark, ["a"], sources="s2"))
    cube = marts.audience_cube(detail.customer_detail(log))
    total = cube.where(F.col("grouping_id") == 63).collect()
    assert [(r["user_count"], r["total_count"]) for r in total] == [(1, 2)]


def test_null_gender_keeps_64_distinct_cells(spark):
    odd_id = payload(idcard="00000019900307123X", area_code="110105")
    log = log_rows(spark, [{"release_status": "01", "exts": odd_id}])
    cube = marts.audience_cube(detail.customer_detail(log))
    assert cube.count() == 64
    assert cube.select("grouping_id").distinct().count() == 64


def test_exposure_cube_rates_match_audience_cells(spark):
    log = log_rows(spark, _targets(spark, ["a", "b"]) + _targets(spark, ["a"], status="03"))
    customers, exposures = detail.customer_detail(log), detail.exposure_detail(log)
    cube = marts.exposure_cube(customers.unionByName(exposures))
    assert cube.count() == 64
    assert {r["exposure_rates"] for r in cube.collect()} == {0.5}
    audience = {r["grouping_id"]: r["user_count"] for r in marts.audience_cube(customers).collect()}
    assert all(r["exposure_count"] / audience[r["grouping_id"]] == r["exposure_rates"] for r in cube.collect())


def test_platform_labels(spark):
    users = spark.createDataFrame([(t, "s", "c", "20240301") for t in ["1", "2", "8", "9"]],
                                  "device_type string, sources string, channels string, bdp_day string")
    got = sorted(r["platform"] for r in marts.registrations_by_platform(users).collect())
    assert got == ["android", "iOS", "other", "other"]


def test_cumulative_registrations_fill_days(spark):
    users = spark.createDataFrame(
        [("1", "s", "c", "20240301"), ("1", "s", "c", "20240303"), ("2", None, "c", "20240302")],
        "device_type string, sources string, channels string, bdp_day string",
    )
    got = sorted((r["platform"], r["bdp_day"], r["register_count"])
                 for r in marts.registrations_by_platform(users, cumulative=True).collect())
    assert got == [("android", "20240301", 1), ("android", "20240302", 1), ("android", "20240303", 2),
                   ("iOS", "20240302", 1), ("iOS", "20240303", 1)]


def test_key_conflict_audit_orders_by_distinct_values(spark):
    # Made-up staff records.
    df = spark.createDataFrame([("E1", "Ann"), ("E1", "ann"), ("E1", None), ("E2", "Bo"), ("E2", "Bo")],
                               "snum string, name string")
    rows = audit.key_conflict_audit(df, "snum", "name").collect()
    assert [(r["snum"], r["name_count"], r["record_count"]) for r in rows] == [("E1", 2, 2), ("E2", 1, 2)]


def test_top_rows_breaks_ties_deterministically(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c")], "n int, k string")
    assert [tuple(r) for r in audit.top_rows(df, [F.col("n").desc()], n=2).collect()] == [(2, "c"), (1, "a")]


def test_cube_k3_slice_equals_audience_by_source(spark, sf001):
    customers = detail.customer_detail(read_log(spark, sf001))
    k3 = marts.audience_cube(customers).where(F.col("grouping_id") == 7).select(
        "sources", "channels", "device_type", "user_count", "total_count", "bdp_day")
    flat = marts.audience_by_source(customers)
    assert k3.exceptAll(flat).count() == 0 and flat.exceptAll(k3).count() == 0


def test_user_count_never_exceeds_total_when_sessions_are_present(spark, sf001):
    customers = detail.customer_detail(read_log(spark, sf001)).where(F.col("release_session").isNotNull())
    a1 = marts.audience_by_source(customers)
    assert a1.where(F.col("user_count") > F.col("total_count")).count() == 0


def test_multi_day_run_equals_union_of_single_days(spark, sf001):
    log = read_log(spark, sf001)
    days = [r[0] for r in log.select("bdp_day").distinct().orderBy("bdp_day").limit(3).collect()]
    whole = marts.audience_by_source(detail.customer_detail(log, days=days))
    parts = None
    for day in days:
        one = marts.audience_by_source(detail.customer_detail(log, days=[day]))
        parts = one if parts is None else parts.unionByName(one)
    assert whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0


def test_distinct_settlement_is_distinct_of_all(spark, sf001):
    u1, u2 = reports.bidding_detail(spark, sf001), reports.bidding_detail_distinct(spark, sf001)
    assert u1.distinct().exceptAll(u2).count() == 0 and u2.exceptAll(u1.distinct()).count() == 0


def test_audience_cube_shuffles_rows_before_they_are_multiplied(spark, capsys):
    _finest_cells_stay_in_their_task(marts.audience_cube(detail.customer_detail(log_rows(spark, _targets(spark, ["a", "b"])))), capsys)


def _finest_cells_stay_in_their_task(cube, capsys):
    capsys.readouterr()
    cube.explain()
    above, multiplied, _ = capsys.readouterr().out.partition("Generate explode")
    assert multiplied and "Exchange" not in above


def test_exposure_cube_shuffles_rows_before_they_are_multiplied(spark, capsys):
    log = log_rows(spark, _targets(spark, ["a", "b"]) + _targets(spark, ["a"], status="03"))
    _finest_cells_stay_in_their_task(marts.exposure_cube(detail.profiled_events(log)), capsys)
