"""Writes keep other days, clear emptied days, and reruns are idempotent."""

from __future__ import annotations

import time
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from adfunnel.operators import conform, detail, marts
from adfunnel.plans import pipelines
from adfunnel.sources import warehouse as W
from rows import log_rows, payload

PROFILE = payload(idcard="000000199003071234", area_code="110105")


@pytest.fixture
def wh(spark, scratch_root):
    return W.create_warehouse(spark, scratch_root, prefix=f"t{uuid.uuid4().hex[:8]}_")


def _log(spark, days_devices):
    rows = []
    for day, devices in days_devices.items():
        for i, d in enumerate(devices):
            rows.append({"release_session": f"{day}-{i}", "release_status": "01", "device_num": d,
                         "exts": PROFILE, "bdp_day": day})
    return log_rows(spark, rows)


def _days(df):
    return sorted(r[0] for r in df.groupBy("bdp_day").count().select("bdp_day").collect())


def test_overwrite_keeps_other_days(spark, wh):
    table = wh.table("customers")
    W.overwrite_partitions(detail.customer_detail(_log(spark, {"20240301": ["a"], "20240302": ["b"]})), table)
    W.overwrite_partitions(detail.customer_detail(_log(spark, {"20240302": ["c", "d"]})), table)
    stored = wh.read(table)
    assert _days(stored) == ["20240301", "20240302"]
    assert sorted(r["device_num"] for r in stored.collect()) == ["a", "c", "d"]


def test_replace_day_with_empty_rows_clears_it(spark, wh):
    table = wh.table("customers")
    W.overwrite_partitions(detail.customer_detail(_log(spark, {"20240301": ["a"], "20240302": ["b"]})), table)
    other = detail.customer_detail(_log(spark, {"20240301": ["x"]}))
    before = spark.read.table(table).count()
    with pytest.raises(Exception, match="20240301"):
        W.replace_day(other, table, "20240302")
    assert spark.read.table(table).count() == before
    W.replace_day(other.limit(0), table, "20240302")
    assert _days(wh.read(table)) == ["20240301"]


def test_append_twice_stores_twice(spark, wh):
    table = wh.table("customers")
    rows = detail.customer_detail(_log(spark, {"20240301": ["a"]}))
    W.append_partitions(rows, table)
    W.append_partitions(rows, table)
    assert wh.read(table).count() == 2


def test_writes_match_columns_by_name(spark, wh):
    table = wh.table("customers")
    rows = detail.customer_detail(_log(spark, {"20240301": ["a"]}))
    shuffled = rows.select(*reversed(rows.columns))
    W.overwrite_partitions(shuffled, table)
    assert wh.read(table).first()["device_num"] == "a"


def test_backfill_clears_days_whose_input_vanished(spark, wh):
    pipelines.load_log(wh, _log(spark, {"20240301": ["a"], "20240302": ["b"]}))
    pipelines.backfill(wh, "customer", "20240301", "20240302")
    assert _days(wh.read("customers")) == ["20240301", "20240302"]
    W.clear_days(spark, wh.table(pipelines.RAW_LOG), ["20240302"])
    cleared = pipelines.backfill(wh, "customer", "20240301", "20240302")
    assert cleared["funnel_detail.customers"] == ["20240302"]
    assert _days(wh.read("customers")) == ["20240301"]


def test_cleared_days_do_not_come_back(spark, wh):
    table = wh.table("customers")
    W.overwrite_partitions(detail.customer_detail(_log(spark, {"20240301": ["a"], "20240302": ["b"]})), table)
    W.clear_days(spark, table, ["20240302", "20240303"])
    W.create_warehouse(spark, wh.root, wh.prefix)
    assert _days(wh.read("customers")) == ["20240301"]


def test_rows_of_other_days_fail_the_write_and_change_nothing(spark, wh):
    table = wh.table("customers")
    W.overwrite_partitions(detail.customer_detail(_log(spark, {"20240301": ["a"], "20240302": ["b"]})), table)
    with pytest.raises(Exception, match="isn't among those to replace: 20240302"):
        W.publish_days(
            detail.customer_detail(_log(spark, {"20240301": ["x"], "20240302": ["y"]})), table, ["20240301"]
        )
    assert sorted(r["device_num"] for r in wh.read("customers").collect()) == ["a", "b"]


def test_a_landed_log_is_stored_once(spark, wh, scratch_root):
    _log(spark, {"20240301": ["a"], "20240303": ["b"]}).write.parquet(f"{scratch_root}/one")
    _log(spark, {"20240303": ["c"]}).write.parquet(f"{scratch_root}/two")
    one, two = (spark.read.parquet(f"{scratch_root}/{name}") for name in ("one", "two"))

    def files():
        return set(wh.read("session_log").inputFiles())

    assert pipelines.load_landed_log(wh, one) == ["20240301", "20240302", "20240303"]
    before = files()
    pipelines.load_landed_log(wh, one)
    assert files() == before
    assert pipelines.load_landed_log(wh, two) == ["20240303"]
    assert sorted(r["device_num"] for r in wh.read("session_log").collect()) == ["a", "c"]
    pipelines.load_landed_log(wh, one)
    assert sorted(r["device_num"] for r in wh.read("session_log").collect()) == ["a", "b"]


def test_a_run_that_dies_before_publishing_leaves_the_old_day(spark, wh, monkeypatch):
    table = wh.table("customers")
    W.overwrite_partitions(detail.customer_detail(_log(spark, {"20240301": ["a"], "20240302": ["b"]})), table)

    def dies(*args):
        raise KeyboardInterrupt

    for step in ("_write_log", "_publish"):
        with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
            patched.setattr(W, step, dies)
            W.publish_days(detail.customer_detail(_log(spark, {"20240301": ["x"]})), table, ["20240301", "20240302"])
        assert sorted(r["device_num"] for r in wh.read("customers").collect()) == ["a", "b"]


def test_a_new_catalog_finds_the_published_days(spark, wh, monkeypatch):
    table = wh.table("customers")
    for devices in ({"20240301": ["a"], "20240302": ["b"], "20240303": ["c"]}, {"20240302": ["d"]}):
        W.overwrite_partitions(detail.customer_detail(_log(spark, devices)), table)
    W.clear_days(spark, table, ["20240303"])
    # A run that dies after its log entry has published the day for every new catalog.
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(W, "_switch_days", lambda *args: (_ for _ in ()).throw(KeyboardInterrupt))
        W.replace_day(detail.customer_detail(_log(spark, {"20240301": ["e"]})), table, "20240301")
    assert sorted(r["device_num"] for r in wh.read("customers").collect()) == ["a", "d"]
    spark.sql(f"DROP TABLE {table}")
    W.create_warehouse(spark, wh.root, wh.prefix)
    assert sorted(r["device_num"] for r in wh.read("customers").collect()) == ["d", "e"]
    left = [r["path"].rpartition("=")[2] for r in W.superseded_folders(spark, table).collect()]
    assert sorted(left) == ["20240301", "20240302", "20240303"]


def test_days_can_be_replaced_by_what_is_read_from_them(spark, wh):
    table = wh.table("customers")
    W.overwrite_partitions(detail.customer_detail(_log(spark, {"20240301": ["a", "b"]})), table)
    W.overwrite_partitions(wh.read("customers").where("device_num = 'a'"), table)
    W.append_partitions(wh.read("customers"), table)
    assert [r["device_num"] for r in wh.read("customers").collect()] == ["a", "a"]


def test_backfill_is_idempotent(spark, wh):
    pipelines.load_log(wh, _log(spark, {"20240301": ["a", "b"], "20240302": ["b"]}))
    for _ in range(2):
        pipelines.backfill(wh, "customer", "20240301", "20240302")
        pipelines.backfill(wh, "customer_marts", "20240301", "20240302")
    assert wh.read("customers").count() == 3
    assert sorted((r["bdp_day"], r["user_count"]) for r in wh.read("audience_by_source").collect()) == [
        ("20240301", 2), ("20240302", 1)]


def test_only_days_with_changed_inputs_are_computed_again(spark, wh):
    pipelines.load_log(wh, _log(spark, {"20240301": ["a"], "20240303": ["b"]}))

    def refreshed():
        before = W.day_states(wh)
        for subject in ("customer", "register", "customer_marts"):
            pipelines.backfill(wh, subject, "20240301", "20240303", changed_only=True)
        return {(table, day) for table, days in W.day_states(wh).items() for day in days if before.get(table, {}).get(day) != days[day]}

    tables = ["customers", "registrations", "registered_users", "audience_by_source", "audience_by_segment", "audience_cube"]
    assert refreshed() == {(table, day) for table in tables for day in ("20240301", "20240302", "20240303")}
    assert refreshed() == set()
    pipelines.merge_log(wh, _log(spark, {"20240303": ["c"]}).withColumn("release_req_id", F.lit("late")), ["20240303"])
    assert refreshed() == {(table, "20240303") for table in tables}
    assert {(r["bdp_day"], r["user_count"]) for r in wh.read("audience_by_source").collect()} == {("20240301", 1), ("20240303", 2)}
    W.append_partitions(wh.read("customers").where("bdp_day = '20240301'"), wh.table("customers"))
    assert refreshed() == {(table, "20240301") for table in tables if table == "customers" or table.startswith("audience")}


def test_registration_totals_continue_and_take_late_rows(spark, wh):
    def register(day, sources, phones):
        return log_rows(spark, [
            {"release_status": "06", "sources": s, "release_req_id": f"{day}{p}", "exts": payload(user_register=p), "bdp_day": day}
            for s in sources for p in phones
        ])

    def refresh(begin, end):
        for subject in ("register", "register_marts"):
            pipelines.backfill(wh, subject, begin, end)
        totals = wh.read("registrations_to_date").select("bdp_day", "sources", "register_count").collect()
        recount = marts.registrations_by_platform(wh.read("registered_users"), cumulative=True)
        assert sorted(totals) == sorted(recount.select("bdp_day", "sources", "register_count").collect())
        return {(r["bdp_day"], r["sources"]): r["register_count"] for r in totals}

    pipelines.load_log(wh, register("20240228", ["a"], "12").unionByName(register("20240301", ["a", "b"], "3")))
    assert refresh("20240228", "20240301") == {
        ("20240228", "a"): 2, ("20240229", "a"): 2, ("20240301", "a"): 3, ("20240301", "b"): 1}
    # A day that skips one, then a late row for a day that is stored.
    pipelines.load_log(wh, register("20240303", ["b"], "45"))
    assert refresh("20240303", "20240303")["20240303", "b"] == 3
    pipelines.merge_log(wh, register("20240229", ["c"], "6"), ["20240229"])
    assert refresh("20240229", "20240229")["20240303", "c"] == 1


def test_recent_days_cross_month_and_leap_day():
    assert pipelines.recent_days("20240301", 2) == ["20240228", "20240229", "20240301"]


def test_day_ranges_are_inclusive_and_validated():
    assert pipelines.days_between("20240301", "20240301") == ["20240301"]
    with pytest.raises(ValueError):
        pipelines.days_between("20240302", "20240301")
    with pytest.raises(ValueError):
        pipelines.days_between("2024-03-01", "20240301")


def test_split_stages_feeds_every_detail_table(spark, wh):
    rows = [
        {"release_session": "a", "release_status": "01", "exts": PROFILE},
        {"release_session": "a", "release_status": "03", "exts": PROFILE},
        {"release_session": "a", "release_status": "02",
         "exts": payload(bidding_type="PMP", bidding_status="01", bidding_price="5")},
        {"release_session": "a", "release_status": "06", "exts": payload(user_register="13800000000")},
    ]
    pipelines.load_log(wh, log_rows(spark, rows))
    pipelines.split_stages(wh, ["20240301"])
    for table in ["customers", "exposures", "shows", "bids",
                  "registrations", "registered_users"]:
        assert wh.read(table).count() == 1, table


def test_compact_partitions_limits_files_per_day(spark, wh):
    table = wh.table("customers")
    rows = detail.customer_detail(_log(spark, {"20240301": list("abcdefgh"), "20240302": list("ijkl")}))
    W.overwrite_partitions(conform.compact_partitions(rows.repartition(8), files_per_day=2), table, rebalance=False)
    files = wh.read(table).select(F.input_file_name().alias("f"), "bdp_day").distinct()
    per_day = {r["bdp_day"]: r["count"] for r in files.groupBy("bdp_day").count().collect()}
    assert all(n <= 2 for n in per_day.values()) and wh.read(table).count() == 12


def test_snapshot_overwrite_and_append(spark, scratch_root):
    db = f"t{uuid.uuid4().hex[:8]}_snap"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch_root}/{db}.db'")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    target, path = f"{db}.t", f"{scratch_root}/{db}.db/t"
    W.snapshot_table(df, target, "overwrite", path=path)
    W.snapshot_table(df, target, "overwrite", path=path)
    assert spark.read.table(target).count() == 2
    W.snapshot_table(df, target, "append", path=path)
    assert spark.read.table(target).count() == 4
    with pytest.raises(ValueError):
        W.snapshot_table(df, target, "merge")


def test_conform_table_adds_casts_and_orders(spark):
    df = spark.createDataFrame([("x", 1, "20240301")], "b string, a int, bdp_day string")
    out = conform.conform_table(df, add=[("c", "bigint")], sort_names=True)
    assert out.columns == ["a", "b", "c", "bdp_day"]
    typed = conform.conform_table(df, schema="a bigint, b string, d string, bdp_day string")
    assert typed.dtypes == [("a", "bigint"), ("b", "string"), ("d", "string"), ("bdp_day", "string")]


def test_backfill_stores_the_variant_asked_for(spark, wh):
    day = "20240301"
    own = payload(idcard="000000199003071234", area_code="310101")
    pipelines.load_log(wh, log_rows(spark, [
        {"exts": PROFILE, "device_num": "a"}, {"exts": PROFILE, "device_num": "a", "ct": 1},
        {"release_status": "03", "exts": own},
    ]))

    def stored():
        audience = wh.read("audience_by_source").first()
        return wh.read("exposures").first()["area_code"], audience["user_count"], audience["total_count"]

    subjects = ["customer", "exposure", "customer_marts"]
    for subject in subjects:
        pipelines.backfill(wh, subject, day, day)
    assert stored() == ("310101", 1, 2)
    for subject in subjects:  # the log is the same, but the tables are asked for in another way
        pipelines.backfill(wh, subject, day, day, changed_only=True, variants=["session_profile", "device_totals"])
    assert stored() == ("110105", 1, 1)
    with pytest.raises(KeyError):
        pipelines.backfill(wh, "exposure", day, day, variants=["no such variant"])


def _shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {file for folder in folders for file in Path(folder).rglob("shuffle_*.data")}


def test_writes_leave_no_shuffle_files(spark, wh):
    rows = detail.customer_detail(_log(spark, {"20240301": ["a", "b"], "20240302": ["c"]}))
    before = _shuffle_files(spark)
    W.overwrite_partitions(rows, wh.table("customers"))
    until = time.time() + 20
    while (left := _shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.2)
    assert not left
    assert wh.read("customers").count() == 3


def test_cubes_are_stored_in_few_files(spark, wh):
    days = [f"202403{day:02d}" for day in range(1, 11)]
    pipelines.load_log(wh, _log(spark, {day: [f"{day}-{i}" for i in range(20)] for day in days}))
    for subject in ("customer", "customer_marts"):
        pipelines.backfill_days(wh, subject, days)
    cube = wh.read("audience_cube")
    assert _days(cube) == days
    assert [r[0] for r in cube.where("grouping_id = 63").select("user_count").collect()] == [20] * 10
    # One task holds all cells of the area codes here, and the others are gathered by day.
    assert len(cube.inputFiles()) <= 2 * len(days)
