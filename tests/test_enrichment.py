"""Column-level enrichment on hand-built rows, boundaries included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adfunnel.functions import demographics, eventtime, identifiers, payload, scoring


def _ids(spark, ids, day="20240601"):
    return spark.createDataFrame([(i, day) for i in ids], "idcard string, bdp_day string")


def test_age_gender_and_bands_as_of_2024(spark):
    # Made-up id numbers covering the id shapes the log carries.
    cases = {
        "000000199003071234": (34, "1", "3", "3"),
        " 00000019900307122x": (34, "0", "3", "3"),
        "000000202401011235": (0, "1", "", "1"),
        "000000192301011235": (101, "1", "", "5"),
        "000000900307123": (34, "1", "3", "3"),
        "000000203001011235": (None, "1", "", "5"),
        "000000199013451225": (None, "0", "", "5"),
        "abc": (None, None, "", "5"),
        None: (None, None, "", "5"),
    }
    df = demographics.add_demographics(_ids(spark, list(cases)))
    df = df.withColumn("strict", demographics.age_band(F.col("age")))
    df = df.withColumn("open", demographics.age_band_open(F.col("age")))
    got = {r["idcard"]: (r["age"], r["gender"], r["strict"], r["open"]) for r in df.collect()}
    assert got == cases


def test_as_of_overrides_the_business_day(spark):
    df = demographics.add_demographics(_ids(spark, ["000000199003071234"], day="20250101"), as_of="2030-01-01")
    assert df.first()["age"] == 40


def test_band_boundaries(spark):
    ages = [None, -1, 0, 1, 17, 18, 25, 26, 35, 36, 45, 46, 100, 101]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    rows = df.select("age", demographics.age_band(F.col("age")).alias("s"),
                     demographics.age_band_open(F.col("age")).alias("o")).collect()
    strict = {r["age"]: r["s"] for r in rows}
    opened = {r["age"]: r["o"] for r in rows}
    assert strict == {None: "", -1: "", 0: "", 1: "1", 17: "1", 18: "2", 25: "2", 26: "3", 35: "3", 36: "4",
                      45: "4", 46: "5", 100: "5", 101: ""}
    assert opened == {None: "5", -1: "1", 0: "1", 1: "1", 17: "1", 18: "2", 25: "2", 26: "3", 35: "3",
                      36: "4", 45: "4", 46: "5", 100: "5", 101: "5"}


def test_exact_age_counts_completed_years(spark):
    ids = ["000000199003071234", "000000900307123", " 00000019900307123x ", "000000199002301234", "abc", None]
    for day, expected in [("20240306", 33), ("20240307", 34), ("20240601", 34)]:
        got = {r["idcard"]: r["exact_age"] for r in demographics.add_exact_age(_ids(spark, ids, day)).collect()}
        assert got["000000199003071234"] == expected
        assert got["000000900307123"] == expected
        assert got[" 00000019900307123x "] == expected
        assert got["000000199002301234"] is None  # 30 February is not a date
        assert got["abc"] is None and got[None] is None


def test_exact_age_never_below_zero(spark):
    df = demographics.add_exact_age(_ids(spark, ["000000203001011234"], "20240101"))
    assert df.first()["exact_age"] == 0


def test_day_part_by_utc_hour(spark):
    base = int(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    hours = {0: "0", 6: "0", 7: "1", 10: "1", 11: "2", 13: "2", 14: "3", 18: "3", 19: "4", 23: "4"}
    rows = [(base + h * 3_600_000 + 59 * 60_000,) for h in hours] + [(0,), (-5,), (None,)]
    df = eventtime.add_day_part(spark.createDataFrame(rows, "ct bigint"))
    got = [r["day_part"] for r in df.collect()]
    assert got == list(hours.values()) + ["", "", None]


def test_day_part_in_another_zone(spark):
    noon_utc = int(dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)
    df = spark.createDataFrame([(noon_utc,)], "ct bigint")
    assert eventtime.add_day_part(df, tz="Asia/Shanghai").first()["day_part"] == "4"  # 20:00 local


def test_normalize_text_times(spark):
    texts = ["2025-06-01 10:20:30", "0000-00-00 00:00:00", "2025/06/01 10:00", "2025-6-1 10:00:00",
             "2025-06-01 10:00:00 x", "2025-02-29 10:00:00", None, ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, reg_time string")
    rows = eventtime.normalize_event_time(df, "reg_time", out="reg").orderBy("id").collect()
    assert rows[0]["reg_ts"] == dt.datetime(2025, 6, 1, 10, 20, 30)
    assert (rows[0]["reg_day"], rows[0]["reg_hour"]) == ("20250601", 10)
    assert all(r["reg_ts"] is None and r["reg_day"] is None and r["reg_hour"] is None for r in rows[1:])


def test_normalize_epoch_millis_with_shift(spark):
    ms = int(dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc).timestamp() * 1000)
    df = spark.createDataFrame([(ms,), (0,), (None,)], "ct bigint")
    rows = eventtime.normalize_event_time(df, "ct", shift=("DAY", -1), out="e").collect()
    assert rows[0]["e_ts"] == dt.datetime(2024, 2, 29, 23, 30)
    assert rows[0]["e_day"] == "20240229" and rows[0]["e_hour"] == 23
    assert rows[1]["e_ts"] is None and rows[2]["e_ts"] is None


def test_stage_delay(spark):
    noon = 1_748_779_200_000
    df = spark.createDataFrame(
        [(noon, noon + 1_800_000), (noon + 1_800_000, noon), (noon, noon), (noon, noon + 1_799_999), (None, noon)],
        "c_ct bigint, s_ct bigint",
    )
    rows = eventtime.flag_stage_delay(df, limit=30, unit="MINUTE").collect()
    assert [(r["stage_order"], r["over_limit"]) for r in rows] == [
        (-1, True), (1, True), (0, False), (-1, False), (None, None)
    ]


def test_payload_first_key_wins_and_bad_json_is_null(spark):
    # Made-up payload texts, including malformed ones and an escaped repeat of a key.
    texts = ['{"aid":"a1","aid":"a2"}', '{bad', '{"aid":"x"', "null", "", "[]", None, '{"bidding_price":12.50}',
             '{"aid":"e1","\\u0061id":"e2"}']
    expected = [("a1", None), (None, None), (None, None), (None, None), (None, None), (None, None),
                (None, None), (None, "12.5"), ("e1", None)]
    for single_parse in (False, True):
        df = payload.flatten_payload(spark.createDataFrame([(t,) for t in texts], "exts string"),
                                     ["aid", "bidding_price"], single_parse=single_parse)
        assert [(r["aid"], r["bidding_price"]) for r in df.collect()] == expected


def test_clean_identifiers(spark):
    df = spark.createDataFrame([(" ab c\t", "7", "x"), (None, "", "")], "a string, b string, c string")
    out = identifiers.clean_identifiers(df, {"a": ["strip", "upper"], "b": ("zero_pad", 3),
                                             "c": ("right_pad", 3, "_")}).collect()
    assert (out[0]["a"], out[0]["b"], out[0]["c"]) == ("ABC", "007", "x__")
    assert (out[1]["a"], out[1]["b"], out[1]["c"]) == ("", "", "")


def test_zero_pad_never_truncates(spark):
    df = spark.createDataFrame([("12345",), ("12a",)], "v string")
    got = [r["v"] for r in identifiers.clean_identifiers(df, {"v": ("zero_pad", 3)}).collect()]
    assert got == ["12345", "12a"]


def test_validate_events(spark):
    df = spark.createDataFrame([("01", "123", "Chx"), ("09", "12\n", ""), (None, None, None)],
                               "s string, d string, c string")
    rules = [("known", "s", "in", ["01"]), ("digits", "d", "digits", None),
             ("has_ch", "c", "contains_ignore_case", "ch")]
    got = [(r["violations"], r["is_valid"]) for r in identifiers.validate_events(df, rules).collect()]
    assert got == [([], True), (["known", "digits", "has_ch"], False), (["known", "digits", "has_ch"], False)]


def test_hash_identifiers_keep_joins_and_nulls(spark):
    df = spark.createDataFrame([("13800000000",), ("13800000000",), (None,)], "phone string")
    rows = identifiers.hash_identifiers(df, ["phone"], "md5", upper=True).collect()
    assert rows[0]["phone"] == rows[1]["phone"] and len(rows[0]["phone"]) == 32
    assert rows[0]["phone"] == rows[0]["phone"].upper() and rows[2]["phone"] is None


def test_score_users(spark):
    df = spark.createDataFrame([("u", "01"), ("u", "01"), ("u", "04"), ("u", "06"), ("v", "05")],
                               "device_num string, release_status string")
    got = {r["device_num"]: (r["score"], r["action_count"]) for r in scoring.score_users(df).collect()}
    assert got == {"u": (5, 4), "v": (5, 1)}


def test_single_parse_payload_equals_key_by_key_reads(spark, sf001):
    keys = ["idcard", "area_code", "aid", "bidding_type", "bidding_price", "user_register", "ua"]
    log = spark.read.parquet(f"{sf001}/ods_release_session.parquet").select("exts")
    both = payload.flatten_payload(log, keys, single_parse=True).withColumns(
        {f"s_{k}": payload.payload_field(k) for k in keys}
    )
    differing = both.where(" OR ".join(f"NOT ({k} <=> s_{k})" for k in keys))
    assert differing.count() == 0


def test_sql_functions_match_column_functions(spark):
    from adfunnel.functions.sql import register_sql_functions

    register_sql_functions(spark)
    ages = spark.createDataFrame([(a,) for a in [None, 0, 1, 17, 18, 46, 100, 101]], "age int")
    ages.createOrReplaceTempView("ages_under_test")
    via_sql = [r[0] for r in spark.sql("SELECT getAgeRange(age) FROM ages_under_test").collect()]
    via_col = [r[0] for r in ages.select(demographics.age_band(F.col("age"))).collect()]
    assert via_sql == via_col
    base = int(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    times = spark.createDataFrame([(base + h * 3_600_000,) for h in range(24)] + [(0,), (None,)], "ct bigint")
    times.createOrReplaceTempView("times_under_test")
    via_sql = [r[0] for r in spark.sql("SELECT getTimeSegment(ct) FROM times_under_test").collect()]
    via_col = [r[0] for r in eventtime.add_day_part(times).select("day_part").collect()]
    assert via_sql == via_col
    plan = spark.sql("SELECT getAgeRange(age) FROM ages_under_test")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_times_in_seconds_and_milliseconds_are_the_same_moment(spark):
    from adfunnel.functions import eventtime

    rows = spark.createDataFrame([(1748779200, 1748779200000), (1748779200000, 1748782800)], "c_ct long, s_ct long")
    parts = rows.select(eventtime.day_part(F.col("c_ct")), eventtime.day_part(F.col("s_ct"))).collect()
    assert [tuple(r) for r in parts] == [("2", "2"), ("2", "2")]
    flags = eventtime.flag_stage_delay(rows).select("stage_order", "over_limit").collect()
    assert [tuple(r) for r in flags] == [(0, False), (-1, True)]
