"""Detail tables and bid settlement on hand-built sessions."""

from __future__ import annotations

from adfunnel.operators import bidding, detail
from rows import log_rows, payload


def _bid(session, kind, status, price=None, day="20240301", **extra):
    keys = {"bidding_type": kind, "bidding_status": status, "aid": "ad1"}
    if price is not None:
        keys["bidding_price"] = price
    return {"release_session": session, "release_status": "02", "exts": payload(**keys), "bdp_day": day, **extra}


def _settlement_log(spark):
    return log_rows(spark, [
        _bid("pmp1", "PMP", "01", "5"),
        _bid("pmp2", "PMP", "02", "5"),
        _bid("won", "RTB", "01", "10"), _bid("won", "RTB", "02", "7"),
        _bid("lost", "RTB", "01", "10"),
        _bid("noprice", "RTB", "01", "10"), _bid("noprice", "RTB", "02"),
        _bid("zero", "RTB", "01", "10"), _bid("zero", "RTB", "02", "0"),
        _bid("twice", "RTB", "01", "10"), _bid("twice", "RTB", "02", "7"), _bid("twice", "RTB", "02", "7"),
        _bid("two", "RTB", "01", "10"), _bid("two", "RTB", "02", "7"), _bid("two", "RTB", "02", "8"),
        # The later notice counts, though its time is in seconds and the other's in milliseconds.
        _bid("later", "RTB", "01", "10"), _bid("later", "RTB", "02", "9", ct=1709251200000),
        _bid("later", "RTB", "02", "6", ct=1709251300), _bid("later", "RTB", "02", ct=1709251400),
        _bid("late", "RTB", "01", "10"), _bid("late", "RTB", "02", "7", day="20240302"),
        _bid(None, "RTB", "01", "10"), _bid(None, "RTB", "02", "7"),
        _bid("winonly", "RTB", "02", "7"),
        _bid("rmp", "RMP", "01", "5"),
        {"release_session": "bad", "release_status": "02", "exts": "{bad"},
    ])


def _outcomes(df):
    return sorted(((r["release_session"] or "-", r["cost_price"], r["bidding_result"]) for r in df.collect()))


def test_settlement_rules(spark):
    u1 = bidding.bidding_detail(_settlement_log(spark))
    assert _outcomes(u1) == sorted([
        ("pmp1", "5", "1"), ("pmp2", "5", "1"), ("won", "7", "1"), ("lost", "0", "0"), ("noprice", "0", "0"),
        ("zero", "0", "1"), ("twice", "7", "1"), ("two", "8", "1"), ("later", "6", "1"),
        ("late", "0", "0"), ("-", "0", "0"),
    ])


def test_notices_of_neighbouring_days_settle_what_is_left(spark):
    log = log_rows(spark, [
        _bid("midnight", "RTB", "01", "10"), _bid("midnight", "RTB", "02", "7", day="20240302"),
        _bid("early", "RTB", "01", "10"), _bid("early", "RTB", "02", "3", day="20240229"),
        _bid("own", "RTB", "01", "10"), _bid("own", "RTB", "02", "5"), _bid("own", "RTB", "02", "9", day="20240302", ct=1709337600000),
        _bid("far", "RTB", "01", "10"), _bid("far", "RTB", "02", "7", day="20240303"),
        _bid("other", "RTB", "01", "10", day="20240302"),
    ])
    want = [("early", "3", "1"), ("far", "0", "0"), ("midnight", "7", "1"), ("own", "5", "1")]
    for settle in (bidding.bidding_detail, bidding.bidding_detail_distinct):
        assert _outcomes(settle(log, ["20240301"], notice_days=1)) == want
    assert _outcomes(bidding.settle_auctions(bidding.bid_events(log), notice_days=1)) == sorted([*want, ("other", "0", "0")])
    assert dict((s, c) for s, c, _ in _outcomes(bidding.bidding_detail(log, ["20240301"], notice_days=2)))["far"] == "7"


def test_distinct_settlement_drops_whole_row_repeats(spark):
    log = _settlement_log(spark)
    u1, u2 = bidding.bidding_detail(log), bidding.bidding_detail_distinct(log.unionByName(log))
    assert _outcomes(u2) == _outcomes(u1.distinct())


def test_fused_settlement_equals_union_of_rules(spark):
    bids = bidding.bid_events(_settlement_log(spark))
    union = bidding.settle_fixed_price(bids).unionByName(bidding.settle_auctions(bids))
    fused = bidding.settle_bids(bids)
    assert sorted(map(tuple, union.collect()), key=str) == sorted(map(tuple, fused.collect()), key=str)


def test_detail_columns_and_no_deduplication(spark):
    profile = payload(idcard="000000199003071234", area_code="110105", aid="ad1")
    log = log_rows(spark, [
        {"release_session": "a", "release_status": "01", "exts": profile},
        {"release_session": "a", "release_status": "01", "exts": profile},
        {"release_session": "a", "release_status": "03", "exts": profile},
        {"release_session": "b", "release_status": "03", "exts": "{bad"},
        {"release_session": None, "release_status": "03", "exts": profile},
    ])
    customers = detail.customer_detail(log)
    assert customers.count() == 2
    assert customers.first()["age"] == 34 and customers.first()["area_code"] == "110105"
    joined = detail.exposure_with_profile(log, customers).collect()
    by_session = {}
    for r in joined:
        by_session.setdefault(r["release_session"], []).append(r)
    assert len(by_session["a"]) == 1 and by_session["a"][0]["age"] == 34  # targeted twice, shown once
    assert by_session["b"][0]["idcard"] is None
    assert by_session[None][0]["idcard"] is None


def test_trace_keeps_unshown_targets(spark):
    log = log_rows(spark, [
        {"release_session": "a", "release_status": "01", "ct": 100},
        {"release_session": "a", "release_status": "03", "ct": 300, "device_num": "AGAIN"},
        {"release_session": "a", "release_status": "03", "ct": 200, "device_num": "SHOWN"},
        {"release_session": "a", "release_status": "03", "ct": None, "device_num": "UNTIMED"},
        {"release_session": "b", "release_status": "01", "ct": 300},
    ])
    trace = detail.customer_exposure_trace(detail.customer_detail(log), detail.show_detail(log))
    got = {r["release_session"]: (r["device_num"], r["c_ct"], r["s_ct"]) for r in trace.collect()}
    assert got == {"a": ("SHOWN", 100, 200), "b": (None, 300, None)}


def test_register_users_take_phone_from_payload(spark):
    # Made-up phone numbers.
    log = log_rows(spark, [
        {"release_status": "06", "exts": payload(user_register="13800000001")},
        {"release_status": "06", "exts": "{}"},
        {"release_status": "05", "exts": payload(user_register="13800000002")},
    ])
    users = detail.register_users(detail.register_events(log)).collect()
    assert sorted(r["user_id"] or "" for r in users) == ["", "13800000001"]
    assert "ctime" in users[0].asDict()


def test_copies_of_bids_and_notices_do_not_multiply(spark):
    bid = _bid("hot", "RTB", "01", "10", release_req_id="b1")
    notice = _bid("hot", "RTB", "02", "7", release_req_id="w1")
    log = log_rows(spark, [bid] * 40 + [notice] * 40)
    assert _outcomes(bidding.bidding_detail(log)) == [("hot", "7", "1")] * 40
    assert _outcomes(bidding.bidding_detail_distinct(log)) == [("hot", "7", "1")]
