"""Bid settlement: which bids won and what each delivery cost.

A fixed-price (PMP) bid always wins at its own price.  An auction (RTB) bid
wins when a win notice for the same session arrives in the same business
day; the notice's clearing price becomes the cost.  Where a session has several
notices the latest one with a price counts, so a bid is charged once.  Bid types
are matched exactly, so variants such as ``rtb`` or ``RMP`` drop out.

A session that crosses midnight, or a notice that arrives late, leaves bid and notice
in different days.  ``notice_days`` also accepts notices from so many days before and
after the bid's.  Notices nearer to the bid's day go first, so bids that have a price on
their own day keep it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.eventtime import epoch_millis
from adfunnel.functions.payload import flatten_payload
from adfunnel.operators.detail import stage_events
from adfunnel.operators.joins import left_join_spread_nulls, one_per_session
from adfunnel.schemas import (
    BID_PAYLOAD_KEYS,
    BID_RESULT_LOST,
    BID_RESULT_WON,
    BID_STATUS_BID,
    BID_STATUS_WIN_NOTICE,
    BID_TYPE_AUCTION,
    BID_TYPE_FIXED_PRICE,
    DAY,
    HEAD,
    SESSION,
    STATUS_BIDDING,
)

BIDDING_COLUMNS = [
    *HEAD, "bidding_type", "bidding_price", "cost_price", "bidding_result", "aid", "ct", DAY,
]


def bid_events(log: DataFrame, days: Iterable[str] | None = None) -> DataFrame:
    """Bidding events (stage 02) with type, status, price and slot from the payload."""
    rows = flatten_payload(stage_events(log, STATUS_BIDDING, days), BID_PAYLOAD_KEYS)
    return rows.select("release_req_id", *HEAD, *BID_PAYLOAD_KEYS, "ct", DAY)


def settle_fixed_price(bids: DataFrame, code: str = BID_TYPE_FIXED_PRICE) -> DataFrame:
    """Every fixed-price row wins and costs its own price, whatever its status."""
    return (
        bids.where(F.col("bidding_type") == F.lit(code))
        .withColumns({"cost_price": F.col("bidding_price"), "bidding_result": F.lit(BID_RESULT_WON)})
        .select(*BIDDING_COLUMNS)
    )


def _clearing_prices(bids: DataFrame, code: str, notice_days: int = 0) -> DataFrame:
    """The price of each session's latest win notice that has one; of equally late ones, the highest text.

    With ``notice_days`` each notice also serves the days around its own, and the nearest goes first.
    """
    is_notice = (F.col("bidding_type") == F.lit(code)) & (F.col("bidding_status") == F.lit(BID_STATUS_WIN_NOTICE))
    priced = bids.where(is_notice & F.col("bidding_price").isNotNull())
    rank = epoch_millis(F.col("ct"))
    if notice_days:
        apart = F.explode(F.array(*map(F.lit, range(-notice_days, notice_days + 1)))).alias("__apart")
        served = F.date_format(F.date_add(F.try_to_date(DAY, "yyyyMMdd"), F.col("__apart")), "yyyyMMdd")
        priced = priced.select(SESSION, DAY, "ct", "bidding_price", apart).withColumn(DAY, served)
        rank = F.struct((-F.abs("__apart")).alias("near"), rank.alias("time"))
    return one_per_session(priced, DAY, SESSION, rank, ["bidding_price"], ["__win_price"])


def settle_auctions(bids: DataFrame, code: str = BID_TYPE_AUCTION, notice_days: int = 0) -> DataFrame:
    """Auction bids, each with the clearing price of its session on the same day.

    A notice with a price makes the bid won at that price; no notice, or only
    notices without a price, leave ``cost_price`` '0' and the result '0'.
    """
    auction = bids.where(F.col("bidding_type") == F.lit(code))
    placed = auction.where(F.col("bidding_status") == F.lit(BID_STATUS_BID))
    joined = left_join_spread_nulls(
        placed, _clearing_prices(bids, code, notice_days), DAY, SESSION, ["release_req_id", "ct"]
    )
    won = F.col("__win_price").isNotNull()
    return joined.withColumns({
        "cost_price": F.when(won, F.col("__win_price")).otherwise(F.lit("0")),
        "bidding_result": F.when(won, F.lit(BID_RESULT_WON)).otherwise(F.lit(BID_RESULT_LOST)),
    }).select(*BIDDING_COLUMNS)


def settle_bids(
    bids: DataFrame,
    fixed_code: str = BID_TYPE_FIXED_PRICE,
    auction_code: str = BID_TYPE_AUCTION,
    distinct: bool = False,
    notice_days: int = 0,
) -> DataFrame:
    """Fixed-price and auction settlement in one join (the union of both rules).

    Fixed-price rows ride through the auction join with keys that cannot
    match, so the bidding slice is scanned twice (bids, notices) rather than
    three times, and every shuffle stays eligible for skew splitting.

    With ``distinct`` the result has no repeated rows: repeated bids are dropped
    before the join, which adds one price at most to each.
    """
    is_fixed = F.col("bidding_type") == F.lit(fixed_code)
    is_auction = F.col("bidding_type") == F.lit(auction_code)
    left = bids.where(is_fixed | (is_auction & (F.col("bidding_status") == F.lit(BID_STATUS_BID))))
    left = left.withColumn("__fixed", is_fixed)
    spread_by = ["release_req_id", "ct", "bidding_status"]
    if distinct:
        kept = [c for c in BIDDING_COLUMNS if c in left.columns] + ["__fixed"]
        left = left.select(*kept).dropDuplicates()
        spread_by = ["ct", "device_num", "aid", "bidding_price"]
    prices = _clearing_prices(bids, auction_code, notice_days)
    joined = left_join_spread_nulls(left, prices, DAY, SESSION, spread_by, unmatched=F.col("__fixed"))
    fixed, won = F.col("__fixed"), F.col("__win_price").isNotNull()
    return joined.withColumns({
        "cost_price": F.when(fixed, F.col("bidding_price")).when(won, F.col("__win_price")).otherwise(F.lit("0")),
        "bidding_result": F.when(fixed | won, F.lit(BID_RESULT_WON)).otherwise(F.lit(BID_RESULT_LOST)),
    }).select(*BIDDING_COLUMNS)


def _settled(log: DataFrame, days: Iterable[str] | None, distinct: bool, notice_days: int) -> DataFrame:
    """Settled bids of ``days``, reading those days and the ones around them that notices may come from."""
    if days is None:
        return settle_bids(bid_events(log), distinct=distinct, notice_days=notice_days)
    days = list(days)
    around = {
        (dt.datetime.strptime(day, "%Y%m%d") + dt.timedelta(days=apart)).strftime("%Y%m%d")
        for day in days for apart in range(-notice_days, notice_days + 1)
    }
    settled = settle_bids(bid_events(log, sorted(around)), distinct=distinct, notice_days=notice_days)
    return settled.where(F.col(DAY).isin(days))


def bidding_detail(log: DataFrame, days: Iterable[str] | None = None, notice_days: int = 0) -> DataFrame:
    """All settled bids, fixed-price and auction, duplicates kept."""
    return _settled(log, days, False, notice_days)


def bidding_detail_distinct(log: DataFrame, days: Iterable[str] | None = None, notice_days: int = 0) -> DataFrame:
    """Settled bids with whole-row duplicates removed (the stored bidding table)."""
    return _settled(log, days, True, notice_days)
