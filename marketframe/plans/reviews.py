"""Review jobs: did the feed, the factors, the entries and the accounts deliver?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import accounts as A
from marketframe.operators import backtests as BT
from marketframe.operators import bars as B
from marketframe.operators import feed as FD
from marketframe.operators import signals as S
from marketframe.operators import universe as U
from marketframe.operators import valuation as VL
from marketframe.plans.levels import build_daily_bars, build_levels, level_bars
from marketframe.plans.universe import clean_listings
from marketframe.session import reuse, use_utc
from marketframe.sources.tables import read_table


def feed_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions in which the tick feed lost trades, by the vendors' finished bars."""
    use_utc(spark)
    return FD.feed_audit(build_daily_bars(spark, tables_dir), B.vendor_bars(read_table(spark, tables_dir, "bar_responses")),
                         read_table(spark, tables_dir, "holidays"))


def entry_slippage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far above its target each breakout could really be bought."""
    use_utc(spark)
    ticks = S.session_clock(B.distinct_ticks(read_table(spark, tables_dir, "ticks")))
    ticks = S.drop_holidays(ticks, read_table(spark, tables_dir, "holidays"))
    return FD.entry_slippage(S.attach_levels(ticks, build_levels(spark, tables_dir)))


def factor_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the whole market's cheap and dear stocks returned until the next snapshot, by factor."""
    use_utc(spark)
    clean, listings = clean_listings(spark, tables_dir), read_table(spark, tables_dir, "listings")
    items = U.statement_latest_items(read_table(spark, tables_dir, "statement_cells"), clean)
    valued = reuse(spark, BT.valued_stocks(U.per_share_from_statements(clean, items), listings))
    return BT.factor_study(valued, BT.next_snapshots(listings))


def _holdings(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Priced holdings by account and session, the open days' bars, and each venue's sessions."""
    bars = level_bars(spark, tables_dir)
    bars = reuse(spark, S.drop_holidays(bars, read_table(spark, tables_dir, "holidays")))
    calendar = VL.venue_calendar(bars)
    responses = read_table(spark, tables_dir, "account_responses")
    positions = A.reported_positions(A.coin_balances(A.coin_answers(responses)),
                                     A.equity_positions(A.equity_answers(responses)))
    sessions = VL.account_sessions(A.balance_answer_keys(responses), calendar)
    return VL.priced_holdings(sessions, positions, bars, calendar), bars, calendar


def account_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each breakout account's holdings at market prices, session by session."""
    use_utc(spark)
    return VL.account_profit(_holdings(spark, tables_dir)[0])


def account_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each breakout account's newest holdings could lose in one session."""
    use_utc(spark)
    holdings, bars, calendar = _holdings(spark, tables_dir)
    newest = calendar.select("venue", F.array_max("days").alias("session"))
    return VL.account_risk(holdings.join(F.broadcast(newest), ["venue", "session"]), bars, calendar)
