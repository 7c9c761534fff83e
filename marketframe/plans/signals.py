"""Signal jobs: ticks labelled with phases and levels, and the rule tests on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import backtests as BT
from marketframe.operators import bars as B
from marketframe.operators import signals as S
from marketframe.plans.accounts import build_watchlist_positions
from marketframe.plans.levels import build_levels, level_bars, session_ticks
from marketframe.operators.accounts import position_reconcile
from marketframe.session import reuse, use_utc
from marketframe.sources.tables import read_table

CLOCK_COLUMNS = ["seq", "symbol", "venue", "ts", "local_date", "hhmm", "session", "phase"]
TICK_LEVEL_COLUMNS = ["seq", "symbol", "venue", "ts", "session", "hhmm", "phase", "price", "target",
                      "ma5", "ma10", "sum4", "stop", "eligible"]


def session_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local date, HHMM clock, session and phase of every distinct tick."""
    use_utc(spark)
    return S.session_clock(session_ticks(spark, tables_dir).drop("session")).select(*CLOCK_COLUMNS)


def open_day_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.drop_holidays(session_ticks(spark, tables_dir), read_table(spark, tables_dir, "holidays"))


def holiday_filtered_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ticks without KR and US ticks on their venue's closed days."""
    use_utc(spark)
    return open_day_ticks(spark, tables_dir).select("seq", "symbol", "venue", "ts", "session", "price")


def build_ticks_with_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    ticks = S.session_clock(open_day_ticks(spark, tables_dir).drop("session"))
    return S.attach_levels(ticks, build_levels(spark, tables_dir)).select(*TICK_LEVEL_COLUMNS)


def ticks_with_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open-day ticks with their phase, clock and session levels."""
    use_utc(spark)
    return build_ticks_with_levels(spark, tables_dir)


def equity_entry_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KR and US ticks that meet the breakout entry rule in the trading phase."""
    use_utc(spark)
    return S.equity_entry_ticks(build_ticks_with_levels(spark, tables_dir))


def equity_close_exit_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KR and US closing-phase ticks below the live five-day average."""
    use_utc(spark)
    return S.equity_close_exit_ticks(build_ticks_with_levels(spark, tables_dir))


def coin_entry_stop_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coin ticks on eligible sessions that meet the entry or the stop rule."""
    use_utc(spark)
    return S.coin_entry_stop_ticks(build_ticks_with_levels(spark, tables_dir))


def equity_stop_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, KR and US ticks where a reported holding is below its stop."""
    use_utc(spark)
    positions = position_reconcile(build_watchlist_positions(spark, tables_dir))
    return S.equity_stop_ticks(build_ticks_with_levels(spark, tables_dir), positions,
                               read_table(spark, tables_dir, "watchlist"))


def coin_trend_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per watched coin and session: passes the trend gate, and what to sell if not."""
    use_utc(spark)
    positions = position_reconcile(build_watchlist_positions(spark, tables_dir))
    return S.coin_trend_gate(read_table(spark, tables_dir, "watchlist"),
                             build_levels(spark, tables_dir), positions)


def breakout_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades and growth of the breakout rules on every symbol for ten range factors."""
    use_utc(spark)
    bars = reuse(spark, level_bars(spark, tables_dir))
    ticks = S.session_clock(open_day_ticks(spark, tables_dir).drop("session"))
    return BT.breakout_backtest(ticks, bars, reuse(spark, B.breakout_levels(bars)))
