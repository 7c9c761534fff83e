"""Account jobs over stored broker answers: desk, coin, KR and US accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import accounts as A
from marketframe.session import use_utc
from marketframe.sources.tables import read_table


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "account_responses")


def desk_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdings of every desk balance answer with plain codes and summed quantities."""
    return A.desk_holdings(A.desk_answers(_responses(spark, tables_dir)))


def desk_quotas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-stock quota of every desk balance answer."""
    return A.desk_quotas(A.desk_answers(_responses(spark, tables_dir)))


def desk_valuation_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported against computed valuation of every desk balance answer."""
    answers = A.desk_answers(_responses(spark, tables_dir))
    return A.desk_valuation_check(answers, A.desk_holdings(answers))


def coin_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency records of every coin balance answer."""
    return A.coin_balances(A.coin_answers(_responses(spark, tables_dir)))


def equity_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions of every KR and US balance answer."""
    return A.equity_positions(A.equity_answers(_responses(spark, tables_dir)))


def coin_equity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cash and cost-basis equity of every coin balance answer."""
    return A.coin_equity(A.coin_answers(_responses(spark, tables_dir))).drop("n_held")


def equal_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol budget of every breakout balance answer."""
    responses = _responses(spark, tables_dir)
    return A.equal_budget(A.balance_funds(responses), read_table(spark, tables_dir, "watchlist"))


def build_watchlist_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    responses = _responses(spark, tables_dir)
    positions = A.reported_positions(A.coin_balances(A.coin_answers(responses)),
                                     A.equity_positions(A.equity_answers(responses)))
    return A.watchlist_positions(A.balance_answer_keys(responses),
                                 read_table(spark, tables_dir, "watchlist"), positions)


def watchlist_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every watched symbol's reported position at every breakout balance answer."""
    use_utc(spark)
    return build_watchlist_positions(spark, tables_dir)


def position_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position intervals per account and watched symbol, as last reported."""
    use_utc(spark)
    return A.position_reconcile(build_watchlist_positions(spark, tables_dir))


def open_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unfilled order of every readable open-order answer."""
    return A.open_orders(A.open_order_answers(_responses(spark, tables_dir)))


def cancel_candidates(spark: SparkSession, tables_dir: str, limit: int = 1) -> DataFrame:
    """First unfilled orders of each account's latest open-order answer."""
    return A.cancel_candidates(A.open_order_answers(_responses(spark, tables_dir)), limit)


def open_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unfilled orders per side of every readable open-order answer."""
    return A.open_order_counts(A.open_order_answers(_responses(spark, tables_dir)))
