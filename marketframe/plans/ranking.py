"""Ranking jobs: refreshed prices, valuation ratios, factor ranks and picks.

The universe comes from statements; each snapshot is ranked on its own. The
universe is computed once per job and read back from the checkpoint folder.
Factor and composite ranks are exact average ranks computed in parallel
pieces of each snapshot (see ``operators.ranks``), so no task holds a whole
snapshot; the top picks use a per-snapshot top-k that keeps only n rows per
task before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import backtests as BT
from marketframe.operators import factors as FX
from marketframe.plans.universe import build_universe_from_statements
from marketframe.session import new_output_dir, reuse, use_utc
from marketframe.sources.sinks import read_replaced_table, replace_table
from marketframe.sources.tables import read_table

RANKING_COLUMNS = ["snapshot", "code", "name", "per", "pbr", "pcr", "psr", "rank_per", "rank_pbr",
                   "rank_pcr", "rank_psr", "rank_sum", "rank_total"]


def ranked_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statement-based universe, computed once per job and read back from the checkpoint.

    The ranking reads it several times (rows, snapshot keys and quote
    windows), and it is bounded by one market's listing per snapshot.
    """
    return reuse(spark, build_universe_from_statements(spark, tables_dir))


def refreshed_universe(spark: SparkSession, tables_dir: str, universe: DataFrame | None = None) -> DataFrame:
    if universe is None:
        universe = ranked_universe(spark, tables_dir)
    return FX.refresh_universe(universe, read_table(spark, tables_dir, "quotes"))


def quote_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broker quote with a six-digit code and an unsigned price."""
    use_utc(spark)
    return FX.quote_prices(read_table(spark, tables_dir, "quotes"))


def refreshed_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored, first and last quote price of each universe stock."""
    use_utc(spark)
    return FX.refreshed_prices(refreshed_universe(spark, tables_dir))


def ratios(spark: SparkSession, tables_dir: str, division: str = "real",
           carry: tuple[str, ...] = (), universe: DataFrame | None = None) -> DataFrame:
    refreshed = refreshed_universe(spark, tables_dir, universe)
    return FX.valuation_ratios(refreshed, division, carry)


def valuation_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PER, PBR, PCR and PSR of each universe stock at its refreshed price."""
    use_utc(spark)
    return FX.valuation_ratios(refreshed_universe(spark, tables_dir))


def factor_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rank of each stock's positive ratios, factor by factor."""
    use_utc(spark)
    return FX.factor_ranks(ratios(spark, tables_dir)).select(
        "snapshot", "code", "factor", "ratio", "rank")


def build_ranking(spark: SparkSession, tables_dir: str, division: str = "real",
                  carry: tuple[str, ...] = (), universe: DataFrame | None = None) -> DataFrame:
    """The composite ranking of every snapshot (not stored), or of a given ``universe`` alone."""
    if universe is None:
        universe = ranked_universe(spark, tables_dir)
    return FX.composite_ranking(FX.factor_ranks(ratios(spark, tables_dir, division, carry, universe), carry), carry)


def composite_ranking(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      division: str = "real") -> DataFrame:
    """Build the composite ranking, replace the stored ranking table and read it back."""
    use_utc(spark)
    path = output_dir or new_output_dir(spark, "ranking")
    replace_table(build_ranking(spark, tables_dir, division), path)
    return read_replaced_table(spark, path).select(*RANKING_COLUMNS)


def composite_ranking_integer(spark: SparkSession, tables_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """The composite ranking with integer ratio division."""
    return composite_ranking(spark, tables_dir, output_dir, division="integer")


def top_picks(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The twenty best composite ranks of every snapshot."""
    use_utc(spark)
    return FX.top_picks(build_ranking(spark, tables_dir), n)


def ranking_backtest(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Return of each snapshot's picks until the next snapshot, beside that of the whole universe."""
    use_utc(spark)
    universe = ranked_universe(spark, tables_dir)
    quotes = read_table(spark, tables_dir, "quotes")
    picks = FX.top_picks(build_ranking(spark, tables_dir, universe=universe), n)
    return BT.ranking_returns(FX.refresh_universe(universe, quotes), picks, quotes,
                              read_table(spark, tables_dir, "listings"))
