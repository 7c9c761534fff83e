"""Rebalance jobs: picks, desk answers and holdings turned into plans and orders.

For every snapshot, each desk account uses its latest balance answer inside
the snapshot's window. The picks (at most twenty per snapshot) are broadcast
to the accounts, so the plan never shuffles the accounts by snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import accounts as A
from marketframe.operators import factors as FX
from marketframe.operators import portfolio as PF
from marketframe.plans.ranking import build_ranking, ranked_universe
from marketframe.plans.universe import latest_snapshot_universe
from marketframe.session import new_output_dir, use_utc
from marketframe.sources.sinks import read_replaced_table, replace_table
from marketframe.sources.tables import read_table

KEYS = ("snapshot", "account", "received_at")


def plan_inputs(spark: SparkSession, tables_dir: str, n: int = 20):
    """Picks with their last quote, and each account's answer and holdings per snapshot."""
    universe = ranked_universe(spark, tables_dir)
    picks = FX.top_picks(build_ranking(spark, tables_dir, carry=("last_price",), universe=universe), n,
                         carry=("last_price",))
    return picks, *desk_state(spark, tables_dir, universe)


def desk_state(spark: SparkSession, tables_dir: str, universe: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each account's answer and holdings in the window of every snapshot of ``universe``."""
    windows = FX.snapshot_windows(universe.select("snapshot"))
    answers = A.desk_answers(read_table(spark, tables_dir, "account_responses"))
    used = A.with_quota(PF.answers_per_snapshot(answers, windows))
    holdings = A.desk_holdings(used, KEYS)
    return used, holdings


def liquidations(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Full sales of every held stock outside its snapshot's picks."""
    use_utc(spark)
    picks, _, holdings = plan_inputs(spark, tables_dir, n)
    return PF.liquidations(picks, holdings)


def build_plan(spark: SparkSession, tables_dir: str, n: int = 20) -> tuple[DataFrame, DataFrame]:
    """The rebalance plan of every snapshot and account, and the holdings it used."""
    picks, used, holdings = plan_inputs(spark, tables_dir, n)
    return PF.rebalance_plan(picks, used, holdings), holdings


def store_plan(picks: DataFrame, used: DataFrame, holdings: DataFrame, base: str) -> DataFrame:
    """Replace the stored holdings, plan from them, replace the stored plan and read it back."""
    spark = picks.sparkSession
    replace_table(holdings, f"{base}/holdings")
    replace_table(PF.rebalance_plan(picks, used, read_replaced_table(spark, f"{base}/holdings")), f"{base}/plan")
    return read_replaced_table(spark, f"{base}/plan").select(*PF.PLAN_COLUMNS)


def rebalance_plan(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                   n: int = 20) -> DataFrame:
    """Build the plan, replace the stored plan and holdings tables, and read the plan back."""
    use_utc(spark)
    base = output_dir or new_output_dir(spark, "rebalance")
    return store_plan(*plan_inputs(spark, tables_dir, n), base)


def order_sequence(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Market orders of every plan: sells first, then buys."""
    use_utc(spark)
    plan, _ = build_plan(spark, tables_dir, n)
    return PF.order_sequence(plan)


def latest_rebalance(spark: SparkSession, tables_dir: str, history_dir: str | None = None,
                     output_dir: str | None = None, n: int = 20) -> DataFrame:
    """Orders of the newest snapshot in the stored universe history, at current prices.

    Only that snapshot's partition is read. The ranking, holdings and plan
    are each stored under ``output_dir`` before the next step reads them.
    Builds the history first unless ``history_dir`` already holds one.
    """
    use_utc(spark)
    base = output_dir or new_output_dir(spark, "latest-rebalance")
    universe = latest_snapshot_universe(spark, tables_dir, history_dir)
    replace_table(build_ranking(spark, tables_dir, carry=("last_price",), universe=universe), f"{base}/ranking")
    picks = FX.top_picks(read_replaced_table(spark, f"{base}/ranking"), n, carry=("last_price",))
    plan = store_plan(picks, *desk_state(spark, tables_dir, universe), base)
    return PF.order_sequence(plan, carry=("name", "price")).select(
        "snapshot", "account", "order_no", "side", "code", "name", "order_type", "qty", "price",
        (F.col("qty") * F.col("price")).alias("value"))
