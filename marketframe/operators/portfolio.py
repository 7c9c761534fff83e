"""Equal-weight rebalance planning for the desk accounts.

For each snapshot and account the plan holds the buy or sell quantity of every
picked stock, plus a full sale of every holding that is no longer picked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import floor_div
from marketframe.operators.factors import assign_snapshot

PLAN_COLUMNS = ["snapshot", "account", "code", "name", "price", "quota", "target_qty", "held_qty",
                "buy_qty", "sell_qty"]


def answers_per_snapshot(answers: DataFrame, windows: DataFrame) -> DataFrame:
    """Each account's latest answer (by received_at) inside each snapshot window."""
    tagged = assign_snapshot(answers, "received_at", windows)
    cols = [c for c in answers.columns if c != "account"]
    latest = tagged.groupBy("snapshot", "account").agg(
        F.max_by(F.struct(*cols), "received_at").alias("a"))
    return latest.select("snapshot", "account", *[F.col(f"a.{c}").alias(c) for c in cols])


def liquidations(picks: DataFrame, holdings: DataFrame) -> DataFrame:
    """Full sales of held stocks that are not among their snapshot's picks.

    ``holdings`` are the rows of the answers in use, keyed by snapshot. The
    picks side holds at most n rows per snapshot, so it is broadcast.
    """
    out = holdings.join(F.broadcast(picks.select("snapshot", "code")), ["snapshot", "code"], "left_anti")
    zero = F.lit(0).cast("long")
    return out.select("snapshot", "account", "code", "name", "price", zero.alias("quota"),
                      zero.alias("target_qty"), F.col("qty").alias("held_qty"), zero.alias("buy_qty"),
                      F.col("qty").alias("sell_qty"))


def targets(picks: DataFrame, quotas: DataFrame, holdings: DataFrame) -> DataFrame:
    """Target, buy and sell quantity of every pick for every account.

    ``picks`` carry ``last_price``; ``quotas`` one row per (snapshot, account);
    ``holdings`` the held rows per (snapshot, account, code). A pick priced 0
    (halted) gives no row.
    """
    priced = picks.where(F.col("last_price") != 0).select(
        "snapshot", "code", "name", F.col("last_price").alias("price"))
    grid = quotas.select("snapshot", "account", "quota").join(F.broadcast(priced), "snapshot")
    held = holdings.select("snapshot", "account", "code", F.col("qty").alias("held_qty"))
    joined = grid.join(held, ["snapshot", "account", "code"], "left")
    target = floor_div(F.col("quota"), F.col("price"))
    h = F.coalesce("held_qty", F.lit(0)).cast("long")
    return joined.select("snapshot", "account", "code", "name", "price", "quota",
                         target.alias("target_qty"), h.alias("held_qty"),
                         F.greatest(target - h, F.lit(0)).alias("buy_qty"),
                         F.greatest(h - target, F.lit(0)).alias("sell_qty"))


def rebalance_plan(picks: DataFrame, quotas: DataFrame, holdings: DataFrame) -> DataFrame:
    """Targets of the picks plus liquidations of the rest, in one table.

    The two parts are disjoint by code. With no picks every holding is sold;
    with fewer than twenty, the unused quotas stay in cash.
    """
    return targets(picks, quotas, holdings).unionByName(liquidations(picks, holdings)) \
        .select(*PLAN_COLUMNS)


def order_sequence(plan: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Market orders per account: every sell first, then every buy, each by code.

    Plan columns named in ``carry`` are passed through.
    """
    sides = F.explode(F.array(
        F.struct(F.lit("sell").alias("side"), F.lit(0).alias("_o"), F.col("sell_qty").alias("qty")),
        F.struct(F.lit("buy").alias("side"), F.lit(1).alias("_o"), F.col("buy_qty").alias("qty"))))
    orders = plan.select("snapshot", "account", "code", *carry, sides.alias("s")) \
                 .select("snapshot", "account", "code", *carry, "s.*").where(F.col("qty") > 0)
    w = Window.partitionBy("snapshot", "account").orderBy("_o", "code")
    return orders.select("snapshot", "account", F.row_number().over(w).alias("order_no"), "side",
                         "code", F.col("qty").cast("long").alias("qty"),
                         F.lit("market").alias("order_type"), *carry)
