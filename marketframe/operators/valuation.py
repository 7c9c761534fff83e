"""Breakout accounts at market prices: profit by session, and what one session could lose."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import session_date
from marketframe.operators.accounts import exact_product

AMOUNT = "decimal(38,8)"
# The worst twentieth of all sessions measures the risk.
TAIL = 20


def venue_calendar(bars: DataFrame) -> DataFrame:
    """Each venue's sessions in order: one row per venue, one entry per day."""
    return bars.groupBy("venue").agg(F.array_sort(F.collect_set("session")).alias("days"))


def carried_forward(df: DataFrame, keys: list[str], day: str, calendar: DataFrame) -> DataFrame:
    """Repeat each row for its venue's sessions from ``day`` until the key's next row, as ``session``.

    ``keys`` hold the venue and have one row a day.
    """
    following = df.withColumn("_next", F.lead(day).over(Window.partitionBy(*keys).orderBy(day)))
    held = F.filter("days", lambda d: (d >= F.col(day)) & (F.col("_next").isNull() | (d < F.col("_next"))))
    return (following.join(F.broadcast(calendar), "venue").withColumn("_session", F.explode(held))
            .drop("days", "_next", day).withColumnRenamed("_session", "session"))


def account_sessions(answers: DataFrame, calendar: DataFrame) -> DataFrame:
    """The balance answer that counts for each account and session: the latest one dated no later."""
    dated = answers.withColumn("_day", session_date("received_at", "venue"))
    latest = dated.groupBy("account", "venue", "_day").agg(F.max("received_at").alias("received_at"))
    return carried_forward(latest, ["account", "venue"], "_day", calendar)


def priced_holdings(sessions: DataFrame, positions: DataFrame, bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Holdings of each account and session with the latest close of their symbol.

    An account without holdings keeps a row without a symbol; ``price`` is
    null before a symbol's first bar.
    """
    held = positions.where((F.col("qty") > 0) & (F.col("avg_price") > 0)).select(
        "account", "received_at", "symbol", "qty", "avg_price")
    closes = carried_forward(bars.select("symbol", "venue", F.col("session").alias("_day"), F.col("close").alias("price")),
                             ["symbol", "venue"], "_day", calendar)
    return (sessions.join(held, ["account", "received_at"], "left")
            .join(closes, ["venue", "symbol", "session"], "left"))


def account_profit(holdings: DataFrame) -> DataFrame:
    """Cost, market value and profit of the priced holdings of each account and session."""
    priced = F.col("price").isNotNull()

    def total(price: str):
        exact = F.sum(F.when(priced, exact_product(F.col("qty"), F.col(price))))
        return F.coalesce(F.bround(exact, 8), F.lit(0)).cast(AMOUNT)

    sums = holdings.groupBy("account", "venue", "session").agg(
        F.count("symbol").alias("n_held"), F.count_if(F.col("symbol").isNotNull() & ~priced).alias("n_unpriced"),
        total("avg_price").alias("cost"), total("price").alias("market_value"))
    # A difference of 38-digit decimals would lose its last place.
    profit = (F.col("market_value").cast("decimal(37,8)") - F.col("cost").cast("decimal(37,8)")).cast(AMOUNT)
    return sums.withColumn("profit", profit).withColumn(
        "profit_share", F.when(F.col("cost") != 0, F.col("profit").cast("double") / F.col("cost").cast("double")))


def account_risk(holdings: DataFrame, bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Losses of each account's ``holdings`` if any past session's price moves came again.

    ``holdings`` are those of one session per account. ``value_at_risk`` is the
    least loss of the worst twentieth of sessions, ``expected_shortfall`` their
    mean. A symbol that did not trade in a session did not move.
    """
    before = F.lag("close").over(Window.partitionBy("symbol", "venue").orderBy("session"))
    moves = bars.select("symbol", "venue", F.col("session").alias("day"),
                        (F.col("close").cast("double") / F.nullif(before, F.lit(0)).cast("double") - 1).alias("_move"))
    worth = exact_product(F.col("qty"), F.col("price")).cast("double")
    losses = (holdings.where(F.col("price").isNotNull()).select("account", "venue", "symbol", worth.alias("_worth"))
              .join(moves.where(F.col("_move").isNotNull()), ["venue", "symbol"])
              .groupBy("account", "venue", "day").agg(F.sum(F.col("_worth") * F.col("_move")).alias("_gain")))
    # An account has one gain per session at most; sessions without one gained nothing.
    gains = losses.groupBy("account", "venue").agg(F.map_from_entries(F.collect_list(F.struct("day", "_gain"))).alias("_gains"))
    every = account_profit(holdings).join(F.broadcast(calendar), "venue").join(gains, ["account", "venue"], "left")
    scenarios = F.transform(F.slice("days", F.lit(2), F.size("days")), lambda d: F.struct(
        F.coalesce(F.try_element_at("_gains", d), F.lit(0.0)).alias("gain"), d.alias("day")))
    ordered = every.withColumn("_worst", F.array_sort(scenarios)).withColumn("n_sessions", F.size("_worst").cast("long"))
    k = F.ceil(F.col("n_sessions") / TAIL).cast("int")
    tail = F.aggregate(F.slice("_worst", F.lit(1), k), F.lit(0.0), lambda total, s: total + s["gain"])
    first = F.get("_worst", F.lit(0))
    some = F.col("n_sessions") > 0
    return ordered.select(
        "account", "venue", "market_value", "n_sessions",
        F.when(some, 0.0 - F.get("_worst", k - 1)["gain"]).alias("value_at_risk"),
        F.when(some, 0.0 - tail / k).alias("expected_shortfall"),
        F.when(first["gain"] < 0, first["day"]).alias("worst_session"))
