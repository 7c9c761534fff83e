"""Breakout signal rules over ticks: phases, holidays, levels and entry, stop and exit tests.

Ticks join their session's levels on (symbol, session). The levels table is
small (one row per symbol and day), so adaptive execution broadcasts it; when
it is not, the sort-merge join's hot (symbol, session) partitions are split by
adaptive skew handling. Interval lookups (which position holds at a tick) are
equi-joins on (account or symbol, session) after each interval is spread over
the sessions it covers, so no key ever pairs all of its ticks with all of its
intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions import venues as V
from marketframe.functions.columns import hhmm, local_date, session_date, trunc_toward_zero

DEC = "decimal(20,8)"


def trading_phase(venue: Column, clock: Column) -> Column:
    """'trading', 'closing' or 'closed' from the venue and local HHMM clock."""
    def between(rng):
        return (clock >= rng[0]) & (clock < rng[1])

    kr, us = venue == "kr", venue == "us"
    return (F.when(venue == "coin", F.when(clock == V.COIN_CLOSING_HHMM, F.lit("closing"))
                   .otherwise(F.lit("trading")))
            .when(kr & between(V.TRADING_HOURS["kr"]), F.lit("trading"))
            .when(kr & between(V.CLOSING_HOURS["kr"]), F.lit("closing"))
            .when(us & between(V.TRADING_HOURS["us"]), F.lit("trading"))
            .when(us & between(V.CLOSING_HOURS["us"]), F.lit("closing"))
            .otherwise(F.lit("closed")))


def session_clock(ticks: DataFrame) -> DataFrame:
    """Add venue-local date, HHMM clock, session and trading phase to each tick."""
    clock = hhmm("ts", "venue")
    return ticks.select("*", local_date("ts", "venue").alias("local_date"),
                        clock.cast("int").alias("hhmm")) \
        .withColumn("session", session_date("ts", "venue")) \
        .withColumn("phase", trading_phase(F.col("venue"), F.col("hhmm")))


def drop_holidays(ticks: DataFrame, holidays: DataFrame) -> DataFrame:
    """Drop KR and US ticks whose session is a closed day of their venue.

    The holiday calendar grows with calendar days, not with data, so it is
    broadcast. Coin trades every day and is never dropped.
    """
    closed = holidays.where(F.col("venue").isin("kr", "us")).select(
        "venue", F.col("day").alias("session")).distinct()
    return ticks.join(F.broadcast(closed), ["venue", "session"], "left_anti")


def attach_levels(ticks: DataFrame, levels: DataFrame) -> DataFrame:
    """Give each tick its (symbol, session) levels; nulls where there are none."""
    lv = levels.select("symbol", "session", "target", "ma5", "ma10", "sum4", "stop", "eligible")
    return ticks.join(lv, ["symbol", "session"], "left")


def equity_entry(price: Column, target: Column, sum4: Column) -> Column:
    """At or above the target and at or above the live five-day average (4p >= sum4)."""
    return (price >= target) & (price * 4 >= sum4)


def equity_entry_ticks(ticks: DataFrame) -> DataFrame:
    """KR and US trading-phase ticks that meet the entry rule, before position state."""
    ok = (F.col("venue").isin("kr", "us") & (F.col("phase") == "trading")
          & F.col("target").isNotNull() & F.col("sum4").isNotNull()
          & equity_entry(F.col("price"), F.col("target"), F.col("sum4")))
    return ticks.where(ok).select("seq", "symbol", "venue", "ts", "session", "price", "target")


def equity_close_exit_ticks(ticks: DataFrame) -> DataFrame:
    """KR and US closing-phase ticks below the live five-day average."""
    ok = (F.col("venue").isin("kr", "us") & (F.col("phase") == "closing")
          & F.col("sum4").isNotNull() & (F.col("price") * 4 < F.col("sum4")))
    return ticks.where(ok).select("seq", "symbol", "venue", "ts", "session", "price", "sum4")


def coin_entry(price: Column, target: Column) -> Column:
    """Coin entry: strictly above the target truncated to a whole number."""
    return target.isNotNull() & (price > trunc_toward_zero(target))


def coin_stop(price: Column, stop: Column) -> Column:
    return stop.isNotNull() & (price < stop)


def coin_entry_stop_ticks(ticks: DataFrame) -> DataFrame:
    """Coin trading-phase ticks on eligible sessions that meet the entry or stop rule."""
    counted = ticks.where((F.col("venue") == "coin") & F.col("eligible")
                          & (F.col("phase") == "trading"))
    flagged = counted.select("seq", "symbol", "ts", "session", "price",
                             coin_entry(F.col("price"), F.col("target")).alias("entry"),
                             coin_stop(F.col("price"), F.col("stop")).alias("stop"))
    return flagged.where(F.col("entry") | F.col("stop"))


def spread_over_sessions(intervals: DataFrame, last_session: Column) -> DataFrame:
    """One row per session an interval [valid_from, valid_to) touches.

    Sessions are the venue's session dates; an open interval runs to
    ``last_session`` (a date column, typically a scalar subquery).
    """
    start = session_date("valid_from", "venue")
    end = F.coalesce(session_date("valid_to", "venue"), last_session)
    return intervals.where(end >= start).select(
        *intervals.columns, F.explode(F.sequence(start, end)).alias("session"))


def ticks_below_a_stop(ticks: DataFrame, holdings: DataFrame, fraction=V.EQUITY_STOP_FRACTION) -> DataFrame:
    """Ticks below the highest stop of their symbol and session.

    One price per symbol and session decides whether any account's stop can
    be met, so most ticks are dropped before they meet the accounts.
    """
    keys = ["symbol", "venue", "session"]
    highest = holdings.groupBy(*keys).agg(F.max("avg_price").alias("_dearest"))
    return ticks.join(highest, keys).where(F.col("price") < F.lit(fraction) * F.col("_dearest")).drop("_dearest")


def equity_stop_ticks(ticks: DataFrame, positions: DataFrame, watchlist: DataFrame,
                      fraction=V.EQUITY_STOP_FRACTION) -> DataFrame:
    """(account, tick) pairs where a reported equity holding is below its stop.

    ``ticks`` carry session and phase; ``positions`` are reconciled intervals.
    A tick counts in the trading phase when the position valid at its time
    holds a positive quantity and price < fraction * average price.
    """
    watched = watchlist.select("account", "symbol", "venue").distinct()
    held = (positions.where(F.col("venue").isin("kr", "us") & (F.col("qty") > 0))
            .join(watched, ["account", "symbol", "venue"], "left_semi"))
    trading = ticks.where(F.col("venue").isin("kr", "us") & (F.col("phase") == "trading"))
    last_session = trading.agg(F.max("session")).scalar()
    pieces = spread_over_sessions(held, last_session)
    joined = ticks_below_a_stop(trading, pieces, fraction).join(pieces, ["symbol", "venue", "session"])
    inside = (F.col("valid_from") <= F.col("ts")) & (F.col("valid_to").isNull() | (F.col("ts") < F.col("valid_to")))
    below = F.col("price") < F.lit(fraction) * F.col("avg_price")
    return joined.where(inside & below).select("account", "seq", "symbol", "venue", "ts", "price",
                                               "qty", "avg_price")


def coin_trend_gate(watchlist: DataFrame, levels: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep or drop each watched coin per session, selling a dropped holding.

    The held quantity is the reported one valid at 00:00 UTC of the session,
    found as an as-of lookup: session starts and position reports are merged
    per (account, symbol) and the last report at or before each start is
    carried forward. The window holds one account's history of one coin.
    """
    watched = watchlist.where(F.col("venue") == "coin").select("account", "symbol").distinct()
    coin_levels = levels.where(F.col("venue") == "coin").select(
        "symbol", "session", F.col("eligible").alias("passes"))
    grid = watched.join(coin_levels, "symbol").select(
        "account", "symbol", "session", "passes",
        F.to_timestamp(F.col("session")).alias("t"), F.lit(1).alias("_kind"),
        F.lit(None).cast(DEC).alias("qty"))
    reports = positions.where(F.col("venue") == "coin").select(
        "account", "symbol", F.lit(None).cast("date").alias("session"),
        F.lit(None).cast("boolean").alias("passes"), F.col("valid_from").alias("t"),
        F.lit(0).alias("_kind"), F.col("qty").cast(DEC).alias("qty"))
    w = (Window.partitionBy("account", "symbol").orderBy("t", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = grid.unionByName(reports).withColumn("held_qty", F.last("qty", ignorenulls=True).over(w))
    out = merged.where(F.col("_kind") == 1)
    held = F.coalesce("held_qty", F.lit(0).cast(DEC)).cast(DEC)
    return out.select("account", "symbol", "session", "passes", held.alias("held_qty"),
                      F.when(~F.col("passes") & (held > 0), held).otherwise(F.lit(0).cast(DEC))
                      .cast(DEC).alias("sell_qty"))
