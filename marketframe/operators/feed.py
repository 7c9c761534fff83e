"""What the tick feed lost and how late it was."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions import venues as V
from marketframe.functions.columns import floor_div, session_date
from marketframe.operators.bars import LEVEL, trade_order
from marketframe.operators.signals import coin_entry, drop_holidays, equity_entry

PRICES = ("open", "high", "low", "close")


def feed_audit(feed: DataFrame, vendor: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compare the feed's daily bars with the vendors' finished ones.

    A vendor's bar is finished when it was received after its session's date.
    Sessions outside the time that the feed covers at a venue, and closed
    days, are left out. ``target_shift`` is the error that the feed's range
    causes in the next session's target.
    """
    span = feed.groupBy("venue").agg(F.min("session").alias("_first"), F.max("session").alias("_last"))
    complete = F.lit(True)
    for p in PRICES:
        complete = complete & F.col(p).isNotNull()
    finished = vendor.where(complete & (session_date("received_at", "venue") > F.col("session")))
    ours = feed.select("symbol", "session", F.col("venue").alias("_venue"), "n_ticks", F.struct(*PRICES).alias("f"))
    theirs = finished.select("symbol", "session", F.col("venue").alias("_vendor_venue"), F.struct(*PRICES).alias("v"))
    both = ours.join(theirs, ["symbol", "session"], "full").withColumn("venue", F.coalesce("_venue", "_vendor_venue"))
    # One row per venue.
    both = both.join(F.broadcast(span), "venue").where(F.col("session").between(F.col("_first"), F.col("_last")))
    status = (F.when(F.col("v").isNull(), "unchecked").when(F.col("f").isNull(), "missing")
              .when((F.col("v.high") > F.col("f.high")) | (F.col("v.low") < F.col("f.low")), "lost_trades")
              .when(F.col("v") != F.col("f"), "differs").otherwise("equal"))
    shift = F.lit(V.BREAKOUT_K) * ((F.col("v.high") - F.col("v.low")) - (F.col("f.high") - F.col("f.low")))
    return drop_holidays(both, holidays).select(
        "symbol", "session", "venue", F.coalesce("n_ticks", F.lit(0)).cast("long").alias("n_ticks"),
        status.alias("status"), shift.cast(LEVEL).alias("target_shift"))


def entry_slippage(ticks: DataFrame) -> DataFrame:
    """The first entry tick to arrive in each session, and the next trade that could follow it.

    ``ticks`` are distinct and carry arrival time, session, phase and levels.
    Whoever acts on a tick can trade only after it has arrived, so the fill is
    the first trade after that moment.
    """
    price, target = F.col("price"), F.col("target")
    enters = F.when(F.col("venue") == "coin", F.col("eligible") & coin_entry(price, target)).otherwise(
        equity_entry(price, target, F.col("sum4")))
    arrival = trade_order("received_at")
    triggers = ticks.where((F.col("phase") == "trading") & enters).groupBy("symbol", "session", "venue").agg(
        F.max("target").alias("target"), F.min_by("seq", arrival).alias("trigger_seq"),
        F.min_by("price", arrival).alias("trigger_price"), F.min_by("ts", arrival).alias("_traded"),
        F.min("received_at").alias("_arrived"))
    order = trade_order()
    fills = (ticks.select("symbol", "session", "ts", "seq", "price")
             .join(triggers.select("symbol", "session", "_arrived"), ["symbol", "session"])
             .where(F.col("ts") > F.col("_arrived")).groupBy("symbol", "session")
             .agg(F.min_by("seq", order).alias("fill_seq"), F.min_by("price", order).alias("fill_price")))
    delay = floor_div(F.unix_micros("_arrived") - F.unix_micros("_traded"), 1000)
    slippage = F.when(target != 0, F.col("fill_price").cast("double") / target.cast("double") - 1)
    return triggers.join(fills, ["symbol", "session"], "left").select(
        "symbol", "session", "venue", "target", "trigger_seq", "trigger_price", delay.alias("delay_ms"),
        "fill_seq", "fill_price", slippage.alias("slippage"))
