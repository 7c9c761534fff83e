"""Daily bars and the breakout levels derived from them.

Ticks are the large input. They are reduced to one bar per symbol and session
with a partial (map-side) aggregate first, so a hot symbol costs one row per
task before the shuffle; every later window runs over the small bars table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions import venues as V
from marketframe.functions.columns import parse_decimal, session_date, trunc_toward_zero
from marketframe.sources import responses as R

DEC = "decimal(20,8)"
LEVEL = "decimal(38,10)"
BAR_COLUMNS = ["symbol", "session", "venue", "open", "high", "low", "close", "n_ticks"]
LEVEL_COLUMNS = ["symbol", "session", "venue", "open", "target", "ma5", "ma10", "sum4", "stop", "eligible"]


# The tick columns the batch jobs use: everything but the arrival time.
TRADE_COLUMNS = ["symbol", "venue", "ts", "seq", "price"]


def distinct_ticks(ticks: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Ticks with repeated deliveries removed, keeping ``columns`` (all by default).

    A repeated delivery is an exact copy of the whole row and ``seq`` names
    one trade, so a plain ``distinct`` over any projection that keeps ``seq``
    removes it. That plans as a hash aggregate with no aggregate buffers,
    where deduplicating on ``seq`` alone would keep the other columns with
    ``first`` and force a sort-based aggregate over every tick. Projecting
    first also prunes unused columns from the scan.
    """
    if columns is not None:
        if "seq" not in columns:
            raise ValueError("deduplication needs the seq column")
        ticks = ticks.select(*columns)
    return ticks.distinct()


def trade_order(ts: str = "ts", seq: str = "seq") -> Column:
    """(ts, seq) packed into one decimal that sorts the same way.

    Microseconds since the epoch times 10^20 plus seq shifted to be
    non-negative (below 2^64 < 10^20) fits decimal(38,0). A scalar ordering
    key lets ``min_by``/``max_by`` use a hash aggregate; a struct key would
    force a sort of every tick before the map-side combine.
    """
    micros = F.unix_micros(F.col(ts)).cast("decimal(38,0)")
    shifted = F.col(seq).cast("decimal(38,0)") + F.lit(Decimal(2 ** 63)).cast("decimal(38,0)")
    return (micros * F.lit(Decimal(10 ** 20)).cast("decimal(38,0)") + shifted).cast("decimal(38,0)")


def with_session(ticks: DataFrame) -> DataFrame:
    """Add each tick's session date (UTC for coin, the venue's local date for equities)."""
    return ticks.withColumn("session", session_date("ts", "venue"))


def daily_bars(ticks: DataFrame) -> DataFrame:
    """One OHLC bar per (symbol, session) from distinct ticks that carry a session.

    Open and close are the prices of the smallest and largest (ts, seq);
    arrival order plays no part.
    """
    order = trade_order()
    return ticks.groupBy("symbol", "session", "venue").agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.count(F.lit(1)).alias("n_ticks"),
    ).select(*BAR_COLUMNS)


# ---------------------------------------------------------------- vendor answers

def _vendor_rows(responses: DataFrame) -> DataFrame:
    """Every bar element of every readable answer, with the answer's status."""
    body, venue = F.col("body"), F.col("venue")
    coin = F.from_json(body, R.COIN_BARS)
    kr = F.from_json(body, R.KR_BARS)
    us = F.from_json(body, R.US_BARS)
    readable = (F.when(venue == "coin", R.is_json_array(body))
                .when(venue.isin("kr", "us"), R.is_json_object(body)).otherwise(F.lit(False)))
    rt_cd = F.when(venue == "kr", kr["rt_cd"]).when(venue == "us", us["rt_cd"])
    bars = (F.when(venue == "coin", F.transform(coin, lambda b: F.struct(
                b["session"].alias("day"), b["open"].alias("open"), b["high"].alias("high"),
                b["low"].alias("low"), b["close"].alias("close"))))
            .when(venue == "kr", F.transform(kr["output"], lambda b: F.struct(
                b["stck_bsop_date"].alias("day"), b["stck_oprc"].alias("open"),
                b["stck_hgpr"].alias("high"), b["stck_lwpr"].alias("low"), b["stck_clpr"].alias("close"))))
            .when(venue == "us", F.transform(us["output2"], lambda b: F.struct(
                b["xymd"].alias("day"), b["open"].alias("open"), b["high"].alias("high"),
                b["low"].alias("low"), b["clos"].alias("close")))))
    reason = (F.when(~venue.isin("coin", "kr", "us"), F.lit("unknown venue"))
              .when(~readable, F.lit("unreadable body"))
              .when(rt_cd.isNotNull() & (rt_cd != "0"), F.concat(F.lit("error answer rt_cd="), rt_cd)))
    return responses.select("symbol", "venue", "received_at", reason.alias("reason"), bars.alias("bars"))


def quarantined_bar_answers(responses: DataFrame) -> DataFrame:
    """Bar answers that give no bars, with the reason."""
    return _vendor_rows(responses).where(F.col("reason").isNotNull()) \
        .select("symbol", "venue", "received_at", "reason")


def vendor_bars(responses: DataFrame) -> DataFrame:
    """One bar per (symbol, session) from stored vendor answers; the newest answer wins."""
    rows = _vendor_rows(responses).where(F.col("reason").isNull())
    items = rows.select("symbol", "venue", "received_at", F.explode("bars").alias("b"))
    parsed = items.select(
        "symbol", "venue", "received_at", R.parse_day(F.col("b.day")).alias("session"),
        *[parse_decimal(F.col(f"b.{c}")).alias(c) for c in ("open", "high", "low", "close")])
    latest = parsed.where(F.col("session").isNotNull()).groupBy("symbol", "session").agg(
        F.max_by(F.struct("venue", "open", "high", "low", "close", "received_at"), "received_at").alias("b"))
    return latest.select("symbol", "session", "b.venue", "b.open", "b.high", "b.low", "b.close",
                         "b.received_at")


# ---------------------------------------------------------------- levels

def _bar_window() -> Window:
    return Window.partitionBy("symbol").orderBy("session")


def _trailing(col: str, n: int, fn) -> Column:
    """``fn`` over the ``n`` bars before the current one; null with fewer."""
    frame = _bar_window().rowsBetween(-n, -1)
    return F.when(F.count(col).over(frame) == n, fn(col).over(frame))


def breakout_target(k=V.BREAKOUT_K) -> Column:
    """Today's open plus k times the previous bar's range, rounded by venue."""
    w = _bar_window()
    prev_high, prev_low = F.lag("high").over(w), F.lag("low").over(w)
    raw = F.col("open") + F.lit(k) * (prev_high - prev_low)
    us = F.bround(F.bround("open", 4) + F.lit(k) * (F.bround(prev_high, 4) - F.bround(prev_low, 4)), 4)
    venue = F.col("venue")
    return (F.when(venue == "kr", trunc_toward_zero(raw).cast(LEVEL))
            .when(venue == "us", us.cast(LEVEL))
            .otherwise(raw.cast(LEVEL)))


def trailing_ma(n: int) -> Column:
    """Mean close of the n bars ending with the previous one (exact decimal)."""
    return _trailing("close", n, F.avg).cast(LEVEL)


def previous_close_sum(n: int = V.LIVE_MA_BARS - 1) -> Column:
    """Sum of the previous n closes; a tick's live average is (price + sum) / (n + 1)."""
    return _trailing("close", n, F.sum).cast(DEC)


def rolling_stop(n: int = V.COIN_STOP_BARS) -> Column:
    """Least of today's open and the lows of up to n - 1 earlier bars; null without one."""
    frame = _bar_window().rowsBetween(-(n - 1), -1)
    earlier_low = F.min("low").over(frame)
    return F.when(F.count("low").over(frame) >= 1, F.least(F.col("open"), earlier_low)).cast(DEC)


def trend_eligible(open_col: Column, ma5: Column, ma10: Column) -> Column:
    """Coin trend gate: fails when the open is below the greater available average."""
    return F.coalesce(~(open_col < F.greatest(ma5, ma10)), F.lit(True))


def next_session_levels(bars: DataFrame) -> DataFrame:
    """What the session after each symbol's latest bar needs, all but its open.

    The coming target is the open plus ``half_range``, and a coin's stop the
    lesser of the open and ``low29``. Only the latest bars of a symbol are
    gathered; columns that do not apply to its venue are null.
    """
    recent = Window.partitionBy("symbol").orderBy(F.desc("session"))
    age = F.col("_age")
    latest = (bars.withColumn("_age", F.row_number().over(recent)).where(age < V.COIN_STOP_BARS))

    def newest(value) -> Column:
        return F.max(F.when(age == 1, value))

    def closes(n: int, fn) -> Column:
        return F.when(F.count(F.lit(1)) >= n, fn(F.when(age <= n, F.col("close"))))

    high, low = F.col("high"), F.col("low")
    span = F.when(F.col("venue") == "us", F.bround(high, 4) - F.bround(low, 4)).otherwise(high - low)
    coin = F.col("venue") == "coin"
    return latest.groupBy("symbol", "venue").agg(
        newest(F.col("session")).alias("last_session"),
        newest(F.lit(V.BREAKOUT_K) * span).cast(LEVEL).alias("half_range"),
        closes(V.COIN_MA_SHORT, F.avg).cast(LEVEL).alias("ma5"),
        closes(V.COIN_MA_LONG, F.avg).cast(LEVEL).alias("ma10"),
        F.min("low").cast(DEC).alias("low29"),
        closes(V.LIVE_MA_BARS - 1, F.sum).cast(DEC).alias("sum4"),
    ).select("symbol", "venue", "last_session", "half_range",
             *[F.when(coin, F.col(c)).alias(c) for c in ("ma5", "ma10", "low29")],
             F.when(~coin, F.col("sum4")).alias("sum4"))


def breakout_levels(bars: DataFrame) -> DataFrame:
    """Target, averages, sum of closes, stop and trend eligibility of every bar.

    Every column comes from one window specification (per symbol, by
    session), so the whole job is one shuffle of the bars. Columns that do not
    apply to a venue are null.
    """
    coin = F.col("venue") == "coin"
    equity = F.col("venue").isin("kr", "us")
    levels = bars.select(
        "symbol", "session", "venue", "open",
        breakout_target().alias("target"),
        F.when(coin, trailing_ma(V.COIN_MA_SHORT)).alias("ma5"),
        F.when(coin, trailing_ma(V.COIN_MA_LONG)).alias("ma10"),
        F.when(equity, previous_close_sum()).alias("sum4"),
        F.when(coin, rolling_stop()).alias("stop"))
    return levels.withColumn(
        "eligible", F.when(coin, trend_eligible(F.col("open"), F.col("ma5"), F.col("ma10")))
    ).select(*LEVEL_COLUMNS)
