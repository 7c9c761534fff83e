"""Multi-factor value ranking: quotes, valuation ratios, ranks and top picks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import (pad_code, snapshot_time,
                                           trunc_toward_zero, unsigned_price)
from marketframe.operators.bars import trade_order
from marketframe.operators.ranks import average_rank

FACTORS = {"per": "eps", "pbr": "bps", "pcr": "cfps", "psr": "sps"}

# Day key given to times in the last, open-ended snapshot window.
OPEN_WINDOW_DAY = _dt.date(9999, 12, 31)


def quote_prices(quotes: DataFrame) -> DataFrame:
    """Broker quotes with six-digit codes and unsigned integer prices."""
    return quotes.select("seq", pad_code("code").alias("code"), "ts",
                         unsigned_price("raw_price").alias("price"))


def snapshot_windows(snapshots: DataFrame) -> DataFrame:
    """For each snapshot, the time window [start, end) it owns.

    ``start`` is the snapshot's own time (its key read as Seoul time) and
    ``end`` the next snapshot's; the last window has no end. The snapshot
    calendar (one entry per snapshot, a few dozen a year) is gathered into
    one sorted array by a scalar subquery, and each snapshot takes the first
    start after its own from it, so no pairs of snapshots are formed.
    """
    starts = snapshots.select("snapshot").distinct().select(
        "snapshot", snapshot_time("snapshot").alias("start"))
    calendar = starts.agg(F.array_sort(F.collect_list("start"))).scalar()
    with_calendar = starts.select("snapshot", "start", calendar.alias("_calendar"))
    later = F.filter(F.col("_calendar"), lambda t: t > F.col("start"))
    return with_calendar.select("snapshot", "start", F.array_min(later).alias("end"))


def assign_snapshot(df: DataFrame, ts_col: str, windows: DataFrame) -> DataFrame:
    """Tag each row with the snapshot whose window holds ``ts_col``.

    A range join rewritten as an equi-join on a day key: each window is
    spread over the UTC days it covers, rows join on their own day and the
    exact bounds are checked after. Times in the open last window share one
    sentinel day. The windows side has a few rows per calendar day
    whatever the number of quotes, so it is broadcast; rows outside every window are dropped.
    """
    last_start = windows.agg(F.max("start")).scalar()
    closed = windows.where(F.col("end").isNotNull()).select(
        "snapshot", "start", "end",
        F.explode(F.sequence(F.to_date("start"), F.to_date("end"))).alias("_day"))
    open_tail = windows.where(F.col("end").isNull()).select(
        "snapshot", "start", "end", F.lit(OPEN_WINDOW_DAY).alias("_day"))
    pieces = closed.unionByName(open_tail)
    ts = F.col(ts_col)
    keyed = df.withColumn(
        "_day", F.when(ts >= last_start, F.lit(OPEN_WINDOW_DAY)).otherwise(F.to_date(ts)))
    joined = keyed.join(F.broadcast(pieces), "_day")
    inside = (ts >= F.col("start")) & (F.col("end").isNull() | (ts < F.col("end")))
    return joined.where(inside).drop("_day", "start", "end")


def window_prices(quotes: DataFrame, windows: DataFrame) -> DataFrame:
    """First and last non-null quote price of each code in each snapshot window.

    The aggregate is partial per task before the shuffle, so a heavily quoted
    code costs one row per task.
    """
    priced = quote_prices(quotes).where(F.col("price").isNotNull())
    tagged = assign_snapshot(priced, "ts", windows)
    order = trade_order()
    return tagged.groupBy("snapshot", "code").agg(
        F.min_by("price", order).alias("first_price"),
        F.max_by("price", order).alias("last_price"))


def refresh_universe(universe: DataFrame, quotes: DataFrame) -> DataFrame:
    """Universe rows plus the first and last quote of their snapshot's window.

    With no usable quote in the window both stay at the stored price. Market
    cap and membership are not recomputed.
    """
    windows = snapshot_windows(universe.select("snapshot"))
    prices = window_prices(quotes, windows)
    return (universe.join(prices, ["snapshot", "code"], "left")
            .withColumn("first_price", F.coalesce("first_price", "price"))
            .withColumn("last_price", F.coalesce("last_price", "price")))


def refreshed_prices(refreshed_universe: DataFrame) -> DataFrame:
    """The stored, first and last price of each universe stock."""
    return refreshed_universe.select("snapshot", "code", "name", F.col("price").alias("stored_price"),
                                     "first_price", "last_price")


def valuation_ratios(refreshed_universe: DataFrame, division: str = "real",
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """PER, PBR, PCR and PSR from the first refreshed price and per-share values.

    ``division='real'`` divides exactly; ``'integer'`` truncates the divisor
    and the quotient toward zero. A zero or null divisor gives null. Columns
    named in ``carry`` are passed through.
    """
    p = F.col("first_price")

    def ratio(per_share):
        d = F.col(per_share)
        if division == "real":
            return F.when(d != 0, p / d)
        if division == "integer":
            di = trunc_toward_zero(d).cast("long")
            return F.when(di != 0, trunc_toward_zero(p / di).cast("long").cast("double"))
        raise ValueError(f"unknown division {division!r}")

    return refreshed_universe.select("snapshot", "code", "name", p.alias("price"),
                                     *[ratio(v).alias(k) for k, v in FACTORS.items()], *carry)


def factor_ranks(ratios: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Average rank of each positive ratio within (snapshot, factor).

    Each factor is filtered on its own (null, NaN and non-positive ratios
    drop), and ranked before any stock is dropped for another factor.
    """
    long = ratios.unpivot(["snapshot", "code", "name", *carry], list(FACTORS), "factor", "ratio")
    valid = long.where(F.col("ratio").isNotNull() & ~F.isnan("ratio") & (F.col("ratio") > 0))
    return average_rank(valid, ["snapshot", "factor"], "ratio", "rank")


def composite_ranking(ranks: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Stocks ranked on all four factors, their rank sum and its average rank."""
    aggs = []
    for f in FACTORS:
        aggs.append(F.max(F.when(F.col("factor") == f, F.col("ratio"))).alias(f))
    for f in FACTORS:
        aggs.append(F.max(F.when(F.col("factor") == f, F.col("rank"))).alias(f"rank_{f}"))
    combined = (ranks.groupBy("snapshot", "code")
                .agg(F.first("name").alias("name"), *[F.first(c).alias(c) for c in carry],
                     F.count(F.lit(1)).alias("_n"), *aggs)
                .where(F.col("_n") == len(FACTORS)))
    rank_sum = sum(F.col(f"rank_{f}") for f in FACTORS)
    return (average_rank(combined.withColumn("rank_sum", rank_sum), ["snapshot"], "rank_sum", "rank_total")
            .select("snapshot", "code", "name", *FACTORS, *[f"rank_{f}" for f in FACTORS],
                    "rank_sum", "rank_total", *carry))


def top_picks(ranking: DataFrame, n: int = 20, carry: tuple[str, ...] = ()) -> DataFrame:
    """The ``n`` best composite ranks per snapshot; ties at the cut do not extend it."""
    w = Window.partitionBy("snapshot").orderBy(F.asc("rank_total"), F.asc("code"))
    return (ranking.withColumn("pick", F.row_number().over(w))
            .where(F.col("pick") <= n)
            .select("snapshot", "code", "name", "rank_total", "pick", *carry))
