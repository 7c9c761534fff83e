"""Backtests: what the value ranking and the breakout rules would have earned."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import pad_code
from marketframe.operators import decisions as D
from marketframe.operators.bars import breakout_target
from marketframe.operators.factors import FACTORS, snapshot_windows, window_prices
from marketframe.operators.ranks import average_rank, row_places
from marketframe.operators.signals import coin_entry, coin_stop

BREAKOUT_FACTORS = tuple(Decimal(i) / 10 for i in range(1, 11))


def ranking_returns(refreshed: DataFrame, picks: DataFrame, quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Mean return of each snapshot's picks and of its whole universe until the next snapshot.

    Stocks are bought at their last price and sold at the last quote of the
    next snapshot's window or, without one, at its listed close. A stock with
    either price missing or 0 has no return. The last snapshot gives no row.
    """
    windows = snapshot_windows(listings.select("snapshot"))
    quoted = window_prices(quotes, windows).select(
        F.col("snapshot").alias("next_snapshot"), "code", F.col("last_price").alias("_quoted"))
    listed = listings.groupBy(F.col("snapshot").alias("next_snapshot"), pad_code("code").alias("code")).agg(
        F.max("close").alias("_listed"))
    picked = picks.select("snapshot", "code", F.lit(True).alias("_picked"))
    stocks = (refreshed.select("snapshot", "code", "last_price").join(F.broadcast(next_snapshots(listings)), "snapshot")
              .join(F.broadcast(picked), ["snapshot", "code"], "left")
              .join(quoted, ["next_snapshot", "code"], "left")
              .join(listed, ["next_snapshot", "code"], "left"))
    bought, sold = F.col("last_price"), F.coalesce("_quoted", "_listed")
    stocks = stocks.withColumn("_return", F.when((bought != 0) & (sold != 0), sold / bought - 1))
    of_pick = F.when(F.col("_picked"), F.col("_return"))
    returns = stocks.groupBy("snapshot", "next_snapshot").agg(
        F.count("_picked").alias("n_picks"), F.count(of_pick).alias("n_valued"),
        F.avg(of_pick).alias("picks_return"), F.avg("_return").alias("universe_return"))
    # One row per snapshot is left, so all of them fit one array.
    all_rows = returns.agg(F.array_sort(F.collect_list(F.struct(*returns.columns))).alias("rows"))
    growth = F.aggregate(F.slice("rows", F.lit(1), F.col("at") + 1), F.lit(1.0),
                         lambda value, row: value * (1 + F.coalesce(row["picks_return"], F.lit(0.0))))
    return all_rows.select("rows", F.posexplode("rows").alias("at", "row")).select("row.*", growth.alias("growth"))


def factor_targets(bars: DataFrame, factors: tuple[Decimal, ...]) -> DataFrame:
    """Each session's breakout targets, one for every range factor."""
    return bars.select("symbol", "session", F.array(*[
        F.struct(F.lit(k).cast("decimal(2,1)").alias("k"), breakout_target(k).alias("target"))
        for k in factors]).alias("targets"))


def _entries(factors: tuple[Decimal, ...], enters: Callable[[Column], Column]) -> Column:
    """A digit for each factor: 1 if a tick ``enters`` by its target."""
    return F.concat(*[F.when(enters(F.col("targets")[i]["target"]), "1").otherwise("0") for i in range(len(factors))])


def _replayed(events: DataFrame, kind: str, factors: tuple[Decimal, ...]) -> DataFrame:
    """Decisions of one imaginary account for each range factor, a unit at a time."""
    return D.decide_each(events, kind, tuple(str(k) for k in factors), Decimal(1))


def _events(df: DataFrame, order: int) -> DataFrame:
    df = df.withColumn("ord", F.lit(order))
    return D.as_events(df, [c for c in df.columns if c in D.EVENT_COLUMNS], "entries")


def equity_trades(ticks: DataFrame, targets: DataFrame, factors: tuple[Decimal, ...]) -> DataFrame:
    """KR and US decisions for every factor, one share at a time.

    Ticks are reduced once, with the session's least target: a tick that
    enters for any factor enters for that one too, and is kept.
    """
    no_reports = ticks.sparkSession.createDataFrame([], "symbol string, venue string, received_at timestamp")
    lowest = ticks.withColumn("target", F.array_min(F.col("targets.target")))
    kept = D.equity_candidates(lowest, no_reports).join(targets, ["symbol", "session"])
    tested = kept.withColumn("entries", _entries(factors, lambda target: F.col("entry") & (F.col("price") >= target)))
    return _replayed(_events(tested, D.TICK), "equity", factors)


def coin_trades(ticks: DataFrame, levels: DataFrame, factors: tuple[Decimal, ...]) -> DataFrame:
    """Coin decisions for every factor, one coin at a time.

    A tick that passes the same tests as the one before it changes no
    position, unless it both enters and stops. Such ticks are dropped. Every
    session ends flat.
    """
    price = F.col("price")
    flagged = (ticks.where((F.col("venue") == "coin") & F.col("eligible") & (F.col("phase") == "trading"))
               .select("symbol", "venue", "session", "ts", "seq", "price",
                       _entries(factors, lambda target: coin_entry(price, target)).alias("entries"),
                       coin_stop(price, F.col("stop")).alias("stop"))
               .withColumn("_enters", F.contains("entries", F.lit("1")))
               .where(F.col("_enters") | F.col("stop"))
               .withColumn("_piece", D.time_piece("ts", D.PIECE_MINUTES)))
    passed = F.struct("entries", "stop")
    before = F.lag(passed).over(Window.partitionBy("symbol", "session", "_piece").orderBy("ts", "seq"))
    kept = flagged.withColumn("_before", before).where(
        F.col("_before").isNull() | (F.col("_before") != passed) | (F.col("_enters") & F.col("stop")))
    ends = (D.coin_session_events(levels, ticks).where(F.col("ord") == D.LIQUIDATION)
            .withColumn("seq", F.lit(-1)).withColumn("entries", F.lit("0" * len(factors))))
    return _replayed(_events(kept, D.TICK).unionByName(_events(ends, D.LIQUIDATION)), "coin", factors)


def trade_results(decisions: DataFrame) -> DataFrame:
    """Trades, wins, growth and greatest fall of each account and symbol.

    Every sale ends the purchase just before it; a purchase without a sale is
    no trade.
    """
    in_time = Window.partitionBy("account", "symbol").orderBy("ts", "seq")
    trades = (decisions.withColumn("_bought", F.lag("price").over(in_time)).where(F.col("side") == "sell")
              .withColumn("_ratio", F.col("price").cast("double") / F.col("_bought").cast("double")))
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = trades.withColumn("_value", F.product("_ratio").over(so_far))
    value = value.withColumn("_peak", F.greatest(F.lit(1.0), F.max("_value").over(so_far)))
    return value.groupBy("account", "symbol").agg(
        F.count(F.lit(1)).alias("trades"), F.count_if(F.col("price") > F.col("_bought")).alias("wins"),
        F.product("_ratio").alias("growth"), F.max(1 - F.col("_value") / F.col("_peak")).alias("max_drawdown"))


def breakout_backtest(ticks: DataFrame, bars: DataFrame, levels: DataFrame,
                      factors: tuple[Decimal, ...] = BREAKOUT_FACTORS) -> DataFrame:
    """Results of the breakout rules on every symbol for each range factor.

    ``ticks`` carry session and phase; ``bars`` and ``levels`` hold one row per
    symbol and session.
    """
    targets = factor_targets(bars, factors)
    labelled = ticks.join(levels.drop("venue", "open", "target").join(targets, ["symbol", "session"]),
                          ["symbol", "session"], "left")
    decisions = equity_trades(labelled, targets, factors).unionByName(coin_trades(labelled, levels, factors))
    results = trade_results(decisions).withColumn("k", F.col("account").cast("decimal(2,1)")).drop("account")
    every = bars.select("symbol", "venue").distinct().withColumn(
        "k", F.explode(F.array(*[F.lit(k).cast("decimal(2,1)") for k in factors])))
    return every.join(results, ["symbol", "k"], "left").select(
        "symbol", "venue", "k", F.coalesce("trades", F.lit(0)).cast("long").alias("trades"),
        F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
        F.coalesce("growth", F.lit(1.0)).alias("growth"), F.coalesce("max_drawdown", F.lit(0.0)).alias("max_drawdown"))


def valued_stocks(stocks: DataFrame, listings: DataFrame) -> DataFrame:
    """Each stock's positive ratios, one row per factor, with its return until the next snapshot.

    ``stocks`` hold price and per-share values. The return is null when the
    next snapshot lists no positive close. The last snapshot gives no rows.
    """
    price = F.col("price")
    ratios = stocks.select("snapshot", "code", "price", *[
        F.when(F.col(v) != 0, price / F.col(v)).alias(k) for k, v in FACTORS.items()])
    long = ratios.unpivot(["snapshot", "code", "price"], list(FACTORS), "factor", "ratio")
    valid = long.where((price > 0) & (F.col("ratio") > 0) & (F.col("ratio") < float("inf")))
    closes = listings.where(F.col("close") > 0).groupBy(
        F.col("snapshot").alias("next_snapshot"), pad_code("code").alias("code")).agg(F.max("close").alias("_close"))
    return (valid.join(F.broadcast(next_snapshots(listings)), "snapshot").join(closes, ["next_snapshot", "code"], "left")
            .select("snapshot", "factor", "code", "ratio", (F.col("_close") / price - 1).alias("return")))


def next_snapshots(listings: DataFrame) -> DataFrame:
    """Each snapshot but the last with the one after it."""
    windows = snapshot_windows(listings.select("snapshot"))
    return windows.select("snapshot", F.col("end").alias("start")).join(
        F.broadcast(windows.select(F.col("snapshot").alias("next_snapshot"), "start")), "start").drop("start")


def factor_study(valued: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Returns of the cheapest and dearest fifth by each factor, and how far cheapness and return agree.

    Stocks without a return are only counted. ``snapshots`` name those that
    get a row for every factor, with or without stocks.
    """
    by = ["snapshot", "factor"]
    lost = valued.groupBy(*by).agg(F.count_if(F.col("return").isNull()).alias("n_lost"))
    ranked = row_places(valued.where(F.col("return").isNotNull()), by, "ratio", "code", "_place", "_n")
    ranked = average_rank(average_rank(ranked, by, "ratio", "_ratio_rank"), by, "return", "_return_rank")
    fifth = F.floor(F.col("_n") / 5)
    varies = (F.min("_ratio_rank") < F.max("_ratio_rank")) & (F.min("_return_rank") < F.max("_return_rank"))
    results = ranked.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg("return").alias("mean_return"),
        F.avg(F.when(F.col("_place") <= fifth, F.col("return"))).alias("cheap_return"),
        F.avg(F.when(F.col("_place") > F.col("_n") - fifth, F.col("return"))).alias("dear_return"),
        F.when(varies, F.round(F.corr("_ratio_rank", "_return_rank"), 6)).alias("rank_correlation"))
    every = snapshots.select("snapshot", F.explode(F.array(*[F.lit(f) for f in FACTORS])).alias("factor"))
    return every.join(lost, by, "left").join(results, by, "left").select(
        *by, F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("n_lost", F.lit(0)).alias("n_lost"),
        "mean_return", "cheap_return", "dear_return", "rank_correlation")
