"""Account operators: holdings, quotas, balances, budgets, positions and open orders.

Each stored answer is one row; values that depend on one answer only (cash,
equity, order counts) are computed inside that row with higher-order array
functions, so they need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import (floor_div, pad_code, pair_symbol, parse_decimal,
                                           parse_signed_int, strip_broker_prefix, trunc_toward_zero,
                                           unsigned_price)
from marketframe.sources import responses as R

DEC = "decimal(20,8)"
# Number of equal slots the desk splits its funds into.
DESK_SLOTS = 20
# Currency of coin cash.
CASH_CURRENCY = "KRW"
# Coin budget: truncated to thousands, less a fee reserve.
COIN_BUDGET_UNIT = 1000
COIN_FEE_RESERVE = 5000


# ---------------------------------------------------------------- desk answers

def desk_answers(responses: DataFrame) -> DataFrame:
    """One row per desk balance answer with cash, valuation, count and holdings."""
    b = R.parse_body(F.col("body"), R.DESK_BALANCE)
    parsed = R.answers(responses, "desk", "balance").select("account", "received_at", b.alias("b"))
    return parsed.select(
        "account", "received_at",
        parse_signed_int(F.col("b").getField(R.DESK_CASH)).alias("cash"),
        parse_signed_int(F.col("b").getField(R.DESK_VALUATION)).alias("valuation"),
        parse_signed_int(F.col("b").getField(R.DESK_COUNT)).alias("holdings"),
        F.col("b.holdings").alias("holding_list"))


def desk_holdings(answers: DataFrame, keys: tuple[str, ...] = ("account", "received_at")) -> DataFrame:
    """Holdings rows of each desk answer, one per plain six-digit code.

    Quantities of a code listed twice add up; name and price come from its
    first listing. Answers without holdings give no rows. ``keys`` name the
    columns that identify an answer.
    """
    items = answers.select(*keys, F.posexplode("holding_list").alias("pos", "h"))
    code = pad_code(strip_broker_prefix(F.col("h").getField(R.DESK_CODE)))
    first = F.struct(F.col("h").getField(R.DESK_NAME).alias("name"),
                     unsigned_price(F.col("h").getField(R.DESK_PRICE)).alias("price"))
    return (items.withColumn("code", code)
            .groupBy(*keys, "code")
            .agg(F.sum(parse_signed_int(F.col("h").getField(R.DESK_QTY))).alias("qty"),
                 F.min_by(first, "pos").alias("first"))
            .select(*keys, "code", "first.name", "qty", "first.price"))


def with_quota(answers: DataFrame, slots: int = DESK_SLOTS) -> DataFrame:
    """Add each answer's per-stock quota: floor((cash + valuation) / slots)."""
    return answers.withColumn("quota", floor_div(F.col("cash") + F.col("valuation"), slots))


def desk_quotas(answers: DataFrame, slots: int = DESK_SLOTS) -> DataFrame:
    """Per-stock quota of each desk answer, with the figures it comes from."""
    return with_quota(answers, slots).select("account", "received_at", "cash", "valuation",
                                             "holdings", "quota")


def desk_valuation_check(answers: DataFrame, holdings: DataFrame) -> DataFrame:
    """Reported valuation and count of each answer against its holdings."""
    computed = holdings.groupBy("account", "received_at").agg(
        F.sum(F.col("qty") * F.col("price")).alias("computed"),
        F.count(F.lit(1)).alias("computed_count"))
    joined = answers.join(computed, ["account", "received_at"], "left")
    return joined.select(
        "account", "received_at", F.col("valuation").alias("reported"),
        F.coalesce("computed", F.lit(0)).cast("long").alias("computed"),
        F.col("holdings").alias("reported_count"),
        F.coalesce("computed_count", F.lit(0)).cast("long").alias("computed_count"),
        F.coalesce(F.col("valuation") == F.coalesce("computed", F.lit(0)), F.lit(False)).alias("matches"))


# ---------------------------------------------------------------- coin balances

def coin_answers(responses: DataFrame) -> DataFrame:
    """One row per coin balance answer with its records parsed."""
    return R.answers(responses, "coin", "balance").select(
        "account", "venue", "received_at", R.parse_body(F.col("body"), R.COIN_BALANCE).alias("records"))


def coin_balances(coin: DataFrame) -> DataFrame:
    """One row per currency record of each coin balance answer."""
    rec = coin.select("account", "received_at", F.explode("records").alias("r"))
    currency, unit = F.col("r.currency"), F.col("r.unit_currency")
    return rec.select(
        "account", "received_at", currency.alias("currency"), unit.alias("unit_currency"),
        F.when(currency != unit, pair_symbol(unit, currency)).alias("symbol"),
        parse_decimal(F.col("r.balance")).alias("balance"),
        parse_decimal(F.col("r.avg_buy_price")).alias("avg_buy_price"))


def _coin_cash(records: Column) -> Column:
    """Sum of the cash records' balances, exact (decimal(30,8) holds any such sum)."""
    cash_rows = F.filter(records, lambda r: r["currency"] == CASH_CURRENCY)
    return F.aggregate(cash_rows, F.lit(0).cast("decimal(30,8)"),
                       lambda acc, r: (acc + F.coalesce(parse_decimal(r["balance"]), F.lit(0)))
                       .cast("decimal(30,8)"))


def exact_product(a: Column, b: Column) -> Column:
    """a * b for decimal(20,8) values, kept to all 16 places.

    Spark narrows the scale of a product whose type would pass 38 digits, so
    ``a`` is multiplied by the whole and the fractional part of ``b`` apart,
    whose product types hold every digit.
    """
    whole = trunc_toward_zero(b).cast("decimal(12,0)")
    fraction = (b - whole).cast("decimal(9,8)")
    return ((a * whole).cast("decimal(37,16)") + (a * fraction).cast("decimal(37,16)")).cast("decimal(37,16)")


def _coin_cost(records: Column) -> Column:
    """Sum of balance * average buy price over coins bought at a non-zero cost."""
    held = F.filter(records, lambda r: (r["currency"] != CASH_CURRENCY)
                    & (parse_decimal(r["avg_buy_price"]) != 0))
    return F.aggregate(held, F.lit(0).cast("decimal(37,16)"),
                       lambda acc, r: (acc + F.coalesce(exact_product(parse_decimal(r["balance"]),
                                                                      parse_decimal(r["avg_buy_price"])),
                                                        F.lit(0)))
                       .cast("decimal(37,16)"))


def coin_equity(coin: DataFrame) -> DataFrame:
    """Cash and cost-basis equity of each coin answer.

    equity = cash + sum of balance * average buy price over coins bought at a
    non-zero cost, whether watched or not; rounded half to even to 8 places.
    """
    cash = _coin_cash(F.col("records"))
    total = cash.cast("decimal(37,16)") + _coin_cost(F.col("records"))
    equity = F.bround(total, 8).cast("decimal(38,8)")
    held = F.size(F.filter("records", lambda r: (r["currency"] != CASH_CURRENCY)
                           & (parse_decimal(r["avg_buy_price"]) != 0)))
    return coin.select("account", "received_at", cash.cast("decimal(38,8)").alias("cash"),
                       equity.alias("equity"),
                       held.cast("int").alias("n_held"))


# ---------------------------------------------------------------- equity balances

def equity_answers(responses: DataFrame) -> DataFrame:
    """One row per KR or US balance answer with its body parsed."""
    return R.answers(responses, ["kr", "us"], "balance").select(
        "account", "venue", "received_at", R.parse_body(F.col("body"), R.EQUITY_BALANCE).alias("b"))


def equity_positions(equity: DataFrame) -> DataFrame:
    """Every position of each KR or US answer, with venue rounding.

    KR rounds the average price and US the quantity, half to even to whole
    numbers. A symbol listed twice adds its quantities and keeps its first
    average price.
    """
    items = equity.select("account", "venue", "received_at",
                          F.posexplode("b.output1").alias("pos", "p"))
    kr = F.col("venue") == "kr"
    qty = F.when(kr, parse_decimal(F.col("p.hldg_qty"))) \
           .otherwise(F.bround(parse_decimal(F.col("p.ccld_qty_smtl1")), 0))
    avg = F.when(kr, F.bround(parse_decimal(F.col("p.pchs_avg_pric")), 0)) \
           .otherwise(parse_decimal(F.col("p.avg_unpr3")))
    return (items.select("account", "venue", "received_at", F.col("p.pdno").alias("symbol"), "pos",
                         qty.cast(DEC).alias("qty"), avg.cast(DEC).alias("avg_price"))
            .groupBy("account", "venue", "received_at", "symbol")
            .agg(F.sum("qty").cast(DEC).alias("qty"), F.min_by("avg_price", "pos").alias("avg_price")))


# ---------------------------------------------------------------- budgets and positions

def watched_counts(watchlist: DataFrame) -> DataFrame:
    """Distinct watched symbols per account."""
    return (watchlist.select("account", "symbol").distinct()
            .groupBy("account").agg(F.count(F.lit(1)).cast("int").alias("n_symbols")))


def exact_trunc_div(x: Column, m: Column) -> Column:
    """Exact truncation toward zero of decimal ``x`` divided by positive integer ``m``.

    Decimal division rounds its last place, which can push a quotient just
    below a whole number up to it; one multiplication checks and corrects that.
    """
    q = trunc_toward_zero(x / m)
    over = F.when(x >= 0, q * m > x).otherwise(q * m < x)
    return F.when(over & (x >= 0), q - 1).when(over, q + 1).otherwise(q)


def exact_even_div(x: Column, m: Column, places: int) -> Column:
    """Decimal ``x`` divided by positive integer ``m``, rounded half to even to ``places`` places.

    The quotient is cut off first and the remainder decides on the last place,
    as rounding a quotient that was rounded before can go the wrong way.
    """
    unit = F.lit(10 ** places).cast("decimal(5,0)")
    scaled = (x.cast("decimal(28,8)") * unit).cast("decimal(34,8)")
    down = exact_trunc_div(scaled, m).cast("decimal(26,0)")
    left = F.abs(scaled - (down * m).cast("decimal(28,0)"))
    up = (left + left > m) | ((left + left == m) & (down % 2 != 0))
    return ((down + F.when(up, F.when(x >= 0, 1).otherwise(-1)).otherwise(0)) / unit).cast(f"decimal(38,{places})")


def coin_budget(equity: Column, n: Column) -> Column:
    """trunc(equity / n / 1000) * 1000 - 5000."""
    return exact_trunc_div(equity, n * COIN_BUDGET_UNIT) * COIN_BUDGET_UNIT - COIN_FEE_RESERVE


def balance_funds(responses: DataFrame) -> DataFrame:
    """One row per coin, KR or US balance answer with the funds its venue splits.

    coin: cost-basis equity; kr: total valuation; us: cash only.
    """
    coin = coin_equity(coin_answers(responses)).select(
        "account", F.lit("coin").alias("venue"), "received_at", F.col("equity").alias("funds"))
    eq = equity_answers(responses).select(
        "account", "venue", "received_at",
        F.when(F.col("venue") == "kr", parse_decimal(F.get("b.output2", 0)["tot_evlu_amt"], 38, 8))
         .otherwise(parse_decimal(F.get("b.output2", 0)["frcr_dncl_amt_2"], 38, 8)).alias("funds"))
    return coin.unionByName(eq)


def equal_budget(funds: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Each answer's funds split evenly over the account's watched symbols.

    coin: trunc(equity / n / 1000) * 1000 - 5000, over the whole watchlist;
    kr: valuation / n rounded half to even to a whole number;
    us: cash / n rounded half to even to 4 places.
    """
    joined = funds.join(watched_counts(watchlist), "account")
    n = F.col("n_symbols")
    v = F.col("venue")
    # Each branch is cast on its own: a CASE over decimals of different scales
    # takes a common type that can drop the fraction of the four-place branch.
    budget = (F.when(v == "coin", coin_budget(F.col("funds"), n).cast(DEC))
              .when(v == "kr", exact_even_div(F.col("funds"), n, 0).cast(DEC))
              .otherwise(exact_even_div(F.col("funds"), n, 4).cast(DEC)))
    return joined.select("account", "venue", "received_at", "n_symbols", budget.cast(DEC).alias("budget"))


def balance_answer_keys(responses: DataFrame) -> DataFrame:
    return R.answers(responses, ["coin", "kr", "us"], "balance").select("account", "venue", "received_at")


def reported_positions(coin_rows: DataFrame, equity_pos: DataFrame) -> DataFrame:
    """Held positions of every answer: coins with a non-zero cost, and equity positions."""
    coins = (coin_rows.where(F.col("symbol").isNotNull() & (F.col("avg_buy_price") != 0))
             .select("account", "received_at", "symbol", F.col("balance").alias("qty"),
                     F.col("avg_buy_price").alias("avg_price")))
    return coins.unionByName(equity_pos.select("account", "received_at", "symbol", "qty", "avg_price"))


def watchlist_positions(answer_keys: DataFrame, watchlist: DataFrame, positions: DataFrame) -> DataFrame:
    """Every watched symbol at every balance answer, with its reported position or zeros."""
    watched = watchlist.select("account", "symbol").distinct()
    grid = answer_keys.join(watched, "account")
    joined = grid.join(positions, ["account", "received_at", "symbol"], "left")
    zero = F.lit(0).cast(DEC)
    return joined.select("account", "venue", "received_at", "symbol",
                         F.coalesce(F.col("qty").cast(DEC), zero).alias("qty"),
                         F.coalesce(F.col("avg_price").cast(DEC), zero).alias("avg_price"))


def position_reconcile(positions: DataFrame) -> DataFrame:
    """Position intervals per (account, symbol): a new row whenever the report changes.

    ``valid_to`` is the next interval's start. Both windows share one
    partitioning, so this is a single shuffle.
    """
    w = Window.partitionBy("account", "symbol").orderBy("received_at")
    prev_qty, prev_avg = F.lag("qty").over(w), F.lag("avg_price").over(w)
    first = F.row_number().over(w) == 1
    changed = first | ~prev_qty.eqNullSafe(F.col("qty")) | ~prev_avg.eqNullSafe(F.col("avg_price"))
    kept = positions.withColumn("_keep", changed).where("_keep")
    return kept.select("account", "venue", "symbol", F.col("received_at").alias("valid_from"),
                       F.lead("received_at").over(w).alias("valid_to"), "qty", "avg_price")


# ---------------------------------------------------------------- open orders

def open_order_answers(responses: DataFrame) -> DataFrame:
    """Readable open-order answers (rt_cd '0') with their order lists."""
    parsed = responses.where(F.col("kind") == "open_orders").select(
        "account", "received_at", R.parse_body(F.col("body"), R.OPEN_ORDERS).alias("b"))
    return parsed.where(F.col("b.rt_cd") == "0").select(
        "account", "received_at", F.coalesce("b.output", F.array()).alias("orders"))


def open_orders(order_answers: DataFrame) -> DataFrame:
    """One row per unfilled order, numbered in the broker's order from 1."""
    items = order_answers.select("account", "received_at", F.posexplode("orders").alias("pos", "o"))
    return items.select("account", "received_at", (F.col("pos") + 1).cast("int").alias("position"),
                        F.col("o.odno").alias("order_id"), F.col("o.pdno").alias("symbol"),
                        F.col("o.side").alias("side"), parse_decimal(F.col("o.ft_ord_qty")).alias("qty"))


def cancel_candidates(order_answers: DataFrame, limit: int = 1) -> DataFrame:
    """The first ``limit`` orders of each account's latest open-order answer."""
    latest = order_answers.groupBy("account").agg(
        F.max_by(F.struct("received_at", "orders"), "received_at").alias("a"))
    return open_orders(latest.select("account", "a.received_at", "a.orders")) \
        .where(F.col("position") <= limit)


def open_order_counts(order_answers: DataFrame) -> DataFrame:
    """Unfilled count and quantity per side of each answer; a side is complete at 0."""
    def side_row(side):
        mine = F.filter("orders", lambda o: o["side"] == side)
        qty = F.aggregate(mine, F.lit(0).cast("decimal(38,8)"),
                          lambda acc, o: (acc + F.coalesce(parse_decimal(o["ft_ord_qty"]), F.lit(0)))
                          .cast("decimal(38,8)"))
        return F.struct(F.lit(side).alias("side"), F.size(mine).cast("long").alias("unfilled"),
                        qty.cast(DEC).alias("unfilled_qty"))

    rows = order_answers.select("account", "received_at",
                                F.explode(F.array(side_row("buy"), side_row("sell"))).alias("s"))
    return rows.select("account", "received_at", "s.side", "s.unfilled", "s.unfilled_qty",
                       (F.col("s.unfilled") == 0).alias("complete"))
