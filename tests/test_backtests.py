"""Backtests and listing files against plain Python on the same rows."""

import csv
import io
import os
from decimal import Decimal

import pytest

from marketframe.operators.backtests import trade_results
from marketframe.plans import levels, signals, universe
from marketframe.sources.listing_files import parse_listing_files
from marketframe.sources.tables import LISTING_CSV_COLUMNS, read_table

FILES = "file_id long, snapshot string, body binary"


def plain_rows(files):
    """Rows of the files as Python's CSV reader sees them."""
    rows = {}
    for f in files:
        for line in csv.DictReader(io.StringIO(bytes(f["body"]).decode("cp949"), newline="")):
            cell = {name: line[header] or None for header, name in LISTING_CSV_COLUMNS.items()}
            numbers = [None if cell[c] is None else int(cell[c]) for c in ("close", "market_cap", "shares", "volume")]
            code = cell["code"].rjust(6, "0")
            rows[f["snapshot"], code] = (f["snapshot"], code, cell["name"], *numbers, cell["market"])
    return sorted(rows.values())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_listing_files_match_a_plain_reader(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    got = sorted(tuple(r) for r in universe.listing_import(spark, tables_dir).collect())
    assert got and got == plain_rows(read_table(spark, tables_dir, "listing_files").collect())


def test_listing_file_fields(spark):
    # Made-up file: quotes, commas, outer spaces, an empty first field, and a syllable that EUC-KR lacks.
    body = ('시장구분,종목코드,종목명,종가,시가총액,상장주식수,거래량\r\n'
            '"","000020","똠방",1,2,3,0\r\n,7A," 가,""나"" ",,"",5,\r\nKONEX,1234567,다,1,1,1,1\r\n').encode("cp949")
    rows = parse_listing_files(spark.createDataFrame([(1, "202601161600", body), (2, "202601161600", body)], FILES))
    assert sorted(tuple(r)[1:] for r in rows.collect()) == [
        ("000020", "똠방", 1, 2, 3, 0, None), ("00007A", ' 가,"나" ', None, None, 5, None, None),
        ("1234567", "다", 1, 1, 1, 1, "KONEX")]


def test_long_listing_file(spark):
    # Made-up file, long enough that a copy of it beside each of its lines would not fit in memory.
    lines = "".join(f"{i:06d},가,{i},2,3,4,KOSPI\r\n" for i in range(30_000))
    body = ("종목코드,종목명,종가,시가총액,상장주식수,거래량,시장구분\r\n" + lines).encode("cp949")
    rows = parse_listing_files(spark.createDataFrame([(1, "202601161600", body)], FILES))
    assert rows.selectExpr("count(*)", "sum(price)", "count_if(int(code) = price)").first()[:] == (30_000, 449_985_000, 30_000)


def test_growth_and_drawdown(spark):
    prices = [10, 12, 10, 5, 10, 15, 7]
    rows = [("0.5", "S", i, "sell" if i % 2 else "buy", Decimal(p)) for i, p in enumerate(prices)]
    decisions = spark.createDataFrame(rows, "account string, symbol string, seq long, side string, price decimal(20,8)")
    (got,) = trade_results(decisions.selectExpr("*", "timestamp_seconds(seq) AS ts")).collect()
    assert (got["trades"], got["wins"]) == (3, 2)
    assert got["growth"] == pytest.approx(0.9) and got["max_drawdown"] == pytest.approx(0.5)


def replay_prices(ticks, k):
    """(bought, sold) of one symbol's trades, from every one of its ticks."""
    trades, cost, session, last = [], None, None, None
    for t in ticks:
        coin = t["venue"] == "coin"
        if coin and session != t["session"]:
            if cost is not None:
                trades.append((cost, last))
            cost, session = None, t["session"]
        price, target = t["price"], t["targets"][k]
        if t["phase"] == "trading":
            last = price
            if coin:
                enters = t["eligible"] and target is not None and price > int(target)
                stops = t["eligible"] and t["stop"] is not None and price < t["stop"]
            else:
                enters = None not in (target, t["sum4"]) and price >= target and 4 * price >= t["sum4"]
                stops = cost is not None and price < Decimal("0.985") * cost
        else:
            enters = False
            stops = not coin and t["phase"] == "closing" and t["sum4"] is not None and 4 * price < t["sum4"]
        if cost is None and enters:
            cost = price
        elif cost is not None and stops:
            trades.append((cost, price))
            cost = None
    if cost is not None and session is not None:
        trades.append((cost, last))
    return trades


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_breakout_backtest_equals_a_replay_of_every_tick(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    got = {(r["symbol"], r["k"]): r for r in signals.breakout_backtest(spark, tables_dir).collect()}
    bars = {}
    for b in levels.level_bars(spark, tables_dir).orderBy("session").collect():
        bars.setdefault(b["symbol"], []).append(b)
    factors = [Decimal(i) / 10 for i in range(1, 11)]
    assert set(got) == {(s, k) for s in bars for k in factors}
    targets = {}
    for symbol, days in bars.items():
        for before, day in zip([None, *days], days):
            for k in factors:
                if before is None:
                    value = None
                elif day["venue"] == "us":
                    def r4(x):
                        return round(x, 4)
                    value = r4(r4(day["open"]) + k * (r4(before["high"]) - r4(before["low"])))
                else:
                    value = day["open"] + k * (before["high"] - before["low"])
                    value = Decimal(int(value)) if day["venue"] == "kr" else value
                targets.setdefault((symbol, day["session"]), {})[k] = value
    ticks = {}
    for t in signals.ticks_with_levels(spark, tables_dir).orderBy("ts", "seq").collect():
        ticks.setdefault(t["symbol"], []).append(t.asDict() | {"targets": targets[t["symbol"], t["session"]]})
    total = 0
    for (symbol, k), row in got.items():
        trades = replay_prices(ticks.get(symbol, []), k)
        total += len(trades)
        growth = 1.0
        for bought, sold in trades:
            growth *= float(sold) / float(bought)
        assert (row["trades"], row["wins"]) == (len(trades), sum(s > b for b, s in trades)), (symbol, k)
        assert row["growth"] == pytest.approx(growth)
    assert total > 0
