"""Worked cases of the review jobs, on made-up bars, ticks and holdings."""

from __future__ import annotations

import pytest

from marketframe.operators.feed import entry_slippage, feed_audit
from marketframe.operators.valuation import account_risk, venue_calendar

PRICE = "decimal(20,8)"


def test_a_vendor_high_above_the_feed_means_lost_trades(spark):
    def bar(high, more):
        return spark.sql(f"SELECT 'S' symbol, date'2026-01-05' session, 'kr' venue, cast(100 as {PRICE}) open, cast({high} as {PRICE}) high, "
                         f"cast(100 as {PRICE}) low, cast(105 as {PRICE}) close, {more}")

    closed = spark.sql("SELECT 'kr' venue, date'2026-01-06' day")
    feed = bar(110, "7L n_ticks")
    (row,) = feed_audit(feed, bar(112, "timestamp'2026-01-06' received_at"), closed).collect()
    assert (row["n_ticks"], row["status"], row["target_shift"]) == (7, "lost_trades", 1)
    (row,) = feed_audit(feed, bar(112, "timestamp'2026-01-05 09:00:00' received_at"), closed).collect()
    assert (row["status"], row["target_shift"]) == ("unchecked", None)


def test_the_fill_follows_the_arrival_of_the_trigger(spark):
    rows = [(1, "10:00", "10:05", 101), (2, "10:04", "10:04", 103), (3, "10:06", "10:06", 102)]
    ticks = spark.createDataFrame(rows, "seq long, t string, r string, p int").selectExpr(
        "seq", "'S' symbol", "'kr' venue", "date'2026-01-05' session", "to_timestamp('2026-01-05 ' || t) ts",
        "to_timestamp('2026-01-05 ' || r) received_at", f"cast(p as {PRICE}) price", "if(seq = 1, 'trading', 'closing') phase",
        "cast(100 as decimal(38,10)) target", f"cast(0 as {PRICE}) sum4", "cast(null as boolean) eligible")
    (row,) = entry_slippage(ticks).collect()
    assert (row["trigger_seq"], row["delay_ms"], row["fill_seq"], row["fill_price"]) == (1, 300_000, 3, 102)
    assert row["slippage"] == pytest.approx(0.02)


def test_risk_is_taken_from_the_worst_twentieth_of_sessions(spark):
    # Forty moves of a holding worth 1000: one of -10 %, one of -6 %, the others 0.
    closes = [1.0] * 10 + [0.9] * 10 + [0.846] * 21
    bars = spark.createDataFrame(list(enumerate(closes)), "i int, c double").selectExpr(
        "'S' symbol", "'kr' venue", "date_add(date'2026-01-05', i) session", f"cast(c as {PRICE}) close")
    held = spark.sql(f"SELECT 'a' account, 'kr' venue, date'2026-02-14' session, 'S' symbol, cast(10 as {PRICE}) qty, "
                     f"cast(90 as {PRICE}) avg_price, cast(100 as {PRICE}) price")
    (row,) = account_risk(held, bars, venue_calendar(bars)).collect()
    assert row["n_sessions"] == 40 and str(row["worst_session"]) == "2026-01-15"
    assert (row["value_at_risk"], row["expected_shortfall"]) == (pytest.approx(60), pytest.approx(80))
