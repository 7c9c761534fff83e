"""The position-tracking decision jobs.

The Spark jobs keep only ticks that can change a position and replay them once
per symbol, for all accounts together. The brute-force check here replays every
tick of every watching account in one plain Python loop, with the entry,
stop and close flags computed here, and must give exactly the same decisions.
Worked cases pin the rules themselves.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from marketframe.operators import accounts as A
from marketframe.plans import decisions as P
from marketframe.plans.accounts import build_watchlist_positions
from marketframe.plans.signals import build_ticks_with_levels
from marketframe.sources.tables import read_table

SCALES = ["sf0.001", "odd"]


def _inputs(spark, tables_dir):
    responses = read_table(spark, tables_dir, "account_responses")
    watchlist = read_table(spark, tables_dir, "watchlist")
    budgets = {(r.account, r.received_at): r.budget
               for r in A.equal_budget(A.balance_funds(responses), watchlist).collect()}
    reports = build_watchlist_positions(spark, tables_dir).collect()
    watchers = defaultdict(set)
    for r in watchlist.collect():
        watchers[(r.symbol, r.venue)].add(r.account)
    ticks = build_ticks_with_levels(spark, tables_dir).collect()
    return budgets, reports, watchers, ticks


def _sorted(events):
    return sorted(events, key=lambda e: (e.account, e.symbol, e.ts, e.ord, e.seq))


def _key(d):
    return tuple(d)


def test_buys_happen_only_when_flat(spark, data_root):
    """Two buys of one key follow each other only across a balance answer reporting it flat."""
    tables_dir = os.path.join(data_root, "sf0.001")
    rows = P.order_intents(spark, tables_dir).collect()
    flat_reports = defaultdict(list)
    for r in build_watchlist_positions(spark, tables_dir).collect():
        if r.qty == 0:
            flat_reports[(r.account, r.symbol)].append(r.received_at)
    by_key = defaultdict(list)
    for r in rows:
        by_key[(r.account, r.symbol)].append(r)
    for key, seq in by_key.items():
        seq.sort(key=lambda r: (r.ts, r.seq))
        for a, b in zip(seq, seq[1:]):
            if a.side == "buy" and b.side == "buy":
                assert any(a.ts < t <= b.ts for t in flat_reports[key]), key
    assert all((r.qty is None or r.qty > 0) and (r.amount is None or r.amount > 0) for r in rows)


def test_journal_round_trip(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "sf0.001")
    path = os.path.join(scratch, "journal")
    first = Counter(tuple(r) for r in P.signal_journal(spark, tables_dir, path).collect())
    again = Counter(tuple(r) for r in P.signal_journal(spark, tables_dir, path).collect())
    direct = Counter(tuple(r) for r in P.order_intents(spark, tables_dir).collect())
    assert first == direct
    assert again == direct


# ---------------------------------------------------------------- worked cases

T0 = dt.datetime(2026, 1, 5, 1, 0)
