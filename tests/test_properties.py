"""Properties the ranking and rebalance jobs must hold on every scale of input."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from marketframe.plans import ranking, rebalance

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_factor_ranks_sum_to_triangular_numbers(spark, data_root, scale):
    rows = ranking.factor_ranks(spark, os.path.join(data_root, scale)).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.snapshot, r.factor)].append(r.rank)
    assert groups
    for key, ranks in groups.items():
        n = len(ranks)
        assert sum(ranks) == n * (n + 1) / 2, key
        assert all(1 <= x <= n for x in ranks), key


@pytest.mark.parametrize("scale", SCALES)
def test_composite_ranks_sum_to_triangular_numbers(spark, data_root, scale):
    rows = ranking.build_ranking(spark, os.path.join(data_root, scale)).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.snapshot].append(r.rank_total)
        assert r.rank_sum == r.rank_per + r.rank_pbr + r.rank_pcr + r.rank_psr
    for key, ranks in groups.items():
        n = len(ranks)
        assert sum(ranks) == n * (n + 1) / 2, key


@pytest.mark.parametrize("scale", SCALES)
def test_plan_quantities_are_consistent(spark, data_root, scale):
    plan, _ = rebalance.build_plan(spark, os.path.join(data_root, scale))
    rows = plan.collect()
    assert rows
    seen = Counter((r.snapshot, r.account, r.code) for r in rows)
    assert max(seen.values()) == 1
    for r in rows:
        assert r.held_qty + r.buy_qty - r.sell_qty == r.target_qty, r
        assert min(r.buy_qty, r.sell_qty) == 0, r
        assert r.buy_qty >= 0 and r.sell_qty >= 0, r
        if r.quota > 0:
            assert r.target_qty * r.price <= r.quota, r
            assert (r.target_qty + 1) * r.price > r.quota, r


@pytest.mark.parametrize("scale", SCALES)
def test_orders_put_every_sell_before_every_buy(spark, data_root, scale):
    rows = rebalance.order_sequence(spark, os.path.join(data_root, scale)).collect()
    by_account = defaultdict(list)
    for r in rows:
        by_account[(r.snapshot, r.account)].append(r)
    for key, orders in by_account.items():
        orders.sort(key=lambda r: r.order_no)
        assert [r.order_no for r in orders] == list(range(1, len(orders) + 1)), key
        sides = [r.side for r in orders]
        assert sides == sorted(sides, key=lambda s: s != "sell"), key
        assert all(r.qty > 0 for r in orders), key


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_partitioning_changes_nothing(spark, data_root, partitions):
    tables_dir = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    want = Counter(tuple(r) for r in rebalance.build_plan(spark, tables_dir)[0].collect())
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        got = Counter(tuple(r) for r in rebalance.build_plan(spark, tables_dir)[0].collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == want
