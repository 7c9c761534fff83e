"""Worked cases with typed-in results: money, character references and level plans."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from marketframe.operators import accounts
from marketframe.plans import levels
from marketframe.sources.pages import cell_text


def test_coin_cost_keeps_every_digit(spark):
    row = spark.createDataFrame([(Decimal("10000000000.00000001"), Decimal("0.50000001"))], "a decimal(20,8), b decimal(20,8)")
    got = row.select(accounts.exact_product(F.col("a"), F.col("b"))).first()[0]
    assert got == Decimal("10000000000.00000001") * Decimal("0.50000001")


def test_budget_division_rounds_once(spark):
    cases = [("4.49999999", 3, 0, "1"), ("4.5", 3, 0, "2"), ("7.5", 3, 0, "2"), ("10.5", 3, 0, "4"), ("-4.5", 3, 0, "-2"),
             ("1000001", 2, 0, "500000"), ("1.00005", 1, 4, "1.0000"), ("1.00015", 1, 4, "1.0002")]
    for funds, n, places, want in cases:
        row = spark.createDataFrame([(Decimal(funds), n)], "x decimal(38,8), n int")
        assert row.select(accounts.exact_even_div(F.col("x"), F.col("n"), places)).first()[0] == Decimal(want), funds


def test_character_references(spark):
    cases = {"1&#44;234": "1,234", "&#x2c;&#X41;": ",A", "&eacute;&amp;lt;": "é&lt;", "a&nbsp;b&#160;": "a b", "R&D &unknown; &": "R&D &unknown; &",
             "<b>&lt;x&gt;</b>": "<x>", "&#128512;": "\U0001F600"}
    for html, want in cases.items():
        assert spark.createDataFrame([(html,)], "h string").select(cell_text(F.col("h"))).first()[0] == want, html


def test_levels_shuffle_bars_and_not_ticks(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for job in (levels.breakout_targets, levels.trailing_averages, levels.live_ma_inputs, levels.coin_stop_levels):
        plan = job(spark, tables)._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("HashAggregate(") == 2, plan
