"""Physical plan checks of every job.

Windows must be partitioned (an unpartitioned window moves a whole table into
one task), and Python runs on executors only in the decision replay, whose
input Spark has already reduced.
"""

from __future__ import annotations

import os

import pytest
PYTHON_ALLOWED = {"equity_signals", "coin_signals", "order_intents"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas")


def physical_plan(df):
    return df._jdf.queryExecution().sparkPlan()


def nodes(plan):
    """Every node of a physical plan tree."""
    out, stack = [], [plan]
    while stack:
        node = stack.pop()
        out.append(node)
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return out


def unpartitioned_windows(plan) -> int:
    return sum(1 for n in nodes(plan) if n.nodeName() == "Window" and n.partitionSpec().isEmpty())


def test_the_window_check_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(physical_plan(df)) == 1
    part = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("id")))
    assert unpartitioned_windows(physical_plan(part)) == 0


def _scans(plan, table):
    return [n for n in nodes(plan) if n.nodeName().startswith("Scan") and f"{table}.parquet" in n.toString()]

