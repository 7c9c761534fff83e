"""Ranks computed in pieces equal ranks counted row by row."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketframe.operators.ranks import average_rank, row_places
from marketframe.sources.tables import read_table


def listing_rows(spark, data_root):
    # Market caps repeat across snapshots and include nulls; a coarse copy adds many ties.
    return read_table(spark, os.path.join(data_root, "odd"), "listings").select(
        "snapshot", "code", "market_cap", (F.col("market_cap") / 1e12).cast("long").alias("coarse"),
        (-F.col("market_cap") / 1e11).alias("negative")).distinct()


@pytest.mark.parametrize("value", ["market_cap", "coarse", "negative"])
def test_ranks_equal_counted_ranks(spark, data_root, value):
    listings = listing_rows(spark, data_root)
    groups = defaultdict(list)
    for r in listings.collect():
        groups[r["snapshot"]].append(((r[value] is None, r[value] or 0), r["code"]))
    average, places = Counter(), Counter()
    for snapshot, rows in groups.items():
        values = [v for v, _ in rows]
        for v, code in rows:
            lesser, same = sum(x < v for x in values), values.count(v)
            average[snapshot, code, lesser + (same + 1) / 2] += 1
            places[snapshot, code, 1 + sum(x < (v, code) for x in rows), len(rows)] += 1
    got = average_rank(listings, ["snapshot"], value, "r").select("snapshot", "code", "r")
    assert Counter(tuple(r) for r in got.collect()) == average
    got = row_places(listings, ["snapshot"], value, "code", "r", "n").select("snapshot", "code", "r", "n")
    assert Counter(tuple(r) for r in got.collect()) == places


def test_special_numbers_sort_last(spark):
    rows = [(x,) for x in (float("nan"), None, float("inf"), 0.0, -1e300, float("-inf"), 1e-9)]
    ranked = average_rank(spark.createDataFrame(rows, "x double").withColumn("g", F.lit(1)), ["g"], "x", "r")
    assert [str(r["x"]) for r in ranked.orderBy("r").collect()] == ["-inf", "-1e+300", "0.0", "1e-09", "inf", "nan", "None"]
