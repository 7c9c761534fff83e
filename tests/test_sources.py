"""Sources and sinks: the listing CSV reader and snapshot history round trips."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketframe.functions.columns import pad_code
from marketframe.schemas import LISTINGS
from marketframe.sources.sinks import append_snapshot, read_replaced_table, replace_table
from marketframe.sources.tables import LISTING_CSV_COLUMNS, read_listing_csv, read_snapshot_history, read_table


def _csv_text(rows):
    header = ",".join(LISTING_CSV_COLUMNS)
    lines = [header]
    for i, r in enumerate(rows):
        def num(v):
            if v is None:
                return ""
            # Every other row groups thousands with commas, as spreadsheet exports do.
            return f'"{v:,}"' if i % 2 else str(v)
        name = unicodedata.normalize("NFC", r.name)
        lines.append(",".join([r.code, f'"{name}"', num(r.close), num(r.market_cap), num(r.shares),
                               num(r.volume), r.market or ""]))
    return "\n".join(lines) + "\n"


def test_listing_csv_round_trip_in_cp949(spark, data_root, scratch):
    listings = read_table(spark, os.path.join(data_root, "odd"), "listings")
    snapshot = listings.agg(F.min("snapshot")).first()[0]
    rows = listings.where(F.col("snapshot") == snapshot).collect()
    path = os.path.join(scratch, "listing.csv")
    with open(path, "wb") as fh:
        fh.write(_csv_text(rows).encode("cp949"))
    got = read_listing_csv(spark, path, snapshot)
    assert got.schema.fieldNames() == LISTINGS.fieldNames()
    want = Counter((snapshot, r.code.zfill(6), unicodedata.normalize("NFC", r.name), r.close, r.market_cap,
                    r.shares, r.volume, r.market) for r in rows)
    assert Counter(tuple(r) for r in got.collect()) == want


def test_snapshot_history_reruns_replace_only_their_snapshot(spark, data_root, scratch):
    listings = read_table(spark, os.path.join(data_root, "sf0.001"), "listings").distinct() \
        .withColumn("code", pad_code("code"))
    snaps = sorted(r[0] for r in listings.select("snapshot").distinct().collect())
    path = os.path.join(scratch, "history")
    append_snapshot(listings, path)
    append_snapshot(listings.where(F.col("snapshot") == snaps[0]), path)
    back = read_snapshot_history(spark, path, LISTINGS)
    assert back.count() == listings.count()
    one = read_snapshot_history(spark, path, LISTINGS, snapshot=snaps[-1])
    assert one.select("snapshot").distinct().collect()[0][0] == snaps[-1]
    assert dict(back.dtypes)["snapshot"] == "string"


def test_replace_table_with_empty_frame_empties_it(spark, scratch):
    path = os.path.join(scratch, "table")
    replace_table(spark.createDataFrame([("a", 1)], "k string, v int"), path)
    replace_table(spark.createDataFrame([], "k string, v int"), path)
    assert read_replaced_table(spark, path).count() == 0


def test_a_failed_replacement_leaves_the_old_table(spark, scratch):
    path = os.path.join(scratch, "table")
    replace_table(spark.range(5), path)
    with pytest.raises(Exception, match="broken row"):
        replace_table(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("broken row"))).otherwise(F.col("id")).alias("id")), path)
    assert sorted(r[0] for r in read_replaced_table(spark, path).collect()) == list(range(5))
