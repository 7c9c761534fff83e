"""Streaming jobs over a landing folder that fills up between runs.

The tick table is split by arrival time into four files, each a micro-batch.
The first run sees the two newest; the query stops, the second oldest and then
the oldest land with a copy of an earlier file, and later runs restart from the
same checkpoint. The stored result must equal the batch job over
the whole table: nothing lost, nothing repeated.
"""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import Window

from marketframe.operators.bars import with_session
from marketframe.plans import levels
from marketframe.schemas import TICKS
from marketframe.sources.tables import read_table
from marketframe.streaming import ticks as ST


def _split_ticks(spark, tables_dir, n_parts=4):
    """Tick rows numbered into ``n_parts`` groups by arrival time."""
    ticks = read_table(spark, tables_dir, "ticks")
    w = Window.orderBy("received_at", "seq")
    return ticks.withColumn("_part", F.ntile(n_parts).over(w))


def _land(parts, landing, which):
    for p in which:
        (parts.where(F.col("_part") == p).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(landing, f"part{p}")))


def _land_again(parts, landing, part, name):
    parts.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(os.path.join(landing, name))


def _stream(spark, landing):
    return spark.readStream.schema(TICKS).format("parquet").option("maxFilesPerTrigger", "1") \
        .load(os.path.join(landing, "part*"))


def test_tick_ingest_restarts_without_loss_or_repeats(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "sf0.001")
    parts = _split_ticks(spark, tables_dir).cache()
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _land(parts, landing, [4, 3])
    ST.start_tick_ingest(_stream(spark, landing), f"{out}/ticks", f"{out}/checkpoint").awaitTermination()
    first = ST.read_landed_ticks(spark, f"{out}/ticks").count()
    for late in ([2], [1]):
        _land(parts, landing, late)
        _land_again(parts, landing, 4, f"part4-copy{late[0]}")
        ST.start_tick_ingest(_stream(spark, landing), f"{out}/ticks", f"{out}/checkpoint").awaitTermination()
    got = Counter(tuple(r) for r in ST.read_landed_ticks(spark, f"{out}/ticks").collect())
    distinct = with_session(read_table(spark, tables_dir, "ticks").distinct())
    want = Counter(tuple(r) for r in distinct.select(*ST.TICK_COLUMNS).collect())
    assert 0 < first < sum(want.values())
    assert got == want


def test_stream_bars_restart_equals_batch_bars(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "sf0.001")
    parts = _split_ticks(spark, tables_dir).cache()
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _land(parts, landing, [4, 3])
    def run():
        ST.start_bar_stream(_stream(spark, landing), f"{out}/parts", f"{out}/checkpoint", compact_every=2).awaitTermination()

    run()
    for late in ([2], [1]):
        _land(parts, landing, late)
        _land_again(parts, landing, 3, f"part3-copy{late[0]}")
        run()
    got = Counter(tuple(r) for r in ST.read_stream_bars(spark, f"{out}/parts").collect())
    want = Counter(tuple(r) for r in levels.daily_bars_from_ticks(spark, tables_dir).collect())
    assert got == want
    files = ST.stored_partial_bars(spark, f"{out}/parts").select(F.input_file_name().alias("f")).distinct().collect()
    opened = {r["f"].split("/batch_id=")[1].split("/")[0] for r in files if "/batch_id=" in r["f"]}
    assert opened <= {"4", "5"}  # six batches, the first four merged


def test_bars_merged_again_after_a_failure_count_no_batch_twice(spark, scratch):
    """Made-up ticks; batch 2 left partial bars behind when it failed, and runs again."""
    for batch_id in (0, 1, 2):
        ticks = spark.range(batch_id * 10, batch_id * 10 + 10).selectExpr(
            "id seq", "'KRW-X' symbol", "'coin' venue", "date'2026-01-05' session", "timestamp_seconds(id) ts",
            "cast(id as decimal(20,8)) price")
        ST.partial_bars(ticks).write.parquet(f"{scratch}/bars/batch_id={batch_id}")
    for batch_id in (1, 2, 2):
        ST.compact_bars(spark, scratch, batch_id)
        (bar,) = ST.read_stream_bars(spark, scratch).collect()
        assert (bar["open"], bar["high"], bar["low"], bar["close"], bar["n_ticks"]) == (0, 29, 0, 29, 30)


def test_stored_ticks_are_told_by_bitmaps_alone(spark, scratch):
    """Made-up ticks: the second batch repeats some of the first, and reads no stored tick."""
    def batch(first, last):
        return spark.range(first, last).selectExpr(
            "id seq", "'KRW-X' symbol", "'coin' venue", "timestamp'2026-01-05' + make_interval(0, 0, 0, id % 3) ts",
            "cast(id as decimal(20,8)) price", "timestamp'2026-01-09' received_at")

    with ST.new_ticks(batch(0, 40_000), 0, scratch) as new:
        ST.land_ticks(new, 0, scratch)
    for _ in range(2):  # the second time as after a failure
        with ST.new_ticks(batch(32_000, 70_000), 1, scratch) as new:
            assert [r.seq for r in new.select("seq").sort("seq").collect()] == list(range(40_000, 70_000))
            files = new.inputFiles()
            assert files and not any("/ticks/" in f for f in files)
            ST.land_ticks(new, 1, scratch)
    assert sorted(r.seq for r in ST.read_landed_ticks(spark, scratch).collect()) == list(range(70_000))
