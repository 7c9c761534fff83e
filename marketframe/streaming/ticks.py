"""Streaming tick jobs: land the feed, and keep daily bars up to date.

A tick may arrive any time late and may be delivered again any time later, so
no watermark decides what counts. For each session, bitmaps record which trade
numbers are stored; a micro-batch reads those of the sessions it touches, never
the ticks, and adds only trades that are new to them. A batch writes partitions
of its own, which a replay after a failure overwrites, so nothing is lost and
nothing counts twice.

Daily bars are merged from the partial bars of the new trades of every batch;
a late trade adds a partial bar that corrects its day. Now and then the partial
bars of all earlier batches are stored as one table with one row per day, so a
read opens that table and the few batches after it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketframe.operators.bars import BAR_COLUMNS, next_session_levels as levels_from_bars, trade_order, with_session
from marketframe.session import new_output_dir, use_utc
from marketframe.sources.sinks import current_version, read_replaced_table, replace_table
from marketframe.sources.tables import read_ticks

# Batches between two times that partial bars are merged into one table.
COMPACT_EVERY = 50

TICK_COLUMNS = ["seq", "symbol", "venue", "ts", "price", "received_at", "session"]

LANDED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("price", T.DecimalType(20, 8)),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("venue", T.StringType()),
    T.StructField("session", T.DateType()),
    T.StructField("batch_id", T.LongType()),
])

SEEN_SCHEMA = T.StructType([
    T.StructField("bucket", T.LongType()),
    T.StructField("bits", T.BinaryType()),
    T.StructField("session", T.DateType()),
    T.StructField("batch_id", T.LongType()),
])

PARTIAL_BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("session", T.DateType()),
    T.StructField("venue", T.StringType()),
    T.StructField("first", T.DecimalType(38, 0)),
    T.StructField("open", T.DecimalType(20, 8)),
    T.StructField("last", T.DecimalType(38, 0)),
    T.StructField("close", T.DecimalType(20, 8)),
    T.StructField("high", T.DecimalType(20, 8)),
    T.StructField("low", T.DecimalType(20, 8)),
    T.StructField("n_ticks", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``; empty before the first batch has been written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@contextmanager
def new_ticks(batch: DataFrame, batch_id: int, path: str) -> Iterator[DataFrame]:
    """The ticks of a micro-batch that no earlier batch has stored; the batch is computed once."""
    ticks = with_session(batch).dropDuplicates(["seq"]).persist()
    try:
        days = [r["session"] for r in ticks.select("session").distinct().collect()]
        seen = _stored(batch.sparkSession, f"{path}/seen", SEEN_SCHEMA).where(F.col("session").isin(days) & (F.col("batch_id") != batch_id))
        seen = seen.groupBy("session", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
        place = F.bitmap_bit_position("seq")
        byte = F.conv(F.hex(F.expr("substring(bits, int(bitmap_bit_position(seq) div 8) + 1, 1)")), 16, 10).cast("long")
        stored = F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("long")) > 0, F.lit(False))
        yield ticks.withColumn("bucket", F.bitmap_bucket_number("seq")).join(seen, ["session", "bucket"], "left").where(~stored).select(*TICK_COLUMNS)
    finally:
        ticks.unpersist()


def land_ticks(new: DataFrame, batch_id: int, path: str) -> None:
    """Store new ticks and then their numbers, as partitions of this micro-batch.

    The rebalance hint gives a session as many files as its size calls for.
    """
    numbers = new.groupBy("session", F.bitmap_bucket_number("seq").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("seq")).alias("bits"))
    for rows, keys, name in ((new, ("venue", "session"), "ticks"), (numbers, ("session",), "seen")):
        rows = rows.withColumn("batch_id", F.lit(batch_id).cast("long")).hint("rebalance", *keys)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys, "batch_id").parquet(f"{path}/{name}")


def _start(stream: DataFrame, write_batch, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_tick_ingest(stream: DataFrame, output_path: str, checkpoint_path: str,
                      available_now: bool = True) -> StreamingQuery:
    """Land distinct ticks under ``output_path``, partitioned by venue, session and micro-batch."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with new_ticks(batch, batch_id, output_path) as new:
            land_ticks(new, batch_id, output_path)

    return _start(stream, write_batch, checkpoint_path, available_now)


def read_landed_ticks(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, f"{path}/ticks", LANDED_SCHEMA).select(*TICK_COLUMNS)


def tick_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the ingest stream over the landed tick files and return what it stored."""
    use_utc(spark)
    base = output_dir or new_output_dir(spark, "tick-ingest")
    query = start_tick_ingest(read_ticks(spark, tables_dir, streaming=True), f"{base}/stored", f"{base}/checkpoint")
    query.awaitTermination()
    return read_landed_ticks(spark, f"{base}/stored")


def partial_bars(ticks: DataFrame) -> DataFrame:
    """Mergeable partial bars of a set of distinct ticks with sessions."""
    order = trade_order()
    return ticks.groupBy("symbol", "session", "venue").agg(
        F.min(order).alias("first"), F.min_by("price", order).alias("open"),
        F.max(order).alias("last"), F.max_by("price", order).alias("close"),
        F.max("price").alias("high"), F.min("price").alias("low"), F.count(F.lit(1)).alias("n_ticks"))


def merge_partial_bars(parts: DataFrame) -> DataFrame:
    """One partial bar per day: earliest first trade, latest last trade, extremes and counts."""
    return parts.groupBy("symbol", "session", "venue").agg(
        F.min("first").alias("first"), F.min_by("open", "first").alias("open"),
        F.max("last").alias("last"), F.max_by("close", "last").alias("close"),
        F.max("high").alias("high"), F.min("low").alias("low"), F.sum("n_ticks").alias("n_ticks"))


def stored_partial_bars(spark: SparkSession, path: str, before_batch: int | None = None) -> DataFrame:
    """The last merged table and the partial bars of the batches after it, up to ``before_batch`` if given."""
    parts = _stored(spark, f"{path}/bars", PARTIAL_BAR_SCHEMA)
    if before_batch is not None:
        parts = parts.where(F.col("batch_id") < before_batch)
    merged_until = current_version(spark, f"{path}/merged")
    if merged_until is None:
        return parts.drop("batch_id")
    later = parts.where(F.col("batch_id") >= int(merged_until)).drop("batch_id")
    return read_replaced_table(spark, f"{path}/merged").unionByName(later)


def compact_bars(spark: SparkSession, path: str, batch_id: int) -> None:
    """Store the bars of all batches before ``batch_id`` as one table; a repeated call changes nothing."""
    version = f"{batch_id:020d}"
    if current_version(spark, f"{path}/merged") != version:
        replace_table(merge_partial_bars(stored_partial_bars(spark, path, batch_id)), f"{path}/merged", version)


def start_bar_stream(stream: DataFrame, output_path: str, checkpoint_path: str,
                     available_now: bool = True, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Land the ticks and keep partial bars of each micro-batch's new ones under ``output_path``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % compact_every == 0:
            compact_bars(batch.sparkSession, output_path, batch_id)
        with new_ticks(batch, batch_id, output_path) as new:
            land_ticks(new, batch_id, output_path)
            partial_bars(new).write.mode("overwrite").parquet(f"{output_path}/bars/batch_id={batch_id}")

    return _start(stream, write_batch, checkpoint_path, available_now)


def read_stream_bars(spark: SparkSession, output_path: str) -> DataFrame:
    """The bars table: one bar per (symbol, session)."""
    return merge_partial_bars(stored_partial_bars(spark, output_path)).select(*BAR_COLUMNS)


def stream_daily_bars(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the bar stream over the landed tick files and return the bars table."""
    use_utc(spark)
    base = output_dir or new_output_dir(spark, "stream-bars")
    query = start_bar_stream(read_ticks(spark, tables_dir, streaming=True), f"{base}/stored", f"{base}/checkpoint")
    query.awaitTermination()
    return read_stream_bars(spark, f"{base}/stored")


def next_session_levels(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bring the stored bars up to date with the tick stream and take the coming session's levels from them."""
    return levels_from_bars(stream_daily_bars(spark, tables_dir, output_dir))
