"""Bar and level jobs: ticks to daily bars, vendor bars, and breakout levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import bars as B
from marketframe.session import new_output_dir, use_utc
from marketframe.sources.tables import read_table


def session_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ticks with their session date."""
    return B.with_session(B.distinct_ticks(read_table(spark, tables_dir, "ticks"), B.TRADE_COLUMNS))


def build_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.daily_bars(session_ticks(spark, tables_dir))


def level_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars without the number of trades.

    Repeated deliveries change no price of a bar, so they aren't removed and
    ticks are aggregated where they are read; only bars are shuffled.
    """
    ticks = read_table(spark, tables_dir, "ticks").select(*B.TRADE_COLUMNS)
    return B.daily_bars(B.with_session(ticks)).drop("n_ticks")


def daily_bars_from_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OHLC bars per symbol and venue session from every distinct trade."""
    use_utc(spark)
    return build_daily_bars(spark, tables_dir)


def vendor_bars(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """One bar table from the three vendors' stored answers, newest answer winning.

    Error and unreadable answers are written with their reason to a
    quarantine table (under the work folder unless ``quarantine_dir`` is given).
    """
    use_utc(spark)
    responses = read_table(spark, tables_dir, "bar_responses")
    path = quarantine_dir or new_output_dir(spark, "bar-quarantine")
    B.quarantined_bar_answers(responses).write.mode("overwrite").parquet(path)
    return B.vendor_bars(responses)


def breakout_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session's breakout target from the previous bar's range."""
    use_utc(spark)
    return level_bars(spark, tables_dir).select(
        "symbol", "session", "venue", "open", B.breakout_target().alias("target"))


def trailing_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five- and ten-bar close averages ending with the previous bar."""
    use_utc(spark)
    return level_bars(spark, tables_dir).select(
        "symbol", "session", B.trailing_ma(5).alias("ma5"), B.trailing_ma(10).alias("ma10"))


def live_ma_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the previous four closes of every KR and US bar."""
    use_utc(spark)
    bars = level_bars(spark, tables_dir).where(F.col("venue").isin("kr", "us"))
    return bars.select("symbol", "session", "venue", B.previous_close_sum().alias("sum4"))


def coin_stop_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty-bar stop of every coin bar."""
    use_utc(spark)
    bars = level_bars(spark, tables_dir).where(F.col("venue") == "coin")
    return bars.select("symbol", "session", B.rolling_stop().alias("stop"))


def build_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.breakout_levels(level_bars(spark, tables_dir))


def breakout_levels(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the levels table, store it partitioned by session and read it back."""
    use_utc(spark)
    path = output_dir or new_output_dir(spark, "levels")
    # One writer per session folder: the levels hold one row per symbol and session.
    (build_levels(spark, tables_dir).repartition("session")
     .write.mode("overwrite").partitionBy("session").parquet(path))
    stored = spark.read.schema(build_levels(spark, tables_dir).schema).parquet(path)
    return stored.select(*B.LEVEL_COLUMNS)


def vendor_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breakout levels from the vendors' stored daily bars rather than from ticks.

    The same level rules run over the bar table the vendors answered with
    (the newest answer per session), which is how levels are set when no
    tick history is kept.
    """
    use_utc(spark)
    bars = B.vendor_bars(read_table(spark, tables_dir, "bar_responses"))
    return B.breakout_levels(bars)
