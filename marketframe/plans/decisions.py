"""Decision jobs: replay the breakout rules with position state, size the orders, journal them.

These jobs read the same input tables as the signal jobs: ticks and the
levels derived from them, the watchlist, and the stored balance answers that
report positions and set budgets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import accounts as A
from marketframe.operators import decisions as D
from marketframe.operators import signals as S
from marketframe.operators.bars import TRADE_COLUMNS, with_session
from marketframe.plans.accounts import build_watchlist_positions
from marketframe.plans.levels import build_levels
from marketframe.plans.signals import TICK_LEVEL_COLUMNS
from marketframe.session import new_output_dir, reuse, use_utc
from marketframe.sources.sinks import write_journal
from marketframe.sources.tables import read_table

# Ticks per task of the decision jobs.
TASK_TICKS = 1_000_000


class DecisionInputs:
    """The inputs both decision jobs read, built once per job.

    Budgets, reported positions and levels are small (per answer, per
    answer and watched symbol, per symbol and session) and each is read
    several times, so they are materialized once in the checkpoint folder.

    Ticks are the large input. Their repeated deliveries stay until only
    candidates are left, levels are looked up without sorting the ticks, and
    ``partitions`` grows with their number, so that a task's memory doesn't.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        responses = read_table(spark, tables_dir, "account_responses")
        self.watchlist = read_table(spark, tables_dir, "watchlist")
        self.budgets = reuse(spark, A.equal_budget(A.balance_funds(responses), self.watchlist))
        self.reports = reuse(spark, build_watchlist_positions(spark, tables_dir))
        self.levels = reuse(spark, build_levels(spark, tables_dir))
        ticks = read_table(spark, tables_dir, "ticks").select(*TRADE_COLUMNS)
        self.partitions = max(spark.sparkContext.defaultParallelism, -(-ticks.count() // TASK_TICKS))
        self.clocked = S.session_clock(S.drop_holidays(with_session(ticks), read_table(spark, tables_dir, "holidays"))
                                       .drop("session"))
        self.ticks = S.attach_levels(self.clocked, self.levels.hint("shuffle_hash")).select(*TICK_LEVEL_COLUMNS)


def build_equity_decisions(spark: SparkSession, tables_dir: str,
                           inputs: DecisionInputs | None = None) -> DataFrame:
    i = inputs or DecisionInputs(spark, tables_dir)
    candidates = D.equity_candidates(i.ticks, i.reports, partitions=i.partitions)
    events = D.equity_events(candidates, i.reports, i.budgets, i.watchlist)
    return D.decide(events, "equity", i.partitions)


def build_coin_decisions(spark: SparkSession, tables_dir: str,
                         inputs: DecisionInputs | None = None) -> DataFrame:
    i = inputs or DecisionInputs(spark, tables_dir)
    sessions = D.coin_session_events(i.levels, i.clocked)
    candidates = D.coin_candidates(i.ticks, i.reports, partitions=i.partitions)
    events = D.coin_events(candidates, sessions, i.reports, i.budgets, i.watchlist)
    return D.decide(events, "coin", i.partitions)


def equity_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KR and US buy and sell decisions per account, with position state carried across days."""
    use_utc(spark)
    return build_equity_decisions(spark, tables_dir)


def coin_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coin buy and sell decisions per account: entries, stops, trend-gate sells, 08:59 liquidations."""
    use_utc(spark)
    return build_coin_decisions(spark, tables_dir)


def build_order_intents(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = DecisionInputs(spark, tables_dir)
    decisions = build_equity_decisions(spark, tables_dir, inputs).unionByName(
        build_coin_decisions(spark, tables_dir, inputs))
    return D.order_intents(decisions)


def order_intents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decision of every venue as an order row with type, limit price and message."""
    use_utc(spark)
    return build_order_intents(spark, tables_dir)


def signal_journal(spark: SparkSession, tables_dir: str, journal_dir: str | None = None) -> DataFrame:
    """Write the order rows to a journal partitioned by session and read it back.

    The journal goes under the work folder unless ``journal_dir`` is given;
    rewriting a session replaces that session only.
    """
    use_utc(spark)
    path = journal_dir or new_output_dir(spark, "journal")
    intents = build_order_intents(spark, tables_dir)
    write_journal(intents, path)
    return spark.read.schema(intents.schema).parquet(path).select(*intents.columns) \
        .withColumn("session", F.col("session").cast("date"))
