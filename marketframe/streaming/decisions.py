"""Breakout decisions as a stream: the same rules as the batch jobs, tick by tick.

Three file streams feed one stateful query:

- ticks as they land, labelled with their session, phase and the stored
  levels of their session (stream-static joins with the levels table, the
  watchlist and the holiday calendar);
- report events: one row per balance answer and watched symbol, with the
  answer's budget, appended by ``write_report_events`` as answers arrive;
- coin session events: the start-up trend check and the 08:59 liquidation of
  every coin session, appended by ``write_session_events`` when a session's
  levels are stored.

``applyInPandasWithState`` keeps, per (account, symbol), the position, the
budget and the events not yet behind the watermark. Rows reach it in no
particular order, so each call buffers them and releases, in (time, kind,
seq) order, only those older than the watermark, which is what makes the
stream decide exactly like the batch jobs. Repeated deliveries and rows at
or before the last released one are dropped. An event-time timeout flushes a
key's buffer when the watermark passes it without new rows for that key.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketframe.functions.columns import trunc_toward_zero
from marketframe.operators import decisions as D
from marketframe.operators import signals as S
from marketframe.operators.bars import with_session

# How late (in event time) a tick or answer may arrive and still be decided on.
DEFAULT_DELAY = "10 minutes"

EVENT_SCHEMA = T.StructType([
    T.StructField("account", T.StringType()), T.StructField("symbol", T.StringType()),
    T.StructField("venue", T.StringType()), T.StructField("session", T.DateType()),
    T.StructField("ts", T.TimestampType()), T.StructField("ord", T.IntegerType()),
    T.StructField("seq", T.LongType()), T.StructField("price", T.DecimalType(20, 8)),
    T.StructField("trading", T.BooleanType()), T.StructField("entry", T.BooleanType()),
    T.StructField("stop", T.BooleanType()), T.StructField("close", T.BooleanType()),
    T.StructField("eligible", T.BooleanType()), T.StructField("qty", T.DecimalType(20, 8)),
    T.StructField("avg_price", T.DecimalType(20, 8)), T.StructField("budget", T.DecimalType(20, 8)),
])
# The whole per-key state is one JSON document: position, budget, last
# released event, last coin trading price per session, and the buffer.
STATE_SCHEMA = T.StructType([T.StructField("state", T.StringType())])

# Events wait in the state until the watermark passes them, so it lies on the executors' disks, not in their heaps.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
}

_EPOCH = dt.datetime(1970, 1, 1)


# ---------------------------------------------------------------- event tables (batch helpers)

def write_report_events(reports: DataFrame, budgets: DataFrame, path: str) -> None:
    """Append report events (all venues) to the folder the stream reads."""
    D.report_events(reports, budgets, ["coin", "kr", "us"]).write.mode("append").parquet(path)


def write_session_events(levels: DataFrame, ticks: DataFrame, watchlist: DataFrame, path: str) -> None:
    """Append coin session events per watching account to the folder the stream reads.

    The liquidation price is left empty: the stream uses the last trading
    price it has seen in the session.
    """
    sessions = D.coin_session_events(levels, ticks).withColumn("price", F.lit(None).cast(D.DEC))
    per = D.per_account(sessions, watchlist).withColumn("seq", F.lit(-1).cast("long"))
    D.as_events(per, per.columns).write.mode("append").parquet(path)


# ---------------------------------------------------------------- tick events (streaming)

def tick_events(ticks: DataFrame, levels: DataFrame, watchlist: DataFrame, holidays: DataFrame,
                kind: str) -> DataFrame:
    """Raw ticks (a stream) as decision events of ``kind`` ('equity' or 'coin').

    The flags are the stateless rules; the position-dependent part is left
    to the state function. Every trading-phase coin tick is kept, because the
    08:59 liquidation sells at the session's last trading price.
    """
    labelled = S.attach_levels(S.session_clock(S.drop_holidays(with_session(ticks), holidays)
                                               .drop("session")), levels)
    price, p4 = F.col("price"), F.col("price") * 4
    trading = F.col("phase") == "trading"
    if kind == "equity":
        rows = labelled.where(F.col("venue").isin("kr", "us") & F.col("phase").isin("trading", "closing"))
        rows = rows.select(
            "symbol", "venue", "session", "ts", "seq", "price", trading.alias("trading"),
            F.coalesce(trading & (price >= F.col("target")) & (p4 >= F.col("sum4")), F.lit(False)).alias("entry"),
            F.coalesce(~trading & (p4 < F.col("sum4")), F.lit(False)).alias("close"))
    else:
        gate = F.coalesce(F.col("eligible"), F.lit(False))
        rows = labelled.where((F.col("venue") == "coin") & trading).select(
            "symbol", "venue", "session", "ts", "seq", "price", F.lit(True).alias("trading"),
            F.coalesce(gate & (price > trunc_toward_zero(F.col("target"))), F.lit(False)).alias("entry"),
            F.coalesce(gate & (price < F.col("stop")), F.lit(False)).alias("stop"))
    per = D.per_account(rows, watchlist).withColumn("ord", F.lit(D.TICK))
    return D.as_events(per, per.columns)


# ---------------------------------------------------------------- state function

def _encode(values) -> list:
    out = []
    for name, v in zip(D.EVENT_COLUMNS, values):
        v = D.nullable(v)
        if v is None:
            out.append(None)
        elif name == "ts":
            out.append(int((pd.Timestamp(v).to_pydatetime().replace(tzinfo=None) - _EPOCH)
                           / dt.timedelta(microseconds=1)))
        elif name == "session":
            out.append(pd.Timestamp(v).date().isoformat())
        elif isinstance(v, Decimal):
            out.append(str(v))
        elif hasattr(v, "item"):
            out.append(v.item())
        else:
            out.append(v)
    return out


def _decode(e: list) -> D.EventRow:
    values = []
    for name, v in zip(D.EVENT_COLUMNS, e):
        if v is None:
            values.append(None)
        elif name == "ts":
            values.append(_EPOCH + dt.timedelta(microseconds=v))
        elif name == "session":
            values.append(dt.date.fromisoformat(v))
        elif name in ("price", "qty", "avg_price", "budget"):
            values.append(Decimal(v))
        else:
            values.append(v)
    return D.EventRow(values)


_TS, _ORD, _SEQ = (D.EVENT_COLUMNS.index(c) for c in ("ts", "ord", "seq"))
_SESSION, _PRICE, _TRADING = (D.EVENT_COLUMNS.index(c) for c in ("session", "price", "trading"))


def _order(e: list) -> tuple:
    return (e[_TS], e[_ORD], e[_SEQ])


def _state_function(kind: str):
    step = D.STEPS[kind]

    def run(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        doc = json.loads(state.get[0]) if state.exists else {
            "qty": "0", "cost": "0", "budget": None, "last": None, "prices": {}, "buffer": []}
        last = tuple(doc["last"]) if doc["last"] else None
        buffer = doc["buffer"]
        seen = {_order(e) for e in buffer}
        if not state.hasTimedOut:
            for pdf in batches:
                for values in pdf[D.EVENT_COLUMNS].itertuples(index=False, name=None):
                    e = _encode(values)
                    k = _order(e)
                    if (last is not None and k <= last) or k in seen:
                        continue
                    seen.add(k)
                    buffer.append(e)
        watermark_us = state.getCurrentWatermarkMs() * 1000
        buffer.sort(key=_order)
        ready = [e for e in buffer if e[_TS] < watermark_us]
        rest = [e for e in buffer if e[_TS] >= watermark_us]

        pos = D.Position()
        pos.qty, pos.cost = Decimal(doc["qty"]), Decimal(doc["cost"])
        pos.budget = None if doc["budget"] is None else Decimal(doc["budget"])
        prices = doc["prices"]
        out = []
        for e in ready:
            if e[_ORD] == D.TICK and e[_TRADING]:
                prices = {e[_SESSION]: e[_PRICE]}
            if e[_ORD] == D.LIQUIDATION:
                e = list(e)
                e[_PRICE] = prices.get(e[_SESSION])
            decision = step(pos, _decode(e))
            if decision is not None:
                out.append(decision)
        if ready:
            last = _order(ready[-1])
        doc = {"qty": str(pos.qty), "cost": str(pos.cost),
               "budget": None if pos.budget is None else str(pos.budget),
               "last": list(last) if last else None, "prices": prices, "buffer": rest}
        state.update((json.dumps(doc),))
        if rest:
            wm_ms = state.getCurrentWatermarkMs()
            state.setTimeoutTimestamp(max(rest[0][_TS] // 1000, wm_ms + 1))
        if out:
            yield pd.DataFrame.from_records(out, columns=D.DECISION_COLUMNS)

    return run


def decisions_stream(events: DataFrame, kind: str, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Decisions of ``kind`` from a stream of events (ticks, reports and session events)."""
    return (events.withWatermark("ts", delay)
            .groupBy("account", "symbol")
            .applyInPandasWithState(_state_function(kind), D.DECISION_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.EventTimeTimeout))


def start_decision_stream(events: DataFrame, kind: str, output_path: str, checkpoint_path: str,
                          available_now: bool = True, delay: str = DEFAULT_DELAY) -> StreamingQuery:
    """Write the decisions of every micro-batch under ``output_path/batch_id=N``, by session.

    Each batch overwrites its own folder, so a batch replayed after a restart
    replaces what it wrote before instead of repeating it.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("session").parquet(f"{output_path}/batch_id={batch_id}")

    writer = (decisions_stream(events, kind, delay).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    conf = events.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        conf.set(key, value)
    try:
        return writer.start()
    finally:  # the query keeps the settings it started with
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def read_decisions(spark, path: str) -> DataFrame:
    """Every decision written by the stream so far."""
    try:
        return spark.read.schema(D.DECISION_SCHEMA).parquet(path).select(*D.DECISION_COLUMNS)
    except Exception as err:  # no batch has produced a decision yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], D.DECISION_SCHEMA)
