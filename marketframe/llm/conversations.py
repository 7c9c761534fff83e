"""Repair conversations whose turns are missing, empty, repeated, cut off or out of order.

A repaired conversation has at most one system turn, at its start, and then
user and assistant turns in pairs. Of all edits that lead there, a depth-first
branch-and-bound search takes the cheapest, and of equally cheap ones the first
in the order of their initials.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketframe.llm.words import short_batches

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  # costs; keeping a turn is free, unless it is cut off
BLANKS = " \t\n\v\f\r"
# What a repaired conversation can end with so far, and which role comes next.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
WHOLE = (START, ASSISTANT)
INITIALS = " sua"
FINE, TRUNCATED, USELESS = range(3)


def _steps(kind: int, state: int) -> list[tuple[str, int, int]]:
    """The edits of one turn in the order of their initials: edit, cost and state after it."""
    role, fault = divmod(kind, 3)
    steps = [("D", DELETE, state)]
    if fault != USELESS:
        extra = CUT_OFF if fault == TRUNCATED else 0
        if role == NEXT[state] or role == SYSTEM and state == START:
            steps.append(("K", extra, role))
        steps.append(("R", extra + REROLE, NEXT[state]))
    return steps


def _rest_costs(kinds: bytes) -> list[list[int]]:
    """The least cost of the turns from each one on, for every state before it."""
    far = INSERT * (len(kinds) + 2) * 2
    rest = [[0 if state in WHOLE else far for state in range(4)]]
    for kind in [*reversed(kinds), None]:
        for _ in range(2):  # an insertion can call for a second one
            rest[-1] = [min(cost, INSERT + rest[-1][NEXT[state]]) for state, cost in enumerate(rest[-1])]
        if kind is not None:
            rest.append([min(cost + rest[-1][after] for _, cost, after in _steps(kind, state)) for state in range(4)])
    return rest[::-1]


@functools.lru_cache(maxsize=10_000)
def cheapest_edits(kinds: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a conversation.

    ``kinds`` holds three times the role plus the fault of each turn. Initials
    are D(elete), I(nsert), K(eep) and R(erole). The search goes down in their
    order with its own stack. A prefix is given up if its cost and the least
    cost of the rest exceed the best known cost, or if an earlier prefix came to
    the same turn and state as cheaply.
    """
    rest = _rest_costs(kinds)
    best = rest[0][START]
    reached: dict[tuple[int, int], int] = {}
    stack = [(0, START, 0, None)]
    while stack:
        turn, state, cost, path = stack.pop()
        if reached.get((turn, state), cost + 1) <= cost:
            continue
        reached[turn, state] = cost
        if turn == len(kinds) and state in WHOLE:
            break  # at the least possible cost, and all that is left comes later in the order
        steps = [(edit, more, turn + 1, after) for edit, more, after in _steps(kinds[turn], state)] if turn < len(kinds) else []
        steps.append(("I", INSERT, turn, NEXT[state]))
        for edit, more, at, after in sorted(steps, reverse=True):
            if cost + more + rest[at][after] <= best:
                stack.append((at, after, cost + more, (edit, path)))
    edits = []
    while path:
        edit, path = path
        edits.append(edit)
    return best, "".join(reversed(edits))


def repaired(turns: list[dict], edits: str) -> list[dict]:
    """Apply the edits; new turns have no text."""
    out, state, left = [], START, iter(turns)
    for edit in edits:
        turn = {"role": None, "text": ""} if edit == "I" else next(left)
        if edit == "D":
            continue
        state = INITIALS.index(turn["role"][:1]) if edit == "K" else NEXT[state]
        out.append({"role": turn["role"] if edit == "K" else "user" if state == USER else "assistant", "text": turn["text"]})
    return out


def examine(turns: list[dict]) -> dict:
    """Faults and repair of one conversation, whose turns come in order."""
    seen, kinds, faults = set(), bytearray(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for t in turns:
        end = t["text"].rstrip(BLANKS)[-1:]
        fault = "blank" if not end else "duplicate" if (t["role"], t["text"]) in seen else "" if end in ".!?" else "truncated"
        seen.add((t["role"], t["text"]))
        if fault:
            faults[fault] += 1
        kinds.append(3 * max(0, INITIALS.find(t["role"][:1] or " ")) + (FINE if not fault else TRUNCATED if fault == "truncated" else USELESS))
    initials = [t["role"][:1] for t in turns]
    numbers = {t["turn"] for t in turns} - {None}
    cost, audit = cheapest_edits(bytes(kinds))
    return faults | {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        "cost": cost, "audit": audit, "repaired": repaired(turns, audit)}


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: what is wrong with it, and the cheapest repair.

    Turns are taken by number, those without one first, and by role and text
    where numbers are equal. A null role or text counts as one space. Returns
    ``conv_col``; ``gaps`` (numbers that are missing between the least and the
    greatest); how many turns are ``blank``, ``duplicate`` (an earlier turn has
    the same role and text) or ``truncated`` (no ``.``, ``!`` or ``?`` at the
    end), each turn counted once, in this order; ``illegal`` (neighbours whose
    roles don't follow each other); ``cost`` and ``audit`` of the edits (see
    ``cheapest_edits``); and ``repaired``, the repaired turns as an array of
    ``role`` and ``text``. A conversation is one row of the result, so its turns
    meet in one task. Turns without a conversation number form one conversation;
    an empty table gives no rows.
    """
    space = F.lit(" ")
    turns = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                         F.coalesce(role_col, space).alias("role"), F.coalesce(text_col, space).alias("text"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    short_batches(turns.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = {name: pa.int64() for name in counts} | {
            "audit": pa.string(), "repaired": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))}

        def rows() -> Iterator[dict]:
            for batch in batches:
                fields[conv_col] = batch.schema.field("conv").type
                yield from batch.to_pylist()

        def table(found: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(found, pa.schema([(name, fields[name]) for name in (conv_col, *counts, "audit", "repaired")]))

        done, size = [], 0
        for conv, group in groupby(rows(), itemgetter("conv")):
            done.append({conv_col: conv} | examine(list(group)))
            size += sum(len(t["text"]) for t in done[-1]["repaired"])
            if size > 1 << 20 or len(done) >= 1000:
                yield table(done)
                done, size = [], 0
        if done:
            yield table(done)

    found = StructType.fromDDL(", ".join(f"{c} long" for c in counts) + ", audit string, repaired array<struct<role: string, text: string>>")
    result = StructType([*turns.select(F.col("conv").alias(conv_col)).schema, *found])
    return turns.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text").mapInArrow(run, result)
