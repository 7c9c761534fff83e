"""Broadcast a join side only after its size was checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_VALUES = 8_000_000


def if_small(side: DataFrame, values: Column | None = None, max_values: int = MAX_VALUES) -> DataFrame:
    """Mark ``side`` for broadcast if it holds at most ``max_values`` values.

    ``values`` counts the values of one row (array sizes, say); without it each
    column counts as one. A larger side is returned as it is and joined by a
    shuffle, with the same result. ``side`` is counted here, so it should be
    stored already (see ``marketframe.session.reuse``).
    """
    values = F.lit(len(side.columns)) if values is None else values
    held = side.agg(F.coalesce(F.sum(values.cast("long")), F.lit(0))).first()[0]
    return F.broadcast(side) if held <= max_values else side


def bounded_sample(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """About ``most`` rows to fit a model on, picked by a hash of the id; all if there are no more."""
    count = rows.count()
    if count <= most:
        return rows
    scale = 1 << 30
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(scale)) < int(most / count * scale))
