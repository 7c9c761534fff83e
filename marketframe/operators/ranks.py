"""Exact ranks within groups, whatever a group's size.

A window over a whole group would put it into one task. Here a group is cut
into pieces by a fixed function that keeps the order of its values. A row's
place is its place in its own piece plus the rows of all earlier pieces. A
piece depends on the row alone, so a task that is run again after a lost
executor gives the same places. Group keys must not be null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Pieces per factor of e: a piece of large numbers spans 0.4 % of their size.
PIECES_PER_E = 256
# Rows without a value are cut by the first characters of the column that orders them.
PREFIX_LENGTH = 3


def _piece(value: str) -> Column:
    """A whole number that never falls as ``value`` rises; the greatest one for NaN and null."""
    number = F.col(value).cast("double")
    number = F.when(number.isNull() | F.isnan(number), F.lit(float("inf"))).otherwise(number)
    return F.floor(F.signum(number) * F.log1p(F.abs(number)) * PIECES_PER_E)


def _with_earlier(df: DataFrame, by: list[str], place: Column, out: str, group_size: str) -> DataFrame:
    """Add ``place``, counted within ``by`` and ``_piece``, plus the rows of the group's earlier pieces."""
    group = Window.partitionBy(*by)
    so_far = F.sum("_rows").over(group.orderBy("_piece").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    pieces = df.groupBy(*by, "_piece").agg(F.count(F.lit(1)).alias("_rows")).select(
        *by, "_piece", (so_far - F.col("_rows")).alias("_earlier"), F.sum("_rows").over(group).alias(group_size))
    placed = df.withColumn(out, place).join(pieces, [*by, "_piece"])
    return placed.withColumn(out, F.col(out) + F.col("_earlier")).drop("_piece", "_earlier")


def average_rank(df: DataFrame, by: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``, the rank of ``value`` within ``by``, nulls last; tied rows share the mean of their places."""
    inside = Window.partitionBy(*by, "_piece").orderBy(F.asc_nulls_last(value))
    place = (F.rank().over(inside) + F.count(F.lit(1)).over(inside)) / F.lit(2.0)
    return _with_earlier(df.withColumn("_piece", _piece(value)), by, place, out, "_size").drop("_size")


def row_places(df: DataFrame, by: list[str], value: str, then_by: str, out: str, group_size: str) -> DataFrame:
    """Add ``out``, each row's place from 1 by ``value`` (nulls last) and the text ``then_by``, and its group's size."""
    prefix = F.when(F.col(value).isNull(), F.substring(then_by, 1, PREFIX_LENGTH))
    inside = Window.partitionBy(*by, "_piece").orderBy(F.asc_nulls_last(value), then_by)
    pieces = df.withColumn("_piece", F.struct(_piece(value), F.col(value).isNull(), F.coalesce(prefix, F.lit(""))))
    return _with_earlier(pieces, by, F.row_number().over(inside), out, group_size).withColumn(out, F.col(out).cast("int"))
