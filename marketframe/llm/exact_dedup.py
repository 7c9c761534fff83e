"""Exact duplicates: texts that are equal up to the width of their blanks.

Texts are grouped by a 128-bit hash together with their bytes, so two texts
that merely share a hash stay apart. The grouping runs as a hash aggregate:
copies collapse before the shuffle, and a text that a third of all rows share
reaches its group as one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"


def normal_text(text: Column) -> Column:
    """The text with each run of blanks as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Say for every row which row of its copies stays.

    Returns ``id_col``, ``keep_id`` (smallest id of the equal texts),
    ``group_size`` (rows with that text), ``kept`` and ``text_sha256`` of the
    normal text. Rows without an id stay only if no copy has one; rows that
    repeat both id and text are all marked as kept (``drop_copies`` leaves one).
    An empty table gives an empty result, and other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), normal_text(F.col(text_col)).alias("body"))
    rows = rows.select("id", "body", F.md5("body").alias("hash"))
    groups = rows.groupBy("hash", "body").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = groups.select("hash", F.sha2("body", 256).alias("sha"), "keep_id", "group_size")
    return (
        rows.select("id", "hash", F.sha2("body", 256).alias("sha"))
        .join(groups, ["hash", "sha"])
        .select(F.col("id").alias(id_col), "keep_id", "group_size",
                F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256"))
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one row for each distinct normal text.

    The row with the smallest id stays with all its columns; null ids come
    last. Among rows that share the id too, the original text decides.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(normal_text(F.col(text_col)).alias("body"), row.alias("row"))
    order = F.struct(F.col("row")[id_col].isNull(), F.col("row")[id_col], F.xxhash64(F.col("row")[text_col]))
    kept = rows.groupBy(F.md5("body").alias("hash"), "body").agg(F.min_by("row", order).alias("row"))
    return kept.select("row.*")
