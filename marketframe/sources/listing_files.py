"""Listing downloads stored as whole CSV files, read into typed rows.

The files differ in column order and quoting, so no single CSV schema fits
them. Each file's lines are split into fields where they are read, and a field
is found by the place of its name in that file's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import pad_code
from marketframe.sources.tables import LISTING_CSV_COLUMNS

# One field with the comma before it: quoted (a doubled quote stands for one) or plain.
FIELD = r',("[^"]*(?:""[^"]*)*"|[^,]*)'
# Java's name of CP949, the extension of EUC-KR with all modern syllables.
CP949 = "x-windows-949"


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line, without their quotes."""
    def plain(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1)), plain)


def parse_listing_files(files: DataFrame) -> DataFrame:
    """One row per (snapshot, code) of all files; empty fields are null.

    A snapshot may be split over several files, and lines with the same code
    are copies. Every stock stays, whatever its market or volume.
    """
    # Without this setting Spark decodes Unicode and Latin text only.
    files.sparkSession.conf.set("spark.sql.legacy.javaCharsets", "true")
    lines = files.select("snapshot", F.split(F.decode("body", CP949), "\r?\n").alias("lines"))
    # The header is taken from the file first, or every line's row would carry the whole file.
    rows = (lines.select("snapshot", csv_fields(F.get("lines", F.lit(0))).alias("header"), "lines")
            .select("snapshot", "header", F.explode(F.slice("lines", F.lit(2), F.size("lines"))).alias("line"))
            .where(F.col("line") != "")
            .select("snapshot", "header", csv_fields(F.col("line")).alias("fields")))

    def field(name: str) -> Column:
        place = F.array_position("header", F.lit(name)).cast("int") - 1
        return F.nullif(F.get("fields", place), F.lit(""))

    text = {column: field(header) for header, column in LISTING_CSV_COLUMNS.items()}
    return rows.select(
        "snapshot", pad_code(text["code"]).alias("code"), text["name"].alias("name"),
        text["close"].try_cast("long").alias("price"),
        *[text[c].try_cast("long").alias(c) for c in ("market_cap", "shares", "volume")],
        text["market"].alias("market")).dropDuplicates(["snapshot", "code"])
