"""Readers of the raw input tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe import schemas
from marketframe.functions.columns import pad_code


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table (``<tables_dir>/<name>.parquet``) with its schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_ticks(spark: SparkSession, tables_dir: str, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The tick feed, as a batch table or as a stream of landed files."""
    if not streaming:
        return read_table(spark, tables_dir, "ticks")
    return read_stream(spark, tables_dir, "ticks", max_files_per_trigger)


def read_stream(spark: SparkSession, tables_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a stream; new files become new micro-batches.

    The path is given as a glob so that a table stored as one file and a table
    stored as a folder of part files are both picked up.
    """
    reader = spark.readStream.schema(schemas.TABLES[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(table_path(tables_dir, name) + "*")


# Korean column headers of the exchange's listing download, and the names used here.
LISTING_CSV_COLUMNS = {
    "종목코드": "code",
    "종목명": "name",
    "종가": "close",
    "시가총액": "market_cap",
    "상장주식수": "shares",
    "거래량": "volume",
    "시장구분": "market",
}


def read_listing_csv(spark: SparkSession, path: str, snapshot: str) -> DataFrame:
    """Read a listing download (CP949 text with Korean headers) as listing rows.

    Every field is read as text and cast by name, so codes keep their leading
    zeros. Spark only accepts the CP949 code page as ``x-windows-949`` with
    ``spark.sql.legacy.javaCharsets`` on, which this reader switches on.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    raw = (spark.read.option("header", True).option("encoding", "x-windows-949")
           .option("inferSchema", False).csv(path))
    cols = {v: F.col(f"`{k}`") for k, v in LISTING_CSV_COLUMNS.items()}

    def number(c):
        return F.regexp_replace(c, ",", "").try_cast("long")

    return raw.select(
        F.lit(snapshot).alias("snapshot"),
        pad_code(cols["code"]).alias("code"),
        cols["name"].alias("name"),
        number(cols["close"]).alias("close"),
        number(cols["market_cap"]).alias("market_cap"),
        number(cols["shares"]).alias("shares"),
        number(cols["volume"]).alias("volume"),
        cols["market"].alias("market"),
    )


def read_snapshot_history(spark: SparkSession, path: str, schema: T.StructType = schemas.UNIVERSE,
                          snapshot: str | None = None) -> DataFrame:
    """Read a history stored partitioned by snapshot, keeping the key as text.

    Without the schema Spark would infer the partition key as a number. A
    snapshot filter prunes partitions at planning time.
    """
    df = spark.read.schema(schema).parquet(path)
    if snapshot is not None:
        df = df.where(F.col("snapshot") == snapshot)
    return df.select(*schema.fieldNames())
