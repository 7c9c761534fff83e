"""Table writers: snapshot histories, replaced tables and decision journals."""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_snapshot(df: DataFrame, path: str, partition_col: str = "snapshot") -> None:
    """Write rows into a history partitioned by ``partition_col``.

    Dynamic partition overwrite replaces exactly the partitions present in
    ``df``; a rerun of a snapshot therefore replaces it without duplicates and
    leaves every other snapshot alone.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .parquet(path))


def replace_table(df: DataFrame, path: str, version: str | None = None) -> None:
    """Replace a whole table; an empty frame leaves an empty table.

    The rows go to a folder of their own, and one line added to the table's
    list of versions makes them current. Readers see the old table or the new
    one, also if the write fails midway. The greatest ``version`` is current;
    by default it is the time. Earlier versions stay for readers that have
    begun with them.
    """
    version = version or f"{time.time_ns():020d}"
    df.write.mode("overwrite").parquet(f"{path}/data/{version}")
    df.sparkSession.range(0, 1, 1, 1).select(F.lit(version).alias("version")).write.mode("append").parquet(f"{path}/versions")


def current_version(spark: SparkSession, path: str) -> str | None:
    """The current version of a replaced table, None before its first write has ended."""
    try:
        return spark.read.schema("version string").parquet(f"{path}/versions").agg(F.max("version")).first()[0]
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_replaced_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows that the last finished ``replace_table`` wrote."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no table has been stored at {path}")
    return spark.read.parquet(f"{path}/data/{version}")


def write_journal(signals: DataFrame, path: str, partition_col: str = "session") -> None:
    """Write decisions to a journal split by session.

    Sessions present in ``signals`` are replaced and all others kept, so a
    rerun of a day does not repeat its decisions. Decisions are few per
    session, so each session folder is written by one task as one file.
    """
    (signals.repartition(partition_col).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path))
