"""Universe jobs: from raw listing downloads to a stored small-cap history.

Each function takes a session and the folder holding the input tables and
returns the job's result as a DataFrame. The two ``universe_from_*`` jobs also
store their result as a history partitioned by snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe import schemas
from marketframe.functions.columns import pad_code
from marketframe.operators import universe as U
from marketframe.session import new_output_dir, use_utc
from marketframe.sources.listing_files import parse_listing_files
from marketframe.sources.sinks import append_snapshot
from marketframe.sources.tables import read_snapshot_history, read_table


def listing_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed listing rows of the raw Korean CSV downloads."""
    use_utc(spark)
    return parse_listing_files(read_table(spark, tables_dir, "listing_files"))


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.listing_clean(read_table(spark, tables_dir, "listings"))


def listing_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean listing rows: padded codes, no repeats, no untraded or KONEX stocks."""
    use_utc(spark)
    return clean_listings(spark, tables_dir)


def small_cap_universe(spark: SparkSession, tables_dir: str, fraction: float = 0.2) -> DataFrame:
    """The smallest fifth (plus one) of each snapshot's clean listing by market cap."""
    use_utc(spark)
    return U.small_cap_universe(clean_listings(spark, tables_dir), fraction)


def statement_latest_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item values of the newest period of each stock's statements."""
    use_utc(spark)
    return U.statement_latest_items(read_table(spark, tables_dir, "statement_cells"))


def per_share_from_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EPS, BPS, CFPS and SPS of every clean listing row from its statements."""
    use_utc(spark)
    clean = clean_listings(spark, tables_dir)
    items = U.statement_latest_items(read_table(spark, tables_dir, "statement_cells"), clean)
    return U.per_share_from_statements(clean, items).select("snapshot", "code", *U.PER_SHARE)


def build_universe_from_statements(spark: SparkSession, tables_dir: str,
                                   fraction: float = 0.2) -> DataFrame:
    """Small-cap rows with statement-based per-share values (not stored).

    Statements are cut to the universe's stocks before the newest-period
    window, so statements of stocks outside the cut are never shuffled.
    """
    cut = U.small_cap_universe(clean_listings(spark, tables_dir), fraction)
    items = U.statement_latest_items(read_table(spark, tables_dir, "statement_cells"), cut)
    return U.per_share_from_statements(cut, items).drop("cut_rank")


def universe_from_statements(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                             fraction: float = 0.2) -> DataFrame:
    """Build the statement-based universe, store it by snapshot and read it back."""
    use_utc(spark)
    path = output_dir or new_output_dir(spark, "universe")
    append_snapshot(build_universe_from_statements(spark, tables_dir, fraction), path)
    return read_snapshot_history(spark, path)


def indicator_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and period cells of the indicator table of every stored page."""
    use_utc(spark)
    return U.indicator_cells(read_table(spark, tables_dir, "indicator_pages"))


def per_share_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-share values read from every stored indicator page."""
    use_utc(spark)
    return U.per_share_from_pages(read_table(spark, tables_dir, "indicator_pages"))


def build_universe_from_pages(spark: SparkSession, tables_dir: str, fraction: float = 0.2) -> DataFrame:
    """Small-cap rows with per-share values read from indicator pages (not stored).

    Pages are semi-joined to the universe before parsing, so pages of stocks
    outside the cut are never parsed.
    """
    cut = U.small_cap_universe(clean_listings(spark, tables_dir), fraction)
    pages = read_table(spark, tables_dir, "indicator_pages")
    pages = pages.withColumn("code", pad_code("code")).join(
        cut.select("snapshot", "code"), ["snapshot", "code"], "left_semi")
    per_share = U.per_share_from_pages(pages).dropDuplicates(["snapshot", "code"])
    return U.attach_fundamentals(cut, per_share)


def universe_from_pages(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                        fraction: float = 0.2) -> DataFrame:
    """Build the page-based universe, store it by snapshot and read it back."""
    use_utc(spark)
    path = output_dir or new_output_dir(spark, "universe-pages")
    append_snapshot(build_universe_from_pages(spark, tables_dir, fraction), path)
    return read_snapshot_history(spark, path)


def incomplete_fundamentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page-based universe stocks with any per-share value equal to zero."""
    use_utc(spark)
    return U.flag_incomplete(build_universe_from_pages(spark, tables_dir))


def latest_snapshot_universe(spark: SparkSession, tables_dir: str,
                             history_dir: str | None = None) -> DataFrame:
    """The newest snapshot of the stored universe history.

    Builds and stores the history first unless ``history_dir`` already holds
    one. The newest key is found first, so the read prunes every other
    snapshot's partition.
    """
    use_utc(spark)
    if history_dir is None:
        history_dir = new_output_dir(spark, "universe")
        append_snapshot(build_universe_from_statements(spark, tables_dir), history_dir)
    history = read_snapshot_history(spark, history_dir, schemas.UNIVERSE)
    newest = history.agg({"snapshot": "max"}).first()[0]
    if newest is None:
        return history
    return read_snapshot_history(spark, history_dir, schemas.UNIVERSE, snapshot=newest)
