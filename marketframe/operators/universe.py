"""Small-cap universe: clean listings, the market-cap cut and per-share values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import pad_code
from marketframe.operators.ranks import row_places
from marketframe.sources.pages import has_label, labelled_cell, parse_indicator_pages

LISTING_COLUMNS = ["snapshot", "code", "name", "price", "market_cap", "shares", "volume", "market"]
PER_SHARE = ["eps", "bps", "cfps", "sps"]

# Statement items behind each per-share value.
NET_INCOME = "Net Income"
GROSS_PROFIT = "Gross Profit"
TOTAL_ASSETS = "Total Assets"
TOTAL_LIAB = "Total Liab"
OPERATING_CASH_FLOW = "Total Cash From Operating Activities"

# Labels of the indicator rows read from pages (after the unit suffix is removed,
# each label is followed by the hidden text of the row's expand button).
PAGE_LABEL_SUFFIX = "계산에 참여한 계정 펼치기"
PAGE_LABELS = {"eps": "EPS", "bps": "BPS", "cfps": "CFPS", "sps": "SPS"}
# A page needs this many data rows in its indicator table to be read at all.
PAGE_MIN_ROWS = 23
# Values are read from this period column (the newest of five).
PAGE_PERIOD = 5


def listing_clean(listings: DataFrame) -> DataFrame:
    """One clean row per (snapshot, code) of the raw listing downloads.

    Codes are padded to six digits; exact repeats count once; untraded stocks
    (volume 0) and KONEX stocks are dropped, while a null volume or market
    keeps the row. Names and other fields are copied unchanged.
    """
    kept = listings.where(~F.col("volume").eqNullSafe(0) & ~F.col("market").eqNullSafe("KONEX"))
    return (kept
            .select("snapshot", pad_code("code").alias("code"), "name",
                    F.col("close").alias("price"), "market_cap", "shares", "volume", "market")
            .dropDuplicates(["snapshot", "code"]))


def small_cap_universe(clean: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Per snapshot, the smallest ``fraction`` of stocks by market cap, plus one.

    Rows are ordered by market cap (nulls last) and code; the first
    floor(fraction * n) + 1 are kept, with ``cut_rank`` their 1-based place.
    No task has to hold a whole listing.
    """
    ranked = row_places(clean, ["snapshot"], "market_cap", "code", "cut_rank", "_n")
    keep = F.floor(F.col("_n") * F.lit(Decimal(str(fraction)))) + 1
    return ranked.where(F.col("cut_rank") <= keep).select(*LISTING_COLUMNS, "cut_rank")


def normalize_statement_cells(cells: DataFrame) -> DataFrame:
    """Statement cells with padded codes and NaN values turned into nulls."""
    value = F.when(F.isnan("value"), F.lit(None).cast("double")).otherwise(F.col("value"))
    return cells.select("snapshot", pad_code("code").alias("code"), "statement", "period", "item",
                        value.alias("value"))


def statement_latest_items(cells: DataFrame, stocks: DataFrame | None = None) -> DataFrame:
    """Item values of each statement's newest period.

    For every (snapshot, code, statement) only the rows of its greatest period
    are kept; an older period never fills a missing or null item. When
    ``stocks`` (snapshot, code) is given, other stocks are dropped first, so
    only the statements that will be used are shuffled.
    """
    cells = normalize_statement_cells(cells)
    if stocks is not None:
        cells = cells.join(stocks.select("snapshot", "code"), ["snapshot", "code"], "left_semi")
    newest = F.max("period").over(Window.partitionBy("snapshot", "code", "statement"))
    return (cells.withColumn("_newest", newest)
            .where(F.col("period") == F.col("_newest"))
            .select("snapshot", "code", "statement", "period", "item", "value"))


def per_share_from_statements(stocks: DataFrame, latest_items: DataFrame) -> DataFrame:
    """EPS, SPS, BPS and CFPS of each stock from its newest statement items.

    The gates nest in the order EPS, SPS, BPS, CFPS: an absent item zeroes its
    value and every later one, while a present item with a null value counts
    as 0. Zero or null shares give four zeros.
    """
    def item_value(item):
        return F.max(F.when(F.col("item") == item, F.coalesce("value", F.lit(0.0))))

    items = latest_items.groupBy("snapshot", "code").agg(
        item_value(NET_INCOME).alias("_ni"),
        item_value(GROSS_PROFIT).alias("_gp"),
        item_value(TOTAL_ASSETS).alias("_ta"),
        item_value(TOTAL_LIAB).alias("_tl"),
        item_value(OPERATING_CASH_FLOW).alias("_cf"),
    )
    s = F.col("shares").cast("double")
    g_eps = s.isNotNull() & (s != 0) & F.col("_ni").isNotNull()
    g_sps = g_eps & F.col("_gp").isNotNull()
    g_bps = g_sps & F.col("_ta").isNotNull() & F.col("_tl").isNotNull()
    g_cfps = g_bps & F.col("_cf").isNotNull()

    def gated(gate, value):
        return F.when(gate, value / s).otherwise(F.lit(0.0))

    return (stocks.join(items, ["snapshot", "code"], "left")
            .select(*stocks.columns,
                    gated(g_eps, F.col("_ni")).alias("eps"),
                    gated(g_bps, F.col("_ta") - F.col("_tl")).alias("bps"),
                    gated(g_cfps, F.col("_cf")).alias("cfps"),
                    gated(g_sps, F.col("_gp")).alias("sps")))


def indicator_cells(pages: DataFrame) -> DataFrame:
    """One row per period cell of each page's fourth table.

    Error pages and pages with fewer than four tables give no rows.
    """
    parsed = parse_indicator_pages(pages.withColumn("code", pad_code("code")))
    rows = parsed.select("snapshot", "code", F.explode("rows").alias("r"))
    return rows.select("snapshot", "code", F.col("r.row_no").alias("row_no"),
                       F.col("r.label").alias("label"),
                       F.posexplode("r.cells").alias("_pos", "cell")) \
               .select("snapshot", "code", "row_no", "label",
                       (F.col("_pos") + 1).cast("int").alias("period_no"), "cell")


def page_number(cell) -> "F.Column":
    """A page cell as a whole number: commas removed, truncated toward zero, 0 if unreadable."""
    value = F.regexp_replace(cell, ",", "").try_cast("decimal(38,10)")
    return F.coalesce(value.try_cast("long"), F.lit(0).cast("long"))


def per_share_from_pages(pages: DataFrame) -> DataFrame:
    """EPS, BPS, CFPS and SPS read from the fifth period column of each page.

    A page gives four zeros when it is an error page, has fewer than four
    tables or fewer than 23 data rows, or lacks one of the four labels. A bad
    cell gives 0 for its own value only. Each page is read on its own, with no
    shuffle.
    """
    parsed = parse_indicator_pages(pages.withColumn("code", pad_code("code")))
    labels = {k: v + PAGE_LABEL_SUFFIX for k, v in PAGE_LABELS.items()}
    valid = (~F.col("is_error") & (F.col("n_tables") >= 4) & (F.col("n_rows") >= PAGE_MIN_ROWS))
    for label in labels.values():
        valid = valid & has_label(F.col("rows"), label)
    values = [F.when(valid, page_number(labelled_cell(F.col("rows"), labels[k], PAGE_PERIOD)))
              .otherwise(F.lit(0).cast("long")).alias(k) for k in PER_SHARE]
    return parsed.select("snapshot", "code", *values)


def attach_fundamentals(universe: DataFrame, per_share: DataFrame) -> DataFrame:
    """Universe rows with the four per-share values as doubles, 0 when missing."""
    joined = universe.join(per_share.select("snapshot", "code", *PER_SHARE), ["snapshot", "code"], "left")
    return joined.select(*[c for c in universe.columns if c != "cut_rank"],
                         *[F.coalesce(F.col(k).cast("double"), F.lit(0.0)).alias(k) for k in PER_SHARE])


def flag_incomplete(universe: DataFrame) -> DataFrame:
    """Mark stocks with any per-share value equal to 0 and count the zeros."""
    zeros = sum((F.col(k) == 0).cast("int") for k in PER_SHARE)
    return universe.select("snapshot", "code", (zeros > 0).alias("incomplete"),
                           zeros.cast("int").alias("zero_count"))


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Only the rows of the greatest snapshot (text order is time order)."""
    newest = history.agg(F.max("snapshot").alias("snapshot"))
    return history.join(F.broadcast(newest), "snapshot", "left_semi")
