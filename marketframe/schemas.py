"""Explicit schemas of the raw input tables.

Every input is read with one of these, never with inference, so codes and
snapshot keys stay text and money stays decimal.
"""

from pyspark.sql import types as T

DEC = T.DecimalType(20, 8)

LISTINGS = T.StructType([
    T.StructField("snapshot", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("close", T.LongType()),
    T.StructField("market_cap", T.LongType()),
    T.StructField("shares", T.LongType()),
    T.StructField("volume", T.LongType()),
    T.StructField("market", T.StringType()),
])

STATEMENT_CELLS = T.StructType([
    T.StructField("snapshot", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("statement", T.StringType()),
    T.StructField("period", T.DateType()),
    T.StructField("item", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

INDICATOR_PAGES = T.StructType([
    T.StructField("snapshot", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("html", T.StringType()),
])

QUOTES = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("raw_price", T.StringType()),
])

TICKS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("price", DEC),
    T.StructField("received_at", T.TimestampType()),
])

BAR_RESPONSES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

WATCHLIST = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("venue", T.StringType()),
])

ACCOUNT_RESPONSES = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

HOLIDAYS = T.StructType([
    T.StructField("venue", T.StringType()),
    T.StructField("day", T.DateType()),
])

LISTING_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("snapshot", T.StringType()),
    T.StructField("body", T.BinaryType()),
])

TABLES = {
    "listings": LISTINGS,
    "statement_cells": STATEMENT_CELLS,
    "indicator_pages": INDICATOR_PAGES,
    "quotes": QUOTES,
    "ticks": TICKS,
    "bar_responses": BAR_RESPONSES,
    "watchlist": WATCHLIST,
    "account_responses": ACCOUNT_RESPONSES,
    "holidays": HOLIDAYS,
    "listing_files": LISTING_FILES,
}

# Stored universe history, written partitioned by snapshot.
UNIVERSE = T.StructType([
    T.StructField("snapshot", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.LongType()),
    T.StructField("market_cap", T.LongType()),
    T.StructField("shares", T.LongType()),
    T.StructField("volume", T.LongType()),
    T.StructField("market", T.StringType()),
    T.StructField("eps", T.DoubleType()),
    T.StructField("bps", T.DoubleType()),
    T.StructField("cfps", T.DoubleType()),
    T.StructField("sps", T.DoubleType()),
])
