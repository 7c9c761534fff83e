"""Parse stored broker and vendor answers (JSON text) into typed columns.

Numbers arrive as JSON strings; every field is read as text and cast by the
operators, so no digit is lost to binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


# Desk (rebalancing) balance: deposit, valuation, holding count and holdings.
DESK_CASH = "d+2추정예수금"
DESK_VALUATION = "총평가금액"
DESK_COUNT = "조회건수"
DESK_CODE, DESK_NAME, DESK_QTY, DESK_PRICE = "종목번호", "종목명", "보유수량", "현재가"
DESK_BALANCE = T.StructType([
    T.StructField(DESK_CASH, T.StringType()),
    T.StructField(DESK_VALUATION, T.StringType()),
    T.StructField(DESK_COUNT, T.StringType()),
    T.StructField("holdings", T.ArrayType(_struct(DESK_CODE, DESK_NAME, DESK_QTY, DESK_PRICE))),
])

# Coin balance: one record per currency, the cash currency included.
COIN_BALANCE = T.ArrayType(_struct("currency", "unit_currency", "balance", "avg_buy_price"))

# KR and US balances share one layout with venue-specific field names.
EQUITY_BALANCE = T.StructType([
    T.StructField("rt_cd", T.StringType()),
    T.StructField("output1", T.ArrayType(
        _struct("pdno", "hldg_qty", "pchs_avg_pric", "ccld_qty_smtl1", "avg_unpr3"))),
    T.StructField("output2", T.ArrayType(_struct("tot_evlu_amt", "frcr_dncl_amt_2"))),
])

# US open (unfilled) orders in the broker's order.
OPEN_ORDERS = T.StructType([
    T.StructField("rt_cd", T.StringType()),
    T.StructField("output", T.ArrayType(_struct("pdno", "odno", "ft_ord_qty", "side"))),
])

# Daily-bar answers of the three vendors.
COIN_BARS = T.ArrayType(_struct("session", "open", "high", "low", "close"))
KR_BARS = T.StructType([
    T.StructField("rt_cd", T.StringType()),
    T.StructField("output", T.ArrayType(
        _struct("stck_bsop_date", "stck_oprc", "stck_hgpr", "stck_lwpr", "stck_clpr"))),
])
US_BARS = T.StructType([
    T.StructField("rt_cd", T.StringType()),
    T.StructField("output2", T.ArrayType(_struct("xymd", "open", "high", "low", "clos"))),
])


def parse_body(body: Column, schema: T.DataType) -> Column:
    return F.from_json(body, schema, {"mode": "PERMISSIVE"})


def answers(responses: DataFrame, venue: str | list[str], kind: str) -> DataFrame:
    """The stored answers of one kind from one or more venues."""
    venues = [venue] if isinstance(venue, str) else venue
    return responses.where(F.col("venue").isin(venues) & (F.col("kind") == kind))


def is_json_object(body: Column) -> Column:
    """True when the text is a well-formed JSON object."""
    return F.json_object_keys(body).isNotNull()


def is_json_array(body: Column) -> Column:
    """True when the text is a well-formed JSON array."""
    return F.json_array_length(body).isNotNull()


def parse_day(text: Column) -> Column:
    """A date written as YYYY-MM-DD or YYYYMMDD."""
    t = F.trim(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(t, F.lit("yyyy-MM-dd"))) \
            .when(t.rlike(r"^\d{8}$"), F.try_to_timestamp(t, F.lit("yyyyMMdd"))).cast("date")
