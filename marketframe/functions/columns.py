"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketframe.functions.venues import CLOCK_ZONE, SESSION_ZONE

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_code(c: ColumnOrName, width: int = 6) -> Column:
    """Left-pad a listing code with zeros to ``width`` characters, never truncating."""
    c = _col(c)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def strip_broker_prefix(c: ColumnOrName) -> Column:
    """Remove one leading 'A' that brokers put in front of stock codes."""
    return F.regexp_replace(_col(c), "^A", "")


def trim_space(c: ColumnOrName) -> Column:
    """Trim outer white space, Unicode spaces included."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def parse_signed_int(text: ColumnOrName) -> Column:
    """Read text such as '+70' or '-00012300' as a long; anything else is null."""
    t = trim_space(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))


def unsigned_price(text: ColumnOrName) -> Column:
    """A broker price: the signed integer text without its sign."""
    return F.abs(parse_signed_int(text))


def parse_decimal(text: ColumnOrName, precision: int = 20, scale: int = 8) -> Column:
    """Read number text exactly into a decimal; unreadable text is null."""
    return trim_space(text).try_cast(f"decimal({precision},{scale})")


def pair_symbol(unit_currency: ColumnOrName, currency: ColumnOrName) -> Column:
    """Exchange pair name such as 'KRW-ORBX'."""
    return F.concat(_col(unit_currency), F.lit("-"), _col(currency))


def vendor_symbol(code: ColumnOrName, market: ColumnOrName, vendor: str) -> Column:
    """Code as a data vendor expects it.

    'statements': '.KS' suffix for KOSPI stocks and '.KQ' otherwise.
    'pages': an 'A' prefix.
    """
    code = _col(code)
    if vendor == "statements":
        return F.concat(code, F.when(_col(market) == "KOSPI", F.lit(".KS")).otherwise(F.lit(".KQ")))
    if vendor == "pages":
        return F.concat(F.lit("A"), code)
    raise ValueError(f"unknown vendor {vendor!r}")


def _in_zone(ts: ColumnOrName, venue: ColumnOrName, zones: dict[str, str]) -> Column:
    """``ts`` (UTC) as wall-clock time in the zone of each row's venue.

    One branch per venue with the zone as a literal, so the zone is resolved
    once per query instead of once per row; an unknown venue gives null.
    """
    ts, venue = _col(ts), _col(venue)
    expr = None
    for name, zone in zones.items():
        branch = F.from_utc_timestamp(ts, zone)
        expr = F.when(venue == name, branch) if expr is None else expr.when(venue == name, branch)
    return expr


def local_time(ts: ColumnOrName, venue: ColumnOrName) -> Column:
    """Wall-clock time at the venue (Seoul for coin and kr, New York for us)."""
    return _in_zone(ts, venue, CLOCK_ZONE)


def local_date(ts: ColumnOrName, venue: ColumnOrName) -> Column:
    return F.to_date(local_time(ts, venue))


def hhmm(ts: ColumnOrName, venue: ColumnOrName) -> Column:
    """Venue-local clock as hour * 100 + minute."""
    t = local_time(ts, venue)
    return F.hour(t) * 100 + F.minute(t)


def session_date(ts: ColumnOrName, venue: ColumnOrName) -> Column:
    """Trading session of a trade: the UTC date for coin, the local date for equities."""
    return F.to_date(_in_zone(ts, venue, SESSION_ZONE))


def snapshot_time(snapshot: ColumnOrName) -> Column:
    """The instant a 'YYYYMMDDHHMM' snapshot key names, read as Seoul time."""
    return F.to_utc_timestamp(F.to_timestamp(_col(snapshot), "yyyyMMddHHmm"), "Asia/Seoul")


def time_key(ts: ColumnOrName, grain: str = "snapshot") -> Column:
    """Text keys: 'snapshot' YYYYMMDDHHMM, 'day' YYYYMMDD, 'display' ISO-like."""
    fmt = {"snapshot": "yyyyMMddHHmm", "day": "yyyyMMdd", "display": "yyyy-MM-dd HH:mm:ss"}[grain]
    return F.date_format(_col(ts), fmt)


def trunc_toward_zero(x: ColumnOrName) -> Column:
    """Drop the fraction of a decimal or double, keeping its sign (no flooring)."""
    x = _col(x)
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x))


def floor_div(a: ColumnOrName, b: ColumnOrName | int) -> Column:
    """Exact floor division of whole numbers by a positive divisor; null otherwise.

    Subtracting the non-negative remainder first makes the division exact, so
    no rounding of a decimal or double quotient can move the result.
    """
    a = _col(a)
    b = F.lit(b) if isinstance(b, int) else _col(b)
    exact = (a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")
    return F.when(b > 0, exact.cast("long"))


def floor_shares(budget: ColumnOrName, price: ColumnOrName) -> Column:
    """Whole shares a budget buys; null for a zero price."""
    price = _col(price)
    return F.when(price > 0, F.floor(_col(budget) / price).cast("long"))


def round_amount(x: ColumnOrName, rule: str) -> Column:
    """Venue money rounding: 'trunc', 'even0', 'even4' or 'thousands'."""
    x = _col(x)
    if rule == "trunc":
        return trunc_toward_zero(x)
    if rule == "even0":
        return F.bround(x, 0)
    if rule == "even4":
        return F.bround(x, 4)
    if rule == "thousands":
        return trunc_toward_zero(x / 1000) * 1000
    raise ValueError(f"unknown rounding rule {rule!r}")


def describe_signal(ts: ColumnOrName, symbol: ColumnOrName, side: ColumnOrName,
                    reason: ColumnOrName) -> Column:
    """A one-line journal message for a decision."""
    return F.format_string("%s %s %s (%s)", time_key(ts, "display"), _col(side), _col(symbol),
                           _col(reason))
