"""Parse stored indicator HTML pages into rows and cells.

The pages are HTML tables, so the parse is a handful of regular expressions
and higher-order array functions evaluated inside Spark; each page is handled
on its own, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import trim_space

# Marker of a vendor error page; such pages carry no indicators.
ERROR_PAGE_MARKER = "error2.htm"
# Unit suffix removed from every page before parsing.
UNIT_SUFFIX = "(원)"

# A character reference: a decimal or hexadecimal number, or a name.
_REFERENCE_RE = r"^&(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);"
# The standard names; a hard space reads as a space.
_NAMED = {**{name: chr(code) for name, code in name2codepoint.items()}, "apos": "'", "nbsp": " "}

_OPENS_RE, _CLOSES_RE = r"(?i)^<table\b", r"(?i)^</table\s*>"
_CELL_RE = r"(?is)<t[dh]\b.*?(?=<t[dh]\b|</tr|$)"


def cell_text(cell: Column) -> Column:
    """Text of an HTML fragment: tags removed, entities decoded, outer space trimmed."""
    text = F.regexp_replace(cell, "<[^>]*>", "")
    return trim_space(F.when(text.contains("&"), decode_references(text)).otherwise(text))


def decode_references(text: Column) -> Column:
    """Replace HTML character references; unknown names stay as they are.

    The text is cut at each '&', so what a reference stands for is never read
    as the start of another one.
    """
    named = F.create_map(*[F.lit(x) for pair in _NAMED.items() for x in pair])

    def decoded(piece: Column) -> Column:
        name = F.regexp_extract(piece, _REFERENCE_RE, 1)
        digits = F.when(name.rlike("^#[xX]"), F.substring(name, 3, 6)).when(
            name.startswith("#"), F.hex(F.substring(name, 2, 7).try_cast("long")))
        number = F.decode(F.unhex(F.lpad(digits, 8, "0")), "UTF-32")
        char = F.when(name.startswith("#"), F.replace(number, F.lit("\u00a0"), F.lit(" "))).otherwise(F.try_element_at(named, name))
        return F.when((name == "") | char.isNull(), piece).otherwise(F.concat(char, F.substr(piece, F.length(name) + 3)))

    return F.array_join(F.transform(F.split(text, "(?=&)"), decoded), "")


def table_at(html: Column, number: int) -> tuple[Column, Column]:
    """How many tables a page has, and the ``number``-th one (from 1) up to its own end tag.

    Tables count in the order in which they open, those inside others too. A
    table without an end tag runs to the end of the page.
    """
    pieces = F.split(html, r"(?i)(?=<table\b|</table\s*>)")
    opened = F.filter(F.transform(pieces, lambda p, i: F.when(p.rlike(_OPENS_RE), i)), lambda i: i.isNotNull())

    def add(found: Column, piece: Column) -> Column:
        depth = found["depth"] + F.when(piece.rlike(_OPENS_RE), 1).when(piece.rlike(_CLOSES_RE), -1).otherwise(0)
        text = F.when(depth > 0, F.concat(found["text"], piece)).otherwise(found["text"])
        ended = (found["depth"] == 0) & (found["text"] != "")
        return F.when(ended, found).otherwise(F.struct(depth.alias("depth"), text.alias("text")))

    rest = F.slice(pieces, F.get(opened, number - 1) + 1, F.size(pieces))
    table = F.aggregate(rest, F.struct(F.lit(0).alias("depth"), F.lit("").alias("text")), add)["text"]
    return F.size(opened), table


def parse_indicator_pages(pages: DataFrame) -> DataFrame:
    """Add the parsed fourth table of each page.

    Adds ``is_error`` (an error page), ``n_tables``, ``n_rows`` (data rows of
    the fourth table: ``<tr>`` elements holding a ``<td>``) and ``rows``, an
    array of ``struct(row_no, label, cells)`` where ``label`` is the text of
    the row's first cell and ``cells`` the texts of the ``<td>`` cells after
    it. Cells without closing tags end at the next cell or row. ``rows`` is
    null for error pages and pages with fewer than four tables.
    """
    is_error = F.col("html").contains(ERROR_PAGE_MARKER)
    html = F.replace(F.col("html"), F.lit(UNIT_SUFFIX), F.lit(""))
    n_tables, fourth = table_at(F.when(~is_error, html), 4)
    n_tables = F.coalesce(n_tables, F.lit(0))
    # The content of each row runs from its '<tr' to the next one.
    chunks = F.slice(F.split(fourth, r"(?i)<tr\b"), 2, 1 << 30)
    data_rows = F.filter(chunks, lambda r: r.rlike(r"(?i)<td\b"))
    row_cells = F.transform(data_rows, lambda r: F.regexp_extract_all(r, F.lit(_CELL_RE), 0))

    def row_struct(cells: Column, i: Column) -> Column:
        after_first = F.slice(cells, 2, F.greatest(F.size(cells) - 1, F.lit(0)))
        tds = F.filter(after_first, lambda x: x.rlike(r"(?i)^<td"))
        return F.struct(
            (i + 1).alias("row_no"),
            cell_text(F.get(cells, 0)).alias("label"),
            F.transform(tds, cell_text).alias("cells"),
        )

    return (pages
            .withColumn("is_error", is_error)
            .withColumn("n_tables", n_tables)
            .withColumn("rows", F.transform(row_cells, row_struct))
            .withColumn("n_rows", F.coalesce(F.size("rows"), F.lit(0))))


def labelled_cell(rows: Column, label: str, period_no: int) -> Column:
    """Text of cell ``period_no`` (1-based) of the first row labelled ``label``."""
    first = F.get(F.filter(rows, lambda r: r["label"] == F.lit(label)), 0)
    return F.get(first["cells"], period_no - 1)


def has_label(rows: Column, label: str) -> Column:
    return F.coalesce(F.exists(rows, lambda r: r["label"] == F.lit(label)), F.lit(False))
