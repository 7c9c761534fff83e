"""Indicator pages: the Spark parse against a plain HTML parser, page by page."""

import os
from collections import Counter
from decimal import Decimal, InvalidOperation
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from marketframe.plans import universe
from marketframe.plans.oracle import load_reference_sql
from marketframe.sources.pages import parse_indicator_pages
from tests.support import canon_rows, diff, duck

LABELS = {"eps": "EPS", "bps": "BPS", "cfps": "CFPS", "sps": "SPS"}
SUFFIX = "계산에 참여한 계정 펼치기"


class TableRows(HTMLParser):
    """Rows of every <table>, as lists of (tag, text) cells, in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables, self.cell = [], None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self._close_cell()
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables and self.tables[-1]:
            self._close_cell()
            self.cell = [tag, ""]
            self.tables[-1][-1].append(self.cell)

    def handle_endtag(self, tag):
        if tag in ("td", "th", "tr", "table"):
            self._close_cell()

    def _close_cell(self):
        self.cell = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell[1] += data


def page_rows(html):
    """Data rows (label, period cells) of the fourth table, or None for unreadable pages."""
    if "error2.htm" in html:
        return None
    parser = TableRows()
    parser.feed(html.replace("(원)", ""))
    if len(parser.tables) < 4:
        return None
    rows = []
    for row in parser.tables[3]:
        if not any(tag == "td" for tag, _ in row):
            continue
        label = row[0][1].strip()
        cells = [text.strip() for tag, text in row[1:] if tag == "td"]
        rows.append((label, cells))
    return rows


def whole_number(text):
    try:
        return int(Decimal(text.replace(",", "")))
    except (InvalidOperation, ValueError):
        return 0


def page_values(html):
    rows = page_rows(html)
    zeros = {k: 0 for k in LABELS}
    if rows is None or len(rows) < 23:
        return zeros
    first = {}
    for label, cells in rows:
        first.setdefault(label, cells)
    wanted = {k: v + SUFFIX for k, v in LABELS.items()}
    if any(w not in first for w in wanted.values()):
        return zeros
    return {k: whole_number(first[w][4]) if len(first[w]) > 4 else 0 for k, w in wanted.items()}


def pad(code):
    return code if len(code) >= 6 else code.rjust(6, "0")


def pages(tables_dir):
    return pq.read_table(os.path.join(tables_dir, "indicator_pages.parquet")).to_pylist()


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_indicator_cells_match_plain_parser(spark, tables_dir):
    want = Counter()
    for p in pages(tables_dir):
        for row_no, (label, cells) in enumerate(page_rows(p["html"]) or [], start=1):
            for period_no, cell in enumerate(cells, start=1):
                want[(p["snapshot"], pad(p["code"]), row_no, label, period_no, cell)] += 1
    got = canon_rows(universe.indicator_cells(spark, tables_dir).collect())
    assert got == want, diff(got, want)


def test_per_share_from_pages_match_plain_parser(spark, tables_dir):
    want = Counter()
    for p in pages(tables_dir):
        v = page_values(p["html"])
        want[(p["snapshot"], pad(p["code"]), v["eps"], v["bps"], v["cfps"], v["sps"])] += 1
    got = canon_rows(universe.per_share_from_pages(spark, tables_dir).collect())
    assert got == want, diff(got, want)


def test_universe_from_pages_and_flags(spark, tables_dir):
    values = {(p["snapshot"], pad(p["code"])): page_values(p["html"]) for p in pages(tables_dir)}
    cut = duck(tables_dir).sql(load_reference_sql()["small_cap_universe"]).fetchall()
    want, flags = Counter(), Counter()
    for row in cut:
        v = values.get((row[0], row[1]), {k: 0 for k in LABELS})
        per_share = tuple(float(v[k]) for k in ("eps", "bps", "cfps", "sps"))
        want[tuple(row[:8]) + per_share] += 1
        zeros = sum(1 for x in per_share if x == 0)
        flags[(row[0], row[1], zeros > 0, zeros)] += 1
    got = canon_rows(universe.universe_from_pages(spark, tables_dir).collect())
    assert got == canon_rows(want.elements()), diff(got, canon_rows(want.elements()))
    got_flags = canon_rows(universe.incomplete_fundamentals(spark, tables_dir).collect())
    assert got_flags == flags, diff(got_flags, flags)


def test_tables_inside_others_count_where_they_open(spark):
    """A made-up page whose second table holds the third, and whose fourth one holds a fifth."""
    def table(name, inside=""):
        return f"<TABLE class=x><tr><td>{name}</td><td>{inside}1</td></tr></TABLE > between "

    page = table("a") + table("b", table("c")) + table("d", table("e")) + table("f")
    rows = spark.createDataFrame([(page,), (table("a") * 3,), (None,), ("<table>" * 3 + "<table><tr><td>open<td>2",)], "html string")
    got = [(r.n_tables, [c.label for c in r.rows] if r.rows is not None else None) for r in parse_indicator_pages(rows).collect()]
    assert got == [(6, ["d", "e"]), (3, None), (0, None), (4, ["open"])]
