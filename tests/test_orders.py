"""Saved broker pages: cutting, parsing, rejects and loading.

Pages built here are made up for the tests; the parse is also checked against a
plain-Python reading of the saved pages with the standard library's HTML parser.
"""

from html import unescape
from html.entities import html5

from retailpulse.functions.text import decode_entities
from retailpulse.operators.orders import order_table_rows, parse_order_rows, split_rejects
import datetime as dt
import re
from html.parser import HTMLParser

import duckdb
import pytest

from retailpulse.operators import orders as O
from retailpulse.schemas import ORDER_PAGES
from retailpulse.sources.tables import read_table
from tests.support import data_root

T0 = dt.datetime(2021, 2, 1, 15, 0)


def row(rank="<span>1</span>", sym="<span>GME</span>", co="\n  EXAMPLE &amp; CO\n ", price="<span>+1.25</span> (+2.50%)",
        buys="<span>12,345</span>", img='<img src="/i.png" title="75% Buys, 25% Sells">', sells="<span>4,115</span>",
        news='<a title=" Head &quot;line&quot; " href="/n/1">News</a>'):
    return "<tr>" + "".join(f"<td>{c}</td>" for c in (rank, sym, co, price, buys, img, sells, news)) + "</tr>"


def page(*rows):
    return ('<html><body><table id="other"><tbody><tr><td>x</td></tr></tbody></table>'
            '<table id="topOrdersTable"><thead><tr><th>Rank</th></tr></thead><tbody>\n'
            + "\n".join(rows) + "\n</tbody></table></body></html>")


def pages_df(spark, items):
    return spark.createDataFrame([(f, t, h) for f, t, h in items], ORDER_PAGES)


def test_parse_cells_and_odd_cells(spark):
    p = page(row(),
             row(rank="<span></span>", sym="<span> gme </span>", price="<span>--</span> (--%)", buys="<span>n/a</span>",
                 img="", sells="<span>0</span>", news=""),
             row(co="   ", buys="<span>99,999,999,999</span>"))
    pages = pages_df(spark, [("a.html", T0, p), ("err.html", T0, "<html>Service unavailable</html>")])
    rows = O.order_table_rows(pages).collect()
    assert [(r.page_file, r.row_pos) for r in rows] == [("a.html", 0), ("a.html", 1), ("a.html", 2)]
    parsed = {r.row_pos: r for r in O.parse_order_rows(O.order_table_rows(pages)).collect()}
    a = parsed[0]
    assert (a.rank, a.symbol, a.company_name) == ("1", "GME", "EXAMPLE & CO")
    assert (a.abs_price_change, a.rel_price_change) == (1.25, 0.025)
    assert (a.buy_order_quantity, a.sell_order_quantity, a.buy_ratio, a.sell_ratio) == (12345, 4115, 0.75, 0.25)
    assert (a.news_title, a.new_url) == ('Head "line"', "https://broker.example.com/n/1")
    b = parsed[1]
    assert (b.rank, b.symbol, b.abs_price_change, b.rel_price_change) == ("", "gme", None, None)
    assert (b.buy_order_quantity, b.buy_ratio, b.sell_order_quantity, b.news_title, b.new_url) == (None, None, 0, None, None)
    c = parsed[2]
    assert c.company_name is None and c.buy_order_quantity is None
    accepted, rejected = O.split_rejects(O.parse_order_rows(O.order_table_rows(pages)))
    assert [tuple(r) for r in rejected.collect()] == [("a.html", 2, "out_of_range:buy_order_quantity")]
    long_sym = page(row(sym="<span>" + "X" * 21 + "</span>", co="C" * 101))
    _, rej = O.split_rejects(O.parse_order_rows(O.order_table_rows(pages_df(spark, [("b.html", T0, long_sym)]))))
    assert [r.reason for r in rej.collect()] == ["too_long:symbol"]


class _Cells(HTMLParser):
    """Collects the inner text of every td of the topOrdersTable body (test helper)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth_table = 0
        self.in_target = False
        self.in_body = False
        self.rows, self.cur, self.cell = [], None, None
        self.attrs = []

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "table" and a.get("id") == "topOrdersTable":
            self.in_target = True
        elif self.in_target and tag == "tbody":
            self.in_body = True
        elif self.in_body and tag == "tr":
            self.cur = []
        elif self.in_body and tag == "td" and self.cur is not None:
            self.cell = {"text": "", "attrs": []}
        elif self.cell is not None and tag in ("img", "a", "span"):
            self.cell["attrs"].append((tag, a))

    def handle_endtag(self, tag):
        if tag == "td" and self.cell is not None:
            self.cur.append(self.cell)
            self.cell = None
        elif tag == "tr" and self.cur is not None and self.in_body:
            self.rows.append(self.cur)
            self.cur = None
        elif tag == "tbody":
            self.in_body = False
        elif tag == "table":
            self.in_target = False

    def handle_data(self, data):
        if self.cell is not None:
            self.cell["text"] += data


def _num(s):
    try:
        return float(s)
    except (TypeError, ValueError):
        return None


def test_parse_matches_stdlib_parser(spark):
    root = data_root("odd")
    con = duckdb.connect()
    want = set()
    for f, t, h in con.sql(f"SELECT page_file, process_datetime, html FROM read_parquet('{root}/order_pages.parquet')").fetchall():
        p = _Cells()
        p.feed(h)
        for i, cells in enumerate(p.rows):
            def span_text(c):
                return c["text"].strip() if any(t == "span" for t, _ in c["attrs"]) else None
            sym = span_text(cells[1]) if len(cells) > 1 else None
            buys = span_text(cells[4]) if len(cells) > 4 else None
            buys = buys.replace(",", "") if buys is not None else None
            m = re.search(r"\(\s*([+-]?[0-9.]+)\s*%\s*\)", cells[3]["text"]) if len(cells) > 3 else None
            want.add((f, i, sym, int(buys) if buys and re.fullmatch(r"[+-]?\d+", buys) else None,
                      round(_num(m.group(1)) / 100, 9) if m and _num(m.group(1)) is not None else None))
    got = {(r.page_file, r.row_pos, r.symbol, r.buy_order_quantity,
            round(r.rel_price_change, 9) if r.rel_price_change is not None else None)
           for r in O.parse_order_rows(O.order_table_rows(read_table(spark, root, "order_pages"))).collect()}
    assert got == want


def test_entities_decode_as_html_defines_them(spark):
    names = [f"a&{name} b" for name in html5]
    odd = ["&notit; x", "&#233;&#xE9;&#xe9 &#0233;", "&#128;&#129;&#0;&#99999999999;", "& &; &# &unknown; &amp;amp;", "plain"]
    df = spark.createDataFrame(list(enumerate(names + odd)), "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(decode_entities("t")).collect()]
    assert got[:len(names)] == [unescape(t) for t in names]
    assert got[len(names):] == ["\u00acit; x", "\u00e9\u00e9\u00e9 \u00e9", "\u20ac\x81\ufffd\ufffd", "& &; &# &unknown; &amp;", "plain"]


def test_only_the_table_with_the_exact_id_is_read(spark):
    # Decoy tables made up for this test.
    def table(attributes, text):
        return f"<table {attributes}><tbody><tr><td>{text}</td></tr></tbody></table>"
    decoys = table('id="topOrdersTableOld"', "old") + table('data-id="topOrdersTable"', "data") + table('id="TOPORDERSTABLE"', "case")
    pages = [decoys + table(real, "real") for real in ('class="x" id="topOrdersTable"', "id='topOrdersTable' width=1", "id=topOrdersTable")]
    df = spark.createDataFrame([(str(i), None, p) for i, p in enumerate([*pages, decoys])],
                               "page_file string, process_datetime timestamp, html string")
    rows = order_table_rows(df).collect()
    assert sorted((r["page_file"], r["cells"]) for r in rows) == [("0", ["real"]), ("1", ["real"]), ("2", ["real"])]


def test_quantities_of_any_length_are_quarantined(spark):
    cells = ["<span>1</span>", "<span>ABC</span>", "Abc", "", "<span>{}</span>", "", "<span>5</span>", ""]
    quantities = ["12", "9" * 12, "9" * 35, "9" * 60, "-" + "9" * 60]
    rows = [("p", i, None, [c.format(q) for c in cells]) for i, q in enumerate(quantities)]
    df = spark.createDataFrame(rows, "page_file string, row_pos int, process_datetime timestamp, cells array<string>")
    accepted, rejected = split_rejects(parse_order_rows(df))
    assert [r["row_pos"] for r in accepted.collect()] == [0]
    assert {r["reason"] for r in rejected.collect()} == {"out_of_range:buy_order_quantity"} and rejected.count() == 4
