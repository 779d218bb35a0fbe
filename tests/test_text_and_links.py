"""Text trimming, header names, versions and workbook-link extraction."""

from html.parser import HTMLParser

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pubsheets.functions.html import first_link, links_containing
from pubsheets.functions.text import header_name, link_version, trim_ws
from pubsheets.operators.pages import first_links
from pubsheets.specs import WS


def test_ws_set_is_what_python_strip_removes():
    stripped = {chr(c) for c in range(0x3001) if chr(c).strip() == ""}
    assert stripped == set(WS)
    assert "​" not in WS and "﻿" not in WS


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=WS + "ab ​﻿İı", max_size=12), min_size=1, max_size=20))
def test_trim_equals_python_strip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(trim_ws("v")).collect()]
    assert got == [v.strip() for v in values]


def test_header_names_are_unicode_upper_not_turkish(spark):
    df = spark.createDataFrame(
        [(" barkod ",), ("Etkin Madde",), (" İlaç Adı\n",), ("ETKİN  MADDE",)], "h string"
    )
    got = [r[0] for r in df.select(header_name("h")).collect()]
    assert got == ["BARKOD", "ETKIN MADDE", "İLAÇ ADI", "ETKİN  MADDE"]
    folded = [r[0] for r in df.select(header_name("h", fold=True)).collect()]
    assert folded[1] == "ETKIN MADDE"


def test_link_version_keeps_query_and_escapes(spark):
    df = spark.createDataFrame(
        [("/f/a.xlsx",), ("https://x.org/f/a.xlsx?v=2",), ("a%20b.xlsx",), ("/f/",)], "h string"
    )
    got = [r[0] for r in df.select(link_version("h")).collect()]
    assert got == ["a.xlsx", "a.xlsx?v=2", "a%20b.xlsx", ""]


# Made-up listing page fragments for the link rules.
CASES = [
    ('<a href="/f/a.xlsx">x</a>', "/f/a.xlsx"),
    ('<a href="/f/x.pdf">p</a><a href="/f/b.xlsx">b</a><a href="/f/c.xlsx">c</a>', "/f/b.xlsx"),
    ('<a href="/f/b.XLSX">b</a><a href="/f/b.xls">c</a>', None),
    ('<!-- <a href="/old/a.xlsx">old</a> --><a href="/f/n.pdf">n</a>', None),
    ('<script>var s = "<a href=\'/s/a.xlsx\'>";</script><p>none</p>', None),
    ('<style>a[href="/s.xlsx"]{}</style><a href="/f/z.xlsx">z</a>', "/f/z.xlsx"),
    ('<a data-href="/d/a.xlsx" href="/f/real.xlsx">r</a>', "/f/real.xlsx"),
    ('<a data-href="/d/a.xlsx">r</a>', None),
    ("<A HREF='/f/q.xlsx?a=1&amp;b=2'>q</A>", "/f/q.xlsx?a=1&b=2"),
    ("<a href=/f/u.xlsx >u</a>", "/f/u.xlsx"),
    ('<a href="/f/a.xlsx.bak">bak</a>', "/f/a.xlsx.bak"),
    ('<a class="f" title="a > b" href="/f/t.xlsx">t</a>', "/f/t.xlsx"),
    ('<abbr href="/f/no.xlsx">no</abbr>', None),
]


def test_first_link_cases(spark):
    df = spark.createDataFrame([(h,) for h, _ in CASES], "html string")
    got = [r[0] for r in df.select(first_link("html")).collect()]
    assert got == [e for _, e in CASES]


class _Links(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for k, v in attrs:
                if k == "href":
                    self.hrefs.append(v or "")
                    break


def brute_links(html, contains):
    p = _Links()
    p.feed(html)
    p.close()
    return [h for h in p.hrefs if contains in h]


def test_links_match_an_html_parser_on_listing_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/listing_pages.parquet").filter(F.col("html").isNotNull())
    rows = pages.select("seq", "html", links_containing("html").alias("links")).collect()
    assert rows
    for r in rows:
        assert r["links"] == brute_links(r["html"], ".xlsx"), r["seq"]


def test_first_links_dedupes_and_flags_failures(spark):
    # Made-up captures: a copy, an error page, an empty body and a page without a link.
    rows = [
        (1, "S", "2024-01-01 00:00:00", "u", 200, '<a href="/f/a.xlsx">a</a>'),
        (1, "S", "2024-01-01 00:00:00", "u", 200, '<a href="/f/a.xlsx">a</a>'),
        (2, "S", "2024-01-02 00:00:00", "u", 503, '<a href="/f/b.xlsx">b</a>'),
        (3, "S", "2024-01-03 00:00:00", "u", 200, ""),
        (4, "S", "2024-01-04 00:00:00", "u", 200, None),
        (5, "S", "2024-01-05 00:00:00", "u", 200, "<p>none</p>"),
    ]
    df = spark.createDataFrame(
        rows, "seq long, source string, observed_at string, url string, status int, html string"
    ).withColumn("observed_at", F.to_timestamp_ntz("observed_at"))
    got = {r["seq"]: (r["ok"], r["version"]) for r in first_links(df).collect()}
    assert got == {1: (True, "a.xlsx"), 2: (False, None), 3: (False, None), 4: (False, None),
                   5: (False, None)}


def test_links_beside_scripts_quotes_and_in_huge_tags(spark):
    pages = {
        '<script>var s="<!--";</script><a href="/f/a.xlsx">': "/f/a.xlsx",
        "<!-- <script> --><a href='/f/b.xlsx'><!-- </script> -->": "/f/b.xlsx",
        '<a title="was href=/old.xlsx" href="/f/new.xlsx">': "/f/new.xlsx",
        "<a href=/f/a'b.xlsx>": "/f/a'b.xlsx",
        '<a title="a > b" href=/f/c.xlsx >': "/f/c.xlsx",
        "<a " + "x" * 1_000_000 + " href=/f/d.xlsx>": "/f/d.xlsx",
        "<a " + "k=1 " * 100_000 + " href=/f/e.xlsx>": "/f/e.xlsx",
        "<a href=/f/f.xlsx": None,
    }
    df = spark.createDataFrame([(h,) for h in pages], "html string")
    got = {r[0]: r[1] for r in df.select("html", first_link("html")).collect()}
    assert got == pages
