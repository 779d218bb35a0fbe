"""Main text of web pages, without the parts that a site repeats on its pages.

Every page is read once. Each block element that may hold page furniture (lists of
links, notices, banners, boxes) gets a hash of its subtree. Spark counts on how many
different pages of a host each subtree occurs, and subtrees that occur on many of
them are the site's template and go. What a small site does not repeat often enough is
told by its markup: navigation, footers, asides, forms and elements labelled as adverts,
notices or comments go too, and where a page marks its article, nothing else stays.
Paragraphs, lists and tables of a marked article are never taken for template parts, so a
sentence that many articles share stays in all of them.

The text has one line a block, with character references decoded and each run of
white space (a line break within a block too) as one space. A null page counts as empty and
gives an empty text. Pages without a host have no template, repeated rows count as one
page and each get their text, and an empty table gives an empty result.
"""

from __future__ import annotations

import html
import itertools
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubsheets.session import ship_package, stage_table
from pubsheets.sources.tables import read_table

# A subtree is part of the template when this many different pages of a host hold it,
# and at least this share of them. The share bounds the template of a host by its pages' size.
LEAST_PAGES = 5
LEAST_SHARE = 0.005
# Boxes inside this many others are no template parts of their own, only with the ones around them.
DEEPEST = 64

# Comments, elements whose content is no markup, tags and declarations. What the page leaves open ends with it.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+(?:>|\Z)"""
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?P<raw>script|style|title|textarea|iframe|xmp|noembed|noframes)(?=[\s/>]){_ATTRIBUTES}(?:.*?</(?P=raw)(?=[\s/>])[^>]*+>|.*)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})"
    r"|<[!?/][^>]*+(?:>|\Z)", re.IGNORECASE | re.DOTALL)
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/>])""", re.IGNORECASE)
_WORD = re.compile("[a-z]+")
_SPACE = re.compile(r"[\s\x1c-\x1f]+")

ARTICLE = {"article", "main"}
FURNITURE = {"nav", "footer", "aside", "form", "dialog", "menu", "noscript", "template", "svg", "button", "select", "object"}
BOXES = {"div", "section", "header", "details", "fieldset", "center"}
LISTS = {"ul", "ol", "table"}
BLOCKS = {"html", "head", "body", "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dl", "dt", "dd", "caption", "tr", "blockquote", "pre",
          "figure", "figcaption", "address", "hr", "thead", "tbody", "tfoot"}
EVERY_BLOCK = ARTICLE | FURNITURE | BOXES | LISTS | BLOCKS
SPACED = {"br", "td", "th"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Words in a class, an id or a role that mark an element as no part of the article.
LABELS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "login", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo", "promoted", "related",
    "replies", "reply", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
    "toolbar", "widget",
}


READER_LABELS = {"comment", "comments", "reply", "replies"}


class _Element:
    """An open element: what becomes of its text, and its source since the last element inside it."""

    __slots__ = ("tag", "gone", "article", "around", "parts", "at", "digest")

    def __init__(self, tag: str, at: int, gone: bool = False, article: bool = False, around: tuple = (), counted: bool = False):
        self.tag, self.at, self.gone, self.article = tag, at, gone, article
        # The elements that take this one's text with them if they belong to the template.
        self.around = (*around, self) if counted and len(around) < DEEPEST else around
        self.parts: list[str] = []
        self.digest = 0


def _is_labelled(tag: str, attributes: str) -> bool:
    """Whether an element is hidden or named as no part of the article."""
    if len(attributes) < 5 or tag in ("html", "head", "body"):
        return False
    if _HIDDEN.search(attributes):
        return True
    words = {w for m in _LABELS.finditer(attributes) for w in _WORD.findall(m[1].lower())}
    return not words.isdisjoint(READER_LABELS if tag in ARTICLE else LABELS)


class _Page:
    """One pass over a page's source."""

    def __init__(self, source: str):
        self.source = source
        self.stack = [_Element("", 0)]
        self.open: Counter[str] = Counter()
        self.line: list[str] = []
        self.lines: list[tuple[bool, tuple[_Element, ...], str]] = []
        self.subtrees: set[int] = set()

    def end_line(self) -> None:
        if self.line:
            text = _SPACE.sub(" ", html.unescape("".join(self.line))).strip(" ")
            self.line.clear()
            if text:
                self.lines.append((self.stack[-1].article, self.stack[-1].around, text))

    def start(self, tag: str, attributes: str, at: int) -> None:
        top = self.stack[-1]
        if top.tag == "p" and tag in EVERY_BLOCK:
            self.end(len(self.stack) - 1, at)
            top = self.stack[-1]
        labelled = _is_labelled(tag, attributes)
        kept_as_one = tag in ARTICLE or tag in FURNITURE or tag in BOXES or (tag in LISTS and not top.article)
        if tag in VOID or not (labelled or kept_as_one):
            return
        top.parts.append(self.source[top.at:at])
        top.at = at
        gone = top.gone or labelled or tag in FURNITURE or (tag == "header" and not top.article)
        article = top.article or (tag in ARTICLE and not gone)
        self.stack.append(_Element(tag, at, gone, article, top.around, tag in EVERY_BLOCK and tag not in ARTICLE))
        self.open[tag] += 1

    def end(self, left: int, at: int) -> None:
        """Close elements until ``left`` are open. A subtree's hash covers its source, with the hashes of those inside."""
        while len(self.stack) > left:
            e, above = self.stack.pop(), self.stack[-1]
            self.open[e.tag] -= 1
            e.parts.append(self.source[e.at:at])
            e.digest = xxhash.xxh3_64_intdigest("".join(e.parts).encode("utf-8", "surrogatepass")) - (1 << 63)
            above.parts.append(f"{e.digest:x}")
            above.at = at
            if e.around and e.around[-1] is e:
                self.subtrees.add(e.digest)

    def read(self) -> None:
        last = 0
        for m in _TOKEN.finditer(self.source):
            if m.start() > last and not self.stack[-1].gone:
                self.line.append(self.source[last:m.start()])
            last = m.end()
            tag = (m["tag"] or "").lower()
            if tag in SPACED:
                self.line.append(" ")
            elif tag in EVERY_BLOCK:
                self.end_line()
            if tag and not m["end"]:
                self.start(tag, m["attributes"], m.start())
            elif self.open[tag]:
                self.end(max(i for i, e in enumerate(self.stack) if e.tag == tag), last)
        if not self.stack[-1].gone:
            self.line.append(self.source[last:])
        self.end_line()
        self.end(1, len(self.source))


def read_page(source: str) -> tuple[list[int], list[dict]]:
    """Hashes of the subtrees that may be template parts, and the rest of the text in pieces.

    A piece has the hashes of the subtrees ``around`` it and its ``text``. It goes if one
    of those subtrees belongs to the template.
    """
    page = _Page(source)
    page.read()
    marked = any(article for article, *_ in page.lines)
    lines = [(around, text) for article, around, text in page.lines if article or not marked]
    pieces = [{"around": [e.digest for e in around], "text": "\n".join(text for _, text in run)}
              for around, run in itertools.groupby(lines, key=lambda x: x[0])]
    return sorted(page.subtrees), pieces


PIECES = pa.list_(pa.struct([("around", pa.list_(pa.int64())), ("text", pa.string())]))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        pages = [read_page(x.as_py()) for x in b.column("source")]
        yield pa.RecordBatch.from_arrays(
            [b.column("row"), b.column("site"), b.column("digest"), pa.array([s for s, _ in pages], pa.list_(pa.int64())),
             pa.array([p for _, p in pages], PIECES)], names=["row", "site", "digest", "subtrees", "pieces"])


def site_of(url: Column) -> Column:
    """Host of a URL in lower case; null without one."""
    return F.lower(F.nullif(F.regexp_extract(url, r"^[^/?#]*://([^/?#]+)", 1), F.lit("")))


def site_templates(pages: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """One row per site with a template: site and the hashes of its parts.

    Rows of ``pages`` have site, digest (of the whole page) and subtrees. Equal pages count
    once, so copies of an article don't turn it into a template.
    """
    known = pages.filter(F.col("site").isNotNull())
    sizes = known.select("site", "digest").distinct().groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    found = known.select("site", "digest", F.explode("subtrees").alias("subtree")).distinct()
    found = found.groupBy("site", "subtree").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_pages)
    shared = found.join(sizes, "site").filter(F.col("n") >= least_share * F.col("pages"))
    return shared.groupBy("site").agg(F.collect_list("subtree").alias("template"))


def extract_text(pages: DataFrame, html_col: str = "html", url_col: str = "url", text_col: str = "text",
                 least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """Every column of ``pages`` but the source, with the main text in ``text_col``.

    An older column of that name is replaced.
    """
    ship_package(pages.sparkSession)
    rest = [c for c in pages.columns if c.lower() not in (html_col.lower(), text_col.lower())]
    source = F.coalesce(F.col(html_col), F.lit(""))
    shaped = pages.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row"),
                          site_of(F.col(url_col)).alias("site"), F.xxhash64(source).alias("digest"), source.alias("source"))
    added = T.StructType.fromDDL("subtrees array<long>, pieces array<struct<around: array<long>, text: string>>")
    schema = T.StructType([*shaped.drop("source").schema, *added])
    # Written once, since the count and the result both read it. Templates are written too, so
    # that Spark broadcasts them only after seeing their size and else joins by site.
    read = stage_table(shaped.mapInArrow(_read, schema), "pages-read")
    templates = stage_table(site_templates(read, least_pages, least_share), "site-templates")
    kept = F.filter("pieces", lambda p: ~F.coalesce(F.arrays_overlap(p["around"], F.col("template")), F.lit(False)))
    text = F.array_join(F.transform(kept, lambda p: p["text"]), "\n")
    return read.join(templates, "site", "left").select("row.*", text.alias(text_col))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
