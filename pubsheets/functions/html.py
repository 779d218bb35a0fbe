"""Workbook links in captured HTML, found with JVM regular expressions.

A link is an ``<a`` start tag (tag and attribute names case-insensitive)
outside comments and script or style bodies. Its ``href`` may be double-,
single- or unquoted; ``&amp;`` reads as ``&``; ``data-href`` is not ``href``.
The substring test on the decoded value is case-sensitive, so ``.XLSX`` and
``.xls`` are not workbook links while ``a.xlsx.bak`` is.

Everything here is a built-in expression over the ``html`` column, so link
extraction is a narrow projection with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments, and script and style elements with their bodies, whichever begins
# first; without an end they run to the end of the page. Possessive quantifiers
# here and below match in a loop, so long tags cannot exhaust the stack.
_HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>])[^>]*+>.*?(?:</\1\s*+>|\z)"
# An <a> start tag; only a value quoted after '=' may contain '>'.
_A_TAG = r"""(?i)<a(?=[\s/>])(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>=]++|=)*+>"""
# One whole attribute: a name and, if present, a double-, single- or unquoted value.
_ATTRIBUTE = r"""[^\s=>/][^\s=>/]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+))?+"""
_HREF = r"""(?i)^href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*))"""


def visible_markup(html) -> Column:
    """HTML with comments and script/style elements blanked out."""
    c = F.col(html) if isinstance(html, str) else html
    return F.regexp_replace(c, F.lit(_HIDDEN), F.lit(" "))


def anchor_hrefs(html) -> Column:
    """Decoded href values of all <a> start tags in document order ('' if none)."""
    tags = F.regexp_extract_all(visible_markup(html), F.lit(_A_TAG), 0)

    def href_of(tag: Column) -> Column:
        attributes = F.regexp_extract_all(F.substring(tag, 3, 1 << 30), F.lit(_ATTRIBUTE), 0)
        href = F.coalesce(F.get(F.filter(attributes, lambda a: a.rlike(_HREF)), 0), F.lit(""))
        raw = F.concat(*[F.regexp_extract(href, _HREF, k) for k in (1, 2, 3)])
        return F.replace(raw, F.lit("&amp;"), F.lit("&"))

    return F.transform(tags, href_of)


def links_containing(html, contains: str = ".xlsx") -> Column:
    """All qualifying link hrefs in document order (an empty array if none)."""
    return F.filter(anchor_hrefs(html), lambda h: F.contains(h, F.lit(contains)))


def first_link(html, contains: str = ".xlsx") -> Column:
    """The first qualifying link href, or NULL."""
    return F.get(links_containing(html, contains), 0)
