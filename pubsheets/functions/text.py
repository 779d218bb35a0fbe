"""Column expressions for text: trimming, header names, versions, tokens.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pubsheets.specs import NA_TOKENS, WS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip the WS set from both ends; inner white space stays, NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WS))


def fold_i(c) -> Column:
    """Fold the Turkish dotted capital I and dotless small i to plain I and i."""
    return F.translate(_col(c), "İı", "Ii")


def header_name(c, fold: bool = False) -> Column:
    """Normalised header: trimmed of WS and upper-cased by Unicode default rules."""
    c = _col(c)
    if fold:
        c = fold_i(c)
    return F.upper(trim_ws(c))


def spec_header(h: str, fold: bool = False) -> str:
    """A spec header as the normaliser sees it (Python side, for literals)."""
    if fold:
        h = h.replace("İ", "I").replace("ı", "i")
    return h.upper()


def link_version(href) -> Column:
    """Version identity of a link: everything after its last '/', kept as written."""
    return F.substring_index(_col(href), "/", -1)


def is_na_token(text) -> Column:
    return _col(text).isin(list(NA_TOKENS))


def last_segment(path) -> Column:
    """File name part of a path."""
    return F.substring_index(_col(path), "/", -1)


def stored_version(version) -> Column:
    """Stored last-seen name as compared: trimmed of WS, '' when there is none."""
    return F.coalesce(trim_ws(version), F.lit(""))
