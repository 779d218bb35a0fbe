"""Captured listing pages: the workbook link each capture showed.

Links are extracted with JVM regular expressions in a narrow projection; the
page body is dropped before any shuffle, so de-duplicating captures and
picking the latest one per source move only a few small columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubsheets.functions.html import first_link, links_containing
from pubsheets.functions.text import link_version

WORKBOOK_LINK = ".xlsx"


def first_links(pages: DataFrame, contains: str = WORKBOOK_LINK) -> DataFrame:
    """seq, source, observed_at, url, ok, href, version per distinct capture."""
    href = first_link("html", contains)
    usable = (F.col("status") == 200) & F.col("html").isNotNull()
    narrow = pages.select(
        "seq",
        "source",
        "observed_at",
        "url",
        F.when(usable, href).alias("href"),
    )
    narrow = narrow.dropDuplicates(["seq"])
    ok = F.col("href").isNotNull()
    return narrow.select(
        "seq",
        "source",
        "observed_at",
        "url",
        ok.alias("ok"),
        "href",
        link_version("href").alias("version"),
    )


def all_links(pages: DataFrame, contains: str = WORKBOOK_LINK, also: tuple[str, ...] = ()) -> DataFrame:
    """Every qualifying link of each usable capture, numbered in page order, with columns ``also`` of the capture."""
    usable = pages.filter((F.col("status") == 200) & F.col("html").isNotNull())
    narrow = usable.select("seq", "source", *also, links_containing("html", contains).alias("links"))
    narrow = narrow.dropDuplicates(["seq"])
    ex = narrow.select("seq", "source", *also, F.posexplode("links").alias("i", "href"))
    return ex.select(
        "seq",
        (F.col("i") + 1).cast("int").alias("position"),
        "source",
        "href",
        link_version("href").alias("version"),
        *also,
    )


def latest_captures(links: DataFrame) -> DataFrame:
    """Per source, the capture with the greatest (observed_at, seq).

    A max_by aggregation: partial aggregation map-side keeps a hot source
    cheap.
    """
    cols = [c for c in links.columns if c != "source"]
    g = links.groupBy("source").agg(
        F.max_by(F.struct(*cols), F.struct("observed_at", "seq")).alias("l")
    )
    return g.select("source", *[F.col(f"l.{c}").alias(c) for c in cols])


def latest_observation(pages: DataFrame) -> DataFrame:
    lat = latest_captures(first_links(pages))
    return lat.select("source", "seq", "observed_at", "ok", "version")


def shared_page_links(pages: DataFrame, contains: str = "e") -> DataFrame:
    """First link containing ``contains`` on generic pages (page_id, url, html)."""
    href = first_link("html", contains)
    d = pages.filter(F.col("html").isNotNull()).select("page_id", href.alias("href"))
    d = d.filter(F.col("href").isNotNull())
    return d.select("page_id", "href", link_version("href").alias("version"))
