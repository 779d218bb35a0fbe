"""URL filters: glob rules run as one bit-parallel automaton.

A URL becomes ``.host/path``: the host in lower case with a dot before it, the path
as it stands, without query and fragment. A glob must match all of it; ``*`` stands
for any run of characters without a slash, ``**`` for any run. All globs are packed
into the bits of a few 64-bit words. A step shifts every state on, keeps those whose
next character fits, and lets wildcards keep theirs, so all rules advance at once
over a whole batch of URLs.

Host rules come first: a rule fits its host and all subdomains where the path starts
with the rule's, and the longest decides. URLs without such a rule are blocked if
they match a blocking glob, else allowed. A null URL, or one without ``://``, has an
empty host and path and matches no host rule.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubsheets.session import ship_package
from pubsheets.sources.tables import read_table

# (verdict, host, path)
HOST_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Advertising and tracking hosts, and pages that hold no text of their own.
BLOCKED_GLOBS = (
    "*.ads.*/**", "*.ads-*/**", "*.adserver.*/**", "*.tracking.*/**", "*.doubleclick.net/**",
    "**/login", "**/login/**", "**/signup", "**/signup/**", "**/cart", "**/cart/**", "**/checkout/**",
    "**.jpg", "**.jpeg", "**.png", "**.gif", "**.css", "**.js", "**.zip", "**.mp4",
)
ANY, NO_SLASH = "**", "*"


def parts(glob: str) -> list:
    """A glob's bytes and wildcards in order."""
    out: list = []
    for i, run in enumerate(glob.split("**")):
        out += [ANY] * (i > 0)
        for j, text in enumerate(run.split("*")):
            out += [NO_SLASH] * (j > 0) + list(text.encode())
    return out


class Globs:
    """Glob patterns as the masks of one automaton over several words."""

    def __init__(self, patterns: Sequence[list]):
        states = sum(1 + sum(isinstance(x, int) for x in p) for p in patterns)
        self.words = max(1, -(-states // 64))
        self.start = np.zeros(self.words, np.uint64)
        self.fits = np.zeros((256, self.words), np.uint64)  # states that a byte leads into
        self.stays = np.zeros((256, self.words), np.uint64)  # states that a byte leaves as they are
        self.ends = []
        bit = -1
        for p in patterns:
            bit += 1
            self._set(self.start, bit)
            for x in p:
                if isinstance(x, int):
                    bit += 1
                    self._set(self.fits[x], bit)
                else:
                    for c in range(256):
                        if x == ANY or c != ord("/"):
                            self._set(self.stays[c], bit)
            self.ends.append(bit)

    @staticmethod
    def _set(words: np.ndarray, bit: int) -> None:
        words[bit // 64] |= np.uint64(1 << bit % 64)

    def match(self, texts: list[bytes]) -> np.ndarray:
        """A row per text and a column per pattern: whether the pattern matches the whole text."""
        size = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-size, kind="stable")
        chars = np.frombuffer(b"".join(texts), np.uint8)
        offset = (np.cumsum(size) - size)[order]
        going = len(texts) - np.searchsorted(np.sort(size), np.arange(size.max(initial=0)), "right")
        state = np.tile(self.start, (len(texts), 1))
        for at, n in enumerate(going):
            now, c = state[:n], chars[offset[:n] + at]
            on = now << np.uint64(1)
            on[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = on & self.fits[c] | now & self.stays[c]
        out = np.empty((len(texts), len(self.ends)), bool)
        for k, bit in enumerate(self.ends):
            out[order, k] = state[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1) != 0
        return out


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               host_rules: Sequence[tuple[str, str, str]] = HOST_RULES,
               blocked: Sequence[str] = BLOCKED_GLOBS) -> DataFrame:
    """One row per page: id, host, path, rule (the host rule that decides, or null) and verdict."""
    ship_package(pages.sparkSession)
    url = F.coalesce(F.col(url_col), F.lit(""))
    has_host = url.contains("://")
    rest = F.regexp_replace(url, r"(?s)^.*?://", "")
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    ranked = sorted(host_rules, key=lambda r: -len(r[1] + r[2]))
    globs = Globs([[NO_SLASH, *f".{h}{p}".encode(), ANY] for _, h, p in ranked] + [parts(g) for g in blocked])
    n = len(ranked)
    names = pa.array([h + p for _, h, p in ranked] + [None], pa.string())
    verdicts = [v for v, _, _ in ranked]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [f".{h}{p}".encode() for h, p in zip(b.column("host").to_pylist(), b.column("path").to_pylist())]
            hit = globs.match(texts)
            first = np.where(hit[:, :n].any(axis=1), hit[:, :n].argmax(axis=1) if n else 0, n)
            other = np.where(hit[:, n:].any(axis=1), "block", "allow")
            verdict = np.where(first < n, np.array([*verdicts, ""])[first], other)
            yield pa.RecordBatch.from_arrays(
                [b.column("id"), b.column("host"), b.column("path"), names.take(pa.array(first)), pa.array(verdict, pa.string())],
                names=["id", "host", "path", "rule", "verdict"])

    shaped = pages.select(F.col(id_col).alias("id"), F.when(has_host, lower).otherwise("").alias("host"),
                          F.when(has_host, path).otherwise("").alias("path"))
    schema = T.StructType([*shaped.schema, T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())])
    return shaped.mapInArrow(judged, schema).withColumnRenamed("id", id_col)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"))
