"""Personal data and secrets in documents: fixed patterns, and a trained character tagger.

The patterns find e-mail addresses, IPv4 addresses, payment cards and phone numbers.
The tagger, a bidirectional LSTM with a CRF, adds what they miss: other ways of
writing these, IPv6 addresses, and secrets such as keys, tokens and passwords. It is
trained on generated examples with labelled spans. It reads every text in full, since
spelled-out addresses and passwords need neither a digit nor an at sign. What it finds
never removes or changes a pattern's span.

Null and empty texts have no personal data. Positions count code points, ends are
exclusive.
"""

from __future__ import annotations

import bisect
import itertools
import random
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubsheets.llm.tagger import WINDOW, Tagger
from pubsheets.session import ship_package
from pubsheets.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
EXAMPLES = 4000
# Characters that the tagger takes at once, to bound its memory; a longer text is taken whole.
CHARACTERS_AT_ONCE = 5 << 17
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A run of digits that fails from its start fails from within, so only starts are tried.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SPELLED_OUT = re.compile(r"(?<![\w.+-])[\w.+-]++ ?(\bat\b|\[at\]|\(at\)) ?[\w.-]+( ?(\bdot\b|\[dot\]|\(dot\)) ?[\w.-]*\w)+")
# Without a digit, a secret looks like any word but for the name before it.
NAMED = re.compile(r"(password|passwd|pwd|secret|token|key)[\"']?\s?[:=]\s?[\"']?$", re.IGNORECASE)
Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a digit string passes the check of payment card numbers."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """The e-mail pattern from each at sign outwards, which stays linear on long words."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        m = DOMAIN.match(text, at) if start < at else None
        if m:
            done = m.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by start and then kind."""
    found = [("email", *s) for s in _emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split(".")))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def example(r: random.Random) -> tuple[str, list[Span]]:
    """An invented text of at most ``WINDOW`` characters with its labelled spans."""
    pick, number = r.choice, lambda n: "".join(r.choices("0123456789", k=n))
    word = lambda: "".join(r.choices("etaoinshrdlucmfwypbgäéñ", k=r.randint(1, 10)))
    name = lambda: "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=r.randint(2, 9)))
    code = lambda letters, n: "".join(r.choices(letters + "0123456789", k=n))

    def card() -> str:
        start = pick("3456") + number(14)
        digits = next(start + d for d in "0123456789" if luhn(start + d))
        gap = pick(["", "", " ", "-", "."])
        return gap.join(digits[i : i + 4] for i in (0, 4, 8, 12))

    def spelled_out() -> tuple[str, str, str, str]:
        left, right = pick([("", ""), ("[", "]"), ("(", ")")])
        user = name() + pick(["", number(1), "." + name(), "_" + name()])
        host = name() + pick(["", "", f" {left}dot{right} {name()}"])
        return "email", "", f"{user} {left}at{right} {host} {left}dot{right} {pick(['com', 'org', 'net', 'de', 'example.org'])}", ""

    # (kind, text before, value, text after); no kind marks text that only looks alike.
    makers = (
        lambda: ("email", "", f"{name()}{pick(['', '.', '_'])}{pick([name(), number(2)])}@{name()}{pick(['', number(1)])}.{pick(['com', 'org', 'de', 'example.com'])}", ""),
        spelled_out, spelled_out,
        lambda: ("ip", "", ".".join(str(r.randint(0, 255)) for _ in range(4)), ""),
        lambda: ("ip", "", ":".join(code("abcdef", 4) for _ in range(8)), ""),
        lambda: ("card", "", card(), ""),
        lambda: ("phone", "", f"+{r.randint(1, 99)} ({number(3)}) {number(3)}-{number(4)}", ""),
        lambda: ("phone", "", f"({number(3)}) {number(3)}-{number(4)}", ""),
        lambda: ("phone", "", f"+{r.randint(1, 99)}{pick([' ', '-'])}{number(3)}{pick([' ', '-'])}{number(7)}", ""),
        lambda: ("secret", "", "AKIA" + code("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 16), ""),
        lambda: ("secret", pick(["token", "key", "secret", "api_key"]) + pick([' = "', '="', ': "']), code("abcdef", pick([32, 40])), '"'),
        lambda: ("secret", pick(["password", "passwd", "pwd"]) + pick(["=", ": ", " = "]), code("abcdefghijkmnpqrstuvwxyz" if r.random() < 0.3 else "abcdef", r.randint(10, 24)), ""),
        lambda: ("secret", pick(["password", "passwd", "pwd"]) + pick(["=", ": ", " = "]), pick("-_.").join(name() for _ in range(r.randint(2, 4))), ""),
        lambda: ("", "", f"{word()} {pick(['at', 'dot', 'password', 'key', 'token', 'secret'])} {word()} {word()}", pick(["", ".", ","])),
        lambda: ("", "", f"{word().capitalize()}{pick([': ', ' - ', '-', ', ', '. ', chr(10)])}{word()} {word()}-{word()}", pick(["", ".", ")"])),
        lambda: ("", "", " ".join(pick([word(), word(), word().capitalize()]) for _ in range(r.randint(3, 8))), pick(["", ".", ","])),
        lambda: ("", "", f"{r.randint(0, 20)}.{r.randint(0, 20)}{pick(['', '.', '.1'])}", ""),
        lambda: ("", "", number(r.randint(1, 9)), pick(["", ".", ",", "%", " km"])),
        lambda: ("", "", f"{r.randint(1900, 2040)}-{r.randint(1, 12):02}-{r.randint(1, 31):02}", ""),
        lambda: ("", "", f"{r.randint(0, 23)}:{r.randint(0, 59):02}", ""),
        lambda: ("", "", f"{pick(['v', 'B', 'COVID-', 'A', 'mp', 'No'])}{number(r.randint(1, 3))}", ""),
        lambda: ("", "", f"{name()}{number(r.randint(1, 4))}{pick(['', '.html', '/' + number(3)])}", ""),
        lambda: ("", "", f"{number(3)},{number(3)}.{number(2)}", ""),
    )
    text, spans = " ".join(word() for _ in range(r.randint(0, 4))), []
    for _ in range(r.randint(1, 2)):
        kind, before, value, after = pick(makers)()
        ahead = (text + " " if text else "") + before
        longer = ahead + value + after + pick(["", ".", ",", " " + word(), ". " + word().capitalize() + " " + word()])
        if len(longer) > WINDOW:
            break
        if kind:
            spans.append((kind, len(ahead), len(ahead) + len(value)))
        text = longer
    return text, spans


@cache
def trained_tagger(examples: int = EXAMPLES, epochs: int = 7, seed: int = 5) -> Tagger:
    """The tagger fitted to generated examples; the same arguments give the same tagger."""
    r = random.Random(seed)
    texts, spans = zip(*(example(r) for _ in range(examples)))
    tagger = Tagger(KINDS)
    tagger.train(texts, spans, epochs=epochs)
    return tagger


def _plausible(text: str, kind: str, start: int, end: int) -> Span | None:
    """The span without what cannot belong to its kind; none if nothing is left."""
    value = text[start:end]
    if kind == "email" and "@" not in value:
        m = SPELLED_OUT.search(value)
        return m and (kind, start + m.start(), start + m.end())
    digits = _digits(value)
    fits = len(value) >= 7 and "\n" not in value
    if kind == "card":
        fits = fits and 13 <= len(digits) <= 19 and luhn(digits)
    elif kind == "phone":
        fits = fits and 7 <= len(digits) <= 15
    elif kind == "ip":
        fits = fits and bool(digits or ":" in value)
    elif kind == "secret":
        fits = fits and bool(digits or "@" in value or NAMED.search(text, max(0, start - 20), start))
    return (kind, start, end) if fits else None


def added_spans(tagger: Tagger, texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
    """What the tagger finds beside the known spans of each text."""
    out: list[list[Span]] = [[] for _ in texts]
    lo = size = 0
    for hi, text in enumerate(texts, 1):
        size += len(text)
        if size < CHARACTERS_AT_ONCE and hi < len(texts):
            continue
        for k, spans in enumerate(tagger.find(texts[lo:hi]), lo):
            likely = filter(None, (_plausible(texts[k], *s) for s in spans))
            starts = [a for _, a, _ in known[k]]
            # The furthest end of the known spans up to each, in order of their starts.
            ends = [0, *itertools.accumulate((b for *_, b in known[k]), max)]
            out[k] = [s for s in likely if ends[bisect.bisect_left(starts, s[2])] <= s[1]]
        lo, size = hi, 0
    return out


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tagger: Tagger | None = None) -> DataFrame:
    """Each document's id with ``patterns`` and ``added``, arrays of (kind, start, end)."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tagger or trained_tagger())
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def tagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column("text").to_pylist()
            known = [pattern_spans(t) for t in texts]
            more = added_spans(shared.value, texts, known)
            rows = lambda spans: pa.array([[dict(zip(("kind", "start", "end"), s)) for s in own] for own in spans], pa.list_(span))
            yield pa.RecordBatch.from_arrays([b.column("id"), rows(known), rows(more)], names=["id", "patterns", "added"])

    spans = T.ArrayType(T.StructType().add("kind", "string").add("start", "long").add("end", "long"))
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("patterns", spans), T.StructField("added", spans)])
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(tagged, schema).withColumnRenamed("id", id_col)


def _listed(spans) -> F.Column:
    """kind:start:end by start and then kind, joined by commas."""
    order = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["end"], s["kind"].alias("kind")))
    return F.array_join(F.transform(F.sort_array(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("patterns", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(_listed(F.col("patterns")), 256).alias("base_sha256"),
                        _listed(F.concat("patterns", "added")).alias("spans"))
