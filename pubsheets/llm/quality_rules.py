"""Quality rules whose cutoffs keep the risk of rejecting good documents below a limit.

Base rules reject short texts and texts that repeat themselves. Beyond them a few
measures, such as the share of symbols, reject texts above a cutoff. The cutoffs
come from labelled documents, by stratum (such as the language): of a grid fixed in
advance, the strictest cutoff is taken at which an exact binomial test shows that at
most ``RISK`` of the stratum's good documents are rejected. The risk is divided among
the measures. The error probability ``ERROR`` is divided among all pairs of stratum
and measure (Bonferroni); along a grid it needs no division, since a stricter cutoff
is only tried if every milder one passed. A stratum with too few labelled documents
has no cutoffs, so it loses documents to the base rules only.

All of it runs as built-in functions. A null text counts as empty and fails the base
rules. A null stratum is a stratum of its own. Labels that are null or belong to no
document are ignored; rows that repeat an id each take its label.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsheets.llm.common import SPACE, fresh
from pubsheets.session import stage_table
from pubsheets.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
RISK = 0.05
ERROR = 0.05
# Cutoffs tried for every measure; all measures are shares of words or characters.
GRID = (0.02, 0.03, 0.04, 0.05, 0.06, 0.08, 0.1, 0.12, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.8)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that occurs twice or more."""

    def covered(keyed: Column) -> Column:
        """Words under the repeated windows of (hash, position) pairs sorted by hash."""
        repeated = F.filter(keyed, lambda x, i: F.get(keyed, i - 1)["h"].eqNullSafe(x["h"]) | F.get(keyed, i + 1)["h"].eqNullSafe(x["h"]))
        return let(F.array_sort(F.transform(repeated, lambda x: x["i"])), lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.get(at, i + 1) - x)),
            F.lit(0).cast("long"), lambda total, x: total + x))

    def windows(hashes: Column) -> Column:
        start = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(start, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def count(found: Column) -> Column:
        distinct = F.size(F.array_distinct(found)) == F.size(found)
        keyed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(distinct, F.lit(0).cast("long")).otherwise(let(keyed, covered))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    long_enough = F.size(words) >= WINDOW
    return F.when(long_enough, let(hashes, lambda h: let(windows(h), count))).otherwise(F.lit(0).cast("long"))


def text_counts(text: Column) -> Column:
    """A struct of whole-text counts: words, characters in words, symbols, repeated lines and words, marks, capitals."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    without = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    in_words = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    dup_lines = let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))
    return let(in_words, lambda w: F.struct(
        w["n_words"].alias("n_words"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        dup_lines.alias("n_dup_lines"),
        w["n_repeat_words"].alias("n_repeat_words"),
        without(r"[^\p{L}\p{N}\s]+").cast("long").alias("n_marks"),
        without(r"\p{Lu}+").cast("long").alias("n_capitals"),
    ))


def measures(counts: Column) -> dict[str, Column]:
    """What the cutoffs are set on, from the struct of ``text_counts``."""
    share = lambda part, whole: F.coalesce(F.try_divide(counts[part], counts[whole]), F.lit(0.0))
    return {
        "symbols": share("n_symbols", "word_chars"),
        "marks": share("n_marks", "word_chars"),
        "capitals": share("n_capitals", "word_chars"),
        "repeats": share("n_repeat_words", "n_words"),
    }


def base_failed(counts: Column) -> Column:
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])


def ln_gamma(x: Column) -> Column:
    """Logarithm of the gamma function for x >= 1, by Stirling's series at x + 8."""
    y = x + 8
    series = (y - 0.5) * F.ln(y) - y + 0.5 * F.ln(F.lit(6.283185307179586)) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    for k in range(8):
        series = series - F.ln(x + k)
    return series


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """The exact probability of at most ``k`` hits in ``n`` trials, for k up to the mean; else 1.

    Adds the terms from k downwards and leaves out those over 40 standard deviations away.
    """
    n, k = n.cast("double"), k.cast("double")
    at_k = F.exp(ln_gamma(n + 1) - ln_gamma(k + 1) - ln_gamma(n - k + 1) + k * F.ln(F.lit(p)) + (n - k) * F.ln(F.lit(1 - p)))
    lowest = F.greatest(F.lit(0.0), k - F.ceil(40 * F.sqrt(n * p * (1 - p))) - 1)
    start = F.struct(at_k.alias("term"), at_k.alias("sum"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] * i * (1 - p) / ((n - i + 1) * p)
        return F.struct(term.alias("term"), (acc["sum"] + term).alias("sum"))

    below = F.when(k > lowest, F.sequence(k.cast("long"), lowest.cast("long") + 1, F.lit(-1).cast("long"))).otherwise(
        F.array().cast("array<long>"))
    return F.when(k > n * p, F.lit(1.0)).otherwise(F.aggregate(below, start, add, lambda acc: acc["sum"]))


def safe_cutoffs(good: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """``stratum`` and ``cutoffs`` (a map from measure to cutoff) from good documents' ``stratum`` and ``counts``."""
    of = measures(F.col("counts"))
    # How many cutoffs of the grid a document exceeds; it counts for exactly those.
    passed = F.array(*[F.struct(F.lit(name).alias("measure"), F.size(F.filter(F.array(*map(F.lit, GRID)), lambda c: c < m)).alias("over"))
                       for name, m in of.items()])
    bins = good.select("stratum", F.inline(passed)).groupBy("stratum", "measure", "over").agg(F.count("*").alias("n"))
    bins = stage_table(bins, "good-documents")
    tests = len(of) * max(1, bins.select("stratum").distinct().count())
    ladder = F.array(*[F.struct(F.lit(c).alias("cutoff"), F.lit(i + 1).alias("step")) for i, c in enumerate(GRID)])
    hits = bins.select("stratum", "measure", "over", "n", F.inline(ladder)).groupBy("stratum", "measure", "cutoff").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("over") >= F.col("step"), F.col("n")).otherwise(0)).alias("hits"))
    safe = hits.filter(binomial_at_most(F.col("hits"), F.col("n"), risk / len(of)) <= error / tests)
    lowest = safe.groupBy("stratum", "measure").agg(F.min("cutoff").alias("cutoff"))
    return lowest.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("measure", "cutoff"))).alias("cutoffs"))


def judged(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           stratum_col: str = "lang", keep_text: bool = True) -> tuple[DataFrame, str, str]:
    """``docs`` with two columns, and their names: the struct of counts, and whether the document is kept.

    ``labels`` has the id and ``quality``, which is 1 for good documents. The counted
    documents are written once and read again, so the texts are counted once.
    """
    counts, kept, stratum, cutoffs = fresh(docs, "counts", "kept", "stratum", "cutoffs")
    counted = docs.withColumn(counts, text_counts(F.col(text_col)))
    counted = stage_table(counted if keep_text else counted.drop(text_col), "counted-documents")
    good = labels.filter(F.col("quality") == 1).select(F.col(id_col).alias("labelled_id")).distinct()
    known = counted.select(F.col(id_col).alias("own_id"), F.col(stratum_col).alias("stratum"), F.col(counts).alias("counts"))
    limits = safe_cutoffs(known.join(good, F.col("own_id") == F.col("labelled_id"), "left_semi"))
    # One row a stratum, written first: Spark broadcasts it only after seeing its size.
    limits = stage_table(limits, "cutoffs").select(F.col("stratum").alias(stratum), F.col("cutoffs").alias(cutoffs))
    own = counted.join(limits, counted[stratum_col].eqNullSafe(limits[stratum]), "left")
    over = F.lit(False)
    for name, m in measures(F.col(counts)).items():
        over = over | F.coalesce(m > F.try_element_at(F.col(cutoffs), F.lit(name)), F.lit(False))
    verdict = ~(base_failed(F.col(counts)) | over)
    return own.withColumn(kept, verdict).drop(stratum, cutoffs), counts, kept


def keep_good(docs: DataFrame, labels: DataFrame, **columns: str) -> DataFrame:
    """The documents that pass all rules, all columns unchanged."""
    rows, _, kept = judged(docs, labels, **columns)
    return rows.filter(F.col(kept)).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document, with cutoffs learnt from the labels table."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    rows, counts, kept = judged(docs, read_table(spark, folder, "labels"), keep_text=False)
    c = F.col(counts)
    own = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rows.select("doc_id", *[c[x].alias(x) for x in own], base_failed(c).alias("base_failed"), F.col(kept).alias("kept"))
