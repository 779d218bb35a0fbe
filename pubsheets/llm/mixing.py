"""Mixing sources to target weights by Poisson replication.

Each source has a mean repetition rate: its target share of the corpus divided by
its present share, both by characters. A document's number of copies is drawn from
the Poisson distribution of that mean, by inverting it at a uniform number hashed
from the seed and the document's id, so a rerun or a recovered task draws the same
copies. The copies are dealt to partitions and ordered by a hash of their own,
which shuffles the whole corpus.

A null source is a source of its own, a null text has no characters, and
documents without an id draw by their text. Rows that repeat an id and a text draw
the same number. A source without characters keeps rate 1. An empty table gives an
empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsheets.llm.common import fresh
from pubsheets.session import stage_table
from pubsheets.sources.tables import read_table

# Target shares follow present shares to this power: 1 keeps the mix, 0 makes all sources equal.
FLATTEN = 0.7
SEED = 20


def repetition_rates(docs: DataFrame, source_col: str = "source", text_col: str = "text",
                     weights: dict[str, float] | None = None, flatten: float = FLATTEN) -> DataFrame:
    """``mixed_source`` and ``rate``, the mean number of copies that reaches the target weights.

    ``weights`` gives the targets by source, in any unit; a source that it lacks is
    left out of the mix. Without it the targets are the present shares to the power
    ``flatten``. The corpus keeps its size on average.
    """
    chars = F.sum(F.coalesce(F.length(F.col(text_col)), F.lit(0)).cast("double"))
    mass = docs.groupBy(F.col(source_col).alias("mixed_source")).agg(chars.alias("chars"))
    if weights is None:
        target = F.pow("chars", F.lit(float(flatten)))
    else:
        pairs = [F.lit(x) for kv in weights.items() for x in (kv[0], float(kv[1]))]
        target = F.coalesce(F.create_map(*pairs)[F.col("mixed_source")], F.lit(0.0)) if pairs else F.lit(0.0)
    mass = stage_table(mass.withColumn("target", target), "source-sizes")
    all_chars, all_targets = mass.agg(F.sum("chars"), F.sum("target")).first()
    share = F.try_divide(F.col("target") * F.lit(all_chars), F.lit(all_targets) * F.col("chars"))
    return mass.select(
        "mixed_source", F.when(F.col("chars") == 0, 1.0).otherwise(F.coalesce(share, F.lit(0.0))).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """The distribution function of a Poisson variable where it is neither 0 nor 1 in double precision.

    A struct of ``first``, a count, and ``steps``, the function there and at the counts that follow. Work grows
    with the rate, as the steps span some twenty standard deviations.
    """
    reach = 10 * F.sqrt(rate) + 20
    first = F.greatest(F.floor(rate - reach), F.lit(0)).cast("int")
    n = F.greatest(first, F.lit(1)).cast("double")
    # Stirling's series for the factorial; the first count is 0 or large, so it is exact enough.
    factorial = n * F.ln(n) - n + 0.5 * F.ln(2 * math.pi * n) + 1 / (12 * n) - 1 / (360 * n * n * n)
    log_p = F.when(first == 0, -rate).otherwise(n * F.ln(rate) - rate - factorial)
    start = F.struct(log_p.alias("log_p"), F.exp(log_p).alias("sum"), F.array(F.exp(log_p)).alias("steps"))

    def add(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.ln(rate) - F.ln(k.cast("double"))
        total = acc["sum"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("sum"), F.concat(acc["steps"], F.array(total)).alias("steps"))

    steps = F.aggregate(F.sequence(first + 1, F.ceil(rate + reach).cast("int")), start, add, lambda acc: acc["steps"])
    return F.struct(F.when(rate > 0, first).otherwise(0).alias("first"), F.when(rate > 0, steps).otherwise(F.array(F.lit(1.0))).alias("steps"))


def uniform(*cols: Column) -> Column:
    """A number in [0, 1) hashed from the columns."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11).cast("double") * F.lit(2.0**-53)


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
        weights: dict[str, float] | None = None, seed: int = SEED, copy_col: str | None = None) -> DataFrame:
    """The mixed corpus: every column of ``docs``, and the copy's number from 1 in ``copy_col`` if named."""
    steps_col, source, copy, order = fresh(docs, "poisson_steps", "mixed_source", "copy_no", "shuffle_key")
    rates = repetition_rates(docs, source_col, text_col, weights)
    # One row a source, written first: Spark broadcasts it only after seeing its size.
    rates = stage_table(rates.select(F.col("mixed_source").alias(source), poisson_steps(F.col("rate")).alias(steps_col)),
                        "poisson-steps")
    identity = [F.col(id_col), F.when(F.col(id_col).isNull(), F.col(text_col))]
    joined = docs.join(rates, docs[source_col].eqNullSafe(rates[source]))
    drawn = joined.withColumn(order, uniform(F.lit(seed), *identity))
    n = F.col(steps_col)["first"] + F.size(F.filter(F.col(steps_col)["steps"], lambda c: c <= F.col(order)))
    copies = drawn.withColumn(copy, n).filter(F.col(copy) > 0).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copy))))
    shuffled = copies.withColumn(order, F.xxhash64(F.lit(seed), F.lit("order"), F.col(copy), *identity))
    shuffled = shuffled.repartition(order).sortWithinPartitions(order)
    extra = [F.col(copy).alias(copy_col)] if copy_col else []
    return shuffled.select(*[docs[f"`{c}`"] for c in docs.columns], *extra)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table mixed to flattened source weights, with the number of each copy."""
    return mix(read_table(spark, folder, "documents"), copy_col="copy_no")
