"""Document quality by regularised quadratic discriminant analysis.

A document becomes a vector of transformed statistics of its text. For each class
the labelled documents give a mean and a covariance, which is shrunk towards its own
diagonal and kept away from zero. The score is the posterior probability of the good
class, from the difference of the two Gaussian log-densities; their Mahalanobis
distances are solved with Cholesky factors computed once.

Moments are sums over all labelled documents, made by Spark; the two classes' sums
are all that reaches the driver. A null or empty text has the statistics of a text
without words and gets a score like any other. Labels that are null are ignored. If a
class has fewer than two labelled documents, every score is the share of good labels,
or 0.5 without any.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubsheets.llm.common import utf8
from pubsheets.session import ship_package, stage_table
from pubsheets.sources.tables import read_table

SHRINKAGE = 0.1
LEAST_VARIANCE = 1e-3
THRESHOLD = 0.7
CAPITALS = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
SYMBOLS = b"#*$%&|<>"
# Shares are taken as log(FLOOR + share), so that rare characters tell as much as common ones.
FLOOR = 0.003
SIZE = 11


def statistics(text: bytes) -> list[float]:
    """The transformed statistics of a UTF-8 text; there are ``SIZE`` of them."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    n, chars = max(1, len(words)), max(1, sum(map(len, words)))
    share = lambda part: math.log(FLOOR + part)
    among = lambda kind: share((len(text) - len(text.translate(None, kind))) / chars)
    return [
        math.log1p(len(words)),
        math.log(chars / n),
        among(CAPITALS),
        among(DIGITS),
        among(SYMBOLS),
        share(text.count(b"!") / chars),
        share((text.count(b".") + text.count(b",")) / n),
        math.log(max(1, len(set(words)))) / math.log(n + 1),
        share(sum(map(eq, words, words[1:])) / n),
        share(1 - len(set(lines)) / max(1, len(lines)) if lines else 0.0),
        share(max(map(len, words), default=0) / (chars + 30)),
    ]


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``x``, the statistics of every document."""
    ship_package(docs.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = pa.array([statistics(t.as_py()) for t in b.column("text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([b.column("id"), x], names=["id", "x"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("x", T.ArrayType(T.DoubleType()))])
    return docs.select(F.col(id_col).alias("id"), utf8(F.col(text_col)).alias("text")).mapInArrow(counted, schema)


@dataclass
class Gaussian:
    """A class: its log prior and log determinant, its mean, and the inverse of its Cholesky factor."""

    constant: float
    mean: np.ndarray
    whiten: np.ndarray

    def log_density(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.mean) @ self.whiten.T
        return self.constant - 0.5 * (z * z).sum(axis=1)


@dataclass
class Discriminant:
    """Good and bad class, or a constant score where a class lacks labels."""

    good: Gaussian | None
    bad: Gaussian | None
    otherwise: float

    def score(self, x: np.ndarray) -> np.ndarray:
        if self.good is None or self.bad is None:
            return np.full(len(x), self.otherwise)
        odds = self.good.log_density(x) - self.bad.log_density(x)
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def gaussian(n: float, total: float, sums: np.ndarray, squares: np.ndarray, shrinkage: float = SHRINKAGE) -> Gaussian:
    """A class of ``n`` among ``total`` labels, from the sums of x and of its outer products."""
    mean = sums / n
    cov = squares / n - np.outer(mean, mean)
    diagonal = np.diag(np.maximum(np.diag(cov), 0) + LEAST_VARIANCE)
    lower = np.linalg.cholesky((1 - shrinkage) * cov + shrinkage * diagonal + LEAST_VARIANCE * np.eye(len(mean)))
    return Gaussian(math.log(n / total) - np.log(np.diag(lower)).sum(), mean, np.linalg.inv(lower))


def fit(labelled: DataFrame) -> Discriminant:
    """A classifier from rows of ``x`` and ``quality`` (1 good, 0 bad)."""
    pairs = [(i, j) for i in range(SIZE) for j in range(i + 1)]
    x = F.col("x")
    rows = labelled.filter(F.col("quality").isin(0, 1)).groupBy("quality").agg(
        F.count("*").alias("n"),
        F.array(*[F.sum(x[i]) for i in range(SIZE)]).alias("sums"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("squares")).collect()
    total = sum(r["n"] for r in rows)
    classes = {}
    for r in rows:
        squares = np.zeros((SIZE, SIZE))
        for (i, j), v in zip(pairs, r["squares"]):
            squares[i, j] = squares[j, i] = v
        if r["n"] > 1:
            classes[r["quality"]] = gaussian(r["n"], total, np.array(r["sums"]), squares)
    good = sum(r["n"] for r in rows if r["quality"] == 1)
    return Discriminant(classes.get(1), classes.get(0), good / total if total else 0.5)


def with_scores(statistics_table: DataFrame, model: Discriminant) -> DataFrame:
    """``id`` and ``score`` for rows of ``id`` and ``x``."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = b.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(model.score(x))], names=["id", "score"])

    schema = T.StructType([statistics_table.schema["id"], T.StructField("score", T.DoubleType())])
    return statistics_table.mapInArrow(scored, schema)


def classified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids, by checksum, is never learnt from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("id").cast("string")) % 4 == 2
    table = stage_table(with_statistics(docs), "text-statistics")
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("id"), "quality")
    model = fit(table.filter(~held_out).join(labels, "id"))
    score = F.col("score")
    return with_scores(table, model).select(
        F.col("id").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        F.when(score >= THRESHOLD, 1).otherwise(0).alias("predicted"))
