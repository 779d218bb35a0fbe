"""Ranked lexical search: the best documents for each query by weighted terms.

Terms are runs of ASCII letters and digits and of anything beyond ASCII; only A-Z are
lower-cased. Rare terms weigh more, repeats count less and less, and long documents
need more of them (integer arithmetic, so scores are the same everywhere).

A dual-tree search finds the highest scores exactly. Queries form a tree, and so does each
block of documents. A node holds the greatest value of each term below it, so
the product of two nodes bounds the score of every pair below them. Where the bound
is under the weakest k-th best score of the node's queries, all those pairs are skipped.

The documents are read once for each block of queries: their query terms are written
as a table, which gives the statistics and is then searched. A null text has no terms.
Repeated documents are ranked one by one, a repeated query gets its results again, ties go by document id,
null last. Without documents or queries the result is empty.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubsheets.operators.sheets import union_all
from pubsheets.session import ship_package, stage_table
from pubsheets.sources.tables import read_table

BEST = 10
# Distinct terms of the queries that are searched at once; they bound what tasks hold.
BLOCK_TERMS = 1 << 15
# Documents in a block, and children of a node of its tree.
BLOCK, FAN_OUT = 512, 8
LEVELS = 3

_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TABLE).split()


def term_weight(n_docs: int, n_holding: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_holding + 1)))


@dataclass
class Node:
    """Queries of one branch: their rows, and the terms that any of them holds."""

    queries: np.ndarray
    terms: np.ndarray
    children: tuple[Node, ...] = ()


def query_tree(queries: np.ndarray, held: dict[int, np.ndarray]) -> Node:
    """Queries split by the term that nearest to half of them hold, down to single ones."""
    terms, n = np.unique(np.concatenate([held[q] for q in queries]), return_counts=True)
    if len(queries) == 1:
        return Node(queries, terms)
    pivot = terms[np.abs(2 * n - len(queries)).argmin()] if len(terms) else -1
    left = np.array([pivot in held[q] for q in queries])
    if left.all() or not left.any():
        left = np.arange(len(queries)) < len(queries) // 2
    return Node(queries, terms, (query_tree(queries[left], held), query_tree(queries[~left], held)))


class Search:
    """The best documents so far for every query of a tree."""

    def __init__(self, root: Node, weights: np.ndarray, best: int):
        self.root, self.weights, self.best = root, weights, best
        self.found: list[list[tuple]] = [[] for _ in root.queries]
        # A document must score at least this to enter a query's list.
        self.weakest = np.ones(len(root.queries), np.int64)

    def add(self, ids: list, values: np.ndarray) -> None:
        """Search a block: ``values`` has a row per term and a column per document."""
        levels = [values]
        for _ in range(LEVELS):
            below = levels[-1]
            whole = np.pad(below, ((0, 0), (0, -below.shape[1] % FAN_OUT)))
            levels.append(whole.reshape(len(below), -1, FAN_OUT).max(axis=2))
        stack = [(self.root, LEVELS, np.arange(levels[-1].shape[1]))]
        while stack:
            node, level, docs = stack.pop()
            bounds = self.weights[node.terms] @ levels[level][node.terms[:, None], docs]
            likely = bounds >= self.weakest[node.queries].min()
            docs = docs[likely]
            if not len(docs):
                continue
            if level == 0 and not node.children:
                self._enter(node.queries[0], [ids[d] for d in docs], bounds[likely].tolist())
            elif level == 0 or len(node.queries) > FAN_OUT**level:
                stack += [(child, level, docs) for child in node.children]
            else:
                below = (docs[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                stack.append((node, level - 1, below[below < levels[level - 1].shape[1]]))

    def _enter(self, query: int, ids: list, scores: list[int]) -> None:
        new = [(-score, i is None, i) for i, score in zip(ids, scores)]
        top = sorted(self.found[query] + new, key=lambda x: x if x[2] is not None else x[:2])[: self.best]
        self.found[query] = top
        if len(top) == self.best:
            self.weakest[query] = -top[-1][0]


def document_terms(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """One row per document: id, n (all its terms), and of those in the vocabulary terms, counts and lead, the commonest."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for b in batches:
            n, terms, counts, lead = [], [], [], []
            for text in b.column("text"):
                words = terms_of(text.as_py())
                known = Counter(map(number, words))
                known.pop(None, None)
                n.append(len(words))
                terms.append(list(known))
                counts.append(list(known.values()))
                lead.append(max(known, key=known.get, default=-1))
            ints = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [b.column("id"), pa.array(n, pa.int64()), pa.array(terms, ints), pa.array(counts, ints), pa.array(lead, pa.int32())],
                names=["id", "n", "terms", "counts", "lead"])

    shaped = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([shaped.schema["id"], *T.StructType.fromDDL("n long, terms array<int>, counts array<int>, lead int")])
    return shaped.mapInArrow(read, schema)


def _blocks(batches: Iterable[pa.RecordBatch], n_terms: int, n_docs: int, all_terms: int) -> Iterator[tuple[list, np.ndarray]]:
    """Ids and term values of documents, ``BLOCK`` at a time, similar ones side by side."""
    for batch in batches:
        order = np.lexsort((batch.column("n").to_numpy(), batch.column("lead").to_numpy()))
        batch = batch.take(pa.array(order))
        for at in range(0, batch.num_rows, BLOCK):
            b = batch.slice(at, BLOCK)
            sizes = np.array([len(x) for x in b.column("terms")])
            doc = np.repeat(np.arange(b.num_rows), sizes)
            tf = b.column("counts").flatten().to_numpy().astype(np.int64)
            length = 10 + 90 * b.column("n").to_numpy() * n_docs // all_terms
            values = np.zeros((n_terms, b.num_rows), np.int64)
            values[b.column("terms").flatten().to_numpy(), doc] = 1_000_000_000 * tf // (1000 * tf + 8 * length[doc])
            yield b.column("id").to_pylist(), values


def _best_documents(docs: DataFrame, queries: list[tuple], best: int, id_col: str, text_col: str) -> DataFrame:
    """Query row, id and score of the best documents of each task, for one block of (id, terms) queries."""
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*(terms for _, terms in queries))))}
    table = stage_table(document_terms(docs, vocabulary, id_col, text_col), "document-terms")
    n_docs, all_terms = table.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    # One row per term of the vocabulary at most.
    for term, n in table.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = term_weight(n_docs, n)
    held = {i: np.array([vocabulary[t] for t in terms], np.int64) for i, (_, terms) in enumerate(queries)}
    shared = docs.sparkSession.sparkContext.broadcast((query_tree(np.arange(len(queries)), held), weights))
    schema = T.StructType([T.StructField("query", T.IntegerType()), table.schema["id"], T.StructField("score", T.LongType())])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(*shared.value, best)
        kind = None
        for b in batches:
            kind = b.schema.field("id").type
            for ids, values in _blocks([b], len(weights), n_docs, all_terms):
                search.add(ids, values)
        if kind is not None:
            rows = [(q, i, -score) for q, top in enumerate(search.found) for score, _, i in top]
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int32(), kind, pa.int64()))], names=["query", "id", "score"])

    return table.filter(F.size("terms") > 0).select("id", "n", "terms", "counts", "lead").mapInArrow(searched, schema)


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """Rows of (id, text) as (id, terms), in blocks of bounded vocabulary."""
    block, terms = [], set()
    for i, text in queries.toLocalIterator():
        own = set(terms_of(text))
        if not own:
            continue
        if block and len(terms | own) > BLOCK_TERMS:
            yield block
            block, terms = [], set()
        block.append((i, own))
        terms |= own
    if block:
        yield block


def search(queries: DataFrame, docs: DataFrame, query_id: str = "item_id", query_text: str = "text", id_col: str = "doc_id",
           text_col: str = "text", best: int = BEST) -> DataFrame:
    """The ``best`` documents with a score above 0 for each query: query id, rank from 1, document id and score."""
    spark = docs.sparkSession
    ship_package(spark)
    key = queries.schema[query_id].dataType
    asked = queries.select(query_id, query_text)
    results = []
    for block in _query_blocks(asked):
        found = _best_documents(docs, block, best, id_col, text_col)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
        names = F.array(*[F.lit(i).cast(key) for i, _ in block])
        results.append(ranked.select(F.get(names, F.col("query")).alias(query_id), "rank", F.col("id").alias(id_col), "score"))
    if not results:
        return asked.limit(0).select(query_id, F.lit(0).alias("rank"), F.lit(None).cast(docs.schema[id_col].dataType).alias(id_col),
                                     F.lit(0).cast("long").alias("score"))
    return union_all(results)


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search(read_table(spark, folder, "benchmark"), read_table(spark, folder, "documents"))
