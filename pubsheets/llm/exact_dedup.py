"""Exact duplicates by sorting documents on their content.

Two texts are equal when they are identical after every run of ASCII white
space is replaced by one space. Sampled splitters range-partition the corpus by
the first bytes of the normalised text, its digest and the id, each partition is
sorted externally by Spark, and neighbours are compared in full. The id is part
of the range, so a text with very many copies spreads over several partitions;
the runs that touch a partition's ends are then joined up from two small rows
per partition, by digest.

Nulls and empty texts: a null text counts as empty, and all empty texts are
copies of each other. Of equal texts the smallest id stays, a null id last. Rows
that repeat an id are rows like any other: exactly one row of a group is kept.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubsheets.llm.common import squeeze
from pubsheets.session import ship_package, stage_table
from pubsheets.sources.tables import read_table

# Leading characters of the text that the range splitters carry. Longer texts
# that agree so far are split by digest, so no splitter holds a whole text.
SPLITTER_CHARS = 32


def _sorted_by_content(docs: DataFrame, id_col: str, text_col: str, payload) -> DataFrame:
    """Columns id, text, digest and row (the payload), equal texts adjacent, smallest id first."""
    ship_package(docs.sparkSession)
    norm = squeeze(F.col(text_col))
    keyed = docs.select(
        F.substring(norm, 1, SPLITTER_CHARS).alias("head"),
        F.sha2(norm, 256).alias("digest"),
        F.col(id_col).alias("id"),
        F.col(text_col).alias("raw"),
        payload.alias("row"),
    )
    order = [F.col("head"), F.col("digest"), F.col("id").asc_nulls_last()]
    return (
        keyed.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("id", squeeze(F.col("raw")).alias("text"), "digest", "row")
    )


def _run_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with the positions whose text differs from the text before it."""
    last = None
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        text = batch.column("text")
        new = np.ones(n, bool)
        new[0] = last is None or text[0].as_py() != last
        if n > 1:
            new[1:] = pc.not_equal(text.slice(1), text.slice(0, n - 1)).to_numpy(zero_copy_only=False)
        last = text[n - 1].as_py()
        yield batch, np.flatnonzero(new)


def _groups(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row per document: first id and size of its run in this partition.

    ``end`` marks the runs that may go on in a neighbouring partition: 0 for the
    partition's first run, 1 for its last, null for those between. Of an open run
    only the ids are held.
    """
    part = TaskContext.get().partitionId()
    ids: list[pa.Array] = []
    digest, seen = None, 0

    def close(last: bool) -> pa.RecordBatch:
        own = pa.concat_arrays(ids)
        n = len(own)
        end = 0 if seen == 0 else 1 if last else None
        return pa.RecordBatch.from_arrays(
            [own, pa.repeat(own[0], n), pa.repeat(pa.scalar(n, pa.int64()), n),
             pa.array(np.arange(n) == 0), pa.repeat(digest, n),
             pa.repeat(pa.scalar(part, pa.int32()), n), pa.repeat(pa.scalar(end, pa.int32()), n)],
            schema=schema)

    for batch, starts in _run_starts(batches):
        col, digests = batch.column("id"), batch.column("digest")
        if not len(starts):
            ids.append(col)
            continue
        if ids:
            if starts[0]:
                ids.append(col.slice(0, starts[0]))
            yield close(False)
            seen += 1
        whole = starts[-1] - starts[0]
        if whole:
            size = np.diff(starts)
            first = np.repeat(starts[:-1], size)
            at = np.arange(starts[0], starts[-1])
            end = np.where((first == starts[0]) & (seen == 0), 0.0, np.nan)
            yield pa.RecordBatch.from_arrays(
                [col.slice(starts[0], whole), col.take(pa.array(first)), pa.array(np.repeat(size, size)),
                 pa.array(at == first), digests.slice(starts[0], whole),
                 pa.array(np.full(whole, part, np.int32)),
                 pa.array(end, from_pandas=True).cast(pa.int32())],
                schema=schema)
            seen += len(size)
        ids, digest = [col.slice(starts[-1])], digests[int(starts[-1])]
    if ids:
        yield close(True)


def _first_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first row of each run, with the marks that ``_groups`` gives runs."""
    part = TaskContext.get().partitionId()
    held, seen = None, 0

    def out(rows: pa.RecordBatch, last: bool) -> pa.RecordBatch:
        n = rows.num_rows
        end = [None] * n
        if last:
            end[-1] = 1
        if seen == 0:
            end[0] = 0
        return pa.RecordBatch.from_arrays(
            [rows.column("row"), rows.column("digest"), pa.array([part] * n, pa.int32()), pa.array(end, pa.int32())],
            names=["row", "digest", "part", "end"])

    for batch, starts in _run_starts(batches):
        if not len(starts):
            continue
        if held is not None:
            yield out(held, False)
            seen += 1
        rows = batch.take(pa.array(starts))
        if len(starts) > 1:
            yield out(rows.slice(0, len(starts) - 1), False)
            seen += len(starts) - 1
        held = rows.slice(len(starts) - 1)
    if held is not None:
        yield out(held, True)


def _chained(ends: DataFrame) -> DataFrame:
    """Number the chains of end runs that hold the same text across partitions.

    ``ends`` has at most two rows per partition, with no text in them.
    """
    along = Window.orderBy("part", "end")
    new = F.coalesce(F.lag("digest").over(along) != F.col("digest"), F.lit(True))
    return ends.withColumn("new", new).withColumn("chain", F.sum(F.col("new").cast("long")).over(along))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and text_sha256."""
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("id", id_type), T.StructField("keep_id", id_type),
        T.StructField("group_size", T.LongType()), T.StructField("first", T.BooleanType()),
        T.StructField("digest", T.StringType()), T.StructField("part", T.IntegerType()),
        T.StructField("end", T.IntegerType())])
    ordered = _sorted_by_content(docs, id_col, text_col, F.lit(0)).drop("row")

    def groups(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        return _groups(batches, to_arrow_schema(schema))

    rows = stage_table(ordered.mapInArrow(groups, schema), "content-runs")
    ends = rows.filter(F.col("end").isNotNull() & F.col("first")).select("part", "end", "digest", "keep_id", "group_size")
    chain = Window.partitionBy("chain")
    joined = _chained(ends).select(
        "part", "end", F.col("new").alias("leads"),
        F.min_by("keep_id", F.struct("part", "end")).over(chain).alias("chain_keep"),
        F.sum("group_size").over(chain).alias("chain_size"))
    # Two rows per partition at most, so they fit every task.
    full = rows.join(F.broadcast(joined), ["part", "end"], "left")
    at_end = F.col("leads").isNotNull()
    return full.select(
        F.col("id").alias(id_col),
        F.when(at_end, F.col("chain_keep")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("chain_size", "group_size").alias("group_size"),
        (F.col("first") & F.coalesce("leads", F.lit(True))).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without later copies, all columns unchanged."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    ordered = _sorted_by_content(docs, id_col, text_col, whole)
    schema = T.StructType([
        T.StructField("row", docs.schema), T.StructField("digest", T.StringType()),
        T.StructField("part", T.IntegerType()), T.StructField("end", T.IntegerType())])
    rows = stage_table(ordered.mapInArrow(_first_rows, schema), "first-copies")
    ends = _chained(rows.filter(F.col("end").isNotNull()).select("part", "end", "digest"))
    later = ends.filter(~F.col("new")).select("part", "end")
    return rows.join(F.broadcast(later), ["part", "end"], "left_anti").select("row.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts in the documents table, one row per document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return duplicate_groups(docs)
