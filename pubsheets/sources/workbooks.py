"""Workbook files -> ``sheet_rows``, decoded in parallel by file.

A workbook cannot be split, so parallelism comes from many files: the files
are hash-distributed by path into a number of tasks sized from their
compressed bytes (``decode_partitions``), and each task decodes the files of
its partition with ``mapInArrow`` (Arrow batches in and out, bounded by
``spark.sql.execution.arrow.maxBytesPerBatch`` on input and
``OUTPUT_BATCH_ROWS`` on output). A table of workbook files is usually stored
in few, large Parquet row groups, so without this step a few tasks would
decode everything. Only ``path`` and ``content`` cross into Python;
everything after decoding runs in the JVM again.

Rows are emitted only for files that are readable to their end, so a file that
fails part-way contributes only its ``corrupt_file`` marker. A large workbook leaves
in many batches.
"""

from __future__ import annotations

import itertools
import posixpath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubsheets.session import ship_package
from pubsheets.sources.xlsx import decode_workbook
from pubsheets.specs import PRESETS, expected_sheets

CELL = T.StructType([T.StructField("kind", T.StringType()), T.StructField("text", T.StringType())])
SHEET_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_index", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("cells", T.ArrayType(CELL)),
    ]
)
_ARROW_SCHEMA = pa.schema(
    [
        pa.field("path", pa.string(), nullable=False),
        pa.field("sheet", pa.string()),
        pa.field("row_index", pa.int64()),
        pa.field("error", pa.string()),
        pa.field(
            "cells",
            pa.list_(pa.struct([pa.field("kind", pa.string()), pa.field("text", pa.string())])),
        ),
    ]
)
OUTPUT_BATCH_ROWS = 8192
# Compressed workbook bytes per decoding task: about a minute of work for one
# core, so a lost task is cheap to redo and large files do not pile up.
TARGET_TASK_BYTES = 32 * 1024 * 1024
LARGEST_TASK_BYTES = 4 * TARGET_TASK_BYTES
# Up to how many folders Spark lists without starting tasks.
LISTED_HERE = "spark.sql.sources.parallelPartitionDiscovery.threshold"
# Tasks per core for a small input, so that uneven files still balance.
TASKS_PER_CORE = 4


def _decoder(expected: dict[str, list[str]]):
    def rows(batches):
        for batch in batches:
            for path, data in zip(batch.column("path").to_pylist(), batch.column("content")):
                sheets = expected.get(posixpath.basename(path), [])
                for row in decode_workbook(data.as_py() or b"", sheets):
                    yield dict(zip(_ARROW_SCHEMA.names, (path, *row)))

    def run(batches):
        decoded = rows(batches)
        while part := list(itertools.islice(decoded, OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(part, schema=_ARROW_SCHEMA)

    return run


def decode_partitions(files: DataFrame) -> int | None:
    """How many decoding tasks to use for ``files``; None if they are split well already.

    One small job reads only the ``length`` column (or just counts files when
    there is none) and gives one task per ``TARGET_TASK_BYTES`` of compressed
    bytes, at least ``TASKS_PER_CORE`` per core and never more than one task
    per file. A table that arrives in that many tasks for the cores, none of them above
    ``LARGEST_TASK_BYTES``, is best decoded where it is read.
    """
    least = files.sparkSession.sparkContext.defaultParallelism * TASKS_PER_CORE
    size = F.sum("length") if "length" in files.columns else F.lit(None).cast("long")
    parts = files.groupBy(F.spark_partition_id().alias("part")).agg(F.count(F.lit(1)).alias("n"), size.alias("b"))
    row = parts.agg(F.count(F.lit(1)).alias("parts"), F.sum("n").alias("n"), F.sum("b").alias("b"), F.max("b").alias("largest")).first()
    if row["parts"] >= least and row["largest"] is not None and row["largest"] <= LARGEST_TASK_BYTES:
        return None
    by_size = -(-(row["b"] or 0) // TARGET_TASK_BYTES)
    return max(1, min(row["n"] or 0, max(by_size, least)))


def decode_workbooks(
    files: DataFrame,
    specs=PRESETS,
    partitions: int | None = None,
    spread: bool = True,
) -> DataFrame:
    """Decode a DataFrame of (path, content) workbook files into sheet rows.

    Files named like a spec's workbook get a ``missing_sheet`` marker for each
    spec sheet they lack. ``partitions`` fixes the number of decoding tasks;
    by default it is sized from the files (``decode_partitions``). Spreading files
    over tasks shuffles their bytes, so it is left out where the input is split well
    already. ``spread=False`` says so without looking, as for files read with ``read_workbook_files``.
    """
    ship_package(files.sparkSession)
    expected = expected_sheets(specs)
    narrow = files.select("path", "content")
    partitions = partitions or (decode_partitions(files) if spread else None)
    if partitions:
        # An explicit count keeps adaptive execution from merging these partitions
        # back together, since each carries much more work than its bytes tell.
        narrow = narrow.repartition(partitions, F.xxhash64("path"))
    return narrow.mapInArrow(_decoder(expected), SHEET_ROWS_SCHEMA)


def read_workbook_files(spark: SparkSession, location: str, glob: str = "*.xlsx") -> DataFrame:
    """Workbook files from storage as (path, length, content) rows.

    Subfolders on a disk are listed by this process: tasks would start a program for
    every file to learn its permissions, which takes a hundred times as long. Those of other
    storage, which answers slowly, are listed by tasks.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    scheme = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme()
    before = spark.conf.get(LISTED_HERE)
    if scheme == "file":
        spark.conf.set(LISTED_HERE, str(2**31 - 1))
    try:
        df = reader.load(location)
    finally:
        spark.conf.set(LISTED_HERE, before)
    return df.select("path", "length", "content")


def sheet_rows_of(df: DataFrame) -> DataFrame:
    """Sheet rows with the columns in their canonical order."""
    return df.select(*[F.col(f.name) for f in SHEET_ROWS_SCHEMA.fields])
