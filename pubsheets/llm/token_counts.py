"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections one by one would cut tokens at every boundary. Here the whole text
is encoded once, each token gets its span, and the spans are joined to the
sections' intervals. A token that crosses a boundary counts for the section that
holds its last byte, so a space belongs to the word after it; the counts of all
sections add up to the document's.

A null document or section counts as empty. An empty document has one empty section
with no tokens, a document with an empty list of sections has none. Repeated rows are counted one
by one, and an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubsheets.llm.byte_bpe import Codec, read_ranks, sentencepiece_model
from pubsheets.session import ship_package
from pubsheets.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
COUNTS = ("start", "end", "n_tokens", "n_crossing")
LONGS = pa.list_(pa.int64())


def lines(text: Column) -> Column:
    """The lines of a text, each with its line end, so that together they are the whole text."""
    text = F.coalesce(text, F.lit(""))
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all(text, F.lit(r"[^\n]*\n|[^\n]+"), F.lit(0)))


def attribute(token_ends: np.ndarray, section_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of them began in an earlier one; all ends are byte offsets."""
    n = len(section_ends)
    starts = np.concatenate(([0], token_ends[:-1])) if len(token_ends) else token_ends
    owner = np.searchsorted(section_ends, token_ends, "left")
    crossing = np.searchsorted(section_ends, starts, "right") < owner
    return np.bincount(owner, minlength=n), np.bincount(owner[crossing], minlength=n)


def section_tokens(docs: DataFrame, sections: Column, vocabulary: str, id_col: str = "doc_id") -> DataFrame:
    """One row per section: the id, section (from 0), start and end in code points, n_tokens and n_crossing.

    ``sections`` is an array of strings whose concatenation is the document, such as
    ``lines(text)`` or an array of fields.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranks = read_ranks(vocabulary)
    shared = spark.sparkContext.broadcast((ranks, sentencepiece_model(ranks)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(*shared.value)
        size = np.array([len(t) for t in codec.tokens])
        for b in batches:
            columns = [[], [], [], []]
            for parts in b.column("parts").to_pylist():
                chars = np.cumsum([len(p) for p in parts], dtype=np.int64)
                ends = np.cumsum([len(p.encode()) for p in parts], dtype=np.int64)
                token_ends = np.cumsum(size[np.array(codec.encode("".join(parts)), np.int64)])
                for column, values in zip(columns, (np.concatenate(([0], chars[:-1])) if parts else chars, chars, *attribute(token_ends, ends))):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([b.column("id"), *(pa.array(c, LONGS) for c in columns)], names=["id", *COUNTS])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType),
                           *(T.StructField(c, T.ArrayType(T.LongType())) for c in COUNTS)])
    parts = F.transform(sections, lambda s: F.coalesce(s, F.lit("")))
    whole = docs.select(F.col(id_col).alias("id"), F.coalesce(parts, F.array(F.lit(""))).alias("parts"))
    rows = whole.mapInArrow(counted, schema).select("id", F.posexplode(F.arrays_zip(*COUNTS)).alias("section", "of"))
    return rows.select(F.col("id").alias(id_col), "section", "of.*")


def tokens_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, and of its crossing tokens those it was given."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return section_tokens(docs, lines(F.col("text")), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
