"""Near-duplicates by SimHash fingerprints within a Hamming radius.

A fingerprint has a bit set where over half of the text's word shingles have it
set in their 64-bit XXH64 hash (seed 42, repeats counted). Documents link when
their fingerprints differ in at most ``radius`` bits, and a component is all that
is reachable by links.

Equal fingerprints are merged first. The bits are cut into ``radius + 2``
segments, so two linked fingerprints agree on at least two of them; every pair of
segments gives a table of buckets, and no link is missed. Buckets are compared in
blocks with the bits stored vertically: one word holds the same bit of 64
fingerprints, carry-save counters add up 64 distances at a time, and words whose
distances all exceed the radius are abandoned. A bucket too large for one block is
dealt in slices, every pair of slices together once. A block returns a star for
each group it finds, never all of its pairs.

A null text counts as empty; texts without words have fingerprint 0 and link like
any other. A document without an id belongs to the component of its fingerprint,
and has a null component if no document of the fingerprint has an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubsheets.llm.common import fresh, utf8
from pubsheets.llm.components import connected_components
from pubsheets.session import ship_package, stage_table
from pubsheets.sources.tables import read_table

SEED = 42
BITS = 64
# Fingerprints compared in one block; larger buckets are dealt in slices of this size.
BLOCK = 2048
# Bit planes read before words that are out of reach are abandoned.
FIRST_PLANES = 24
_FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, width: int) -> int:
    """SimHash of UTF-8 text over shingles of ``width`` words, A-Z lower-cased."""
    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else iter([b" ".join(words)])
    total, count = np.zeros(BITS, np.int64), 0
    while part := [xxhash.xxh64_intdigest(g, SEED) for g in islice(grams, 1 << 16)]:
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
        count += len(part)
    return int(np.packbits(2 * total > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """``id`` and ``fingerprint`` (a signed 64-bit integer) of every document."""
    ship_package(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = [fingerprint(t.as_py(), width) for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(values, pa.int64())], names=["id", "fingerprint"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("fingerprint", T.LongType())])
    return docs.select(F.col(id_col).alias("id"), utf8(F.col(text_col)).alias("text")).mapInArrow(hashed, schema)


def _count(carry: np.ndarray, counters: list[np.ndarray], over: np.ndarray) -> None:
    """Add one bit to 64 distances a word; ``over`` keeps those that overflow."""
    for c in counters:
        kept = c ^ carry
        carry = c & carry
        c[...] = kept
    over |= carry


def near_pairs(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions i < j of all 64-bit values that differ in at most ``radius`` bits."""
    n = len(values)
    words = -(-n // 64)
    bits = ((values[None, :] >> np.arange(BITS, dtype=np.uint64)[:, None]) & np.uint64(1)).astype(np.uint8)
    padded = np.zeros((BITS, words * 64), np.uint8)
    padded[:, :n] = bits
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    flip = np.where(bits == 1, _FULL, np.uint64(0))
    depth = max(1, int(radius).bit_length())
    # Counters start so far from zero that they overflow just beyond the radius.
    start = (1 << depth) - 1 - radius
    found_i, found_j = [], []
    for lo in range(0, n, 512):
        rows = np.arange(lo, min(n, lo + 512))
        past = np.arange(words * 64)[None, :] <= rows[:, None]
        past[:, n:] = True
        over = np.packbits(past, axis=1, bitorder="little").view("<u8").copy()
        counters = [np.full(over.shape, _FULL if start >> k & 1 else 0, np.uint64) for k in range(depth)]
        for b in range(FIRST_PLANES):
            _count(planes[b][None, :] ^ flip[b, rows][:, None], counters, over)
        q, w = np.nonzero(over != _FULL)
        over, counters = over[q, w], [c[q, w] for c in counters]
        for b in range(FIRST_PLANES, BITS):
            if not len(q):
                break
            _count(planes[b][w] ^ flip[b, rows[q]], counters, over)
            if b % 8 == 7:
                live = over != _FULL
                q, w, over, counters = q[live], w[live], over[live], [c[live] for c in counters]
        if len(q):
            at, bit = np.nonzero(np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            found_i.append(rows[q[at]])
            found_j.append(w[at] * 64 + bit)
    if not found_i:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(found_i), np.concatenate(found_j)


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each position the first position of its group under the links i-j."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _linked(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Stars of linked ids in rows sorted by bucket; whole buckets are compared together."""

    def star(rows: pa.Table) -> pa.RecordBatch:
        values = rows["fingerprint"].to_numpy().view(np.uint64)
        i, j = near_pairs(values, radius)
        root = _roots(len(values), i, j)
        leaf = np.flatnonzero(root != np.arange(len(root)))
        ids = rows["id"].combine_chunks()
        return pa.RecordBatch.from_arrays([ids.take(pa.array(leaf)), ids.take(pa.array(root[leaf]))], names=["u", "v"])

    def blocks(rows: pa.Table, last: bool) -> Iterator[pa.Table | pa.RecordBatch]:
        """The stars of complete buckets, then the rows of the bucket that is open."""
        keys = [rows[c].to_numpy() for c in ("tables", "bits", "a", "b")]
        new = np.ones(rows.num_rows + 1, bool)
        new[1:-1] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
        starts = np.flatnonzero(new)
        done = rows.num_rows if last else starts[-2]
        # A fingerprint alone in its bucket has nobody to meet there.
        busy = np.flatnonzero(~(new[:-1] & new[1:])[:done])
        first = np.flatnonzero(new[busy])
        ends = np.append(first[1:], len(busy))
        at = 0
        while at < len(busy):
            fits = ends[ends <= at + BLOCK]
            end = fits[-1] if len(fits) and fits[-1] > at else ends[ends > at][0]
            yield star(rows.take(pa.array(busy[at:end])))
            at = end
        yield rows.slice(done)

    open_rows = None
    for b in batches:
        if not b.num_rows:
            continue
        t = pa.Table.from_batches([b])
        *stars, open_rows = blocks(pa.concat_tables([open_rows, t]) if open_rows is not None else t, False)
        yield from stars
    if open_rows is not None and open_rows.num_rows:
        yield from list(blocks(open_rows, True))[:-1]


def links(values: DataFrame, radius: int) -> DataFrame:
    """Edges ``u``, ``v`` that connect all ids whose fingerprints are within the radius.

    ``values`` has one row per distinct fingerprint: ``id`` and ``fingerprint``.
    """
    ship_package(values.sparkSession)
    n = radius + 2
    cuts = [BITS * k // n for k in range(n + 1)]
    masks = [sum(((1 << cuts[s + 1]) - (1 << cuts[s])) for s in pair) for pair in combinations(range(n), 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*[F.struct(F.lit(k).alias("tables"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for k, m in enumerate(signed)])
    keyed = values.select("id", "fingerprint", F.inline(keys))
    sizes = keyed.groupBy("tables", "bits").agg(F.ceil(F.count("*") / BLOCK).alias("slices")).filter("slices > 1")
    keyed = keyed.join(stage_table(sizes, "large-buckets"), ["tables", "bits"], "left")
    own = F.pmod(F.xxhash64("fingerprint", F.lit("slice")), F.col("slices"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1), lambda x: x != F.col("own"))
    met = F.transform(others, lambda x: F.struct(F.least(x, F.col("own")).alias("a"), F.greatest(x, F.col("own")).alias("b")))
    alone = F.array(F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")))
    dealt = keyed.withColumn("own", own).select(
        "id", "fingerprint", "tables", "bits", F.inline(F.when(F.col("slices").isNull(), alone).otherwise(met)))
    bucket = ["tables", "bits", "a", "b"]
    node = values.schema["id"].dataType
    return dealt.repartition(*bucket).sortWithinPartitions(*bucket).mapInArrow(
        lambda batches: _linked(batches, radius), T.StructType([T.StructField("u", node), T.StructField("v", node)]))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: id, fingerprint (signed) and component_id, the smallest id in reach."""
    prints = stage_table(fingerprints(docs, id_col, text_col, width), "fingerprints")
    distinct = stage_table(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct-fingerprints")
    roots = connected_components(links(distinct.filter(F.col("id").isNotNull()), radius))
    component = distinct.join(roots, distinct["id"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("root", "id").alias("component_id"))
    # Written first, so that a fingerprint shared by very many documents can be split in the join.
    component = stage_table(component, "fingerprint-components")
    return prints.join(component, "fingerprint", "left").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       width: int = 3, radius: int = 3) -> DataFrame:
    """The documents whose id is the smallest of their component, all columns unchanged.

    Documents without an id stay. Rows that share an id stay or go together.
    """
    found = near_duplicates(docs, id_col, text_col, width, radius)
    (gone,) = fresh(docs, "gone_id")
    later = found.filter(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias(gone))
    later = stage_table(later, "near-copies")
    return docs.join(later, docs[id_col] == later[gone], "left_anti")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = near_duplicates(docs)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
