"""Reports over landed workbook files (path, source, version, landed_at, content).

Decoding is the only Python step; its output is written once as a Parquet
table in the shared checkpoint folder (``session.stage_table``) because the
header, body and status branches all read it. File bytes are compared through a JVM-side
SHA-256, so only digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pubsheets.functions.text import last_segment
from pubsheets.operators import sheets
from pubsheets.session import stage_table
from pubsheets.sources.workbooks import decode_workbooks
from pubsheets.specs import PRESETS, preset


def decoded(files: DataFrame, specs=PRESETS) -> DataFrame:
    """Decode (path, content) files into sheet rows and cut the lineage."""
    return stage_table(decode_workbooks(files, specs), "sheet_rows")


def files_named(landed: DataFrame, workbooks: list[str]) -> DataFrame:
    return landed.filter(last_segment("path").isin(workbooks))


def check_sheets(rows: DataFrame, specs=PRESETS) -> DataFrame:
    """Status of every (dataset, file) before anything is written."""
    st = sheets.load_status(rows, specs, with_counts=False)
    return st.select("dataset", "path", "status", "missing_columns")


def quarantine_bad_files(landed: DataFrame, rows: DataFrame, specs=PRESETS) -> DataFrame:
    """Landed files that some preset cannot load, with the sorted reasons."""
    books = sorted({s.workbook for s in specs})
    meta = landed.select("path", "source", "version")
    bad = check_sheets(rows, specs).filter(F.col("status") != "ok")
    reasons = bad.groupBy("path").agg(F.array_sort(F.collect_set("status")).alias("reasons"))
    known = meta.join(reasons, "path", "inner")
    unknown = meta.filter(~last_segment("path").isin(books)).select(
        "path", "source", "version", F.array(F.lit("unknown_workbook")).alias("reasons")
    )
    return known.select("path", "source", "version", "reasons").unionByName(unknown)


def history(landed: DataFrame, rows: DataFrame, dataset: str = "licensed_products") -> DataFrame:
    """A dataset built from every landed version, tagged with its file's metadata."""
    spec = preset(dataset)
    cl = sheets.cleaned_rows(rows, (spec,))
    d = sheets.dataset_frame(cl, spec)
    meta = landed.select("path", "source", "version", "landed_at")
    j = d.join(meta, "path", "inner")
    return j.select("source", "version", "landed_at", "path", "row_index", *spec.output_columns)


def barcode_timeline(hist: DataFrame) -> DataFrame:
    b = hist.filter(F.col("barkod").isNotNull())
    return b.groupBy("source", "barkod").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.countDistinct("path").alias("n_files"),
    )


def snapshot_row_counts(landed: DataFrame, rows: DataFrame, specs=PRESETS) -> DataFrame:
    st = sheets.load_status(rows, specs).filter(F.col("status") == "ok")
    meta = landed.select("path", "source", "landed_at")
    j = st.join(meta, "path", "inner")
    w = Window.partitionBy("source", "dataset").orderBy("landed_at", "path")
    prev = F.lag("row_count").over(w)
    j = j.withColumn("previous_row_count", prev)
    return j.select(
        "dataset",
        "path",
        "source",
        "landed_at",
        "row_count",
        "previous_row_count",
        (F.col("row_count") - F.col("previous_row_count")).alias("delta"),
    )


def snapshot_diff(landed: DataFrame, rows: DataFrame) -> DataFrame:
    """Barcodes added or removed between consecutive loadable licensed-product files."""
    spec = preset("licensed_products")
    st = sheets.load_status(rows, (spec,), with_counts=False).filter(F.col("status") == "ok")
    files = st.select("path").join(landed.select("path", "source", "landed_at"), "path")
    w = Window.partitionBy("source").orderBy("landed_at", "path")
    files = files.select("source", "path", F.lag("path").over(w).alias("previous_path"), F.lead("path").over(w).alias("next_path"))
    codes = sheets.dataset_frame(sheets.cleaned_rows(rows, (spec,)), spec).filter(F.col("barkod").isNotNull())
    codes = codes.select("path", "barkod").distinct().join(files, "path")
    # Each barcode counts for its own file and against the next, so one grouping compares both.
    sides = F.inline(F.array(
        F.struct(F.col("path").alias("to"), F.col("previous_path").alias("since"), F.lit(1).alias("n")),
        F.struct(F.col("next_path").alias("to"), F.col("path").alias("since"), F.lit(-1).alias("n"))))
    counted = codes.select("source", "barkod", sides).filter(F.col("to").isNotNull() & F.col("since").isNotNull())
    changed = counted.groupBy("source", "to", "since", "barkod").agg(F.sum("n").alias("n")).filter(F.col("n") != 0)
    return changed.select("source", F.col("to").alias("path"), F.col("since").alias("previous_path"), "barkod",
                          F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"))


def _digests(landed: DataFrame) -> DataFrame:
    return landed.select(
        "path", "source", "version", "landed_at", F.sha2(F.col("content"), 256).alias("digest")
    )


def same_content_new_name(landed: DataFrame) -> DataFrame:
    """Files repeating an earlier file's bytes (same source) under another version."""
    d = _digests(landed)
    w_all = Window.partitionBy("source", "digest")
    order = F.struct("landed_at", "path")
    d = d.withColumn("first", F.min_by(F.struct("path", "version", "landed_at"), order).over(w_all))
    d = d.withColumn(
        "first_other",
        F.min_by(
            F.struct("path", "version", "landed_at"),
            F.when(F.col("version") != F.col("first.version"), order),
        ).over(w_all),
    )
    me = F.struct(F.col("landed_at"), F.col("path"))
    fo = F.struct(F.col("first_other.landed_at"), F.col("first_other.path"))
    earlier = (
        F.when(F.col("version") != F.col("first.version"), F.col("first"))
        .when(F.col("first_other").isNotNull() & (fo < me), F.col("first_other"))
    )
    r = d.withColumn("earlier", earlier).filter(F.col("earlier").isNotNull())
    return r.select(
        "source",
        "path",
        "version",
        F.col("earlier.path").alias("earlier_path"),
        F.col("earlier.version").alias("earlier_version"),
    )


def same_name_new_content(landed: DataFrame) -> DataFrame:
    d = _digests(landed)
    g = d.groupBy("source", "version").agg(
        F.count(F.lit(1)).alias("n_files"), F.countDistinct("digest").alias("n_contents")
    )
    return g.filter(F.col("n_contents") > 1)
