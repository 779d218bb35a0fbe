"""Spec-driven cleaning of decoded sheet rows.

Input is a ``sheet_rows`` table (path, sheet, row_index, error, cells), one
row per sheet row of many workbooks. Cleaning a preset is:

1. find the header row of each file (``row_index = header_row``),
2. normalise its cells (trim WS, upper-case) and bind each spec header to the
   first column carrying it, flagging different texts that collide,
3. take body rows (``row_index > header_row``) and pick the bound cells,
4. null empty/error cells and missing-value tokens, drop rows whose mapped
   values are all NULL, then trim the survivors.

Header handling runs on one row per file with array functions. Body rows meet the
per-file header table in a plain join: adaptive execution broadcasts the header
table if its measured size allows, and splits large workbooks if not. All six
presets are cleaned in one pass over the input; each dataset is a projection of that
"long" result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubsheets.functions.cells import cell_value
from pubsheets.functions.text import header_name, last_segment, spec_header, trim_ws
from pubsheets.sources.tables import local_table
from pubsheets.specs import PRESETS, DatasetSpec

PRESET_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType(), False),
        T.StructField("workbook", T.StringType(), False),
        T.StructField("p_sheet", T.StringType(), False),
        T.StructField("header_row", T.LongType(), False),
        T.StructField("headers", T.ArrayType(T.StringType(), False), False),
        T.StructField("spec_names", T.ArrayType(T.StringType(), False), False),
        T.StructField("columns", T.ArrayType(T.StringType(), False), False),
        T.StructField("forced", T.ArrayType(T.BooleanType(), False), False),
    ]
)


def presets_frame(spark: SparkSession, specs=PRESETS, fold: bool = False) -> DataFrame:
    """The specs as a tiny table (one row per dataset)."""
    rows = [
        (
            s.name,
            s.workbook,
            s.sheet,
            s.header_row,
            s.headers,
            [spec_header(h, fold) for h in s.headers],
            s.output_columns,
            [s.is_forced(c) for c in s.output_columns],
        )
        for s in specs
    ]
    return local_table(spark, rows, PRESET_SCHEMA)


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def _tag(rows: DataFrame, specs, fold: bool = False, by_sheet: bool = True) -> DataFrame:
    """Attach the spec of each row's workbook (and sheet) by a broadcast join.

    The spec table has one row per spec, a bound known on the driver.
    """
    p = presets_frame(_spark(rows), specs, fold)
    cond = last_segment(rows["path"]) == p["workbook"]
    if by_sheet:
        cond = cond & (rows["sheet"] == p["p_sheet"])
    return rows.join(F.broadcast(p), cond, "inner")


def _sheet_filter(rows: DataFrame, specs) -> DataFrame:
    sheets = sorted({s.sheet for s in specs})
    return rows.filter(F.col("error").isNull() & F.col("sheet").isin(sheets))


# ---------------------------------------------------------------------------
# Header rows
# ---------------------------------------------------------------------------


def header_rows(sheet_rows: DataFrame, specs=PRESETS, fold: bool = False) -> DataFrame:
    """One row per (dataset, path): the preset sheet's header row cells."""
    hdr = sorted({s.header_row for s in specs})
    rows = _sheet_filter(sheet_rows, specs).filter(F.col("row_index").isin(hdr))
    rows = rows.select("path", "sheet", "row_index", "cells")
    tagged = _tag(rows, specs, fold).filter(F.col("row_index") == F.col("header_row"))
    return tagged.select(
        "dataset", "path", "sheet", "header_row", "headers", "spec_names", "columns",
        "forced", "cells",
    )


def normalized_header_cells(sheet_rows: DataFrame, specs=PRESETS, fold: bool = False) -> DataFrame:
    """One row per present header cell with its normalised name and matched column.

    A cell whose raw text repeats an earlier cell's raw text in the same row
    matches nothing (the first column wins).
    """
    h = header_rows(sheet_rows, specs, fold)
    h = h.withColumn("raws", F.transform("cells", lambda c: c["text"]))
    cells = h.select(
        "dataset", "path", "sheet", "spec_names", "columns", "raws",
        F.posexplode("cells").alias("col", "cell"),
    ).filter(F.col("cell").isNotNull())
    name = header_name(F.col("cell.text"), fold)
    first = (F.array_position("raws", F.col("cell.text")) - 1) == F.col("col")
    idx = F.array_position("spec_names", name)
    matched = F.when(first & (idx > 0), F.element_at("columns", idx.cast("int")))
    return cells.select(
        "dataset",
        "path",
        "sheet",
        F.col("col").cast("int").alias("col"),
        F.col("cell.text").alias("raw"),
        name.alias("name"),
        matched.alias("matched"),
    )


def header_bindings(sheet_rows: DataFrame, specs=PRESETS, fold: bool = False) -> DataFrame:
    """Per (dataset, path): position of each spec column and collision flags.

    ``positions[i]`` is the 0-based column of the first header cell whose
    normalised name equals spec header i (NULL if none); ``collisions[i]`` is
    true when different raw texts normalise to it.
    """
    h = header_rows(sheet_rows, specs, fold)
    named = F.transform(
        "cells",
        lambda c: F.struct(
            header_name(c["text"], fold).alias("name"), c["text"].alias("raw")
        ),
    )
    h = h.withColumn("named", named).withColumn(
        "names", F.transform("named", lambda z: z["name"])
    )
    positions = F.transform(
        "spec_names",
        lambda s: F.nullif(F.array_position("names", s), F.lit(0)).cast("int") - 1,
    )
    # A header row without cells has no collisions (size of a NULL array is NULL).
    collisions = F.transform(
        "spec_names",
        lambda s: F.coalesce(
            F.size(
                F.array_distinct(
                    F.transform(
                        F.filter("named", lambda z: z["name"] == s), lambda z: z["raw"]
                    )
                )
            )
            > 1,
            F.lit(False),
        ),
    )
    h = h.withColumn("positions", positions).withColumn("collisions", collisions)
    missing = F.filter(
        F.zip_with("headers", "positions", lambda hd, p: F.when(p.isNull(), hd)),
        lambda x: x.isNotNull(),
    )
    return h.select(
        "dataset",
        "path",
        "sheet",
        "header_row",
        "columns",
        "headers",
        "forced",
        "positions",
        "collisions",
        F.exists("positions", lambda p: p.isNotNull()).alias("has_match"),
        F.exists("collisions", lambda c: c).alias("collision"),
        missing.alias("missing_columns"),
    )


def loadable_bindings(bindings: DataFrame) -> DataFrame:
    """Files whose header binds at least one column without a collision."""
    return bindings.filter(F.col("has_match") & ~F.col("collision")).select(
        "dataset", "path", "positions", "columns", "forced"
    )


# ---------------------------------------------------------------------------
# Body rows
# ---------------------------------------------------------------------------


def body_rows(sheet_rows: DataFrame, specs=PRESETS) -> DataFrame:
    """Rows below each preset sheet's header row, tagged with their dataset."""
    low = min(s.header_row for s in specs)
    rows = _sheet_filter(sheet_rows, specs).filter(F.col("row_index") > low)
    rows = rows.select("path", "sheet", "row_index", "cells")
    tagged = _tag(rows, specs).filter(F.col("row_index") > F.col("header_row"))
    return tagged.select("dataset", "path", "row_index", "cells")


def bound_rows(sheet_rows: DataFrame, specs=PRESETS, bindings: DataFrame | None = None) -> DataFrame:
    """Body rows of loadable files with their mapped cells, before any filter.

    ``raw_values`` are the values after missing-value nulling and before
    trimming; ``kinds`` the kinds of the source cells.
    """
    if bindings is None:
        bindings = header_bindings(sheet_rows, specs)
    return pick_cells(body_rows(sheet_rows, specs), bindings)


def pick_cells(body: DataFrame, bindings: DataFrame) -> DataFrame:
    """``bound_rows`` for body rows that are already tagged with their dataset."""
    joined = body.join(loadable_bindings(bindings), ["dataset", "path"])
    picked = F.transform("positions", lambda p: F.get(F.col("cells"), p))
    return joined.select(
        "dataset",
        "path",
        "row_index",
        "columns",
        "forced",
        F.transform(picked, cell_value).alias("raw_values"),
        F.transform(picked, lambda c: c["kind"]).alias("kinds"),
    )


def cleaned_rows(sheet_rows: DataFrame, specs=PRESETS, bindings: DataFrame | None = None) -> DataFrame:
    """All six datasets in long form: one row per kept body row.

    Columns: dataset, path, row_index, columns, forced, raw_values (untrimmed),
    values (trimmed), kinds.
    """
    return keep_filled(bound_rows(sheet_rows, specs, bindings))


def keep_filled(bound: DataFrame) -> DataFrame:
    """Bound rows with some value, and their values trimmed."""
    b = bound.filter(F.exists("raw_values", lambda v: v.isNotNull()))
    return b.withColumn("values", F.transform("raw_values", trim_ws))


def dropped_rows(sheet_rows: DataFrame, specs=PRESETS) -> DataFrame:
    """Body rows of loadable files that cleaning removes (all mapped values NULL)."""
    b = bound_rows(sheet_rows, specs)
    return b.filter(~F.exists("raw_values", lambda v: v.isNotNull())).select(
        "dataset", "path", "row_index"
    )


def dataset_frame(cleaned: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Project one dataset out of the long form, with named columns."""
    d = cleaned.filter(F.col("dataset") == spec.name)
    cols = [F.col("values")[i].alias(c) for i, c in enumerate(spec.output_columns)]
    return d.select("path", "row_index", *cols)


def clean_dataset(sheet_rows: DataFrame, spec: DatasetSpec) -> DataFrame:
    """One clean dataset from decoded sheet rows: path, row_index, mapped columns."""
    return dataset_frame(cleaned_rows(sheet_rows, (spec,)), spec)


# ---------------------------------------------------------------------------
# File status
# ---------------------------------------------------------------------------


def file_checks(sheet_rows: DataFrame, specs=PRESETS) -> DataFrame:
    """Per (dataset, path) flags from markers and rows of the preset's sheet.

    One aggregation keyed by file with map-side partial aggregation, so a
    file holding a large share of all rows costs no more than any other.
    """
    rows = sheet_rows.select("path", "sheet", "row_index", "error")
    tagged = _tag(rows, specs, by_sheet=False)
    on_sheet = F.col("sheet") == F.col("p_sheet")
    return tagged.groupBy("dataset", "path").agg(
        F.coalesce(F.bool_or(F.col("error") == "corrupt_file"), F.lit(False)).alias("corrupt"),
        F.coalesce(
            F.bool_or(on_sheet & (F.col("error") == "missing_sheet")), F.lit(False)
        ).alias("missing_marker"),
        F.coalesce(
            F.bool_or(on_sheet & F.coalesce(F.col("error") != "missing_sheet", F.lit(True))),
            F.lit(False),
        ).alias("has_sheet"),
        F.coalesce(
            F.bool_or(on_sheet & (F.col("error") == "empty_sheet")), F.lit(False)
        ).alias("empty"),
    )


def status_expr(corrupt, missing_sheet, empty, has_header, collision, has_match) -> Column:
    """Load status of one (dataset, file) from its check flags."""
    return (
        F.when(corrupt, "error")
        .when(missing_sheet, "missing_sheet")
        .when(empty | ~has_header, "no_columns")
        .when(collision, "error")
        .when(~has_match, "no_columns")
        .otherwise("ok")
    )


def load_status(
    sheet_rows: DataFrame,
    specs=PRESETS,
    cleaned: DataFrame | None = None,
    with_counts: bool = True,
    bindings: DataFrame | None = None,
) -> DataFrame:
    """Per (dataset, path): status, success, missing_columns, row_count.

    status is 'error' (corrupt file or header collision), 'missing_sheet',
    'no_columns' (empty sheet, no header row, no mapped header) or 'ok'.
    missing_columns and row_count are set for ok rows only (row_count only
    when ``with_counts``; validation before a write does not need it).
    ``bindings`` may pass header bindings already computed from ``sheet_rows``.
    """
    if bindings is None:
        bindings = header_bindings(sheet_rows, specs)
    checks = file_checks(sheet_rows, specs)
    b = bindings.select("dataset", "path", "has_match", "collision", "missing_columns")
    j = checks.join(b, ["dataset", "path"], "left")
    if with_counts:
        if cleaned is None:
            cleaned = cleaned_rows(sheet_rows, specs, bindings)
        counts = cleaned.groupBy("dataset", "path").agg(F.count(F.lit(1)).alias("n"))
        j = j.join(counts, ["dataset", "path"], "left")
    else:
        j = j.withColumn("n", F.lit(None).cast("bigint"))
    status = status_expr(
        F.col("corrupt"),
        F.col("missing_marker") | ~F.col("has_sheet"),
        F.col("empty"),
        F.col("has_match").isNotNull(),
        F.coalesce(F.col("collision"), F.lit(False)),
        F.coalesce(F.col("has_match"), F.lit(False)),
    )
    j = j.withColumn("status", status)
    ok = F.col("status") == "ok"
    return j.select(
        "dataset",
        "path",
        "status",
        ok.alias("success"),
        F.when(ok, F.col("missing_columns")).alias("missing_columns"),
        F.when(ok & F.lit(with_counts), F.coalesce(F.col("n"), F.lit(0)))
        .cast("bigint")
        .alias("row_count"),
    )


def load_summary(status: DataFrame) -> DataFrame:
    """One-row verdict over load status rows (true when there are none)."""
    s = F.col("status")
    return status.agg(
        F.coalesce(F.bool_and("success"), F.lit(True)).alias("all_successful"),
        F.count(F.when(s == "ok", 1)).alias("n_ok"),
        F.count(F.when(s == "missing_sheet", 1)).alias("n_missing_sheet"),
        F.count(F.when(s == "no_columns", 1)).alias("n_no_columns"),
        F.count(F.when(s == "error", 1)).alias("n_error"),
        F.coalesce(F.sum(F.when(s == "ok", F.col("row_count"))), F.lit(0))
        .cast("bigint")
        .alias("rows_written"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
