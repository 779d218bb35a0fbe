"""Reports over the decoded archive and its cleaned datasets.

Cell-level reports explode only the rows they need (header rows, or the
mapped cells of kept rows) and aggregate with map-side partial aggregation,
so one huge workbook or one frequent value is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pubsheets.functions.text import header_name, spec_header
from pubsheets.operators import sheets
from pubsheets.sources.tables import local_table
from pubsheets.specs import NA_TOKENS, PRESETS, preset


def cleaned_cells(cleaned: DataFrame) -> DataFrame:
    """Kept rows exploded to one row per mapped column value."""
    z = F.arrays_zip(
        F.col("columns").alias("column"),
        F.col("forced").alias("forced"),
        F.col("raw_values").alias("before"),
        F.col("values").alias("value"),
        F.col("kinds").alias("kind"),
    )
    ex = cleaned.select("dataset", "path", "row_index", F.inline(z))
    return ex


def bind_header(sheet_rows: DataFrame, specs=PRESETS) -> DataFrame:
    """Every present body cell paired with its column's raw header text."""
    h = sheets.header_rows(sheet_rows, specs).select(
        "dataset", "path", "sheet", F.transform("cells", lambda c: c["text"]).alias("htexts")
    )
    body = sheets.body_rows(sheet_rows, specs)
    j = body.join(h, ["dataset", "path"])
    ex = j.select(
        "path", "sheet", "row_index", "htexts", F.posexplode("cells").alias("col", "cell")
    ).filter(F.col("cell").isNotNull())
    return ex.select(
        "path",
        "sheet",
        "row_index",
        F.col("col").cast("int").alias("col"),
        F.get(F.col("htexts"), F.col("col")).alias("header"),
        F.col("cell.kind").alias("kind"),
        F.col("cell.text").alias("text"),
    )


def nullify_tokens(sheet_rows: DataFrame) -> DataFrame:
    """Present cells that read as missing: error cells and exact NA tokens."""
    r = sheet_rows.filter(F.col("error").isNull() & F.col("cells").isNotNull())
    r = r.filter(
        F.exists(
            "cells",
            lambda c: (c["kind"] == "error")
            | ((c["kind"] == "string") & c["text"].isin(list(NA_TOKENS))),
        )
    )
    ex = r.select("path", "sheet", "row_index", F.posexplode("cells").alias("col", "cell"))
    ex = ex.filter(
        (F.col("cell.kind") == "error")
        | ((F.col("cell.kind") == "string") & F.col("cell.text").isin(list(NA_TOKENS)))
    )
    return ex.select(
        "path",
        "sheet",
        "row_index",
        F.col("col").cast("int").alias("col"),
        F.col("cell.kind").alias("kind"),
        F.col("cell.text").alias("text"),
    )


def trim_text(cleaned: DataFrame) -> DataFrame:
    """Kept values that trimming changed, before and after."""
    c = cleaned_cells(cleaned).filter(F.col("before") != F.col("value"))
    return c.select(
        "dataset", "path", "row_index", "column", "before", F.col("value").alias("after")
    )


# Columns that hold codes: digits to be kept as they are, not quantities.
CODE_COLUMNS = ("barkod", "ruhsat_no")


def force_text(cleaned: DataFrame) -> DataFrame:
    """Barcodes and licence numbers that came from numeric cells, as exact digit text."""
    c = cleaned_cells(cleaned).filter(
        F.col("column").isin(*CODE_COLUMNS) & F.col("forced") & F.col("kind").isin("int", "float") & F.col("value").isNotNull()
    )
    return c.select("dataset", "path", "row_index", "column", "value")


_INT_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def infer_types(cleaned: DataFrame, specs=PRESETS) -> DataFrame:
    """One type per (dataset, column) from all kept values and their cell kinds."""
    spark = cleaned.sparkSession
    c = cleaned_cells(cleaned).filter(F.col("value").isNotNull())
    v, k = F.col("value"), F.col("kind")
    is_int = v.rlike(_INT_TEXT) & F.expr("try_cast(value AS BIGINT)").isNotNull()
    is_num = k.isin("int", "float") | v.rlike(_DECIMAL_TEXT)
    agg = c.groupBy("dataset", "column").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.bool_and(is_int).alias("all_int"),
        F.bool_and(is_num).alias("all_num"),
        F.bool_and(k == "bool").alias("all_bool"),
        F.bool_and(k == "datetime").alias("all_dt"),
    )
    cols = local_table(spark, 
        [(s.name, col, s.is_forced(col), i) for s in specs for i, col in enumerate(s.output_columns)],
        "dataset string, column string, forced boolean, ord int",
    )
    j = cols.join(agg, ["dataset", "column"], "left")
    n = F.coalesce(F.col("n_values"), F.lit(0))
    t = (
        F.when(F.col("forced") | (n == 0), "STRING")
        .when(F.col("all_int"), "BIGINT")
        .when(F.col("all_num"), "DOUBLE")
        .when(F.col("all_bool"), "BOOLEAN")
        .when(F.col("all_dt"), "TIMESTAMP_NTZ")
        .otherwise("STRING")
    )
    return j.select("dataset", "column", t.alias("type"), n.cast("bigint").alias("n_values"))


def mixed_as_null(cleaned: DataFrame, dataset: str = "licensed_products") -> DataFrame:
    """The dataset with non-text cells nulled in text columns that mix kinds."""
    spec = preset(dataset)
    mine = cleaned.filter(F.col("dataset") == dataset)
    types = infer_types(mine, (spec,))
    c = cleaned_cells(mine).filter(F.col("value").isNotNull())
    kinds = c.groupBy("column").agg(
        F.bool_or(F.col("kind") == "string").alias("has_text"),
        F.bool_or(F.col("kind") != "string").alias("has_other"),
    )
    flags = types.join(kinds, "column", "left").select(
        "column",
        (
            (F.col("type") == "STRING")
            & F.coalesce(F.col("has_text"), F.lit(False))
            & F.coalesce(F.col("has_other"), F.lit(False))
        ).alias("mixed"),
    )
    # One flag per output column of one spec: a few rows, collected as schema.
    mixed = {r["column"] for r in flags.collect() if r["mixed"] and not spec.is_forced(r["column"])}
    out = []
    for i, col in enumerate(spec.output_columns):
        v = F.col("values")[i]
        if col in mixed:
            v = F.when(F.col("kinds")[i] == "string", v)
        out.append(v.alias(col))
    return mine.select("path", "row_index", *out)


def typed_dataset(cleaned: DataFrame, dataset: str) -> DataFrame:
    """A dataset with each column cast to its inferred type."""
    spec = preset(dataset)
    mine = cleaned.filter(F.col("dataset") == dataset)
    types = {r["column"]: r["type"] for r in infer_types(mine, (spec,)).collect()}
    out = []
    for i, col in enumerate(spec.output_columns):
        v = F.col("values")[i]
        t = types.get(col, "STRING")
        if t == "BIGINT":
            v = F.expr(f"try_cast(values[{i}] AS BIGINT)")
        elif t == "DOUBLE":
            v = F.expr(f"try_cast(values[{i}] AS DOUBLE)")
        elif t == "BOOLEAN":
            v = F.expr(f"try_cast(values[{i}] AS BOOLEAN)")
        elif t == "TIMESTAMP_NTZ":
            v = F.expr(f"try_to_timestamp(values[{i}])").cast("timestamp_ntz")
        out.append(v.alias(col))
    return mine.select("path", "row_index", *out)


def json_value(c: str, dtype: str):
    """A column encoded for JSON Lines: epoch-ms times, 10-decimal floats, NaN as null."""
    col = F.col(c)
    if dtype == "timestamp_ntz":
        return F.expr(f"timestampdiff(MILLISECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{c}`)")
    if dtype == "double":
        return F.round(F.nanvl(col, F.lit(None).cast("double")), 10)
    return col


def typed_jsonl_lines(typed: DataFrame, columns: list[str]) -> DataFrame:
    types = dict(typed.dtypes)
    body = F.struct(*[json_value(c, types[c]).alias(c) for c in columns])
    line = F.to_json(body, {"ignoreNullFields": "false"})
    return typed.select("path", "row_index", line.alias("line"))


def sheet_inventory(sheet_rows: DataFrame) -> DataFrame:
    ok = F.col("error").isNull()
    return sheet_rows.groupBy("path", "sheet").agg(
        F.count(F.when(ok, 1)).alias("n_rows"),
        F.min(F.when(ok, F.col("row_index"))).alias("min_row_index"),
        F.max(F.when(ok, F.col("row_index"))).alias("max_row_index"),
        F.max(F.when(ok, F.size("cells"))).cast("int").alias("max_width"),
        F.max("error").alias("error"),
    )


def header_variants(sheet_rows: DataFrame, specs=PRESETS) -> DataFrame:
    """Raw spellings of each spec header (matched with I-folding) and whether
    default matching accepts them."""
    spark = sheet_rows.sparkSession
    cells = sheets.normalized_header_cells(sheet_rows, specs, fold=True)
    cols = local_table(spark, 
        [
            (s.name, col, spec_header(h, True), spec_header(h, False))
            for s in specs
            for h, col in s.columns
        ],
        "dataset string, column string, folded string, plain string",
    )
    j = cells.join(
        F.broadcast(cols),
        (cells["dataset"] == cols["dataset"]) & (cells["name"] == cols["folded"]),
        "inner",
    )
    default_name = header_name(F.col("raw"), False)
    g = j.groupBy(cells["dataset"], cols["column"], F.col("raw")).agg(
        F.countDistinct("path").alias("files"),
        F.bool_or(default_name == F.col("plain")).alias("matches_default"),
    )
    return g.select("dataset", "column", "raw", "files", "matches_default")


def header_positions(sheet_rows: DataFrame, specs=PRESETS) -> DataFrame:
    b = sheets.header_bindings(sheet_rows, specs)
    z = F.arrays_zip(
        F.col("columns").alias("column"),
        F.col("positions").alias("position"),
        F.col("collisions").alias("collision"),
    )
    return b.select("dataset", "path", F.inline(z)).select(
        "dataset", "path", "column", F.col("position").cast("int"), "collision"
    )


def dataset_columns(spark, specs=PRESETS) -> DataFrame:
    return local_table(spark, 
        [(s.name, col, h, i) for s in specs for i, (h, col) in enumerate(s.columns)],
        "dataset string, column string, header string, ord int",
    )


def column_fill_profile(cleaned: DataFrame, specs=PRESETS) -> DataFrame:
    spark = cleaned.sparkSession
    c = cleaned_cells(cleaned)
    g = c.groupBy("dataset", "column").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"),
        F.count(F.when(F.col("value") == "", 1)).alias("n_blank"),
        F.countDistinct("value").alias("n_distinct"),
    )
    j = dataset_columns(spark, specs).join(g, ["dataset", "column"], "left")
    def z(n):
        return F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)

    return j.select("dataset", "column", z("n_rows"), z("n_null"), z("n_blank"), z("n_distinct"))


def duplicate_rows(cleaned: DataFrame) -> DataFrame:
    """Groups of equal kept rows within one file (NULL equals NULL)."""
    g = cleaned.groupBy("dataset", "path", F.col("values")).agg(
        F.min("row_index").alias("first_row_index"), F.count(F.lit(1)).alias("copies")
    )
    return g.filter(F.col("copies") >= 2).select("dataset", "path", "first_row_index", "copies")


def missing_column_counts(status: DataFrame, specs=PRESETS) -> DataFrame:
    spark = status.sparkSession
    ok = status.filter(F.col("status") == "ok")
    files = ok.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_files"))
    miss = ok.select("dataset", F.explode("missing_columns").alias("header")).groupBy(
        "dataset", "header"
    ).agg(F.count(F.lit(1)).alias("n_missing"))
    cols = dataset_columns(spark, specs)
    j = cols.join(files, "dataset", "left").join(miss, ["dataset", "header"], "left")
    return j.select(
        "dataset",
        "column",
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"),
    )


def barcodes_in_both_lists(cleaned: DataFrame) -> DataFrame:
    def counts(name, out):
        d = sheets.dataset_frame(cleaned, preset(name)).filter(F.col("barkod").isNotNull())
        return d.groupBy("path", "barkod").agg(F.count(F.lit(1)).alias(out))

    return counts("active_erecete", "n_active").join(
        counts("inactive_erecete", "n_inactive"), ["path", "barkod"], "inner"
    )


def ingredient_index(cleaned: DataFrame) -> DataFrame:
    sources = [
        ("licensed_products", "etkin_madde", "in_licensed"),
        ("active_ingredients", "etkin_madde_adi", "in_active_list"),
        ("abroad_ingredients", "etkin_madde", "in_abroad"),
    ]
    parts = []
    for ds, col, out in sources:
        d = sheets.dataset_frame(cleaned, preset(ds)).select(F.col(col).alias("name"))
        d = d.filter(F.col("name").isNotNull())
        parts.append(
            d.select(
                "name",
                *[
                    (F.lit(1) if o == out else F.lit(0)).cast("bigint").alias(o)
                    for _, _, o in sources
                ],
            )
        )
    u = sheets.union_all(parts)
    return u.groupBy("name").agg(*[F.sum(o).cast("bigint").alias(o) for _, _, o in sources])


def top_ingredients(cleaned: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent active ingredients of licensed products (a top-k report)."""
    d = sheets.dataset_frame(cleaned, preset("licensed_products")).filter(
        F.col("etkin_madde").isNotNull()
    )
    g = d.groupBy("etkin_madde").agg(F.count(F.lit(1)).alias("n_rows"))
    # Code-point order for ties: compare the UTF-8 bytes.
    top = g.orderBy(F.col("n_rows").desc(), F.encode("etkin_madde", "UTF-8")).limit(n)
    w = Window.orderBy(F.col("n_rows").desc(), F.encode("etkin_madde", "UTF-8"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "etkin_madde", "n_rows")


def company_product_counts(cleaned: DataFrame) -> DataFrame:
    d = sheets.dataset_frame(cleaned, preset("licensed_products")).filter(
        F.col("ruhsat_sahibi_firma").isNotNull()
    )
    return d.groupBy("ruhsat_sahibi_firma").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("barkod").alias("n_barcodes")
    )


def approx_distinct_barcodes(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct barcodes per product dataset."""
    names = ["licensed_products", "active_erecete", "inactive_erecete"]
    spark = cleaned.sparkSession
    d = cleaned.filter(F.col("dataset").isin(names))
    pos = {n: preset(n).output_columns.index("barkod") for n in names}
    idx = F.when(F.col("dataset") == names[0], pos[names[0]])
    for n in names[1:]:
        idx = idx.when(F.col("dataset") == n, pos[n])
    b = d.select("dataset", F.get(F.col("values"), idx).alias("barkod"))
    g = b.groupBy("dataset").agg(F.approx_count_distinct("barkod", rsd).cast("double").alias("est"))
    all_names = local_table(spark, [(n,) for n in names], "dataset string")
    j = all_names.join(g, "dataset", "left")
    return j.select("dataset", F.coalesce("est", F.lit(0.0)).alias("distinct_estimate"))
