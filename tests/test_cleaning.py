"""Spec-driven cleaning of sheet rows: header binding, nulling, dropping, trimming, status."""

import pytest

from helpers import assert_same
from pubsheets.operators import archive, sheets
from pubsheets.operators.frames import clean_table
from pubsheets.specs import preset

SCHEMA = "path string, sheet string, row_index long, error string, cells array<struct<kind:string,text:string>>"
LIC = "/a/2024/1/ruhsatli_ilaclar_listesi.xlsx"
SHEET = "RUHSATLI ÜRÜNLER LİSTESİ"


def s(text):
    return {"kind": "string", "text": text}


def n(text, kind="int"):
    return {"kind": kind, "text": text}


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def licensed(spark, header, body, path=LIC, sheet=SHEET):
    rows = [(path, sheet, 0, None, [s("Title")]), (path, sheet, 5, None, header)]
    rows += [(path, sheet, 6 + i, None, cells) for i, cells in enumerate(body)]
    return frame(spark, rows)


def test_values_nulls_and_trimming(spark):
    header = [s(" barkod "), s("ÜRÜN ADI"), s("NOT MAPPED"), s("RUHSAT NUMARASI"), s("ETKİN MADDE")]
    body = [
        [n("8690000000017"), s(" Aspirin\n"), s("x"), n("20.0", "float"), s(" a ")],
        [None, None, s("only unmapped")],
        [s("0012"), s("  ")],
        [s("NA"), s(" NA "), None, {"kind": "error", "text": "#N/A"}],
        [s("0012"), s("  ")],
    ]
    df = sheets.clean_dataset(licensed(spark, header, body), preset("licensed_products"))
    got = sorted(df.collect(), key=lambda r: r["row_index"])
    assert [r["row_index"] for r in got] == [6, 8, 9, 10]
    first = got[0]
    assert (first["barkod"], first["urun_adi"], first["ruhsat_no"], first["etkin_madde"]) == (
        "8690000000017", "Aspirin", "20", "a")
    assert first["atc_kodu"] is None
    assert (got[1]["barkod"], got[1]["urun_adi"]) == ("0012", "")
    assert (got[2]["barkod"], got[2]["urun_adi"], got[2]["ruhsat_no"]) == (None, "NA", None)
    assert got[3].asDict() | {"row_index": 8} == got[1].asDict()


def test_dropped_rows_complement_kept_rows(spark):
    header = [s("BARKOD")]
    body = [[s("1")], [None, s("u")], [s("")], [s(" ")], [{"kind": "error", "text": "#REF!"}]]
    rows = licensed(spark, header, body)
    kept = {r["row_index"] for r in sheets.clean_dataset(rows, preset("licensed_products")).collect()}
    dropped = {r["row_index"] for r in sheets.dropped_rows(rows).collect()}
    assert kept == {6, 9} and dropped == {7, 8, 10}


def test_turkish_i_needs_folding(spark):
    rows = licensed(spark, [s("Etkin Madde"), s("BARKOD")], [[s("x"), s("1")]])
    st = sheets.load_status(rows, (preset("licensed_products"),)).collect()[0]
    assert st["status"] == "ok" and "ETKİN MADDE" in st["missing_columns"]
    folded = sheets.header_bindings(rows, (preset("licensed_products"),), fold=True).collect()[0]
    assert folded["positions"][2] == 0


def test_duplicate_and_colliding_headers(spark):
    dup = licensed(spark, [s("BARKOD"), s("BARKOD")], [[s("1"), s("2")]])
    r = sheets.clean_dataset(dup, preset("licensed_products")).collect()
    assert [x["barkod"] for x in r] == ["1"]
    col = licensed(spark, [s("BARKOD"), s("Barkod")], [[s("1"), s("2")]])
    assert sheets.clean_dataset(col, preset("licensed_products")).count() == 0
    st = sheets.load_status(col, (preset("licensed_products"),)).collect()[0]
    assert (st["status"], st["success"], st["row_count"]) == ("error", False, None)
    pos = archive.header_positions(col, (preset("licensed_products"),)).collect()
    assert [p["collision"] for p in pos if p["column"] == "barkod"] == [True]


def test_statuses_for_markers(spark):
    spec = (preset("licensed_products"),)
    rows = frame(spark, [
        ("/x/1/ruhsatli_ilaclar_listesi.xlsx", None, None, "corrupt_file", None),
        ("/x/2/ruhsatli_ilaclar_listesi.xlsx", "OTHER", 0, None, [s("a")]),
        ("/x/3/ruhsatli_ilaclar_listesi.xlsx", SHEET, None, "empty_sheet", None),
        ("/x/4/ruhsatli_ilaclar_listesi.xlsx", SHEET, 2, None, [s("BARKOD")]),
        ("/x/5/ruhsatli_ilaclar_listesi.xlsx", SHEET, 5, None, [s("WHAT")]),
        ("/x/6/ruhsatli_ilaclar_listesi.xlsx", SHEET, 5, None, [s("BARKOD")]),
        ("/x/7/ruhsatli_ilaclar_listesi.xlsx", SHEET, None, "missing_sheet", None),
        ("/x/8/other.xlsx", "S", 0, None, [s("a")]),
    ])
    got = {r["path"].split("/")[2]: (r["status"], r["row_count"]) for r in
           sheets.load_status(rows, spec).collect()}
    assert got == {
        "1": ("error", None), "2": ("missing_sheet", None), "3": ("no_columns", None),
        "4": ("no_columns", None), "5": ("no_columns", None), "6": ("ok", 0),
        "7": ("missing_sheet", None),
    }
    summary = sheets.load_summary(sheets.load_status(rows, spec)).collect()[0]
    assert (summary["all_successful"], summary["n_ok"], summary["n_error"], summary["rows_written"]) == (
        False, 1, 1, 0)


def test_summary_of_nothing_is_success(spark):
    empty = frame(spark, [])
    r = sheets.load_summary(sheets.load_status(empty)).collect()
    assert len(r) == 1 and r[0]["all_successful"] is True and r[0]["rows_written"] == 0


def test_clean_table_on_named_columns(spark):
    df = spark.createDataFrame(
        [(1, None, None, None, "x"), (2, "  ", None, None, "x"), (3, " a\n", " b", "1.00", "x")],
        "k long, ` İlaç Adı ` string, `FİRMA ADI` string, `GERÇEK KAYNAK FİYAT` string, NOTE string",
    )
    out = clean_table(df, preset("prices"), keep=("k",)).collect()
    assert [tuple(r) for r in out] == [(2, "", None, None), (3, "a", "b", "1.00")]
    with pytest.raises(ValueError):
        clean_table(df.select("k", "NOTE"), preset("prices"), keep=("k",))


def test_infer_types_rules(spark):
    header = [s("ETKİN MADDE"), s("KODU")]
    path = "/a/1/etkin_madde_listesi.xlsx"
    rows = [(path, "Sheet1", 5, None, header)]
    body = [[s("a"), s("007")], [s("b"), n("8")], [s("c"), None]]
    rows += [(path, "Sheet1", 6 + i, None, c) for i, c in enumerate(body)]
    cl = sheets.cleaned_rows(frame(spark, rows), (preset("active_ingredients"),))
    t = {r["column"]: (r["type"], r["n_values"]) for r in
         archive.infer_types(cl, (preset("active_ingredients"),)).collect()}
    assert t == {"etkin_madde_adi": ("STRING", 3), "basvuru_dosyasi_sayisi": ("BIGINT", 2)}


def test_archive_datasets_partition_body_rows(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/sheet_rows.parquet")
    st = sheets.load_status(rows)
    ok = {(r["dataset"], r["path"]) for r in st.filter("status = 'ok'").collect()}
    kept = [(r["dataset"], r["path"], r["row_index"]) for r in
            sheets.cleaned_rows(rows).select("dataset", "path", "row_index").collect()]
    dropped = [tuple(r) for r in sheets.dropped_rows(rows).collect()]
    body = []
    from pubsheets.specs import PRESETS
    for spec in PRESETS:
        b = sheets.body_rows(rows, (spec,)).collect()
        body += [(r["dataset"], r["path"], r["row_index"]) for r in b if (r["dataset"], r["path"]) in ok]
    assert_same(kept + dropped, body)
