"""Write jobs: JSON Lines output, failure isolation, restartable ingestion."""

import json
import os

from pyspark.sql import functions as F

from pubsheets.operators import archive, sheets
from pubsheets.plans import jobs, storage
from pubsheets.sources.workbooks import decode_workbooks
from pubsheets.specs import preset
from xlsx_writer import workbook_bytes

LIC_SHEET = "RUHSATLI ÜRÜNLER LİSTESİ"


def lic_book(barcodes):
    rows = {0: ["Liste"], 5: ["BARKOD", "ÜRÜN ADI", "RUHSAT TARİHİ"]}
    for i, b in enumerate(barcodes):
        rows[6 + i] = [b, f" Ürün {i}\n", None]
    return workbook_bytes([(LIC_SHEET, rows)])


def files_frame(spark, files):
    return spark.createDataFrame(files, "path string, content binary")


def read_lines(folder):
    out = []
    for dirpath, _, names in os.walk(folder):
        for n in names:
            if n.endswith(".json"):
                with open(os.path.join(dirpath, n), encoding="utf-8") as f:
                    out += [json.loads(x) for x in f if x.strip()]
    return out


def test_clean_job_writes_explicit_nulls_and_keeps_failed_files(spark, tmp_dir):
    out = f"{tmp_dir}/out"
    a = "/land/a/ruhsatli_ilaclar_listesi.xlsx"
    b = "/land/b/ruhsatli_ilaclar_listesi.xlsx"
    st = jobs.run_clean_files(
        spark, files_frame(spark, [(a, lic_book(["8690000000017", "0012"])), (b, lic_book(["1"]))]),
        out, (preset("licensed_products"),))
    assert {r["path"]: r["status"] for r in st.collect()} == {a: "ok", b: "ok"}
    lines = read_lines(f"{out}/ruhsatli_urunler")
    assert len(lines) == 3
    assert all(set(x) == {"barkod", "urun_adi", "etkin_madde", "atc_kodu", "ruhsat_sahibi_firma",
                          "ruhsat_no", "ruhsat_tarihi"} for x in lines)
    assert {x["barkod"] for x in lines} == {"8690000000017", "0012", "1"}
    assert all(x["etkin_madde"] is None for x in lines)
    # Second run: file a is now corrupt, b changed. a keeps its earlier rows.
    st2 = jobs.run_clean_files(
        spark, files_frame(spark, [(a, b"broken"), (b, lic_book(["2", "3"]))]),
        out, (preset("licensed_products"),))
    assert {r["path"]: r["status"] for r in st2.collect()} == {a: "error", b: "ok"}
    assert sorted(x["barkod"] for x in read_lines(f"{out}/ruhsatli_urunler")) == [
        "0012", "2", "3", "8690000000017"]


def test_ingest_restart_adds_only_missing_files(spark, tmp_dir):
    table = f"{tmp_dir}/rows"
    one = [("/l/1/ruhsatli_ilaclar_listesi.xlsx", lic_book(["1"]))]
    two = one + [("/l/2/ruhsatli_ilaclar_listesi.xlsx", lic_book(["2", "3"])),
                 ("/l/3/x.xlsx", b"junk")]
    first = jobs.run_ingest(spark, files_frame(spark, one), table)
    n1 = first.count()
    second = jobs.run_ingest(spark, files_frame(spark, two), table)
    third = jobs.run_ingest(spark, files_frame(spark, two), table)
    assert n1 == 3
    assert second.count() == n1 + 4 + 1
    assert third.count() == second.count()
    assert [n for n, _ in storage.committed(spark, table, "batch")] == [0, 1, 2]
    markers = second.filter(F.col("error").isNotNull()).collect()
    assert [(m["path"], m["error"]) for m in markers] == [("/l/3/x.xlsx", "corrupt_file")]


def test_jsonl_round_trip_keeps_rows(spark, sf001):
    q = jobs.jsonl_round_trip(spark, sf001)
    spec = preset("licensed_products")
    d = sheets.clean_dataset(spark.read.parquet(f"{sf001}/sheet_rows.parquet"), spec)
    expected = {}
    for r in d.select(*spec.output_columns).collect():
        key = tuple(r)
        expected[key] = expected.get(key, 0) + 1
    got = {}
    for r in q.collect():
        obj = json.loads(r["line"])
        assert list(obj) == spec.output_columns
        assert "\\/" not in r["line"] and ", " not in r["line"].replace('", "', "")
        got[tuple(obj[c] for c in spec.output_columns)] = r["n"]
    assert got == expected


def test_an_emptied_file_loses_its_earlier_rows(spark, tmp_dir):
    a, b = (f"/land/{x}/ruhsatli_ilaclar_listesi.xlsx" for x in "ab")
    specs, out = (preset("licensed_products"),), f"{tmp_dir}/out"
    jobs.run_clean_files(spark, files_frame(spark, [(a, lic_book(["1", "2"])), (b, lic_book(["3"]))]), out, specs)
    st = jobs.run_clean_files(spark, files_frame(spark, [(a, lic_book([])), (b, b"broken")]), out, specs)
    assert {r["path"]: (r["status"], r["row_count"]) for r in st.collect()} == {a: ("ok", 0), b: ("error", None)}
    assert [x["barkod"] for x in read_lines(f"{out}/ruhsatli_urunler")] == ["3"]
    assert spark.read.json(f"{out}/ruhsatli_urunler").count() == 1


def test_forced_text_reports_codes_only(spark):
    price = {1: ["İLAÇ ADI", "GERÇEK KAYNAK FİYAT"], 2: ["x", 20.5]}
    files = files_frame(spark, [
        ("/l/ilac_fiyat_listesi.xlsx", workbook_bytes([("REFERANS BAZLI İLAÇ LİSTESİ", price)])),
        ("/l/ruhsatli_ilaclar_listesi.xlsx", lic_book([8690000000017, "007"]))])
    cleaned = sheets.cleaned_rows(decode_workbooks(files))
    assert [tuple(r) for r in archive.force_text(cleaned).collect()] == [
        ("licensed_products", "/l/ruhsatli_ilaclar_listesi.xlsx", 6, "barkod", "8690000000017")]


def test_quarantine_keeps_the_content_of_bad_files(spark, tmp_dir):
    rows = [("/l/1/ruhsatli_ilaclar_listesi.xlsx", "s", "v1", 1, b"broken"),
            ("/l/2/ruhsatli_ilaclar_listesi.xlsx", "s", "v2", 1, lic_book(["1"])),
            ("/l/3/other.xlsx", "s", "v3", 1, b"?")]
    spark.createDataFrame(rows, "path string, source string, version string, length long, content binary").write.parquet(
        f"{tmp_dir}/landed_workbooks.parquet")
    got = {r["path"]: r["reasons"] for r in jobs.quarantine_bad_files(spark, tmp_dir).collect()}
    assert got == {rows[0][0]: ["error"], rows[2][0]: ["unknown_workbook"]}
