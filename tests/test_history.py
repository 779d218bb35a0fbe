"""Versions of small hand-made workbooks: typed output, periods, differences, products."""

import collections
import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

from pubsheets.operators import archive, landed, records, sheets
from pubsheets.plans import history, jobs
from pubsheets.specs import preset
from test_jobs import LIC_SHEET
from xlsx_writer import workbook_bytes

INGREDIENTS = "etkin_madde_listesi.xlsx"
LANDED = "path string, source string, version string, landed_at timestamp_ntz, length long, content binary"


def ingredients(*rows, header=("ETKİN MADDE", "KODU")):
    return workbook_bytes([("Sheet1", {5: list(header), **{6 + i: list(r) for i, r in enumerate(rows)}})])


def day(n):
    return dt.datetime(2024, 1, n)


def path(source, n, name=INGREDIENTS):
    return f"/land/{source}/{n:02d}/{name}"


def write_landed(spark, folder, books):
    """``books``: (source, day, content) or with a file name."""
    rows = [(path(s, n, *name), s, f"v{n}", day(n), len(c), c) for s, n, c, *name in books]
    spark.createDataFrame(rows, LANDED).write.mode("overwrite").parquet(f"{folder}/landed_workbooks.parquet")


def test_output_files_are_spread_over_tasks_and_written_once(spark, tmp_dir):
    n = 3 * jobs.FILES_PER_TASK
    for i in range(n):
        os.makedirs(f"{tmp_dir}/in/{i}")
        with open(f"{tmp_dir}/in/{i}/{INGREDIENTS}", "wb") as f:
            f.write(ingredients([f"x{i}", i], [f"y{i}", i]))
    jobs.run_clean_folder(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", specs=(preset("active_ingredients"),))
    # The name of a part begins with the number of the task that wrote it.
    parts = glob.glob(f"{tmp_dir}/out/etkin_maddeler/file=*/part-*")
    tasks = collections.Counter(os.path.basename(p)[:10] for p in parts)
    assert len(parts) == n and len(tasks) == 3 and max(tasks.values()) < n / 2
    assert len(read_lines_as_text(f"{tmp_dir}/out/etkin_maddeler")) == 2 * n


def test_folder_becomes_typed_json_lines(spark, tmp_dir):
    def put(name, content):
        os.makedirs(os.path.dirname(f"{tmp_dir}/in/{name}"), exist_ok=True)
        with open(f"{tmp_dir}/in/{name}", "wb") as f:
            f.write(content)

    def run():
        status, rows = jobs.run_clean_folder(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")
        lines = {}
        for r in sorted(rows.collect(), key=lambda r: (r["path"], r["row_index"])):
            lines.setdefault(r["path"].split("/in/")[1], []).append(json.loads(r["line"]))
        return {(r["dataset"], r["path"] and r["path"].split("/in/")[1]): r["status"] for r in status.collect()}, lines

    def values(lines):
        return [tuple(x.values()) for x in lines]

    put(f"a/{INGREDIENTS}", ingredients(["007", 1.00000000004], [12, "2.5"], [None, " 1e3 "], ["+5", None], [None, "1e999"]))
    put(f"b/c/{INGREDIENTS}", ingredients([True, ("date", 45292.5)], [False, ("date", 36526)], ["NaN", ("error", "#N/A")]))
    put(f"d/{INGREDIENTS}", ingredients(["a/b \"ç\"\n", "x"], [True, 5]))
    put(f"e/{INGREDIENTS}", b"broken")
    put("f/other.xlsx", b"ignored")
    price = {1: ["İLAÇ ADI", "GERÇEK KAYNAK FİYAT"], 2: ["x", 20.5]}
    put("p/ilac_fiyat_listesi.xlsx", workbook_bytes([("REFERANS BAZLI İLAÇ LİSTESİ", price)]))
    status, lines = run()
    assert status[("active_ingredients", f"e/{INGREDIENTS}")] == "error"
    assert [k for k, v in status.items() if v == "skipped"] == [(d, None) for d in sorted(
        ("licensed_products", "active_erecete", "inactive_erecete", "abroad_ingredients"),
        key=[k[0] for k in status].index)]
    assert values(lines[f"a/{INGREDIENTS}"]) == [(7, 1.0), (12, 2.5), (None, 1000.0), (5, None), (None, None)]
    assert values(lines[f"b/c/{INGREDIENTS}"]) == [(True, 1704110400000), (False, 946684800000)]
    assert values(lines[f"d/{INGREDIENTS}"]) == [('a/b "ç"', "x"), ("true", "5")]
    assert values(lines["p/ilac_fiyat_listesi.xlsx"]) == [("x", None, "20.5")]
    assert sorted(map(str, read_lines_as_text(f"{tmp_dir}/out/etkin_maddeler"))) == sorted(
        str(x) for name, part in lines.items() if name.endswith(INGREDIENTS) for x in part)
    # A file that fails keeps its output, one without rows loses it.
    put(f"a/{INGREDIENTS}", b"broken")
    put(f"d/{INGREDIENTS}", ingredients())
    status, _ = run()
    assert status[("active_ingredients", f"d/{INGREDIENTS}")] == "ok"
    left = read_lines_as_text(f"{tmp_dir}/out/etkin_maddeler")
    assert len(left) == 7 and {"etkin_madde_adi": 7, "basvuru_dosyasi_sayisi": 1.0} in left


def read_lines_as_text(folder):
    out = []
    for top, _, names in os.walk(folder):
        for n in names:
            if n.endswith(".txt"):
                with open(os.path.join(top, n), encoding="utf-8") as f:
                    out += [json.loads(x) for x in f if x.strip()]
    return out


def line(name, number):
    return json.dumps({"etkin_madde_adi": name, "basvuru_dosyasi_sayisi": number}, ensure_ascii=False, separators=(",", ":"))


def test_records_have_a_period_for_every_stay(spark, tmp_dir):
    write_landed(spark, tmp_dir, [
        ("s", 1, ingredients(["a", 1], ["b", 1], ["a", 1])), ("s", 2, ingredients(["a", 1])), ("s", 3, b"broken"),
        ("s", 4, ingredients(["a", 1], ["b", 1], ["c", None])), ("s", 5, ingredients()), ("s", 6, ingredients(["c", None])),
        ("t", 3, ingredients(["a", 1], ["a", 2]))])
    got = {(r["source"], r["line"], r["first_path"]): (r["valid_from"], r["valid_to"], r["n_files"])
           for r in history.dataset_record_history(spark, tmp_dir).collect()}
    assert got == {
        ("s", line("a", "1"), path("s", 1)): (day(1), day(5), 3),
        ("s", line("b", "1"), path("s", 1)): (day(1), day(2), 1),
        ("s", line("b", "1"), path("s", 4)): (day(4), day(5), 1),
        ("s", line("c", None), path("s", 4)): (day(4), day(5), 1),
        ("s", line("c", None), path("s", 6)): (day(6), None, 1),
        ("t", line("a", "1"), path("t", 3)): (day(3), None, 1),
        ("t", line("a", "2"), path("t", 3)): (day(3), None, 1)}


def write_state(spark, folder, paths):
    rows = [(f"s{i}", "v", p, day(9)) for i, p in enumerate(paths)]
    spark.createDataFrame(rows, "source string, version string, path string, written_at timestamp_ntz").write.parquet(
        f"{folder}/version_state.parquet")


def test_differences_count_copies(spark, tmp_dir):
    write_landed(spark, tmp_dir, [
        ("s", 1, ingredients(["a", 1], ["a", 1], ["b", 1], ["d", 1])), ("s", 2, b"broken"),
        ("s", 3, ingredients(["d", 1], ["a", 1], ["c", 1], ["c", 1])), ("s", 4, ingredients(["z", 9])),
        ("new", 1, ingredients(["a", 1])), ("bad", 1, ingredients(["a", 1])), ("bad", 2, b"broken")])
    # Two stored states point to the same file, one of a source to the file before another's.
    write_state(spark, tmp_dir, [path("s", 3), path("s", 3), path("s", 1), path("new", 1), path("bad", 2), None, "/gone.xlsx"])
    got = {(r["path"], r["line"], r["change"], r["n"], r["previous_path"]) for r in history.clean_outputs_diff(spark, tmp_dir).collect()}
    new = {(path("s", 1), line(x, "1"), "added", n, None) for x, n in (("a", 2), ("b", 1), ("d", 1))}
    assert got == new | {
        (path("new", 1), line("a", "1"), "added", 1, None), (path("s", 3), line("a", "1"), "removed", 1, path("s", 1)),
        (path("s", 3), line("b", "1"), "removed", 1, path("s", 1)), (path("s", 3), line("c", "1"), "added", 2, path("s", 1))}


def test_products_join_lists_by_barcode_and_prices_by_name(spark, tmp_dir):
    licensed = workbook_bytes([(LIC_SHEET, {5: ["BARKOD", "ÜRÜN ADI", "RUHSAT SAHİBİ FİRMA"], 6: ["1", "X", "F"], 7: ["1", "x", None],
                                            8: [None, "X", "G"], 9: ["3", None, "G"], 10: ["1", "X", "F"], 11: ["4", "İ", "H"]})])
    header = ["İLAÇ ADI", "BARKOD", "FİRMA ADI"]
    lists = workbook_bytes([("AKTİF ÜRÜNLER LİSTESİ", {2: header, 3: ["Z", "1", "A"], 4: ["Y", "2", "A"]}),
                            ("PASİF ÜRÜNLER LİSTESİ", {2: header, 3: ["Y", "1", "Ş"]})])
    price = workbook_bytes([("REFERANS BAZLI İLAÇ LİSTESİ", {
        1: ["İLAÇ ADI", "GERÇEK KAYNAK FİYAT"], 2: ["X", 20.5], 3: ["X", "3"], 4: ["Y", 7], 5: ["X", "3"], 6: ["I", 1], 7: ["Y", None]})])
    books = [("a", 1, licensed, "ruhsatli_ilaclar_listesi.xlsx"), ("b", 1, lists, "skrs_erecete_listesi.xlsx"),
             ("c", 1, price, "ilac_fiyat_listesi.xlsx"), ("c", 2, b"broken", "ilac_fiyat_listesi.xlsx")]
    write_landed(spark, tmp_dir, books)
    write_state(spark, tmp_dir, [path(s, n, name) for s, n, _, name in books])
    got = {r["barkod"]: tuple(r)[1:] for r in history.product_master(spark, tmp_dir).collect()}
    assert got == {"1": (True, True, True, ["X", "Y", "Z", "x"], ["A", "F", "Ş"], ["20.5", "3", "7"]),
                   "2": (False, True, False, ["Y"], ["A"], ["7"]), "3": (True, False, False, [], ["G"], []),
                   "4": (True, False, False, ["İ"], ["H"], [])}


def test_schema_history_reads_only_new_files(spark, tmp_dir):
    first = [("s", 1, ingredients(["a", 1])), ("s", 2, ingredients(["a", 2.5])), ("s", 3, b"broken"), ("s", 4, ingredients(["a", "0.5"]))]
    later = [("s", 5, ingredients(["a"], header=["ETKİN MADDE"])), ("s", 6, ingredients(["a", None])), ("s", 7, ingredients(["a", 3]))]
    write_landed(spark, tmp_dir, first)
    table = f"{tmp_dir}/states"
    files = spark.read.parquet(f"{tmp_dir}/landed_workbooks.parquet")
    assert history.run_schema_history(spark, files, table).count() == 6
    # Were an earlier file read again, it would fail now.
    write_landed(spark, tmp_dir, [(s, n, b"gone") for s, n, _ in first] + later)
    files = spark.read.parquet(f"{tmp_dir}/landed_workbooks.parquet")
    states = history.run_schema_history(spark, files, table)
    assert states.count() == 12
    write_landed(spark, tmp_dir, first + later)
    got = [tuple(r) for r in history.schema_history(spark, tmp_dir).filter("column = 'basvuru_dosyasi_sayisi'").orderBy("valid_from").select(
        "state", "valid_from", "valid_to", "n_files").collect()]
    assert got == [("BIGINT", day(1), day(2), 1), ("DOUBLE", day(2), day(5), 2), ("missing", day(5), day(6), 1), ("empty", day(6), day(7), 1),
                   ("BIGINT", day(7), None, 1)]
    # Facts kept file by file give the types that all values together have.
    rows = landed.decoded(spark.read.parquet(f"{tmp_dir}/landed_workbooks.parquet"))
    whole = archive.infer_types(sheets.cleaned_rows(rows))
    assert sorted(map(tuple, records.types_of_columns(states).collect())) == sorted(map(tuple, whole.collect()))


def test_kept_facts_equal_inferred_types(spark, sf001):
    cleaned = sheets.cleaned_rows(spark.read.parquet(f"{sf001}/sheet_rows.parquet")).cache()
    facts = records.column_facts(cleaned)
    names = F.coalesce(*[F.when(F.col("dataset") == d, F.array(*map(F.lit, preset(d).output_columns))) for d in (
        "prices", "licensed_products", "active_ingredients", "active_erecete", "inactive_erecete", "abroad_ingredients")])
    each = facts.select("dataset", F.inline(F.arrays_zip(names.alias("column"), "fits", "n_values"))).filter("column is not null")
    assert sorted(map(tuple, records.types_of_columns(each).collect())) == sorted(map(tuple, archive.infer_types(cleaned).collect()))
