"""Reports over cleaned rows, landed files and sightings, against plain Python over the same rows."""

import json
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from helpers import assert_same, spark_rows
from pubsheets import queries
from pubsheets.operators import products, sheets
from pubsheets.plans import history, jobs
from pubsheets.specs import PRESETS, preset
from pubsheets.streaming import feeds
from test_history import day, path, write_landed, write_state
from test_jobs import LIC_SHEET
from xlsx_writer import workbook_bytes

LICENSED = "ruhsatli_ilaclar_listesi.xlsx"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def archive(spark, data_root, request):
    """The folder, and its cleaned rows as (path, row_index, {column: value}, {column: kind}) by dataset."""
    folder = f"{data_root}/{request.param}"
    rows = defaultdict(list)
    for r in sheets.cleaned_rows(spark.read.parquet(f"{folder}/sheet_rows.parquet")).collect():
        columns = preset(r["dataset"]).output_columns
        rows[r["dataset"]].append((r["path"], r["row_index"], dict(zip(columns, r["values"])), dict(zip(columns, r["kinds"]))))
    return folder, rows


def values(rows, dataset, column):
    return [v[column] for *_, v, _ in rows[dataset] if v[column] is not None]


def test_repeated_rows_and_fill(spark, archive):
    folder, rows = archive
    copies, fill = defaultdict(list), []
    for spec in PRESETS:
        for p, i, v, _ in rows[spec.name]:
            copies[spec.name, p, tuple(v.values())].append(i)
        for c in spec.output_columns:
            every = [v[c] for *_, v, _ in rows[spec.name]]
            fill.append((spec.name, c, len(every), every.count(None), every.count(""), len(set(every) - {None})))
    assert_same(spark_rows(queries.duplicate_rows(spark, folder), ["dataset", "path", "first_row_index", "copies"]),
                [(d, p, min(at), len(at)) for (d, p, _), at in copies.items() if len(at) > 1])
    assert_same(spark_rows(queries.column_fill_profile(spark, folder), ["dataset", "column", "n_rows", "n_null", "n_blank", "n_distinct"]), fill)


def test_barcodes_ingredients_and_companies(spark, archive):
    folder, rows = archive
    active, inactive = (Counter((p, v["barkod"]) for p, _, v, _ in rows[d] if v["barkod"] is not None) for d in ("active_erecete", "inactive_erecete"))
    assert_same(spark_rows(queries.barcodes_in_both_lists(spark, folder), ["path", "barkod", "n_active", "n_inactive"]),
                [(*k, active[k], inactive[k]) for k in active.keys() & inactive.keys()])
    lists = [Counter(values(rows, *of)) for of in (
        ("licensed_products", "etkin_madde"), ("active_ingredients", "etkin_madde_adi"), ("abroad_ingredients", "etkin_madde"))]
    assert_same(spark_rows(queries.ingredient_index(spark, folder), ["name", "in_licensed", "in_active_list", "in_abroad"]),
                [(name, *(n[name] for n in lists)) for name in set().union(*lists)])
    top = sorted(lists[0].items(), key=lambda x: (-x[1], x[0]))[:20]
    assert_same(spark_rows(queries.top_ingredients(spark, folder), ["rank", "etkin_madde", "n_rows"]), [(i, *x) for i, x in enumerate(top, 1)])
    codes = defaultdict(list)
    for *_, v, _ in rows["licensed_products"]:
        codes[v["ruhsat_sahibi_firma"]].append(v["barkod"])
    assert_same(spark_rows(queries.company_product_counts(spark, folder), ["ruhsat_sahibi_firma", "n_rows", "n_barcodes"]),
                [(c, len(x), len(set(x) - {None})) for c, x in codes.items() if c is not None])
    for r in queries.approx_distinct_barcodes(spark, folder).collect():
        exact = len(set(values(rows, r["dataset"], "barkod")))
        assert abs(r["distinct_estimate"] - exact) <= 0.05 * exact


def test_mixed_columns_and_typed_lines(spark, archive):
    folder, rows = archive
    types = {(r["dataset"], r["column"]): r["type"] for r in queries.infer_types(spark, folder).collect()}
    spec = preset("licensed_products")
    kinds = {c: {k[c] for *_, v, k in rows[spec.name] if v[c] is not None} for c in spec.output_columns}
    mixed = {c for c, k in kinds.items() if types[spec.name, c] == "STRING" and "string" in k and len(k) > 1 and c not in spec.forced_text}
    assert mixed
    assert_same(spark_rows(queries.mixed_as_null(spark, folder), ["path", "row_index", *spec.output_columns]),
                [(p, i, *(None if c in mixed and k[c] != "string" else v[c] for c in v)) for p, i, v, k in rows[spec.name]])
    spec = preset("active_ingredients")
    read = {"BIGINT": int, "DOUBLE": lambda x: round(float(x), 10), "STRING": str}
    lines = queries.typed_jsonl_encoding(spark, folder).collect()
    assert_same([(r["path"], r["row_index"], *json.loads(r["line"]).items()) for r in lines],
                [(p, i, *((c, None if x is None else read[types[spec.name, c]](x)) for c, x in v.items())) for p, i, v, _ in rows[spec.name]])


def test_missing_columns_per_dataset(spark, archive):
    folder, _ = archive
    ok = [r for r in queries.load_status(spark, folder).collect() if r["status"] == "ok"]
    assert_same(spark_rows(queries.missing_column_counts(spark, folder), ["dataset", "column", "n_files", "n_missing"]),
                [(s.name, c, sum(r["dataset"] == s.name for r in ok), sum(r["dataset"] == s.name and h in r["missing_columns"] for r in ok))
                 for s in PRESETS for h, c in s.columns])


def licensed(*codes, header="BARKOD"):
    return workbook_bytes([(LIC_SHEET, {5: [header, "ÜRÜN ADI"], **{6 + i: [c, "x"] for i, c in enumerate(codes)}})])


def test_versions_of_licensed_products(spark, tmp_dir):
    books = [("s", 1, licensed("1", "2", "2", None)), ("s", 2, b"broken"), ("s", 3, licensed("2", "3")), ("s", 4, licensed()),
             ("s", 5, licensed("1")), ("t", 1, licensed("1")), ("t", 2, licensed("1")), ("t", 3, licensed("9", header="?"))]
    write_landed(spark, tmp_dir, [(*b, LICENSED) for b in books])
    at = lambda s, n: path(s, n, LICENSED)
    got = spark_rows(queries.snapshot_diff(spark, tmp_dir), ["source", "path", "previous_path", "barkod", "change"])
    assert_same(got, [("s", at("s", 3), at("s", 1), "1", "removed"), ("s", at("s", 3), at("s", 1), "3", "added"),
                      ("s", at("s", 4), at("s", 3), "2", "removed"), ("s", at("s", 4), at("s", 3), "3", "removed"),
                      ("s", at("s", 5), at("s", 4), "1", "added"), ("t", at("t", 3), at("t", 2), "1", "removed")])
    counts = [r for r in queries.snapshot_row_counts(spark, tmp_dir).collect()]
    assert_same([(r["path"], r["row_count"], r["previous_row_count"], r["delta"]) for r in counts],
                [(at("s", 1), 4, None, None), (at("s", 3), 2, 4, -2), (at("s", 4), 0, 2, -2), (at("s", 5), 1, 0, 1),
                 (at("t", 1), 1, None, None), (at("t", 2), 1, 1, 0), (at("t", 3), 1, 1, 0)])
    timeline = spark_rows(queries.barcode_timeline(spark, tmp_dir), ["source", "barkod", "first_landed_at", "last_landed_at", "n_files"])
    assert_same(timeline, [("s", "1", day(1), day(5), 2), ("s", "2", day(1), day(3), 2), ("s", "3", day(3), day(3), 1), ("t", "1", day(1), day(2), 2)])
    assert_same(spark_rows(jobs.licensed_products_history(spark, tmp_dir), ["source", "version", "barkod"]),
                [("s", "v1", x) for x in ("1", "2", "2", None)] + [("s", "v3", "2"), ("s", "v3", "3"), ("s", "v5", "1"), ("t", "v1", "1"),
                                                                   ("t", "v2", "1"), ("t", "v3", None)])
    status = {r["path"]: (r["status"], r["missing_columns"] and r["missing_columns"][0]) for r in queries.check_sheets(spark, tmp_dir).collect()}
    assert status[at("s", 2)] == ("error", None) and status[at("s", 4)] == ("ok", "ETKİN MADDE") and status[at("t", 3)] == ("ok", "BARKOD")
    assert_same(spark_rows(queries.same_content_new_name(spark, tmp_dir), ["source", "path", "version", "earlier_path", "earlier_version"]),
                [("t", at("t", 2), "v2", at("t", 1), "v1")])


def test_spellings_of_headers(spark, archive):
    folder, _ = archive
    folded = lambda h: h.replace("İ", "I").replace("ı", "i").upper()
    files = defaultdict(set)
    for r in queries.normalize_headers_fold_i(spark, folder).collect():
        for spec in PRESETS:
            if (spec.sheet, spec.workbook) == (r["sheet"], r["path"].rsplit("/", 1)[-1]):
                for header, column in spec.columns:
                    if r["name"] == folded(header):
                        files[spec.name, column, r["raw"], r["raw"].strip().upper() == header].add(r["path"])
    got = spark_rows(queries.header_variants(spark, folder), ["dataset", "column", "raw", "matches_default", "files"])
    assert_same(got, [(*k, len(paths)) for k, paths in files.items()])


def most_similar(names, others):
    """Every pair of names compared: (name, match, similarity) of the best matches, ties included."""
    folded = {n: n.replace("İ", "I").replace("ı", "i").upper() for n in names | others}
    words = {n: frozenset(re.findall(r"[^\W\d_]+", f)) for n, f in folded.items()}
    numbers = {n: Counter(re.findall("[0-9]+", f)) for n, f in folded.items()}
    held = Counter(w for own in words.values() for w in own)
    weight = lambda some: math.fsum(math.log(1 + len(words) / held[w]) for w in some)
    out = []
    for a in names:
        found = {b: weight(words[a] & words[b]) / weight(words[a] | words[b])
                 for b in others if words[a] & words[b] and numbers[a] == numbers[b]}
        best = max(found.values(), default=0)
        if best < 0.5 - 1e-9:
            out.append((a, None, None))
        else:
            out += [(a, b, round(s, 6)) for b, s in found.items() if s >= best - 1e-9]
    return out


def rounded(rows):
    return [(a, b, s and round(s, 6)) for a, b, s in rows]


def test_price_names_of_the_archive(spark, archive):
    folder, rows = archive
    listed = {n for d in ("licensed_products", "active_erecete", "inactive_erecete") for n in values(rows, d, "urun_adi")}
    got = spark_rows(history.link_price_names(spark, folder), ["price_name", "product_name", "similarity"])
    assert_same(rounded(got), most_similar(set(values(rows, "prices", "ilac_adi")), listed))


def test_similar_names(spark):
    # Invented medicine names.
    r = random.Random(4)
    stems = ["PAROL", "Parol", "kalsiyum", "KALSİYUM", "ılaç", "forte", "plus", "ŞURUP", "tablet", "Tablet", "film", "mg", "ß", "𐐀x"]
    name = lambda: " ".join(r.choices(stems, weights=range(1, 15), k=r.randint(0, 5)) + r.choices(["", "5", "10", "5/10", "05", "-"], k=1))
    names, others = ({name() for _ in range(n)} | {"", "PAROL 5 5 mg"} for n in (150, 250))
    table = lambda some: spark.createDataFrame([(n,) for n in some], "name string")
    got = spark_rows(products.link_names(table(names), table(others)), ["name", "match", "similarity"])
    assert_same(rounded(got), most_similar(names, others))
    empty = table(set())
    assert {(m, s) for _, m, s in spark_rows(products.link_names(table(names), empty))} == {(None, None)}
    assert products.link_names(empty, table(others)).count() == 0


def test_cheapest_equivalents(spark, tmp_dir):
    medicines = workbook_bytes([(LIC_SHEET, {5: ["ETKİN MADDE", "ÜRÜN ADI"], 6: ["e", "A"], 7: ["e", "B"], 8: ["e", "A"], 9: ["f", "C"], 10: [None, "D"], 11: ["e", "Ç"]})])
    price = workbook_bytes([("REFERANS BAZLI İLAÇ LİSTESİ", {
        1: ["İLAÇ ADI", "GERÇEK KAYNAK FİYAT"], 2: ["A", "1.234,50 TL"], 3: ["A", 20.5], 4: ["B", "20,5"], 5: ["Ç", "0"], 6: ["C", "1,2,3"], 7: ["B", "x"]})])
    write_landed(spark, tmp_dir, [("a", 1, medicines, LICENSED), ("b", 1, price, "ilac_fiyat_listesi.xlsx")])
    write_state(spark, tmp_dir, [path("a", 1, LICENSED), path("b", 1, "ilac_fiyat_listesi.xlsx")])
    got = spark_rows(history.cheapest_equivalents(spark, tmp_dir), ["etkin_madde", "urun_adi", "price", "n_products", "cheapest_price", "cheapest"])
    assert_same(got, [("e", "A", 20.5, 3, 20.5, ["A", "B"]), ("e", "B", 20.5, 3, 20.5, ["A", "B"]), ("e", "Ç", None, 3, 20.5, ["A", "B"]),
                      ("f", "C", None, 1, None, [])])


def test_versions_to_fetch(spark, tmp_dir):
    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_dir}/{name}.parquet")

    table("list_sources", [("s", "https://h.example/a/list"), ("t", None)], "source string, page_url string")
    table("link_polls", [(1, "s", day(3), "f/v1.xlsx", None), (2, "s", day(1), "/g/v1.xlsx", None), (3, "s", day(9), None, "dns_error"),
                         (4, "t", day(2), "v2.xlsx", None), (5, "gone", day(2), "http://x.example/v3.xlsx", None), (6, "s", day(2), "v4.xlsx", None)],
          "poll_id long, source string, observed_at timestamp_ntz, href string, error string")
    table("listing_pages", [(1, "s", day(5), "https://p.example/q/", 200, '<a href="v1.xlsx">1</a> <a href="v4.xlsx">4</a>')] * 2,
          "seq long, source string, observed_at timestamp_ntz, url string, status int, html string")
    table("landed_workbooks", [("s", "v4.xlsx"), ("t", "v1.xlsx")], "source string, version string")
    assert_same(spark_rows(queries.backfill_plan(spark, tmp_dir), ["source", "version", "first_seen", "last_seen", "urls"]), [
        ("s", "v1.xlsx", day(1), day(5), ["https://h.example/a/f/v1.xlsx", "https://h.example/g/v1.xlsx", "https://p.example/q/v1.xlsx"]),
        ("t", "v2.xlsx", day(2), day(2), []), ("gone", "v3.xlsx", day(2), day(2), ["http://x.example/v3.xlsx"])])


def test_streamed_refresh_in_any_order(spark, tmp_dir):
    seen = [("s", 1, day(1), "A"), ("s", 2, day(2), "B"), ("s", 3, day(3), "A"), ("s", 4, day(4), "C"), ("t", 5, day(1), "A"), ("u", 6, day(1), "B"), ("u", 7, day(2), "B")]
    files = [("s", "A", day(1), "/s/1"), ("s", "A", day(5), "/s/2"), ("s", "B", day(6), "/s/3"), ("u", "B", day(3), "/u/1"), ("t", "X", day(3), "/t/1")]
    r = random.Random(8)
    for k in range(2):
        r.shuffle(seen)
        r.shuffle(files)
        for i in range(0, len(seen), 4):
            # Each run reads what has arrived since the last one stopped.
            for name, rows, schema in (("seen", seen, "source string, seq long, observed_at timestamp_ntz, version string"),
                                       ("landed", files, "source string, version string, landed_at timestamp_ntz, path string")):
                spark.createDataFrame(rows[i : i + 4], schema).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/{k}/{name}")
            streams = [spark.readStream.schema(spark.read.parquet(f"{tmp_dir}/{k}/{n}").schema).parquet(f"{tmp_dir}/{k}/{n}") for n in ("seen", "landed")]
            got = feeds.run_refresh_stream(spark, *streams, f"{tmp_dir}/{k}/table", f"{tmp_dir}/{k}/ckpt")
        assert_same(spark_rows(got, ["source", "version", "path", "seen_at", "awaited"]),
                    [("s", "A", "/s/2", day(3), "C"), ("t", None, None, None, "A"), ("u", "B", "/u/1", day(2), None)])
