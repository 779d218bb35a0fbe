"""Workbook decoding: hand-written parts, marker rows and a round trip through Spark."""

import io
import zipfile

import pyarrow as pa
from pyspark.sql import functions as F

from pubsheets.sources.workbooks import _decoder, decode_workbooks
from pubsheets.sources.xlsx import decode_workbook
from xlsx_writer import MAIN, workbook_bytes


def cells(rows, sheet, row_index):
    for s, r, e, c in rows:
        if s == sheet and r == row_index:
            return c
    raise KeyError((sheet, row_index))


def test_kinds_gaps_and_dates():
    data = workbook_bytes([("S", {
        0: ["title"],
        2: ["a", None, 12, 1.5, True, ("error", "#N/A"), ("date", 43832)],
        3: [None, None, "x"],
    })])
    rows = list(decode_workbook(data, ["S"]))
    assert [r[1] for r in rows] == [0, 2, 3]
    c = cells(rows, "S", 2)
    assert c[0] == {"kind": "string", "text": "a"}
    assert c[1] is None
    assert c[2] == {"kind": "int", "text": "12"}
    assert c[3] == {"kind": "float", "text": "1.5"}
    assert c[4] == {"kind": "bool", "text": "true"}
    assert c[5] == {"kind": "error", "text": "#N/A"}
    assert c[6] == {"kind": "datetime", "text": "2020-01-02T00:00:00"}
    assert cells(rows, "S", 3) == [None, None, {"kind": "string", "text": "x"}]


def test_1904_epoch_and_custom_date_format():
    styles = (f'<styleSheet xmlns="{MAIN}"><numFmts count="2">'
              '<numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
              '<numFmt numFmtId="165" formatCode="&quot;Day&quot; 0.00"/></numFmts>'
              '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="165"/>'
              "</cellXfs></styleSheet>")
    data = workbook_bytes(
        [("S", {0: [("date", 0), ("raw", '<c r="{ref}" s="2"><v>3</v></c>')]})],
        date1904=True, styles=styles,
    )
    c = cells(decode_workbook(data, []), "S", 0)
    assert c[0] == {"kind": "datetime", "text": "1904-01-01T00:00:00"}
    assert c[1] == {"kind": "int", "text": "3"}


def test_inline_rich_escaped_and_formula_cells():
    rich = ('<c r="{ref}" t="inlineStr"><is><r><t>Ba</t></r><r><t xml:space="preserve">r </t>'
            "</r><rPh><t>x</t></rPh></is></c>")
    data = workbook_bytes([("S", {0: [
        ("raw", rich),
        ("raw", '<c r="{ref}" t="inlineStr"><is><t>a_x000D_b</t></is></c>'),
        ("raw", '<c r="{ref}"><f>1+1</f><v>2</v></c>'),
        ("raw", '<c r="{ref}" t="str"><f>A1</f><v>txt</v></c>'),
        ("raw", '<c r="{ref}"><v>8.69E+12</v></c>'),
        ("raw", '<c r="{ref}" t="s"/>'),
    ]})])
    c = cells(decode_workbook(data, []), "S", 0)
    assert [x and x["text"] for x in c] == ["Bar ", "a\rb", "2", "txt", "8.69E+12"]
    assert c[4]["kind"] == "float"


def test_markers_for_corrupt_missing_and_empty():
    assert list(decode_workbook(b"not a zip", ["A"])) == [(None, None, "corrupt_file", None)]
    good = workbook_bytes([("A", {0: ["h"]}), ("E", {})])
    truncated = good[: len(good) // 2]
    assert list(decode_workbook(truncated, ["A"])) == [(None, None, "corrupt_file", None)]
    rows = list(decode_workbook(good, ["A", "B "]))
    assert ("E", None, "empty_sheet", None) in rows
    assert ("B ", None, "missing_sheet", None) in rows
    assert ("A", 0, None, [{"kind": "string", "text": "h"}]) in rows


def test_round_trip_of_part_through_spark(spark, sf001):
    part = spark.read.parquet(f"{sf001}/part.parquet").orderBy("p_partkey").limit(300)
    rows = part.collect()
    # Two workbooks with the same rows, one with shared and one with inline strings.
    files = []
    for i, shared in enumerate((True, False)):
        sheet = {0: ["KEY", "NAME", "SIZE", "PRICE"]}
        for j, r in enumerate(rows):
            sheet[j + 1] = [r["p_partkey"], r["p_name"], r["p_size"], r["p_retailprice"]]
        files.append((f"/in/{i}/p.xlsx", workbook_bytes([("P", sheet)], shared_strings=shared)))
    df = spark.createDataFrame(files, "path string, content binary")
    out = decode_workbooks(df)
    body = out.filter(F.col("row_index") > 0).select(
        "path",
        F.col("cells")[0]["text"].cast("long").alias("k"),
        F.col("cells")[1]["text"].alias("name"),
        F.col("cells")[2]["text"].cast("int").alias("size"),
        F.col("cells")[3]["text"].cast("double").alias("price"),
    )
    got = sorted((r["path"], r["k"], r["name"], r["size"], r["price"]) for r in body.collect())
    exp = sorted(
        (p, r["p_partkey"], r["p_name"], r["p_size"], r["p_retailprice"])
        for p, _ in files for r in rows
    )
    assert got == exp


def _with_part(data, name, xml):
    """A copy of a workbook with one part replaced."""
    src = zipfile.ZipFile(io.BytesIO(data))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for info in src.infolist():
            z.writestr(info.filename, xml if info.filename == name else src.read(info.filename))
    return buf.getvalue()


def test_prefixed_and_unqualified_sheet_xml():
    base = workbook_bytes([("S", {0: ["placeholder"]})])
    prefixed = (f'<x:worksheet xmlns:x="{MAIN}"><x:sheetData>'
                '<x:row r="1"><x:c r="B1" t="inlineStr"><x:is><x:t>p</x:t></x:is></x:c></x:row>'
                '<x:row><x:c><x:v>7</x:v></x:c></x:row>'
                "</x:sheetData></x:worksheet>")
    bare = ('<worksheet><sheetData><row r="3"><c r="A3"><v>1.25</v></c>'
            '<c r="AA3" t="inlineStr"><is><r><t>q</t></r></is></c></row></sheetData></worksheet>')
    rows = list(decode_workbook(_with_part(base, "xl/worksheets/sheet1.xml", prefixed), []))
    assert rows == [
        ("S", 0, None, [None, {"kind": "string", "text": "p"}]),
        ("S", 1, None, [{"kind": "int", "text": "7"}]),
    ]
    rows = list(decode_workbook(_with_part(base, "xl/worksheets/sheet1.xml", bare), []))
    assert len(rows) == 1 and rows[0][1] == 2
    c = rows[0][3]
    assert c[0] == {"kind": "float", "text": "1.25"}
    assert c[26] == {"kind": "string", "text": "q"} and len(c) == 27


def test_decoding_spreads_files_over_tasks(spark):
    files = [(f"/in/{i}/f.xlsx", workbook_bytes([("S", {0: [i]})])) for i in range(40)]
    df = spark.createDataFrame(files, "path string, content binary").coalesce(1)
    out = decode_workbooks(df, partitions=8)
    assert out.rdd.getNumPartitions() == 8
    got = sorted((r["path"], r["cells"][0]["text"]) for r in out.collect())
    assert got == sorted((p, str(i)) for i, (p, _) in enumerate(files))


def test_files_split_well_are_decoded_where_they_are_read(spark):
    files = [(f"/in/{i}/f.xlsx", 1000, workbook_bytes([("S", {0: [i]})])) for i in range(40)]
    schema = "path string, length long, content binary"
    tasks = {n: decode_workbooks(spark.createDataFrame(spark.sparkContext.parallelize(files, n), schema)) for n in (2, 20)}
    plan = {n: df._jdf.queryExecution().executedPlan().toString() for n, df in tasks.items()}
    assert "Exchange" in plan[2] and "Exchange" not in plan[20]
    for df in tasks.values():
        assert sorted(r["path"] for r in df.collect()) == sorted(p for p, *_ in files)


def test_odd_cells_do_not_spoil_a_workbook():
    data = workbook_bytes([("S", {0: [
        "_xD83D__xDE00_", "a_xD83D_b", ("date", 99999999),
        ("raw", '<c r="{ref}" t="d"><v>2020-01-02</v></c>'),
        ("raw", '<c r="{ref}" t="d"><v>2020-01-02T10:30Z</v></c>'),
    ]})])
    assert cells(decode_workbook(data, []), "S", 0) == [
        {"kind": "string", "text": "\U0001F600"},
        {"kind": "string", "text": "a�b"},
        {"kind": "int", "text": "99999999"},
        {"kind": "datetime", "text": "2020-01-02T00:00:00"},
        {"kind": "datetime", "text": "2020-01-02T10:30:00"},
    ]


def test_chart_sheets_are_no_worksheets():
    book = workbook_bytes([("A", {0: ["h"]}), ("Chart", {})])
    rels = zipfile.ZipFile(io.BytesIO(book)).read("xl/_rels/workbook.xml.rels").decode()
    head, tail = rels.rsplit("/worksheet", 1)
    rows = list(decode_workbook(_with_part(book, "xl/_rels/workbook.xml.rels", head + "/chartsheet" + tail), ["Chart"]))
    assert rows == [("A", 0, None, [{"kind": "string", "text": "h"}]), ("Chart", None, "missing_sheet", None)]


def test_large_workbook_is_read_twice_and_leaves_in_batches(spark):
    book = workbook_bytes([("S", {i: [i] for i in range(20000)})])
    assert len(list(decode_workbook(book, [], held_rows=7))) == 20000
    broken = _with_part(book, "xl/worksheets/sheet1.xml", zipfile.ZipFile(io.BytesIO(book)).read("xl/worksheets/sheet1.xml")[:-20])
    assert list(decode_workbook(broken, [], held_rows=7)) == [(None, None, "corrupt_file", None)]
    batch = pa.RecordBatch.from_pylist([{"path": "/x.xlsx", "content": book}])
    assert [b.num_rows for b in _decoder({})([batch])] == [8192, 8192, 3616]
