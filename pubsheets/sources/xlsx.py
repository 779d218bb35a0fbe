"""Per-file XLSX decoding into sheet rows with typed cell text.

This is the codec that runs inside Spark tasks (see ``workbooks``); it turns
one workbook's bytes into rows of (sheet, row_index, error, cells). Cells are
``{"kind", "text"}`` with kinds string, int, float, bool, datetime, error; an
empty cell is None and trailing empty cells are omitted.

* Strings: shared, inline and rich text (runs joined, phonetic runs left out,
  ``_xHHHH_`` escapes decoded).
* Numbers keep their written text; formulas give their cached value. A number
  styled with a date format (built-in 14-22, 45-47, or a custom code with d
  or y) becomes ``YYYY-MM-DDTHH:MM:SS`` from 1899-12-30, or 1904-01-01 when
  the workbook uses the 1904 date system.
* A file that cannot be read yields only a ``corrupt_file`` marker; a sheet
  with no rows yields ``empty_sheet``; an expected sheet that is absent
  yields ``missing_sheet``.
"""

from __future__ import annotations

import datetime as _dt
import io
import itertools
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

# Rows held while it is still open whether a workbook is readable to its end.
# A workbook with more rows is read twice: once to find out, once to give them.
HELD_ROWS = 20_000

_DATE_BUILTIN = set(range(14, 23)) | {45, 46, 47}
_XESC = re.compile(r"_x([0-9A-Fa-f]{4})_")
_REF = re.compile(r"^([A-Za-z]+)(\d+)$")
_QUOTED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')
_BASE_1900 = _dt.datetime(1899, 12, 30)
_BASE_1904 = _dt.datetime(1904, 1, 1)


class CorruptWorkbook(Exception):
    pass


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def unescape_x(s: str) -> str:
    """Decode ``_xHHHH_`` escapes; surrogate pairs join, halves without a partner become U+FFFD."""
    s = _XESC.sub(lambda m: chr(int(m.group(1), 16)), s)
    if s.isascii():
        return s
    return s.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def iso_text(value: str) -> str:
    """An ISO date cell as ``YYYY-MM-DDTHH:MM:SS``; a date alone is midnight."""
    return value[:10] + (value[10:19] + "T00:00:00"[len(value[10:19]) :])


def column_index(letters: str) -> int:
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def is_date_format(code: str) -> bool:
    stripped = _QUOTED.sub("", code)
    return any(ch in "dDyY" for ch in stripped)


def _namespace(tag: str) -> str:
    """The ``{uri}`` prefix of a qualified tag, or "" for an unqualified one."""
    return tag[: tag.index("}") + 1] if tag.startswith("{") else ""


def _rich_text(el) -> str:
    """Text of an <si> or <is> element: plain <t> or runs, without phonetics."""
    ns = _namespace(el.tag)
    t_tag, r_tag = ns + "t", ns + "r"
    parts = []
    for child in el:
        tag = child.tag
        if tag == t_tag:
            parts.append(child.text or "")
        elif tag == r_tag:
            for t in child:
                if t.tag == t_tag:
                    parts.append(t.text or "")
    text = "".join(parts)
    return unescape_x(text) if "_x" in text else text


def _read_xml(z: zipfile.ZipFile, name: str):
    with z.open(name) as f:
        return ET.parse(f).getroot()


def _rels(z: zipfile.ZipFile, name: str) -> dict[str, str]:
    base = posixpath.dirname(posixpath.dirname(name))
    out = {}
    for rel in _read_xml(z, name):
        target = rel.get("Target", "")
        if target.startswith("/"):
            path = target.lstrip("/")
        else:
            path = posixpath.normpath(posixpath.join(base, target))
        out[rel.get("Id")] = path
    return out


def _workbook_part(z: zipfile.ZipFile) -> str:
    names = set(z.namelist())
    if "_rels/.rels" in names:
        for rel in _read_xml(z, "_rels/.rels"):
            if rel.get("Type", "").endswith("/officeDocument"):
                return rel.get("Target", "").lstrip("/")
    return "xl/workbook.xml"


def _shared_strings(z: zipfile.ZipFile, part: str | None) -> list[str]:
    if part is None or part not in z.namelist():
        return []
    out = []
    si_tag = None
    with z.open(part) as f:
        for _, el in ET.iterparse(f, events=("end",)):
            tag = el.tag
            if tag != si_tag:
                if si_tag is not None or _local(tag) != "si":
                    continue
                si_tag = tag
            out.append(_rich_text(el))
            el.clear()
    return out


def _date_styles(z: zipfile.ZipFile, part: str | None) -> list[bool]:
    """For each cell style index: does its number format render a date?"""
    if part is None or part not in z.namelist():
        return []
    root = _read_xml(z, part)
    custom = {}
    xfs: list[bool] = []
    for child in root:
        name = _local(child.tag)
        if name == "numFmts":
            for nf in child:
                custom[int(nf.get("numFmtId"))] = nf.get("formatCode", "")
        elif name == "cellXfs":
            for xf in child:
                fid = int(xf.get("numFmtId", "0"))
                if fid in custom:
                    xfs.append(is_date_format(custom[fid]))
                else:
                    xfs.append(fid in _DATE_BUILTIN)
    return xfs


def serial_to_text(value: str, date1904: bool) -> str:
    base = _BASE_1904 if date1904 else _BASE_1900
    seconds = round(float(value) * 86400)
    return (base + _dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S")


def _cell(c, v_tag, is_tag, shared, date_styles, date1904):
    t = c.get("t", "n")
    if t == "inlineStr":
        inline = c.find(is_tag)
        if inline is None:
            return None
        return {"kind": "string", "text": _rich_text(inline)}
    v_el = c.find(v_tag)
    if v_el is None:
        return None
    v = v_el.text if v_el.text is not None else ""
    if t == "s":
        return {"kind": "string", "text": shared[int(v)]}
    if t == "str":
        return {"kind": "string", "text": unescape_x(v)}
    if t == "b":
        return {"kind": "bool", "text": "true" if v.strip() in ("1", "true") else "false"}
    if t == "e":
        return {"kind": "error", "text": v}
    if t == "d":
        return {"kind": "datetime", "text": iso_text(v.removesuffix("Z"))}
    if v == "":
        return None
    s = int(c.get("s", "0"))
    if s < len(date_styles) and date_styles[s]:
        try:
            return {"kind": "datetime", "text": serial_to_text(v, date1904)}
        except OverflowError:
            pass  # no such date: the cell stays the number that it holds
    if "." in v or "e" in v or "E" in v:
        return {"kind": "float", "text": v}
    int(v)
    return {"kind": "int", "text": v}


def _sheet_rows(z, part, shared, date_styles, date1904):
    """Yield (row_index, cells) of every row that has a cell."""
    last_row = -1
    row_tag = c_tag = v_tag = is_tag = None
    # Column letters -> zero-based index, memoised per sheet.
    columns: dict[str, int] = {}
    with z.open(part) as f:
        for _, el in ET.iterparse(f, events=("end",)):
            tag = el.tag
            if tag != row_tag:
                if row_tag is not None or _local(tag) != "row":
                    continue
                # Cells and values share the namespace of the first row.
                row_tag = tag
                ns = _namespace(tag)
                c_tag, v_tag, is_tag = ns + "c", ns + "v", ns + "is"
            r = el.get("r")
            row_index = int(r) - 1 if r else last_row + 1
            last_row = row_index
            cells: list = []
            last_col = -1
            for c in el:
                if c.tag != c_tag:
                    continue
                ref = c.get("r")
                if ref:
                    m = _REF.match(ref)
                    if not m:
                        raise CorruptWorkbook(f"bad cell reference {ref!r}")
                    letters = m.group(1)
                    col = columns.get(letters)
                    if col is None:
                        col = columns[letters] = column_index(letters)
                else:
                    col = last_col + 1
                last_col = col
                value = _cell(c, v_tag, is_tag, shared, date_styles, date1904)
                if value is None:
                    continue
                if col >= len(cells):
                    cells.extend([None] * (col + 1 - len(cells)))
                cells[col] = value
            el.clear()
            if cells:
                yield row_index, cells


def _read_rows(data: bytes, expected_sheets):
    """Yield the rows and markers of a workbook; raises where it cannot be read."""
    z = zipfile.ZipFile(io.BytesIO(data))
    wb_part = _workbook_part(z)
    wb = _read_xml(z, wb_part)
    rels_part = posixpath.join(posixpath.dirname(wb_part), "_rels", posixpath.basename(wb_part) + ".rels")
    rels = _rels(z, rels_part)
    kinds = {rel.get("Id"): rel.get("Type", "").rsplit("/", 1)[-1] for rel in _read_xml(z, rels_part)}
    date1904 = False
    sheets = []
    for child in wb:
        name = _local(child.tag)
        if name == "workbookPr":
            date1904 = child.get("date1904", "0").lower() in ("1", "true")
        elif name == "sheets":
            for sh in child:
                rid = next(v for k, v in sh.attrib.items() if _local(k) == "id")
                # Chart, dialog and macro sheets have no rows.
                if kinds[rid] == "worksheet":
                    sheets.append((sh.get("name"), rels[rid]))
    parts = {kind: rels[rid] for rid, kind in kinds.items()}
    shared = _shared_strings(z, parts.get("sharedStrings"))
    date_styles = _date_styles(z, parts.get("styles"))
    for sheet_name, part in sheets:
        empty = True
        for row_index, cells in _sheet_rows(z, part, shared, date_styles, date1904):
            empty = False
            yield sheet_name, row_index, None, cells
        if empty:
            yield sheet_name, None, "empty_sheet", None
    present = {s for s, _ in sheets}
    for s in expected_sheets:
        if s not in present:
            yield s, None, "missing_sheet", None


def decode_workbook(data: bytes, expected_sheets: list[str] = (), held_rows: int = HELD_ROWS):
    """Yield all rows of one workbook as (sheet, row_index, error, cells) tuples.

    Never raises for bad input: an unreadable file gives one corrupt_file row and
    no other. At most ``held_rows`` rows are in memory at a time.
    """
    try:
        rows = _read_rows(data, expected_sheets)
        held = list(itertools.islice(rows, held_rows))
        longer = False
        for _ in rows:
            longer = True
    except Exception:
        yield None, None, "corrupt_file", None
        return
    yield from _read_rows(data, expected_sheets) if longer else held
