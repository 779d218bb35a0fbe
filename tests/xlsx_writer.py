"""A tiny XLSX writer for tests: hand-written parts, so decoder bugs cannot
hide behind a shared library."""

import io
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def col_letters(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def cell_xml(ref, value, shared):
    """value: None, str, bool, int, float, ('date', serial), ('error', code), ('raw', xml)."""
    if value is None:
        return ""
    if isinstance(value, tuple) and value[0] == "raw":
        return value[1].replace("{ref}", ref)
    if isinstance(value, tuple) and value[0] == "date":
        return f'<c r="{ref}" s="1"><v>{value[1]}</v></c>'
    if isinstance(value, tuple) and value[0] == "error":
        return f'<c r="{ref}" t="e"><v>{escape(value[1])}</v></c>'
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    if shared is not None:
        if value not in shared:
            shared[value] = len(shared)
        return f'<c r="{ref}" t="s"><v>{shared[value]}</v></c>'
    sp = ' xml:space="preserve"' if value != value.strip() else ""
    return f'<c r="{ref}" t="inlineStr"><is><t{sp}>{escape(value)}</t></is></c>'


def workbook_bytes(sheets, shared_strings=True, date1904=False, styles=None):
    """sheets: list of (name, {row_index: [values]}) with 0-based row indexes."""
    shared = {} if shared_strings else None
    sheet_parts = []
    for _, rows in sheets:
        body = []
        for r in sorted(rows):
            cells = "".join(
                cell_xml(f"{col_letters(j)}{r + 1}", v, shared) for j, v in enumerate(rows[r])
            )
            body.append(f'<row r="{r + 1}">{cells}</row>')
        sheet_parts.append(
            f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN}"><sheetData>'
            + "".join(body)
            + "</sheetData></worksheet>"
        )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("_rels/.rels", f'<Relationships xmlns="{PKG}"><Relationship Id="rId1" '
                   'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
                   'officeDocument" Target="xl/workbook.xml"/></Relationships>')
        pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
        sh = "".join(
            f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 10}"/>'
            for i, (n, _) in enumerate(sheets)
        )
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}'
                   f"<sheets>{sh}</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i + 10}" Type="{REL}/worksheet" '
            f'Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets))
        )
        rels += f'<Relationship Id="rId1" Type="{REL}/styles" Target="styles.xml"/>'
        rels += f'<Relationship Id="rId2" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/>'
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        z.writestr("xl/styles.xml", styles or (
            f'<styleSheet xmlns="{MAIN}"><cellXfs count="2"><xf numFmtId="0"/>'
            '<xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>'))
        for i, part in enumerate(sheet_parts):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", part)
        sis = "".join(
            f'<si><t xml:space="preserve">{escape(s)}</t></si>'
            for s, _ in sorted((shared or {}).items(), key=lambda kv: kv[1])
        )
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sis}</sst>')
    return buf.getvalue()
