"""Builds small .xlsx workbooks for tests, with the standard library only."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def workbook(rows, inline: bool = False, rich: set | None = None, numbers: set | None = None,
             sheet_path: str = "worksheets/data.xml") -> bytes:
    """A one-sheet workbook; None cells are left out. ``rich`` holds (row, col) cells
    written as two rich-text runs, ``numbers`` (row, col) cells written as numbers."""
    rich, numbers = rich or set(), numbers or set()
    strings: list[str] = []
    index: dict[str, int] = {}
    out_rows = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, value in enumerate(row):
            if value is None:
                continue
            ref = f"{_col(c)}{r}"
            if (r - 1, c) in numbers:
                cells.append(f'<c r="{ref}"><v>{escape(value)}</v></c>')
            elif inline:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>')
            else:
                key = ("rich:" if (r - 1, c) in rich else "") + value
                if key not in index:
                    index[key] = len(strings)
                    if (r - 1, c) in rich:
                        half = len(value) // 2
                        strings.append(
                            f'<si><r><t xml:space="preserve">{escape(value[:half])}</t></r>'
                            f'<r><rPr><b/></rPr><t xml:space="preserve">{escape(value[half:])}</t></r>'
                            f'<rPh sb="0" eb="1"><t>PHONETIC</t></rPh></si>'
                        )
                    else:
                        strings.append(f'<si><t xml:space="preserve">{escape(value)}</t></si>')
                cells.append(f'<c r="{ref}" t="s"><v>{index[key]}</v></c>')
        out_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    sheet = f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN}"><sheetData>{"".join(out_rows)}</sheetData></worksheet>'
    sst = f'<?xml version="1.0" encoding="UTF-8"?><sst xmlns="{MAIN}">{"".join(strings)}</sst>'
    book = (
        f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
        f'<sheet name="First" sheetId="1" r:id="rIdA"/><sheet name="Second" sheetId="2" r:id="rIdB"/></sheets></workbook>'
    )
    rels = (
        f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="{PKG}">'
        f'<Relationship Id="rIdB" Type="{REL}/worksheet" Target="worksheets/other.xml"/>'
        f'<Relationship Id="rIdA" Type="{REL}/worksheet" Target="{sheet_path}"/>'
        f'<Relationship Id="rIdS" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/></Relationships>'
    )
    other = f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>not this sheet</t></is></c></row></sheetData></worksheet>'
    root_rels = (
        f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="{PKG}">'
        f'<Relationship Id="rId1" Type="{REL}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr("_rels/.rels", root_rels)
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr(f"xl/{sheet_path}", sheet)
        z.writestr("xl/worksheets/other.xml", other)
        if not inline:
            z.writestr("xl/sharedStrings.xml", sst)
    return buf.getvalue()
