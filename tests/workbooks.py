"""Helpers for building test XLSX workbooks with the package structure that spreadsheet applications write."""

from __future__ import annotations

import io
import zipfile

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)

# Cell styles 1 and 2 are date formats. Style 3 is a currency format: "d" appears only in its colour code and quoted literal.
STYLES_XML = f"""<styleSheet {MAIN_XMLNS}>
    <numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm"/>
        <numFmt numFmtId="165" formatCode="[Red]0.00 &quot;USD&quot;"/></numFmts>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


def text_row(*cells: str) -> str:
    return (
        "<row>"
        + "".join(f'<c t="inlineStr"><is><t>{cell}</t></is></c>' for cell in cells)
        + "</row>"
    )


def make_workbook(
    rows_xml: str,
    shared_strings_xml: str = "",
    options: str = "",
    second: str = text_row("a note"),
) -> bytes:
    """Build a two-sheet workbook from `rows_xml` and `second`, storing the sheets in reverse order in the ZIP archive."""
    members = {
        "xl/workbook.xml": f"""<workbook {MAIN_XMLNS} {RELATIONSHIPS_XMLNS}><workbookPr {options}/>
            <sheets><sheet name="Statement" r:id="rId7"/><sheet name="Notes" r:id="rId1"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": """<Relationships><Relationship Id="rId1" Target="worksheets/sheet1.xml"/>
            <Relationship Id="rId7" Target="/xl/worksheets/sheet2.xml"/></Relationships>""",
        "xl/styles.xml": STYLES_XML,
        "xl/sharedStrings.xml": f"<sst {MAIN_XMLNS}>{shared_strings_xml}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {MAIN_XMLNS}><sheetData>{second}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()
