"""Tests for parsing the XLSX cell types that spreadsheet applications write."""

from parcelspec.sources.xlsx import read_sheets
from tests.workbooks import make_workbook


def read_first_sheet(content):
    first_sheet, notes_sheet = (list(rows) for rows in read_sheets(content))
    assert notes_sheet == [(1, {1: "a note"})]
    return first_sheet


def test_reads_cells_as_displayed_values():
    shared_strings_xml = "<si><t>plain_x000D_</t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si>"
    rows_xml = """<row r="3"><c r="A3" t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="D3"/>
            <c r="AB3" t="str"><f>A1</f><v>formula</v></c></row>
        <row><c><v>1.0049999999999999</v></c><c><v>1E-3</v></c><c s="3"><v>7</v></c><c t="e"><v>#N/A</v></c>
            <c s="1"><v>45790</v></c><c s="2"><v>45790.75</v></c><c t="b"><v>1</v></c></row>"""
    expected_values = [
        "1.005",
        "0.001",
        "7",
        "#N/A",
        "2025-05-13 00:00:00",
        "2025-05-13 18:00:00",
        "True",
    ]
    assert read_first_sheet(make_workbook(rows_xml, shared_strings_xml)) == [
        (3, {1: "plain\r", 2: "rich", 28: "formula"}),
        (4, dict(enumerate(expected_values, start=1))),
    ]


def test_supports_1904_date_system():
    content = make_workbook(
        '<row><c s="1"><v>44328</v></c></row>', options='date1904="1"'
    )
    assert read_first_sheet(content) == [(1, {1: "2025-05-13 00:00:00"})]
