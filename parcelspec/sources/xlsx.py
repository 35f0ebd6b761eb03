"""Read XLSX cell values as text. Runs on executors, so it uses only the standard library."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

# IDs of the built-in number formats for dates.
DATE_FORMAT_IDS = {"14", "15", "16", "17", "22"}
MAX_ROWS = 1 << 20

Rows = Iterator[tuple[int, dict[int, str]]]


def read_sheets(content: bytes) -> Iterator[Rows]:
    """Yield each sheet in tab order as an iterator of `(row_number, {column_number: text})`, both 1-based.

    Dates are returned as ISO strings. Consume a sheet's rows before advancing to the next sheet.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        workbook = ElementTree.fromstring(package.read("xl/workbook.xml"))
        uses_1904_epoch = any(
            option.get("date1904") in ("1", "true")
            for option in workbook.iterfind("{*}workbookPr")
        )
        epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        if corrupt_member := package.testzip():
            raise zipfile.BadZipFile(f"{corrupt_member} is corrupt")
        shared_strings = [
            _decode_text(item)
            for item in _iter_elements(
                package, "xl/sharedStrings.xml", "si", required=False
            )
        ]
        date_styles = _read_date_styles(package)
        for sheet_path in _iter_sheet_paths(package, workbook):
            yield _rows(
                _iter_elements(package, sheet_path, "row"),
                shared_strings,
                date_styles,
                epoch,
            )


def _rows(
    rows: Iterator[ElementTree.Element],
    shared_strings: list[str],
    date_styles: set[int],
    epoch: datetime,
) -> Rows:
    row_number = 0
    for row in rows:
        row_number = int(row.get("r", row_number + 1))
        cells, column = {}, 0
        for cell in row.iterfind("{*}c"):
            column = _column_number(cell.get("r", "")) or column + 1
            cell_type = cell.get("t", "n")
            value = cell.findtext("{*}v")
            if cell_type == "inlineStr":
                cells[column] = "".join(map(_decode_text, cell.iterfind("{*}is")))
            elif not value:
                continue
            elif cell_type == "s":
                cells[column] = shared_strings[int(value)]
            elif cell_type == "b":
                cells[column] = str(value == "1")
            elif cell_type != "n":
                cells[column] = value
            elif int(cell.get("s", 0)) in date_styles:
                cells[column] = str(
                    epoch + timedelta(seconds=round(float(value) * 86400))
                )
            else:
                # Round to 15 significant digits like Excel, so 1.0049999999999999 reads as the 1.005 that was entered.
                cells[column] = f"{Decimal(f'{float(value):.15g}'):f}"
        if not 0 < row_number <= MAX_ROWS:
            raise ValueError(f"no sheet has a row {row_number}")
        yield row_number, cells


def _iter_elements(
    package: zipfile.ZipFile, member: str, tag: str, required: bool = True
) -> Iterator[ElementTree.Element]:
    """Stream the XML elements with the given tag, clearing each after use to free memory."""
    if not required and member not in package.namelist():
        return
    with package.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _iter_sheet_paths(
    package: zipfile.ZipFile, workbook: ElementTree.Element
) -> Iterator[str]:
    relationships = _iter_elements(
        package, "xl/_rels/workbook.xml.rels", "Relationship"
    )
    targets = {rel.attrib["Id"]: rel.attrib["Target"] for rel in relationships}
    for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
        attributes = {
            name.rpartition("}")[2]: value for name, value in sheet.attrib.items()
        }
        yield posixpath.normpath(
            posixpath.join("xl", targets[attributes["id"]])
        ).lstrip("/")


def _read_date_styles(package: zipfile.ZipFile) -> set[int]:
    """Return the indices of date-formatted styles. Dates are stored as day counts, identifiable only by style."""
    if "xl/styles.xml" not in package.namelist():
        return set()
    styles = ElementTree.fromstring(package.read("xl/styles.xml"))
    date_formats = set(DATE_FORMAT_IDS)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        without_literals = re.sub(
            r'"[^"]*"|\[[^]]*]|\\.', "", custom_format.get("formatCode", "")
        )
        if re.search("[dy]", without_literals, re.IGNORECASE):
            date_formats.add(custom_format.get("numFmtId"))
    return {
        i
        for i, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        if style.get("numFmtId") in date_formats
    }


def _decode_text(item: ElementTree.Element) -> str:
    """Extract plain or rich text, decoding `_x000D_`-style escapes for characters that XML cannot preserve."""
    text = "".join(
        run.text or "" for path in ("{*}t", "{*}r/{*}t") for run in item.iterfind(path)
    )
    return re.sub("_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)


def _column_number(address: str) -> int:
    """Return the 1-based column number of a cell address (28 for `AB7`), or 0 if the address is empty."""
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
