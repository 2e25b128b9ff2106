"""Reader for one sheet of an ``.xlsx`` workbook, for which Spark has no built-in data source.

The format limits a sheet to about a million rows, so a large feed arrives as multiple workbooks.
"""

import io
import re
import zlib
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from decimal import Decimal
from pathlib import PurePosixPath
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from zipfile import BadZipFile, ZipFile

# IDs of the built-in XLSX number formats that display a date.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 22}
# Exceptions raised by a corrupt archive, malformed XML or a dangling reference.
_CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    RuntimeError,
    ParseError,
    LookupError,
    ArithmeticError,
)


def sheet_rows(content: bytes, sheet: str) -> list[tuple[int, list[str | None]]]:
    """Return the row number and cells of each row stored in ``sheet``.

    Cells are strings indexed by column. Dates are formatted as ``yyyy-MM-dd`` and integers as plain
    digits. Raises ``ValueError`` if the workbook is corrupt or the sheet is missing.
    """
    try:
        workbook = ZipFile(io.BytesIO(content))
        if workbook.testzip():
            raise BadZipFile("a checksum is wrong")
        return list(_iter_sheet_rows(workbook, sheet))
    except _CORRUPT_WORKBOOK_ERRORS as error:
        raise ValueError(f"not an intact workbook with a sheet '{sheet}'") from error


def _iter_sheet_rows(
    workbook: ZipFile, sheet: str
) -> Iterator[tuple[int, list[str | None]]]:
    sheets = {
        elem.get("name"): elem
        for elem in _read_xml_part(workbook, "workbook.xml").iterfind("*/{*}sheet")
    }
    part_paths = {
        rel.get("Id"): rel.get("Target")
        for rel in _read_xml_part(workbook, "_rels/workbook.xml.rels")
    }
    [rel_id] = (value for name, value in sheets[sheet].items() if name.endswith("}id"))
    read_cell = _build_cell_reader(workbook)
    row_no = 0
    with workbook.open(str(PurePosixPath("/xl", part_paths[rel_id]))[1:]) as sheet_xml:
        for _, row in iterparse(sheet_xml):
            if row.tag.endswith("}row"):
                row_no = int(row.get("r", row_no + 1))
                cells = []
                for cell in row.iterfind("{*}c"):
                    cells += [None] * (_get_column_index(cell) - len(cells)) + [
                        read_cell(cell)
                    ]
                yield row_no, cells
                row.clear()


def _build_cell_reader(workbook: ZipFile) -> Callable[[Element], str | None]:
    """Build a function that converts a cell to text using the shared strings and date styles."""
    shared_strings = [
        _extract_rich_text(entry)
        for entry in _read_xml_part(workbook, "sharedStrings.xml")
    ]
    date_styles = _get_date_style_ids(_read_xml_part(workbook, "styles.xml"))
    properties = _read_xml_part(workbook, "workbook.xml").find("{*}workbookPr")
    uses_1904_epoch = properties is not None and properties.get("date1904") in (
        "1",
        "true",
    )
    epoch = date(1904, 1, 1) if uses_1904_epoch else date(1899, 12, 30)
    max_date_serial = (date.max - epoch).days

    def read_cell(cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        value = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            return "".join(map(_extract_rich_text, cell.iterfind("{*}is")))
        if cell_type == "s" and value:
            return shared_strings[int(value)]
        if cell_type == "d" and value:
            return value.partition("T")[0]
        if cell_type != "n" or not value:
            return value
        number = Decimal(value)
        if cell.get("s") in date_styles and 0 <= int(number) <= max_date_serial:
            return str(epoch + timedelta(days=int(number)))
        return str(int(number)) if number == int(number) else value

    return read_cell


def _get_date_style_ids(styles: Element) -> set[str]:
    """Return the IDs of the cell styles whose number format includes a day or a year."""
    date_format_ids = _DATE_FORMAT_IDS | {
        int(num_fmt.get("numFmtId"))
        for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt")
        if re.search(
            "[dy]",
            re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", num_fmt.get("formatCode")).lower(),
        )
    }
    return {
        str(style_id)
        for style_id, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        if int(style.get("numFmtId", 0)) in date_format_ids
    }


def _read_xml_part(workbook: ZipFile, name: str) -> Element:
    path = f"xl/{name}"
    return (
        fromstring(workbook.read(path))
        if path in workbook.namelist()
        else Element("missing")
    )


def _extract_rich_text(entry: Element) -> str:
    runs = [*entry.iterfind("{*}t"), *entry.iterfind("{*}r/{*}t")]
    return "".join(run.text or "" for run in runs)


def _get_column_index(cell: Element) -> int:
    """Return the zero-based column index (A is 0, AA is 26), or -1 if the cell has no reference."""
    column_no = 0
    for letter in cell.get("r", "").rstrip("0123456789"):
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    return column_no - 1
