"""Helpers that generate small daily input files and XLSX workbooks for tests."""

from collections import defaultdict
from xml.sax.saxutils import escape
from zipfile import ZipFile

NAMESPACES = (
    'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)
STYLES = """
    <numFmts><numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>
             <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
"""


def write_workbook(path, sheet, rows_xml, shared_strings_xml=""):
    parts = {
        "workbook.xml": f'<sheets><sheet name="{sheet}" sheetId="1" r:id="r7"/></sheets>',
        "_rels/workbook.xml.rels": '<Relationship Id="r7" Target="worksheets/one.xml"/>',
        "worksheets/one.xml": f"<sheetData>{rows_xml}</sheetData>",
        "sharedStrings.xml": shared_strings_xml,
        "styles.xml": STYLES,
    }
    with ZipFile(path, "w") as workbook:
        for name, content in parts.items():
            workbook.writestr(f"xl/{name}", f"<part {NAMESPACES}>{content}</part>")


def build_row_xml(row_no, cells):
    cell_template = '<c t="inlineStr"><is><t>{}</t></is></c>'
    cells_xml = (
        "<c/>" if text is None else cell_template.format(escape(text)) for text in cells
    )
    return f'<row r="{row_no}">{"".join(cells_xml)}</row>'


def build_rows_xml(*rows):
    return "".join(build_row_xml(row_no, cells) for row_no, cells in enumerate(rows, 1))


def write_inbox(folder, lines, sheet_rows, sheet_by_feed):
    """Write the two inbox tables as text files and workbooks, keeping only each feed's sheet."""
    text_files = defaultdict(dict)
    workbooks = defaultdict(str)
    for name, row_no, text in lines:
        text_files[name][row_no] = text
    for name, file_lines in text_files.items():
        rows = (file_lines.get(row_no, "") for row_no in range(1, max(file_lines) + 1))
        (folder / name).write_text(
            "".join(f"{row}\n" for row in rows), encoding="utf-8"
        )
    for name, sheet, row_no, cells in sorted(sheet_rows, key=lambda row: row[:3]):
        if sheet_by_feed.get(name.split("_")[0]) == sheet:
            workbooks[name, sheet] += build_row_xml(row_no, cells)
    for (name, sheet), rows in workbooks.items():
        write_workbook(folder / name, sheet, rows)
