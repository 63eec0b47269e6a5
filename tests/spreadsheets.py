"""A minimal xlsx writer and an in-memory reference reader for simple workbooks, used to test the distributed reader."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from xml.dom import minidom
from xml.sax.saxutils import escape

from tillmark.sources.schemas import LEDGER_HEADERS

HEADERS = list(LEDGER_HEADERS.values())
EXCEL_EPOCH = datetime(1899, 12, 30)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def workbook(
    sheets: Mapping[str, Sequence[Sequence] | str],
    *,
    inline: bool = False,
    properties: str = "",
) -> bytes:
    """Build an xlsx file. Each sheet is either a list of rows of Python values or raw row XML to write verbatim."""
    shared_strings: dict[str, int] = {}

    def render_cell(cell_ref: str, value) -> str:
        if isinstance(value, datetime):
            value = (value - EXCEL_EPOCH) / timedelta(days=1)
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{cell_ref}"><v>{value!r}</v></c>'
        if inline:
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        return f'<c r="{cell_ref}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        return f'<row r="{row_number}">{"".join(render_cell(f"{chr(65 + i)}{row_number}", v) for i, v in enumerate(values))}</row>'

    def render_relationships(*entries: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="id{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(entries)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    parts = {}
    for n, rows in enumerate(sheets.values()):
        rows_xml = (
            rows
            if isinstance(rows, str)
            else "".join(
                render_row(*numbered_row) for numbered_row in enumerate(rows, start=1)
            )
        )
        parts[f"xl/tab{n}.xml"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{n + 1}" r:id="id{n}"/>'
        for n, name in enumerate(sheets)
    )
    parts["xl/_rels/book.xml.rels"] = render_relationships(
        *(("worksheet", f"/{part}") for part in parts), ("sharedStrings", "s.xml")
    )
    parts["xl/book.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{properties}<sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/s.xml"] = (
        f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(f"<si><t>{escape(s)}</t></si>" for s in shared_strings)}</sst>'
    )
    parts["_rels/.rels"] = render_relationships(("officeDocument", "xl/book.xml"))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def read_ledger(content: bytes) -> list[tuple] | None:
    """Return the sheet name, row number and eight values of each line in the yearly sheets, or None for a non-ZIP file."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node) -> str:
        return node.nodeValue or "".join(map(get_text, node.childNodes))

    def parse_cell(cell) -> str | float | None:
        parsers = {
            "": float,
            "s": lambda index: shared_strings[int(index)],
            "inlineStr": str,
            "e": lambda _: None,
        }
        return (
            parsers[cell.getAttribute("t")](get_text(cell)) if get_text(cell) else None
        )

    shared_strings = [
        get_text(item) for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    parts = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    lines = []
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        rows = {
            int(row.getAttribute("r")): {
                cell.getAttribute("r")[0]: parse_cell(cell) for cell in row.childNodes
            }
            for row in find_elements(f"xl/{parts[sheet.getAttribute('r:id')]}", "row")
        }
        column_by_header = {
            header: column for column, header in rows.pop(1, {}).items()
        }
        lines += [
            (
                sheet.getAttribute("name"),
                row_number,
                *(
                    _cast_cell_value(header, cells.get(column_by_header.get(header)))
                    for header in HEADERS
                ),
            )
            for row_number, cells in rows.items()
            if sheet.getAttribute("name").startswith("Year ")
            and set(cells.values()) - {None, ""}
        ]
    return lines


def _cast_cell_value(header: str, value: str | float | None):
    is_text = header in ("Invoice", "StockCode", "Description", "Country")
    if not isinstance(value, float):
        return value if is_text and value else None
    if is_text:
        return str(int(value) if value.is_integer() else value)
    if header == "InvoiceDate":
        return EXCEL_EPOCH + timedelta(seconds=round(value * 86_400))
    return value if header == "Price" else int(value) if value.is_integer() else None
