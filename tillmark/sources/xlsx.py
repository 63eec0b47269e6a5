"""Extract raw cell values from xlsx files on the executors. Type casting is left to Spark."""

import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from itertools import batched
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Data rows have ``cells`` and a one-character type code per cell in ``kinds``. Each file also emits one
# status row with a null ``sheet``, whose ``problem`` is null if parsing succeeded.
RAW_ROW_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "problem": pa.string(),
        "sheet": pa.string(),
        "row_no": pa.int64(),
        "from_1904": pa.bool_(),
        "kinds": pa.string(),
        "cells": pa.list_(pa.string()),
    }
)
TEXT = "t"
NUMBER = "n"
ISO_DATE = "d"
NOTHING = "-"

_Cell = tuple[str, str | None]
_EMPTY_CELL: _Cell = (NOTHING, None)
_ROWS_PER_BATCH = 10_000
_CHUNK_BYTES = 16_384
_ESCAPED_CHARACTER = re.compile("_x(00[01][0-9A-Fa-f]|005[Ff])_")
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def unpack_files(
    files: Iterator[pa.RecordBatch], sheet_pattern: str, headers: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Parse batches of files into ``RAW_ROW_SCHEMA`` batches, with the cells in the order of ``headers``.

    Rows are buffered until the file is fully parsed, so a corrupt file never produces partial data.
    The buffer is bounded by the xlsx limit of 1,048,576 rows per sheet.
    """
    for batch in files:
        for id_scalar, file_name, content in zip(
            *batch.select(["file_id", "file_name", "content"]).columns
        ):
            file_id, error_message = id_scalar.as_py(), None
            try:
                rows = (
                    (file_id, None, None, *row)
                    for row in _iter_workbook_rows(
                        content.as_py(), sheet_pattern, headers
                    )
                )
                row_batches = [
                    _to_arrow(chunk) for chunk in batched(rows, _ROWS_PER_BATCH)
                ]
            except _CORRUPT_FILE_ERRORS as error:
                row_batches, error_message = [], f"{type(error).__name__}: {error}"
            yield from row_batches
            yield _to_arrow(
                [
                    (
                        file_id,
                        file_name.as_py(),
                        error_message,
                        None,
                        None,
                        None,
                        None,
                        None,
                    )
                ]
            )


def _to_arrow(rows: Sequence[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [list(column) for column in zip(*rows)], schema=RAW_ROW_SCHEMA
    )


def _iter_workbook_rows(
    content: bytes, sheet_pattern: str, headers: Sequence[str]
) -> Iterator[tuple]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        rels = _read_relationships(archive, workbook_part)
        if not workbook.tag.endswith("workbook"):
            raise ValueError("the document is not a workbook")
        ns = workbook.tag.removesuffix("workbook")
        uses_1904_epoch = any(
            node.get("date1904") in ("1", "true")
            for node in workbook.iter(f"{ns}workbookPr")
        )
        shared_strings = []
        if "sharedStrings" in rels:
            shared_strings = [
                _text(item, ns)
                for item in _iter_child_elements(
                    archive, rels["sharedStrings"], f"{ns}sst"
                )
            ]
        for sheet in workbook.iter(f"{ns}sheet"):
            attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
            if re.fullmatch(sheet_pattern, attributes["name"], re.DOTALL):
                rows = _iter_child_elements(
                    archive, rels[attributes["id"]], f"*/{ns}sheetData"
                )
                for row_no, cell_types, cells in _iter_sheet_rows(
                    rows, ns, shared_strings, headers
                ):
                    yield attributes["name"], row_no, uses_1904_epoch, cell_types, cells


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both ID and the last segment of the type URI."""
    directory, name = posixpath.split(part)
    rels = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(directory, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[rel.attrib["Type"].rpartition("/")[2]] = target
    return rels


def _iter_child_elements(
    archive: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[Element]:
    """Parse an XML part incrementally, yielding the children of ``parent_path`` and freeing them after each chunk."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            if (parent := document.find(parent_path)) is not None:
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(f"{parent_path}/*")


def _iter_sheet_rows(
    rows: Iterator[Element], ns: str, shared_strings: list[str], headers: Sequence[str]
) -> Iterator[tuple]:
    row_no, columns = 0, [None] * len(headers)
    for row in rows:
        row_no, cells, column = int(row.get("r", row_no + 1)), {}, ""
        for cell in row.findall(f"{ns}c"):
            column = cell.get("r", "").rstrip("0123456789") or _next_column(column)
            if value := _cell(cell, ns, shared_strings):
                cells[column] = value
        if row_no == 1:
            column_by_header = {
                header: column for column, (_, header) in reversed(cells.items())
            }
            columns = [column_by_header.get(header) for header in headers]
        elif cells:
            cell_types, values = zip(
                *(cells.get(column, _EMPTY_CELL) for column in columns)
            )
            yield row_no, "".join(cell_types), values


def _next_column(column: str) -> str:
    if not column:
        return "A"
    return (
        _next_column(column[:-1]) + "A"
        if column[-1] == "Z"
        else column[:-1] + chr(ord(column[-1]) + 1)
    )


def _cell(cell: Element, ns: str, shared_strings: list[str]) -> _Cell | None:
    """Return a cell's type code and raw value, or None if it is blank."""
    cell_type, value = TEXT, cell.findtext(f"{ns}v")
    match cell.get("t", "n"):
        case "n":
            cell_type = NUMBER
        case "s":
            value = value and shared_strings[int(value)]
        case "inlineStr":
            value = "".join(_text(item, ns) for item in cell.findall(f"{ns}is"))
        case "b":
            value = value and ("FALSE" if value == "0" else "TRUE")
        case "d":
            cell_type = ISO_DATE
        case "e":
            return _EMPTY_CELL
    return (cell_type, value) if value else None


def _text(item: Element, ns: str) -> str:
    """Return the unescaped plain text of a string item, concatenating any rich text runs."""
    text = "".join(
        run.findtext(f"{ns}t", "") for run in (item, *item.findall(f"{ns}r"))
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
