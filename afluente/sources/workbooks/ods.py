"""Reader for OpenDocument spreadsheets (OASIS ODF 1.2)."""

from __future__ import annotations

import io
from collections.abc import Iterator
from datetime import datetime
from itertools import repeat
from xml.etree.ElementTree import Element, iterparse
from zipfile import ZipFile

from afluente.sources.workbooks.values import Row, format_datetime, format_number

_OFFICE_NS = "{urn:oasis:names:tc:opendocument:xmlns:office:1.0}"
_TABLE_NS = "{urn:oasis:names:tc:opendocument:xmlns:table:1.0}"
_TEXT_NS = "{urn:oasis:names:tc:opendocument:xmlns:text:1.0}"
_CALC_NS = "{urn:org:documentfoundation:names:experimental:calc:xmlns:calcext:1.0}"


def first_sheet(content: bytes) -> Iterator[Row]:
    in_first_sheet, is_spreadsheet = True, False
    # Keep parsing past the first sheet, because the ZIP checksum is only verified at the end of the stream.
    for _, element in iterparse(ZipFile(io.BytesIO(content)).open("content.xml")):
        if element.tag == f"{_TABLE_NS}table-row":
            if in_first_sheet and (row := _parse_row(element)):
                yield from repeat(
                    row, int(element.get(f"{_TABLE_NS}number-rows-repeated", 1))
                )
            element.clear()
        elif element.tag == f"{_TABLE_NS}table":
            in_first_sheet = False
        elif element.tag == f"{_OFFICE_NS}spreadsheet":
            is_spreadsheet = True
    if not is_spreadsheet:
        raise ValueError("the document is no spreadsheet")


def _parse_row(element: Element) -> Row:
    row, column = {}, 0
    for cell in element:
        end = column + int(cell.get(f"{_TABLE_NS}number-columns-repeated", 1))
        if text := _cell_text(cell):
            row.update(dict.fromkeys(range(column, end), text))
        column = end
    return row


def _cell_text(cell: Element) -> str | None:
    if cell.get(f"{_CALC_NS}value-type") == "error":
        return None
    match cell.get(f"{_OFFICE_NS}value-type"):
        case "float" | "percentage" | "currency":
            return format_number(float(cell.get(f"{_OFFICE_NS}value")))
        case "date":
            return format_datetime(
                datetime.fromisoformat(cell.get(f"{_OFFICE_NS}date-value"))
            )
        case "boolean":
            return (
                "true"
                if cell.get(f"{_OFFICE_NS}boolean-value").lower() in ("true", "1")
                else "false"
            )
    paragraphs = "\n".join(map(_paragraph_text, cell.findall(f"{_TEXT_NS}p")))
    return cell.get(f"{_OFFICE_NS}string-value", paragraphs)


def _paragraph_text(node: Element) -> str:
    if node.tag == f"{_TEXT_NS}s":
        return " " * int(node.get(f"{_TEXT_NS}c", 1))
    if node.tag == f"{_TEXT_NS}tab":
        return "\t"
    if node.tag == f"{_TEXT_NS}line-break":
        return "\n"
    return (node.text or "") + "".join(
        _paragraph_text(child) + (child.tail or "") for child in node
    )
