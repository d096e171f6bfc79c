"""Reader for Office Open XML workbooks (ECMA-376)."""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Iterator
from datetime import datetime
from functools import cache, reduce
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

from afluente.sources.workbooks.values import NumberStyles, Row, format_datetime

_ESCAPE = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")


def first_sheet(content: bytes) -> Iterator[Row]:
    package = ZipFile(io.BytesIO(content))
    workbook_part = _read_relationships(package, "")["officeDocument"]
    workbook = fromstring(package.read(workbook_part))
    parts = _read_relationships(package, workbook_part)
    namespace = workbook.tag.removesuffix("workbook")

    shared_strings = []
    if "sharedStrings" in parts:
        shared_strings = [
            _rich_text(item, namespace)
            for item in _iter_elements(
                package, parts["sharedStrings"], f"{namespace}si"
            )
        ]
    styles = _parse_number_styles(
        workbook,
        fromstring(package.read(parts["styles"]) if "styles" in parts else "<a/>"),
    )
    sheet = workbook.find("{*}sheets/{*}sheet")
    sheet_id = next(value for name, value in sheet.items() if name.endswith("}id"))

    for element in _iter_elements(package, parts[sheet_id], f"{namespace}row"):
        row, column = {}, -1
        for cell in element.findall(f"{namespace}c"):
            address = cell.get("r")
            column = (
                _column_index(address.rstrip("0123456789")) if address else column + 1
            )
            if text := _cell_text(cell, namespace, shared_strings, styles):
                row[column] = text
        yield row


def _read_relationships(package: ZipFile, part: str) -> dict[str, str]:
    """Return the parts referenced by ``part``, keyed by both relationship ID and relationship type."""
    folder, name = posixpath.split(part)
    targets = {}
    for relationship in fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join("/", folder, relationship.get("Target"))
        )[1:]
        targets[relationship.get("Id")] = targets[
            posixpath.basename(relationship.get("Type"))
        ] = target
    return targets


def _iter_elements(package: ZipFile, part: str, tag: str) -> Iterator[Element]:
    for _, element in iterparse(package.open(part)):
        if element.tag == tag:
            yield element
            element.clear()


def _parse_number_styles(workbook: Element, styles: Element) -> NumberStyles:
    return NumberStyles.of(
        [
            int(style.get("numFmtId", 0))
            for style in styles.iterfind("{*}cellXfs/{*}xf")
        ],
        {
            int(fmt.get("numFmtId")): fmt.get("formatCode")
            for fmt in styles.iterfind("{*}numFmts/{*}numFmt")
        },
        any(
            options.get("date1904") in ("1", "true")
            for options in workbook.iterfind("{*}workbookPr")
        ),
    )


@cache
def _column_index(letters: str) -> int:
    if not re.fullmatch("[A-Z]{1,3}", letters):
        raise ValueError(f"no such column: {letters!r}")
    return (
        reduce(lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1, letters, 0)
        - 1
    )


def _rich_text(item: Element, namespace: str) -> str:
    """Return the text of a string item and its rich text runs, excluding phonetic hints."""
    text = "".join(
        node.findtext(f"{namespace}t", "")
        for node in (item, *item.findall(f"{namespace}r"))
    )
    return _unescape(text)


def _unescape(text: str) -> str:
    return _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)


def _cell_text(
    cell: Element, namespace: str, shared_strings: list[str], styles: NumberStyles
) -> str | None:
    value = cell.findtext(f"{namespace}v")
    match cell.get("t", "n"):
        case "inlineStr":
            return "".join(
                _rich_text(item, namespace) for item in cell.findall(f"{namespace}is")
            )
        case "n" if value:
            return styles.text(float(value), int(cell.get("s", 0)))
        case "s" if value:
            return shared_strings[int(value)]
        case "str" if value:
            return _unescape(value)
        case "b" if value:
            return "true" if value in ("1", "true") else "false"
        case "d" if value:
            return format_datetime(datetime.fromisoformat(value))
    return None
