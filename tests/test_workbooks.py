"""Tests for reading workbook cells as strings. The corrupt workbooks are synthetic test data."""

from __future__ import annotations

import html
import io
import os
import re
import zipfile
from datetime import datetime, timedelta
from functools import partial
from itertools import zip_longest
from struct import pack, unpack
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest

from afluente.sources import workbooks
from afluente.sources.errors import UnreadableFile
from tests.builders import (
    build_biff_record,
    ods_from_xml,
    ods_of,
    xls_from_records,
    xls_of,
    xlsx_from_xml,
    xlsx_of,
)

WORKBOOK_WRITERS = [
    ("xlsx", xlsx_of),
    ("xlsx", partial(xlsx_of, from_1904=True)),
    ("xls", xls_of),
    ("xls", partial(xls_of, from_1904=True)),
    ("ods", ods_of),
]


def read_sheet(content, file_format):
    header, rows = workbooks.open_sheet(content, file_format)
    return header, list(rows)


@pytest.mark.parametrize("repeats", [1, 400])
@pytest.mark.parametrize(("file_format", "write"), WORKBOOK_WRITERS)
def test_cell_values_are_consistent_across_formats(file_format, write, repeats):
    long_text = " plain, São 数😀 <&>\nnext line " * repeats
    sheet = [
        [],
        [None, "Código", 2024, True],
        ["007", 7.0, 0.1, False, "beyond the header"],
        [None, "", None],
        [long_text, 1e-7, -1e21, datetime(2024, 2, 29)],
        [datetime(2023, 12, 31, 23, 59, 59, 700_000), datetime(2023, 5, 6, 7, 8, 9)],
    ]
    assert read_sheet(write(sheet), file_format) == (
        ["", "Código", "2024", "true"],
        [
            ["007", "7", "0.1", "false"],
            [long_text, "0.0000001", "-1" + "0" * 21, "2024-02-29"],
            ["2024-01-01", "2023-05-06 07:08:09", None, None],
        ],
    )


def test_xlsx_parses_formulas_errors_and_rich_text():
    header = (
        '<row><c t="s"><v>0</v></c><c r="F1" t="inlineStr"><is><t>f</t></is></c></row>'
    )
    cells = (
        '<c t="str"><f>A1</f><v>a_x000D_b</v></c><c t="e"><v>#N/A</v></c><c><f>1+1</f><v>2</v></c>'
        '<c s="1"><v>59</v></c><c t="d"><v>2024-01-02T03:04:05Z</v></c><c s="1"><v>1e12</v></c>'
    )
    shared_strings = "<si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si>"
    assert read_sheet(
        xlsx_from_xml(f"{header}<row>{cells}</row>", shared_strings), "xlsx"
    ) == (
        ["rich", "", "", "", "", "f"],
        [["a\rb", None, "2", "1900-02-28", "2024-01-02 03:04:05", "1000000000000"]],
    )


def test_ods_expands_repeats_and_whitespace_and_ignores_comments():
    paragraph = '<text:p><text:s text:c="2"/>a<text:tab/><text:span>b<text:line-break/></text:span>c</text:p>'
    rows = (
        '<table:table-row table:number-rows-repeated="1000000"><table:table-cell table:number-columns-repeated="1024"/>'
        '</table:table-row><table:table-row table:number-rows-repeated="3"><table:covered-table-cell/>'
        '<table:table-cell table:number-columns-repeated="2" office:value-type="string">'
        f"<office:annotation><text:p>comment</text:p></office:annotation>{paragraph}</table:table-cell></table:table-row>"
    )
    text = "  a\tb\nc"
    assert read_sheet(ods_from_xml(rows), "ods") == (
        ["", text, text],
        [[None, text, text]] * 2,
    )


def test_xls_parses_rk_numbers_formulas_and_errors():
    def build_formula_record(column, result):
        return build_biff_record(0x06, pack("<HHH8s8x", 2, column, 0, result))

    rk_values = pack(
        "<" + "Hi" * 4,
        0,
        -7 << 2 | 2,
        0,
        1234 << 2 | 3,
        0,
        0x3FF80000,
        1,
        45_292 << 2 | 2,
    )
    chart = (
        build_biff_record(0x809, bytes(16))
        + build_biff_record(0x203, pack("<HHHd", 9, 0, 0, 9))
        + build_biff_record(0xA)
    )
    records = [
        build_biff_record(0x204, pack("<HHHHB", 0, 3, 0, 1, 0) + b"\xe9"),
        build_biff_record(0xBD, pack("<HH", 1, 0) + rk_values + pack("<H", 3)),
        chart,
        build_formula_record(0, pack("<d", 2.5)),
        build_formula_record(1, bytes(6) + b"\xff\xff")
        + build_biff_record(0x207, pack("<HB", 2, 0) + b"ok"),
        build_formula_record(2, b"\1\0\1\0\0\0\xff\xff"),
        build_formula_record(3, b"\2\0\7\0\0\0\xff\xff"),
        build_biff_record(0x205, pack("<HHHBB", 3, 0, 0, 7, 1)),
    ]
    assert read_sheet(xls_from_records(b"".join(records)), "xls") == (
        ["", "", "", "é"],
        [["-7", "12.34", "1.5", "2024-01-01"], ["2.5", "ok", "true", None]],
    )


@pytest.mark.parametrize(("file_format", "write"), WORKBOOK_WRITERS[::2])
def test_corrupt_empty_or_wrong_format_workbook_raises_unreadable_file(
    file_format, write
):
    valid_content = write([["name"], *[["value"]] * 300])
    wrong_format_files = [
        writer([["name"]])
        for other_format, writer in WORKBOOK_WRITERS
        if other_format != file_format
    ]
    for content in (
        b"",
        b"<html>",
        valid_content[: len(valid_content) // 2],
        write([[], [None]]),
        ods_from_xml("", body="text"),
        *wrong_format_files,
    ):
        with pytest.raises(UnreadableFile):
            read_sheet(content, file_format)


@pytest.mark.parametrize(("file_format", "write"), [("xlsx", xlsx_of), ("ods", ods_of)])
def test_checksum_mismatch_raises_unreadable_file(file_format, write):
    with pytest.raises(UnreadableFile):
        read_sheet(
            write([["name"], ["intact"]]).replace(b"intact", b"broken"), file_format
        )


@pytest.mark.parametrize(("held_cells", "n_parses"), [(1_000, 1), (10, 2)])
def test_sheet_over_buffer_limit_is_fully_validated_then_streamed(held_cells, n_parses):
    content = xlsx_of([["name"], *([f"value {n}"] for n in range(100))])
    reader = Mock(wraps=workbooks.xlsx.first_sheet)
    with patch.object(workbooks, "_HELD_CELLS", held_cells), patch.dict(
        workbooks._READERS, xlsx=reader
    ):
        assert read_sheet(content, "xlsx") == (
            ["name"],
            [[f"value {n}"] for n in range(100)],
        )
        assert reader.call_count == n_parses
        with pytest.raises(UnreadableFile):
            workbooks.open_sheet(content.replace(b"value 99", b"broken 9"), "xlsx")


def test_memory_error_is_not_wrapped_as_unreadable_file():
    with patch.dict(
        workbooks._READERS, xlsx=Mock(side_effect=MemoryError)
    ), pytest.raises(MemoryError):
        read_sheet(xlsx_of([["name"]]), "xlsx")


def test_ods_sheet_can_exceed_spreadsheet_column_limit():
    cell = '<table:table-cell table:number-columns-repeated="20000"><text:p>x</text:p></table:table-cell>'
    assert read_sheet(
        ods_from_xml(f"<table:table-row>{cell}</table:table-row>"), "ods"
    ) == (["x"] * 20_000, [])


def load_sample_workbooks(suffix: str) -> list[bytes]:
    staged_files = pq.read_table(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "staged_files.parquet")
    ).to_pylist()
    return [
        file["content"]
        for file in staged_files
        if file["caminho_local"].endswith(suffix) and file["content"]
    ]


def test_sample_xlsx_cells_match_shared_strings_xml():
    n_compared = 0
    for content in load_sample_workbooks(".xlsx"):
        if (
            not zipfile.is_zipfile(io.BytesIO(content))
            or b"xl/sharedStrings.xml" not in content
        ):
            continue
        archive = zipfile.ZipFile(io.BytesIO(content))
        string_items = re.findall(
            "(?s)<si>(.*?)</si>", archive.read("xl/sharedStrings.xml").decode()
        )
        shared_strings = [
            html.unescape(re.sub("<[^>]*>", "", item)) for item in string_items
        ]
        rel_id = re.search(
            '<sheet [^>]*r:id="(.*?)"', archive.read("xl/workbook.xml").decode()
        )[1]
        relationship = re.search(
            f'<[^>]*Id="{rel_id}"[^>]*>',
            archive.read("xl/_rels/workbook.xml.rels").decode(),
        )[0]
        sheet_xml = archive.read(
            "xl/" + re.search('(worksheets/[^"]*)"', relationship)[1]
        ).decode()
        header, rows = read_sheet(content, "xlsx")
        for col_index, col_letter in enumerate("ABCDE"[: len(header)]):
            string_indices = re.findall(
                f'<c r="{col_letter}[0-9]+"[^>]* t="s"[^>]*><v>([0-9]+)', sheet_xml
            )
            cells = iter(row[col_index] for row in (header, *rows))
            assert all(
                shared_strings[int(index)] in cells
                for index in string_indices
                if shared_strings[int(index)]
            )
            n_compared += len(string_indices)
    assert n_compared > 100


def parse_ods_cell_value(attributes_xml: str, body: str) -> object:
    attributes = dict(re.findall('([a-z:-]+)="(.*?)"', attributes_xml))
    if attributes.get("calcext:value-type") == "error":
        return None
    for name, parse in (
        ("value", float),
        ("date-value", datetime.fromisoformat),
        ("boolean-value", str),
    ):
        if f"office:{name}" in attributes:
            return parse(attributes[f"office:{name}"])
    body = re.sub(
        '<text:s(?: text:c="([0-9]+)")?/>', lambda match: " " * int(match[1] or 1), body
    )
    body = body.replace("<text:tab/>", "\t").replace("</text:p><text:p>", "\n")
    return html.unescape(re.sub("<[^>]*>", "", body)) or None


def test_sample_ods_cells_match_content_xml():
    def find_elements(name: str, xml: str) -> list[tuple[str, str, int]]:
        matches = re.findall(
            f"(?s)<table:table-{name}([^>]*?)(?:/>|>(.*?)</table:table-{name}>)", xml
        )
        return [
            (attrs, body, int([*re.findall('-repeated="([0-9]+)"', attrs), 1][0]))
            for attrs, body in matches
        ]

    n_compared = 0
    for content in filter(
        lambda content: zipfile.is_zipfile(io.BytesIO(content)),
        load_sample_workbooks(".ods"),
    ):
        if b"content.xml" not in content:
            continue
        sheet_xml = (
            zipfile.ZipFile(io.BytesIO(content))
            .read("content.xml")
            .decode()
            .split("</table:table>")[0]
        )
        expected_rows = []
        for _, row_xml, n_rows in find_elements("row", sheet_xml):
            values = [
                value
                for *cell, n in find_elements("cell", row_xml)
                for value in [parse_ods_cell_value(*cell)] * n
            ]
            expected_rows += [values] * n_rows if set(values) - {None} else []
        if expected_rows:
            header, rows = read_sheet(content, "ods")
            for cells, values in zip([header, *rows], expected_rows, strict=True):
                for cell, value in zip_longest(cells, values[: len(header)]):
                    parse = {float: float, datetime: datetime.fromisoformat}.get(
                        type(value), str
                    )
                    assert (parse(cell) if cell else None) == value
                    n_compared += 1
    assert n_compared > 100


def test_sample_xls_number_records_are_read_as_numbers_or_timestamps():
    # BIFF records: worksheet BOF, DATEMODE (1904 date system) and NUMBER (row, column, format index, double).
    sheet_bof = b"\x09\x08\x10\x00\x00\x06\x10\x00"
    datemode_1904 = b"\x22\x00\x02\x00\x01\x00"
    number_pattern = rb"(?s)\x03\x02\x0e\x00(.{14})"
    n_compared = 0
    for content in (
        content for content in load_sample_workbooks(".xls") if sheet_bof in content
    ):
        workbook_globals, sheet, *_ = content.split(sheet_bof)
        epoch = (
            datetime(1904, 1, 1)
            if datemode_1904 in workbook_globals
            else datetime(1899, 12, 30)
        )
        header, rows = read_sheet(content, "xls")
        columns = [filter(None, cells) for cells in zip(header, *rows, strict=True)]
        for _, col_index, _, value in (
            unpack("<HHHd", record) for record in re.findall(number_pattern, sheet)
        ):
            timestamp = str(
                epoch + timedelta(seconds=round(value % 100_000 * 86_400))
            ).removesuffix(" 00:00:00")
            assert any(
                cell in (repr(value).removesuffix(".0"), timestamp)
                for cell in columns[col_index]
            )
            n_compared += 1
    assert n_compared > 100
