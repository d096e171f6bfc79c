"""Build small archives and workbooks with known content for tests.

A sheet is a list of rows, whose cells are ``None``, strings, booleans, numbers or datetimes. Every
workbook also gets a second sheet, which readers are expected to ignore.
"""

from __future__ import annotations

import io
import warnings
import zipfile
from datetime import datetime
from struct import pack
from xml.sax.saxutils import escape

_OTHER_SHEET = [["not", "this"], ["sheet", "here"]]
_OPEN_XML = "http://schemas.openxmlformats.org"
_OPEN_DOCUMENT = "urn:oasis:names:tc:opendocument:xmlns"


def build_zip(
    *entries: tuple[str, bytes | str], method: int = zipfile.ZIP_STORED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in entries:
            archive.writestr(zipfile.ZipInfo(name), content, method)
    return buffer.getvalue()


def _to_excel_serial(timestamp: datetime, from_1904: bool) -> float:
    return (
        timestamp - (datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30))
    ).total_seconds() / 86400


def xlsx_from_xml(
    rows_xml: str, shared_strings_xml: str = "", from_1904: bool = False
) -> bytes:
    """Build an XLSX workbook from raw row and shared string XML.

    Style 1 is a built-in date format, 2 a custom date format, and 3 a number format containing letters.
    """
    main_xmlns = f'xmlns="{_OPEN_XML}/spreadsheetml/2006/main"'
    rels_ns = f"{_OPEN_XML}/officeDocument/2006/relationships"

    def build_rels_xml(*targets: tuple[str, str]) -> str:
        relationships = (
            f'<Relationship Id="r{i}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{_OPEN_XML}/package/2006/relationships">{"".join(relationships)}</Relationships>'

    sheets = '<sheets><sheet name="a" r:id="r1"/><sheet name="b" r:id="r0"/></sheets>'
    formats = '<numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/>'
    formats += '<numFmt numFmtId="165" formatCode="[Red]0&quot; dias&quot;"/>'
    styles = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 164, 165))
    parts = (
        ("worksheet", "sheet1.xml"),
        ("worksheet", "/xl/sheet2.xml"),
        ("styles", "st.xml"),
        ("sharedStrings", "ss.xml"),
    )
    return build_zip(
        ("_rels/.rels", build_rels_xml(("officeDocument", "xl/workbook.xml"))),
        (
            "xl/workbook.xml",
            f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><workbookPr date1904="{from_1904:d}"/>{sheets}</workbook>',
        ),
        ("xl/_rels/workbook.xml.rels", build_rels_xml(*parts)),
        (
            "xl/st.xml",
            f"<styleSheet {main_xmlns}><numFmts>{formats}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>",
        ),
        ("xl/ss.xml", f"<sst {main_xmlns}>{shared_strings_xml}</sst>"),
        (
            "xl/sheet1.xml",
            f"<worksheet {main_xmlns}><sheetData><row><c><v>1</v></c></row></sheetData></worksheet>",
        ),
        (
            "xl/sheet2.xml",
            f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
        ),
    )


def xlsx_of(sheet: list[list], from_1904: bool = False) -> bytes:
    shared_strings = []

    def build_cell_xml(address: str, value: object) -> str:
        if isinstance(value, str):
            shared_strings.append(f"<si><t>{escape(value)}</t></si>")
            return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{value:d}</v></c>'
        if isinstance(value, datetime):
            return f'<c r="{address}" s="2"><v>{_to_excel_serial(value, from_1904)}</v></c>'
        return "" if value is None else f'<c r="{address}" s="3"><v>{value}</v></c>'

    rows = (
        "".join(
            build_cell_xml(f"{chr(65 + col_index)}{row_number}", value)
            for col_index, value in enumerate(row)
        )
        for row_number, row in enumerate(sheet, 1)
    )
    return xlsx_from_xml(
        "".join(f"<row>{row}</row>" for row in rows), "".join(shared_strings), from_1904
    )


def ods_from_xml(rows_xml: str, body: str = "spreadsheet") -> bytes:
    namespaces = " ".join(
        f'xmlns:{prefix}="{_OPEN_DOCUMENT}:{prefix}:1.0"'
        for prefix in ("office", "table", "text")
    )
    tables = f"<table:table>{rows_xml}</table:table><table:table>{_ods_rows_xml(_OTHER_SHEET)}</table:table>"
    content = f"<office:body><office:{body}>{tables}</office:{body}></office:body>"
    return build_zip(
        (
            "content.xml",
            f"<office:document-content {namespaces}>{content}</office:document-content>",
        )
    )


def ods_of(sheet: list[list]) -> bytes:
    return ods_from_xml(_ods_rows_xml(sheet))


def _ods_rows_xml(sheet: list[list]) -> str:
    def build_cell_xml(value: object) -> str:
        if value is None:
            return "<table:table-cell/>"
        if isinstance(value, str):
            value_attrs = '"string"'
        elif isinstance(value, bool):
            value_attrs = f'"boolean" office:boolean-value="{str(value).lower()}"'
        elif isinstance(value, datetime):
            value_attrs = f'"date" office:date-value="{value.isoformat()}"'
        else:
            value_attrs = f'"float" office:value="{value}"'
        display_text = (
            escape(value).replace("\n", "</text:p><text:p>")
            if isinstance(value, str)
            else "as displayed"
        )
        return f"<table:table-cell office:value-type={value_attrs}><text:p>{display_text}</text:p></table:table-cell>"

    return "".join(
        f"<table:table-row>{''.join(map(build_cell_xml, row))}</table:table-row>"
        for row in sheet
    )


def build_biff_record(record_type: int, body: bytes = b"") -> bytes:
    return pack("<HH", record_type, len(body)) + body


def xls_from_records(
    cell_records: bytes, strings: list[str] = (), from_1904: bool = False
) -> bytes:
    """Build an XLS workbook from raw BIFF cell records and shared strings.

    Style 1 is a date format. Strings are split across CONTINUE records every five characters, and each
    chunk has its own 8-bit or 16-bit encoding.
    """
    sst_chunks = [pack("<II", len(strings), len(strings))]
    for text in strings:
        sst_chunks[-1] += pack("<H", len(text.encode("utf-16-le")) // 2)
        for start in range(0, max(len(text), 1), 5):
            substring = text[start : start + 5]
            sst_chunks += [b""] if start else []
            sst_chunks[-1] += (
                b"\0" + substring.encode()
                if substring.isascii()
                else b"\1" + substring.encode("utf-16-le")
            )

    def build_substream(records: bytes) -> bytes:
        return (
            build_biff_record(0x809, pack("<H14x", 0x600))
            + records
            + build_biff_record(0xA)
        )

    def build_workbook_globals(*offsets: int) -> bytes:
        records = (
            build_biff_record(0x22, pack("<H", from_1904))
            + build_biff_record(0xE0, pack("<2xH16x", 0))
            + build_biff_record(0xE0, pack("<2xH16x", 22))
        )
        records += b"".join(
            build_biff_record(0x85, pack("<I2xBB", offset, 1, 0) + b"s")
            for offset in offsets
        )
        return build_substream(
            records
            + build_biff_record(0xFC, sst_chunks[0])
            + b"".join(build_biff_record(0x3C, chunk) for chunk in sst_chunks[1:])
        )

    other_sheet = build_substream(build_biff_record(0x203, pack("<HHHd", 0, 0, 0, 1)))
    start = len(build_workbook_globals(0, 0))
    return _build_compound_file(
        build_workbook_globals(start + len(other_sheet), start)
        + other_sheet
        + build_substream(cell_records)
    )


def xls_of(sheet: list[list], from_1904: bool = False) -> bytes:
    strings, cell_records = [], b""
    for row_index, row in enumerate(sheet):
        for col_index, value in enumerate(row):
            if isinstance(value, str):
                cell_records += build_biff_record(
                    0xFD, pack("<HHHI", row_index, col_index, 0, len(strings))
                )
                strings.append(value)
            elif isinstance(value, bool):
                cell_records += build_biff_record(
                    0x205, pack("<HHHBB", row_index, col_index, 0, value, 0)
                )
            elif isinstance(value, datetime):
                cell_records += build_biff_record(
                    0x203,
                    pack(
                        "<HHHd",
                        row_index,
                        col_index,
                        1,
                        _to_excel_serial(value, from_1904),
                    ),
                )
            elif value is not None:
                cell_records += build_biff_record(
                    0x203, pack("<HHHd", row_index, col_index, 0, value)
                )
    return xls_from_records(cell_records, strings, from_1904)


def _build_compound_file(stream: bytes) -> bytes:
    """Wrap ``stream`` in an OLE compound file.

    Sector 0 is the FAT, 1 the directory, 2 the mini FAT, and the stream follows.
    """

    def build_fat(reserved: list[int], first_sector: int, sector_size: int) -> bytes:
        chain = [
            *reserved,
            *range(first_sector + 1, first_sector + -(-len(stream) // sector_size)),
            -2,
        ]
        return pack("<128i", *chain, *[-1] * (128 - len(chain)))

    def build_dir_entry(name: str, start_sector: int, size: int) -> bytes:
        return pack(
            "<64sH50xiI4x",
            name.encode("utf-16-le"),
            2 * len(name) + 2,
            start_sector,
            size,
        )

    is_mini_stream = len(stream) < 4096
    header = bytes.fromhex("d0cf11e0a1b11ae1") + pack(
        "<22xHH10xii4xIiiii", 9, 6, 1, 1, 4096, 2, 1, -2, 0
    )
    directory = build_dir_entry(
        "Root Entry", 3 if is_mini_stream else -2, len(stream) * is_mini_stream
    ) + build_dir_entry("Workbook", 0 if is_mini_stream else 3, len(stream))
    metadata_sectors = build_fat([-3, -2, -2], 3, 512) + directory.ljust(512, b"\0")
    metadata_sectors += build_fat([], 0, 64) if is_mini_stream else b"\xff" * 512
    return (
        header
        + pack("<109i", 0, *[-1] * 108)
        + metadata_sectors
        + stream
        + bytes(-len(stream) % 512)
    )
