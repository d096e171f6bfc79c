"""Reader for binary Excel 97-2003 workbooks: BIFF8 records ([MS-XLS]) in a compound file ([MS-CFB])."""

from __future__ import annotations

import io
from collections import defaultdict
from collections.abc import Iterator, Sequence
from enum import IntEnum
from itertools import accumulate
from struct import iter_unpack, pack, unpack, unpack_from

from afluente.sources.workbooks.values import NumberStyles, Row

_SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")
_BIFF8 = 0x0600
_MINI_SECTOR_BYTES = 64


class _RecordType(IntEnum):
    """Record type IDs, as defined in [MS-XLS] 2.3."""

    FORMULA = 0x0006
    EOF = 0x000A
    DATE_1904 = 0x0022
    FILE_PASS = 0x002F
    CONTINUE = 0x003C
    BOUND_SHEET = 0x0085
    MUL_RK = 0x00BD
    RICH_LABEL = 0x00D6
    XF = 0x00E0
    SST = 0x00FC
    LABEL_SST = 0x00FD
    NUMBER = 0x0203
    LABEL = 0x0204
    BOOL_ERR = 0x0205
    STRING = 0x0207
    RK = 0x027E
    FORMAT = 0x041E
    BOF = 0x0809


class _Record(io.BytesIO):
    """A record's payload concatenated with those of its CONTINUE records."""

    def __init__(self, chunks: list[bytes]):
        super().__init__(b"".join(chunks))
        self._chunk_ends = accumulate(map(len, chunks))
        self._chunk_end = next(self._chunk_ends)

    def take(self, struct_format: str, size: int) -> tuple:
        return unpack(f"<{struct_format}", self.read(size))

    def string(self) -> str:
        """Read a string, whose character width may change at each CONTINUE record boundary."""
        remaining_chars, flags = self.take("HB", 3)
        trailer_size = 4 * self.take("H", 2)[0] if flags & 8 else 0
        trailer_size += self.take("I", 4)[0] if flags & 4 else 0
        while self._chunk_end < self.tell():
            self._chunk_end = next(self._chunk_ends)
        utf16_parts = []
        while remaining_chars:
            if self.tell() == self._chunk_end:
                self._chunk_end = next(self._chunk_ends)
                (flags,) = self.take("B", 1)
            width = 2 if flags & 1 else 1
            count = min(remaining_chars, (self._chunk_end - self.tell()) // width)
            if count < 1:
                raise ValueError("a string ends inside a character")
            data = self.read(count * width)
            utf16_parts.append(
                data if width == 2 else data.decode("latin1").encode("utf-16-le")
            )
            remaining_chars -= count
        self.read(trailer_size)
        return b"".join(utf16_parts).decode("utf-16-le", "replace")


def first_sheet(content: bytes) -> Iterator[Row]:
    stream = _read_workbook_stream(content)
    if unpack_from("<H2xH", stream) != (_RecordType.BOF, _BIFF8):
        raise ValueError("not a BIFF8 workbook")
    shared_strings = []
    format_ids = []
    format_codes = {}
    sheet_offsets = []
    from_1904 = False
    for record_type, record in _iter_records(stream, 0):
        match record_type:
            case _RecordType.FILE_PASS:
                raise ValueError("the workbook is encrypted")
            case _RecordType.DATE_1904:
                from_1904 = record.take("H", 2) == (1,)
            case _RecordType.FORMAT:
                (format_id,) = record.take("H", 2)
                format_codes[format_id] = record.string()
            case _RecordType.XF:
                format_ids += record.take("2xH", 4)
            case _RecordType.BOUND_SHEET:
                sheet_offsets += record.take("I", 4)
            case _RecordType.SST:
                shared_strings = [
                    record.string() for _ in range(*record.take("4xI", 8))
                ]

    rows = defaultdict(dict)
    styles = NumberStyles.of(format_ids, format_codes, from_1904)
    for row, column, text in _iter_cells(
        _iter_records(stream, sheet_offsets[0]), shared_strings, styles
    ):
        if text:
            rows[row][column] = text
    return (rows[row] for row in sorted(rows))


def _iter_cells(
    records: Iterator[tuple[int, _Record]],
    shared_strings: list[str],
    styles: NumberStyles,
) -> Iterator[tuple[int, int, str]]:
    for record_type, record in records:
        match record_type:
            case _RecordType.LABEL_SST:
                row, column, index = record.take("HH2xI", 10)
                yield row, column, shared_strings[index]
            case _RecordType.LABEL | _RecordType.RICH_LABEL:
                yield *record.take("HH2x", 6), record.string()
            case _RecordType.NUMBER:
                row, column, style, value = record.take("HHHd", 14)
                yield row, column, styles.text(value, style)
            case _RecordType.RK | _RecordType.MUL_RK:
                row, first_column = record.take("HH", 4)
                packed = record.read()
                for column, (style, bits) in enumerate(
                    iter_unpack("<Hi", packed[: len(packed) // 6 * 6]), first_column
                ):
                    yield row, column, styles.text(_decode_rk_number(bits), style)
            case _RecordType.BOOL_ERR:
                row, column, value, is_error = record.take("HH2xBB", 8)
                if not is_error:
                    yield row, column, "true" if value else "false"
            case _RecordType.FORMULA:
                row, column, style, result = record.take("HHH8s", 14)
                if not result.endswith(b"\xff\xff"):
                    yield row, column, styles.text(*unpack("<d", result), style)
                elif result[0] == 1:
                    yield row, column, "true" if result[2] else "false"
            case _RecordType.STRING:
                # Holds the string result of the preceding FORMULA record.
                yield row, column, record.string()


def _decode_rk_number(bits: int) -> float:
    """Decode an RK number: a 30-bit integer or the high 30 bits of a double, optionally divided by 100."""
    value = float(bits >> 2) if bits & 2 else unpack("<d", pack("<4xi", bits & ~3))[0]
    return value / 100 if bits & 1 else value


def _iter_records(stream: bytes, offset: int) -> Iterator[tuple[int, _Record]]:
    """Yield the records of the substream starting at ``offset``, skipping embedded charts."""
    depth = 0
    while True:
        record_type, size = unpack_from("<HH", stream, offset)
        depth += (record_type == _RecordType.BOF) - (record_type == _RecordType.EOF)
        if depth == 0:
            return
        chunks, next_type = [], _RecordType.CONTINUE
        while next_type == _RecordType.CONTINUE:
            chunks.append(stream[offset + 4 : offset + 4 + size])
            offset += 4 + size
            next_type, size = unpack_from("<HH", stream, offset)
        if depth == 1:
            yield record_type, _Record(chunks)


def _read_workbook_stream(content: bytes) -> bytes:
    if not content.startswith(_SIGNATURE):
        raise ValueError("not a compound file")
    (
        sector_shift,
        directory_start,
        mini_stream_cutoff,
        mini_fat_start,
        difat_sector,
        n_difat_sectors,
    ) = unpack_from("<H16xi4xIi4xii", content, 30)
    sectors = _split_sectors(content, 1 << sector_shift)[1:]
    difat = _unpack_int32s(content[76:512])
    for _ in range(min(n_difat_sectors, len(sectors))):
        *difat_entries, difat_sector = _unpack_int32s(sectors[difat_sector])
        difat += difat_entries
    fat = _unpack_int32s(
        b"".join(sectors[sector_id] for sector_id in difat if sector_id >= 0)
    )

    entries = list(
        iter_unpack("<64sH50xiI4x", _read_sector_chain(sectors, fat, directory_start))
    )
    streams = {
        name[: name_size - 2].decode("utf-16-le", "replace").lower(): location
        for name, name_size, *location in entries[::-1]
    }
    start, size = streams["workbook"]
    if size < mini_stream_cutoff:
        mini_stream = _read_sector_chain(sectors, fat, entries[0][2])
        fat = _unpack_int32s(_read_sector_chain(sectors, fat, mini_fat_start))
        sectors = _split_sectors(mini_stream, _MINI_SECTOR_BYTES)
    stream = _read_sector_chain(sectors, fat, start)
    if len(stream) < size:
        raise ValueError("the file is cut short")
    return stream[:size]


def _split_sectors(data: bytes, size: int) -> list[bytes]:
    return [data[offset : offset + size] for offset in range(0, len(data), size)]


def _unpack_int32s(data: bytes) -> list[int]:
    return list(unpack(f"<{len(data) // 4}i", data))


def _read_sector_chain(
    sectors: Sequence[bytes], fat: Sequence[int], sector_id: int
) -> bytes:
    parts = []
    while sector_id >= 0:
        if len(parts) > len(sectors):
            raise ValueError("a sector chain runs in a circle")
        parts.append(sectors[sector_id])
        sector_id = fat[sector_id]
    return b"".join(parts)
