"""Read a byte range of a CSV file inside a task.

Spark's CSV source needs a separate scan per header and dialect, cannot split files with multiline
fields, and alters stray quotes and quoted CRLFs. These helpers find record boundaries in the raw
bytes and pass each block to Arrow's parser, so a single scan handles every layout.

A field that starts with a double quote extends to its closing quote, or to the end of the file if
it is never closed. Any other quote is literal. Records end at LF, CRLF or CR; empty lines are skipped.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv

from afluente.sources.blocks import ArrowBlock, Block, ListBlock
from afluente.sources.errors import UnreadableFile

# Sample size for encoding detection, candidate separators in order of preference, and the
# fallback separator used when the first record contains no candidate.
SAMPLE_BYTES = 100_000
SEPARATORS = ",\t;|"
DEFAULT_SEPARATOR = ";"

BLOCK_BYTES = 512 << 10

# Below this size, Arrow's setup overhead exceeds the cost of parsing in Python.
_ARROW_MIN_BYTES = 16 << 10
_MAX_RECORD_BYTES = 1 << 30
_LINE_BREAK = re.compile(rb"[\r\n]")
_QUOTED_FIELD = re.compile(f'(?<![^{SEPARATORS}])"(?:[^"]|"")*+"?')


@dataclass(frozen=True)
class CsvHeader:
    """A CSV file's dialect and first record, both raw (``record``) and parsed (``header``). Both may be empty."""

    encoding: str
    has_bom: bool
    sep: str
    record: bytes
    header: list[str]
    data_start: int
    has_rows: bool


def read_csv_header(
    stream: BinaryIO, encoding: str | None = None, sep: str | None = None
) -> CsvHeader:
    """Read the header from the start of the file, detecting the encoding and separator if not given."""
    sample = stream.read(SAMPLE_BYTES + 1)
    if encoding is None:
        encoding = (
            "utf-8"
            if is_utf8(sample[:SAMPLE_BYTES], whole=len(sample) <= SAMPLE_BYTES)
            else "latin1"
        )
    has_bom = sample.startswith(codecs.BOM_UTF8)
    stream.seek(len(codecs.BOM_UTF8) if has_bom else 0)
    line = _read_nonempty_line(stream)
    if sep is None:
        sep = _detect_separator(line, stream)
    record = line + _read_rest_of_record(stream, sep, ends_quoted(line, sep))
    header = next(split_records(record, encoding, sep), [])
    return CsvHeader(
        encoding,
        has_bom,
        sep,
        record,
        header,
        stream.tell(),
        bool(_read_nonempty_line(stream)),
    )


def is_utf8(data: bytes, whole: bool = True) -> bool:
    """Return whether ``data`` is valid UTF-8. If ``whole`` is false, the last character may be truncated."""
    try:
        codecs.utf_8_decode(data, "strict", whole)
    except UnicodeDecodeError:
        return False
    return True


def ends_quoted(data: bytes, sep: str, quoted: bool = False) -> bool:
    """Return whether ``data`` ends inside a quoted field.

    ``data`` must begin at the start of a line, and ``quoted`` is the quote state at that point.
    An even run of quotes leaves the state unchanged. An odd run after a separator or line break
    toggles it. Any other odd run resets it to unquoted regardless of the preceding bytes, so the
    backward scan usually stops at the last quoted field.
    """
    field_terminators = f"{sep}\r\n".encode()
    toggled, run_start = False, len(data)
    while (last_quote := data.rfind(b'"', 0, run_start)) >= 0:
        run_start = last_quote
        while run_start and data[run_start - 1] == data[last_quote]:
            run_start -= 1
        if (last_quote - run_start + 1) % 2:
            if run_start and data[run_start - 1] not in field_terminators:
                return toggled
            toggled = not toggled
    return quoted != toggled


def compute_quote_transition(
    stream: BinaryIO, csv_header: CsvHeader, start: int, end: int
) -> tuple[bool, bool]:
    """Return ``ends_quoted`` for the lines of a byte range, for both initial states: unquoted and quoted."""
    _seek_line(stream, csv_header, start)
    from_outside, from_inside = False, True
    while lines := _read_lines(stream, end):
        from_outside = ends_quoted(lines, csv_header.sep, from_outside)
        from_inside = ends_quoted(lines, csv_header.sep, from_inside)
    return from_outside, from_inside


def record_blocks(
    stream: BinaryIO, csv_header: CsvHeader, start: int, end: int, quoted: bool
) -> Iterator[bytes]:
    """Yield blocks of the data records that begin after byte ``start`` and at or before byte ``end``.

    ``quoted`` indicates whether the first line that begins after ``start`` continues a quoted field.
    """
    _seek_line(stream, csv_header, start)
    while quoted and stream.tell() <= end and (line := _read_line(stream)):
        quoted = ends_quoted(line, csv_header.sep, quoted=True)
    stream.seek(max(stream.tell(), csv_header.data_start))
    while lines := _read_lines(stream, end):
        yield lines + _read_rest_of_record(
            stream, csv_header.sep, ends_quoted(lines, csv_header.sep)
        )


def split_records(block: bytes, encoding: str, sep: str) -> Iterator[list[str]]:
    """Parse ``block`` into records, keeping all fields. Invalid UTF-8 is replaced with U+FFFD."""
    csv.field_size_limit(2**31 - 1)
    text = io.StringIO(block.decode(encoding, "replace"), newline="")
    return filter(None, csv.reader(text, delimiter=sep))


def parse_block(block: bytes, csv_header: CsvHeader, positions: Sequence[int]) -> Block:
    """Return the fields at ``positions`` for each record, with null for empty or missing fields."""
    if len(block) >= _ARROW_MIN_BYTES and (
        parsed := parse_with_arrow(block, csv_header, positions)
    ):
        return parsed[0]
    return _select_fields(
        split_records(block, csv_header.encoding, csv_header.sep), csv_header, positions
    )


def parse_with_arrow(
    block: bytes, csv_header: CsvHeader, positions: Sequence[int]
) -> tuple[ArrowBlock, list[list[str]]] | None:
    """Parse like ``parse_block`` using Arrow, falling back to Python only for ragged records.

    Returns the parsed block and the ragged records with all their fields, or ``None`` if the block
    contains invalid UTF-8 or an unclosed quote.
    """
    if csv_header.encoding != "utf-8":
        block = block.decode(csv_header.encoding).encode()
    elif not is_utf8(block):
        return None
    invalid_rows = []

    def collect_invalid_row(row: arrow_csv.InvalidRow) -> str:
        invalid_rows.append(row)
        return "skip"

    valid_block = (
        None
        if ends_quoted(block, csv_header.sep)
        else _read_arrow_block(block, csv_header, positions, collect_invalid_row)
    )
    if valid_block is None:
        return None
    if not invalid_rows:
        return valid_block, []
    ragged_records = list(
        split_records(
            "\n".join(row.text for row in invalid_rows).encode(),
            "utf-8",
            csv_header.sep,
        )
    )
    ragged_block = _select_fields(ragged_records, csv_header, positions)
    insert_indices = np.array([row.number for row in invalid_rows]) - np.arange(
        1, len(invalid_rows) + 1
    )
    row_order = np.insert(
        np.arange(len(valid_block)),
        insert_indices,
        len(valid_block) + np.arange(len(ragged_block)),
    )
    columns = [
        pa.concat_arrays(
            [column, pa.array(ragged_block.column(index), pa.string())]
        ).take(row_order)
        for index, column in enumerate(valid_block.columns)
    ]
    return ArrowBlock(columns, len(row_order)), ragged_records


def _detect_separator(line: bytes, stream: BinaryIO) -> str:
    """Return the most frequent unquoted separator in the record that starts with ``line``.

    The separator is not known yet, so a quote after any candidate may open a field.
    """
    line_end = stream.tell()
    record = line + _read_rest_of_record(
        stream, SEPARATORS, ends_quoted(line, SEPARATORS)
    )
    stream.seek(line_end)
    unquoted = _QUOTED_FIELD.sub("", record.decode("latin1"))
    most_frequent = max(SEPARATORS, key=unquoted.count)
    return most_frequent if most_frequent in unquoted else DEFAULT_SEPARATOR


def _select_fields(
    records: Iterable[list[str]], csv_header: CsvHeader, positions: Sequence[int]
) -> ListBlock:
    padding = [""] * len(csv_header.header)
    padded = (record + padding for record in records)
    return ListBlock(
        [[record[position] or None for position in positions] for record in padded]
    )


def _read_arrow_block(
    block: bytes,
    csv_header: CsvHeader,
    positions: Sequence[int],
    on_invalid_row: Callable,
) -> ArrowBlock | None:
    names = [str(position) for position in range(len(csv_header.header))]
    with suppress(pa.ArrowInvalid):
        table = arrow_csv.read_csv(
            # Prepend an empty line so Arrow does not treat a leading U+FEFF in the data as a byte order mark.
            pa.BufferReader(b"\n" + block),
            arrow_csv.ReadOptions(
                column_names=names, block_size=len(block) + 2, use_threads=False
            ),
            arrow_csv.ParseOptions(
                delimiter=csv_header.sep,
                newlines_in_values=True,
                invalid_row_handler=on_invalid_row,
            ),
            arrow_csv.ConvertOptions(
                column_types=dict.fromkeys(names, pa.string()),
                include_columns=[names[position] for position in positions or [0]],
                null_values=[""],
                strings_can_be_null=True,
            ),
        )
        return ArrowBlock(
            [table[names[position]].combine_chunks() for position in positions],
            table.num_rows,
        )
    return None


def _read_line(stream: BinaryIO) -> bytes:
    """Read up to and including the next CR or LF. The LF of a CRLF remains as a harmless empty line."""
    chunks = []
    while chunk := stream.read(512):
        if line_break := _LINE_BREAK.search(chunk):
            stream.seek(line_break.end() - len(chunk), io.SEEK_CUR)
            chunks.append(chunk[: line_break.end()])
            break
        chunks.append(chunk)
    return b"".join(chunks)


def _read_nonempty_line(stream: BinaryIO) -> bytes:
    while (line := _read_line(stream)) in (b"\r", b"\n"):
        pass
    return line


def _seek_line(stream: BinaryIO, csv_header: CsvHeader, offset: int) -> None:
    """Seek to the first line that begins after ``offset``. Offset 0 means the start of the text."""
    text_start = len(codecs.BOM_UTF8) if csv_header.has_bom else 0
    stream.seek(max(offset, text_start))
    if offset >= max(text_start, 1):
        _read_line(stream)


def _read_lines(stream: BinaryIO, end: int) -> bytes:
    """Read roughly one block of complete lines, excluding any that begin after ``end``."""
    remaining = end - stream.tell()
    return (
        stream.read(min(remaining, BLOCK_BYTES)) + _read_line(stream)
        if remaining >= 0
        else b""
    )


def _read_rest_of_record(stream: BinaryIO, sep: str, quoted: bool) -> bytes:
    rest = bytearray()
    while quoted and (line := _read_line(stream)):
        rest += line
        quoted = ends_quoted(line, sep, quoted=True)
        if len(rest) > _MAX_RECORD_BYTES:
            raise UnreadableFile(
                f"a quote before byte {stream.tell() - len(rest)} opens a field too long to hold"
            )
    return bytes(rest)
