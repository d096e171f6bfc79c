"""In-memory blocks of parsed rows within a task, with row, column and CSV conversions.

Most of the data volume is in large, well-formed files, which stay in Arrow arrays from parser to output.
Most files are small, however, and plain Python lists are faster for those and for workbooks.
"""

from __future__ import annotations

import csv
import io
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHARS_REQUIRING_QUOTES = b',"\r\n'


def encode_csv_rows(
    rows: Iterable[Sequence[str | None]], quoting: int = csv.QUOTE_MINIMAL
) -> bytes:
    """Encode rows as UTF-8 CSV with RFC 4180 quoting and LF line endings. Nulls become empty fields."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(rows)
    return buffer.getvalue().encode()


@dataclass(frozen=True)
class ListBlock:
    records: list[list[str | None]]

    def __len__(self) -> int:
        return len(self.records)

    def rows(self) -> list[list[str | None]]:
        return self.records

    def column(self, position: int) -> list[str | None]:
        return [record[position] for record in self.records]

    def value_counts(self, position: int) -> tuple[list[str], list[int], int]:
        """Return a column's distinct non-null values, their counts, and the total non-null count."""
        counts = Counter(self.column(position))
        del counts[None]
        return list(counts), list(counts.values()), counts.total()

    def to_csv(
        self, positions: Sequence[int | None], constants: Sequence[str]
    ) -> bytes:
        """Encode the columns at ``positions`` (``None`` for empty), then ``constants``. Requires at least two fields in total."""
        aligned_rows = (
            [None if position is None else record[position] for position in positions]
            for record in self.records
        )
        return encode_csv_rows([*cells, *constants] for cells in aligned_rows)


@dataclass(frozen=True)
class ArrowBlock:
    """Arrow-backed block with the same interface as ``ListBlock`` and equivalent results."""

    columns: list[pa.Array]
    height: int

    def __len__(self) -> int:
        return self.height

    def rows(self) -> pa.Array:
        n_columns = len(self.columns)
        column_major = pa.concat_arrays(self.columns or [pa.array([], pa.string())])
        row_major = column_major.take(
            np.arange(self.height * n_columns, dtype=np.int32)
            .reshape(n_columns, self.height)
            .T.ravel()
        )
        return pa.ListArray.from_arrays(
            np.arange(self.height + 1, dtype=np.int32) * n_columns, row_major
        )

    def column(self, position: int) -> pa.Array:
        return self.columns[position]

    def value_counts(self, position: int) -> tuple[pa.Array, pa.Array, int]:
        non_null = self.columns[position].drop_null()
        return *non_null.value_counts().flatten(), len(non_null)

    def to_csv(
        self, positions: Sequence[int | None], constants: Sequence[str]
    ) -> pa.Buffer:
        fields = [
            "" if position is None else _quote_if_needed(self.columns[position])
            for position in positions
        ]
        if constants:
            row_suffix = pa.repeat(encode_csv_rows([constants]).decode(), self.height)
        else:
            newlines = pa.repeat("\n", self.height)
            row_suffix = pc.binary_join_element_wise(
                fields.pop(), newlines, "", null_handling="replace"
            )
        return _get_string_buffers(
            pc.binary_join_element_wise(
                *fields, row_suffix, ",", null_handling="replace"
            )
        )[1]


Block = ListBlock | ArrowBlock


def _get_string_buffers(values: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    """Return each value's end offset and the contiguous data buffer of a string array."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return offsets[1:] - offsets[0], data_buffer[offsets[0] : offsets[-1]]


def _quote_if_needed(values: pa.Array) -> pa.Array:
    """Quote values that contain CSV special characters, using a vectorized scan of the column's data buffer."""
    end_offsets, buffer = _get_string_buffers(values)
    data = buffer.to_pybytes()
    special_chars = [char for char in _CHARS_REQUIRING_QUOTES if char in data]
    if not special_chars:
        return values
    needs_quoting = np.zeros(len(values), bool)
    for char in special_chars:
        needs_quoting[
            end_offsets.searchsorted(
                np.flatnonzero(np.frombuffer(data, np.uint8) == char), "right"
            )
        ] = True
    escaped = pc.replace_substring(values, '"', '""') if b'"' in data else values
    return pc.if_else(
        needs_quoting, pc.binary_join_element_wise('"', '"', escaped), values
    )
