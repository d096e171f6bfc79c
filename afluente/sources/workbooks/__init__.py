"""Read the cells of a workbook's first sheet as strings.

Workbook formats are not splittable, so Spark parallelizes across files and each workbook is read
by a single task.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import islice

from afluente.sources.errors import UnreadableFile
from afluente.sources.workbooks import ods, xls, xlsx
from afluente.sources.workbooks.values import Row

_READERS = {"xlsx": xlsx.first_sheet, "xls": xls.first_sheet, "ods": ods.first_sheet}
_HELD_CELLS = 1 << 20


def open_sheet(
    content: bytes, file_format: str
) -> tuple[list[str], Iterator[list[str | None]]]:
    """Return the header and data rows of the first sheet, validating the whole sheet first.

    Empty rows are skipped. The first non-empty row is the header, from column A to its last value,
    and later rows are padded or truncated to that width. Most sheets are parsed once. A sheet too
    large to buffer in memory is validated in a first pass and then streamed in a second.
    """
    nonempty_rows = _read_nonempty_rows(content, file_format)
    header_row = next(nonempty_rows, None)
    if header_row is None:
        raise UnreadableFile("the first sheet has no header")
    columns = range(max(header_row) + 1)
    rows, n_cells = [], 0
    for row in nonempty_rows:
        rows.append(row)
        n_cells += len(row)
        if n_cells > _HELD_CELLS:
            rows = islice(_read_nonempty_rows(content, file_format), 1, None)
            deque(nonempty_rows, maxlen=0)
    return [header_row.get(column, "") for column in columns], (
        list(map(row.get, columns)) for row in rows
    )


def _read_nonempty_rows(content: bytes, file_format: str) -> Iterator[Row]:
    try:
        yield from filter(None, _READERS[file_format](content))
    except MemoryError:
        raise
    except Exception as error:
        # The content is already in memory, so any other failure means the file is malformed.
        raise UnreadableFile(f"damaged {file_format} workbook: {error!r}") from error
