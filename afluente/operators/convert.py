"""Convert workbooks to CSV files."""

from __future__ import annotations

import csv
from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame

from afluente import storage
from afluente.sources.blocks import encode_csv_rows
from afluente.sources.errors import UnreadableFile
from afluente.sources.files import TableFile, map_files, repartition_files
from afluente.sources.workbooks import open_sheet

_ROW_BATCH_SIZE = 4_096


def convert_workbooks(workbooks: DataFrame) -> DataFrame:
    """Write the first sheet of each workbook in a file table to its ``csv_path``.

    The output is comma-separated UTF-8, and the original file is kept. Adds ``n_rows`` and ``csv_size``.
    If a workbook cannot be read, ``error`` is set instead and no file is written.
    """
    return map_files(
        repartition_files(workbooks),
        _convert_workbook,
        "n_rows long, csv_size long, error string",
        "csv_path",
    )


def _convert_workbook(file: TableFile, csv_path: str) -> Iterator[dict]:
    try:
        with file.open() as stream:
            header, rows = open_sheet(stream.read(), file.format)
    except UnreadableFile as error:
        yield {"error": str(error)}
        return
    n_rows = 0
    with storage.create_file(csv_path) as stream:
        # Quote headers and single-column rows so that a semicolon in them is not detected as the delimiter.
        stream.write(encode_csv_rows([header], csv.QUOTE_ALL))
        for batch in batched(rows, _ROW_BATCH_SIZE):
            stream.write(
                encode_csv_rows(
                    batch, csv.QUOTE_ALL if len(header) == 1 else csv.QUOTE_MINIMAL
                )
            )
            n_rows += len(batch)
        csv_size = stream.tell()
    yield {"n_rows": n_rows, "csv_size": csv_size}
