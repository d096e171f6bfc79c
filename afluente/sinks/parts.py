"""Write merged CSV part files from byte ranges of stored files."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afluente import storage
from afluente.functions.cells import LINEAGE_COLUMNS
from afluente.sources.blocks import Block, encode_csv_rows
from afluente.sources.errors import UnreadableFile
from afluente.sources.files import TableFile
from afluente.sources.tabular import open_blocks
from afluente.tasks import map_runs

_PART_KEY = ["part", "dataset", "merge_slug", "task", "columns"]
_WRITE_RESULT_SCHEMA = "n_rows long, size long, lines array<struct<line_id:long,n_rows:long,failure:string>>"
_MAX_READ_ATTEMPTS = 3


def pending_part_path(folder: str) -> Column:
    """Return the staging path under ``folder`` of the unpublished part for each row's ``task`` and output."""
    file_name = F.expr(
        "concat(task, '-', md5(to_json(struct(dataset, merge_slug))), '.csv')"
    )
    return F.concat(F.lit(f"{folder}/pending/"), file_name)


def write_parts(splits_df: DataFrame) -> DataFrame:
    """Copy the rows of each file split into its ``part`` file, aligned to that part's ``columns`` by name.

    ``splits_df`` is a file table of byte ranges, partitioned so that all splits of a part are in one task.
    Its lineage columns are appended to every row; if it has none, lineage is copied from the source files.
    Rows are streamed from parser to file one block at a time, in ``line_id`` order, without a shuffle.

    The write is lazy and runs when the result is evaluated. The result has one row per ``part`` with ``n_rows``,
    ``size`` and ``lines``, which holds each split's row count and the ``failure`` that interrupted it, if any.
    """
    sorted_df = splits_df.sortWithinPartitions("part", "line_id", "start")
    return map_runs(sorted_df, _PART_KEY, _write_part, _WRITE_RESULT_SCHEMA)


def _write_part(part: dict, splits: Iterable[dict]) -> dict:
    header = [*part["columns"], *LINEAGE_COLUMNS]
    results = []
    with storage.create_file(part["part"]) as stream:
        # Quote the header if the first column name starts with U+FEFF, so it is not read as a byte order mark.
        stream.write(
            encode_csv_rows(
                [header],
                csv.QUOTE_ALL if header[0].startswith("\ufeff") else csv.QUOTE_MINIMAL,
            )
        )
        for split in splits:
            file, result = TableFile.of(split), {
                "line_id": split["line_id"],
                "n_rows": 0,
            }
            lineage = [split[name] for name in LINEAGE_COLUMNS if name in split]
            source_columns = part["columns"] if lineage else header
            try:
                for positions, block in _read_blocks(file, split["size"]):
                    stream.write(
                        block.to_csv(list(map(positions.get, source_columns)), lineage)
                    )
                    result["n_rows"] += len(block)
            except UnreadableFile as error:
                result["failure"] = file.excuse(error)
            results.append(result)
        return {
            "n_rows": sum(result["n_rows"] for result in results),
            "size": stream.tell(),
            "lines": results,
        }


def _read_blocks(
    file: TableFile, expected_size: int
) -> Iterator[tuple[dict[str, int], Block]]:
    """Yield each block with its column positions. On an I/O error, retry and resume after the last yielded block."""
    n_yielded = 0
    for attempts_left in reversed(range(_MAX_READ_ATTEMPTS)):
        try:
            with open_blocks(file) as (column_names, blocks):
                positions = {
                    name: position for position, name in enumerate(column_names)
                }
                for block in islice(blocks, n_yielded, None):
                    yield positions, block
                    n_yielded += 1
            break
        except OSError as error:
            if not attempts_left:
                raise UnreadableFile(str(error)) from error
    if storage.file_size(file.path) != expected_size:
        raise UnreadableFile(
            f"the file no longer has the {expected_size} bytes that were checked"
        )
