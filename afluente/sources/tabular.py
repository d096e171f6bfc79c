"""Scan any number of CSV files and workbooks, with any mix of schemas, in one Spark stage.

The input is a file table (see ``afluente.sources.files``). Files are read in *blocks* of
consecutive rows from a single file, so header-level and file-level values are computed once per
block instead of once per row. Scans parse only the columns accepted by the ``keep`` filter, and
large stored CSV files are split across multiple tasks.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import batched, chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from afluente.sources import delimited
from afluente.sources.blocks import Block, ListBlock
from afluente.sources.errors import UnreadableFile
from afluente.sources.files import (
    TableFile,
    map_files,
    repartition_files,
    split_and_repartition_files,
)
from afluente.sources.workbooks import open_sheet
from afluente.stages import load_or_build_stage_with_metrics

ColumnFilter = Callable[[str], bool]

_SHEET_BLOCK_ROWS = 4_096
_MAX_BROADCAST_ERRORS = 100_000


def make_column_filter(*names: str) -> ColumnFilter:
    """Return a column filter that accepts only ``names``."""
    return frozenset(names).__contains__


def column_names(header: list[str], distinct: bool = False) -> list[str]:
    """Return lowercase column names, appending ``_<position>`` to empty or duplicate ones.

    The result can still contain duplicates, as with ``a,a_3,a``. Callers that align columns by name
    should set ``distinct``, which appends the suffix repeatedly until the name is unique.
    """
    if not header:
        raise UnreadableFile("the file has no header")
    names, seen = [], {""}
    for position, field in enumerate(header, 1):
        name = field.lower()
        if name in seen:
            name = f"{name}_{position}"
        while distinct and name in seen:
            name = f"{name}_{position}"
        names.append(name)
        seen.add(name)
    return names


def probe_files(files: DataFrame, distinct_names: bool = False) -> DataFrame:
    """Collect metadata for each file, reading only the beginning of CSV files.

    Adds ``size``, ``encoding``, ``has_bom``, ``sep``, ``names``, ``has_rows`` and, for unreadable
    files, an ``error`` message.
    """
    output_schema = """size long, encoding string, has_bom boolean, sep string, names array<string>,
        has_rows boolean, error string"""
    return map_files(
        repartition_files(files),
        partial(_probe_file, distinct_names=distinct_names),
        output_schema,
    )


def scan_blocks(files: DataFrame, keep: ColumnFilter | None = None) -> DataFrame:
    """Return one row per block, with the file's column ``names`` and the block's ``rows`` as strings.

    ``start`` and ``first_row`` order the blocks within a file. Every file produces at least one block,
    which is empty if the file has no rows or is unreadable (in which case ``error`` is set). A file
    that fails midway has already emitted its earlier blocks; ``persist_blocks`` filters those out.
    """
    output_schema = "names array<string>, start long, first_row long, rows array<array<string>>, error string"
    return map_files(
        split_and_repartition_files(files),
        partial(_scan_rows, keep=keep),
        output_schema,
    )


def persist_blocks(files: DataFrame, path: str) -> DataFrame:
    """Write all blocks, including errors, to ``path`` in one pass and return those from error-free files."""
    blocks, metrics = load_or_build_stage_with_metrics(
        files.sparkSession, path, lambda: scan_blocks(files), n_errors="count(error)"
    )
    failed_paths = blocks.filter("error IS NOT NULL").select("path")
    return blocks.join(
        (
            F.broadcast(failed_paths)
            if metrics.n_errors <= _MAX_BROADCAST_ERRORS
            else failed_paths
        ),
        "path",
        "left_anti",
    )


def count_rows(files: DataFrame) -> DataFrame:
    """Scan each file fully without loading columns, adding ``n_rows`` and ``error``. ``files`` must be distinct."""
    blocks = scan_blocks(files, keep=make_column_filter())
    file_columns = [
        name
        for name in blocks.columns
        if name not in ("names", "start", "first_row", "rows", "error")
    ]
    return blocks.groupBy(*file_columns).agg(
        F.expr("sum(size(rows)) AS n_rows"), F.expr("max(error) AS error")
    )


def explode_rows(blocks: DataFrame) -> DataFrame:
    """Explode ``scan_blocks`` output into one row per data row, with its values in ``cells``."""
    return blocks.selectExpr("*", "explode(rows) AS cells").drop(
        "rows", "start", "first_row", "error"
    )


def scan_rows(files: DataFrame, keep: ColumnFilter | None = None) -> DataFrame:
    """Return the data rows of every readable file, with their ``names`` and ``cells``."""
    return explode_rows(scan_blocks(files, keep))


def scan_named(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the data rows of every readable file, with the columns in ``names`` as fields of a ``row`` struct.

    A field is null if the file lacks that column. This is the fastest scan, because the parser's
    columnar output is passed to Spark as is.
    """
    aliases = [f"_{index}" for index in range(len(names))]
    output_schema = ", ".join(f"{alias} array<string>" for alias in aliases)
    blocks = map_files(
        split_and_repartition_files(files),
        partial(_scan_named_columns, wanted=dict(zip(aliases, names, strict=True))),
        output_schema,
    )
    row_type = StructType([StructField(name, StringType()) for name in names])
    rows = blocks.withColumn("row", F.explode(F.arrays_zip(*aliases))).drop(
        *aliases, "start"
    )
    return rows.withColumn("row", F.col("row").cast(row_type))


def scan_columns(
    files: DataFrame, keep: ColumnFilter | None = None, distinct_names: bool = True
) -> DataFrame:
    """Return pre-aggregated value counts for each block and column of every readable file.

    Adds the 1-based ``position``, ``column_name``, the distinct non-null ``values``, their ``counts``
    and the total ``n_values``. ``layout`` is a checksum of the file's sorted column names, and ``n_rows``
    is the block's row count. Each block also emits a row with a null column, so rows can be counted once.
    """
    output_schema = """position int, column_name string, values array<string>, counts array<long>, n_values long,
        layout long, n_rows long"""
    return map_files(
        split_and_repartition_files(files),
        partial(_scan_columns, keep=keep, distinct_names=distinct_names),
        output_schema,
    )


@contextmanager
def open_blocks(
    file: TableFile, keep: ColumnFilter | None = None, distinct_names: bool = True
) -> Iterator[tuple[list[str], Iterator[Block]]]:
    """Yield a file's column names and non-empty blocks, or one empty block if it has no rows. Runs in a task."""
    with file.open() as stream:
        if file.format == "csv":
            head = file.head(stream)
            names, positions = _select_columns(
                column_names(head.header, distinct_names), keep
            )
            blocks = (
                delimited.parse_block(data, head, positions)
                for data in file.record_blocks(stream, head)
            )
        else:
            header, rows = open_sheet(stream.read(), file.format)
            names, positions = _select_columns(
                column_names(header, distinct_names), keep
            )
            blocks = (
                ListBlock([[row[i] for i in positions] for row in batch])
                for batch in batched(rows, _SHEET_BLOCK_ROWS)
            )
        nonempty_blocks = filter(len, blocks)
        try:
            yield names, chain([next(nonempty_blocks, ListBlock([]))], nonempty_blocks)
        except Exception as error:
            error.add_note(f"while reading {file.path}")
            raise


def _select_columns(
    names: list[str], keep: ColumnFilter | None
) -> tuple[list[str], list[int]]:
    positions = [
        position for position, name in enumerate(names) if keep is None or keep(name)
    ]
    return [names[position] for position in positions], positions


def _probe_file(file: TableFile, distinct_names: bool) -> Iterator[dict]:
    metadata = {}
    try:
        with file.open() as stream:
            if file.format == "csv":
                head = file.head(stream)
                metadata.update(
                    encoding=head.encoding, has_bom=head.has_bom, sep=head.sep
                )
                header, has_rows = head.header, head.has_rows
            else:
                header, rows = open_sheet(stream.read(), file.format)
                has_rows = any(rows)
            metadata.update(size=stream.seek(0, io.SEEK_END))
        metadata.update(names=column_names(header, distinct_names), has_rows=has_rows)
    except UnreadableFile as error:
        metadata.update(error=file.excuse(error))
    yield metadata


def _scan_rows(file: TableFile, keep: ColumnFilter | None) -> Iterator[dict]:
    n_rows = 0
    try:
        with open_blocks(file, keep, distinct_names=False) as (names, blocks):
            for block in blocks:
                yield {
                    "names": names,
                    "start": file.start,
                    "first_row": n_rows,
                    "rows": block.rows(),
                }
                n_rows += len(block)
    except UnreadableFile as error:
        yield {
            "start": file.start,
            "first_row": 0,
            "rows": [],
            "error": file.excuse(error),
        }


def _scan_named_columns(file: TableFile, wanted: dict[str, str]) -> Iterator[dict]:
    try:
        with open_blocks(file, make_column_filter(*wanted.values())) as (names, blocks):
            positions = {
                alias: names.index(name)
                for alias, name in wanted.items()
                if name in names
            }
            for block in blocks:
                null_columns = dict.fromkeys(wanted, [None] * len(block))
                yield null_columns | {
                    alias: block.column(position)
                    for alias, position in positions.items()
                }
    except UnreadableFile as error:
        file.excuse(error)


def _scan_columns(
    file: TableFile, keep: ColumnFilter | None, distinct_names: bool
) -> Iterator[dict]:
    try:
        with open_blocks(file, keep, distinct_names) as (names, blocks):
            schema_checksum = zlib.crc32(repr(sorted(names)).encode())
            columns = [
                {"position": n, "column_name": name, "layout": schema_checksum}
                for n, name in enumerate(names, 1)
            ]
            for block in blocks:
                block_summary = {
                    "values": [],
                    "counts": [],
                    "n_values": 0,
                    "n_rows": len(block),
                }
                yield block_summary
                for index, column in enumerate(columns):
                    values, counts, n_values = block.value_counts(index)
                    yield block_summary | column | {
                        "values": values,
                        "counts": counts,
                        "n_values": n_values,
                    }
    except UnreadableFile as error:
        file.excuse(error)
