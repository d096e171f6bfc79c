"""File tables: DataFrames with one row per tabular file.

A file table has a ``path`` column and these optional columns:

``content``
    The file's bytes (null if the file is missing). Spark limits each value to 2 GiB and processes
    it in a single task. Without this column, files of any size are read from storage.
``format``
    ``csv``, ``xlsx``, ``xls`` or ``ods``. Overrides the format inferred from the suffix of ``path``.
``encoding``, ``sep``
    The CSV dialect. Detected automatically if absent or null.
``size``
    The size of a stored file in bytes, which avoids a storage lookup.
``required``
    Whether a scan must fail if this file is unreadable, instead of recording the error.

Readers pass all other columns through, so rows keep their lineage without a join.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from afluente import storage
from afluente.functions.names import TABLE_FORMATS, file_format
from afluente.operators.joins import join_contents
from afluente.sources import delimited
from afluente.sources.errors import UnreadableFile
from afluente.stages import materialize, save_table
from afluente.tasks import (
    FILE_COST_BYTES,
    repartition_by_cost,
    flat_map,
    target_task_bytes,
    ensure_parallelism,
    max_unsplit_file_bytes,
)

MISSING_FILE_ERROR = "the file does not exist"

_FILE_COLUMNS = (
    "path",
    "format",
    "content",
    "encoding",
    "sep",
    "start",
    "end",
    "quoted",
    "required",
)
_RANGES_PER_TASK = 4
_MAX_BROADCAST_PATHS = 500_000


@dataclass(frozen=True)
class TableFile:
    """Task-side view of a file table row, limited to a byte range if the file was split.

    Large ``content`` values are spilled to a local file while the task processes them.
    """

    path: str | None
    format: str | None
    stored: bool
    content: bytes | Path | None = None
    encoding: str | None = None
    sep: str | None = None
    start: int = 0
    end: int = sys.maxsize
    quoted: bool = False
    required: bool = False

    @classmethod
    def of(cls, row: dict) -> TableFile:
        return cls(
            stored="content" not in row,
            **{name: row[name] for name in _FILE_COLUMNS if name in row},
        )

    def excuse(self, error: UnreadableFile) -> str:
        """Return the error message to record, or raise ``OSError`` to fail the task if the file is ``required``."""
        if self.required:
            raise OSError(f"{self.path}: {error}") from error
        return str(error)

    def exists(self) -> bool:
        return (
            self.path is not None and storage.is_file(self.path)
            if self.stored
            else self.content is not None
        )

    def open(self) -> BinaryIO:
        try:
            if not self.exists():
                raise UnreadableFile(MISSING_FILE_ERROR)
            if self.format not in TABLE_FORMATS:
                raise UnreadableFile(f"unsupported file format {self.format!r}")
            if self.stored:
                return storage.open_file(self.path)
            return (
                self.content.open("rb")
                if isinstance(self.content, Path)
                else io.BytesIO(self.content)
            )
        except PermissionError as error:
            raise UnreadableFile(str(error)) from error

    def head(self, stream: BinaryIO) -> delimited.CsvHeader:
        return delimited.read_csv_header(stream, self.encoding, self.sep)

    def record_blocks(
        self, stream: BinaryIO, csv_header: delimited.CsvHeader
    ) -> Iterator[bytes]:
        return delimited.record_blocks(
            stream, csv_header, self.start, self.end, self.quoted
        )


def read_cost_sql(n_bytes: str = "least(nvl(size, 0), end) - start") -> str:
    """Return a SQL expression for the cost of reading ``n_bytes`` of a file, in CSV-equivalent bytes.

    Workbooks are weighted more heavily because they are much slower to parse.
    """
    return f"(IF(format = 'csv', 1, 64) * ({n_bytes}) + {FILE_COST_BYTES})"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List ``folder`` recursively as a file table, skipping hidden and empty files."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(storage.qualify(folder))
    )
    return listing.selectExpr("path", "length AS size")


def with_content(files: DataFrame, contents: DataFrame | None) -> DataFrame:
    """Add ``content`` by inner-joining ``contents`` on path. Return ``files`` unchanged if ``contents`` is ``None``."""
    if contents is None:
        return files
    joined = join_contents(files, contents.select("path", "content"), "path")
    return ensure_parallelism(joined, *files.columns, scan=contents)


def describe_files(
    files: DataFrame,
    contents: DataFrame | None,
    describe: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add the metadata computed by ``describe``, which returns one row per file with an ``error`` column.

    If ``contents`` is given, ``describe`` runs directly on that table, once per file, and only the
    metadata is joined. This avoids shuffling file bytes regardless of the number of files. A small
    file list is also used to prefilter ``contents``.
    """
    if contents is None:
        return describe(files)
    described = files.join(
        describe(
            ensure_parallelism(_filter_contents(contents, files), "path", scan=contents)
        ),
        "path",
        "left",
    )
    return described.withColumn(
        "error", F.expr(f"IF(format IS NULL, '{MISSING_FILE_ERROR}', error)")
    )


def spool_contents(contents: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Write the ``contents`` of ``files`` under ``folder``, directly from the tasks that scan them.

    Returns each ``path`` with the path of its ``copy``, which has the same format. Downstream work can
    then be repartitioned by path without shuffling file bytes.
    """
    suffix = F.left(F.regexp_replace(file_format("path"), r"\W", "_"), F.lit(20))
    existing_files = (
        _filter_contents(contents, files).dropna().withColumn("suffix", suffix)
    )
    pack_factory = partial(storage.create_pack, folder)
    copies = flat_map(
        existing_files,
        _spool_file,
        ["content", "suffix"],
        "copy string",
        resource=pack_factory,
        piecewise="content",
    )
    return save_table(copies.select("path", "copy"), f"{folder}/copies")


def read_bytes(files: DataFrame) -> DataFrame:
    """Add the ``content`` of each stored file (up to 2 GiB), or null if ``path`` is null."""
    return flat_map(repartition_files(files), _read_content, ["path"], "content binary")


def hash_files(files: DataFrame) -> DataFrame:
    """Return the files that exist, with ``sha256`` and ``size`` added and ``content`` dropped."""
    if "content" not in files.columns:
        return flat_map(
            repartition_files(files), _hash_file, ["path"], "sha256 string, size long"
        )
    existing_files = files.filter("content IS NOT NULL")
    hashed_files = existing_files.withColumns(
        {"sha256": F.sha2("content", 256), "size": F.expr("bigint(length(content))")}
    )
    return hashed_files.drop("content")


def as_standard_csv(files: DataFrame) -> DataFrame:
    """Mark the files as comma-separated UTF-8, bypassing format and dialect detection."""
    return files.selectExpr("*", "'csv' AS format", "'utf-8' AS encoding", "',' AS sep")


def with_format(files: DataFrame) -> DataFrame:
    return (
        files
        if "format" in files.columns
        else files.withColumn("format", file_format("path"))
    )


def map_files(
    files: DataFrame,
    func: Callable[..., Iterator[dict]],
    output_schema: str,
    *extra_cols: str,
) -> DataFrame:
    """Apply ``flat_map`` to a file table, calling ``func`` with a ``TableFile`` and the ``extra_cols`` values."""
    files = with_format(files)
    file_cols = [name for name in _FILE_COLUMNS if name in files.columns]

    def process_row(**row: object) -> Iterator[dict]:
        return func(TableFile.of(row), *map(row.get, extra_cols))

    content_col = "content" if "content" in file_cols else None
    return flat_map(
        files,
        process_row,
        [*file_cols, *extra_cols],
        output_schema,
        drop=("content", "end", "quoted"),
        piecewise=content_col,
    )


def repartition_files(files: DataFrame) -> DataFrame:
    """Hash-partition stored files, for work whose cost is mostly independent of file size."""
    if "content" in files.columns:
        return files
    return files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, *files.columns
    )


def split_and_repartition_files(files: DataFrame) -> DataFrame:
    """Split stored files into byte ranges and distribute them across partitions of similar read cost."""
    if "content" in files.columns:
        return files
    if "size" not in files.columns:
        files = materialize(
            flat_map(repartition_files(files), _get_file_size, ["path"], "size long")
        )
    stats = _with_full_range(files).selectExpr(
        "count(*)", f"nvl(sum({read_cost_sql()}), 0)", "nvl(max(size), 0)"
    )
    n_files, total_cost, max_file_size = stats.first()
    return repartition_by_cost(
        split_files(files, total_cost, max_file_size),
        read_cost_sql(),
        n_files,
        total_cost,
    )


def split_files(files: DataFrame, total_cost: int, max_file_size: int) -> DataFrame:
    """Split stored files into independently readable byte ranges, one row per ``start`` and ``end``.

    Whether a range begins inside a quoted field (``quoted``) depends on all preceding bytes. Each
    range therefore computes, in parallel, its final quote state for both initial states, and a
    window function chains these transitions. Files that are small relative to the job's
    ``total_cost`` are not split, so nothing is read if ``max_file_size`` is within that threshold.
    """
    split_threshold = max_unsplit_file_bytes(files.sparkSession, total_cost)
    if max_file_size <= split_threshold:
        return _with_full_range(files)
    files = with_format(files)
    is_large = F.expr(f"nvl(size > {split_threshold} AND format = 'csv', false)")
    file_key = F.struct(
        *(
            name
            for name in ("path", "format", "encoding", "sep")
            if name in files.columns
        )
    )
    large_files = files.filter(is_large).withColumn("identity", file_key)
    # Keep each range to a fraction of the target task size to limit skew.
    range_bytes = (
        target_task_bytes(files.sparkSession, total_cost) // _RANGES_PER_TASK + 1
    )
    ranges = materialize(
        _split_into_byte_ranges(
            large_files.select("identity", "size").distinct(), range_bytes
        )
    )
    return _with_full_range(files.filter(~is_large)).unionByName(
        large_files.join(ranges, "identity").drop("identity")
    )


def _filter_contents(contents: DataFrame, files: DataFrame) -> DataFrame:
    """Filter ``contents`` to the paths in ``files``, if there are few enough to broadcast."""
    all_contents = contents.select("path", "content")
    if files.count() > _MAX_BROADCAST_PATHS:
        return all_contents
    return all_contents.join(F.broadcast(files.select("path")), "path", "left_semi")


def _split_into_byte_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    end_expr = f"start + {range_bytes} AS end"
    ranges = files.selectExpr(
        "identity",
        "identity.*",
        f"explode(sequence(0L, size - 1, {range_bytes}L)) AS start",
    )
    repartitioned = ranges.selectExpr("*", end_expr).repartition(
        ranges.count() // _RANGES_PER_TASK + 1
    )
    transitions = map_files(
        repartitioned,
        _scan_quote_transition,
        "from_outside boolean, from_inside boolean",
    )
    running_window = Window.partitionBy("identity").orderBy("start")
    flipped = (
        F.count_if(F.expr("from_outside AND NOT from_inside")).over(running_window) % 2
        == 1
    )
    # A range with the same final state for both initial states resets the state, so earlier ranges do not matter.
    last_reset = F.last(
        F.expr("IF(from_outside = from_inside, from_outside != flipped, NULL)"), True
    ).over(running_window)
    return (
        transitions.withColumn("flipped", flipped)
        .withColumn(
            "ends_quoted", F.coalesce(last_reset, F.lit(False)) != F.col("flipped")
        )
        .withColumn("quoted", F.lag("ends_quoted", 1, False).over(running_window))
        .selectExpr("identity", "start", end_expr, "quoted")
    )


def _with_full_range(files: DataFrame) -> DataFrame:
    return with_format(files).selectExpr(
        "*", "0L AS start", f"{sys.maxsize}L AS end", "false AS quoted"
    )


def _spool_file(
    add_to_pack: Callable[[bytes | Path, str], str], content: bytes | Path, suffix: str
) -> Iterator[dict]:
    yield {"copy": add_to_pack(content, suffix)}


def _read_content(path: str | None) -> Iterator[dict]:
    yield {"content": storage.read_file(path) if path else None}


def _hash_file(path: str) -> Iterator[dict]:
    if storage.is_file(path):
        sha256, size = storage.digest(path)
        yield {"sha256": sha256, "size": size}


def _get_file_size(path: str | None) -> Iterator[dict]:
    yield {"size": storage.file_size(path) if path else None}


def _scan_quote_transition(file: TableFile) -> Iterator[dict]:
    from_outside, from_inside = False, True
    # Unreadable files are reported later, when their ranges are scanned.
    with suppress(UnreadableFile), file.open() as stream:
        from_outside, from_inside = delimited.compute_quote_transition(
            stream, file.head(stream), file.start, file.end
        )
    yield {"from_outside": from_outside, "from_inside": from_inside}
