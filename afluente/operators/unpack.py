"""Extract nested ZIP archives into staging, recording the lineage of each entry."""

from __future__ import annotations

import hashlib
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, fields, replace
from functools import partial, reduce
from typing import BinaryIO

from pyspark.sql import DataFrame

from afluente import storage
from afluente.functions.names import TABLE_FORMATS, is_dictionary_name
from afluente.functions.urls import split_name
from afluente.stages import load_or_build_stage_with_metrics
from afluente.tasks import (
    FILE_COST_BYTES,
    repartition_by_cost,
    flat_map,
    target_task_bytes,
)

MAX_ZIP_DEPTH = 20

_ENTRY_SCHEMA = """chain string, archive string, entry string, depth int, position array<int>, status string,
    message string, path string, size long, deferred boolean"""
# Exceptions that ``zipfile`` and its decompressors raise on corrupt, encrypted or unsupported data.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_MAX_IN_MEMORY_BYTES = 16 << 20
_TYPICAL_COMPRESSION_RATIO = 4


def unpack_archives(
    archives: DataFrame,
    checkpoint_dir: str,
    max_depth: int = MAX_ZIP_DEPTH,
    max_entry_bytes: int | None = None,
    shard_bytes: int | None = None,
    totals: tuple[int, int] | None = None,
) -> DataFrame:
    """Recursively extract the tabular files in each archive into its ``folder``.

    Each input row has a ``name`` and either a ``path`` and ``size`` or the archive's ``content``;
    other columns are passed through. The result has one row per entry:

    ``origin``
        The names of the enclosing archives followed by the entry's path, joined by ``::``.
    ``archive``, ``entry``, ``depth``, ``position``
        The parent archive, the entry's path within it, the parent's nesting depth, and the
        entry's index at each nesting level, outermost first.
    ``status``, ``message``
        ``extracted`` (to ``path``, ``size`` bytes), ``expanded``, ``ignored`` or ``error``.

    A top-level archive that cannot be opened yields one error row with a null depth. Entry names
    never control the output location, which prevents path traversal and collisions. Entries whose
    uncompressed size exceeds ``max_entry_bytes`` are reported as errors.

    Archives larger than ``shard_bytes`` have their entries sharded across tasks. Small nested
    archives are opened in memory; large ones are staged and sharded in a subsequent pass.
    Each pass is checkpointed in ``checkpoint_dir`` and reused by later calls with that directory.
    Tasks are sized from the archive count and total bytes; pass them as ``totals`` to skip that aggregation.
    """
    pending = archives.selectExpr(
        "*", "name AS chain", "0 AS depth", "CAST(array() AS ARRAY<INT>) AS position"
    )
    passes = []
    while pending is not None:
        build = partial(
            _unpack_pass,
            pending,
            _UnpackLimits(max_depth, max_entry_bytes, shard_bytes),
            totals,
        )
        path = f"{checkpoint_dir}/pass-{len(passes)}"
        metric_exprs = {
            "n_deferred": "count_if(deferred)",
            "n_bytes": "sum(IF(deferred, size, 0))",
        }
        entries, totals = load_or_build_stage_with_metrics(
            archives.sparkSession, path, build, **metric_exprs
        )
        passes.append(entries)
        pending = _select_nested_archives(entries) if totals.n_deferred else None
    all_entries = reduce(DataFrame.unionByName, passes)
    return all_entries.selectExpr(
        "* EXCEPT (chain, deferred, folder)", "concat_ws('::', chain, entry) AS origin"
    )


def _unpack_pass(
    archives: DataFrame, limits: _UnpackLimits, totals: tuple[int, int] | None
) -> DataFrame:
    if "content" in archives.columns:
        shards = archives
        source_columns = ["content"]
        shard_bytes = limits.shard_bytes or _MAX_IN_MEMORY_BYTES
    else:
        n_archives, n_bytes = (
            totals or archives.selectExpr("count(*)", "nvl(sum(size), 0)").first()
        )
        # Size tasks by the estimated uncompressed size of the archives.
        shard_bytes = (
            limits.shard_bytes
            or target_task_bytes(
                archives.sparkSession, _TYPICAL_COMPRESSION_RATIO * n_bytes
            )
            // _TYPICAL_COMPRESSION_RATIO
            + 1
        )
        n_shards = n_archives + n_bytes // shard_bytes
        shards = repartition_by_cost(
            archives.selectExpr(
                "*", f"explode(sequence(0, size DIV {shard_bytes})) AS shard"
            ),
            f"least(size - shard * {shard_bytes}, {shard_bytes})",
            n_shards,
            _TYPICAL_COMPRESSION_RATIO * n_bytes + n_shards * FILE_COST_BYTES,
        )
        source_columns = ["path", "size", "shard"]
    unpack_shard = partial(_unpack_archive, replace(limits, shard_bytes=shard_bytes))
    input_columns = [
        *source_columns,
        *(field.name for field in fields(_ArchiveLocation)),
    ]
    return flat_map(
        shards,
        unpack_shard,
        input_columns,
        _ENTRY_SCHEMA,
        drop=("content", "shard", "name"),
    )


def _select_nested_archives(entries: DataFrame) -> DataFrame:
    return entries.filter("deferred").selectExpr(
        "* EXCEPT (chain, archive, entry, depth, status, message, deferred)",
        "substring_index(entry, '/', -1) AS name",
        "concat(chain, '::', substring_index(entry, '/', -1)) AS chain",
        "depth + 1 AS depth",
    )


class _BadEntryError(Exception):
    """Raised for a corrupt or unsafe archive or entry. Sibling entries are still extracted."""


@dataclass(frozen=True)
class _UnpackLimits:
    max_depth: int
    max_entry_bytes: int | None
    shard_bytes: int | None


@dataclass(frozen=True)
class _ArchiveLocation:
    """The location of an archive within its enclosing archives."""

    name: str
    folder: str
    chain: str
    depth: int
    position: list[int]


def _unpack_archive(
    limits: _UnpackLimits,
    content: bytes | None = None,
    path: str = "",
    size: int = 0,
    shard: int = 0,
    **location_fields: object,
) -> Iterator[dict]:
    location = _ArchiveLocation(**location_fields)
    n_shards = size // limits.shard_bytes + 1
    if content is None and size <= _MAX_IN_MEMORY_BYTES:
        content = storage.read_file(path)
    with storage.open_file(path) if content is None else io.BytesIO(content) as stream:
        try:
            archive = _open_archive(stream)
        except _BadEntryError as error:
            if shard == 0:
                yield {
                    "chain": location.chain,
                    "position": location.position,
                    "status": "error",
                    "message": str(error),
                }
            return
        for index, info in enumerate(archive.infolist()):
            if info.header_offset // limits.shard_bytes % n_shards == shard:
                yield from _visit_entry(limits, location, archive, index)


def _visit_entry(
    limits: _UnpackLimits,
    location: _ArchiveLocation,
    archive: zipfile.ZipFile,
    index: int,
) -> Iterator[dict]:
    """Yield the row for one entry, followed by the rows for any entries nested in it."""
    info = archive.infolist()[index]
    entry = info.orig_filename
    position = [*location.position, index]
    if entry.endswith("/"):
        return
    row = {
        "chain": location.chain,
        "archive": location.name,
        "entry": entry,
        "depth": location.depth,
        "position": position,
    }
    name = entry.rpartition("/")[2]
    try:
        outcome, nested = _extract_entry(
            limits,
            archive,
            info,
            location.depth,
            _build_target_path(location.folder, position, name),
        )
    except _BadEntryError as error:
        outcome, nested = {"status": "error", "message": str(error)}, None
    yield row | outcome
    if nested is not None:
        nested_location = replace(
            location,
            name=name,
            chain=f"{location.chain}::{name}",
            depth=location.depth + 1,
            position=position,
        )
        for nested_index in range(len(nested.infolist())):
            yield from _visit_entry(limits, nested_location, nested, nested_index)


def _extract_entry(
    limits: _UnpackLimits,
    archive: zipfile.ZipFile,
    info: zipfile.ZipInfo,
    depth: int,
    target_path: str,
) -> tuple[dict, zipfile.ZipFile | None]:
    """Process one entry and return its outcome, plus the open archive if it is a small nested ZIP."""
    segments = info.orig_filename.split("/")
    file_format = split_name(segments[-1])[1][1:]
    if is_dictionary_name(segments[-1]):
        return {"status": "ignored", "message": "data dictionary"}, None
    if info.orig_filename.startswith("/") or ".." in segments:
        raise _BadEntryError("the entry's path leads out of the archive")
    if limits.max_entry_bytes is not None and info.file_size > limits.max_entry_bytes:
        raise _BadEntryError(
            f"the entry unpacks to more than {limits.max_entry_bytes} bytes"
        )
    if file_format in TABLE_FORMATS:
        return {
            "status": "extracted",
            "path": target_path,
            "size": _write(target_path, _read_entry_chunks(archive, info)),
        }, None
    if file_format != "zip":
        for _ in _read_entry_chunks(archive, info):
            pass
        return {"status": "ignored", "message": "unsupported format"}, None
    if depth >= limits.max_depth:
        raise _BadEntryError(f"archives are nested more than {limits.max_depth} deep")
    if info.file_size <= min(limits.shard_bytes, _MAX_IN_MEMORY_BYTES):
        return {"status": "expanded"}, _open_archive(
            io.BytesIO(b"".join(_read_entry_chunks(archive, info)))
        )
    size = _write(target_path, _read_entry_chunks(archive, info))
    with storage.open_file(target_path) as stream:
        _open_archive(stream)
    return {
        "status": "expanded",
        "path": target_path,
        "size": size,
        "deferred": True,
    }, None


def _build_target_path(folder: str, position: list[int], name: str) -> str:
    """Build a unique path from the entry's position. The name suffix is only for readability."""
    prefix = (
        hashlib.sha256(repr(position).encode()).hexdigest()[:16]
        if len(position) > 1
        else position[0]
    )
    sanitized_name = re.sub(r"[^\w.-]", "_", name)[-50:]
    return f"{folder}/{prefix}-{sanitized_name}"


def _open_archive(stream: BinaryIO) -> zipfile.ZipFile:
    try:
        return zipfile.ZipFile(stream)
    except _CORRUPT_ARCHIVE_ERRORS as error:
        raise _BadEntryError(f"the archive does not open: {error}") from error


def _read_entry_chunks(
    archive: zipfile.ZipFile, info: zipfile.ZipInfo
) -> Iterator[bytes]:
    """Stream the entry's bytes and verify its checksum. Storage errors propagate rather than mark it corrupt."""
    if info.header_offset < 0:
        raise _BadEntryError("the entry lies before the start of the archive")
    # bzip2 raises OSError on corrupt data, the same exception type as a storage failure.
    corruption_errors = (
        (*_CORRUPT_ARCHIVE_ERRORS, OSError)
        if info.compress_type == zipfile.ZIP_BZIP2
        else _CORRUPT_ARCHIVE_ERRORS
    )
    try:
        with archive.open(info) as stream:
            while chunk := stream.read(storage.BUFFER_BYTES):
                yield chunk
    except corruption_errors as error:
        raise _BadEntryError(f"the entry does not unpack: {error}") from error


def _write(path: str, chunks: Iterator[bytes]) -> int:
    with storage.create_file(path) as stream:
        return sum(map(stream.write, chunks))
