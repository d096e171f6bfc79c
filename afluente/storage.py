"""Uniform file access for local disks, shared mounts, HDFS and object stores.

Paths use Spark's syntax (``/mnt/x``, ``file:/mnt/x``, ``hdfs://nn/x``, ``s3a://bucket/x``) and are
never percent-decoded. A path without a scheme refers to Spark's default file system. Tasks cannot
look up that default and treat such paths as local, so jobs must ``qualify`` the paths they pass to tasks.
"""

from __future__ import annotations

import errno
import hashlib
import io
import os
import posixpath
import re
import shutil
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import BinaryIO

from pyarrow import fs as arrow_fs
from pyspark import SparkContext

BUFFER_BYTES = 1 << 20

_URI = re.compile(r"([A-Za-z][A-Za-z0-9+.-]+):(?://([^/]*))?(/.*)?", re.DOTALL)
# Maps Hadoop URI schemes to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_LOCAL_FS = arrow_fs.LocalFileSystem()
# Virtual path of a small file inside a pack file: the pack's path, then the file's offset, size and suffix.
_PACKED_PATH = re.compile(
    r"(?P<pack>.*/[0-9a-f]{32}\.pack)/(?P<offset>\d+)\+(?P<size>\d+)\.\w*", re.DOTALL
)


@cache
def _get_filesystem(scheme: str, authority: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )


@cache
def _working_folder(context: SparkContext | None) -> str:
    if context is None:
        return "file:/"
    filesystem = context._jvm.org.apache.hadoop.fs.FileSystem.get(
        context._jsc.hadoopConfiguration()
    )
    return filesystem.getWorkingDirectory().toString()


def _resolve_path(path: str) -> tuple[arrow_fs.FileSystem, str]:
    path = qualify(path)
    uri = _URI.fullmatch(path)
    if uri is None:
        return _LOCAL_FS, path
    scheme, authority, uri_path = uri.groups(default="")
    if scheme == "file":
        return _LOCAL_FS, uri_path
    filesystem, root = _get_filesystem(scheme, authority)
    return filesystem, root.rstrip("/") + uri_path


def qualify(path: str | os.PathLike) -> str:
    """Return a fully qualified path that resolves to the same location in every task."""
    path = os.fspath(path)
    if _URI.fullmatch(path):
        return path.rstrip("/")
    scheme, authority, working_dir = _URI.fullmatch(
        _working_folder(SparkContext._active_spark_context)
    ).groups(default="")
    if scheme == "file":
        return os.path.abspath(path)
    return (
        f"{scheme}://{authority}{posixpath.normpath(posixpath.join(working_dir, path))}"
    )


def file_size(path: str) -> int | None:
    """Return the size in bytes, or ``None`` if ``path`` is invalid or is not a regular file."""
    if pack_entry := _PACKED_PATH.fullmatch(path):
        return int(pack_entry["size"])
    filesystem, fs_path = _resolve_path(path)
    if "\0" in fs_path:
        return None
    try:
        info = filesystem.get_file_info(fs_path)
    except OSError as error:
        if error.errno != errno.ENAMETOOLONG:
            raise
        return None
    return info.size if info.is_file else None


def is_file(path: str) -> bool:
    return file_size(path) is not None


def list_names(folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    filesystem, fs_path = _resolve_path(folder)
    infos = filesystem.get_file_info(
        arrow_fs.FileSelector(fs_path, allow_not_found=True)
    )
    return sorted(info.base_name for info in infos)


def is_within_size_limit(path: str, n_bytes: int) -> bool:
    """Return whether the file or directory at ``path`` totals at most ``n_bytes``, stopping early if it does not."""
    filesystem, fs_path = _resolve_path(path)
    pending = [filesystem.get_file_info(fs_path)]
    while pending and n_bytes >= 0:
        info = pending.pop()
        if info.is_file:
            n_bytes -= info.size
        else:
            pending += filesystem.get_file_info(arrow_fs.FileSelector(info.path))
    return n_bytes >= 0


def open_file(path: str) -> BinaryIO:
    """Open a file for buffered, seekable reading."""
    if pack_entry := _PACKED_PATH.fullmatch(path):
        filesystem, fs_path = _resolve_path(pack_entry["pack"])
        with filesystem.open_input_file(fs_path) as stream:
            return io.BytesIO(
                stream.read_at(int(pack_entry["size"]), int(pack_entry["offset"]))
            )
    filesystem, fs_path = _resolve_path(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path), 128 << 10)


def read_file(path: str) -> bytes:
    filesystem, fs_path = _resolve_path(path)
    with filesystem.open_input_file(fs_path) as stream:
        return stream.read()


def digest(path: str) -> tuple[str, int]:
    """Return a file's SHA-256 hex digest and its size in bytes."""
    with open_file(path) as stream:
        return hashlib.file_digest(stream, "sha256").hexdigest(), stream.tell()


def make_temp_path(path: str) -> str:
    """Return a unique, hidden temporary path to write to before renaming to ``path``."""
    return f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.partial"


@contextmanager
def create_file(path: str) -> Iterator[BinaryIO]:
    """Write a file to ``path`` atomically.

    Data is written to a unique temporary file first, so a failed or retried task attempt cannot
    leave a truncated file at the final path or interleave its writes with another attempt.
    """
    filesystem, fs_path = _resolve_path(path)
    filesystem.create_dir(posixpath.dirname(fs_path))
    temp_path = make_temp_path(fs_path)
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=64 << 10
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, fs_path)


@contextmanager
def create_pack(folder: str) -> Iterator[Callable[[bytes | Path, str], str]]:
    """Combine small files into a new pack file under ``folder`` to avoid per-file overhead.

    Yields a function that takes content and a suffix and returns a path for ``open_file`` and ``file_size``.
    Large content, or content passed as a local file, is written to a separate file to allow range reads.
    """
    pack_path = f"{folder}/{uuid.uuid4().hex}.pack"

    def add_file(content: bytes | Path, suffix: str) -> str:
        if not isinstance(content, Path) and len(content) <= BUFFER_BYTES:
            offset = stream.tell()
            stream.write(content)
            return f"{pack_path}/{offset}+{len(content)}.{suffix}"
        reader = (
            content.open("rb") if isinstance(content, Path) else io.BytesIO(content)
        )
        with reader, create_file(
            path := f"{folder}/{uuid.uuid4().hex}.{suffix}"
        ) as writer:
            shutil.copyfileobj(reader, writer, BUFFER_BYTES)
        return path

    with create_file(pack_path) as stream:
        yield add_file


def create_folder(path: str) -> None:
    filesystem, fs_path = _resolve_path(path)
    filesystem.create_dir(fs_path)


def touch(path: str) -> None:
    with create_file(path):
        pass


def copy_file(source: str, target: str) -> None:
    with open_file(source) as reader, create_file(target) as writer:
        shutil.copyfileobj(reader, writer, BUFFER_BYTES)


def move_file(source: str, target: str) -> None:
    """Rename a file within one file system."""
    filesystem, fs_path = _resolve_path(target)
    filesystem.create_dir(posixpath.dirname(fs_path))
    filesystem.move(_resolve_path(source)[1], fs_path)


def remove_folder(path: str) -> None:
    """Recursively delete a folder. Only use this on folders that the calling job has just created."""
    filesystem, fs_path = _resolve_path(path)
    filesystem.delete_dir(fs_path)
