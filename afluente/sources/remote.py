"""Remote server access, modeled as transformations on DataFrames of requests."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from afluente import storage
from afluente.functions.urls import strip_fragment
from afluente.operators.crawl import walk_recorded
from afluente.operators.joins import join_contents
from afluente.tasks import flat_map, ensure_parallelism

DOWNLOAD_RESULT_SCHEMA = "n_bytes long, sha256 string, error string"


class TransferError(Exception):
    """A single request was rejected or interrupted. Other requests continue."""


class Remote(Protocol):
    """Interface to remote servers. A failed request returns a row with an ``error`` message instead of raising."""

    def walk(self, roots: DataFrame, kinds: Collection[str]) -> DataFrame:
        """List the files under each root (see ``afluente.operators.crawl``). Each root's kind must be in ``kinds``."""

    def modified(self, requests: DataFrame) -> DataFrame:
        """Add ``modified_at`` for each ``url`` without fetching the body, or null if the server does not report it."""

    def download(self, requests: DataFrame) -> DataFrame:
        """Download each ``url`` to its ``path``, adding ``n_bytes``, ``sha256`` and ``error``."""


def download_to_file(path: str, fetch_chunks: Callable[[], Iterable[bytes]]) -> dict:
    """Write the chunks from ``fetch_chunks`` to ``path`` and return the file's ``sha256`` and ``n_bytes``.

    Writes are atomic, so an existing file was completed by an earlier attempt and is not
    downloaded again.
    """
    if storage.is_file(path):
        sha256, n_bytes = storage.digest(path)
        return {"sha256": sha256, "n_bytes": n_bytes}
    digest, n_bytes = hashlib.sha256(), 0
    with storage.create_file(path) as stream:
        for chunk in fetch_chunks():
            digest.update(chunk)
            n_bytes += stream.write(chunk)
    return {"sha256": digest.hexdigest(), "n_bytes": n_bytes}


@dataclass(frozen=True)
class Snapshot:
    """A ``Remote`` that replays recorded responses by joining requests to them on URL.

    ``tables`` is accessed lazily by name and provides ``listing_pages`` (``url, status, html``),
    ``ftp_entries`` (``folder_url, name, entry_type, can_enter``) and ``remote_files`` (``url, status,
    modified_at, content``).
    """

    tables: Mapping[str, DataFrame]

    def walk(self, roots: DataFrame, kinds: Collection[str]) -> DataFrame:
        pages = self.tables["listing_pages"].selectExpr(
            "url",
            "IF(status = 200, html, NULL) AS html",
            f"{_response_error_sql('html')} AS error",
        )
        entries = self.tables["ftp_entries"].selectExpr(
            "folder_url AS url",
            "name",
            "entry_type",
            "can_enter",
            "string(NULL) AS error",
        )
        return walk_recorded(roots, pages, entries, kinds)

    def modified(self, requests: DataFrame) -> DataFrame:
        modified_times = self.tables["remote_files"].selectExpr(
            "url AS address", "modified_at"
        )
        return (
            requests.withColumn("address", strip_fragment("url"))
            .join(modified_times, "address", "left")
            .drop("address")
        )

    def download(self, requests: DataFrame) -> DataFrame:
        bodies = self.tables["remote_files"].selectExpr(
            "url AS address", "status", "content"
        )
        keyed_requests = requests.withColumn("address", strip_fragment("url"))
        # A left join would have to shuffle or broadcast the response bodies, so union unmatched URLs separately.
        unmatched = keyed_requests.join(
            bodies.select("address"), "address", "left_anti"
        )
        joined = join_contents(keyed_requests, bodies, "address").unionByName(
            unmatched, allowMissingColumns=True
        )
        repartitioned = ensure_parallelism(joined, "path", scan=bodies)
        responses = repartitioned.selectExpr(
            *requests.columns, "content", f"{_response_error_sql('content')} AS error"
        )
        return flat_map(
            responses,
            _save_response,
            ["path", "content", "error"],
            DOWNLOAD_RESULT_SCHEMA,
        )


def _response_error_sql(body_col: str) -> str:
    return f"""CASE WHEN status IS NULL THEN 'not found'
        WHEN status != 200 THEN concat('status ', status)
        WHEN {body_col} IS NULL THEN 'the answer has no body' END"""


def _save_response(
    path: str, content: bytes | None, error: str | None
) -> Iterator[dict]:
    yield {"error": error} if error else download_to_file(path, lambda: [content])
