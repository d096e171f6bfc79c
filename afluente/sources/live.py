"""Access live HTTP(S) and anonymous FTP servers with a per-host concurrency limit."""

from __future__ import annotations

import ftplib
import http.client
import posixpath
import socket
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Collection, Iterator
from contextlib import AbstractContextManager, contextmanager, suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from functools import partial
from urllib.parse import quote, unquote, urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afluente.functions import urls
from afluente.operators.crawl import walk_breadth_first
from afluente.sources.remote import (
    DOWNLOAD_RESULT_SCHEMA,
    TransferError,
    download_to_file,
)
from afluente.storage import BUFFER_BYTES
from afluente.tasks import flat_map

_NETWORK_ERRORS = (
    OSError,
    EOFError,
    ValueError,
    ftplib.Error,
    http.client.HTTPException,
)
_TRANSIENT_ERRORS = (
    ConnectionError,
    TimeoutError,
    EOFError,
    ftplib.error_temp,
    http.client.IncompleteRead,
)
_RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)


@dataclass(frozen=True)
class Live:
    """A ``Remote`` that sends real network requests.

    At most ``connections`` tasks access each host, regardless of cluster size, and different hosts are
    accessed in parallel. Requests that hit a transient failure (a timeout, a dropped connection, a busy
    server or DNS resolver) are tried up to ``attempts`` times, with exponential backoff starting at
    ``pause`` seconds. ``http_opener`` and ``ftp_client`` are client factories; override them to
    configure proxies or credentials.
    """

    connections: int = 16
    timeout: float = 300
    attempts: int = 3
    pause: float = 1
    http_opener: Callable[[], urllib.request.OpenerDirector] = (
        urllib.request.build_opener
    )
    ftp_client: Callable[[], ftplib.FTP] = ftplib.FTP

    def walk(self, roots: DataFrame, kinds: Collection[str]) -> DataFrame:
        entry_schema = "name string, entry_type string, can_enter boolean, error string"
        return walk_breadth_first(
            roots,
            lambda pages: self._ask(
                pages, _Clients.page, ["url"], "html string, error string"
            ),
            lambda folders: self._ask(folders, _Clients.folder, ["url"], entry_schema),
        )

    def modified(self, requests: DataFrame) -> DataFrame:
        return self._ask(
            requests, _Clients.modified, ["url"], "modified_at timestamp_ntz"
        )

    def download(self, requests: DataFrame) -> DataFrame:
        return self._ask(
            requests, _Clients.download, ["url", "path"], DOWNLOAD_RESULT_SCHEMA
        )

    def _ask(
        self,
        requests: DataFrame,
        request_fn: Callable,
        input_cols: list[str],
        output_schema: str,
    ) -> DataFrame:
        def send_request(clients: _Clients, **request: str) -> list[dict]:
            return clients.answer(request_fn, **request)

        n_partitions = requests.sparkSession.sparkContext.defaultParallelism
        connection_slot = F.pmod(F.hash(*input_cols), F.lit(self.connections))
        partition_id = F.pmod(
            F.hash(F.lower(urls.host("url"))).cast("long") + connection_slot,
            F.lit(n_partitions),
        ).cast("int")
        repartitioned = requests.repartitionById(
            n_partitions, partition_id
        ).sortWithinPartitions("url")
        return flat_map(
            repartitioned,
            send_request,
            input_cols,
            output_schema,
            resource=partial(_Clients, self),
        )


def _get_root_cause(error: TransferError) -> object:
    cause = error.__cause__
    return cause.reason if type(cause) is urllib.error.URLError else cause


def _is_transient(cause: object) -> bool:
    if isinstance(cause, urllib.error.HTTPError):
        return cause.code in _RETRYABLE_STATUSES
    if isinstance(cause, socket.gaierror):
        return cause.errno == socket.EAI_AGAIN
    return isinstance(cause, _TRANSIENT_ERRORS)


def _is_ftp(url: str) -> bool:
    return url.lower().startswith("ftp:")


class _Clients(AbstractContextManager):
    """Per-task HTTP and FTP clients. The most recent FTP session is kept open for reuse."""

    def __init__(self, settings: Live):
        self._settings = settings
        self._opener = settings.http_opener()
        self._ftp_server, self._ftp = None, None
        self._resolved: set[str] = set()
        self._unknown_hosts: dict[str, TransferError] = {}
        self._lookups_fail = False

    def __exit__(self, *exc_info: object) -> None:
        self._hang_up()

    def answer(
        self, request_fn: Callable[..., list[dict]], url: str, **kwargs: str
    ) -> list[dict]:
        """Call ``request_fn`` with retries and return its rows, or a single ``error`` row on failure.

        A host that DNS reports as nonexistent, and that has never resolved, is cached and not looked up
        again. Once a DNS lookup exhausts its retries, later URLs are still attempted, but DNS failures
        are not retried until a lookup succeeds.
        """
        host = url.partition("//")[2].partition("/")[0]
        if host in self._unknown_hosts:
            return [{"error": str(self._unknown_hosts[host])}]
        try:
            rows = self._persist(partial(request_fn, self, url, **kwargs))
        except TransferError as error:
            rows, cause = [{"error": str(error)}], _get_root_cause(error)
            if isinstance(cause, socket.gaierror):
                if cause.errno == socket.EAI_NONAME and host not in self._resolved:
                    self._unknown_hosts[host] = error
                self._lookups_fail = _is_transient(cause)
                return rows
        self._resolved.add(host)
        self._lookups_fail = False
        return rows

    def page(self, url: str) -> list[dict]:
        with self._network(), self._http(url) as response:
            body = response.read()
            charset = response.headers.get_content_charset("utf-8")
        try:
            return [{"html": body.decode(charset)}]
        except (UnicodeDecodeError, LookupError):
            return [{"html": body.decode("latin1")}]

    def folder(self, url: str) -> list[dict]:
        with self._network():
            ftp = self._login(url)
            _run_ftp_command(url, ftp.cwd)
            with suppress(ftplib.error_perm):
                return [
                    {"name": name, "entry_type": facts.get("type", "").lower()}
                    for name, facts in ftp.mlsd()
                ]
            current_dir = ftp.pwd()
            return [
                {"name": name, "can_enter": _is_ftp_directory(ftp, current_dir, name)}
                for name in _list_ftp_names(ftp)
            ]

    def modified(self, url: str) -> list[dict]:
        with self._network():
            if _is_ftp(url):
                ftp = self._login(url)
                reply = _run_ftp_command(url, lambda path: ftp.sendcmd(f"MDTM {path}"))
                return [{"modified_at": datetime.strptime(reply[4:18], "%Y%m%d%H%M%S")}]
            with self._http(url, "HEAD") as response:
                modified_at = parsedate_to_datetime(
                    response.headers.get("Last-Modified", "")
                )
        return [
            {
                "modified_at": (
                    modified_at.astimezone(UTC).replace(tzinfo=None)
                    if modified_at.tzinfo
                    else modified_at
                )
            }
        ]

    def download(self, url: str, path: str) -> list[dict]:
        return [
            download_to_file(
                path,
                partial(self._ftp_chunks if _is_ftp(url) else self._http_chunks, url),
            )
        ]

    def _http_chunks(self, url: str) -> Iterator[bytes]:
        with self._network(), self._http(url) as response:
            remaining_bytes = int(response.headers.get("Content-Length", 0))
            while chunk := response.read(BUFFER_BYTES):
                remaining_bytes -= len(chunk)
                yield chunk
            if remaining_bytes > 0:
                raise EOFError(f"the connection closed {remaining_bytes} bytes early")

    def _ftp_chunks(self, url: str) -> Iterator[bytes]:
        with self._network():
            ftp = self._login(url)
            ftp.voidcmd("TYPE I")
            with _run_ftp_command(
                url, lambda path: ftp.transfercmd(f"RETR {path}")
            ) as connection:
                while chunk := connection.recv(BUFFER_BYTES):
                    yield chunk
            ftp.voidresp()

    def _http(self, url: str, method: str = "GET") -> http.client.HTTPResponse:
        if urlsplit(url).scheme not in ("http", "https"):
            raise ValueError("only HTTP(S) and FTP URLs are requested")
        encoded_url = quote(url.partition("#")[0], safe="%/:?=&+,;@!$'()*[]")
        request = urllib.request.Request(
            encoded_url, headers={"User-Agent": "afluente"}, method=method
        )
        return self._opener.open(request, timeout=self._settings.timeout)

    def _login(self, url: str) -> ftplib.FTP:
        parsed_url = urlsplit(url)
        if not parsed_url.hostname:
            raise ValueError("the URL names no host")
        server = (parsed_url.hostname, parsed_url.port or ftplib.FTP_PORT)
        if server != self._ftp_server:
            self._hang_up()
            self._ftp_server, self._ftp = server, self._settings.ftp_client()
            self._ftp.connect(*server, timeout=self._settings.timeout)
            self._ftp.login()
        return self._ftp

    def _hang_up(self) -> None:
        if self._ftp is not None:
            self._ftp.close()
        self._ftp_server, self._ftp = None, None

    def _persist(self, request_fn: Callable[[], list[dict]]) -> list[dict]:
        for attempt in range(self._settings.attempts - 1):
            try:
                return request_fn()
            except TransferError as error:
                cause = _get_root_cause(error)
                if (
                    not _is_transient(cause)
                    or self._lookups_fail
                    and isinstance(cause, socket.gaierror)
                ):
                    raise
            time.sleep(self._settings.pause * 2**attempt)
        return request_fn()

    @contextmanager
    def _network(self) -> Iterator[None]:
        """Wrap network errors in ``TransferError`` to distinguish them from storage errors, which must fail the task."""
        try:
            yield
        except _NETWORK_ERRORS as error:
            self._hang_up()
            raise TransferError(f"{type(error).__name__}: {error}") from error


def _run_ftp_command(url: str, command: Callable[[str], object]):
    """Run ``command`` on the URL's raw path, falling back to the percent-decoded path.

    User-supplied URLs are percent-encoded, but names from directory listings are not.
    """
    decoded_path = unquote(urlsplit(url).path) or "/"
    raw_path = "/" + url.partition("//")[2].partition("/")[2]
    try:
        return command(raw_path)
    except ftplib.error_perm:
        if decoded_path == raw_path:
            raise
        return command(decoded_path)


def _list_ftp_names(ftp: ftplib.FTP) -> list[str]:
    try:
        return [posixpath.basename(name.rstrip("/")) for name in ftp.nlst()]
    except (ftplib.error_perm, ftplib.error_temp) as error:
        # Some servers return a "no files found" error when listing an empty directory.
        if "no files" in str(error).lower():
            return []
        raise


def _is_ftp_directory(ftp: ftplib.FTP, folder: str, name: str) -> bool:
    try:
        ftp.cwd(posixpath.join(folder, name))
    except ftplib.error_perm:
        return False
    return True
