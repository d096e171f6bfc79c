"""Fake HTTP and FTP clients that serve files from a dict instead of the network and log requests to a file."""

from __future__ import annotations

import ftplib
import io
import socket
import sys
import urllib.request
from email.message import Message
from functools import partial
from pathlib import Path
from urllib.error import URLError
from urllib.parse import quote, unquote
from urllib.response import addinfourl

from pyspark import cloudpickle

from afluente import Live

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeSite:
    """Serve files keyed by absolute path. Paths with 'flaky' fail once; those with 'cut' always abort mid-transfer.

    Only ``data.example`` and ``shaky.example`` resolve, and the first DNS lookup of ``shaky.example`` fails.
    """

    def __init__(self, files: dict[str, bytes], log_path: Path):
        self.files, self.log = files, log_path
        log_path.touch()

    def remote(self, typed_listings: bool = True, **options: object) -> Live:
        opener = partial(
            urllib.request.build_opener,
            urllib.request.ProxyHandler({}),
            _FakeHttpHandler(self),
        )
        return Live(
            connections=2,
            pause=0,
            http_opener=opener,
            ftp_client=partial(_FakeFtp, self, typed_listings),
            **options,
        )

    def requests(self) -> list[str]:
        return self.log.read_text().splitlines()

    def note(self, request: str) -> bool:
        """Log a request and return whether it should fail with a transient error."""
        should_fail = "flaky" in request and request not in self.requests()
        with self.log.open("a") as log_file:
            log_file.write(f"{request}\n")
        return should_fail

    def children(self, folder: str) -> list[str]:
        """List a folder, with a trailing slash on subfolders. Any path containing 'mirror' nests infinitely."""
        path_parts = (
            path[len(folder) :].partition("/")
            for path in self.files
            if path.startswith(folder)
        )
        return (
            ["mirror/"]
            if "mirror" in folder
            else sorted({name + slash for name, slash, _ in path_parts})
        )


class _FakeHttpHandler(urllib.request.HTTPSHandler):
    def __init__(self, site: FakeSite):
        self.site, self._debuglevel = site, 0

    def https_open(self, request: urllib.request.Request) -> addinfourl:
        assert (
            request.timeout == 300
            and request.selector.isascii()
            and " " not in request.selector
        )
        path = unquote(request.selector.partition("?")[0])
        headers = Message()
        should_fail = self.site.note(f"{request.get_method()} {path}")
        if request.host == "shaky.example" and self.site.note("LOOKUP flaky"):
            raise URLError(socket.gaierror(socket.EAI_AGAIN, "try again"))
        if request.host not in ("data.example", "shaky.example"):
            raise URLError(socket.gaierror(socket.EAI_NONAME, "unknown host"))
        body = self.site.files.get(path)
        if path.endswith("/") and (names := self.site.children(path)):
            body = "".join(
                f'<a href="{quote(name)}">'
                for name in ("../", "/private/", path, *names)
            ).encode()
        headers["Content-Length"] = str(len(body or b"") + ("cut" in path))
        headers["Last-Modified"] = "Wed, 01 Jan 2025 09:00:00 -0300"
        response = addinfourl(
            io.BytesIO(body),
            headers,
            request.full_url,
            503 if should_fail else 404 if body is None else 200,
        )
        response.msg = "status"
        return response


class _FakeDataConnection(io.BytesIO):
    def recv(self, size: int) -> bytes:
        return self.read(size)


class _FakeFtp:
    def __init__(self, site: FakeSite, typed_listings: bool):
        self.site = site
        self.typed_listings = typed_listings
        self.folder = "/"
        self.sending = ""

    def connect(self, host: str, port: int, timeout: float) -> None:
        assert (port, timeout) == (2121, 300)

    def login(self) -> None:
        self.site.note("LOGIN")

    def close(self) -> None:
        self.site.note("CLOSE")

    def pwd(self) -> str:
        return self.folder

    def cwd(self, path: str) -> None:
        if not self.site.children(path.rstrip("/") + "/"):
            raise ftplib.error_perm("550 no such folder")
        self.folder = path.rstrip("/") + "/"

    def mlsd(self) -> list[tuple[str, dict]]:
        if not self.typed_listings:
            raise ftplib.error_perm("500 unknown command")
        names = self.site.children(self.folder)
        return [
            (".", {"type": "cdir"}),
            *(
                (name.rstrip("/"), {"type": "dir" if name.endswith("/") else "File"})
                for name in names
            ),
        ]

    def nlst(self) -> list[str]:
        return ["..", *(self.folder + name for name in self.site.children(self.folder))]

    def sendcmd(self, command: str) -> str:
        return "213 20250101120000"

    def voidcmd(self, command: str) -> None:
        assert command == "TYPE I"

    def transfercmd(self, command: str) -> _FakeDataConnection:
        self.sending = command.removeprefix("RETR ")
        if self.sending not in self.site.files:
            raise ftplib.error_perm("550 no such file")
        if self.site.note(f"GET {self.sending}"):
            raise ftplib.error_temp("425 try again")
        return _FakeDataConnection(self.site.files[self.sending])

    def voidresp(self) -> None:
        if "cut" in self.sending:
            raise ftplib.error_temp("426 transfer aborted")
