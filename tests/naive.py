"""Simple single-process Python reference implementation of the file jobs, used to verify the Spark jobs.

The only code shared with the library is the workbook cell reader, which ``test_workbooks``
checks against workbooks of known content. Each public method of ``ReferenceImplementation`` is named
after a job and returns that job's expected rows as tuples.
"""

from __future__ import annotations

import hashlib
import html
import io
import re
import statistics
import unicodedata
import zipfile
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import datetime
from decimal import Decimal
from functools import cache, cached_property
from itertools import combinations, pairwise
from operator import attrgetter
from types import SimpleNamespace as Record
from urllib.parse import unquote, urljoin

import pyarrow.parquet as pq

from afluente.sources.workbooks import open_sheet

WORKBOOK_SUFFIXES = (".xlsx", ".xls", ".ods")
TABLE_SUFFIXES = (".csv", *WORKBOOK_SUFFIXES)
SUPPORTED_SUFFIXES = (*TABLE_SUFFIXES, ".zip")
LINEAGE_COLUMNS = ("arquivo_origem", "grupo_mescla")
MANIFEST_COLUMNS = (
    "caminho_local",
    "caminho_relativo",
    "nome_arquivo",
    "origem_url",
    "arquivo_origem",
    "grupo_mescla_padrao",
    "origem_tipo",
)
BOM = b"\xef\xbb\xbf"


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def sha256_hex(content):
    return hashlib.sha256(content).hexdigest()


def fold(text):
    return "".join(
        c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c)
    )


def join_with_underscores(text):
    return (
        "_".join(
            "".join(
                c if unicodedata.category(c)[0] in "LN" else " " for c in text
            ).split()
        )
        or None
    )


def basename(path):
    return path.split("/")[-1]


def suffix(name):
    dot_index = name.rfind(".")
    return name[dot_index:].lower() if 0 < dot_index < len(name) - 1 else ""


def stem(name):
    return name[: name.rfind(".")] if suffix(name) else name


def with_trailing_slash(url):
    return url if url.endswith("/") else url + "/"


def parts(url):
    scheme, host, path = re.match(
        r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)", url
    ).groups()
    return Record(
        scheme=scheme and scheme.lower(),
        host=host,
        path=path,
        name=unquote(basename(path.rstrip("/"))),
    )


def kind(url):
    if url is None or parts(url).scheme not in ("http", "https", "ftp"):
        return None
    extension = suffix(parts(url).name)
    if extension in SUPPORTED_SUFFIXES:
        return "arquivo_zip" if extension == ".zip" else "arquivo_tabular"
    return "ftp_pasta" if parts(url).scheme == "ftp" else "http_pagina"


def is_dictionary(path):
    return "dicionario" in fold(stem(basename(path))).lower()


def group_of(name, default=None):
    if default and default.strip():
        return default.strip()
    tokens = [token for token in re.split("[-_]", fold(stem(basename(name)))) if token]
    if (
        len(tokens) >= 4
        and tokens[0].lower() == "pda"
        and re.fullmatch(r"\d{6}", tokens[-1])
    ):
        return "_".join([*tokens[1:3], tokens[-1][:4]]).upper()
    return tokens[-1].upper() if tokens else "SEM_GRUPO"


def slug_of(group):
    return join_with_underscores(fold(group).upper()) or "SEM_GRUPO"


def records(text, sep):
    """Parse CSV text character by character; return the records and whether it ends in an unclosed quote."""
    rows, fields, field, state = [], [], [], "start"
    for char in text:
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                field.append(char)
        elif char == '"' and state in ("start", "closed"):
            field += ['"'] if state == "closed" else []
            state = "quoted"
        elif char == sep:
            fields = [*fields, "".join(field)]
            field = []
            state = "start"
        elif char in "\r\n":
            if fields or state != "start":
                rows.append([*fields, "".join(field)])
            fields, field, state = [], [], "start"
        else:
            field.append(char)
            state = "plain"
    if fields or state != "start":
        rows.append([*fields, "".join(field)])
    return rows, state == "quoted"


def is_decodable(content):
    with suppress(UnicodeDecodeError):
        return content.decode() is not None
    return False


def sniff_dialect(content):
    encoding = "utf-8"
    try:
        content[:100_000].decode()
    except UnicodeDecodeError as error:
        if not (len(content) > 100_000 and error.reason == "unexpected end of data"):
            encoding = "latin1"
    unquoted, state = "", "start"
    for char in content.removeprefix(BOM).decode("latin1").lstrip("\r\n"):
        if state == "quoted":
            state = "closed" if char == '"' else state
        elif char == '"' and state in ("start", "closed"):
            state = "quoted"
        elif char in "\r\n":
            break
        else:
            unquoted = unquoted + char
            state = "start" if char in ",\t;|" else "plain"
    sep = max(",\t;|", key=unquoted.count)
    return encoding, content.startswith(BOM), sep if sep in unquoted else ";"


@cache
def table(content, extension, dialect=None):
    """Parse a tabular file into its column ``names`` and ``rows``; return ``None`` if it is unreadable."""
    if content is None or extension not in TABLE_SUFFIXES:
        return None
    if extension == ".csv":
        encoding, _, sep = dialect or sniff_dialect(content)
        header, *rows = records(
            content.removeprefix(BOM).decode(encoding, "replace"), sep
        )[0] or [None]
    else:
        header = None
        with suppress(ValueError):
            header, rows = open_sheet(content, extension[1:])
    if header is None:
        return None
    names = []
    for position, name in enumerate(map(str.lower, header), 1):
        names.append(name if name and name not in names else f"{name}_{position}")
    return Record(
        names=names,
        rows=[
            [cell or None for cell in (row + [""] * len(names))[: len(names)]]
            for row in rows
        ],
    )


def rows_as_dicts(parsed, exclude=()):
    rows = parsed.rows if parsed else []
    return [
        {
            n: c
            for n, c in zip(parsed.names, row, strict=True)
            if c is not None and n not in exclude
        }
        for row in rows
    ]


def fields(cells):
    return tuple(sorted(f"{name}={value}" for name, value in cells.items()))


def infer_type(values):
    int_pattern = "-?(0|[1-9][0-9]*)"
    if not values:
        return "string"
    if all(value.lower() in ("true", "false") for value in values):
        return "boolean"
    if all(re.fullmatch(int_pattern, value) for value in values):
        return (
            "bigint"
            if all(-(2**63) <= int(value) < 2**63 for value in values)
            else "string"
        )
    return (
        "double"
        if all(
            re.fullmatch(int_pattern + r"(\.[0-9]+)?([eE][+-]?[0-9]+)?", v)
            for v in values
        )
        else "string"
    )


def amount(text):
    text = (text or "").strip(" ")
    return (
        Decimal(text.replace(",", "."))
        if re.fullmatch("-?[0-9]{1,12}([,.][0-9]{1,2})?", text)
        else None
    )


def hrefs(page):
    markup = re.sub(r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", "", page)
    for tag in re.findall(r"""(?i)<a(\s(?:"[^"]*"|'[^']*'|[^>])*)>""", markup):
        attributes = re.findall(
            r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", tag
        )
        yield from [
            html.unescape("".join(value)).strip()
            for name, *value in attributes
            if name.lower() == "href"
        ][:1]


def classify_link(root, href, target):
    root_parts = parts(root)
    target_parts = parts(target)
    if href in ("", "../", "./", "/") or href[0] in "#?":
        return "navigation", None
    if target_parts.host is None or target_parts.host != root_parts.host:
        return "other_host", None
    prefix = root_parts.path.rstrip("/").split("/")
    segments = target_parts.path.rstrip("/").split("/")
    if segments[: len(prefix)] != prefix:
        return "outside", None
    if href.endswith("/") or suffix(target_parts.name) in SUPPORTED_SUFFIXES:
        return "folder" if href.endswith("/") else "file", unquote(
            "/".join(segments[len(prefix) :]).strip("/")
        )
    return "unsupported", None


def open_zip(content):
    with suppress(Exception):
        return zipfile.ZipFile(io.BytesIO(content))
    return None


def unzip(archive, archive_chain):
    for info in archive.infolist():
        path = info.orig_filename
        content = None
        nested_archive = None
        if path.endswith("/"):
            continue
        with suppress(Exception):
            content = archive.read(info)
        if is_dictionary(path):
            status = "ignored"
        elif path.startswith("/") or ".." in path.split("/") or content is None:
            status = "error"
        elif suffix(basename(path)) == ".zip":
            nested_archive = open_zip(content) if len(archive_chain) <= 20 else None
            status = "expanded" if nested_archive else "error"
        else:
            status = (
                "extracted" if suffix(basename(path)) in TABLE_SUFFIXES else "ignored"
            )
        yield Record(
            origin="::".join([*archive_chain, path]),
            depth=len(archive_chain) - 1,
            status=status,
            content=content,
            path=path,
            archive=archive_chain[-1],
        )
        if nested_archive:
            yield from unzip(nested_archive, [*archive_chain, basename(path)])


def list_archive_entries(name, content):
    archive = open_zip(content)
    return (
        list(unzip(archive, [name]))
        if archive
        else [Record(origin=name, depth=None, status="error")]
    )


def enrich_manifest_line(line, content):
    """Add the merge group, output key, read status and parsed rows to a manifest line."""
    line.group = group_of(line.nome_arquivo, line.grupo_mescla_padrao)
    line.output = (line.dataset, slug_of(line.group))
    line.table = table(content, suffix(basename(line.caminho_local)))
    line.status = "missing" if content is None else "read" if line.table else "error"
    if is_dictionary(line.nome_arquivo):
        line.status, line.table = "ignored", None
    line.rows = rows_as_dicts(line.table, LINEAGE_COLUMNS)
    return line


def flag_lone(lines):
    files_per_run = Counter((line.dataset, line.run_id) for line in lines)
    for line in lines:
        line.lone = files_per_run[line.dataset, line.run_id] == 1
    return lines


def merged(lines):
    return [(line, cells) for line in lines if not line.lone for cells in line.rows]


def outputs(lines):
    return group_by(
        (line for line in lines if line.rows and not line.lone),
        lambda line: line.output,
    )


def columns(lines):
    return list(
        dict.fromkeys(
            name
            for line in lines
            for name in line.table.names
            if name not in LINEAGE_COLUMNS
        )
    )


def values(lines, name):
    return [cells[name] for line in lines for cells in line.rows if name in cells]


def unified_type(lines, name):
    groups = group_by(lines, lambda line: line.output).values()
    types = {
        infer_type(values(group, name)) for group in groups if name in columns(group)
    }
    return (
        min(types)
        if len(types) == 1
        else "double" if types == {"bigint", "double"} else "string"
    )


def tally(pairs, key):
    groups = group_by(pairs, lambda pair: key(pair[0]))
    return [
        (*group_key, len(rows), sum(len(cells) for _, cells in rows))
        for group_key, rows in groups.items()
    ]


class ReferenceImplementation:
    def __init__(self, data_dir):
        def read_table(name):
            return [
                Record(**row)
                for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
            ]

        self.catalog = read_table("catalog_sources")
        self.sources = {
            source.source_id: source for source in self.catalog if source.role == "data"
        }
        self.pages = {
            page.url: page.html
            for page in read_table("listing_pages")
            if page.status == 200 and page.html is not None
        }
        self.ftp = group_by(read_table("ftp_entries"), lambda entry: entry.folder_url)
        self.remote = {file.url: file for file in read_table("remote_files")}
        self.staged = {file.caminho_local: file for file in read_table("staged_files")}
        self.contents = {
            path: file.content
            for path, file in self.staged.items()
            if file.content is not None
        }
        lines = sorted(read_table("manifest_rows"), key=lambda line: line.line_id)
        self.lines = flag_lone(
            [
                enrich_manifest_line(line, self.contents.get(line.caminho_local))
                for line in lines
            ]
        )

    def path_parts(self):
        for source in self.catalog:
            url = source.url is not None and parts(source.url)
            components = (
                (
                    url.scheme,
                    url.host,
                    url.path,
                    url.name,
                    stem(url.name),
                    suffix(url.name),
                )
                if url
                else [None] * 6
            )
            yield source.source_id, *components

    def source_classify(self):
        return [
            (source.source_id, kind(source.url), kind(source.url) is not None)
            for source in self.catalog
        ]

    def name_filters(self):
        names = {entry.name for entries in self.ftp.values() for entry in entries}
        for path in names | {line.caminho_relativo for line in self.lines}:
            supported = suffix(basename(path)) in SUPPORTED_SUFFIXES
            yield path, is_dictionary(path), supported, supported and not is_dictionary(
                path
            )

    def name_slug(self):
        for source in self.catalog:
            unaccented = None if source.run_name is None else fold(source.run_name)
            yield source.source_id, unaccented, join_with_underscores(unaccented or "")

    def group_key(self):
        return [(line.line_id, line.group, line.output[1]) for line in self.lines]

    def _links(self, page):
        return [
            (n, href, urljoin(with_trailing_slash(page), href))
            for n, href in enumerate(hrefs(self.pages[page]), 1)
        ]

    def _roots(self, wanted):
        return [
            (id_, with_trailing_slash(source.url))
            for id_, source in self.sources.items()
            if kind(source.url) == wanted
        ]

    def listing_links(self):
        return [
            (page, n, href, url, href.endswith("/"))
            for page in self.pages
            for n, href, url in self._links(page)
        ]

    def link_scope_filter(self):
        for id_, root in self._roots("http_pagina"):
            for page in self.pages:
                if page.startswith(root):
                    yield from (
                        (id_, page, n, *classify_link(root, href, url))
                        for n, href, url in self._links(page)
                    )

    @cached_property
    def _http_walk(self):
        files, failed_pages = set(), set()
        for id_, root in self._roots("http_pagina"):
            queue = [root]
            for page in queue:
                if page not in self.pages:
                    failed_pages.add((id_, page))
                    continue
                for _, href, url in self._links(page):
                    link_type, rel_path = classify_link(root, href, url)
                    if link_type == "file":
                        files.add((id_, url, rel_path))
                    elif (
                        link_type == "folder" and with_trailing_slash(url) not in queue
                    ):
                        queue.append(with_trailing_slash(url))
        return sorted(files), sorted(failed_pages)

    def http_crawl(self):
        return self._http_walk[0]

    def ftp_crawl(self):
        files = set()
        for id_, root in self._roots("ftp_pasta"):
            queue = [root]
            for folder in queue:
                for entry in self.ftp.get(folder, []):
                    entry_type = (
                        ("dir" if entry.can_enter else "file")
                        if entry.entry_type is None
                        else entry.entry_type
                    )
                    if entry_type == "dir" and entry.name not in (".", ".."):
                        queue.append(f"{folder}{entry.name}/")
                    elif (
                        entry_type == "file"
                        and suffix(basename(entry.name)) in SUPPORTED_SUFFIXES
                    ):
                        files.add(
                            (
                                id_,
                                folder + entry.name,
                                (folder + entry.name)[len(root) :],
                            )
                        )
        return sorted(files)

    def publication_gaps(self):
        series = defaultdict(set)
        for id_, _, rel_path in self.http_crawl() + self.ftp_crawl():
            name = basename(rel_path)
            months = [
                m
                for m in re.finditer("[0-9]+", name)
                if re.fullmatch("20..(0[1-9]|1[012])", m[0])
            ]
            for month in months[:1]:
                series[id_, f"{name[: month.start()]}*{name[month.end() :]}"].add(
                    month[0]
                )
        all_months = [
            f"{year}{month:02d}" for year in range(2000, 2100) for month in range(1, 13)
        ]
        for key, published in series.items():
            yield (
                *key,
                min(published),
                max(published),
                len(published),
                [
                    m
                    for m in all_months
                    if min(published) < m < max(published) and m not in published
                ],
            )

    def _body(self, url):
        file = self.remote.get(url.split("#")[0])
        return file.content if file and file.status == 200 else None

    @cached_property
    def _fetches(self):
        direct_sources = [
            s
            for s in self.sources.values()
            if kind(s.url) in ("arquivo_zip", "arquivo_tabular")
        ]
        files = []
        for id_, url, rel_path in (
            self.http_crawl()
            + self.ftp_crawl()
            + [(s.source_id, s.url, parts(s.url).name) for s in direct_sources]
        ):
            content = None if is_dictionary(rel_path) else self._body(url)
            file = Record(
                source=self.sources[id_],
                url=url,
                rel_path=rel_path,
                name=basename(rel_path),
                content=content,
            )
            file.status = (
                "ignored"
                if is_dictionary(rel_path)
                else "error" if content is None else "fetched"
            )
            file.ending = suffix(file.name) if content is not None else None
            file.entries = (
                list_archive_entries(file.name, content)
                if file.ending == ".zip"
                else []
            )
            file.converted = (
                file.ending in WORKBOOK_SUFFIXES
                and kind(file.source.url) == "arquivo_tabular"
            )
            files.append(file)
        return files

    def fetch_files(self):
        for file in self._fetches:
            size_and_hash = (
                (None, None)
                if file.content is None
                else (len(file.content), sha256_hex(file.content))
            )
            yield file.source.source_id, file.url, file.rel_path, file.status, *size_and_hash

    def host_health(self):
        def get_host(url):
            return parts(url).host and parts(url).host.lower()

        failed_listings = Counter(get_host(page) for _, page in self._http_walk[1])
        files = group_by(
            (file for file in self._fetches if file.status != "ignored"),
            lambda file: get_host(file.url),
        )
        for host in {*failed_listings, *files}:
            bodies = [file.content for file in files[host]]
            yield host, failed_listings[host], len(bodies), bodies.count(None), sum(
                map(len, filter(None, bodies))
            )

    @cached_property
    def _dictionaries(self):
        files = []
        for source in (
            source for source in self.catalog if source.role == "dictionary"
        ):
            name = (
                source.save_as
                if source.save_as is not None or source.url is None
                else basename(source.url.rstrip("/"))
            )
            should_fetch = (
                name and source.url and parts(source.url).scheme in ("http", "https")
            )
            files.append(
                Record(
                    source=source,
                    name=name,
                    content=self._body(source.url) if should_fetch else None,
                )
            )
        return sorted(files, key=lambda file: file.source.source_id)

    def fetch_raw(self):
        latest = {
            (f.source.dataset, f.name): f
            for f in self._dictionaries
            if f.content is not None
        }
        for file in self._dictionaries:
            key = (file.source.dataset, file.name)
            if file.content is None:
                yield file.source.source_id, *key, (
                    "error" if file.name else "no_name"
                ), None, None, False
            else:
                yield file.source.source_id, *key, "saved", len(
                    file.content
                ), sha256_hex(file.content), latest[key] is file

    def zip_expand(self):
        for file in self._fetches:
            for entry in file.entries:
                size = len(entry.content) if entry.status == "extracted" else None
                yield (
                    file.source.source_id,
                    file.url,
                    entry.origin,
                    entry.depth,
                    entry.status,
                    group_of(file.name),
                    size,
                )

    def zip_bytes(self):
        for file in self._fetches:
            if kind(file.source.url) == "arquivo_zip":
                yield (
                    file.source.source_id,
                    file.rel_path,
                    file.content,
                    None if file.content is None else len(file.content),
                )

    @cached_property
    def ingested(self):
        lines = []
        for file in self._fetches:
            staged = []
            for entry in (
                entry for entry in file.entries if entry.status == "extracted"
            ):
                rel_path = f"extraidos/{stem(entry.archive)}{f'_nivel_{entry.depth}' if entry.depth else ''}/{entry.path}"
                staged.append(
                    (
                        entry.content,
                        rel_path,
                        entry.origin,
                        group_of(file.name),
                        "zip_extraido",
                    )
                )
            if file.converted and table(file.content, file.ending):
                staged.append(
                    (
                        file.content,
                        f"{stem(file.name)}.csv",
                        file.name,
                        "",
                        "arquivo_tabular_convertido",
                    )
                )
            elif not file.converted and file.ending not in (None, ".zip"):
                origin_type = (
                    "arquivo_tabular"
                    if kind(file.source.url) == "arquivo_tabular"
                    else "arquivo_remoto"
                )
                staged.append((file.content, file.rel_path, file.name, "", origin_type))
            for content, rel_path, *rest in staged:
                row = [
                    file.name if file.converted else rel_path,
                    rel_path,
                    basename(rel_path),
                    file.url,
                    *rest,
                ]
                line = Record(
                    run_id=file.source.source_id,
                    dataset=file.source.dataset,
                    **dict(zip(MANIFEST_COLUMNS, row, strict=True)),
                )
                lines.append(enrich_manifest_line(line, content))
        return flag_lone(lines)

    def ingest_only(self):
        return [
            (line.run_id, *(getattr(line, name) for name in MANIFEST_COLUMNS[1:]))
            for line in self.ingested
        ]

    def ingest_and_merge(self):
        return [
            (*line.output, line.group, line.arquivo_origem, fields(cells))
            for line, cells in merged(self.ingested)
        ]

    merge_manifest_files = ingest_and_merge

    def ingest_unified(self):
        formatters = {
            "string": str,
            "bigint": int,
            "boolean": str.lower,
            "double": lambda text: "",
        }
        for lines in group_by(
            (line for line in self.ingested if line.rows), lambda line: line.dataset
        ).values():
            types = {name: unified_type(lines, name) for name in columns(lines)}
            for line, cells in ((line, cells) for line in lines for cells in line.rows):
                entries = sorted(
                    (f"{n}:{types[n]}={formatters[types[n]](text)}", n)
                    for n, text in cells.items()
                )
                doubles = [
                    float(cells[name]) for _, name in entries if types[name] == "double"
                ]
                yield line.dataset, line.group, line.arquivo_origem, [
                    field for field, _ in entries
                ], doubles

    def operator_extract(self):
        def parse_id(cells, name):
            text = cells.get(name, "").strip(" ")
            return int(text) if re.fullmatch("[0-9]{1,18}", text) else None

        rows = [
            Record(
                output=line.output,
                n_cells=len(cells),
                operator=parse_id(cells, "id_operadora"),
                link="none" if parse_id(cells, "id_operadora") is None else "direct",
                plan=("", parse_id(cells, "id_plano")),
                event=(line.dataset, parse_id(cells, "id_evento")),
            )
            for line in self.ingested
            for cells in line.rows
        ]
        for join_key in ("plan", "event"):
            for (_, id_), group_rows in group_by(rows, attrgetter(join_key)).items():
                operators = {row.operator for row in group_rows} - {None}
                for row in group_rows:
                    if id_ is not None and len(operators) == 1 and row.operator is None:
                        row.operator, row.link = min(operators), join_key
        groups = group_by(rows, lambda row: (row.operator, *row.output, row.link))
        return [
            (*key, len(group_rows), sum(row.n_cells for row in group_rows))
            for key, group_rows in groups.items()
        ]

    def ingest_ledger(self):
        yield from (
            (id_, "source", source.url, "error")
            for id_, source in self.sources.items()
            if not kind(source.url)
        )
        yield from ((id_, "listing", page, "error") for id_, page in self._http_walk[1])
        for file in self._fetches:
            id_ = file.source.source_id
            if file.status != "fetched":
                yield id_, "fetch", file.url, file.status
            yield from (
                (id_, "unpack", e.origin, e.status)
                for e in file.entries
                if e.status in ("ignored", "error")
            )
            if file.converted and not table(file.content, file.ending):
                yield id_, "convert", file.url, "error"
        yield from (
            (line.run_id, "merge", line.arquivo_origem, line.status)
            for line in self.ingested
        )

    def ingest_resume(self):
        return tally(
            merged(self.ingested),
            lambda line: (line.dataset, line.group, line.arquivo_origem),
        )

    def file_contribution(self):
        files = group_by(
            merged(self.ingested),
            lambda pair: (pair[0].dataset, pair[0].group, pair[0].arquivo_origem),
        )
        for key, rows in files.items():
            amounts = [
                amount(cells["vl_total"]) for _, cells in rows if "vl_total" in cells
            ]
            yield (
                *key,
                len(rows),
                len(amounts) - amounts.count(None),
                amounts.count(None),
                int(sum(filter(None, amounts)) * 100),
            )

    def catalog_ingest(self):
        status_counts = Counter(
            (self.sources[id_].dataset, status)
            for id_, _, _, status in self.ingest_ledger()
        )
        for dataset in {source.dataset for source in self.catalog}:
            lines = [line for line in self.ingested if line.dataset == dataset]
            yield (
                dataset,
                sum(source.dataset == dataset for source in self.sources.values()),
                sum(
                    file.source.dataset == dataset and file.content is not None
                    for file in self._dictionaries
                ),
                len(lines),
                *(
                    status_counts[dataset, status]
                    for status in ("read", "ignored", "error")
                ),
                len(outputs(lines)),
                len(merged(lines)),
            )

    def loaded(self, datasets, column_names):
        for line in (line for line in self.ingested if line.dataset in datasets):
            yield from (
                (
                    line.dataset,
                    line.group,
                    line.arquivo_origem,
                    *map(cells.get, column_names),
                )
                for cells in line.rows
            )

    def premium_by_age(self):
        rows = self.loaded(["mensalidades"], ["faixa_etaria", "vl_mensalidade"])
        for age_band, group_rows in group_by(
            rows, lambda row: (row[3] or "").strip(" ") or "unknown"
        ).items():
            premiums = [
                amount(row[4]) for row in group_rows if (amount(row[4]) or 0) > 0
            ]
            stats = (
                (
                    min(premiums),
                    max(premiums),
                    float(sum(premiums) / len(premiums)),
                    float(statistics.median(premiums)),
                )
                if premiums
                else [None] * 4
            )
            yield age_band, len(group_rows), len(premiums), *stats

    def refresh_plan(self):
        remote_keys = {
            (file.source.dataset, file.url)
            for file in self._fetches
            if file.status != "ignored"
        }
        lines_by_key = group_by(
            self.lines, lambda line: (line.dataset, line.origem_url)
        )
        for key in remote_keys | set(lines_by_key):
            paths = [
                line.caminho_local
                for line in lines_by_key.get(key, [])
                if line.caminho_local in self.contents
            ]
            staged_at = max(
                (self.staged[path].staged_at for path in paths), default=None
            )
            modified_at = getattr(
                self.remote.get(key[1].split("#")[0]), "modified_at", None
            )
            action = (
                "new"
                if staged_at is None
                else (
                    "unchanged"
                    if modified_at and modified_at <= staged_at
                    else "changed"
                )
            )
            yield *key, (
                action if key in remote_keys else "withdrawn"
            ), staged_at, modified_at

    def incremental_refresh(self):
        keys_to_refresh = {
            row[:2] for row in self.refresh_plan() if row[2] in ("new", "changed")
        }
        store = {}
        for lines, select_run, refreshed in (
            (self.lines, max, False),
            (self.ingested, min, True),
        ):
            for key, read_lines in group_by(
                (x for x in lines if x.status == "read"),
                lambda x: (x.dataset, x.origem_url),
            ).items():
                if key in keys_to_refresh or not refreshed:
                    run_id = select_run(line.run_id for line in read_lines)
                    store[key] = (
                        Counter(
                            x.arquivo_origem
                            for x in read_lines
                            if x.run_id == run_id
                            for _ in x.rows
                        ),
                        refreshed,
                    )
        return [
            (*key, origin, n, refreshed)
            for key, (counts, refreshed) in store.items()
            for origin, n in counts.items()
        ]

    def _files(self, *extensions):
        return [
            (path, content)
            for path, content in self.contents.items()
            if suffix(basename(path)) in extensions
        ]

    def _tables(self, *extensions):
        return [
            (path, parsed)
            for path, content in self._files(*extensions)
            if (parsed := table(content, suffix(basename(path))))
        ]

    def csv_sniff(self):
        return [
            (path, *sniff_dialect(content)) for path, content in self._files(".csv")
        ]

    def csv_scan(self):
        return [
            (path, parsed.names, row)
            for path, parsed in self._tables(".csv")
            for row in parsed.rows
        ]

    def csv_scan_verified(self):
        for path, parsed in self._tables(".csv"):
            content = self.contents[path]
            corrected = sniff_dialect(content)[0] == "utf-8" and not is_decodable(
                content
            )
            parsed = (
                table(content, ".csv", ("latin1", *sniff_dialect(content)[1:]))
                if corrected
                else parsed
            )
            yield from ((path, corrected, parsed.names, row) for row in parsed.rows)

    def _sheet_scan(self, extension):
        return [
            (path, n, parsed.names, row)
            for path, parsed in self._tables(extension)
            for n, row in enumerate(parsed.rows, 1)
        ]

    def xlsx_scan(self):
        return self._sheet_scan(".xlsx")

    def xls_scan(self):
        return self._sheet_scan(".xls")

    def ods_scan(self):
        return self._sheet_scan(".ods")

    def tabular_scan(self):
        return [
            (path, suffix(basename(path))[1:], fields(row))
            for path, parsed in self._tables(*TABLE_SUFFIXES)
            for row in rows_as_dicts(parsed)
        ]

    def infer_types(self):
        for path, parsed in self._tables(".csv"):
            for index, name in enumerate(parsed.names):
                non_null = [row[index] for row in parsed.rows if row[index] is not None]
                yield path, index + 1, name, infer_type(non_null), len(non_null)

    def sheet_to_csv(self):
        for path in (
            path for path in self.staged if suffix(basename(path)) in WORKBOOK_SUFFIXES
        ):
            if parsed := table(self.contents.get(path), suffix(basename(path))):
                cells = [cell for row in parsed.rows for cell in row if cell]
                yield (
                    path,
                    "converted",
                    f"{stem(basename(path))}.csv",
                    parsed.names,
                    len(parsed.rows),
                    len(cells),
                    len("".join(cells)),
                )
            else:
                yield path, "error", *[None] * 5

    def manifest_scan(self):
        for path in (
            path for path in self.contents if basename(path) == "manifesto_arquivos.csv"
        ):
            for cells in rows_as_dicts(
                table(self.contents[path], ".csv", ("utf-8", None, ","))
            ):
                cells["grupo_mescla_padrao"] = (
                    cells.get("grupo_mescla_padrao", "").strip() or None
                )
                yield path, *map(cells.get, MANIFEST_COLUMNS)

    def csv_defects(self):
        for path, content in self._files(".csv"):
            encoding, _, sep = sniff_dialect(content)
            rows, unclosed_quote = records(
                content.removeprefix(BOM).decode(encoding, "replace"), sep
            )
            header_width, *row_widths = [*map(len, rows)] or [0]
            ragged_counts = sum(n < header_width for n in row_widths), sum(
                n > header_width for n in row_widths
            )
            yield path, header_width, len(
                row_widths
            ), *ragged_counts, unclosed_quote, encoding == "utf-8" and not is_decodable(
                content
            )

    def merge_from_manifest(self):
        return [
            (*line.output, line.group, line.arquivo_origem, fields(cells))
            for line, cells in merged(self.lines)
        ]

    def single_file_passthrough(self):
        return [
            (x.dataset, x.run_id, x.group, x.arquivo_origem, fields(row))
            for x in self.lines
            if x.lone
            for row in x.rows
        ]

    def merge_by_group(self):
        for key, lines in outputs(self.lines).items():
            yield (
                *key,
                [*columns(lines), *LINEAGE_COLUMNS],
                sorted({line.group for line in lines}),
                len(lines),
                len(merged(lines)),
            )

    def merge_resume(self):
        return tally(
            merged(self.lines), lambda line: (*line.output, line.arquivo_origem)
        )

    def merge_isolate_failures(self):
        planned = [
            line for line in self.lines if line.status == "read" and not line.lone
        ]
        missing_paths = {
            lines[0].caminho_local
            for lines in group_by(planned, attrgetter("dataset", "run_id")).values()
        }
        remaining = group_by(
            (line for line in planned if line.caminho_local not in missing_paths),
            attrgetter("dataset"),
        )
        failed_paths = missing_paths | {
            min((-len(x.rows), x.caminho_local) for x in lines)[1]
            for lines in remaining.values()
        }
        for key, lines in group_by(
            planned, lambda line: (*line.output, line.arquivo_origem)
        ).items():
            valid_lines = [
                line for line in lines if line.caminho_local not in failed_paths
            ]
            rows = merged(valid_lines)
            yield *key, len(valid_lines), len(lines) - len(valid_lines), len(rows), sum(
                len(cells) for _, cells in rows
            )

    def compact_outputs(self):
        for key, lines in outputs(self.lines).items():
            rows = [
                cells
                | dict(zip(LINEAGE_COLUMNS, (x.arquivo_origem, x.group), strict=True))
                for x, cells in merged(lines)
            ]
            for name in (*columns(lines), *LINEAGE_COLUMNS):
                non_null = [row[name] for row in rows if row.get(name)]
                yield *key, name, len(rows), len(non_null), len("".join(non_null))

    def stream_merge(self):
        return tally(
            [(x, row) for x in self.lines for row in x.rows],
            lambda line: (*line.output, line.arquivo_origem),
        )

    def unified_scan(self):
        by_output = outputs(self.lines)
        for dataset, keys in group_by(sorted(by_output), lambda key: key[0]).items():
            lines = [line for key in keys for line in by_output[key]]
            for position, name in enumerate(columns(lines), 1):
                data_type = unified_type(lines, name)
                total = (
                    sum(map(float, values(lines, name)))
                    if data_type in ("bigint", "double")
                    else None
                )
                yield dataset, name, position, data_type, len(merged(lines)), len(
                    values(lines, name)
                ), total

    def csv_append(self):
        for key, rows in group_by(
            self.merge_from_manifest(), lambda row: row[:2]
        ).items():
            yield *key, len(rows), 2 * len(rows), len(set(rows))

    def merge_overwrite_groups(self):
        old, new = (
            Counter(line.output for line, _ in merged(lines))
            for lines in (self.lines, self.ingested)
        )
        for key in old | new:
            yield (
                *key,
                "created" if key not in old else "replaced" if key in new else "kept",
                old[key],
                new[key] or old[key],
            )

    def merge_ledger(self):
        return [
            (x.line_id, x.arquivo_origem, x.status, len(x.rows) if x.table else None)
            for x in self.lines
        ]

    def run_summary(self):
        for key, lines in group_by(
            self.lines, lambda x: (x.dataset, x.run_id, x.group, x.output[1])
        ).items():
            counts = Counter(line.status for line in lines)
            n_rows = sum(len(line.rows) for line in lines)
            yield *key, len(lines), counts["read"], counts["ignored"], counts[
                "missing"
            ] + counts["error"], n_rows, bool(merged(lines))

    def dataset_index(self):
        rows = set()
        for line in self.lines:
            target, slug = line.caminho_local, line.output[1]
            if line.origem_tipo == "arquivo_tabular_convertido":
                target = target.removesuffix(basename(target)) + basename(
                    line.arquivo_origem
                )
            if suffix(basename(target)) in TABLE_SUFFIXES:
                name = join_with_underscores(fold(stem(basename(target))))
                table_name = name and f"df_origem_{name.lower()}"
                rows.add(
                    (
                        line.dataset,
                        line.run_id,
                        "origem",
                        target,
                        suffix(basename(target))[1:],
                        table_name,
                    )
                )
            if merged([line]):
                rows.add(
                    (
                        line.dataset,
                        line.run_id,
                        "mescla",
                        slug,
                        "csv",
                        f"df_mescla_{slug.lower()}",
                    )
                )
        return rows

    def _by_age(self, paths):
        return sorted(set(paths), key=lambda path: (self.staged[path].staged_at, path))

    def duplicate_files(self):
        for content, paths in group_by(self.contents, self.contents.get).items():
            if len(paths) > 1:
                yield sha256_hex(content), len(content), len(paths), self._by_age(
                    paths
                )[0], len(content) * (len(paths) - 1)

    def file_versions(self):
        for key, lines in group_by(
            self.lines, lambda x: (x.dataset, x.origem_url, x.arquivo_origem)
        ).items():
            versions = []
            for path in self._by_age(
                line.caminho_local
                for line in lines
                if line.caminho_local in self.contents
            ):
                if not versions or versions[-1][0].content != self.contents[path]:
                    versions.append([])
                versions[-1].append(self.staged[path])
            for version, (first, *rest) in enumerate(versions, 1):
                valid_to = (
                    versions[version][0].staged_at if version < len(versions) else None
                )
                yield *key, version, first.caminho_local, sha256_hex(
                    first.content
                ), first.staged_at, valid_to, len(rest) + 1

    def revision_diff(self):
        for before, after in pairwise(self.file_versions()):
            if after[3] > 1:
                old, new = (
                    Counter(
                        map(
                            fields,
                            rows_as_dicts(
                                table(self.contents[path], suffix(basename(path)))
                            ),
                        )
                    )
                    for path in (before[4], after[4])
                )
                yield *after[:4], (old & new).total(), (new - old).total(), (
                    old - new
                ).total()

    def layout_changes(self):
        for key, lines in group_by(
            (x for x in self.lines if x.table), lambda x: (x.dataset, x.group)
        ).items():
            for before, after in pairwise(lines):
                old, new = before.table.names, after.table.names
                if old != new:
                    reordered = [name for name in old if name in new] != [
                        name for name in new if name in old
                    ]
                    yield (
                        after.line_id,
                        before.line_id,
                        *key,
                        sorted({*new} - {*old}),
                        sorted({*old} - {*new}),
                        reordered,
                    )

    def layout_families(self):
        layouts = group_by(
            self._tables(*TABLE_SUFFIXES), lambda pair: frozenset(pair[1].names)
        )
        clusters = {layout: {layout} for layout in layouts}
        for left, right in combinations(layouts, 2):
            if 10 * len(left & right) >= 7 * len(left | right):
                merged_cluster = clusters[left] | clusters[right]
                clusters.update(dict.fromkeys(merged_cluster, merged_cluster))
        for layout, cluster in clusters.items():
            paths = [path for member in cluster for path, _ in layouts[member]]
            yield from (
                (path, min(paths), len(paths), len(cluster))
                for path, _ in layouts[layout]
            )

    def dictionary_check(self):
        documented = {
            (file.source.dataset, cells.get("variavel", "").strip(" ").lower())
            for file in self._dictionaries
            if file.content is not None
            for cells in rows_as_dicts(
                table(file.content, suffix(parts(file.source.url).name))
            )
        }
        observed = Counter(
            (x.dataset, name)
            for x in self.lines
            if x.table
            for name in {n.strip(" ") for n in x.table.names}
        )
        for key in (key for key in documented | set(observed) if key[1]):
            yield (
                *key,
                (
                    "unused"
                    if key not in observed
                    else "documented" if key in documented else "undocumented"
                ),
                observed[key],
            )

    def duplicate_rows(self):
        for key, rows in group_by(
            self.merge_from_manifest(), lambda row: row[:2]
        ).items():
            row_groups = group_by(rows, lambda row: row[4]).values()
            n_cross_file = sum(
                len({row[3] for row in group}) > 1 for group in row_groups
            )
            yield (
                *key,
                len(rows),
                len(row_groups),
                sum(len(group) > 1 for group in row_groups),
                n_cross_file,
                max(map(len, row_groups)),
            )

    def column_values(self):
        return {
            (*key, name): values(lines, name)
            for key, lines in outputs(self.lines).items()
            for name in columns(lines)
        }

    def column_profile(self):
        row_counts = Counter(line.output for line, _ in merged(self.lines))
        for key, non_null in self.column_values().items():
            counts, n_rows = Counter(non_null), row_counts[key[:2]]
            top_value = min(
                counts,
                key=lambda value, counts=counts: (-counts[value], value),
                default=None,
            )
            stats = (
                (min(counts), max(counts), max(map(len, counts)))
                if counts
                else [None] * 3
            )
            yield *key, n_rows, n_rows - len(non_null), len(
                counts
            ), *stats, top_value, counts[top_value]

    def column_standardize(self):
        for line, cells in merged(self.lines):
            cleaned = {}
            for name, value in sorted(cells.items()):
                if value.strip(" ") not in ("", "-", "N/D", "NULL"):
                    cleaned.setdefault(
                        (join_with_underscores(fold(name)) or "coluna").lower(),
                        value.strip(" "),
                    )
            yield *line.output, line.arquivo_origem, fields(cleaned)

    def schema_validate(self):
        def make_int_parser(bits):
            return lambda text: (
                int(text)
                if re.fullmatch("-?[0-9]+", text) and -(2**bits) <= int(text) < 2**bits
                else None
            )

        def parse_date(text):
            for mask, date_format in (
                ("9999-99-99", "%Y-%m-%d"),
                ("99/99/9999", "%d/%m/%Y"),
            ):
                with suppress(ValueError):
                    if re.sub("[0-9]", "9", text) == mask:
                        return datetime.strptime(text, date_format).date()
            return None

        parsers = {
            "id_evento": make_int_parser(63),
            "id_plano": make_int_parser(63),
            "dt_atendimento": parse_date,
            "qt_dias": make_int_parser(31),
        }
        parsers |= {
            "vl_total": amount,
            "cd_municipio": lambda text: (
                text if re.fullmatch("[0-9]{6}", text) else None
            ),
        }
        for line, cells in merged(self.lines):
            if line.group == "CONS":
                raw_values = {name: cells.get(name, "").strip(" ") for name in parsers}
                typed_values = {
                    name: parse(raw_values[name]) for name, parse in parsers.items()
                }
                yield (
                    line.dataset,
                    line.arquivo_origem,
                    *typed_values.values(),
                    sorted(
                        n for n in parsers if raw_values[n] and typed_values[n] is None
                    ),
                )

    def event_reconciliation(self):
        events_by_period = defaultdict(
            lambda: defaultdict(lambda: {"CONS": [], "DET": []})
        )
        for line, cells in merged(self.lines):
            event, *uf_and_month = (
                cells.get(name) and cells[name].strip(" ")
                for name in ("id_evento", "uf", "competencia")
            )
            if event and line.group in ("CONS", "DET"):
                events_by_period[line.dataset, *uf_and_month][event][line.group].append(
                    amount(cells.get("vl_total"))
                )

        def sum_or_none(amounts):
            return sum(filter(None, amounts)) if set(amounts) - {None} else None

        for key, events in events_by_period.items():
            amount_pairs = [(event["CONS"], event["DET"]) for event in events.values()]
            yield (
                *key,
                sum(bool(cons) for cons, _ in amount_pairs),
                sum(bool(cons and det) for cons, det in amount_pairs),
                sum(
                    sum_or_none(cons) is not None
                    and sum_or_none(cons) == sum_or_none(det)
                    for cons, det in amount_pairs
                ),
                sum(not cons for cons, _ in amount_pairs),
                sum(sum_or_none(cons) or 0 for cons, _ in amount_pairs),
                sum(sum_or_none(det) or 0 for _, det in amount_pairs),
            )

    def stream_archive_ingest(self):
        for url, file in self.remote.items():
            name = parts(url).name
            if (
                file.status == 200
                and file.content is not None
                and suffix(name) == ".zip"
                and not is_dictionary(name)
            ):
                entries = list_archive_entries(name, file.content)
                counts = Counter(entry.status for entry in entries)
                n_rows = sum(
                    len(rows_as_dicts(table(e.content, suffix(basename(e.path)))))
                    for e in entries
                    if e.status == "extracted"
                )
                yield url, group_of(name), counts["extracted"], counts[
                    "ignored"
                ], counts["error"], n_rows

    def stream_layout_alerts(self):
        layouts = group_by(
            self._tables(".csv"),
            lambda pair: (
                *sniff_dialect(self.contents[pair[0]])[::2],
                tuple(pair[1].names),
            ),
        )
        for layout, files in layouts.items():
            paths = self._by_age(path for path, _ in files)
            yield *layout, len(paths), self.staged[paths[0]].staged_at, self.staged[
                paths[-1]
            ].staged_at, paths[0]
