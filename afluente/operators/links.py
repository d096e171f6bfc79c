"""Extract links from HTML directory listings and classify them for crawling."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import suppress
from html.parser import HTMLParser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afluente.functions import urls
from afluente.functions.names import is_supported
from afluente.tasks import flat_map

# Hrefs used only to navigate a listing.
NAVIGATION_HREFS = ("", "../", "./", "/")

# Capped because every root is replicated to each salt. Adaptive execution handles any remaining skew.
_MAX_SALTS = 128

# Scheme, authority, path, query and fragment, each with its delimiter (RFC 3986, appendix B).
_URI_PATTERN = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:|)(//[^/?#]*|)([^?#]*)(\?[^#]*|)(.*)", re.DOTALL
)


def extract_links(pages: DataFrame, with_page_rows: bool = False) -> DataFrame:
    """Return one row per ``<a href>`` in each page's ``html``, adding ``link_no``, ``href`` and ``target``.

    ``target`` is the href resolved against the page's ``url``, which is treated as a folder. With
    ``with_page_rows``, each page also emits one row with null link columns, so pages without links are kept.
    """

    def parse_links(url: str, html: str | None) -> Iterator[dict]:
        base_url = url if url.endswith("/") else f"{url}/"
        for link_no, href in enumerate(_HrefParser(html or "").hrefs, 1):
            yield {"link_no": link_no, "href": href, "target": resolve(base_url, href)}
        if with_page_rows:
            yield {}

    return flat_map(
        pages,
        parse_links,
        ["url", "html"],
        "link_no int, href string, target string",
        drop=["html"],
    )


def classify_link(
    root: str = "root", href: str = "href", target: str = "target"
) -> Column:
    """Classify a link for a crawl under ``root``.

    A ``folder`` is followed and a ``file`` is downloaded. The other values give the reason the link is
    dropped: ``navigation``, ``other_host``, ``outside`` the root, or an ``unsupported`` format.
    """
    is_under_root = F.startswith(
        F.concat(urls.path(target), F.lit("/")), _folder_path(root)
    )
    return (
        F.when(
            F.col(href).isin(*NAVIGATION_HREFS) | F.rlike(href, F.lit(r"\A[#?]")),
            "navigation",
        )
        .when(
            ~F.coalesce(urls.host(target) == urls.host(root), F.lit(False)),
            "other_host",
        )
        .when(~is_under_root, "outside")
        .when(F.endswith(href, F.lit("/")), "folder")
        .when(is_supported(urls.url_name(target)), "file")
        .otherwise("unsupported")
    )


def relative_path(root: str = "root", target: str = "target") -> Column:
    """Return the decoded path of a ``target`` under ``root``, relative to it and without leading or trailing slashes."""
    path_suffix = F.substr(urls.path(target), F.length(_folder_path(root)))
    return urls.percent_decode(F.btrim(path_suffix, F.lit("/")))


def classify_links_by_root(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Classify each link against every ``root`` that is a prefix of its page's ``url``.

    Adds ``verdict`` and, for folders and files, ``rel_path``.
    """
    classified = join_on_prefix(links, "url", roots, "root").withColumn(
        "verdict", classify_link()
    )
    return classified.withColumn(
        "rel_path", F.when(F.expr("verdict IN ('folder', 'file')"), relative_path())
    )


def join_on_prefix(
    df: DataFrame, url_col: str, roots: DataFrame, prefix_col: str
) -> DataFrame:
    """Join a narrow ``df`` to ``roots`` where ``url_col`` starts with ``prefix_col``.

    Prefixes end in a slash, so exploding each URL into its few folder prefixes turns the match into an
    equi-join. The join key is salted because one root, host or scheme may account for most rows.
    """
    n_salts = min(df.sparkSession.sparkContext.defaultParallelism, _MAX_SALTS)
    salted = df.selectExpr("*", f"pmod(hash(*), {n_salts}) AS _salt").withColumn(
        prefix_col, explode_folder_prefixes(url_col)
    )
    replicated_roots = roots.selectExpr(
        "*", f"explode(sequence(0, {n_salts - 1})) AS _salt"
    )
    return salted.join(replicated_roots, [prefix_col, "_salt"]).drop("_salt")


def explode_folder_prefixes(url: str) -> Column:
    """Explode ``url`` into one row per prefix that ends in a slash."""
    n_slashes = f"length({url}) - length(replace({url}, '/'))"
    prefix = f"concat(substring_index({url}, '/', n + 1), '/')"
    return F.expr(
        f"explode(transform(array_repeat(0, {n_slashes}), (_, n) -> {prefix}))"
    )


def url_scope(url: str) -> Column:
    """Return a URL's host and folder path. A URL is under a root if its scope starts with the root's scope."""
    return F.concat_ws("", urls.host(url), _folder_path(url))


def resolve(base_url: str, href: str) -> str:
    """Resolve ``href`` against ``base_url`` according to RFC 3986, section 5.2.

    ``urljoin`` leaves ``..`` in absolute links, so a link outside a root could appear to be under it.
    """
    base_scheme, base_authority, base_path, base_query, _ = _URI_PATTERN.match(
        base_url
    ).groups()
    scheme, authority, path, query, fragment = _URI_PATTERN.match(href).groups()
    if not scheme and not authority:
        authority = base_authority
        if not path:
            return (
                base_scheme + authority + base_path + (query or base_query) + fragment
            )
        if not path.startswith("/"):
            path = (
                base_path[: base_path.rfind("/") + 1] or ("/" if authority else "")
            ) + path
    return (
        (scheme or base_scheme)
        + authority
        + _remove_dot_segments(path)
        + query
        + fragment
    )


def _remove_dot_segments(path: str) -> str:
    segments = path.removeprefix("/").split("/")
    output_segments = []
    for segment in segments:
        if segment == "..":
            del output_segments[-1:]
        elif segment != ".":
            output_segments.append(segment)
    if segments[-1] in (".", ".."):
        output_segments.append("")
    return ("/" if path.startswith("/") else "") + "/".join(output_segments)


def _folder_path(url: str) -> Column:
    return F.concat(urls.strip_trailing_slashes(urls.path(url)), F.lit("/"))


class _HrefParser(HTMLParser):
    """Collect a page's trimmed hrefs in document order."""

    def __init__(self, html: str):
        super().__init__()
        self.hrefs: list[str] = []
        # HTMLParser raises on some malformed declarations; keep the links parsed up to that point.
        with suppress(AssertionError):
            self.feed(html)
            self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.hrefs += [
                (value or "").strip() for name, value in attrs if name == "href"
            ][:1]
