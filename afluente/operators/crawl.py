"""Discover the files under HTTP and FTP roots.

Both crawl functions take distinct ``kind`` and ``root`` pairs, where each root ends in a slash. They
return ``root``, ``url`` and ``error``: one row per distinct file reachable from the root, and one
row with an ``error`` per folder that could not be listed. All roots are crawled concurrently, work
is partitioned by folder, and URLs outside a root are never visited.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afluente.functions import urls
from afluente.functions.names import (
    KIND_ARCHIVE,
    KIND_FTP_FOLDER,
    KIND_HTTP_LISTING,
    KIND_TABLE_FILE,
    is_supported,
)
from afluente.operators.links import (
    extract_links,
    explode_folder_prefixes,
    join_on_prefix,
    classify_link,
    relative_path,
    url_scope,
)
from afluente.session import scratch_folder
from afluente.stages import materialize, materialize_with_counts, save_table

RequestFunction = Callable[[DataFrame], DataFrame]
WalkFunction = Callable[[DataFrame, Collection[str]], DataFrame]

TREE_KINDS = (KIND_HTTP_LISTING, KIND_FTP_FOLDER)
LOOP_ERROR = "the folder repeats the name and listing of one above it"

# One element per ancestor folder: a hash of its name and entries, and the length of its URL.
_ANCESTORS_DDL = "ARRAY<STRUCT<mark: BIGINT, n_chars: INT>>"
_NODE_KEY = ["kind", "root", "url"]
_LEVELS_PER_UNION = 8
_LOOP_REPEATS = 5


def discover_files(
    sources: DataFrame, walk_fn: WalkFunction, kinds: Collection[str]
) -> DataFrame:
    """Expand each source (``source_id``, ``kind``, ``url``) to one row per discovered file or failed folder.

    Replaces ``url`` with the file's URL, adds ``rel_path`` and ``error``, and keeps the other columns.
    A direct source yields its own URL. Sources with the same root are crawled once by ``walk_fn``.
    ``kinds`` lists the kinds the sources may have; listings of other kinds are skipped.
    """
    direct_files = sources.filter(
        f"kind IN {KIND_ARCHIVE, KIND_TABLE_FILE}"
    ).withColumn("rel_path", urls.url_name("url"))
    direct_files = direct_files.selectExpr("*", "string(NULL) AS error")
    tree_kinds = [kind for kind in TREE_KINDS if kind in kinds]
    if not tree_kinds:
        return direct_files
    tree_sources = sources.filter(f"kind IN {TREE_KINDS}").withColumn(
        "root", urls.ensure_trailing_slash("url")
    )
    discovered = tree_sources.drop("url").join(
        walk_fn(tree_sources.select("kind", "root").distinct(), tree_kinds), "root"
    )
    ftp_rel_path = F.when(
        F.expr(f"kind = '{KIND_FTP_FOLDER}'"), F.expr("substr(url, length(root) + 1)")
    )
    rel_path = F.when(
        F.isnull("error"), ftp_rel_path.otherwise(relative_path(target="url"))
    )
    return direct_files.unionByName(
        discovered.withColumn("rel_path", rel_path).drop("root")
    )


def walk_breadth_first(
    roots: DataFrame, get_pages: RequestFunction, get_folders: RequestFunction
) -> DataFrame:
    """Crawl breadth first, requesting each folder once and only after finding a link to it.

    ``get_pages`` adds ``html`` and ``error`` to each ``url``; ``get_folders`` returns one row per entry
    with ``name``, ``entry_type``, ``can_enter`` and ``error``. Each level is checkpointed, so losing an
    executor repeats at most that executor's requests for one level.

    Depth is unlimited. Linked folders can make a server's tree infinite, but a finite tree may also
    repeat its structure, so the crawl stops only when a folder matches the name and entries of several
    ancestors. The first repeat is then recorded with ``LOOP_ERROR`` and the duplicate files under it
    are excluded.
    """
    link_extractors = {
        KIND_HTTP_LISTING: lambda folders: _extract_page_links(get_pages(folders)),
        KIND_FTP_FOLDER: lambda folders: _extract_ftp_links(get_folders(folders)),
    }
    kind_filters = {kind: f"kind = '{kind}'" for kind in link_extractors}
    seeds = roots.selectExpr(
        "kind", "root", "root AS url", f"CAST(array() AS {_ANCESTORS_DDL}) AS trail"
    )
    frontier, pending_counts = materialize_with_counts(seeds, **kind_filters)
    visited = []
    results = [
        roots.selectExpr("root", "root AS url", "string(NULL) AS error").limit(0)
    ]
    while any(pending_counts.values()):
        visited = _checkpoint_levels([*visited, frontier.select(_NODE_KEY)])
        link_dfs = (
            extract(frontier.filter(kind_filters[kind]))
            for kind, extract in link_extractors.items()
            if pending_counts[kind]
        )
        links = materialize(reduce(DataFrame.union, link_dfs))
        folders = _with_loop_detection(frontier, links)
        valid_links = links.join(folders.filter("NOT is_loop"), ["root", "folder"])
        files_and_errors = valid_links.filter(
            "NOT is_folder OR error IS NOT NULL"
        ).selectExpr("root", "nvl(url, folder)", "error")
        loops = folders.filter("is_loop").select(
            "root", "first_repeat", F.lit(LOOP_ERROR)
        )
        results = _checkpoint_levels([*results, files_and_errors.union(loops)])
        ancestors_agg = F.expr(
            "max(IF(startswith(url, folder), trail, array())) AS trail"
        )
        linked_folders = (
            valid_links.filter("is_folder").groupBy(_NODE_KEY).agg(ancestors_agg)
        )
        unvisited = linked_folders.join(
            reduce(DataFrame.union, visited), _NODE_KEY, "left_anti"
        )
        frontier, pending_counts = materialize_with_counts(unvisited, **kind_filters)
    return _exclude_loop_descendants(
        materialize(reduce(DataFrame.union, results).distinct())
    )


def walk_recorded(
    roots: DataFrame,
    pages: DataFrame,
    entries: DataFrame,
    kinds: Collection[str] = TREE_KINDS,
) -> DataFrame:
    """Crawl recorded listings, producing the result of ``walk_breadth_first`` in one or two passes at any depth.

    ``pages`` and ``entries`` hold the recorded responses for every ``url``. The listings under each root
    are parsed once. A folder is always reachable if each of its ancestors links to the next, which a
    single join determines. Only folders reached through other links need additional passes.
    """
    with scratch_folder(roots.sparkSession, "links") as scratch_dir:
        # Unlike a checkpoint, a table gives the planner size statistics and supports column pruning.
        links = save_table(
            _recorded_links(roots, pages, entries, kinds), f"{scratch_dir}/links"
        )
        unreached, changed = _find_possibly_unreachable_folders(links), True
        while changed:
            nodes, counts = materialize_with_counts(
                _build_crawl_nodes(links, unreached), entered="linked AND unreached"
            )
            unreached = nodes.filter("unreached AND NOT linked").selectExpr(
                "root", "url AS folder"
            )
            changed = counts["entered"] > 0
    error = F.expr(
        f"IF(is_folder AND NOT recorded AND kind = '{KIND_HTTP_LISTING}', 'not found', error)"
    )
    reachable = nodes.filter("linked").withColumn("error", error)
    return reachable.filter("NOT is_folder OR error IS NOT NULL").select(
        "root", "url", "error"
    )


def match_pages_to_roots(roots: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each page to every root that contains it, partitioned by page URL.

    Roots are matched using only the URLs, so a large root's HTML is never shuffled into a single task.
    """
    page_scopes = pages.select("url", url_scope("url").alias("address"))
    matches = join_on_prefix(
        page_scopes, "address", roots.withColumn("scope", url_scope("root")), "scope"
    )
    n_partitions = max(
        pages.sparkSession.sparkContext.defaultParallelism, pages.rdd.getNumPartitions()
    )
    partitioned_matches = matches.select("url", *roots.columns).repartition(
        n_partitions, "url"
    )
    return pages.repartition(n_partitions, "url").join(
        partitioned_matches.hint("merge"), "url"
    )


def _checkpoint_levels(levels: list[DataFrame]) -> list[DataFrame]:
    """Union and materialize a long list of DataFrames, so query plans do not grow with tree depth."""
    return (
        levels
        if len(levels) <= _LEVELS_PER_UNION
        else [materialize(reduce(DataFrame.union, levels))]
    )


def _with_loop_detection(frontier: DataFrame, links: DataFrame) -> DataFrame:
    """Return each listed ``folder`` with its updated ancestor ``trail``, ``is_loop`` and the loop's ``first_repeat``."""
    descendant_links = links.filter(
        "startswith(url, folder) AND url != folder"
    ).groupBy("root", "folder")
    listing_hashes = descendant_links.agg(
        F.expr("bit_xor(DISTINCT xxhash64(substr(url, length(folder) + 1))) AS entries")
    )
    folders = frontier.selectExpr("root", "url AS folder", "trail").join(
        listing_hashes, ["root", "folder"], "left"
    )
    fingerprinted = folders.selectExpr(
        "*", "xxhash64(substring_index(folder, '/', -2), entries) AS mark"
    )
    return fingerprinted.selectExpr(
        "*", "filter(trail, above -> above.mark = mark) AS alike"
    ).selectExpr(
        "root",
        "folder",
        f"size(alike) >= {_LOOP_REPEATS} AS is_loop",
        "left(folder, get(alike, 1).n_chars) AS first_repeat",
        "array_append(trail, named_struct('mark', mark, 'n_chars', length(folder))) AS trail",
    )


def _exclude_loop_descendants(results: DataFrame) -> DataFrame:
    loops = results.filter(F.col("error") == LOOP_ERROR).selectExpr(
        "root AS loop_root", "url AS loop"
    )
    descendants = join_on_prefix(
        results.select("root", "url"), "url", loops, "loop"
    ).filter("root = loop_root AND url != loop")
    return results.join(descendants.select("root", "url"), ["root", "url"], "left_anti")


def _recorded_links(
    roots: DataFrame, pages: DataFrame, entries: DataFrame, kinds: Collection[str]
) -> DataFrame:
    """Return the links of every listing under each root, plus a seed link to the root with a null ``folder``."""
    # Folders are always requested with a trailing slash, so responses recorded without one are never used.
    pages, entries = (
        responses.filter("endswith(url, '/')") for responses in (pages, entries)
    )
    link_extractors = {
        KIND_HTTP_LISTING: lambda http_roots: _extract_page_links(
            match_pages_to_roots(http_roots, pages)
        ),
        KIND_FTP_FOLDER: lambda ftp_roots: _extract_ftp_links(
            join_on_prefix(entries, "url", ftp_roots, "root")
        ),
    }
    link_dfs = [
        link_extractors[kind](roots.filter(f"kind = '{kind}'")) for kind in kinds
    ]
    return reduce(
        DataFrame.union,
        [*link_dfs, roots.selectExpr("kind", "root", "NULL", "root", "true", "NULL")],
    )


def _find_possibly_unreachable_folders(links: DataFrame) -> DataFrame:
    """Return the listed folders whose path from the root is missing a parent-to-child link."""
    child_links = links.filter(
        "startswith(url, folder) AND substr(url, length(folder) + 1) RLIKE r'\\A[^/]*/\\z'"
    )
    folders = links.filter("folder != root").select("root", "folder").distinct()
    # The root and its ancestors need no link, unless the folder's URL does not start with the root.
    needs_link = "NOT (startswith(root, url) AND startswith(folder, root))"
    prefixes = folders.withColumn("url", explode_folder_prefixes("folder")).filter(
        needs_link
    )
    return (
        prefixes.join(child_links.filter("is_folder"), ["root", "url"], "left_anti")
        .select("root", "folder")
        .distinct()
    )


def _build_crawl_nodes(links: DataFrame, unreached: DataFrame) -> DataFrame:
    """Return one row per root and URL, flagged as ``linked`` from a reached folder, ``recorded`` or ``unreached``."""
    flagged_links = links.join(
        unreached.selectExpr("*", "true AS unreached"), ["root", "folder"], "left"
    )
    # Unpivot each link into two rows: one for its target URL and one for its source folder.
    endpoints_expr = """stack(2,
        url, is_folder, unreached IS NULL, false, false, NULL,
        folder, true, false, true, unreached IS NOT NULL, error
    ) AS (url, is_folder, linked, recorded, unreached, error)"""
    endpoints = flagged_links.selectExpr("kind", "root", endpoints_expr).filter(
        "url IS NOT NULL"
    )
    flag_aggs = (
        F.expr(f"bool_or({flag}) AS {flag}")
        for flag in ("linked", "recorded", "unreached")
    )
    return endpoints.groupBy("url", "root", "kind", "is_folder").agg(
        *flag_aggs, F.expr("max(error) AS error")
    )


def _extract_page_links(pages: DataFrame) -> DataFrame:
    """Return the crawlable links from each ``folder`` to a ``url``, plus one row per page with a null ``url``."""
    links = extract_links(pages, with_page_rows=True).filter(
        F.isnull("href") | classify_link().isin("folder", "file")
    )
    target_url = F.when(
        F.endswith("href", F.lit("/")), urls.ensure_trailing_slash("target")
    ).otherwise(F.col("target"))
    return _links(links, target_url, "endswith(href, '/')")


def _extract_ftp_links(entries: DataFrame) -> DataFrame:
    """Return the crawlable links of FTP listings.

    If the server does not support typed listings, an entry that can be entered is treated as a folder.
    """
    entry_type = "nvl(entry_type, IF(can_enter, 'dir', 'file'))"
    is_folder = f"{entry_type} = 'dir' AND name NOT IN ('.', '..')"
    is_file = F.expr(f"{entry_type} = 'file'") & is_supported(urls.last_segment("name"))
    relevant_entries = entries.filter(
        F.expr(f"error IS NOT NULL OR {is_folder}") | is_file
    )
    return _links(
        relevant_entries,
        F.expr(f"concat(url, name, IF({is_folder}, '/', ''))"),
        is_folder,
    )


def _links(df: DataFrame, target_url: Column, is_folder_expr: str) -> DataFrame:
    return df.withColumn("address", target_url).selectExpr(
        "kind",
        "root",
        "url AS folder",
        "address AS url",
        f"{is_folder_expr} AS is_folder",
        "error",
    )
