"""Version history and row-level diffs for republished files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afluente.functions.cells import fields
from afluente.operators.ordered import with_lag, with_running_total
from afluente.sources.files import hash_files, with_content
from afluente.sources.tabular import scan_rows
from afluente.stages import materialize, save_table

PUBLISHED_FILE_KEY = ["dataset", "origem_url", "arquivo_origem"]
VERSION_KEY = [*PUBLISHED_FILE_KEY, "version_no"]


def build_version_history(
    lines: DataFrame, staged_files: DataFrame, path: str
) -> DataFrame:
    """Write one row per version of each published file to ``path``, with its validity interval (SCD Type 2).

    ``staged_files`` is a file table with a ``staged_at`` column. In ``staged_at`` order, a copy starts a new
    version when its content hash differs from the previous copy's, even if it matches an older version.
    """
    order_by = ["staged_at", "path"]
    hour_bucket = "struct(to_date(staged_at), hour(staged_at))"
    manifest_files = lines.selectExpr(
        *PUBLISHED_FILE_KEY, "caminho_local AS path"
    ).distinct()
    hashed = materialize(
        manifest_files.join(
            hash_files(staged_files).select("path", "staged_at", "sha256"), "path"
        )
    )
    lagged = materialize(
        with_lag(hashed, PUBLISHED_FILE_KEY, order_by, hour_bucket, "sha256")
    )
    numbered = with_running_total(
        lagged,
        PUBLISHED_FILE_KEY,
        order_by,
        hour_bucket,
        "IF(previous <=> sha256, 0, 1)",
    )
    # Also assign each copy to the previous version, whose valid_to is the earliest staged_at of those copies.
    exploded = numbered.selectExpr(
        "*", "explode(array(int(running), int(running) - 1)) AS version_no"
    )
    versions = (
        exploded.filter("version_no > 0")
        .groupBy(*VERSION_KEY)
        .agg(
            F.expr("min(struct(staged_at, path, sha256)) AS first"),
            F.expr("min(staged_at) FILTER (WHERE running > version_no) AS valid_to"),
            F.expr("count_if(running = version_no) AS n_copies"),
        )
    )
    columns = [
        "first.path AS caminho_local",
        "first.sha256",
        "first.staged_at AS valid_from",
        "valid_to",
        "n_copies",
    ]
    return save_table(versions.selectExpr(*VERSION_KEY, *columns), path)


def diff_versions(
    history: DataFrame, path: str, contents: DataFrame | None = None
) -> DataFrame:
    """Count unchanged, added and removed rows between consecutive versions, and write the changed rows.

    Versions are compared as multisets of ``fields``, ignoring row order, layout and dialect. The table
    at ``path`` holds each changed row with its version and its ``n_added`` or ``n_removed`` count.
    """
    diff_inputs = history.selectExpr(
        *PUBLISHED_FILE_KEY,
        "caminho_local AS path",
        """inline(array_compact(array(
            IF(version_no > 1, named_struct('version_no', version_no, 'is_new', true), NULL),
            IF(valid_to IS NOT NULL, named_struct('version_no', version_no + 1, 'is_new', false), NULL))))""",
    )
    rows = scan_rows(with_content(diff_inputs, contents))
    row_counts = rows.groupBy(*VERSION_KEY, fields().alias("fields")).agg(
        F.expr("count_if(is_new) AS n_new"), F.expr("count_if(NOT is_new) AS n_old")
    )
    changes = materialize(
        row_counts.selectExpr(
            *VERSION_KEY,
            "IF(n_new != n_old, fields, NULL) AS fields",
            "least(n_new, n_old) AS n_same",
            "n_new - n_same AS n_added",
            "n_old - n_same AS n_removed",
        )
    )
    save_table(changes.filter("fields IS NOT NULL").drop("n_same"), path)
    revisions = history.filter("version_no > 1").select(*VERSION_KEY)
    sums = (
        F.expr(f"nvl(sum({column}), 0) AS {column}")
        for column in ("n_same", "n_added", "n_removed")
    )
    return (
        changes.unionByName(revisions, allowMissingColumns=True)
        .groupBy(*VERSION_KEY)
        .agg(*sums)
    )
