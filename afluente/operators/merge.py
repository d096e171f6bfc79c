"""Turn manifest lines into rows with lineage and assign those rows to merge outputs.

A ``lines`` DataFrame has the seven manifest columns, a unique ``line_id`` that increases in manifest
order, and the ``dataset`` and ``run_id`` that together identify the line's manifest. The listed files
are read from storage, or from ``contents`` (``path``, ``content``) if provided.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afluente.functions.cells import LINEAGE_COLUMNS
from afluente.functions.names import group_key_and_slug, is_dictionary
from afluente.sources.files import MISSING_FILE_ERROR, describe_files, with_content
from afluente.sources.tabular import count_rows, probe_files

OUTPUT_KEY = ["dataset", "merge_slug"]
MANIFEST_KEY = ["dataset", "run_id"]
# Splits lines into order-preserving buckets for ``afluente.operators.ordered``.
LINE_BUCKET_EXPR = "line_id DIV 16384"

_OUTCOME_EXPRS = (
    f"""CASE WHEN path IS NULL THEN 'ignored' WHEN error = '{MISSING_FILE_ERROR}' THEN 'missing'
        WHEN error IS NOT NULL THEN 'error' ELSE 'read' END AS status""",
    "IF(path IS NULL, 'data dictionary', error) AS message",
)


def is_data_column(name: str) -> bool:
    """Return whether ``name`` is a data column rather than a lineage column.

    Input columns with lineage names are overwritten, such as when a merged file is merged again.
    """
    return name not in LINEAGE_COLUMNS


def with_merge_groups(lines: DataFrame) -> DataFrame:
    """Add each line's merge group, ``grupo_mescla``, and the ``merge_slug`` of the group's output."""
    group_key, slug = group_key_and_slug("nome_arquivo", "grupo_mescla_padrao")
    return lines.withColumns({"grupo_mescla": group_key, "merge_slug": slug})


def find_singleton_lines(lines: DataFrame) -> DataFrame:
    """Return the ``line_id`` of each single-line manifest, which has nothing to merge."""
    manifest_stats = lines.groupBy(*MANIFEST_KEY).agg(
        F.expr("min(line_id) AS line_id"), F.expr("count(*) = 1 AS lone")
    )
    return manifest_stats.filter("lone").select("line_id", "lone")


def filter_mergeable_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines of manifests that have at least two lines."""
    return lines.join(find_singleton_lines(lines), "line_id", "left_anti")


def validate_lines(lines: DataFrame, contents: DataFrame | None = None) -> DataFrame:
    """Validate each line by probing the start of its file.

    Adds ``status`` (``read``, ``ignored``, ``missing`` or ``error``) and ``message``, plus ``format``,
    ``names``, ``size`` and ``has_rows`` for readable files. If ``lines`` has a ``stored_at`` column,
    files are read from that path.
    """
    probed = describe_files(
        _files_to_validate(lines), contents, partial(probe_files, distinct_names=True)
    )
    return probed.selectExpr(
        *lines.columns, "format", "names", "size", "has_rows", *_OUTCOME_EXPRS
    )


def compute_line_outcomes(
    lines: DataFrame, contents: DataFrame | None = None
) -> DataFrame:
    """Run ``validate_lines``, adding each line's merge group and a ``lone`` flag for single-line manifests."""
    return (
        validate_lines(with_merge_groups(lines), contents)
        .join(find_singleton_lines(lines), "line_id", "left")
        .fillna({"lone": False})
    )


def count_rows_per_line(
    lines: DataFrame, contents: DataFrame | None = None
) -> DataFrame:
    """Scan every listed file in full, adding ``status``, ``message`` and, for readable files, ``n_rows``."""
    row_counts = describe_files(_files_to_validate(lines), contents, count_rows)
    return row_counts.selectExpr(
        *lines.columns, *_OUTCOME_EXPRS, "IF(error IS NULL, n_rows, NULL) AS n_rows"
    )


def build_data_file_table(
    lines: DataFrame, contents: DataFrame | None = None
) -> DataFrame:
    """Build the file table for ``lines``, with output and lineage columns, excluding data dictionaries.

    Scanning it with ``is_data_column`` returns the rows that a merge would write, without writing them.
    """
    data_files = lines.filter(~is_dictionary("nome_arquivo")).selectExpr(
        "caminho_local AS path",
        "* EXCEPT (caminho_local, caminho_relativo, origem_tipo)",
    )
    return with_content(
        with_merge_groups(data_files).drop("nome_arquivo", "grupo_mescla_padrao"),
        contents,
    )


def describe_outputs(lines: DataFrame) -> DataFrame:
    """Aggregate validated ``lines`` to one row per output, with ``names``, ``groups``, ``n_files`` and ``n_bytes``.

    ``names`` lists the data columns in order of first appearance, by line and then by position.
    Lines are pre-aggregated to one row per column, so a large output costs no more than a small one.
    """
    column_stats = (
        lines.selectExpr("*", "posexplode(names) AS (position, name)")
        .groupBy(*OUTPUT_KEY, "name")
        .agg(
            F.expr("min(struct(line_id, position, name)) AS first_seen"),
            F.expr("collect_set(grupo_mescla) FILTER (WHERE position = 0) AS groups"),
            F.expr("count_if(position = 0) AS n_files"),
            F.expr("sum(size) FILTER (WHERE position = 0) AS n_bytes"),
        )
    )
    return column_stats.groupBy(*OUTPUT_KEY).agg(
        F.array_except(
            F.expr("sort_array(collect_list(first_seen)).name"),
            F.lit(list(LINEAGE_COLUMNS)),
        ).alias("names"),
        F.expr("sort_array(array_distinct(flatten(collect_list(groups)))) AS groups"),
        F.expr("sum(n_files) AS n_files"),
        F.expr("sum(n_bytes) AS n_bytes"),
    )


def _files_to_validate(lines: DataFrame) -> DataFrame:
    """Build the file table for ``lines``. Data dictionaries get a null ``path``, so they are never opened."""
    is_data_file = ~F.coalesce(is_dictionary("nome_arquivo"), F.lit(False))
    path_col = "stored_at" if "stored_at" in lines.columns else "caminho_local"
    return lines.withColumn(
        "path", F.when(is_data_file, F.expr(f"nvl({path_col}, '')"))
    )
