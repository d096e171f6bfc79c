"""Summary reports for a load, by host, run, table and source file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afluente.functions import urls
from afluente.functions.names import TABLE_FORMATS, file_format
from afluente.functions.text import slug
from afluente.functions.values import parse_amount
from afluente.operators.merge import MANIFEST_KEY
from afluente.sinks.outputs import GroupOutputs
from afluente.sources.manifests import CONVERTED_WORKBOOK


def summarize_hosts(discovered: DataFrame, downloads: DataFrame) -> DataFrame:
    """Summarize an ingest by ``host``: failed listings, requested and failed files, and bytes downloaded."""
    failed_listings = discovered.filter("error IS NOT NULL").selectExpr(
        "url", "false AS is_file", "error", "0L AS n_bytes"
    )
    requests = failed_listings.union(
        downloads.selectExpr("url", "true", "error", "nvl(n_bytes, 0)")
    )
    return requests.groupBy(F.lower(urls.host("url")).alias("host")).agg(
        F.expr("count_if(NOT is_file) AS n_failed_listings"),
        F.expr("count_if(is_file) AS n_files"),
        F.expr("count_if(is_file AND error IS NOT NULL) AS n_failed_files"),
        F.expr("sum(n_bytes) AS n_bytes"),
    )


def summarize_runs(line_counts: DataFrame, outputs: GroupOutputs) -> DataFrame:
    """Summarize each run and merge group: files planned, read, ignored and failed, row count and output path.

    ``line_counts`` holds the per-line row counts of a merge.
    """
    group_stats = line_counts.groupBy(*MANIFEST_KEY, "grupo_mescla", "merge_slug").agg(
        F.expr("count(*) AS n_planned"),
        F.expr("count_if(status = 'read') AS n_read"),
        F.expr("count_if(status = 'ignored') AS n_ignored"),
        F.expr("count_if(status IN ('missing', 'error')) AS n_failed"),
        F.expr("nvl(sum(n_rows), 0) AS n_rows"),
        F.expr("nvl(sum(n_rows), 0) > 0 AND NOT bool_or(lone) AS merged"),
    )
    return group_stats.withColumn(
        "output_path", F.when(F.col("merged"), outputs.output_path())
    )


def build_table_index(outcomes: DataFrame) -> DataFrame:
    """List the tables that each run produces, with names that are valid view names.

    ``outcomes`` holds the line outcomes of a merge. Kind ``origem`` is a staged source file (the original
    workbook, if it was converted) and kind ``mescla`` is a merged output, whose ``target`` is its slug.
    """
    workbook_path_expr = "concat(regexp_extract(caminho_local, '(?s).*/', 0), substring_index(arquivo_origem, '/', -1))"
    table_suffix = F.lower(slug(urls.stem(urls.last_segment("target"))))
    source_tables = (
        outcomes.selectExpr(
            *MANIFEST_KEY,
            "'origem' AS kind",
            f"IF(origem_tipo = '{CONVERTED_WORKBOOK}', {workbook_path_expr}, caminho_local) AS target",
        )
        .withColumns(
            {
                "format": file_format("target"),
                "table_name": F.concat(F.lit("df_origem_"), table_suffix),
            }
        )
        .filter(f"format IN {TABLE_FORMATS}")
    )
    merged_tables = outcomes.filter("has_rows AND NOT lone").selectExpr(
        *MANIFEST_KEY,
        "'mescla'",
        "merge_slug",
        "'csv'",
        "concat('df_mescla_', lower(merge_slug))",
    )
    return source_tables.union(merged_tables).distinct()


def summarize_source_contributions(df: DataFrame, amount_column: str) -> DataFrame:
    """Compute the row count and exact total in cents that each source file contributed to each merged table.

    ``df`` comes from ``GroupOutputs.named``. Values of ``amount_column`` that cannot be parsed as an amount
    are counted in ``n_misfits`` rather than coerced.
    """
    parsed = df.withColumn("text", F.col("row")[amount_column]).withColumn(
        "amount", parse_amount(F.trim("text"))
    )
    return parsed.groupBy("dataset", "grupo_mescla", "arquivo_origem").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(amount) AS n_amounts"),
        F.expr("count(text) - count(amount) AS n_misfits"),
        F.expr("nvl(sum(CAST(amount * 100 AS BIGINT)), 0) AS cents"),
    )
