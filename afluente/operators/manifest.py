"""Build manifest lines for staged table files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afluente.functions import urls
from afluente.functions.names import KIND_TABLE_FILE
from afluente.sources.manifests import (
    CONVERTED_WORKBOOK,
    DIRECT_FILE,
    FROM_ARCHIVE,
    LISTED_FILE,
    MANIFEST_COLUMNS,
)

_RUN_EXPRS = ("source_id AS run_id", "dataset", "url AS origem_url")


def build_manifest(
    downloaded: DataFrame, extracted: DataFrame, converted: DataFrame
) -> DataFrame:
    """Return one numbered line per ``downloaded`` table file, ``extracted`` archive entry and ``converted`` workbook.

    Each source is one run, whose lines are ordered by URL and then by position in the archive.
    """
    file_name = urls.last_segment("rel_path")
    download_lines = downloaded.withColumn("name", file_name).selectExpr(
        *_RUN_EXPRS,
        "path AS caminho_local",
        "rel_path AS caminho_relativo",
        "name AS arquivo_origem",
        f"IF(kind = '{KIND_TABLE_FILE}', '{DIRECT_FILE}', '{LISTED_FILE}') AS origem_tipo",
    )
    workbook_lines = converted.withColumns(
        {"name": file_name, "stem": urls.stem(file_name)}
    ).selectExpr(
        *_RUN_EXPRS,
        "csv_path AS caminho_local",
        "concat(stem, '.csv') AS caminho_relativo",
        "name AS arquivo_origem",
        f"'{CONVERTED_WORKBOOK}' AS origem_tipo",
    )
    archive_lines = extracted.withColumn("stem", urls.stem("archive")).selectExpr(
        *_RUN_EXPRS,
        "path AS caminho_local",
        "concat('extraidos/', stem, IF(depth > 0, concat('_nivel_', depth), ''), '/', entry) AS caminho_relativo",
        "origin AS arquivo_origem",
        f"'{FROM_ARCHIVE}' AS origem_tipo",
        "grupo_mescla",
        "position",
    )
    lines = (
        download_lines.union(workbook_lines)
        .unionByName(archive_lines, allowMissingColumns=True)
        .withColumn("nome_arquivo", urls.last_segment("caminho_relativo"))
        .withColumn("grupo_mescla_padrao", F.expr("nvl(grupo_mescla, '')"))
    )
    numbered_lines = assign_line_ids(lines, "run_id", "origem_url", "position")
    return numbered_lines.select("line_id", "run_id", "dataset", *MANIFEST_COLUMNS)


def assign_line_ids(lines: DataFrame, *order_by: str) -> DataFrame:
    """Add a unique ``line_id`` that increases in ``order_by`` order. Materialize the result before reusing it."""
    return lines.orderBy(*order_by).withColumn(
        "line_id", F.monotonically_increasing_id()
    )
