"""Read manifests, which list the staged tabular files that an ingest passes to a merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afluente.functions.cells import get_cell
from afluente.functions.text import blank_to_null
from afluente.sources.files import as_standard_csv
from afluente.sources.tabular import make_column_filter, probe_files, scan_blocks

# The established manifest format: file name, column order, and the values of origem_tipo.
MANIFEST_NAME = "manifesto_arquivos.csv"
MANIFEST_COLUMNS = (
    "caminho_local",
    "caminho_relativo",
    "nome_arquivo",
    "origem_url",
    "arquivo_origem",
    "grupo_mescla_padrao",
    "origem_tipo",
)
FROM_ARCHIVE = "zip_extraido"
DIRECT_FILE = "arquivo_tabular"
CONVERTED_WORKBOOK = "arquivo_tabular_convertido"
LISTED_FILE = "arquivo_remoto"


def read_manifests(files: DataFrame) -> DataFrame:
    """Read the rows of every manifest in a file table as strings, resolving columns by name.

    ``path`` is renamed to ``manifest_path``, and ``line_order`` is the sort key for rows within a
    manifest. A blank default merge group becomes null.
    """
    passthrough_cols = [
        name for name in files.columns if name not in ("path", "content")
    ]
    blocks = scan_blocks(as_standard_csv(files), make_column_filter(*MANIFEST_COLUMNS))
    return (
        blocks.selectExpr("*", "posexplode(rows) AS (row_in_block, cells)")
        .select(
            F.expr("path AS manifest_path"),
            F.expr("struct(start, first_row, row_in_block) AS line_order"),
            *passthrough_cols,
            *(get_cell(name).alias(name) for name in MANIFEST_COLUMNS),
        )
        .withColumn("grupo_mescla_padrao", blank_to_null("grupo_mescla_padrao"))
    )


def rejected_manifests(files: DataFrame) -> DataFrame:
    """Return ``manifest_path`` and ``message`` for each missing, empty or header-only manifest."""
    rejected = probe_files(as_standard_csv(files)).filter(
        "error IS NOT NULL OR NOT has_rows"
    )
    return rejected.selectExpr(
        "path AS manifest_path", "nvl(error, 'the manifest lists no file') AS message"
    )
