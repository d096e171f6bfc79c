"""Jobs that read and write CSV files, workbooks and manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afluente.functions import urls
from afluente.functions.cells import fields, expand_row_columns
from afluente.functions.names import WORKBOOK_FORMATS
from afluente.functions.text import safe_segment
from afluente.operators.convert import convert_workbooks
from afluente.operators.merge import MANIFEST_KEY
from afluente.operators.unify import infer_column_types
from afluente.quality.defects import with_verified_encoding
from afluente.queries.tables import Tables
from afluente.session import work_folder
from afluente.sinks.export import read_csv, write_csv
from afluente.sinks.manifests import write_manifests
from afluente.sources.files import as_standard_csv, with_format
from afluente.sources.manifests import (
    MANIFEST_COLUMNS,
    MANIFEST_NAME,
    read_manifests,
    rejected_manifests,
)
from afluente.sources.tabular import (
    explode_rows,
    probe_files,
    scan_blocks,
    scan_columns,
    scan_named,
    persist_blocks,
)
from afluente.stages import materialize, save_table
from afluente.tasks import ensure_parallelism


def csv_sniff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the encoding, byte order mark and delimiter of each staged CSV file."""
    dialects = probe_files(
        staged_files(spark, data_dir, "csv").filter("content IS NOT NULL")
    )
    return dialects.selectExpr("path AS caminho_local", "encoding", "has_bom", "sep")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of all staged CSV files as strings, regardless of encoding, delimiter or schema."""
    rows = explode_rows(_scan_readable_blocks(staged_files(spark, data_dir, "csv")))
    return rows.selectExpr("path AS caminho_local", "names", "cells")


def csv_scan_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``csv_scan``, but verify each encoding on the whole file so accents beyond the sample decode correctly."""
    rows = explode_rows(
        _scan_readable_blocks(
            with_verified_encoding(staged_files(spark, data_dir, "csv"))
        )
    )
    return rows.selectExpr(
        "path AS caminho_local", "encoding IS NOT NULL AS corrected", "names", "cells"
    )


def xlsx_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet of each staged XLSX workbook as strings, with row numbers."""
    return _read_sheet_rows(staged_files(spark, data_dir, "xlsx"))


def xls_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet of each staged binary XLS workbook as strings, with row numbers."""
    return _read_sheet_rows(staged_files(spark, data_dir, "xls"))


def ods_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet of each staged OpenDocument workbook as strings, with row numbers."""
    return _read_sheet_rows(staged_files(spark, data_dir, "ods"))


def tabular_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all staged CSV files and workbooks into one DataFrame, selecting the reader per file."""
    rows = explode_rows(_scan_readable_blocks(staged_files(spark, data_dir)))
    return rows.select(
        F.expr("path AS caminho_local"), "format", fields().alias("fields")
    )


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest lossless data type for each column of each staged CSV file."""
    columns = scan_columns(staged_files(spark, data_dir, "csv"), distinct_names=False)
    types = infer_column_types(
        columns.selectExpr("*", "position AS place"), ["path", "place"]
    )
    return types.selectExpr(
        "path AS caminho_local", "position", "column_name", "data_type", "n_values"
    )


def sheet_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each staged workbook to a CSV file with the same stem, and count its rows, cells and characters."""
    workbooks = staged_files(spark, data_dir, *WORKBOOK_FORMATS)
    with_csv_name = workbooks.withColumn(
        "csv_name", F.concat(urls.stem(urls.last_segment("path")), F.lit(".csv"))
    )
    csv_path = F.concat_ws(
        "/",
        F.lit(work_folder(spark, "converted")),
        F.md5("path"),
        safe_segment("csv_name"),
    )
    results = materialize(
        convert_workbooks(with_csv_name.withColumn("csv_path", csv_path))
    ).selectExpr(
        "path AS caminho_local",
        "IF(error IS NULL, 'converted', 'error') AS status",
        "csv_name",
        "csv_path AS path",
        "csv_size AS size",
    )
    blocks = scan_blocks(as_standard_csv(results.filter("status = 'converted'")))
    csv_stats = (
        blocks.withColumn("values", F.expr("array_compact(flatten(rows))"))
        .groupBy("caminho_local", "status", "csv_name", "names")
        .agg(
            F.expr("sum(size(rows)) AS n_rows"),
            F.expr("sum(size(values)) AS n_cells"),
            F.expr("sum(length(array_join(values, ''))) AS n_chars"),
        )
    )
    return csv_stats.unionByName(
        results.filter("status = 'error'").select("caminho_local", "status"), True
    )


def csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the price adjustments as standard CSV, overwrite the export, and read it back."""
    adjustments = Tables(spark, data_dir)["price_adjustments"]
    path = work_folder(spark, "export")
    write_csv(adjustments, path)
    write_csv(adjustments, path)
    return read_csv(spark, path, adjustments.columns)


def manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manifest files from previous runs, recording invalid manifests in a rejects table."""
    files = (
        staged_files(spark, data_dir)
        .filter(urls.last_segment("path") == MANIFEST_NAME)
        .drop("format")
    )
    save_table(rejected_manifests(files), work_folder(spark, "rejected_manifests"))
    return read_manifests(files).select("manifest_path", *MANIFEST_COLUMNS)


def manifest_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one manifest file per previous run, and read them all back unchanged."""
    folder = F.lit(work_folder(spark, "manifests"))
    path = F.concat_ws(
        "/", folder, safe_segment("dataset"), "run_id", F.lit(MANIFEST_NAME)
    )
    lines = Tables(spark, data_dir)["manifest_rows"].withColumn("manifest_path", path)
    runs = lines.select(*MANIFEST_KEY, "manifest_path").distinct()
    manifests = materialize(write_manifests(lines).join(runs, "manifest_path"))
    rows = scan_named(
        as_standard_csv(manifests.withColumnRenamed("manifest_path", "path")),
        MANIFEST_COLUMNS,
    )
    return rows.select(*MANIFEST_KEY, *expand_row_columns(MANIFEST_COLUMNS)).fillna("")


def staged_files(spark: SparkSession, data_dir: str, *formats: str) -> DataFrame:
    """Return the file table of staged files, optionally filtered to ``formats``."""
    files = with_format(Tables(spark, data_dir).staged().select("path", "content"))
    return ensure_parallelism(
        files.filter(F.col("format").isin(*formats)) if formats else files, "path"
    )


def _scan_readable_blocks(files: DataFrame) -> DataFrame:
    """Return the row blocks of the readable files, persisting both blocks and read errors in a single pass."""
    return persist_blocks(files, work_folder(files.sparkSession, "scanned_files"))


def _read_sheet_rows(workbooks: DataFrame) -> DataFrame:
    rows = _scan_readable_blocks(workbooks).selectExpr(
        "*", "posexplode(rows) AS (in_block, cells)"
    )
    return rows.selectExpr(
        "path AS caminho_local", "first_row + in_block + 1 AS row_no", "names", "cells"
    )
