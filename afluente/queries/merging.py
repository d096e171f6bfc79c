"""Jobs that merge the files staged by previous runs and report on the results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afluente.functions.cells import LINEAGE_COLUMNS, fields
from afluente.operators.merge import (
    MANIFEST_KEY,
    OUTPUT_KEY,
    count_rows_per_line,
    compute_line_outcomes,
    find_singleton_lines,
)
from afluente.operators.reports import build_table_index, summarize_runs
from afluente.operators.unify import describe_columns, unified_table, unified_tables
from afluente.plans import compact
from afluente.plans.ingest import Ingest
from afluente.plans.load import merge_ingested
from afluente.plans.merge import Merge, merge_lines
from afluente.queries.tables import Tables
from afluente.session import work_folder
from afluente.sources.tabular import scan_columns
from afluente.stages import run_concurrently, materialize, save_table


def merge_from_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all manifests into one CSV output per dataset and merge group, and read all rows back."""
    tables = Tables(spark, data_dir)
    merge = merge_lines(
        tables["manifest_rows"], work_folder(spark, "merged"), contents=tables.staged()
    )
    return merge.outputs.rows().withColumn("fields", fields()).drop("names", "cells")


def merge_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all manifests, and return each written output's columns, merge groups, file count and row count."""
    merge = _build_merge(Tables(spark, data_dir)).run()
    output_stats = merge.outputs.row_counts().join(
        merge.outputs.columns().join(merge.groups(), OUTPUT_KEY), OUTPUT_KEY
    )
    header = F.concat("names", F.lit(list(LINEAGE_COLUMNS)))
    return output_stats.select(
        *OUTPUT_KEY, header.alias("names"), "groups", "n_files", "n_rows"
    )


def single_file_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows and lineage of runs that staged exactly one file, without writing a merged output."""
    tables = Tables(spark, data_dir)
    lines = tables["manifest_rows"]
    rows = _build_merge(
        tables,
        materialize(lines.join(find_singleton_lines(lines), "line_id", "left_semi")),
    ).lone_rows()
    return rows.select(
        *MANIFEST_KEY, "grupo_mescla", "arquivo_origem", fields().alias("fields")
    )


def unified_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all manifests, read the outputs back as one typed table per dataset, and profile each column."""
    typed_dfs = unified_tables(_build_merge(Tables(spark, data_dir)).run().outputs)
    schema = "dataset string, column_name string, position int, data_type string, n_rows long, n_values long"
    profiles = (
        describe_columns(df).withColumn("dataset", F.lit(dataset))
        for dataset, df in typed_dfs.items()
    )
    return reduce(
        DataFrame.unionByName,
        profiles,
        spark.createDataFrame([], f"{schema}, total double").limit(0),
    )


def unified_hospital_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the hospital dataset, and return its event, item and payment outputs as one typed table."""
    tables = Tables(spark, data_dir)
    merge = _build_merge(
        tables, tables["manifest_rows"].filter("dataset = 'hospitalar'")
    ).run()
    return unified_table(merge.outputs, "hospitalar")


def csv_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge twice into the same outputs, counting rows after each merge and distinct rows at the end."""
    tables = Tables(spark, data_dir)
    folder = work_folder(spark, "merged")
    outputs = _build_merge(tables, folder=folder).run().outputs
    first_counts = outputs.row_counts()
    before, _ = run_concurrently(
        spark,
        lambda: materialize(first_counts),
        _build_merge(tables, folder=folder).run,
    )
    dup_counts = outputs.rows().groupBy(*OUTPUT_KEY, *LINEAGE_COLUMNS, fields()).count()
    after = dup_counts.groupBy(*OUTPUT_KEY).agg(
        F.expr("sum(count) AS rows_second"), F.expr("count(*) AS distinct_second")
    )
    return before.withColumnRenamed("n_rows", "rows_first").join(after, OUTPUT_KEY)


def compact_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all manifests in three appends, compact the outputs, and profile each header column by position."""
    tables = Tables(spark, data_dir)
    folder = work_folder(spark, "merged")
    n_appends = 3
    for batch_no in range(n_appends):
        _build_merge(
            tables,
            tables["manifest_rows"].filter(f"pmod(run_id, {n_appends}) = {batch_no}"),
            folder,
        ).run()
    outputs = compact.compact_outputs(spark, folder)
    n_chars = "aggregate(zip_with(values, counts, (value, n) -> length(value) * n), 0L, (sum, n) -> sum + n)"
    stats = (
        scan_columns(outputs.files())
        .filter("position IS NOT NULL")
        .groupBy(*OUTPUT_KEY, "position")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(n_values) AS n_values"),
            F.expr(f"sum({n_chars}) AS n_chars"),
        )
    )
    column_name = F.element_at(
        F.concat("names", F.lit(list(LINEAGE_COLUMNS))), F.col("position")
    ).alias("column_name")
    return stats.join(outputs.columns(), OUTPUT_KEY).select(
        *OUTPUT_KEY, column_name, "n_rows", "n_values", "n_chars"
    )


def merge_overwrite_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge previous runs, then reload the catalog, overwriting only the outputs that receive new rows."""
    tables = Tables(spark, data_dir)
    base_merge = _build_merge(tables)
    ingest = Ingest(
        tables.data_sources(), work_folder(spark, "staging"), remote=tables.servers()
    )
    before, _ = run_concurrently(
        spark,
        lambda: materialize(base_merge.run().outputs.row_counts()),
        lambda: ingest.manifest,
    )
    load = merge_ingested(
        ingest, base_merge.outputs.folder, mode="overwrite", fail_if_nothing_read=False
    )
    return (
        base_merge.outputs.row_counts()
        .withColumnRenamed("n_rows", "rows_after")
        .join(before, OUTPUT_KEY, "left")
        .join(load.merge.groups(), OUTPUT_KEY, "left")
        .selectExpr(
            *OUTPUT_KEY,
            "CASE WHEN n_rows IS NULL THEN 'created' WHEN n_files IS NULL THEN 'kept' ELSE 'replaced' END AS action",
            "nvl(n_rows, 0) AS rows_before",
            "rows_after",
        )
    )


def merge_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit log of each manifest line's file status (read, ignored, missing or unreadable) and row count."""
    tables = Tables(spark, data_dir)
    line_counts = count_rows_per_line(tables["manifest_rows"], tables.staged())
    audit_log = line_counts.select(
        "line_id", "arquivo_origem", "status", "n_rows", "message"
    )
    return save_table(audit_log, work_folder(spark, "ledger"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all manifests, and summarize files, outcomes, row counts and destinations per run and merge group."""
    merge = _build_merge(Tables(spark, data_dir)).run()
    return save_table(
        summarize_runs(merge.line_counts(), merge.outputs), f"{merge.folder}/summary"
    )


def dataset_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source files and merged groups available from each run, with a table name for each."""
    tables = Tables(spark, data_dir)
    return build_table_index(
        materialize(compute_line_outcomes(tables["manifest_rows"], tables.staged()))
    )


def _build_merge(
    tables: Tables, lines: DataFrame | None = None, folder: str | None = None
) -> Merge:
    lines = tables["manifest_rows"] if lines is None else lines
    return Merge(
        lines, folder or work_folder(tables.spark, "merged"), contents=tables.staged()
    )
