"""Ingestion jobs over the full catalog, from download-only runs to end-to-end loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afluente.functions.cells import fields
from afluente.functions.names import KIND_ARCHIVE, source_kind
from afluente.operators.reports import summarize_source_contributions, summarize_hosts
from afluente.operators.unify import describe_rows
from afluente.plans import load as loads
from afluente.plans.catalog import download_raw, load_catalog
from afluente.plans.extract import extract_by_operator
from afluente.plans.ingest import Ingest
from afluente.plans.merge import merge_manifest_table
from afluente.plans.refresh import (
    STORE_KEY,
    Refresh,
    get_last_staged_times,
    bootstrap_store,
)
from afluente.queries.tables import Tables
from afluente.session import work_folder
from afluente.sources.live import Live
from afluente.sources.manifests import MANIFEST_COLUMNS, MANIFEST_NAME
from afluente.sources.remote import Remote
from afluente.stages import run_concurrently

# Source column holding the total amount of an event or item.
AMOUNT_COLUMN = "vl_total"


def fetch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download all discovered files except data dictionaries, and return the status of each."""
    tables = Tables(spark, data_dir)
    ingest = _build_ingest(tables, tables.data_sources())
    key_cols = ["source_id", "url", "rel_path"]
    fetched = ingest.downloads.selectExpr(
        *key_cols,
        "IF(error IS NULL, 'fetched', 'error') AS status",
        "n_bytes",
        "sha256",
    )
    ignored = ingest.offered.filter("ignored").selectExpr(
        *key_cols, "'ignored' AS status"
    )
    return fetched.unionByName(ignored, allowMissingColumns=True)


def host_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the discovered files, and report download volume and failures per host."""
    tables = Tables(spark, data_dir)
    ingest = _build_ingest(tables, tables.data_sources())
    return summarize_hosts(ingest.offered, ingest.downloads)


def fetch_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the catalog's data dictionaries unmodified into their dataset folders."""
    tables = Tables(spark, data_dir)
    downloads = download_raw(
        tables.dictionary_sources(),
        work_folder(spark, "dictionaries"),
        tables.servers(),
    )
    return downloads.select(
        "source_id", "dataset", "file_name", "status", "n_bytes", "sha256", "kept"
    )


def zip_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively extract the downloaded archives, and list each entry with its origin and status."""
    tables = Tables(spark, data_dir)
    entries = _build_ingest(tables, tables.data_sources()).entries
    n_bytes_expr = "IF(status = 'extracted', size, NULL) AS n_bytes"
    return entries.selectExpr(
        "source_id", "url", "origin", "depth", "status", "grupo_mescla", n_bytes_expr
    )


def zip_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw bytes of each source whose URL points directly to a ZIP archive."""
    tables = Tables(spark, data_dir)
    archives = _build_ingest(
        tables, tables.data_sources().filter(source_kind("url") == KIND_ARCHIVE)
    ).archive_bytes()
    return archives.selectExpr(
        "source_id", "name", "content", "bigint(length(content)) AS n_bytes"
    )


def ingest_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all sources without merging, and return the manifest lines written."""
    tables = Tables(spark, data_dir)
    return (
        _build_ingest(tables, tables.data_sources())
        .run()
        .manifest.selectExpr("run_id AS source_id", *MANIFEST_COLUMNS)
    )


def live_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog from the live servers, and return read, ignored and error counts per source."""
    load = _run_load(Tables(spark, data_dir), Live())
    return load.report().select(
        "source_id", "dataset", "url", "kind", "n_read", "n_ignored", "n_errors"
    )


def ingest_and_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sources into one CSV output per dataset and merge group, and read all rows back."""
    rows = _run_load(
        Tables(spark, data_dir), fail_if_nothing_read=True
    ).merge.outputs.rows()
    return rows.withColumn("fields", fields()).drop("names", "cells")


def ingest_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sources, including single-file runs, into one typed table per dataset, and return all rows."""
    tables = Tables(spark, data_dir)
    folder = work_folder(spark, "load")
    typed_dfs = loads.load_unified(
        tables.data_sources(),
        f"{folder}/staging",
        f"{folder}/merged",
        remote=tables.servers(),
    )
    schema = "dataset string, grupo_mescla string, arquivo_origem string, fields array<string>, doubles array<double>"
    row_dfs = (
        describe_rows(df).withColumn("dataset", F.lit(dataset))
        for dataset, df in typed_dfs.items()
    )
    return reduce(
        DataFrame.unionByName, row_dfs, spark.createDataFrame([], schema).limit(0)
    )


def merge_manifest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all sources, merge in a separate step using only the manifest files, and read all rows back."""
    tables = Tables(spark, data_dir)
    ingest = _build_ingest(tables, tables.data_sources()).run()
    manifests = ingest.runs.selectExpr(
        "dataset", f"concat(run_folder, '/{MANIFEST_NAME}') AS manifest_path"
    )
    merge, _ = merge_manifest_table(manifests, work_folder(spark, "merged"))
    return merge.outputs.rows().withColumn("fields", fields()).drop("names", "cells")


def operator_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sources, store the rows by operator, and count them per operator, output and link type."""
    store = extract_by_operator(
        _run_load(Tables(spark, data_dir)).rows(), work_folder(spark, "operators")
    )
    count_exprs = F.expr("count(*) AS n_rows"), F.expr(
        "sum(size(array_compact(cells))) AS n_cells"
    )
    return (
        store.rows()
        .groupBy("operator_id", "dataset", "merge_slug", "link")
        .agg(*count_exprs)
    )


def ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load and return its audit log of read, ignored and failed items by source and stage."""
    return _run_load(Tables(spark, data_dir)).outcomes.drop("dataset")


def file_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sources, and report the row count and total amount each file contributed to each output."""
    rows = _run_load(Tables(spark, data_dir)).merge.outputs.named([AMOUNT_COLUMN])
    return summarize_source_contributions(rows, AMOUNT_COLUMN)


def catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load data sources and data dictionaries in one job, and return a report per dataset."""
    tables = Tables(spark, data_dir)
    folder = work_folder(spark, "catalog")
    result = load_catalog(
        tables["catalog_sources"],
        f"{folder}/staging",
        f"{folder}/merged",
        remote=tables.servers(),
    )
    return result.report()


def refresh_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify files as new, changed, unchanged or withdrawn since previous runs, without downloading them."""
    return _build_refresh(Tables(spark, data_dir)).plan.select(
        "dataset", "url", "action", "last_staged", "modified_at"
    )


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a store from previous runs, load only new and changed files into it, and count its rows per file."""
    tables = Tables(spark, data_dir)
    refresh = _build_refresh(tables)
    store, _ = run_concurrently(
        spark,
        lambda: bootstrap_store(
            tables["manifest_rows"], work_folder(spark, "store"), tables.staged()
        ),
        refresh.run,
    )
    outcomes = refresh.apply_to(store).selectExpr(
        "dataset", "url AS origem_url", "outcome = 'refreshed' AS refreshed"
    )
    row_counts = (
        store.read()
        .groupBy(*STORE_KEY, "arquivo_origem")
        .agg(F.expr("count(*) AS n_rows"))
    )
    return row_counts.join(outcomes, STORE_KEY)


def _build_ingest(tables: Tables, sources: DataFrame) -> Ingest:
    return Ingest(
        sources, work_folder(tables.spark, "staging"), remote=tables.servers()
    )


def _run_load(
    tables: Tables, remote: Remote | None = None, fail_if_nothing_read: bool = False
) -> loads.Load:
    folder = work_folder(tables.spark, "load")
    return loads.ingest_and_merge(
        tables.data_sources(),
        f"{folder}/staging",
        f"{folder}/merged",
        remote=remote or tables.servers(),
        fail_if_nothing_read=fail_if_nothing_read,
    )


def _build_refresh(tables: Tables) -> Refresh:
    last_staged = get_last_staged_times(
        tables["manifest_rows"], tables.staged().filter("content IS NOT NULL")
    )
    return Refresh(
        tables.data_sources(),
        last_staged,
        work_folder(tables.spark, "refresh"),
        remote=tables.servers(),
    )
