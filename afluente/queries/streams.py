"""Streaming jobs, each backfilled from a full table across several query restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from afluente.queries.tables import SCHEMAS, Tables
from afluente.session import work_folder
from afluente.streaming.inbox import backfill, split_into_batches, read_inbox
from afluente.streaming.loading import ArchiveLoader, StreamingMerge
from afluente.streaming.monitors import (
    LayoutMonitor,
    MonthlySpend,
    create_monitor_session,
)


def stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge files as their manifest lines arrive, then count output rows and cells by source file."""
    tables = Tables(spark, data_dir)
    folder = work_folder(spark, "stream_merge")
    lines_stream = read_inbox(spark, f"{folder}/inbox", SCHEMAS["manifest_rows"])
    job = StreamingMerge(lines_stream, f"{folder}/merged", tables.staged())
    backfill(
        split_into_batches(tables["manifest_rows"], by=["line_id"]),
        f"{folder}/inbox",
        job.writer(),
    )
    return job.outputs.tally("dataset", "merge_slug", "arquivo_origem")


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and store ZIP archives as they arrive, then return a summary per archive."""
    folder = work_folder(spark, "stream_archives")
    job = ArchiveLoader(
        read_inbox(spark, f"{folder}/inbox", SCHEMAS["remote_files"]), f"{folder}/store"
    )
    backfill(
        split_into_batches(Tables(spark, data_dir)["remote_files"], by=["url"]),
        f"{folder}/inbox",
        job.writer(),
    )
    return job.summary()


def stream_layout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor incoming CSV files, emit one alert per new layout, and return the final layout registry."""
    folder = work_folder(spark, "stream_layouts")
    files_stream = read_inbox(
        create_monitor_session(spark), f"{folder}/inbox", SCHEMAS["staged_files"]
    )
    job = LayoutMonitor(
        files_stream.withColumnRenamed("caminho_local", "path"), f"{folder}/layouts"
    )
    backfill(
        split_into_batches(
            Tables(spark, data_dir)["staged_files"], by=["caminho_local"]
        ),
        f"{folder}/inbox",
        job.writer(),
    )
    return job.register.read()


def stream_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate hospital spending by state and month, including late-arriving items."""
    folder = work_folder(spark, "stream_spend")
    items_stream = read_inbox(
        create_monitor_session(spark), f"{folder}/inbox", SCHEMAS["stay_items"]
    )
    job = MonthlySpend(items_stream, f"{folder}/indicator")
    items_df = Tables(spark, data_dir)["stay_items"]
    backfill(
        split_into_batches(items_df, by=["arquivo_origem", "published_at"]),
        f"{folder}/inbox",
        job.writer(),
    )
    return job.table.read()
