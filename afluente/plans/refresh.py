"""Incrementally refresh a consolidated store by loading only new or changed files."""

from __future__ import annotations

import os
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afluente.operators.merge import (
    validate_lines,
    is_data_column,
    build_data_file_table,
)
from afluente.plans.ingest import Ingest
from afluente.sinks.keyed import KeyedTable
from afluente.sources.tabular import scan_rows
from afluente.stages import run_concurrently, materialize, load_or_build_stage

STORE_KEY = ["dataset", "origem_url"]


def get_last_staged_times(lines: DataFrame, staged_files: DataFrame) -> DataFrame:
    """Return the ``last_staged`` time of each ``dataset`` and ``url`` in earlier manifests.

    ``staged_files`` has the ``path`` and ``staged_at`` of the files that still exist. URLs with no
    remaining file get a null time.
    """
    staged_times = staged_files.selectExpr("path AS caminho_local", "staged_at")
    by_url = lines.join(staged_times, "caminho_local", "left").groupBy(
        "dataset", F.expr("origem_url AS url")
    )
    return by_url.agg(F.expr("max(staged_at) AS last_staged"))


def bootstrap_store(
    lines: DataFrame, folder: str | os.PathLike, contents: DataFrame | None = None
) -> KeyedTable:
    """Initialize a store with each URL's rows from the latest run that has a readable file for that URL."""
    readable = materialize(
        validate_lines(lines, contents).filter("status = 'read'").drop("names")
    )
    latest_runs = readable.groupBy(*STORE_KEY).agg(F.expr("max(run_id) AS run_id"))
    store = KeyedTable(lines.sparkSession, folder, STORE_KEY)
    store.replace(
        _read_store_rows(
            readable.join(latest_runs, [*STORE_KEY, "run_id"], "left_semi"), contents
        )
    )
    return store


class Refresh(Ingest):
    """An incremental ingest of the URLs that are new or have changed since they were last staged.

    ``staged`` has ``dataset``, ``url`` and ``last_staged`` (UTC), as returned by ``get_last_staged_times``
    or by the previous refresh.
    """

    def __init__(
        self,
        sources: DataFrame,
        staged: DataFrame,
        staging_dir: str | os.PathLike,
        **options: object,
    ):
        super().__init__(sources, staging_dir, **options)
        self._staged = staged.select("dataset", "url", "last_staged")

    @cached_property
    def plan(self) -> DataFrame:
        """The ``action`` for each ``dataset`` and ``url``: new, changed, unchanged or withdrawn.

        Only listings and modification times are fetched. ``source_id`` is the lowest ID among the sources
        that list the URL.
        """

        def detect_changes() -> DataFrame:
            listed_urls = (
                Ingest.wanted(self)
                .groupBy("dataset", "url")
                .agg(F.expr("min(source_id) AS source_id"))
            )
            with_mtime = self._remote.modified(
                listed_urls.join(self._staged, ["dataset", "url"], "full")
            )
            return with_mtime.selectExpr(
                "*",
                """CASE WHEN source_id IS NULL THEN 'withdrawn' WHEN last_staged IS NULL THEN 'new'
                    WHEN modified_at <= last_staged THEN 'unchanged' ELSE 'changed' END AS action""",
                f"TIMESTAMP_NTZ '{datetime.now(UTC):%Y-%m-%d %H:%M:%S}' AS planned_at",
            )

        return load_or_build_stage(self.spark, self._state("plan"), detect_changes)

    def wanted(self) -> DataFrame:
        pending_urls = self.plan.filter("action IN ('new', 'changed')")
        return super().wanted().join(pending_urls, ["source_id", "url"], "left_semi")

    def apply_to(self, store: KeyedTable) -> DataFrame:
        """Atomically replace the stored rows of each new or changed URL that has a readable file.

        Returns the saved plan with an ``outcome`` (refreshed, failed or skipped) and an updated
        ``last_staged``. A failed URL keeps its existing rows and is retried on the next refresh.
        """
        lines = load_or_build_stage(
            self.spark, self._state("checked"), lambda: validate_lines(self.manifest)
        )
        readable = lines.filter("status = 'read'").drop("names")
        urls = readable.select(*STORE_KEY).distinct()

        def replace_and_record() -> DataFrame:
            run_concurrently(
                self.spark,
                self.run,
                lambda: store.replace(_read_store_rows(readable), urls),
            )
            refreshed = urls.selectExpr(
                "dataset", "origem_url AS url", "true AS refreshed"
            )
            return self.plan.join(refreshed, ["dataset", "url"], "left").selectExpr(
                "dataset",
                "url",
                "action",
                """CASE WHEN refreshed THEN 'refreshed' WHEN action IN ('new', 'changed') THEN 'failed'
                    ELSE 'skipped' END AS outcome""",
                "IF(refreshed, planned_at, last_staged) AS last_staged",
            )

        return load_or_build_stage(
            self.spark, self._state("refreshed"), replace_and_record
        )


def _read_store_rows(lines: DataFrame, contents: DataFrame | None = None) -> DataFrame:
    """Read the rows of validated lines.

    A file that has since become unreadable fails the write, so that no URL is partially loaded.
    """
    rows = scan_rows(
        build_data_file_table(lines, contents).withColumn("required", F.lit(True)),
        is_data_column,
    )
    return rows.select(*STORE_KEY, "arquivo_origem", "grupo_mescla", "names", "cells")
