"""Ingest source URLs into staged tabular files and write their manifests."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from afluente import storage
from afluente.functions import urls
from afluente.functions.names import (
    KIND_ARCHIVE,
    KIND_TABLE_FILE,
    WORKBOOK_FORMATS,
    file_format,
    group_key,
    is_dictionary,
    source_kind,
)
from afluente.functions.text import to_folder_name, slug
from afluente.operators.convert import convert_workbooks
from afluente.operators.crawl import discover_files
from afluente.operators.fetch import (
    FILES_PER_BATCH,
    IS_STAGED_ARCHIVE,
    DownloadResult,
    count_recoveries,
    download_files,
    with_staging_path,
)
from afluente.operators.manifest import build_manifest
from afluente.operators.unpack import MAX_ZIP_DEPTH, unpack_archives
from afluente.session import generate_unique_name
from afluente.sinks.manifests import write_manifests
from afluente.sources.files import read_bytes
from afluente.sources.live import Live
from afluente.sources.manifests import MANIFEST_NAME
from afluente.sources.remote import Remote
from afluente.stages import (
    run_concurrently,
    is_saved,
    load_or_build_stage_with_metrics,
    require_same_input,
    load_or_build_stage,
)

_IS_ELIGIBLE = "error IS NULL AND NOT ignored"
_IS_DIRECT_WORKBOOK = f"kind = '{KIND_TABLE_FILE}' AND format IN {WORKBOOK_FORMATS}"


def sources_from_urls(
    spark: SparkSession, source_urls: str | Sequence[str], dataset: str = ""
) -> DataFrame:
    """Build a sources DataFrame from a small list of URLs for one dataset."""
    url_array = F.lit(
        [source_urls] if isinstance(source_urls, str) else list(source_urls)
    ).cast("array<string>")
    indexed_urls = spark.range(1).select(
        F.posexplode(url_array).alias("position", "url"),
        F.lit(dataset).alias("dataset"),
    )
    return indexed_urls.selectExpr("position + 1L AS source_id", "dataset", "url")


class Ingest:
    """A resumable job that ingests multiple sources into ``<staging_dir>/<name>``.

    ``sources`` has a unique ``source_id``, a ``dataset``, a ``url`` and optionally a ``run_name``.
    Each source is a *run*, with its own folder for downloads, extracted files and its manifest.
    All runs are processed together, so the number of Spark jobs is independent of the run count.
    Work is partitioned by file, so a large source is not confined to a single task.

    Each table below is computed on first access and checkpointed. Restarting with the same
    ``name`` reuses the checkpoints and skips completed downloads; failed downloads are retried
    until the manifest has been saved. A failed source, page, file or entry is recorded in
    ``outcomes`` and does not abort the job.
    """

    def __init__(
        self,
        sources: DataFrame,
        staging_dir: str | os.PathLike,
        *,
        remote: Remote | None = None,
        name: str | None = None,
        max_zip_depth: int = MAX_ZIP_DEPTH,
        max_entry_bytes: int | None = None,
        files_per_wave: int = FILES_PER_BATCH,
    ):
        self.spark = sources.sparkSession
        self.name = generate_unique_name() if name is None else to_folder_name(name)
        self.folder = f"{storage.qualify(staging_dir)}/{self.name}"
        run_name_column = "run_name" if "run_name" in sources.columns else "dataset"
        self._sources = sources.selectExpr(
            "source_id", "dataset", "url", f"string({run_name_column}) AS run_name"
        )
        self._remote = remote or Live()
        self._max_zip_depth = max_zip_depth
        self._max_entry_bytes = max_entry_bytes
        self._files_per_wave = files_per_wave

    def run(self) -> Ingest:
        """Run any remaining steps: stage all files, then write the manifests and outcomes."""
        # Both writes depend on the staged files, so finish staging before running them concurrently.
        _ = self.manifest
        run_concurrently(self.spark, lambda: self.manifest_files, lambda: self.outcomes)
        return self

    @property
    def runs(self) -> DataFrame:
        """The sources with their ``kind`` (null if the URL is invalid) and ``run_folder``."""
        return self._runs[0]

    @property
    def n_runs(self) -> int:
        return self._runs[1].n_runs

    @property
    def offered(self) -> DataFrame:
        """The files discovered for each source, plus an ``error`` row for each failed folder listing."""
        return self._offered[0]

    def wanted(self) -> DataFrame:
        """Return the discovered files that are eligible for download."""
        return self.offered.filter(_IS_ELIGIBLE).drop("error", "ignored")

    @property
    def downloads(self) -> DataFrame:
        """The download result for each eligible file: staged ``path``, ``n_bytes`` and ``sha256``, or an ``error``."""
        return self._downloads.receipts

    @cached_property
    def entries(self) -> DataFrame:
        """All entries of the downloaded archives. Each inherits ``grupo_mescla`` from its top-level archive."""
        archives = self.downloads.filter(IS_STAGED_ARCHIVE).selectExpr(
            "source_id",
            "dataset",
            "url",
            "path",
            "n_bytes AS size",
            "substring_index(rel_path, '/', -1) AS name",
            "concat(run_folder, '/extraidos/', substring_index(path, '/', -1), '-', left(md5(url), 16)) AS folder",
        )
        return unpack_archives(
            archives.withColumn("grupo_mescla", group_key("name")),
            self._state_of_downloads("entries"),
            self._max_zip_depth,
            self._max_entry_bytes,
            totals=(self._downloads.n_archives, self._downloads.archive_bytes),
        )

    @cached_property
    def conversions(self) -> DataFrame:
        """The workbooks given directly as sources, each converted to a CSV file in the same folder."""

        def convert() -> DataFrame:
            workbooks = self.downloads.filter(
                f"error IS NULL AND {_IS_DIRECT_WORKBOOK}"
            )
            return convert_workbooks(
                workbooks.withColumn(
                    "csv_path", F.concat(urls.stem("path"), F.lit(".csv"))
                )
            )

        return load_or_build_stage(
            self.spark, self._state_of_downloads("conversions"), convert
        )

    @cached_property
    def manifest(self) -> DataFrame:
        """The manifest lines for all runs, one per staged tabular file. ``run_id`` is the source ID."""

        def build() -> DataFrame:
            plain_files = self.downloads.filter(
                f"error IS NULL AND format != 'zip' AND NOT ({_IS_DIRECT_WORKBOOK})"
            )
            entries, conversions = run_concurrently(
                self.spark, lambda: self.entries, lambda: self.conversions
            )
            return build_manifest(
                plain_files,
                entries.filter("status = 'extracted'"),
                conversions.filter("error IS NULL"),
            )

        return load_or_build_stage(self.spark, self._state("manifest"), build)

    @cached_property
    def manifest_files(self) -> DataFrame:
        """The ``manifest_path`` and ``n_lines`` of each run's manifest file, including runs with no staged files."""

        def write() -> DataFrame:
            paths = self.runs.selectExpr(
                "source_id AS run_id",
                f"concat(run_folder, '/{MANIFEST_NAME}') AS manifest_path",
            )
            return write_manifests(self.manifest.join(paths, "run_id"), paths)

        return load_or_build_stage(self.spark, self._state("manifest_files"), write)

    @cached_property
    def outcomes(self) -> DataFrame:
        """Ignored and failed items: ``source_id``, ``dataset``, ``stage``, ``item``, ``status``, ``message``."""
        return load_or_build_stage(
            self.spark, self._state("outcomes"), self._list_outcomes
        )

    def archive_bytes(self) -> DataFrame:
        """Return the ``name`` and ``content`` of each direct ZIP source; ``content`` is null if not downloaded."""
        sources = self.runs.filter(f"kind = '{KIND_ARCHIVE}'").select(
            "source_id", urls.url_name("url").alias("name")
        )
        staged = self.downloads.filter(
            f"kind = '{KIND_ARCHIVE}' AND error IS NULL"
        ).select("source_id", "path")
        return read_bytes(sources.join(staged, "source_id", "left")).drop("path")

    @cached_property
    def _runs(self) -> tuple[DataFrame, Row]:
        def build_runs() -> DataFrame:
            folder_name = F.concat_ws(
                "_", F.left(slug("run_name"), F.lit(40)), "source_id"
            )
            run_folder = F.concat(F.lit(f"{self.folder}/"), folder_name)
            return self._sources.withColumns(
                {"kind": source_kind("url"), "run_folder": run_folder}
            )

        require_same_input(self._sources, self._state("runs"), self.name)
        return load_or_build_stage_with_metrics(
            self.spark,
            self._state("runs"),
            build_runs,
            n_runs="count(*)",
            kinds="collect_set(kind)",
        )

    @cached_property
    def _offered(self) -> tuple[DataFrame, Row]:
        def discover() -> DataFrame:
            discovered = discover_files(
                self.runs.drop("run_name"), self._remote.walk, self._runs[1].kinds
            )
            return discovered.withColumns(
                {
                    "format": file_format("rel_path"),
                    "ignored": is_dictionary("rel_path"),
                }
            )

        return load_or_build_stage_with_metrics(
            self.spark,
            self._state("offered"),
            discover,
            n_wanted=f"count_if({_IS_ELIGIBLE})",
        )

    @cached_property
    def _downloads(self) -> DownloadResult:
        return download_files(
            with_staging_path(self.wanted()),
            self._offered[1].n_wanted,
            self._remote,
            self._state("downloads"),
            self._files_per_wave,
            retry_failed=not is_saved(self._state("manifest")),
        )

    def _state(self, table: str) -> str:
        return f"{self.folder}/_state/{table}"

    def _state_of_downloads(self, table: str) -> str:
        n_recoveries = count_recoveries(self._state("downloads"))
        return self._state(f"{table}_{n_recoveries}" if n_recoveries else table)

    def _list_outcomes(self) -> DataFrame:
        outcomes = [
            as_outcomes(
                self.runs.filter("kind IS NULL"),
                "source",
                "url",
                message="'not an HTTP(S) or FTP URL'",
            ),
            as_outcomes(self.offered.filter("error IS NOT NULL"), "listing", "url"),
            as_outcomes(
                self.offered.filter("ignored"),
                "fetch",
                "url",
                "'ignored'",
                "'data dictionary'",
            ),
            as_outcomes(self.downloads.filter("error IS NOT NULL"), "fetch", "url"),
            as_outcomes(
                self.entries.filter("status IN ('ignored', 'error')"),
                "unpack",
                "origin",
                "status",
                "message",
            ),
            as_outcomes(self.conversions.filter("error IS NOT NULL"), "convert", "url"),
        ]
        return reduce(DataFrame.union, outcomes)


def as_outcomes(
    df: DataFrame,
    stage: str,
    item: str,
    status: str = "'error'",
    message: str = "error",
) -> DataFrame:
    """Project ``df`` to the ``Ingest.outcomes`` schema. ``item``, ``status`` and ``message`` are SQL expressions."""
    return df.selectExpr(
        "source_id",
        "dataset",
        f"'{stage}' AS stage",
        f"{item} AS item",
        f"{status} AS status",
        f"{message} AS message",
    )


def ingest(
    sources: DataFrame, staging_dir: str | os.PathLike, **options: object
) -> Ingest:
    """Discover, download and unpack ``sources`` without merging. ``options`` are passed to ``Ingest``."""
    return Ingest(sources, staging_dir, **options).run()
