"""Incrementally load manifest lines into the merged outputs, and archives into partitioned tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from afluente import storage
from afluente.functions import urls
from afluente.functions.names import group_key, group_slug, is_dictionary
from afluente.operators.merge import is_data_column
from afluente.operators.unpack import MAX_ZIP_DEPTH, unpack_archives
from afluente.plans.merge import AMENDED_OUTCOMES, Merge
from afluente.sinks.outputs import GroupOutputs
from afluente.sources.tabular import probe_files, scan_rows
from afluente.stages import run_concurrently, is_saved, save_partitioned, save_table
from afluente.streaming.inbox import foreach_batch
from afluente.tasks import ensure_parallelism

_ARCHIVE_KEY = ("url", "grupo_mescla")
_OUTCOMES_SCHEMA = (
    "url string, grupo_mescla string, origin string, status string, message string"
)
_ROWS_SCHEMA = """url string, grupo_mescla string, arquivo_origem string, merge_slug string, names array<string>,
    cells array<string>"""


@dataclass(frozen=True)
class StreamingMerge:
    """Append the file referenced by each incoming manifest line to its group's output, exactly once.

    Each micro-batch runs as a ``Merge`` named after its batch id, so a replayed batch resumes without
    duplicating data. More lines may still arrive for a manifest, so single-file groups are merged too.
    """

    lines: DataFrame
    folder: str
    contents: DataFrame | None = None

    @property
    def outputs(self) -> GroupOutputs:
        return GroupOutputs(self.lines.sparkSession, self.folder)

    def writer(self) -> DataStreamWriter:
        return foreach_batch(self.lines, self.folder, self.process)

    def process(self, lines: DataFrame, batch_id: int) -> None:
        Merge(
            lines,
            self.folder,
            contents=self.contents,
            name=f"stream_{batch_id:08d}",
            merge_lone_files=True,
        ).run()

    def outcomes(self) -> DataFrame:
        """Return every line processed so far with its status: read, ignored, missing or unreadable."""
        batch_names = [
            name
            for name in storage.list_names(self.outputs.merge_folder(""))
            if name.startswith("stream_")
        ]
        table_paths = []
        for folder in map(self.outputs.merge_folder, batch_names):
            table_paths += list(
                filter(is_saved, (f"{folder}/{AMENDED_OUTCOMES}", f"{folder}/outcomes"))
            )[:1]
        return self.lines.sparkSession.read.parquet(*table_paths)


@dataclass(frozen=True)
class ArchiveLoader:
    """Extract incoming ZIP archives and write their rows, with lineage, partitioned by merge group.

    ``downloads`` has ``url``, ``status`` and ``content``. Anything but a successfully downloaded data
    archive is skipped. A batch becomes visible to readers only after all of its tables are written.
    """

    downloads: DataFrame
    folder: str
    max_zip_depth: int = MAX_ZIP_DEPTH

    def writer(self) -> DataStreamWriter:
        successful = self.downloads.filter(
            "status = 200 AND content IS NOT NULL"
        ).withColumn("name", urls.url_name("url"))
        archives = successful.filter(urls.suffix("name") == ".zip").filter(
            ~is_dictionary("name")
        )
        with_group_key = archives.select(
            "url", "name", "content", group_key("name").alias("grupo_mescla")
        )
        return foreach_batch(with_group_key, self.folder, self.process)

    def process(self, archives: DataFrame, batch_id: int) -> None:
        batch_dir = f"batch={batch_id}"
        staging_dir = f"{storage.qualify(self.folder)}/staging/{batch_id}"
        if storage.is_file(f"{self.folder}/_finished/{batch_dir}"):
            return
        with_folder = archives.withColumn(
            "folder", F.concat(F.lit(f"{staging_dir}/files/"), F.md5("url"))
        )
        entries = unpack_archives(
            ensure_parallelism(with_folder, "url"),
            f"{staging_dir}/entries",
            self.max_zip_depth,
        )
        files = entries.filter("status = 'extracted'").selectExpr(
            *_ARCHIVE_KEY, "origin AS arquivo_origem", "path", "size"
        )

        def write_rows() -> None:
            rows = scan_rows(
                files.withColumn("merge_slug", group_slug("grupo_mescla")),
                is_data_column,
            )
            save_partitioned(
                rows.drop("path", "size", "format"),
                f"{self.folder}/rows/{batch_dir}",
                ["merge_slug"],
                retry=True,
            )

        def write_outcomes() -> None:
            unreadable = probe_files(files).filter("error IS NOT NULL")
            outcomes = (
                entries.select(*_ARCHIVE_KEY, "origin", "status", "message")
                .union(archives.selectExpr(*_ARCHIVE_KEY, "name", "'received'", "NULL"))
                .union(
                    unreadable.selectExpr(
                        *_ARCHIVE_KEY, "arquivo_origem", "'unreadable'", "error"
                    )
                )
            )
            save_table(outcomes, f"{self.folder}/outcomes/{batch_dir}", retry=True)

        run_concurrently(archives.sparkSession, write_rows, write_outcomes)
        storage.touch(f"{self.folder}/_finished/{batch_dir}")

    def rows(self) -> DataFrame:
        """Return the loaded data rows as ``names`` and ``cells`` arrays, with lineage columns."""
        return self._read("rows", _ROWS_SCHEMA).drop("merge_slug_dir")

    def outcomes(self) -> DataFrame:
        """Return a status row for each ``received`` archive, each entry, and each ``unreadable`` extracted file."""
        return self._read("outcomes", _OUTCOMES_SCHEMA)

    def summary(self) -> DataFrame:
        """Return per-archive counts of extracted, ignored and failed entries, and of loaded rows."""
        statuses = (
            self.outcomes()
            .select(*_ARCHIVE_KEY, "status")
            .union(self.rows().selectExpr(*_ARCHIVE_KEY, "'row'"))
        )
        return statuses.groupBy(*_ARCHIVE_KEY).agg(
            F.expr("count_if(status = 'extracted') AS n_extracted"),
            F.expr("count_if(status = 'ignored') AS n_ignored"),
            F.expr("count_if(status = 'error') AS n_errors"),
            F.expr("count_if(status = 'row') AS n_rows"),
        )

    def _read(self, table_name: str, schema: str) -> DataFrame:
        spark = self.downloads.sparkSession
        base_path = f"{self.folder}/{table_name}"
        commit_markers = storage.list_names(f"{self.folder}/_finished")
        batch_paths = [
            f"{base_path}/{name}"
            for name in commit_markers
            if name.startswith("batch=")
        ]
        if not batch_paths:
            return spark.createDataFrame([], schema)
        return (
            spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*batch_paths)
            .drop("batch")
        )
