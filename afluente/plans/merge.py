"""Merge staged files into one CSV output per dataset and merge group."""

from __future__ import annotations

import logging
import math
import os
import posixpath
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property, partial, reduce
from itertools import count
from typing import Literal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from afluente import storage
from afluente.functions.cells import LINEAGE_COLUMNS
from afluente.functions.text import to_folder_name
from afluente.operators.manifest import assign_line_ids
from afluente.operators.merge import (
    MANIFEST_KEY,
    OUTPUT_KEY,
    validate_lines,
    describe_outputs,
    is_data_column,
    compute_line_outcomes,
    with_merge_groups,
)
from afluente.operators.packing import assign_tasks
from afluente.operators.unify import infer_unified_columns, unified_table
from afluente.quality.defects import with_verified_encoding
from afluente.session import scratch_folder, generate_unique_name
from afluente.sinks.outputs import GroupOutputs
from afluente.sinks.parts import pending_part_path, write_parts
from afluente.sources.files import (
    read_cost_sql,
    split_files,
    spool_contents,
    repartition_files,
    with_content,
)
from afluente.sources.manifests import (
    MANIFEST_COLUMNS,
    read_manifests,
    rejected_manifests,
)
from afluente.sources.tabular import count_rows, scan_rows
from afluente.stages import (
    MAX_WAVES,
    run_concurrently,
    is_saved,
    materialize,
    load_or_build_stage_with_metrics,
    read_table,
    require_same_input,
    load_or_build_stage,
)
from afluente.tasks import target_task_bytes

Mode = Literal["append", "overwrite"]

WAVE_BYTES = 4 << 40
# Supersedes a merge's ``outcomes`` table if a file fails after validation.
AMENDED_OUTCOMES = "amended_outcomes"

_CONTRIBUTES_ROWS = "has_rows AND NOT lone"
_FAST_MOVE_BYTES = 256 << 20

_log = logging.getLogger(__name__)


class NothingRead(RuntimeError):
    """Raised when no run of a job could read any file. See the saved outcomes for the cause."""


class Merge:
    """Merge the files listed in manifest ``lines`` (see ``afluente.operators.merge``) into ``output_dir``.

    File headers are validated first, which determines each output's columns. Large files are then
    split into byte ranges, the ranges are assigned to part files, and a single stage reads, aligns
    and writes them. Neither bytes nor rows are shuffled, and each group gets tasks in proportion
    to its size. Files held in a ``contents`` table are first spooled to scratch files.

    A file that is deleted, modified or fails after validation is recorded in ``outcomes``. Parts that
    already contain some of its rows are rewritten without them, and all other files are still merged.

    ``name`` identifies the merge. Data is written in waves of about ``wave_bytes``, each checkpointed
    on completion, and nothing is visible to readers until all waves finish. Rerunning with the
    same name resumes from the checkpoints, so each line is written exactly once.

    In ``overwrite`` mode, outputs that receive rows have their existing rows replaced. Single-line
    manifests are not merged unless ``merge_lone_files`` is set; read them with ``lone_rows``.
    ``verify_encoding`` adds a pass to detect Latin-1 files whose first bytes look like UTF-8.
    """

    def __init__(
        self,
        lines: DataFrame,
        output_dir: str | os.PathLike,
        *,
        contents: DataFrame | None = None,
        name: str | None = None,
        mode: Mode = "append",
        merge_lone_files: bool = False,
        verify_encoding: bool = False,
        wave_bytes: int = WAVE_BYTES,
    ):
        if mode not in ("append", "overwrite"):
            raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
        self.spark = lines.sparkSession
        self.name = generate_unique_name() if name is None else to_folder_name(name)
        self.outputs = GroupOutputs(self.spark, output_dir)
        self.folder = self.outputs.merge_folder(self.name)
        self._lines = lines.select("line_id", *MANIFEST_KEY, *MANIFEST_COLUMNS)
        self._contents = contents
        self._mode = mode
        self._merge_lone_files = merge_lone_files
        self._dialect = ["encoding"] if verify_encoding else []
        self._wave_bytes = wave_bytes
        self._copies: DataFrame | None = None

    def run(self) -> Merge:
        """Run the merge, skipping steps that have already completed."""
        if not self.outputs.is_published(self.name):
            with self._stored_files():
                if self.totals.n_merged:
                    self._publish(self._write_sound_parts())
        if self.totals.n_merged and self._mode == "overwrite":
            self.outputs.set_aside_replaced(self.name)
        return self

    @property
    def outcomes(self) -> DataFrame:
        """The saved table of all lines with their group and latest known ``status`` and ``message``."""
        amended_path = f"{self.folder}/{AMENDED_OUTCOMES}"
        return (
            read_table(self.spark, amended_path)
            if is_saved(amended_path)
            else self._checked[0]
        )

    @property
    def totals(self) -> Row:
        """Validation metrics: ``n_lines``, ``n_read`` (readable), ``n_merged`` (with rows) and their ``n_bytes``."""
        return self._checked[1]

    @property
    def plan(self) -> DataFrame:
        """The saved table of byte ranges to merge, each with its line, ``wave``, ``task`` and ``part``."""
        return self._planned[0]

    @property
    def waves(self) -> range:
        return range(self._planned[1].n_waves)

    def write_wave(self, wave: int) -> DataFrame:
        """Write one wave's part files without publishing or checkpointing them."""
        with self._stored_files():
            return materialize(self._write(self.plan.filter(f"wave = {wave}")))

    def finish_wave(self, wave: int) -> DataFrame:
        """Write and checkpoint a wave's parts, unless the wave is already checkpointed."""
        with self._stored_files():
            return self._record(f"wave-{wave}", self.plan.filter(f"wave = {wave}"))[0]

    def groups(self) -> DataFrame:
        """Return the outputs this merge wrote rows to, with ``groups``, ``n_files`` and ``output_path``."""
        outputs = describe_outputs(self.outcomes.filter(_CONTRIBUTES_ROWS)).drop(
            "names"
        )
        return outputs.withColumn("output_path", self.outputs.output_path())

    def manifests(self) -> DataFrame:
        """Count the read, ignored and failed files of each manifest."""
        return self.outcomes.groupBy(*MANIFEST_KEY).agg(
            F.expr("count_if(status = 'read') AS n_read"),
            F.expr("count_if(status = 'ignored') AS n_ignored"),
            F.expr("count_if(status IN ('missing', 'error')) AS n_failed"),
        )

    def line_counts(self) -> DataFrame:
        """Return ``outcomes`` with ``n_rows`` for each line that was read.

        Call after ``run``. Only the files of single-file manifests are scanned.
        """
        singleton_lines = self.outcomes.filter("lone").select(*MANIFEST_KEY, "line_id")
        count_dfs = [count_rows(self.lone_files()).join(singleton_lines, MANIFEST_KEY)]
        if self.totals.n_merged:
            state_dir = f"{self.folder}/merged"
            wave_paths = (
                f"{state_dir}/{name}"
                for name in storage.list_names(state_dir)
                if name.startswith("wave-")
            )
            count_dfs += [
                read_table(self.spark, path).select(F.inline("lines"))
                for path in wave_paths
            ]
        ranges = reduce(
            DataFrame.union, (df.select("line_id", "n_rows") for df in count_dfs)
        )
        joined = self.outcomes.join(
            ranges.groupBy("line_id").agg(F.sum("n_rows").alias("n_rows")),
            "line_id",
            "left",
        )
        return joined.withColumn(
            "n_rows", F.expr("IF(status = 'read', nvl(n_rows, 0), NULL)")
        )

    def lone_rows(self) -> DataFrame:
        """Read the rows of single-file manifests directly from their source files, with lineage."""
        return scan_rows(self.lone_files(), is_data_column).drop(
            "path", "size", "format", *self._dialect
        )

    def unified(self, dataset: str = "") -> DataFrame:
        """Return a dataset's outputs, including earlier merges, and its single-file manifests as one typed table."""
        in_dataset = F.col("dataset") == dataset
        has_lone_files = (
            not self.outcomes.filter(in_dataset).filter("lone AND has_rows").isEmpty()
        )
        return unified_table(
            self.outputs,
            dataset,
            lone_files=self.lone_files() if has_lone_files else None,
        )

    def unified_tables(self) -> dict[str, DataFrame]:
        """Return the ``unified`` table of every non-empty dataset, inferring all schemas in one scan."""
        lone_files = self.lone_files()
        singleton_lines = self.outcomes.filter("lone AND has_rows")
        sources = singleton_lines.select("dataset", "lone").union(
            self.outputs.parts().selectExpr("dataset", "false")
        )
        columns, datasets = run_concurrently(
            self.spark,
            lambda: materialize(
                infer_unified_columns(self.outputs, lone_files=lone_files)
            ),
            sources.groupBy("dataset").agg(F.bool_or("lone")).collect,
        )
        builders = {
            dataset: partial(
                unified_table,
                self.outputs,
                dataset,
                columns,
                lone_files if has_lone_files else None,
            )
            for dataset, has_lone_files in sorted(datasets)
        }
        return dict(
            zip(builders, run_concurrently(self.spark, *builders.values()), strict=True)
        )

    def lone_files(self) -> DataFrame:
        """Return the file table for single-file manifests, with lineage."""
        files = self.outcomes.filter("lone AND has_rows").selectExpr(
            *MANIFEST_KEY,
            "merge_slug",
            *LINEAGE_COLUMNS,
            "caminho_local AS path",
            "size",
            *self._dialect,
        )
        return with_content(files, self._contents)

    @contextmanager
    def _stored_files(self) -> Iterator[None]:
        """Ensure the listed files are in storage so that ``_with_path`` can resolve them."""
        if self._contents is None or self._copies is not None:
            yield
            return
        with scratch_folder(self.spark, "contents") as scratch:
            self._copies = spool_contents(
                self._contents, self._lines.selectExpr("caminho_local AS path"), scratch
            )
            try:
                yield
            finally:
                self._copies = None

    def _with_path(self, lines: DataFrame) -> DataFrame:
        if self._contents is None:
            return lines.withColumn("path", F.col("caminho_local"))
        return lines.join(
            self._copies.toDF("caminho_local", "path"), "caminho_local", "left"
        ).fillna({"path": ""})

    @cached_property
    def _checked(self) -> tuple[DataFrame, Row]:
        path = f"{self.folder}/outcomes"
        require_same_input(self._lines.drop("line_id"), path, self.name)
        if is_saved(path):
            return self._store_check(path)
        with self._stored_files():
            return self._store_check(path)

    def _check(self) -> DataFrame:
        lines = self._with_path(self._lines)
        lines = (
            with_verified_encoding(lines) if self._dialect else lines
        ).withColumnRenamed("path", "stored_at")
        if self._merge_lone_files:
            return (
                validate_lines(with_merge_groups(lines))
                .withColumn("lone", F.lit(False))
                .drop("stored_at")
            )
        return compute_line_outcomes(lines).drop("stored_at")

    def _store_check(self, path: str) -> tuple[DataFrame, Row]:
        return load_or_build_stage_with_metrics(
            self.spark,
            path,
            self._check,
            n_lines="count(*)",
            n_read="count_if(status = 'read')",
            n_merged=f"count_if({_CONTRIBUTES_ROWS})",
            n_bytes=f"nvl(sum(IF({_CONTRIBUTES_ROWS}, size, 0)), 0)",
            largest=f"nvl(max(IF({_CONTRIBUTES_ROWS}, size, 0)), 0)",
            cost=f"nvl(sum(IF({_CONTRIBUTES_ROWS}, {read_cost_sql('size')}, 0)), 0)",
        )

    @cached_property
    def _planned(self) -> tuple[DataFrame, Row]:
        metrics = {
            "n_waves": "nvl(max(wave) + 1, 0)",
            "tasks_per_wave": "nvl(max(task_in_wave), 0) + 1",
        }
        with self._stored_files():
            return load_or_build_stage_with_metrics(
                self.spark, f"{self.folder}/plan", self._plan_parts, **metrics
            )

    def _plan_parts(self) -> DataFrame:
        n_waves = min(math.ceil(self.totals.n_bytes / self._wave_bytes), MAX_WAVES) or 1
        cost_per_wave = self.totals.cost // n_waves + 1
        cost_per_task = min(target_task_bytes(self.spark, cost_per_wave), cost_per_wave)
        tasks_per_wave = math.ceil(cost_per_wave / cost_per_task)

        lines = self.outcomes.filter(_CONTRIBUTES_ROWS)
        files = lines.select(
            "line_id",
            *OUTPUT_KEY,
            *LINEAGE_COLUMNS,
            "caminho_local",
            "format",
            "size",
            *self._dialect,
        )
        ranges = split_files(
            self._with_path(files), cost_per_wave, self.totals.largest
        ).drop("path")
        assigned = assign_tasks(ranges, cost_per_task).selectExpr(
            "*",
            f"least(task DIV {tasks_per_wave}, {n_waves - 1}) AS wave",
            f"int(task - wave * {tasks_per_wave}) AS task_in_wave",
        )
        return assigned.withColumn("part", pending_part_path(self.folder)).join(
            self._output_columns(lines), OUTPUT_KEY
        )

    def _write(self, ranges: DataFrame) -> DataFrame:
        ranges_with_path = self._with_path(ranges)
        return write_parts(
            ranges_with_path.repartitionById(
                self._planned[1].tasks_per_wave, "task_in_wave"
            )
        )

    def _record(self, name: str, ranges: DataFrame) -> tuple[DataFrame, bool]:
        """Write ``ranges`` unless already checkpointed, and return the parts and whether any line failed."""
        path = f"{self.folder}/merged/{name}"
        failures_sql = "count_if(size(array_compact(lines.failure)) > 0)"
        parts, metrics = load_or_build_stage_with_metrics(
            self.spark, path, lambda: self._write(ranges), n_failing=failures_sql
        )
        return parts, metrics.n_failing > 0

    def _write_sound_parts(self) -> DataFrame:
        """Write all waves, then rewrite any parts that contain rows from a failed line."""
        wave_results = [
            self._record(f"wave-{wave}", self.plan.filter(f"wave = {wave}"))
            for wave in self.waves
        ]
        parts = reduce(DataFrame.union, (wave_parts for wave_parts, _ in wave_results))
        if not any(has_failures for _, has_failures in wave_results):
            return parts
        reports = parts
        for attempt in count():
            failures = reports.selectExpr("inline(lines)").filter("failure IS NOT NULL")
            part_lines = parts.selectExpr("part", "inline(lines)").filter("n_rows > 0")
            bad_parts = part_lines.join(failures, "line_id", "left_semi").select("part")
            valid_ranges = self.plan.join(bad_parts, "part", "left_semi").join(
                failures, "line_id", "left_anti"
            )
            rewritten, has_failures = self._record(f"repair-{attempt}", valid_ranges)
            parts = parts.join(bad_parts, "part", "left_anti").unionByName(rewritten)
            reports = reports.union(rewritten)
            if not has_failures:
                load_or_build_stage(
                    self.spark,
                    f"{self.folder}/{AMENDED_OUTCOMES}",
                    partial(self._amend_outcomes, failures),
                )
                return parts.filter("n_rows > 0")

    def _amend_outcomes(self, failures: DataFrame) -> DataFrame:
        messages = failures.groupBy("line_id").agg(F.min("failure").alias("failure"))
        updates = {
            "status": F.expr("IF(failure IS NULL, status, 'error')"),
            "message": F.expr("nvl(failure, message)"),
            "has_rows": F.expr("has_rows AND failure IS NULL"),
        }
        return (
            self._checked[0]
            .join(messages, "line_id", "left")
            .withColumns(updates)
            .drop("failure")
        )

    def _publish(self, written_parts: DataFrame) -> None:
        is_append = self._mode == "append" and not self.outputs.is_empty()
        # A move is a copy on object stores, so large merges publish from many tasks in parallel.
        parts = written_parts.drop("lines")
        parts = (
            repartition_files(parts)
            if self.totals.n_bytes > _FAST_MOVE_BYTES
            else parts
        )
        self.outputs.publish(self.name, parts, replace=self._mode == "overwrite")
        if is_append and (n_drifted := self.outputs.drifted().count()):
            _log.warning(
                "%d output(s) in %s have several headers; see compact_outputs",
                n_drifted,
                self.outputs.folder,
            )

    def _output_columns(self, lines: DataFrame) -> DataFrame:
        outputs = describe_outputs(lines).selectExpr(*OUTPUT_KEY, "names AS columns")
        if self._mode == "overwrite" or self.outputs.is_empty():
            return outputs
        # Schema evolution: keep the existing columns in order and append new ones.
        columns_sql = "array_union(nvl(names, array()), columns) AS columns"
        return outputs.join(self.outputs.columns(), OUTPUT_KEY, "left").selectExpr(
            *OUTPUT_KEY, columns_sql
        )


def merge_lines(
    lines: DataFrame, output_dir: str | os.PathLike, **options: object
) -> Merge:
    """Run a ``Merge`` to completion. Warn if some manifests have no readable file, and raise if none has one."""
    merge = Merge(lines, output_dir, **options).run()
    n_unread, n_manifests = (
        merge.manifests().selectExpr("count_if(n_read = 0)", "count(*)").first()
    )
    if n_unread and n_unread == n_manifests:
        raise NothingRead(f"no listed file could be read; see {merge.folder}")
    if n_unread:
        _log.warning(
            "%d manifest(s) read nothing; see %s/outcomes", n_unread, merge.folder
        )
    return merge


def merge_manifests(
    spark: SparkSession,
    manifests: str | os.PathLike | Sequence[str | os.PathLike],
    output_dir: str | os.PathLike | None = None,
    *,
    dataset: str = "",
    **options: object,
) -> Merge:
    """Merge the files listed in the given manifest files, without downloading anything.

    Outputs are written to ``output_dir``, which defaults to the first manifest's folder. A missing or
    empty manifest is rejected before anything is written. ``options`` are passed to ``Merge``.
    """
    raw_paths = [manifests] if isinstance(manifests, str | os.PathLike) else manifests
    paths = list(map(storage.qualify, raw_paths))
    if not paths:
        raise ValueError("no manifest was given")
    files = spark.range(1).select(F.posexplode(F.lit(paths)).alias("run_id", "path"))
    if rejected := rejected_manifests(files).first():
        raise ValueError(f"{rejected.manifest_path}: {rejected.message}")
    lines = _load_manifest_lines(files.withColumn("dataset", F.lit(dataset)))
    return merge_lines(lines, output_dir or posixpath.dirname(paths[0]), **options)


def merge_manifest_table(
    manifests: DataFrame, output_dir: str | os.PathLike, **options: object
) -> tuple[Merge, DataFrame]:
    """Like ``merge_manifests``, but for a DataFrame of manifests with ``manifest_path`` and ``dataset``.

    Missing or empty manifests do not block the others. Returns the merge and a saved table of
    the rejected manifests, each with a ``message``.
    """
    files = manifests.selectExpr("manifest_path AS path", "dataset")
    files = materialize(
        assign_line_ids(files, "dataset", "path").withColumnRenamed("line_id", "run_id")
    )
    merge = merge_lines(_load_manifest_lines(files), output_dir, **options)
    return merge, load_or_build_stage(
        merge.spark,
        f"{merge.folder}/rejected_manifests",
        lambda: rejected_manifests(files),
    )


def _load_manifest_lines(files: DataFrame) -> DataFrame:
    return materialize(assign_line_ids(read_manifests(files), "run_id", "line_order"))
