"""The main pipeline: ingest sources, then merge the staged files."""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afluente.functions.cells import expand_row_columns
from afluente.operators.unpack import MAX_ZIP_DEPTH
from afluente.plans.ingest import Ingest, as_outcomes
from afluente.plans.merge import Merge, Mode, NothingRead
from afluente.sources.tabular import scan_named
from afluente.stages import run_concurrently, load_or_build_stage

_SOURCE = ("dataset", "grupo_mescla", "arquivo_origem")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Load:
    """The result of a completed ingest and merge.

    ``outcomes`` is the persisted audit table of all read, ignored and failed items across all stages.
    """

    ingest: Ingest
    merge: Merge
    outcomes: DataFrame

    def report(self) -> DataFrame:
        """Count the read, ignored and failed items per source."""
        counts = self.outcomes.groupBy("source_id").agg(
            F.expr("count_if(status = 'read') AS n_read"),
            F.expr("count_if(status = 'ignored') AS n_ignored"),
            F.expr("count_if(status = 'error') AS n_errors"),
        )
        return self.ingest.runs.join(counts, "source_id", "left").fillna(0)

    def rows(self) -> DataFrame:
        """Return all rows in the current outputs and this load's unmerged files, in the ``GroupOutputs.rows`` schema."""
        merged, unmerged = run_concurrently(
            self.ingest.spark, self.merge.outputs.rows, self.merge.lone_rows
        )
        return merged.unionByName(unmerged.select(merged.columns))

    def table(self, columns: Sequence[str]) -> DataFrame:
        """Select dataset, lineage and string ``columns`` from the current outputs and this load's unmerged files."""
        merged, unmerged = run_concurrently(
            self.ingest.spark,
            lambda: self.merge.outputs.named(columns),
            lambda: self.lone_table(columns),
        )
        return merged.select(*_SOURCE, *expand_row_columns(columns)).union(unmerged)

    def lone_table(self, columns: Sequence[str]) -> DataFrame:
        """Return the rows of ``table`` that come from single-file runs, which are not merged."""
        return scan_named(self.merge.lone_files(), columns).select(
            *_SOURCE, *expand_row_columns(columns)
        )


def ingest_and_merge(
    sources: DataFrame,
    staging_dir: str | os.PathLike,
    output_dir: str | os.PathLike,
    *,
    name: str | None = None,
    max_zip_depth: int = MAX_ZIP_DEPTH,
    mode: Mode = "append",
    verify_encoding: bool = False,
    fail_if_nothing_read: bool = True,
    **options: object,
) -> Load:
    """Load ``sources`` into one CSV output per dataset and merge group under ``output_dir``.

    Rerunning with the same ``name`` and folders resumes the load, or is a no-op if it already
    completed. Runs that read no files are logged; by default, the load fails if no run reads any.
    ``mode`` and ``verify_encoding`` are passed to ``Merge``, and ``options`` to ``Ingest``.
    """
    ingest_job = Ingest(
        sources, staging_dir, name=name, max_zip_depth=max_zip_depth, **options
    )
    return merge_ingested(
        ingest_job,
        output_dir,
        fail_if_nothing_read=fail_if_nothing_read,
        mode=mode,
        verify_encoding=verify_encoding,
    )


def load_unified(
    sources: DataFrame,
    staging_dir: str | os.PathLike,
    output_dir: str | os.PathLike,
    **options: object,
) -> dict[str, DataFrame]:
    """Run ``ingest_and_merge`` and return one typed table per dataset, including rows from unmerged files."""
    return ingest_and_merge(
        sources, staging_dir, output_dir, **options
    ).merge.unified_tables()


def merge_ingested(
    ingest_job: Ingest,
    output_dir: str | os.PathLike,
    *,
    fail_if_nothing_read: bool = True,
    **options: object,
) -> Load:
    """Complete ``ingest_job`` and merge its staged files. ``options`` are passed to ``Merge``."""
    merge = Merge(ingest_job.manifest, output_dir, name=ingest_job.name, **options)
    run_concurrently(ingest_job.spark, ingest_job.run, merge.run)

    file_outcomes = merge.outcomes.withColumnRenamed("run_id", "source_id")
    merge_outcomes = as_outcomes(
        file_outcomes,
        "merge",
        "arquivo_origem",
        "IF(status = 'missing', 'error', status)",
        "message",
    )
    path = f"{ingest_job.folder}/ledger"
    all_outcomes, (n_runs_read,) = run_concurrently(
        ingest_job.spark,
        lambda: load_or_build_stage(
            ingest_job.spark, path, lambda: ingest_job.outcomes.union(merge_outcomes)
        ),
        file_outcomes.filter("status = 'read'")
        .select(F.count_distinct("source_id"))
        .first,
    )
    n_empty_runs = ingest_job.n_runs - n_runs_read
    if n_empty_runs and fail_if_nothing_read and not n_runs_read:
        raise NothingRead(f"no source gave a readable file; see {path}")
    if n_empty_runs:
        _log.warning("%d run(s) read nothing; see %s", n_empty_runs, path)
    return Load(ingest_job, merge, all_outcomes)
