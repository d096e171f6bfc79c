"""Merged outputs: one folder of CSV part files per dataset and merge group.

::

    <folder>/<dataset>/mescla_<SLUG>/part-<version>-<n>.csv
    <folder>/_merges/<merge>/            merge metadata and unpublished part files
    <folder>/_parts/<version>-<merge>/   list of all current part files as of each published merge

Each part file is comma-separated UTF-8 with a header: the output's data columns, then the lineage columns.
Reading parts in file name order preserves the manifest row order. Parts are moved into the output
folder only after the entire merge is written. Appends never rewrite existing parts, so older parts
lack columns added later. The readers in this module align columns by name; run ``compact_outputs`` before
using a tool that reads columns by position. Concurrent merges into the same folder are not supported.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afluente import storage
from afluente.functions.cells import LINEAGE_COLUMNS, expand_row_columns
from afluente.functions.text import safe_segment
from afluente.operators.merge import OUTPUT_KEY
from afluente.sources.files import as_standard_csv, repartition_files
from afluente.sources.tabular import (
    make_column_filter,
    scan_blocks,
    scan_named,
    scan_rows,
)
from afluente.stages import is_saved, read_table, save_table, load_or_build_stage
from afluente.tasks import flat_map

_PARTS_SCHEMA = "dataset string, merge_slug string, names array<string>, path string, size long, n_rows long, version int"


def dataset_folder(folder: str) -> Column:
    """Return the folder path for each row's ``dataset``. An empty dataset name maps to ``folder`` itself."""
    return F.concat_ws(
        "/", F.lit(folder), F.when(F.expr("dataset != ''"), safe_segment("dataset"))
    )


class GroupOutputs:
    """Merged outputs under a root folder. A ``condition`` filters outputs by ``dataset`` and ``merge_slug``."""

    def __init__(self, spark: SparkSession, folder: str | os.PathLike):
        self.spark = spark
        self.folder = storage.qualify(folder)

    def output_path(self) -> Column:
        """Return the output folder path for each row's ``dataset`` and ``merge_slug``."""
        return F.concat_ws(
            "/",
            dataset_folder(self.folder),
            safe_segment(F.expr("concat('mescla_', merge_slug)")),
        )

    def is_empty(self) -> bool:
        return not any(self._published())

    def last_merge(self) -> str | None:
        """Return the name of the most recently published merge, if any."""
        return next((name.partition("-")[2] for name in self._published()), None)

    def parts(self) -> DataFrame:
        """Return the current parts with output key, column ``names``, ``path``, ``size``, ``n_rows`` and ``version``."""
        return self._read_list(next(self._published(), None))

    def columns(self) -> DataFrame:
        """Return each output's ordered data column ``names``, taken from its latest parts."""
        return (
            self.parts()
            .groupBy(*OUTPUT_KEY)
            .agg(F.expr("max_by(names, version) AS names"))
        )

    def drifted(self) -> DataFrame:
        """Return the outputs with schema drift, i.e. whose parts have different headers."""
        drift_df = (
            self.parts()
            .groupBy(*OUTPUT_KEY)
            .agg(F.expr("min(size(names)) < max(size(names)) AS differ"))
        )
        return drift_df.filter("differ").drop("differ")

    def files(self, condition: Column | str = "true") -> DataFrame:
        """Return the parts as a file table. Scanning it fails on a missing part instead of skipping it."""
        return as_standard_csv(
            self.parts()
            .filter(condition)
            .selectExpr(*OUTPUT_KEY, "path", "size", "true AS required")
        )

    def rows(self, condition: Column | str = "true") -> DataFrame:
        """Return merged rows with their output key, lineage columns, and data as ``names`` and ``cells`` arrays."""
        return scan_rows(self.files(condition)).selectExpr(
            *OUTPUT_KEY,
            "element_at(cells, -1) AS grupo_mescla",
            "nvl(element_at(cells, -2), '') AS arquivo_origem",
            "slice(names, 1, size(names) - 2) AS names",
            "slice(cells, 1, size(cells) - 2) AS cells",
        )

    def named(
        self, columns: Sequence[str], condition: Column | str = "true"
    ) -> DataFrame:
        """Return merged rows with their output key, lineage columns, and the data ``columns`` as fields of ``row``."""
        return scan_named(
            self.files(condition), [*columns, *LINEAGE_COLUMNS]
        ).selectExpr(
            *OUTPUT_KEY,
            "row.grupo_mescla",
            "nvl(row.arquivo_origem, '') AS arquivo_origem",
            "row",
        )

    def table(
        self, dataset: str, merge_slug: str, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read one output as a flat DataFrame of string columns. If ``columns`` is given, only those are parsed."""
        output_filter = (F.col("dataset") == dataset) & (
            F.col("merge_slug") == merge_slug
        )
        layout = self.columns().filter(output_filter).first()
        if layout is None:
            raise KeyError(
                f"no output {merge_slug!r} for dataset {dataset!r} in {self.folder}"
            )
        column_names = layout.names if columns is None else columns
        return self.named(column_names, output_filter).select(
            *expand_row_columns(column_names), *LINEAGE_COLUMNS
        )

    def row_counts(self) -> DataFrame:
        """Compute ``n_rows`` for each output by scanning its files."""
        blocks_df = scan_blocks(self.files(), keep=make_column_filter())
        return blocks_df.groupBy(*OUTPUT_KEY).agg(F.expr("sum(size(rows)) AS n_rows"))

    def tally(self, *keys: str) -> DataFrame:
        """Count rows (``n_rows``) and non-null data cells (``n_cells``) by the given output key or lineage columns."""
        count_exprs = F.expr("count(*) AS n_rows"), F.expr(
            "sum(size(array_compact(cells))) AS n_cells"
        )
        return self.rows().groupBy(*keys).agg(*count_exprs)

    def merge_folder(self, merge_name: str) -> str:
        return f"{self.folder}/_merges/{merge_name}"

    def is_published(self, merge_name: str) -> bool:
        return is_saved(self._list_path(self._list_name(merge_name)))

    def publish(self, merge_name: str, written_df: DataFrame, replace: bool) -> None:
        """Move the parts in ``written_df`` into their output folders and commit the new part list.

        With ``replace``, the previous parts of the affected outputs are dropped from the list. Retrying
        an interrupted publish completes it; no other merge can be published until then.
        """
        list_name = self._list_name(merge_name)
        for latest_name in self._list_names()[:1]:
            if latest_name != list_name and not is_saved(self._list_path(latest_name)):
                raise RuntimeError(
                    f"merge {latest_name.partition('-')[2]!r} stopped while publishing; resume it first"
                )
        storage.create_folder(f"{self.folder}/_parts/{list_name}")
        version = list_name.partition("-")[0]
        path = F.format_string(
            f"%s/part-{version}-%07d.csv", self.output_path(), "task"
        )
        moves_df = written_df.withColumn("path", path)
        parts_df = flat_map(
            moves_df, _publish_part, ["part", "path"], "size long"
        ).selectExpr(
            *OUTPUT_KEY,
            "columns AS names",
            "path",
            "size",
            "n_rows",
            f"{version} AS version",
        )
        if not self.is_empty():
            existing_df = self.parts()
            affected_keys_df = written_df.select(*OUTPUT_KEY).distinct()
            parts_df = parts_df.unionByName(
                existing_df.join(affected_keys_df, OUTPUT_KEY, "left_anti")
                if replace
                else existing_df
            )
        save_table(parts_df, self._list_path(list_name), retry=True)

    def set_aside_replaced(self, merge_name: str) -> None:
        """Move the parts replaced by a published merge into that merge's folder as a backup. Nothing is deleted."""

        def move_replaced_parts() -> DataFrame:
            list_name = self._list_name(merge_name)
            previous_name = next(
                (name for name in self._published() if name < list_name), None
            )
            replaced_df = self._read_list(previous_name).join(
                self._read_list(list_name), "path", "left_anti"
            )
            relative_path = F.substr("path", F.lit(len(self.folder) + 1))
            target = F.concat(
                F.lit(f"{self.merge_folder(merge_name)}/replaced"), relative_path
            )
            moves_df = replaced_df.select("path", target.alias("target"))
            return flat_map(
                repartition_files(moves_df),
                _move_if_exists,
                ["path", "target"],
                "moved boolean",
            )

        load_or_build_stage(
            self.spark,
            f"{self.merge_folder(merge_name)}/set_aside",
            move_replaced_parts,
        )

    def _list_names(self) -> list[str]:
        """Return ``<version>-<merge>`` for every merge that has started publishing, newest first."""
        return storage.list_names(f"{self.folder}/_parts")[::-1]

    def _list_name(self, merge_name: str) -> str:
        names = self._list_names()
        next_version = int(names[0].partition("-")[0]) + 1 if names else 1
        return next(
            (name for name in names if name.partition("-")[2] == merge_name),
            f"{next_version:06d}-{merge_name}",
        )

    def _published(self) -> Iterator[str]:
        return (name for name in self._list_names() if is_saved(self._list_path(name)))

    def _list_path(self, name: str) -> str:
        return f"{self.folder}/_parts/{name}/list"

    def _read_list(self, name: str | None) -> DataFrame:
        return (
            read_table(self.spark, self._list_path(name), _PARTS_SCHEMA)
            if name
            else self.spark.createDataFrame([], _PARTS_SCHEMA)
        )


def _publish_part(part: str, path: str) -> Iterator[dict]:
    if not storage.is_file(path):
        storage.move_file(part, path)
    yield {"size": storage.file_size(path)}


def _move_if_exists(path: str, target: str) -> Iterator[dict]:
    exists = storage.is_file(path)
    if exists:
        storage.move_file(path, target)
    yield {"moved": exists}
