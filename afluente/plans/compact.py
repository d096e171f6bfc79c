"""Compact appended outputs so that each has a single header and few part files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afluente.operators.manifest import assign_line_ids
from afluente.operators.merge import OUTPUT_KEY
from afluente.operators.packing import assign_tasks
from afluente.sinks.outputs import GroupOutputs
from afluente.sinks.parts import pending_part_path, write_parts
from afluente.sources.files import read_cost_sql, split_files, repartition_files
from afluente.stages import (
    materialize,
    load_or_build_stage_with_metrics,
    load_or_build_stage,
)
from afluente.tasks import get_file_setting_bytes, target_task_bytes

_NAME_PREFIX = "compaction.of."


def compact_outputs(spark: SparkSession, output_dir: str | os.PathLike) -> GroupOutputs:
    """Rewrite each output under ``output_dir`` to a single schema, using only its stored rows.

    Row order and text are preserved, and columns added later are backfilled with empty cells. Outputs
    with one schema and few parts are skipped. The new parts replace the old ones in a single
    commit, like a merge in overwrite mode. An interrupted compaction is resumed by the next call.
    """
    outputs = GroupOutputs(spark, output_dir)
    last_merge = outputs.last_merge()
    if last_merge is None:
        return outputs
    # Name the compaction after the last merge so a stale plan is never reused once rows are appended.
    name = (
        last_merge if last_merge.startswith(_NAME_PREFIX) else _NAME_PREFIX + last_merge
    )
    folder = outputs.merge_folder(name)
    if not outputs.is_published(name):
        plan, metrics = load_or_build_stage_with_metrics(
            spark,
            f"{folder}/plan",
            lambda: _plan_compaction(outputs, folder),
            last_task="max(task)",
        )
        if metrics.last_task is None:
            return outputs
        tasks = plan.repartitionById(metrics.last_task + 1, "task")
        written_parts = load_or_build_stage(
            spark, f"{folder}/written", lambda: write_parts(tasks).drop("lines")
        )
        outputs.publish(name, repartition_files(written_parts), replace=True)
    outputs.set_aside_replaced(name)
    return outputs


def _plan_compaction(outputs: GroupOutputs, folder: str) -> DataFrame:
    small_part_bytes = get_file_setting_bytes(outputs.spark, "maxPartitionBytes") // 4
    output_stats = (
        outputs.parts()
        .groupBy(*OUTPUT_KEY)
        .agg(
            F.expr("max_by(names, version) AS columns"),
            F.expr(
                f"min(size(names)) < max(size(names)) OR count(*) > sum(size) DIV {small_part_bytes} + 1 AS is_untidy"
            ),
        )
    )
    outputs_to_compact = output_stats.filter("is_untidy").drop("is_untidy")
    files = materialize(
        assign_line_ids(outputs.files().join(outputs_to_compact, OUTPUT_KEY), "path")
    )
    total_cost, max_file_bytes = files.selectExpr(
        f"nvl(sum({read_cost_sql('size')}), 0)", "nvl(max(size), 0)"
    ).first()
    assigned_splits = assign_tasks(
        split_files(files, total_cost, max_file_bytes),
        target_task_bytes(outputs.spark, total_cost),
    )
    return assigned_splits.withColumn("part", pending_part_path(folder))
