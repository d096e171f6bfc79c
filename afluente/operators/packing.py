"""Pack the input files of a merge into evenly sized tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from afluente.operators.merge import LINE_BUCKET_EXPR
from afluente.operators.ordered import with_running_total
from afluente.sources.files import read_cost_sql


def assign_tasks(byte_ranges: DataFrame, bytes_per_task: int) -> DataFrame:
    """Assign each byte range of a manifest line the ID of the ``task`` that will merge it.

    Ranges are ordered by output and then by line, and a new task starts every ``bytes_per_task`` bytes
    of cumulative read cost. A large output or file is split across as many tasks as its size requires,
    small outputs share a task, and each output is written as few part files with rows in manifest order.
    """
    bucket_expr = f"struct(dataset, merge_slug, {LINE_BUCKET_EXPR})"
    cumulative_costs = with_running_total(
        byte_ranges, [], ["line_id", "start"], bucket_expr, read_cost_sql()
    )
    return cumulative_costs.selectExpr(
        "* EXCEPT (running, total)",
        f"int((running - {read_cost_sql()}) DIV {bytes_per_task}) AS task",
    )
