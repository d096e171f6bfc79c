"""Ordered per-key computations that stay parallel when keys are skewed.

A plain window sorts all rows of a key in one task. Here the caller also provides ``bucket_expr``: a
non-null SQL expression that is non-decreasing in the sort order. Windows run within each bucket, and a
much smaller window over one summary row per bucket carries the result across bucket boundaries.
The input is read twice, so it should be materialized or cheap to compute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def magnitude_bucket(value_expr: str) -> str:
    """Return a log-scale bucket expression for numbers of any magnitude. Each bucket spans about 3%."""
    return f"CAST(signum({value_expr}) * floor(32 * log1p(abs({value_expr}))) AS INT)"


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return one row per key with the highest ``version_col``. Each task deduplicates before the shuffle."""
    latest_first = Window.partitionBy(*keys).orderBy(F.desc(version_col))
    return (
        df.withColumn("_rank", F.row_number().over(latest_first))
        .filter("_rank = 1")
        .drop("_rank")
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket_expr: str,
    value_expr: str,
) -> DataFrame:
    """Add ``previous``: the SQL expression ``value_expr`` for the key's preceding row, or null for its first row."""
    df = _bucketed(df, keys, bucket_expr)
    last_values = df.groupBy("_cell").agg(
        F.expr(f"max_by({value_expr}, struct({', '.join(order_by)})) AS _last")
    )
    carryover = last_values.select(
        "_cell", F.lag("_last").over(_cross_bucket_window()).alias("_carried")
    )
    lag_in_bucket = F.lag(F.expr(value_expr)).over(
        Window.partitionBy("_cell").orderBy(*order_by)
    )
    joined = df.withColumn("previous", lag_in_bucket).join(
        carryover.hint("merge"), "_cell"
    )
    return joined.withColumn("previous", F.coalesce("previous", "_carried")).drop(
        "_cell", "_carried"
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket_expr: str,
    weight_expr: str,
) -> DataFrame:
    """Add ``running``, the key's cumulative sum of ``weight_expr`` including ties, and ``total``, its overall sum."""
    df = _bucketed(df, keys, bucket_expr)
    bucket_sums = df.groupBy("_cell").agg(F.expr(f"sum({weight_expr}) AS _sum"))
    bucket_offsets = bucket_sums.select(
        "_cell",
        (F.sum("_sum").over(_cross_bucket_window()) - F.col("_sum")).alias("_carried"),
        F.sum("_sum").over(Window.partitionBy("_cell.key")).alias("total"),
    )
    running_in_bucket = F.sum(F.expr(weight_expr)).over(
        Window.partitionBy("_cell").orderBy(*order_by)
    )
    joined = df.withColumn("running", running_in_bucket).join(
        bucket_offsets.hint("merge"), "_cell"
    )
    return joined.withColumn("running", F.expr("running + _carried")).drop(
        "_cell", "_carried"
    )


def exact_median(
    value_counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute each key's exact ``median`` from one row per key and distinct value, with its frequency in ``count_col``."""
    cumulative_counts = with_running_total(
        value_counts, keys, [value_col], magnitude_bucket(value_col), count_col
    )
    middle_values = cumulative_counts.filter(
        f"2 * running >= total AND 2 * (running - {count_col}) <= total"
    )
    return middle_values.groupBy(*keys).agg(
        F.expr(f"CAST(sum({value_col}) AS DOUBLE) / count(*) AS median")
    )


def _bucketed(df: DataFrame, keys: Sequence[str], bucket_expr: str) -> DataFrame:
    return df.selectExpr(
        "*",
        f"named_struct('key', struct({', '.join(keys) or 0}), 'bucket', {bucket_expr}) AS _cell",
    )


def _cross_bucket_window() -> Window:
    return Window.partitionBy("_cell.key").orderBy("_cell.bucket")
