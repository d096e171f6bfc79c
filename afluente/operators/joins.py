"""Join helpers that stay parallel when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afluente.stages import materialize_with_counts

_ROWS_PER_SALT = 256
_ROWS_PER_COPY = 16
# Any key outside the 1,000 most frequent holds less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000


def broadcast_if_small(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    Without the hint, Spark shuffles the other side of the join before it learns that this side is small.
    """
    materialized, counts = materialize_with_counts(df, n_rows="true")
    return F.broadcast(materialized) if counts["n_rows"] <= max_rows else materialized


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate ``df`` by ``keys`` for joining back to a table that may be skewed on those keys.

    Spark splits a skewed join across tasks only if it shuffles both sides for that join. The extra
    grouping column stops it from reusing this aggregation's partitioning instead.
    """
    return (
        df.groupBy(*keys, F.hash(*keys).alias("_spread"))
        .agg(*aggregates)
        .drop("_spread")
    )


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join with salting, so a key that is frequent on both sides is distributed across tasks.

    Each key gets a number of salts proportional to its row count in ``right``. Its right rows are split
    across those salts and its left rows are replicated to each. ``right`` is read twice, so it should
    be materialized or cheap to compute.
    """
    salt_counts = right.groupBy(*keys).agg(
        F.expr(f"count(*) DIV {_ROWS_PER_SALT} + 1 AS _n_salts")
    )
    replicated_left = left.join(salt_counts, keys).selectExpr(
        *left.columns, "explode(sequence(0, _n_salts - 1)) AS _salt"
    )
    salted_right = right.join(salt_counts, keys).selectExpr(
        *right.columns, "pmod(xxhash64(*), _n_salts) AS _salt"
    )
    partitioned_left = replicated_left.repartition(
        left.sparkSession.sparkContext.defaultParallelism, *keys, "_salt"
    )
    return partitioned_left.join(salted_right, [*keys, "_salt"]).drop("_salt")


def join_contents(df: DataFrame, contents: DataFrame, key: str) -> DataFrame:
    """Inner-join ``df`` with a table of file contents that is unique on ``key``.

    Spark can broadcast ``df`` if it is small, which avoids shuffling the contents. A single task would
    then produce every output row for a heavily referenced file, so such hot keys are salted and their
    contents replicated across tasks first.
    """
    key_counts = (
        df.filter(F.isnotnull(key))
        .groupBy(key)
        .count()
        .filter(f"count > {_ROWS_PER_SALT}")
    )
    hot_keys = dict(key_counts.orderBy(F.desc("count")).head(_MAX_HOT_KEYS))
    if not hot_keys:
        return df.join(contents, key)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    # A few replicas per core balance the load; more would only slow down the task that creates them.
    n_replicas = [
        min(n_rows // _ROWS_PER_COPY, 8 * n_cores) for n_rows in hot_keys.values()
    ]
    is_hot = F.col(key).isin(*hot_keys)
    n_salts = F.try_element_at(
        F.map_from_arrays(F.lit([*hot_keys]), F.lit(n_replicas)), key
    )
    replicas = contents.filter(is_hot).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    salted = df.filter(is_hot).withColumn("_salt", F.pmod(F.hash(*df.columns), n_salts))
    hot_joined = salted.join(
        replicas.repartition(n_cores, key, "_salt").hint("merge"), [key, "_salt"]
    ).drop("_salt")
    return df.filter(~is_hot).join(contents, key).unionByName(hot_joined)
