"""Persist intermediate results.

Downloading, extracting and renaming have side effects, so a lazy plan must not re-execute them on
every action. The output of each such step is written to shared storage once. It then survives
executor loss, and an interrupted job resumes from the first stage that has not been saved.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from afluente import storage
from afluente.functions.text import safe_segment
from afluente.session import get_shared_folder, generate_unique_name

# Long steps are saved in batches (waves) to limit rework after a restart. Each batch rereads the step's input.
MAX_WAVES = 16

_MAX_CONCURRENT_ACTIONS = 8

# Up to these thresholds, processing a table in a single task is faster than setting up a shuffle.
_TINY_ROWS = 20_000
_TINY_VALUE_BYTES = 4 << 20
_TINY_FILE_BYTES = 256 << 10


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` and truncate its lineage with a reliable checkpoint."""
    return materialize_with_counts(df)[0]


def materialize_with_counts(
    df: DataFrame, **conditions: str
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``df`` and count the rows matching each SQL condition in the same pass."""
    get_shared_folder(df.sparkSession)
    observation = Observation()
    count_exprs = [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    size_exprs = F.count("*").alias("all_rows"), F.sum(_estimate_value_bytes(df)).alias(
        "all_bytes"
    )
    checkpointed_df = df.observe(observation, *size_exprs, *count_exprs).checkpoint()
    metrics = observation.get
    n_rows = metrics.pop("all_rows")
    n_bytes = metrics.pop("all_bytes") or 0
    return (
        checkpointed_df.coalesce(1)
        if n_rows <= _TINY_ROWS and n_bytes <= _TINY_VALUE_BYTES
        else checkpointed_df
    ), metrics


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table, coalescing very small tables to a single partition to avoid shuffles."""
    df = (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    return (
        df.coalesce(1) if storage.is_within_size_limit(path, _TINY_FILE_BYTES) else df
    )


def save_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), *, retry: bool = False
) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and read it back with the same columns and types.

    Fails if the path exists. ``retry`` first moves the previous attempt's output to a backup, and
    must only be used when a job is retrying its own write to a table it owns.
    """
    if retry:
        move_to_backup(df.sparkSession, path)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    saved_df = read_table(df.sparkSession, path, df.schema)
    return saved_df.select(df.columns) if partition_by else saved_df


def save_partitioned(
    df: DataFrame, path: str, by: Sequence[str], *, retry: bool = False
) -> DataFrame:
    """Like ``save_table``, but partition by the string columns in ``by``, which may hold arbitrary text.

    Partition columns are named ``<column>_dir`` and equal the source column unless its value needs sanitizing.
    """
    partition_columns = {f"{name}_dir": safe_segment(name) for name in by}
    return save_table(
        df.withColumns(partition_columns), path, list(partition_columns), retry=retry
    ).drop(*partition_columns)


def move_to_backup(spark: SparkSession, path: str) -> None:
    """Rename ``path``, if it exists, to ``_replaced_<time>_<name>``, which Spark's readers ignore."""
    folder, name = posixpath.split(storage.qualify(path))
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    source, target = (
        hadoop_path(posixpath.join(folder, basename))
        for basename in (name, f"_replaced_{generate_unique_name()}_{name}")
    )
    filesystem = source.getFileSystem(spark._jsc.hadoopConfiguration())
    if filesystem.exists(source) and not filesystem.rename(source, target):
        raise OSError(f"cannot rename {path}")


def is_saved(path: str) -> bool:
    """Return whether a ``save_table`` write to ``path`` completed successfully."""
    return storage.is_file(f"{path}/_SUCCESS")


def load_or_build_stage(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load the table at ``path``, building and saving it first if no earlier attempt completed."""
    return (
        read_table(spark, path)
        if is_saved(path)
        else save_table(build(), path, retry=True)
    )


def load_or_build_stage_with_metrics(
    spark: SparkSession, path: str, build: Callable[[], DataFrame], **aggregates: str
) -> tuple[DataFrame, Row]:
    """Like ``load_or_build_stage``, but also return SQL aggregates, observed during the write for a new stage."""
    metric_exprs = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    if is_saved(path):
        saved_df = read_table(spark, path)
        return saved_df, saved_df.select(metric_exprs).first()
    observation = Observation()
    saved_df = save_table(build().observe(observation, *metric_exprs), path, retry=True)
    metrics = observation.get
    return saved_df, Row(**{name: metrics[name] for name in aggregates})


def require_same_input(input_df: DataFrame, path: str, job_name: str) -> None:
    """Raise ``ValueError`` if a resumed job's input rows differ from its first stage, saved at ``path``."""
    if not is_saved(path):
        return
    saved_df = read_table(input_df.sparkSession, path).select(input_df.columns)
    combined_df = input_df.selectExpr("*", "1 AS _copies").union(
        saved_df.selectExpr("*", "-1")
    )
    if (
        not combined_df.groupBy(input_df.columns)
        .agg(F.expr("sum(_copies) AS _copies"))
        .filter("_copies != 0")
        .isEmpty()
    ):
        raise ValueError(
            f"{job_name!r} was started with different input; choose another name"
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _estimate_value_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of each row's variable-length values."""
    variable_length_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    names = [
        field.name.replace("`", "``")
        for field in df.schema
        if isinstance(field.dataType, variable_length_types)
    ]
    return F.expr(
        " + ".join(
            ["0L", *(f"nvl(octet_length(string(`{name}`)), 0)" for name in names)]
        )
    )
