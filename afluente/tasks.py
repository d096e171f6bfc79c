"""Run per-file work (a request, an archive, a byte range) inside Spark tasks.

A DataFrame of file references is tiny compared with the files themselves, so Spark's sizing by
shuffle bytes would put all of the work in one task. These helpers size and balance partitions by
the size of the referenced data instead, using the same settings as Spark's file sources.
"""

from __future__ import annotations

import gc
import math
import re
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, closing, nullcontext
from functools import cache, partial
from itertools import batched, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from afluente.session import ship_package

# Estimated cost of opening a file, expressed as the bytes that could be parsed in the same time.
FILE_COST_BYTES = 32 << 10

_BATCH_ROWS = 4_096
_BATCH_BYTES = 1 << 20
_LIST_ITEM_BYTES = 64
_CHUNK_BYTES = 1 << 20
_INPUT_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_INPUT_BATCH_BYTES = 2 << 20


def target_task_bytes(spark: SparkSession, n_bytes: int) -> int:
    """Return the bytes per task that spread ``n_bytes`` across all cores without creating oversized tasks."""
    cores = spark.sparkContext.defaultParallelism
    max_partition_bytes = get_file_setting_bytes(spark, "maxPartitionBytes")
    tasks_per_core = max(math.ceil(n_bytes / (cores * max_partition_bytes)), 1)
    bytes_per_task = math.ceil(n_bytes / (cores * tasks_per_core))
    return min(
        max_partition_bytes,
        max(get_file_setting_bytes(spark, "openCostInBytes"), bytes_per_task, 1),
    )


def max_unsplit_file_bytes(spark: SparkSession, n_bytes: int) -> int:
    """Return the largest file size that a job over ``n_bytes`` should process in a single task.

    Finding split points takes an extra pass over the file, which is only worthwhile if it would be a straggler.
    """
    max_partition_bytes = get_file_setting_bytes(spark, "maxPartitionBytes")
    return max(
        max_partition_bytes // 8,
        min(
            4 * max_partition_bytes,
            3 * n_bytes // (2 * spark.sparkContext.defaultParallelism),
        ),
    )


def repartition_by_cost(
    df: DataFrame, cost_expr: str, n_rows: int, total_cost: int
) -> DataFrame:
    """Repartition ``df`` round-robin in descending order of ``cost_expr``, a SQL expression in bytes."""
    spark = df.sparkSession
    # Row costs vary, so a few tasks per core balance the load better than one.
    n_tasks_by_cost = math.ceil(total_cost / target_task_bytes(spark, total_cost // 3))
    n_tasks = max(
        1, min(n_rows, spark.sparkContext.defaultParallelism), n_tasks_by_cost
    )
    # Sort by every column so that partition assignment is deterministic across task retries.
    sorted_df = df.selectExpr("*", f"-({cost_expr}) AS _order").sortWithinPartitions(
        "_order", *df.columns
    )
    # Assign rows round-robin, starting from a different offset in each input partition.
    partition_expr = f"int(pmod(monotonically_increasing_id() + spark_partition_id() * 7919L, {n_tasks}))"
    return (
        sorted_df.selectExpr("*", f"{partition_expr} AS _task")
        .repartitionById(n_tasks, "_task")
        .drop("_order", "_task")
    )


def ensure_parallelism(
    df: DataFrame, *keys: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` by ``keys`` only if it, or its source ``scan``, has too few partitions for the cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = (df if scan is None else scan).rdd.getNumPartitions()
    return df if 4 * n_partitions >= 3 * cores else df.repartition(cores, *keys)


def flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[dict]],
    input_cols: Sequence[str],
    output_ddl: str,
    *,
    drop: Sequence[str] = ("content",),
    resource: Callable[[], AbstractContextManager] | None = None,
    piecewise: str | None = None,
) -> DataFrame:
    """Call ``func`` on each row, with ``input_cols`` as keyword arguments, and emit one row per yielded dict.

    Each output row has the input columns except ``drop``, followed by the ``output_ddl`` columns, which
    replace input columns of the same name. Keys missing from a dict become null, and a list value
    may be an Arrow array. ``resource`` is entered once per partition and passed as ``func``'s first argument.

    ``piecewise`` names a binary input column in ``drop`` whose large values are spilled to disk. ``func``
    receives a large value as the ``Path`` of a local file, valid only for that call, and a small one as bytes.
    """
    _prepare_workers(df.sparkSession)
    output_schema = _parse_schema(output_ddl)
    passthrough_fields = [
        field for field in df.schema if field.name not in {*drop, *output_schema.names}
    ]
    passthrough_cols = [field.name for field in passthrough_fields]
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        settle_worker()
        with resource() if resource else nullcontext() as handle, closing(
            _ChunkAssembler()
        ) as assembler:
            bound_func = partial(func, handle) if resource else func
            for batch in batches:
                rows = enumerate(_batch_to_dicts(batch.select(input_cols)))
                if piecewise:
                    rows = assembler.whole_rows(
                        rows, piecewise, batch["_continues"].to_pylist()
                    )
                results = (
                    (index, result)
                    for index, row in rows
                    for result in bound_func(**row)
                )
                for result_batch in _batch_results(results):
                    yield _build_record_batch(
                        batch.select(passthrough_cols), arrow_schema, result_batch
                    )

    required_cols = [
        name for name in df.columns if name in {*passthrough_cols, *input_cols}
    ]
    pruned_df = (
        df if len(required_cols) == len(df.columns) else df.select(required_cols)
    )
    input_df = _split_into_chunks(pruned_df, piecewise) if piecewise else pruned_df
    return input_df.mapInArrow(
        process_partition, StructType(passthrough_fields + output_schema.fields)
    )


def map_runs(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[dict, Iterator[dict]], dict],
    output_ddl: str,
) -> DataFrame:
    """Stream each group of consecutive rows with equal ``keys`` through ``func(key, rows)``.

    Returns one row per group: the keys followed by the ``output_ddl`` columns that ``func`` returns.
    """
    _prepare_workers(df.sparkSession)
    schema = StructType(
        [df.schema[name] for name in keys] + _parse_schema(output_ddl).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        settle_worker()
        rows = (row for batch in batches for row in _batch_to_dicts(batch))
        groups = groupby(rows, lambda row: {name: row[name] for name in keys})
        for results in batched(
            (key | func(key, group_rows) for key, group_rows in groups), _BATCH_ROWS
        ):
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def get_file_setting_bytes(spark: SparkSession, name: str) -> int:
    """Return the value of ``spark.sql.files.<name>`` in bytes."""
    setting = spark.conf.get(f"spark.sql.files.{name}").strip().lower()
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", setting).groups()
    return int(number) << 10 * " kmgtp".index(unit)


@cache
def settle_worker() -> None:
    """Exclude imported libraries from the full garbage collection that a worker runs after each task."""
    gc.freeze()


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the workers and cap the Arrow batch size, unless the session already sets a limit.

    A worker holds several copies of each batch, and rows with file contents reach Spark's 64 MB default.
    """
    ship_package(spark)
    if spark.conf.get(_INPUT_BATCH_SETTING, None) is None:
        spark.conf.set(_INPUT_BATCH_SETTING, _INPUT_BATCH_BYTES)


def _split_into_chunks(df: DataFrame, col_name: str) -> DataFrame:
    """Explode each ``col_name`` value into consecutive chunk rows, with ``_continues`` true on all but the last."""
    offsets_expr = f"sequence(1, greatest(length(whole), 1), {_CHUNK_BYTES})"
    # The outer lambda reads the value from its row once; the inner one alone would copy it for every chunk.
    chunks_expr = f"transform(array({col_name}), whole -> transform({offsets_expr}, at -> substring(whole, at, {_CHUNK_BYTES})))[0]"
    with_last_index = df.selectExpr(
        "*", f"(nvl(length({col_name}), 0) - 1) DIV {_CHUNK_BYTES} AS _last"
    )
    exploded_df = with_last_index.selectExpr(
        f"* EXCEPT ({col_name})", f"posexplode({chunks_expr}) AS (_piece, {col_name})"
    )
    return exploded_df.selectExpr(
        "* EXCEPT (_piece, _last)", "_piece < _last AS _continues"
    )


class _ChunkAssembler:
    """Reassemble chunks from ``_split_into_chunks`` into a temporary file, across the batches of one task."""

    def __init__(self):
        self._file = None

    def whole_rows(
        self,
        rows: Iterable[tuple[int, dict]],
        col_name: str,
        has_more_chunks: list[bool],
    ) -> Iterator[tuple[int, dict]]:
        for index, row in rows:
            if self._file is None and not has_more_chunks[index]:
                yield index, row
                continue
            self._file = self._file or tempfile.NamedTemporaryFile(prefix="afluente-")
            self._file.write(row[col_name])
            if not has_more_chunks[index]:
                self._file.flush()
                yield index, row | {col_name: Path(self._file.name)}
                self.close()

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
            self._file = None


@cache
def _parse_schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def _batch_to_dicts(batch: pa.RecordBatch) -> Iterator[dict]:
    # Converting strings through NumPy is several times faster than converting one Arrow scalar at a time.
    columns = [
        (
            column.to_numpy(zero_copy_only=False)
            if column.type in (pa.string(), pa.binary())
            else column.to_pylist()
        )
        for column in batch.columns
    ]
    names = batch.schema.names
    return (
        dict(zip(names, values, strict=True)) for values in zip(*columns, strict=True)
    )


def _batch_results(
    results: Iterable[tuple[int, dict]],
) -> Iterator[list[tuple[int, dict]]]:
    batch, n_bytes = [], 0
    for index, result in results:
        batch.append((index, result))
        n_bytes += sum(map(_estimate_size, result.values()))
        if len(batch) >= _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def _estimate_size(value: object) -> int:
    if isinstance(value, (str, bytes)):
        return len(value)
    if isinstance(value, list):
        return len(value) * _LIST_ITEM_BYTES
    return value.get_total_buffer_size() if isinstance(value, pa.Array) else 0


def _build_record_batch(
    passthrough: pa.RecordBatch,
    output_schema: pa.Schema,
    results: list[tuple[int, dict]],
) -> pa.RecordBatch:
    indices = pa.array([index for index, _ in results], pa.int32())
    columns = [column.take(indices) for column in passthrough.columns]
    for name, data_type in zip(output_schema.names, output_schema.types, strict=True):
        columns.append(
            _build_arrow_array([result.get(name) for _, result in results], data_type)
        )
    return pa.RecordBatch.from_arrays(
        columns, names=passthrough.schema.names + output_schema.names
    )


def _build_arrow_array(values: list, data_type: pa.DataType) -> pa.Array:
    arrays = []
    for is_arrow, group in groupby(values, lambda value: isinstance(value, pa.Array)):
        if is_arrow:
            arrays += [
                pa.ListArray.from_arrays(
                    np.array([0, len(items)], np.int32), items, data_type
                )
                for items in group
            ]
        else:
            arrays.append(pa.array(list(group), data_type))
    return arrays[0] if len(arrays) == 1 else pa.concat_arrays(arrays)
