"""Per-document Python work inside tasks, on Arrow slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from afluente.llm.corpus import unique_column_name
from afluente.session import ship_package
from afluente.tasks import settle_worker

SLICE_SIZE = 1 << 20


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Cut texts or lists into runs of whole rows with about ``size`` bytes or elements each."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = measure(values).fill_null(0).to_numpy().astype(np.int64)
    run = (np.cumsum(lengths) - lengths) // size
    starts = np.flatnonzero(np.diff(run, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def with_computed_columns(
    table: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    outputs: str,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns ``outputs`` (DDL), which ``compute`` returns for each slice of ``source``.

    Only ``source`` is sent to Python; the other columns wait in the JVM.
    """
    ship_package(table.sparkSession)
    schema = StructType.fromDDL(outputs)
    fields = to_arrow_schema(schema)

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        settle_worker()
        for column in columns:
            for rows in iter_slices(column, size):
                yield pa.record_batch(
                    list(compute(column[rows])), schema=fields
                ).to_struct_array()

    result = unique_column_name(table, "_computed")
    computed = table.withColumn(result, F.arrow_udf(run, schema)(source))
    return computed.withColumns(
        {name: F.col(result)[name] for name in schema.names}
    ).drop(result)


def map_batches(
    table: DataFrame,
    task: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    outputs: str,
) -> DataFrame:
    """Stream each partition through ``task``, which yields the columns ``outputs`` (DDL) in pieces."""
    ship_package(table.sparkSession)
    schema = StructType.fromDDL(outputs)
    fields = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        return (
            pa.record_batch(list(columns), schema=fields) for columns in task(batches)
        )

    return table.mapInArrow(run, schema)


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Move the borders of batches sorted by the number ``key``, so that no run of equal keys is cut."""
    held = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if last_run := keys.searchsorted(keys[-1]):
            yield pa.concat_batches([*held, batch[:last_run]])
            held = []
        held.append(batch[last_run:])
    if held:
        yield pa.concat_batches(held)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` for each pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first always does."""
    heads = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=heads[1:])
    return heads
