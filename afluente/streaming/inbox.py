"""Stream Parquet files from an inbox (landing) folder, and backfill tables through it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from afluente import storage


def read_inbox(
    spark: SparkSession,
    inbox: str,
    schema: StructType | str,
    max_batch_bytes: int = 1 << 40,
) -> DataFrame:
    """Stream the files that arrive in ``inbox``, with a soft limit of ``max_batch_bytes`` per micro-batch."""
    storage.create_folder(inbox)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(inbox)
    )


def foreach_batch(
    stream: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that passes new or updated rows to ``process_batch`` and checkpoints under ``folder``."""
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/_stream"
    )
    return writer.foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Start the query from its checkpoint, process all available data, and wait for it to stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def split_into_batches(
    df: DataFrame, by: Sequence[str], n_batches: int = 3
) -> list[DataFrame]:
    """Hash-partition ``df`` into batches of similar size, keeping rows with the same ``by`` key together.

    Batches are not ordered by event time, so they also contain late-arriving rows.
    """
    bucket = F.pmod(F.xxhash64(*by), F.lit(n_batches))
    return [df.filter(bucket == index) for index in range(n_batches)]


def backfill(
    batches: Iterable[DataFrame], inbox: str, writer: DataStreamWriter
) -> None:
    """Append each batch to ``inbox``, restarting the query and running it to completion after each one."""
    for batch in batches:
        batch.write.mode("append").parquet(inbox)
        run_available_now(writer)
