"""Shared helpers for corpus operators: document keys, materialization and joins back to full rows.

Operators shuffle narrow rows that identify a document by its ``DOC_KEY``, and join back to the texts
only to apply their results. Everything here uses built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F

from afluente.session import work_folder
from afluente.tasks import get_file_setting_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Composite key that identifies and orders documents. Neither column is ever null.
DOC_KEY = ["doc_rank", "text_hash"]

_MAX_DOC_RANK = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``<data_dir>/documents.parquet``, repartitioning it if it is too small to give every core a split."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    cores = spark.sparkContext.defaultParallelism
    is_small = 4 * table_bytes(docs) < cores * get_file_setting_bytes(
        spark, "maxPartitionBytes"
    )
    return (
        docs.repartition(cores, "doc_id")
        if is_small and len(docs.inputFiles()) < cores
        else docs
    )


def table_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the source files of a DataFrame read directly from storage."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key(*extra_key_cols: str) -> list[Column]:
    """Return the ``DOC_KEY`` column expressions, including any ``extra_key_cols`` in the hash."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_RANK))
    return [
        rank.alias("doc_rank"),
        F.xxhash64(text_or_empty(), *extra_key_cols).alias("text_hash"),
    ]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it for each element of an array."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and other special characters are treated literally."""
    return f"`{name.replace('`', '``')}`"


def non_text_columns(docs: DataFrame) -> list[str]:
    """Return the quoted names of all columns except ``text``."""
    return [quoted(name) for name in docs.columns if name.lower() != "text"]


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def left_join_on_doc_key(
    docs: DataFrame, results: DataFrame, *extra_key_cols: str
) -> DataFrame:
    """Left-join ``docs`` with ``results``, which must have at most one row per ``DOC_KEY``."""
    keyed_docs, results, join_keys = _align_join_keys(docs, results, extra_key_cols)
    return keyed_docs.join(results, join_keys, "left").drop(*join_keys)


def select_documents_by_key(
    docs: DataFrame, selection: DataFrame, *extra_key_cols: str
) -> DataFrame:
    """Return one ``docs`` row per ``selection`` row, matched on ``DOC_KEY``, plus the selection's other columns.

    Rows that share a key are deduplicated deterministically, with a map-side pass before the shuffle.
    """
    keyed_docs, selection, join_keys = _align_join_keys(docs, selection, extra_key_cols)
    row_number_col = unique_column_name(keyed_docs, "_place")
    dedup_window = Window.partitionBy(*join_keys).orderBy(
        F.to_json(F.struct(non_text_columns(keyed_docs)))
    )
    ranked = keyed_docs.withColumn(row_number_col, F.row_number().over(dedup_window))
    return (
        ranked.filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
        .join(selection, join_keys)
        .drop(*join_keys)
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared work folder and read it back.

    The copy survives executor loss and is deleted when the application exits. The shuffle files used
    to produce it are released immediately.
    """
    spark = df.sparkSession
    folder = work_folder(spark, label)
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(folder, compression="zstd")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: str
) -> tuple[DataFrame, Row]:
    """Materialize ``df`` and compute the SQL aggregates in ``metrics`` in the same pass.

    Retried tasks may be counted twice, so use the metrics for sizing and emptiness checks, not for results.
    """
    observation = Observation()
    metric_cols = [F.expr(aggregate).alias(name) for name, aggregate in metrics.items()]
    return materialize(df.observe(observation, *metric_cols), label), Row(
        **observation.get
    )


def _align_join_keys(
    docs: DataFrame, other: DataFrame, extra_key_cols: tuple[str, ...]
) -> tuple[DataFrame, DataFrame, list[str]]:
    join_keys = [unique_column_name(docs, f"_{name}") for name in DOC_KEY]
    overwritten_cols = [name for name in other.columns if name not in DOC_KEY]
    keyed_docs = docs.withColumns(
        dict(zip(join_keys, document_key(*extra_key_cols), strict=True))
    ).drop(*overwritten_cols)
    return (
        keyed_docs,
        other.withColumnsRenamed(dict(zip(DOC_KEY, join_keys, strict=True))),
        join_keys,
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
