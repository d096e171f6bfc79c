"""Profile the data columns of merged tables, either exactly or with sketches.

The functions take a file table with ``dataset`` and ``merge_slug``: ``GroupOutputs.files`` for written
tables, or ``build_data_file_table`` for staged files that have not been merged yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from afluente.operators.merge import OUTPUT_KEY, is_data_column
from afluente.sources.tabular import scan_columns

COLUMN_KEY = [*OUTPUT_KEY, "column_name"]

# 2^14 registers: a standard error of 0.8% in at most 16 KiB per column.
_SKETCH_BITS = 14


def scan_data_columns(files: DataFrame) -> DataFrame:
    """Run ``scan_columns``, excluding lineage columns and files with no rows, as a merge does."""
    return scan_columns(files, is_data_column).filter("n_rows > 0")


def profile_columns(files: DataFrame) -> DataFrame:
    """Compute the exact null count, distinct count, range and most frequent value of every column.

    Values are pre-aggregated and the shuffle is keyed by value, so no column or value becomes a hot key.
    """
    partial_counts = scan_data_columns(files).selectExpr(
        *COLUMN_KEY,
        "IF(column_name IS NULL, n_rows, 0) AS n_rows",
        "inline_outer(arrays_zip(values, counts)) AS (value, copies)",
    )
    counts = partial_counts.groupBy(*COLUMN_KEY, "value").agg(
        F.expr("sum(copies) AS copies"), F.expr("sum(n_rows) AS n_rows")
    )
    profiles = counts.groupBy(*COLUMN_KEY).agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("nvl(sum(copies), 0) AS n_values"),
        F.expr("count(value) AS n_distinct"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
        F.expr("max(length(value)) AS max_length"),
        F.expr("min(struct(-nvl(copies, 0), value)).value AS top_value"),
        F.expr("nvl(max(copies), 0) AS top_count"),
    )
    return (
        profiles.withColumn(
            "n_rows", F.sum("n_rows").over(Window.partitionBy(*OUTPUT_KEY))
        )
        .filter("column_name IS NOT NULL")
        .withColumn("n_values", F.expr("n_rows - n_values"))
        .withColumnRenamed("n_values", "n_null")
    )


def sketch_columns(files: DataFrame) -> DataFrame:
    """Return the exact ``n_values`` and a bounded-size HyperLogLog ``sketch`` for each non-empty column."""
    partial_counts = scan_data_columns(files).selectExpr(
        *COLUMN_KEY, "inline(arrays_zip(values, counts)) AS (value, copies)"
    )
    return partial_counts.groupBy(*COLUMN_KEY).agg(
        F.expr("sum(copies) AS n_values"),
        F.expr(f"hll_sketch_agg(xxhash64(value), {_SKETCH_BITS}) AS sketch"),
    )


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate ``approx_distinct`` per column from the ``sketch_columns`` output of one or more runs."""
    return sketches.groupBy(*COLUMN_KEY).agg(
        F.expr("sum(n_values) AS n_values"),
        F.expr(
            "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(n_values)) AS approx_distinct"
        ),
    )
