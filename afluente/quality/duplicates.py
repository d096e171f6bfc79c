"""Detect duplicate files and deduplicate rows that a merge would double-count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afluente.functions.cells import fields
from afluente.operators.merge import OUTPUT_KEY
from afluente.sources.files import hash_files
from afluente.stages import save_table


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return one row per set of byte-identical files, with the earliest by ``staged_at`` as ``keep_path``."""
    return (
        hash_files(files)
        .groupBy("sha256", F.expr("size AS n_bytes"))
        .agg(
            F.expr("count(*) AS n_files"),
            F.expr("min(struct(staged_at, path)).path AS keep_path"),
        )
        .filter("n_files > 1")
        .selectExpr("*", "n_bytes * (n_files - 1) AS wasted_bytes")
    )


def deduplicate_rows(rows: DataFrame, path: str) -> DataFrame:
    """Write each output's distinct rows to ``path`` and return duplicate statistics per output.

    Rows are duplicates if their non-null cells match, regardless of lineage and column layout. The saved
    table has ``fields``, ``n_copies``, one ``arquivo_origem`` and an ``in_several_files`` flag.
    """
    keyed = rows.select(*OUTPUT_KEY, "arquivo_origem", fields().alias("fields"))
    # Putting a hash first in the grouping key distinguishes most rows without comparing their cells.
    deduplicated = keyed.groupBy(
        F.xxhash64("fields").alias("digest"), *OUTPUT_KEY, "fields"
    ).agg(
        F.expr("count(*) AS n_copies"),
        F.expr("min(arquivo_origem) AS arquivo_origem"),
        F.expr("min(arquivo_origem) != max(arquivo_origem) AS in_several_files"),
    )
    saved = save_table(deduplicated.drop("digest"), path)
    return saved.groupBy(*OUTPUT_KEY).agg(
        F.expr("sum(n_copies) AS n_rows"),
        F.expr("count(*) AS n_distinct"),
        F.expr("count_if(n_copies > 1) AS n_repeated"),
        F.expr("count_if(in_several_files) AS n_cross_file"),
        F.expr("max(n_copies) AS max_copies"),
    )
