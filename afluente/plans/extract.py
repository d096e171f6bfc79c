"""Attribute loaded rows to health-plan operators and store them clustered by operator."""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afluente import storage
from afluente.functions.cells import LINEAGE_COLUMNS, get_cell
from afluente.operators.merge import OUTPUT_KEY
from afluente.session import scratch_folder
from afluente.stages import load_or_build_stage_with_metrics, read_table, save_table
from afluente.tasks import target_task_bytes

# Operator, plan and event ID columns in the published source files.
OPERATOR_COLUMN = "id_operadora"
PLAN_COLUMN = "id_plano"
EVENT_COLUMN = "id_evento"

_ROW_COLUMNS = [*OUTPUT_KEY, *LINEAGE_COLUMNS, "names", "cells"]
# Estimated in-memory row size: the text plus per-value offsets and padding.
_ROW_BYTES_EXPR = f"octet_length(concat_ws('', {', '.join(_ROW_COLUMNS)})) + 24L * nvl(array_size(cells), 0) + 128"
_STORED_SCHEMA = """operator_id long, dataset string, merge_slug string, arquivo_origem string, grupo_mescla string,
    names array<string>, cells array<string>, link string"""


class OperatorStore:
    """Rows from all datasets, sorted by operator so that single-operator reads benefit from data skipping.

    ``link`` records how a row's operator was resolved: ``direct`` from its own operator ID, or via its
    ``plan`` or ``event``. Rows without an operator are stored in the ``none`` partition.
    """

    def __init__(self, spark: SparkSession, folder: str | os.PathLike):
        self.spark = spark
        self.folder = storage.qualify(folder)

    def rows(self) -> DataFrame:
        """Return all rows with their ``operator_id``, ``link``, output key, lineage, ``names`` and ``cells``."""
        return read_table(self.spark, f"{self.folder}/rows", _STORED_SCHEMA)

    def rows_of(
        self,
        operator_id: int | None,
        dataset: str | None = None,
        merge_slug: str | None = None,
    ) -> DataFrame:
        """Return one operator's rows (unmatched rows for ``None``), optionally filtered by dataset or output."""
        df = self.rows().filter(
            "link = 'none'"
            if operator_id is None
            else F.col("operator_id") == operator_id
        )
        for name, value in zip(OUTPUT_KEY, (dataset, merge_slug), strict=True):
            df = df if value is None else df.filter(F.col(name) == value)
        return df

    def plan_owners(self) -> DataFrame:
        """Return the ``owner`` of each ``plan_id`` that appears with exactly one operator."""
        return read_table(self.spark, f"{self.folder}/plan_owners")


def extract_by_operator(rows: DataFrame, folder: str | os.PathLike) -> OperatorStore:
    """Write ``rows`` (the result of ``Load.rows``) to a new ``folder``, clustered by operator.

    A row without an operator ID falls back to its plan's owner, then to the only operator associated
    with its dataset and event. Both lookup tables have unique keys, so the joins cannot duplicate rows.

    Lookups use only the ID columns. Full rows are shuffled only on unique keys, with the partition count
    derived from their size, so large loads, hot keys and null IDs do not cause oversized or skewed tasks.
    """
    spark = rows.sparkSession
    store = OperatorStore(rows.sparkSession, folder)
    id_columns = {
        "named": _parse_long(OPERATOR_COLUMN),
        "plan_id": _parse_long(PLAN_COLUMN),
        "event_id": _parse_long(EVENT_COLUMN),
    }
    rows_with_ids = rows.select(*_ROW_COLUMNS).withColumns(
        id_columns | {"row_id": F.monotonically_increasing_id()}
    )
    with scratch_folder(spark, "extract") as scratch_dir:
        # Materialize to parse the files once and keep row IDs stable; each lookup then reads only the ID columns.
        parsed, metrics = load_or_build_stage_with_metrics(
            spark,
            f"{scratch_dir}/parsed",
            lambda: rows_with_ids,
            size=f"nvl(sum({_ROW_BYTES_EXPR}), 1)",
        )
        plan_owners = save_table(
            _unique_value_by_key(parsed, ["plan_id"], F.col("named"), "owner"),
            f"{store.folder}/plan_owners",
        )
        # Spark would size tasks by compressed bytes, far below the in-memory size of rows that repeat their header.
        n_tasks = math.ceil(metrics.size / target_task_bytes(spark, metrics.size))
        joined = parsed.repartition(n_tasks, "row_id")
        for matches in _infer_operators(parsed, plan_owners, scratch_dir):
            joined = joined.join(
                matches.repartition(n_tasks, "row_id").hint("merge"), "row_id", "left"
            )
        linked = joined.selectExpr(
            "coalesce(named, owner, of_event) AS operator_id",
            *_ROW_COLUMNS,
            """CASE WHEN named IS NOT NULL THEN 'direct' WHEN owner IS NOT NULL THEN 'plan'
                WHEN of_event IS NOT NULL THEN 'event' ELSE 'none' END AS link""",
            "row_id",
        )
        # Including row_id lets range partitioning split a skewed operator across partitions.
        sort_keys = ["link", "operator_id", *OUTPUT_KEY, "row_id"]
        sorted_df = linked.repartitionByRange(n_tasks, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
        save_table(
            sorted_df.drop("row_id"), f"{store.folder}/rows", partition_by=["link"]
        )
    return store


def _infer_operators(
    parsed: DataFrame, plan_owners: DataFrame, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return plan (``owner``) and event (``of_event``) matches by ``row_id`` for rows without an operator ID."""
    event_key = ["dataset", "event_id"]
    missing_operator = parsed.filter("named IS NULL").select(
        "row_id", "plan_id", *event_key
    )
    plan_matches = save_table(
        missing_operator.join(plan_owners, "plan_id"), f"{scratch_dir}/owned"
    )
    known_operators = plan_matches.select(*event_key, "owner").union(
        parsed.filter("named IS NOT NULL").select(*event_key, "named")
    )
    event_operators = save_table(
        _unique_value_by_key(known_operators, event_key, F.col("owner"), "of_event"),
        f"{scratch_dir}/events",
    )
    return plan_matches.select("row_id", "owner"), missing_operator.join(
        event_operators, event_key
    ).select("row_id", "of_event")


def _parse_long(column: str) -> Column:
    return F.regexp_substr(F.trim(get_cell(column)), F.lit(r"\A[0-9]{1,18}\z")).cast(
        "long"
    )


def _unique_value_by_key(
    df: DataFrame, keys: list[str], value: Column, alias: str
) -> DataFrame:
    """Return the non-null ``keys`` that have exactly one distinct non-null ``value``, with that value as ``alias``."""
    min_max = (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.min(value).alias(alias), F.max(value).alias("_greatest"))
    )
    return min_max.filter(f"{alias} = _greatest").drop("_greatest")
