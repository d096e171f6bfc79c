"""Fact tables and indicators for hospital stays and their billed items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afluente.operators.joins import broadcast_if_small
from afluente.operators.ordered import get_latest_records
from afluente.stages import run_concurrently, save_table

UNKNOWN = "unknown"


def get_latest_stays(stays: DataFrame) -> DataFrame:
    """Return the most recently published record for each stay."""
    return get_latest_records(stays, ["stay_id"], "published_at")


def with_billed_amount(stays: DataFrame, items: DataFrame) -> DataFrame:
    """Return the latest stays with their total billed ``amount``, defaulting to 0."""
    amounts = items.groupBy("stay_id").agg(F.expr("sum(amount) AS amount"))
    return (
        get_latest_stays(stays)
        .join(amounts, "stay_id", "left")
        .withColumn("amount", F.expr("nvl(amount, 0)"))
    )


def build_stay_facts(stays: DataFrame, items: DataFrame) -> DataFrame:
    """Build one row per stay with item counts, totals and the most expensive procedure.

    Items are aggregated by procedure and then by stay before the join, so a stay with a very large
    number of items does not skew the join on ``stay_id``.
    """
    procedure_totals = (
        items.filter("stay_id IS NOT NULL")
        .groupBy("stay_id", "table_code", "procedure_code")
        .agg(
            F.expr("count(*) AS n_items"),
            F.expr("sum(amount) AS amount"),
            F.expr("sum(paid) AS paid"),
        )
        .selectExpr(
            "*", "table_code IS NOT NULL AND procedure_code IS NOT NULL AS coded"
        )
    )
    stay_totals = procedure_totals.groupBy("stay_id").agg(
        F.expr("sum(n_items) AS n_items"),
        F.expr("count_if(coded) AS n_procedures"),
        F.expr("sum(amount) AS amount"),
        F.expr("sum(paid) AS paid"),
        F.expr(
            "min(struct(-amount, table_code, procedure_code)) FILTER (WHERE coded AND amount IS NOT NULL) AS main"
        ),
    )
    return (
        get_latest_stays(stays)
        .join(stay_totals, "stay_id", "left")
        .selectExpr(
            "stay_id",
            "operator_id",
            "state",
            "admitted_on",
            "days",
            "nvl(n_items, 0) AS n_items",
            "nvl(n_procedures, 0) AS n_procedures",
            "CAST(nvl(amount, 0) AS DECIMAL(22, 2)) AS amount",
            "CAST(nvl(paid, 0) AS DECIMAL(22, 2)) AS paid",
            "main.table_code AS main_table",
            "main.procedure_code AS main_procedure",
        )
    )


def orphan_items(stays: DataFrame, items: DataFrame) -> DataFrame:
    """Return items with a null or unmatched ``stay_id``. An id-only anti-join first finds the few orphan ids."""
    billed_ids, known_ids = (df.select("stay_id").distinct() for df in (items, stays))
    orphan_ids = broadcast_if_small(billed_ids.join(known_ids, "stay_id", "left_anti"))
    return items.join(
        orphan_ids.selectExpr("stay_id AS unknown_id"),
        F.expr("stay_id <=> unknown_id"),
        "left_semi",
    )


def write_stay_facts(stays: DataFrame, items: DataFrame, output_dir: str) -> DataFrame:
    """Write ``facts``, partitioned by admission month, and ``orphan_items`` under ``output_dir``."""
    facts = build_stay_facts(stays, items).withColumn(
        "admission_month", F.expr("trunc(admitted_on, 'month')")
    )
    saved_facts, _ = run_concurrently(
        stays.sparkSession,
        lambda: save_table(
            facts.hint("rebalance", "admission_month"),
            f"{output_dir}/facts",
            ["admission_month"],
        ),
        lambda: save_table(orphan_items(stays, items), f"{output_dir}/orphan_items"),
    )
    return saved_facts.drop("admission_month")


def profile_demographics(stays: DataFrame) -> DataFrame:
    """Roll up stay counts, urgent stay counts and length of stay by year, state, age band and sex.

    ``level`` is the number of dimensions a row is grouped by. The median is exact: it is computed
    from a histogram of stay lengths, which remains small regardless of the number of stays.
    """
    dimensions = {
        "year": "string(year(admitted_on))",
        "state": "state",
        "age_band": "age_band",
        "sex": "upper(sex)",
    }
    normalized = get_latest_stays(stays).selectExpr(
        *(
            f"nvl(nullif(trim({expr}), ''), '{UNKNOWN}') AS {name}"
            for name, expr in dimensions.items()
        ),
        "IF(days >= 0, days, NULL) AS days",
        "urgent",
    )
    histogram = normalized.groupBy(*dimensions, "days").agg(
        F.expr("count(*) AS n"), F.expr("count_if(urgent) AS n_urgent")
    )
    return (
        histogram.rollup(*dimensions)
        .agg(
            F.expr(f"{len(dimensions)} - bit_count(grouping_id()) AS level"),
            F.expr("sum(n) AS n_stays"),
            F.expr("sum(n_urgent) AS n_urgent"),
            F.expr("sum(days * n) / sum(IF(days IS NULL, NULL, n)) AS mean_days"),
            F.expr("percentile(days, 0.5, n) AS median_days"),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )
