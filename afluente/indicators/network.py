"""Provider network indicators over time.

A link is active from ``linked_on`` (inclusive) to ``unlinked_on`` (exclusive); a null date is unbounded.
To avoid a range join with the query dates, links are converted to +1/-1 deltas and aggregated per day,
so even the largest health plan has at most one row per calendar day before a window function runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from afluente.indicators.stays import UNKNOWN, get_latest_stays
from afluente.operators.joins import aggregate_for_skew_join
from afluente.stages import materialize


def network_by_month(
    links: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count active, entering and leaving providers in each operator's network on the first day of each month.

    Returns one row per operator, state, provider type and month in which any of the three counts is positive.
    A provider linked to multiple plans is counted once.
    """
    group_keys = ["operator_id", "state", "provider_type"]
    base_month = f"add_months(DATE '{first_month:%Y-%m}-01', -1)"
    end_index = (
        (last_month.year - first_month.year) * 12
        + last_month.month
        - first_month.month
        + 2
    )

    def month_index_expr(date_col: str, null_index: int) -> str:
        """Build SQL for the index of the first month starting on or after ``date_col``; 0 is ``base_month``."""
        index_expr = f"int(months_between(trunc({date_col}, 'month'), {base_month})) + int(day({date_col}) > 1)"
        return f"greatest(0, least({end_index}, nvl({index_expr}, {null_index}))) AS {date_col}"

    link_intervals = (
        links.dropna(subset=["operator_id", "provider_id"])
        .fillna(UNKNOWN, ["state", "provider_type"])
        .selectExpr(
            *group_keys,
            "provider_id",
            month_index_expr("linked_on", 0),
            month_index_expr("unlinked_on", end_index),
        )
    )
    changes = _membership_deltas(link_intervals, [*group_keys, "provider_id"]).groupBy(
        *group_keys, "day"
    )
    changes = changes.agg(
        F.expr("count_if(step > 0) AS n_in"), F.expr("count_if(step < 0) AS n_out")
    )
    window = Window.partitionBy(*group_keys).orderBy("day")
    size_intervals = changes.withColumns(
        {
            "n_providers": F.sum(F.expr("n_in - n_out")).over(window),
            "next_move": F.lead("day", 1, end_index + 1).over(window),
        }
    )
    return (
        size_intervals.selectExpr(
            "*",
            "explode(sequence(day, IF(n_providers > 0, next_move - 1, day))) AS month",
        )
        .filter(f"month > 0 AND month < {end_index}")
        .selectExpr(
            *group_keys,
            f"add_months({base_month}, month) AS ref_month",
            "n_providers",
            "IF(month = day, n_in, 0) AS n_entered",
            "IF(month = day, n_out, 0) AS n_left",
        )
    )


def with_network_size(operator_months: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_providers``, the network size of each ``operator_id`` as of ``ref_month``."""
    provider_keys = ["operator_id", "provider_id"]
    deltas = _membership_deltas(links.dropna(subset=provider_keys), provider_keys)
    network_sizes = _with_cumulative_sum_as_of(
        operator_months.selectExpr("*", "ref_month AS day"), deltas, ["operator_id"]
    )
    return network_sizes.withColumnRenamed("level", "n_providers").drop("day")


def coverage_by_city(stays: DataFrame, links: DataFrame) -> DataFrame:
    """Count, per city, the stays whose plan had a provider in that city, and in that state, on admission."""
    city_keys = ["plan_id", "state", "city_code"]
    # A null area represents the whole state, so city and state coverage are computed in one pass.
    area_expr = "explode(array_distinct(array(city_code, NULL))) AS area"
    admissions = (
        get_latest_stays(stays)
        .dropna(subset=[*city_keys, "admitted_on"])
        .groupBy(*city_keys, F.expr("admitted_on AS day"))
        .count()
        .selectExpr("*", area_expr)
    )
    area_keys = ["plan_id", "state", "area"]
    deltas = _link_deltas(
        links.dropna(subset=["plan_id", "state", "provider_id"]).selectExpr(
            "*", area_expr
        ),
        area_keys,
    )
    by_city = _with_cumulative_sum_as_of(admissions, deltas, area_keys).groupBy(
        "state", "city_code"
    )
    return by_city.agg(
        F.expr("sum(IF(area IS NULL, count, 0)) AS n_stays"),
        F.expr("sum(IF(area IS NOT NULL AND level > 0, count, 0)) AS n_in_city"),
        F.expr("sum(IF(area IS NULL AND level > 0, count, 0)) AS n_in_state"),
    ).selectExpr("*", "n_in_city / n_stays AS coverage")


def imbalance_by_year(stays: DataFrame, links: DataFrame) -> DataFrame:
    """Compare the distributions of providers and stays across cities, per operator and year with stays.

    A site is a provider-city pair linked on any day of the year. ``concentration`` is the sum of the cities'
    squared site shares (Herfindahl index), and ``imbalance`` is the share of sites that would have to move
    to match the stays (dissimilarity index). Both are null when there are no sites.
    """
    city_keys = ["operator_id", "state", "city_code"]
    year_keys = ["operator_id", "year"]
    admissions = get_latest_stays(stays).dropna(subset=[*city_keys, "admitted_on"])
    demand = materialize(
        admissions.groupBy(*city_keys, F.year("admitted_on").alias("year")).agg(
            F.count("*").alias("stays")
        )
    )
    first_active_day = "greatest(linked_on, make_date(year, 1, 1))"
    supply = (
        links.dropna(subset=[*city_keys, "provider_id"])
        .join(aggregate_for_skew_join(demand, year_keys, F.count("*")), "operator_id")
        .filter(
            f"year({first_active_day}) = year AND nvl({first_active_day} < unlinked_on, true)"
        )
        .groupBy(*city_keys, "year")
        .agg(F.count_distinct("provider_id").alias("sites"))
    )
    city_counts = demand.join(supply, [*city_keys, "year"], "full").fillna(
        0, ["stays", "sites"]
    )
    totals = aggregate_for_skew_join(
        city_counts,
        year_keys,
        F.sum("stays").alias("n_stays"),
        F.sum("sites").alias("n_sites"),
    )
    return (
        city_counts.join(totals, year_keys)
        .withColumn("site_share", F.try_divide("sites", "n_sites"))
        .groupBy(*year_keys, "n_stays", "n_sites")
        .agg(
            F.expr("sum(site_share * site_share) AS concentration"),
            F.expr("sum(abs(site_share - stays / n_stays)) / 2 AS imbalance"),
        )
    )


def _link_deltas(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit a ``step`` of +1 on the ``day`` each link starts (nulls sort first) and -1 on the day it ends."""
    valid_links = links.filter("nvl(linked_on < unlinked_on, true)")
    deltas = valid_links.selectExpr(
        *keys, "stack(2, linked_on, 1, unlinked_on, -1) AS (day, step)"
    )
    return deltas.filter("step > 0 OR day IS NOT NULL")


def _membership_deltas(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``_link_deltas``, but emit a delta only when a key gains its first active link or loses its last."""
    daily_deltas = (
        _link_deltas(links, keys).groupBy(*keys, "day").agg(F.expr("sum(step) AS step"))
    )
    active_counts = daily_deltas.withColumn(
        "level", F.sum("step").over(Window.partitionBy(*keys).orderBy("day"))
    )
    return active_counts.selectExpr(
        *keys, "day", "int(level > 0) - int(level - step > 0) AS step"
    ).filter("step != 0")


def _with_cumulative_sum_as_of(
    df: DataFrame, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``level`` to each row: the cumulative sum of its key's deltas up to and including its ``day``."""
    daily_deltas = deltas.groupBy(*keys, "day").agg(F.expr("sum(step) AS step"))
    timeline = df.unionByName(daily_deltas, allowMissingColumns=True)
    cumulative_sum = F.coalesce(
        F.sum("step").over(Window.partitionBy(*keys).orderBy("day")), F.lit(0)
    )
    return (
        timeline.withColumn("level", cumulative_sum).filter("step IS NULL").drop("step")
    )
