"""Monthly panel of health-plan operators: size, network, complaints and spending."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afluente.indicators.network import with_network_size
from afluente.indicators.stays import UNKNOWN, with_billed_amount
from afluente.operators.joins import aggregate_for_skew_join
from afluente.operators.ordered import (
    get_latest_records,
    magnitude_bucket,
    with_running_total,
)
from afluente.stages import materialize

OPERATOR_MONTH_KEY = ["operator_id", "ref_month"]
RATIO_COLUMNS = [
    "beneficiaries_per_provider",
    "amount_per_beneficiary",
    "complaints_per_beneficiary",
    "resolved_share",
]


def get_latest_operator_months(operator_months: DataFrame) -> DataFrame:
    """Return the most recently published record for each operator and month."""
    return get_latest_records(operator_months, OPERATOR_MONTH_KEY, "published_at")


def compute_beneficiary_changes(operator_months: DataFrame) -> DataFrame:
    """Compute monthly change, yearly growth and market share of beneficiaries. Missing months are not filled."""
    latest = get_latest_operator_months(operator_months).select(
        *OPERATOR_MONTH_KEY, "beneficiaries"
    )

    def lagged_beneficiaries(lag_months: int, alias: str) -> DataFrame:
        return latest.selectExpr(
            "operator_id",
            f"ref_month AS back_{lag_months}",
            f"beneficiaries AS {alias}",
        )

    market_totals = latest.groupBy("ref_month").agg(
        F.expr("sum(beneficiaries) AS market")
    )
    return (
        latest.selectExpr(
            "*",
            "add_months(ref_month, -1) AS back_1",
            "add_months(ref_month, -12) AS back_12",
        )
        .join(lagged_beneficiaries(1, "last_month"), ["operator_id", "back_1"], "left")
        .join(lagged_beneficiaries(12, "last_year"), ["operator_id", "back_12"], "left")
        .join(market_totals, "ref_month")
        .selectExpr(
            *OPERATOR_MONTH_KEY,
            "beneficiaries",
            "bigint(beneficiaries) - last_month AS month_change",
            "try_divide(bigint(beneficiaries) - last_year, last_year) AS year_growth",
            "try_divide(beneficiaries, market) AS market_share",
        )
    )


def build_panel(
    operator_months: DataFrame, links: DataFrame, stays: DataFrame, items: DataFrame
) -> DataFrame:
    """Join beneficiaries, network size, complaints and hospital spending into one row per operator and month."""
    spending = (
        with_billed_amount(stays, items)
        .groupBy("operator_id", F.expr("trunc(admitted_on, 'month') AS month"))
        .agg(F.expr("count(*) AS stays"), F.expr("sum(amount) AS spent"))
    )
    latest = get_latest_operator_months(operator_months).select(
        *OPERATOR_MONTH_KEY, "beneficiaries", "complaints", "resolved"
    )
    return (
        with_network_size(latest, links)
        .selectExpr("*", "trunc(ref_month, 'month') AS month")
        .join(spending, ["operator_id", "month"], "left")
        .selectExpr(
            *OPERATOR_MONTH_KEY,
            "beneficiaries",
            "n_providers",
            "nvl(stays, 0) AS n_stays",
            "CAST(nvl(spent, 0) AS DECIMAL(22, 2)) AS amount",
            "try_divide(beneficiaries, n_providers) AS beneficiaries_per_provider",
            # Whole cents are exact in floating point, so equal ratios produce identical values.
            "try_divide(double(amount * 100), beneficiaries * 100L) AS amount_per_beneficiary",
            "try_divide(complaints, beneficiaries) AS complaints_per_beneficiary",
            "try_divide(resolved, complaints) AS resolved_share",
        )
    )


def compare_with_modality_peers(
    panel: DataFrame, operator_months: DataFrame
) -> DataFrame:
    """Return each panel ratio with its peer count, the exact peer median and its rank among peers.

    Peers share the same modality, month and indicator. Ties get the lowest rank.
    """
    peer_keys = ["modality", "ref_month", "indicator"]
    modalities = (
        get_latest_operator_months(operator_months)
        .select(*OPERATOR_MONTH_KEY, "modality")
        .fillna(UNKNOWN)
    )
    ratios = panel.join(modalities, OPERATOR_MONTH_KEY).unpivot(
        [*OPERATOR_MONTH_KEY, "modality"], RATIO_COLUMNS, "indicator", "value"
    )
    non_null_ratios = materialize(ratios.filter("value IS NOT NULL"))
    value_counts = non_null_ratios.groupBy(*peer_keys, "value").agg(
        F.count("*").alias("n")
    )
    ranked = materialize(
        with_running_total(
            value_counts, peer_keys, ["value"], magnitude_bucket("value"), "n"
        )
    )
    median_rows = ranked.filter("2 * running >= total AND 2 * (running - n) <= total")
    peer_stats = ranked.join(
        aggregate_for_skew_join(
            median_rows, peer_keys, F.avg("value").alias("peer_median")
        ),
        peer_keys,
    )
    peer_stat_exprs = (
        "total AS n_peers",
        "peer_median",
        "int(running - n + 1) AS peer_rank",
    )
    return non_null_ratios.join(peer_stats, [*peer_keys, "value"]).selectExpr(
        *OPERATOR_MONTH_KEY, "indicator", "modality", "value", *peer_stat_exprs
    )


def regress_spending_on_density(panel: DataFrame) -> DataFrame:
    """Regress log spending on log network density per month, returning the least-squares fit and correlation.

    Both variables are per beneficiary, and operators are weighted equally. A statistic is null when
    a variable it requires has zero variance.
    """
    observations = panel.filter(
        "beneficiaries > 0 AND n_providers > 0 AND amount > 0"
    ).selectExpr(
        "ref_month",
        "ln(n_providers / beneficiaries) AS x",
        "ln(amount_per_beneficiary) AS y",
    )
    moments = observations.groupBy("ref_month").agg(
        F.expr("count(*) AS n_operators"),
        F.expr("avg(x) AS mean_x"),
        F.expr("avg(y) AS mean_y"),
        F.expr("covar_pop(x, y) AS covariance"),
        F.expr("IF(min(x) < max(x), var_pop(x), NULL) AS variance_x"),
        F.expr("IF(min(y) < max(y), var_pop(y), NULL) AS variance_y"),
    )
    return moments.selectExpr(
        "ref_month",
        "n_operators",
        "try_divide(covariance, variance_x) AS slope",
        "mean_y - slope * mean_x AS intercept",
        "try_divide(covariance, sqrt(variance_x * variance_y)) AS correlation",
    )
