"""Indicators for procedure costs, plan premiums and price adjustments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afluente.functions.values import parse_amount
from afluente.indicators.stays import UNKNOWN
from afluente.operators.ordered import (
    exact_median,
    magnitude_bucket,
    with_running_total,
)
from afluente.stages import materialize

PROCEDURE_KEY = ["table_code", "procedure_code"]

# Limits the relative rank error to 0.1%.
_QUANTILE_ACCURACY = 1_000


def rank_procedure_spend(items: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each procedure's monthly item count, quantity, amount and spend rank, with the term valid that month.

    If several terms are valid, the latest ``valid_from`` takes precedence, with ties broken by the smallest
    term. Terms are joined after aggregation, so join fan-out cannot inflate the totals.
    """
    keys = ["ref_month", *PROCEDURE_KEY]
    spend = materialize(
        items.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS n_items"),
            F.expr("nvl(sum(quantity), 0) AS quantity"),
            F.expr("nvl(sum(amount), 0) AS amount"),
        )
    )
    effective_terms = (
        spend.join(terms.filter("term IS NOT NULL").distinct(), PROCEDURE_KEY)
        .filter(
            "nvl(valid_from <= ref_month, true) AND nvl(ref_month <= valid_to, true)"
        )
        .groupBy(*keys)
        .agg(
            F.expr(
                "min(struct(valid_from IS NULL, -unix_date(valid_from), term)).term AS term"
            )
        )
    )
    amount_counts = spend.groupBy("ref_month", "amount").count()
    ranks = with_running_total(
        amount_counts, ["ref_month"], ["amount"], magnitude_bucket("amount"), "count"
    ).selectExpr("ref_month", "amount", "int(total - running + 1) AS spend_rank")
    ranked_spend = spend.join(ranks, ["ref_month", "amount"]).join(
        effective_terms, keys, "left"
    )
    return ranked_spend.select(
        *keys, "term", "n_items", "quantity", "amount", "spend_rank"
    )


def unit_price_quantiles(items: DataFrame) -> DataFrame:
    """Approximate the quartiles and 99th percentile of each procedure's unit price using mergeable sketches."""
    priced_items = items.dropna(subset=PROCEDURE_KEY).filter(
        "quantity > 0 AND amount > 0"
    )
    quantiles_expr = f"approx_percentile(double(amount) / quantity, array(0.25, 0.5, 0.75, 0.99), {_QUANTILE_ACCURACY})"
    # Spark uses sort-based aggregation here, which is fastest with the highest-cardinality key first.
    summaries = priced_items.groupBy(*reversed(PROCEDURE_KEY)).agg(
        F.expr("count(*) AS n_items"), F.expr(f"{quantiles_expr} AS q")
    )
    return summaries.selectExpr(
        *PROCEDURE_KEY,
        "n_items",
        "q[0] AS p25",
        "q[1] AS p50",
        "q[2] AS p75",
        "q[3] AS p99",
    )


def premiums_by_age_band(premiums: DataFrame) -> DataFrame:
    """Compute summary statistics of the positive premiums in each age band, parsed from the raw text columns."""
    amount = parse_amount(F.trim("vl_mensalidade"))
    age_band = F.expr(f"nvl(nullif(trim(faixa_etaria), ''), '{UNKNOWN}')")
    parsed = premiums.select(age_band.alias("age_band"), amount.alias("amount"))
    premium_counts = materialize(
        parsed.groupBy(
            "age_band", F.expr("IF(amount > 0, amount, NULL) AS premium")
        ).count()
    )
    band_stats = premium_counts.groupBy("age_band").agg(
        F.expr("sum(count) AS n_rows"),
        F.expr("sum(IF(premium IS NULL, 0, count)) AS n_premiums"),
        F.expr("min(premium) AS min_premium"),
        F.expr("max(premium) AS max_premium"),
        F.expr(
            "double(sum(premium * count)) / sum(IF(premium IS NULL, NULL, count)) AS mean_premium"
        ),
    )
    medians = exact_median(
        premium_counts.filter("premium IS NOT NULL"), ["age_band"], "premium", "count"
    )
    return band_stats.join(
        medians.withColumnRenamed("median", "median_premium"), "age_band", "left"
    )


def adjustments_by_quarter(adjustments: DataFrame) -> DataFrame:
    """Aggregate price adjustments per operator and reporting quarter: total, late and unreported counts and mean size.

    Quarters start in March, June, September and December, and notices are due by the end of the month
    after the quarter. ``mean_percent`` is weighted by beneficiaries. Identical rows are deduplicated.
    """
    notices = adjustments.dropna(subset=["operator_id", "applied_on"]).distinct()
    notices_with_quarter = notices.selectExpr(
        "*",
        "add_months(trunc(applied_on, 'month'), -(month(applied_on) % 3)) AS quarter_start",
        "last_day(add_months(quarter_start, 3)) AS deadline",
        "IF(percent IS NOT NULL AND beneficiaries > 0, beneficiaries, NULL) AS weight",
    )
    return notices_with_quarter.groupBy("operator_id", "quarter_start", "deadline").agg(
        F.expr("count(*) AS n_notices"),
        F.expr("count_if(reported_on > deadline) AS n_late"),
        F.expr("count_if(reported_on IS NULL) AS n_unreported"),
        F.expr("double(sum(percent * weight)) / sum(weight) AS mean_percent"),
    )
