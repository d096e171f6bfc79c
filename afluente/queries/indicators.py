"""Analytical tables and indicators over the consolidated datasets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from afluente.indicators import network, panel, prices, stays
from afluente.indicators.cost_model import predict_stay_costs
from afluente.indicators.peer_groups import find_peer_groups
from afluente.queries.datasets import load_premiums
from afluente.queries.tables import Tables
from afluente.session import work_folder
from afluente.sinks.keyed import KeyedTable
from afluente.stages import save_table
from afluente.streaming.inbox import split_into_batches

# Range of months covered by the published datasets.
FIRST_MONTH = date(2023, 1, 1)
LAST_MONTH = date(2024, 12, 1)


def stays_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all published hospital stays in batches, keeping the latest record for each stay."""
    table = KeyedTable(spark, work_folder(spark, "current_stays"), ["stay_id"])
    for batch in split_into_batches(
        Tables(spark, data_dir)["hospital_stays"], by=["arquivo_origem", "published_at"]
    ):
        table.upsert(batch, version="published_at")
    return table.read()


def stay_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a fact table with one row per stay and its billing totals, and quarantine items with no matching stay."""
    tables = Tables(spark, data_dir)
    return stays.write_stay_facts(
        tables["hospital_stays"], tables["stay_items"], work_folder(spark, "stay_facts")
    )


def demographic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hospital utilization by year, state, age band and sex, with subtotals."""
    return stays.profile_demographics(Tables(spark, data_dir)["hospital_stays"])


def stay_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a stay cost model, and return the actual and predicted log cost of each billed stay."""
    tables = Tables(spark, data_dir)
    return predict_stay_costs(
        tables["hospital_stays"], tables["stay_items"], work_folder(spark, "cost_model")
    )


def procedure_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank procedures by monthly spending, using the procedure name in effect that month."""
    tables = Tables(spark, data_dir)
    return prices.rank_procedure_spend(tables["stay_items"], tables["procedure_terms"])


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate unit price quantiles for each procedure."""
    return prices.unit_price_quantiles(Tables(spark, data_dir)["stay_items"])


def premium_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the published premiums and summarize their distribution by age band."""
    return prices.premiums_by_age_band(load_premiums(spark, data_dir))


def adjustment_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price adjustments by operator and reporting quarter, including the number reported late."""
    return prices.adjustments_by_quarter(Tables(spark, data_dir)["price_adjustments"])


def network_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each operator's network by month, state and provider type, with provider entries and exits."""
    return network.network_by_month(
        Tables(spark, data_dir)["plan_providers"], FIRST_MONTH, LAST_MONTH
    )


def network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per city, how often a stay's plan had a provider in that city on the admission date."""
    tables = Tables(spark, data_dir)
    return network.coverage_by_city(tables["hospital_stays"], tables["plan_providers"])


def network_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure network concentration and the geographic mismatch between providers and stays, per operator and year."""
    tables = Tables(spark, data_dir)
    return network.imbalance_by_year(tables["hospital_stays"], tables["plan_providers"])


def beneficiary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly beneficiaries per operator, with month-over-month change, yearly growth and market share."""
    return panel.compute_beneficiary_changes(Tables(spark, data_dir)["operator_months"])


def operator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each operator's beneficiary, network, complaint and hospital spending metrics, partitioned by month."""
    panel_df = _build_operator_panel(Tables(spark, data_dir)).hint(
        "rebalance", "ref_month"
    )
    return save_table(
        panel_df, work_folder(spark, "operator_panel"), partition_by=["ref_month"]
    )


def operator_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each operator's monthly indicators with its modality's median, and rank it within the modality."""
    tables = Tables(spark, data_dir)
    return panel.compare_with_modality_peers(
        _build_operator_panel(tables), tables["operator_months"]
    )


def network_spend_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress operators' spending per beneficiary on network density for each month."""
    return panel.regress_spending_on_density(
        _build_operator_panel(Tables(spark, data_dir))
    )


def operator_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster operators by size and complaint history, and save the centroids and scaling parameters."""
    return find_peer_groups(
        Tables(spark, data_dir)["operator_months"], work_folder(spark, "peer_groups")
    )


def _build_operator_panel(tables: Tables) -> DataFrame:
    return panel.build_panel(
        tables["operator_months"],
        tables["plan_providers"],
        tables["hospital_stays"],
        tables["stay_items"],
    )
