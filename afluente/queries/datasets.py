"""Loaders for the published health-plan datasets, each returning the columns used for analysis.

The outputs on disk retain all columns. Values remain strings to preserve leading zeros and decimal commas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afluente.plans.catalog import load_catalog
from afluente.plans.ingest import Ingest
from afluente.plans.load import merge_ingested
from afluente.queries.tables import Tables
from afluente.session import work_folder
from afluente.stages import run_concurrently

HOSPITAL_COLUMNS = (
    "id_evento",
    "uf",
    "competencia",
    "id_plano",
    "dt_atendimento",
    "carater",
    "cd_diagnostico",
    "cd_procedimento",
    "qt_item",
    "modelo",
    "vl_total",
)
OUTPATIENT_COLUMNS = (
    "id_evento",
    "uf",
    "competencia",
    "cd_diagnostico",
    "cd_procedimento",
    "qt_item",
    "in_pacote",
    "vl_total",
)
ADJUSTMENT_COLUMNS = (
    "id_contrato",
    "id_operadora",
    "id_plano",
    "dt_aplicacao",
    "dt_comunicado",
    "pc_reajuste",
    "qt_beneficiarios",
    "justificativa",
)
PREMIUM_COLUMNS = (
    "id_plano",
    "id_operadora",
    "faixa_etaria",
    "vl_mensalidade",
    "dt_nota",
    "acomodacao",
)
NETWORK_COLUMNS = (
    "id_plano",
    "id_operadora",
    "id_prestador",
    "nm_prestador",
    "tp_prestador",
    "uf",
    "cd_municipio",
    "in_urgencia",
)
TERM_COLUMNS = ("cd_tabela", "cd_termo", "termo", "dt_inicio", "dt_fim")
COMPLAINT_COLUMNS = (
    "id_operadora",
    "nm_operadora",
    "competencia",
    "qt_reclamacoes",
    "qt_beneficiarios",
    "qt_resolvidas",
)


def load_hospital_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hospital events, their items and payment models from listings of monthly archives per state."""
    return _load_datasets(
        Tables(spark, data_dir), ["hospitalar"], HOSPITAL_COLUMNS
    ).drop("dataset")


def load_outpatient_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load outpatient procedures from yearly listings: 2024 first, then the other years into the same outputs."""
    tables = Tables(spark, data_dir)
    folder = work_folder(spark, "ambulatorial")
    sources = tables.data_sources().filter("dataset = 'ambulatorial'")
    is_2024 = F.expr("nvl(url LIKE '%/2024' OR url LIKE '%/2024/', false)")
    ingests = [
        Ingest(sources.filter(cond), f"{folder}/staging", remote=tables.servers())
        for cond in (is_2024, ~is_2024)
    ]
    # Staging can run concurrently, but the merges write to the same outputs and must run sequentially.
    run_concurrently(
        spark, *(lambda ingest=ingest: ingest.manifest for ingest in ingests)
    )
    first, second = (
        merge_ingested(ingest, f"{folder}/merged", fail_if_nothing_read=False)
        for ingest in ingests
    )
    return (
        second.table(OUTPATIENT_COLUMNS)
        .union(first.lone_table(OUTPATIENT_COLUMNS))
        .drop("dataset")
    )


def load_price_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load price adjustment notices from monthly CSV files, merged into one output per year."""
    return _load_datasets(
        Tables(spark, data_dir), ["reajustes"], ADJUSTMENT_COLUMNS
    ).drop("dataset")


def load_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly premiums by plan and age band from ZIP archives."""
    return _load_datasets(
        Tables(spark, data_dir), ["mensalidades"], PREMIUM_COLUMNS
    ).drop("dataset")


def load_provider_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hospitals in each plan's network from ZIP archives of regional files."""
    return _load_datasets(Tables(spark, data_dir), ["rede"], NETWORK_COLUMNS).drop(
        "dataset"
    )


def load_terminology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load procedure terms from ZIP archives containing both CSV files and workbooks."""
    return _load_datasets(Tables(spark, data_dir), ["termos"], TERM_COLUMNS).drop(
        "dataset"
    )


def load_complaint_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complaint and resolution datasets, each published as a single file that needs no merging."""
    return _load_datasets(
        Tables(spark, data_dir), ["reclamacoes", "resolucao"], COMPLAINT_COLUMNS
    )


def _load_datasets(
    tables: Tables, datasets: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    folder = work_folder(tables.spark, datasets[0])
    catalog = tables["catalog_sources"].filter(F.col("dataset").isin(*datasets))
    catalog_load = load_catalog(
        catalog, f"{folder}/staging", f"{folder}/merged", remote=tables.servers()
    )
    return catalog_load.load.table(columns)
