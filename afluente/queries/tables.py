"""Input tables for the built-in jobs, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from afluente.sources.remote import Snapshot
from afluente.stages import read_table

SCHEMAS = {
    # Source catalog and a snapshot of the remote servers.
    "catalog_sources": "source_id long, dataset string, role string, url string, save_as string, run_name string",
    "listing_pages": "url string, status int, html string",
    "ftp_entries": "folder_url string, name string, entry_type string, can_enter boolean",
    "remote_files": "url string, status int, modified_at timestamp_ntz, content binary",
    # Manifests and staged files from previous runs.
    "manifest_rows": """line_id long, run_id long, dataset string, caminho_local string, caminho_relativo string,
        nome_arquivo string, origem_url string, arquivo_origem string, grupo_mescla_padrao string,
        origem_tipo string""",
    "staged_files": "caminho_local string, staged_at timestamp_ntz, content binary",
    # Consolidated datasets.
    "hospital_stays": """stay_id long, operator_id long, plan_id long, state string, city_code string,
        age_band string, sex string, admitted_on date, days int, urgent boolean, diagnosis string,
        arquivo_origem string, published_at timestamp_ntz""",
    "stay_items": """stay_id long, state string, ref_month date, table_code string, procedure_code string,
        quantity int, amount decimal(12, 2), paid decimal(12, 2), arquivo_origem string,
        published_at timestamp_ntz""",
    "procedure_terms": "procedure_code string, table_code string, term string, valid_from date, valid_to date",
    "plan_providers": """plan_id long, operator_id long, provider_id long, provider_type string, state string,
        city_code string, linked_on date, unlinked_on date""",
    "operator_months": """operator_id long, ref_month date, operator_name string, modality string,
        beneficiaries int, complaints int, resolved int, published_at timestamp_ntz""",
    "price_adjustments": """contract_id long, operator_id long, plan_id long, applied_on date, reported_on date,
        percent decimal(7, 2), beneficiaries int, reason string""",
}


@dataclass(frozen=True)
class Tables(Mapping[str, DataFrame]):
    """Mapping of table names to DataFrames, read from ``data_dir`` with their declared schemas."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, f"{self.data_dir}/{name}.parquet", SCHEMAS[name])

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def data_sources(self) -> DataFrame:
        return self["catalog_sources"].filter("role = 'data'")

    def dictionary_sources(self) -> DataFrame:
        return self["catalog_sources"].filter("role = 'dictionary'")

    def servers(self) -> Snapshot:
        return Snapshot(self)

    def staged(self) -> DataFrame:
        """Return the files staged by previous runs as a file table."""
        return self["staged_files"].withColumnRenamed("caminho_local", "path")
