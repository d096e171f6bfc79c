"""Data quality checks and cleaning jobs for staged files and the tables merged from them."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afluente.functions import urls
from afluente.functions.names import group_key
from afluente.functions.values import (
    parse_amount,
    parse_code,
    parse_date,
    parse_integer,
)
from afluente.operators.merge import (
    OUTPUT_KEY,
    validate_lines,
    is_data_column,
    build_data_file_table,
    filter_mergeable_lines,
    with_merge_groups,
)
from afluente.plans.catalog import download_raw
from afluente.quality.cleaning import apply_schema, build_column_mapping, standardize
from afluente.quality.defects import audit_csv_files
from afluente.quality.duplicates import deduplicate_rows, find_duplicate_files
from afluente.quality.gaps import compute_monthly_completeness
from afluente.quality.keys import compute_join_coverage, suggest_join_keys
from afluente.quality.layouts import (
    check_against_dictionaries,
    find_layout_changes,
    find_layout_families,
)
from afluente.quality.profile import estimate_distinct, profile_columns, sketch_columns
from afluente.quality.reconcile import reconcile_events
from afluente.quality.renames import match_renamed_columns
from afluente.quality.versions import diff_versions, build_version_history
from afluente.queries.formats import staged_files
from afluente.queries.tables import Tables
from afluente.session import work_folder
from afluente.sources.tabular import scan_rows
from afluente.stages import run_concurrently, materialize, save_partitioned, save_table

# Merge groups for hospital and outpatient events and their line items, followed by the event schema.
EVENT_GROUP, ITEM_GROUP = "CONS", "DET"
EVENT_SCHEMA = {
    "id_evento": parse_integer,
    "id_plano": parse_integer,
    "dt_atendimento": parse_date,
    "qt_dias": partial(parse_integer, data_type="int"),
    "vl_total": parse_amount,
    "cd_municipio": partial(parse_code, digits=6),
}

# Relationships between the consolidated datasets, as (child table, parent table, join keys).
FOREIGN_KEYS = {
    "item_stay": ("stay_items", "hospital_stays", ["stay_id"]),
    "item_term": ("stay_items", "procedure_terms", ["table_code", "procedure_code"]),
    "stay_plan": ("hospital_stays", "plan_providers", ["plan_id"]),
    "stay_operator": ("hospital_stays", "operator_months", ["operator_id"]),
    "adjustment_plan": ("price_adjustments", "plan_providers", ["plan_id"]),
}


def csv_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ragged records, unclosed quotes and invalid bytes per CSV file, and quarantine malformed records."""
    files_df = staged_files(spark, data_dir, "csv").filter("content IS NOT NULL")
    return audit_csv_files(
        files_df, work_folder(spark, "ragged_records")
    ).withColumnRenamed("path", "caminho_local")


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of byte-identical staged files, with the copy to keep and the space used by duplicates."""
    return find_duplicate_files(Tables(spark, data_dir).staged())


def file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the version history of every published file, with each version's validity period."""
    tables = Tables(spark, data_dir)
    return build_version_history(
        tables["manifest_rows"], tables.staged(), work_folder(spark, "file_versions")
    )


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, added and removed rows for each republished file, and save the changed rows."""
    staged_df = Tables(spark, data_dir).staged()
    return diff_versions(
        file_versions(spark, data_dir), work_folder(spark, "changed_rows"), staged_df
    )


def layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift (added, removed or reordered columns) between consecutive files in a merge group."""
    tables = Tables(spark, data_dir)
    validated_df = with_merge_groups(
        validate_lines(tables["manifest_rows"], tables.staged())
    )
    return find_layout_changes(
        materialize(
            validated_df.select("line_id", "dataset", "grupo_mescla", "status", "names")
        )
    )


def layout_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster staged files whose schemas are similar enough to merge, regardless of file name."""
    return find_layout_families(staged_files(spark, data_dir)).withColumnRenamed(
        "path", "caminho_local"
    )


def dictionary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each dataset against its data dictionaries for documented, undocumented and missing columns."""
    tables = Tables(spark, data_dir)
    downloads_df = download_raw(
        tables.dictionary_sources(),
        work_folder(spark, "dictionaries"),
        tables.servers(),
    )
    metadata_cols = {
        "format": F.substr(urls.suffix(urls.url_name("url")), F.lit(2)),
        "size": F.col("n_bytes"),
    }
    dictionaries_df = (
        downloads_df.filter("status = 'saved'")
        .withColumns(metadata_cols)
        .select("dataset", "path", *metadata_cols)
    )
    return check_against_dictionaries(
        validate_lines(tables["manifest_rows"], tables.staged()), dictionaries_df
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in each merged table and save a deduplicated copy."""
    rows_df = scan_rows(_get_merge_input_files(spark, data_dir), is_data_column)
    return deduplicate_rows(rows_df, work_folder(spark, "distinct_rows"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, distinct values and value range of every merged column."""
    return profile_columns(_get_merge_input_files(spark, data_dir))


def approx_column_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each merged column's distinct count from saved sketches that later runs can update."""
    return estimate_distinct(
        save_table(
            sketch_columns(_get_merge_input_files(spark, data_dir)),
            work_folder(spark, "sketches"),
        )
    )


def approx_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate join keys between merged tables based on column value overlap."""
    return suggest_join_keys(_get_merge_input_files(spark, data_dir))


def renamed_column_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the old and new names of likely renamed columns in each merged table."""
    return match_renamed_columns(_get_merge_input_files(spark, data_dir))


def column_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned layer partitioned by dataset and merge group, plus the old-to-new column name mapping."""
    tables = Tables(spark, data_dir)
    folder = work_folder(spark, "cleaned")
    layouts_df = with_merge_groups(
        validate_lines(
            filter_mergeable_lines(tables["manifest_rows"]), tables.staged()
        ).filter("has_rows")
    )
    # Rebalance to avoid small files: each task holds rows from many groups and would write one file per group.
    standardized_df = standardize(_get_merge_input_files(spark, data_dir)).hint(
        "rebalance", *OUTPUT_KEY
    )
    cleaned_df, _ = run_concurrently(
        spark,
        lambda: save_partitioned(standardized_df, f"{folder}/rows", OUTPUT_KEY),
        lambda: save_table(build_column_mapping(layouts_df), f"{folder}/names"),
    )
    return cleaned_df


def schema_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the merged events to their declared schema, save them, and quarantine rows with invalid values."""
    return apply_schema(
        _get_merge_input_files(spark, data_dir, EVENT_GROUP),
        EVENT_SCHEMA,
        work_folder(spark, "events"),
    )


def event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, by state and month, that merged events have line items that sum to the event totals."""
    files_df = _get_merge_input_files(spark, data_dir, EVENT_GROUP, ITEM_GROUP)
    return reconcile_events(files_df, is_event=F.col("grupo_mescla") == EVENT_GROUP)


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the child rows with a matching parent for each foreign key in the consolidated datasets."""
    tables = Tables(spark, data_dir)
    coverage_dfs = (
        compute_join_coverage(tables[child], tables[parent], join_keys).selectExpr(
            f"'{fk_name}' AS link", "*"
        )
        for fk_name, (child, parent, join_keys) in FOREIGN_KEYS.items()
    )
    return reduce(DataFrame.union, coverage_dfs)


def period_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps, volume anomalies, missing fields and publication lag in each state's monthly items."""
    return compute_monthly_completeness(Tables(spark, data_dir)["stay_items"])


def _get_merge_input_files(
    spark: SparkSession, data_dir: str, *groups: str
) -> DataFrame:
    """Return the staged merge inputs, optionally filtered to ``groups``, to avoid writing the merged output."""
    tables = Tables(spark, data_dir)
    lines_df = filter_mergeable_lines(tables["manifest_rows"])
    if groups:
        lines_df = lines_df.filter(
            group_key("nome_arquivo", "grupo_mescla_padrao").isin(*groups)
        )
    return build_data_file_table(lines_df, tables.staged())
