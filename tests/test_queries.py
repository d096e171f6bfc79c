"""Tests comparing each built-in job with an independent reference, on the sample tables plus edge-case rows."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from afluente.queries import (
    read_validation_sql,
    datasets,
    discovery,
    formats,
    indicators,
    ingestion,
    merging,
    naming,
    quality,
    streams,
)
from tests.compare import assert_same_rows, run_sql
from tests.naive import ReferenceImplementation, columns, group_by, merged, outputs


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@pytest.fixture(scope="module")
def naive(data_dir):
    return ReferenceImplementation(data_dir)


@pytest.fixture(scope="module")
def running(request, spark, data_dir):
    """Yield a future per selected job. Jobs run concurrently because Spark overhead dominates on tiny tables."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            job: pool.submit(lambda job=job: job(spark, data_dir).collect())
            for job in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def rows(running, job):
    return running[job].result()


@parametrize_jobs(
    naming.path_parts,
    naming.source_classify,
    naming.name_filters,
    naming.name_slug,
    naming.group_key,
    streams.stream_merge,
    streams.stream_archive_ingest,
    streams.stream_layout_alerts,
    discovery.listing_links,
    discovery.link_scope_filter,
    discovery.http_crawl,
    discovery.ftp_crawl,
    discovery.publication_gaps,
    ingestion.fetch_files,
    ingestion.host_health,
    ingestion.fetch_raw,
    ingestion.zip_expand,
    ingestion.zip_bytes,
    ingestion.ingest_and_merge,
    ingestion.ingest_unified,
    ingestion.merge_manifest_files,
    ingestion.operator_extract,
    ingestion.file_contribution,
    ingestion.catalog_ingest,
    ingestion.refresh_plan,
    ingestion.incremental_refresh,
    formats.csv_sniff,
    formats.csv_scan,
    formats.csv_scan_verified,
    formats.xlsx_scan,
    formats.xls_scan,
    formats.ods_scan,
    formats.tabular_scan,
    formats.infer_types,
    formats.sheet_to_csv,
    formats.manifest_scan,
    merging.merge_from_manifest,
    merging.merge_by_group,
    merging.single_file_passthrough,
    merging.unified_scan,
    merging.csv_append,
    merging.compact_outputs,
    merging.merge_overwrite_groups,
    merging.dataset_index,
    quality.csv_defects,
    quality.file_versions,
    quality.revision_diff,
    quality.layout_changes,
    quality.layout_families,
    quality.dictionary_check,
    quality.duplicate_rows,
    quality.column_profile,
    quality.column_standardize,
    quality.schema_validate,
    quality.event_reconciliation,
    indicators.premium_by_age,
)
def test_job_matches_reference_implementation(job, rows, naive):
    assert rows
    assert_same_rows(rows, getattr(naive, job.__name__)())


DATASETS_BY_JOB = {
    datasets.load_hospital_procedures: ["hospitalar"],
    datasets.load_outpatient_years: ["ambulatorial"],
    datasets.load_price_adjustments: ["reajustes"],
    datasets.load_premiums: ["mensalidades"],
    datasets.load_provider_network: ["rede"],
    datasets.load_terminology: ["termos"],
    datasets.load_complaint_tables: ["reclamacoes", "resolucao"],
}


@parametrize_jobs(*DATASETS_BY_JOB)
def test_dataset_load_returns_all_rows_from_readable_files(job, rows, naive):
    column_names = list(rows[0].asDict())
    expected = naive.loaded(
        DATASETS_BY_JOB[job], column_names[column_names.index("arquivo_origem") + 1 :]
    )
    assert_same_rows(rows, [row[-len(column_names) :] for row in expected])


@parametrize_jobs(ingestion.ingest_only)
def test_each_manifest_line_references_a_distinct_existing_file(rows, naive):
    assert_same_rows([(row.source_id, *row[2:]) for row in rows], naive.ingest_only())
    assert len({Path(row.caminho_local).resolve(strict=True) for row in rows}) == len(
        rows
    )


@parametrize_jobs(ingestion.ingest_ledger, merging.merge_ledger)
def test_ledger_is_complete_and_includes_error_messages(job, rows, naive):
    assert_same_rows([row[:-1] for row in rows], getattr(naive, job.__name__)())
    assert all(row.message for row in rows if row.status in ("error", "missing"))


@parametrize_jobs(merging.run_summary)
def test_run_summary_references_written_outputs(rows, naive):
    assert_same_rows([row[:-1] for row in rows], naive.run_summary())
    assert all(
        (
            any(Path(row.output_path).glob("*.csv"))
            if row.merged
            else row.output_path is None
        )
        for row in rows
    )


@parametrize_jobs(merging.unified_hospital_table)
def test_unified_table_casts_all_values_to_inferred_types(rows, naive):
    parsers = {
        "string": str,
        "bigint": int,
        "double": float,
        "boolean": lambda text: text.lower() == "true",
    }
    schema = {
        row[1]: parsers[row[3]]
        for row in naive.unified_scan()
        if row[0] == "hospitalar"
    }
    assert list(rows[0].asDict()) == [*schema, "arquivo_origem", "grupo_mescla"]
    assert set(schema.values()) > {str}

    def cast_cells(cells):
        return [
            parse(cells[name]) if name in cells else None
            for name, parse in schema.items()
        ]

    hospital_rows = merged(line for line in naive.lines if line.dataset == "hospitalar")
    assert_same_rows(
        rows,
        [
            (*cast_cells(cells), line.arquivo_origem, line.group)
            for line, cells in hospital_rows
        ],
    )


@parametrize_jobs(quality.approx_column_distinct)
def test_approx_distinct_counts_are_within_tolerance(rows, naive):
    values_by_column = {
        key: values for key, values in naive.column_values().items() if values
    }
    assert_same_rows(
        [row[:4] for row in rows],
        [(*key, len(values)) for key, values in values_by_column.items()],
    )
    for row in rows:
        exact_distinct = len(set(values_by_column[row[:3]]))
        assert row.approx_distinct >= 1 and abs(
            row.approx_distinct - exact_distinct
        ) <= max(2, 0.05 * exact_distinct)


@parametrize_jobs(quality.approx_join_keys)
def test_join_keys_include_high_overlap_and_exclude_low_overlap_pairs(rows, naive):
    value_sets = {
        key: set(values)
        for key, values in naive.column_values().items()
        if len(set(values)) >= 10
    }
    exact_jaccard = {
        tuple(sorted(["/".join(a), "/".join(b)])): len(value_sets[a] & value_sets[b])
        / len(value_sets[a] | value_sets[b])
        for a, b in combinations(value_sets, 2)
        if a[:2] != b[:2]
    }
    estimates = {row[:2]: row.overlap for row in rows}
    assert len(estimates) == len(rows) > 0
    assert {pair for pair, overlap in exact_jaccard.items() if overlap >= 0.3} <= set(
        estimates
    )
    assert all(
        exact_jaccard[pair] >= 0.1 and abs(exact_jaccard[pair] - overlap) <= 0.1
        for pair, overlap in estimates.items()
    )


@parametrize_jobs(quality.renamed_column_matching)
def test_renamed_columns_are_detected_and_never_appear_in_the_same_file(rows, naive):
    expected_renames = set()
    for output, lines in outputs(naive.lines).items():
        names = columns(lines)
        expected_renames |= {
            (*output, frozenset([name, f"{name}_novo"]))
            for name in names
            if f"{name}_novo" in names
        }
    assert expected_renames and expected_renames <= {
        (*row[:2], frozenset([row.old_name, row.new_name])) for row in rows
    }
    for row in rows:
        headers = [
            line.table.names
            for line in naive.lines
            if line.output == row[:2] and line.rows and not line.lone
        ]
        assert any(row.old_name in names for names in headers) and any(
            row.new_name in names for names in headers
        )
        assert not any(
            row.old_name in names and row.new_name in names for names in headers
        )


@parametrize_jobs(indicators.approx_price_quantiles)
def test_price_quantiles_are_within_one_percent_rank_error(rows, data_dir):
    sql = """SELECT table_code, procedure_code, list_sort(list(amount / quantity)) FROM stay_items
        WHERE table_code IS NOT NULL AND procedure_code IS NOT NULL AND quantity > 0 AND amount > 0 GROUP BY ALL"""
    prices = {row[:2]: row[2] for row in run_sql(sql, data_dir)[1]}
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in prices.items()],
    )
    for row in rows:
        values, n = prices[row[:2]], row.n_items
        for q, estimate in zip((0.25, 0.5, 0.75, 0.99), row[3:], strict=True):
            min_rank = max(1, math.floor((q - 0.01) * n))
            max_rank = min(n, math.ceil((q + 0.01) * n))
            assert (
                values[min_rank - 1] * (1 - 1e-12)
                <= estimate
                <= values[max_rank - 1] * (1 + 1e-12)
            )


@parametrize_jobs(indicators.stay_cost_model)
def test_cost_model_scores_every_billed_stay(rows, data_dir):
    sql = f"SELECT stay_id, stay_id % 5 = 0, ln(amount) FROM ({read_validation_sql('stay_facts')}) WHERE amount > 0"
    assert_same_rows([row[:3] for row in rows], run_sql(sql, data_dir)[1])
    assert np.isfinite([row.predicted for row in rows]).all()


@parametrize_jobs(indicators.operator_peer_groups)
def test_operators_are_assigned_to_nearest_peer_group_centroid(rows, data_dir):
    sql = """SELECT operator_id, ln(avg(beneficiaries)), ln(1 + 10000 * sum(complaints) / sum(beneficiaries))
        FROM (SELECT DISTINCT * FROM operator_months
              QUALIFY published_at = max(published_at) OVER (PARTITION BY operator_id, ref_month))
        WHERE beneficiaries > 0 AND complaints >= 0 GROUP BY ALL"""
    assert_same_rows([row[:3] for row in rows], run_sql(sql, data_dir)[1])
    features = np.array([row[1:3] for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    indices_by_group = group_by(range(len(rows)), lambda i: rows[i].peer_group)
    assert sorted(indices_by_group) == [0, 1, 2, 3]
    centroids = np.array(
        [features[indices_by_group[group]].mean(axis=0) for group in range(4)]
    )
    nearest_groups = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert np.mean(nearest_groups == [row.peer_group for row in rows]) >= 0.98
