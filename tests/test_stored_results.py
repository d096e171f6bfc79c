"""Tests for the auxiliary tables that jobs write and for the jobs' physical plans."""

from __future__ import annotations

import re
from datetime import date, datetime
from pathlib import Path

import pytest

from afluente.functions.values import parse_date, parse_integer
from afluente.indicators.stays import write_stay_facts
from afluente.quality.cleaning import apply_schema, build_column_mapping, standardize
from afluente.quality.duplicates import deduplicate_rows, find_duplicate_files
from afluente.quality.versions import diff_versions, build_version_history
from afluente.queries import discovery, formats, indicators, naming
from afluente.queries.tables import Tables
from afluente.session import get_shared_folder
from afluente.sources.tabular import probe_files, scan_rows
from tests.compare import assert_same_rows, run_sql
from tests.naive import ReferenceImplementation, basename, suffix, table


def create_files_df(spark, **csv_texts):
    rows = [
        ("d", "007", f"{name}.csv", f"{name}.csv", text.encode())
        for name, text in csv_texts.items()
    ]
    schema = "dataset string, merge_slug string, arquivo_origem string, path string, content binary"
    return spark.createDataFrame(rows, schema)


def stored(spark, path, *columns):
    return spark.read.parquet(str(path)).select(*columns).collect()


def run_job_and_read_table(job, spark, data_dir, prefix):
    """Run a built-in job and read the table it wrote to a new work folder starting with ``prefix``."""
    work_dir = Path(get_shared_folder(spark), "afluente")
    existing_paths = set(work_dir.glob(f"{prefix}_*"))
    job(spark, data_dir)
    (path,) = set(work_dir.glob(f"{prefix}_*")) - existing_paths
    return spark.read.parquet(str(path))


def test_invalid_rows_are_quarantined_with_raw_values_and_source_file(spark, tmp_path):
    files_df = create_files_df(spark, a="n;day\n1;01/02/2024\n x ;2024-02-03\n")
    typed_df = apply_schema(
        files_df, {"n": parse_integer, "day": parse_date}, str(tmp_path)
    ).select("n", "day", "misfits")
    assert_same_rows(
        typed_df.collect(), [(1, date(2024, 2, 1), []), (None, date(2024, 2, 3), ["n"])]
    )
    assert_same_rows(
        stored(spark, tmp_path / "quarantine", "arquivo_origem", "original.n"),
        [("a.csv", " x ")],
    )
    assert (tmp_path / "typed/dataset_dir=d").is_dir()


def test_standardize_uses_custom_missing_markers_and_maps_column_names(spark):
    files_df = create_files_df(spark, a="Razão Social;%;grupo_mescla\n ? ; - ;G\n")
    assert [
        row.fields for row in standardize(files_df, missing_markers=["?"]).collect()
    ] == [["coluna=-"]]
    column_mapping = (
        build_column_mapping(probe_files(files_df))
        .select("old_name", "new_name")
        .collect()
    )
    assert_same_rows(
        column_mapping, [("razão social", "razao_social"), ("%", "coluna")]
    )


def test_deduplicated_output_contains_each_row_once(spark, tmp_path):
    deduplicate_rows(
        scan_rows(create_files_df(spark, a="x;y\n1;\n1;\n2;3\n", b="X\n1\n")),
        str(tmp_path / "rows"),
    )
    deduplicated_rows = stored(
        spark, tmp_path / "rows", "fields", "n_copies", "arquivo_origem"
    )
    assert_same_rows(
        deduplicated_rows, [(["x=1"], 3, "a.csv"), (["x=2", "y=3"], 1, "a.csv")]
    )


def test_file_version_history_and_row_diffs_are_persisted(spark, tmp_path):
    csv_texts = ["n\n1\n1\n2\n", "n\n1\n1\n2\n", "N\n3\n2\n1\n"]
    for i, text in enumerate(csv_texts):
        (tmp_path / f"{i}.csv").write_text(text)
    rows = [(str(tmp_path / f"{i}.csv"), datetime(2025, 1 + i, 1)) for i in range(4)]
    files_df = spark.createDataFrame(rows, "path string, staged_at timestamp_ntz")
    lines_df = files_df.selectExpr(
        "'d' AS dataset",
        "'u' AS origem_url",
        "'o' AS arquivo_origem",
        "path AS caminho_local",
    )

    diff_versions(
        build_version_history(lines_df, files_df, str(tmp_path / "history")),
        str(tmp_path / "changes"),
    )
    assert_same_rows(
        stored(spark, tmp_path / "history", "version_no", "n_copies"), [(1, 2), (2, 1)]
    )
    changes = stored(
        spark, tmp_path / "changes", "version_no", "fields", "n_added", "n_removed"
    )
    assert_same_rows(changes, [(2, ["n=1"], 0, 1), (2, ["n=3"], 1, 0)])
    assert [row.keep_path for row in find_duplicate_files(files_df).collect()] == [
        rows[0][0]
    ]


def test_orphan_items_are_written_to_separate_table(spark, data_dir, tmp_path):
    tables = Tables(spark, data_dir)
    write_stay_facts(tables["hospital_stays"], tables["stay_items"], str(tmp_path))
    _, expected_orphans = run_sql(
        "FROM stay_items ANTI JOIN hospital_stays USING (stay_id)", data_dir
    )
    assert_same_rows(stored(spark, tmp_path / "orphan_items", "*"), expected_orphans)
    assert (tmp_path / "facts/admission_month=2023-03-01").is_dir()


def test_scans_and_crawls_record_read_failures(spark, data_dir):
    reference = ReferenceImplementation(data_dir)
    unreadable_paths = {
        path
        for path in reference.staged
        if not table(reference.contents.get(path), suffix(basename(path)))
    }
    scanned_df = run_job_and_read_table(
        formats.tabular_scan, spark, data_dir, "scanned_files"
    )
    assert {row.path for row in scanned_df.collect() if row.error} == unreadable_paths

    rejected_df = run_job_and_read_table(
        formats.manifest_scan, spark, data_dir, "rejected_manifests"
    )
    assert (
        "/odd/b/manifesto_arquivos.csv",
        "the manifest lists no file",
    ) in rejected_df.collect()

    failed_df = run_job_and_read_table(
        discovery.http_crawl, spark, data_dir, "crawl"
    ).filter("error IS NOT NULL")
    expected = [
        (row[0], row[2]) for row in reference.ingest_ledger() if row[1] == "listing"
    ]
    assert_same_rows(failed_df.select("source_id", "url").collect(), expected)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_name_functions_avoid_shuffle_and_use_only_accent_folding_arrow_udf(
    spark, data_dir, plan_of
):
    plan = plan_of(naming.group_key(spark, data_dir))
    assert not re.search("BatchEvalPython|InArrow|Exchange", plan)
    assert re.findall(r"ArrowEvalPython\n.*\nArguments: \[(\w+)", plan) == [
        "_fold_column"
    ]


def test_scan_uses_one_python_stage_and_does_not_shuffle_parsed_rows(
    spark, data_dir, plan_of
):
    assert not re.search(
        "MapInArrow|Exchange hash|- Exchange",
        plan_of(formats.tabular_scan(spark, data_dir)),
    )
    plan_tree = plan_of(scan_rows(formats.staged_files(spark, data_dir))).split("\n\n")[
        0
    ]
    after_parsing, _ = plan_tree.split("MapInArrow")
    assert "Exchange" not in after_parsing


def test_network_spend_association_prunes_largest_table_to_two_columns(
    spark, data_dir, plan_of
):
    plan = plan_of(indicators.network_spend_association(spark, data_dir))
    assert "ReadSchema: struct<stay_id:bigint,amount:decimal(12,2)>" in plan
    assert not re.search("Cartesian|NestedLoop", plan)
