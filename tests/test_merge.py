"""Tests for merging staged files, verified against the output files as a standard CSV reader sees them."""

from __future__ import annotations

import csv
import re
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PythonException

from afluente import (
    GroupOutputs,
    Merge,
    NothingRead,
    compact_outputs,
    merge_lines,
    merge_manifests,
    tasks,
    unified_table,
    union_relaxed,
)
from afluente.sinks import parts as part_writer
from afluente.sinks.manifests import write_manifests
from afluente.sources import delimited
from afluente.sources.manifests import MANIFEST_COLUMNS
from tests.compare import assert_same_rows

LINES_SCHEMA = "line_id long, dataset string, run_id long, " + ", ".join(
    f"{name} string" for name in MANIFEST_COLUMNS
)


@pytest.fixture
def staged(spark, tmp_path):
    """Return a function that stages files and returns their manifest lines as a DataFrame."""

    def stage_files(files):
        for name, text in files.items():
            (tmp_path / name).write_text(text, encoding="utf-8")
        rows = [
            (
                n,
                "d",
                1,
                str(tmp_path / name),
                name,
                name,
                "url",
                name,
                "",
                "arquivo_remoto",
            )
            for n, name in enumerate(files)
        ]
        return spark.createDataFrame(rows, LINES_SCHEMA)

    return stage_files


def parts(folder: Path) -> list[list[list[str]]]:
    """Return the CSV records of each part file in an output directory."""
    return [
        list(csv.reader(path.read_bytes().decode().splitlines(keepends=True)))
        for path in sorted(folder.iterdir())
    ]


def build_numbered_csv_files(n_files: int, n_rows: int) -> dict[str, str]:
    return {
        f"{k}_A.csv": "n;note\n"
        + "".join(f'{k * n_rows + n};"a\nb"\n' for n in range(n_rows))
        for k in range(n_files)
    }


def read_row_numbers(folder: Path) -> list[int]:
    return [int(row[0]) for part in parts(folder) for row in part[1:]]


def test_append_keeps_existing_parts_and_overwrite_replaces_only_affected_groups(
    staged, tmp_path
):
    output_dir = tmp_path / "out"
    lineage_columns = ["arquivo_origem", "grupo_mescla"]
    merge_lines(
        staged(
            {
                "1_A.csv": "X;y\n1;2,5\n",
                "2_A.csv": "z,x\n3,4\n",
                "1_B.csv": "x|w\n0.5|007\n",
            }
        ),
        output_dir,
    )
    part_a = [
        ["x", "y", "z", *lineage_columns],
        ["1", "2,5", "", "1_A.csv", "A"],
        ["4", "", "3", "2_A.csv", "A"],
    ]
    part_b = [["x", "w", *lineage_columns], ["0.5", "007", "1_B.csv", "B"]]
    assert (parts(output_dir / "d/mescla_A"), parts(output_dir / "d/mescla_B")) == (
        [part_a],
        [part_b],
    )

    outputs = merge_lines(
        staged({"3_A.csv": "a.b;y\ntrue;6\n", "4_A.csv": "unused\n"}), output_dir
    ).outputs
    assert parts(output_dir / "d/mescla_A") == [
        part_a,
        [
            ["x", "y", "z", "a.b", *lineage_columns],
            ["", "6", "", "true", "3_A.csv", "A"],
        ],
    ]
    assert_same_rows(
        outputs.table("d", "A", ["y"]).select("y").collect(),
        [("2,5",), (None,), ("6",)],
    )
    unified_df = unified_table(outputs, "d")
    assert unified_df.dtypes[:5] == [
        ("x", "double"),
        ("y", "string"),
        ("z", "bigint"),
        ("a.b", "boolean"),
        ("w", "string"),
    ]
    assert_same_rows(
        unified_df.select("x", "w").collect(),
        [(1.0, None), (4.0, None), (None, None), (0.5, "007")],
    )

    merge_lines(
        staged({"5_A.csv": "new\n7\n", "5_B.csv": "unused\n"}),
        output_dir,
        mode="overwrite",
    )
    assert (parts(output_dir / "d/mescla_A"), parts(output_dir / "d/mescla_B")) == (
        [[["new", *lineage_columns], ["7", "5_A.csv", "A"]]],
        [part_b],
    )
    assert len(list(output_dir.glob("_merges/*/replaced/d/mescla_A/*.csv"))) == 2

    next((output_dir / "d/mescla_A").iterdir()).write_bytes(b"")
    with pytest.raises(PythonException, match="no header"):
        outputs.rows().count()


def test_large_groups_and_files_are_split_evenly_and_preserve_row_order(
    staged, tmp_path, small_tasks
):
    merge = merge_lines(
        staged(build_numbered_csv_files(2, 20_000) | {"B.csv": "b\n1\n"}),
        tmp_path / "out",
    )
    assert read_row_numbers(tmp_path / "out/d/mescla_A") == list(range(40_000))
    row_counts = [
        row.n_rows for row in merge.outputs.parts().filter("merge_slug = 'A'").collect()
    ]
    assert len(row_counts) > 20 and max(row_counts) < 2 * sum(row_counts) / len(
        row_counts
    )


def test_interrupted_merge_publishes_nothing_and_resumes_without_duplicates(
    spark, staged, tmp_path
):
    lines_df = staged(build_numbered_csv_files(6, 50))
    output_dir = tmp_path / "out"
    interrupted_merge = Merge(lines_df, output_dir, name="nightly", wave_bytes=1_000)
    first_wave, second_wave, *_ = interrupted_merge.waves
    part_inodes = {
        row.part: Path(row.part).stat().st_ino
        for row in interrupted_merge.finish_wave(first_wave).collect()
    }
    interrupted_merge.write_wave(second_wave)
    assert (
        not (output_dir / "d").exists()
        and GroupOutputs(spark, output_dir).rows().count() == 0
    )

    def interrupt_before_save(df, path, retry):
        df.collect()
        raise KeyboardInterrupt

    with patch(
        "afluente.sinks.outputs.save_table", interrupt_before_save
    ), pytest.raises(KeyboardInterrupt):
        merge_lines(lines_df, output_dir, name="nightly")
    with pytest.raises(RuntimeError, match="'nightly' stopped while publishing"):
        merge_lines(lines_df, output_dir, name="another")

    for _ in range(2):
        assert (
            merge_lines(lines_df, output_dir, name="nightly").outputs.rows().count()
            == 300
        )
        assert read_row_numbers(output_dir / "d/mescla_A") == list(range(300))
    assert set(part_inodes.values()) < {
        path.stat().st_ino for path in (output_dir / "d/mescla_A").iterdir()
    }
    with pytest.raises(ValueError, match="different input"):
        merge_lines(lines_df.filter("line_id > 0"), output_dir, name="nightly")


def test_files_failing_after_validation_are_skipped_without_affecting_others(
    staged, tmp_path, small_tasks
):
    # The unclosed quote is synthetic test data; valid rows precede it.
    files = build_numbered_csv_files(3, 4_000) | {
        "9_A.csv": "n\n" + "-1\n" * 9_000 + '"open\n' + "-2\n" * 30_000
    }
    lines_df = staged(files)
    output_dir = tmp_path / "out"
    write_part = part_writer._write_part
    assert Merge(lines_df, output_dir, name="nightly").totals.n_read == 4
    (tmp_path / "1_A.csv").unlink()

    def write_with_low_record_limit(part, ranges):
        with patch.object(delimited, "_MAX_RECORD_BYTES", 1_000):
            return write_part(part, ranges)

    def map_with_low_record_limit(df, keys, task, outputs):
        return tasks.map_runs(df, keys, write_with_low_record_limit, outputs)

    for _ in range(2):
        with patch.object(part_writer, "map_runs", map_with_low_record_limit):
            merge = merge_lines(lines_df, output_dir, name="nightly")
        assert read_row_numbers(output_dir / "d/mescla_A") == [
            *range(4_000),
            *range(8_000, 12_000),
        ]
        errors = dict(
            merge.outcomes.filter("status != 'read'")
            .select("arquivo_origem", "message")
            .collect()
        )
        assert errors.keys() == {"1_A.csv", "9_A.csv"}
        assert "does not exist" in errors["1_A.csv"] and "too long" in errors["9_A.csv"]


def test_file_contents_are_not_shuffled_and_leave_no_temporary_copy(
    spark, staged, tmp_path
):
    lines_df = staged({"1_A.csv": "", "2_A.csv": ""})
    files = [(str(tmp_path / f"{n}_A.csv"), f"n\n{n}\n".encode()) for n in (1, 2)]
    status_store = spark._jsparkSession.sharedState().statusStore()
    merge_lines(
        lines_df,
        tmp_path / "out",
        contents=spark.createDataFrame(files, "path string, content binary"),
    )
    assert read_row_numbers(tmp_path / "out/d/mescla_A") == [1, 2]

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = status_store.executionsList()
    recent_indices = range(max(executions.size() - 12, 0), executions.size())
    plans = "".join(
        executions.apply(i).physicalPlanDescription() for i in recent_indices
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plans)
    assert (
        "content#" in plans
        and shuffle_inputs
        and not any("content#" in columns for columns in shuffle_inputs)
    )
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("afluente/contents_*")
    )


def test_duplicate_column_names_and_late_non_ascii_bytes_lose_no_data(staged, tmp_path):
    lines_df = staged({"1_A.csv": "a,a_3,a\n1,2,3\n", "1_B.csv": ""})
    (tmp_path / "1_B.csv").write_bytes(
        b"city\n" + b"Rio\n" * 30_000 + "São\n".encode("latin1")
    )
    merge_lines(lines_df, tmp_path / "out", verify_encoding=True)
    assert [row[:3] for row in parts(tmp_path / "out/d/mescla_A")[0]] == [
        ["a", "a_3", "a_3_3"],
        ["1", "2", "3"],
    ]
    assert parts(tmp_path / "out/d/mescla_B")[-1][-1][0] == "São"


def test_compaction_aligns_columns_after_schema_drift(spark, staged, tmp_path, caplog):
    output_dir = tmp_path / "out"
    merge_lines(staged({"1_A.csv": 'x\n" 1,"\n', "1_B.csv": "b\n0\n"}), output_dir)
    merge_lines(staged({"2_A.csv": "y;x\n2;3\n", "3_A.csv": "x\n4\n"}), output_dir)
    assert "1 output(s)" in caplog.text and "compact_outputs" in caplog.text
    unaffected_files = list((output_dir / "d/mescla_B").iterdir())

    expected = [
        (" 1,", None, "1_A.csv", "A"),
        ("3", "2", "2_A.csv", "A"),
        ("4", None, "3_A.csv", "A"),
    ]
    for _ in range(2):
        assert (
            compact_outputs(spark, output_dir).drifted().isEmpty()
            and len(parts(output_dir / "d/mescla_A")) == 1
        )
        assert (
            spark.read.csv(str(output_dir / "d/mescla_A"), header=True).collect()
            == expected
        )
    assert list((output_dir / "d/mescla_B").iterdir()) == unaffected_files
    assert (
        merge_lines(staged({"4_A.csv": "y\n5\n", "2_B.csv": "b\n6\n"}), output_dir)
        .outputs.rows()
        .count()
        == 6
    )


def test_written_manifest_can_be_merged_into_its_own_directory(spark, staged, tmp_path):
    manifest_path = tmp_path / "run" / "manifesto_arquivos.csv"
    lines_df = staged({'b,"é_A.csv': "b\n1\n", "a_A.csv": "a\n2\n"}).selectExpr(
        "line_id * 99999 AS line_id",
        *MANIFEST_COLUMNS,
        f"'{manifest_path}' AS manifest_path",
    )
    for _ in range(2):
        assert write_manifests(lines_df).first().n_lines == 2
    assert manifest_path.read_bytes().startswith(
        b"\xef\xbb\xbf" + ",".join(MANIFEST_COLUMNS).encode() + b"\r\n"
    )

    (group,) = merge_manifests(spark, manifest_path).groups().collect()
    assert Path(group.output_path) == tmp_path / "run/mescla_A"
    assert parts(Path(group.output_path))[0][1:] == [
        ["1", "", 'b,"é_A.csv', "A"],
        ["", "2", "a_A.csv", "A"],
    ]


def test_missing_and_empty_manifests_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="does not exist"):
        merge_manifests(spark, tmp_path / "m.csv")
    (tmp_path / "m.csv").write_text(",".join(MANIFEST_COLUMNS))
    with pytest.raises(ValueError, match="lists no file"):
        merge_manifests(spark, tmp_path / "m.csv")


def test_single_file_is_passed_through_without_writing_output(staged, tmp_path):
    merge = merge_lines(staged({"x_A.csv": "a\n1\n"}), tmp_path / "out")
    assert [(row.grupo_mescla, row.cells) for row in merge.lone_rows().collect()] == [
        ("A", ["1"])
    ]
    assert merge.outputs.is_empty() and not (tmp_path / "out/d").exists()
    assert [tuple(row) for row in merge.unified("d").collect()] == [(1, "x_A.csv", "A")]


def test_numbers_widened_to_string_keep_original_formatting(staged, tmp_path):
    merge_lines(
        staged({"1_A.csv": "a\n1.50\n", "2_A.csv": "a\n1e3\n"}), tmp_path / "out"
    )
    unified_df = merge_lines(
        staged({"lone.csv": "a\ntext\n"}), tmp_path / "out"
    ).unified("d")
    assert sorted(row.a for row in unified_df.collect()) == ["1.50", "1e3", "text"]


def test_merge_raises_when_no_file_is_read(staged, tmp_path):
    with pytest.raises(NothingRead):
        merge_lines(
            staged({"empty.csv": "", "dicionario.csv": "a\n1\n"}), tmp_path / "out"
        )


def test_relaxed_union_widens_types_instead_of_parsing(spark):
    left_df = spark.createDataFrame(
        [(1, 1, True, 1)], "code long, amount long, flag boolean, `n.o` int"
    )
    right_df = spark.createDataFrame(
        [("007", 0.5, 2, 2**40, "x")],
        "CODE string, amount double, flag long, `n.o` long, e string",
    )
    assert [tuple(row) for row in union_relaxed([left_df, right_df]).collect()] == [
        ("1", 1.0, "true", 1, None),
        ("007", 0.5, "2", 2**40, "x"),
    ]
