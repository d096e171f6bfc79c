"""Tests for CSV parsing: dialect detection, quoting, and byte-range reads that must match a whole-file read.

The malformed text and bytes are synthetic.
"""

from __future__ import annotations

import csv
import io
import random
from unittest.mock import patch

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from afluente.quality.defects import audit_csv_files, with_verified_encoding
from afluente.sources import delimited
from afluente.sources.blocks import ListBlock
from afluente.sources.files import list_files
from afluente.sources.tabular import (
    column_names,
    make_column_filter,
    probe_files,
    scan_blocks,
    scan_rows,
)
from tests import naive
from tests.compare import assert_same_rows

CSV_FRAGMENTS = [
    b"a",
    b";",
    b";",
    b'"',
    b'"',
    b"\n",
    b"\r",
    b"\r\n",
    b" ",
    b"\\",
    b"\0",
    "é".encode(),
    naive.BOM,
]

messy_csv_bytes = st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=60).map(b"".join)
cell_text = st.text('a;,"\r\n é\0\ufeff', max_size=5)


def read_csv_head(content):
    return delimited.read_csv_header(io.BytesIO(content))


@pytest.mark.parametrize(
    ("content", "dialect"),
    [
        (b"", ("utf-8", False, ";")),
        (b"one column\n1,5\n", ("utf-8", False, ";")),
        (b"\xef\xbb\xbf\r\n\r\na|b\n", ("utf-8", True, "|")),
        (b'"a,b,c";d\n', ("utf-8", False, ";")),
        (b'"a\n;b",c\n', ("utf-8", False, ",")),
        (b'5" pipe|b|c;"d|e|f"\n', ("utf-8", False, "|")),
        (b"a;b\tc|d\n", ("utf-8", False, "\t")),
        (b"S\xe3o,b\n", ("latin1", False, ",")),
        (b"a,b\n\xc3", ("latin1", False, ",")),
        pytest.param(
            b"x" * 99_999 + "é|".encode(),
            ("utf-8", False, "|"),
            id="character cut by the sample",
        ),
        pytest.param(
            b"x" * 100_000 + b"\xe3",
            ("utf-8", False, ";"),
            id="latin1 after the sample",
        ),
    ],
)
def test_detects_dialect(content, dialect):
    head = read_csv_head(content)
    assert (head.encoding, head.has_bom, head.sep) == dialect


def test_duplicate_column_names_are_suffixed_once_unless_distinct_is_set():
    assert column_names(["ID", "", "id", " x", "a_6", "a", "A"]) == [
        "id",
        "_2",
        "id_3",
        " x",
        "a_6",
        "a",
        "a_7",
    ]
    assert column_names(["a", "a_3", "a"]) == ["a", "a_3", "a_3"]
    assert column_names(["a", "a_3", "a"], distinct=True) == ["a", "a_3", "a_3_3"]


@settings(max_examples=1_500, deadline=None)
@given(messy_csv_bytes, st.integers(1, 20), st.integers(1, 20))
@example(naive.BOM + b'"\n"\na', 1, 1)
def test_byte_range_reads_match_whole_file_read(content, range_bytes, block_bytes):
    stream = io.BytesIO(content)
    head = delimited.read_csv_header(stream, sep=";")
    records = [head.header] if head.header else []
    in_quotes = False
    with patch.object(delimited, "BLOCK_BYTES", block_bytes):
        for start in range(0, len(content), range_bytes):
            for block in delimited.record_blocks(
                stream, head, start, start + range_bytes, in_quotes
            ):
                records += delimited.split_records(block, "utf-8", ";")
            in_quotes = delimited.compute_quote_transition(
                stream, head, start, start + range_bytes
            )[in_quotes]
    assert records == naive.records(content.removeprefix(naive.BOM).decode(), ";")[0]


@settings(max_examples=1_500, deadline=None)
@given(messy_csv_bytes, st.sampled_from([b"a", b"a;b"]))
def test_arrow_parser_matches_python_and_preserves_ragged_record_order(block, header):
    head = read_csv_head(header)
    width, (records, open_quote) = len(head.header), naive.records(block.decode(), ";")
    parsed = delimited.parse_with_arrow(block, head, list(range(width)))
    if records and not open_quote:
        arrow_block, ragged_records = parsed
        assert arrow_block.rows().to_pylist() == [
            [cell or None for cell in [*row, ""][:width]] for row in records
        ]
        assert ragged_records == [row for row in records if len(row) != width]
    else:
        assert parsed is None or not len(parsed[0])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(cell_text, cell_text, cell_text), min_size=1),
    st.sampled_from([[], [1], [2, 0, 1]]),
)
def test_arrow_and_list_blocks_are_equivalent(rows, positions):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows(rows)
    arrow_block, _ = delimited.parse_with_arrow(
        buffer.getvalue().encode(), read_csv_head(b"a;b;c"), positions
    )
    list_block = ListBlock(
        [[row[index] or None for index in positions] for row in rows]
    )
    columns = [None, *range(len(positions))]
    assert arrow_block.rows().to_pylist() == list_block.rows()
    assert bytes(arrow_block.to_csv(columns, ['o,"', "G"])) == list_block.to_csv(
        columns, ['o,"', "G"]
    )
    assert bytes(arrow_block.to_csv([], ["", "G"])) == list_block.to_csv([], ["", "G"])
    for padded_columns in ([None, *columns], [*columns, None]):
        assert bytes(arrow_block.to_csv(padded_columns, [])) == list_block.to_csv(
            padded_columns, []
        )
    for index in range(len(positions)):
        values, counts, n_values = arrow_block.value_counts(index)
        assert (
            values.to_pylist(),
            counts.to_pylist(),
            n_values,
        ) == list_block.value_counts(index)


def test_large_file_with_quoted_newlines_is_split_across_tasks(
    spark, tmp_path, small_tasks
):
    rng = random.Random(2)
    notes = [
        "plain",
        '5" pipe',
        '"a;b"',
        '"' + "1;looks like a record\n" * 900 + '"',
        '"x""\r\n;""y"z',
        "São",
        "a;long",
    ]
    lines = (
        f"{i};{rng.choices(notes, [40, 9, 9, 0.1, 9, 9, 1])[0]}\r\n"
        for i in range(9_000)
    )
    content = f'id;note\r\n{"".join(lines)}0;"open'.encode("latin1")
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "big [1] 100%.csv").write_bytes(content)
    files_df = list_files(spark, tmp_path / "in")

    blocks = scan_blocks(files_df).withColumn("task", F.spark_partition_id()).collect()
    blocks.sort(key=lambda block: (block.start, block.first_row))
    assert len({block.task for block in blocks}) > 10
    assert [row for block in blocks for row in block.rows] == naive.table(
        content, ".csv"
    ).rows

    (report,) = audit_csv_files(files_df, str(tmp_path / "quarantine")).collect()
    assert (report.n_rows, report.n_long, report.open_quote) == (
        9_001,
        content.count(b"a;long"),
        True,
    )
    assert {
        tuple(row.fields[1:])
        for row in spark.read.parquet(str(tmp_path / "quarantine")).collect()
    } == {("a", "long")}


def test_unreadable_files_report_errors_without_failing_the_scan(spark, tmp_path):
    for name, content in {
        "good.csv": b"A;b\n1;2\n",
        "empty.csv": b"",
        "bad.xlsx": b"no",
        "notes.txt": b"a\n1\n",
    }.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "folder.csv").mkdir()
    files_df = spark.createDataFrame(
        [(str(path),) for path in (*tmp_path.iterdir(), tmp_path / "gone.csv")],
        "path string",
    )
    assert [
        naive.basename(row.path)
        for row in probe_files(files_df).collect()
        if row.error is None
    ] == ["good.csv"]
    assert_same_rows(
        scan_rows(files_df, make_column_filter("b")).select("names", "cells").collect(),
        [(["b"], ["2"])],
    )


def test_separator_can_be_overridden_and_encoding_verified_on_whole_file(spark):
    late_latin1_content = b"a,x;b\n" + b"1,5;2\n" * 20_000 + b"3,5;S\xe3o\n"
    files_df = spark.createDataFrame(
        [("t.csv", late_latin1_content, ";")], "path string, content binary, sep string"
    )
    assert scan_rows(files_df).tail(1)[0].cells == ["3,5", "S\ufffdo"]
    assert scan_rows(with_verified_encoding(files_df)).tail(1)[0].cells == [
        "3,5",
        "São",
    ]
