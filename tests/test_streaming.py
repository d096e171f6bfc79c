"""Tests that streaming jobs are idempotent when a micro-batch is replayed after a crash before its commit."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from afluente.queries.tables import SCHEMAS
from afluente.streaming.inbox import run_available_now, read_inbox
from afluente.streaming.loading import ArchiveLoader, StreamingMerge
from afluente.streaming.monitors import LayoutMonitor, MonthlySpend
from tests.builders import build_zip
from tests.compare import assert_same_rows

EARLY = datetime(2023, 2, 1)
LATE = datetime(2023, 9, 1)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that runs a job on two batches; the second is processed, fails to commit and is replayed."""

    def run_with_replay(make_job, schema, first_batch, second_batch):
        inbox_dir = str(tmp_path / "inbox")
        job = make_job(read_inbox(spark, inbox_dir, schema), str(tmp_path / "job"))

        def process_and_fail(batch_df, batch_id):
            job.process(batch_df, batch_id)
            raise RuntimeError("killed")

        spark.createDataFrame(first_batch, schema).write.parquet(
            inbox_dir, mode="append"
        )
        run_available_now(job.writer())
        spark.createDataFrame(second_batch, schema).write.parquet(
            inbox_dir, mode="append"
        )
        with pytest.raises(StreamingQueryException, match="killed"):
            run_available_now(job.writer().foreachBatch(process_and_fail))
        run_available_now(job.writer())
        return job

    return run_with_replay


def test_each_manifest_line_is_merged_exactly_once(spark, feed):
    contents_df = spark.createDataFrame(
        [("a_G.csv", b"x\n1\n"), ("b_G.csv", b"y;x\n2;3\n")],
        "path string, content binary",
    )
    lines = [
        (n, 1, "d", name, name, name, "url", name, "", "t")
        for n, name in enumerate(["a_G.csv", "b_G.csv", "gone.csv"])
    ]
    job = feed(
        lambda stream_df, job_dir: StreamingMerge(stream_df, job_dir, contents_df),
        SCHEMAS["manifest_rows"],
        lines[:1],
        lines[1:],
    )
    assert_same_rows(
        job.outputs.table("d", "G").select("x", "y").collect(),
        [("1", None), ("3", "2")],
    )
    assert_same_rows(
        job.outcomes().select("line_id", "status").collect(),
        enumerate(["read", "read", "missing"]),
    )


def test_each_archive_is_stored_exactly_once(feed):
    # The corrupt archive is synthetic test data.
    archive = build_zip(("a.csv", "n\n1\n2\n"), ("empty.csv", ""), ("notes.txt", ""))
    response_bodies = {
        "x_A.zip": archive,
        "y_B.zip": archive,
        "none_B.zip": build_zip(),
        "bad_B.zip": b"?",
        "dicionario.zip": archive,
    }
    rows = [
        (f"https://data.example/{name}", 200, None, body)
        for name, body in response_bodies.items()
    ]
    job = feed(ArchiveLoader, SCHEMAS["remote_files"], rows[:1], rows[1:])
    expected = [
        ("A", 2, 1, 0, 2),
        ("B", 2, 1, 0, 2),
        ("B", 0, 0, 0, 0),
        ("B", 0, 0, 1, 0),
    ]
    assert_same_rows(job.summary().drop("url").collect(), expected)


def test_each_layout_alerts_once_and_late_files_update_registry(feed):
    second_batch = [
        ("late.csv", EARLY, b"A;B\n"),
        ("new.csv", LATE, b"b;a\n"),
        ("empty.csv", EARLY, b""),
    ]
    job = feed(
        LayoutMonitor,
        "path string, staged_at timestamp_ntz, content binary",
        [("first.csv", LATE, b"a;b\n1;2")],
        second_batch,
    )
    assert_same_rows(
        job.alerts.read().select("first_path", "batch_id").collect(),
        [("first.csv", 0), ("new.csv", 1)],
    )
    registry_rows = (
        job.register.read().select("first_path", "n_files", "first_seen").collect()
    )
    assert_same_rows(registry_rows, [("late.csv", 2, EARLY), ("new.csv", 1, LATE)])


def test_late_items_update_monthly_totals_exactly_once(feed):
    schema = "state string, ref_month date, amount decimal(12, 2), paid decimal(12, 2), published_at timestamp_ntz"
    on_time_row, late_row = (
        (None, date(2023, 1, 1), Decimal("1.25"), None, published_at)
        for published_at in (EARLY, LATE)
    )
    job = feed(MonthlySpend, schema, [on_time_row], [late_row, late_row])
    assert_same_rows(
        job.table.read().collect(),
        [(None, date(2023, 1, 1), 3, 2, Decimal("3.75"), 0, LATE)],
    )
