from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
import pytest

from afluente.llm import queries
from afluente.llm.digest_index import DigestIndex
from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.plans import get_executed_plan, uses_python_udf
from tests.llm.samples import (
    Doc,
    create_docs_df,
    build_edge_case_corpus,
    preserves_clashing_columns,
)


def test_keeps_one_row_per_distinct_text_on_edge_cases(spark, tmp_path):
    docs, expected = build_edge_case_corpus(), []
    for text in {doc.text or "" for doc in docs}:
        ids = sorted(
            (doc.doc_id for doc in docs if (doc.text or "") == text),
            key=lambda n: (n is None, -(n or 0)),
        )
        expected += [
            (doc_id, ids[0], len(ids), i == 0, brute.sha256(text))
            for i, doc_id in enumerate(ids)
        ]
    dedup_result = DigestIndex(spark, str(tmp_path / "it's an index")).deduplicate(
        create_docs_df(spark, docs, "kept", "row_no")
    )
    assert_same_rows(dedup_result.verdicts().collect(), expected)

    deduped_df = dedup_result.kept_documents()
    rows = deduped_df.collect()
    assert preserves_clashing_columns(deduped_df, rows) and not uses_python_udf(
        deduped_df
    )
    expected_kept = [
        (doc_id, digest) for doc_id, _, _, is_kept, digest in expected if is_kept
    ]
    assert_same_rows(
        [(row.doc_id, brute.sha256(row.text or "")) for row in rows], expected_kept
    )


def test_reopened_index_deduplicates_against_previous_batches(spark, tmp_path):
    initial_index = DigestIndex(spark, str(tmp_path), n_buckets=2)
    initial_index.deduplicate(
        create_docs_df(spark, [Doc(n, f"text {n}") for n in range(40)])
    )
    spark.sql(f"DROP TABLE {initial_index.table_name}")

    reopened_index = DigestIndex(spark, str(tmp_path), n_buckets=7)
    new_batch_df = create_docs_df(
        spark, [Doc(50, "text 3"), Doc(51, "new"), Doc(52, "new")]
    )
    for _attempt in range(2):
        rows = (
            reopened_index.deduplicate(new_batch_df)
            .verdicts()
            .drop("text_sha256")
            .collect()
        )
        assert_same_rows(
            rows, [(50, 3, 1, False), (51, 52, 2, False), (52, 52, 2, True)]
        )

    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.glob("buckets_2/*.parquet")
    ]
    assert (
        sum(map(len, digests_per_file)) == 41
        and len(digests_per_file) == 3
        and all(digests == sorted(digests) for digests in digests_per_file)
    )


@pytest.mark.parametrize("n_buckets", [None, 2])
def test_aggregates_before_anti_join_without_shuffling_index(
    spark, tmp_path, n_buckets
):
    groups_df = spark.sql(
        "SELECT binary(string(id % 2)) AS digest, count(*) AS group_size FROM range(9) GROUP BY 1"
    )
    plan = get_executed_plan(
        DigestIndex(spark, str(tmp_path), n_buckets).unseen(groups_df)
    )
    join_plan, _, index_plan = plan.partition("partial_count")
    assert "SortMergeJoin" in join_plan and "LeftAnti" in join_plan
    assert "Bucketed: true" in index_plan and "Exchange" not in index_plan


def test_empty_table(spark, tmp_path):
    assert (
        DigestIndex(spark, str(tmp_path))
        .deduplicate(create_docs_df(spark, []))
        .verdicts()
        .collect()
        == []
    )


def test_job_matches_validation_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        expected = connection.execute(
            queries.read_validation_sql("exact_dedup")
        ).fetchall()
    assert_same_rows(queries.exact_dedup(spark, corpus_dir).collect(), expected)
