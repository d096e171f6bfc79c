from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from afluente.llm import queries
from afluente.llm.line_chunks import line_chunks, remove_repeated_chunks
from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.plans import uses_python_udf
from tests.llm.samples import (
    Doc,
    create_docs_df,
    build_edge_case_corpus,
    preserves_clashing_columns,
    generate_prose,
    read_sample,
)


@pytest.mark.parametrize("hash_bits", [64, 2])
def test_removes_duplicate_chunks_on_edge_cases_despite_hash_collisions(
    spark, hash_bits
):
    docs = build_edge_case_corpus()
    result_df = remove_repeated_chunks(
        create_docs_df(spark, docs, "removed_chunks", "clean_text"), hash_bits=hash_bits
    )
    rows = result_df.collect()
    expected = brute.without_repeated_chunks(docs)
    assert (
        len(rows) == len(docs)
        and preserves_clashing_columns(result_df, rows)
        and not uses_python_udf(result_df)
    )
    assert all(row.clean_text == expected[brute.key(row)] for row in rows)
    assert all(row.removed_chunks for row in rows if row.doc_id in (201, 202, 203))
    assert not any(
        row.removed_chunks for row in rows if row.doc_id in (20, 101, 200, 300)
    )
    assert {row.clean_text for row in rows if row.doc_id == 301} == {""}


def test_inserted_line_changes_only_adjacent_chunks(spark):
    text = generate_prose("block", 3_000)
    docs_df = create_docs_df(spark, [Doc(1, text), Doc(2, f"a new first line\n{text}")])
    chunks_by_id = dict(
        docs_df.select("doc_id", line_chunks(F.col("text"), 3, 4).chunk).collect()
    )
    assert "\n".join(chunks_by_id[1]) == text and len(chunks_by_id[1]) > 20
    assert len(set(chunks_by_id[1]) - set(chunks_by_id[2])) <= 2


def test_removes_duplicate_blocks_of_two_to_eight_lines_in_any_context(spark):
    docs, expected = [], []
    for n in range(140):
        n_lines, n_before = 2 + n % 7, n % 4
        block = generate_prose(("block", n), 12 * n_lines)
        original_text = "\n".join(
            [generate_prose(("above", n), 24), block, generate_prose(("below", n), 24)]
        )
        before = generate_prose(("before", n), 12 * n_before).splitlines()
        after = generate_prose(("after", n), n % 3 * 12).splitlines()
        docs += [
            Doc(n, original_text),
            Doc(1_000 + n, "\n".join([*before, block, *after])),
        ]
        expected += [
            (n, [], original_text),
            (1_000 + n, [(n_before, n_lines)], "\n".join(before + after)),
        ]
    result_df = remove_repeated_chunks(create_docs_df(spark, docs))
    assert_same_rows(
        result_df.select("doc_id", "removed_chunks", "clean_text").collect(), expected
    )


def test_removes_blocks_across_blank_lines_and_within_document_but_keeps_single_lines(
    spark,
):
    texts = [
        "a\nb\n\n \nc\nd",
        "e\nb\n\n \nc\nf",
        "g\nb\nh\nc",
        "i\nj\nk\ni\nj\nl\ni\nj",
    ]
    result_df = remove_repeated_chunks(
        create_docs_df(spark, [Doc(*id_and_text) for id_and_text in enumerate(texts)])
    )
    expected = [
        (0, [], texts[0]),
        (1, [(1, 4)], "e\nf"),
        (2, [], texts[2]),
        (3, [(3, 2), (6, 2)], "i\nj\nk\nl"),
    ]
    assert_same_rows(
        result_df.select("doc_id", "removed_chunks", "clean_text").collect(), expected
    )


def test_empty_table(spark):
    assert remove_repeated_chunks(create_docs_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, corpus_dir):
    docs = read_sample(corpus_dir)
    clean_texts = brute.without_repeated_chunks(docs)
    expected = [(doc.doc_id, brute.sha256(clean_texts[brute.key(doc)])) for doc in docs]
    assert_same_rows(
        queries.line_dedup(spark, corpus_dir).select("doc_id", "kept_sha256").collect(),
        expected,
    )
