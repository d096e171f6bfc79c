from __future__ import annotations

from pyspark.sql import functions as F

from afluente.llm import queries
from afluente.llm.unit_dedup import remove_repeated_units
from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.samples import (
    Doc,
    create_docs_df,
    build_edge_case_corpus,
    preserves_clashing_columns,
    generate_prose,
    read_sample,
)


def test_removes_duplicate_lines_on_edge_cases(spark):
    docs = build_edge_case_corpus()
    result_df = remove_repeated_units(
        create_docs_df(spark, docs, "removed_spans", "clean_text", "priority")
    )
    rows = result_df.collect()
    expected = brute.remove_repeated_lines(docs, 1)
    assert len(rows) == len(docs) and preserves_clashing_columns(result_df, rows)
    assert all(
        (row.removed_spans, row.clean_text) == expected[brute.key(row)] for row in rows
    )
    assert {row.clean_text for row in rows if row.doc_id in (301, 311, 312)} == {""}
    assert all(row.clean_text == row.text for row in rows if row.doc_id in (20, 300))


def test_removes_whole_paragraphs_and_ranks_by_priority_before_doc_id(spark):
    docs = [
        Doc(1, "né\n\nOne\ntwo\n \n\nOne\nthree", "crawl"),
        Doc(2, "ONE two", "books"),
        Doc(0, "né", None),
    ]
    priority = F.when(F.col("source") == "books", 0).when(F.col("source") == "crawl", 1)
    result_df = remove_repeated_units(
        create_docs_df(spark, docs), "paragraph", priority=priority
    )
    expected = [
        (0, [(0, 2)], ""),
        (1, [(4, 15)], "né\n\nOne\nthree"),
        (2, [], "ONE two"),
    ]
    assert_same_rows(
        result_df.select("doc_id", "removed_spans", "clean_text").collect(), expected
    )


def test_removes_short_lines_only_within_duplicate_passages(spark):
    wrapped = generate_prose("wrapped", 60, words_per_line=4)
    double_spaced = wrapped.replace("\n", "\n\n")
    incidental_overlap = f"Yes.\n{generate_prose('own', 30)}\n{wrapped.splitlines()[3]}"
    docs = [
        Doc(1, f"Yes.\n{wrapped}"),
        Doc(2, f"Before\n{wrapped}\nAfter"),
        Doc(3, double_spaced),
        Doc(4, incidental_overlap),
    ]
    clean_texts = dict(
        remove_repeated_units(create_docs_df(spark, docs), min_chars=100)
        .select("doc_id", "clean_text")
        .collect()
    )
    assert clean_texts == {
        1: docs[0].text,
        2: "Before\nAfter",
        3: "\n" * 14,
        4: incidental_overlap,
    }


def test_empty_table(spark):
    assert remove_repeated_units(create_docs_df(spark, [])).collect() == []


def test_job_keeps_short_duplicate_lines_but_removes_short_duplicate_documents(
    spark, tmp_path
):
    docs = [
        Doc(1, "One\nShare this page\nTwo"),
        Doc(2, "Three\nShare this page\nFour"),
        Doc(3, "Hi"),
        Doc(4, "Hi"),
    ]
    create_docs_df(spark, docs).select(*Doc._fields).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.substring_dedup(spark, str(tmp_path)).select(
        "doc_id", "removed_spans"
    )
    assert_same_rows(result_df.collect(), [(1, []), (2, []), (3, []), (4, [(0, 2)])])


def test_job_removes_duplicate_passages_within_lines_but_keeps_shared_footers(
    spark, tmp_path
):
    passage = generate_prose("quoted", 51, words_per_line=51)
    footer = "\nShare this page"
    docs = [
        Doc(1, f"First {passage} ends{footer}"),
        Doc(2, f"Then {passage} follows{footer}"),
        Doc(
            3,
            f"Also {generate_prose('quoted', 51, words_per_line=7).upper()} wrapped{footer}",
        ),
        Doc(
            4, f"Only {generate_prose('quoted', 49, words_per_line=49)} differs{footer}"
        ),
        Doc(5, generate_prose("own", 80) + footer),
    ]
    create_docs_df(spark, docs).select(*Doc._fields).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.substring_dedup(spark, str(tmp_path)).select(
        "doc_id", "removed_spans"
    )
    spans = [(5, 5 + len(passage))]
    assert_same_rows(
        result_df.collect(), [(1, []), (2, spans), (3, spans), (4, []), (5, [])]
    )


def test_removes_duplicate_word_windows_on_edge_cases(spark):
    docs = build_edge_case_corpus()
    result_df = remove_repeated_units(
        create_docs_df(spark, docs, "stretches", "anchor"), window_words=3
    )
    rows = result_df.collect()
    expected = brute.remove_repeated_lines(docs, 1, 3)
    assert len(rows) == len(docs) and preserves_clashing_columns(result_df, rows)
    assert all(
        (row.removed_spans, row.clean_text) == expected[brute.key(row)] for row in rows
    )


def test_job_matches_brute_force(spark, corpus_dir):
    docs = read_sample(corpus_dir)
    reference_results = brute.remove_repeated_lines(docs, 100, 50)
    expected = []
    for doc in docs:
        (spans, clean_text), n_chars = reference_results[brute.key(doc)], len(
            doc.text or ""
        )
        expected.append(
            (
                doc.doc_id,
                n_chars,
                n_chars - len(clean_text),
                len(spans),
                spans,
                brute.sha256(clean_text),
            )
        )
    assert_same_rows(queries.substring_dedup(spark, corpus_dir).collect(), expected)
