from __future__ import annotations

from afluente.llm import queries
from afluente.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    kept_documents,
    with_text_statistics,
)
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


def test_statistics_and_quality_flags_match_brute_force_on_edge_cases(spark):
    docs = build_edge_case_corpus()
    result_df = apply_quality_rules(
        create_docs_df(spark, docs, "n_words", "KEPT", "removed_lines", "clean_text")
    )
    rows = result_df.collect()
    expected = brute.quality(docs)
    assert (
        len(rows) == len(docs)
        and preserves_clashing_columns(result_df, rows)
        and not uses_python_udf(result_df)
    )
    for row in rows:
        actual_stats = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert actual_stats == brute.compute_text_stats(row.text)
        assert (row.base_failed, row.kept, row.clean_text) == expected[
            Doc(row.doc_id, row.text, row.source)
        ]

    by_id = {row.doc_id: row for row in rows}
    assert (
        by_id[100].kept
        and by_id[100].removed_lines == [5]
        and "newsletter" not in by_id[100].clean_text
    )
    assert by_id[9].depleted and not by_id[9].base_failed
    assert by_id[300].kept and by_id[300].removed_lines == []


def test_line_is_boilerplate_only_on_hosts_where_it_exceeds_both_thresholds(spark):
    def build_host_docs(
        host: str, n_with_footer: int, n_without_footer: int
    ) -> list[Doc]:
        return [
            Doc(
                n,
                generate_prose((host, n), 30) + "\nshare this" * (n < n_with_footer),
                host,
            )
            for n in range(n_with_footer + n_without_footer)
        ]

    docs_df = create_docs_df(
        spark,
        build_host_docs("often", 3, 1)
        + build_host_docs("few", 2, 0)
        + build_host_docs("rare", 3, 4),
    )
    filtered_df = kept_documents(
        docs_df, limits=QualityThresholds(line_documents=2, line_share=0.5)
    )
    rows = filtered_df.collect()
    assert (
        filtered_df.columns == docs_df.columns
        and preserves_clashing_columns(filtered_df, rows)
        and len(rows) == 13
    )
    assert {row.source for row in rows if "share this" in row.text} == {"few", "rare"}


def test_removes_line_in_over_100_documents_regardless_of_host_size(spark):
    bodies = [generate_prose(("large host", n), 24) for n in range(10_500)]
    clean_texts = [body + "\nsee also" * (n < 100) for n, body in enumerate(bodies)]
    docs = [
        Doc(n, text + "\nshare this" * (n < 101)) for n, text in enumerate(clean_texts)
    ]
    filtered_df = kept_documents(create_docs_df(spark, docs)).select("doc_id", "text")
    assert_same_rows(filtered_df.collect(), list(enumerate(clean_texts)))


def test_windows_differing_by_one_word_are_not_counted_as_repeats(spark):
    # With 300 variants of the phrase, a one-byte hash per word is guaranteed to collide.
    variants = " ".join(
        f"one two three four five six seven variant{n}" for n in range(300)
    )
    docs = [
        Doc(1, variants),
        Doc(2, f"{variants} and one two three four five six seven variant7"),
    ]
    assert dict(
        with_text_statistics(create_docs_df(spark, docs))
        .select("doc_id", "n_repeat_words")
        .collect()
    ) == {1: 0, 2: 16}


def test_empty_table(spark):
    assert apply_quality_rules(create_docs_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, corpus_dir):
    docs = read_sample(corpus_dir)
    quality_results = brute.quality(docs)
    expected = [
        (doc.doc_id, *brute.compute_text_stats(doc.text), *quality_results[doc][:2])
        for doc in docs
    ]
    assert_same_rows(
        [row[:8] for row in queries.quality_rules(spark, corpus_dir).collect()],
        expected,
    )
