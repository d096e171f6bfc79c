from __future__ import annotations

from collections import Counter
from itertools import accumulate, cycle

import pytest

from afluente.llm import queries
from afluente.llm.mixing import cyclic_weights, mix_sources, named_weights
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


def assert_standard_mix(rows: list, docs: list[Doc]) -> None:
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_tokens = Counter()
    for doc in docs:
        source_sizes[doc.source] += len(brute.words(doc.text))
        max_doc_sizes[doc.source] = max(
            max_doc_sizes[doc.source], len(brute.words(doc.text))
        )
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([3, 1, 2]),
        )
    )
    budget = 1.5 * source_sizes.total()
    targets = brute.compute_mix_targets(source_sizes, weights, budget, 2)
    expected = [
        (
            doc.doc_id,
            len(brute.words(doc.text)),
            source_sizes[doc.source],
            float(targets[doc.source]),
        )
        for doc in docs
    ]
    assert_same_rows([row[:4] for row in rows], expected)

    for row in rows:
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_tokens[row.source] += row.taken
    assert budget - max(max_doc_sizes.values()) < sampled_tokens.total() <= budget
    for source, target in targets.items():
        assert (
            target - max_doc_sizes[source]
            <= sampled_tokens[source]
            <= target + max_doc_sizes.total()
        )


def test_mixes_distinct_documents_on_edge_cases(spark):
    docs = build_edge_case_corpus() + [Doc(30, "", "wordless")]
    mix = queries.standard_mix(create_docs_df(spark, docs, "epoch", "target"))
    summary = mix.summary().collect()
    assert_standard_mix(summary, list(set(docs)))

    mixed_df = mix.documents("epoch")
    rows = mixed_df.collect()
    assert preserves_clashing_columns(mixed_df, rows)
    expected = [
        (row.doc_id, row.size, epoch) for row in summary for epoch in range(row.copies)
    ]
    assert_same_rows(
        [(row.doc_id, len(brute.words(row.text)), row.epoch) for row in rows], expected
    )


def test_stream_respects_weights_at_every_prefix_and_is_independent_of_partitioning(
    spark,
):
    docs = [
        Doc(n, generate_prose(n, 5 + n % 6), ["big", "big", "small", "unwanted"][n % 4])
        for n in range(600)
    ]
    weight_fn = named_weights({"big": 1, "small": 3})

    def collect_stream(df) -> list:
        mixed_df = mix_sources(df, weight_fn, budget_share=0.6, max_epochs=3).documents(
            "token_offset"
        )
        return sorted(
            mixed_df.select("token_offset", "doc_id", "source", "text").collect()
        )

    rows = collect_stream(create_docs_df(spark, docs))
    assert rows == collect_stream(create_docs_df(spark, docs[::-1]).repartition(5))
    sizes = [len(brute.words(row.text)) for row in rows]
    sampled_tokens = Counter()
    assert [row.token_offset for row in rows] == [0, *accumulate(sizes)][:-1]
    for row, size in zip(rows, sizes, strict=True):
        sampled_tokens[row.source] += size
        assert abs(sampled_tokens["big"] - sampled_tokens["small"] / 3) <= 10
    assert set(sampled_tokens) == {
        "big",
        "small",
    } and sampled_tokens.total() == pytest.approx(0.6 * 4500, abs=10)
    small_ids = [row.doc_id for row in rows if row.source == "small"]
    assert len(set(small_ids[:150])) == 150 < len(small_ids) and small_ids[
        :150
    ] != sorted(small_ids[:150])


def test_empty_table(spark):
    assert (
        mix_sources(create_docs_df(spark, []), cyclic_weights([1])).summary().collect()
        == []
    )


def test_job_matches_brute_force(spark, corpus_dir):
    assert_standard_mix(
        queries.source_mix(spark, corpus_dir).collect(), read_sample(corpus_dir)
    )
