from __future__ import annotations

import os.path
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from afluente.llm import bwt, queries
from afluente.llm.anchors import find_anchor_runs
from afluente.llm.suffix_dedup import remove_repeated_strings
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

repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"\x00", b"\xff", b"aaaaaaa"]), min_size=1
).map(b"".join)


@settings(deadline=None)
@given(st.lists(repetitive_bytes, min_size=1, max_size=4), st.integers(1, 60))
def test_merged_bwt_order_and_lcp_match_full_sort(shards, depth):
    transforms = [
        bwt.transform(np.frombuffer(shard, np.uint8), depth) for shard in shards
    ]
    merged = bwt.merge([transform.symbols for transform in transforms], depth)
    prefixes = [
        (shard * (depth + 1))[start : start + depth]
        for shard, transform in zip(shards, transforms, strict=True)
        for start in transform.positions
    ]
    sorted_prefixes = sorted(prefixes)
    assert merged.blocks.tolist() == [
        sorted_prefixes.index(prefix) for prefix in prefixes
    ]
    lcp_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip(sorted_prefixes, sorted_prefixes[1:], strict=False)
    ]
    assert merged.common_prefixes.tolist() == [0, *lcp_lengths]


@settings(deadline=None)
@given(
    st.lists(repetitive_bytes, min_size=1, max_size=4),
    st.integers(1, 8),
    st.integers(0, 8),
)
def test_each_window_has_one_content_defined_anchor(
    passages, anchor_length, extra_length
):
    window_length = anchor_length + extra_length
    passages = [passage + b"b" * window_length for passage in passages]
    covered_positions, anchor_by_window = [], {}
    for passage_idx, start, n_windows, anchor, occurrences in zip(
        *find_anchor_runs(passages, window_length, anchor_length), strict=True
    ):
        windows = [
            passages[passage_idx][offset : offset + window_length]
            for offset in range(start, start + n_windows)
        ]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert occurrences > 1 or len(set(windows)) == n_windows
        covered_positions += [
            (passage_idx, offset) for offset in range(start, start + n_windows)
        ]
    assert covered_positions == [
        (i, offset)
        for i, passage in enumerate(passages)
        for offset in range(len(passage) - window_length + 1)
    ]


def assert_matches_brute_force(
    spark, docs: list[Doc], length: int, **options: int
) -> None:
    result_df = remove_repeated_strings(
        create_docs_df(spark, docs, "removed_spans", "kept_bytes"), length, **options
    )
    rows = result_df.collect()
    expected = brute.remove_repeated_bytes(docs, length)
    assert len(rows) == len(docs) and preserves_clashing_columns(result_df, rows)
    for row in rows:
        assert (row.removed_spans, row.kept_bytes) == expected[
            brute.key(row)
        ], row.doc_id


def test_matches_brute_force_on_edge_cases_and_at_length_threshold(spark):
    unique_text = bytes(random.Random(0).choices(range(48, 123), k=40_000)).decode()
    edge_cases = [
        Doc(500, unique_text),
        Doc(
            501,
            f"!{unique_text[:99]}!{unique_text[200:300]}!{unique_text[8150:8250]}!{unique_text[16_000:36_000]}",
        ),
        Doc(502, unique_text[1000:1060]),
        Doc(503, unique_text[1060:1120]),
    ]
    assert_matches_brute_force(spark, build_edge_case_corpus() + edge_cases, 100)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "sample_share", [0.0, 1.0], ids=["no hot anchors", "hot anchors"]
)
def test_splits_oversized_anchor_groups_without_missing_duplicates(
    spark, monkeypatch, sample_share
):
    monkeypatch.setattr("afluente.llm.suffix_dedup._SAMPLE_SHARE", sample_share)
    shared_text = generate_prose("common", 12)
    docs = [
        Doc(
            n,
            f"{generate_prose(n, 10)} {shared_text[: 20 + n % 60]} {generate_prose(-n, 10)}",
        )
        for n in range(1, 150)
    ]
    docs += [Doc(200 + n, generate_prose("copy", 100)) for n in range(60)] + [
        Doc(300 + n, "ab" * (20 + n)) for n in range(40)
    ]
    assert_matches_brute_force(spark, docs + docs[-45:-35], 30, max_family_bytes=150)


def test_empty_table(spark):
    assert remove_repeated_strings(create_docs_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, corpus_dir):
    docs = read_sample(corpus_dir)
    reference_results = brute.remove_repeated_bytes(docs, 100)
    expected = []
    for doc in docs:
        (spans, kept_bytes), n_bytes = reference_results[brute.key(doc)], len(
            (doc.text or "").encode()
        )
        expected.append(
            (
                doc.doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                brute.sha256(kept_bytes),
            )
        )
    assert_same_rows(queries.suffix_dedup(spark, corpus_dir).collect(), expected)
