from __future__ import annotations

import json
import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from afluente.llm import bpe, queries
from afluente.llm.backtracking import BacktrackingEncoder
from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.samples import (
    create_docs_df,
    build_edge_case_corpus,
    preserves_clashing_columns,
    read_sample,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "'s",
    "'LL",
    "ΟΣ",
    "İ",
    "e\u0301",
    "</w>",
]
EDGE_CASE_STRINGS += ["<|endoftext|>", "<|ENDOFTEXT|>", "\ua7cb", "\u1df6"]


def tokenizer_file_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def both(name: str) -> tuple[bpe.BpeCodec, Tokenizer]:
    return bpe.BpeCodec(
        json.loads(Path(tokenizer_file_path(name)).read_text())
    ), Tokenizer.from_file(tokenizer_file_path(name))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=25),
    st.text("ab", max_size=40),
)
def test_backtracking_matches_applying_merges_in_order(candidate_merges, text):
    tokens, merges = ["a", "b"], []
    for left, right in candidate_merges:
        left = left % len(tokens)
        right = right % len(tokens)
        if (
            tokens[left] + tokens[right] not in tokens
            and len(tokens[left] + tokens[right]) < 20
        ):
            merges.append((left, right, len(tokens)))
            tokens.append(tokens[left] + tokens[right])
    expected = "".join(f"<{tokens.index(symbol)}>" for symbol in text)
    for left, right, merged in merges:
        expected = expected.replace(f"<{left}><{right}>", f"<{merged}>")
    assert (
        "".join(
            f"<{token}>"
            for token in BacktrackingEncoder({"a": 0, "b": 1}, merges).encode(text)
        )
        == expected
    )


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.text(max_size=8) | st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_encode_matches_reference_tokenizer(name, texts):
    codec, reference_tokenizer = both(name)
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 400) | st.integers(49_000, 51_000), max_size=6),
        min_size=1,
        max_size=3,
    )
)
def test_decode_matches_reference_tokenizer(name, id_lists):
    codec, reference_tokenizer = both(name)
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [
        reference_tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]


def test_rejects_unsupported_options_that_change_token_ids():
    spec = json.loads(Path(tokenizer_file_path(BYTES)).read_text())
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.BpeCodec(spec)


def test_byte_level_round_trip_is_lossless_on_edge_cases(spark):
    docs = build_edge_case_corpus()
    result_df = bpe.decode(
        bpe.encode(
            create_docs_df(spark, docs, "token_ids", "decoded_text"),
            tokenizer_file_path(BYTES),
        ),
        tokenizer_file_path(BYTES),
    )
    rows = result_df.collect()
    assert len(rows) == len(docs) and preserves_clashing_columns(result_df, rows)
    assert all(row.decoded_text == (row.text or "") for row in rows)


def test_decode_ignores_null_arrays_and_invalid_ids(spark):
    token_ids_df = spark.createDataFrame(
        [(None,), ([None, 64, -1],)], "token_ids array<long>"
    )
    assert [
        row.decoded_text
        for row in bpe.decode(token_ids_df, tokenizer_file_path(BYTES)).collect()
    ] == ["", "a"]


def test_empty_table(spark):
    assert (
        bpe.round_trip(create_docs_df(spark, []), tokenizer_file_path(WORDS)).collect()
        == []
    )


def test_job_matches_reference_tokenizer(spark, corpus_dir):
    reference_tokenizer, expected = both(WORDS)[1], []
    for doc in read_sample(corpus_dir):
        ids = reference_tokenizer.encode(doc.text or "", add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc.doc_id,
                len(ids),
                brute.sha256(" ".join(map(str, ids))),
                brute.sha256(decoded),
            )
        )
    assert_same_rows(queries.bpe_round_trip(spark, corpus_dir).collect(), expected)
