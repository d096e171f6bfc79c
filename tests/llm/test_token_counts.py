from __future__ import annotations

import math
import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from afluente.llm import queries
from afluente.llm.token_counts import (
    SPACE_MARKER,
    PrefixTrie,
    UnigramModel,
    count_tokens,
)
from tests.llm.samples import (
    create_docs_df,
    build_edge_case_corpus,
    preserves_clashing_columns,
    read_sample,
)


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_FILE)


def viterbi(model: UnigramModel, unknown_log_prob: float, word: str) -> tuple[int, int]:
    """Return a word's best segmentation score, scaled by 65,536, and the minimum token count with that score."""
    best = [(0, 0)]
    for end in range(1, len(word) + 1):
        candidates = []
        for start in range(max(end - 20, 0), end):
            piece, (score, negative_count) = word[start:end], best[start]
            if piece in model.log_probabilities:
                candidates.append(
                    (
                        score + round(model.log_probabilities[piece] * 65_536),
                        negative_count - 1,
                    )
                )
            elif len(piece) == 1:
                n_tokens = len(piece.encode()) if model.byte_fallback else 1
                candidates.append(
                    (
                        score + round(unknown_log_prob * 65_536),
                        negative_count - n_tokens,
                    )
                )
        best.append(max(candidates))
    return best[-1][0], -best[-1][1]


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.booleans(),
    st.lists(st.text("abé", max_size=12)),
)
def test_trie_matches_viterbi_and_scores_shared_prefixes_once(
    pieces, byte_fallback, words
):
    model = UnigramModel(pieces, byte_fallback)
    trie = PrefixTrie(model)
    for word in words:
        node = trie.insert(word)
        assert (trie.scores[node], trie.counts[node]) == viterbi(
            model, min(pieces.values()) - 10, word
        )
    assert len(trie.scores) == 1 + len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


def test_token_counts_match_per_word_viterbi_on_edge_cases(spark):
    model = UnigramModel.from_sentencepiece(model_path())
    docs = build_edge_case_corpus()
    unknown_log_prob = min(model.log_probabilities.values()) - 10
    result_df = count_tokens(create_docs_df(spark, docs, "n_tokens"), model)
    rows = result_df.collect()
    assert len(rows) == len(docs) and preserves_clashing_columns(result_df, rows)
    for row in rows:
        word_results = (
            [
                viterbi(model, unknown_log_prob, SPACE_MARKER + word)
                for word in row.text.split(" ")
            ]
            if row.text
            else []
        )
        assert (row.n_pretokens, row.n_tokens) == (
            len(word_results),
            sum(count for _, count in word_results),
        )
        assert row.log_probability == sum(score for score, _ in word_results) / 65_536


def test_converts_ranks_to_normalized_probabilities():
    model = UnigramModel.from_sentencepiece(model_path())
    assert (
        sum(map(math.exp, model.log_probabilities.values())) == pytest.approx(1)
        and model.byte_fallback
    )


def test_empty_table(spark):
    assert (
        count_tokens(create_docs_df(spark, []), UnigramModel({"a": -1.0})).collect()
        == []
    )


def test_job_matches_sentencepiece_within_tolerance(spark, corpus_dir):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path())
    expected = {
        doc.doc_id: len(reference_tokenizer.encode(doc.text or ""))
        for doc in read_sample(corpus_dir)
    }
    actual = {
        row.doc_id: row.n_tokens
        for row in queries.token_counts(spark, corpus_dir).collect()
    }
    assert actual.keys() == expected.keys()
    assert sum(abs(actual[doc_id] - n) for doc_id, n in expected.items()) < 0.08 * sum(
        expected.values()
    )
