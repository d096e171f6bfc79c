"""Count the tokens in each text under a unigram model, without building the segmentations.

The best segmentation of a prefix does not depend on what follows it. The distinct pre-tokens of many
texts can therefore share one trie, where each node's forward score is computed once and a pre-token's
terminal node stores its token count. A text's count is the sum over its pre-tokens. No shuffle is needed.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from afluente import storage
from afluente.llm.batches import with_computed_columns
from afluente.llm.corpus import text_or_empty

SPACE_MARKER = "▁"
# Scores are fixed-point, in units of 1 / _SCORE_SCALE, so sums and ties do not depend on summation order.
_SCORE_SCALE = 1 << 16
_UNKNOWN_PENALTY = 10.0
# Bytes of text processed per trie, which bounds the size of the trie.
_TRIE_TEXT_BYTES = 8 << 20


@dataclass(frozen=True)
class UnigramModel:
    """A vocabulary of pieces and their log-probabilities. Pieces represent a space as ``SPACE_MARKER``.

    An out-of-vocabulary character scores well below all pieces. It counts as one token, or as one token
    per UTF-8 byte with ``byte_fallback``.
    """

    log_probabilities: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramModel:
        """Load the pieces and scores from a SentencePiece model file.

        A BPE model stores merge ranks instead of scores. Its pieces are assigned probabilities by rank
        using Zipf's law, so token counts only approximate those of the original model.
        """
        model = sentencepiece.SentencePieceProcessor(
            model_proto=storage.read_file(path)
        )
        piece_ids = range(len(model))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = [model.get_score(piece_id) for piece_id in normal_ids]
        if all(score.is_integer() for score in scores):
            ranks = range(1, len(normal_ids) + 1)
            harmonic_sum = sum(1 / rank for rank in ranks)
            scores = [-math.log(rank * harmonic_sum) for rank in ranks]
        return cls(
            dict(zip(map(model.id_to_piece, normal_ids), scores, strict=True)),
            any(map(model.is_byte, piece_ids)),
        )

    def extend(
        self, context: str, character: str
    ) -> tuple[str, list[tuple[int, int, int]]]:
        """Append ``character`` to ``context``, the longest suffix so far that is a proper prefix of some piece.

        Returns the new context, and ``(length, score, tokens)`` for each piece that ends at ``character``.
        """
        suffixes = [(context + character)[start:] for start in range(len(context) + 1)]
        scores = self.log_probabilities
        matches = [
            (len(piece), round(scores[piece] * _SCORE_SCALE), 1)
            for piece in suffixes
            if piece in scores
        ]
        if character not in scores:
            matches.append(
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self.byte_fallback else 1,
                )
            )
        return (
            next((suffix for suffix in suffixes if suffix in self._piece_starts), ""),
            matches,
        )

    @cached_property
    def _piece_starts(self) -> set[str]:
        return {
            piece[:end]
            for piece in self.log_probabilities
            for end in range(1, len(piece))
        }

    @cached_property
    def _unknown_score(self) -> int:
        return round(
            (min(self.log_probabilities.values(), default=0) - _UNKNOWN_PENALTY)
            * _SCORE_SCALE
        )


class PrefixTrie:
    """A trie of pre-tokens. ``scores`` and ``counts`` hold the score and token count of each node's best segmentation."""

    def __init__(self, model: UnigramModel):
        self.scores, self.counts = [0], [0]
        self._model = model
        self._contexts = [""]
        self._children: dict[int, int] = {}
        self._extensions: dict[str, tuple] = {}

    def insert(self, pretoken: str) -> int:
        """Insert ``pretoken`` and return its terminal node. Only new nodes are scored; ties favor fewer tokens."""
        scores = self.scores
        counts = self.counts
        contexts = self._contexts
        children = self._children
        node, path = 0, [0]
        for character in pretoken:
            parent = node
            node = children.setdefault(ord(character) << 32 | node, len(contexts))
            if node == len(contexts):
                extension = self._extensions.get(
                    cache_key := contexts[parent] + character
                )
                if extension is None:
                    extension = self._extensions[cache_key] = self._model.extend(
                        contexts[parent], character
                    )
                best_score, best_count = -(1 << 62), 0
                for length, piece_score, n_tokens in extension[1]:
                    ancestor = path[-length]
                    score = scores[ancestor] + piece_score
                    if (
                        score > best_score
                        or score == best_score
                        and counts[ancestor] + n_tokens < best_count
                    ):
                        best_score = score
                        best_count = counts[ancestor] + n_tokens
                contexts.append(extension[0])
                scores.append(best_score)
                counts.append(best_count)
            path.append(node)
        return node


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``n_pretokens``, ``n_tokens`` and the ``log_probability`` of each text's best segmentation.

    Each text is prefixed with a space and split before every space, with no other normalization. Null and
    empty texts have no tokens, and long texts and words are never truncated. Rows are processed independently,
    so ids, ties and duplicates do not matter. See the package docstring for empty tables and other columns.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    output_schema = "n_pretokens long, n_tokens long, log_probability double"
    return with_computed_columns(
        docs,
        text_or_empty(),
        lambda texts: _count_tokens_batch(broadcast_model.value, texts),
        output_schema,
        _TRIE_TEXT_BYTES,
    )


def _count_tokens_batch(model: UnigramModel, texts: pa.Array) -> list[np.ndarray]:
    is_nonempty = pc.binary_length(texts).to_numpy() > 0
    words = pc.split_pattern(texts.filter(is_nonempty), " ")
    n_words = np.zeros(len(texts), np.int64)
    n_words[is_nonempty] = words.value_lengths()
    encoded_words = words.flatten().dictionary_encode()
    trie = PrefixTrie(model)
    # Insert in sorted order for cache locality: consecutive words visit mostly the same nodes.
    order = pc.sort_indices(encoded_words.dictionary).to_numpy()
    terminal_nodes = np.empty(len(order), np.int64)
    terminal_nodes[order] = [
        trie.insert(SPACE_MARKER + word)
        for word in encoded_words.dictionary.take(order).to_numpy(False)
    ]

    def sum_per_text(node_values: list[int]) -> np.ndarray:
        word_values = np.asarray(node_values)[terminal_nodes][
            encoded_words.indices.to_numpy()
        ]
        return np.diff(
            np.append(0, np.cumsum(word_values))[np.cumsum(n_words)], prepend=0
        )

    return [
        n_words,
        sum_per_text(trie.counts),
        sum_per_text(trie.scores) / _SCORE_SCALE,
    ]
