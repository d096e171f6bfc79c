"""Exact byte-pair encoding in linear time, without replaying merges.

A token sequence is the encoding of its text if and only if each adjacent pair is the encoding of its own
text (Berglund and van der Merwe, 2023). The encoder therefore picks the longest token compatible with the
previous one, and backtracks if there is none. Each prefix has only one valid encoding, so a position
that failed is never retried.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

import ahocorasick

_NO_TOKEN = -1
_MAX_CACHED_PAIRS = 1 << 18


class BacktrackingEncoder:
    """Encodes strings of symbols as BPE token ids.

    ``alphabet`` maps each single-character symbol to its token id. ``merges`` lists the ids
    ``(left, right, merged)`` in descending priority, each after the merges that produce its inputs.
    """

    def __init__(
        self, alphabet: Mapping[str, int], merges: Iterable[tuple[int, int, int]]
    ):
        self._pair_ranks: dict[tuple[int, int], int] = {}
        self._origins = dict.fromkeys(
            alphabet.values(), (_NO_TOKEN, _NO_TOKEN, _NO_TOKEN)
        )
        token_texts = {token: symbol for symbol, token in alphabet.items()}
        defined_tokens = set(token_texts)
        for rank, (left, right, merged) in enumerate(merges):
            if not {left, right} <= defined_tokens:
                raise ValueError(
                    f"merge {rank} uses a token that no earlier merge makes"
                )
            defined_tokens.add(merged)
            # Skip unreachable merges, whose inputs are never adjacent in any encoding.
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right)
            ):
                self._pair_ranks[left, right] = rank
                self._origins[merged] = (rank, left, right)
                token_texts[merged] = token_texts[left] + token_texts[right]

        self._automaton = ahocorasick.Automaton()
        for token, text in token_texts.items():
            self._automaton.add_word(text, (token, len(text) - 1))
        self._automaton.make_automaton()

        self._lengths = [0] * (max(token_texts) + 1)
        self._shorter = [_NO_TOKEN] * (max(token_texts) + 1)
        token_by_text = {text: token for token, text in token_texts.items()}
        for token, text in token_texts.items():
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._lengths[token] = len(text)
            self._shorter[token] = next(
                (
                    token_by_text[prefix]
                    for prefix in prefixes
                    if prefix in token_by_text
                ),
                _NO_TOKEN,
            )
        # Cache pair compatibility on demand, since a full table would have billions of entries.
        self._compatible: dict[int, bool] = {}

    def encode(self, symbols: str) -> list[int]:
        """Return the token ids that applying the merges in order would produce."""
        longest_match = [_NO_TOKEN] * (len(symbols) + 1)
        for end_index, (token, offset) in self._automaton.iter(symbols):
            longest_match[end_index - offset] = token

        lengths = self._lengths
        prefix_tokens = self._shorter
        pair_cache = self._compatible
        n_ids = len(self._lengths)
        tokens = []
        failed_positions = set()
        position = 0
        token = longest_match[0]
        while position < len(symbols):
            end = position + lengths[token]
            is_valid = end not in failed_positions
            if is_valid and tokens:
                is_valid = pair_cache.get(pair_key := tokens[-1] * n_ids + token)
                if is_valid is None:
                    if len(pair_cache) >= _MAX_CACHED_PAIRS:
                        pair_cache.clear()
                    is_valid = pair_cache[pair_key] = self._stay_apart(
                        tokens[-1], token
                    )
            if is_valid:
                tokens.append(token)
                position, token = end, longest_match[end]
                continue
            while prefix_tokens[token] == _NO_TOKEN:
                failed_positions.add(position)
                token = tokens.pop()
                position -= lengths[token]
            token = prefix_tokens[token]
        return tokens

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge crosses the boundary between two tokens by undoing their merges, latest first."""
        rank_limit = math.inf
        while self._pair_ranks.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_inner), (right_rank, right_inner, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_inner, left_rank
            elif right_rank != _NO_TOKEN:
                # Merges of equal rank apply left to right, so one across the boundary would take precedence.
                right, rank_limit = right_inner, right_rank + 1
            else:
                return True
        return False
