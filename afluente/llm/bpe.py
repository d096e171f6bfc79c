"""Encode texts to token ids and back with a byte-level BPE ``tokenizer.json``.

Results match the ``tokenizers`` library with no special tokens added, no truncation and no
padding. No shuffle is needed: the file is broadcast, and each worker builds its lookup tables once.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afluente import storage
from afluente.llm.backtracking import BacktrackingEncoder
from afluente.llm.batches import with_computed_columns
from afluente.llm.corpus import text_or_empty
from afluente.llm.pretokens import PreTokenizer, token_bytes

# In vocabularies with an end-of-word suffix, the last byte of a word maps to a separate symbol.
_WORD_END_OFFSET = 256
_SLICE_BYTES = 4 << 20
_CACHE_BYTES = 112 << 20
_CACHE_ENTRY_BYTES = 130


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``token_ids`` column. Special tokens found in the text are encoded as their own ids.

    Null and empty texts produce an empty list, and texts are never truncated. Rows are independent, so
    document ids, ties and duplicates have no effect. See the package docstring for empty input and other columns.
    """
    get_codec = _broadcast_codec(docs, tokenizer_path)
    output_ddl = "token_ids array<int>"
    return with_computed_columns(
        docs,
        text_or_empty(),
        lambda texts: [get_codec().encode(texts)],
        output_ddl,
        _SLICE_BYTES,
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded_text`` column.

    A null list is treated as empty, and null or unknown ids are skipped.
    """
    get_codec = _broadcast_codec(encoded, tokenizer_path)
    ids = F.col("token_ids").cast("array<int>")
    return with_computed_columns(
        encoded,
        ids,
        lambda id_lists: [get_codec().decode(id_lists)],
        "decoded_text string",
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, to inspect the text a model will receive."""
    get_codec = _broadcast_codec(docs, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = get_codec().encode(texts)
        return [ids, get_codec().decode(ids)]

    return with_computed_columns(
        docs,
        text_or_empty(),
        encode_and_decode,
        "token_ids array<int>, decoded_text string",
        _SLICE_BYTES,
    )


class BpeCodec:
    """Encodes and decodes Arrow arrays using a parsed ``tokenizer.json``."""

    def __init__(self, spec: dict):
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        vocabulary = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._pretokenize = PreTokenizer(spec)

        token_symbols = (
            (self._spelling(token), token_id) for token, token_id in vocabulary.items()
        )
        alphabet = {
            symbols: token_id
            for symbols, token_id in token_symbols
            if len(symbols) == 1
        }
        if len(alphabet) != (512 if self._suffix else 256):
            raise ValueError("the vocabulary lacks tokens for some bytes")
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = (
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        )
        self._encoder = BacktrackingEncoder(alphabet, merges)
        self._known = _PretokenCache(self._encode_pretoken)

        # Without a decoder, the output is the raw vocabulary strings joined by spaces.
        self._separator = b"" if spec["decoder"] else b" "
        to_bytes = token_bytes if spec["decoder"] else str.encode
        bytes_by_id = {
            token_id: to_bytes(token) for token, token_id in vocabulary.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        # An Arrow binary array stores all token bytes in one buffer, with an offset table indexed by token id.
        self._offset_table = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary()
        ).fill_null(b"")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each distinct word in the batch once where possible, falling back to per-text encoding."""
        raw_texts = texts.to_pylist()
        normalized = list(map(self._spaced_words, raw_texts))
        fallback_rows = [row for row, words in enumerate(normalized) if words is None]
        indices = np.arange(len(raw_texts))
        indices[fallback_rows] = len(raw_texts) + np.arange(len(fallback_rows))
        fast_path_ids = self._encode_words(
            pa.array([words or "" for words in normalized], pa.string())
        )
        return pa.concat_arrays(
            [
                fast_path_ids,
                _unpack_token_ids(
                    [self._encode_text(raw_texts[row]) for row in fallback_rows]
                ),
            ]
        ).take(indices)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        unknown_id = len(self._offset_table) - 1
        ids = np.minimum(
            id_lists.flatten().fill_null(unknown_id).to_numpy().view(np.uint32),
            unknown_id,
        )
        pieces = self._offset_table.take(ids)
        offsets = np.append(
            0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        is_known = pc.binary_length(pieces).to_numpy() > 0
        if not is_known.all():
            pieces = pieces.filter(is_known)
            offsets = np.append(0, np.cumsum(is_known))[offsets]
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces), self._separator
        )
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )

    def _spaced_words(self, text: str) -> str | None:
        can_encode_by_word = (
            self._pretokenize.drops_spaces and not self._added_pattern.search(text)
        )
        return self._pretokenize.normalise(text) if can_encode_by_word else None

    def _encode_words(self, normalized: pa.Array) -> pa.Array:
        words = pc.split_pattern(normalized, " ")
        dict_encoded = words.flatten().dictionary_encode()
        cache = self._known
        split = self._pretokenize.split
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed = [
            cache.get(word) or b"".join(map(cache.__getitem__, split(word)))
            for word in distinct_words
        ]
        ids_per_word = _unpack_token_ids(packed).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def _encode_text(self, text: str) -> bytes:
        packed = []
        for i, part in enumerate(self._added_pattern.split(text)):
            if i % 2:
                packed.append(array("i", [self._added[part]]))
            elif part:
                packed += map(self._known.__getitem__, self._pretokenize(part))
        return b"".join(packed)

    def _encode_pretoken(self, pretoken: str) -> bytes:
        return array(
            "i",
            self._encoder.encode(
                _bytes_to_symbols(pretoken.encode(), bool(self._suffix))
            ),
        ).tobytes()

    def _spelling(self, token: str) -> str:
        stem = token.removesuffix(self._suffix) or token
        return _bytes_to_symbols(token_bytes(stem), stem != token)


class _PretokenCache(dict):
    """Cache of packed token ids by pre-token, cleared when it exceeds its size limit."""

    def __init__(self, encode_pretoken: Callable[[str], bytes]):
        self._encode_pretoken = encode_pretoken
        self._n_bytes = 0

    def __missing__(self, pretoken: str) -> bytes:
        if self._n_bytes > _CACHE_BYTES:
            self.clear()
            self._n_bytes = 0
        packed = self[pretoken] = self._encode_pretoken(pretoken)
        self._n_bytes += _CACHE_ENTRY_BYTES + len(pretoken) + len(packed)
        return packed


def _unpack_token_ids(packed: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), np.int32))


def _bytes_to_symbols(content: bytes, is_word_end: bool) -> str:
    return content[:-1].decode("latin-1") + chr(
        content[-1] + _WORD_END_OFFSET * is_word_end
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for token in spec["added_tokens"]:
        unsupported += [
            name for name in ("single_word", "lstrip", "rstrip") if token[name]
        ]
        if token["normalized"] and spec["normalizer"]:
            unsupported.append("normalized added tokens")
    if model.get("type", "BPE") != "BPE":
        unsupported.append(f"model {model['type']}")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"decoder {spec['decoder']['type']}")
    if unsupported:
        raise ValueError(
            f"unsupported tokenizer options: {', '.join(sorted(set(unsupported)))}"
        )


def _broadcast_codec(df: DataFrame, tokenizer_path: str) -> Callable[[], BpeCodec]:
    content = storage.read_file(tokenizer_path)
    _validate_tokenizer_spec(json.loads(content))
    broadcast_content = df.sparkSession.sparkContext.broadcast(content)
    return lambda: _load_codec(broadcast_content.value)


@lru_cache(maxsize=1)
def _load_codec(content: bytes) -> BpeCodec:
    return BpeCodec(json.loads(content))
