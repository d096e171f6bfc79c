"""Normalise and pre-tokenize text according to a ``tokenizer.json`` file."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache, partial

import regex
from tokenizers import Tokenizer

# The default pattern of byte-level pre-tokenizers, followed by the pattern for vocabularies
# with end-of-word markers, which never matches whitespace.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LATIN_CHARS = "".join(map(chr, range(0x300)))
_NON_LATIN_PATTERN = re.compile(f"[^\\x00-{_LATIN_CHARS[-1]}]")
_CHARACTER_CLASS_PATTERN = re.compile(
    r"\[(?:\\.|[^\]\\])*\]|\\[pP]\{\w+\}|\\[sSwWdD]|(\\.)"
)
_OTHER_WHITESPACE = regex.findall(r"[^\S ]", "".join(map(chr, range(0x3001))))

# Byte-level vocabularies map printable bytes to themselves and the rest, in order, to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTE_MAP = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)


def token_bytes(token: str) -> bytes:
    """Decode a token of a byte-level vocabulary to its raw bytes."""
    return token.translate(_NON_PRINTABLE_BYTE_MAP).encode("latin-1")


class PreTokenizer:
    """A callable that splits text into pre-tokens.

    Common steps run as plain string operations, several times faster than in the ``tokenizers``
    library, which tracks offsets. It falls back to that library for other steps, and for texts with recently
    added characters, where the library's Unicode tables may differ from Python's.
    """

    def __init__(self, spec: dict):
        splitters = _flatten_steps(spec["pre_tokenizer"], "pretokenizers")
        if not splitters or splitters[-1]["type"] != "ByteLevel":
            raise ValueError("only byte-level tokenizers are supported")
        self._normalisers = [
            _build_normaliser(step)
            for step in _flatten_steps(spec["normalizer"], "normalizers")
        ]
        self._pattern = _pattern(splitters) if all(self._normalisers) else None
        self._latin_pattern = self._pattern and _compile_latin_pattern(self._pattern)
        # When true, the space-separated segments of a text can be pre-tokenized independently.
        self.drops_spaces = (
            self._pattern is not None and self._pattern.pattern == _WORD_PATTERN
        )
        spec_without_vocab = spec | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(spec_without_vocab))

    def __call__(self, text: str) -> list[str]:
        if (normalised := self.normalise(text)) is not None:
            return self.split(normalised)
        normalised = (
            self._library.normalizer.normalize_str(text) if self._normalisers else text
        )
        return [
            token_bytes(piece).decode()
            for piece, _ in self._library.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    def normalise(self, text: str) -> str | None:
        """Return the normalised ``text``, or ``None`` if it needs the ``tokenizers`` fallback."""
        if self._pattern is None or not all(
            map(_is_stable_character, _find_non_latin_chars(text))
        ):
            return None
        for step in self._normalisers:
            text = step(text)
        return text

    def split(self, normalised: str) -> list[str]:
        """Split the output of ``normalise`` into pre-tokens."""
        return (
            self._pattern if _find_non_latin_chars(normalised) else self._latin_pattern
        ).findall(normalised)


def _flatten_steps(step: dict | None, sequence_key: str) -> list[dict]:
    if step is None:
        return []
    return step[sequence_key] if step["type"] == "Sequence" else [step]


def _build_normaliser(step: dict) -> Callable[[str], str] | None:
    match step:
        case {"type": "NFC"}:
            return partial(unicodedata.normalize, "NFC")
        case {"type": "Lowercase"}:
            # The library lowercases each character separately, so a word-final sigma must not get its final form.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return _collapse_spaces
    return None


def _collapse_spaces(text: str) -> str:
    for space in _OTHER_WHITESPACE:
        text = text.replace(space, " ")
    return re.sub("  +", " ", text) if "  " in text else text


def _pattern(splitters: list[dict]) -> regex.Pattern | None:
    match splitters:
        case [{"add_prefix_space": False, "use_regex": True}]:
            return regex.compile(_BYTE_LEVEL_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return regex.compile(pattern)
    return None


def _find_non_latin_chars(text: str) -> set[str]:
    return set() if text.isascii() else set(_NON_LATIN_PATTERN.findall(text))


def _compile_latin_pattern(pattern: regex.Pattern) -> re.Pattern | regex.Pattern:
    """Compile ``pattern`` for Latin-only text, expanding its character classes so the faster ``re`` can run it."""

    def expand_character_class(match: re.Match) -> str:
        return (
            match[1]
            or f"[{re.escape(''.join(regex.findall(match[0], _LATIN_CHARS)))}\\U0010ffff]"
        )

    try:
        return re.compile(
            _CHARACTER_CLASS_PATTERN.sub(expand_character_class, pattern.pattern)
        )
    except (re.error, regex.error):
        return pattern


@lru_cache(maxsize=1 << 16)
def _is_stable_character(character: str) -> bool:
    """Return False for unassigned characters and for combining marks added after Unicode 3.2."""
    category = unicodedata.category(character)
    return category != "Cn" and (
        category[0] != "M" or unicodedata.ucd_3_2_0.category(character) != "Cn"
    )
