"""Deduplicate lines or paragraphs across the corpus, and optionally long passages that cross their boundaries."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afluente.llm.anchors import find_anchor_runs
from afluente.llm.batches import map_batches, concat_ranges, iter_slices
from afluente.llm.corpus import DOC_KEY, document_key, materialize, text_or_empty
from afluente.llm.spans import remove_spans

# A unit includes its trailing delimiter. A paragraph ends at a blank line.
_UNIT_END_PATTERNS = {
    "line": re.compile(r"\n|\Z"),
    "paragraph": re.compile(r"\n(?:[^\S\n]*\n)+|\Z"),
}
# Indexed by code point. Higher code points are clipped to the last entry, as none of them is whitespace.
_IS_WORD_CHAR = np.array(
    [not chr(code_point).isspace() for code_point in range(0x3002)]
)
_WORD_SLICE_BYTES = 512 << 10

_UNIT_SCHEMA = (
    "priority double, doc_rank long, text_hash long, start int, end int, digest binary"
)
_SPAN_COLUMNS = [*DOC_KEY, "start", "end"]


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    min_chars: int = 1,
    priority: Column | None = None,
    window_words: int | None = None,
) -> DataFrame:
    """Remove every ``unit`` (``line`` or ``paragraph``) that has an earlier occurrence in any document.

    Units are compared after applying ``normalise``, and blank units are always kept. Occurrences are ordered
    by the numeric ``priority`` if given (ascending, nulls last), then by id, then by offset. Short units can
    repeat by chance, so consecutive duplicates are removed only if they total at least ``min_chars``
    characters or make up the whole text. Adds ``removed_spans`` (``start`` and exclusive ``end`` in code
    points of the original text) and ``clean_text``, the original text with those spans removed.

    If ``window_words`` is set, every sliding window of that many words is also a unit. A duplicate passage
    of that length is then removed regardless of where it starts and ends in a line, or how it is wrapped.

    Null and empty texts produce an empty string. Duplicate rows are not deduplicated against each other.
    See the package docstring for how null ids, ties, empty tables and other columns are handled.
    """
    if unit not in _UNIT_END_PATTERNS:
        raise ValueError(f"unit must be one of {sorted(_UNIT_END_PATTERNS)}")
    if window_words is not None and window_words < 1:
        raise ValueError("window_words must be at least 1")
    priority = (
        F.lit(0.0)
        if priority is None
        else F.coalesce(priority.cast("double"), F.lit(float("inf")))
    )
    texts = docs.select(
        priority.alias("priority"), *document_key(), text_or_empty().alias("text")
    )
    duplicate_spans = _find_duplicate_unit_spans(
        materialize(
            map_batches(
                texts, partial(_hash_units, _UNIT_END_PATTERNS[unit]), _UNIT_SCHEMA
            ),
            "units",
        )
    )
    if window_words:
        duplicate_spans = duplicate_spans.union(
            _find_duplicate_window_spans(texts, window_words)
        )
    return remove_spans(docs, duplicate_spans, text_or_empty(), "clean_text", min_chars)


def normalise(unit: str) -> str:
    """Apply NFKC normalization and case folding, then trim and collapse whitespace."""
    return " ".join(unicodedata.normalize("NFKC", unit).casefold().split())


def _get_first_occurrences(units: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the first unit for each digest, with its ``extra_cols`` and the digest's row count ``n``."""
    first = F.min(F.struct("priority", *_SPAN_COLUMNS, *extra_cols)).alias("first")
    return (
        units.groupBy("digest")
        .agg(first, F.count("*").alias("n"))
        .select("digest", "first.*", "n")
    )


def _find_duplicate_unit_spans(units: DataFrame) -> DataFrame:
    """Return the spans of all ``units`` except the first for each digest. ``units`` should be materialized."""
    location = F.struct(*DOC_KEY, "start")
    first_occurrences = materialize(
        _get_first_occurrences(units)
        .filter("n > 1")
        .select("digest", location.alias("first_place")),
        "first_units",
    )
    return (
        units.join(first_occurrences, "digest")
        .filter(location != F.col("first_place"))
        .select(_SPAN_COLUMNS)
    )


def _find_duplicate_window_spans(texts: DataFrame, n_words: int) -> DataFrame:
    """Return spans that cover exactly the windows of ``n_words`` words that have an earlier occurrence.

    One digest per word would be larger than the corpus, so consecutive windows with the same anchor are
    first hashed as a single *anchor run*, which catches exact duplicates. Equal windows have equal anchors,
    so only distinct runs that share an anchor are then compared window by window.
    """
    hashed_runs = map_batches(
        texts,
        partial(_hash_anchor_runs, n_words),
        f"{_UNIT_SCHEMA}, anchor long, occurrences int",
    )
    shared_runs = materialize(
        _filter_shared_anchors(materialize(hashed_runs, "stretches")),
        "shared_stretches",
    )
    distinct_runs = materialize(
        _get_first_occurrences(shared_runs, "anchor", "occurrences").drop(
            "digest", "n"
        ),
        "distinct_stretches",
    )
    runs_by_doc = (
        _filter_shared_anchors(distinct_runs)
        .groupBy(*DOC_KEY)
        .agg(F.collect_list(F.array("start", "end")).alias("stretches"))
    )
    windows = map_batches(
        texts.join(runs_by_doc.hint("merge"), DOC_KEY),
        partial(_hash_windows, n_words),
        _UNIT_SCHEMA,
    )
    return _find_duplicate_unit_spans(shared_runs).union(
        _find_duplicate_unit_spans(materialize(windows, "windows"))
    )


def _filter_shared_anchors(runs: DataFrame) -> DataFrame:
    """Return the ``runs`` whose anchor occurs more than once among them. ``runs`` should be materialized."""
    anchor_counts = runs.groupBy("anchor").agg(F.sum("occurrences").alias("n"))
    return runs.join(
        materialize(anchor_counts.filter("n > 1").drop("n"), "shared_anchors").hint(
            "merge"
        ),
        "anchor",
    )


def _hash_units(
    end_pattern: re.Pattern, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            units = []
            for row, text in enumerate(batch["text"][rows].to_pylist(), rows.start):
                start = 0
                for end in map(re.Match.end, end_pattern.finditer(text)):
                    if normalized := normalise(text[start:end]):
                        units.append(
                            (
                                row,
                                start,
                                end,
                                xxhash.xxh3_128_digest(normalized.encode()),
                            )
                        )
                    start = end
            if units:
                row_indices, *columns = map(list, zip(*units, strict=True))
                yield [*batch.drop_columns("text").take(row_indices).columns, *columns]


class _HashedWords(NamedTuple):
    """The words of several texts in flat arrays: each word's normalized hash and its offsets within its text."""

    hashes: np.ndarray
    edges: np.ndarray
    # For each text, the index of its first word and its word count.
    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> _HashedWords:
        hash_word = cache(
            lambda word: xxhash.xxh3_64_intdigest(normalise(word).encode())
        )
        joined = "\n".join(texts)
        is_word_char = _IS_WORD_CHAR.take(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32), mode="clip"
        )
        word_bounds = np.flatnonzero(
            np.diff(is_word_char, prepend=False, append=False)
        ).reshape(-1, 2)
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts[:-1])])
        first_word_indices = word_bounds[:, 0].searchsorted(text_offsets)
        word_counts = np.diff(first_word_indices, append=len(word_bounds))
        hashes = np.fromiter(map(hash_word, joined.split()), np.uint64)
        return cls(
            hashes,
            word_bounds - np.repeat(text_offsets, word_counts)[:, None],
            first_word_indices,
            word_counts,
        )

    def units(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Return the start offset, end offset and digest of each word range. ``end_indices`` are exclusive."""
        hashes = memoryview(self.hashes)
        word_slices = map(slice, start_indices.tolist(), end_indices.tolist())
        return (
            self.edges[start_indices, 0],
            self.edges[end_indices - 1, 1],
            [xxhash.xxh3_128_digest(hashes[word_slice]) for word_slice in word_slices],
        )


def _hash_anchor_runs(
    n_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in batches:
        for rows in iter_slices(batch["text"], _WORD_SLICE_BYTES):
            words = _HashedWords.of(batch["text"][rows].to_pylist())
            eligible_rows = np.flatnonzero(words.counts >= n_words)
            if len(eligible_rows):
                # Anchors only group candidate windows, so one hash byte per word is enough to select them.
                sketches = np.split(words.hashes.astype(np.uint8), words.firsts[1:])
                runs = find_anchor_runs(
                    [sketches[row].tobytes() for row in eligible_rows],
                    n_words,
                    (n_words + 2) // 3,
                )
                row_indices = eligible_rows[runs.passage]
                start_indices = words.firsts[row_indices] + runs.first
                units = words.units(
                    start_indices, start_indices + runs.n_windows + n_words - 1
                )
                yield [
                    *batch[rows].drop_columns("text").take(row_indices).columns,
                    *units,
                    runs.anchor,
                    runs.occurrences,
                ]


def _hash_windows(n_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for rows in iter_slices(batch["text"], _WORD_SLICE_BYTES):
            texts, span_lists = (
                batch["text"][rows].to_pylist(),
                batch["stretches"][rows].to_pylist(),
            )
            runs = [
                (row, start, end)
                for row, spans in enumerate(span_lists)
                for start, end in spans
            ]
            words = _HashedWords.of([texts[row][start:end] for row, start, end in runs])
            n_windows = words.counts - n_words + 1
            start_indices = concat_ranges(words.firsts, n_windows)
            starts, ends, digests = words.units(start_indices, start_indices + n_words)
            row_indices, run_offsets, _ = np.repeat(runs, n_windows, axis=0).T
            doc_keys = batch[rows].select(["priority", *DOC_KEY]).take(row_indices)
            yield [*doc_keys.columns, starts + run_offsets, ends + run_offsets, digests]
