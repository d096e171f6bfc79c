"""Deduplicate blocks of lines across the corpus, regardless of their position in a document.

Texts are split by content-defined chunking, using a rolling hash over the hashes of the last few lines.
Boundaries depend only on nearby lines, so a block is chunked the same way even if an insertion shifts it.
Blocks rarely align with chunk boundaries, so every pair of adjacent non-blank lines is compared as well.
Uses only built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afluente.llm.corpus import (
    DOC_KEY,
    WORD_PATTERN,
    left_join_on_doc_key,
    evaluate_once,
    document_key,
    materialize,
    text_or_empty,
)
from afluente.llm.lines import split_lines, remove_lines
from afluente.operators.joins import aggregate_for_skew_join

_MIN_LINES = 2


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, divisor: int = 3, hash_bits: int = 64
) -> DataFrame:
    """Remove duplicate blocks of two or more non-blank lines, keeping the first by id and line number.

    Adds ``removed_chunks``, the maximal runs of removed lines (0-based ``first_line`` and ``n_lines``), and
    ``clean_text``. The ``hash_bits``-bit hash only selects candidate chunks and pairs. A candidate is removed
    if it is byte-identical to an earlier one, so the first occurrence of any line is kept. See ``line_chunks``
    for ``window`` and ``divisor``. Blank lines at the edge of a block are removed only as part of a duplicate chunk.

    Null and empty texts yield an empty string. Duplicate rows do not remove each other's chunks. See the
    package documentation for the handling of null ids, ties, empty tables and other columns.
    """
    if not (1 <= window <= 64 and divisor >= 2 and 1 <= hash_bits <= 64):
        raise ValueError(
            "window and hash_bits must be from 1 to 64, and divisor at least 2"
        )
    texts = docs.select(*document_key(), text_or_empty().alias("text"))
    candidates = materialize(
        _extract_candidate_text(
            texts, _find_candidate_chunks(texts, window, divisor, hash_bits)
        ),
        "candidate_chunks",
    )

    position = F.struct(*DOC_KEY, "first_line")
    first_occurrences = aggregate_for_skew_join(
        candidates, ["chunk_hash", "chunk"], F.min(position).alias("first_place")
    )
    duplicates = candidates.join(first_occurrences, ["chunk_hash", "chunk"]).filter(
        position > F.col("first_place")
    )
    line_number = F.explode(
        F.sequence("first_line", F.col("first_line") + F.col("n_lines") - 1)
    )
    removed = (
        duplicates.select(*DOC_KEY, line_number.alias("line_no"))
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_set("line_no")).alias("numbers"))
        .select(
            *DOC_KEY, evaluate_once(F.col("numbers"), _runs).alias("removed_chunks")
        )
    )

    empty_array = F.array().cast(removed.schema["removed_chunks"].dataType)
    joined = left_join_on_doc_key(
        docs, materialize(removed, "removed_chunks").hint("merge")
    )
    joined = joined.withColumn(
        "removed_chunks", F.coalesce("removed_chunks", empty_array)
    )
    line_numbers = F.transform(
        "removed_chunks",
        lambda chunk: F.sequence(
            chunk.first_line, chunk.first_line + chunk.n_lines - 1
        ),
    )
    return joined.withColumn(
        "clean_text", remove_lines(text_or_empty(), F.flatten(line_numbers))
    )


def line_chunks(text: Column, window: int, divisor: int) -> Column:
    """Split ``text`` into ordered chunks: ``first_line``, ``n_lines``, ``n_filled`` (non-blank lines) and ``chunk``.

    A line is a candidate boundary if the rolling hash of the ``window`` lines ending there is divisible by ``divisor``.
    A chunk ends at a candidate that follows a non-candidate, unless that would create a single-line chunk.
    """

    def find_boundaries(hashes: Column) -> Column:
        def is_candidate(end: Column) -> Column:
            return F.pmod(_rolling_hash(hashes, end, window), F.lit(divisor)) == 0

        def is_boundary(end: Column) -> Column:
            in_range = end.between(_MIN_LINES, F.size(hashes) - _MIN_LINES)
            return (end == F.size(hashes)) | (
                in_range & is_candidate(end) & ~is_candidate(end - 1)
            )

        return F.filter(F.sequence(F.lit(1), F.size(hashes)), is_boundary)

    def split_into_chunks(lines: Column) -> Column:
        def build_chunk(start: Column, end: Column) -> Column:
            chunk_lines = F.slice(lines, start + 1, end - start)
            return F.struct(
                start.alias("first_line"),
                (end - start).alias("n_lines"),
                F.size(
                    F.filter(chunk_lines, lambda line: line.rlike(WORD_PATTERN))
                ).alias("n_filled"),
                F.array_join(chunk_lines, "\n").alias("chunk"),
            )

        def split_at_boundaries(boundaries: Column) -> Column:
            return F.transform(
                boundaries,
                lambda end, i: build_chunk(
                    F.coalesce(F.get(boundaries, i - 1), F.lit(0)), end
                ),
            )

        return evaluate_once(
            evaluate_once(
                F.transform(lines, lambda line: F.xxhash64(line)), find_boundaries
            ),
            split_at_boundaries,
        )

    return evaluate_once(split_lines(text), split_into_chunks)


def line_pairs(text: Column) -> Column:
    """Pair each non-blank line with the next, including blank lines between them. Same schema as ``line_chunks``."""

    def build_pairs(lines: Column) -> Column:
        def build_pair(first: Column, last: Column) -> Column:
            n_lines = last - first + 1
            return F.struct(
                first.alias("first_line"),
                n_lines.alias("n_lines"),
                F.lit(2).alias("n_filled"),
                _join_line_range(lines, first, n_lines).alias("chunk"),
            )

        def pair_adjacent(indices: Column) -> Column:
            return F.transform(
                F.slice(indices, 2, F.size(indices)),
                lambda last, i: build_pair(indices[i], last),
            )

        return evaluate_once(
            F.filter(
                F.sequence(F.lit(0), F.size(lines) - 1),
                lambda i: lines[i].rlike(WORD_PATTERN),
            ),
            pair_adjacent,
        )

    return evaluate_once(split_lines(text), build_pairs)


def _find_candidate_chunks(
    texts: DataFrame, window: int, divisor: int, hash_bits: int
) -> DataFrame:
    """Return each document's positions (``places``) of chunks and pairs with a duplicate hash. No text is shuffled."""
    text = F.col("text")
    # Chunks of exactly two non-blank lines are already covered by the line pairs.
    chunks = F.filter(
        line_chunks(text, window, divisor),
        lambda chunk: (chunk.n_filled >= _MIN_LINES) & (chunk.n_lines > 2),
    )
    blocks = texts.select(*DOC_KEY, F.inline(F.concat(chunks, line_pairs(text))))
    chunk_hash = F.shiftrightunsigned(F.xxhash64("chunk"), 64 - hash_bits).alias(
        "chunk_hash"
    )
    hashed = materialize(
        blocks.select(*DOC_KEY, "first_line", "n_lines", chunk_hash), "hashed_chunks"
    )
    duplicate_hashes = materialize(
        hashed.groupBy("chunk_hash").count().filter("count > 1").drop("count"),
        "shared_chunks",
    )
    # The duplicate hashes and their positions grow with the corpus, so they are never broadcast.
    candidates = hashed.join(duplicate_hashes.hint("merge"), "chunk_hash", "left_semi")
    positions = F.collect_set(F.struct("first_line", "n_lines", "chunk_hash")).alias(
        "places"
    )
    return materialize(candidates.groupBy(*DOC_KEY).agg(positions), "nominated_chunks")


def _extract_candidate_text(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per candidate position, with its text in ``chunk``."""

    def extract_chunks(lines: Column) -> Column:
        def with_text(position: Column) -> Column:
            return position.withField(
                "chunk", _join_line_range(lines, position.first_line, position.n_lines)
            )

        return F.transform("places", with_text)

    return texts.join(candidates.hint("merge"), DOC_KEY).select(
        *DOC_KEY, F.inline(evaluate_once(split_lines(F.col("text")), extract_chunks))
    )


def _join_line_range(lines: Column, first_line: Column, n_lines: Column) -> Column:
    return F.array_join(F.slice(lines, first_line + 1, n_lines), "\n")


def _runs(numbers: Column) -> Column:
    """Collapse sorted, distinct line ``numbers`` into consecutive runs of ``first_line`` and ``n_lines``."""
    run_starts = F.filter(
        numbers, lambda number, i: ~F.get(numbers, i - 1).eqNullSafe(number - 1)
    )
    run_ends = F.filter(
        numbers, lambda number, i: ~F.get(numbers, i + 1).eqNullSafe(number + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(
            first.alias("first_line"), (last - first + 1).alias("n_lines")
        ),
    )


def _rolling_hash(hashes: Column, end: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash of the ``window`` lines before ``end``, rotating each line hash by its lag."""
    window_hash = F.get(hashes, end - 1)
    for lag in range(1, window):
        line_hash = F.coalesce(F.get(hashes, end - 1 - lag), F.lit(0))
        window_hash = window_hash.bitwiseXOR(
            F.shiftleft(line_hash, lag).bitwiseOR(
                F.shiftrightunsigned(line_hash, 64 - lag)
            )
        )
    return window_hash
