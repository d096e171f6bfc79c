"""Remove boilerplate lines repeated across a host's documents, and reject documents with too little content left.

Uses only built-in DataFrame functions. Lines are shuffled as hashes; full texts are shuffled once, and only
if the caller uses them downstream.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afluente.llm.corpus import (
    DOC_KEY,
    WORD_PATTERN,
    left_join_on_doc_key,
    non_text_columns,
    evaluate_once,
    document_key,
    quoted,
    materialize,
    text_or_empty,
)
from afluente.llm.lines import split_lines, remove_lines
from afluente.operators.joins import aggregate_for_skew_join

_WINDOW_WORDS = 8
_STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents."""

    # A line is boilerplate if its document frequency within a host exceeds both this count and this share.
    line_documents: int = 5
    line_share: float = 0.01
    # Minimum word count of a document, both before and after boilerplate removal.
    min_words: int = 20
    max_repeat_percent: int = 30
    max_removed_percent: int = 50
    # Caps the document count that ``line_share`` allows, regardless of host size.
    line_ceiling: int = 100


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Evaluate the quality rules for each document and strip its boilerplate.

    Adds the columns of ``with_text_statistics`` and

    - ``base_failed``: the document has too few words, or too many in repeated n-grams;
    - ``removed_lines`` (0-based), ``n_removed_words`` and ``clean_text``;
    - ``depleted``: boilerplate removal dropped too many words or left too few;
    - ``kept``: neither ``base_failed`` nor ``depleted``.

    Exact copies and duplicate rows count as one document per host, so duplication alone does not make
    a text boilerplate. Rows with a null host are grouped as one host. Null and empty texts have no words and
    fail. See the package documentation for the handling of null ids, empty tables and other columns.
    """
    lines = materialize(_hash_lines(docs, host), "hashed_lines")
    removed = (
        lines.join(_find_boilerplate_lines(lines, limits), ["host_hash", "line_hash"])
        .select(*DOC_KEY, "line_no", "n_words")
        .distinct()
        .groupBy(*DOC_KEY)
        .agg(
            F.sort_array(F.collect_list("line_no")).alias("removed_lines"),
            F.sum("n_words").alias("n_removed_words"),
        )
    )
    docs_with_stats = left_join_on_doc_key(
        with_text_statistics(docs), removed, host
    ).withColumns(
        {
            "removed_lines": F.coalesce("removed_lines", F.array().cast("array<int>")),
            "n_removed_words": F.coalesce("n_removed_words", F.lit(0)),
        }
    )
    n_words = F.col("n_words")
    n_removed = F.col("n_removed_words")
    fails_base_rules = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    fails_after_removal = (n_removed > 0) & (
        (n_words - n_removed < limits.min_words)
        | (100 * n_removed > limits.max_removed_percent * n_words)
    )
    return docs_with_stats.withColumns(
        {
            "base_failed": fails_base_rules,
            "depleted": fails_after_removal,
            "kept": ~(fails_base_rules | fails_after_removal),
            "clean_text": remove_lines(text_or_empty(), F.col("removed_lines")),
        }
    )


def kept_documents(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with ``text`` cleaned and all other columns unchanged."""
    packed = docs.select(
        "doc_id",
        "text",
        F.col(host).alias("host"),
        F.struct(non_text_columns(docs)).alias("others"),
    )
    valid_docs = apply_quality_rules(packed, "host", limits).filter("kept")
    return valid_docs.select("others.*", F.col("clean_text").alias("text")).select(
        [quoted(name) for name in docs.columns]
    )


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add per-document text statistics. Words are delimited by ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and of code points in them;
    - ``n_symbols``: the number of characters in ``#*$%&|<>``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by an 8-gram that occurs more than once in the text.
    """
    text = text_or_empty()
    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))

    def compute_statistics(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit("[#*$%&|<>]")),
            evaluate_once(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            _words_in_repeated_windows(words),
        )
        return F.struct(
            [
                value.cast("long").alias(name)
                for name, value in zip(_STATISTIC_COLUMNS, values, strict=True)
            ]
        )

    # A generator is evaluated once per row, whereas a projection would be inlined into each downstream filter.
    statistics = F.inline(
        F.transform(
            F.array(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)),
            compute_statistics,
        )
    )
    return docs.drop(*_STATISTIC_COLUMNS).select("*", statistics)


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words in repeated n-grams, prefiltering on a one-byte-per-word sketch before comparing full text."""

    def find_repeated_starts(sketch: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - _WINDOW_WORDS + 1)
        candidates = _filter_duplicates_by_key(
            starts,
            lambda start: F.substring(sketch, start, _WINDOW_WORDS).cast("string"),
        )
        return F.sort_array(
            _filter_duplicates_by_key(
                candidates,
                lambda start: F.concat_ws(" ", F.slice(words, start, _WINDOW_WORDS)),
            )
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    sketch = F.concat_ws(
        "", F.transform(words, lambda word: F.char(F.hash(word).bitwiseAND(0x7F)))
    ).cast("binary")
    return F.when(
        F.size(words) > _WINDOW_WORDS,
        evaluate_once(evaluate_once(sketch, find_repeated_starts), count_covered_words),
    ).otherwise(0)


def _filter_duplicates_by_key(
    items: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the elements of the numeric array ``items`` whose key occurs more than once."""

    def select_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.key == F.get(sorted_entries, i - 1).key) | (
                entry.key == F.get(sorted_entries, i + 1).key
            )

        return F.filter(sorted_entries, is_duplicate).item

    def find_duplicates(items: Column, keys: Column) -> Column:
        entries = F.zip_with(
            keys,
            items,
            lambda key, item: F.struct(key.alias("key"), item.alias("item")),
        )
        # Keys are usually unique, and a hash set confirms that faster than a sort.
        has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
        return F.when(
            has_duplicates,
            evaluate_once(F.sort_array(entries), select_adjacent_duplicates),
        ).otherwise(F.array())

    return evaluate_once(
        items,
        lambda values: evaluate_once(
            F.transform(values, key_fn), partial(find_duplicates, values)
        ),
    )


def _hash_lines(docs: DataFrame, host: str) -> DataFrame:
    """Return one narrow row per non-blank line, hashed after normalising case, whitespace and numbers."""
    keyed = docs.select(
        *document_key(host),
        F.xxhash64(host).alias("host_hash"),
        text_or_empty().alias("text"),
    )
    lines = keyed.select(
        *DOC_KEY,
        "host_hash",
        F.posexplode(split_lines(F.col("text"))).alias("line_no", "line"),
    )
    line = F.col("line")
    rewritten = F.regexp_replace(F.regexp_replace(line, r"\s+", " "), "[0-9]+", "0")
    # Most lines need no rewriting, and checking for a match is much cheaper than replacing.
    canonical_line = F.when(
        line.contains("  ") | line.rlike(r"[0-9\x09-\x0D]"), rewritten
    ).otherwise(line)
    normalised = lines.filter(line.rlike(WORD_PATTERN)).withColumn(
        "line", F.lower(F.trim(canonical_line))
    )
    n_words = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "))) + 1
    return normalised.select(
        *DOC_KEY,
        "host_hash",
        "line_no",
        F.xxhash64("line").alias("line_hash"),
        n_words.alias("n_words"),
    )


def _find_boilerplate_lines(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    # A distinct count includes the counted value in its first shuffle key, which reduces skew from a hot host or line.
    doc_count = F.count_distinct("text_hash")
    host_counts = aggregate_for_skew_join(
        lines, ["host_hash"], doc_count.alias("host_documents")
    )
    line_counts = lines.groupBy("host_hash", "line_hash").agg(
        doc_count.alias("documents")
    )
    frequent_lines = line_counts.filter(
        F.col("documents") > limits.line_documents
    ).join(host_counts, "host_hash")
    threshold = F.least(
        limits.line_share * F.col("host_documents"), F.lit(limits.line_ceiling)
    )
    return materialize(
        frequent_lines.filter(F.col("documents") > threshold).select(
            "host_hash", "line_hash"
        ),
        "boilerplate",
    )
