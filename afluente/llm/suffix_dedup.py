"""Exact substring deduplication (Lee et al., 2022): remove long byte strings that occur earlier in the corpus.

A global suffix index would shuffle every byte once per symbol of depth. Instead, the corpus is partitioned
into groups (*families*) so that duplicates always share a group, and each group is indexed within one task:

1. Equal windows have equal anchors. Windows whose anchor occurs only once are skipped. Every other anchor
   gets a group key (the ``home`` column): the smallest id among the text blocks that contain it.
2. Consecutive windows with the same group key form a passage, and passages are grouped by that key. An
   oversized group is deduplicated and then split using longer anchors.
3. Each task shards its distinct passages, computes the BWT of each shard and merges them (see ``bwt``).
   Intervals of the merged order with a long common prefix are duplicates; only the earliest of each is kept.

Hashes are used only to co-locate passages. Equality is always checked on the bytes themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afluente.llm import bwt
from afluente.llm.anchors import find_anchor_runs
from afluente.llm.batches import (
    map_batches,
    concat_ranges,
    run_start_mask,
    iter_slices,
    align_batches_by_key,
)
from afluente.llm.corpus import (
    DOC_KEY,
    document_key,
    materialize,
    materialize_with_metrics,
    text_or_empty,
)
from afluente.llm.spans import remove_spans

_BLOCK_WINDOWS = 8 << 10
_ANCHOR_SLICE_BYTES = 96 << 10
_SPLIT_SLICE_BYTES = 512 << 10
_MERGE_BYTES = 160 << 10
_SAMPLE_SHARE = 1 / 128
_HOT_ANCHOR_MIN_SAMPLE_COUNT = 32
# Any anchor beyond this limit accounts for less than 1 / _MAX_HOT_ANCHORS of all rows.
_MAX_HOT_ANCHORS = 1 << 16
_NO_WINDOW = np.iinfo(np.int64).max

_PIECE_SCHEMA = "home long, doc_rank long, text_hash long, start int, bytes binary, occurrences int, end int"
_SPAN_SCHEMA = "doc_rank long, text_hash long, start int, end int"


def remove_repeated_strings(
    docs: DataFrame, length: int = 100, max_family_bytes: int = 192 << 10
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that has an earlier occurrence.

    Occurrences are ordered by document id, then by start offset. Substrings may overlap, never cross
    documents, and are matched against the original input. Adds ``removed_spans`` (merged spans, as byte
    offsets ``start`` and exclusive ``end``) and ``kept_bytes``, which may contain partial characters at
    span boundaries. ``max_family_bytes`` limits the work per task and does not affect the result.

    Nothing is removed from null, empty or short texts. Duplicate rows are not deduplicated against each
    other. See the package docstring for how null ids, ties, empty tables and other columns are handled.
    """
    if not 1 <= length <= _BLOCK_WINDOWS:
        raise ValueError(f"length must be from 1 to {_BLOCK_WINDOWS}")
    initial_anchor_length, *longer_anchor_lengths = sorted(
        {-(-length * sixths // 6) for sixths in (2, 4, 5, 6)}
    )
    passages = materialize(
        _find_shared_passages(docs, length, initial_anchor_length), "passages"
    )
    groups, duplicate_span_dfs = _build_bounded_groups(
        passages, length, longer_anchor_lengths, max_family_bytes
    )
    partitioned = groups.repartition("home").sortWithinPartitions("home")
    repeated_spans = materialize(
        map_batches(partitioned, partial(_find_repeats, length), _SPAN_SCHEMA),
        "repeated_spans",
    )
    return remove_spans(
        docs,
        reduce(DataFrame.union, duplicate_span_dfs, repeated_spans),
        text_or_empty().cast("binary"),
        "kept_bytes",
    )


def _split_into_blocks(docs: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping blocks of bounded size, so that each window falls in exactly one block."""
    texts = docs.select(
        *document_key(), text_or_empty().cast("binary").alias("bytes")
    ).filter(F.length("bytes") >= length)
    starts = F.explode(
        F.sequence(F.lit(0), F.length("bytes") - length, F.lit(_BLOCK_WINDOWS))
    )
    block_bytes = F.substring("bytes", F.col("start") + 1, _BLOCK_WINDOWS + length - 1)
    return texts.withColumn("start", starts).withColumns(
        {"block": F.xxhash64(*DOC_KEY, "start"), "bytes": block_bytes}
    )


def _sample_hot_anchors(docs: DataFrame, length: int, anchor_length: int) -> np.ndarray:
    """Return the most frequent anchors in a sample. They affect only partitioning, not the result."""
    sample = _compute_anchors(
        _split_into_blocks(docs.sample(_SAMPLE_SHARE, seed=0), length),
        length,
        anchor_length,
        np.empty(0, np.int64),
    )
    frequent_anchors = (
        sample.groupBy("anchor")
        .count()
        .filter(F.col("count") >= _HOT_ANCHOR_MIN_SAMPLE_COUNT)
        .orderBy(F.desc("count"))
    )
    return np.sort(
        np.array(
            [row.anchor for row in frequent_anchors.head(_MAX_HOT_ANCHORS)], np.int64
        )
    )


def _compute_anchors(
    blocks: DataFrame, length: int, anchor_length: int, hot: np.ndarray
) -> DataFrame:
    schema = (
        "anchor long, block long, first int, last int, occurrences int, is_hot boolean"
    )
    return map_batches(
        blocks.select("block", "bytes"),
        partial(_emit_anchor_runs, length, anchor_length, hot),
        schema,
    )


def _find_shared_passages(
    docs: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    blocks = _split_into_blocks(docs, length)
    anchors = _compute_anchors(
        blocks, length, anchor_length, _sample_hot_anchors(docs, length, anchor_length)
    )
    # A hot anchor is its own group key, so its rows can be spread across partitions to avoid skew.
    partitioned = anchors.repartition(
        "anchor", F.when(F.col("is_hot"), F.col("block"))
    ).sortWithinPartitions("anchor")
    keyed_runs = map_batches(
        partitioned, _assign_group_keys, "block long, home long, first int, last int"
    )
    runs_agg = F.sort_array(F.collect_set(F.struct("home", "first", "last"))).alias(
        "runs"
    )
    runs_by_block = keyed_runs.groupBy("block").agg(runs_agg)
    merged_runs = materialize(
        runs_by_block.select(
            "block", _merge_adjacent_runs(F.col("runs"), length).alias("stretches")
        ),
        "stretches",
    )

    block_runs = blocks.join(merged_runs, "block").select(
        *DOC_KEY, "start", "bytes", F.inline("stretches")
    )
    passage = F.substring(
        "bytes", F.col("first") + 1, F.col("last") - F.col("first") + length
    ).alias("bytes")
    start = (F.col("start") + F.col("first")).alias("start")
    # Blocks whose hashes collide get each other's runs, which is harmless if the passage holds a full window.
    return block_runs.select(
        "home", *DOC_KEY, start, passage, F.lit(2).alias("occurrences")
    ).filter(F.length("bytes") >= length)


def _merge_adjacent_runs(runs: Column, length: int) -> Column:
    """Merge sorted ``runs`` of windows that share a group key and have adjacent or overlapping byte ranges."""

    def is_boundary(previous: Column, current: Column) -> Column:
        return F.coalesce(
            (previous.home != current.home)
            | (current["first"] > previous["last"] + length),
            F.lit(True),
        )

    first_runs = F.filter(runs, lambda run, i: is_boundary(F.get(runs, i - 1), run))
    last_runs = F.filter(runs, lambda run, i: is_boundary(run, F.get(runs, i + 1)))
    return F.zip_with(
        first_runs,
        last_runs,
        lambda first_run, last_run: first_run.withField("last", last_run["last"]),
    )


def _build_bounded_groups(
    passages: DataFrame, length: int, anchor_lengths: list[int], max_bytes: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return passages in groups of at most roughly ``max_bytes``, and the spans of duplicates dropped while splitting.

    The longest anchor is the whole window, which reduces each group to little more than one distinct passage.
    """
    group_dfs, duplicate_span_dfs = [], []
    for anchor_length in [*anchor_lengths, None]:
        group_sizes = passages.groupBy("home").agg(
            F.sum(F.length("bytes")).alias("size")
        )
        oversized, metrics = materialize_with_metrics(
            group_sizes.filter(F.col("size") > max_bytes),
            "large_families",
            n="count(*)",
        )
        if not metrics.n:
            group_dfs.append(passages)
            break
        group_dfs.append(passages.join(oversized, "home", "left_anti"))
        distinct, duplicate_spans = _deduplicate_passages(
            passages.join(oversized, "home")
        )
        duplicate_span_dfs.append(duplicate_spans)
        if anchor_length is None:
            group_dfs.append(distinct.drop("size"))
            break
        # Near-duplicates share most of their pieces, so each group is split within salted partitions.
        salt = F.pmod(F.xxhash64("bytes"), F.ceil(F.col("size") / max_bytes))
        salted = distinct.repartition("home", salt).sortWithinPartitions("home")
        pieces = materialize(
            map_batches(
                salted, partial(_split_passages, length, anchor_length), _PIECE_SCHEMA
            ),
            "pieces",
        )
        passages = pieces.filter("bytes IS NOT NULL").drop("end")
        duplicate_span_dfs.append(
            pieces.filter("end IS NOT NULL").select(*DOC_KEY, "start", "end")
        )
    return reduce(DataFrame.unionByName, group_dfs), duplicate_span_dfs


def _deduplicate_passages(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct passage, and the spans of its duplicates."""
    location = F.struct(*DOC_KEY, "start")
    aggregations = (
        F.min(location).alias("place"),
        F.max("occurrences").alias("n"),
        F.max("size").alias("size"),
    )
    first_occurrences = materialize(
        passages.groupBy("home", "bytes").agg(*aggregations), "distinct_passages"
    )
    duplicates = passages.join(first_occurrences, ["home", "bytes"]).filter(
        location > F.col("place")
    )
    distinct = first_occurrences.selectExpr(
        "home", "place.*", "bytes", "n AS occurrences", "size"
    )
    return distinct, duplicates.selectExpr(
        *DOC_KEY, "start", "start + length(bytes) AS end"
    )


def _emit_anchor_runs(
    length: int, anchor_length: int, hot: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in batches:
        for rows in iter_slices(batch["bytes"], _ANCHOR_SLICE_BYTES):
            runs = find_anchor_runs(
                batch["bytes"][rows].to_pylist(), length, anchor_length
            )
            blocks = batch["block"][rows].take(runs.passage)
            is_hot = hot.searchsorted(runs.anchor) < hot.searchsorted(
                runs.anchor, "right"
            )
            yield [
                runs.anchor,
                blocks,
                runs.first,
                runs.first + runs.n_windows - 1,
                runs.occurrences,
                is_hot,
            ]


def _assign_group_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in align_batches_by_key(batches, "anchor"):
        anchor, block, first, last, occurrences, is_hot = (
            column.to_numpy(False) for column in batch.columns
        )
        anchor_starts = np.flatnonzero(run_start_mask(anchor))
        row_counts = np.diff(anchor_starts, append=len(anchor))
        group_key = np.where(
            is_hot,
            anchor,
            np.repeat(np.minimum.reduceat(block, anchor_starts), row_counts),
        )
        is_shared = is_hot | np.repeat(
            np.add.reduceat(occurrences, anchor_starts) > 1, row_counts
        )
        yield [column[is_shared] for column in (block, group_key, first, last)]


def _split_passages(
    length: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Split passages into one piece per run of a longer anchor, using that anchor as the new group key.

    A piece that duplicates an earlier one in its slice is emitted as a span, with ``end`` set and null ``bytes``.
    """
    for batch in batches:
        for rows in iter_slices(batch["bytes"], _SPLIT_SLICE_BYTES):
            texts = batch["bytes"][rows].to_pylist()
            runs = find_anchor_runs(texts, length, anchor_length)
            piece_bounds = np.column_stack(
                [runs.passage, runs.first, runs.first + runs.n_windows + length - 1]
            ).tolist()
            doc_rank, text_hash, start = (
                batch[rows].select([*DOC_KEY, "start"]).take(runs.passage).columns
            )
            pieces = [
                texts[passage_index][first:end]
                for passage_index, first, end in piece_bounds
            ]
            columns = [
                runs.anchor,
                doc_rank,
                text_hash,
                start.to_numpy() + runs.first,
                pieces,
                runs.occurrences,
            ]
            names = ["home", *DOC_KEY, "start", "bytes", "occurrences"]
            distinct, duplicates = _split_duplicate_passages(
                pa.record_batch(columns, names)
            )
            yield [*distinct.columns, pa.nulls(len(distinct))]
            yield [
                *duplicates.columns[:-2],
                pa.nulls(len(duplicates)),
                duplicates["occurrences"],
                _end_offsets(duplicates),
            ]


def _find_repeats(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in align_batches_by_key(batches, "home"):
        distinct, duplicates = _split_duplicate_passages(batch)
        yield [
            *duplicates.select([*DOC_KEY, "start"]).columns,
            _end_offsets(duplicates),
        ]
        yield from (
            _find_repeated_spans(passages, length)
            for passages in _iter_merge_batches(distinct)
        )


def _split_duplicate_passages(
    passages: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split each group's passages into first occurrences and later duplicates. Only the former need indexing."""
    sort_keys = [(name, "ascending") for name in ("home", "bytes", *DOC_KEY, "start")]
    passages = passages.sort_by(sort_keys)
    content_ids = passages["bytes"].dictionary_encode().indices.to_numpy()
    is_first = run_start_mask(passages["home"].to_numpy()) | run_start_mask(content_ids)
    is_new_location = np.any(
        [run_start_mask(passages[name].to_numpy()) for name in (*DOC_KEY, "start")],
        axis=0,
    )
    return passages.filter(is_first), passages.filter(is_new_location & ~is_first)


def _end_offsets(passages: pa.RecordBatch) -> pa.Array:
    return pc.add(passages["start"], pc.binary_length(passages["bytes"]))


def _iter_merge_batches(passages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield whole groups in batches of about ``_MERGE_BYTES``, skipping groups whose anchor now occurs only once."""
    group_starts = np.flatnonzero(run_start_mask(passages["home"].to_numpy()))
    is_shared = np.add.reduceat(passages["occurrences"].to_numpy(), group_starts) > 1
    passages = passages.filter(
        np.repeat(is_shared, np.diff(group_starts, append=len(passages)))
    )
    group_starts = np.flatnonzero(run_start_mask(passages["home"].to_numpy()))
    sizes = pc.binary_length(passages["bytes"]).to_numpy()
    batch_starts = group_starts[
        run_start_mask((np.cumsum(sizes) - sizes)[group_starts] // _MERGE_BYTES)
    ].tolist()
    return (
        passages[start:end] for start, end in pairwise([*batch_starts, len(passages)])
    )


def _find_repeated_spans(passages: pa.RecordBatch, length: int) -> list:
    """Return the spans covered by windows that duplicate an earlier window in ``passages``."""
    shard_bytes = bwt.MAX_SHARD_BYTES - _BLOCK_WINDOWS - length
    # Distributing a group round-robin across shards minimizes sort ties within each shard.
    n_shards = passages["bytes"].nbytes // shard_bytes + 1
    passages = passages.take(
        np.argsort(np.arange(len(passages)) % n_shards, kind="stable")
    )
    data = np.frombuffer(b"".join(passages["bytes"].to_pylist()), np.uint8)
    sizes = pc.binary_length(passages["bytes"]).to_numpy()
    offsets = np.cumsum(sizes) - sizes

    shard_starts = offsets[run_start_mask(offsets // shard_bytes)]
    transforms = [
        bwt.transform(shard, length) for shard in np.split(data, shard_starts[1:])
    ]
    intervals = bwt.merge([shard.symbols for shard in transforms], length).intervals(
        length
    )
    positions = np.concatenate(
        [
            shard_start + shard.positions
            for shard_start, shard in zip(shard_starts, transforms, strict=True)
        ]
    )

    doc_rank, text_hash, start = (
        passages[name].to_numpy() for name in [*DOC_KEY, "start"]
    )
    doc_indices = np.unique(
        np.column_stack([doc_rank, text_hash]), axis=0, return_inverse=True
    )[1].ravel()
    locations = concat_ranges(doc_indices << 32 | start, sizes)
    locations[
        concat_ranges(offsets + sizes - (length - 1), np.full(len(sizes), length - 1))
    ] = _NO_WINDOW
    locations = locations.take(positions)
    first_locations = np.full(len(data), _NO_WINDOW)
    np.minimum.at(first_locations, intervals, locations)
    is_repeat = np.zeros(len(data), bool)
    is_repeat[positions] = (locations > first_locations.take(intervals)) & (
        locations != _NO_WINDOW
    )

    is_boundary = np.append(run_start_mask(is_repeat), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    run_starts = boundaries[:-1][is_repeat[boundaries[:-1]]]
    run_ends = boundaries[1:][is_repeat[boundaries[:-1]]]
    passage_indices = np.searchsorted(offsets, run_starts, "right") - 1
    shift = start[passage_indices] - offsets[passage_indices]
    return [
        doc_rank[passage_indices],
        text_hash[passage_indices],
        run_starts + shift,
        run_ends + shift + length - 1,
    ]
