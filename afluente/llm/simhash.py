"""Group near-duplicate documents by SimHash (Charikar, 2002), searching BK-trees for similar fingerprints.

Fingerprints are deduplicated first, so exact duplicates add no search cost. Two fingerprints that differ in
at most ``r`` bits agree on one of any ``r + 1`` disjoint sets of bits (Manku, Jain and Das Sarma, 2007), so
bucketing on those sets misses no matching pair. Oversized buckets are split again in the same way. Each bucket
is indexed as a BK-tree, trees are packed into shards, and a fingerprint probes only the trees of its own buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afluente.llm.batches import map_batches, with_computed_columns
from afluente.llm.bk_tree import BKForest
from afluente.llm.corpus import (
    DOC_KEY,
    document_key,
    select_documents_by_key,
    materialize,
    materialize_with_metrics,
    text_or_empty,
)
from afluente.operators.joins import aggregate_for_skew_join
from afluente.operators.similarity import connected_components

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_SHARD_NODES = 512
_PROBE_BLOCKS = 2
_PROBE_BATCH_SIZE = 256
_NODE_BYTES = 32


@dataclass(frozen=True)
class NearDuplicates:
    """Documents grouped into connected components of similar fingerprints."""

    docs: DataFrame
    labelled: DataFrame

    def groups(self) -> DataFrame:
        """Return each row's hex ``fingerprint``, ``component_id`` (the group's smallest id) and ``group_size``."""
        fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
            "fingerprint"
        )
        return self.labelled.select(
            "doc_id",
            fingerprint,
            F.col("leader.doc_id").alias("component_id"),
            "group_size",
        )

    def kept_documents(self) -> DataFrame:
        """Return the row with the smallest id in each group, with all its columns unchanged."""
        return select_documents_by_key(
            self.docs,
            self.labelled.select([f"leader.{name}" for name in DOC_KEY]).distinct(),
        )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> NearDuplicates:
    """Transitively group documents whose fingerprints differ in at most ``max_distance`` bits.

    Null texts and texts without words have fingerprint zero and are matched like any other. Duplicate rows
    belong to the same group, of which one row is kept. A group's id is null only if all its ids are null.
    Empty input produces no groups, and other columns do not affect the grouping.
    """
    keyed_docs = docs.select(*document_key(), "doc_id", "text")
    fingerprints = materialize(
        with_fingerprint(keyed_docs, shingle_words).drop("text"), "fingerprints"
    )
    representative = F.min(F.struct(*DOC_KEY, "doc_id")).alias("leader")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            representative, F.count("*").alias("n_rows")
        ),
        "fingerprint_classes",
    )

    components = connected_components(
        find_hamming_edges(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    assignments = distinct_fingerprints.join(
        components, F.col("fingerprint") == F.col("id"), "left"
    )
    assignments = assignments.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    groups = aggregate_for_skew_join(
        assignments,
        ["component"],
        F.min("leader").alias("leader"),
        F.sum("n_rows").alias("group_size"),
    )
    labels = (
        assignments.select("fingerprint", "component")
        .join(groups, "component")
        .drop("component")
    )
    return NearDuplicates(docs, fingerprints.join(labels, "fingerprint"))


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, a long whose bits are those set in more than half of the shingles' XXH64 hashes.

    Text is split into words on ASCII whitespace, and only A to Z are lowercased. A shingle is ``shingle_words``
    consecutive words joined by spaces, weighted by its frequency. A shorter text forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[_compute_simhash(text, shingle_words) for text in texts.to_pylist()]]

    return with_computed_columns(
        docs, text_or_empty().cast("binary"), compute_fingerprints, "fingerprint long"
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_tree_nodes: int = 2048,
    max_broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct ``fingerprint`` values, connecting those within ``max_distance``.

    Each task reduces its matching pairs to spanning trees, which preserves the connected components. The
    shards are broadcast if their estimated total size is at most ``max_broadcast_bytes``. Otherwise, a
    sort-merge join sends each shard only to the tasks that hold its probes.
    """
    if not 0 <= max_distance < max_tree_nodes.bit_length():
        raise ValueError("max_distance must be from 0 to log2(max_tree_nodes)")
    members, n_members = _build_bounded_buckets(
        fingerprints, max_distance + 1, max_tree_nodes
    )
    sharded = members.withColumn(
        "shard", F.pmod("bucket", F.lit(n_members // _SHARD_NODES + 1))
    )
    members_agg = F.collect_list(F.struct("bucket", "fingerprint")).alias("members")

    shards = (
        sharded.groupBy("shard")
        .agg(members_agg)
        .select("shard", "members.bucket", "members.fingerprint")
    )
    forest_schema = ", ".join(f"{name} array<long>" for name in BKForest._fields)
    trees = materialize(
        map_batches(shards, _build_shards, f"shard long, {forest_schema}"),
        "shard_trees",
    )

    probe_blocks = sharded.groupBy(
        "shard", F.pmod(F.hash("fingerprint"), F.lit(_PROBE_BLOCKS))
    ).agg(members_agg)
    probes = probe_blocks.select("shard", "members.bucket", "members.fingerprint")
    hinted_trees = (
        F.broadcast(trees)
        if n_members * _NODE_BYTES <= max_broadcast_bytes
        else trees.hint("merge")
    )
    probes_with_trees = probes.join(hinted_trees, "shard").select(
        "bucket", "fingerprint", *BKForest._fields
    )
    return map_batches(
        probes_with_trees, partial(_search_shards, max_distance), "a long, b long"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(_HASH_SEED),
    )
    bit_weights = np.zeros(64, np.int64)
    for hash_batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.array(hash_batch, "<u8").view(np.uint8)).reshape(-1, 64)
        bit_weights += 2 * bits.sum(0, np.uint16).astype(np.int64) - len(hash_batch)
    return int.from_bytes(np.packbits(bit_weights > 0).tobytes(), "little", signed=True)


def _build_bounded_buckets(
    fingerprints: DataFrame, n_parts: int, max_size: int
) -> tuple[DataFrame, int]:
    """Return ``bucket``, ``fingerprint`` rows with at most ``max_size`` per bucket, and the total row count.

    The loop terminates because each split fixes at least one more bit, and a bucket with few varying bits
    cannot be oversized.
    """
    pending = fingerprints.select(
        "fingerprint",
        F.lit(0).alias("bucket"),
        F.lit(_even_masks(n_parts)).alias("masks"),
    )
    bounded_dfs = []
    while True:
        exploded = pending.select(
            "fingerprint", "bucket", F.explode("masks").alias("mask")
        )
        masked_bits = F.col("fingerprint").bitwiseAND(F.col("mask"))
        bucketed = exploded.select(
            F.xxhash64("bucket", "mask", masked_bits).alias("bucket"), "fingerprint"
        )
        bucket_stats = bucketed.groupBy("bucket").agg(
            F.count("*").alias("size"),
            F.bit_or("fingerprint")
            .bitwiseXOR(F.bit_and("fingerprint"))
            .alias("varying"),
        )
        oversized, oversized_metrics = materialize_with_metrics(
            bucket_stats.filter(F.col("size") > max_size), "large_buckets", n="count(*)"
        )
        if not oversized_metrics.n:
            members, member_metrics = materialize_with_metrics(
                reduce(DataFrame.union, bounded_dfs, bucketed), "buckets", n="count(*)"
            )
            return members, member_metrics.n
        bounded_dfs.append(bucketed.join(oversized, "bucket", "left_anti"))
        masks = oversized.select(
            "bucket", _split_mask_round_robin("varying", n_parts).alias("masks")
        )
        pending = materialize(bucketed.join(masks, "bucket"), "crowded_buckets")


def _even_masks(n_parts: int) -> np.ndarray:
    masks = [
        sum(1 << bit for bit in range(part, 64, n_parts)) for part in range(n_parts)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _split_mask_round_robin(mask_col: str, n_parts: int) -> Column:
    """Distribute the set bits of ``mask_col`` round-robin across ``n_parts`` disjoint masks."""
    set_bits_sql = f"filter(transform(sequence(0, 63), at -> {mask_col} & shiftleft(1L, at)), bit -> bit != 0)"
    part_bits_sql = f"filter({set_bits_sql}, (bit, turn) -> turn % {n_parts} = part)"
    return F.expr(
        f"transform(sequence(0, {n_parts - 1}), part -> aggregate({part_bits_sql}, 0L, (held, bit) -> held | bit))"
    )


def _iter_row_arrays(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    return (
        [cell.values.to_numpy() for cell in row]
        for row in zip(*batch.columns, strict=True)
    )


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        forests = [
            BKForest.build(*members)
            for members in _iter_row_arrays(batch.drop_columns("shard"))
        ]
        yield [batch["shard"], *map(list, zip(*forests, strict=True))]


def _search_shards(radius: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        edges = []
        for buckets, fingerprints, *forest_arrays in _iter_row_arrays(batch):
            forest = BKForest(*forest_arrays)
            roots = np.arange(len(forest.values))
            for start in range(0, len(fingerprints), _PROBE_BATCH_SIZE):
                probe_slice = slice(start, start + _PROBE_BATCH_SIZE)
                probes, nodes = forest.search(
                    buckets[probe_slice], fingerprints[probe_slice], radius
                )
                # A probe also matches its own node, so connecting its matches to each other connects them to it.
                match_by_probe = np.empty(_PROBE_BATCH_SIZE, np.int64)
                match_by_probe[probes] = nodes
                roots = _union_find(roots, match_by_probe[probes], nodes)
            has_edge = forest.values != forest.values[roots]
            edges.append((forest.values[has_edge], forest.values[roots[has_edge]]))
        yield [np.concatenate(endpoints) for endpoints in zip(*edges, strict=True)]


def _union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union ``left`` and ``right`` pairwise, and return the smallest node in each node's component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
