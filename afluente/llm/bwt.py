"""Compute Burrows-Wheeler transforms of small shards and merge them by interleave refinement.

Suffixes are only sorted within a shard. The merge (Holt and McMillan, 2014) needs only the
transforms: each pass extends the current interleave of their rows one symbol backwards, which
sorts it by one more symbol. The pass that separates two adjacent rows gives their longest common
prefix (LCP) length, and unchanged blocks are skipped (Egidi and Manzini, 2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from afluente.llm.batches import run_start_mask

# With 16-bit positions, a position and its sort key of three ranks fit in one 64-bit word.
_POSITION_BITS = 16
_KEY_BITS = 64 - _POSITION_BITS
MAX_SHARD_BYTES = 1 << _POSITION_BITS


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol and start position of each cyclic suffix of a shard, in sorted order."""

    symbols: np.ndarray
    positions: np.ndarray


class MergedTransforms(NamedTuple):
    """The merged row order of several transforms, sorted up to a given prefix depth."""

    # For each row, in shard order: the start index of its block of equal rows in the merged order.
    blocks: np.ndarray
    # LCP array: the prefix length each merged row shares with the previous one, capped at the depth.
    common_prefixes: np.ndarray

    def intervals(self, prefix_length: int) -> np.ndarray:
        """Return, for each row, the id of the maximal interval whose rows share ``prefix_length`` symbols."""
        return np.cumsum(self.common_prefixes < prefix_length)[self.blocks] - 1


def transform(shard: np.ndarray, depth: int) -> BurrowsWheelerTransform:
    """Sort the cyclic suffixes of a shard (up to ``MAX_SHARD_BYTES``) by at least their first ``depth`` symbols."""
    n = len(shard)
    positions, tied = np.arange(n), np.arange(n)
    ranks = shard.astype(np.uint64)
    rank_bits = 8
    ranked_depth = 1
    while True:
        starts = positions[tied]
        keys = ranks[starts]
        for step in range(1, _KEY_BITS // rank_bits):
            keys = keys << rank_bits | ranks.take(
                starts + step * ranked_depth % n, mode="wrap"
            )
        keys = np.sort(keys << _POSITION_BITS | starts.view(np.uint64))
        positions[tied] = starts = keys.view(np.int64) & (MAX_SHARD_BYTES - 1)
        ranked_depth = ranked_depth * (_KEY_BITS // rank_bits)
        rank_bits = _POSITION_BITS
        is_run_start = run_start_mask(keys >> _POSITION_BITS)
        if ranked_depth >= depth or is_run_start.all():
            return BurrowsWheelerTransform(shard[positions - 1], positions)
        ranks[starts] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[_non_singleton_mask(is_run_start)]


def merge(transforms: Sequence[np.ndarray], depth: int) -> MergedTransforms:
    """Interleave the rows of ``transforms``, given as symbol arrays, by their first ``depth`` symbols."""
    symbols = np.concatenate(transforms)
    lf_mapping = _last_to_first_mapping(transforms)
    blocks = np.zeros(len(symbols), np.int32)
    common_prefixes = np.full(len(symbols), depth, np.int16)
    common_prefixes[0] = 0

    # Track the interleave only for blocks split by the previous pass, along with each row's sub-block.
    rows = np.arange(len(symbols))
    sub_blocks = symbols
    for prefix_length in range(depth):
        symbol_order = np.argsort(symbols.take(rows), kind="stable")
        rows = lf_mapping.take(rows.take(symbol_order))
        sub_blocks = sub_blocks.take(symbol_order)
        old_blocks = blocks.take(rows)
        is_block_start = run_start_mask(old_blocks)
        boundaries = np.flatnonzero(is_block_start | run_start_mask(sub_blocks))
        is_first_in_block = is_block_start.take(boundaries)
        sizes = np.diff(boundaries, append=len(rows))
        is_split = _non_singleton_mask(is_first_in_block)
        rows = rows[np.repeat(is_split, sizes)]
        if not len(rows):
            break
        split_indices = np.flatnonzero(is_split)
        boundaries = boundaries.take(split_indices)
        is_first_in_block = is_first_in_block.take(split_indices)
        new_starts = (
            old_blocks.take(boundaries)
            + boundaries
            - np.maximum.accumulate(boundaries * is_first_in_block)
        )
        common_prefixes[new_starts[~is_first_in_block]] = prefix_length
        blocks[rows] = sub_blocks = np.repeat(
            new_starts.astype(np.int32), sizes.take(split_indices)
        )
    return MergedTransforms(blocks, common_prefixes)


def _last_to_first_mapping(transforms: Sequence[np.ndarray]) -> np.ndarray:
    """Build the LF mapping from each row to the row in the same shard that starts one symbol earlier."""
    mapping = np.empty(sum(map(len, transforms)), np.int64)
    offset = 0
    for symbols in transforms:
        mapping[offset + np.argsort(symbols, kind="stable")] = np.arange(
            offset, offset + len(symbols)
        )
        offset += len(symbols)
    return mapping


def _non_singleton_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that belong to runs of two or more."""
    return ~(is_run_start & np.append(is_run_start[1:], True))
