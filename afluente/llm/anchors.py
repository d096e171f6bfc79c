"""Minimizers (Roberts et al., 2004): select a short anchor for each sliding window of a text.

A window's anchor is its substring with the smallest hash. It depends only on the window's bytes, so
identical windows have identical anchors, and adjacent windows usually share an anchor.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np

from afluente.llm.batches import run_start_mask

_HASH_BASE = 0x9E3779B97F4A7C15
# Periodic text repeats the same anchor every period. These runs are merged within blocks of this many windows.
_MAX_JOINED_WINDOWS = 256


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. Each window belongs to exactly one run."""

    passage: np.ndarray
    first: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    # Number of positions at which the anchor occurs in the run. If 1, the run's windows are all distinct.
    occurrences: np.ndarray


def find_anchor_runs(
    passages: list[bytes], window_size: int, anchor_length: int
) -> AnchorRuns:
    """Return the anchor runs of ``passages``. Each passage must be at least ``window_size`` bytes long."""
    data = np.frombuffer(b"".join(passages), np.uint8)
    offsets = np.cumsum([0, *map(len, passages)])
    hashes = _rolling_hashes(data, anchor_length)
    anchor_positions = _sliding_argmin(hashes, window_size - anchor_length + 1)

    window_ends = offsets[1:] - window_size + 1
    is_boundary = np.append(run_start_mask(anchor_positions), True)
    is_boundary[offsets[:-1]] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    passage_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_passage = boundaries[:-1] < window_ends[passage_ids]
    starts = boundaries[:-1][in_passage]
    lengths = np.diff(boundaries)[in_passage]
    passage_ids = passage_ids[in_passage]

    anchors = hashes[anchor_positions[starts]].view(np.int64)
    local_starts = starts - offsets[passage_ids]
    run_starts = np.flatnonzero(
        run_start_mask(anchors)
        | run_start_mask(passage_ids)
        | run_start_mask(local_starts // _MAX_JOINED_WINDOWS)
    )
    n_merged = np.diff(run_starts, append=len(starts))
    return AnchorRuns(
        passage_ids[run_starts],
        local_starts[run_starts],
        np.add.reduceat(lengths, run_starts),
        anchors[run_starts],
        n_merged,
    )


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the polynomial hash, modulo 2**64, of every substring of ``length`` bytes."""
    powers, inverse_powers = _base_powers(1 << len(data).bit_length())
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
    hashes = prefix_sums[length:] - prefix_sums[:-length]
    hashes *= inverse_powers[: len(hashes)]
    return hashes


@cache
def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    powers, inverse_powers = (
        np.cumprod(np.full(n, pow(_HASH_BASE, sign, 2**64), np.uint64))
        for sign in (1, -1)
    )
    return powers, inverse_powers * np.uint64(_HASH_BASE)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, comparing only the upper 32 bits."""
    keys = hashes & np.uint64(0xFFFFFFFF << 32)
    keys |= np.arange(len(keys), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return keys.astype(np.uint32)
