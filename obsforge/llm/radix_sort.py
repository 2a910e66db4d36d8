"""Depth-limited most-significant-digit (MSD) radix sort for suffixes."""

from __future__ import annotations

import numpy as np

from obsforge.llm.arrays import run_start_mask
from obsforge.llm.texts import octets


def find_tied_suffixes(
    data: np.ndarray, suffixes: np.ndarray, group_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of each group by their first `depth` bytes and return those still tied.

    Each pass sorts the groups by the next digit and splits them where it differs. A digit is as
    many bytes as fit in a 64-bit key alongside the group ID. Suffixes in singleton groups are
    fully sorted and are excluded from later passes.

    Returns indices into `suffixes` in sorted order and their final group IDs. Two suffixes share a
    final group if and only if they started in the same group and their first `depth` bytes match.
    """
    prefixes = octets(data)
    tied = np.arange(len(suffixes))
    sorted_bytes = 0
    while sorted_bytes < depth and len(tied):
        digit_bytes = min(
            (63 - int(group_ids.max()).bit_length()) // 8, depth - sorted_bytes
        )
        keys = prefixes[sorted_bytes:][suffixes[tied]].byteswap() >> (
            64 - 8 * digit_bytes
        )
        keys |= group_ids.astype(np.uint64) << (8 * digit_bytes)
        # Few groups split after the first pass, so merge sort benefits from nearly sorted keys.
        order = np.argsort(keys, kind="stable" if sorted_bytes else None)
        is_run_start = run_start_mask(keys[order])
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied = tied[order[is_tied]]
        group_ids = np.cumsum(is_run_start[is_tied]) - 1
        sorted_bytes += digit_bytes
    return tied, group_ids
