"""Small numpy building blocks for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that each bit depends on all the others."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive values, by the position of the first."""
    count = max(len(hashes) - width + 1, 0)
    grams = hashes[:count].copy()
    for shift in range(1, width):
        grams *= GOLDEN_RATIO
        grams += hashes[shift : shift + count]
    return mix64(grams)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values, found in log2(width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive pieces starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive pieces, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_segments(
    lengths: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut each length into full pieces and a rest: every piece's owner, start there, and length."""
    counts = -(-lengths // limit)
    owners = lengths_to_segment_ids(counts)
    starts = limit * concat_ranges(np.zeros_like(counts), counts)
    return owners, starts, np.minimum(lengths[owners] - starts, limit)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Marks the first of each run of equal values."""
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return first


def run_starts_and_lengths(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs whose first elements are marked."""
    starts = np.flatnonzero(first)
    return starts, np.diff(starts, append=len(first))


def isin_sorted(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Marks the values that a sorted array holds."""
    if not len(ascending):
        return np.zeros(len(values), bool)
    return ascending.take(np.searchsorted(ascending, values), mode="clip") == values


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that weigh at most `limit` plus their last element."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(weights)[:-1] // limit))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)]))
