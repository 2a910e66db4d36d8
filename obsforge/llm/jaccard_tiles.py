"""Compares the shingle sets in a tile: size filter, bitmap filter, then exact verification."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from obsforge.llm.arrays import isin_sorted, lengths_to_segment_ids

# With four bits per shingle, collisions hide few differences between sets near the threshold.
_BITS_PER_SHINGLE = 4


class Tile:
    """Shingle sets of similar size, sorted by ascending size.

    Each row has `doc_id`, `n_shingles`, `shared` (its sorted shingles that also occur in another
    document), `is_guest` (replicated from the band above) and `side`. A pair is left to another
    tile if both sets are replicas or both have the same nonzero `side`.
    """

    def __init__(self, rows: pa.Table, threshold: Fraction):
        self.rows = rows.sort_by([("n_shingles", "ascending"), ("doc_id", "ascending")])
        self.threshold = threshold
        self.doc_ids, self.sizes, self.is_guest, self.sides = (
            self.rows[name].to_numpy()
            for name in ("doc_id", "n_shingles", "is_guest", "side")
        )
        self.sets = [
            np.frombuffer(buffer, np.uint64)
            for buffer in self.rows["shared"].to_pylist()
        ]
        self.shared = np.array([len(shingles) for shingles in self.sets])
        self.signatures = signatures(self.sets)

    def reaches_threshold(self, overlap, i, j):
        """Check whether `overlap` meets the threshold for sets `i` and `j`, using integer math."""
        union_size = self.sizes[i] + self.sizes[j] - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def partners(self, i: int) -> np.ndarray:
        """Return the indices below `i` that pass the size filter and pair with it in this tile."""
        min_size = -(
            -self.sizes[i] * self.threshold.numerator // self.threshold.denominator
        )
        candidates = np.arange(np.searchsorted(self.sizes, min_size), i)
        if self.is_guest[i]:
            candidates = candidates[~self.is_guest[candidates]]
        return (
            candidates[self.sides[candidates] != self.sides[i]]
            if self.sides[i]
            else candidates
        )

    def promising(self, i: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` that pass the bitmap filter, by descending overlap bound.

        Each bit that differs between two signatures implies at least one shingle in the sets'
        symmetric difference, which gives an upper bound on their overlap.
        """
        differing_bits = np.bitwise_count(
            self.signatures[candidates] ^ self.signatures[i]
        )
        bounds = (
            self.shared[i] + self.shared[candidates] - differing_bits.sum(1, np.int64)
        ) // 2
        may_match = self.reaches_threshold(bounds, i, candidates)
        return candidates[may_match][np.argsort(-bounds[may_match])]

    def overlap(self, i: int, j: int) -> int:
        return int(np.count_nonzero(isin_sorted(self.sets[j], self.sets[i])))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Build a bitmap signature per set by toggling the bit that each shingle hashes to."""
    sizes = np.array([len(shingles) for shingles in sets])
    num_words = -(-_BITS_PER_SHINGLE * int(sizes.max()) // 64)
    bit_indices = np.concatenate(sets) % np.uint64(64 * num_words)
    bitmaps = np.zeros(len(sets) * num_words, np.uint64)
    word_indices = lengths_to_segment_ids(sizes) * num_words + (
        bit_indices >> 6
    ).astype(np.int64)
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (bit_indices & 63))
    return bitmaps.reshape(-1, num_words)


def find_similar_pairs(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Return every similar pair in the tile with its Jaccard similarity."""
    tile, pairs = Tile(rows, threshold), []
    for i in range(1, len(rows)):
        for j in tile.promising(i, tile.partners(i)):
            if tile.reaches_threshold(overlap := tile.overlap(i, j), i, j):
                low, high = sorted(tile.doc_ids[[i, j]].tolist())
                similarity = overlap / (tile.sizes[i] + tile.sizes[j] - overlap)
                pairs.append({"high": high, "low": low, "similarity": similarity})
    fields = {"high": pa.int64(), "low": pa.int64(), "similarity": pa.float64()}
    return pa.Table.from_pylist(pairs, pa.schema(fields))


def find_component_edges(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Return edges from each row's `component_id` to the smallest one reachable within the tile.

    Pairs that are already connected are skipped, so a cluster of near-duplicates costs about one
    intersection per member and produces one edge per member.
    """
    tile = Tile(rows, threshold)
    initial_labels = tile.rows["component_id"].to_numpy()
    labels = initial_labels.copy()
    for i in range(1, len(rows)):
        candidates = tile.partners(i)
        candidates = tile.promising(i, candidates[labels[candidates] != labels[i]])
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            if tile.reaches_threshold(tile.overlap(i, j), i, j):
                low, high = sorted(labels[[i, j]])
                labels[labels == high] = low
                candidates = candidates[labels[candidates] != low]
    changed = labels != initial_labels
    return pa.table({"high": initial_labels[changed], "low": labels[changed]})
