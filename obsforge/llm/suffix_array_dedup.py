"""Removes byte strings seen in an earlier document, using a depth-limited radix sort of suffixes.

Suffixes are sorted by their first `window` bytes only, most significant digit first. The groups
that remain tied are exactly the repeated windows.

Shuffling every suffix by its leading bytes would shuffle the corpus `window` times. The leading
digit is therefore the window's *anchor* (its minimizer), the minimum hash of its short substrings.
Equal windows have equal anchors, and so do most adjacent windows, which are shuffled as a single
*run* of bytes. Spark's shuffle sorts by that digit and tasks sort by the actual bytes, so hash
collisions never affect what is removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from obsforge.llm import arrays
from obsforge.llm.blocks import BLOCK_SCHEMA, ShuffleStage
from obsforge.llm.cluster import repartition_if_small, materialize
from obsforge.llm.corpus import BATCH_BYTES, Corpus
from obsforge.llm.radix_sort import find_tied_suffixes
from obsforge.llm.snippets import (
    SPAN_LIST_TYPE,
    Snippets,
    Spans,
    find_consecutive_runs,
    group_minimum,
    search_buckets,
    pack_snippets,
    derive_sender_id,
)
from obsforge.llm.texts import (
    Texts,
    binary_column,
    split_batches,
    octets,
    make_padded_buffer,
)

# Number of bytes hashed per anchor. Windows with a hot anchor, which would skew a bucket, fall back
# to the next width and finally to the full window length.
ANCHOR_WIDTHS = (16, 32)
# Maximum number of hot anchors to broadcast per width. Above this, the width is skipped.
MAX_CROWDED_ANCHORS = 2**22
MIN_WINDOW = 8

# Number of positions hashed or sorted at a time, chosen to keep the arrays in the CPU cache.
_CHUNK_SIZE = 2**15
# Only periodic text keeps one anchor for this many windows. Splitting it yields duplicate runs.
_MAX_RUN_LENGTH = 64
# An anchor is hot if its runs total one batch of bytes, which is about a quarter of a bucket. This
# is the expected sample count for an anchor of that size.
_HOT_ANCHOR_SAMPLES = 32

# Pairs of an anchor width and the hot anchors at that width.
HotAnchors = Sequence[tuple[int, np.ndarray]]


def remove_repeated_bytes(
    documents: DataFrame, window: int = 50, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Remove every `window`-byte substring that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes. Matches never cross document boundaries and are computed on
    the original input; a string that repeats only within one document is kept. Returns one row per
    document with `doc_id`, `n_bytes`, `removed` (the maximal removed spans) and `kept` (the
    remaining bytes; binary, since a span boundary may fall inside a character).

    A null text is treated as empty, and texts shorter than the window are unchanged. Texts of any
    length are searched in full, but each must fit in a task. Rows with a null id are dropped, rows
    with the same id are deduplicated by keeping the greatest text, and other columns are ignored.
    Empty input produces empty output.
    """
    if window < MIN_WINDOW:
        raise ValueError(f"window must be at least {MIN_WINDOW} bytes")
    corpus = Corpus.of(documents, batch_bytes)
    n_buckets = corpus.batches
    stage = ShuffleStage.first(corpus.batches)

    def build_shuffle_blocks(rows: pa.RecordBatch, hot_anchors: HotAnchors) -> pa.Table:
        parts, anchors, duplicate_spans = zip(
            *_runs_by_width(rows, window, hot_anchors)
        )
        runs = (
            parts[0]
            if len(parts) == 1
            else Snippets.together(p.columns() for p in parts)
        )
        bucket_ids = arrays.mix64(np.concatenate(anchors)) % np.uint64(n_buckets)
        return pack_snippets(
            stage,
            derive_sender_id(rows, "doc_id"),
            runs,
            bucket_ids,
            Spans.together(duplicate_spans),
        )

    hot_anchors = _find_hot_anchors(corpus, window, batch_bytes)
    blocks_df = _map_document_chunks(
        corpus, batch_bytes, hot_anchors, build_shuffle_blocks, BLOCK_SCHEMA
    )
    search = partial(_search_bucket, window=window, width=hot_anchors[0][0])
    spans_df = search_buckets(blocks_df, stage, _deduplicate_runs, search)
    return corpus.map_batches_with(
        corpus.addressed(materialize(spans_df, "repeated-bytes")),
        _remove_spans,
        f"doc_id long, n_bytes long, removed {SPAN_LIST_TYPE}, kept binary",
    )


def _map_document_chunks(
    corpus: Corpus,
    batch_bytes: int,
    hot_anchors: HotAnchors,
    func: Callable[[pa.RecordBatch, HotAnchors], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to chunks of each partition's documents. Sorting makes retries deterministic."""
    hot_anchors_bc = corpus.rows.sparkSession.sparkContext.broadcast(hot_anchors)

    def process_partition(batches):
        for rows in split_batches(batches, batch_bytes):
            yield from func(rows, hot_anchors_bc.value).to_batches()

    return (
        repartition_if_small(corpus.rows)
        .sortWithinPartitions("doc_id")
        .mapInArrow(process_partition, schema)
    )


def _find_hot_anchors(corpus: Corpus, window: int, batch_bytes: int) -> HotAnchors:
    """Estimate which anchors have too many distinct runs. This only affects bucket assignment."""
    sample_interval = max(batch_bytes // _HOT_ANCHOR_SAMPLES, 1)
    empty = np.empty(0, np.uint64)

    def sample_anchors(rows: pa.RecordBatch, hot_anchors: HotAnchors) -> pa.Table:
        sampled = empty
        for runs, anchors, _ in list(_runs_by_width(rows, window, hot_anchors))[
            len(hot_anchors) - 1 :
        ]:
            order = np.argsort(anchors)
            ends = np.cumsum(runs.texts.lengths[order])
            sample_offsets = np.arange(
                derive_sender_id(rows, "doc_id") % sample_interval,
                ends.max(initial=0),
                sample_interval,
            )
            sampled = anchors[order[np.searchsorted(ends, sample_offsets, "right")]]
        return pa.table({"anchor": sampled.view(np.int64)})

    hot_anchors: list[tuple[int, np.ndarray]] = []
    for width in (width for width in ANCHOR_WIDTHS if width < window):
        samples_df = _map_document_chunks(
            corpus,
            batch_bytes,
            [*hot_anchors, (width, empty)],
            sample_anchors,
            "anchor long",
        )
        frequent_df = (
            samples_df.groupBy("anchor")
            .count()
            .filter(col("count") >= _HOT_ANCHOR_SAMPLES)
        )
        hot_keys = (
            frequent_df.select("anchor")
            .limit(MAX_CROWDED_ANCHORS + 1)
            .toArrow()["anchor"]
        )
        if not len(hot_keys):
            return [*hot_anchors, (width, empty)]
        if len(hot_keys) <= MAX_CROWDED_ANCHORS:
            hot_anchors.append((width, np.sort(hot_keys.to_numpy().view(np.uint64))))
    return [*hot_anchors, (window, empty)]


def _runs_by_width(
    rows: pa.RecordBatch, window: int, hot_anchors: HotAnchors
) -> Iterator[tuple[Snippets, np.ndarray, Spans]]:
    """For each width in use, yield its assigned runs, their anchors and the duplicate spans."""
    doc_ids = rows["doc_id"].to_numpy()
    unassigned = Snippets(Texts.of(rows["text"]), doc_ids, np.zeros_like(doc_ids))
    for width, hot_keys in hot_anchors:
        runs, anchors = _split_into_runs(unassigned, window, width)
        is_candidate, duplicate_spans = _deduplicate_runs(runs)
        is_hot = is_candidate & arrays.isin_sorted(anchors, hot_keys)
        is_assigned = is_candidate & ~is_hot
        yield runs[is_assigned], anchors[is_assigned], duplicate_spans
        if not is_hot.any():
            return
        unassigned = Snippets.together([runs[is_hot].columns()])


def _substring_hashes(
    data: np.ndarray, start: int, count: int, width: int
) -> np.ndarray:
    """Hash the `width`-byte substring at each of `count` positions, beginning at `start`."""
    block_hashes = octets(data)[start : start + count + width - 8] * arrays.GOLDEN_RATIO
    block_hashes ^= block_hashes >> 29
    hashes = block_hashes[width - 8 :] * arrays.GOLDEN_RATIO
    for offset in range(0, width - 8, 8):
        hashes += block_hashes[offset : offset + count]
        hashes *= arrays.GOLDEN_RATIO
    return hashes


def _split_into_runs(
    sources: Snippets, window: int, width: int
) -> tuple[Snippets, np.ndarray]:
    """Split texts into runs of adjacent windows with the same anchor.

    The texts must be in buffer order.
    """
    sources = sources[sources.texts.lengths >= window]
    if not len(sources):
        return sources, np.empty(0, np.uint64)
    data = sources.texts.data
    source_starts = sources.texts.starts
    stops = source_starts + sources.texts.lengths - window + 1
    is_boundary = np.zeros(stops[-1], bool)
    is_boundary[source_starts] = is_boundary[stops[:-1]] = True
    run_anchors, prev_anchor = [], None
    for start in range(0, len(is_boundary), _CHUNK_SIZE):
        chunk_mask = is_boundary[start : start + _CHUNK_SIZE]
        hashes = _substring_hashes(data, start, len(chunk_mask) + window - width, width)
        anchors = arrays.sliding_min(hashes, window - width + 1)
        chunk_mask[0] |= anchors[0] != prev_anchor
        chunk_mask[1:] |= anchors[1:] != anchors[:-1]
        run_anchors.append(anchors[chunk_mask])
        prev_anchor = anchors[-1]
    starts, window_counts = arrays.run_starts_and_lengths(is_boundary)
    source_indices = np.searchsorted(source_starts, starts, "right") - 1
    in_bounds = (source_indices >= 0) & (starts < stops[source_indices])
    run_indices, split_offsets, window_counts = arrays.split_segments(
        window_counts * in_bounds, _MAX_RUN_LENGTH
    )
    starts = starts[run_indices] + split_offsets
    source_indices = source_indices[run_indices]
    texts = Texts(data, starts, window_counts + window - 1)
    positions = (
        sources.position[source_indices] + starts - source_starts[source_indices]
    )
    return (
        Snippets(texts, sources.doc_id[source_indices], positions),
        np.concatenate(run_anchors)[run_indices],
    )


def _deduplicate_runs(runs: Snippets) -> tuple[np.ndarray, Spans]:
    """Deduplicate runs before a shuffle, keeping only the copies from the earliest document."""
    is_duplicate = runs.doc_id > group_minimum(runs.texts.codes(), runs.doc_id)
    duplicates = runs[is_duplicate]
    return ~is_duplicate, duplicates.spans(duplicates.texts.lengths)


def _compute_anchors(runs: Snippets, window: int, width: int) -> np.ndarray:
    """Compute the anchor of each run's first window. Recomputing is cheaper than shuffling it."""
    anchors = np.empty(len(runs), np.uint64)
    for chunk in arrays.chunk_by_weight(np.full(len(runs), window), 4 * _CHUNK_SIZE):
        starts = runs.texts.starts[chunk]
        first_windows = Texts(
            runs.texts.data, starts, np.full(len(starts), window)
        ).joined()
        hashes = _substring_hashes(
            make_padded_buffer([first_windows, first_windows[:width]]),
            0,
            len(first_windows),
            width,
        )
        anchors[chunk] = hashes.reshape(-1, window)[:, : window - width + 1].min(axis=1)
    return anchors


def _search_bucket(runs: Snippets, window: int, width: int) -> Spans:
    """Sort a bucket's windows and return the spans of those also found in an earlier document."""
    anchors = _compute_anchors(runs, window, width)
    order = np.argsort(anchors)
    group_starts, sizes = arrays.run_starts_and_lengths(
        arrays.run_start_mask(anchors[order])
    )
    doc_ids = runs.doc_id[order]
    has_multiple_docs = np.minimum.reduceat(
        doc_ids, group_starts
    ) < np.maximum.reduceat(doc_ids, group_starts)
    window_counts = np.add.reduceat(
        runs.texts.lengths[order] - window + 1, group_starts
    )
    group_starts, sizes = group_starts[has_multiple_docs], sizes[has_multiple_docs]
    return Spans.together(
        _find_duplicate_spans(
            runs[order[arrays.concat_ranges(group_starts[chunk], sizes[chunk])]],
            sizes[chunk],
            window,
        )
        for chunk in arrays.chunk_by_weight(
            window_counts[has_multiple_docs], _CHUNK_SIZE
        )
    )


def _find_duplicate_spans(
    runs: Snippets, runs_per_anchor: np.ndarray, window: int
) -> Spans:
    runs = Snippets.together([runs.columns()])
    counts = runs.texts.lengths - window + 1
    suffixes = arrays.concat_ranges(runs.texts.starts, counts)
    run_indices = arrays.lengths_to_segment_ids(counts)
    anchor_digits = arrays.lengths_to_segment_ids(runs_per_anchor)[run_indices]
    tied, group_ids = find_tied_suffixes(
        runs.texts.data, suffixes, anchor_digits, window
    )
    doc_ids = runs.doc_id[run_indices[tied]]
    duplicates = np.sort(tied[doc_ids > group_minimum(group_ids, doc_ids)])
    first_indices, lengths = find_consecutive_runs(suffixes[duplicates])
    span_runs = run_indices[duplicates[first_indices]]
    starts = (
        runs.position[span_runs]
        + suffixes[duplicates[first_indices]]
        - runs.texts.starts[span_runs]
    )
    return Spans(runs.doc_id[span_runs], starts, starts + lengths + window - 1)


def _remove_spans(_batch: int, documents: pa.Table, found: pa.Table) -> pa.Table:
    doc_ids = documents["doc_id"].to_numpy()
    texts = Texts.of(documents["text"])
    spans = Spans.of(found).merged()
    offsets = arrays.lengths_to_offsets(texts.lengths)
    removed, n_removed = spans.per_document(doc_ids)
    remaining_bytes = texts.joined()[~spans.coverage(doc_ids, offsets, offsets[-1])]
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_bytes": texts.lengths,
            "removed": removed,
            "kept": binary_column(
                remaining_bytes, arrays.lengths_to_offsets(texts.lengths - n_removed)
            ),
        }
    )
