"""Shuffle document snippets into buckets for comparison and collect the matching spans."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from obsforge.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    run_starts_and_lengths,
)
from obsforge.llm.blocks import (
    BLOCK_SCHEMA,
    ShuffleStage,
    blocks_to_table,
    group_by_receiver,
    unpack_blocks,
    pack,
)
from obsforge.llm.texts import Texts, make_padded_buffer

SPAN_SCHEMA = "doc_id long, start long, end long"
SPAN_LIST_TYPE = "array<struct<start: long, end: long>>"


class Spans(NamedTuple):
    """Half-open intervals [`start`, `end`) within documents."""

    doc_id: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Spans:
        return cls(*(table[name].to_numpy() for name in cls._fields))

    @classmethod
    def together(cls, parts: Iterable[Iterable[np.ndarray]]) -> Spans:
        empty_columns = [np.empty(0, np.int64)] * 3
        return cls(*(np.concatenate(columns) for columns in zip(empty_columns, *parts)))

    def merged(self) -> Spans:
        """Merge overlapping and adjacent spans, returning them sorted by `doc_id` and `start`."""
        _, ranks = np.unique(self.doc_id, return_inverse=True)
        order = np.argsort(ranks << 32 | self.start)
        base = ranks[order] << 32
        running_max_end = np.maximum.accumulate(base | self.end[order])
        is_run_start = np.ones(len(order), bool)
        is_run_start[1:] = (base | self.start[order])[1:] > running_max_end[:-1]
        run_starts, run_lengths = run_starts_and_lengths(is_run_start)
        ends = running_max_end[run_starts + run_lengths - 1] - base[run_starts]
        return Spans(
            self.doc_id[order[run_starts]], self.start[order[run_starts]], ends
        )

    def coverage(
        self, doc_ids: np.ndarray, doc_starts: np.ndarray, size: int
    ) -> np.ndarray:
        """Return a boolean mask of the positions covered in the concatenated documents.

        Spans must already be merged, and documents must be in ascending ID order.
        """
        base = doc_starts[np.searchsorted(doc_ids, self.doc_id)]
        boundaries = np.column_stack([base + self.start, base + self.end]).ravel()
        lengths = np.diff(boundaries, prepend=0, append=size)
        return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)

    def per_document(self, doc_ids: np.ndarray) -> tuple[pa.ListArray, np.ndarray]:
        """Return each document's spans as `SPAN_LIST_TYPE`, along with their total length.

        Spans must already be merged, and `doc_ids` must be in ascending order.
        """
        offsets = np.append(np.searchsorted(self.doc_id, doc_ids), len(self.doc_id))
        spans = pa.StructArray.from_arrays([self.start, self.end], ["start", "end"])
        covered_lengths = np.diff(lengths_to_offsets(self.end - self.start)[offsets])
        return (
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
            covered_lengths,
        )


@dataclass(frozen=True)
class Snippets:
    """Text snippets, each with its source document ID and its byte or word offset."""

    texts: Texts
    doc_id: np.ndarray
    position: np.ndarray

    @classmethod
    def together(cls, parts: Iterable[Iterable[np.ndarray]]) -> Snippets:
        """Concatenate `columns()` outputs, in order, into snippets backed by a single buffer."""
        data, *metadata = zip(*parts)
        lengths, doc_ids, positions = map(np.concatenate, metadata)
        return cls(
            Texts(make_padded_buffer(data), lengths_to_offsets(lengths)[:-1], lengths),
            doc_ids,
            positions,
        )

    def __len__(self) -> int:
        return len(self.texts)

    def __getitem__(self, index: np.ndarray | slice) -> Snippets:
        return Snippets(self.texts[index], self.doc_id[index], self.position[index])

    def columns(self) -> tuple[np.ndarray, ...]:
        return self.texts.joined(), self.texts.lengths, self.doc_id, self.position

    def spans(self, lengths: np.ndarray | int) -> Spans:
        return Spans(self.doc_id, self.position, self.position + lengths)


# Takes snippets and returns a selector for the unresolved ones, plus the spans of known duplicates.
Combiner = Callable[[Snippets], tuple[np.ndarray, Spans]]


def derive_sender_id(batch: pa.RecordBatch, *key_columns: str) -> int:
    """Hash the first row's key into a sender ID for a batch that has no shuffle-assigned ID."""
    return (
        xxhash.xxh3_64_intdigest(
            repr([batch[name][0].as_py() for name in key_columns]).encode()
        )
        >> 2
    )


def pack_snippets(
    stage: ShuffleStage,
    sender: int,
    snippets: Snippets,
    buckets: np.ndarray,
    spans: Spans,
) -> pa.Table:
    """Serialize `snippets` into shuffle blocks by bucket, appending known `spans` to one block."""
    order = np.argsort(buckets // stage.stride, kind="stable")
    snippets, buckets = snippets[order], buckets[order].astype(np.int64)
    data = snippets.texts.joined()
    offsets = lengths_to_offsets(snippets.texts.lengths)

    def serialize_block(row_slice: slice) -> bytes:
        id_deltas = snippets.doc_id[row_slice].copy()
        id_deltas[1:] -= snippets.doc_id[row_slice][:-1]
        text = data[offsets[row_slice.start] : offsets[row_slice.stop]]
        lengths = snippets.texts.lengths[row_slice]
        positions = snippets.position[row_slice]
        return pack(text, lengths, id_deltas, positions, buckets[row_slice])

    blocks = [
        (receiver, serialize_block(row_slice))
        for receiver, row_slice in stage.deal(sender, buckets)
    ]
    if blocks:
        receiver, payload = blocks.pop(sender % len(blocks))
        blocks.append((receiver, payload + pack(*spans.merged())))
    return blocks_to_table(sender, blocks)


def _unpack_snippets(table: pa.Table) -> tuple[Snippets, np.ndarray, Spans]:
    """Deserialize a group's `pack_snippets` blocks into snippets, buckets and upstream spans."""
    _, blocks = unpack_blocks(table)
    snippets = Snippets.together(
        (text, lengths, np.cumsum(id_deltas), positions)
        for text, lengths, id_deltas, positions, *_ in blocks
    )
    upstream_spans = Spans.together(block[5:] for block in blocks if block[5:])
    return snippets, np.concatenate([block[4] for block in blocks]), upstream_spans


def search_buckets(
    blocks: DataFrame,
    stage: ShuffleStage,
    combine: Combiner,
    search: Callable[[Snippets], Spans],
) -> DataFrame:
    """Shuffle snippets to their buckets, starting at `stage`, and run `search` on each bucket.

    Returns the spans found across all stages as `SPAN_SCHEMA` rows.
    """

    def combine_and_forward(key, table):
        snippets, buckets, upstream_spans = _unpack_snippets(table)
        unresolved, spans = combine(snippets)
        spans = Spans.together([upstream_spans, spans])
        return pack_snippets(
            stage.next(),
            key[0].as_py(),
            snippets[unresolved],
            buckets[unresolved],
            spans,
        )

    def search_and_merge(table):
        snippets, _, upstream_spans = _unpack_snippets(table)
        return pa.table(
            Spans.together([upstream_spans, search(snippets)]).merged()._asdict()
        )

    grouped = group_by_receiver(blocks, stage.buckets)
    if stage.is_last:
        return grouped.applyInArrow(search_and_merge, SPAN_SCHEMA)
    return search_buckets(
        grouped.applyInArrow(combine_and_forward, BLOCK_SCHEMA),
        stage.next(),
        combine,
        search,
    )


def group_minimum(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value of each element's group. Group IDs are zero-based."""
    min_values = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_values, group_ids, values)
    return min_values[group_ids]


def find_consecutive_runs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive integers."""
    return run_starts_and_lengths(run_start_mask(positions - np.arange(len(positions))))
