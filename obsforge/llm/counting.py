"""Count 64-bit keys across the corpus and return the totals to the batches that contain them.

This combines an aggregation with a join back to the input. Each batch sends a key once, with its
pre-aggregated counts, so a hot key contributes at most one record per batch. Totals are returned in
request order, so responses need neither positions nor keys. Nothing is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from obsforge.llm.arrays import lengths_to_offsets
from obsforge.llm.blocks import (
    BLOCK_SCHEMA,
    ShuffleStage,
    blocks_to_table,
    group_by_receiver,
    unpack_blocks,
    pack,
)

ResponseBuilder = Callable[..., Sequence[np.ndarray]]


@dataclass(frozen=True)
class DistributedCounter:
    """Sums counts by key across all batches.

    Tasks build requests with `ask`, Spark aggregates them in `answers`, and tasks decode the
    results with `read_responses`.
    """

    hop: ShuffleStage

    @classmethod
    def over(cls, num_batches: int) -> DistributedCounter:
        return cls(ShuffleStage.first(num_batches))

    def ask(self, sender: int, keys: np.ndarray, *counts: np.ndarray) -> pa.Table:
        """Build the request rows for a batch's keys and their local counts.

        Keys must be distinct, sorted ascending and uniformly hashed.
        """
        buckets = ((keys >> 32) * np.uint64(self.hop.buckets)) >> 32

        def encode_block(span: slice) -> bytes:
            deltas = keys[span].copy()
            deltas[1:] -= keys[span][:-1]
            return pack(deltas, *(_downcast_counts(count[span]) for count in counts))

        routes = self.hop.deal(sender, buckets)
        return blocks_to_table(
            sender, ((receiver, encode_block(span)) for receiver, span in routes)
        )

    def answers(
        self,
        requests: DataFrame,
        build_response: ResponseBuilder = lambda *totals: totals,
    ) -> DataFrame:
        """Return response rows for each requesting batch, applying `build_response` to the totals."""
        grouped = group_by_receiver(requests, self.hop.buckets)

        def respond(key, rows):
            key_counts = _KeyCounts(rows)
            return key_counts.answer(key[0].as_py(), build_response(*key_counts.totals))

        if self.hop.is_last:
            return grouped.applyInArrow(respond, BLOCK_SCHEMA)
        next_counter = DistributedCounter(self.hop.next())

        def forward_requests(key, rows):
            key_counts = _KeyCounts(rows)
            return next_counter.ask(key[0].as_py(), key_counts.keys, *key_counts.totals)

        def relay_responses(key, rows, responses):
            return _KeyCounts(rows).answer(key[0].as_py(), read_responses(responses))

        responses = next_counter.answers(
            grouped.applyInArrow(forward_requests, BLOCK_SCHEMA), build_response
        )
        cogrouped = grouped.cogroup(group_by_receiver(responses, self.hop.buckets))
        return cogrouped.applyInArrow(relay_responses, BLOCK_SCHEMA)


def read_responses(rows: pa.Table) -> list[np.ndarray]:
    """Decode response rows into columns aligned with the keys the batch requested."""
    _, blocks = unpack_blocks(rows)
    return [np.concatenate(parts) for parts in zip(*blocks)] or [np.empty(0, np.uint8)]


class _KeyCounts:
    """Counts from the requests received by one group, summed by key."""

    def __init__(self, rows: pa.Table):
        self.senders, blocks = unpack_blocks(rows)
        deltas, *counts = zip(*blocks)
        self.bounds = lengths_to_offsets(np.array([len(part) for part in deltas]))
        requested_keys = np.concatenate([np.cumsum(part) for part in deltas])
        self.keys, self.places = np.unique(requested_keys, return_inverse=True)
        self.totals = [
            np.bincount(self.places, np.concatenate(parts)).astype(np.uint64)
            for parts in counts
        ]

    def answer(self, group_id: int, columns: Sequence[np.ndarray]) -> pa.Table:
        columns = [column[self.places] for column in columns]
        blocks = (
            pack(*(_downcast_counts(column[start:end]) for column in columns))
            for start, end in zip(self.bounds, self.bounds[1:])
        )
        return blocks_to_table(group_id, zip(self.senders, blocks))


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max())))
