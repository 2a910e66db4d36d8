"""Pack small records into compressed blocks to reduce shuffle overhead.

One Spark row per n-gram or suffix costs several times the size of the record, so each task sends
one compressed block per receiving group. Fan-out per task is capped to keep blocks large regardless
of the number of groups, which means a large corpus needs a multi-stage shuffle. Records are
combined after each stage, which also limits skew from hot keys that every task sends.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col

from obsforge.llm.arrays import run_start_mask, run_starts_and_lengths

BLOCK_SCHEMA = "receiver long, sender long, block binary"
MAX_FAN_OUT = 512
# Shuffles use one task per two groups up to this cap, unless the session is configured for more.
MAX_TASKS = 100_000

_HEADER = struct.Struct("<cQQ")
_CODEC = pa.Codec("zstd", compression_level=1)


def pack(*columns: np.ndarray) -> bytes:
    """Compress integer arrays into a block, using byte planes so small values compress well."""
    parts = []
    for column in columns:
        planes = (
            np.ascontiguousarray(column).view(np.uint8).reshape(-1, column.itemsize).T
        )
        payload = _CODEC.compress(planes.tobytes())
        parts += [
            _HEADER.pack(column.dtype.char.encode(), column.nbytes, len(payload)),
            payload,
        ]
    return b"".join(parts)


def unpack(block: bytes | pa.Buffer) -> list[np.ndarray]:
    """Decompress a block created by `pack` into its original arrays."""
    view, columns = memoryview(block), []
    while view:
        type_code, raw_size, compressed_size = _HEADER.unpack_from(view)
        dtype = np.dtype(type_code.decode())
        end = _HEADER.size + compressed_size
        planes = np.frombuffer(
            _CODEC.decompress(view[_HEADER.size : end], raw_size), np.uint8
        )
        columns.append(planes.reshape(dtype.itemsize, -1).T.flatten().view(dtype))
        view = view[end:]
    return columns


def blocks_to_table(sender: int, blocks: Iterable[tuple[int, bytes]]) -> pa.Table:
    """Build a `BLOCK_SCHEMA` table from (receiver, block) pairs."""
    pairs = list(blocks)
    return pa.table(
        {
            "receiver": pa.array([receiver for receiver, _ in pairs], pa.int64()),
            "sender": pa.array([sender] * len(pairs), pa.int64()),
            "block": pa.array([block for _, block in pairs], pa.binary()),
        }
    )


def task_count(spark: SparkSession, groups: int) -> int:
    """Return the number of shuffle tasks for `groups` groups, each sized to fit in memory."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(groups, max(shuffle_partitions, min(groups // 2 + 1, MAX_TASKS)))


def group_by_receiver(rows: DataFrame, groups: int) -> GroupedData:
    """Group rows by `receiver`, assigning groups to partitions round-robin instead of by hash.

    Receiver ids are expected to range from 0 to roughly `groups`.
    """
    num_tasks = task_count(rows.sparkSession, groups)
    assigned_df = rows.withColumn("task", (col("receiver") % num_tasks).cast("int"))
    return assigned_df.repartitionById(num_tasks, "task").groupBy("receiver", "task")


def unpack_blocks(rows: pa.Table) -> tuple[list[int], list[list[np.ndarray]]]:
    """Return the sender ids and unpacked blocks, ordered by sender rather than by arrival."""
    senders = rows["sender"].to_numpy()
    blocks = rows["block"]
    order = np.argsort(senders)
    return senders[order].tolist(), [
        unpack(blocks[idx].as_buffer()) for idx in order.tolist()
    ]


@dataclass(frozen=True)
class ShuffleStage:
    """One stage of a multi-stage radix shuffle, which partitions on one digit of the bucket id.

    After this stage, a record is in one of the `stride` groups whose ids share its bucket's leading
    digits. The sender id selects among them, which spreads the load evenly.
    """

    buckets: int
    stride: int
    fan_out: int

    @classmethod
    def first(cls, buckets: int) -> ShuffleStage:
        num_stages = max(1, math.ceil(math.log(buckets, MAX_FAN_OUT)))
        fan_out = math.ceil(buckets ** (1 / num_stages))
        return cls(buckets, fan_out ** (num_stages - 1), fan_out)

    @property
    def is_last(self) -> bool:
        return self.stride == 1

    def next(self) -> ShuffleStage:
        return ShuffleStage(self.buckets, self.stride // self.fan_out, self.fan_out)

    def deal(self, sender: int, buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Yield each receiver and its slice of the records, which must be sorted by bucket."""
        prefixes = buckets // self.stride
        for start, length in zip(*run_starts_and_lengths(run_start_mask(prefixes))):
            receiver = int(prefixes[start]) * self.stride + sender % self.stride
            yield receiver, slice(start, start + length)
