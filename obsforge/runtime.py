"""Helpers for staging tables on shared storage, sizing partitions and concurrent actions."""

from __future__ import annotations

import contextvars
import math
import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from obsforge.storage import Location, RunDirectory

# Below this on-disk input size per task, startup overhead outweighs the gain from parallelism.
_MIN_TASK_BYTES = 128 * 2**10
# At or above this on-disk input size per core, the scan already has enough splits.
_SPLIT_BYTES = 2 * 2**20
# Target row count for tasks that buffer their rows in a hash table or for sorting.
ROWS_PER_TASK = 200_000

_job_scratch: contextvars.ContextVar[RunDirectory | None] = contextvars.ContextVar(
    "job_scratch", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then uses the temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{tempfile.gettempdir()}"


@cache
def _application_folder(spark: SparkSession, shared: str) -> RunDirectory:
    app_dir = Location(spark, shared).new_folder("obsforge-")
    app_dir.discard_at_exit()
    return app_dir


def scratch_folder(spark: SparkSession, label: str) -> RunDirectory:
    """Return a new path on shared storage, deleted when the enclosing job or application ends."""
    parent_dir = _job_scratch.get() or _application_folder(spark, shared_folder(spark))
    return parent_dir.new_folder(f"{label}-")


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged within this context on exit."""
    job_dir = scratch_folder(spark, "job")
    token = _job_scratch.set(job_dir)
    try:
        yield
    finally:
        _job_scratch.reset(token)
        job_dir.discard()


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet on shared storage and read it back.

    Unlike a cache, this survives executor loss, allows downstream column pruning, and gives the
    planner an accurate size for choosing a join strategy.
    """
    spark = df.sparkSession
    path = str(scratch_folder(spark, label))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def observe_metrics(df: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregate metrics to `df`, collected during one write without an extra scan."""
    observation = Observation()
    aggregates = (expr(expression).alias(name) for name, expression in metrics.items())
    return df.observe(observation, *aggregates), observation


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which is close for stored tables but high after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_file_scan(df: DataFrame) -> bool:
    """Return whether `df` is a plain file scan, which can be reread without recomputation."""
    return df._jdf.queryExecution().analyzed().children().isEmpty() and bool(
        df.inputFiles()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `frame` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def spread(df: DataFrame, source_df: DataFrame, row_id: str) -> DataFrame:
    """Repartition `df` across cores before expensive work if its stored `source_df` is small.

    Small tables have too few row groups to be scanned in parallel. Large tables are not shuffled.
    Rows with adjacent numeric IDs are colocated because they aggregate and compress better.
    """
    size_bytes = estimated_bytes(source_df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, size_bytes // _MIN_TASK_BYTES)
    if num_partitions < 2 or size_bytes >= cores * _SPLIT_BYTES:
        return df
    is_numeric_id = dict(df.dtypes)[row_id] == "bigint"
    return df.repartition(
        num_partitions, expr(f"{row_id} DIV 512") if is_numeric_id else row_id
    )


def fits_single_task(row_count: int) -> bool:
    """Return whether `row_count` is within the per-task row limit."""
    return row_count <= ROWS_PER_TASK


def repartition_by_key(df: DataFrame, key: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by `key`, scaling the partition count with `row_count` (an upper bound).

    By default, a task gets a whole scan split or a fixed share of a shuffle, regardless of row
    count. Input that fits a single task is returned unchanged.
    """
    if fits_single_task(row_count):
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(row_count / ROWS_PER_TASK), cores), *key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order.

    Small checks and writes leave most of a cluster idle when run sequentially. All actions
    finish before the first error, in argument order, is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]
