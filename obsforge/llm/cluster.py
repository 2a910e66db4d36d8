"""Cluster utilities for shipping code to executors and materializing intermediate tables."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from obsforge.operators.joins import join_many_to_one
from obsforge.runtime import estimated_bytes, job_scratch, scratch_folder, shared_folder
from obsforge.storage import Location

_PACKAGE = Path(__file__).resolve().parents[1]
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_TASK_BYTES = 128 * 2**10
_ROW_GROUP_BYTES = 32 * 2**20

# These operators do not benefit from co-locating a key's rows, so salt even mildly skewed keys.
salted_join = partial(join_many_to_one, rows_per_salt=128)


@cache
def ship_package(spark: SparkSession) -> None:
    """Zip the package into the shared folder and make it importable on the executors."""
    if not _PACKAGE.is_dir():
        return  # Already imported from an archive submitted with the job.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for file in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                file.relative_to(_PACKAGE.parent).as_posix(), file.read_bytes()
            )
    folder = Location(spark, shared_folder(spark)).new_folder("obsforge-code-")
    folder.discard_at_exit()
    zip_path = folder / f"{folder.name}.zip"
    zip_path.create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table with too few row groups to use all cores. Larger tables are unchanged."""
    size_bytes = estimated_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < _ROW_GROUP_BYTES
        else df
    )


def materialize(df: DataFrame, label: str, parent: Location | None = None) -> DataFrame:
    """Write `df` to the shared folder as Parquet, clean up its shuffle files and read it back.

    The table survives executor loss, so the shuffle files are never needed again. Spark would
    otherwise retain them, alongside those of the next step, until a later garbage collection.
    """
    spark = df.sparkSession
    path = str(
        parent.new_folder(f"{label}-") if parent else scratch_folder(spark, label)
    )
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def work_tables(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the intermediate tables materialized in this context on exit.

    Yields a function that materializes a result so that it outlives the context.
    """
    results_folder = scratch_folder(spark, label)
    with job_scratch(spark):
        yield lambda df: materialize(df, "result", results_folder)
