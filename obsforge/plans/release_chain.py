"""Audit a run's lineage and integrity using only its files and recorded metadata."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial, reduce
from operator import getitem
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from obsforge.operators.constraints import require_no_rows
from obsforge.runtime import run_concurrently, job_scratch
from obsforge.sources.custody import filter_data_files, release_hash
from obsforge.sources.files import manifest_status
from obsforge.sources.releases import HASHES_TABLE, Release, find_release
from obsforge.sources.warehouse import ARCHIVE_TABLES, Warehouse

logger = logging.getLogger(__name__)

# Stage name -> (folder within the run, key path to the row count in the stage's report).
STAGES = {
    "ingest": ("ingestion", ("retained_rows",)),
    "clean": ("cleaning", ("clean_rows",)),
    "enrich": ("enrichment", ("row_count",)),
    "model": ("model", ("fact_hourly", "row_count")),
}

_SCHEMA = (
    "stage string, input_name string, recorded_rows bigint, missing_files bigint,"
    " changed_files bigint, input_matches boolean, is_trusted boolean"
)


class _StageAudit(NamedTuple):
    """A stage's recorded metadata and current file state. Unreadable values are None."""

    recorded_rows: int | None = None
    missing_files: int | None = None
    changed_files: int | None = None
    recorded_input: str | None = None
    present_hash: str | None = None


def _try_read(read: Callable[[], Any]) -> Any:
    try:
        return read()
    except (Py4JJavaError, PySparkException, ValueError, LookupError) as error:
        logger.warning("The audit met something unreadable: %.300s", error)
        return None


def _inspect_release(
    release: Release | None, count_path: tuple[str, ...]
) -> _StageAudit:
    if (
        release is None
        or (current_hashes_df := _try_read(release.present_hashes)) is None
    ):
        return _StageAudit()

    def count_file_mismatches() -> tuple[int, int]:
        status_df = manifest_status(
            filter_data_files(current_hashes_df),
            filter_data_files(release[HASHES_TABLE]),
        )
        aggs = (f"count_if(status = '{status}')" for status in ("MISSING", "CHANGED"))
        return status_df.selectExpr(*aggs).first()

    return _StageAudit(
        _try_read(lambda: reduce(getitem, count_path, release.report())),
        *(_try_read(count_file_mismatches) or (None, None)),
        _try_read(lambda: release.notes["inputs"][0]["content_hash"]),
        release_hash(current_hashes_df),
    )


def audit_chain(warehouse: Warehouse, run_path: str) -> DataFrame:
    """Audit the run at `run_path` without modifying it, returning one row per stage.

    A stage `is_trusted` if none of its recorded data files is missing or changed, its input still
    matches the recorded hash, and every upstream stage is trusted. Corruption never aborts the
    audit: an unreadable metric is null, and its stage is not trusted.
    """
    spark = warehouse.spark

    def audit_stage(folder: str, count_path: tuple[str, ...]) -> _StageAudit:
        release = _try_read(partial(find_release, spark, f"{run_path}/{folder}"))
        return _inspect_release(release, count_path)

    archive = warehouse.as_input("archive", ARCHIVE_TABLES)
    with job_scratch(spark):
        input_hash, *stage_audits = run_concurrently(
            spark,
            partial(_try_read, archive.content_hash),
            *(partial(audit_stage, *stage_config) for stage_config in STAGES.values()),
        )
    rows = []
    input_name = archive.name
    is_trusted = True
    for name, audit in zip(STAGES, stage_audits):
        input_matches = input_hash is not None and input_hash == audit.recorded_input
        is_trusted &= input_matches and audit.missing_files == audit.changed_files == 0
        rows.append((name, input_name, *audit[:3], input_matches, is_trusted))
        input_name, input_hash = name, audit.present_hash
    return spark.createDataFrame(rows, _SCHEMA)


def require_trusted(audit_df: DataFrame) -> None:
    require_no_rows(audit_df.filter("NOT is_trusted"), "The chain of custody is broken")
