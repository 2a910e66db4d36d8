"""Data lineage: record each release's inputs and use content hashes to detect later changes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from obsforge.errors import DataQualityError
from obsforge.operators.reconcile import content_hash
from obsforge.runtime import run_concurrently
from obsforge.sources.releases import HASHES_TABLE, Release, Target, publishing


@dataclass(frozen=True)
class Input:
    """A job input, with a callable that computes its current content hash."""

    name: str
    location: str
    content_hash: Callable[[], str]

    def record(self) -> dict[str, str]:
        return {
            "name": self.name,
            "location": self.location,
            "content_hash": self.content_hash(),
        }


def filter_data_files(hashes_df: DataFrame) -> DataFrame:
    """Keep the checksum rows for a release's data files, excluding its reports."""
    return hashes_df.filter("contains(file_path, '/')")


def release_hash(hashes_df: DataFrame) -> str:
    """Combine the SHA-256 checksums of a release's data files into a single digest."""
    files_df = filter_data_files(hashes_df).selectExpr(
        "substring_index(file_path, '/', 1) AS name", "sha256"
    )
    return content_hash({"files": files_df})


def release_input(name: str, release: Release) -> Input:
    """Wrap an upstream release as an input. Hashing fails on missing or mismatched checksums."""

    def compute_verified_hash() -> str:
        if HASHES_TABLE not in release.tables:
            raise DataQualityError(f"{release.folder} has no recorded hashes")
        release.require_unchanged()
        return release_hash(release[HASHES_TABLE])

    return Input(name, str(release.folder), compute_verified_hash)


def collect_input_records(spark: SparkSession, *inputs: Input) -> list[dict[str, str]]:
    return run_concurrently(spark, *(source.record for source in inputs))


@contextmanager
def publishing_from(
    spark: SparkSession, target: Target, *inputs: Input
) -> Iterator[Release]:
    """Wrap `publishing` to also record the release's `inputs` and output file checksums.

    The inputs are hashed before and after the job. If they have changed, nothing is published.
    """
    with publishing(spark, target) as release:
        release.notes["inputs"] = records_before = collect_input_records(spark, *inputs)
        (release.folder / "inputs.json").create_json(records_before)
        yield release
        records_after, _ = run_concurrently(
            spark,
            lambda: collect_input_records(spark, *inputs),
            lambda: HASHES_TABLE in release.tables or release.record_hashes(),
        )
        if changed := [
            record["name"] for record in records_after if record not in records_before
        ]:
            raise DataQualityError(
                f"Inputs changed while the job ran: {', '.join(changed)}"
            )
