"""Audit reports for a run: per-stage metrics, output files, software versions and timing."""

from __future__ import annotations

import platform
from collections.abc import Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, substring_index

from obsforge import __version__
from obsforge.operators.joins import union_all
from obsforge.schema import to_ddl
from obsforge.sources.files import file_hashes, read_folder
from obsforge.sources.releases import Release, Target, publishing

AUDIT_COLUMNS = ("stage", "section", "item", "value")


def software_versions(spark: SparkSession) -> dict[str, str]:
    return {
        "obsforge": __version__,
        "spark": spark.version,
        "python": platform.python_version(),
        "pyarrow": pa.__version__,
    }


def _flatten_dict(
    mapping: Mapping[str, Any], prefix: str = ""
) -> Iterator[tuple[str, str]]:
    for key, value in mapping.items():
        if isinstance(value, Mapping):
            yield from _flatten_dict(value, f"{prefix}{key}.")
        else:
            yield f"{prefix}{key}", str(value)


def _summarise_output_files(hashes_df: DataFrame) -> DataFrame:
    """Return audit rows with the file count and total size of each output."""
    output_name = substring_index("file_path", "/", 1).alias("output")
    return (
        hashes_df.groupBy("stage", output_name)
        .agg(count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
        .unpivot(["stage", "output"], ["files", "bytes"], "figure", "value")
        .selectExpr(
            "stage",
            "'outputs' AS section",
            "output || '.' || figure AS item",
            "string(value) AS value",
        )
    )


def run_audit(stages: Mapping[str, Release], target: Target = None) -> Release:
    """Publish an audit of the given stage releases.

    The report contains each stage's metrics, schemas and run time, plus the software versions.
    `audit_lines` flattens the report into (stage, section, item, value) rows, and `output_hashes`
    lists the SHA-256 of every file the stages wrote.
    """
    spark = next(iter(stages.values())).spark
    report = {"run": {"software": software_versions(spark)}} | {
        name: {
            "metrics": release.report(),
            "schemas": {
                table: to_ddl(entry["columns"])
                for table, entry in release.tables.items()
            },
            "execution": release.notes,
        }
        for name, release in stages.items()
    }
    report_rows = [
        dict(zip(AUDIT_COLUMNS, (stage, section, item, value)))
        for stage, sections in report.items()
        for section, content in sections.items()
        for item, value in _flatten_dict(content)
    ]
    all_hashes_df = union_all(
        file_hashes(read_folder(spark, str(release.folder))).select(
            lit(name).alias("stage"), "*"
        )
        for name, release in stages.items()
    )
    with publishing(spark, target) as audit:
        hashes_df = audit.write("output_hashes", all_hashes_df, "json")
        report_df = spark.createDataFrame(pa.Table.from_pylist(report_rows))
        audit.write(
            "audit_lines",
            report_df.unionByName(_summarise_output_files(hashes_df)),
            "json",
        )
        audit.write_report(report)
    return audit
