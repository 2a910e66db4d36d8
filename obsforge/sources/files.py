"""Read files into DataFrames, hash them and verify the hashes against a manifest."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    octet_length,
    parse_url,
    replace,
    sha2,
    substr,
    substring_index,
    url_decode,
)

from obsforge.functions.text import first_matching_name
from obsforge.operators.constraints import require_no_rows
from obsforge.runtime import fits_broadcast, stage
from obsforge.storage import Location


def _create_paths_df(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"file_path": pa.array(paths, pa.string())}))


def _scan_files(
    spark: SparkSession, root: str, subpaths: Sequence[str] | None, **options
) -> DataFrame:
    paths = (
        [root] if subpaths is None else [f"{root}/{subpath}" for subpath in subpaths]
    )
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True, **options)
    return files.select(
        substr("path", lit(len(root) + 2)).alias("file_path"), "content"
    )


def _get_unread_files(scan_df: DataFrame, root: str, loaded_df: DataFrame) -> DataFrame:
    """Return the files listed by the scan but missing from `loaded_df`, with empty content.

    The scan's file listing stays in the JVM and is only joined if any files are missing.
    """
    spark = scan_df.sparkSession
    input_files = scan_df._jdf.inputFiles()
    if loaded_df.count() == len(input_files):
        return scan_df.limit(0)
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uri_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        input_files
    )
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uri_seq, encoder).toDF(), spark
    )
    path = url_decode(replace(parse_url("value", lit("PATH")), lit("+"), lit("%2B")))
    start_pos = len(urlsplit(root, allow_fragments=False).path) + 2
    paths_df = uris_df.select(substr(path, lit(start_pos)).alias("file_path"))
    return paths_df.join(loaded_df, "file_path", "left_anti").withColumn(
        "content", lit(b"")
    )


def read_folder(
    spark: SparkSession,
    folder: str,
    subpaths: Sequence[str] | None = None,
    with_empty: bool = True,
) -> DataFrame:
    """Read each file under `folder`, or its `subpaths`, as a relative file_path and `content`.

    As usual in Spark, names starting with `_` or `.` are ignored. Spark lists empty files but
    does not assign them to any task; `with_empty` adds rows for them.
    """
    root = Location(spark, folder).uri()
    files = _scan_files(spark, root, subpaths)
    return files.union(_get_unread_files(files, root, files)) if with_empty else files


def folder_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of a folder's `file_hashes`. Unreadable files are treated as empty."""
    root = Location(spark, folder).uri()
    files = _scan_files(spark, root, None, ignoreCorruptFiles=True)
    hashes = stage(file_hashes(files), "hashes")
    return hashes.union(file_hashes(_get_unread_files(files, root, hashes)))


def read_text_folder(
    spark: SparkSession, folder: str, source_name: str | None = None
) -> DataFrame:
    """Read UTF-8 files as rows of file_path, source_name and file_text.

    `source_name` defaults to each file's name up to the first dot, e.g. `solar` for `solar.csv`.
    """
    stem = substring_index(substring_index("file_path", "/", -1), ".", 1)
    return read_folder(spark, folder).select(
        "file_path",
        (lit(source_name) if source_name else stem).alias("source_name"),
        col("content").cast("string").alias("file_text"),
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines manifest of file_path and sha256."""
    return spark.read.schema("file_path string, sha256 string").json(
        path, mode="FAILFAST"
    )


def file_hashes(files: DataFrame) -> DataFrame:
    """Return file_path, size_bytes and sha256 for rows with `file_text` or binary `content`.

    Input that is already hashed is returned unchanged.
    """
    if "size_bytes" in files.columns:
        return files
    content_column = "content" if "content" in files.columns else "file_text"
    return files.select(
        "file_path",
        octet_length(content_column).cast("bigint").alias("size_bytes"),
        sha2(content_column, 256).alias("sha256"),
    )


def _recorded_hashes(manifest: DataFrame) -> DataFrame:
    """Return each path's row count and hash. The hash is null if any is missing or they differ."""
    hash_expr = (
        "if(count(sha256) = count(*) AND min(sha256) = max(sha256), min(sha256), NULL)"
    )
    return manifest.groupBy("file_path").agg(
        count("*").alias("manifest_rows"), expr(hash_expr).alias("recorded_sha256")
    )


def with_integrity_flag(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add `is_intact`: true if the path is in the manifest and all its entries match the file hash.

    `files` must have either `file_text` or `sha256`. If the manifest is too large to broadcast,
    only the hashes are joined to it, and only the failing paths are joined back to the contents.
    """
    expected_df = _recorded_hashes(manifest)
    is_hashed = "sha256" in files.columns
    if not (is_hashed or fits_broadcast(expected_df)):
        flags_df = with_integrity_flag(file_hashes(files), manifest).select(
            "file_path", "is_intact"
        )
        failed_df = stage(flags_df.filter("NOT is_intact"), "damaged")
        return files.join(failed_df, "file_path", "left").fillna(True, "is_intact")
    actual_hash = col("sha256") if is_hashed else sha2("file_text", 256)
    return (
        files.join(expected_df, "file_path", "left")
        .withColumn(
            "is_intact", (actual_hash == col("recorded_sha256")).eqNullSafe(True)
        )
        .drop("manifest_rows", "recorded_sha256")
    )


def manifest_status(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Classify each path as OK, CHANGED, UNLISTED or MISSING, without shuffling file contents."""
    status = first_matching_name(
        {
            "MISSING": col("sha256").isNull(),
            "UNLISTED": col("manifest_rows").isNull(),
            "OK": col("sha256") == col("recorded_sha256"),
        },
        "CHANGED",
    )
    return (
        file_hashes(files)
        .join(_recorded_hashes(manifest), "file_path", "full")
        .withColumn("status", status)
        .selectExpr(
            "file_path",
            "status",
            "coalesce(manifest_rows, 0) AS manifest_rows",
            "size_bytes",
            "if(status = 'OK', NULL, sha256) AS found_sha256",
        )
    )


def require_intact(
    files: DataFrame, manifest: DataFrame, required_paths: Sequence[str] | None = None
) -> None:
    """Raise unless all `required_paths` are OK. By default, check all files and manifest paths."""
    statuses = manifest_status(files, manifest).select("file_path", "status")
    if required_paths is not None:
        required_df = _create_paths_df(files.sparkSession, required_paths)
        statuses = required_df.join(statuses, "file_path", "left").fillna(
            "MISSING", "status"
        )
    require_no_rows(
        statuses.filter("status <> 'OK'"), "Files do not match their recorded hashes"
    )
