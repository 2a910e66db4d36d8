from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from obsforge import runtime
from obsforge.errors import DataQualityError
from obsforge.sources.batch_table import BatchTable
from obsforge.sources.custody import publishing_from, release_input
from obsforge.sources.files import manifest_status, read_folder, require_intact
from obsforge.sources.releases import CommitLog, find_release, open_release, publishing
from obsforge.sources.versioned_table import VersionedTable
from obsforge.storage import Location
from tests.builders import (
    CITIES,
    make_df,
    make_manifest,
    collect_sorted_rows,
    table,
    write_warehouse,
)


def test_failed_publish_preserves_previous_release_and_cleans_up(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the library's")
    assert find_release(spark, str(tmp_path)) is None
    for row_count in (1, 2):
        with publishing(spark, str(tmp_path)) as release:
            release.write("numbers", spark.range(row_count))
    paths_before = set(tmp_path.iterdir())
    with pytest.raises(KeyboardInterrupt), publishing(spark, str(tmp_path)) as release:
        release.write("numbers", spark.range(3))
        assert open_release(spark, str(tmp_path))["numbers"].count() == 2
        raise KeyboardInterrupt
    assert open_release(spark, str(tmp_path))["numbers"].count() == 2
    assert set(tmp_path.iterdir()) == paths_before


def test_commit_log_returns_latest_entry_and_rejects_stale_writer(spark, tmp_path):
    target = Location(spark, str(tmp_path))
    stale_log = CommitLog(target)
    for version in range(1, 10):
        CommitLog(target).commit({"n": version})
        assert CommitLog(target).latest == {"n": version}
    with pytest.raises(FileExistsError):
        stale_log.commit({})


def test_staged_tables_are_deleted_when_job_ends(spark):
    with runtime.job_scratch(spark):
        (staged_df,) = runtime.run_concurrently(
            spark, lambda: runtime.stage(spark.range(3), "numbers")
        )
        file = Location(spark, staged_df.inputFiles()[0])
        assert file.uri().startswith(
            Location(spark, runtime.shared_folder(spark)).uri()
        )
        assert file.exists()
    assert not file.exists()


def test_shared_folder_must_be_configured_on_cluster():
    def make_stub_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_stub_session({"spark.checkpoint.dir": "hdfs:/shared"})
    assert runtime.shared_folder(configured_session) == "hdfs:/shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(make_stub_session({}))


def test_append_only_table_is_readable_as_parquet_partitioned_by_batch(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path))
    for batch_id in range(3):
        batch_table.add(spark.range(batch_id), batch_id)
    with pytest.raises(FileExistsError):
        batch_table.add(spark.range(9), 2)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        f"batch_id={n}" for n in range(3)
    ]
    expected = [(0, 1), (0, 2), (1, 2)]
    assert (
        collect_sorted_rows(batch_table.read())
        == collect_sorted_rows(spark.read.parquet(str(tmp_path)))
        == expected
    )


def test_tables_with_superseded_rows_reject_direct_parquet_reads(spark, tmp_path):
    df = make_df(spark, x=[1], part=[1])
    for batch_id in range(2):
        VersionedTable(spark, str(tmp_path / "replaced"), ["part"]).replace_partitions(
            df
        )
        BatchTable(spark, str(tmp_path / "upserted"), supersedes=True).add(df, batch_id)
    for root in tmp_path.iterdir():
        for reader in (spark.read, spark.read.schema(df.schema)):
            with pytest.raises(Exception, match="READ_WITH_"):
                reader.parquet(str(root)).collect()


def test_job_fails_when_input_changes_with_same_size_and_mtime(spark, tmp_path):
    warehouse = write_warehouse(spark, tmp_path, {"cities": CITIES})
    input_file = tmp_path / "cities.parquet"
    output_dir = str(tmp_path / "output")
    original_stat = input_file.stat()
    with (
        pytest.raises(
            DataQualityError, match="Inputs changed while the job ran: places"
        ),
        publishing_from(spark, output_dir, warehouse.as_input("places", ["cities"])),
    ):
        input_file.write_bytes(input_file.read_bytes().replace(b"05001", b"05002"))
        os.utime(input_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert (
        input_file.stat().st_size == original_stat.st_size
        and find_release(spark, output_dir) is None
    )


@pytest.mark.parametrize("damage", [lambda content: content[::-1], lambda content: b""])
def test_rejects_input_release_with_corrupt_file(spark, tmp_path, damage):
    with publishing_from(spark, str(tmp_path)) as upstream:
        upstream.write("numbers", spark.range(3))
    with publishing_from(spark, None, release_input("first", upstream)) as downstream:
        downstream.write("numbers", upstream["numbers"])
    assert [record["location"] for record in downstream.notes["inputs"]] == [
        str(upstream.folder)
    ]
    file = next(tmp_path.rglob("part-*.parquet"))
    file.write_bytes(damage(file.read_bytes()))
    with pytest.raises(DataQualityError, match="CHANGED"):
        release_input("first", upstream).content_hash()


def test_empty_versioned_table_is_readable(spark, tmp_path):
    empty_table = VersionedTable(spark, str(tmp_path), ["part"])
    empty_table.replace_partitions(make_df(spark, x=[1], part=[1]).limit(0))
    assert (
        empty_table.read().columns == ["x", "part"] and empty_table.read().count() == 0
    )
    assert empty_table.publish_manifest().report()["row_count"] == 0


def test_validates_folder_against_manifest(spark, tmp_path):
    folder = tmp_path / "year 1"
    file_contents = {
        "a/ok 5%.txt": "é",
        "empty.txt": "",
        "changed.txt": "new",
        "stale.txt": "x",
        "extra": "",
    }
    for name, text in file_contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, encoding="utf-8")
    manifest_entries = [
        *list(file_contents.items())[:2] * 2,
        ("changed.txt", "old"),
        ("stale.txt", "x"),
    ]
    manifest_entries += [("stale.txt", "y"), ("lost.txt", "z")]
    files_df = read_folder(spark, str(folder))
    manifest_df = table(
        spark,
        "file_manifest",
        make_manifest([{"file_path": p, "file_text": t} for p, t in manifest_entries]),
    )
    assert collect_sorted_rows(
        manifest_status(files_df, manifest_df), "file_path", "status", "size_bytes"
    ) == [
        ("a/ok 5%.txt", "OK", 2),
        ("changed.txt", "CHANGED", 3),
        ("empty.txt", "OK", 0),
        ("extra", "UNLISTED", 0),
        ("lost.txt", "MISSING", None),
        ("stale.txt", "CHANGED", 1),
    ]
    require_intact(files_df, manifest_df, ["empty.txt"])
    for required_paths in (None, ["never heard of"]):
        with pytest.raises(DataQualityError, match="recorded hashes"):
            require_intact(files_df, manifest_df, required_paths)


def test_reports_missing_tables_and_columns(spark, tmp_path):
    warehouse = write_warehouse(spark, tmp_path, {"cities": CITIES})
    with pytest.raises(DataQualityError, match="tables: hourly_facts, time_slots"):
        warehouse.require("time_slots", "cities", "hourly_facts")
    make_df(spark, time_id=[1]).write.parquet(str(Path(tmp_path, "time_slots.parquet")))
    with pytest.raises(
        DataQualityError, match="time_slots lacks required columns: observation_time"
    ):
        warehouse.require("time_slots", "cities")
