"""Tests for the folder and monthly table commands, and for command documentation coverage."""

from __future__ import annotations

import json
import re
from pathlib import Path

from obsforge import commands
from obsforge.cli import COMMANDS
from tests.builders import (
    fact,
    make_manifest,
    collect_sorted_rows,
    make_star_tables,
    write_warehouse,
)

FEBRUARY_START_HOUR = 31 * 24


def test_every_command_is_documented():
    page = (Path(__file__).parents[1] / "docs" / "commands.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)`", page, re.MULTILINE)) == sorted(COMMANDS)


def test_reads_folder_and_verifies_it_against_manifest(spark, tmp_path):
    folder = tmp_path / "files"
    manifest_path = tmp_path / "hashes.json"
    text = "hour\tday_period\n7\tdawn"
    folder.mkdir()
    (folder / "a.txt").write_text(text)
    manifest = make_manifest(
        [{"file_path": name, "file_text": text} for name in ("a.txt", "b.txt")]
    )
    manifest_path.write_text("\n".join(map(json.dumps, manifest)))
    records_df = commands.read_lookup_folder(spark, str(folder), "hours")
    assert collect_sorted_rows(records_df) == [("a.txt", 1, 7, "dawn")]
    statuses_df = commands.verify_folder(spark, str(folder), str(manifest_path))
    assert collect_sorted_rows(statuses_df, "file_path", "status") == [
        ("a.txt", "OK"),
        ("b.txt", "MISSING"),
    ]


def test_reload_preserves_earlier_months(spark, tmp_path):
    def reload(energy: float, **options) -> list[tuple]:
        facts = [
            fact(1, hour, energy_kwh=energy)
            for hour in (FEBRUARY_START_HOUR - 1, FEBRUARY_START_HOUR)
        ]
        warehouse = write_warehouse(
            spark,
            tmp_path / str(energy),
            make_star_tables(facts, FEBRUARY_START_HOUR + 1),
        )
        monthly_df = commands.reload_months(
            spark, str(warehouse.folder), f"{tmp_path}/months", **options
        )
        return collect_sorted_rows(monthly_df, "month", "total_energy_kwh")

    assert reload(1.0) == [(1, 1.0), (2, 1.0)]
    assert reload(2.0, first_month="2025-02") == [(1, 1.0), (2, 2.0)]
