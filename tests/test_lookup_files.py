"""Tests for reading and validating lookup files. All malformed files are synthetic."""

from __future__ import annotations

import csv
import random
from datetime import date

import pytest

from obsforge.errors import DataQualityError
from obsforge.plans.deliveries import (
    read_accepted_records,
    load_delivered_lookups,
    validate_files,
    load_merged_lookups,
)
from obsforge.queries.deliveries import merge_lookup_deliveries
from obsforge.sources.layouts import LAYOUTS
from obsforge.sources.lookup_files import read_record_folder, read_records
from obsforge.sources.lookup_writers import write_lookup
from obsforge.sources.releases import open_release
from tests.builders import (
    make_lookup_tables,
    make_manifest,
    make_response,
    collect_sorted_rows,
    table,
    make_workbook,
    write_warehouse,
)

SOLAR_HEADER = (
    "city,local_date,shortwave_radiation_sum_mj_m2,daylight_seconds,sunshine_seconds\n"
)
CALENDAR_HEADER = "local_date,holiday_name,is_holiday,is_weekend\n"


def parse_records(
    spark, layout_name: str, *texts: str, extra: tuple[str, ...] = ()
) -> list[tuple]:
    files_df = table(
        spark,
        "lookup_files",
        [make_response(str(i), layout_name, t) for i, t in enumerate(texts)],
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            read_records(files_df, LAYOUTS[layout_name], *extra)
        )
    ]


def make_html_page(*rows: str) -> str:
    header = "".join(f"<th>{name}</th>" for name in LAYOUTS["municipalities"].columns)
    body = "".join(f"<tr><td>{row.replace(',', '</td><td>')}</td></tr>" for row in rows)
    return f'<table id="divipola"><tr>{header}</tr>{body}</table>'


def test_csv_columns_are_resolved_by_name(spark):
    text = (
        "\r\nsunshine_seconds,note,local_date,city\r\n"
        '1e3,x,2025-01-02," Villa ""Añil"", Z.F. ",surplus\r\n\r\n'
        "inf,,2025-02-30, \r\n"
        '""\n'
    )
    assert parse_records(spark, "solar", text, "", extra=("bad_cells",)) == [
        (
            1,
            ' Villa "Añil", Z.F. ',
            'villa "anil", z.f.',
            date(2025, 1, 2),
            None,
            None,
            1000.0,
            0,
        ),
        (2, " ", None, None, None, None, None, 2),
        (3, None, None, None, None, None, None, 0),
    ]


def test_csv_parsing_matches_python_csv_reader(spark):
    rng = random.Random(4)
    lines = [
        "".join(rng.choices('ab ,,""\\', k=rng.randint(1, 9))) for _ in range(3000)
    ]
    lines.append(',"' + 'long ""text"", ' * 20_000 + '"')
    actual = parse_records(
        spark, "calendar", "\n".join(["skipped,holiday_name", *lines])
    )
    expected = [[*next(csv.reader([line])), ""][1] or None for line in lines[:-1]]
    assert [row[2] for row in actual] == [*expected, 'long "text", ' * 20_000]


def test_hour_band_parsing_ignores_comments(spark):
    plain = "day_period\thour\n dawn \t0\n\t25.0\nnoon\t1.5\n"
    commented = (
        "# one\r\nday_period\thour#two\r\n dawn \t0# three\n#\n\t25.0\nnoon\t1.5"
    )
    expected = [(1, 0, " dawn "), (2, 25, None), (3, None, "noon")]
    assert (
        parse_records(spark, "hours", plain, commented, "# only this") == expected * 2
    )


def test_json_type_mismatches_become_null(spark):
    text = """[{"city": " Añil", "geoname_id": 7.0, "elevation_m": "12", "more": [1]}, 5,
        {"city": 3, "country_code": "", "geoname_id": 7.5, "elevation_m": 1e2}, {}]"""
    assert parse_records(
        spark, "geography", text, text[:-1], '{"city": "A"}', text + "]"
    ) == [
        (1, " Añil", "anil", None, 7, None),
        (2, None, None, "", None, 100.0),
        (3, None, None, None, None, None),
    ]


def test_reads_only_html_table_with_matching_id(spark):
    text = """<!-- <table id="divipola"> --><table data-id="divipola"><tr><td>
        <TABLE class=x ID=divipola><tr><th> municipality_code <th><i>city</i><th>divipola_year
        <tr><td>&nbsp;05001 <td><b>A&ntilde;il</b> &amp; &#x4D;ar &lt;b&gt;<td>2e3
        <tr><td><td><table><tr><td>Inner</td></tr></table></TABLE></td></tr></table>"""
    assert parse_records(spark, "municipalities", text, "<p>No table</p>") == [
        (1, "Añil & Mar <b>", "anil & mar <b>", "05001", None, None, None, 2000),
        (2, "Inner", "inner", None, None, None, None, None),
    ]


def test_parses_only_well_formed_xml(spark):
    text = """<?xml version="1.0" encoding="utf-8"?><p><!-- <record/> --><group><record/></group>
        <record><city> A&#241;<b>il</b><!-- x --> </city><parameter_scope><![CDATA[<a>]]>
        </parameter_scope><reference_temperature_c>inf</reference_temperature_c></record>
        <record><city/><reference_temperature_c> 18. </reference_temperature_c></record></p>"""
    assert parse_records(spark, "thermal", text, text[:-4], text + "junk") == [
        (1, "Añil", "anil", None, "<a>"),
        (2, None, None, 18.0, None),
    ]


def test_reads_workbooks_in_1900_and_1904_date_systems(spark, tmp_path):
    rows = [
        ("is_weekend", "local_date", "holiday_name", "is_holiday"),
        (False, date(2025, 1, 1), "Año <Nuevo>", True),
        (),
        (None, "2025-01-04", None, 1),
    ]
    files = {
        "a.xlsx": make_workbook("calendar", rows),
        "b.xlsx": make_workbook("calendar", rows, day_zero=date(1904, 1, 1)),
        "cut.xlsx": make_workbook("calendar", rows)[:-30],
        "other sheet.xlsx": make_workbook("notes", rows),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    actual = collect_sorted_rows(
        read_record_folder(spark, str(tmp_path), LAYOUTS["calendar"].as_workbook())
    )
    assert [row[1:] for row in actual] == 2 * [
        (1, date(2025, 1, 1), "Año <Nuevo>", True, False),
        (2, date(2025, 1, 4), None, None, None),
    ]


@pytest.mark.parametrize("name", ["geography", "solar", "municipalities", "thermal"])
def test_multi_file_lookup_round_trips(spark, tmp_path, name):
    layout = LAYOUTS[name]
    base_row = make_lookup_tables()[layout.table][0]
    rows = [base_row | {"city": f'<Añil> & "Mar", \\ {i}'} for i in range(9)] + [
        {"city": "Bare"}
    ]
    lookup_df = table(spark, layout.table, rows)
    write_lookup(lookup_df, layout, str(tmp_path / name), len(rows), records_per_file=3)
    actual = collect_sorted_rows(
        read_record_folder(spark, str(tmp_path / name), layout),
        *layout.columns,
        "file_path",
    )
    assert [row[:-1] for row in actual] == collect_sorted_rows(lookup_df)
    assert len({row[-1] for row in actual}) > 1


def test_file_validation_assigns_first_matching_status(spark):
    geo_fields = '"country_code": null, "geoname_id": 1, "elevation_m"'
    cases = [
        ("OK", 2, "solar", SOLAR_HEADER + "A,2025-01-01,,86400,86400\nA,2025-01-02"),
        ("OK", 0, "calendar", CALENDAR_HEADER),
        (
            "OK",
            1,
            "geography",
            f'[{{"x": 1, "x": 2, "city": "A", {geo_fields}: 1}}, 7, "{{}}"]',
        ),
        ("OK", 1, "municipalities", make_html_page("A,05001,,05,,soon")),
        ("OK", 1, "geography", f'[{{"city": "A", {geo_fields}: null}}]'),
        (
            "UNREADABLE",
            None,
            "geography",
            f'[{{"city": "A", {geo_fields}: 1}}]],"x":[1',
        ),
        ("UNREADABLE", None, "municipalities", make_html_page(f"&#{'9' * 5000};")),
        ("UNREADABLE", None, "solar", "\n"),
        ("UNREADABLE", None, "Solar", SOLAR_HEADER),
        ("UNREADABLE", None, "thermal", "<p>"),
        (
            "UNREADABLE",
            None,
            "municipalities",
            '<table id="divipola"><tr><td>A</td></tr></table>',
        ),
        ("MISSING_COLUMN", 0, "geography", "[]"),
        ("MISSING_COLUMN", 1, "thermal", "<p><record><city/></record></p>"),
        ("BAD_KEY", 2, "hours", "hour\tday_period\n24\tx\n24\tx"),
        ("BAD_KEY", 1, "solar", SOLAR_HEADER + " ,2025-01-01"),
        ("REPEATED_KEY", 2, "hours", "hour\tday_period\n1\tx\n1.0\ty"),
        ("REPEATED_KEY", 2, "municipalities", make_html_page("Añil,1", " ANIL,2")),
        ("BAD_VALUE", 1, "municipalities", make_html_page("A,05001,x,06")),
        ("BAD_VALUE", 1, "municipalities", make_html_page("A")),
        ("BAD_VALUE", 1, "calendar", CALENDAR_HEADER + "2025-01-01,x,true,False"),
        ("BAD_VALUE", 1, "geography", f'[{{"city": "A", {geo_fields}: "high"}}]'),
        *(
            ("BAD_VALUE", 1, "solar", f"{SOLAR_HEADER}A,2025-01-01,{values}")
            for values in ("inf", "-1", ",86401", ",10,11", ",,-1")
        ),
        ("OK", 1, "solar", SOLAR_HEADER + "Unlisted,2025-01-01"),
    ]
    deliveries = [
        make_response(f"{i:02d}", name, text)
        for i, (_, _, name, text) in enumerate(cases)
    ]
    files_df = table(spark, "lookup_files", deliveries)
    manifest_df = table(spark, "file_manifest", make_manifest(deliveries[:-1]))
    validation_df = spark.createDataFrame(
        validate_files(files_df, manifest_df).toArrow()
    )
    actual = collect_sorted_rows(validation_df)
    assert [row[2:4] for row in actual] == [case[:2] for case in cases]
    assert [row[0] for row in actual if row[4]] == ["00", "01", "02", "03", "04"]
    accepted_df = read_accepted_records(files_df, validation_df, LAYOUTS["solar"])
    assert collect_sorted_rows(accepted_df, "file_path") == [("00",)] * 2
    with pytest.raises(DataQualityError, match="refused"):
        load_delivered_lookups(files_df, manifest_df)


def test_upserts_latest_accepted_delivery_into_lookup(spark, tmp_path):
    deliveries = [
        make_response(
            "old",
            "solar",
            SOLAR_HEADER + "Villa Añil,2025-01-01,1\nNew,2025-01-01,2",
            1,
        ),
        make_response("new", "solar", SOLAR_HEADER + "VILLA ANIL,2025-01-01,3", 2),
        make_response("refused", "solar", SOLAR_HEADER + "Villa Añil,2025-01-01,-4", 3),
    ]
    tables = {"lookup_files": deliveries, "file_manifest": make_manifest(deliveries)}
    write_warehouse(spark, tmp_path, tables | make_lookup_tables())
    counts_df = merge_lookup_deliveries(spark, str(tmp_path), str(tmp_path / "merged"))
    changes = collect_sorted_rows(counts_df.filter("change_kind <> 'UNCHANGED'"))
    assert changes == [("solar_lookup", "INSERTED", 1), ("solar_lookup", "UPDATED", 1)]
    lookups = {
        x.name: x
        for x in load_merged_lookups(open_release(spark, str(tmp_path / "merged")))
    }
    city_df = lookups["solar"].rows.filter("city_key = 'villa anil'")
    assert collect_sorted_rows(city_df, "shortwave_radiation_sum_mj_m2") == [
        (3.0,),
        (7.2,),
    ]
