from __future__ import annotations

import math
import random
import re
import statistics
import unicodedata
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from obsforge.functions import numeric, parsing, text, times
from obsforge.functions.derived import is_business_day
from obsforge.operators.totals import compute_deterministic_totals
from tests.builders import make_df


def evaluate_function(spark, function, values) -> dict:
    df = make_df(spark, value=list(values)).select("value", function(F.col("value")))
    return dict(df.collect())


def assert_maps(spark, function, cases: dict) -> None:
    assert evaluate_function(spark, function, cases) == cases


def test_to_number_matches_decimal_grammar_on_random_strings(spark):
    def reference_parse(value: str) -> float | None:
        value = value.strip(" \t\xa0")
        is_decimal = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value
        )
        return float(value) if is_decimal and math.isfinite(float(value)) else None

    rng = random.Random(1)
    values = {
        "".join(rng.choices("0011999..--+eEdfxp, \t\xa0\x01٣", k=rng.randint(0, 6)))
        for _ in range(20_000)
    }
    values |= {"inf", "NaN", "-Infinity", "0x1p3", "1e999", "9" * 400, "3.", ".5"}
    assert_maps(
        spark,
        parsing.to_number,
        {value: reference_parse(value) for value in values} | {None: None},
    )


def test_negative_zero_is_preserved_only_with_signed_zero(spark):
    unsigned = evaluate_function(spark, parsing.to_number, ["-0.0"])["-0.0"]
    signed = evaluate_function(
        spark, lambda col: parsing.to_number(col, signed_zero=True), ["-0.0"]
    )["-0.0"]
    assert (str(unsigned), str(signed)) == ("0.0", "-0.0")


def test_ids_must_be_positive_safe_integers(spark):
    valid = {"7": 7, " 7.0 ": 7, "+7e0": 7, str(2**53 - 1): 2**53 - 1}
    invalid = dict.fromkeys(["7.5", "0", "-4", str(2**53), "1e300", "id"])
    assert_maps(
        spark, lambda col: parsing.as_id(parsing.to_number(col)), valid | invalid
    )


def test_integer_parsing_preserves_64_bit_precision(spark):
    cases = {
        str(2**63 - 1): 2**63 - 1,
        "-3.0": -3,
        "2e3": 2000,
        "2.5": None,
        "1e30": None,
    }
    assert_maps(spark, parsing.to_whole_number, cases)


def test_parses_boolean_flags(spark):
    valid = {" TRUE\xa0": True, "1": True, "1.0": True, "False": False, "0.0": False}
    assert_maps(
        spark, parsing.to_flag, valid | dict.fromkeys(["yes", "t", "1.00", "", None])
    )
    assert_maps(
        spark, parsing.to_strict_flag, {"True": True, "False": False, "true": None}
    )


def test_parses_supported_timestamp_formats_to_local_time(spark):
    valid = [
        "2025-03-09 02:30:00",
        "2025-03-09T02:30",
        " 2025/03/09 02:30:00\xa0",
        "2025-03-09T07:30:00Z",
        "2025-03-09T02:30:00-05:00",
        "2025-03-09 13:00+05:30",
        "2025-03-10T01:30:00+18:00",
    ]
    invalid = [
        "2025-02-30 10:00:00",
        "2025-03-09 24:00:00",
        "2025-03-09 10:00:60",
        "2025-03/09 10:00",
        "2025-3-9 10:00",
        "2025-03-09",
        "2025-03-09T10:00:00.5",
        "2025-03-09T10:00+18:01",
        "soon :10Z",
        "",
    ]
    cases = dict.fromkeys(valid, datetime(2025, 3, 9, 2, 30)) | dict.fromkeys(invalid)
    assert_maps(spark, parsing.to_local_time, cases)


def test_nonexistent_and_ambiguous_dst_times_are_null(spark):
    cases = {
        "2025-03-30 02:30:00": None,
        "2025-10-26 02:30": None,
        "2025-10-26T00:30:00Z": datetime(2025, 10, 26, 2, 30),
        "2025-10-26 03:00:00": datetime(2025, 10, 26, 3),
    }
    assert_maps(spark, lambda col: parsing.to_local_time(col, "Europe/Madrid"), cases)


def test_unicode_normalization_matches_python_for_assigned_characters(spark):
    def reference_normalize(name: str) -> str:
        decomposed = unicodedata.normalize("NFKD", name)
        return "".join(c for c in decomposed if not unicodedata.combining(c)).casefold()

    characters = [
        c for c in map(chr, range(0x20000)) if unicodedata.category(c)[0] != "C"
    ]
    names = [
        f"x{''.join(characters[i : i + 50])}x" for i in range(0, len(characters), 50)
    ]
    names += [f"x{character}x" for character in characters[:700]]
    assert_maps(
        spark, text.plain_form, {name: reference_normalize(name) for name in names}
    )


def test_only_city_key_collapses_internal_whitespace(spark):
    name = " \t ＶÍLLA \xa0 Straße \n"
    assert_maps(
        spark, text.plain_form, {name: "villa   strasse", " A  B ": "a  b", None: None}
    )
    assert_maps(spark, text.city_key, {name: "villa strasse", "\xa0": "", None: None})


def test_calendar_fields_use_local_time(spark):
    df = make_df(spark, observation_time=[datetime(2025, 8, 31, 23)])
    fields = times.calendar_fields("local_date", "month", "weekday", "hour")
    utc = times.format_iso_timestamp(times.to_utc("observation_time"), "+00:00")
    actual = df.select(*fields.values(), times.day_period(fields["hour"]), utc).first()
    assert actual == (date(2025, 8, 31), 8, 0, 23, "noche", "2025-09-01T04:00:00+00:00")


def test_excess_and_is_business_day_propagate_nulls(spark):
    assert_maps(
        spark,
        lambda col: numeric.excess(col, lit(18.0)),
        {15.0: 0.0, 21.0: 3.0, None: None},
    )
    days_df = make_df(
        spark, is_holiday=[True, False, False], is_weekend=[None, None, False]
    )
    assert [value for (value,) in days_df.select(is_business_day()).collect()] == [
        False,
        None,
        True,
    ]


def test_totals_are_independent_of_partitioning_at_any_magnitude(spark):
    def collect_totals(input_df):
        totals_df = compute_deterministic_totals(
            input_df, ["scale"], {"total": F.col("value")}, {"n": count("*")}
        )
        return {row.scale: row.total for row in totals_df.collect()}

    scales = [1e-320, 1e-20, 1.0, 1e6, 1e23, 1e300]
    series = {
        scale: [math.sin(step) * scale for step in range(1000)] for scale in scales
    }
    series |= {2.0: [None], 3.0: [0.0, -0.0, None], 4.0: [1e300, 1e300, 1.0]}
    rows = [(scale, value) for scale, values in series.items() for value in values]
    df = make_df(spark, **dict(zip(("scale", "value"), zip(*rows))))
    actual = collect_totals(df.repartition(1))
    assert actual == collect_totals(df.repartition(7))
    assert [actual[scale] for scale in (2.0, 3.0, 4.0)] == [None, 0.0, 2e300]
    for scale in scales:
        assert actual[scale] == pytest.approx(
            math.fsum(series[scale]), rel=1e-13, abs=0
        )


def test_keyed_noise_is_standard_normal_and_independent(spark):
    df = spark.range(20_000).select(
        numeric.keyed_normal(1, "id"), numeric.keyed_normal(2, "id")
    )
    samples, other_seed_samples = zip(*df.collect())
    assert abs(statistics.mean(samples)) < 0.03
    assert abs(statistics.stdev(samples) - 1) < 0.03
    assert (
        abs(sum(abs(sample) < 1 for sample in samples) / len(samples) - 0.683) < 0.015
    )
    assert abs(statistics.correlation(samples, other_seed_samples)) < 0.03
    assert abs(statistics.correlation(samples[1:], samples[:-1])) < 0.03
