"""Tests of invariants and error bounds for queries without exact output: samples, sketches, models."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pytest

from obsforge.errors import DataQualityError
from obsforge.plans import climates
from obsforge.plans.climates import CLIMATE_COLUMNS, run_climate_clustering
from obsforge.plans.energy_models import temperature_response
from obsforge.queries import analysis, statistics
from obsforge.sources.releases import open_release
from obsforge.sources.warehouse import Warehouse
from tests.builders import (
    CITIES,
    city,
    fact,
    make_lookup_tables,
    add_row_numbers,
    make_reading,
    collect_sorted_rows,
    make_star_tables,
    time_slots,
    write_warehouse,
)

# Small series start three days before the test period.
TEST_PERIOD_START_HOUR = 72


@pytest.fixture(scope="module")
def observations(spark, tables):
    pdf = Warehouse(spark, tables).star().observations().toArrow().to_pandas()
    return pdf.assign(
        year=pdf.observation_time.dt.year, month=pdf.observation_time.dt.month
    )


def test_stratified_sample_returns_source_rows_from_each_stratum(spark, tmp_path):
    rows = [make_reading(hour // 2) for hour in range(50)] + [
        make_reading(800, city="villa anil")
    ]
    rows += [make_reading(city="Nowhere"), make_reading(observation_time=None)]
    write_warehouse(
        spark, tmp_path, {"raw_observations": add_row_numbers(rows), "cities": CITIES}
    )
    output_path = str(tmp_path / "sample")
    sample = collect_sorted_rows(
        statistics.stratified_quota_sample(spark, str(tmp_path), output_path)
    )
    january_rows = sample[:-1]
    row_ids = [row[4] for row in sample]
    assert [row[3] for row in january_rows] == list(range(1, 21))
    assert row_ids == sorted(set(row_ids))
    assert all(str(row[5]) == rows[row[4] - 1]["observation_time"] for row in sample)
    assert {row[6:] for row in january_rows} == {(50, 20, 2.5)} and sample[-1][6:] == (
        1,
        1,
        1.0,
    )
    written_df = open_release(spark, output_path)["sample"]
    assert collect_sorted_rows(written_df.where("row_id = 51"), "delivered.city") == [
        ("villa anil",)
    ]


def test_weighted_estimates_lie_within_five_standard_errors(
    spark, tables, observations
):
    strata = observations.groupby(["year", "month", "city"]).energy_kwh.agg(
        ["size", "sum", "var"]
    )
    strata["drawn"] = strata["size"].clip(upper=20)
    unsampled_counts = strata["size"] - strata.drawn
    strata["error"] = strata["size"] * unsampled_counts * strata["var"] / strata.drawn
    monthly_totals = strata.groupby(["year", "month"]).sum()
    estimates = collect_sorted_rows(statistics.weighted_sample_estimates(spark, tables))
    assert len(estimates) == len(monthly_totals)
    for year, month, population_size, sample_size, estimate in estimates:
        expected = monthly_totals.loc[year, month]
        assert (population_size, sample_size) == (expected["size"], expected["drawn"])
        assert (
            abs(estimate - expected["sum"])
            <= 5 * math.sqrt(expected["error"]) + 1e-9 * expected["sum"]
        )


def test_predictions_beat_city_mean_baseline_on_holdout(
    spark, tables, observations, tmp_path
):
    scored_pdf = (
        analysis.predict_hourly_energy(spark, tables, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    train_pdf = observations[observations.observation_time < "2025-07-01"]
    assert len(scored_pdf) == len(observations) - len(train_pdf)
    city_means = scored_pdf.city.map(train_pdf.groupby("city").energy_kwh.mean())
    baseline_mae = (
        (city_means.fillna(train_pdf.energy_kwh.mean()) - scored_pdf.energy_kwh)
        .abs()
        .mean()
    )
    assert (scored_pdf.predicted_kwh - scored_pdf.energy_kwh).abs().mean(
        skipna=False
    ) <= 0.6 * baseline_mae
    report = open_release(spark, str(tmp_path)).report()
    assert (
        report["baseline_mae_kwh"] == pytest.approx(baseline_mae)
        and report["synthetic_energy"]
    )


def test_forecasts_beat_previous_day_baseline_on_holdout(spark, tables, observations):
    scored_pdf = analysis.forecast_day_ahead_energy(spark, tables).toArrow().to_pandas()
    lagged_pdf = observations.assign(
        observation_time=observations.observation_time + np.timedelta64(1, "D")
    )
    joined_pdf = observations[observations.observation_time >= "2025-07-01"].merge(
        lagged_pdf, on=["city", "observation_time"]
    )
    previous_day_kwh = dict(zip(joined_pdf.source_row_x, joined_pdf.energy_kwh_y))
    assert (
        dict(zip(scored_pdf.source_row, scored_pdf.previous_day_kwh))
        == previous_day_kwh
    )
    baseline_mae = (scored_pdf.previous_day_kwh - scored_pdf.energy_kwh).abs().mean()
    assert (scored_pdf.forecast_kwh - scored_pdf.energy_kwh).abs().mean(
        skipna=False
    ) <= 0.95 * baseline_mae


def write_summer_warehouse(spark, folder, facts: list[dict]) -> Warehouse:
    slots = {"time_slots": time_slots(144, datetime(2025, 6, 28))}
    return write_warehouse(
        spark, folder, make_star_tables(facts) | slots | make_lookup_tables()
    )


def make_edge_case_series(from_hour: int = 144, **overrides) -> list[dict]:
    """Build a full series for one city and a test-period series with nulls and outliers for another."""
    facts = [
        fact(
            1,
            hour,
            temperature_c=15.0 + hour % 11,
            energy_kwh=90.0 + hour % 24 + hour % 7,
        )
        for hour in range(144)
    ]
    outlier = {"temperature_c": 1e300, "humidity_pct": None, "energy_kwh": -5.0}
    facts += [fact(2, hour, **outlier) for hour in range(TEST_PERIOD_START_HOUR, 144)]
    return [row | overrides if row["time_id"] > from_hour else row for row in facts]


def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path):
    def get_predictions(name: str, facts: list[dict]) -> list[float]:
        folder = str(write_summer_warehouse(spark, tmp_path / name, facts).folder)
        scored_df = analysis.predict_hourly_energy(spark, folder)
        return [
            value
            for _, value in collect_sorted_rows(
                scored_df, "source_row", "predicted_kwh"
            )
        ]

    original = get_predictions("plain", make_edge_case_series())
    assert len(original) == 144 and all(0 <= value < math.inf for value in original)
    assert (
        get_predictions(
            "other", make_edge_case_series(TEST_PERIOD_START_HOUR, energy_kwh=999.0)
        )
        == original
    )


def test_measurements_affect_only_forecasts_for_later_dates(spark, tmp_path):
    def get_forecasts(name: str, facts: list[dict]) -> list[float]:
        folder = str(write_summer_warehouse(spark, tmp_path / name, facts).folder)
        scored_df = analysis.forecast_day_ahead_energy(spark, folder)
        return [
            row[2]
            for row in collect_sorted_rows(
                scored_df, "observation_time", "city", "forecast_kwh"
            )
        ]

    original = get_forecasts("plain", make_edge_case_series())
    perturbed = get_forecasts(
        "other",
        make_edge_case_series(
            TEST_PERIOD_START_HOUR + 24, energy_kwh=50.0, temperature_c=0.0
        ),
    )
    assert len(original) == 120 and all(0 <= value < math.inf for value in original)
    assert perturbed[:72] == original[:72] and perturbed[72:] != original[72:]


@pytest.mark.parametrize(
    ("query", "bound"),
    [(analysis.predict_hourly_energy, 0.6), (analysis.forecast_day_ahead_energy, 0.95)],
)
def test_models_are_robust_to_high_loads_and_training_outliers(
    spark, tmp_path, query, bound
):
    noise = np.random.default_rng(0).normal(1, 0.03, 960)
    training_hours = 720
    facts = [
        fact(
            1,
            hour,
            temperature_c=15.0 + hour % 11,
            energy_kwh=(18e3 + 300 * (hour % 24)) * factor,
        )
        for hour, factor in enumerate(noise)
    ]
    outliers = [
        {"temperature_c": 1e6},
        {"temperature_c": 1e160},
        {"wind_speed_kmh": 1e200},
    ]
    for hour, outlier in enumerate(
        [*outliers, {"energy_kwh": 1e5}, {"energy_kwh": -1.0}], 100
    ):
        facts[hour] |= outlier
    slots = {"time_slots": time_slots(len(facts), datetime(2025, 6, 1))}
    write_warehouse(
        spark, tmp_path, make_star_tables(facts) | slots | make_lookup_tables()
    )
    query(spark, str(tmp_path), str(tmp_path / "model"))
    report = open_release(spark, str(tmp_path / "model")).report()
    assert report["test_rows"] == len(facts) - training_hours
    assert report["model_mae_kwh"] <= bound * report["baseline_mae_kwh"]


def test_temperature_response_fits_exact_and_flat_series(spark, tmp_path):
    facts = [
        fact(1, hour, temperature_c=t, energy_kwh=100 + 3 * abs(t - 18))
        for hour, t in zip((0, 1, 2, 80, 81), (10.0, 18.0, 20.0, 30.0, 17.0))
    ]
    facts += [
        fact(2, 0, temperature_c=16.0, energy_kwh=10.0),
        fact(2, 1, energy_kwh=30.0),
    ]
    warehouse = write_summer_warehouse(spark, tmp_path, facts)
    flat_fit, exact_fit = collect_sorted_rows(
        temperature_response(warehouse.star(), warehouse.lookup("thermal"))
    )
    assert flat_fit[1:] == (2, 0, 20.0, 0.0, None)
    assert exact_fit[1:] == pytest.approx((3, 2, 100, 3, 0), abs=1e-9)


def test_climate_clusters_are_stable_sequentially_numbered_and_deterministic(
    spark, tables, tmp_path
):
    result_df = analysis.cluster_city_climates(spark, tables, str(tmp_path))
    cities_pdf = result_df.toArrow().to_pandas().sort_values("city")
    features = cities_pdf[list(CLIMATE_COLUMNS)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(cities_pdf.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(scaled_features.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[
        np.arange(len(cities_pdf)), cities_pdf.cluster_id - 1
    ]
    assert list(cities_pdf.cluster_id.unique()) == [1, 2, 3, 4]
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    assert open_release(spark, str(tmp_path)).report()["is_stable"]
    assert collect_sorted_rows(
        analysis.cluster_city_climates(spark, tables)
    ) == collect_sorted_rows(result_df)


@pytest.mark.parametrize(
    ("temperatures", "expected"),
    [([99.0], []), ([5.0, 5.0], [1, 1]), ([9.0, 5.0, 9.0, 99.0, 9.0001], [1, 2, 1, 3])],
)
def test_cluster_count_does_not_exceed_distinct_climates(
    spark, tmp_path, temperatures, expected
):
    facts = [
        fact(city_id, 0, temperature_c=value)
        for city_id, value in enumerate(temperatures)
    ]
    cities = {
        "cities": [city(city_id, f"City {city_id}") for city_id in range(len(facts))]
    }
    release = run_climate_clustering(
        write_warehouse(spark, tmp_path, make_star_tables(facts) | cities).star()
    )
    assert [
        row[-1] for row in collect_sorted_rows(release["city_clusters"])
    ] == expected


def test_city_and_cluster_means_match_expected_values(spark, tmp_path):
    facts = [
        fact(0, 0, temperature_c=10.0, humidity_pct=None),
        fact(0, 1, temperature_c=12.0, precipitation_mm=3.0, wind_speed_kmh=-1.0),
        fact(0, 2, temperature_c=99.0, precipitation_mm=None),
        fact(1, 0, temperature_c=13.0, precipitation_mm=1.5),
        fact(2, 0, temperature_c=40.0, precipitation_mm=1.5),
    ]
    cities = {"cities": [city(city_id, name) for city_id, name in enumerate("ABC")]}
    star = write_warehouse(spark, tmp_path, make_star_tables(facts) | cities).star()
    release = run_climate_clustering(star, clusters=2)
    assert collect_sorted_rows(release["city_clusters"]) == [
        ("A", 11, 80, 1.5, 5, 1),
        ("B", 13, 80, 1.5, 5, 1),
        ("C", 40, 80, 1.5, 5, 2),
    ]
    assert collect_sorted_rows(release["cluster_means"]) == [
        (1, 2, 12, 80, 1.5, 5),
        (2, 1, 40, 80, 1.5, 5),
    ]


def test_unstable_clustering_is_not_published(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(climates, "_MAX_ITERATIONS", 0)
    weather = np.random.default_rng(0).uniform(0, 50, (300, 2))
    facts = [
        fact(city_id, 0, temperature_c=t, humidity_pct=h)
        for city_id, (t, h) in enumerate(weather)
    ]
    cities = {
        "cities": [city(city_id, f"City {city_id}") for city_id in range(len(facts))]
    }
    star = write_warehouse(spark, tmp_path, make_star_tables(facts) | cities).star()
    with pytest.raises(DataQualityError, match="not stable"):
        run_climate_clustering(star, str(tmp_path / "clusters"))
    assert list(tmp_path.glob("clusters/*")) == []
