"""Models for the synthetic energy measure, evaluated with a time-based train/test split."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    unix_date,
)

from obsforge.errors import DataQualityError
from obsforge.functions.derived import reference_degrees, valid_measure
from obsforge.functions.numeric import TOLERANCE
from obsforge.functions.parsing import finite_or_null, null_if_out_of_range
from obsforge.functions.times import is_weekend
from obsforge.operators.joins import join_many_to_one
from obsforge.operators.lookups import Lookup, join_lookups
from obsforge.runtime import run_concurrently, stage
from obsforge.schema import RANGES, READING_KEY, WEATHER_VALUES
from obsforge.sources.releases import Release, Target, publishing
from obsforge.sources.stored_star import StoredStarSchema
from obsforge.storage import Location

TEST_PERIOD_START = date(2025, 7, 1)

# The label is log(energy / base load + shift). The shift keeps the log defined for zero energy.
_RATIO_SHIFT = 0.01
# Huber loss turns linear at this multiple of the median absolute error, limiting outlier influence.
_HUBER_THRESHOLD = 3
_IRLS_ITERATIONS = 2
# Knots of the piecewise linear temperature effect, as z-scores.
_TEMPERATURE_KNOTS = (-1.0, -0.5, 0.0, 0.5, 1.0, 2.5)
# Shrinkage prior: a city's offset gets 50% weight at this many training hours.
_LEVEL_PRIOR_HOURS = 24

# Columns in the scored output, and non-feature columns needed for fitting and scoring.
_OUTPUT_COLUMNS = ("source_row", *READING_KEY, "energy_kwh")
_MODEL_COLUMNS = (*_OUTPUT_COLUMNS, "local_date", "hour", "base_load_kwh", "log_load")


def _is_training_row(test_from: date) -> Column:
    return col("local_date") < lit(test_from)


def _log_load() -> Column:
    """Return the log load ratio, or null for invalid energy so it is never a label or feature."""
    base_load = col("base_load_kwh")
    return log(valid_measure("energy_kwh") + _RATIO_SHIFT * base_load) - log(base_load)


def _weather_features() -> dict[str, Column]:
    """Null out invalid weather values and log-transform measures that have no upper bound."""
    return {
        name: (
            valid_measure(name)
            if RANGES[name][1] is not None
            else log1p(valid_measure(name))
        )
        for name in WEATHER_VALUES
    }


def _with_huber_weight(scored: DataFrame) -> DataFrame:
    """Set `weight` to the Huber IRLS weight of each row's residual from `estimate`."""
    abs_error = F.abs(col("log_load") - col("estimate"))
    (median_error,) = scored.agg(percentile_approx(abs_error, 0.5, 1000)).first()
    delta = lit(max(_HUBER_THRESHOLD * median_error, TOLERANCE))
    return scored.withColumn("weight", delta / greatest(abs_error, delta))


@dataclass(frozen=True)
class LoadModel:
    """A robust regression of `log_load` on hour of day, temperature and other features.

    `scales` holds each feature's median (used to impute nulls), mean and standard deviation,
    computed from the training data only. The first feature must be the temperature.
    """

    scales: dict[str, dict[str, float]]
    regression: LinearRegressionModel

    @classmethod
    def fit(cls, training: DataFrame, feature_cols: Sequence[str]) -> LoadModel:
        training = training.filter("log_load IS NOT NULL")
        agg_exprs = (
            f"struct(coalesce(percentile_approx({c}, 0.5, 1000), 0) AS median,"
            f" coalesce(avg({c}), 0) AS mean, coalesce(stddev_pop({c}), 0) AS deviation)"
            for c in feature_cols
        )
        median, *stats = training.selectExpr(
            "percentile_approx(log_load, 0.5)", *agg_exprs
        ).first()
        if median is None:
            raise DataQualityError("There are no training rows")
        scales = {name: scale.asDict() for name, scale in zip(feature_cols, stats)}
        estimator = LinearRegression(
            labelCol="log_load", weightCol="weight", solver="normal", regParam=1e-4
        )

        def fit_weighted(df: DataFrame) -> LoadModel:
            return cls(
                scales,
                estimator.fit(
                    df.select(_assemble_features(scales), "log_load", "weight")
                ),
            )

        model = fit_weighted(
            _with_huber_weight(training.withColumn("estimate", lit(median)))
        )
        for _ in range(_IRLS_ITERATIONS):
            model = fit_weighted(_with_huber_weight(model.with_estimate(training)))
        return model

    def with_estimate(self, df: DataFrame) -> DataFrame:
        """Add `estimate`, the predicted log_load."""
        scored = self.regression.transform(
            df.select("*", _assemble_features(self.scales))
        )
        return scored.withColumnRenamed("prediction", "estimate").drop("features")

    def save(self, folder: Location) -> None:
        self.regression.save(str(folder / "regression"))
        (folder / "scales.json").create_json(self.scales)

    @classmethod
    def load(cls, folder: Location) -> LoadModel:
        regression = LinearRegressionModel.load(str(folder / "regression"))
        return cls((folder / "scales.json").read_json(), regression)


def _assemble_features(scales: dict[str, dict[str, float]]) -> Column:
    z_scores = [
        (
            (coalesce(name, lit(scale["median"])) - scale["mean"]) / scale["deviation"]
            if scale["deviation"] > TOLERANCE
            else lit(0.0)
        )
        for name, scale in scales.items()
    ]
    hinge_terms = (
        greatest(lit(0.0), z_scores[0] - knot) for knot in _TEMPERATURE_KNOTS
    )
    one_hot_hours = (expr(f"double(hour = {hour})") for hour in range(1, 24))
    return array_to_vector(array(*z_scores, *hinge_terms, *one_hot_hours)).alias(
        "features"
    )


def _log_load_to_kwh(log_load: str) -> Column:
    """Convert a log_load expression to kWh, falling back to the base load if not finite."""
    energy = expr(f"base_load_kwh * greatest(0, exp({log_load}) - {_RATIO_SHIFT})")
    return F.round(coalesce(finite_or_null(energy), "base_load_kwh"), 4)


def _prepare_model_data(
    star: StoredStarSchema, calendar: Lookup, *city_lookups: Lookup
) -> DataFrame:
    """Return observations with log_load, weather and calendar features, and city-level lookups."""
    cities = join_lookups(
        star.city_attributes("city_key", "base_load_kwh"), city_lookups
    )
    facts = join_lookups(
        star.timed_facts("local_date", "hour"), [calendar], "source_row"
    )
    joined = join_many_to_one(
        facts, stage(cities, "cities"), ["city_id"], "source_row", "inner"
    )
    return joined.withColumns(
        {
            **_weather_features(),
            "log_load": _log_load(),
            "weekend": coalesce("is_weekend", is_weekend("local_date")).cast("double"),
            "holiday": col("is_holiday").cast("double"),
        }
    )


def _write_test_report(
    release: Release, scored: DataFrame, prediction: str, baseline: str
) -> None:
    metrics = scored.selectExpr(
        "count(*) AS test_rows",
        f"avg(abs({prediction} - energy_kwh)) AS model_mae_kwh",
        f"avg(abs({baseline} - energy_kwh)) AS baseline_mae_kwh",
    )
    release.write_report(
        {**metrics.first().asDict(), "baseline": baseline, "synthetic_energy": True}
    )


def run_energy_prediction(
    star: StoredStarSchema,
    calendar: Lookup,
    thermal: Lookup,
    target: Target = None,
    test_from: date = TEST_PERIOD_START,
) -> Release:
    """Model hourly energy from weather, calendar and city; publish the model and `predictions`.

    A single regression is fitted across all cities, and `city_levels` offsets it by each city's
    shrunken median training residual. Test rows are scored with the saved model, and their energy
    is never used as a feature. The report compares the model's MAE with a baseline that predicts
    each city's mean training energy.
    """
    spark = star.facts.sparkSession
    feature_cols = (*WEATHER_VALUES, *reference_degrees(), "weekend", "holiday")
    with publishing(spark, target) as release:
        reference = null_if_out_of_range(
            col("reference_temperature_c"), *RANGES["temperature_c"]
        )
        joined = (
            _prepare_model_data(star.spread(), calendar, thermal)
            .withColumn("reference_temperature_c", reference)
            .withColumns(reference_degrees())
        )
        model_data = stage(
            joined.select("city_id", *_MODEL_COLUMNS, *feature_cols), "model-rows"
        )
        training = model_data.filter(_is_training_row(test_from))
        model = LoadModel.fit(training, feature_cols)
        shrinkage_factor = count("log_load") / (count("log_load") + _LEVEL_PRIOR_HOURS)
        city_offset = shrinkage_factor * expr(
            "percentile_approx(log_load - estimate, 0.5, 1000)"
        )
        city_stats = (
            model.with_estimate(training)
            .groupBy("city_id")
            .agg(city_offset.alias("level"), avg("energy_kwh").alias("city_mean_kwh"))
        )
        city_offsets, (overall_mean,), _ = run_concurrently(
            spark,
            lambda: release.write("city_levels", city_stats),
            training.agg(avg("energy_kwh")).first,
            lambda: model.save(release.folder / "model"),
        )

        saved_model = LoadModel.load(release.folder / "model")
        scored = saved_model.with_estimate(
            model_data.filter(~_is_training_row(test_from))
        )
        predictions = join_many_to_one(
            scored, city_offsets, ["city_id"], "source_row"
        ).select(
            *_OUTPUT_COLUMNS,
            _log_load_to_kwh("estimate + coalesce(level, 0)").alias("predicted_kwh"),
            coalesce("city_mean_kwh", lit(overall_mean)).alias("city_mean_kwh"),
        )
        written = release.write("predictions", predictions)
        _write_test_report(release, written, "predicted_kwh", "city_mean_kwh")
    return release


def _lag_features() -> dict[str, Column]:
    """Build lag features per city and hour of day. Each window partition has one row per date."""
    window = Window.partitionBy("city_id", "hour").orderBy("day_number")
    previous_day = window.rangeBetween(-1, -1)
    previous_week = window.rangeBetween(-7, -1)
    return {
        "previous_temperature_c": avg("temperature_c").over(previous_day),
        "previous_log_load": avg("log_load").over(previous_day),
        "previous_weekend": avg("weekend").over(previous_day),
        "week_log_load": avg("log_load").over(previous_week),
        "week_weekends": avg("weekend").over(previous_week),
        "previous_day_kwh": F.max("energy_kwh").over(previous_day),
    }


def run_day_ahead_forecast(
    star: StoredStarSchema,
    calendar: Lookup,
    target: Target = None,
    test_from: date = TEST_PERIOD_START,
) -> Release:
    """Forecast each hour from calendar and lag features only; publish the model and `forecasts`.

    Only hours with an observation for the same city 24 hours earlier are forecast. The report
    compares the model's MAE with a persistence baseline that repeats that earlier value.
    """
    lags = _lag_features()
    feature_cols = (
        *(name for name in lags if name != "previous_day_kwh"),
        "weekend",
        "holiday",
    )
    with publishing(star.facts.sparkSession, target) as release:
        model_data = stage(
            _prepare_model_data(star, calendar)
            .withColumn("day_number", unix_date("local_date"))
            .withColumns(lags)
            .filter("previous_day_kwh IS NOT NULL")
            .select(*_MODEL_COLUMNS, "previous_day_kwh", *feature_cols),
            "history",
        )
        model = LoadModel.fit(
            model_data.filter(_is_training_row(test_from)), feature_cols
        )
        forecasts = model.with_estimate(
            model_data.filter(~_is_training_row(test_from))
        ).select(
            *_OUTPUT_COLUMNS,
            "previous_day_kwh",
            _log_load_to_kwh("estimate").alias("forecast_kwh"),
        )
        written, _ = run_concurrently(
            release.spark,
            lambda: release.write("forecasts", forecasts),
            lambda: model.save(release.folder / "model"),
        )
        _write_test_report(release, written, "forecast_kwh", "previous_day_kwh")
    return release


def temperature_response(
    star: StoredStarSchema, thermal: Lookup, test_from: date = TEST_PERIOD_START
) -> DataFrame:
    """Regress each city's energy on the absolute deviation from its reference temperature (OLS).

    Test RMSE is derived from the moments of the test rows, so only one aggregation is needed.
    """

    def aggregate_moments(split: str) -> Column:
        x = f"if(is_{split}, x, NULL)"
        y = f"if(is_{split}, energy_kwh, NULL)"
        return expr(f"""struct(count({x}) AS rows, avg({x}) AS x, avg({y}) AS y,
            max({x}) - min({x}) AS span, var_pop({x}) AS xx,
            covar_pop({x}, {y}) AS xy, var_pop({y}) AS yy) AS {split}""")

    references = (
        join_lookups(star.city_attributes("city_key"), [thermal])
        .filter("reference_temperature_c IS NOT NULL")
        .select("city_id", "city", "reference_temperature_c")
    )
    facts = star.timed_facts("local_date")
    df = join_many_to_one(
        facts, stage(references, "cities"), ["city_id"], "source_row", "inner"
    )
    residual_variance = (
        "greatest(0, test.yy - 2 * slope * test.xy + slope * slope * test.xx)"
    )
    bias = "test.y - intercept_kwh - slope * test.x"
    return (
        df.withColumns(
            {
                "x": expr("abs(temperature_c - reference_temperature_c)"),
                "is_train": _is_training_row(test_from),
                "is_test": ~_is_training_row(test_from),
            }
        )
        .groupBy("city")
        .agg(aggregate_moments("train"), aggregate_moments("test"))
        .filter("train.rows > 0")
        .withColumn(
            "slope", expr(f"if(train.span < {TOLERANCE}, 0, train.xy / train.xx)")
        )
        .withColumn("intercept_kwh", expr("train.y - slope * train.x"))
        .selectExpr(
            "city",
            "train.rows AS train_rows",
            "test.rows AS test_rows",
            "intercept_kwh",
            "slope AS slope_kwh_per_degree",
            f"sqrt({residual_variance} + pow({bias}, 2)) AS test_rmse",
        )
    )
