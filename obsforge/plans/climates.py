"""K-means clustering of cities into climate types based on their mean weather."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    sqrt,
    try_divide,
)

from obsforge.errors import DataQualityError
from obsforge.functions.derived import valid_measure
from obsforge.functions.numeric import TOLERANCE
from obsforge.operators.sampling import DEFAULT_SEED
from obsforge.operators.scaling import scale_aggregates
from obsforge.operators.totals import compute_deterministic_totals
from obsforge.runtime import run_concurrently, stage
from obsforge.schema import WEATHER_VALUES
from obsforge.sources.releases import Release, Target, publishing
from obsforge.sources.stored_star import StoredStarSchema

CLIMATE_COLUMNS = tuple(f"avg_{name}" for name in WEATHER_VALUES)

# A clustering is stable if no city is closer to another centroid than to its own by more than this.
STABILITY_MARGIN = 0.01

_MIN_TASKS = 4
_CITIES_PER_TASK = 100_000
_MAX_ITERATIONS = 1000
_MAX_KMEANS_ATTEMPTS = 10


def city_climates(star: StoredStarSchema) -> DataFrame:
    """Average the in-range weather values per city, dropping cities where any mean is null."""
    measures = dict(zip(CLIMATE_COLUMNS, map(valid_measure, WEATHER_VALUES)))
    counts = {f"{name}_count": count(value) for name, value in measures.items()}
    return (
        compute_deterministic_totals(star.timed_facts(), ["city_id"], measures, counts)
        .withColumns({name: try_divide(name, f"{name}_count") for name in measures})
        .dropna()
        .join(star.city_attributes(), "city_id")
        .select("city", *CLIMATE_COLUMNS)
    )


def _standardise_features(climates: DataFrame) -> DataFrame:
    """Add a `point` array of standardised features.

    Partitioning and row order are deterministic because seeded initialisation depends on them.
    """
    city_count, *feature_stats = climates.agg(
        count("*"), *scale_aggregates(CLIMATE_COLUMNS)
    ).first()
    z_scores = (
        (
            (col(name) - stats.mean) / stats.deviation
            if city_count and stats.deviation > TOLERANCE
            else lit(0.0)
        )
        for name, stats in zip(CLIMATE_COLUMNS, feature_stats)
    )
    return (
        climates.repartition(_MIN_TASKS + city_count // _CITIES_PER_TASK, "city")
        .sortWithinPartitions("city")
        .withColumn("point", array(*z_scores))
    )


def _fit_kmeans(points: DataFrame, clusters: int, seed: int) -> tuple[DataFrame, int]:
    """Fit k-means and return the points with a `label` column, plus the iteration count.

    Retries with a new seed if any cluster is empty.
    """
    if clusters < 2:
        return points.withColumn("label", lit(0)), 0
    points = points.withColumn("features", array_to_vector("point"))
    for attempt in range(_MAX_KMEANS_ATTEMPTS):
        model = KMeans(
            predictionCol="label",
            k=clusters,
            seed=seed + attempt,
            initSteps=2 + attempt,
            tol=1e-6,
            maxIter=_MAX_ITERATIONS,
        ).fit(points)
        if all(model.summary.clusterSizes):
            return model.transform(points), model.summary.numIter
    raise DataQualityError(f"The cities cannot be split into {clusters} clusters")


def _assign_cluster_ids(predictions: DataFrame) -> DataFrame:
    """Add `cluster_id`, ordered by minimum city name, and the `distances` to every centroid."""
    feature_indices = range(len(CLIMATE_COLUMNS))
    centroid = array(*(avg(col("point")[i]) for i in feature_indices))
    clusters = predictions.groupBy("label").agg(
        F.min("city").alias("city"), centroid.alias("mean")
    )
    sorted_clusters = sorted(clusters.collect(), key=lambda cluster: cluster.city)
    distances = (
        sqrt(sum((col("point")[i] - cluster.mean[i]) ** 2 for i in feature_indices))
        for cluster in sorted_clusters
    )
    labels = lit([cluster.label for cluster in sorted_clusters])
    return predictions.withColumns(
        {
            "cluster_id": array_position(labels, col("label")),
            "distances": array(*distances),
        }
    )


def run_climate_clustering(
    star: StoredStarSchema,
    target: Target = None,
    clusters: int = 4,
    seed: int = DEFAULT_SEED,
) -> Release:
    """Run k-means on standardised climate features and publish `city_clusters` and `cluster_means`.

    Clusters are numbered from 1 in order of their minimum city name. The report includes the
    iteration count. Raises DataQualityError without publishing if the clustering is unstable.
    """
    spark = star.facts.sparkSession
    with publishing(spark, target) as release:
        points = _standardise_features(stage(city_climates(star), "climates"))
        clusters = points.select("point").distinct().limit(clusters).count()
        predictions, iterations = _fit_kmeans(points, clusters, seed)
        assignments = _assign_cluster_ids(predictions)
        excess_distance = "get(distances, int(cluster_id) - 1) - array_min(distances)"
        cluster_means = assignments.groupBy("cluster_id").agg(
            count("*").alias("city_count"),
            *(avg(name).alias(name) for name in CLIMATE_COLUMNS),
        )
        city_clusters = assignments.select("city", *CLIMATE_COLUMNS, "cluster_id")
        is_stable, *_ = run_concurrently(
            spark,
            assignments.filter(f"{excess_distance} > {STABILITY_MARGIN}").isEmpty,
            lambda: release.write("city_clusters", city_clusters),
            lambda: release.write("cluster_means", cluster_means),
        )
        if not is_stable:
            raise DataQualityError(
                f"The clusters are not stable after {iterations} iterations"
            )
        release.write_report(
            {"clusters": clusters, "iterations": iterations, "is_stable": is_stable}
        )
    return release
