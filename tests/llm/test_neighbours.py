from __future__ import annotations

import math

import numpy as np
import pytest

from obsforge.llm import neighbours, queries
from obsforge.llm.inputs import read_table
from obsforge.llm.kmeans_tree import KMeansTree
from obsforge.llm.neighbours import VectorIndex
from tests.llm import corpora

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: dict, query_ids, k: int = 10) -> list[tuple]:
    rows = []
    for query_id in sorted(query_ids):
        candidates = sorted(
            (math.dist(vectors[query_id], vectors[i]), i)
            for i in vectors
            if i != query_id
        )
        rows += [
            (query_id, rank, i, distance)
            for rank, (distance, i) in enumerate(candidates[:k], 1)
        ]
    return rows


def validate_and_compute_recall(actual: list, vectors: dict, query_ids) -> float:
    expected = brute_force_neighbours(vectors, query_ids)
    actual = sorted(actual)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    for query_id, _, vec_id, distance in actual:
        assert distance == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def generate_clustered_vectors(count: int) -> dict[int, list[float]]:
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 8))[rng.integers(40, size=count)]
    return dict(enumerate((points + rng.normal(scale=0.3, size=points.shape)).tolist()))


def test_traversal_starts_at_query_leaf_and_visits_each_leaf_once():
    points = np.array(list(generate_clustered_vectors(1000).values()))
    tree = KMeansTree.fit(points, branching=4, leaf_size=20)
    for point, leaf in zip(points[:50], tree.leaves_of(points)):
        visit_order = list(tree.best_bins(point))
        assert visit_order[0] == leaf and sorted(visit_order) == list(
            range(len(tree.leaf_numbers))
        )


def test_calibration_on_query_sample_reaches_recall_with_few_leaf_visits(spark):
    vectors = generate_clustered_vectors(4000)
    embeddings_df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    index = VectorIndex.build(
        embeddings_df, sample_size=1500, branching=6, leaf_size=12
    )
    assert index.rows.count() == len(vectors)
    result = index.search(embeddings_df.filter("vec_id % 10 = 0"), probes=60)
    assert result.recall >= 0.97 and result.visits < len(index.tree.leaf_numbers) / 5
    assert (
        validate_and_compute_recall(
            result.neighbours.collect(), vectors, range(0, 4000, 10)
        )
        >= 0.9
    )


def test_median_leaf_size_stays_within_target_with_ten_percent_sample(spark):
    embeddings_df = spark.createDataFrame(
        list(generate_clustered_vectors(10_000).items()), SCHEMA
    )
    index = VectorIndex.build(embeddings_df, sample_size=1000, leaf_size=100)
    leaf_sizes = [size for _, size in index.rows.groupBy("leaf").count().collect()]
    assert sum(leaf_sizes) == 10_000 and np.median(leaf_sizes) <= 100


def test_full_recall_is_exact_with_duplicates_invalid_rows_and_small_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 30)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 10)
    vectors = generate_clustered_vectors(200)
    vectors |= dict.fromkeys(range(200, 300), vectors[5])
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [None] + [1.0] * 7,
        [math.nan] * 8,
        [math.inf] * 8,
        [1.0] * 3,
    ]
    rows = [*vectors.items(), (5, vectors[5]), (None, vectors[0])]
    rows += [(1000 + 5 * i, vector) for i, vector in enumerate(invalid_vectors)]
    embeddings_df = corpora.with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA)
    )
    index = VectorIndex.build(embeddings_df, leaf_size=64)
    actual = index.search(
        embeddings_df.filter("vec_id % 5 = 0"), recall=1.0
    ).neighbours.collect()
    assert validate_and_compute_recall(actual, vectors, range(0, 300, 5)) == 1


@pytest.mark.parametrize("count", [0, 1, 3])
def test_index_smaller_than_k_returns_all_neighbours(spark, count):
    vectors = {vec_id: [vec_id + 1.0, 0.0] for vec_id in range(count)}
    embeddings_df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    neighbours_df = VectorIndex.build(embeddings_df).search(embeddings_df).neighbours
    assert sorted(neighbours_df.collect()) == brute_force_neighbours(vectors, vectors)


def test_query_reaches_target_recall(spark, tables):
    vectors = dict(
        read_table(spark, tables, "embeddings").select("vec_id", "embedding").collect()
    )
    neighbours_df = queries.nearest_neighbours(spark, tables)
    assert [dtype for _, dtype in neighbours_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        validate_and_compute_recall(
            neighbours_df.collect(), vectors, [i for i in vectors if i % 100 == 0]
        )
        >= 0.9
    )
